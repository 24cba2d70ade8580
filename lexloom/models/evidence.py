"""Statistics that weighting models use to score a query term in a document."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.numeric import positive_or_null, total
from lexloom.index.model import Index


@dataclass(frozen=True)
class Evidence:
    """Term statistics, as double columns over the postings that match a batch of queries.

    `tf` is the term frequency, `dl` the document length, `df` the document frequency, `cf` the collection frequency
    and `q` the query term weight. `n_docs` and `n_tokens` are the collection's document and token counts.
    """

    tf: Column
    dl: Column
    df: Column
    cf: Column
    q: Column
    n_docs: Column
    n_tokens: Column
    field_tokens: Mapping[str, int]

    @classmethod
    def of(cls, index: Index) -> "Evidence":
        return cls(
            *(F.col(name).cast("double") for name in ("tf", "dl", "df", "cf", "q")),
            positive_or_null(index.stats.n_docs),
            positive_or_null(index.stats.n_tokens),
            dict(zip(index.spec.fields, index.stats.field_tokens)),
        )

    @property
    def avg_dl(self) -> Column:
        return self.n_tokens / self.n_docs

    @property
    def fields(self) -> list[str]:
        if not self.field_tokens:
            raise ValueError("this model needs an index with fields")
        return list(self.field_tokens)

    def within(self, *fields: str) -> "Evidence":
        """Return the statistics restricted to the given fields. `df` is still counted over whole documents."""
        if unknown := set(fields) - set(self.fields):
            raise ValueError(f"the index has no fields {sorted(unknown)}")

        def sum_fields(counts_col: str) -> Column:
            return total(F.col(counts_col)[name] for name in fields).cast("double")

        n_tokens = positive_or_null(sum(self.field_tokens[name] for name in fields))
        return replace(
            self,
            tf=sum_fields("field_tf"),
            dl=sum_fields("field_len"),
            cf=sum_fields("field_cf"),
            n_tokens=n_tokens,
        )


# A model returns a matched term's contribution to the score. Null or NaN means undefined and is treated as 0.
Model = Callable[[Evidence], Column]
