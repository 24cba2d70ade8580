"""Index data model: configuration, collection statistics and tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lexloom.functions.term_vectors import Positions, counts_type, field_counts_type
from lexloom.operators.analysis import Analyzer, Plugin
from lexloom.operators.joins import Lookup

# A token's field membership is stored as a bitmask in a signed 32-bit integer.
MAX_FIELDS = 31

_RESERVED_COLUMNS = frozenset(
    "doc_id dl n_terms field_len vector segment part tokens field_masks problem detail qid rank score".split()
)


@dataclass(frozen=True)
class IndexSpec:
    """Index configuration, fixed at build time.

    Each of `fields` has its own term frequency and length. `meta` lists the columns stored as strings
    for display, `direct` also stores each document's term vector, and `term_ids` assigns ids to lexicon terms.
    `leading_terms` limits indexing to the first terms of each document. With `skip_empty`, documents
    without terms are excluded from the index and from all statistics.
    """

    analyzer: Analyzer = Analyzer()
    fields: Sequence[str] = ()
    positions: Positions | None = None
    meta: Sequence[str] = ()
    direct: bool = False
    term_ids: bool = False
    leading_terms: int | None = None
    skip_empty: bool = False

    def __post_init__(self):
        object.__setattr__(self, "fields", tuple(self.fields))
        object.__setattr__(self, "meta", tuple(self.meta))
        if len(self.fields) > MAX_FIELDS or len(
            {name.lower() for name in self.fields}
        ) < len(self.fields):
            raise ValueError(
                f"an index takes at most {MAX_FIELDS} fields, and their names must differ beyond case"
            )
        if reserved := _RESERVED_COLUMNS.intersection(key.lower() for key in self.meta):
            raise ValueError(
                f"reserved names cannot be metadata keys: {sorted(reserved)}"
            )

    def schema(self, table: str) -> StructType:
        """Return the schema of the stored 'postings', 'lexicon', 'documents' or 'direct' table."""
        counts_schema = counts_type(self.fields, self.positions is not None)
        length_columns = [column for column in counts_schema if column.name != "vector"]
        doc_id, segment, df, cf = (
            StructField(name, LongType()) for name in ("doc_id", "segment", "df", "cf")
        )
        entry_schema = counts_schema["vector"].dataType.elementType
        field_cf = (
            [StructField("field_cf", field_counts_type(self.fields))]
            if self.fields
            else []
        )
        columns_by_table = {
            "postings": [
                *entry_schema,
                doc_id,
                *(column for column in length_columns if column.name != "n_terms"),
            ],
            "lexicon": [entry_schema["term"], df, cf, *field_cf],
            "documents": [
                doc_id,
                *length_columns,
                *(StructField(key, StringType()) for key in self.meta),
            ],
            "direct": [doc_id, *counts_schema],
        }
        return StructType([*columns_by_table[table], segment])

    def to_record(self) -> dict:
        positions = asdict(self.positions) if self.positions else None
        return vars(self) | {
            "analyzer": self.analyzer.to_record(),
            "positions": positions,
        }

    @classmethod
    def from_record(cls, record: dict, plugins: Iterable[Plugin] = ()) -> "IndexSpec":
        positions = Positions(**record["positions"]) if record["positions"] else None
        return cls(
            **record
            | {
                "analyzer": Analyzer.from_record(record["analyzer"], plugins),
                "positions": positions,
            }
        )


@dataclass(frozen=True)
class CollectionStats:
    """Collection statistics, including empty documents. They are additive across segments and indexes.

    `n_postings` is None for an index that covers a subset of terms and has not counted the rest.
    """

    n_docs: int = 0
    n_empty: int = 0
    n_tokens: int = 0
    n_postings: int | None = 0
    field_tokens: Sequence[int] = ()

    def __post_init__(self):
        object.__setattr__(self, "field_tokens", tuple(self.field_tokens))

    def __add__(self, other: "CollectionStats") -> "CollectionStats":
        return CollectionStats(
            self.n_docs + other.n_docs,
            self.n_empty + other.n_empty,
            self.n_tokens + other.n_tokens,
            self.n_postings + other.n_postings,
            [
                sum(pair)
                for pair in zip_longest(
                    self.field_tokens, other.field_tokens, fillvalue=0
                )
            ],
        )

    def per_document(self, n_tokens: int) -> float:
        return n_tokens / self.n_docs if self.n_docs else 0.0

    @staticmethod
    def aggregates(
        fields: Sequence[str], is_document: Column | None = None
    ) -> list[Column]:
        """Return the aggregate expressions for `from_totals`, restricted to rows matching `is_document` if given."""
        metrics = {
            "n_docs": F.lit(1),
            "n_empty": (F.col("dl") == 0).cast("int"),
            "n_tokens": F.col("dl"),
            "n_postings": F.col("n_terms"),
            **{f"field_{i}": F.col("field_len")[name] for i, name in enumerate(fields)},
        }
        condition = F.lit(True) if is_document is None else is_document
        return [
            F.sum(F.when(condition, metric)).alias(name)
            for name, metric in metrics.items()
        ]

    @classmethod
    def from_totals(
        cls, totals: Mapping[str, int | None], fields: Sequence[str]
    ) -> "CollectionStats":
        counts = [
            totals.get(name) or 0
            for name in ("n_docs", "n_empty", "n_tokens", "n_postings")
        ]
        return cls(*counts, [totals.get(f"field_{i}") or 0 for i in range(len(fields))])


@dataclass(frozen=True)
class Index:
    """The tables used for retrieval. Columns in brackets depend on the spec.

    postings   term, doc_id, tf, dl, [field_tf, field_len, positions]
    lexicon    term, df, cf, [field_cf, term_id]
    documents  doc_id, dl, n_terms, [field_len, metadata]
    direct     doc_id, dl, n_terms, [field_len], vector of (term, tf, [field_tf, positions])

    Document lengths are denormalised into the postings to avoid a second large join during scoring.
    """

    spec: IndexSpec
    stats: CollectionStats
    postings: DataFrame
    lexicon: DataFrame
    documents: DataFrame
    direct: DataFrame | None = None
    is_stored: bool = False

    def fetch(self, table: str, lookup: Lookup) -> DataFrame:
        """Join a table with a lookup of terms or doc_ids. Scans of stored tables are pruned on the join key."""
        table_df = getattr(self, table)
        join_key = "term" if table in ("postings", "lexicon") else "doc_id"
        table_df = lookup.prune(table_df, join_key) if self.is_stored else table_df
        if table != "postings" or lookup.is_small:
            return lookup.join(table_df, [join_key], spread_by=None)
        return lookup.join(
            table_df,
            [join_key],
            sizes=self.posting_counts().join(lookup.table, join_key, "left_semi"),
        )

    def posting_counts(self) -> DataFrame:
        """Return the posting `count` per `term`, used to split skewed join keys."""
        return self.lexicon.select("term", F.col("df").alias("count"))


def require_compatible(specs: Sequence[IndexSpec], same_meta: bool) -> None:
    """Raise ValueError unless the specs agree on analyzer, field count, positions and, optionally, metadata keys."""
    setting_getters = {
        "analysis": lambda spec: spec.analyzer,
        "number of fields": lambda spec: len(spec.fields),
        "positions": lambda spec: spec.positions,
        "metadata keys": lambda spec: same_meta and frozenset(spec.meta),
    }
    if not specs:
        raise ValueError("at least one index is needed")
    if mismatches := [
        name
        for name, getter in setting_getters.items()
        if len(set(map(getter, specs))) > 1
    ]:
        raise ValueError(f"the indexes differ in: {', '.join(mismatches)}")
