"""Query expansion models that weight feedback terms by how informative they are relative to the collection."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.numeric import TWO_PI, positive_or_null
from lexloom.index.model import CollectionStats


@dataclass(frozen=True)
class Sample:
    """A term's frequency `x` in a query's feedback documents, their total `length`, and its collection frequency `cf`."""

    x: Column
    length: Column
    cf: Column
    n_docs: Column
    n_tokens: Column

    @classmethod
    def of(cls, stats: CollectionStats) -> "Sample":
        counts = (F.col(name).cast("double") for name in ("x", "fb_length", "cf"))
        return cls(
            *counts, positive_or_null(stats.n_docs), positive_or_null(stats.n_tokens)
        )

    @property
    def share(self) -> Column:
        return self.x / self.length

    @property
    def expected_share(self) -> Column:
        return self.cf / self.n_tokens


@dataclass(frozen=True)
class ExpansionModel:
    """A term `weight` function and its upper bound `ceiling`, the top term's weight if it occurred only in the feedback."""

    weight: Callable[[Sample], Column]
    ceiling: Callable[[Sample], Column] = lambda sample: F.lit(1.0)


def _bose_einstein(tf: Column, mean: Column) -> Column:
    return tf * F.log2((1 + mean) / mean) + F.log2(1 + mean)


def _bo2_weight(s: Sample) -> Column:
    return _bose_einstein(s.x, s.x * s.length / s.n_tokens)


def _kl(s: Sample) -> Column:
    """Return the KL divergence weight, or null (no weight) if the term is rarer in the feedback than in the collection."""
    return F.when(
        s.share >= s.expected_share, s.share * F.log2(s.share / s.expected_share)
    )


def _kl_upper_bound(s: Sample) -> Column:
    return s.x * F.log2(s.n_tokens / s.length) / s.length


def _two_sided_kl(s: Sample) -> Column:
    return _kl(s) + s.share * F.log2(F.try_divide(1 - s.share, 1 - s.expected_share))


def _binomial(s: Sample, count: Column) -> Column:
    return s.length * _two_sided_kl(s) + 0.5 * F.log2(TWO_PI * count * (1 - s.share))


EXPANSION_MODELS = {
    "bo1": ExpansionModel(
        lambda s: _bose_einstein(s.x, s.cf / s.n_docs),
        lambda s: _bose_einstein(s.x, s.x / s.n_docs),
    ),
    "bo2": ExpansionModel(_bo2_weight, _bo2_weight),
    "information": ExpansionModel(lambda s: -F.log2(s.share), _kl_upper_bound),
    "kl": ExpansionModel(_kl, _kl_upper_bound),
    "kl_correct": ExpansionModel(_two_sided_kl),
    "kl_complete": ExpansionModel(lambda s: _binomial(s, s.x)),
    "ba": ExpansionModel(lambda s: _binomial(s, s.cf)),
}
