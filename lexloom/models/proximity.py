"""Proximity models that score a pair of query terms by `together`, the number of windows in which they co-occur."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.numeric import log2_factorial
from lexloom.models.evidence import Evidence

# Arguments: the evidence, the co-occurrence count, the window width and the weight of ordered pairs.
ProximityModel = Callable[[Evidence, Column, int, float], Column]

# Assumed occurrences of a pair per document, as collection frequencies are not computed for pairs.
_ASSUMED_PAIR_RATE = 1 / 50


def mrf_proximity(
    e: Evidence,
    together: Column,
    width: int,
    ordered_weight: float = 1.0,
    mu: float = 4000,
) -> Column:
    """Score the pair as a Dirichlet-smoothed term times `ordered_weight` (Metzler and Croft's Markov random field)."""
    pair_score = F.log2(
        1 + together * e.n_tokens / (mu * _ASSUMED_PAIR_RATE * e.n_docs)
    )
    return ordered_weight * (pair_score + F.log2(mu / (e.dl + mu)))


def dfr_proximity(
    e: Evidence,
    together: Column,
    width: int,
    ordered_weight: float = 1.0,
    c: float = 1.0,
    normalise: bool = True,
) -> Column:
    """Score the co-occurrence count with the binomial divergence from randomness model.

    By default the count is normalised to the average document length. `ordered_weight` is ignored.
    """
    n_windows = F.greatest(e.dl - (width - 1), F.lit(1.0))
    trials = (
        (e.n_tokens - e.n_docs * (width - 1)) / e.n_docs if normalise else n_windows
    )
    x = together * F.log2(1 + c * trials / n_windows) if normalise else together
    log_binomial = (
        log2_factorial(trials) - log2_factorial(x) - log2_factorial(trials - x)
    )
    information = (
        x * F.log2(trials)
        - (trials - x) * F.log2(1 - F.try_divide(F.lit(1.0), trials))
        - log_binomial
    )
    return F.when(together > 0, information / (1 + x))
