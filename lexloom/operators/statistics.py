"""Exact descriptive statistics per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.numeric import or_zero, round_score
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import number_rows
from lexloom.runtime.scratch import materialize

_NAMED_MEANS = {
    "harmonic_mean": -1,
    "geometric_mean": 0,
    "quadratic_mean": 2,
    "cubic_mean": 3,
}


def power_mean(value: Column, exponent: float) -> Column:
    """Aggregate positive values into their generalised mean; exponent 0 gives the geometric mean."""
    return (
        F.exp(F.avg(F.ln(value)))
        if exponent == 0
        else F.avg(value**exponent) ** (1 / exponent)
    )


def describe_scores(scores: DataFrame, groups: Sequence[str] = ("qid",)) -> DataFrame:
    """Compute summary statistics of `score` over each group's documents.

    The median is the lower middle value. It is selected by row number in a distributed sort, because Spark's
    exact percentile loads a whole group into one task. Generalised means use only the positive scores.
    """
    score = F.col("score")
    row_number = F.col("_place")
    # Materialize first: a recomputed sum may differ in its last bit and land in another range partition.
    materialized = materialize(scores.select(*groups, "score", "doc_id"))
    numbered = number_rows(materialized, materialized.columns, "_place")
    positive_score = F.when(round_score(score) > 0, score)
    basic_aggs = [
        F.count("*").alias("n_hits"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.sum(score).alias("sum_score"),
        F.avg(score).alias("mean_score"),
        or_zero(F.avg(F.when(round_score(score) != 0, score))).alias("nonzero_mean"),
    ]
    extended_aggs = [
        F.var_pop(score).alias("variance"),
        F.stddev_pop(score).alias("deviation"),
        (F.stddev_pop(score) / F.sqrt(F.count("*"))).alias("std_error"),
        *(
            power_mean(positive_score, exponent).alias(name)
            for name, exponent in _NAMED_MEANS.items()
        ),
    ]
    median_row_number = F.shiftright(F.min(row_number) + F.max(row_number), 1).alias(
        "_place"
    )
    summary = numbered.groupBy(*groups).agg(
        *basic_aggs, median_row_number, *extended_aggs
    )
    with_median = Lookup(summary).join(
        numbered.select(row_number, score), ["_place"], spread_by=None
    )
    return with_median.select(
        *(
            score.alias("median_score") if name == "_place" else name
            for name in summary.columns
        )
    )
