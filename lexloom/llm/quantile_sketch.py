"""Mergeable quantile sketches of non-negative values, stored as DataFrames (DDSketch; Masson et al., 2019).

A sketch counts values in geometrically growing buckets, so quantiles have bounded relative error
and a few hundred rows summarise any number of values. Merging sums the bucket counts, so results
are independent of partitioning and a stored sketch can be updated incrementally.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Sentinel bucket for 0, far below the bucket of any positive double.
_ZERO_BUCKET = -(1 << 30)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `count` of non-null values per group and `bucket`."""
    bucket = F.coalesce(
        F.ceil(F.ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR)), F.lit(_ZERO_BUCKET)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group, for example to roll up finer groups or combine daily sketches."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and nearest-rank quantiles. `quantiles` maps column names to probabilities."""
    buckets = F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets")
    histograms = sketches.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), buckets
    )
    return histograms.select(
        *group_cols,
        "count",
        *(_quantile(q).alias(name) for name, q in quantiles.items())
    )


def _quantile(q: float) -> Column:
    """Return the midpoint of the first bucket at which the cumulative fraction of values reaches `q`."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = entry.withField("count", acc["count"] + entry["count"])
        return F.when(acc["count"] / F.col("count") < q, updated).otherwise(acc)

    quantile_entry = F.aggregate(
        "buckets",
        F.col("buckets")[0].withField("count", F.lit(0).cast("long")),
        accumulate,
    )
    return (
        2
        * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), quantile_entry["bucket"])
        / (_BUCKET_GROWTH_FACTOR + 1)
    )
