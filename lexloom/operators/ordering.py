"""Row numbering and top-k that never sort a whole table, or a whole group, in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.numeric import round_score
from lexloom.operators.joins import Lookup
from lexloom.runtime.scratch import materialize
from lexloom.runtime.session import shuffle_partitions

DEFAULT_DEPTH = 1000

# Maximum number of rows per group that the final top-k stage should receive.
_MAX_TOP_K_CANDIDATES = 1_000_000

Order = Sequence[Column | str]


def number_rows(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add consecutive zero-based row numbers as column `name`. `order` must have no ties.

    Range partitions are numbered in parallel, then offset by the sizes of the preceding partitions.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        ranges.withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    return _add_range_offsets(indexed, name, F.count("*"))


def running_total(df: DataFrame, order: Order, value_col: str, name: str) -> DataFrame:
    """Add column `name`, the sum of the non-negative integer `value_col` over all preceding rows in `order`."""
    ranges = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = ranges.withColumn(
        name, F.sum(value_col).over(window) - F.col(value_col)
    )
    return _add_range_offsets(local_totals, name, F.sum(value_col))


def _add_range_offsets(df: DataFrame, name: str, size: Column) -> DataFrame:
    """Offset a per-`_range` counter to make it global. Collects one row per range to the driver."""
    ranges = sorted(df.groupBy("_range").agg(F.min(name), size).collect())
    offsets = [0] * (ranges[-1][0] + 1 if ranges else 1)
    cumulative_size = 0
    for range_no, local_start, range_size in ranges:
        offsets[range_no] = cumulative_size - local_start
        cumulative_size += range_size
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return df.withColumn(name, F.col(name) + offset).drop("_range")


def number_rows_within_groups(
    df: DataFrame, groups: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add zero-based row numbers within each non-null group as column `name`. Large groups span multiple tasks."""
    numbered = number_rows(df, [*groups, *order], name)
    starts = Lookup(numbered.groupBy(*groups).agg(F.min(name).alias("_start")))
    return (
        starts.join(numbered, groups, spread_by=name)
        .withColumn(name, F.col(name) - F.col("_start"))
        .drop("_start")
    )


def top_k(
    df: DataFrame, groups: Sequence[str], order: Order, k: int | Column, salt_col: str
) -> DataFrame:
    """Return the first `k` rows of each group in `order`, with a zero-based `rank`; `k` may differ by group.

    For a constant k up to a configured threshold, Spark keeps only k rows per group and partition before the shuffle.
    Otherwise, or if that still leaves too many rows for one task, top-k is first applied to salted subgroups.
    """

    def limit_per_group(candidates: DataFrame, keys: Order) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("rank", row_number).filter(F.col("rank") <= k)

    n_partitions = shuffle_partitions(df.sparkSession)
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    has_limit_pushdown = isinstance(k, int) and k <= threshold
    if not has_limit_pushdown or k * n_partitions > _MAX_TOP_K_CANDIDATES:
        n_salts = math.isqrt(n_partitions) if has_limit_pushdown else n_partitions
        df = limit_per_group(
            df, [*groups, F.pmod(F.xxhash64(salt_col), F.lit(n_salts))]
        )
    return limit_per_group(df, groups).withColumn("rank", F.col("rank") - 1)


def ranking_order() -> list[Column]:
    """Return the sort order for rankings: rounded score descending, then doc_id."""
    return [round_score(F.col("score")).desc(), F.col("doc_id")]


def rank_scores(
    scores: DataFrame, k: int | None = DEFAULT_DEPTH, groups: Sequence[str] = ("qid",)
) -> DataFrame:
    """Rank each query's scored documents from 0 and keep the top `k`, or all of them if `k` is None."""
    if k is None:
        return number_rows_within_groups(scores, groups, ranking_order(), "rank")
    return top_k(scores, groups, ranking_order(), k, "doc_id")


def rerank(
    run: DataFrame, groups: Sequence[str] = ("qid",), order: Order | None = None
) -> DataFrame:
    """Recompute ranks after rescoring or filtering a run. The earlier top-k bounds the size of every group."""
    return run.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*groups).orderBy(*order or ranking_order())
        )
        - 1,
    )
