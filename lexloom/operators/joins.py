"""Joins between a corpus-sized table and a lookup table that is usually, but not always, small enough to broadcast."""

import math
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType, TimestampType

from lexloom.functions.numeric import total
from lexloom.operators.pruning import key_filter
from lexloom.runtime.scratch import materialize_with_totals, unique_name
from lexloom.runtime.session import shuffle_partitions

BROADCAST_SETTING = "spark.lexloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Row count and byte size of each measured table, so that reusing a table does not recompute it.
_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = WeakKeyDictionary()


class Lookup:
    """A lookup table that is materialized once and measured, so that its actual size determines the join strategy.

    Below the broadcast threshold, the large side is not shuffled. Otherwise both sides are shuffled,
    and skewed keys are salted across several tasks.
    """

    def __init__(self, table: DataFrame):
        if table not in _size_cache:
            table, totals = materialize_with_totals(
                table,
                F.count("*").alias("rows"),
                F.sum(_estimate_row_bytes(table.schema)).alias("bytes"),
            )
            _size_cache[table] = totals["rows"], totals["bytes"] or 0
        self.table = table
        self.n_rows, self._n_bytes = _size_cache[table]
        self.is_small = self._n_bytes < _broadcast_limit(table.sparkSession)
        self._filters: dict[str, Column] = {}

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Derive a lookup by filtering or aggregating. If this table is small, reuse its size as an upper bound."""
        table = transform(self.table)
        if self.is_small:
            _size_cache[table] = _size_cache[self.table]
        return Lookup(table)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: str | None = "doc_id",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Compute `df.join(lookup, on, how)` for inner, left, left semi and left anti joins.

        Skewed keys are salted by the `spread_by` column; pass None if `df` has no skew.
        Detecting skew requires counting `df` first, unless `sizes` provides the `count` of each key.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)
        if spread_by is None or spread_by in on:
            return df.join(self.table, list(on), how)
        sizes = df.groupBy(*on).count() if sizes is None else sizes
        return _salted_join(df, self.table, on, how, spread_by, sizes)

    def hash_join(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Run an inner hash join, which never sorts or spills `df`. Assumes `df` has no skewed keys.

        Each task builds a hash table from a lookup partition no larger than a broadcast and probes it with `df`.
        """
        if self.is_small:
            return self.join(df, on)
        n_tasks = max(
            shuffle_partitions(df.sparkSession),
            math.ceil(self._n_bytes / DEFAULT_BROADCAST_BYTES),
        )
        return df.repartition(n_tasks, *on).join(
            self.table.repartition(n_tasks, *on).hint("shuffle_hash"), list(on)
        )

    def prune(self, df: DataFrame, key: str) -> DataFrame:
        """Push down a filter on this lookup's `key` values to the scan of a Parquet table sorted by `key`.

        A join alone pushes no predicate to the scan, so it cannot skip row groups.
        """
        if key not in self._filters:
            self._filters[key] = key_filter(self.table, key, self.n_rows)
        return df.filter(self._filters[key])


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_row_bytes(schema: StructType) -> Column:
    fixed_width_types = (NumericType, BooleanType, TimestampType)
    variable_width_cols = [
        F.col(field.name)
        for field in schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    lengths = [
        F.coalesce(F.octet_length(column.cast("string")), F.lit(0))
        for column in variable_width_cols
    ]
    return total([F.lit(8 + 8 * len(schema)).cast("long"), *lengths])


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    sizes: DataFrame,
) -> DataFrame:
    """Join by salting keys with more rows than an average partition, replicating lookup rows for those keys only."""
    key, fanout, salt = map(unique_name, ("key", "ways", "salt"))
    hashed = sizes.select(F.xxhash64(*on).alias(key), "count")
    sizes, totals = materialize_with_totals(hashed, F.sum("count").alias("rows"))
    limit = max(1.0, (totals["rows"] or 0) / shuffle_partitions(df.sparkSession))
    # There are always fewer skewed keys than partitions, which bounds the size of this broadcast.
    skewed = F.broadcast(
        sizes.filter(F.col("count") > limit).select(
            key, F.ceil(F.col("count") / limit).alias(fanout)
        )
    )

    def add_salt(side: DataFrame, expr: Column) -> DataFrame:
        return (
            side.withColumn(key, F.xxhash64(*on))
            .join(skewed, key, "left")
            .withColumn(salt, expr)
            .drop(key, fanout)
        )

    n_buckets = F.coalesce(fanout, F.lit(1))
    salted = add_salt(df, F.pmod(F.xxhash64(spread_by), n_buckets))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted.join(replicated_lookup, [*on, salt], how).drop(salt)
