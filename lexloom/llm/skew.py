"""Salted joins between two corpus-sized tables with arbitrarily skewed join keys.

Each key's rows are distributed over as many salt values as there are shuffle partitions. Lookup rows are replicated
only for the salts that occur, so rare keys add no overhead and no skew detection or broadcast is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexloom.runtime.session import shuffle_partitions


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df.sparkSession)))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join against a `lookup` table that has few rows per join key."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum of `value_col` over rows with the same non-null `key`."""
    salted = _with_salt(df, value_col)
    partial_mins = salted.groupBy(key, "_salt").agg(F.min(value_col).alias(output_col))
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(group_mins, [key, "_salt"]).drop("_salt")
