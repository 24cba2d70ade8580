"""Build pushdown predicates from a table of lookup keys, so Parquet scans can skip row groups and pages."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Longer lists of keys or ranges cost more in query planning than they save in I/O.
MAX_LISTED_KEYS = 10_000
MAX_RANGES = 128

# Keys are grouped into at most this many buckets before the ranges are chosen.
_CELLS = 1 << 16

Key = str | int


def key_filter(df: DataFrame, key: str, n_rows: int) -> Column:
    """Build a predicate on `key` that matches all its values in `df`, which has at most `n_rows` rows.

    Uses an IN list if there are few distinct values, and covering ranges otherwise.
    """
    keys = df.select(key).dropna()
    key_rows = (
        keys.collect()
        if n_rows <= MAX_LISTED_KEYS
        else keys.distinct().take(MAX_LISTED_KEYS + 1)
    )
    if len(key_rows) > MAX_LISTED_KEYS:
        return range_filter(keys, key, key, key)
    values = sorted({value for (value,) in key_rows})
    # Build a single SQL string, because `isin` makes several JVM calls per value.
    return (
        F.expr(f"`{key}` IN ({', '.join(map(_sql_literal, values))})")
        if values
        else F.lit(False)
    )


def range_filter(df: DataFrame, low: str, high: str, key: str) -> Column:
    """Build a predicate on `key` that covers every row's interval from `low` to `high`, for any number of rows.

    The intervals are merged into at most `MAX_RANGES` ranges, split at the widest gaps.
    """
    df = df.filter(F.col(low) <= F.col(high))
    buckets = sorted(
        df.groupBy(_range_bucket(df, low)).agg(F.min(low), F.max(high)).collect()
    )
    if not buckets:
        return F.lit(False)
    by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][0] - buckets[i][0]
    )
    groups = [
        buckets[start:stop]
        for start, stop in pairwise(
            [0, *sorted(by_gap[: MAX_RANGES - 1]), len(buckets)]
        )
    ]
    # Use a running maximum, because a wide range may extend past later ones.
    upper_bounds = accumulate(
        (max(upper for _, _, upper in group) for group in groups), max
    )
    return F.expr(
        _build_range_predicate(
            key, [(group[0][1], upper) for group, upper in zip(groups, upper_bounds)]
        )
    )


def _range_bucket(df: DataFrame, column: str) -> Column:
    """Return an order-preserving bucket id: the first two bytes of a string, or an equal-width bin for an integer."""
    if isinstance(df.schema[column].dataType, StringType):
        return F.conv(
            F.hex(F.rpad(F.col(column).cast("binary"), 2, F.lit(b"\0"))), 16, 10
        ).cast("int")
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return F.floor(
        F.col(column) / max(1.0, ((max_value or 0) - (min_value or 0)) / _CELLS)
    )


def _build_range_predicate(key: str, bounds: Sequence[tuple[Key, Key]]) -> str:
    """Build SQL that binary-searches the ascending ranges for `key`, using predicates that push down to Parquet."""

    def build_subtree(ranges: Sequence[tuple[Key, Key]]) -> str:
        if len(ranges) == 1:
            return f"`{key}` <= {_sql_literal(ranges[0][1])}"
        mid = len(ranges) // 2
        split = _sql_literal(ranges[mid][0])
        return f"(`{key}` < {split} AND {build_subtree(ranges[:mid])} OR `{key}` >= {split} AND {build_subtree(ranges[mid:])})"

    return f"`{key}` >= {_sql_literal(bounds[0][0])} AND {build_subtree(bounds)}"


def _sql_literal(key: Key) -> str:
    if isinstance(key, int):
        return f"{key}L"
    return f"'{key}'" if key.isalnum() else f"CAST(X'{key.encode().hex()}' AS STRING)"
