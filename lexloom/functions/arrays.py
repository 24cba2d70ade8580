"""Helpers for array expressions."""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(*args: Column | Callable[..., Column]) -> Column:
    """Bind expressions to lambda variables: `bind(a, b, func)` evaluates `a` and `b` once and passes them to `func`.

    An expression inside a lambda is re-evaluated for every array element, making the cost quadratic in
    document length. Even a column reference is unsafe there, because the optimizer may inline its
    definition. A lambda variable is not inlined.
    """
    first, *rest, func = args
    if rest:
        return bind(first, lambda bound: bind(*rest, partial(func, bound)))
    return F.transform(F.array(first), lambda bound: func(bound))[0]


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call; `lit` makes several calls per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def or_empty(values: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from `start` to `end` inclusive, or an empty array where `sequence` would count down."""
    return or_empty(F.when(start <= end, F.sequence(start, end)))


def join_with_commas(values: Column | str) -> Column:
    """Join the array elements into a comma-separated string, such as '0,4,7'."""
    values = F.col(values) if isinstance(values, str) else values
    return F.array_join(values.cast("array<string>"), ",")


def unnest(
    df: DataFrame, values: Column, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode an expensive array expression into rows of `keep_cols`, the zero-based index `ord` and `output_col`.

    With a plain explode, the optimizer may push a non-empty filter below the projection, which
    evaluates the array again. An outer explode followed by a filter evaluates it only once.
    """
    projected = df.select(*keep_cols, values.alias("_values"))
    exploded = projected.select(
        *projected.columns[:-1], F.posexplode_outer("_values").alias("ord", output_col)
    )
    return exploded.filter(F.col("ord").isNotNull())
