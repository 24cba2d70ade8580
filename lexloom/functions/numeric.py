"""Numeric helpers shared by the scoring formulas.

Spark's logarithms and `try_divide` return null outside their domain. The formulas rely on this:
undefined values are null, and callers treat them as 0 when summing.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG2_E = 1 / math.log(2)
TWO_PI = 2 * math.pi
SCORE_DECIMALS = 6

# Added to the argument before applying Stirling's series, which keeps the error below 1e-11.
_STIRLING_SHIFT = 8


def round_score(score: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a score for comparison, so that floating-point summation order cannot change the ranking.

    `F.round` converts every value to a decimal string and is ten times slower than `rint`.
    """
    return F.rint(score * 10.0**decimals) / 10.0**decimals


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def or_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def positive_or_null(value: float) -> Column:
    """Return a collection statistic as a literal, or null if it is not positive, so it is safe to divide by."""
    return F.lit(float(value)) if value > 0 else F.lit(None).cast("double")


def log2_factorial(x: Column) -> Column:
    """Return log2(Gamma(x + 1)) for real x > -1, otherwise null."""
    z = x + (_STIRLING_SHIFT + 1)
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z_squared) / z_squared) / z_squared
    ) / z
    shift_product = reduce(
        operator.mul, (x + step for step in range(1, _STIRLING_SHIFT + 1))
    )
    return F.when(
        x > -1,
        (
            (z - 0.5) * F.ln(z)
            - z
            + 0.5 * math.log(TWO_PI)
            + series
            - F.ln(shift_product)
        )
        * LOG2_E,
    )
