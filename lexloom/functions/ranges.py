"""Bucket values into consecutive ranges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.arrays import collection_literal

# Up to this many bounds are inlined in generated code. Longer lists are searched as an array to keep the plan small.
_MAX_INLINE_BOUNDS = 64


def bucket_index(value: Column, bounds: Sequence, offset: int = 0) -> Column:
    """Return `offset` plus the number of ascending `bounds` that are at most `value`, using binary search."""
    if not bounds:
        return F.lit(offset)
    if len(bounds) > _MAX_INLINE_BOUNDS:
        return offset + _search_array(value, bounds)
    mid = len(bounds) // 2
    left = bucket_index(value, bounds[:mid], offset)
    right = bucket_index(value, bounds[mid + 1 :], offset + mid + 1)
    return F.when(value < bounds[mid], left).otherwise(right)


def _search_array(value: Column, bounds: Sequence) -> Column:
    bounds_array = collection_literal(
        list(bounds), "array<string>" if isinstance(bounds[0], str) else "array<long>"
    )
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
