"""Bloom filter that drops most non-matching rows before a join's shuffle, however large the other side is."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.runtime.scratch import materialize

# The filter is a table of 64-bit words. This caps its broadcast size regardless of the number of keys.
MAX_WORDS = 1 << 21

# Up to this many keys, the false positive rate is at most 1/30. It rises beyond that, but false negatives never occur.
CAPACITY = 8 * MAX_WORDS

_BITS_PER_KEY = 4


class BloomFilter:
    """A blocked Bloom filter over a DataFrame's key columns `on`. Each key sets a few bits of one word."""

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self._on = list(on)
        word_index, mask = self._place()
        self._words = materialize(
            df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )

    def sift(self, df: DataFrame, condition: Column) -> DataFrame:
        """Drop rows that satisfy `condition` and whose key is definitely absent, without a shuffle."""
        word_index, mask = self._place()
        joined = df.join(F.broadcast(self._words), word_index == F.col("_word"), "left")
        return joined.filter(
            ~condition | (F.col("_bits").bitwiseAND(mask) == mask)
        ).drop("_word", "_bits")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key is definitely absent and those whose key may be present.

        Spark tests the keys before it computes the remaining columns.
        """
        word_index, mask = self._place()
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        words = F.broadcast(self._words)
        return df.join(words, might_contain, "left_anti"), df.join(
            words, might_contain, "left_semi"
        )

    def _place(self) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*self._on)
        shifts = (
            F.shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return key_hash.bitwiseAND(MAX_WORDS - 1), reduce(
            lambda left, right: left.bitwiseOR(right), bits
        )
