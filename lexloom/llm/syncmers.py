"""Fingerprint texts by closed syncmers (Edgar, 2021), in built-in functions only.

A k-mer is a run of k symbols. It is a closed syncmer if, of the runs of s symbols inside it, the one
with the smallest hash is the first or the last. That depends on the k-mer alone, so a passage has the
same anchors wherever it is copied to, and anchors are never more than k - s symbols apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import bind, inclusive_range

K = 8
S = 2

# Symbols are words, in parts of bounded length for scripts and data that have no spaces, or single characters.
WORD_PATTERN = r"\S{1,24}"
CHARACTER_PATTERN = r"(?s)."

_LOW_BIAS = 1 << 31
_RADIX = 36


def fingerprint_documents(
    docs: DataFrame, k: int = K, s: int = S, symbol: str = WORD_PATTERN
) -> DataFrame:
    """Add the `anchors` of each text and their `fingerprint` string. Nothing is shuffled.

    Equal texts have equal fingerprints. That of a text without symbols, null included, is empty.
    Every row, repeated or not, keeps its other columns; an input column with an output's name is replaced.
    """
    anchored = docs.withColumn("anchors", closed_syncmers(F.col("text"), k, s, symbol))
    return anchored.withColumn("fingerprint", format_anchors(F.col("anchors")))


def closed_syncmers(
    text: Column, k: int = K, s: int = S, symbol: str = WORD_PATTERN
) -> Column:
    """The anchors of a text in order: the `position` of a syncmer's last symbol, from 0, and its 32-bit `hash`.

    `symbol` is a regular expression. The text is padded with blanks at both ends, so that every symbol
    lies in an anchor, however short the text.
    """
    if not 0 < s < k:
        raise ValueError("s must be at least 1 and less than k")

    def run(values: Column, start: Column, length: int) -> list[Column]:
        return [values[start], *(values[start + shift] for shift in range(1, length))]

    def starts(values: Column, length: int) -> Column:
        return inclusive_range(F.lit(0), F.size(values) - length)

    def choose(inner: Column) -> Column:
        def is_closed(start: Column) -> Column:
            hashes = run(inner, start, k - s + 1)
            return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

        def anchor(start: Column) -> Column:
            return F.struct(
                start.alias("position"),
                F.hash(*run(inner, start, k - s + 1)).alias("hash"),
            )

        return F.transform(F.filter(starts(inner, k - s + 1), is_closed), anchor)

    def inner_hashes(symbols: Column) -> Column:
        blanks = F.array_repeat(
            F.lit(""), F.when(F.size(symbols) > 0, k - 1).otherwise(0)
        )
        padded = F.concat(blanks, symbols, blanks)
        return bind(
            padded,
            lambda known: F.transform(
                starts(known, s), lambda at: F.xxhash64(*run(known, at, s))
            ),
        )

    return bind(
        bind(
            F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbol), 0),
            inner_hashes,
        ),
        choose,
    )


def format_anchors(anchors: Column) -> Column:
    """The anchors as one string: position and hash of each as a number in base 36, parted by spaces."""

    def number(anchor: Column) -> Column:
        return F.conv(
            _pack_pair(anchor["position"], anchor["hash"]).cast("string"), 10, _RADIX
        )

    return F.array_join(F.transform(anchors, number), " ")


def parse_anchors(fingerprint: Column) -> Column:
    """The inverse of `format_anchors`, for comparing stored fingerprints."""
    digits = F.regexp_extract_all(fingerprint, F.lit(r"\w+"), 0)
    numbers = F.transform(
        digits, lambda number: F.conv(number, _RADIX, 10).cast("long")
    )
    return F.transform(
        numbers,
        lambda number: F.struct(
            _unpack_high(number).alias("position"), _unpack_low(number).alias("hash")
        ),
    )


def shared_anchors(left: Column, right: Column) -> Column:
    """For each hash that both lists of anchors have, its first position on the `left` and on the `right`."""

    def pairs(merged: Column) -> Column:
        """Sorted by hash, left positions are negative and fall, so the first of both sides are neighbours."""

        def meets(at: Column) -> Column:
            return (
                (_unpack_low(merged[at]) < 0)
                & (_unpack_low(merged[at + 1]) >= 0)
                & (_unpack_high(merged[at]) == _unpack_high(merged[at + 1]))
            )

        def pair(at: Column) -> Column:
            return F.struct(
                (-1 - _unpack_low(merged[at])).alias("left"),
                _unpack_low(merged[at + 1]).alias("right"),
            )

        return F.transform(
            F.filter(inclusive_range(F.lit(0), F.size(merged) - 2), meets), pair
        )

    lefts = F.transform(
        left, lambda anchor: _pack_pair(anchor["hash"], -1 - anchor["position"])
    )
    return bind(F.sort_array(F.concat(lefts, _pack_anchors(right, F.lit(0)))), pairs)


def likeness(left: Column, right: Column) -> Column:
    """How alike two lists of anchors are, from 0 to 1; 1 if they are equal, even if empty.

    It is the mean of two Jaccard indexes: of the anchors' hashes, and of the anchors with their
    positions after the median shift between the texts. Reordered passages so count half.
    """

    def compare(ours: Column, theirs: Column) -> Column:
        def given(shared: Column) -> Column:
            shifts = F.sort_array(
                F.transform(shared, lambda pair: pair["right"] - pair["left"])
            )
            moved = bind(
                F.get(shifts, F.shiftright(F.size(shared), 1)),
                lambda shift: _pack_anchors(ours, shift),
            )
            aligned = F.size(F.array_intersect(moved, _pack_anchors(theirs, F.lit(0))))
            by_position = bind(
                aligned, lambda count: count / (F.size(ours) + F.size(theirs) - count)
            )
            by_content = F.size(shared) / F.size(
                F.array_union(ours["hash"], theirs["hash"])
            )
            return F.when(F.size(shared) > 0, (by_content + by_position) / 2).otherwise(
                (ours == theirs).cast("double")
            )

        return bind(shared_anchors(ours, theirs), given)

    return bind(left, right, compare)


def _pack_anchors(anchors: Column, shift: Column) -> Column:
    return F.transform(
        anchors, lambda anchor: _pack_pair(anchor["hash"], anchor["position"] + shift)
    )


def _pack_pair(high: Column, low: Column) -> Column:
    """Two integers as one long of the same order. Arrays of longs sort and intersect far faster than of structs."""
    return F.shiftleft(high.cast("long"), 32) + (low.cast("long") + _LOW_BIAS)


def _unpack_high(pair: Column) -> Column:
    return F.shiftright(pair, 32).cast("int")


def _unpack_low(pair: Column) -> Column:
    return (pair.bitwiseAND(2 * _LOW_BIAS - 1) - _LOW_BIAS).cast("int")
