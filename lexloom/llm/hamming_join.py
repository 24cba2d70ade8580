"""Link 64-bit fingerprints within a Hamming distance, using an equi-join on single-wildcard signatures.

When split into d // 2 + 1 segments, two fingerprints within distance d have a segment that differs in at
most one bit. Replacing that bit with a wildcard makes the segments equal. Fingerprints are first grouped
by segment, so the wildcard variants are indexed and joined once per distinct segment. Each signature
then matches at most two segments, and the join size is bounded by the number of possible segments.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.llm.hamming_blocks import LINK_SCHEMA, verify_blocks
from lexloom.operators.joins import Lookup
from lexloom.runtime.scratch import materialize
from lexloom.runtime.session import shuffle_partitions

BITS = 64

# Approximate maximum size of the blocks in which fingerprints that share a segment are shuffled.
BLOCK_SIZE = 16_384


def hamming_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return distinct edges (`high` > `low`) between `fingerprint` values, with the same connectivity as all close pairs.

    A hot segment produces about one edge per member of each connected component, rather than all pairs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    postings = fingerprints.select(
        "fingerprint", F.inline(_split_fingerprint(max(2, max_distance // 2 + 1)))
    )
    segment_counts = postings.groupBy("segment", "width").count()
    segments = materialize(
        segment_counts.withColumn("n_blocks", F.ceil(F.col("count") / block_size))
    )
    self_pairs = segments.filter(F.col("count") > 1).select(
        "segment", "n_blocks", "segment", "n_blocks"
    )
    pairs = _block_pairs(
        _join_one_bit_neighbors(segments).union(self_pairs),
        _build_blocks(postings, segments),
    )
    return pairs.mapInArrow(
        partial(verify_blocks, max_distance=max_distance), LINK_SCHEMA
    ).distinct()


def _split_fingerprint(n_segments: int) -> Column:
    """Split the fingerprint into (`segment`, `width`) structs, where `segment` packs the bits followed by their index."""
    segments = []
    for segment_idx, (start, stop) in enumerate(
        pairwise(BITS * i // n_segments for i in range(n_segments + 1))
    ):
        bits = F.shiftrightunsigned("fingerprint", start).bitwiseAND(
            (1 << stop - start) - 1
        )
        segments.append(
            F.struct(
                (bits * BITS + segment_idx).alias("segment"),
                F.lit(stop - start).alias("width"),
            )
        )
    return F.array(*segments)


def _join_one_bit_neighbors(segments: DataFrame) -> DataFrame:
    """Self-join segments on their signatures: the segment with one bit cleared, followed by that bit's position.

    The row segment has a 0 at the wildcard position, and the column segment has a 1.
    """

    def wildcard_mask(position: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(BITS).cast("long"), position.cast("int")
        )

    # Repartition explicitly: AQE sizes partitions for the segments, but they explode into about 20x as many signatures.
    repartitioned = segments.repartition(
        shuffle_partitions(segments.sparkSession), "segment"
    )
    variants = repartitioned.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    masked_bit = F.col("segment").bitwiseAND(wildcard_mask(F.col("place")))
    signature = ((F.col("segment") - masked_bit) * BITS + F.col("place")).alias(
        "signature"
    )
    zero_variants = variants.filter(masked_bit == 0).select(
        signature, F.col("n_blocks").alias("row_blocks")
    )
    one_variants = variants.filter(masked_bit != 0).select(
        signature, F.col("n_blocks").alias("column_blocks")
    )
    base_segment = F.expr(f"signature div {BITS}")
    return zero_variants.join(one_variants.hint("merge"), "signature").select(
        base_segment.alias("row_segment"),
        "row_blocks",
        (base_segment + wildcard_mask(F.col("signature") % BITS)).alias(
            "column_segment"
        ),
        "column_blocks",
    )


def _build_blocks(postings: DataFrame, segments: DataFrame) -> DataFrame:
    """Hash-partition each segment's fingerprints into blocks and collect them as `members`."""
    hot_segments = Lookup(segments.filter(F.col("n_blocks") > 1).drop("width"))
    with_block_counts = hot_segments.join(
        postings, ["segment"], "left", "fingerprint", hot_segments.table
    ).fillna({"n_blocks": 1})
    bucketed = with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), "n_blocks")
    )
    return bucketed.groupBy("segment", "block", "n_blocks").agg(
        F.collect_list("fingerprint").alias("members")
    )


def _block_pairs(segment_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the members of every block pair for each segment pair.

    The join key is salted with `lane`, one value per block in the segment, to spread a hot segment across tasks.
    """

    def explode_range(count_col: str, start: Column = F.lit(0)) -> Column:
        return F.explode(F.sequence(start, F.col(count_col) - 1))

    first_column = F.when(
        F.col("row_segment") == F.col("column_segment"), F.col("row")
    ).otherwise(0)
    pairs = segment_pairs.withColumn("row", explode_range("row_blocks"))
    pairs = pairs.withColumn("column", explode_range("column_blocks", first_column))
    pairs = pairs.withColumn("lane", F.col("row") % F.col("column_blocks"))
    row_key = ["row_segment", "row"]
    column_key = ["column_segment", "column", "lane"]
    rows = blocks.select("segment", "block", "members").toDF(*row_key, "rows")
    columns = blocks.select(
        "segment", "block", explode_range("n_blocks"), "members"
    ).toDF(*column_key, "columns")
    return (
        pairs.join(rows.hint("merge"), row_key)
        .join(columns.hint("merge"), column_key)
        .select("rows", "columns")
    )
