"""Near-duplicate detection with SimHash: similar texts have fingerprints within a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import map_texts
from lexloom.llm.columns import unique_column_name
from lexloom.llm.components import component_roots
from lexloom.llm.hamming_join import hamming_links
from lexloom.llm.skew import salted_join, with_group_minimum
from lexloom.runtime.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the `text` column as a long, or 0 if the text has no words.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates. A text shorter than `shingle_words` is treated as one shingle.
    """
    return map_texts(pa.int64(), partial(_fingerprint, shingle_words=shingle_words))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum doc_id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, so all texts with no
    words share a component. Rows with a null doc_id are clustered normally but never supply the component id.
    Duplicate rows are preserved, and rows that share a doc_id are each clustered by their own text.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    components = with_group_minimum(
        _with_connected_component(fingerprints, max_distance),
        "group",
        "doc_id",
        "component_id",
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` component, preserving all columns.

    Keeps the row with the smallest doc_id, nulls last. Ties are broken by the hash of the text.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    key_col = unique_column_name(docs, "identity")
    fingerprints = materialize(
        docs.select(row_key.alias(key_col), simhash(shingle_words).alias("fingerprint"))
    )
    canonical_keys = (
        _with_connected_component(fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min(key_col).alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key)
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _with_connected_component(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `group`, the minimum fingerprint in the row's connected component. Equal fingerprints share one node."""
    nodes = materialize(fingerprints.select("fingerprint").distinct())
    roots = component_roots(hamming_links(nodes, max_distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    joined = salted_join(
        fingerprints, roots, ["fingerprint"], fingerprints.columns[0], "left"
    )
    return joined.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
