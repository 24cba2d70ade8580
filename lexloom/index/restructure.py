"""Derive auxiliary structures from a stored index, or repartition it, without reading the source text."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.ranges import bucket_index
from lexloom.index.build import task_count, with_attachment, write_table
from lexloom.index.inversion import vectors_from_counts
from lexloom.index.store import StoredIndex
from lexloom.operators.joins import Lookup
from lexloom.operators.metadata import build_reverse_lookup
from lexloom.operators.ordering import running_total

logger = logging.getLogger(__name__)

REVERSE_META = "reverse_meta"


def add_direct_index(index: StoredIndex) -> StoredIndex:
    """Transpose the postings into the per-document term vectors required for query expansion.

    Applying `invert` to the vectors reproduces the postings exactly.
    """
    if index.spec.direct:
        raise FileExistsError(f"the index in {index.folder} already has a direct index")
    if any(
        segment.stats.n_postings and "postings" not in segment.folders
        for segment in index.segments.values()
    ):
        raise FileNotFoundError(
            f"the index in {index.folder} has no postings to transpose"
        )

    def repartition_by_doc_id(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(task_count(index, "direct", index.stats), "doc_id")

    spec = replace(index.spec, meta=())
    vectors = vectors_from_counts(
        index.table("documents"), index.table("postings"), spec, repartition_by_doc_id
    )
    segment_folders = write_table(
        index, "direct", vectors, index.stats_by_segment, shuffle=False
    )
    return replace(
        index.with_table("direct", segment_folders),
        spec=replace(index.spec, direct=True),
    ).commit()


def add_reverse_meta(index: StoredIndex, keys: Sequence[str]) -> StoredIndex:
    """Store a reverse lookup from metadata values to document ids, and log the number of non-unique values."""
    lookup = build_reverse_lookup(index.table("documents"), keys).orderBy(
        "meta_key", "meta_value"
    )
    index = with_attachment(index, REVERSE_META, lookup).commit()
    duplicates = index.attachment(REVERSE_META).filter(F.col("n_docs") > 1)
    for key, count in duplicates.groupBy("meta_key").count().collect():
        logger.warning(
            "%s: %d values of %s belong to more than one document",
            index.folder,
            count,
            key,
        )
    return index


def resolve_meta(index: StoredIndex, key: str, meta_values: DataFrame) -> DataFrame:
    """Inner join `meta_values` with the stored reverse lookup on `key`, adding the lowest matching `doc_id`.

    The lookup is a snapshot of the indexed documents as of the last `add_reverse_meta` call.
    """
    entries = index.attachment(REVERSE_META).filter(F.col("meta_key") == key)
    lookup = Lookup(meta_values)
    id_mapping = entries.select(F.col("meta_value").alias(key), "doc_id")
    return lookup.join(lookup.prune(id_mapping, key), [key], spread_by=None)


def relayout_postings(
    index: StoredIndex, n_ranges: int, compression: str
) -> StoredIndex:
    """Range-partition the postings by term into at most `n_ranges` folders of roughly equal size.

    The number of write tasks per range scales with its size. The existing postings remain active
    until the new ones are committed.
    """
    if n_ranges < 1:
        raise ValueError("n_ranges must be at least 1")
    range_no = bucket_index(F.col("term"), _balanced_bounds(index, n_ranges))
    postings = index.table("postings").withColumn("range_no", range_no)
    segment_folders = write_table(
        index, "postings", postings, index.stats_by_segment, ["range_no"], compression
    )
    return index.with_table("postings", segment_folders).commit()


def subfolder_partition_id(name: str) -> Column:
    """Extract the partition id N from the `name=N` subfolder in each row's input file path."""
    return F.substring_index(
        F.substring_index(F.input_file_name(), f"/{name}=", -1), "/", 1
    ).cast("int")


def _balanced_bounds(index: StoredIndex, n_ranges: int) -> list[str]:
    """Return the lower bound of each range except the first. Terms are assigned by their first posting's offset."""
    offsets = running_total(
        index.lexicon().select("term", "df"), ["term"], "df", "before"
    )
    range_size = max(1, index.stats.n_postings) / n_ranges
    lower_bounds = (
        offsets.groupBy(F.floor(F.col("before") / range_size))
        .agg(F.min("term").alias("term"))
        .collect()
    )
    return sorted(row.term for row in lower_bounds)[1:n_ranges]
