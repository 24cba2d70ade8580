"""Write index tables.

The corpus is read and analysed once, into staged term vectors. The only large shuffle then
range-partitions postings by (term, doc_id), so a frequent term can span multiple files and Parquet
statistics let a search skip the rest. Thousands of segments are written by the same few jobs.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.index.inversion import (
    aggregate_lexicons,
    build_lexicon,
    invert,
    term_vectors,
)
from lexloom.index.model import CollectionStats, IndexSpec
from lexloom.index.store import Segment, StoredIndex
from lexloom.operators.ordering import number_rows
from lexloom.operators.packets import repartition_by_range
from lexloom.runtime.concurrency import run_concurrently
from lexloom.runtime.scratch import staged, unique_name
from lexloom.sources.parquet import read_folders

logger = logging.getLogger(__name__)

REJECTS = "rejects"

# Each segment has its own folders. Segments are written in batches of at most this size, under a single commit.
SEGMENTS_PER_WRITE = 2000

# Minimum rows written and maximum bytes sorted per task. The task count is capped so range bounds can still be sampled.
_MIN_ROWS_PER_TASK = 20_000
_SORT_BYTES_PER_TASK = 192 << 20
_MAX_TASKS = 100_000

# Approximate ratio used to estimate a lexicon's row count before it is computed.
_POSTINGS_PER_TERM = 40

# Estimated size of a row during a sort, and the extra bytes per count, position list and metadata value.
_ROW_BYTES = 96
_COUNT_BYTES = 8
_LIST_BYTES = 32
_META_BYTES = 256

_SORT_KEYS = {
    "postings": ["term", "doc_id"],
    "lexicon": ["term"],
    "documents": ["doc_id"],
    "direct": ["doc_id"],
}

SegmentStats = Mapping[int, CollectionStats]


def build_index(documents: DataFrame, spec: IndexSpec, folder: str) -> StoredIndex:
    """Build an index from tokenised documents in a folder that does not already contain one."""
    empty_index = StoredIndex.create(documents.sparkSession, folder, spec)
    index = add_vectors(empty_index, term_vectors(documents, spec))
    return (with_merged_lexicon(index) if spec.term_ids else index).commit()


def add_vectors(index: StoredIndex, vectors: DataFrame) -> StoredIndex:
    """Append term vectors to their segments, or to a new segment by default. Does not commit."""
    written_segments = {}
    with staged_vectors(index, vectors) as (index, documents, stats):
        for segment_ids in batched(sorted(stats), SEGMENTS_PER_WRITE):
            batch = documents.filter(
                F.col("segment").between(segment_ids[0], segment_ids[-1])
            )
            written_segments |= write_segments(
                index,
                {segment_id: stats[segment_id] for segment_id in segment_ids},
                batch,
                invert(batch),
                batch,
            )
    segments = {
        segment_id: index.segments.get(segment_id, Segment()) + segment
        for segment_id, segment in written_segments.items()
    }
    return replace(index, segments={**index.segments, **segments}, merged_lexicon=None)


@contextmanager
def staged_vectors(
    index: StoredIndex, vectors: DataFrame
) -> Iterator[tuple[StoredIndex, DataFrame, SegmentStats]]:
    """Materialise term vectors and yield the index with any rejects attached, valid documents and per-segment stats."""
    fields = index.spec.fields
    next_segment_id = max(index.segments, default=-1) + 1
    has_segments = "segment" in vectors.columns
    is_valid = (
        F.col("problem").isNull() if "problem" in vectors.columns else F.lit(True)
    )
    vectors = vectors.withColumn(
        "segment",
        (F.col("segment") if has_segments else F.lit(next_segment_id)).cast("long"),
    )
    aggregates = [
        *CollectionStats.aggregates(fields, is_valid),
        F.count_if(~is_valid).alias("n_rejects"),
    ]
    with staged(vectors, *aggregates) as (vectors, totals):
        if totals["n_rejects"]:
            rejects = vectors.filter(~is_valid).select(
                *index.spec.meta, "problem", "detail"
            )
            index = with_attachment(index, REJECTS, rejects, extend=True)
            logger.warning(
                "%s: %d inputs were left out; see its table %r",
                index.folder,
                totals["n_rejects"],
                REJECTS,
            )
        documents = vectors.filter(is_valid)
        if has_segments:
            stats = _stats_by_segment(documents, fields)
        else:
            stats = (
                {next_segment_id: CollectionStats.from_totals(totals, fields)}
                if totals["n_docs"]
                else {}
            )
        yield index, documents, stats


def _stats_by_segment(documents: DataFrame, fields: Sequence[str]) -> SegmentStats:
    """Compute segment statistics for the manifest, collecting one row per segment to the driver."""
    rows = (
        documents.groupBy("segment").agg(*CollectionStats.aggregates(fields)).collect()
    )
    if any(row.segment is None for row in rows):
        raise ValueError("every document needs a segment")
    return {
        row.segment: CollectionStats.from_totals(row.asDict(), fields) for row in rows
    }


def write_segments(
    index: StoredIndex,
    stats: SegmentStats,
    documents: DataFrame,
    postings: DataFrame,
    direct: DataFrame | None,
    shuffle: bool = True,
) -> dict[int, Segment]:
    """Write all tables for the segments in `stats`. `direct` is only written if the spec enables a direct index."""

    def write_inverted_index() -> dict:
        posting_folders = write_table(
            index, "postings", postings, stats, shuffle=shuffle
        )
        return {
            "postings": posting_folders,
            "lexicon": write_lexicons(index, list(posting_folders.values()), stats),
        }

    def write_document_table(table: str, rows: DataFrame) -> dict:
        return {table: write_table(index, table, rows, stats)}

    write_jobs = [
        write_inverted_index,
        partial(write_document_table, "documents", documents),
    ]
    if index.spec.direct:
        write_jobs.append(partial(write_document_table, "direct", direct))
    table_folders = {
        table: folders
        for result in run_concurrently(index.spark, *write_jobs)
        for table, folders in result.items()
    }
    return {
        segment_id: Segment(
            totals,
            {
                table: [folders[segment_id]]
                for table, folders in table_folders.items()
                if segment_id in folders
            },
        )
        for segment_id, totals in stats.items()
    }


def write_lexicons(
    index: StoredIndex, posting_folders: Sequence[str], stats: SegmentStats
) -> dict[int, str]:
    """Aggregate stored postings and write a lexicon for each segment.

    The postings are sorted, so partial aggregation reduces them to one row per term and file before the shuffle.
    """
    paths = [f"{index.folder}/{folder}" for folder in posting_folders]
    postings = read_folders(index.spark, paths, index.spec.schema("postings"))
    return write_table(
        index,
        "lexicon",
        build_lexicon(postings, index.spec.fields, by=["segment"]),
        stats,
    )


def write_table(
    index: StoredIndex,
    table: str,
    rows: DataFrame,
    stats: SegmentStats,
    subfolders: Sequence[str] = (),
    compression: str | None = None,
    shuffle: bool = True,
) -> dict[int, str]:
    """Write one sorted table for the segments in `stats` and return the new folder of each non-empty segment.

    Each file covers one key range, so a lookup can skip the other files.
    `shuffle` can be disabled if the rows are already range-partitioned.
    """
    is_keyed_by_term = table in ("postings", "lexicon")
    segment_ids = [
        segment_id
        for segment_id, totals in stats.items()
        if totals.n_postings or not is_keyed_by_term
    ]
    if not segment_ids:
        return {}
    folder = unique_name(table)
    is_multi_segment = len(segment_ids) > 1
    rows = rows.select(*index.spec.schema(table).names, *subfolders)
    if is_multi_segment:
        # Partition columns are not stored in the data files, so partition by a copy of `segment`.
        rows = rows.withColumn("part", F.col("segment"))
        subfolders = ["part", *subfolders]
    sort_keys = [*subfolders, *_SORT_KEYS[table]]
    if is_multi_segment or shuffle:
        total_stats = sum(stats.values(), CollectionStats())
        n_tasks = task_count(index, table, total_stats, len(segment_ids))
        if n_tasks == 1:
            rows = rows.coalesce(1)
        elif table == "postings":
            rows = repartition_by_range(
                rows, n_tasks, sort_keys, total_stats.n_postings
            )
        else:
            rows = rows.repartitionByRange(n_tasks, *sort_keys)
    writer = rows.sortWithinPartitions(*sort_keys).write.partitionBy(*subfolders)
    writer.options(**_parquet_options(_SORT_KEYS[table][0])).parquet(
        f"{index.folder}/{folder}", compression=compression
    )
    return {
        segment_id: f"{folder}/part={segment_id}" if is_multi_segment else folder
        for segment_id in segment_ids
    }


def _parquet_options(key: str) -> dict[str, str]:
    """Return Parquet write options for a table that uses `key` as its sort and lookup key."""
    return {
        # Version 2 would delta-encode ids, but Spark 4.1 decodes them incorrectly when it skips pages.
        "parquet.writer.version": "v1",
        "compression": "zstd",
        # Min/max statistics cannot prune row groups for a long list of lookup keys, but a Bloom filter can.
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def task_count(
    index: StoredIndex, table: str, stats: CollectionStats, n_segments: int = 1
) -> int:
    """Choose a task count by data size, so a micro-batch writes few files and a full corpus sorts without spilling."""
    n_rows = {
        "documents": stats.n_docs,
        "lexicon": stats.n_postings // _POSTINGS_PER_TERM,
    }.get(table, stats.n_postings)
    tasks_for_parallelism = min(
        index.spark.sparkContext.defaultParallelism,
        max(n_segments, n_rows // _MIN_ROWS_PER_TASK),
    )
    tasks_for_memory = math.ceil(
        _sort_bytes(index.spec, table, n_rows, stats.n_tokens) / _SORT_BYTES_PER_TASK
    )
    return max(tasks_for_parallelism, min(_MAX_TASKS, tasks_for_memory))


def _sort_bytes(spec: IndexSpec, table: str, n_rows: int, n_tokens: int) -> int:
    # A posting has two structs of per-field counts, each with an offset and a header.
    n_counts = 2 * (len(spec.fields) + 2) if spec.fields else 0
    n_bytes = n_rows * (_ROW_BYTES + n_counts * _COUNT_BYTES)
    if table == "documents":
        return n_bytes + n_rows * len(spec.meta) * _META_BYTES
    if spec.positions and table != "lexicon":
        return n_bytes + n_rows * _LIST_BYTES + n_tokens * _COUNT_BYTES // 2
    return n_bytes


def with_merged_lexicon(
    index: StoredIndex, entries: DataFrame | None = None
) -> StoredIndex:
    """Write an index-wide lexicon by aggregating `entries`, which defaults to the lexicons of all segments."""
    lexicon = aggregate_lexicons(
        index.table("lexicon") if entries is None else entries, index.spec.fields
    )
    lexicon = (
        number_rows(lexicon, ["term"], "term_id")
        if index.spec.term_ids
        else lexicon.repartitionByRange("term")
    )
    folder = unique_name("lexicon")
    lexicon.sortWithinPartitions("term").write.options(
        **_parquet_options("term")
    ).parquet(f"{index.folder}/{folder}")
    return replace(index, merged_lexicon=folder)


def with_attachment(
    index: StoredIndex, name: str, rows: DataFrame, extend: bool = False
) -> StoredIndex:
    """Attach an auxiliary table to the index, replacing any of the same name or, with `extend`, appending to it."""
    folder = unique_name(name)
    rows.write.parquet(f"{index.folder}/{folder}")
    existing_folders = index.attachments.get(name, ()) if extend else ()
    return replace(
        index, attachments={**index.attachments, name: [*existing_folders, folder]}
    )
