"""Partitioned indexing: independent document shards, or term-range partitions that are finalised later."""

import logging
import math
import string
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.ranges import bucket_index
from lexloom.index.build import (
    add_vectors,
    staged_vectors,
    with_merged_lexicon,
    write_lexicons,
    write_table,
)
from lexloom.index.inversion import invert, term_vectors
from lexloom.index.model import IndexSpec
from lexloom.index.store import Segment, StoredIndex
from lexloom.operators.ordering import number_rows
from lexloom.runtime import folders
from lexloom.runtime.commits import CommitLog
from lexloom.runtime.concurrency import run_concurrently
from lexloom.runtime.scratch import unique_name

logger = logging.getLogger(__name__)

_SHARD_LIST = "_shards"
_PARTITION_MANIFESTS = "_pieces"

# Partition 0 holds all terms that sort before 'b', including digits; the last holds everything from 'z' onwards.
_PARTITION_BOUNDS = string.ascii_lowercase[1:]


def shard_by_range(
    documents: DataFrame, spec: IndexSpec, folder: str, n_shards: int
) -> dict[str, StoredIndex]:
    """Build up to `n_shards` indexes, named '0', '1' and so on, over doc_id ranges with equal document counts.

    Only the ids are sorted to compute the range bounds; the text is not shuffled.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    _raise_if_index_exists(documents.sparkSession, folder)
    ids = number_rows(documents.select("doc_id"), ["doc_id"], "number")
    shard_size = max(1, math.ceil(ids.count() / n_shards))
    lower_bounds = sorted(
        row.doc_id for row in ids.filter(F.col("number") % shard_size == 0).collect()
    )
    shard_names = [str(shard_id) for shard_id in range(len(lower_bounds) or 1)]
    return _write_shards(
        documents,
        bucket_index(F.col("doc_id"), lower_bounds[1:]),
        shard_names,
        spec,
        folder,
    )


def shard_by_value(
    documents: DataFrame, spec: IndexSpec, folder: str, column: str
) -> dict[str, StoredIndex]:
    """Build one index per distinct value of a string column, named after the value. Nulls are treated as ''."""
    _raise_if_index_exists(documents.sparkSession, folder)
    shard_key = F.coalesce(F.col(column), F.lit(""))
    shard_names = sorted(
        value for (value,) in documents.select(shard_key).distinct().collect()
    )
    return _write_shards(
        documents,
        bucket_index(shard_key, shard_names[1:]),
        shard_names or [""],
        spec,
        folder,
    )


def load_shards(spark: SparkSession, folder: str) -> dict[str, StoredIndex]:
    """Load the indexes of a completed sharded build, keyed by shard name."""
    log = CommitLog(spark, f"{folder}/{_SHARD_LIST}")
    if not (version := log.version()):
        raise FileNotFoundError(f"there are no complete shards in {folder}")
    return {
        name: StoredIndex.load(spark, f"{folder}/{shard}")
        for name, shard in log.read(version).items()
    }


def _raise_if_index_exists(spark: SparkSession, folder: str) -> None:
    if StoredIndex.exists(spark, folder) or StoredIndex.exists(
        spark, folder, _SHARD_LIST
    ):
        raise FileExistsError(f"there already is an index in {folder}")


def _write_shards(
    documents: DataFrame,
    shard_id_col: Column,
    shard_names: list[str],
    spec: IndexSpec,
    folder: str,
) -> dict[str, StoredIndex]:
    """Write all shards as segments of a single build, regardless of skew, then move each to its own folder."""
    spark = documents.sparkSession
    vectors = term_vectors(documents.withColumn("segment", shard_id_col), spec)
    staged_index = add_vectors(StoredIndex.create(spark, folder, spec), vectors)

    def publish_shard(shard_id: int, segment: Segment) -> StoredIndex:
        shard_folder = f"{folder}/shard-{shard_id}"
        target_folders = {table: unique_name(table) for table in segment.folders}
        for table, name in target_folders.items():
            folders.move(
                spark, f"{folder}/{segment.folders[table][0]}", f"{shard_folder}/{name}"
            )
        shard_segment = Segment(
            segment.stats, {table: [name] for table, name in target_folders.items()}
        )
        shard = StoredIndex(
            spark, shard_folder, spec, segments={shard_id: shard_segment}
        )
        if StoredIndex.exists(spark, shard_folder):
            shard = replace(
                shard, version=StoredIndex.load(spark, shard_folder).version
            )
        return (with_merged_lexicon(shard) if spec.term_ids else shard).commit()

    # Empty input produces one empty shard, so there is always an index to open.
    segments = staged_index.segments or {0: Segment()}
    shard_ids = sorted(segments)
    shards = run_concurrently(
        spark,
        *(
            partial(publish_shard, shard_id, segments[shard_id])
            for shard_id in shard_ids
        ),
    )
    CommitLog(spark, f"{folder}/{_SHARD_LIST}").commit(
        {shard_names[n]: f"shard-{n}" for n in shard_ids}, based_on=0
    )
    return {shard_names[shard_id]: shard for shard_id, shard in zip(shard_ids, shards)}


def term_partition(term: Column) -> Column:
    """Return a term's partition id (0 to 25), based on its first character."""
    return bucket_index(term, _PARTITION_BOUNDS)


def write_pieces(documents: DataFrame, spec: IndexSpec, folder: str) -> None:
    """Run the expensive build phase: write the document table and the postings, one folder per term partition.

    The index is not searchable until `finalize_partitions` has run, possibly in another session.
    """
    index = StoredIndex.create(documents.sparkSession, folder, spec)
    if StoredIndex.exists(index.spark, folder, _PARTITION_MANIFESTS):
        raise FileExistsError(f"{folder} already holds pieces that wait to be finished")
    with staged_vectors(index, term_vectors(documents, spec)) as (
        index,
        vectors,
        stats,
    ):
        postings = invert(vectors).withColumn("piece", term_partition(F.col("term")))
        writers = {
            "postings": partial(
                write_table, index, "postings", postings, stats, ["piece"]
            )
        }
        for table in ["documents", "direct"] if spec.direct else ["documents"]:
            writers[table] = partial(write_table, index, table, vectors, stats)
        index = replace(
            index,
            segments={
                segment_id: Segment(totals) for segment_id, totals in stats.items()
            },
        )
        for table, segment_folders in zip(
            writers, run_concurrently(index.spark, *writers.values())
        ):
            index = index.with_table(table, segment_folders)
    index.commit(_PARTITION_MANIFESTS)


def finalize_partitions(spark: SparkSession, folder: str) -> StoredIndex:
    """Build a searchable index from stored term partitions without reading the corpus. No-op if already finalised."""
    if StoredIndex.exists(spark, folder):
        return StoredIndex.load(spark, folder)
    index = replace(
        StoredIndex.load(spark, folder, log=_PARTITION_MANIFESTS), version=0
    )
    index = index.with_table(
        "lexicon",
        write_lexicons(index, index.folders_of("postings"), index.stats_by_segment),
    )
    index = with_merged_lexicon(index).commit()
    populated = {
        part_id
        for (part_id,) in index.lexicon()
        .select(term_partition(F.col("term")))
        .distinct()
        .collect()
    }
    if empty_partitions := sorted(set(range(len(_PARTITION_BOUNDS) + 1)) - populated):
        logger.warning("%s: pieces without terms: %s", folder, empty_partitions)
    return index
