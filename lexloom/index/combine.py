"""Combine indexes by merging them into a new index or exposing them as a federated view."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import collection_literal
from lexloom.functions.ranges import bucket_index
from lexloom.index.build import with_merged_lexicon, write_segments
from lexloom.index.inversion import aggregate_lexicons
from lexloom.index.model import CollectionStats, Index, IndexSpec, require_compatible
from lexloom.index.store import StoredIndex
from lexloom.operators.ordering import number_rows
from lexloom.sources.parquet import read_folders, write_and_reload


def merge_indexes(indexes: Sequence[StoredIndex], folder: str) -> StoredIndex:
    """Write a new index containing the documents of all `indexes`, leaving the inputs unchanged.

    Each index's doc ids are offset to follow those of the preceding indexes. Fields are matched by
    position and take the first index's names. Documents are not deduplicated. Postings are not
    shuffled: they keep their term ranges, which `relayout_postings` can consolidate after many merges.
    """
    require_compatible([index.spec for index in indexes], same_meta=True)
    federated = federate_indexes(indexes, shift_ids=True)
    target = StoredIndex.create(
        indexes[0].spark,
        folder,
        replace(federated.spec, term_ids=indexes[0].spec.term_ids),
    )

    def assign_single_segment(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else df.withColumn("segment", F.lit(0).cast("long"))

    tables = map(
        assign_single_segment,
        (federated.documents, federated.postings, federated.direct),
    )
    stats = {0: federated.stats} if federated.stats.n_docs else {}
    merged = replace(
        target, segments=write_segments(target, stats, *tables, shuffle=False)
    )
    return (with_merged_lexicon(merged) if merged.spec.term_ids else merged).commit()


def merge_lexicons(indexes: Sequence[StoredIndex], folder: str) -> DataFrame:
    """Write and return a merged lexicon with term ids and summed statistics, without reading postings."""
    require_compatible(
        [replace(index.spec, positions=None) for index in indexes], same_meta=False
    )
    spec = indexes[0].spec
    entries = _union(
        _align_schema(index.lexicon(), spec, "lexicon") for index in indexes
    )
    merged = aggregate_lexicons(
        entries, spec.fields, F.count("*").cast("int").alias("n_lexicons")
    )
    return write_and_reload(number_rows(merged, ["term"], "term_id"), folder)


def federate_indexes(indexes: Sequence[StoredIndex], shift_ids: bool = False) -> Index:
    """Return a single view over several indexes, with global statistics; `index_no` identifies each row's source.

    Doc ids must be unique across the indexes, as they are for shards, unless `shift_ids` is set to offset them.
    """
    specs = [index.spec for index in indexes]
    require_compatible(specs, same_meta=False)
    shared_meta = [
        key for key in specs[0].meta if all(key in other.meta for other in specs)
    ]
    spec = replace(
        specs[0],
        meta=shared_meta,
        direct=all(other.direct for other in specs),
        term_ids=False,
    )
    offsets = _doc_id_offsets(indexes) if shift_ids else None

    def union_with_offsets(table: str) -> DataFrame:
        rows = union_index_tables(indexes, spec, table)
        if not offsets:
            return rows
        return rows.withColumn(
            "doc_id",
            F.col("doc_id")
            + collection_literal(offsets, "array<long>")[F.col("index_no")],
        )

    return Index(
        spec,
        sum((index.stats for index in indexes), CollectionStats()),
        union_with_offsets("postings"),
        aggregate_lexicons(union_index_tables(indexes, spec, "lexicon"), spec.fields),
        union_with_offsets("documents"),
        union_with_offsets("direct") if spec.direct else None,
        is_stored=True,
    )


def union_index_tables(
    indexes: Sequence[StoredIndex], spec: IndexSpec, table: str
) -> DataFrame:
    """Union one table across all indexes, tagging each row with its source `index_no`.

    Consecutive indexes with the same spec and disjoint segment ids, such as shards, share a scan.
    This keeps the query plan small regardless of the number of shards.
    """
    scan_groups: list[tuple[IndexSpec, dict[int, int], list[str]]] = []
    for index_no, index in enumerate(indexes):
        if (
            not scan_groups
            or scan_groups[-1][0] != index.spec
            or scan_groups[-1][1].keys() & index.segments.keys()
        ):
            scan_groups.append((index.spec, {}, []))
        _, segment_to_index, paths = scan_groups[-1]
        segment_to_index.update(dict.fromkeys(index.segments, index_no))
        paths.extend(f"{index.folder}/{folder}" for folder in index.folders_of(table))

    def read_group(
        source_spec: IndexSpec, segment_to_index: dict[int, int], paths: list[str]
    ) -> DataFrame:
        rows = _align_schema(
            read_folders(indexes[0].spark, paths, source_spec.schema(table)),
            spec,
            table,
        )
        segment_ids = sorted(segment_to_index)
        index_lookup = collection_literal(
            [segment_to_index[segment_id] for segment_id in segment_ids], "array<int>"
        )
        return rows.withColumn(
            "index_no",
            F.get(index_lookup, bucket_index(F.col("segment"), segment_ids[1:])),
        )

    return _union(read_group(*group) for group in scan_groups)


def _doc_id_offsets(indexes: Sequence[StoredIndex]) -> list[int]:
    """Compute an offset for each index so that its doc ids start right after those of the preceding indexes."""
    offsets, next_id = [], None
    for index in indexes:
        min_id, max_id = (
            index.table("documents").agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        offsets.append(0 if None in (min_id, next_id) else next_id - min_id)
        next_id = next_id if max_id is None else max_id + offsets[-1] + 1
    return offsets


def _align_schema(df: DataFrame, spec: IndexSpec, table: str) -> DataFrame:
    """Select and cast the schema's columns that exist in `df`; casting a struct renames its fields by position."""
    return df.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in spec.schema(table)
            if field.name in df.columns
        )
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
