"""Tests for building, reopening and updating stored indexes, including crash recovery."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexloom.functions.tokens import pattern_tokens
from lexloom.index import combine, partitioned, restructure
from lexloom.index.build import build_index
from lexloom.index.inversion import invert
from lexloom.index.model import CollectionStats, IndexSpec
from lexloom.index.store import Segment, StoredIndex, open_index
from lexloom.jobs.indexing import append_table, index_table, tokenize_table
from lexloom.operators.analysis import Analyzer, Plugin, english
from lexloom.operators.queries import prepare_queries
from lexloom.operators.search import search
from lexloom.operators.vocabulary import look_up_terms, terms_in_ranges
from lexloom.runtime.commits import CommitLog
from tests.support import (
    FRUIT,
    FRUIT_SPEC,
    collect_index_contents,
    make_fruit_docs,
    sorted_rows,
    make_topics,
)


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    return index_table(
        make_fruit_docs(spark), str(tmp_path_factory.mktemp("whole")), FRUIT_SPEC
    )


@pytest.fixture(scope="module")
def expected(whole):
    return collect_index_contents(whole.open())


@pytest.fixture
def in_three_segments(spark, folder):
    documents = tokenize_table(make_fruit_docs(spark), FRUIT_SPEC).withColumn(
        "segment", F.expr("10 + doc_id div 2")
    )
    return build_index(documents, FRUIT_SPEC, folder)


def run_without_commit(job):
    """Run a job, simulating a crash after it writes its data but before it commits the manifest."""

    def fail_commit(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", fail_commit)
        job()


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_open_index_restores_spec_stats_and_data(spark, whole):
    index = open_index(spark, whole.folder)
    assert index.spec == FRUIT_SPEC
    assert index.stats == CollectionStats(
        n_docs=6, n_empty=1, n_tokens=15, n_postings=14, field_tokens=[5, 10]
    )
    assert sorted_rows(index.lexicon.filter("term = 'apple'")) == [
        ("apple", 2, 3, (2, 1))
    ]
    apple_postings = sorted_rows(
        index.postings.filter("term = 'apple'"),
        "doc_id",
        "tf",
        "dl",
        "field_len",
        "positions",
    )
    assert apple_postings == [(0, 2, 4, (1, 3), [0, 2]), (2, 1, 2, (2, 0), [0])]


def test_build_does_not_overwrite_existing_index(spark, whole):
    documents = tokenize_table(make_fruit_docs(spark), FRUIT_SPEC)
    for build in (
        build_index,
        partitioned.write_pieces,
        partial(partitioned.shard_by_range, n_shards=2),
    ):
        with pytest.raises(FileExistsError):
            build(documents, FRUIT_SPEC, whole.folder)


def test_interrupted_build_is_unreadable_and_can_be_retried(spark, folder, expected):
    build = partial(index_table, make_fruit_docs(spark), folder, FRUIT_SPEC)
    run_without_commit(build)
    with pytest.raises(FileNotFoundError, match="no complete index"):
        open_index(spark, folder)
    assert collect_index_contents(build().open()) == expected
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("staged-*"))


def test_commit_log_rejects_commit_based_on_stale_version(spark, folder):
    log = CommitLog(spark, folder)
    for version in range(9):
        assert log.version() == version
        log.commit({"n": version + 1}, based_on=version)
    with pytest.raises(FileExistsError):
        log.commit({"n": -1}, based_on=8)
    assert log.read(log.version()) == {"n": 9}


def test_query_analysis_uses_plugin_recorded_in_index(spark, folder):
    initials = Plugin("initials", partial(pattern_tokens, pattern=r"\b\w"))
    index_table(
        make_fruit_docs(spark),
        folder,
        IndexSpec(Analyzer(initials)),
        text_columns=["title", "body"],
    )
    index = open_index(spark, folder, plugins=[initials])
    run = search(
        index, prepare_queries(make_topics(spark, "kumquat"), index.spec.analyzer)
    )
    assert sorted_rows(run, "doc_id") == [(3,)]


def test_append_assigns_doc_ids_and_is_idempotent(spark, folder, expected):
    index_table(make_fruit_docs(spark, FRUIT[:3]), folder, FRUIT_SPEC)
    batch = make_fruit_docs(
        spark, [(10 * i, *rest) for i, (_, *rest) in enumerate(FRUIT[3:])][::-1]
    )
    assert [append_table(batch, folder, "rest").version for _ in range(2)] == [2, 2]
    assert collect_index_contents(open_index(spark, folder)) == expected


def test_latest_segment_view_excludes_older_segment_files(in_three_segments):
    assert {
        Path(path).parent.name
        for path in in_three_segments.newest(1).open().postings.inputFiles()
    } == {"part=12"}


def test_inverting_direct_index_restores_postings(in_three_segments):
    index = restructure.add_direct_index(in_three_segments)
    postings = index.table("postings")
    assert sorted_rows(invert(index.table("direct")), *postings.columns) == sorted_rows(
        postings
    )
    assert index.table("direct").count() == len(FRUIT)
    with pytest.raises(FileExistsError, match="already has a direct index"):
        restructure.add_direct_index(index)


def test_add_direct_index_requires_postings(whole):
    documents_only_segment = Segment(
        whole.stats, {"documents": whole.folders_of("documents")}
    )
    with pytest.raises(FileNotFoundError, match="no postings"):
        restructure.add_direct_index(
            replace(whole, segments={0: documents_only_segment})
        )


def test_relayout_rewrites_files_and_preserves_content(spark, folder, expected):
    index = index_table(make_fruit_docs(spark), folder, FRUIT_SPEC)
    run_without_commit(partial(restructure.relayout_postings, index, 3, "gzip"))
    assert StoredIndex.load(spark, folder).folders_of("postings") == index.folders_of(
        "postings"
    )
    (postings_dir,) = restructure.relayout_postings(index, 3, "gzip").folders_of(
        "postings"
    )
    assert collect_index_contents(open_index(spark, folder)) == expected
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(folder, postings_dir).glob("range_no=[012]/*.parquet"))
    ]
    keys = [
        (row["term"], row["doc_id"])
        for file in files
        for row in file.read().to_pylist()
    ]
    assert keys == sorted(keys) and len(keys) == index.stats.n_postings
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "GZIP"
    }


def test_merged_and_federated_indexes_match_single_build(
    spark, tmp_path, folder, expected
):
    first = index_table(
        make_fruit_docs(spark, FRUIT[:2]), str(tmp_path / "first"), FRUIT_SPEC
    )
    renumbered = make_fruit_docs(
        spark, [(doc_id - 2, *rest) for doc_id, *rest in FRUIT[2:]]
    )
    renamed_fields_spec = replace(FRUIT_SPEC, fields=["head", "rest"])
    second = index_table(
        renumbered,
        str(tmp_path / "second"),
        renamed_fields_spec,
        text_columns=FRUIT_SPEC.fields,
    )
    mtimes_before = get_file_mtimes(first.folder) | get_file_mtimes(second.folder)
    assert (
        collect_index_contents(
            combine.federate_indexes([first, second], shift_ids=True)
        )
        == expected
    )
    assert (
        collect_index_contents(combine.merge_indexes([first, second], folder).open())
        == expected
    )
    assert (
        get_file_mtimes(first.folder) | get_file_mtimes(second.folder) == mtimes_before
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"fields": ["one"]}, "number of fields"),
        ({"meta": ["url"]}, "metadata keys"),
        ({"analyzer": english([])}, "analysis"),
    ],
)
def test_merge_rejects_incompatible_indexes(whole, folder, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        combine.merge_indexes(
            [whole, replace(whole, spec=replace(FRUIT_SPEC, **change))], folder
        )


def test_shards_open_independently_and_match_single_build_when_federated(
    spark, tmp_path, folder, expected
):
    build = partial(
        partitioned.shard_by_range,
        tokenize_table(make_fruit_docs(spark), FRUIT_SPEC),
        FRUIT_SPEC,
        folder,
        4,
    )
    run_without_commit(build)
    build()
    shards = partitioned.load_shards(spark, folder)
    assert {name: shard.stats.n_docs for name, shard in shards.items()} == {
        "0": 2,
        "1": 2,
        "2": 2,
    }
    assert (
        collect_index_contents(combine.federate_indexes(list(shards.values())))
        == expected
    )
    moved_shard_dir = Path(shards["1"].folder).rename(tmp_path / "elsewhere")
    assert sorted_rows(
        open_index(spark, str(moved_shard_dir)).postings.select("doc_id").distinct()
    ) == [(2,), (3,)]
    with pytest.raises(FileExistsError):
        build()


def test_finalized_partitions_match_single_build_and_support_term_lookup(
    spark, folder, expected
):
    spec = replace(FRUIT_SPEC, term_ids=True)
    partitioned.write_pieces(tokenize_table(make_fruit_docs(spark), spec), spec, folder)
    assert not StoredIndex.exists(spark, folder)
    index = partitioned.finalize_partitions(spark, folder)
    mtimes_before = get_file_mtimes(folder)
    assert (
        collect_index_contents(partitioned.finalize_partitions(spark, folder).open())
        == expected
    )
    assert get_file_mtimes(folder) == mtimes_before

    ids = spark.createDataFrame([(1,), (99,)], "term_id long")
    actual = look_up_terms(index.lexicon(), ids, by="term_id")
    assert sorted_rows(actual, "term_id", "term", "df") == [
        (1, "banana", 3),
        (99, None, 0),
    ]
    bounds = [
        ("banana", "date"),
        ("grapd", "grapf"),
        ("kiwi", "kiwi"),
        ("z", "a"),
        (None, "b"),
    ]
    actual = terms_in_ranges(
        index.lexicon(), spark.createDataFrame(bounds, "low string, high string")
    )
    assert sorted_rows(actual, "low", "term") == [
        ("banana", "banana"),
        ("banana", "cherry"),
        ("grapd", "grape"),
    ]


@pytest.mark.parametrize(
    "settings",
    [{"fields": ["a", "A"]}, {"meta": ["score"]}, {"fields": map(str, range(32))}],
)
def test_index_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        IndexSpec(**settings)
