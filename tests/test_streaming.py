"""Tests that streaming matches batch results regardless of micro-batch boundaries, restarts and redelivery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from lexloom.models.classic import bm25
from lexloom.operators.analysis import tokenize_columns
from lexloom.plans import inputs
from lexloom.runtime.commits import CommitLog
from lexloom.streaming import ingest, lexicon
from lexloom.streaming.batches import read_parquet_stream
from lexloom.streaming.tables import BatchTable, sum_by_keys
from tests.odd_tables import write_table
from tests.support import sorted_rows


def run_with_crash_and_restart(
    start_query, write_batch, rows, crash_at_commit, is_committed=True
):
    """Stream rows in three batches, crashing just before or after a commit so Spark replays that batch on restart."""
    original_commit, calls = CommitLog.commit, []

    def commit_with_crash(log, record, based_on):
        calls.append(log)
        if len(calls) < crash_at_commit:
            return original_commit(log, record, based_on)
        if is_committed:
            original_commit(log, record, based_on)
        raise InterruptedError

    write_batch(0, rows[0::3])
    write_batch(1, rows[1::3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(CommitLog, "commit", commit_with_crash)
        start_query().awaitTermination()
    write_batch(2, rows[2::3])
    start_query().awaitTermination()


class Inbox:
    """Streaming source directory for one input table, read one file per micro-batch."""

    def __init__(self, spark, tmp_path, name):
        self._spark = spark
        self._folder = tmp_path / "inbox"
        self._name = name

    def deliver(self, batch_no, rows):
        write_table(self._folder / f"{batch_no}.parquet", self._name, rows)

    def stream(self):
        return read_parquet_stream(
            self._spark,
            str(self._folder),
            inputs.SCHEMAS[self._name],
            files_per_batch=1,
        )

    def tokenized(self):
        return tokenize_columns(
            self.stream(), inputs.ARTICLE_FIELDS, inputs.PLAIN_ANALYZER
        )


@pytest.fixture
def articles(spark, tmp_path):
    return Inbox(spark, tmp_path, "articles")


def test_stream_deduplication_keeps_lowest_item_no_without_rewriting_files(
    spark, tmp_path, folder
):
    source = Inbox(spark, tmp_path, "stream_items")
    file_snapshots = []
    for batch_no, batch in enumerate(
        [{"a": 9, "b": 5}, {"a": 7, "b": 6}, {"a": 2}, {"a": 7, "b": 5}]
    ):
        items = [
            {"item_no": item_no, "doc_id": docno, "body": {"clean_visible": "x"}}
            for docno, item_no in batch.items()
        ]
        source.deliver(batch_no, items * 2)
        ingest.deduplicate_item_stream(source.stream(), folder).awaitTermination()
        file_snapshots.append(set(BatchTable(spark, folder).read().inputFiles()))
    assert sorted_rows(
        ingest.read_unique_documents(spark, folder), "docno", "item_no"
    ) == [("a", 2), ("b", 5)]
    assert (
        file_snapshots[0] < file_snapshots[-1]
        and BatchTable(spark, folder).read().count() == 4
    )


def test_batch_table_compacts_and_ignores_replayed_batches(spark, folder):
    table = BatchTable(spark, folder, sum_by_keys(["key"]), fan_in=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    batch_df = spark.range(2).selectExpr("id AS key", "1L AS amount")
    assert [table.add(batch_df, batch_no) for batch_no in (0, 1, 1, 2)] == [
        True,
        True,
        False,
        True,
    ]
    assert sorted_rows(table.read()) == [(0, 3), (1, 3)]
    assert all("/batch-2-" in path for path in table.read().inputFiles())


def test_compaction_limits_directory_count_after_many_appends(spark, folder):
    table = BatchTable(spark, folder)
    for batch_no in range(50):
        table.add(spark.range(batch_no, batch_no + 1, numPartitions=1), batch_no)
    assert sorted_rows(table.read()) == [(i,) for i in range(50)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 8
