"""Tests that a Python worker counts tokens in bounded chunks to limit memory usage."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from lexloom.functions import term_vectors
from lexloom.runtime.session import ARROW_BATCH_SETTING
from lexloom.sources.rows import flat_map
from tests.brute.collection import Collection
from tests.odd_tables import write_tables
from tests.support import settings, sorted_rows


@pytest.fixture
def small_worker(spark, monkeypatch):
    """Use large Arrow batches and simulate an OOM when a multi-document chunk exceeds 200,000 tokens."""
    original_count = term_vectors._count

    def count_with_token_limit(terms, *args):
        if len(terms) > 1 and len(terms.flatten()) > 200_000:
            raise MemoryError("a full worker, made up for the test")
        return original_count(terms, *args)

    monkeypatch.setattr(term_vectors, "_count", count_with_token_limit)
    with settings(spark, {ARROW_BATCH_SETTING: "64m"}):
        yield


@pytest.fixture(scope="module")
def long_articles(spark, tmp_path_factory):
    articles = [
        {
            "doc_id": doc_id,
            "title": f"rare{doc_id % 9}",
            "body": ("fig kiwi " * 20 + f"w{doc_id}. ") * 200,
            "arrived_at": datetime(2021, 3, 8, doc_id % 3, tzinfo=UTC),
        }
        for doc_id in range(54)
    ]
    tables = {"articles": articles, "topics": [{"qid": "q", "query_text": "rare1"}]}
    data_dir = write_tables(tmp_path_factory.mktemp("long"), tables)
    return data_dir, Collection(data_dir)


def test_document_exceeding_chunk_size_is_fully_counted(spark, small_worker):
    doc_lengths = [0, 150_000, 150_000, 250_000, 0, 3]
    tokens = F.array_repeat(F.lit("a"), F.lit(doc_lengths)[F.col("id")])
    counts_df = spark.range(len(doc_lengths), numPartitions=1).select(
        "id", term_vectors.count_terms(tokens)["dl"]
    )
    assert sorted_rows(counts_df) == list(enumerate(doc_lengths))


def test_flat_map_uses_small_arrow_batches_unless_configured(spark):
    df = spark.range(1)
    with settings(spark, {ARROW_BATCH_SETTING: "64m"}):
        flat_map(df, lambda row: [row], df.schema)
        assert spark.conf.get(ARROW_BATCH_SETTING) == "64m"
        spark.conf.unset(ARROW_BATCH_SETTING)
        flat_map(df, lambda row: [row], df.schema)
        assert int(spark.conf.get(ARROW_BATCH_SETTING)) <= 2 << 20
