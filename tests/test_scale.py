"""Tests for data skew, large groups and physical plan structure."""

import random
from bisect import bisect_right
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lexloom.functions.ranges import bucket_index
from lexloom.functions.term_vectors import Positions
from lexloom.index.build import build_index
from lexloom.index.model import IndexSpec
from lexloom.index.transient import transient_index
from lexloom.jobs.indexing import index_table, tokenize_table
from lexloom.models.classic import bm25
from lexloom.operators import matching, pruning
from lexloom.operators.bloom import CAPACITY, BloomFilter
from lexloom.operators.feedback import feedback_terms
from lexloom.operators.joins import BROADCAST_SETTING, Lookup
from lexloom.operators.long_queries import score_top_k_candidates, search_long_queries
from lexloom.operators.metadata import renumber
from lexloom.operators.ordering import (
    number_rows,
    number_rows_within_groups,
    running_total,
    top_k,
)
from lexloom.operators.queries import prepare_queries
from lexloom.operators.search import score_documents, search
from lexloom.plans.matching import match_all_terms, match_phrases, search_structured
from lexloom.runtime.scratch import materialize_as_table, new_folder, shared_folder
from lexloom.sources.items import deduplicate_items
from tests.brute.verify import assert_same_rows
from tests.support import (
    FRUIT_SCHEMA,
    FRUIT_SPEC,
    make_fruit_docs,
    local_table,
    physical_plan,
    make_queries,
    settings,
    sorted_rows,
)

WIDE_SHUFFLE_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
N_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 > 0, F.col("id") % 997)
    return spark.range(N_ROWS, numPartitions=4).select(
        F.col("id").alias("doc_id"), key.alias("key")
    )


def max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    names = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (-1, "d"), (None, "e")], "key long, name string"
    )
    with settings(spark, WIDE_SHUFFLE_CONF):
        salted = Lookup(names).join(skewed, ["key"], how)
        unsalted = skewed.join(names, "key", how)
        assert salted.columns == unsalted.columns
        assert sorted(salted.collect(), key=str) == sorted(unsalted.collect(), key=str)


def test_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, WIDE_SHUFFLE_CONF):
        joined = Lookup(spark.range(997).toDF("key")).join(skewed, ["key"])
        assert max_partition_size(joined) < N_ROWS / 5


def test_broadcast_eligibility_depends_on_measured_size(spark):
    with settings(spark, {BROADCAST_SETTING: "10000"}):
        assert Lookup(spark.range(10).withColumn("text", F.lit("x"))).is_small
        assert not Lookup(
            spark.range(10).withColumn("words", F.array(F.lit("x" * 2000)))
        ).is_small
        assert not Lookup(spark.range(5000)).is_small
        assert (
            Lookup(spark.range(5000)).reduced(lambda df: df.filter("id < 10")).is_small
        )


def test_pruning_preserves_keys_with_special_characters(spark):
    keys = ["it's", "a\\", "${x}", "é", "", "%"]
    terms = spark.createDataFrame([(key,) for key in [*keys, "other"]], "term string")
    assert sorted_rows(
        Lookup(terms.filter("term != 'other'")).prune(terms, "term")
    ) == [(key,) for key in sorted(keys)]


def test_row_numbers_and_running_totals_span_range_partitions(spark):
    values = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value long")
    descending = sorted(values, reverse=True)
    with settings(spark, WIDE_SHUFFLE_CONF):
        assert sorted_rows(
            number_rows(df, [F.desc("value")], "n"), "n", "value"
        ) == list(enumerate(descending))
        totals = running_total(df, [F.desc("value")], "value", "before")
        assert sorted_rows(totals, "before", "value") == list(
            zip(accumulate(descending, initial=0), descending)
        )


def test_renumber_broadcasts_ranges_when_ids_exceed_broadcast_threshold(spark):
    ids = [-(2**63), *range(-3000, 3000, 2), 2**63 - 1]
    documents = local_table(spark, [(doc_id,) for doc_id in [7, *ids]], "doc_id long")
    with settings(
        spark, {BROADCAST_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        numbered = renumber(documents, documents.filter("doc_id != 7"), first=5)
        assert "Exchange hashpartitioning" not in physical_plan(numbered)
    assert sorted_rows(numbered, "doc_id", "source_id") == list(enumerate(ids, 5))


def test_row_numbering_distributes_skewed_group_across_partitions(spark, skewed):
    with settings(spark, WIDE_SHUFFLE_CONF):
        hot_key_df = number_rows_within_groups(
            skewed.dropna(), ["key"], ["doc_id"], "n"
        ).filter("key = 0 and doc_id % 2 = 0")
        row_numbers = [
            row_number for _, row_number in sorted_rows(hot_key_df, "doc_id", "n")
        ]
        assert row_numbers[0] == 0 and row_numbers == sorted(set(row_numbers))
        assert max_partition_size(hot_key_df) < N_ROWS / 5


@pytest.mark.parametrize(("k", "partitions"), [(3, "3"), (1500, "3"), (1000, "5000")])
def test_top_k_is_exact_across_limits_and_partition_counts(
    spark, skewed, k, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        top_k_df = top_k(
            skewed.filter("doc_id % 2 = 0"), ["key"], [F.desc("doc_id")], k, "doc_id"
        )
    assert sorted_rows(top_k_df, "rank", "doc_id") == [
        (rank, N_ROWS - 2 - 2 * rank) for rank in range(k)
    ]


def test_search_plan_prunes_scan_avoids_python_and_limits_before_shuffle(spark, folder):
    index = index_table(make_fruit_docs(spark), folder, FRUIT_SPEC).open()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(search(index, make_queries(spark, "apple fig")))
    assert "In(term, [apple,fig])" in plan
    assert "ReadSchema: struct<term:string,tf:bigint,doc_id:bigint,dl:bigint>" in plan
    assert "row_number(), 1000, Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.fixture(scope="module")
def finely_stored(spark, tmp_path_factory):
    """Build an index from unsorted documents, using small Parquet row groups and pages."""
    tokens_expr = (
        "transform(sequence(1, 5), i -> concat('t', hash(id, i) % 1500)) AS tokens"
    )
    documents = (
        spark.range(40_000)
        .repartition(4)
        .selectExpr("id AS doc_id", "hex(id) AS docno", tokens_expr)
    )
    spec = IndexSpec(positions=Positions(), meta=["docno"], direct=True)
    with settings(spark, {"parquet.block.size": "20000", "parquet.page.size": "1000"}):
        return build_index(documents, spec, str(tmp_path_factory.mktemp("fine"))).open()


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("threshold", "n_rows"), [("10", 12), ("500", 12), ("500", 20_000)]
)
def test_predicate_pushdown_skips_most_unmatched_postings(
    spark, finely_stored, threshold, n_rows
):
    with settings(spark, {"spark.sql.parquet.pushdown.inFilterThreshold": threshold}):
        term_lookup = Lookup(
            spark.range(n_rows).select(
                F.concat(F.lit("t"), F.col("id") % 12 * 125).alias("term")
            )
        )
        pruned = term_lookup.prune(finely_stored.postings, "term")
        assert count_scanned_rows(pruned) < finely_stored.stats.n_postings / 3
        assert sorted_rows(pruned) == sorted_rows(
            term_lookup.join(finely_stored.postings, ["term"], "left_semi")
        )


def test_feedback_prunes_term_vector_scan_by_doc_id(spark, finely_stored, monkeypatch):
    scans, original_prune = {}, Lookup.prune

    def spy_prune(lookup, df, key):
        scans[key] = original_prune(lookup, df, key)
        return scans[key]

    monkeypatch.setattr(Lookup, "prune", spy_prune)
    feedback_docs = local_table(
        spark,
        [("t7", doc_id) for doc_id in (5, 17_000, 39_000)],
        "qid string, doc_id long",
    )
    terms = feedback_terms(finely_stored, make_queries(spark, "t7"), feedback_docs)
    assert sum(row.x for row in terms.collect()) == 15
    assert 3 <= count_scanned_rows(scans["doc_id"]) < finely_stored.stats.n_docs / 20


def test_materialized_table_supports_predicate_pushdown(spark):
    df = materialize_as_table(
        spark.range(200_000).selectExpr("id", "if(id < 199990, 1, null) AS finished")
    )
    assert df.count() == 200_000
    assert 10 <= count_scanned_rows(df.filter("finished IS NULL")) <= 20_000


def test_pruning_skips_most_documents_when_keys_exceed_in_list_and_broadcast_limits(
    spark, finely_stored
):
    with settings(spark, {BROADCAST_SETTING: "0"}):
        hits = Lookup(spark.range(40_000).filter("id % 10000 < 2600").toDF("doc_id"))
    pruned = hits.prune(finely_stored.documents, "doc_id")
    assert hits.n_rows <= count_scanned_rows(pruned) < finely_stored.stats.n_docs / 3
    assert pruned.join(hits.table, "doc_id").count() == hits.n_rows


@pytest.mark.parametrize(
    ("data_type", "keys"),
    [
        ("long", [-(2**63), 2**63 - 1, *range(-300, 300, 2)]),
        ("string", ["", "'", "𝐀", *map(chr, range(40, 400))]),
    ],
)
def test_range_pruning_preserves_all_non_null_keys(spark, monkeypatch, data_type, keys):
    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", 5)
    df = local_table(spark, [(key,) for key in [*keys, None]], f"key {data_type}")
    assert Lookup(df).prune(df, "key").count() == len(keys)


def test_bucket_index_matches_bisect_with_many_bounds(spark):
    bounds = sorted(f"{number}é" for number in range(500))
    values = local_table(
        spark, [(value,) for value in ["", "z", "33", *bounds]], "value string"
    )
    actual = values.withColumn("number", bucket_index(F.col("value"), bounds)).collect()
    assert all(bucket == bisect_right(bounds, value) for value, bucket in actual)


@pytest.mark.parametrize("changes", [{}, WIDE_SHUFFLE_CONF])
def test_conjunction_prefilters_frequent_term_postings_by_rare_term(
    spark, monkeypatch, changes
):
    monkeypatch.setattr(matching, "MIN_DOCUMENTS_TO_NARROW", 0)
    monkeypatch.setattr(matching, "CAPACITY", 10)
    tokens_expr = (
        "array('of', if(id < 3, 'rare', if(id < 15, 'fairly', 'other'))) AS tokens"
    )
    index = transient_index(
        spark.range(100).selectExpr("id AS doc_id", tokens_expr), IndexSpec()
    )
    query_terms = [
        (word, term)
        for word in ("rare", "fairly", "other", "unknown")
        for term in ("of", word)
    ]
    with settings(spark, changes):
        postings = matching.conjunction_postings(
            index, local_table(spark, query_terms, "qid string, term string"), "qid"
        )
        assert dict(postings.groupBy("qid").count().collect()) == {
            "rare": 6,
            "fairly": 112,
            "other": 185,
        }


def test_long_query_search_matches_standard_search_with_fewer_candidates_and_no_match_shuffle(
    spark,
):
    zipf_tokens_expr = "transform(sequence(1, 60), i -> string(int(pow(5000, pmod(hash(id, i), 10000) / 10000)))) AS tokens"
    documents = spark.range(5000).selectExpr("id AS doc_id", zipf_tokens_expr)
    index = transient_index(documents, IndexSpec())
    passages = documents.filter("doc_id < 5").selectExpr(
        "doc_id AS qid", "array_join(tokens, ' ') AS query_text"
    )
    queries = prepare_queries(passages, index.spec.analyzer)
    assert_same_rows(
        *(
            search_fn(index, queries, bm25, 10).collect()
            for search_fn in (search_long_queries, search)
        )
    )
    candidates = score_top_k_candidates(index, queries, bm25, 10)
    assert (
        candidates.count()
        < score_documents(index, queries, {"score": bm25}).count() / 4
    )
    assert "Exchange hashpartitioning(qid" not in physical_plan(candidates)


def test_deduplication_shuffles_only_duplicate_candidates(spark):
    items = spark.range(5000).union(spark.range(0, 5000, 100)).toDF("item_no")
    unique_items, duplicate_candidates = BloomFilter(
        items.groupBy("item_no").count().filter("count > 1"), ["item_no"]
    ).split(items)
    assert (
        unique_items.count(),
        duplicate_candidates.count(),
        deduplicate_items(items).count(),
    ) == (4950, 100, 5000)
    assert (
        physical_plan(deduplicate_items(items)).count("Exchange hashpartitioning") == 1
    )


def test_task_retries_do_not_double_count_statistics(spark, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    documents = make_fruit_docs(spark).mapInArrow(fail_on_first_attempt, FRUIT_SCHEMA)
    stored_index = index_table(documents, folder, FRUIT_SPEC)
    assert (
        stored_index.stats.n_docs,
        stored_index.stats.n_tokens,
        stored_index.table("postings").count(),
    ) == (6, 15, 14)
    assert (
        transient_index(tokenize_table(documents, FRUIT_SPEC), FRUIT_SPEC).stats
        == stored_index.stats
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_folder(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
