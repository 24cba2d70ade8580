"""Tests for queries whose terms match a large fraction of each document."""

from lexloom.index import transient
from lexloom.index.model import IndexSpec
from lexloom.jobs.indexing import tokenize_table
from lexloom.models.classic import bm25
from lexloom.operators import search
from lexloom.operators.long_queries import score_top_k_candidates
from tests.support import (
    FRUIT_SPEC,
    collect_index_contents,
    make_fruit_docs,
    physical_plan,
    make_queries,
)


def test_large_term_set_builds_same_index_without_aggregation(spark, monkeypatch):
    plans = []
    materialize = transient.materialize_with_totals

    def materialize_spy(df, *totals):
        plans.append(physical_plan(df))
        return materialize(df, *totals)

    monkeypatch.setattr(transient, "materialize_with_totals", materialize_spy)
    spec = IndexSpec(fields=FRUIT_SPEC.fields, positions=FRUIT_SPEC.positions)
    documents = tokenize_table(make_fruit_docs(spark), spec)
    few_terms = make_queries(spark, "apple date kiwi").select("term")
    many_terms = few_terms.union(spark.range(3000).selectExpr("string(id)"))
    expected, actual = (
        collect_index_contents(transient.index_for_terms(documents, spec, terms))
        for terms in (few_terms, many_terms)
    )
    assert expected == actual
    assert "Aggregate" not in plans[-1]


def test_scoring_partitions_scale_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(search, "_PAIRS_PER_TASK", (1, 50))
    documents = spark.range(300).selectExpr(
        "id AS doc_id", "array('fig', 'kiwi') AS tokens"
    )
    index = transient.transient_index(documents, IndexSpec())
    scores = score_top_k_candidates(
        index, make_queries(spark, "fig", "fig kiwi"), bm25, 300
    )
    assert (scores.count(), scores.rdd.getNumPartitions()) == (600, 12)
