"""Tests for ranking against hand-computed scores and for search options not covered by any plan."""

from dataclasses import replace
from functools import partial
from math import lgamma, log, log2
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pytest import approx

from lexloom.functions.numeric import log2_factorial
from lexloom.jobs import retrieval
from lexloom.jobs.indexing import index_table
from lexloom.models import MODELS
from lexloom.models.dfr import AFTER_EFFECTS, BASIC_MODELS, NORMALISATIONS
from lexloom.models.expansion import ExpansionModel
from lexloom.models.proximity import mrf_proximity
from lexloom.operators.clauses import analyze_clauses
from lexloom.operators.feedback import Expansion, expand
from lexloom.operators.priors import add_prior, with_priors_by_id
from lexloom.operators.proximity import rerank_by_dependence
from lexloom.operators.search import boolean_search, compare_models, search
from lexloom.operators.structured import structured_search
from lexloom.plans.inputs import SCHEMAS
from tests.support import (
    FRUIT_SPEC,
    make_fruit_docs,
    physical_plan,
    make_queries,
    sorted_rows,
    make_topics,
)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return index_table(
        make_fruit_docs(spark),
        str(tmp_path_factory.mktemp("fruit")),
        replace(FRUIT_SPEC, direct=True),
    ).open()


def collect_scores(run):
    return {row.doc_id: row.score for row in run.collect()}


def read_output_lines(folder):
    return [
        line
        for path in sorted(Path(folder).glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def make_clauses(spark, index, *clauses):
    rows = [
        {"clause_id": i, "qid": "q", "kind": "term", "occur": "should"} | clause
        for i, clause in enumerate(clauses)
    ]
    return analyze_clauses(
        spark.createDataFrame(rows, SCHEMAS["query_clauses"]), index.spec.analyzer
    )


def test_scores_match_hand_computed_values(spark, index):
    expected = {
        "bm25": (0.453474, 0.419800),
        "tf_idf": (1.283422, 1.188119),
        "pl2": (0.979388, 0.878958),
        "dph": (0.330800, 0.268460),
        "dirichlet_lm": (0.003453, 0.001729),
    }
    runs = compare_models(
        index, make_queries(spark, "apple"), {name: MODELS[name] for name in expected}
    )
    actual = sorted_rows(runs, "model", "rank", "doc_id", F.round("score", 6))
    assert actual == [
        (name, rank, 2 * rank, expected[name][rank])
        for name in sorted(expected)
        for rank in (0, 1)
    ]


def test_search_retains_documents_with_zero_or_undefined_scores(spark, index):
    ties = search(index, make_queries(spark, "banana"), MODELS["bm25"], k=None)
    assert sorted_rows(ties, "rank", "doc_id", "score") == [
        (0, 0, 0.0),
        (1, 1, 0.0),
        (2, 3, 0.0),
    ]
    assert (
        collect_scores(search(index, make_queries(spark, "fig"), MODELS["dph"]))[4] == 0
    )
    assert collect_scores(
        search(index, make_queries(spark, "kiwi"), lambda stats: F.sqrt(-stats.tf))
    ) == {3: 0}


def test_dfr_combines_known_components_and_rejects_unknown_ones(spark, index):
    components = zip(
        [*BASIC_MODELS] * 2, [*AFTER_EFFECTS] * 3, reversed(NORMALISATIONS)
    )
    models = {
        f"{b}{a}{n}": partial(MODELS["dfr"], basic=b, after=a, norm=n, c=0.3)
        for b, a, n in components
    }
    runs = compare_models(index, make_queries(spark, "fig apple"), models)
    assert runs.filter(F.abs("score") < 100).count() == 4 * len(NORMALISATIONS)
    with pytest.raises(ValueError, match="unknown part"):
        search(index, make_queries(spark, "fig"), partial(MODELS["dfr"], basic="Q"))


def test_bm25f_applies_per_field_weights_and_normalisation(spark, index):
    model = partial(MODELS["bm25f"], weights={"title": 3}, c={"title": 0, "body": 0.5})
    weighted_tf = {0: 3 + 1 / (0.5 + 0.5 * 3 / (10 / 6)), 2: 3}
    expected = {
        doc_id: 2.2
        * weighted_tf[doc_id]
        / (1.2 + weighted_tf[doc_id])
        * log2(4.5 / 2.5)
        for doc_id in weighted_tf
    }
    assert collect_scores(search(index, make_queries(spark, "apple"), model)) == approx(
        expected
    )


def test_queries_can_override_term_statistics(spark, index):
    rows = [
        ("q", "kiwi", 1.0, 40, None),
        ("q", "apple", 1.0, None, None),
        ("q", "fig", 1.0, None, 7),
    ]
    queries = spark.createDataFrame(
        rows, "qid string, term string, q double, df long, cf long"
    )
    assert collect_scores(search(index, queries, lambda stats: stats.df)) == {
        0: 2,
        2: 2,
        3: 40,
    }
    assert collect_scores(
        search(index, queries, lambda stats: stats.df, skip_frequent=False)
    ) == {0: 2, 2: 2, 3: 42, 4: 2}


def test_before_and_after_hooks_run_in_order(spark, index):
    def make_reweight_hook(weight_fn):
        return lambda queries: queries.withColumn("q", weight_fn(F.col("q")))

    before = [make_reweight_hook(lambda q: q + 1), make_reweight_hook(lambda q: q * 10)]
    after = [
        lambda run: run.withColumn("prior", F.col("doc_id") + 1.0),
        partial(add_prior, weight=-2, top=1),
    ]
    run = search(
        index,
        make_queries(spark, "apple"),
        lambda stats: stats.q,
        before=before,
        after=after,
    )
    assert sorted_rows(run, "rank", "doc_id", "score") == [(0, 2, 20.0), (1, 0, 18.0)]


def test_fallback_drops_partial_matches_only_when_full_match_exists(spark, index):
    run = boolean_search(
        index,
        make_queries(spark, "apple date", "apple kiwi"),
        ["fallback"],
        MODELS["bm25"],
    )
    assert sorted_rows(run, "qid", "doc_id") == [
        ("apple date", 2),
        *(("apple kiwi", doc_id) for doc_id in (0, 2, 3)),
    ]


@pytest.mark.parametrize(
    ("clauses", "expected"),
    [
        (
            [
                {"terms": ["apple"], "occur": "must"},
                {"terms": ["date"], "occur": "must_not"},
            ],
            {0},
        ),
        ([{"terms": ["banana", "cherry"], "kind": "phrase"}], {1}),
        ([{"terms": ["banana", "cherry"], "kind": "near", "window_size": 2}], {1, 3}),
        ([{"terms": ["apple", "date"], "kind": "synonym"}], {0, 1, 2}),
        ([{"terms": ["cherry"], "field_name": "Title"}], {3}),
    ],
)
def test_structured_search_supports_field_models(spark, index, clauses, expected):
    assert (
        set(
            collect_scores(
                structured_search(
                    index, make_clauses(spark, index, *clauses), MODELS["pl2f"]
                )
            )
        )
        == expected
    )


def test_constraints_apply_before_top_k(spark, index):
    clauses = make_clauses(
        spark, index, {"terms": ["apple"]}, {"terms": ["kiwi"], "occur": "must"}
    )
    assert collect_scores(structured_search(index, clauses, MODELS["tf"], k=1)) == {
        3: 1
    }


def test_structured_search_scans_and_shuffles_postings_once(spark, index):
    clause_specs = [
        {"terms": ["banana", "cherry"], "kind": kind}
        for kind in ("term", "synonym", "phrase")
    ]
    clauses = make_clauses(
        spark, index, *clause_specs, {"terms": ["fig"], "occur": "must"}
    )
    plan = physical_plan(structured_search(index, clauses))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)


def test_priors_can_be_keyed_by_id_and_weighted(spark, index):
    priors = spark.createDataFrame(
        [(0, float("nan")), (2, 3.0), (5, 9.0)], "doc_id long, prior double"
    )
    run = add_prior(
        with_priors_by_id(
            search(index, make_queries(spark, "apple date"), MODELS["tf"]), priors
        ),
        weight=0.5,
    )
    assert sorted_rows(run, "rank", "doc_id", "score") == [
        (0, 2, 3.5),
        (1, 0, 2.0),
        (2, 1, 1.0),
    ]


def test_queries_fail_when_index_lacks_required_features(spark, index):
    minimal_index = replace(
        index, spec=replace(index.spec, fields=(), positions=None), direct=None
    )
    with pytest.raises(ValueError, match="positions"):
        structured_search(
            minimal_index,
            make_clauses(spark, index, {"terms": ["fig"], "kind": "phrase"}),
        )
    with pytest.raises(ValueError, match="fields"):
        structured_search(
            minimal_index,
            make_clauses(spark, index, {"terms": ["fig"], "field_name": "title"}),
        )
    with pytest.raises(ValueError, match="fields"):
        search(minimal_index, make_queries(spark, "fig"), MODELS["bm25f"])
    with pytest.raises(ValueError, match="direct index"):
        expand(
            minimal_index,
            make_queries(spark, "fig"),
            spark.createDataFrame([], "qid string, doc_id long"),
        )
    with pytest.raises(ValueError, match="metadata"):
        retrieval.search_pages(index, make_topics(spark, "fig"))


def test_dependence_reranking_applies_term_and_pair_weights(spark, index):
    queries = make_queries(spark, "banana banana cherry")
    run = search(index, queries, MODELS["tf"])
    options = {"width": 3, "term_weight": 0.5, "pair_weight": 4, "combine": "min"}
    reranked = rerank_by_dependence(
        index, queries, run, {"mrf": partial(mrf_proximity, mu=50)}, **options
    )
    cooccurrences_and_lengths = {0: (1, 4), 1: (1, 3), 3: (0, 5)}
    expected = {
        doc_id: 1 + 8 * (log2(1 + count * 15 / 6) + log2(50 / (dl + 50)))
        for doc_id, (count, dl) in cooccurrences_and_lengths.items()
    }
    assert collect_scores(reranked) == approx(expected)


def test_run_file_is_sorted_by_query_and_rank(spark, index, folder):
    retrieval.batch_search(
        index, make_topics(spark, "kiwi", "apple", "unknown"), folder, MODELS["tf"]
    )
    assert read_output_lines(folder) == [
        "apple 0 news-1 0 2.0",
        "apple 1 news-10 2 1.0",
        "kiwi 0 blog-1 3 1.0",
    ]


def test_feedback_search_accepts_custom_feedback_and_expansion_model(
    spark, index, folder
):
    feedback = spark.createDataFrame([("kiwi", 0)], "qid string, doc_id long")
    tf_expansion = Expansion(ExpansionModel(lambda sample: sample.x), n_terms=2)
    topics = make_topics(spark, "kiwi")
    retrieval.feedback_search(
        index,
        topics,
        folder,
        lambda stats: stats.q,
        k=1,
        expansion=tf_expansion,
        feedback=feedback,
    )
    assert read_output_lines(f"{folder}/queries") == [
        "kiwi apple^2.000000000 banana^1.000000000 kiwi^1.000000000"
    ]
    assert read_output_lines(f"{folder}/run") == ["kiwi 0 news-1 0 1.5"]


def test_log2_factorial(spark):
    values = [-0.999, -0.5, 0.0, 0.3, 1.0, 7.25, 170.0, 1e4, 1e12]
    input_df = spark.createDataFrame([(x,) for x in [-9.0, -1.0, *values]], "x double")
    result_df = input_df.select(log2_factorial(F.col("x")))
    expected = [approx(lgamma(x + 1) / log(2), rel=1e-13, abs=1e-10) for x in values]
    assert [value for (value,) in result_df.collect()] == [None, None, *expected]
