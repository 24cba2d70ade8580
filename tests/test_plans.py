"""Compare every plan with its brute-force reference implementation."""

import pytest

from lexloom.operators.joins import BROADCAST_SETTING
from lexloom.plans.catalog import all_plans
from lexloom.plans.matching import match_same_sentence
from tests.brute.collection import Collection
from tests.odd_tables import (
    make_high_hit_count_tables,
    make_edge_case_tables,
    write_tables,
)
from tests.support import run_plans_concurrently, selected_names, settings, sorted_rows

PLANS = all_plans()

# Together, these plans cover every operator that has a separate strategy for large inputs.
REPRESENTATIVE_PLANS = (
    """assign_term_ids describe_scores expand_queries hit_counts index_document_shards
    index_leading_terms index_without_duplicates learn_score_weights lookup_meta lookup_postings match_empty_queries
    merge_indexes normalize_priors read_manifest relayout_index rerank_full_dependence search_boolean_modes
    search_federated search_iterated_feedback search_result_pages search_structured search_with_judged_feedback
    stem_by_language term_range tune_length_normalisation append_with_new_ids lookup_stored_index rerank_priors_by_id
    search_by_passage stream_unique_items""".split()
)

# The results of these plans depend on which steps run before and after the top-1000 cutoff.
TOP_K_PLANS = """batch_search_run describe_scores filter_results hit_counts rerank_full_dependence rerank_learned_weights
    rerank_priors_by_id rerank_sequential_dependence rerank_static_prior search_bm25 search_boolean_modes
    search_by_passage search_entities search_result_pages search_structured search_with_user_stages""".split()

SAMPLE_TABLE_PLANS = """append_with_new_ids index_without_duplicates lookup_stored_index match_same_sentence
    rerank_priors_by_id search_iterated_feedback search_structured stream_unique_items""".split()

STOPWORD_PLANS = "analyze_custom_chain batch_search_run index_leading_terms prepare_clauses search_structured".split()

LARGE_SCALE_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
}


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return run_plans_concurrently(
        spark, odd_dir, PLANS, selected_names(request, "test_odd_rows")
    )


@pytest.fixture(scope="module")
def as_if_large(request, spark, odd_dir):
    with settings(spark, LARGE_SCALE_CONF):
        return run_plans_concurrently(
            spark,
            odd_dir,
            PLANS,
            selected_names(request, "test_nothing_fits_a_broadcast"),
        )


@pytest.fixture(scope="module")
def queries_only_dir(spark, tmp_path_factory):
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name in ("topics", "query_clauses", "judgments")
    }
    return write_tables(tmp_path_factory.mktemp("queries-only"), tables)


@pytest.fixture(scope="module")
def without_documents(request, spark, queries_only_dir):
    return run_plans_concurrently(
        spark, queries_only_dir, PLANS, selected_names(request, "test_no_documents")
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_root):
    data_dir = str(data_root / "sf0.01")
    return Collection(data_dir), run_plans_concurrently(
        spark, data_dir, PLANS, selected_names(request, "test_sample_tables")
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crowded"), make_high_hit_count_tables()
    )


@pytest.fixture(scope="module")
def crowded(crowded_dir):
    return Collection(crowded_dir)


@pytest.fixture(scope="module")
def with_many_matches(request, spark, crowded_dir):
    return run_plans_concurrently(
        spark,
        crowded_dir,
        PLANS,
        selected_names(request, "test_more_matches_than_the_cut"),
    )


def test_high_hit_count_topics_have_ties_at_top_k_cutoff(crowded):
    for scores in crowded.bm25.values():
        scores_desc = sorted(scores.values(), reverse=True)
        assert scores_desc[0] > scores_desc[999] == scores_desc[1000] > scores_desc[-1]


@pytest.fixture(scope="module")
def with_a_stop_table(request, spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("lexloom.sources.lists.MAX_COMPILED_STOP_WORDS", 1)
        return run_plans_concurrently(
            spark,
            odd_dir,
            PLANS,
            selected_names(request, "test_stop_lists_too_long_to_compile"),
        )


def test_match_same_sentence_searches_all_valid_items(spark, tmp_path):
    def make_content(text, tagger=None):
        sentences = [
            {"tokens": [{"token": word} for word in sentence.split()]}
            for sentence in text.split("/")
        ]
        return {
            "clean_visible": "unread" if tagger else text,
            "sentences": tagger and {tagger: sentences},
        }

    items = [
        {
            "body": make_content("nothing"),
            "other_content": {"title": make_content("Fig Café", "serif")},
        },
        {"body": make_content("café and fig / fig or café", "lingpipecounter")},
        {"body": make_content("No café. A fig in the café!")},
        {"body": make_content("fig / café", "serif")},
        {
            "body": make_content("A fig in the caf. Café."),
            "other_content": {"title": make_content("café")},
        },
    ]
    tables = {
        "stream_items": [
            item | {"item_no": i, "doc_id": "d"} for i, item in enumerate(items)
        ],
        "topics": [{"qid": "q", "query_text": "CAFÉ fig"}],
    }
    matches = match_same_sentence(spark, write_tables(tmp_path, tables))
    assert sorted_rows(matches) == [("q", 0, 1), ("q", 1, 2), ("q", 2, 1)]
