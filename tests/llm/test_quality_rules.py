"""Test text statistics, quantile sketches and the quality thresholds fitted from them."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from lexloom.llm.quality_rules import (
    fit_thresholds,
    apply_quality_rules,
    filter_by_quality_rules,
    compute_text_stats,
    sketch_signals,
)
from lexloom.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.llm import brute
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    fuzz_texts,
)
from tests.support import local_table, physical_plan, settings, sorted_rows


def make_code_text(rng):
    return " ".join(
        word + rng.choice(["", "*", "<>"]) for word in prose(rng, 200).split()
    )


def make_long_word_text(rng):
    return " ".join(word * 3 for word in prose(rng, 200).split())


@pytest.fixture(scope="module")
def mixed(spark):
    """Build three groups of typical documents, plus outliers (doc_id >= 1000) that are atypical for their group."""
    rng = random.Random(1)
    rows = [(prose(rng, 200), "aa", "web") for _ in range(300)] + [
        (make_code_text(rng), "aa", "code") for _ in range(40)
    ]
    rows += [(make_long_word_text(rng), None, None) for _ in range(40)] + [
        (make_long_word_text(rng), None, "tiny source")
    ]
    boilerplate_text = "\n".join(
        prose(rng, 20).replace("\n", "") + "\nmenu\nhome" for _ in range(10)
    )
    outliers = [
        make_code_text(rng),
        make_long_word_text(rng),
        boilerplate_text,
        prose(rng, 110) + " spam" * 90,
    ]
    outliers = [(text, "aa", "web") for text in outliers] + [
        (make_long_word_text(rng), "tiny language", "web")
    ]
    return documents(
        spark,
        [
            (doc_id, *row)
            for doc_id, row in [*enumerate(rows), *enumerate(outliers, 1000)]
        ],
    )


def test_text_stats_match_brute_force(spark):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + fuzz_texts(5, 100)
    texts += [
        "".join(
            rng.choices(["a ", "b ", "é|", "\n", " \n", "\r\n"], k=rng.randrange(200))
        )
        for _ in range(100)
    ]
    texts += [
        " ".join(map(str, range(n_distinct))) + " x" * n_repeats
        for n_distinct in (24, 25)
        for n_repeats in (25, 26)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_ordered(
        compute_text_stats(documents(spark, enumerate(texts))), *columns
    ) == list(map(brute.rule_counts, texts))


def test_quantiles_are_within_relative_error_and_merge_is_lossless(spark):
    rng = random.Random(3)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)]
    df = local_table(
        spark,
        [("all", rng.randrange(7), v) for v in [*values, None]],
        "g string, part int, v double",
    )
    merged_df = merge_sketches(build_sketches(df, ["g", "part"], "v"), ["g"])
    assert sorted_rows(merged_df) == sorted_rows(build_sketches(df, ["g"], "v"))
    probabilities = {"a": 0.05, "b": 0.25, "c": 0.5, "d": 1.0}
    exact_quantiles = [
        sorted(values)[math.ceil(probability * 3000) - 1]
        for probability in probabilities.values()
    ]
    assert list(
        sketch_quantiles(merged_df, ["g"], probabilities).first()[1:]
    ) == approx([3000, *exact_quantiles], rel=RELATIVE_ERROR)


def test_thresholds_are_per_group_and_small_groups_fall_back_to_parent(mixed):
    stats_df = compute_text_stats(mixed)
    rejected_df = apply_quality_rules(
        stats_df, fit_thresholds(sketch_signals(stats_df))
    ).filter("not kept")
    rules = [
        "symbols",
        "word_length",
        "duplicate_lines",
        "repeated_words",
        "word_length",
    ]
    assert collect_ordered(rejected_df, "doc_id", "failed_rules") == [
        (doc_id, [rule]) for doc_id, rule in enumerate(rules, 1000)
    ]


def test_thresholds_from_combined_sketches_match_full_corpus(mixed):
    stats_df = compute_text_stats(mixed)
    is_even = F.col("doc_id") % 2 == 0
    combined_df = sketch_signals(stats_df.filter(is_even)).union(
        sketch_signals(stats_df.filter(~is_even))
    )
    assert sorted_rows(fit_thresholds(combined_df)) == sorted_rows(
        fit_thresholds(sketch_signals(stats_df))
    )


@pytest.mark.parametrize("changes", [{}, LARGE_SCALE_CONF])
def test_filter_returns_same_rows_with_and_without_broadcast(spark, mixed, changes):
    with settings(spark, changes):
        filtered_df = filter_by_quality_rules(
            mixed.union(documents(spark, [(2000, "too short"), (2001, None)]))
        )
        assert collect_ordered(filtered_df, *mixed.columns) == collect_ordered(
            mixed.filter("doc_id < 1000"), *mixed.columns
        )


def test_filter_evaluates_text_stats_udf_once(mixed):
    assert physical_plan(filter_by_quality_rules(mixed)).count("ArrowEvalPython") == 1
