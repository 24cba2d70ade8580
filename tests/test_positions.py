"""Tests for term vectors and positional matching on random and worst-case documents."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lexloom.functions import positions
from lexloom.functions.term_vectors import EXACT_POSITIONS, Positions, count_terms
from lexloom.index.model import IndexSpec
from lexloom.index.transient import index_for_terms, transient_index
from lexloom.jobs.indexing import tokenize_table
from lexloom.operators.analysis import english
from lexloom.operators.clauses import match_near, match_phrases
from lexloom.operators.joins import BROADCAST_SETTING
from lexloom.operators.structured import structured_search
from lexloom.plans import inputs
from tests.brute.searching import near_anchors, proximity_stats, phrase_starts
from tests.support import collect_index_contents, settings, sorted_rows

CLAUSE_SCHEMA = (
    "clause_id long, qid string, kind string, terms array<string>, window_size int"
)


def make_index(spark, documents, position_config):
    tokenized = spark.createDataFrame(
        enumerate(documents), "doc_id long, tokens array<string>"
    )
    return transient_index(tokenized, IndexSpec(positions=position_config))


@pytest.mark.parametrize(
    ("rule", "length", "expected"),
    [
        (Positions(), 6, {".": [1, 4], "a": [0, 3], "b": [2, 5]}),
        (Positions(limit=2), 6, {".": [1, 2], "a": [0, 2], "b": [2]}),
        (Positions(block_size=4), 6, {".": [0, 1], "a": [0], "b": [0, 1]}),
        (Positions(delimiters=["."]), 4, {"a": [0, 1], "b": [1, 2]}),
        (
            Positions(delimiters=["."], index_delimiters=True),
            6,
            {".": [0, 1], "a": [0, 1], "b": [1, 2]},
        ),
    ],
)
def test_count_terms_applies_position_config(spark, rule, length, expected):
    terms = ["a", None, ".", "b", "a", None, ".", "b"]
    documents = spark.createDataFrame(
        [([None],), (terms,), ([],), (terms,)], "terms array<string>"
    ).coalesce(1)
    term_counts = [
        counts
        for (counts,) in documents.select(
            count_terms(F.col("terms"), positions=rule)
        ).collect()
    ]
    assert [counts.dl for counts in term_counts] == [0, length] * 2
    assert [
        {entry.term: entry.positions for entry in counts.vector}
        for counts in term_counts
    ] == [{}, expected] * 2


def test_index_for_terms_is_subset_of_full_index(spark, odd_dir):
    spec = IndexSpec(
        english(["the", "of"]), ["title", "body"], Positions(block_size=2, limit=9)
    )
    documents = tokenize_table(inputs.table(spark, odd_dir, "articles"), spec)
    terms = spark.createDataFrame(
        [("appl",), ("kiwi",), ("kiwi",), ("absent",)], "term string"
    )
    partial_index = index_for_terms(documents, spec, terms)
    full_index = transient_index(documents, spec)
    columns = full_index.postings.columns
    assert sorted_rows(partial_index.postings, *columns) == sorted_rows(
        full_index.postings.join(terms, "term", "left_semi"), *columns
    )
    assert sorted_rows(partial_index.documents, "doc_id", "field_len") == sorted_rows(
        full_index.documents, "doc_id", "field_len"
    )
    assert (partial_index.stats.n_docs, partial_index.stats.field_tokens) == (
        full_index.stats.n_docs,
        full_index.stats.field_tokens,
    )
    with settings(spark, {BROADCAST_SETTING: "0"}):
        no_broadcast_index = index_for_terms(documents, spec, terms)
    assert collect_index_contents(no_broadcast_index) == collect_index_contents(
        partial_index
    )
    assert (
        no_broadcast_index.direct
        is partial_index.direct
        is partial_index.stats.n_postings
        is None
    )


@pytest.mark.parametrize("limit", [None, 6])
def test_clauses_match_brute_force_with_and_without_position_limit(spark, limit):
    rng = random.Random(2)
    documents = [rng.choices("abcxx", k=rng.randrange(14)) for _ in range(150)]
    clauses = [
        (
            clause_id,
            "q",
            rng.choice(["phrase", "near"]),
            rng.choices("abc", k=rng.randint(1, 4)),
            rng.randrange(8),
        )
        for clause_id in range(60)
    ]

    def find_match_positions(tokens, kind, terms, window):
        term_positions = [
            sorted(
                {min(i, limit or i) for i, token in enumerate(tokens) if token == term}
            )
            for term in terms
        ]
        return (
            phrase_starts(term_positions)
            if kind == "phrase"
            else near_anchors(term_positions, max(window, len(terms)))
        )

    index = make_index(spark, documents, Positions(limit=limit))
    clauses_df = spark.createDataFrame(clauses, CLAUSE_SCHEMA)
    phrase_matches = match_phrases(index, clauses_df.filter("kind = 'phrase'"))
    matches = phrase_matches.unionByName(
        match_near(index, clauses_df.filter("kind = 'near'")), allowMissingColumns=True
    )
    expected = [
        (clause[0], doc_id)
        for clause in clauses
        for doc_id, tokens in enumerate(documents)
        if find_match_positions(tokens, *clause[2:])
    ]
    assert sorted_rows(matches, "clause_id", "doc_id") == expected

    queries = clauses_df.drop("qid").selectExpr(
        "*", "clause_id qid", "'must' occur", "string(null) field_name", "1D weight"
    )
    index_scoring_all_terms = replace(
        index, stats=replace(index.stats, n_docs=index.stats.n_tokens)
    )
    assert (
        sorted_rows(
            structured_search(index_scoring_all_terms, queries), "qid", "doc_id"
        )
        == expected
    )


@pytest.mark.parametrize("width", [1, 2, 3, 30])
def test_proximity_stats_match_brute_force(spark, width):
    rng, rows = random.Random(width), []
    for _ in range(200):
        tokens = rng.sample(
            "ab" + "".join(rng.choices("abxx", k=(n_extra := rng.randrange(18)))),
            n_extra + 2,
        )
        rows.append(
            (
                [i for i, t in enumerate(tokens) if t == "a"],
                [i for i, t in enumerate(tokens) if t == "b"],
                n_extra + 2,
            )
        )
    a = F.col("a")
    b = F.col("b")
    length = F.col("length")
    stats = spark.createDataFrame(
        rows, "a array<int>, b array<int>, length long"
    ).select(
        positions.ordered_count(a, b, width, length),
        positions.window_count([a, b], width, length),
        positions.min_distance(a, b),
    )
    assert [tuple(row) for row in stats.collect()] == [
        proximity_stats(*row, width) for row in rows
    ]


def test_keyword_stuffed_document_is_matched_in_linear_time(spark):
    index = make_index(spark, [["a", "b"] * 150_000], EXACT_POSITIONS)
    clause = spark.createDataFrame(
        [(0, "q", "near", ["a", "b", "a"], 100_000)], CLAUSE_SCHEMA
    )
    assert sorted_rows(match_near(index, clause), "anchor_term", "n_matches") == [
        ("a", 150_000)
    ]
    assert sorted_rows(match_phrases(index, clause), F.size("starts")) == [(149_999,)]
