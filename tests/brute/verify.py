"""Validate a plan's output against its brute-force reference or its required bounds."""

import math
from collections import Counter
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from tests.brute import indexing, searching, text
from tests.brute.collection import rank_top_k


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""

    def non_float_sort_key(row):
        return [
            (value is None, value if value is not None else 0)
            for value in row
            if not isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _assert_ranges_ordered_and_balanced(rows, collection):
    assert_same_rows(
        [(term, *counts) for term, _, *counts in rows],
        indexing.relayout_index(collection),
    )
    ranges = [range_no for _, range_no, *_ in sorted(rows)]
    sizes = Counter()
    assert ranges == sorted(ranges) and set(ranges) <= set(range(26))
    for _, range_no, df, *_ in rows:
        sizes[range_no] += df
    assert all(
        size <= sizes.total() / 26 + max(row[2] for row in rows)
        for size in sizes.values()
    )


def _assert_estimates_close(rows, collection):
    exact = sorted(indexing.estimate_vocabulary_size(collection))
    assert_same_rows([row[:-1] for row in rows], [row[:-1] for row in exact])
    assert all(
        abs(row[-1] - exact_row[-1]) <= max(2, 0.05 * exact_row[-1])
        for row, exact_row in zip(sorted(rows), exact)
    )


def _assert_stems_partition_words(
    rows, collection, get_tokens=indexing.unicode_tokens, normalize_token=str
):
    """Require exact stems for English and languages without stemming rules.

    For the other languages, check that word and occurrence totals are preserved.
    """
    stemmed_langs = set("da de es fi fr hu it nl no pt ro ru sv tr".split())
    tokens = (
        (lang or "", normalize_token(t), d, t) for lang, d, t in get_tokens(collection)
    )
    expected = indexing.aggregate_term_stats(
        ((lang, text.stem(term) if lang == "en" else term), d, t)
        for lang, term, d, t in tokens
    )
    assert_same_rows(
        *(
            [row for row in side if row[0] not in stemmed_langs]
            for side in (rows, expected)
        )
    )
    for lang in stemmed_langs:
        (df, *totals), (unstemmed_df, *expected_totals) = (
            [sum(row[i] for row in side if row[0] == lang) for i in (2, 3, 4)]
            for side in (rows, expected)
        )
        assert totals == expected_totals and df <= unstemmed_df


def _objective_and_best_weights(collection):
    examples = list(searching.training_examples(collection))
    x = np.array([values for values, _ in examples]).reshape(-1, 4)
    y = np.array([label for _, label in examples], dtype=float)
    n = max(1, len(y))

    def objective(w):
        return (np.logaddexp(0, x @ w) - y * (x @ w)).sum() / n + 0.0005 * w @ w

    # Each step minimises a fixed quadratic upper bound of the objective.
    inverse_bound = np.linalg.inv(x.T @ x / (4 * n) + 0.001 * np.eye(4))
    best_weights = np.zeros(4)
    for _ in range(5000):
        best_weights -= inverse_bound @ (
            x.T @ ((1 + np.tanh(x @ best_weights / 2)) / 2 - y) / n
            + 0.001 * best_weights
        )
    return objective, best_weights, (len(y), int(y.sum()))


def _assert_weights_optimal(rows, collection):
    objective, best_weights, counts = _objective_and_best_weights(collection)
    learned_weights = {feature: weight for feature, weight, *_ in rows}
    assert len(rows) == 4 and {row[2:] for row in rows} == {counts}
    assert (
        objective(
            np.array(
                [learned_weights[name] for name in ("bm25", "title", "prior", "bias")]
            )
        )
        < objective(best_weights) + 1e-6
    )


def _assert_scores_match_best_weights(rows, collection):
    _, best_weights, _ = _objective_and_best_weights(collection)
    expected = []
    for qid, scores in collection.bm25.items():
        features = searching.features(
            collection, qid, [doc for doc, _, _ in rank_top_k(scores)]
        )
        expected += [
            (qid, doc, float(best_weights @ values)) for doc, values in features.items()
        ]
        query_rows = [row for row in rows if row[0] == qid]
        assert_same_rows(
            query_rows,
            [
                (qid, *hit)
                for hit in rank_top_k({doc: score for _, doc, _, score in query_rows})
            ],
        )
    assert_same_rows(
        [(qid, doc, score) for qid, doc, _, score in rows], expected, tolerance=0.05
    )
