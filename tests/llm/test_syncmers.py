"""Test closed syncmer selection, context independence and shared passage detection."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pytest import approx

from lexloom.llm import syncmers
from lexloom.llm.syncmers import (
    CHARACTER_PATTERN,
    closed_syncmers,
    fingerprint_documents,
    likeness,
    shared_anchors,
)
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, prose
from tests.support import local_table, physical_plan


def compare_syncmers(spark, pairs, compare_fn):
    df = local_table(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    return collect_ordered(
        df.repartition(2),
        compare_fn(closed_syncmers(F.col("a")), closed_syncmers(F.col("b"))),
    )


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (4, 3)])
def test_selects_kmer_when_minimum_smer_is_first_or_last(spark, k, s):
    rng = random.Random(k)
    texts = ["".join(rng.choices("ab 𝐀\n", k=length)) for length in range(1, 60)]
    padded = [[""] * (k - 1) + list(text) + [""] * (k - 1) for text in texts]
    smers = {smer for symbols in padded for smer in brute.sliding_windows(symbols, s)}
    smers_df = local_table(
        spark, smers, ", ".join(f"symbol{i} string" for i in range(s))
    )
    hash_by_smer = {
        tuple(smer): value
        for *smer, value in smers_df.select(
            "*", F.xxhash64(*smers_df.columns)
        ).collect()
    }

    actual = collect_ordered(
        fingerprint_documents(
            documents(spark, enumerate(texts)), k, s, CHARACTER_PATTERN
        ),
        "anchors.position",
    )
    for symbols, positions in zip(padded, actual):
        smer_hashes = [
            [hash_by_smer[smer] for smer in brute.sliding_windows(kmer, s)]
            for kmer in brute.sliding_windows(symbols, k)
        ]
        assert positions == [
            i
            for i, hashes in enumerate(smer_hashes)
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert all(
            current - previous <= k - s
            for previous, current in pairwise([-1, *positions, len(smer_hashes)])
        )


def test_passage_anchors_are_context_independent(spark):
    rng = random.Random(1)
    passage = prose(rng, 200)
    pair = (
        f"{prose(rng, 30, 'bb')} {passage} {prose(rng, 9, 'bb')}",
        f"{prose(rng, 100, 'cc')} {passage} end",
    )
    (anchor_pairs,) = compare_syncmers(spark, [pair], shared_anchors)
    assert {right - left for left, right in anchor_pairs} == {70}
    positions = sorted(left for left, _ in anchor_pairs)
    assert (
        max(
            current - previous
            for previous, current in pairwise([30 + 6, *positions, 230])
        )
        <= 6
    )


def test_similarity_decreases_with_edit_size(spark):
    rng = random.Random(2)
    words = prose(rng, 2000).split()
    other_words = prose(rng, 2000).split()
    variants = [
        words,
        other_words[:5] + words,
        words[:1500] + other_words[:500],
        words[1000:] + words[:1000],
        other_words,
    ]
    scores = compare_syncmers(
        spark, [(" ".join(words), "\n".join(variant)) for variant in variants], likeness
    )
    assert scores == [
        1,
        approx(1, abs=0.02),
        approx(0.6, abs=0.04),
        approx(2 / 3, abs=0.04),
        approx(0, abs=0.01),
    ]


def test_similarity_to_self_and_to_empty_text(spark):
    assert compare_syncmers(
        spark, [(text, text) for text in EDGE_CASE_TEXTS], likeness
    ) == [1] * len(EDGE_CASE_TEXTS)
    expected = [0 if brute.words(text) else 1 for text in EDGE_CASE_TEXTS]
    assert (
        compare_syncmers(spark, [(text, None) for text in EDGE_CASE_TEXTS], likeness)
        == expected
    )


def test_fingerprint_detects_any_word_change_and_round_trips_to_anchors(spark):
    words = prose(random.Random(3), 40).split()
    texts = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(40)
    ] + EDGE_CASE_TEXTS[3:]
    result_df = fingerprint_documents(documents(spark, enumerate(texts * 2)))
    fingerprints = collect_ordered(result_df, "fingerprint")
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :] and len(
        set(fingerprints)
    ) == len(texts)
    assert collect_ordered(
        result_df, syncmers.parse_anchors(F.col("fingerprint"))
    ) == collect_ordered(result_df, "anchors")
    assert not any(
        operator in physical_plan(result_df) for operator in ("Python", "Arrow")
    )


def test_long_and_repetitive_texts_are_compared_in_near_linear_time(spark):
    text = prose(random.Random(4), 100_000) + " again" * 100_000
    assert compare_syncmers(spark, [(text, f"shifted {text}")], likeness) == [
        approx(1, abs=0.001)
    ]


def test_smer_must_be_shorter_than_kmer(spark):
    with pytest.raises(ValueError, match="less than k"):
        closed_syncmers(F.col("text"), 4, 4)
