"""Test that the quality classifier follows the published FTRL update rule and generalizes to held-out documents."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from lexloom.llm import quality_classifier
from lexloom.llm.quality_classifier import (
    NgramHasher,
    FtrlOptimizer,
    keep_high_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_ordered,
    junk,
    prose,
)
from tests.support import local_table

N_TRAINING = 400


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    labels = rng.choices([0, 1], [1, 3], k=N_TRAINING + 300)
    return [
        (
            [junk, prose][label](rng, rng.randint(30, 200), rng.choice([*SYLLABLES])),
            label,
        )
        for label in labels
    ]


@pytest.fixture(scope="module")
def docs(spark, examples):
    return documents(spark, enumerate(text for text, _ in examples))


@pytest.fixture(scope="module")
def labels(spark, examples):
    return make_labels(spark, enumerate(label for _, label in examples[:N_TRAINING]))


def make_labels(spark, rows):
    return local_table(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize("shard_examples", [1000, 100])
def test_held_out_accuracy_with_single_and_multiple_shards(
    docs, labels, examples, monkeypatch, shard_examples
):
    monkeypatch.setattr(quality_classifier, "_SHARD_EXAMPLES", shard_examples)
    model = train_quality_model(docs, labels)
    predictions = collect_ordered(score_quality(docs, model), "predicted")
    assert (
        np.mean(
            [
                predicted == label
                for predicted, (_, label) in zip(predictions, examples)
            ][N_TRAINING:]
        )
        >= 0.98
    )
    assert (
        collect_ordered(keep_high_quality(docs, model), "doc_id")
        == np.flatnonzero(predictions).tolist()
    )


def test_ftrl_matches_published_per_coordinate_updates(examples):
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.02, l2=0.1, epochs=1)
    hasher = NgramHasher(bits=10)
    labeled_vectors = [(hasher(text.encode()), label) for text, label in examples[:40]]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.02
            else -(z[i] - math.copysign(0.02, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for example_index in np.random.default_rng(0).permutation(40):
        vector, label = labeled_vectors[example_index]
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(*vector))))
            - label
        )
        for i, x in zip(*vector):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    weights = optimizer.fit(labeled_vectors, 1024)
    assert weights.tolist() == approx([compute_weight(i) for i in range(1024)])
    assert 0 < np.count_nonzero(weights) < len(n)


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, docs, labels
):
    invalid_labels = make_labels(
        spark, [(500, None), (501, 0), (501, 1), (502, 7), (None, 1), (9999, 0)]
    )
    baseline_model = train_quality_model(docs, labels, max_examples=50)
    noisy_model = train_quality_model(
        docs.union(docs).repartition(5),
        labels.union(labels).union(invalid_labels),
        max_examples=50,
    )
    assert np.array_equal(baseline_model.weights, noisy_model.weights)
    assert np.count_nonzero(baseline_model.weights) < np.count_nonzero(
        train_quality_model(docs, labels).weights
    )


def test_scoring_uses_full_text_and_handles_edge_cases(spark, docs, labels):
    rng = random.Random(2)
    prefix = prose(rng, 5000)
    texts = [prefix, prefix + " x |" * 100_000, *EDGE_CASE_TEXTS]
    scores = collect_ordered(
        score_quality(
            documents(spark, enumerate(texts)), train_quality_model(docs, labels)
        ),
        "score",
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert scores[2] == scores[3] and all(0 <= score <= 1 for score in scores)


def test_empty_training_set_yields_neutral_scores(spark, docs):
    scored_df = score_quality(docs, train_quality_model(docs, make_labels(spark, [])))
    assert set(collect_ordered(scored_df, "score", "predicted")) == {(0.5, 0)}
