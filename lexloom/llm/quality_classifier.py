"""Score documents by logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import map_texts, text_bytes
from lexloom.llm.hashing import ngram_hashes, word_hashes
from lexloom.runtime.scratch import materialize_with_totals

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000

# Target shard size for one training task, in examples and in bytes of text.
_SHARD_EXAMPLES = 2500
_SHARD_BYTES = 16 << 20

# A word is a run of letters, digits and non-ASCII characters, or a run of punctuation. Case is preserved.
_WORD = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")

# Feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramHasher:
    """Hash word n-grams of length 1 to `max_n` into 2^`bits` features."""

    max_n: int = 2
    bits: int = 20

    def __call__(self, text: bytes) -> SparseVector:
        """Return the square roots of the relative n-gram frequencies, which normalises for text length.

        Feature 0 is the intercept. Feature n is the fraction of n-grams identical to the previous one,
        since individual n-gram features cannot capture that repeating any word signals low quality.
        """
        hashes = word_hashes(_WORD.findall(text))
        n_reserved = self.max_n + 1
        ngrams = [ngram_hashes(hashes, n) for n in range(1, n_reserved)]
        buckets = (
            np.concatenate(ngrams) % np.uint64((1 << self.bits) - n_reserved)
        ).astype(np.int32)
        indices, counts = np.unique(buckets, return_counts=True)
        total = max(1, len(buckets))
        counts = np.concatenate(
            [
                [total],
                [np.count_nonzero(grams[1:] == grams[:-1]) for grams in ngrams],
                counts,
            ]
        )
        return np.concatenate([np.arange(n_reserved), indices + n_reserved]), np.sqrt(
            counts / total
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-coordinate learning rate of alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.005
    l2: float = 0.0
    epochs: int = 8

    def fit(
        self, examples: Sequence[tuple[SparseVector, int]], n_features: int
    ) -> np.ndarray:
        """Train for `epochs` passes in a deterministic pseudo-random order and return the weights."""
        z_accum = np.zeros(n_features)
        n_accum = np.zeros(n_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                (indices, values), label = examples[i]
                z, n = z_accum[indices], n_accum[indices]
                weights = self._weights(z, n)
                gradient = (_sigmoid(weights @ values) - label) * values
                n_accum[indices] = updated_n = n + gradient**2
                z_accum[indices] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._weights(z_accum, n_accum)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class QualityModel:
    features: NgramHasher
    weights: np.ndarray

    def __call__(self, text: bytes) -> float:
        """Return the probability of label 1, computed from a sparse dot product."""
        indices, values = self.features(text)
        return _sigmoid(self.weights[indices] @ values)


def _sigmoid(margin: float) -> float:
    return (1 + math.tanh(margin / 2)) / 2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on `labels` (doc_id, label of 0 or 1) using the full text of at most `max_examples` documents.

    Examples are sampled and sharded by hashing doc_id. Each shard is fitted in one task and the
    weights are averaged. Null labels, conflicting labels and labels without a document are ignored,
    and examples are deduplicated by doc_id. With no examples, every text scores 0.5.
    """
    aggregates = F.count("*").alias("rows"), F.sum(F.length("text")).alias("bytes")
    examples, totals = materialize_with_totals(
        _sample_training_examples(docs, labels, max_examples), *aggregates
    )
    n_shards = math.ceil(
        max(1, totals["rows"] / _SHARD_EXAMPLES, (totals["bytes"] or 0) / _SHARD_BYTES)
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("doc_id")
        vectors = map(hasher, sorted_shard["text"].to_pylist())
        weights = optimizer.fit(
            list(zip(vectors, sorted_shard["label"].to_pylist())), 1 << hasher.bits
        )
        indices = np.flatnonzero(weights)
        return pa.table(
            {"slot": indices, "weight": weights[indices] * len(shard) / totals["rows"]}
        )

    shards = examples.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(n_shards))
    ).groupBy("shard")
    shard_weights = shards.applyInArrow(fit_shard, "slot long, weight double")
    avg_weights = (
        shard_weights.groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(1 << hasher.bits, np.float32)
    weights[avg_weights["slot"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(hasher, weights)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents by id only, so that the corpus text is scanned but not shuffled."""
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max(text_bytes()).alias("text"))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` in [0, 1] and `predicted`, which is 1 when the score is at least `threshold`.

    Null or empty texts are scored using only the intercept. No shuffle is required.
    All rows, including duplicates, keep their other columns; existing output columns are overwritten.
    """
    scored = docs.withColumn("score", map_texts(pa.float64(), model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_high_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, leaving their columns unchanged."""
    return docs.filter(map_texts(pa.float64(), model) >= threshold)
