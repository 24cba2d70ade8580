"""Evaluate rankings and fit feature weights using relevance judgments."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.numeric import or_zero, total
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import rerank
from lexloom.runtime.scratch import materialize, materialize_with_totals

_MAX_NEWTON_STEPS = 100


def judged_documents(
    judgments: DataFrame, topics: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per topic and judged document, with its maximum `relevance`, if any.

    Judgments reference documents by docno and apply to every document with that docno.
    """
    max_relevance = judgments.groupBy("qid", "docno").agg(
        F.max("relevance").alias("relevance")
    )
    topic_judgments = Lookup(topics.select("qid")).join(
        max_relevance, ["qid"], "left_semi", spread_by="docno"
    )
    return Lookup(topic_judgments).join(documents, ["docno"])


def relevant_documents(
    judgments: DataFrame, topics: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the `qid` and `doc_id` pairs that at least one assessor judged relevant."""
    positive_judgments = judgments.filter(F.col("relevance") > 0)
    return materialize(
        judged_documents(positive_judgments, topics, documents).select("qid", "doc_id")
    )


def mean_average_precision(
    runs: DataFrame, relevant: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute `mean_ap` per `model` in the unioned runs, over the `n_topics` topics that have a relevant document."""
    relevant_counts = Lookup(
        relevant.groupBy("qid").agg(F.count("*").alias("n_relevant"))
    )
    hits = relevant_counts.join(
        runs.join(relevant, ["qid", "doc_id"], "left_semi"), ["qid"], spread_by=None
    )
    cumulative_hits = F.row_number().over(
        Window.partitionBy("qid", "model").orderBy("rank")
    )
    contributions = hits.select(
        "model",
        (cumulative_hits / (F.col("rank") + 1) / F.col("n_relevant")).alias("share"),
    )
    # Ensure that models with no relevant hits still appear in the output.
    zero_rows = runs.sparkSession.range(1).select(
        F.explode(F.lit(list(models))), F.lit(0.0)
    )
    return (
        contributions.union(zero_rows)
        .groupBy("model")
        .agg(
            F.lit(relevant_counts.n_rows).cast("long").alias("n_topics"),
            (F.sum("share") / max(1, relevant_counts.n_rows)).alias("mean_ap"),
        )
    )


def linear_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the feature columns, treating missing values as 0."""
    return total(
        or_zero(F.col(feature)) * float(weight) for feature, weight in weights.items()
    )


def rerank_with_weights(run: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Re-rank a run by the weighted sum of its feature columns."""
    return rerank(run.withColumn("score", linear_score(weights)))


def learn_weights(examples: DataFrame, features: Sequence[str], l2: float) -> DataFrame:
    """Return one row per `feature` with its fitted `weight` and the total and positive example counts."""
    examples, counts = materialize_with_totals(
        examples,
        F.count("*").alias("n_examples"),
        F.count_if(F.col("label") > 0).alias("n_positive"),
    )
    pairs = [
        F.lit(value)
        for pair in fit_logistic(examples, features, l2).items()
        for value in pair
    ]
    return examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.create_map(*pairs)).alias("feature", "weight"),
        *(
            F.lit(counts[name]).cast("long").alias(name)
            for name in ("n_examples", "n_positive")
        ),
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], l2: float, tolerance: float = 1e-7
) -> dict[str, float]:
    """Fit a logistic regression, minimising the mean log loss of `label` plus `l2` times the sum of squared weights.

    Newton's method makes a few passes over the examples, each a single fixed-size aggregation, so they
    should be materialized. MLlib cannot be used because it never penalises a constant feature.
    """
    weights = np.zeros(len(features))
    loss, gradient, hessian = _evaluate_objective(examples, features, weights, l2)
    damping = 1.0
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < tolerance:
            return dict(zip(features, weights.tolist()))
        trial_weights = weights - damping * step
        trial_objective = _evaluate_objective(examples, features, trial_weights, l2)
        if trial_objective[0] < loss:
            weights, (loss, gradient, hessian), damping = (
                trial_weights,
                trial_objective,
                1.0,
            )
        else:
            damping /= 2
    raise ArithmeticError(f"the fit did not converge in {_MAX_NEWTON_STEPS} steps")


def _evaluate_objective(
    examples: DataFrame, features: Sequence[str], weights: np.ndarray, l2: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the regularised loss, its gradient and its Hessian at `weights`."""
    margin = F.col("_margin")
    label = F.col("label")
    prob = F.col("_chance")
    predictions = examples.withColumn(
        "_margin", linear_score(dict(zip(features, weights)))
    )
    predictions = predictions.withColumn("_chance", 1 / (1 + F.exp(-margin)))
    log_loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    error = prob - label
    curvature = prob * (1 - prob)
    x = [F.col(feature) for feature in features]
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    summands = [
        log_loss,
        *(error * column for column in x),
        *(curvature * x[i] * x[j] for i, j in pairs),
    ]
    loss, *means = (
        value or 0.0 for value in predictions.agg(*map(F.avg, summands)).first()
    )

    hessian = np.zeros((len(features), len(features)))
    for (i, j), value in zip(pairs, means[len(features) :]):
        hessian[i, j] = hessian[j, i] = value
    gradient = np.array(means[: len(features)]) + 2 * l2 * weights
    return (
        loss + l2 * weights @ weights,
        gradient,
        hessian + 2 * l2 * np.eye(len(features)),
    )
