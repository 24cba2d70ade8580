"""Query-independent document scores, such as link or spam scores, and re-ranking with them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.functions.numeric import is_finite, or_zero, round_score
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import number_rows, rerank
from lexloom.runtime.scratch import materialize_with_totals

# Negligible compared with a prior, but non-zero because 0 marks a document as a non-match.
RESET_SCORE = 0.00001


def with_document_priors(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `prior`, the docno's last finite score in `lines` (line_no, docno, prior_score), defaulting to 0."""
    valid_lines = lines.filter(
        is_finite(F.col("prior_score")) & F.col("docno").isNotNull()
    )
    latest_priors = Lookup(
        valid_lines.groupBy("docno").agg(
            F.max_by("prior_score", "line_no").alias("prior")
        )
    )
    return latest_priors.join(documents, ["docno"], "left").withColumn(
        "prior", or_zero(F.col("prior"))
    )


def assign_priors_by_position(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `doc_id` and `prior` by matching the n-th row of `lines` (line_no, prior_score) to the n-th document.

    Extra lines are ignored, and extra documents are omitted from the result.
    """
    doc_positions = number_rows(documents.select("doc_id"), ["doc_id"], "place")
    scores = number_rows(lines.select("line_no", "prior_score"), ["line_no"], "place")
    return doc_positions.join(scores, "place").select(
        "doc_id", F.col("prior_score").alias("prior")
    )


def with_priors_by_id(run: DataFrame, priors: DataFrame) -> DataFrame:
    """Add each hit's `prior` from a table with one row per `doc_id`; missing or non-finite priors become 0."""
    hits = Lookup(run)
    matched_priors = hits.join(
        priors.filter(is_finite(F.col("prior"))), ["doc_id"], "left_semi"
    )
    return hits.table.join(matched_priors, "doc_id", "left").fillna(0.0, ["prior"])


def find_unmatched_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines whose docno does not match any document."""
    return Lookup(documents.select("docno").distinct()).join(
        lines, ["docno"], "left_anti", spread_by="line_no"
    )


def scale_priors(priors: DataFrame) -> DataFrame:
    """Add normalised priors: `mean_one` (mean of 1), `min_max` (range 0 to 1) and `negated` (negative `min_max`).

    The value is 0 where the scaling is undefined, such as min-max scaling of equal priors.
    """
    prior = F.col("prior")
    priors, stats = materialize_with_totals(
        priors,
        F.avg(prior).alias("mean"),
        F.min(prior).alias("low"),
        F.max(prior).alias("high"),
    )
    mean, low, high = (
        F.lit(stats[name]).cast("double") for name in ("mean", "low", "high")
    )
    min_max = or_zero(F.try_divide(prior - low, high - low))
    return priors.withColumns(
        {
            "mean_one": or_zero(F.try_divide(prior, mean)),
            "min_max": min_max,
            "negated": 0 - min_max,
        }
    )


def reset_scores(run: DataFrame, value: float = RESET_SCORE) -> DataFrame:
    """Set every hit to the same score, so that only later steps determine the order."""
    return run.withColumn("score", F.lit(value))


def add_prior(run: DataFrame, weight: float = 1.0, top: int | None = None) -> DataFrame:
    """Add `weight` times the `prior` column to non-zero scores, optionally only in the `top` ranks, and re-rank."""
    should_boost = round_score(F.col("score")) != 0
    if top is not None:
        should_boost &= F.col("rank") < top
    return rerank(
        run.withColumn(
            "score",
            F.col("score") + or_zero(F.when(should_boost, weight * F.col("prior"))),
        )
    )
