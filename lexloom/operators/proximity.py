"""Query term proximity: pair statistics and re-ranking."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions import positions
from lexloom.functions.numeric import or_zero, round_score
from lexloom.index.model import Index
from lexloom.models.evidence import Evidence
from lexloom.models.proximity import ProximityModel
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import rerank
from lexloom.operators.search import (
    has_positive_score,
    matching_postings,
    unpivot_scores,
    resolve_terms,
    sum_of_values,
)

# Functions that combine the query weights of two terms into a pair weight.
PAIR_WEIGHTS = {
    "mean": lambda a, b: (a + b) / 2,
    "product": lambda a, b: a * b,
    "min": F.least,
    "max": F.greatest,
}


def _term_pairs(
    index: Index,
    queries: DataFrame,
    neighbours_only: bool,
    candidates: Lookup | None = None,
) -> DataFrame:
    """Return the postings `a` and `b` of usable query term pairs, in query order, per query and document.

    Pairs are generated from one row of matched terms per query and document, so their number per row is
    bounded by the query length and does not grow with the collection.
    """
    if index.spec.positions is None:
        raise ValueError("proximity needs an index with positions")
    ordinal = F.row_number().over(Window.partitionBy("qid").orderBy("ord"))
    matches = matching_postings(
        index,
        resolve_terms(index, queries).select(
            "qid", "term", "q", ordinal.alias("place")
        ),
    )
    if candidates is not None:
        matches = candidates.join(matches, ["qid", "doc_id"], "left_semi")
    terms = F.sort_array(F.collect_list(F.struct("place", "term", "q", "positions")))
    doc_terms = (
        matches.groupBy("doc_id", "qid", "dl")
        .agg(terms.alias("held"))
        .filter(F.size("held") > 1)
    )
    left_terms = doc_terms.select("*", F.posexplode("held").alias("i", "a"))
    right_terms = F.slice(
        "held", F.col("i") + 2, F.lit(1) if neighbours_only else F.size("held")
    )
    pairs = left_terms.select(
        "qid", "doc_id", "dl", "a", F.explode(right_terms).alias("b")
    )
    return (
        pairs.filter(F.col("b.place") == F.col("a.place") + 1)
        if neighbours_only
        else pairs
    )


def measure_pairs(index: Index, queries: DataFrame, width: int) -> DataFrame:
    """Compute window co-occurrence counts and the minimum distance for each pair of query terms in a document."""
    positions_a = F.col("a.positions")
    positions_b = F.col("b.positions")
    doc_length = F.col("dl")
    return _term_pairs(index, queries, neighbours_only=False).select(
        "qid",
        F.col("a.term").alias("term_a"),
        F.col("b.term").alias("term_b"),
        "doc_id",
        positions.ordered_count(positions_a, positions_b, width, doc_length)
        .cast("long")
        .alias("n_ordered"),
        positions.window_count([positions_a, positions_b], width, doc_length)
        .cast("long")
        .alias("n_windows"),
        positions.min_distance(positions_a, positions_b)
        .cast("long")
        .alias("min_distance"),
    )


def rerank_by_dependence(
    index: Index,
    queries: DataFrame,
    run: DataFrame,
    models: Mapping[str, ProximityModel],
    sequential: bool = True,
    width: int = 2,
    term_weight: float = 1.0,
    pair_weight: float = 1.0,
    combine: str = "mean",
) -> DataFrame:
    """Re-rank a run once per named `model`, with a bonus for query terms within `width` positions.

    Sequential dependence rewards adjacent query terms in query order; full dependence rewards
    any pair in either order. Only positive scores are boosted, unless all of a query's scores are 0.
    `pair_weight` scales every bonus. For ordered pairs it is also passed to the model, and the Markov
    random field model applies it a second time.
    """
    hits = Lookup(run.select("qid", "doc_id", "score"))
    positions_a = F.col("a.positions")
    positions_b = F.col("b.positions")
    doc_length = F.col("dl")
    if sequential:
        cooccurrences = positions.ordered_count(
            positions_a, positions_b, width, doc_length
        )
    else:
        cooccurrences = positions.window_count(
            [positions_a, positions_b], width, doc_length
        )
    pairs = _term_pairs(index, queries, sequential, hits).select(
        "qid",
        "doc_id",
        "dl",
        cooccurrences.cast("double").alias("together"),
        (pair_weight * PAIR_WEIGHTS[combine](F.col("a.q"), F.col("b.q"))).alias(
            "weight"
        ),
    )
    evidence = Evidence.of(index)
    ordered_weight = pair_weight if sequential else 1.0
    values = [
        F.col("weight") * model(evidence, F.col("together"), width, ordered_weight)
        for model in models.values()
    ]
    bonuses = pairs.groupBy("doc_id", "qid", "dl").agg(
        F.array(*map(sum_of_values, values)).alias("bonuses")
    )

    all_zero = F.every(round_score(F.col("score")) == 0).over(Window.partitionBy("qid"))
    joined = hits.table.join(bonuses, ["qid", "doc_id"], "left").withColumn(
        "gains", has_positive_score() | all_zero
    )
    scores = {
        name: term_weight * F.col("score")
        + or_zero(F.when(F.col("gains"), F.col("bonuses")[i]))
        for i, name in enumerate(models)
    }
    return rerank(unpivot_scores(joined, scores), ["qid", "model"]).select(
        "qid", "model", "doc_id", "rank", "score"
    )
