"""Exact top-k retrieval for long queries, such as whole passages, without shuffling their matches.

Nearly every document shares a term with a passage, so `search` would shuffle nearly all query-document
pairs. Instead, postings are repartitioned by document once for all queries and scored within each
partition. A lower bound on each query's k-th score then prunes most pairs before ranking.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.functions.numeric import SCORE_DECIMALS
from lexloom.index.model import Index
from lexloom.models.evidence import Model
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import DEFAULT_DEPTH, rank_scores
from lexloom.operators.search import (
    resolve_terms,
    score_matches,
    estimate_scoring_tasks,
)
from lexloom.runtime.session import shuffle_partitions

# Exceeds any score difference caused by rounding or floating-point summation order.
_SCORE_MARGIN = 10.0 ** (1 - SCORE_DECIMALS)


def search_long_queries(
    index: Index, queries: DataFrame, model: Model, k: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the same run as `search`, using a plan optimised for long queries."""
    return rank_scores(score_top_k_candidates(index, queries, model, k), k).select(
        "qid", "doc_id", "rank", "score"
    )


def score_top_k_candidates(
    index: Index, queries: DataFrame, model: Model, k: int
) -> DataFrame:
    """Return scores for all documents that could be in a query's top `k`: about sqrt(k * n_docs) per query.

    The k-th score in any sample of documents is a lower bound. Sampling about sqrt(k * n_docs) documents
    balances the cost of ranking the sample against that of ranking the candidates.
    """
    terms = Lookup(resolve_terms(index, queries))
    postings = index.fetch(
        "postings", terms.reduced(lambda df: df.select("term").distinct())
    )
    n_tasks = estimate_scoring_tasks(index, terms.table)

    def score_postings(df: DataFrame, sample_factor: int = 1) -> DataFrame:
        # Fix the partition count, as adaptive query execution cannot predict how many queries each posting joins to.
        partitioned = df.repartition(
            max(shuffle_partitions(queries.sparkSession), n_tasks // sample_factor),
            "doc_id",
        )
        matches = replace(index, postings=partitioned, is_stored=False).fetch(
            "postings", terms
        )
        return score_matches(index, matches, {"score": model})

    sample_factor = max(1, math.isqrt(index.stats.n_docs // k))
    sample = rank_scores(
        score_postings(
            postings.filter(F.xxhash64("doc_id") % sample_factor == 0), sample_factor
        ),
        k,
    )
    bounds = Lookup(
        sample.filter(F.col("rank") == k - 1).select(
            "qid", (F.col("score") - _SCORE_MARGIN).alias("floor")
        )
    )
    is_candidate = F.col("floor").isNull() | (F.col("score") >= F.col("floor"))
    return (
        bounds.join(score_postings(postings), ["qid"], "left")
        .filter(is_candidate)
        .drop("floor")
    )
