"""Query expansion: add the most informative terms from feedback documents to each query.

Feedback is a table of distinct `qid` and `doc_id` pairs. It can be the top results of a first-pass
ranking or any number of documents the caller knows to be relevant.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.numeric import SCORE_DECIMALS, or_zero, round_score
from lexloom.index.model import CollectionStats, Index
from lexloom.models.evidence import Model
from lexloom.models.expansion import EXPANSION_MODELS, ExpansionModel, Sample
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import DEFAULT_DEPTH, top_k
from lexloom.operators.queries import add_weights, scale_weights
from lexloom.operators.search import DEFAULT_MODEL, positive_only, search
from lexloom.runtime.scratch import materialize_with_totals

FEEDBACK_DOCUMENTS = 3


@dataclass(frozen=True)
class Expansion:
    """Query expansion settings.

    The top max(`n_terms`, query size) terms are selected; with `n_terms=0`, only the original query terms
    are reweighted. A new term must occur in at least `min_docs` feedback documents. Weights are normalised
    by the model's ceiling or, if `fixed_share` is set, so that the top term is boosted by exactly that value.
    Terms are ranked by their weights rounded to `decimals`.
    """

    model: ExpansionModel = EXPANSION_MODELS["bo1"]
    n_terms: int = 10
    min_docs: int = 2
    fixed_share: float | None = None
    decimals: int = SCORE_DECIMALS


def top_documents(run: DataFrame, n: int = FEEDBACK_DOCUMENTS) -> DataFrame:
    """Select each query's top `n` hits as pseudo-relevance feedback."""
    return run.filter(F.col("rank") < n).select("qid", "doc_id")


def has_min_support(min_docs: int) -> Column:
    """Check whether a term is in the query or in at least `min_docs` feedback documents.

    Always true for queries with fewer than `min_docs` feedback documents.
    """
    return (
        F.col("in_query") | (F.col("fb_df") >= min_docs) | (F.col("fb_docs") < min_docs)
    )


def feedback_terms(
    index: Index, queries: DataFrame, feedback: DataFrame, min_docs: int = 1
) -> DataFrame:
    """Return one row per query and feedback term that meets the minimum support.

    The term occurs `x` times across `fb_df` feedback documents and `cf` times in the collection; `in_query`
    flags original terms. The query has `query_size` terms and `fb_docs` documents of total length `fb_length`.
    """
    if index.direct is None:
        raise ValueError("query expansion needs an index with a direct index")
    vectors = index.fetch(
        "direct", Lookup(feedback).reduced(lambda df: df.select("qid", "doc_id"))
    )
    # Add a null-term sentinel row per document, so that one aggregation counts both terms and documents.
    entries = F.arrays_zip(
        F.col("vector.term").alias("term"), F.col("vector.tf").alias("x")
    )
    sentinel = F.struct(
        F.lit(None).cast("string").alias("term"), F.col("dl").alias("x")
    )
    exploded = vectors.select("qid", F.inline(F.array_append(entries, sentinel)))
    counts = Lookup(
        exploded.unionByName(queries.select("qid", "term"), allowMissingColumns=True)
        .groupBy("qid", "term")
        .agg(
            F.sum("x").alias("x"),
            F.count("x").alias("fb_df"),
            F.some(F.col("x").isNull()).alias("in_query"),
        )
    )
    is_total = F.col("term").isNull()
    totals = [
        F.max(F.when(is_total, F.col("x"))).alias("fb_length"),
        F.max(F.when(is_total, F.col("fb_df"))).alias("fb_docs"),
        F.count_if("in_query").alias("query_size"),
    ]
    query_stats = counts.reduced(lambda df: df.groupBy("qid").agg(*totals))
    terms = (
        index.fetch("lexicon", counts)
        .filter(F.col("fb_df") > 0)
        .select(*counts.table.columns, "cf")
    )
    return query_stats.join(terms, ["qid"], spread_by="term").filter(
        has_min_support(min_docs)
    )


def expand_from_terms(
    queries: DataFrame,
    candidates: DataFrame,
    stats: CollectionStats,
    expansion: Expansion = Expansion(),
) -> DataFrame:
    """Add the top candidates from `feedback_terms` to the queries, summing the weights of existing terms."""
    sample = Sample.of(stats)
    weighted = (
        candidates.filter(has_min_support(expansion.min_docs))
        .withColumn("weight", expansion.model.weight(sample))
        .filter(F.col("weight") > 0)
    )
    order = [round_score(F.col("weight"), expansion.decimals).desc(), F.col("term")]
    if expansion.n_terms:
        max_terms = F.greatest(F.lit(expansion.n_terms), F.col("query_size"))
        selected = top_k(weighted, ["qid"], order, max_terms, "term")
    else:
        # Only the original query terms are boosted, but the top term is still needed for normalisation.
        top_term = (
            top_k(weighted, ["qid"], order, 1, "term")
            .filter(~F.col("in_query"))
            .drop("rank")
        )
        selected = weighted.filter("in_query").unionByName(top_term)

    rank_window = Window.partitionBy("qid").orderBy(*order)
    selected = selected.withColumns(
        {f"best_{name}": F.first(name).over(rank_window) for name in ("x", "weight")}
    )
    if expansion.fixed_share is None:
        boost = F.try_divide(
            "weight",
            expansion.model.ceiling(replace(sample, x=F.col("best_x").cast("double"))),
        )
    else:
        boost = expansion.fixed_share * F.col("weight") / F.col("best_weight")
    boosts = selected.withColumn("q", or_zero(boost))
    return add_weights(
        queries, boosts if expansion.n_terms else boosts.filter("in_query")
    )


def expand(
    index: Index,
    queries: DataFrame,
    feedback: DataFrame,
    expansion: Expansion = Expansion(),
) -> DataFrame:
    """Expand each query from its feedback documents. Queries without feedback are unchanged."""
    candidates = feedback_terms(index, queries, feedback, expansion.min_docs)
    return expand_from_terms(queries, candidates, index.stats, expansion)


def expand_from_top(
    index: Index,
    queries: DataFrame,
    model: Model = DEFAULT_MODEL,
    expansion: Expansion = Expansion(),
    n_documents: int = FEEDBACK_DOCUMENTS,
) -> DataFrame:
    """Run a first-pass search and expand each query from its top documents with positive scores."""
    return expand(
        index,
        queries,
        search(index, queries, model, n_documents, after=[positive_only]),
        expansion,
    )


def search_expanded(
    index: Index,
    expanded_queries: DataFrame,
    model: Model = DEFAULT_MODEL,
    k: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Rescale the expanded queries' weights, which may exceed 1, then search and keep positive scores."""
    return search(
        index, expanded_queries, model, k, before=[scale_weights], after=[positive_only]
    )


def search_until_converged(
    index: Index,
    queries: DataFrame,
    model: Model = DEFAULT_MODEL,
    expansion: Expansion = Expansion(),
    max_passes: int = 5,
    k: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Repeatedly expand the original queries from the latest top documents until those stop changing.

    Queries that have `converged` are excluded from later passes, which makes those cheaper. Returns
    each query's final run, with the number of `passes` it took.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    feedback = Lookup(
        search(index, queries, model, FEEDBACK_DOCUMENTS, after=[positive_only])
    )
    converged_runs = []
    for passes in range(1, max_passes + 1):
        active_queries = feedback.join(queries, ["qid"], "left_semi", spread_by=None)
        run = search_expanded(
            index, expand(index, active_queries, feedback.table, expansion), model, k
        )
        run, totals = materialize_with_totals(
            _with_convergence(run, feedback).withColumn("passes", F.lit(passes)),
            F.count_if(~F.col("converged")).alias("moving"),
        )
        if passes == max_passes or not totals["moving"]:
            break
        converged_runs.append(run.filter("converged"))
        feedback = Lookup(top_documents(run.filter(~F.col("converged"))))
    return reduce(DataFrame.unionByName, converged_runs, run)


def _with_convergence(run: DataFrame, feedback: Lookup) -> DataFrame:
    """Add a `converged` flag that is true when a query's top documents equal its feedback documents."""
    previous = feedback.reduced(
        lambda df: df.groupBy("qid").agg(F.collect_list("doc_id").alias("_before"))
    )
    top_ids = F.collect_list(
        F.when(F.col("rank") < FEEDBACK_DOCUMENTS, F.col("doc_id"))
    ).over(Window.partitionBy("qid"))
    converged = F.sort_array(top_ids) == F.sort_array("_before")
    return (
        previous.join(run, ["qid"], spread_by=None)
        .withColumn("converged", converged)
        .drop("_before")
    )
