"""Ranked retrieval for a batch of queries: join, score, sum and top-k.

Query terms are joined to the postings without shuffling the postings. The scored matches are then shuffled by
query and document, so frequent terms do not cause skew.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.numeric import or_zero, round_score
from lexloom.index.model import Index
from lexloom.models.dfr import pl2
from lexloom.models.evidence import Evidence, Model
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import DEFAULT_DEPTH, rank_scores
from lexloom.runtime.scratch import materialize

DEFAULT_MODEL = pl2

# Target (min, max) query-document pairs per task. A task keeps one sum in memory for each pair.
_PAIRS_PER_TASK = (20_000, 1_000_000)

Step = Callable[[DataFrame], DataFrame]


def is_informative(index: Index) -> Column:
    """Return false for terms with more occurrences than there are documents: costly to score and of little use."""
    return F.col("cf") <= index.stats.n_docs


def resolve_terms(
    index: Index, queries: DataFrame, skip_frequent: bool = True
) -> DataFrame:
    """Return the query terms found in the lexicon, with their statistics.

    Non-null values in `df` or `cf` columns of `queries` override those of the lexicon.
    """
    overrides = {
        name: f"_given_{name}" for name in ("df", "cf") if name in queries.columns
    }
    lookup = Lookup(queries.withColumnsRenamed(overrides) if overrides else queries)
    resolved = index.fetch("lexicon", lookup).drop("term_id")
    for name, override_col in overrides.items():
        resolved = resolved.withColumn(name, F.coalesce(override_col, name)).drop(
            override_col
        )
    return resolved.filter(is_informative(index)) if skip_frequent else resolved


def matching_postings(index: Index, terms: DataFrame) -> DataFrame:
    """Join each row of `terms` to all postings of its term."""
    return index.fetch("postings", Lookup(terms))


def sum_of_values(value: Column) -> Column:
    """Sum values into a score, treating null and NaN as 0 so the document is retained."""
    return or_zero(F.sum(F.nanvl(value.cast("double"), F.lit(0.0))))


def estimate_scoring_tasks(index: Index, terms: DataFrame) -> int:
    """Estimate the number of tasks needed for the query-document pairs that the resolved `terms` can match."""
    by_query = terms.groupBy("qid").agg(
        F.least(F.sum("df"), F.lit(index.stats.n_docs)).alias("pairs")
    )
    n_pairs, (min_per_task, max_per_task) = (
        int(by_query.agg(F.sum("pairs")).first()[0] or 0),
        _PAIRS_PER_TASK,
    )
    parallelism = min(
        terms.sparkSession.sparkContext.defaultParallelism, n_pairs // min_per_task
    )
    return max(2, parallelism, math.ceil(n_pairs / max_per_task))


def score_matches(
    index: Index,
    matches: DataFrame,
    models: Mapping[str, Model],
    *extra_aggs: Column,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one row per query and document, with a score column for each model and any `extra_aggs`.

    If `n_tasks` is set, the matches are repartitioned into that many partitions before any aggregation.
    """
    evidence = Evidence.of(index)
    values = {f"_value{i}": model(evidence) for i, model in enumerate(models.values())}
    term_scores = matches.select(
        "*", *(value.alias(name) for name, value in values.items())
    )
    scores = [
        sum_of_values(F.col(value)).alias(name) for name, value in zip(models, values)
    ]
    partitioned = (
        term_scores.repartition(n_tasks, "qid", "doc_id") if n_tasks else term_scores
    )
    return partitioned.groupBy("qid", "doc_id").agg(*scores, *extra_aggs)


def score_documents(
    index: Index,
    queries: DataFrame,
    models: Mapping[str, Model],
    *extra_aggs: Column,
    skip_frequent: bool = True,
) -> DataFrame:
    """Apply `score_matches` to every document that contains a query term, without ranking or top-k."""
    terms = Lookup(resolve_terms(index, queries, skip_frequent)).table
    # Stored postings are clustered by term, so the task reading a frequent term would keep a sum for every match.
    n_tasks = estimate_scoring_tasks(index, terms) if index.is_stored else None
    return score_matches(
        index, matching_postings(index, terms), models, *extra_aggs, n_tasks=n_tasks
    )


def search(
    index: Index,
    queries: DataFrame,
    model: Model = DEFAULT_MODEL,
    k: int | None = DEFAULT_DEPTH,
    skip_frequent: bool = True,
    before: Sequence[Step] = (),
    after: Sequence[Step] = (),
) -> DataFrame:
    """Return a run of each query's top `k` documents: `qid`, `doc_id`, zero-based `rank` and `score`.

    The `before` steps rewrite the queries, and the `after` steps re-rank or filter the run, in order.
    """
    for rewrite in before:
        queries = rewrite(queries)
    scores = score_documents(
        index, queries, {"score": model}, skip_frequent=skip_frequent
    )
    run = rank_scores(scores, k).select("qid", "doc_id", "rank", "score")
    for postprocess in after:
        run = postprocess(run)
    return run


def compare_models(
    index: Index,
    queries: DataFrame,
    models: Mapping[str, Model],
    k: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Return one run per named `model`, computed in a single pass over the postings."""
    scores = score_documents(
        index, queries, {f"_score{i}": model for i, model in enumerate(models.values())}
    )
    unpivoted = unpivot_scores(
        scores, {name: F.col(f"_score{i}") for i, name in enumerate(models)}
    )
    return rank_scores(unpivoted, k, ["qid", "model"]).select(
        "qid", "model", "doc_id", "rank", "score"
    )


def unpivot_scores(df: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Unpivot the named scores of each query and document into the columns `model` and `score`."""
    pairs = [
        column for name, score in scores.items() for column in (F.lit(name), score)
    ]
    return df.select(
        "qid", "doc_id", F.stack(F.lit(len(scores)), *pairs).alias("model", "score")
    )


def has_positive_score() -> Column:
    """Check whether `score` is positive after rounding to the comparison precision."""
    return round_score(F.col("score")) > 0


def positive_only(run: DataFrame) -> DataFrame:
    """Keep only the hits with a positive score."""
    return run.filter(has_positive_score())


def boolean_search(
    index: Index,
    queries: DataFrame,
    modes: Sequence[str] = ("and",),
    model: Model = DEFAULT_MODEL,
    k: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Return one run per `match_mode`, preferring documents that match all query terms, even unscored frequent ones.

    Mode 'and' keeps only full matches. Mode 'fallback' drops positively scored partial matches only
    if a full match has a positive score. Both filters apply before top-k.
    """
    terms = queries.withColumn("_needed", F.count("*").over(Window.partitionBy("qid")))
    scores = score_documents(
        index,
        terms,
        {"score": lambda e: F.when(is_informative(index), model(e))},
        (F.count("*") == F.max("_needed")).alias("complete"),
        F.some(is_informative(index)).alias("scored"),
        skip_frequent=False,
    )
    candidates = materialize(scores.filter("scored"))
    is_full_match = F.col("complete")
    query_flags = candidates.groupBy("qid").agg(
        F.some(is_full_match & has_positive_score()).alias("answered")
    )
    mode_filters = {
        "and": is_full_match,
        "fallback": is_full_match | ~F.col("answered") | ~has_positive_score(),
    }
    match_mode = F.explode(
        F.array(*(F.when(mode_filters[mode], mode) for mode in modes))
    ).alias("match_mode")
    filtered = (
        Lookup(query_flags)
        .join(candidates, ["qid"])
        .select("qid", match_mode, "doc_id", "score")
        .dropna()
    )
    return rank_scores(filtered, k, ["qid", "match_mode"]).select(
        "qid", "match_mode", "doc_id", "rank", "score"
    )


def search_labelled(
    index: Index,
    queries: DataFrame,
    labels: Sequence[str],
    model: Model = DEFAULT_MODEL,
    k: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Rank documents with a query term in any of the fields `labels`, listing the matched fields in a `labels` column.

    Scores are still computed over the whole document.
    """
    matched = [
        F.when(F.max(F.col("field_tf")[label]) > 0, label) for label in sorted(labels)
    ]
    scores = score_documents(
        index,
        queries,
        {"score": model},
        F.array_compact(F.array(*matched)).alias("labels"),
    )
    return rank_scores(scores.filter(F.size("labels") > 0), k).select(
        "qid", "doc_id", "rank", "score", "labels"
    )


def with_term_positions(index: Index, queries: DataFrame, run: DataFrame) -> DataFrame:
    """Add the sorted `positions` of all scored query terms in each hit, e.g. for highlighting."""
    if index.spec.positions is None:
        raise ValueError("the index has no positions")
    hits = Lookup(run)
    matches = matching_postings(
        index, resolve_terms(index, queries).select("qid", "term")
    )
    merged = F.sort_array(F.flatten(F.collect_list("positions"))).alias("positions")
    hit_positions = (
        hits.join(matches, ["qid", "doc_id"], "left_semi")
        .groupBy("qid", "doc_id")
        .agg(merged)
    )
    return hits.table.join(hit_positions, ["qid", "doc_id"], "left")
