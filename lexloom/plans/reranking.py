"""Re-rank a BM25 run with term proximity and static priors, and tune parameters on relevance judgments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.numeric import round_score
from lexloom.functions.term_vectors import EXACT_POSITIONS
from lexloom.jobs.ingest import load_priors
from lexloom.models.classic import bm25
from lexloom.models.fields import restrict_to_fields
from lexloom.models.proximity import dfr_proximity, mrf_proximity
from lexloom.operators import learning
from lexloom.operators.metadata import attach_meta
from lexloom.operators.ordering import rank_scores
from lexloom.operators.priors import (
    add_prior,
    with_document_priors,
    assign_priors_by_position,
    reset_scores,
    with_priors_by_id,
)
from lexloom.operators.proximity import rerank_by_dependence
from lexloom.operators.queries import prepare_queries
from lexloom.operators.search import (
    compare_models,
    positive_only,
    score_documents,
    search,
)
from lexloom.plans import inputs
from lexloom.plans.inputs import ARTICLE_FIELDS
from lexloom.plans.ranking import search_bm25
from lexloom.runtime.scratch import materialize, materialize_with_totals, new_folder
from lexloom.sources.parquet import write_and_reload

FEATURES = ("bm25", "title", "prior", "bias")
L2_PENALTY = 0.0005


def _run_dependence_reranking(
    spark: SparkSession, data_dir: str, sequential: bool
) -> DataFrame:
    index, queries = inputs.index_and_queries(
        spark, data_dir, positions=EXACT_POSITIONS
    )
    models = {"mrf": mrf_proximity, "dfr": dfr_proximity}
    return rerank_by_dependence(
        index, queries, search(index, queries, bm25), models, sequential
    )


def rerank_sequential_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost articles where consecutive query terms appear adjacent and in order, under both proximity models.

    This favours phrase matches without requiring them. Only the BM25 top 1000 are reordered; no articles are
    added or removed.
    """
    return _run_dependence_reranking(spark, data_dir, sequential=True)


def rerank_full_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost articles where any two query terms are adjacent in either order, under both proximity models.

    This suits queries where term order matters little. The BM25 top 1000 are reordered; none are added or removed.
    """
    return _run_dependence_reranking(spark, data_dir, sequential=False)


def normalize_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's static prior, both raw and normalized over the whole collection.

    Normalization makes priors from different sources comparable. Missing priors default to 0, and lines with
    unknown docnos are reported.
    """
    articles, prior_lines = inputs.read_tables(
        spark, data_dir, "articles", "doc_priors"
    )
    return load_priors(
        articles, prior_lines, new_folder(spark, "unknown-priors")
    ).withColumnRenamed("prior", "raw_prior")


def _with_prior(spark: SparkSession, data_dir: str, run: DataFrame) -> DataFrame:
    run_with_docno = attach_meta(
        run, inputs.table(spark, data_dir, "articles"), ["docno"]
    )
    return with_document_priors(
        run_with_docno, inputs.table(spark, data_dir, "doc_priors")
    )


def rerank_static_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank by match score plus static prior ('added') and by the prior alone ('prior_only').

    Only the BM25 top 1000 are re-ranked, so a high prior cannot introduce a non-matching article.
    """
    run = materialize(_with_prior(spark, data_dir, search_bm25(spark, data_dir)))
    additive_run = add_prior(run).withColumn("model", F.lit("added"))
    prior_only_run = add_prior(reset_scores(run)).withColumn(
        "model", F.lit("prior_only")
    )
    return additive_run.union(prior_only_run).select(
        "qid", "model", "doc_id", "rank", "score"
    )


def rerank_priors_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank a stored index's run by adding priors matched by position: the n-th line to the n-th article.

    Positional matching needs no docnos, so articles with duplicate docnos get separate priors. No articles are
    added to or removed from a topic's results, and `old_rank` is the rank before re-ranking.
    """
    index = inputs.build_article_index(spark, data_dir, positions=None).open()
    topics, prior_lines = inputs.read_tables(spark, data_dir, "topics", "doc_priors")
    run = search(
        index, prepare_queries(topics, index.spec.analyzer), after=[positive_only]
    )
    run = with_priors_by_id(
        run.withColumn("old_rank", F.col("rank")),
        assign_priors_by_position(index.documents, prior_lines),
    )
    return add_prior(run).select("qid", "doc_id", "rank", "old_rank", "prior", "score")


def tune_length_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BM25's mean average precision for ten values of b, scored in one pass, and flag the best as `chosen`.

    Only topics with a relevant article are evaluated. Ties go to the smallest b.
    """
    topics, judgments, articles = inputs.read_tables(
        spark, data_dir, "topics", "judgments", "articles"
    )
    models = {str(tenths): partial(bm25, b=tenths / 10) for tenths in range(1, 11)}
    runs = compare_models(*inputs.index_and_queries(spark, data_dir), models)
    relevant_docs = learning.relevant_documents(judgments, topics, articles)
    metrics = learning.mean_average_precision(runs, relevant_docs, list(models))
    b_tenths = F.col("model").cast("int")
    best_b_tenths = F.min_by(
        b_tenths, F.struct(-round_score(F.col("mean_ap")), b_tenths)
    )
    metrics, totals = materialize_with_totals(metrics, best_b_tenths.alias("best"))
    is_best = b_tenths == totals["best"]
    return metrics.select(
        b_tenths.alias("b_tenths"), "n_topics", "mean_ap", is_best.alias("chosen")
    )


def _text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    index, queries = inputs.index_and_queries(spark, data_dir, fields=ARTICLE_FIELDS)
    return score_documents(
        index, queries, {"bm25": bm25, "title": restrict_to_fields(bm25, ["title"])}
    )


def _fit_and_store_weights(
    spark: SparkSession, data_dir: str, text_features: DataFrame
) -> DataFrame:
    """Fit the feature weights on all labelled topic-article pairs and store them."""
    topics, judgments, articles = inputs.read_tables(
        spark, data_dir, "topics", "judgments", "articles"
    )
    priors = with_document_priors(
        articles.select("doc_id", "docno"), inputs.table(spark, data_dir, "doc_priors")
    )
    examples = (
        learning.judged_documents(judgments.dropna(subset="relevance"), topics, priors)
        .join(text_features, ["qid", "doc_id"], "left")
        .withColumn("bias", F.lit(1.0))
        .select((F.col("relevance") > 0).cast("double").alias("label"), *FEATURES)
        .fillna(0.0)
    )
    return write_and_reload(
        learning.learn_weights(examples, FEATURES, L2_PENALTY),
        new_folder(spark, "weights"),
    )


def learn_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression weights for the match score, title score and prior.

    Each judged topic-article pair is a training example. Returns one row per feature, and stores the table
    for re-ranking.
    """
    return _fit_and_store_weights(spark, data_dir, _text_features(spark, data_dir))


def rerank_learned_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank each topic's BM25 top 1000 by the log odds of relevance under the stored learned weights.

    The weights are trained on the same topics, so this does not measure how well they generalize.
    """
    features = materialize(_text_features(spark, data_dir))
    weights = {
        row.feature: row.weight
        for row in _fit_and_store_weights(spark, data_dir, features).take(len(FEATURES))
    }
    run = _with_prior(
        spark, data_dir, rank_scores(features.withColumn("score", F.col("bm25")))
    )
    reranked = learning.rerank_with_weights(run.withColumn("bias", F.lit(1.0)), weights)
    return reranked.select("qid", "doc_id", "rank", "score")
