"""Expand topic queries using relevance feedback."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.numeric import or_zero
from lexloom.index.build import build_index
from lexloom.index.model import Index, IndexSpec
from lexloom.jobs import retrieval
from lexloom.models.classic import bm25
from lexloom.models.expansion import EXPANSION_MODELS, Sample
from lexloom.operators import feedback
from lexloom.operators.analysis import Analyzer
from lexloom.operators.feedback import FEEDBACK_DOCUMENTS, Expansion
from lexloom.operators.learning import relevant_documents
from lexloom.operators.queries import prepare_queries
from lexloom.operators.search import search
from lexloom.plans import inputs
from lexloom.runtime.scratch import materialize, new_folder
from lexloom.sources.text_output import write_queries

# Divergence weights are small, so these variants compare term weights to nine decimal places.
VARIANTS = {
    "kl": Expansion(EXPANSION_MODELS["kl"], decimals=9),
    "bo2": Expansion(EXPANSION_MODELS["bo2"], decimals=9),
    "fixed_share": Expansion(fixed_share=0.4, decimals=9),
    "reweight": Expansion(n_terms=0, decimals=9),
}


def _index_and_queries(
    spark: SparkSession, data_dir: str, analyzer: Analyzer
) -> tuple[Index, DataFrame]:
    """Build the article index and prepare the topic queries.

    Feedback searches repeatedly and reads few documents, so a sorted index with term vectors is worth storing.
    """
    spec = IndexSpec(analyzer, direct=True)
    folder = new_folder(spark, "articles")
    index = build_index(inputs.tokenized_articles(spark, data_dir), spec, folder).open()
    return index, prepare_queries(inputs.table(spark, data_dir, "topics"), analyzer)


def _bm25_feedback(
    spark: SparkSession, data_dir: str, min_docs: int
) -> tuple[Index, DataFrame, DataFrame]:
    """Return the index, queries and terms of each query's top three BM25 articles, using the plain analyzer."""
    index, queries = _index_and_queries(spark, data_dir, inputs.PLAIN_ANALYZER)
    top_docs = search(index, queries, bm25, FEEDBACK_DOCUMENTS)
    return index, queries, feedback.feedback_terms(index, queries, top_docs, min_docs)


def _stemmed_index_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[Index, DataFrame]:
    return _index_and_queries(
        spark, data_dir, inputs.stemming_analyzer(spark, data_dir)
    )


def feedback_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every term in each topic's top three articles with all seven expansion models.

    `x` is the term's frequency in those articles and `fb_df` is the number that contain it. A non-query term
    that occurs in only one of several articles is likely noise and gets a weight of 0.
    """
    index, _, terms = _bm25_feedback(spark, data_dir, min_docs=1)
    sample = Sample.of(index.stats)
    supported = feedback.has_min_support(Expansion().min_docs)
    weights = [
        or_zero(F.when(supported, model.weight(sample))).alias(name)
        for name, model in EXPANSION_MODELS.items()
    ]
    return terms.select("qid", "term", "x", F.col("fb_df").cast("int"), *weights)


def expand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four expanded or reweighted variants of each topic from the same feedback, and write them as text.

    Returns one row per topic, `variant` and term, with its weight and whether it was `added`.
    """
    index, queries, terms = _bm25_feedback(spark, data_dir, Expansion().min_docs)
    terms = materialize(terms)
    variants = (
        feedback.expand_from_terms(queries, terms, index.stats, expansion).withColumn(
            "variant", F.lit(name)
        )
        for name, expansion in VARIANTS.items()
    )
    expanded = materialize(reduce(DataFrame.union, variants))
    write_queries(expanded, new_folder(spark, "expanded"), by=["qid", "variant"])
    return expanded.select(
        "qid", "variant", "term", F.col("q").alias("weight"), "added"
    )


def search_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a stored index, expand each topic from its top three articles, and search again.

    Expansion terms retrieve articles that cover the topic with different vocabulary. Returns the
    second-pass results.
    """
    index = inputs.build_article_index(
        spark, data_dir, positions=None, direct=True
    ).open()
    topics = inputs.table(spark, data_dir, "topics")
    return retrieval.feedback_search(index, topics, new_folder(spark, "feedback")).drop(
        "docno"
    )


def enrich_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the topics and expand them with weighted terms from the stored index of crawled pages.

    An external collection can supply vocabulary that the target collection is too small to provide. Topics
    that match no page keep their original terms.
    """
    index = inputs.build_page_index(spark, data_dir, positions=None, direct=True).open()
    enriched = retrieval.enrich_queries(
        index, inputs.table(spark, data_dir, "topics"), new_folder(spark, "enriched")
    )
    return enriched.withColumnRenamed("q", "weight")


def search_with_judged_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each topic from all articles judged relevant to it, and flag those articles in the new ranking.

    Hits where `is_feedback` is false are candidates for the next round of relevance assessment.
    """
    topics, judgments, articles = inputs.read_tables(
        spark, data_dir, "topics", "judgments", "articles"
    )
    index, queries = _stemmed_index_and_queries(spark, data_dir)
    relevant = relevant_documents(judgments, topics, articles)
    run = feedback.search_expanded(index, feedback.expand(index, queries, relevant))
    flagged_run = run.join(
        relevant.withColumn("is_feedback", F.lit(True)), ["qid", "doc_id"], "left"
    )
    return flagged_run.fillna(False, "is_feedback")


def search_iterated_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each topic until its top three articles stop changing, for at most five iterations.

    Each iteration starts from the original query, so expansion terms do not accumulate. Returns each
    topic's final results, with the number of iterations and whether it converged.
    """
    run = feedback.search_until_converged(*_stemmed_index_and_queries(spark, data_dir))
    return run.select(
        "qid", "doc_id", "rank", "score", F.col("passes").alias("n_rounds"), "converged"
    )
