"""Batch lookups of lexicon entries, postings and metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.arrays import join_with_commas
from lexloom.functions.term_vectors import EXACT_POSITIONS
from lexloom.index.inversion import build_lexicon, invert, term_vectors
from lexloom.index.model import IndexSpec
from lexloom.index.restructure import add_reverse_meta
from lexloom.index.transient import index_for_terms
from lexloom.jobs.inspection import inspect_documents
from lexloom.operators.analysis import tokenize_columns
from lexloom.operators.joins import Lookup
from lexloom.operators.learning import judged_documents
from lexloom.operators.metadata import resolve_names, text_or_empty
from lexloom.operators.ordering import number_rows
from lexloom.operators.queries import prepare_queries
from lexloom.operators.search import matching_postings
from lexloom.operators.vocabulary import look_up_terms, prefix_range, terms_with_prefix
from lexloom.plans import inputs
from lexloom.plans.indexing import flatten_article_postings
from lexloom.plans.inputs import ARTICLE_FIELDS, PLAIN_ANALYZER
from lexloom.runtime.scratch import new_folder
from lexloom.sources.parquet import write_and_reload

BEGINNING_LENGTH = 3


def _build_article_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_lexicon(
        invert(
            term_vectors(
                inputs.tokenized_articles(spark, data_dir), IndexSpec(PLAIN_ANALYZER)
            )
        )
    )


def lookup_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each query term's ID and frequencies in a stored lexicon; unknown terms get a null ID and zero counts.

    Helps explain how many results a topic retrieves. Returns one row per topic and distinct term.
    """
    lexicon = write_and_reload(
        number_rows(_build_article_lexicon(spark, data_dir), ["term"], "term_id"),
        new_folder(spark, "lexicon"),
    )
    return look_up_terms(lexicon, inputs.plain_queries(spark, data_dir)).select(
        "qid", "term", "term_id", "df", "cf"
    )


def term_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find autocomplete candidates: all terms that share a three-character prefix with a query term.

    Returns one row per prefix `lo` and term, with the term's statistics and its alphabetical `ordinal`
    in the range.
    """
    query_terms = inputs.plain_queries(spark, data_dir).filter(
        F.length("term") >= BEGINNING_LENGTH
    )
    prefixes = query_terms.select(F.substring("term", 1, BEGINNING_LENGTH).alias("lo"))
    return terms_with_prefix(
        _build_article_lexicon(spark, data_dir), prefixes, BEGINNING_LENGTH
    )


def lookup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for each topic's terms in its judged articles. Unjudged articles are not tokenized.

    The postings provide raw features for relevance analysis: frequencies, lengths and positions.
    """
    topics, judgments, articles = inputs.read_tables(
        spark, data_dir, "topics", "judgments", "articles"
    )
    queries = inputs.plain_queries(spark, data_dir)
    judged_pairs = Lookup(
        judged_documents(judgments, topics, articles).select("qid", "doc_id")
    )
    judged_articles = judged_pairs.join(
        inputs.corpus(spark, data_dir), ["doc_id"], "left_semi"
    )
    documents = tokenize_columns(judged_articles, ARTICLE_FIELDS, PLAIN_ANALYZER)
    index = index_for_terms(
        documents, IndexSpec(PLAIN_ANALYZER, ARTICLE_FIELDS, EXACT_POSITIONS), queries
    )
    postings = judged_pairs.join(
        matching_postings(index, queries), ["qid", "doc_id"], "left_semi"
    )
    return flatten_article_postings(postings, "qid", "doc_id", "term")


def lookup_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each judged docno to the first matching article and return its metadata.

    `n_docs` counts the articles with that docno. For an unmatched docno, it is 0 and the other columns are
    null.
    """
    articles, judgments = inputs.read_tables(spark, data_dir, "articles", "judgments")
    articles = articles.withColumns(
        {col_name: text_or_empty(col_name) for col_name in ("url", "source")}
    )
    return resolve_names(
        judgments, articles, "docno", ["url", "source", "published_at"]
    )


def lookup_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms in each judged article that share a prefix with its topic's terms, using only a stored index.

    Helps explain why a relevant article was missed, for example because it uses a different word form.
    Prefixes are three characters long. A docno with no matching terms gets one row with an
    empty term, and an unknown docno has a null doc_id.
    """
    index = add_reverse_meta(
        inputs.build_article_index(spark, data_dir), ["docno", "url"]
    )
    topics, judgments = inputs.read_tables(spark, data_dir, "topics", "judgments")
    prefix = F.substring("term", 1, BEGINNING_LENGTH)
    prefix_ranges = prepare_queries(topics, index.spec.analyzer).select(
        "qid", *prefix_range(prefix)
    )
    topic_judgments = Lookup(topics.select("qid")).join(
        judgments, ["qid"], "left_semi", spread_by="docno"
    )
    document_terms = inspect_documents(
        spark, index.folder, topic_judgments, prefix_ranges, ["url"]
    )
    flattened = document_terms.withColumn(
        "positions", join_with_commas("positions")
    ).fillna("", ["term", "positions"])
    count_cols = ["df", "cf", "tf"]
    return flattened.fillna(0, count_cols).select(
        "qid", "docno", "term", "doc_id", "url", "dl", *count_cols, "positions"
    )
