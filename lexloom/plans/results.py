"""Filter, paginate, summarize and describe search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.display import ESCAPES, clean_text, summarize
from lexloom.jobs.retrieval import search_pages
from lexloom.models.classic import bm25
from lexloom.operators import statistics
from lexloom.operators.metadata import attach_meta
from lexloom.operators.results import (
    highlight_query_words,
    paginate,
    filter_by_site_and_scope,
    with_display_text,
)
from lexloom.operators.search import score_documents, search
from lexloom.plans import inputs
from lexloom.plans.inputs import ARTICLE_FIELDS, PLAIN_ANALYZER
from lexloom.plans.ranking import search_bm25

PAGE_SIZE = 10


def _first_page(spark: SparkSession, data_dir: str, keys: Sequence[str]) -> DataFrame:
    topics, articles = inputs.read_tables(spark, data_dir, "topics", "articles")
    run = search(*inputs.index_and_queries(spark, data_dir), bm25, PAGE_SIZE)
    return with_display_text(run, topics, articles, keys, PLAIN_ANALYZER)


def filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each topic's BM25 run by its site and scopes, and return the requested page.

    The remaining hits are renumbered, and `old_rank` is the rank before filtering.
    """
    topics, articles = inputs.read_tables(spark, data_dir, "topics", "articles")
    run = attach_meta(search_bm25(spark, data_dir), articles, ["docno", "url"])
    return paginate(filter_by_site_and_scope(run, topics), topics).select(
        "qid", "doc_id", "rank", "old_rank", "score"
    )


def result_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short query-biased snippet for each hit on the first page.

    The snippet is the body sentence that best matches the query terms, plus a second sentence if it fits.
    """
    snippet = summarize(F.col("body"), F.col("words")).alias("snippet")
    return _first_page(spark, data_dir, ["body"]).select(
        "qid", "doc_id", "rank", snippet
    )


def decorate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for each first-page hit: cleaned, escaped for HTML, XML and URLs, and highlighted.

    Crawled text is untrusted, so it is escaped before any markup is added to it.
    """
    title = clean_text(F.col("title"))
    return _first_page(spark, data_dir, ["docno", "title", "url"]).select(
        "qid",
        "doc_id",
        "rank",
        clean_text(F.col("docno")).alias("docno"),
        title.alias("title"),
        ESCAPES["html"](title).alias("title_html"),
        ESCAPES["xml"](title).alias("title_xml"),
        highlight_query_words(F.col("title")).alias("title_emph"),
        ESCAPES["url"](clean_text(F.col("url"))).alias("url_encoded"),
    )


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build result pages from a stored index: ranked, filtered, paginated, summarized, escaped and highlighted.

    The index stores titles and bodies as metadata, so no source lookup is needed. Highlighting uses the
    original query words.
    """
    index = inputs.build_article_index(
        spark, data_dir, positions=None, meta=["docno", "url", *ARTICLE_FIELDS]
    )
    return search_pages(index.open(), inputs.table(spark, data_dir, "topics"))


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each topic's BM25 scores over all matching articles.

    Shows whether a topic's scores separate a few good hits from many poor ones, and provides the basis for
    score normalization. Statistics are exact, with no top-k limit.
    """
    return statistics.describe_scores(
        score_documents(*inputs.index_and_queries(spark, data_dir), {"score": bm25})
    )
