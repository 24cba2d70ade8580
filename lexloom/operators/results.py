"""Result presentation for a run: filtering, pagination, snippets and highlighting.

All of these run after top-k, which bounds the number of rows per query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.display import clean_text, escape_html, highlight, summarize
from lexloom.functions.names import in_scope, matches_site
from lexloom.functions.numeric import or_zero
from lexloom.operators.analysis import Analyzer
from lexloom.operators.metadata import attach_meta
from lexloom.operators.ordering import rerank


def filter_by_site_and_scope(run: DataFrame, topics: DataFrame) -> DataFrame:
    """Keep hits whose `url` matches the topic's `site` and whose `docno` is in its `scopes`, then re-rank.

    The original rank is kept as `old_rank`.
    """
    is_match = matches_site(F.col("url"), F.col("site")) & in_scope(
        F.col("docno"), F.col("scopes")
    )
    filtered = (
        run.join(topics.select("qid", "site", "scopes"), "qid")
        .filter(is_match)
        .drop("site", "scopes")
    )
    return rerank(filtered.withColumn("old_rank", F.col("rank")), order=["old_rank"])


def paginate(run: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the hits from each topic's `first_rank` to its `last_rank`, inclusive; null means unbounded."""
    rank = F.col("rank")
    on_page = rank.between(or_zero(F.col("first_rank")), F.coalesce("last_rank", rank))
    return (
        run.join(topics.select("qid", "first_rank", "last_rank"), "qid")
        .filter(on_page)
        .select(*run.columns)
    )


def collapse(run: DataFrame, key: str) -> DataFrame:
    """Deduplicate each query's hits by `key`, keeping the top-ranked one. Hits with a null key are all kept."""
    best = F.min("rank").over(Window.partitionBy("qid", key))
    deduped = (
        run.repartition("qid")
        .withColumn("_keep", F.col(key).isNull() | (F.col("rank") == best))
        .filter("_keep")
    )
    return rerank(deduped.drop("_keep"), order=["rank"])


def with_display_text(
    run: DataFrame,
    topics: DataFrame,
    documents: DataFrame,
    keys: Sequence[str],
    analyzer: Analyzer,
) -> DataFrame:
    """Add the query's `words`, without stemming or stopword removal, and the document columns `keys`.

    The document text is joined last, so for a small run it is summarised in the scan stage and never shuffled.
    """
    words = topics.select("qid", analyzer.tokens(F.col("query_text")).alias("words"))
    return attach_meta(run.join(words, "qid"), documents, keys)


def highlight_query_words(text: Column) -> Column:
    """Return HTML-escaped text with the row's query `words` in bold."""
    return highlight(escape_html(clean_text(text)), F.col("words"))


def build_result_pages(
    run: DataFrame, topics: DataFrame, documents: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Build each topic's result page from `documents` with docno, url, title and body."""
    page_hits = paginate(
        filter_by_site_and_scope(attach_meta(run, documents, ["docno", "url"]), topics),
        topics,
    )
    return with_display_text(
        page_hits, topics, documents, ["title", "body"], analyzer
    ).select(
        *run.columns,
        "docno",
        "url",
        highlight_query_words(F.col("title")).alias("title_emph"),
        highlight_query_words(summarize(F.col("body"), F.col("words"))).alias(
            "snippet_emph"
        ),
    )
