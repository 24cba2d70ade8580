"""Readers for the input tables (one `<name>.parquet` each) and index builders shared by several plans."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.names import epoch_hour
from lexloom.functions.term_vectors import EXACT_POSITIONS, Positions
from lexloom.index.build import build_index
from lexloom.index.model import Index, IndexSpec
from lexloom.index.store import StoredIndex
from lexloom.index.transient import index_for_terms, transient_index
from lexloom.jobs.indexing import index_pages, index_table
from lexloom.operators.analysis import Analyzer, Stem, tokenize_columns
from lexloom.operators.queries import prepare_queries
from lexloom.runtime.scratch import new_folder, shared_folder
from lexloom.sources.items import (
    DELIVERED_ITEM_SCHEMA,
    deduplicate_items,
    surface_forms,
    tokenize_items,
    usable,
)
from lexloom.sources.lists import blacklisted_docnos, with_stop_lists
from lexloom.sources.parquet import read_corpus

SCHEMAS = {
    "articles": """doc_id long, docno string, feed string, source string, lang string, url string,
        title string, body string, published_at timestamp, arrived_at timestamp""",
    "stream_items": DELIVERED_ITEM_SCHEMA,
    "tagged_pages": "page_no long, docno string, url string, html string",
    "chunk_files": "file_path string, file_bytes binary",
    "corpus_files": "file_path string, corpus string, file_bytes binary",
    "documents": "doc_id long, text string",
    "language_texts": "text_id long, lang string, body string",
    "benchmark": "item_id long, text string",
    "topics": "qid string, query_text string, site string, scopes string, first_rank int, last_rank int",
    "query_clauses": """clause_id long, qid string, kind string, terms array<string>, occur string,
        field_name string, weight double, window_size int""",
    "judgments": "qid string, docno string, relevance int",
    "doc_priors": "line_no long, docno string, prior_score double",
    "list_lines": "line_no long, list_name string, line_text string",
    "stop_words": "list_name string, word string",
    "stem_forms": "lang string, term string, stem string",
}

ARTICLE_FIELDS = ("title", "body")
SENTENCE_POSITIONS = Positions(delimiters=(".", "!", "?"))

# The sample article and item indexes cap term positions at this value. The library itself sets no limit.
LAST_POSITION = 100_000
LIMITED_POSITIONS = Positions(limit=LAST_POSITION)

# ASCII word tokenization without stop word removal or stemming.
PLAIN_ANALYZER = Analyzer()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def corpus(
    spark: SparkSession, data_dir: str, name: str = "articles", key: str = "doc_id"
) -> DataFrame:
    """Read an input table for text analysis."""
    return read_corpus(spark, table_path(data_dir, name), key, SCHEMAS[name])


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stream items, including duplicate deliveries."""
    return corpus(spark, data_dir, "stream_items", "item_no")


def tagged_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream item's body tokens from the `serif` tagger, including punctuation."""
    bodies = items(spark, data_dir).select(
        "item_no", surface_forms(F.col("body"), "serif").alias("tokens")
    )
    return deduplicate_items(bodies).withColumnRenamed("item_no", "doc_id")


def tokenized_items(
    spark: SparkSession, data_dir: str, fields: Mapping[str, Collection[str]]
) -> DataFrame:
    """Tokenize and deduplicate the usable stream items, renaming `item_no` to `doc_id`."""
    return deduplicate_items(
        tokenize_items(usable(items(spark, data_dir)), fields)
    ).withColumnRenamed("item_no", "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages, copying `page_no` to `doc_id`."""
    return corpus(spark, data_dir, "tagged_pages", "page_no").withColumn(
        "doc_id", F.col("page_no")
    )


def list_lines(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read the lines of a manually maintained list."""
    return table(spark, data_dir, "list_lines").filter(F.col("list_name") == list_name)


def blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the docnos to exclude from indexing."""
    return blacklisted_docnos(list_lines(spark, data_dir, "blacklist"))


def stop_word_analyzer(
    spark: SparkSession, data_dir: str, analyzer: Analyzer, *list_names: str
) -> Analyzer:
    """Prepend stop word removal to `analyzer`, using the named stop lists (all lists by default)."""
    stop_words = table(spark, data_dir, "stop_words")
    selected_words = (
        stop_words.filter(F.col("list_name").isin(*list_names))
        if list_names
        else stop_words
    )
    return with_stop_lists(analyzer, selected_words, "word", shared_folder(spark))


def stemming_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Build the default analyzer: ASCII word tokenization, all stop lists and Porter stemming."""
    return stop_word_analyzer(spark, data_dir, Analyzer(stages=[Stem()]))


def article_spec(spark: SparkSession, data_dir: str, **overrides) -> IndexSpec:
    """Return the article index spec. Defaults to stemming, positions, title and body fields, and docno and url metadata."""
    return replace(
        IndexSpec(
            stemming_analyzer(spark, data_dir),
            ARTICLE_FIELDS,
            LIMITED_POSITIONS,
            ["docno", "url"],
        ),
        **overrides,
    )


def article_tokens(analyzer: Analyzer = PLAIN_ANALYZER) -> Column:
    """Return an article's title tokens followed by its body tokens."""
    return analyzer.tokens(*map(F.col, ARTICLE_FIELDS))


def tokenized_articles(
    spark: SparkSession, data_dir: str, analyzer: Analyzer = PLAIN_ANALYZER
) -> DataFrame:
    return tokenize_columns(corpus(spark, data_dir), ARTICLE_FIELDS, analyzer)


def arrival_hour() -> Column:
    """Return the epoch hour of `arrived_at`, used as the article's segment number."""
    return epoch_hour(F.col("arrived_at"))


def build_article_index(spark: SparkSession, data_dir: str, **overrides) -> StoredIndex:
    """Build the default article index, applying `overrides` to its spec."""
    return index_table(
        corpus(spark, data_dir),
        new_folder(spark, "articles"),
        article_spec(spark, data_dir, **overrides),
    )


def build_page_index(spark: SparkSession, data_dir: str, **overrides) -> StoredIndex:
    """Index the crawled pages using the article spec, with uncapped positions by default."""
    spec = article_spec(spark, data_dir, **{"positions": EXACT_POSITIONS} | overrides)
    return index_pages(pages(spark, data_dir), new_folder(spark, "pages"), spec)


def build_hourly_article_index(
    spark: SparkSession, data_dir: str, spec: IndexSpec
) -> StoredIndex:
    """Build a stored article index with one segment per arrival hour."""
    documents = tokenized_articles(spark, data_dir, spec.analyzer).withColumn(
        "segment", arrival_hour()
    )
    return build_index(documents, spec, new_folder(spark, "hourly"))


def build_index_with_latest_day_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[StoredIndex, DataFrame]:
    """Return an index of the articles that arrived before the latest UTC date, and that date's tokenized articles."""
    latest_hour = (
        table(spark, data_dir, "articles").agg(F.max(arrival_hour())).first()[0] or 0
    )
    is_latest_day = arrival_hour() >= latest_hour - latest_hour % 24
    articles = corpus(spark, data_dir)
    spec = article_spec(spark, data_dir, positions=None)
    index = index_table(
        articles.filter(~is_latest_day), new_folder(spark, "articles"), spec
    )
    return index, tokenize_columns(
        articles.filter(is_latest_day), ARTICLE_FIELDS, spec.analyzer
    )


def build_plain_index(
    spark: SparkSession, data_dir: str, terms: DataFrame | None = None, **settings
) -> Index:
    """Build a transient article index with the plain analyzer, optionally restricted to `terms`."""
    documents = tokenized_articles(spark, data_dir)
    spec = IndexSpec(PLAIN_ANALYZER, **settings)
    return (
        transient_index(documents, spec)
        if terms is None
        else index_for_terms(documents, spec, terms)
    )


def plain_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the topics to weighted query terms with the plain analyzer."""
    return prepare_queries(table(spark, data_dir, "topics"), PLAIN_ANALYZER)


def index_and_queries(
    spark: SparkSession, data_dir: str, **settings
) -> tuple[Index, DataFrame]:
    """Return a transient index restricted to the topics' terms, along with the plain queries."""
    queries = plain_queries(spark, data_dir)
    return build_plain_index(spark, data_dir, queries, **settings), queries


def long_literal(value: int) -> Column:
    """Return a bigint literal, even if the value fits in an int."""
    return F.lit(value).cast("long")
