"""Run the streaming jobs over all available files of an input table and read back their output."""

from pyspark.sql import DataFrame, SparkSession

from lexloom.index.model import IndexSpec
from lexloom.index.segments import tidy
from lexloom.index.store import StoredIndex
from lexloom.models.classic import bm25
from lexloom.operators.analysis import tokenize_columns
from lexloom.plans import inputs
from lexloom.plans.inputs import ARTICLE_FIELDS, PLAIN_ANALYZER
from lexloom.plans.maintenance import RETAINED_HOURS, segment_lexicons
from lexloom.runtime.scratch import new_folder
from lexloom.sources.parquet import repartition_if_needed
from lexloom.streaming.batches import read_parquet_stream
from lexloom.streaming.indexing import index_stream, read_live_results, search_live
from lexloom.streaming.ingest import deduplicate_item_stream, read_unique_documents
from lexloom.streaming.lexicon import read_running_lexicon, track_lexicon

FILES_PER_BATCH = 1000


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = inputs.table_path(data_dir, name)
    # Pass the path as a glob so that it can refer to either a single file or a directory.
    return read_parquet_stream(
        spark, f"{path[:-1]}[{path[-1]}]", inputs.SCHEMAS[name], FILES_PER_BATCH
    )


def _read_article_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        _read_table_stream(spark, data_dir, "articles"),
        inputs.table_path(data_dir, "articles"),
        "doc_id",
    )


def index_article_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the article stream into one segment per arrival hour and return each segment's lexicon.

    Each micro-batch is searchable as soon as it is committed, and late articles still go to the segment for their hour.
    `segment_docs` is the number of articles in the segment.
    """
    output_dir = new_folder(spark, "article-stream")
    spec = inputs.article_spec(spark, data_dir, positions=None)
    documents = tokenize_columns(
        _read_article_stream(spark, data_dir), ARTICLE_FIELDS, spec.analyzer
    )
    index_stream(documents, spec, output_dir, inputs.arrival_hour()).awaitTermination()
    return segment_lexicons(StoredIndex.load(spark, output_dir))


def stream_sliding_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the article stream, retain only the latest 24 hours after each micro-batch, and return the lexicon.

    This bounds the data a search scans, however long the stream runs. Expired files stay on disk for
    in-flight searches until the directories listed by `superseded_folders` are explicitly deleted.
    """

    def maintain_index(index: StoredIndex, _: int) -> None:
        tidy(index, keep_segments=RETAINED_HOURS)

    output_dir = new_folder(spark, "sliding-index")
    documents = tokenize_columns(
        _read_article_stream(spark, data_dir), ARTICLE_FIELDS, PLAIN_ANALYZER
    )
    index_stream(
        documents,
        IndexSpec(PLAIN_ANALYZER),
        output_dir,
        inputs.arrival_hour(),
        after_batch=maintain_index,
    ).awaitTermination()
    return StoredIndex.load(spark, output_dir).lexicon()


def stream_running_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running term counts and collection totals over the article stream.

    This gives current term statistics without building postings. The final counts match a batch computation.
    """
    output_dir = new_folder(spark, "running-lexicon")
    track_lexicon(
        _read_article_stream(spark, data_dir), inputs.article_tokens(), output_dir
    ).awaitTermination()
    return read_running_lexicon(spark, output_dir)


def stream_unique_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of redelivered and refetched items, keeping the earliest valid item per docno.

    The earliest item is the one with the lowest item_no, even if it arrives last. Returns one row per docno.
    """
    output_dir = new_folder(spark, "unique-items")
    deduplicate_item_stream(
        _read_table_stream(spark, data_dir, "stream_items"), output_dir
    ).awaitTermination()
    return read_unique_documents(spark, output_dir).select(
        "docno", "item_no", "stream_id", "n_chars"
    )


def stream_live_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each topic's BM25 ranking as articles arrive and return the latest results.

    Once the stream has finished, the results match `search_bm25`.
    """
    output_dir = new_folder(spark, "live-search")
    topics = inputs.table(spark, data_dir, "topics")
    documents = tokenize_columns(
        _read_article_stream(spark, data_dir), ARTICLE_FIELDS, PLAIN_ANALYZER
    )
    search_live(
        documents, IndexSpec(PLAIN_ANALYZER), topics, output_dir, bm25
    ).awaitTermination()
    return read_live_results(spark, output_dir)
