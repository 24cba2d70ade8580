"""Index documents as they arrive and keep the results of standing queries up to date.

The index stores counts rather than scores, and counts can be summed in any order. No watermark is
needed: late documents are added to their segment, and the result is independent of batch boundaries.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexloom.index.build import add_vectors
from lexloom.index.inversion import term_vectors
from lexloom.index.model import IndexSpec
from lexloom.index.segments import fold_similar_segments
from lexloom.index.store import StoredIndex
from lexloom.models.evidence import Model
from lexloom.operators.ordering import DEFAULT_DEPTH
from lexloom.operators.queries import prepare_queries
from lexloom.operators.search import DEFAULT_MODEL, search
from lexloom.streaming.batches import start
from lexloom.streaming.tables import BatchTable

_WRITER = "_stream"


def index_stream(
    documents: DataFrame,
    spec: IndexSpec,
    folder: str,
    segment: Column | None = None,
    interval: str | None = None,
    after_batch: Callable[[StoredIndex, int], None] | None = None,
) -> StreamingQuery:
    """Add a stream of tokenised documents to the index in `folder`, creating the index if it does not exist.

    `segment` gives each document's segment number, such as its hour. By default each batch is one segment.
    A batch becomes searchable atomically, and its cost is independent of the index size.
    An index supports one writer at a time, so run maintenance such as `segments.tidy` in `after_batch`.
    """
    spark = documents.sparkSession
    if not StoredIndex.exists(spark, folder):
        StoredIndex.create(spark, folder, spec).commit()
    elif StoredIndex.load(spark, folder).spec != spec:
        raise ValueError(f"the index in {folder} was built with other settings")

    def index_batch(batch_df: DataFrame, batch_no: int) -> None:
        index = replace(StoredIndex.load(batch_df.sparkSession, folder), spec=spec)
        if batch_no > index.applied.get(_WRITER, -1):
            updated_index = add_vectors(index, term_vectors(batch_df, spec))
            index = replace(
                updated_index, applied={**index.applied, _WRITER: batch_no}
            ).commit()
        if after_batch:
            after_batch(index, batch_no)

    if segment is not None:
        documents = documents.withColumn("segment", segment)
    return start(documents, index_batch, folder, interval)


def search_live(
    documents: DataFrame,
    spec: IndexSpec,
    topics: DataFrame,
    folder: str,
    model: Model = DEFAULT_MODEL,
    k: int = DEFAULT_DEPTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Index the stream and refresh the topics' results after every batch. Read them with `read_live_results`.

    Each batch changes the collection statistics and therefore every score, so the query terms' postings
    are rescored without rereading any text. Small segments are compacted as they accumulate.
    """
    queries = prepare_queries(topics, spec.analyzer)

    def refresh_results(index: StoredIndex, batch_no: int) -> None:
        run = search(fold_similar_segments(index).open(), queries, model, k)
        BatchTable(index.spark, f"{folder}/results").replace(run, batch_no)

    return index_stream(
        documents,
        spec,
        f"{folder}/index",
        interval=interval,
        after_batch=refresh_results,
    )


def read_live_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the search results from the latest batch of `search_live`."""
    return BatchTable(spark, f"{folder}/results").read()
