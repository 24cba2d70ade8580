"""Continuously ingest chunk files and stream items into document tables."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from lexloom.functions.names import epoch_hour, parse_utc_timestamp
from lexloom.operators.joins import Lookup
from lexloom.operators.metadata import text_or_empty
from lexloom.operators.ordering import number_rows
from lexloom.runtime.scratch import materialize, materialize_with_totals
from lexloom.sources.chunks import decode_chunks
from lexloom.sources.files import list_files
from lexloom.sources.items import (
    flatten_items,
    item_rejection_reason,
    drop_tagger_output,
)
from lexloom.streaming.batches import poll, start
from lexloom.streaming.tables import BatchTable, sum_by_keys

logger = logging.getLogger(__name__)

UNKNOWN_HOUR = -1

_CLAIMS_SCHEMA = "file_path string, location string, n_bytes long, batch_no long"
_COUNTS_SCHEMA = "source string, fetch_hour long, n_records long, n_usable long"


def ingested_documents(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of usable items appended by `ingest_chunks`."""
    return BatchTable(spark, f"{folder}/documents")


def ingest_counts(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of decoded and usable record counts from `ingest_chunks`, per `source` and `fetch_hour`."""
    return BatchTable(spark, f"{folder}/counts", sum_by_keys(["source", "fetch_hour"]))


def damaged_files(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of corrupt files that `ingest_chunks` could not fully read."""
    return BatchTable(spark, f"{folder}/damaged")


def ingest_chunks(
    spark: SparkSession,
    input_path: str,
    folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Poll `input_path` recursively and decode each chunk file once. Move files in only when fully written.

    Spark's file source skips names starting with '_' or '.' and tracks all file names on the driver.
    Instead, the executors list the input files, and a claims table records the batch assigned to each file.
    """
    claims = BatchTable(spark, f"{folder}/claims")
    counts = ingest_counts(spark, folder)
    claims.declare(StructType.fromDDL(_CLAIMS_SCHEMA))
    counts.declare(StructType.fromDDL(_COUNTS_SCHEMA))

    def ingest_new_files() -> None:
        last_batch_no = claims.last_batch()
        new_files = materialize(
            list_files(spark, input_path).join(claims.read(), "file_path", "left_anti")
        )
        if n_new_files := new_files.count():
            batch_size = files_per_batch or n_new_files
            numbered = number_rows(new_files, ["file_path"], "batch_no")
            new_claims = numbered.withColumn(
                "batch_no", last_batch_no + 1 + F.floor(F.col("batch_no") / batch_size)
            )
            claims.add(new_claims, last_batch_no + math.ceil(n_new_files / batch_size))
        for batch_no in range(counts.last_batch() + 1, claims.last_batch() + 1):
            _ingest_batch(
                claims.read().filter(F.col("batch_no") == batch_no), batch_no, folder
            )

    return poll(spark, ingest_new_files, folder, interval)


def _ingest_batch(files: DataFrame, batch_no: int, folder: str) -> None:
    """Ingest one batch of files. Counts are committed last, so a batch without them is retried."""
    spark = files.sparkSession
    decoded = drop_tagger_output(decode_chunks(files))
    decoded, totals = materialize_with_totals(
        decoded, F.count("problem").alias("damaged")
    )
    if totals["damaged"]:
        logger.warning(
            "batch %d of %s had %d damaged files", batch_no, folder, totals["damaged"]
        )
    items = decoded.filter(F.col("problem").isNull())
    hour = F.coalesce(
        epoch_hour(parse_utc_timestamp(F.col("stream_time.zulu_timestamp"))),
        F.lit(UNKNOWN_HOUR),
    )
    counts = items.groupBy(text_or_empty("source"), hour.alias("fetch_hour")).agg(
        F.count("*").alias("n_records"),
        F.count_if(item_rejection_reason().isNull()).alias("n_usable"),
    )
    ingested_documents(spark, folder).add(
        flatten_items(items, "file_path", "record_no"), batch_no
    )
    damaged_files(spark, folder).add(
        decoded.dropna(subset="problem").select("file_path", "detail"), batch_no
    )
    ingest_counts(spark, folder).add(counts, batch_no)


def read_unique_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `deduplicate_item_stream`, returning one document per docno."""
    stored = BatchTable(spark, folder).read()
    superseded = Lookup(stored.select(F.col("replaces").alias("item_no")).dropna())
    return superseded.join(
        stored.drop("replaces"), ["item_no"], "left_anti", spread_by=None
    )


def deduplicate_item_stream(
    items: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate usable items by docno, keeping the lowest item_no regardless of arrival order.

    Spark's streaming deduplication keeps the first arrival and holds every docno in state, so batches
    are compared with the stored keys instead. Each batch appends only its inserts and updates, with any
    superseded item recorded in `replaces`, so an upsert never reads or shuffles stored text.
    """

    def upsert(batch_df: DataFrame, batch_no: int) -> None:
        table = BatchTable(batch_df.sparkSession, folder)
        documents = materialize(batch_df)
        candidates = Lookup(
            documents.groupBy("docno").agg(F.min("item_no").alias("item_no"))
        )
        existing = candidates.join(
            candidates.prune(table.read(), "docno"),
            ["docno"],
            "left_semi",
            spread_by=None,
        )
        current_keys = existing.groupBy("docno").agg(F.min("item_no").alias("replaces"))
        should_upsert = F.col("replaces").isNull() | (
            F.col("item_no") < F.col("replaces")
        )
        upsert_keys = Lookup(
            candidates.table.join(current_keys, "docno", "left")
            .filter(should_upsert)
            .drop("docno")
        )
        upserts = upsert_keys.join(
            documents, ["item_no"], spread_by=None
        ).repartitionByRange("docno")
        table.add(
            upserts.dropDuplicates(["docno"]).sortWithinPartitions("docno"), batch_no
        )

    flattened = flatten_items(items, "item_no")
    BatchTable(items.sparkSession, folder).declare(
        StructType([*flattened.schema]).add("replaces", "long")
    )
    return start(flattened, upsert, folder, interval)
