"""Helpers for reading file streams and starting micro-batch queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from lexloom.runtime.scratch import unique_name


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive at `path`, reading each file once."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def poll(
    spark: SparkSession, callback: Callable[[], None], folder: str, interval: str | None
) -> StreamingQuery:
    """Call `callback` every `interval`, or once if no interval is set. The callback must track its own progress."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return start(
        ticks, lambda *_: callback(), f"{folder}/{unique_name('_ticks')}", interval
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that triggers every `interval`, or with `availableNow` if no interval is set.

    The checkpoint is stored in the output `folder`, so restarting with the same folder resumes the
    query. Any in-flight batch is then replayed, so `process_batch` must be idempotent.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/_progress")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
