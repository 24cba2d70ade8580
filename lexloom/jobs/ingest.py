"""Ingest raw input into validated tables and report all rejected records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.operators.metadata import truncate_columns
from lexloom.operators.ordering import number_rows
from lexloom.operators.priors import (
    with_document_priors,
    scale_priors,
    find_unmatched_lines,
)
from lexloom.runtime.scratch import materialize
from lexloom.sources import items as stream_items
from lexloom.sources.chunks import decode_chunks
from lexloom.sources.files import list_files
from lexloom.sources.parquet import write_and_reload

logger = logging.getLogger(__name__)


def convert_chunk_files(
    spark: SparkSession, chunk_folder: str, output: str
) -> DataFrame:
    """Decode a folder's chunk files into the `items` table and return it. Corrupt files are listed in `damaged`."""
    decoded = materialize(decode_chunks(list_files(spark, chunk_folder)))
    corrupt = write_and_reload(
        decoded.dropna(subset="problem").select("file_path", "detail"),
        f"{output}/damaged",
    )
    if n_corrupt := corrupt.count():
        logger.warning(
            "%d damaged chunk files are listed in %s/damaged", n_corrupt, output
        )
    return write_and_reload(
        decoded.filter(F.col("problem").isNull()).drop("problem", "detail"),
        f"{output}/items",
    )


def validate_items(items: DataFrame, output: str) -> DataFrame:
    """Return the valid items as flattened, deduplicated documents.

    Items with a null doc_id are written in full to the `quarantine` table; `dropped` holds rejection counts by reason.
    """
    stream_items.deduplicate_items(
        items.filter(F.col("doc_id").isNull())
    ).write.parquet(f"{output}/quarantine")
    rejections = (
        items.select("item_no", stream_items.item_rejection_reason().alias("problem"))
        .dropna()
        .distinct()
    )
    for reason, count in write_and_reload(
        rejections.groupBy("problem").count(), f"{output}/dropped"
    ).collect():
        logger.warning("%d items dropped: %s", count, reason)
    return stream_items.deduplicate_items(stream_items.flatten_items(items, "item_no"))


def write_item_meta(items: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write and return the fixed-width metadata of the valid items, assigning `meta_id` in `item_no` order."""
    items_with_meta = stream_items.usable(items).withColumns(stream_items.item_meta())
    metadata = items_with_meta.select("item_no", *stream_items.META_WIDTHS)
    truncated = truncate_columns(metadata, stream_items.META_WIDTHS, strict).distinct()
    return write_and_reload(number_rows(truncated, ["item_no"], "meta_id"), output)


def load_priors(
    documents: DataFrame, prior_lines: DataFrame, report_path: str
) -> DataFrame:
    """Return each document's raw and scaled prior. Lines with unmatched docnos are written to `report_path`."""
    if n_unmatched := write_and_reload(
        find_unmatched_lines(documents, prior_lines), report_path
    ).count():
        logger.warning(
            "%d prior lines name no document; they are listed in %s",
            n_unmatched,
            report_path,
        )
    return scale_priors(
        with_document_priors(documents, prior_lines).select("doc_id", "prior")
    )
