"""Read a directory tree where each file is one plain-text or markup document, optionally compressed."""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexloom.functions import markup
from lexloom.operators.ordering import number_rows
from lexloom.runtime.scratch import materialize
from lexloom.sources.files import (
    DECOMPRESSION_ERRORS,
    content_extension,
    list_files,
    parse_files,
    read_decompressed_blocks,
)
from lexloom.sources.pages import DEFAULT_PAGE_LAYOUT

# File extensions supported by each reader.
READERS = {
    "plain": ["txt", "text", "tex", "bib"],
    "markup": ["html", "htm", "xhtml", "xml"],
}

_CONTENT_SCHEMA = (
    StructType().add("text", "string").add("problem", "string").add("detail", "string")
)


def read_tree(
    spark: SparkSession,
    folder: str,
    default_reader: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Return one row per file with `file_path`, `docno` (1-based, in path order), `reader` and visible `text`.

    Files of unknown type are never opened. `problem` is set for them and for files that fail to decompress.
    """
    extension = content_extension(F.col("file_path"))
    reader_exprs = [
        F.when(extension.isin(extensions), name) for name, extensions in READERS.items()
    ]
    files = number_rows(
        materialize(list_files(spark, folder, recursive)), ["file_path"], "docno"
    ).withColumns(
        {
            "docno": F.col("docno") + 1,
            "reader": F.coalesce(*reader_exprs, F.lit(default_reader)),
        }
    )
    visible_text = markup.visible_text(
        markup.strip_elements(F.col("text"), DEFAULT_PAGE_LAYOUT.skip)
    )
    parsed = parse_files(
        files.filter(F.col("reader").isNotNull()), _read_file_text, _CONTENT_SCHEMA
    )
    parsed = parsed.withColumn(
        "text",
        F.when(F.col("reader") == "markup", visible_text).otherwise(F.col("text")),
    )
    skipped = files.filter(F.col("reader").isNull()).select(
        "file_path", "docno", F.lit("unknown type").alias("problem")
    )
    return parsed.unionByName(skipped, allowMissingColumns=True)


def _read_file_text(name: str, stream: BinaryIO) -> Iterator[dict]:
    try:
        yield {
            "text": b"".join(read_decompressed_blocks(name, stream)).decode(
                errors="replace"
            )
        }
    except DECOMPRESSION_ERRORS as error:
        yield {"problem": "damaged file", "detail": str(error)}
