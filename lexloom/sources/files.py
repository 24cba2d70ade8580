"""List and read raw files on the executors.

Spark's binaryFile source holds the entire listing on the driver, skips empty and hidden
files, and loads each file fully into memory. Here the listing is a DataFrame that can be joined with a file
list before any file is opened, and parsers read from a stream.
"""

import bz2
import gzip
import lzma
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexloom.functions.tokens import lower_case
from lexloom.runtime import folders
from lexloom.runtime.scratch import materialize_with_totals
from lexloom.sources.rows import flat_map

# Exceptions that decompressors raise for truncated or malformed input.
DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, lzma.LZMAError, zlib.error)

_OPENERS = {"gz": gzip.open, "bgz": gzip.open, "bz2": bz2.open, "xz": lzma.open}
_COMPRESSION_SUFFIX_PATTERN = rf"(?i)\.(?:{'|'.join(_OPENERS)})\z"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SCHEME_AND_AUTHORITY = r"^(\w+):(?://([^/]*))?"
_FAN_OUT_LEVELS = 2
_BLOCK_BYTES = 1 << 16
_BYTES_PER_TASK = 32 << 20
_OPEN_COST_BYTES = 4 << 10

_ENTRY_SCHEMA = StructType().add("location", "string").add("n_bytes", "long")
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    scheme, authority, path = re.fullmatch(
        f"{_SCHEME_AND_AUTHORITY}(.*)", location, re.DOTALL
    ).groups("")
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, base_path.rstrip("/") + path


def list_files(
    spark: SparkSession, directory: str, recursive: bool = True
) -> DataFrame:
    """List the files under `directory` with their relative `file_path`, full `location` and size `n_bytes`.

    The top levels are expanded one at a time, then the subtrees below them are traversed in parallel.
    A viewfs directory must be within a single mount, and the returned locations point to the mounted filesystem.
    """
    if not folders.exists(spark, directory):
        raise FileNotFoundError(directory)
    root = folders.resolve_path(spark, directory).rstrip("/")
    entries = (
        spark.range(1, numPartitions=1)
        .select(F.lit(root), F.lit(None).cast("long"))
        .toDF(*_ENTRY_SCHEMA.names)
    )
    for _ in range(_FAN_OUT_LEVELS if recursive else 0):
        entries = flat_map(
            entries, partial(_expand_folder, recursive=False), _ENTRY_SCHEMA
        )
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "location")
    files = flat_map(
        entries, partial(_expand_folder, recursive=recursive), _ENTRY_SCHEMA
    ).dropna()
    return files.select(
        F.substr("location", F.lit(len(root) + 2)).alias("file_path"), "*"
    )


def _expand_folder(entry: dict, recursive: bool) -> Iterator[dict]:
    """Yield the children of a directory entry (null `n_bytes`), or the entry itself if it is a file."""
    if entry["n_bytes"] is not None:
        yield entry
        return
    filesystem, path = resolve_filesystem(entry["location"])
    for child in filesystem.get_file_info(fs.FileSelector(path, recursive=recursive)):
        if child.type in (fs.FileType.File, fs.FileType.Directory):
            yield {
                "location": entry["location"] + child.path.removeprefix(path),
                "n_bytes": child.size,
            }


def parse_files(
    files: DataFrame,
    parser: Callable[..., Iterable[dict]],
    schema: StructType,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Call `parser` with each file's path, open stream and `arg_cols` values, prepending the file's columns to each row."""
    read_cost = F.least(F.col("n_bytes") + _OPEN_COST_BYTES, F.lit(_BYTES_PER_TASK))
    files, totals = materialize_with_totals(files, F.sum(read_cost).alias("bytes"))
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, math.ceil((totals["bytes"] or 0) / _BYTES_PER_TASK))

    def parse_file(file: dict) -> Iterator[dict]:
        filesystem, path = resolve_filesystem(file["location"])
        with filesystem.open_input_file(path) as stream:
            yield from (
                file | row
                for row in parser(path, stream, *(file[name] for name in arg_cols))
            )

    passthrough_schema = files.drop("location", "n_bytes").schema
    return flat_map(
        files.repartition(n_tasks),
        parse_file,
        StructType([*passthrough_schema, *schema]),
    )


def is_compressed(file_path: Column) -> Column:
    return file_path.rlike(_COMPRESSION_SUFFIX_PATTERN)


def record_id() -> Column:
    """Derive a document id from `file_no` and `record_no` that preserves input order without a shuffle."""
    return F.shiftleft("file_no", 31) + F.col("record_no")


def content_extension(file_path: Column) -> Column:
    """Return the lowercase file extension, ignoring any compression suffix, or an empty string if there is none."""
    uncompressed_path = F.regexp_replace(file_path, _COMPRESSION_SUFFIX_PATTERN, "")
    return lower_case(F.regexp_extract(uncompressed_path, r"\.([^./]*)\z", 1))


def read_decompressed_blocks(name: str, stream: BinaryIO) -> Iterator[bytes]:
    """Yield a file's content up to the last byte before any corruption, inferring the codec from its extension.

    Corruption then raises one of `DECOMPRESSION_ERRORS`. Storage errors are not treated as corruption and fail the task.
    """
    opener = _OPENERS.get(name.rpartition(".")[2].lower())
    if opener is None:
        yield from iter(partial(stream.read, _BLOCK_BYTES), b"")
        return
    bytes_read = 0
    try:
        for block in iter(partial(opener(stream).read1, _BLOCK_BYTES), b""):
            bytes_read += len(block)
            yield block
    except (lzma.LZMAError, zlib.error):
        # The failed read discarded the valid prefix of its block, so re-read that block byte by byte.
        stream.seek(0)
        retry_stream = opener(stream)
        retry_stream.seek(bytes_read)
        yield from iter(partial(retry_stream.read1, 1), b"")
    except OSError as error:
        # bz2 has no dedicated exception type, so match on the message.
        if str(error) == "Invalid data stream":
            raise EOFError(error) from error
        raise
