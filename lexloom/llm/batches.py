"""Pass text to Python workers as Arrow arrays of UTF-8 bytes, in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lexloom.llm.columns import text_or_empty

# Bounds per-task memory, since intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ChunkFunction = Callable[[pa.LargeBinaryArray], pa.Array]
DocumentChunks = Iterator[tuple[pa.Array, pa.LargeBinaryArray]]


def text_bytes() -> Column:
    """Return the `text` column as valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets that delimit each value."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a data buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.LargeBinaryArray) -> list[bytes]:
    """Convert to a Python list. Several times faster than `to_pylist` for many short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_chunks(values: pa.Array) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Yield (row slice, chunk) pairs of at most `CHUNK_BYTES`; an oversized value gets its own chunk."""
    values = values.cast(pa.large_binary())
    offsets, start = flatten_bytes(values)[1], 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1,
        )
        yield slice(start, stop), values[start:stop]
        start = stop


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one chunk, unless the session already sets a limit.

    The default batch size is up to 64 MB, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES * 7 // 8)


def _release_memory() -> None:
    """Release unused memory. Python workers are reused across tasks and would otherwise retain peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_documents(
    docs: DataFrame,
    func: Callable[[DocumentChunks], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition's (doc ids, texts) chunks and return the output as a DataFrame."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            (batch["doc_id"][rows], chunk)
            for batch in batches
            for rows, chunk in iter_chunks(batch["text"])
        )
        _release_memory()

    _limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    return texts.mapInArrow(process_partition, from_arrow_schema(schema))


def arrow_function(
    func: Callable[[Iterator], Iterator[pa.Array]], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF, marked non-deterministic so that filter pushdown does not evaluate it twice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def map_chunks(
    values: Column, return_type: pa.DataType, func_factory: Callable[[], ChunkFunction]
) -> Column:
    """Apply a function to chunks of a non-null binary column. `func_factory` creates the function once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield from (func(chunk) for _, chunk in iter_chunks(batch))

    return arrow_function(apply, return_type)(values)


def map_texts(return_type: pa.DataType, func: Callable[[bytes], object]) -> Column:
    """Apply a function to the UTF-8 bytes of each text."""
    return map_chunks(
        text_bytes(),
        return_type,
        lambda: lambda texts: pa.array(map(func, as_list(texts)), return_type),
    )
