"""Range partitioning for large numbers of narrow rows, such as postings.

Shuffled individually, such rows take several times the space they take in a table. Instead, each task sorts a
bounded run of rows and sends one compressed Arrow batch (a packet) to each range partition.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lexloom.runtime.session import limit_arrow_batches

# Fewer rows do not justify the Python overhead, and with more ranges a packet would have too few rows to compress.
_MIN_ROWS = 1_000_000
_MAX_RANGES = 5000

_RUN_BYTES = 16 << 20
_SAMPLES_PER_RANGE = 100
_PACKET = "range_no int, n_bytes long, packed binary"


def repartition_by_range(
    df: DataFrame, n_ranges: int, order: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition like `repartitionByRange`, given about `n_rows` rows and an `order` of integer and string columns."""
    if n_rows < _MIN_ROWS or n_ranges > _MAX_RANGES:
        return df.repartitionByRange(n_ranges, *order)
    schema = to_arrow_schema(df.schema)
    sort_keys = [(name, "ascending") for name in order]
    sample = (
        df.select(*order)
        .sample(min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0)
        .toArrow()
    )
    bound_indices = (
        np.arange(1, n_ranges if len(sample) else 1) * len(sample) // n_ranges
    )
    bounds = sample.sort_by(sort_keys).take(bound_indices)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            # Sort the range bounds together with the rows to find the split points.
            keys = pa.concat_tables(
                [bounds, pa.table(run.select(order)).cast(bounds.schema)]
            ).combine_chunks()
            indices = pc.sort_indices(keys, sort_keys).to_numpy().astype(
                np.int64
            ) - len(bounds)
            offsets = [
                0,
                *(np.flatnonzero(indices < 0) - np.arange(len(bounds))),
                len(run),
            ]
            yield _build_range_packets(
                run.take(indices[indices >= 0]).cast(schema), offsets
            )
            del run, keys
            pa.default_memory_pool().release_unused()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet in batch.to_pylist():
                byte_planes = np.frombuffer(
                    pa.decompress(packet["packed"], packet["n_bytes"], "zstd"), np.uint8
                )
                yield pa.ipc.read_record_batch(
                    pa.py_buffer(byte_planes.reshape(8, -1).T.tobytes()), schema
                )

    limit_arrow_batches(df.sparkSession)
    return (
        df.mapInArrow(pack, _PACKET)
        .repartitionById(n_ranges, "range_no")
        .mapInArrow(unpack, df.schema)
    )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _RUN_BYTES:
            run = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield run
    if buffer:
        yield pa.concat_batches(buffer)


def _build_range_packets(run: pa.RecordBatch, offsets: Sequence[int]) -> pa.RecordBatch:
    range_ids, sizes, payloads = [], [], []
    for range_id, (start, stop) in enumerate(pairwise(offsets)):
        if start < stop:
            message = run[start:stop].serialize()
            range_ids.append(range_id)
            sizes.append(message.size)
            # Byte-shuffle the 8-byte words: small numbers compress far better when grouped by byte position.
            byte_planes = np.frombuffer(message, np.uint8).reshape(-1, 8).T.tobytes()
            payloads.append(pa.compress(byte_planes, "zstd", asbytes=True))
    columns = [
        pa.array(range_ids, pa.int32()),
        pa.array(sizes, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["range_no", "n_bytes", "packed"])
