"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece with length in (capacity / (j + 1), capacity / j] has size class j, and a sequence of that
class holds exactly j pieces. Each task streams its documents into one open sequence per class,
without sorting or cross-task coordination. Only sequences still open at the end are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexloom.llm.batches import DocumentChunks, as_list, map_documents
from lexloom.llm.byte_bpe import DEFAULT_TOKENIZER, safe_split_table, text_encoder
from lexloom.llm.fragments import TOKEN_ID, pack_ids, read_tokenizer_file
from lexloom.runtime.scratch import materialize_as_table

CAPACITY = 2048
END_ID = 1
MAX_WASTE = 0.03

# Number of tasks whose open sequences are repacked together. Each task leaves fewer than 2 * sqrt(capacity).
_POOLED_TASKS = 64

# Each task and each pool assigns sequence ids from its own disjoint range.
_SEQUENCE_IDS_PER_TASK = 1 << 32

_BATCH_SIZE = 256
_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PACKED_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class Bin(NamedTuple):
    """The pieces of one sequence. `size_class` is None unless the bin is full and holds a single class."""

    size_class: int | None
    pieces: list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str = DEFAULT_TOKENIZER,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    max_waste: float = MAX_WASTE,
) -> DataFrame:
    """Return one row per packed piece: doc_id, start, length, doc_tokens, sequence_id, offset, size_class, ids.

    Each document is tokenized and terminated with `end_id`, so a null or empty text yields one token.
    All rows are packed, including duplicates and rows with a null doc_id. Other columns are dropped,
    and empty input produces empty output.

    A document is split if it would leave more than the fraction `max_waste` of its slot unused; at 1,
    only documents longer than `capacity` are split. `size_class` is null for the few sequences that
    combine leftover pieces from several classes. Sequence ids are unique but not contiguous.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path).decode()
    split_table = safe_split_table(tokenizer_json)

    def iter_pieces(chunks: DocumentChunks) -> Iterator[Piece]:
        encode = None
        for doc_ids, texts in chunks:
            encode = encode or text_encoder(tokenizer_json, split_table)
            for doc_id, ids in zip(doc_ids.to_pylist(), as_list(encode(texts))):
                yield from _split_document(
                    doc_id, ids + pack_ids([end_id]), capacity, max_waste
                )

    def pack_partition(chunks: DocumentChunks) -> Iterator[pa.RecordBatch]:
        return _bins_to_record_batches(_pack_harmonic(iter_pieces(chunks), capacity))

    packed = map_documents(docs, pack_partition, _PACKED_SCHEMA)
    partition_id = F.spark_partition_id().cast("long")
    numbered = packed.withColumn(
        "sequence_id", 2 * partition_id * _SEQUENCE_IDS_PER_TASK + F.col("sequence_id")
    )
    # Materialize so that both branches below read the same sequences even if an executor is lost.
    packed = materialize_as_table(numbered)
    is_open = F.col("size_class").isNull()
    return packed.where(~is_open).unionByName(
        _pack_leftovers(packed.where(is_open), capacity)
    )


def _pack_leftovers(leftovers: DataFrame, capacity: int) -> DataFrame:
    """Repack leftover pieces from adjacent tasks by size class, then pack the remainder into mixed-class bins."""

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        sorted_pool = pool.select(Piece._fields).sort_by(
            [(name, "ascending") for name in Piece._fields]
        )
        pieces = (
            Piece(**row)
            for batch in sorted_pool.to_batches(_BATCH_SIZE)
            for row in batch.to_pylist()
        )
        first_id = (2 * key[0].as_py() + 1) * _SEQUENCE_IDS_PER_TASK
        return pa.Table.from_batches(
            _bins_to_record_batches(
                _merge_open_bins(_pack_harmonic(pieces, capacity), capacity), first_id
            )
        )

    pools = leftovers.withColumn(
        "pool", F.expr(f"sequence_id div {2 * _SEQUENCE_IDS_PER_TASK * _POOLED_TASKS}")
    )
    return pools.groupBy("pool").applyInArrow(
        pack_pool, from_arrow_schema(_PACKED_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece start `offsets` and concatenated `ids`.

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(ids, capacity * TOKEN_ID.itemsize, F.lit(pack_ids([pad_id])))
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _split_document(
    doc_id: int | None, ids: bytes, capacity: int, max_waste: float
) -> Iterator[Piece]:
    """Split off pieces that exactly fit the next size class until the remainder fits within `max_waste`."""
    itemsize, start = TOKEN_ID.itemsize, 0
    doc_tokens = len(ids) // itemsize
    while length := doc_tokens - start:
        size_class = capacity // length
        if not size_class or length < (1 - max_waste) * (capacity // size_class):
            length = capacity // (size_class + 1)
        yield Piece(
            doc_id,
            start,
            length,
            doc_tokens,
            ids[start * itemsize : (start + length) * itemsize],
        )
        start += length


def _pack_harmonic(pieces: Iterable[Piece], capacity: int) -> Iterator[Bin]:
    """Yield each bin as soon as it is full, then flush the remaining open bins."""
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield Bin(size_class, open_bins.pop(size_class))
    yield from (Bin(None, leftovers) for leftovers in open_bins.values())


def _merge_open_bins(bins: Iterable[Bin], capacity: int) -> Iterator[Bin]:
    leftovers = []
    for current_bin in bins:
        if current_bin.size_class:
            yield current_bin
        else:
            leftovers += current_bin.pieces
    yield from _pack_first_fit_decreasing(leftovers, capacity)


def _pack_first_fit_decreasing(pieces: Iterable[Piece], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the first bin with enough remaining capacity."""
    bins, free_space = [], []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bin_index = next(
            (i for i, free in enumerate(free_space) if piece.length <= free), len(bins)
        )
        if bin_index == len(bins):
            bins.append(Bin(None, []))
            free_space.append(capacity)
        bins[bin_index].pieces.append(piece)
        free_space[bin_index] -= piece.length
    return bins


def _bins_to_record_batches(
    bins: Iterable[Bin], first_id: int = 0
) -> Iterator[pa.RecordBatch]:
    for batch in batched(enumerate(bins, first_id), _BATCH_SIZE):
        rows = []
        for sequence_id, (size_class, pieces) in batch:
            offset = 0
            for doc_id, start, length, doc_tokens, ids in pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        doc_tokens,
                        sequence_id,
                        offset,
                        size_class,
                        ids,
                    )
                )
                offset += length
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PACKED_SCHEMA))
        )
