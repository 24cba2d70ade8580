"""Inverted index of word n-grams, used to find candidate sources of duplicated text blocks.

The index has one posting (key, doc_id, block) per word of the corpus, far too many to shuffle as
rows. Tasks therefore batch postings into one packet per key shard, at about nine bytes per posting.
If the shard count exceeds a task's maximum fan-out, postings are routed through several shuffle stages.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import DocumentChunks, as_list, map_documents
from lexloom.llm.hashing import ngram_hashes, row_hashes, word_hashes
from lexloom.runtime.session import shuffle_partitions

# Target bytes of input text per shard. A task keeps one shard in memory at a time.
SHARD_BYTES = 4 << 20

# Maximum number of packets that a task splits one batch of postings into.
MAX_FAN_OUT = 1024

_PACKET_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "lane": pa.int64(),
        "keys": pa.binary(),
        "places": pa.binary(),
    }
)
_CANDIDATE_COLUMNS = ("doc_id", "block", "source_id", "source_block")
_KEY, _DOC, _BLOCK = range(3)


def candidate_blocks(
    docs: DataFrame, window: int, block_words: int, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Return candidate matches (`doc_id`, `block`, `source_id`, `source_block`), possibly with duplicates.

    A window belongs to the block in which it starts. Each window that also occurs in a document with a
    smaller doc_id is paired with one such occurrence, so output size stays linear in the corpus however often
    a passage recurs. Windows are compared by 64-bit hash, so callers must verify the words. Null doc_ids are skipped.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / SHARD_BYTES), 2 * shuffle_partitions(docs.sparkSession)
    )
    n_stages = math.ceil(math.log(n_shards, max_fan_out))
    fan_out = math.ceil(n_shards ** (1 / n_stages))

    # Sort so that a retried task builds the same chunks and emits the same packets.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    emit_packets = partial(
        _emit_posting_packets,
        window=window,
        block_words=block_words,
        fan_out=fan_out,
        lanes=fan_out ** (n_stages - 1),
    )
    packets = map_documents(sorted_texts, emit_packets, _PACKET_SCHEMA)
    for stage in range(2, n_stages + 1):
        packets = _reshard_packets(packets, fan_out**stage, fan_out)
    return packets.groupBy("shard").applyInArrow(
        _find_shard_candidates, ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
    )


def _emit_posting_packets(
    chunks: DocumentChunks, window: int, block_words: int, fan_out: int, lanes: int
) -> Iterator[pa.RecordBatch]:
    """Emit packets for the first shuffle. Intermediate shards are too large for one task, so `lane` salts them."""
    for doc_ids, texts in chunks:
        hashes = [word_hashes(text.split()) for text in as_list(texts)]
        lengths = np.array([len(doc_hashes) for doc_hashes in hashes])
        rows = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
        starts = np.flatnonzero(positions + window <= lengths[rows])
        if len(starts):
            keys = ngram_hashes(np.concatenate(hashes), window)[starts].view(np.int64)
            postings = np.stack(
                [
                    keys,
                    doc_ids.to_numpy()[rows[starts]],
                    positions[starts] // block_words,
                ]
            )
            salt = int(row_hashes(postings[:, :1])[0]) % lanes
            yield _pack_by_shard(_combine_postings(postings), fan_out, salt)


def _reshard_packets(packets: DataFrame, n_shards: int, fan_out: int) -> DataFrame:
    """Run another shuffle stage, repartitioning packets into more shards with fewer salt values."""

    def reshard_group(received: pa.Table) -> pa.Table:
        salt = received["lane"][0].as_py() // fan_out
        return pa.table(
            _pack_by_shard(
                _combine_postings(_unpack_postings(received)), n_shards, salt
            )
        )

    return packets.groupBy("shard", "lane").applyInArrow(reshard_group, packets.schema)


def _find_shard_candidates(received: pa.Table) -> pa.Table:
    _, duplicates, sources = _split_by_earliest_doc(_unpack_postings(received))
    return pa.table(
        [duplicates[_DOC], duplicates[_BLOCK], sources[_DOC], sources[_BLOCK]],
        _CANDIDATE_COLUMNS,
    )


def _split_by_earliest_doc(
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct postings of each key's earliest document, duplicates in later ones, and their sources."""
    postings = postings.take(np.argsort(postings[_KEY]), axis=1)
    is_first = np.r_[True, postings[_KEY, 1:] != postings[_KEY, :-1]]
    shared_idx = np.flatnonzero(~(is_first & np.r_[is_first[1:], True]))
    postings[:, shared_idx] = postings[
        :, shared_idx[np.lexsort(postings[::-1, shared_idx])]
    ]
    earliest_idx = np.flatnonzero(is_first)[np.cumsum(is_first)[shared_idx] - 1]
    is_later_doc = postings[_DOC, shared_idx] != postings[_DOC, earliest_idx]
    is_first[shared_idx] |= ~is_later_doc & (
        postings[_BLOCK, shared_idx] != postings[_BLOCK, shared_idx - 1]
    )
    return (
        postings.compress(is_first, axis=1),
        postings[:, shared_idx[is_later_doc]],
        postings[:, earliest_idx[is_later_doc]],
    )


def _combine_postings(postings: np.ndarray) -> np.ndarray:
    """Combine postings map-side to one document per window, so that a frequent passage does not skew its shard.

    Duplicate blocks need no lookup because their source is already known. They are re-emitted with the
    source, keyed by a hash of its (doc_id, block), so that they are matched in that key's shard.
    """
    originals, duplicates, sources = _split_by_earliest_doc(postings)
    duplicates[_KEY] = sources[_KEY] = row_hashes(sources[_DOC:]).view(np.int64)
    rekeyed = np.hstack([duplicates, sources])
    return np.hstack(
        [originals, rekeyed[:, np.unique(row_hashes(rekeyed), return_index=True)[1]]]
    )


def _pack_by_shard(postings: np.ndarray, n_shards: int, salt: int) -> pa.RecordBatch:
    """Serialise postings into one packet per shard. Sorted by doc_id, each location compresses to about a byte."""
    doc_order = np.argsort(postings[_DOC])
    shards = postings[_KEY, doc_order] % n_shards
    shard_order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    shards, starts = np.unique(shards[shard_order], return_index=True)
    parts = np.hsplit(postings.take(doc_order[shard_order], axis=1), starts[1:])
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "shard": shards,
            "lane": np.full(len(shards), salt),
            "keys": [part[_KEY].tobytes() for part in parts],
            "places": [
                compress(np.r_[np.diff(part[_DOC], prepend=0), part[_BLOCK]].tobytes())
                for part in parts
            ],
        }
    )


def _unpack_postings(packets: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = []
    for keys, locations in zip(
        packets["keys"].to_pylist(), packets["places"].to_pylist()
    ):
        doc_id_deltas, blocks = np.frombuffer(decompress(locations), np.int64).reshape(
            2, -1
        )
        parts.append(
            np.stack([np.frombuffer(keys, np.int64), doc_id_deltas.cumsum(), blocks])
        )
    return np.hstack(parts)
