"""Compare a row block and a column block of fingerprints to find pairs within a Hamming distance.

For large blocks, each member of a connected component is linked to its minimum instead of emitting every pair.
The edges depend only on the two blocks, so task retries produce the same output.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

LINK_SCHEMA = "high long, low long"

# A block pair counts as large if either block has more members than this.
_SMALL_BLOCK = 16

# Maximum number of fingerprints on each side of one all-pairs comparison.
_TILE_SIZE = 2048

# Fixed overhead per tile, expressed as a number of comparisons.
_TILE_COST = 5000

TilePairs = Iterator[tuple[np.ndarray, np.ndarray]]


def verify_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield `LINK_SCHEMA` edges for the block pairs in the list columns `rows` and `columns`."""
    for batch in batches:
        is_small = np.maximum(*map(_block_lengths, batch.columns)) <= _SMALL_BLOCK
        yield _close_pairs(*batch.filter(is_small).columns, max_distance)
        for blocks in zip(*batch.filter(~is_small).columns):
            tile_pairs = candidate_tile_pairs(
                *(np.sort(block.values.to_numpy()) for block in blocks), max_distance
            )
            if components := [
                component
                for pair in tile_pairs
                for component in _connected_components(*pair, max_distance)
            ]:
                roots = np.repeat(
                    [component[0] for component in components],
                    [len(component) - 1 for component in components],
                )
                yield pa.record_batch(
                    {
                        "high": np.concatenate(
                            [component[1:] for component in components]
                        ),
                        "low": roots,
                    }
                )


def candidate_tile_pairs(
    rows: np.ndarray, columns: np.ndarray, max_distance: int
) -> TilePairs:
    """Yield tile pairs that together cover every (row, column) pair within `max_distance`.

    The non-constant bits are partitioned into `max_distance` + 1 masks, so close fingerprints are equal under
    at least one. Blocks are split recursively by these masks as long as that halves the estimated cost.
    """
    if len(rows) * len(columns) > _TILE_SIZE**2:
        bits = np.left_shift(1, np.arange(64)) & np.bitwise_or.reduce(
            np.r_[rows, columns] ^ rows[0]
        )
        masks = {
            bits[bits != 0][offset :: max_distance + 1].sum()
            for offset in range(max_distance + 1)
        }
        bucket_pairs = [
            pair for mask in masks for pair in _join_on_masked_bits(mask, rows, columns)
        ]
        if 2 * sum(
            len(left) * len(right) + _TILE_COST for left, right in bucket_pairs
        ) < len(rows) * len(columns):
            for pair in bucket_pairs:
                yield from candidate_tile_pairs(*pair, max_distance)
            return
    for row, column in product(
        range(0, len(rows), _TILE_SIZE), range(0, len(columns), _TILE_SIZE)
    ):
        yield rows[row : row + _TILE_SIZE], columns[column : column + _TILE_SIZE]


def _join_on_masked_bits(
    mask: np.int64, rows: np.ndarray, columns: np.ndarray
) -> TilePairs:
    def bucket_by_mask(block: np.ndarray) -> dict[int, np.ndarray]:
        sorted_block = block[np.argsort(block & mask, kind="stable")]
        keys, starts = np.unique(sorted_block & mask, return_index=True)
        return dict(zip(keys.tolist(), np.split(sorted_block, starts[1:])))

    column_buckets = bucket_by_mask(columns)
    return (
        (bucket, column_buckets[key])
        for key, bucket in bucket_by_mask(rows).items()
        if key in column_buckets
    )


def _block_lengths(blocks: pa.ListArray) -> np.ndarray:
    return np.diff(blocks.offsets.to_numpy()).astype(np.int64)


def _close_pairs(
    rows: pa.ListArray, columns: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Find fingerprint pairs within `max_distance` across many small block pairs in one vectorised pass."""
    sizes = _block_lengths(rows) * _block_lengths(columns)
    pair_idx = np.repeat(np.arange(len(sizes)), sizes)
    row, column = np.divmod(
        np.arange(len(pair_idx)) - (np.cumsum(sizes) - sizes)[pair_idx],
        _block_lengths(columns)[pair_idx],
    )
    left = rows.values.to_numpy()[rows.offsets.to_numpy()[pair_idx] + row]
    right = columns.values.to_numpy()[columns.offsets.to_numpy()[pair_idx] + column]
    is_match = _is_close(left ^ right, max_distance)
    return pa.record_batch(
        {
            "high": np.maximum(left, right)[is_match],
            "low": np.minimum(left, right)[is_match],
        }
    )


def _is_close(xor_bits: np.ndarray, max_distance: int) -> np.ndarray:
    distance = np.bitwise_count(xor_bits.view(np.uint64))
    return (distance > 0) & (distance <= max_distance)


def _connected_components(
    rows: np.ndarray, columns: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the sorted fingerprints of each connected component of close (row, column) pairs, using BFS."""
    adjacency = _is_close(rows[:, None] ^ columns, max_distance)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        frontier, members = [unvisited_rows.argmax()], []
        while len(frontier):
            column_frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited_columns
            )
            unvisited_rows[frontier] = unvisited_columns[column_frontier] = False
            members += [rows[frontier], columns[column_frontier]]
            frontier = np.flatnonzero(
                adjacency[:, column_frontier].any(axis=1) & unvisited_rows
            )
        yield np.unique(np.concatenate(members))
