"""Word and n-gram hashes that are deterministic across machines."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The odd number nearest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row across equal-length columns of 64-bit integers."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64) * _MULTIPLIER
    for column in columns:
        hashes ^= column.view(np.uint64)
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive word hashes."""
    count = max(0, len(hashes) - n + 1)
    return row_hashes([hashes[shift : shift + count] for shift in range(n)])
