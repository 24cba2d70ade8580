"""Tokenise each distinct text fragment once per task.

Text can be split between two adjacent bytes that no token can span without changing its tokenisation.
The resulting fragments are mostly single words, with a cache hit rate of about 90%.
"""

import os
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from lexloom.llm.batches import as_list, unflatten_bytes, flatten_bytes

TOKEN_ID = np.dtype("<u4")

# The cache is cleared once its estimated size exceeds this limit.
_CACHE_BYTES = 128 << 20
_ENTRY_BYTES = 130


def read_tokenizer_file(path: str) -> bytes:
    """Read a local tokenizer file. Relative paths are resolved against TOKENIZER_DIR, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def concat_by_offsets(
    values: pa.LargeBinaryArray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the values between each pair of consecutive offsets."""
    data, byte_offsets = flatten_bytes(values)
    return unflatten_bytes(data, byte_offsets[offsets])


class FragmentCache:
    """Splits texts between bytes `a` and `b` where `split_table[a, b]` is true, and caches a value per fragment."""

    def __init__(
        self,
        split_table: np.ndarray,
        compute: Callable[[list[str]], Iterable],
        value_type: pa.DataType,
    ):
        self._cuts = split_table.ravel()
        self._compute = compute
        self._value_type = value_type
        self._known, self._n_bytes = {}, 0

    def __call__(self, texts: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Return the values of all fragments in order, and the offsets that delimit each text's values."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = unflatten_bytes(data, boundaries).dictionary_encode()
        return self._values(as_list(fragments.dictionary)).take(
            fragments.indices
        ), np.searchsorted(boundaries, offsets)

    def _values(self, fragments: list[bytes]) -> pa.Array:
        if self._n_bytes > _CACHE_BYTES:
            self._known, self._n_bytes = {}, 0
        cache = self._known
        misses = [fragment for fragment in fragments if fragment not in cache]
        cache.update(
            zip(misses, self._compute([fragment.decode() for fragment in misses]))
        )
        self._n_bytes += _ENTRY_BYTES * len(misses) + 3 * sum(map(len, misses))
        return pa.array([cache[fragment] for fragment in fragments], self._value_type)
