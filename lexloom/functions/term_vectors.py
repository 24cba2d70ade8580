"""Compute per-document term counts without a shuffle.

This is the map-side combine of indexing. Exploding tokens and grouping them by document and term
gives the same rows, but needs a shuffle of the whole corpus and a sort-based aggregate for the
positions. This module uses one vectorised sort per chunk of documents instead.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Counting allocates over 100 bytes of temporary arrays per token, so limit the chunk size to bound worker memory.
_TOKENS_PER_RUN = 200_000


@dataclass(frozen=True)
class Positions:
    """Settings for assigning positions to term occurrences.

    A position is the number of preceding terms (only `delimiters`, if given) divided by `block_size`.
    If `limit` is set, larger positions are clamped to it.
    """

    block_size: int = 1
    limit: int | None = None
    delimiters: tuple[str, ...] = ()
    index_delimiters: bool = False

    def __post_init__(self):
        if self.block_size < 1:
            raise ValueError("block_size must be at least 1")
        object.__setattr__(self, "delimiters", tuple(self.delimiters))

    @property
    def are_exact(self) -> bool:
        """Whether every term before the limit has a unique position."""
        return self.block_size == 1 and not self.delimiters


EXACT_POSITIONS = Positions()


def field_counts_type(fields: Sequence[str]) -> StructType:
    """Return a struct type with one count per field, named after that field."""
    return StructType([StructField(name, LongType()) for name in fields])


def counts_type(fields: Sequence[str], include_positions: bool) -> StructType:
    """Return the output schema of `count_terms`."""
    entry_schema = StructType().add("term", StringType()).add("tf", LongType())
    counts_schema = StructType().add("dl", LongType()).add("n_terms", LongType())
    if fields:
        entry_schema.add("field_tf", field_counts_type(fields))
        counts_schema.add("field_len", field_counts_type(fields))
    if include_positions:
        entry_schema.add("positions", ArrayType(IntegerType()))
    return counts_schema.add("vector", ArrayType(entry_schema))


def count_terms(
    terms: Column,
    field_masks: Column | None = None,
    fields: Sequence[str] = (),
    positions: Positions | None = None,
    leading: int | None = None,
    rewrite: Callable[[pa.Array], pa.Array] | None = None,
) -> Column:
    """Compute a document's length `dl`, distinct term count `n_terms`, and term `vector` in code point order.

    Null elements of `terms` are dropped tokens and take no position. Bit i of the corresponding
    `field_masks` element assigns an occurrence to `fields[i]`. If `leading` is set, the document is
    truncated to that many terms. `rewrite` transforms the terms first, within the same Python UDF call.
    """

    def count_batch(*columns: pa.Array) -> pa.Array:
        chunk_counts = [
            _count(
                columns[0][chunk],
                columns[1][chunk] if fields else None,
                fields,
                positions,
                leading,
                rewrite,
            )
            for chunk in _runs(columns[0])
        ]
        return pa.concat_arrays(chunk_counts)

    # Mark the UDF non-deterministic so that filter pushdown on the counts does not evaluate it twice.
    count_udf = F.arrow_udf(
        count_batch, counts_type(fields, positions is not None)
    ).asNondeterministic()
    return count_udf(terms, field_masks) if fields else count_udf(terms)


def _runs(terms: pa.Array) -> Iterator[slice]:
    """Yield slices of documents totalling at most `_TOKENS_PER_RUN` tokens; a longer document gets its own slice."""
    offsets = terms.offsets.to_numpy().astype(np.int64)
    start = 0
    while start < len(terms):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + _TOKENS_PER_RUN, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def _count(terms, field_masks, fields, positions, leading, rewrite) -> pa.StructArray:
    flat_terms = rewrite(terms.flatten()) if rewrite else terms.flatten()
    vocabulary = pc.unique(flat_terms).drop_null().sort()
    doc_idx = pc.list_parent_indices(terms).to_numpy()
    term_idx = pc.index_in(flat_terms, vocabulary).fill_null(-1).to_numpy()
    mask = field_masks.flatten().to_numpy() if fields else None

    is_indexed = term_idx >= 0
    if positions:
        advances_position = (
            _is_in(flat_terms, positions.delimiters)
            if positions.delimiters
            else is_indexed
        )
        position = (
            (_count_preceding_flags(advances_position, doc_idx) // positions.block_size)
            .clip(0, positions.limit)
            .astype(np.int32)
        )
        if positions.delimiters and not positions.index_delimiters:
            is_indexed = is_indexed & ~advances_position
    if leading is not None:
        is_indexed = is_indexed & (
            _count_preceding_flags(is_indexed, doc_idx) < leading
        )

    # `order` sorts occurrences by document, term and position; each group of equal keys becomes one vector entry.
    sort_key = doc_idx * len(vocabulary) + term_idx
    order = np.flatnonzero(is_indexed)
    order = order[np.argsort(sort_key[order], kind="stable")]
    is_entry_start = np.diff(sort_key[order], prepend=-1) != 0
    counts = {
        "dl": np.bincount(doc_idx[order], minlength=len(terms)),
        "n_terms": np.bincount(doc_idx[order[is_entry_start]], minlength=len(terms)),
    }
    if fields:
        counts["field_len"] = _field_counts(
            doc_idx[order], len(terms), mask[order], fields
        )

    entry_idx = np.cumsum(is_entry_start) - 1
    first_idx = order[is_entry_start]
    entries = {
        "term": vocabulary.take(term_idx[first_idx]),
        "tf": np.bincount(entry_idx, minlength=len(first_idx)),
    }
    if fields:
        entries["field_tf"] = _field_counts(
            entry_idx, len(first_idx), mask[order], fields
        )
    if positions:
        is_distinct = is_entry_start | (np.diff(position[order], prepend=-1) != 0)
        entries["positions"] = _build_list_array(
            entry_idx[is_distinct], len(first_idx), position[order[is_distinct]]
        )
    return _build_struct_array(
        counts
        | {
            "vector": _build_list_array(
                doc_idx[first_idx], len(terms), _build_struct_array(entries)
            )
        }
    )


def _count_preceding_flags(flags: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """For each token, count the flagged tokens that precede it in the same document."""
    prefix_sum = np.cumsum(flags) - flags
    return prefix_sum - np.maximum.accumulate(
        np.where(np.diff(doc_idx, prepend=-1) != 0, prefix_sum, 0)
    )


def _is_in(words: pa.Array, value_set: Collection[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(list(value_set), words.type)).to_numpy(
        zero_copy_only=False
    )


def _field_counts(
    group_idx: np.ndarray, n_groups: int, mask: np.ndarray, fields: Sequence[str]
) -> pa.StructArray:
    return _build_struct_array(
        {
            name: np.bincount(group_idx[mask >> i & 1 > 0], minlength=n_groups)
            for i, name in enumerate(fields)
        }
    )


def _build_list_array(
    sorted_group_idx: np.ndarray, n_groups: int, values
) -> pa.ListArray:
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(sorted_group_idx, minlength=n_groups))]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _build_struct_array(columns: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
