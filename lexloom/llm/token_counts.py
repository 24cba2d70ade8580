"""Count the byte-pair encoding (BPE) tokens in each text without materialising them."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lexloom.llm.batches import ChunkFunction, map_chunks, text_bytes
from lexloom.llm.columns import text_or_empty
from lexloom.llm.fragments import FragmentCache
from lexloom.llm.merge_list import MergeList
from lexloom.llm.piece_model import (
    DEFAULT_MODEL,
    PieceModel,
    merge_pairs,
    normalize_texts,
)


def count_tokens(docs: DataFrame, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (excluding BOS and EOS). Both are 0 for null or empty text.

    A .json path is loaded as a byte-level `tokenizers` vocabulary, where a special token string counts as one
    token. Any other path is loaded as a SentencePiece model, where it is treated as plain text. Ties in merge
    rank are broken in favour of the leftmost pair. Does not shuffle, and empty input yields empty output.
    Preserves all rows, including duplicates, and all other columns. Existing output columns are overwritten.
    """
    if model_path.endswith(".json"):
        counter_factory = partial(byte_token_counter, MergeList.load(model_path))
    else:
        counter_factory = partial(token_counter, PieceModel.load(model_path))
    n_tokens = map_chunks(text_bytes(), pa.int64(), counter_factory)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text_or_empty()).cast("long"), "n_tokens": n_tokens}
    )


def token_counter(model: PieceModel) -> ChunkFunction:
    """Return a function that counts SentencePiece tokens per text as initial symbols minus merges."""
    vocab_chars = frozenset(piece for piece in model.ranks if len(piece) == 1)

    def count_initial_symbols(fragment: str) -> int:
        """Count symbols before merging. Out-of-vocabulary characters fall back to one symbol per byte."""
        if vocab_chars.issuperset(fragment):
            return len(fragment)
        return sum(
            1 if character in vocab_chars else len(character.encode())
            for character in fragment
        )

    count_chunk = _make_chunk_counter(
        lambda fragment: count_initial_symbols(fragment)
        - merge_pairs(fragment, model.ranks)[0],
        model.cuts,
    )
    return lambda texts: count_chunk(normalize_texts(texts))


def byte_token_counter(model: MergeList) -> ChunkFunction:
    """Return a function that counts byte-level BPE tokens per text, using each word's bytes as initial symbols."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_fragment(fragment: str) -> int:
        segments = model.added.split(fragment)
        words = [word for segment in segments for word, _ in pre_tokenize(segment)]
        n_merges = sum(merge_pairs(word, model.ranks, model.seams)[0] for word in words)
        return len(segments) - 1 + sum(map(len, words)) - n_merges

    return _make_chunk_counter(count_fragment, model.cuts)


def _make_chunk_counter(
    count_fragment: Callable[[str], int], split_table: np.ndarray
) -> ChunkFunction:
    cache = FragmentCache(split_table, partial(map, count_fragment), pa.int64())

    def count_chunk(texts: pa.LargeBinaryArray) -> pa.Array:
        counts, offsets = cache(texts)
        return pa.array(np.diff(np.r_[0, np.cumsum(counts.to_numpy())][offsets]))

    return count_chunk
