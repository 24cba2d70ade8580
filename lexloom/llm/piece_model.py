"""Load a SentencePiece BPE model and apply its merges."""

from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lexloom.llm.batches import unflatten_bytes, flatten_bytes
from lexloom.llm.fragments import read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker. Plain spaces are used internally to keep most strings at one byte per character.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Probe text that is changed by any non-identity normaliser.
_NORMALISATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\t"


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. `ranks` dense-ranks pieces by descending score; `surfaces` holds the bytes for each id."""

    serialized: bytes
    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    cuts: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback whose only normalisation is a leading space, or raise ValueError."""
        serialized = read_tokenizer_file(path)
        sp = SentencePieceProcessor(model_proto=serialized)
        byte_ids = [sp.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        is_identity = (
            sp.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARK, " ")
            == " " + _NORMALISATION_PROBE
        )
        if not (is_identity and all(map(sp.is_byte, byte_ids))):
            raise ValueError(
                f"{path} is not a vocabulary with byte fallback and without normalisation"
            )

        ids, surfaces = {}, [b""] * sp.get_piece_size()
        for value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([value])
        surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        for piece_id, surface in enumerate(surfaces):
            if not surface and not sp.is_control(piece_id):
                piece = sp.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
                ids[piece], surfaces[piece_id] = piece_id, piece.encode()

        scores = np.array([sp.get_score(piece_id) for piece_id in ids.values()])
        if (scores % 1).any():
            raise ValueError(f"{path} holds probabilities, not the order of merges")
        ranks = dict(zip(ids, np.unique(-scores, return_inverse=True)[1].tolist()))
        return cls(
            serialized,
            ids,
            ranks,
            byte_ids,
            surfaces,
            sp.bos_id(),
            sp.eos_id(),
            _cuts(list(ids)),
        )


def _cuts(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of safe split points: byte pairs that never occur inside a character or a piece."""
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    for left, right in {
        pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
    }:
        split_table[left, right] = False
    return split_table


def normalize_texts(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Replace space markers with spaces and prepend a space to each non-empty text, as the model expects."""
    data, offsets = flatten_bytes(
        pc.replace_substring(texts, _SPACE_MARK.encode(), b" ")
    )
    non_empty = offsets[1:] > offsets[:-1]
    return unflatten_bytes(
        np.insert(data, offsets[:-1][non_empty], ord(" ")),
        offsets + np.r_[0, np.cumsum(non_empty)],
    )


def merge_pairs(
    text: str, ranks: dict[str, int], left_lengths: dict[str, int] | None = None
) -> tuple[int, list[int]]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, until no pair forms a piece.

    Symbols start as single characters in a doubly linked list indexed by start position. Candidate
    pairs are kept in a heap with lazy deletion of stale entries, so even a text without spaces
    takes O(n log n). Returns the number of merges and the list's next pointers.

    If `left_lengths` is given, a piece is formed only when its left symbol has the specified length.
    """
    n, get_rank, n_merges = len(text), ranks.get, 0
    next_pos = list(range(1, n + 2))
    prev_pos = list(range(-1, n))
    heap = [
        (rank, i, i + 2)
        for i in range(n - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end or (
            left_lengths and left_lengths[text[left:end]] != right - left
        ):
            continue
        # Point the merged right symbol at the end of the text to invalidate any pair that starts at it.
        next_pos[left], next_pos[right], prev_pos[end] = end, n, left
        n_merges += 1
        if left and (rank := get_rank(text[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < n and (rank := get_rank(text[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return n_merges, next_pos
