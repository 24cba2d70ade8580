"""Encode texts to SentencePiece ids and back, with every Arrow batch checked against the sentencepiece library."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lexloom.llm.batches import as_list, flatten_bytes, map_chunks, text_bytes
from lexloom.llm.columns import with_fields
from lexloom.llm.fragments import TOKEN_ID, FragmentCache, concat_by_offsets, pack_ids
from lexloom.llm.piece_model import (
    DEFAULT_MODEL,
    PieceModel,
    merge_pairs,
    normalize_texts,
)

# What Python's error handler `surrogateescape` makes of each byte that is not valid UTF-8.
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")
_ROUND_TRIP_TYPE = pa.struct({"ids": pa.binary(), "decoded": pa.string()})


def encode_pieces(
    docs: DataFrame, model_path: str = DEFAULT_MODEL, check: bool = True
) -> DataFrame:
    """Add `ids`: the begin id, the pieces of the text and the end id. A null or empty text has just the two.

    With `check`, the job fails if the library gives other ids for any text. Of pairs with equal
    scores the leftmost merges first. Nothing is shuffled.
    Every row, repeated or not, keeps its other columns; an input column with an output's name is replaced.
    """
    model = PieceModel.load(model_path)
    return docs.withColumn(
        "ids",
        map_chunks(text_bytes(), pa.binary(), lambda: PieceCodec(model, check).encode),
    )


def decode_pieces(
    rows: DataFrame, model_path: str = DEFAULT_MODEL, check: bool = True
) -> DataFrame:
    """Add `decoded`, the text of the column `ids`; empty for null. Each stray byte becomes U+FFFD."""
    model = PieceModel.load(model_path)
    ids = F.coalesce(F.col("ids"), F.lit(b""))
    return rows.withColumn(
        "decoded", map_chunks(ids, pa.string(), lambda: PieceCodec(model, check).decode)
    )


def round_trip_pieces(
    docs: DataFrame, model_path: str = DEFAULT_MODEL, check: bool = True
) -> DataFrame:
    """Add `ids` and `decoded` in one step. The text comes back unchanged, except that U+2581 becomes a space."""
    model = PieceModel.load(model_path)
    return with_fields(
        docs,
        map_chunks(
            text_bytes(), _ROUND_TRIP_TYPE, lambda: PieceCodec(model, check).round_trip
        ),
    )


class PieceCodec:
    """Encodes and decodes the chunks of one task."""

    def __init__(self, model: PieceModel, check: bool):
        self._model = model
        self._library = (
            SentencePieceProcessor(model_proto=model.serialized) if check else None
        )
        self._packed = {
            piece: pack_ids([piece_id]) for piece, piece_id in model.ids.items()
        }
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._cache = FragmentCache(
            model.cuts, lambda fragments: map(self._merge, fragments), pa.large_binary()
        )

    def round_trip(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids.cast(pa.large_binary()))],
            fields=list(_ROUND_TRIP_TYPE),
        )

    def encode(self, texts: pa.LargeBinaryArray) -> pa.BinaryArray:
        begin = pack_ids([self._model.begin_id])
        end = pack_ids([self._model.end_id])
        encoded = [
            begin + ids + end
            for ids in as_list(concat_by_offsets(*self._cache(normalize_texts(texts))))
        ]
        if self._library:
            expected = map(
                partial(self._library.encode_as_numpy, add_bos=True, add_eos=True),
                as_list(texts),
            )
            _require_equal(
                encoded, [ids.astype(TOKEN_ID).tobytes() for ids in expected], "ids"
            )
        return pa.array(encoded, pa.binary())

    def decode(self, encoded: pa.LargeBinaryArray) -> pa.StringArray:
        data, offsets = flatten_bytes(encoded)
        ids = data.view(TOKEN_ID)
        offsets = offsets // TOKEN_ID.itemsize
        by_text = np.split(ids.astype(np.int32), offsets[1:-1])
        decoded = list(
            map(
                self._text,
                as_list(concat_by_offsets(self._surfaces.take(ids), offsets)),
                by_text,
            )
        )
        if self._library:
            _require_equal(
                decoded,
                [self._library.decode(part) for part in by_text],
                "decoded texts",
            )
        return pa.array(decoded, pa.string())

    def _merge(self, fragment: str) -> bytes:
        """Run the agenda of adjacent pairs, best score first, and read the ids off the symbols that are left."""
        after = merge_pairs(fragment, self._model.ranks)[1]
        packed = self._packed
        ids, start = [], 0
        while start < len(fragment):
            symbol = fragment[start : (start := after[start])]
            ids.append(
                packed.get(symbol)
                or pack_ids([self._model.byte_ids[value] for value in symbol.encode()])
            )
        return b"".join(ids)

    def _text(self, joined: bytes, ids: np.ndarray) -> str:
        """Drop the space that encoding added, and mend invalid UTF-8."""
        if joined.startswith(b" ") and self._is_ordinary(
            next(filter(self._model.surfaces.__getitem__, ids))
        ):
            joined = joined[1:]
        try:
            return joined.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", joined.decode(errors="surrogateescape")
            )

    def _is_ordinary(self, piece_id: int) -> bool:
        """False for a byte and for the unknown piece, whose leading space is part of the text."""
        return self._model.ids.get(self._model.surfaces[piece_id].decode()) == piece_id


def _require_equal(own: list, expected: list, what: str) -> None:
    if own != expected:
        differing = sum(left != right for left, right in zip(own, expected))
        raise ValueError(
            f"the {what} of {differing} rows in a batch differ from those of the sentencepiece library"
        )
