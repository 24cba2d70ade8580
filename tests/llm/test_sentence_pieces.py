"""Test that priority-queue BPE merging matches SentencePiece on token IDs, decoded text and token counts."""

from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexloom.llm import fragments
from lexloom.llm.piece_model import DEFAULT_MODEL, PieceModel, merge_pairs
from lexloom.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from lexloom.llm.token_counts import count_tokens, token_counter
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, fuzz_texts
from tests.support import local_table, physical_plan

TEXTS = EDGE_CASE_TEXTS + fuzz_texts(3, 1500)


@pytest.fixture(scope="module")
def model(piece_library):
    return PieceModel.load(DEFAULT_MODEL)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model, check=False)


def to_binary_array(*values):
    return pa.array(values, pa.large_binary())


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, piece_library):
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, enumerate(TEXTS)), check=False), check=False
    )
    expected_ids = [
        piece_library.encode(text or "", add_bos=True, add_eos=True) for text in TEXTS
    ]
    assert collect_ordered(decoded_df, "ids", "decoded") == [
        (brute.pack_uint32(ids), piece_library.decode(ids)) for ids in expected_ids
    ]


def test_round_trip_changes_only_whitespace_marker_and_uses_one_udf_pass(
    spark, piece_library
):
    decoded_df = round_trip_pieces(documents(spark, enumerate(TEXTS)))
    assert physical_plan(decoded_df).count("ArrowEvalPython") == 1
    assert collect_ordered(decoded_df, "decoded") == [
        (text or "").replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for text in TEXTS
    ]


def test_token_counts_match_sentencepiece(spark, piece_library):
    counts = collect_ordered(
        count_tokens(documents(spark, enumerate(TEXTS))), "n_bytes", "n_tokens"
    )
    assert counts == [
        (len((text or "").encode()), len(piece_library.encode(text or "")))
        for text in TEXTS
    ]


def test_null_ids_decode_to_empty_string(spark, piece_library):
    df = local_table(spark, [(0, None), (1, b"")], "doc_id long, ids binary")
    assert collect_ordered(decode_pieces(df), "decoded") == ["", ""]


@settings(deadline=None)
@given(text=st.text(st.sampled_from("ate hr\n.é") | st.characters(codec="utf-8")))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, piece_library, text):
    expected = piece_library.encode(text, add_bos=True, add_eos=True)
    assert codec.encode(to_binary_array(text.encode())).to_pylist() == [
        brute.pack_uint32(expected)
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 270) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, piece_library, ids):
    assert codec.decode(to_binary_array(brute.pack_uint32(ids))).to_pylist() == [
        piece_library.decode(ids) or ""
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merge_pairs("abc", {"ab": 1, "bc": 0})[1][:2] == [1, 3]
    assert merge_pairs("aaa", {"aa": 0})[1][0] == 2
    assert merge_pairs("abab", {"ab": 0, "abab": 5, "ba": 1})[0] == 3


def test_very_long_word_is_merged_in_near_linear_time(model, piece_library):
    text = "the" * 100_000
    assert token_counter(model)(to_binary_array(text.encode())).to_pylist() == [
        len(piece_library.encode(text))
    ]


def test_cache_eviction_does_not_change_token_counts(model, piece_library, monkeypatch):
    monkeypatch.setattr(fragments, "_CACHE_BYTES", 500)
    counter = token_counter(model)
    assert [
        counter(to_binary_array(text.encode()))[0].as_py() for text in TEXTS[1:99]
    ] == [len(ids) for ids in piece_library.encode(TEXTS[1:99])]


def test_check_raises_when_ids_differ_from_sentencepiece(model):
    with pytest.raises(ValueError, match="ids of 1 rows"):
        PieceCodec(replace(model, ranks={}), check=True).encode(
            to_binary_array(b"", b"unmerged")
        )
