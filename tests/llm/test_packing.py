"""Test that harmonic bin packing preserves every token and keeps padding low."""

import json
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from lexloom.llm.packing import assemble_sequences, pack_documents
from lexloom.llm.plans import piece_layout
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fail_first_attempt,
    prose,
    fuzz_texts,
)
from tests.support import sorted_rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [prose(rng, int(rng.lognormvariate(4.5, 1.2))) for _ in range(600)]


def reference_token_ids(tokenizer, texts):
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in enumerate(texts)
    }


def collect_packed_pieces(spark, texts, **options):
    return piece_layout(
        pack_documents(documents(spark, enumerate(texts), partitions=5), **options)
    ).collect()


def test_edge_case_token_ids_match_reference_tokenizer(spark, byte_library):
    edge_cases = EDGE_CASE_TEXTS + fuzz_texts(2, 1500)
    brute.check_packing(
        collect_packed_pieces(spark, edge_cases),
        reference_token_ids(byte_library, edge_cases),
    )


@pytest.mark.parametrize(
    ("capacity", "most_padding"), [(2048, 0.02), (100, 0.03), (1, 0.0)]
)
def test_padding_ratio_is_within_limit(
    spark, byte_library, texts, capacity, most_padding
):
    sample_texts = texts[: 5 * capacity]
    pieces = collect_packed_pieces(spark, sample_texts, capacity=capacity)
    assert (
        brute.check_packing(
            pieces, reference_token_ids(byte_library, sample_texts), capacity
        )
        <= most_padding
    )


def test_sequence_of_size_class_j_contains_j_pieces_of_that_class(
    spark, byte_library, texts
):
    lengths_by_bin = defaultdict(list)
    for piece in collect_packed_pieces(spark, texts, capacity=256):
        lengths_by_bin[piece.sequence_id, piece.size_class].append(piece.length)
    full_bins = {key: lengths for key, lengths in lengths_by_bin.items() if key[1]}
    assert len(full_bins) > 0.95 * len(lengths_by_bin)
    assert all(
        [256 // length for length in lengths] == [size_class] * size_class
        for (_, size_class), lengths in full_bins.items()
    )


def test_max_waste_of_one_does_not_split_documents_that_fit(spark, byte_library, texts):
    pieces = collect_packed_pieces(spark, texts, max_waste=1)
    brute.check_packing(pieces, reference_token_ids(byte_library, texts))
    assert all(
        piece.length == piece.doc_tokens for piece in pieces if piece.doc_tokens <= 2048
    )


def test_leftovers_from_many_partitions_are_packed_in_multiple_pools(
    spark, byte_library, texts
):
    pieces = piece_layout(
        pack_documents(documents(spark, enumerate(texts), partitions=70))
    ).collect()
    assert brute.check_packing(pieces, reference_token_ids(byte_library, texts)) < 0.03


def test_packs_duplicate_rows_and_null_ids(spark, byte_library):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None), (None, "")])
    )
    assert sorted(pieces_df.select("doc_id", "length").collect(), key=str) == [
        (1, 3),
        (1, 3),
        (None, 1),
        (None, 1),
    ]


@pytest.mark.parametrize(("text", "n_padding"), [("a b c", 0), ("a b", 5)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, byte_library, text, n_padding
):
    pieces_df = pack_documents(documents(spark, [(0, text)]), capacity=8, max_waste=1)
    ids = reference_token_ids(byte_library, [text])[0]
    expected = len(ids), [0], brute.pack_uint32(ids + [9] * n_padding)
    assert sorted_rows(
        assemble_sequences(pieces_df, 8, pad_id=9), "n_tokens", "offsets", "ids"
    ) == [expected]


def test_sequence_concatenates_pieces_in_offset_order(spark, byte_library, texts):
    pieces_df = pack_documents(documents(spark, enumerate(texts[:40])), capacity=100)
    sequences = dict(
        assemble_sequences(pieces_df, 100).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces_df.collect()
    )


def test_tokenizer_with_normalizer_receives_unsplit_texts(
    spark, tmp_path, byte_library
):
    tokenizer_json = json.dumps(
        json.loads(byte_library.to_str())
        | {"normalizer": {"type": "Prepend", "prepend": "x"}}
    )
    (tmp_path / "own.json").write_text(tokenizer_json)
    pieces = collect_packed_pieces(
        spark, EDGE_CASE_TEXTS, tokenizer_path=str(tmp_path / "own.json")
    )
    brute.check_packing(
        pieces, reference_token_ids(Tokenizer.from_str(tokenizer_json), EDGE_CASE_TEXTS)
    )


def test_task_retries_pack_each_token_exactly_once(spark, byte_library, texts):
    docs = fail_first_attempt(documents(spark, enumerate(texts)))
    brute.check_packing(
        piece_layout(pack_documents(docs)).collect(),
        reference_token_ids(byte_library, texts),
    )
