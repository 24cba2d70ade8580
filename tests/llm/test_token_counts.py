"""Test that byte-level BPE token counts match the Hugging Face tokenizers library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexloom.llm.byte_bpe import DEFAULT_TOKENIZER
from lexloom.llm.merge_list import MergeList
from lexloom.llm.token_counts import byte_token_counter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    fuzz_texts,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def counter(byte_library):
    return byte_token_counter(MergeList.load(DEFAULT_TOKENIZER))


def actual_token_count(counter, text):
    return counter(pa.array([text.encode()], pa.large_binary()))[0].as_py()


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_reference_tokenizer_on_edge_cases(spark, byte_library):
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts(9, 1500),
        "a <|endoftext|><|endoftext|>  b <|endoftext",
    ]
    counts = collect_ordered(
        count_tokens(documents(spark, enumerate(texts)), DEFAULT_TOKENIZER), "n_tokens"
    )
    assert counts == [reference_token_count(byte_library, text) for text in texts]


@settings(deadline=None)
@given(text=st.text(st.sampled_from("ate hrs'\n.é1") | st.characters(codec="utf-8")))
def test_counts_match_reference_tokenizer_on_arbitrary_text(
    counter, byte_library, text
):
    assert actual_token_count(counter, text) == reference_token_count(
        byte_library, text
    )


def test_token_is_formed_only_by_its_merge_rule(tmp_path, byte_library):
    tokenizer_config = json.loads(byte_library.to_str()) | {"added_tokens": []}
    tokenizer_config["model"]["merges"] = ["h e", "t h", "th e"]
    (tmp_path / "own.json").write_text(json.dumps(tokenizer_config))
    path = str(tmp_path / "own.json")
    assert reference_token_count(Tokenizer.from_file(path), "the") == 2
    assert actual_token_count(byte_token_counter(MergeList.load(path)), "the") == 2


def test_rejects_tokenizer_that_is_not_plain_byte_level():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeList.load(tokenizer_path("word_bpe_49k.json"))
