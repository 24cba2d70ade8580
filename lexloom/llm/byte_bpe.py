"""Encode full texts as token ids using a `tokenizers` file."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lexloom.llm.batches import ChunkFunction, as_list, unflatten_bytes, flatten_bytes
from lexloom.llm.fragments import TOKEN_ID, FragmentCache, concat_by_offsets, pack_ids

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_FRAGMENTS_PER_RUN = 64


def safe_split_table(tokenizer_json: str) -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a token boundary between them.

    The byte-level split pattern ends a token where whitespace begins and where punctuation follows a
    letter. No boundaries are assumed for other tokenizers, so they receive unsplit texts.
    """
    config = json.loads(tokenizer_json)
    split_table = np.zeros((256, 256), bool)
    if is_plain_byte_level(config):
        whitespace_last_bytes = [
            character.encode()[-1]
            for character in map(chr, range(0x3001))
            if character.isspace()
        ]
        split_table[:, list(b" \n")] = True
        split_table[whitespace_last_bytes] = False
        split_table[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = True
        for content in (token["content"].encode() for token in config["added_tokens"]):
            split_table[list(content[:-1]), list(content[1:])] = False
    return split_table


def is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses the byte-level split pattern and its tokens reproduce the input exactly."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex")
        or model.get("type") != "BPE"
    ):
        return False
    unsafe_options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsafe_options += map(
        model.get, ("continuing_subword_prefix", "end_of_word_suffix")
    )
    unsafe_options += (
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    )
    return not any(unsafe_options) and model["vocab"].keys() >= set(
        ByteLevel.alphabet()
    )


def text_encoder(tokenizer_json: str, split_table: np.ndarray) -> ChunkFunction:
    """Return a function that encodes texts as packed ids, without adding special tokens, truncating or padding."""
    # Each task has one core, but the library would otherwise start a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.LargeBinaryArray) -> Iterator[list[int]]:
        for text in as_list(texts):
            yield tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids

    if not split_table.any():
        return lambda texts: pa.array(map(pack_ids, encode(texts)), pa.large_binary())
    token_lengths = _token_byte_lengths(tokenizer)

    def encode_fragments(fragments: list[str]) -> list[bytes]:
        """Encode concatenated runs of fragments, which is twice as fast, then split the ids using token lengths."""
        data, offsets = flatten_bytes(pa.array(fragments, pa.large_binary()))
        is_run_boundary = np.ones(len(offsets), bool)
        is_run_boundary[1:-1] = ~split_table[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_run_boundary[::_FRAGMENTS_PER_RUN] = True
        ids = np.fromiter(
            chain.from_iterable(
                encode(unflatten_bytes(data, offsets[is_run_boundary]))
            ),
            TOKEN_ID,
        )
        token_offsets = np.searchsorted(np.cumsum(token_lengths[ids]), offsets, "right")
        return as_list(unflatten_bytes(ids, token_offsets * TOKEN_ID.itemsize))

    cache = FragmentCache(split_table, encode_fragments, pa.large_binary())
    return lambda texts: concat_by_offsets(*cache(texts))


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
