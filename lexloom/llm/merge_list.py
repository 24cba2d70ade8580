"""Load a byte-level BPE vocabulary in `tokenizers` format as a ranked merge list."""

import json
import re
from dataclasses import dataclass

import numpy as np

from lexloom.llm.byte_bpe import is_plain_byte_level, safe_split_table
from lexloom.llm.fragments import read_tokenizer_file

_NO_MATCH = "(?!)"


@dataclass(frozen=True)
class MergeList:
    """BPE merge rules. `ranks` maps each piece to its merge rank, and `seams` to the length of its left symbol.

    `added` matches added tokens, which encode as a single token regardless of context.
    """

    ranks: dict[str, int]
    seams: dict[str, int]
    added: re.Pattern
    cuts: np.ndarray

    @classmethod
    def load(cls, path: str) -> "MergeList":
        """Load a tokenizer that uses only byte-level pre-tokenization and BPE merges, or raise ValueError."""
        tokenizer_json = read_tokenizer_file(path).decode()
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            not is_plain_byte_level(config)
            or model.get("dropout")
            or model.get("ignore_merges")
        ):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if len({token["normalized"] for token in added_tokens}) > 1:
            raise ValueError(f"{path} looks for its added tokens in two passes")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left_lengths = {left + right: len(left) for left, right in merges}
        if len(left_lengths) < len(merges):
            raise ValueError(f"{path} forms a piece by more than one merge")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        pattern = re.compile("|".join(map(re.escape, longest_first)) or _NO_MATCH)
        return cls(
            {piece: rank for rank, piece in enumerate(left_lengths)},
            left_lengths,
            pattern,
            safe_split_table(tokenizer_json),
        )
