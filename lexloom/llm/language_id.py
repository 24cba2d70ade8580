"""Identify the language of a text by cross parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text, which a
suffix automaton finds in one transition per byte. The phrase count times the bits needed to encode a
phrase estimates the cross entropy. The language with the lowest estimate is predicted.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import flatten_bytes, map_chunks, text_bytes
from lexloom.llm.columns import with_fields
from lexloom.llm.suffix_automaton import build_suffix_automaton

UNDETERMINED = "und"

# Number of documents sampled per language, and number of characters taken from each.
SAMPLE_DOCS = 128
EXCERPT_CHARS = 256

# Limits model size: every task holds the full model in memory, at about 0.5 MB per language.
MAX_LANGUAGES = 256

# Parsing is vectorised over windows of this many bytes, each after a warm-up on the preceding bytes.
WINDOW_BYTES = 256
_WARMUP_BYTES = 64

_SPACE, _PADDING = ord(" "), 0
_AUTOMATON_SCHEMA = "lang string, n_bytes long, moves binary"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton of a reference text of length `n_bytes`, stored as a list of transitions."""

    name: str
    n_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @property
    def bits_per_phrase(self) -> float:
        """Bits to encode a phrase's position and length. Compensates for longer references giving longer matches."""
        return math.log2(self.n_bytes * WINDOW_BYTES)

    def count_phrases(
        self, windows: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the greedy phrases starting in each window, a column of bytes that may continue the previous one.

        Greedy parses from different offsets converge quickly, so the warm-up nearly always finds a window's
        start state. Windows where it does not are reparsed sequentially, which makes the counts exact.
        """
        transitions, byte_to_column = self._steps()
        columns = byte_to_column.take(windows)
        warmup_states, _ = _run_automaton(transitions, columns[-_WARMUP_BYTES:], 0)
        start_states = np.where(is_continuation, np.roll(warmup_states, 1), 0)
        end_states, counts = _run_automaton(transitions, columns, start_states)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                i < len(is_continuation)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], counts[i] = _run_automaton(
                    memoryview(transitions),
                    columns[:, i].tolist(),
                    int(start_states[i]),
                )
                i += 1
        return counts

    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the flat transition table and byte-to-column lookup. Column 0 is for unknown bytes and 1 for padding.

        Each entry is twice the offset of the next state's row, plus 1 if the byte starts a phrase. A missing
        transition restarts the parse, so every row is initialised as a copy of the root state's row.
        """
        alphabet = np.unique(self.symbols)
        byte_to_column = np.zeros(256, np.int32)
        width = len(alphabet) + 2
        byte_to_column[alphabet], byte_to_column[_PADDING] = np.arange(2, width), 1
        columns = byte_to_column[self.symbols]
        starts_phrase = self.sources == 0
        entries = 2 * width * self.targets + starts_phrase
        root_row = np.zeros(width, np.int32)
        root_row[0], root_row[columns[starts_phrase]] = 1, entries[starts_phrase]
        transitions = np.tile(root_row, self.targets.max() + 1)
        transitions[self.sources * width + columns] = entries
        return transitions, byte_to_column


def _run_automaton(
    transitions: Sequence[int], columns: Iterable, state: int | np.ndarray
) -> tuple:
    """Return the final state and the number of phrases started, for one window or an array of windows."""
    count = 0
    for column in columns:
        entry = transitions[state + column]
        state, count = entry >> 1, count + (entry & 1)
    return state, count


def train_languages(
    docs: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageModel]:
    """Build an automaton for each value of `lang`, from excerpts of at most `sample_docs` of its texts.

    Excerpts come from the middle of a text to avoid headers and footers. They are hashed into `sample_docs`
    buckets and the one with the minimum hash is sampled from each, so duplicates count once. Rows with a
    null `lang` or no letters in the excerpt are ignored.
    """
    text = F.make_valid_utf8("text")
    excerpt_hash = F.xxhash64("excerpt")
    excerpt = F.substring(
        text,
        F.greatest(F.lit(0), F.shiftright(F.length(text) - excerpt_chars, 1)) + 1,
        excerpt_chars,
    )
    excerpts = docs.filter(F.col("lang").isNotNull()).select(
        "lang", excerpt.alias("excerpt")
    )
    bucketed = excerpts.filter(F.col("excerpt").rlike(r"\p{L}")).withColumn(
        "lot", F.pmod(excerpt_hash, F.lit(sample_docs))
    )
    sampled = bucketed.groupBy("lang", "lot").agg(
        F.min_by("excerpt", excerpt_hash).alias("excerpt")
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        reference = _normalize_texts(sample.sort_by("lot")["excerpt"].combine_chunks())[
            0
        ].tobytes()
        transitions = [
            (state, *edge)
            for state, outgoing in enumerate(build_suffix_automaton(reference))
            for edge in outgoing.items()
        ]
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "n_bytes": [len(reference)],
                "moves": [np.int32(transitions).tobytes()],
            }
        )

    automata = (
        sampled.groupBy("lang")
        .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        .take(max_languages + 1)
    )
    if len(automata) > max_languages:
        raise ValueError(
            f"the column lang has more than max_languages = {max_languages} values"
        )
    return [
        LanguageModel(
            name, n_bytes, *np.frombuffer(transitions, np.int32).reshape(-1, 3).T
        )
        for name, n_bytes, transitions in sorted(automata)
    ]


def identify_languages(docs: DataFrame, languages: list[LanguageModel]) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's normalised likelihood (0 to 1), without a shuffle.

    Texts with no letters, or all texts if `languages` is empty, get `und` with score 0. Ties go to
    the language whose name sorts first.
    Duplicate rows and other columns are preserved; existing `lang_pred` and `score` columns are overwritten.
    """
    predict = partial(
        _predict, languages=sorted(languages, key=lambda language: language.name)
    )
    return with_fields(
        docs, map_chunks(text_bytes(), _PREDICTION_TYPE, lambda: predict)
    )


def count_phrases(texts: pa.Array, languages: list[LanguageModel]) -> np.ndarray:
    """Return cross-parse phrase counts as an array of shape (languages, texts)."""
    data, offsets = _normalize_texts(texts)
    lengths = np.diff(offsets)
    window_offsets = np.r_[0, np.cumsum(-(-lengths // WINDOW_BYTES))]
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, _PADDING, np.uint8)
    padded[
        np.arange(len(data))
        + np.repeat(window_offsets[:-1] * WINDOW_BYTES - offsets[:-1], lengths)
    ] = data
    windows = padded.reshape(-1, WINDOW_BYTES).T.copy()
    is_continuation = ~np.isin(np.arange(window_offsets[-1]), window_offsets)
    counts = (
        language.count_phrases(windows, is_continuation) for language in languages
    )
    return np.array(
        [
            np.diff(np.r_[0, np.cumsum(window_counts)][window_offsets])
            for window_counts in counts
        ]
    )


def _predict(
    texts: pa.LargeBinaryArray, languages: list[LanguageModel]
) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(
        texts.cast(pa.large_string()), r"\pL"
    ).to_numpy(zero_copy_only=False)
    if languages and has_letters.any():
        bits = np.array([language.bits_per_phrase for language in languages])
        costs = (
            count_phrases(texts.filter(has_letters), languages)
            * (bits / bits.mean())[:, None]
        )
        predictions[has_letters] = np.array(
            [language.name for language in languages], object
        )[costs.argmin(axis=0)]
        scores[has_letters] = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores], fields=list(_PREDICTION_TYPE)
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of non-letter ASCII to one space, and return the bytes and offsets."""
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[
        [value for value in range(128) if chr(value) not in ascii_lowercase]
    ] = _SPACE
    data, offsets = flatten_bytes(
        pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary())
    )
    data = translation_table[data]
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
