"""Remove substrings duplicated from earlier documents, using relative Lempel-Ziv parsing.

The corpus itself serves as the reference. It is split into blocks and indexed, and each document is greedily
factorised into the longest word sequences found in any of its candidate blocks. Long factors are duplicates.
A duplicate can also span two shorter factors, so factor boundaries are checked as well.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import bind
from lexloom.llm.batches import arrow_function, as_list, iter_chunks, text_bytes
from lexloom.llm.block_index import candidate_blocks
from lexloom.llm.columns import unique_column_name, text_or_empty, with_fields
from lexloom.llm.skew import salted_join
from lexloom.llm.suffix_automaton import (
    Automaton,
    find_match_end,
    build_suffix_automaton,
)
from lexloom.runtime.scratch import materialize, releasing_shuffles

MIN_WORDS = 13
BLOCK_WORDS = 128

# Documents are parsed in sections of this many blocks to bound the reference data held in memory.
_SECTION_BLOCKS = 16

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_PARSE_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": _SPANS_TYPE,
        "kept_text": pa.string(),
    }
)

Span = tuple[int, int]


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add `n_words`, `n_removed`, `spans` (removed word ranges as [start, stop)) and `kept_text`.

    A word is removed if it is part of an n-gram of `min_words` words that also occurs in a document with a
    smaller doc_id. Words are split on ASCII whitespace and compared exactly; retained words keep their trailing
    whitespace. Rows that share a doc_id are not deduplicated against each other. Rows with a null doc_id
    are neither deduplicated nor used as references, and null text counts as zero words.
    Preserves all rows, including duplicates, and all other columns. Existing output columns are overwritten.

    Every match is verified against the actual words before removal. A duplicate can be missed only if its
    64-bit hash collides with that of a different, earlier n-gram.
    """
    spark = docs.sparkSession
    candidates = candidate_blocks(docs, min_words, block_words)
    block_refs = candidates.select(
        "doc_id",
        F.expr(f"block div {_SECTION_BLOCKS} AS section"),
        "source_id",
        "source_block",
    )
    with releasing_shuffles(spark):
        block_refs = materialize(block_refs.distinct())

    blocks = _read_blocks(docs, block_refs, min_words, block_words)
    reference_blocks = salted_join(
        block_refs, blocks, ["source_id", "source_block"], "doc_id"
    )
    doc_id_col = unique_column_name(docs, "owner")
    references_col = unique_column_name(docs, "references")
    by_document = reference_blocks.groupBy(F.col("doc_id").alias(doc_id_col))
    references = by_document.agg(
        F.collect_set(F.struct("section", "words")).alias(references_col)
    )
    # Null doc_ids never match but would all land in one partition, so use the text hash to avoid skew.
    join_key = F.coalesce("doc_id", F.xxhash64("text"))
    joined = docs.join(
        references,
        (join_key == F.col(doc_id_col)) & F.col("doc_id").isNotNull(),
        "left",
    )
    parsed = with_fields(
        joined,
        _parse_column(F.col(references_col), min_words, block_words * _SECTION_BLOCKS),
    )
    return parsed.withColumn(
        "kept_text", F.coalesce("kept_text", text_or_empty())
    ).drop(doc_id_col, references_col)


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate spans from `text`, preserving the input columns. Fully duplicated documents are dropped."""
    # Pack the row into a struct, nulling out its text to avoid shuffling the text twice.
    row = F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    parsed = find_repeated_spans(docs.select("doc_id", "text", row), min_words)
    is_unchanged = F.col("n_removed") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    retained_docs = parsed.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*"
    )


def _read_blocks(
    docs: DataFrame, block_refs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return the `words` of each referenced block, extended to the end of its last n-gram."""
    block_indices = block_refs.groupBy("source_id").agg(
        F.collect_set("source_block").alias("numbers")
    )
    source_docs = docs.select(F.col("doc_id").alias("source_id"), "text").join(
        block_indices, "source_id"
    )

    def extract_block(words: Column, block_index: Column) -> Column:
        word_slice = F.slice(
            words,
            (block_index * block_words + 1).cast("int"),
            block_words + min_words - 1,
        )
        return F.struct(
            block_index.alias("source_block"),
            F.array_join(word_slice, " ").alias("words"),
        )

    all_words = F.regexp_extract_all(text_bytes().cast("string"), F.lit(r"\S+"), 0)
    blocks = bind(
        all_words,
        lambda words: F.transform(
            "numbers", lambda block_index: extract_block(words, block_index)
        ),
    )
    return source_docs.select("source_id", F.inline(blocks)).distinct()


def _parse_column(references: Column, min_words: int, section_words: int) -> Column:
    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, blocks in batches:
            for row_slice, chunk in iter_chunks(texts):
                pairs = zip(as_list(chunk), blocks[row_slice].to_pylist())
                yield pa.array(
                    [
                        _parse(text, refs or [], min_words, section_words)
                        for text, refs in pairs
                    ],
                    _PARSE_RESULT_TYPE,
                )

    return arrow_function(parse_batches, _PARSE_RESULT_TYPE)(text_bytes(), references)


def _parse(
    text: bytes, references: list[dict], min_words: int, section_words: int
) -> tuple:
    """Parse a document into a `_PARSE_RESULT_TYPE` row. `kept_text` is None if the text is unchanged."""
    words = text.split()
    sections = defaultdict(list)
    matches = []
    for block in references:
        sections[block["section"] * section_words].append(block["words"].encode())
    for start, blocks in sections.items():
        # Separate blocks with a None sentinel so that matches cannot cross block boundaries.
        automaton = build_suffix_automaton(
            chain.from_iterable([*block.split(), None] for block in blocks)
        )
        matches += _find_matching_spans(
            automaton,
            words,
            start,
            min(len(words), start + section_words + min_words - 1),
            min_words,
        )
    spans = _merge_spans(matches)
    return (
        len(words),
        sum(stop - start for start, stop in spans),
        spans,
        _remove_spans(text, spans) if spans else None,
    )


def _find_matching_spans(
    automaton: Automaton, words: Sequence[bytes], start: int, stop: int, min_words: int
) -> Iterator[Span]:
    """Yield spans covering exactly the `min_words`-grams of `words[start:stop]` that occur in the reference.

    A greedy factor that starts inside a matching n-gram extends at least to its end. The n-gram therefore
    lies within one factor or spans two adjacent factors with a combined length of at least `min_words`.
    """
    prev_start = start
    while start < stop:
        end = find_match_end(automaton, words, start, stop)
        if end - prev_start >= min_words:
            for ngram_start in range(
                max(prev_start, start - min_words) + 1, min(start, end - min_words + 1)
            ):
                if (
                    find_match_end(
                        automaton, words, ngram_start, ngram_start + min_words
                    )
                    == ngram_start + min_words
                ):
                    yield ngram_start, ngram_start + min_words
            if end - start >= min_words:
                yield start, end
        prev_start, start = start, end + (end == start)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    words = _WORD_AND_SPACE.findall(text)
    for start, stop in spans:
        words[start:stop] = [b""] * (stop - start)
    return text[: len(text) - len(text.lstrip())] + b"".join(words)
