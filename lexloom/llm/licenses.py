"""Find licence notices with a positional index of their rarest words, in built-in functions only.

Each template is posted under its anchors: the words of its key phrases with the highest inverse
document frequency in the corpus. An anchor found in a text votes for the position at which its
template would start. Where all anchors of a template agree, its key phrases are verified. Since
anchors are mandatory words, the index changes only the work and never loses a match.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import bind, collection_literal, inclusive_range
from lexloom.llm.columns import text_or_empty, with_fields
from lexloom.llm.license_templates import TEMPLATES, Template

ANCHORS_PER_TEMPLATE = 3

# A run of lower-case letters, digits and non-ASCII characters. As a negated class it takes Java six times as long.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_ENTRY_SCHEMA = "struct<label:string,n_anchors:int,words:array<struct<word:string,offset:int,mandatory:boolean,worth:double>>>"


class LicenseIndex(NamedTuple):
    """The templates in the form of `_ENTRY`, and for each anchor its (template, offset) postings."""

    entries: list[dict]
    postings: dict[str, list[dict]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add `n_words` and `matches`, each with `template` (its place in the list), `label`, `start` and `score`.

    A-Z is lower-cased, and ASCII punctuation parts words like white space. `start` is the word, from 0,
    at which the template begins; it is negative if the text starts within it. `score` is the share of
    the template's inverse document frequency that is in place, times its weight. A null or empty text
    has no match. The corpus is read twice, for frequencies and matches, and is not shuffled.
    Every row, repeated or not, keeps its other columns; an input column with an output's name is replaced.
    """
    index = build_index(templates, compute_idf(docs, templates))

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _match_templates(words, index).alias("matches"),
        )

    return with_fields(docs, bind(_tokenize_text(), scan))


def compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """For each word of the templates, ln(1 + documents / documents that have it), with both counts raised by one."""
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    present = F.array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(vocabulary))
    )
    # Every document counts once under the empty string, which is no word.
    counted = (
        docs.select(F.explode(F.array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    counts = defaultdict(int, counted.collect())
    return {
        word: math.log1p((counts[""] + 1) / (counts[word] + 1)) for word in vocabulary
    }


def build_index(templates: Sequence[Template], idf: dict[str, float]) -> LicenseIndex:
    entries, postings = [], defaultdict(list)
    for number, template in enumerate(templates):
        words, mandatory = _words(template.text), _mandatory_offsets(template)
        anchors = sorted(mandatory, key=lambda offset: (-idf[words[offset]], offset))[
            :ANCHORS_PER_TEMPLATE
        ]
        for offset in anchors:
            postings[words[offset]].append({"template": number, "offset": offset})
        scale = template.weight / sum(idf[word] for word in words)
        listed = [
            {
                "word": word,
                "offset": offset,
                "mandatory": offset in mandatory,
                "worth": scale * idf[word],
            }
            for offset, word in enumerate(words)
        ]
        entries.append(
            {"label": template.label, "n_anchors": len(anchors), "words": listed}
        )
    return LicenseIndex(entries, dict(postings))


def _mandatory_offsets(template: Template) -> set[int]:
    words, offsets = _words(template.text), set()
    for phrase in map(_words, template.key_phrases or [template.text]):
        start = next(
            (
                at
                for at in range(len(words))
                if phrase and words[at : at + len(phrase)] == phrase
            ),
            None,
        )
        if start is None:
            raise ValueError(
                f"the template for {template.label} lacks its key phrase '{' '.join(phrase)}'"
            )
        offsets.update(range(start, start + len(phrase)))
    return offsets


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _match_templates(words: Column, index: LicenseIndex) -> Column:
    entries = collection_literal(index.entries, f"array<{_ENTRY_SCHEMA}>")

    def in_place(candidate: Column, expected: Column) -> Column:
        return F.get(words, candidate["start"] + expected["offset"]).eqNullSafe(
            expected["word"]
        )

    def has_key_phrases(candidate: Column) -> Column:
        expected = entries[candidate["template"]]["words"]
        return F.forall(
            expected, lambda word: ~word["mandatory"] | in_place(candidate, word)
        )

    def match(candidate: Column) -> Column:
        entry = entries[candidate["template"]]
        found = F.filter(entry["words"], lambda word: in_place(candidate, word))
        score = F.round(
            F.aggregate(found, F.lit(0.0), lambda total, word: total + word["worth"]), 6
        )
        return candidate.withField("label", entry["label"]).withField("score", score)

    def unanimous(votes: Column) -> Column:
        """Equal votes are neighbours, and each anchor of a template casts at most one of them."""
        return F.filter(
            votes,
            lambda vote, at: vote
            == F.get(votes, at + entries[vote["template"]]["n_anchors"] - 1),
        )

    return F.transform(
        F.filter(bind(_anchor_votes(words, index), unanimous), has_key_phrases), match
    )


def _anchor_votes(words: Column, index: LicenseIndex) -> Column:
    """A sorted (start, template) for every posting of every anchor in the text."""
    postings = collection_literal(
        index.postings, "map<string,array<struct<template:int,offset:int>>>"
    )

    def votes_at(position: Column) -> Column:
        def vote(posting: Column) -> Column:
            return F.struct(
                (position - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            )

        return F.transform(postings[words[position]], vote)

    anchors = F.filter(
        inclusive_range(F.lit(0), F.size(words) - 1),
        lambda at: words[at].isin(list(index.postings)),
    )
    return F.sort_array(F.flatten(F.transform(anchors, votes_at)))
