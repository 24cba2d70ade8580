"""Test cross-parsing phrase counts against a brute-force search, and language identification accuracy."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexloom.llm.language_id import (
    WINDOW_BYTES,
    count_phrases,
    identify_languages,
    train_languages,
)
from lexloom.llm.suffix_automaton import find_match_end, build_suffix_automaton
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_ordered,
    prose,
)


@pytest.fixture(scope="module")
def languages(spark):
    """Train language models on a corpus with a class imbalance of up to 100:1."""
    rng = random.Random(1)
    labels = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 4 + ["dd"] * 40
    rows = [(doc_id, prose(rng, 60, lang), lang) for doc_id, lang in enumerate(labels)]
    return train_languages(
        documents(
            spark,
            [*rows, (-1, "unlabelled", None), (-2, "123", "xx"), (None, None, "yy")],
        )
    )


def predict_languages(spark, languages, texts):
    return collect_ordered(
        identify_languages(documents(spark, enumerate(texts)), languages),
        "lang_pred",
        "score",
    )


@given(st.text("abc"), st.text("abcd"))
def test_suffix_automaton_finds_longest_matching_prefix(reference, text):
    transitions = build_suffix_automaton(reference)
    assert find_match_end(transitions, text, 0, len(text)) == max(
        n for n in range(len(text) + 1) if text[:n] in reference
    )
    assert len(transitions) <= 2 * len(reference) + 1


def test_phrase_counts_match_brute_force(spark):
    def normalize(text):
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())

    rng = random.Random(2)
    reference = prose(rng, 300, "bb")
    languages = train_languages(
        documents(spark, [(0, reference, "bb")]), excerpt_chars=len(reference)
    )
    texts = (
        [prose(rng, 3**exponent, lang) for exponent in range(6) for lang in SYLLABLES]
        + EDGE_CASE_TEXTS[1:9]
        + [reference]
    )
    # In periodic text, parses that start at different offsets may never synchronize.
    texts += [
        reference[start : start + period] * WINDOW_BYTES
        for start in range(12)
        for period in (1, 2, 7)
    ]
    texts += [reference * 3, reference[100:]]
    expected = [
        brute.count_phrases(normalize(text), normalize(reference)) for text in texts
    ]
    assert count_phrases(pa.array(texts), languages).tolist() == [expected]


def test_identifies_short_held_out_texts_regardless_of_case(spark, languages):
    rng, labels = random.Random(3), [*SYLLABLES] * 50
    predictions = predict_languages(
        spark,
        languages,
        [rng.choice([str, str.upper])(prose(rng, 6, lang)) for lang in labels],
    )
    assert [lang for lang, _ in predictions] == labels
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, languages):
    rng = random.Random(4)
    assert (
        predict_languages(
            spark, languages, [prose(rng, 5000, "aa") + prose(rng, 20_000, "bb")]
        )[0][0]
        == "bb"
    )


def test_only_texts_without_letters_are_undetermined(spark, languages):
    assert [language.name for language in languages] == [*SYLLABLES]
    predictions = predict_languages(
        spark, languages, [None, "", " \n", "12 + 3 = 15 €", "🧪", "x", "語"]
    )
    assert predictions[:5] == [("und", 0)] * 5 and all(
        lang in SYLLABLES for lang, _ in predictions[5:]
    )
    assert predict_languages(spark, [], ["no model"]) == [("und", 0)]


def test_ties_are_broken_alphabetically(spark):
    identical_models = train_languages(
        documents(spark, [(0, "same text", "zz"), (1, "same text", "mm")])
    )
    assert predict_languages(spark, identical_models[::-1], ["same"]) == [("mm", 0.5)]


def test_training_enforces_model_size_limits(spark):
    rng = random.Random(5)
    docs = documents(
        spark, [(doc_id, prose(rng, 50), "abc"[doc_id % 3]) for doc_id in range(90)] * 2
    )
    assert all(
        40 < language.n_bytes <= 3 * 20
        for language in train_languages(docs, sample_docs=3, excerpt_chars=20)
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_languages(docs, max_languages=2)
