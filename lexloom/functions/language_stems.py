"""Rule-based stemming for fifteen languages. The rules run as regular expressions in the JVM."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions import porter
from lexloom.functions.suffix_rules import LANGUAGES, Rule
from lexloom.functions.tokens import lower_case

# Appended when a rule matches, so that no later rule in the same step can match a suffix.
_MATCHED_MARKER = "\n"


def stem_word(word: Column, language: str) -> Column:
    """Stem a lowercase word using the rules for one of `LANGUAGES`."""
    steps, (accented, unaccented), transliterations = LANGUAGES[language]
    for letter, replacement in transliterations:
        word = F.replace(word, F.lit(letter), F.lit(replacement))
    for step in steps:
        word = _apply_first_matching_rule(word, step)
    return F.translate(word, accented, unaccented) if accented else word


def stem_by_language(word: Column, language: Column) -> Column:
    """Stem by each row's two-letter language code; words in unsupported or unknown languages are unchanged."""
    stemmed = F.when(language == "en", porter.stem(F.when(language == "en", word)))
    for code in LANGUAGES:
        stemmed = stemmed.when(language == code, stem_word(word, code))
    return stemmed.otherwise(word)


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as 'DE' or 'pt-BR'; null becomes empty."""
    return lower_case(
        F.regexp_extract(F.coalesce(tag, F.lit("")), r"\A\s*([A-Za-z]*)", 1)
    )


def compose_accents(word: Column) -> Column:
    """Normalize the word to Unicode NFC, the form used by the stemming rules."""

    def normalize_batch(words: pa.Array) -> pa.Array:
        return pa.array(
            [word and unicodedata.normalize("NFC", word) for word in words.to_pylist()],
            words.type,
        )

    return F.arrow_udf(normalize_batch, "string")(word)


def _apply_first_matching_rule(word: Column, rules: Sequence[Rule]) -> Column:
    marker = _MATCHED_MARKER if len(rules) > 1 else ""
    for rule in rules:
        # The lazy `.*?` consumes as little as possible, so the longest suffix matches.
        pattern = rf"\A({rule.region}.*?)(?<={rule.after})(?:{'|'.join(rule.endings.split())})(?<!\n)\z"
        word = F.regexp_replace(word, pattern, f"$1{rule.replacement}{marker}")
    return F.replace(word, F.lit(marker)) if marker else word
