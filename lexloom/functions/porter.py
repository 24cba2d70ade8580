"""English stemming based on M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.

Each task stems only the distinct words in its input. Joining every token to a stemmed vocabulary
would instead shuffle the whole corpus on its most skewed key.
"""

from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANTS = ("porter", "weak", "legacy", "legacy_weak")

# The paper's suffix rules, as suffix>replacement. Step 2 has Porter's later amendments for -bli and -logi.
_STEP_1A = "sses>ss ies>i ss>ss s>"
_STEP_2 = """ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous
    ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble
    logi>log"""
_STEP_3 = "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"
_STEP_4 = "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ou> ism> ate> iti> ous> ive> ize>"


def _parse_suffix_rules(rules: str) -> dict[str, str]:
    return dict(
        sorted(
            (rule.split(">") for rule in rules.split()), key=lambda rule: -len(rule[0])
        )
    )


_PLURALS, _DOUBLE_SUFFIXES, _DERIVATIONS, _ENDINGS = map(
    _parse_suffix_rules, (_STEP_1A, _STEP_2, _STEP_3, _STEP_4)
)
_LETTER_KINDS = defaultdict(lambda: "c", str.maketrans("aeiouy", "vvvvvy"))


def _cv_pattern(word: str) -> str:
    """Map vowels to 'v' and all other characters to 'c'; y is a vowel after a consonant."""
    pattern = word.translate(_LETTER_KINDS)
    while "y" in pattern:
        pos = pattern.index("y")
        pattern = pattern.replace("y", "v" if pattern[:pos].endswith("c") else "c", 1)
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _ends_in_short_syllable(word: str) -> bool:
    return _cv_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the remaining stem's measure is at least `min_measure`."""
    if not word.endswith(tuple(rules)):
        return word
    suffix = next(filter(word.endswith, rules))
    base = word.removesuffix(suffix)
    return base + rules[suffix] if _measure(base) >= min_measure else word


def _strip_participle(word: str, required_kinds: set[str]) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or not required_kinds <= set(_cv_pattern(base)):
        return word
    if base[-2:] == base[-1] * 2 and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    needs_final_e = base.endswith(("at", "bl", "iz")) or (
        _measure(base) == 1 and _ends_in_short_syllable(base)
    )
    return base + "e" if needs_final_e else base


# Cached because common words recur in every batch.
@lru_cache(maxsize=1 << 16)
def stem_word(word: str, variant: str = "porter") -> str:
    """Stem one lowercase word.

    The weak variants strip only plural and participle suffixes. The legacy variants support indexes built with
    an older rule set, which keeps the final s of three-letter words and removes -tion and -sion entirely.
    """
    if len(word) < 3:
        return word
    is_legacy = variant.startswith("legacy")
    if len(word) > 3 or not is_legacy:
        word = _replace_suffix(word, _PLURALS, 0)
    word = _strip_participle(word, {"v", "c"} if is_legacy else {"v"})
    if variant != "weak" and word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    if variant.endswith("weak"):
        return word
    word = _replace_suffix(_replace_suffix(word, _DOUBLE_SUFFIXES, 1), _DERIVATIONS, 1)
    if word.endswith(("tion", "sion")):
        word = _replace_suffix(word, {word[-4:] if is_legacy else "ion": ""}, 2)
    else:
        word = _replace_suffix(word, _ENDINGS, 2)
    if word.endswith("e"):
        word = _replace_suffix(
            word, {"e": ""}, 2 if _ends_in_short_syllable(word[:-1]) else 1
        )
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_array(words: pa.Array, variant: str = "porter") -> pa.Array:
    """Stem an Arrow array of words, processing each distinct word once and preserving nulls."""
    encoded = words.dictionary_encode()
    stems = [stem_word(word, variant) for word in encoded.dictionary.to_pylist()]
    return pa.array(stems, words.type).take(encoded.indices)


def stem(word: Column, variant: str = "porter") -> Column:
    """Stem a column of words."""

    def stem_batch(words: pa.Array) -> pa.Array:
        return stem_array(words, variant)

    return F.arrow_udf(stem_batch, "string")(word)


def stem_each(words: Column, variant: str = "porter") -> Column:
    """Stem every element of a column of non-null arrays."""

    def stem_batch(word_lists: pa.Array) -> pa.Array:
        offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
        return pa.ListArray.from_arrays(
            offsets, stem_array(word_lists.flatten(), variant)
        )

    return F.arrow_udf(stem_batch, "array<string>")(words)
