"""Tokenisers that map a text column to an array of tokens, or to an empty array for null text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column], Column]

# Tokens that exceed these limits on length, digits or consecutive identical characters are dropped as noise.
MAX_TOKEN_LENGTH = 2000
MAX_DIGITS = 4
MAX_REPEATS = 3

# Java lookbehind only operates on whole code points if the pattern contains a supplementary (non-BMP) character.
_LETTERS_AND_MARKS = r"\p{L}\p{Mn}\p{Mc}" + "\N{MATHEMATICAL BOLD CAPITAL A}"

# Regex character classes for each alphabet: (any token character, non-digit token character, digit).
ALPHABETS = {
    "ascii": (r"\p{Alnum}", r"\p{Alpha}", r"\d"),
    "unicode": (
        rf"[{_LETTERS_AND_MARKS}\p{{Nd}}]",
        f"[{_LETTERS_AND_MARKS}]",
        r"\p{Nd}",
    ),
    "social": (
        rf"[{_LETTERS_AND_MARKS}@/\p{{Nd}}]",
        f"[{_LETTERS_AND_MARKS}@/]",
        r"\p{Nd}",
    ),
}


def lower_case(text: Column) -> Column:
    """Lowercase text using locale-independent Unicode rules. Plain `lower` uses the JVM locale for non-ASCII text."""
    return F.lower(text.cast("string collate UNICODE")).cast("string")


def pattern_tokens(text: Column, pattern: str, lowercase: bool = True) -> Column:
    """Extract every match of a Java regular expression as a token.

    Tokens are lowercased after matching, since lowercasing the text first would change token
    boundaries: some non-ASCII letters lowercase to ASCII.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    return F.transform(tokens, lower_case) if lowercase else tokens


def word_tokens(
    text: Column,
    alphabet: str = "ascii",
    max_length: int = MAX_TOKEN_LENGTH,
    lowercase: bool = True,
) -> Column:
    """Extract maximal runs of an alphabet's letters and digits, dropping noise such as '123456' or 'zzzz'."""
    token_char, letter, digit = ALPHABETS[alphabet]
    # Replace excessive repeats with more than MAX_DIGITS digits so the word pattern rejects the token.
    # Detecting them in that pattern needs a lookahead at every character and takes twice as long.
    marked_text = F.regexp_replace(
        text, f"({token_char})" + r"\1" * MAX_REPEATS, "0" * (MAX_DIGITS + 1)
    )
    digit_limit_lookahead = "(?!" + f"{letter}*+{digit}" * (MAX_DIGITS + 1) + ")"
    quantifier = f"{{1,{max_length}}}+"
    word_pattern = f"(?<!{token_char})(?:{letter}{quantifier}|{digit_limit_lookahead}{token_char}{quantifier})(?!{token_char})"
    return pattern_tokens(marked_text, word_pattern, lowercase)


def keyword_tokens(text: Column) -> Column:
    """Return the whole value as a single token, for keyword columns."""
    return F.when(text != "", F.array(text)).otherwise(F.array())
