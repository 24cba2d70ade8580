"""Text formatting for search results: cleaning, escaping, highlighting and query-biased summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.arrays import bind
from lexloom.functions.tokens import lower_case

# Space and all lower code points; trimmed from sentences and from the lines of manually maintained lists.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

_SENTENCE_BREAK = r"[.!?|]\s+"
_MAX_SENTENCES = 50
_READABLE_LENGTHS = (20, 250)
_MIN_FALLBACK_LENGTH = 6
_SUMMARY_LENGTH = 200


def clean_text(text: Column, ascii_only: bool = False) -> Column:
    """Remove control and replacement characters, or all but printable ASCII if `ascii_only`; null becomes empty."""
    pattern = r"[^\x20-\x7E]" if ascii_only else r"[\x00-\x1F\x7F\x{FFFD}]"
    return F.regexp_replace(F.coalesce(text, F.lit("")), pattern, "")


def text_prefix(text: Column, length: int) -> Column:
    """Collapse whitespace and return the first `length` characters."""
    return F.trim(
        F.substring(F.trim(F.regexp_replace(text, r"\s\s+|[^\S ]", " ")), 1, length)
    )


def escape_html(text: Column) -> Column:
    """Escape text for use inside an HTML element or a double-quoted attribute."""
    for character, entity in _HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def escape_xml(text: Column) -> Column:
    """Apply `escape_html` and also escape apostrophes."""
    return F.replace(escape_html(text), F.lit("'"), F.lit("&apos;"))


ESCAPES = {"html": escape_html, "xml": escape_xml, "url": F.url_encode}


def highlight(text: Column, words: Column) -> Column:
    """Wrap case-insensitive matches of `words` in <b> tags, unless adjacent to an ASCII letter or digit."""
    escaped = F.transform(
        words, lambda word: F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    )
    pattern = F.concat(
        F.lit(r"(?i)(?<!\p{Alnum})(?:"),
        F.array_join(escaped, "|"),
        F.lit(r")(?!\p{Alnum})"),
    )
    return F.when(
        F.size(words) > 0, F.regexp_replace(text, pattern, F.lit("<b>$0</b>"))
    ).otherwise(text)


def summarize(text: Column, words: Column) -> Column:
    """Build a summary of about 200 characters from the one or two sentences that best match the query `words`."""
    sentences = F.split(F.coalesce(text, F.lit("")), _SENTENCE_BREAK, _MAX_SENTENCES)
    word_stems = F.transform(
        words, lambda word: F.regexp_replace(word, r"(?:ing|es|s)\z", "")
    )

    def build_summary(sentences: Column, stems: Column) -> Column:
        selection = bind(
            _rank_sentences(sentences, stems),
            lambda ranked: _select_sentences(sentences, ranked),
        )
        return bind(
            selection,
            lambda x: F.array_join(
                F.transform(x.texts, lambda s: _truncate_sentence(s, x.room)), "..."
            ),
        )

    return bind(sentences, word_stems, build_summary)


def _sentence_score(sentence: Column, stems: Column) -> Column:
    """Score a sentence by its query stems. Longer stems weigh more, but only in sentences of readable length."""

    def score(features: Column) -> Column:
        def stem_weight(stem: Column) -> Column:
            readable_weight = F.length(stem) + features.size / (features.size + 1.0)
            fallback_weight = 1 + features.size / (features.size + 20.0)
            return F.when(
                features.size.between(*_READABLE_LENGTHS), readable_weight
            ).otherwise(fallback_weight)

        matched_stems = F.filter(stems, lambda stem: features.text.contains(stem))
        return F.aggregate(
            matched_stems, F.lit(0.0), lambda acc, stem: acc + stem_weight(stem)
        )

    return bind(
        F.struct(lower_case(sentence).alias("text"), F.length(sentence).alias("size")),
        score,
    )


def _rank_sentences(sentences: Column, stems: Column) -> Column:
    """Return the indices of sentences containing a query stem, ordered by descending score, then position."""
    scored = F.transform(
        sentences,
        lambda s, i: F.struct(
            (-_sentence_score(s, stems)).alias("cost"), i.alias("at")
        ),
    )
    return F.sort_array(F.filter(scored, lambda sentence: sentence.cost < 0))["at"]


def _select_sentences(sentences: Column, ranked_indices: Column) -> Column:
    """Return a struct of the sentences to display (`texts`) and the maximum length of each (`room`)."""

    def build_selection(texts: Column, max_length: int) -> Column:
        return F.struct(texts.alias("texts"), F.lit(max_length).alias("room"))

    half_length = _SUMMARY_LENGTH // 2
    best_index = F.get(ranked_indices, 0)
    best_sentence = F.get(sentences, best_index)
    fallback_sentences = F.slice(
        F.filter(sentences, lambda s: F.length(s) >= _MIN_FALLBACK_LENGTH), 1, 2
    )
    second_sentence = F.coalesce(
        F.get(sentences, F.get(ranked_indices, 1)),
        F.get(sentences, best_index + 1),
        F.when(best_index > 0, sentences[0]),
    )
    return (
        F.when(best_index.isNull(), build_selection(fallback_sentences, half_length))
        .when(
            F.length(best_sentence) >= half_length,
            build_selection(F.array(best_sentence), _SUMMARY_LENGTH),
        )
        .otherwise(
            build_selection(
                F.filter(
                    F.array(best_sentence, second_sentence), lambda s: s.isNotNull()
                ),
                half_length,
            )
        )
    )


def _truncate_sentence(sentence: Column, max_length: Column) -> Column:
    truncated = F.regexp_replace(F.left(sentence, max_length), r"(?<!\A) [^ ]*+\z", "")
    return F.btrim(
        F.when(F.length(sentence) > max_length, truncated).otherwise(sentence),
        F.lit(TRIM_CHARS),
    )
