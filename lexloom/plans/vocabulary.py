"""Analyse the article vocabulary produced by different tokenisers and stemmers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexloom.functions import language_stems
from lexloom.functions.arrays import unnest
from lexloom.functions.porter import stem
from lexloom.functions.term_vectors import EXACT_POSITIONS
from lexloom.functions.tokens import pattern_tokens
from lexloom.index.inversion import build_lexicon, invert, term_vectors
from lexloom.index.model import IndexSpec
from lexloom.operators.analysis import (
    Analyzer,
    Crop,
    Plugin,
    WholeValue,
    Words,
    term_stage,
)
from lexloom.operators.metadata import text_or_empty
from lexloom.operators.vocabulary import (
    conflate,
    dictionary_stems,
    estimate_size,
    numbered_lexicon,
    token_counts,
)
from lexloom.plans import inputs
from lexloom.plans.inputs import ARTICLE_FIELDS, article_tokens

UNICODE = Analyzer(Words("unicode"))
SOCIAL = Analyzer(Words("social"))
KEYWORD_COLUMNS = ["feed", "source", "url"]


def _unicode_counts(spark: SparkSession, data_dir: str, *keep: Column) -> DataFrame:
    return token_counts(
        inputs.corpus(spark, data_dir),
        article_tokens(UNICODE),
        text_or_empty("lang"),
        *keep
    )


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-language vocabulary using the Unicode tokeniser.

    The ASCII tokeniser would split accented words and drop other scripts. Returns one row per language
    and term, with document frequency `df` and collection frequency `cf`.
    """
    return build_lexicon(_unicode_counts(spark, data_dir), by=["lang"])


def tokenize_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each article, preserving handles and URL paths as single tokens.

    In short posts, '@name' and 'a/b' lose meaning when split. Returns one row per token, with its position
    `ord`.
    """
    return unnest(
        inputs.corpus(spark, data_dir), article_tokens(SOCIAL), "term", "doc_id"
    )


def tokenize_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lexicon of the keyword columns, treating each value as a single unmodified term.

    This supports exact-match filters on feed, source and URL. Returns one row per column and non-empty value,
    with its document frequency and lowest doc_id.
    """
    values = inputs.table(spark, data_dir, "articles").unpivot(
        "doc_id", KEYWORD_COLUMNS, "field_name", "value"
    )
    terms = values.withColumn("term", F.explode(WholeValue()(F.col("value"))))
    return terms.groupBy("field_name", "term").agg(
        F.count("*").alias("df"), F.min("doc_id").alias("first_doc_id")
    )


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    words = unnest(inputs.corpus(spark, data_dir), article_tokens(), "term")
    return words.groupBy("term").agg(F.count("*").alias("cf"))


def _stem(variant: str) -> Column:
    return stem(F.col("term"), variant)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's full and weak English stems, with word form and occurrence counts per full stem.

    Use this to preview which terms stemming would conflate before building an index. The weak stemmer strips
    only plural and participle suffixes.
    """
    stemmed = _word_counts(spark, data_dir).withColumns(
        {"stem": _stem("porter"), "weak_stem": _stem("weak")}
    )
    # Window partitions are bounded because the suffix rules limit the number of forms per stem.
    stem_window = Window.partitionBy("stem")
    return stemmed.withColumns(
        {
            "n_forms": F.count("*").over(stem_window),
            "stem_cf": F.sum("cf").over(stem_window),
        }
    )


def stem_vocabulary_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem each word using the legacy rules, for compatibility with indexes built with them.

    Returns one row per distinct word, with its collection frequency `cf` and its full and weak stems.
    """
    stems = {"legacy_stem": _stem("legacy"), "legacy_weak_stem": _stem("legacy_weak")}
    return _word_counts(spark, data_dir).withColumns(stems)


def stem_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem each language's terms by dictionary lookup, leaving articles without a language unstemmed.

    Returns one row per language and stem, with document frequency `df`, collection frequency `cf` and the number
    of word forms that map to it. Words missing from the dictionary are left unchanged.
    """
    dictionary = inputs.table(spark, data_dir, "stem_forms").withColumn(
        "has_lang", F.lit(True)
    )
    counts = _unicode_counts(
        spark, data_dir, F.col("lang").isNotNull().alias("has_lang")
    )
    return conflate(
        counts, partial(dictionary_stems, dictionary=dictionary), by=["lang"]
    )


def stem_by_language_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem terms using suffix rules for the fifteen supported languages, leaving other languages unstemmed.

    Unlike a dictionary, rules also cover rare and new words. The output has the same shape as `stem_by_language`.
    """
    stem_expr = language_stems.stem_by_language(F.col("term"), F.col("lang"))
    return conflate(
        _unicode_counts(spark, data_dir),
        lambda forms: forms.withColumn("stem", stem_expr),
        by=["lang"],
    )


def stem_multilingual_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem texts in all fifteen supported languages after normalising language tags and accents.

    'DE' and 'de-AT' both map to German, and combining accents are composed with their base letters. Otherwise
    such texts would silently stay unstemmed. The output has the same shape as `stem_by_language`.
    """
    texts = inputs.corpus(
        spark, data_dir, "language_texts", "text_id"
    ).withColumnRenamed("text_id", "doc_id")
    lang = language_stems.language_code(F.col("lang")).alias("lang")

    def add_stem(forms: DataFrame) -> DataFrame:
        normalized = forms.withColumn(
            "stem", language_stems.compose_accents(F.col("term"))
        )
        return normalized.withColumn(
            "stem", language_stems.stem_by_language(F.col("stem"), F.col("lang"))
        )

    return conflate(
        token_counts(texts, UNICODE.tokens(F.col("body")), lang), add_stem, by=["lang"]
    )


def analyze_custom_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary using a custom hyphen-preserving tokeniser, custom stages and protected words.

    Stop words and tokens without a letter are dropped, and the rest are truncated to twelve characters.
    `n_forms` is the number of distinct tokens that map to each term.
    """
    base_analyzer = Analyzer(
        Plugin("hyphenated words", partial(pattern_tokens, pattern="[A-Za-z0-9-]+")),
        [
            term_stage(
                "needs a letter", lambda term: F.when(term.rlike("[a-z]"), term)
            ),
            Crop(12),
        ],
        protected=["who", "us", "2021"],
    )
    analyzer = inputs.stop_word_analyzer(
        spark, data_dir, base_analyzer, "english", "web"
    )
    articles = analyzer.screen(
        inputs.corpus(spark, data_dir).withColumn(
            "tokens", article_tokens(base_analyzer)
        ),
        "doc_id",
    )
    counts = token_counts(articles, F.col("tokens"))
    conflated = conflate(
        counts,
        lambda forms: forms.withColumn("stem", analyzer.normalize(F.array("term"))[0]),
    )
    return conflated.withColumnRenamed("stem", "term")


def estimate_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per source and overall, using sketches in a single pass.

    This avoids the shuffle needed to build the lexicon. Article and token counts are
    exact.
    """
    articles = inputs.corpus(spark, data_dir).withColumn(
        "source", text_or_empty("source")
    )
    return estimate_size(articles, article_tokens(), "source").fillna("", "source")


def assign_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon with dense term ids in alphabetical, first-seen and frequency order.

    Exports to numeric tools need terms encoded as small integers. Each id sequence is contiguous, starts at 0
    and is independent of input row order.
    """
    spec = IndexSpec(fields=ARTICLE_FIELDS, positions=EXACT_POSITIONS)
    lexicon = numbered_lexicon(
        invert(term_vectors(inputs.tokenized_articles(spark, data_dir), spec)),
        ["title"],
    )
    id_cols = ["id_by_term", "id_by_first_seen", "id_by_frequency"]
    return lexicon.select(
        "term", "df", "cf", F.col("field_cf.title").alias("title_cf"), *id_cols
    )
