"""Text analysis pipeline that converts both documents and queries to index terms.

An `Analyzer` is a tokeniser followed by stages that each transform or drop a term. It is stored with
an index, so that queries are always analysed the same way as the documents.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import or_empty
from lexloom.functions.language_stems import stem_word
from lexloom.functions.numeric import or_zero
from lexloom.functions.porter import VARIANTS, stem_array, stem_each
from lexloom.functions.suffix_rules import LANGUAGES
from lexloom.functions.term_vectors import count_terms
from lexloom.functions.tokens import (
    MAX_TOKEN_LENGTH,
    Tokenizer,
    keyword_tokens,
    word_tokens,
)
from lexloom.operators.joins import Lookup

# A stage maps an array of terms to an array of the same length, with null for each dropped term.
Stage = Callable[[Column], Column]


@dataclass(frozen=True)
class Words:
    """Tokenise into words using the 'ascii', 'unicode' or 'social' alphabet; 'social' preserves @ and /."""

    alphabet: str = "ascii"
    max_length: int = MAX_TOKEN_LENGTH
    lowercase: bool = True

    def __call__(self, text: Column) -> Column:
        return word_tokens(text, self.alphabet, self.max_length, self.lowercase)


@dataclass(frozen=True)
class WholeValue:
    """Emit the entire value, unchanged, as a single keyword token."""

    def __call__(self, text: Column) -> Column:
        return keyword_tokens(text)


@dataclass(frozen=True)
class DropWords:
    """Remove stop words by exact match."""

    words: Collection[str]

    def __post_init__(self):
        object.__setattr__(self, "words", tuple(sorted(set(self.words))))

    def __call__(self, terms: Column) -> Column:
        return F.transform(
            terms, lambda term: F.when(~term.isin(list(self.words)), term)
        )


@dataclass(frozen=True)
class Stem:
    """Stem English words with the 'porter', 'weak', 'legacy' or 'legacy_weak' variant."""

    variant: str = "porter"

    def __post_init__(self):
        if self.variant not in VARIANTS:
            raise ValueError(
                f"unknown stemmer {self.variant!r}; choose from {VARIANTS}"
            )

    def __call__(self, terms: Column) -> Column:
        return stem_each(terms, self.variant)


@dataclass(frozen=True)
class StemLanguage:
    """Stem non-English words by suffix stripping; `language` is a two-letter code."""

    language: str

    def __post_init__(self):
        if self.language not in LANGUAGES:
            raise ValueError(
                f"no suffix rules for {self.language!r}; choose from {list(LANGUAGES)}"
            )

    def __call__(self, terms: Column) -> Column:
        return F.transform(terms, lambda term: stem_word(term, self.language))


@dataclass(frozen=True)
class Crop:
    """Keep the first `length` characters of each term."""

    length: int

    def __call__(self, terms: Column) -> Column:
        return F.transform(terms, lambda term: F.substring(term, 1, self.length))


@dataclass(frozen=True)
class Plugin:
    """A user-defined tokeniser or array stage. The index stores only its name, not its code."""

    name: str
    function: Callable[[Column], Column] | None = field(default=None, compare=False)

    def __call__(self, values: Column) -> Column:
        if self.function is None:
            raise ValueError(
                f"the index was analysed with plug-in {self.name!r}; pass it when opening the index"
            )
        return self.function(values)


def term_stage(name: str, term_fn: Callable[[Column], Column]) -> Plugin:
    """Create a stage from a per-term function that returns the new term, or null to drop it."""
    return Plugin(
        name,
        lambda terms: F.transform(
            terms, lambda term: F.when(term.isNotNull(), term_fn(term))
        ),
    )


_BUILT_IN_STAGES = {
    step.__name__: step
    for step in (Words, WholeValue, DropWords, Stem, StemLanguage, Crop)
}


@dataclass(frozen=True)
class Analyzer:
    """A tokeniser followed by ordered stages. `protected` tokens bypass all stages.

    `stop_table` is the path of a Parquet table with a `word` column, for stop lists too large for a stage.
    A column expression cannot contain a join, so `screen` must be applied to the tokens before the stages.
    """

    tokenizer: Tokenizer = Words()
    stages: Sequence[Stage] = ()
    protected: Collection[str] = ()
    stop_table: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "stages", tuple(self.stages))
        object.__setattr__(self, "protected", tuple(sorted(set(self.protected))))

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Replace unprotected `tokens` found in the stop table with null. `key` must be unique per row."""
        if self.stop_table is None:
            return df
        stop_words = df.sparkSession.read.parquet(self.stop_table).filter(
            ~F.col("word").isin(list(self.protected))
        )
        words = df.select(key, F.explode(F.array_distinct("tokens")).alias("word"))
        matches = Lookup(stop_words).join(words, ["word"], "left_semi", spread_by=key)
        stop_words_by_key = matches.groupBy(key).agg(
            F.collect_list("word").alias("_stopped")
        )
        masked = F.transform(
            "tokens",
            lambda tok: F.when(
                ~F.array_contains(or_empty(F.col("_stopped")), tok), tok
            ),
        )
        return (
            df.join(stop_words_by_key, key, "left")
            .withColumn("tokens", masked)
            .drop("_stopped")
        )

    def with_terms(self, df: DataFrame, key: str, tokens: Column) -> DataFrame:
        """Analyse a token array into a `terms` column, preserving order. `key` must be unique per row."""
        masked = self.screen(df.withColumn("tokens", or_empty(tokens)), key)
        return masked.withColumn(
            "terms", F.array_compact(self.normalize(F.col("tokens")))
        ).drop("tokens")

    def normalize(self, tokens: Column) -> Column:
        """Apply the stages to each token. Dropped tokens become null so that parallel arrays stay aligned."""
        terms = tokens
        for stage in self.stages:
            terms = stage(terms)
        if not self.protected:
            return terms
        protected = list(self.protected)
        return F.zip_with(
            tokens,
            terms,
            lambda token, term: F.when(token.isin(protected), token).otherwise(term),
        )

    def count(self, tokens: Column, **options) -> Column:
        """Normalise the tokens and count the resulting terms.

        Where possible, a final stemmer runs inside `count_terms` to save a round trip to Python.
        """
        if self.stages and isinstance(self.stages[-1], Stem) and not self.protected:
            unstemmed = replace(self, stages=self.stages[:-1]).normalize(tokens)
            return count_terms(
                unstemmed,
                rewrite=partial(stem_array, variant=self.stages[-1].variant),
                **options,
            )
        return count_terms(self.normalize(tokens), **options)

    def terms(self, *texts: Column) -> Column:
        """Return the analysed terms of one or more text columns, in order."""
        if self.stop_table:
            raise ValueError(
                "an analysis with a stop table works on tables; use with_terms"
            )
        return F.array_compact(self.normalize(self.tokens(*texts)))

    def tokens(self, *texts: Column) -> Column:
        return reduce(F.concat, (or_empty(self.tokenizer(text)) for text in texts))

    def to_record(self) -> dict:
        def serialize_step(step) -> dict:
            if isinstance(step, Plugin):
                return {"plugin": step.name}
            if type(step) not in _BUILT_IN_STAGES.values():
                raise ValueError(
                    f"wrap {step!r} in a named Plugin so that the index can record it"
                )
            return {"step": type(step).__name__, "settings": asdict(step)}

        steps = [serialize_step(step) for step in (self.tokenizer, *self.stages)]
        return {
            "steps": steps,
            "protected": self.protected,
            "stop_table": self.stop_table,
        }

    @classmethod
    def from_record(cls, record: dict, plugins: Iterable[Plugin] = ()) -> "Analyzer":
        plugins_by_name = {plugin.name: plugin for plugin in plugins}

        def deserialize_step(step: dict):
            if "plugin" in step:
                return plugins_by_name.get(step["plugin"], Plugin(step["plugin"]))
            return _BUILT_IN_STAGES[step["step"]](**step["settings"])

        tokenizer, *stages = map(deserialize_step, record["steps"])
        return cls(tokenizer, stages, record["protected"], record.get("stop_table"))


def english(stop_words: Collection[str]) -> Analyzer:
    """Create the default analyzer: ASCII tokenisation, stop word removal and Porter stemming."""
    return Analyzer(Words(), [DropWords(stop_words), Stem()])


def field_mask(
    labels: Sequence[Column], fields: Mapping[str, Collection[str]]
) -> Column:
    """Return the bitmask of the fields a token belongs to, given its labels (such as tags or sections).

    `fields` maps each field to its labels, in the index's field order. A field without labels is a
    catch-all for tokens that match no other field.
    """
    masks = defaultdict(int)
    for i, names in enumerate(fields.values()):
        for name in names or [None]:
            masks[name] |= 1 << i
    catch_all = masks.pop(None, 0)
    mask_map = F.create_map(
        *(F.lit(value) for pair in masks.items() for value in pair)
    ).cast("map<string, int>")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (or_zero(F.try_element_at(mask_map, label)) for label in labels),
    )
    return F.when(mask == 0, catch_all).otherwise(mask) if catch_all else mask


def text_span(text: Column, mask: Column) -> Column:
    """Build a struct for a span of text with a single field mask."""
    return F.struct(text.alias("text"), mask.alias("mask"))


def token_run(tokens: Column, mask: Column | int) -> Column:
    """Build a struct for consecutive tokens that share a field mask."""
    return F.struct(tokens.alias("tokens"), F.lit(mask).alias("mask"))


def with_token_runs(documents: DataFrame, runs: Column) -> DataFrame:
    """Flatten an array of `token_run`s into the parallel `tokens` and `field_masks` arrays used for indexing."""
    runs_col = F.col("_runs")
    masks = F.transform(
        runs_col, lambda run: F.array_repeat(run.mask, F.size(run.tokens))
    )
    flattened = {"tokens": F.flatten(runs_col.tokens), "field_masks": F.flatten(masks)}
    return documents.withColumn("_runs", runs).withColumns(flattened).drop("_runs")


def tokenize_columns(
    documents: DataFrame, columns: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Tokenise text columns and concatenate the tokens; the i-th column maps to the index's i-th field."""
    token_cols = {
        f"_tokens_{i}": analyzer.tokens(F.col(column))
        for i, column in enumerate(columns)
    }
    masks = [
        F.array_repeat(F.lit(1 << i), F.size(name)) for i, name in enumerate(token_cols)
    ]
    concatenated = {"tokens": F.concat(*token_cols), "field_masks": F.concat(*masks)}
    return documents.withColumns(token_cols).withColumns(concatenated).drop(*token_cols)


def tokenize_spans(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Tokenise the `spans` column, an array of `text_span`s."""
    runs = F.transform(
        or_empty(F.col("spans")),
        lambda span: token_run(analyzer.tokens(span.text), span.mask),
    )
    return with_token_runs(documents, runs)
