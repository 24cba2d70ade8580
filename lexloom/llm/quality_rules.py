"""Filter documents using quality rules with adaptive thresholds per language and source.

Long words are normal in Finnish and symbols are normal in source code, so fixed cutoffs suit neither.
Instead, a document is rejected if any signal is an outlier by its group's interquartile range (IQR).
Quartiles are estimated from quantile sketches over the whole corpus.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.llm.batches import map_texts
from lexloom.llm.columns import unique_column_name, with_fields
from lexloom.llm.quantile_sketch import build_sketches, merge_sketches, sketch_quantiles
from lexloom.operators.joins import Lookup

GROUP_COLUMNS = ("lang", "source")

# Base rules applied to every group: minimum word count and maximum percentage of repeated words.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Distance from a quartile to its threshold, in IQRs.
IQR_MULTIPLIER = 3.0

# Groups with fewer documents fall back to their parent group's thresholds.
MIN_GROUP_DOCS = 30


class QualitySignal(NamedTuple):
    """A ratio of two counts. `least_range` is the minimum IQR, used when a group's values barely vary."""

    name: str
    numerator: str
    denominator: str
    least_range: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(F.col(self.numerator), F.col(self.denominator))


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules (all 0 for null or empty text) and the `base_failed` flag.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, `n_dup_lines` those that duplicate an earlier line, and `n_repeat_words` the words
    in any trigram that occurs more than once. `base_failed` is true if the text fails a base rule.
    All rows, including duplicates, keep their other columns; existing output columns are overwritten.
    """
    stats = with_fields(
        docs, map_texts(pa.struct(dict.fromkeys(_COUNT_COLUMNS, pa.int64())), _count)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode())
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW, bool)))
    )


def sketch_signals(
    stats: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Build a quantile sketch per group and `signal` from the documents that pass the base rules.

    Null is treated as a regular group value. Sketch tables can be unioned to summarise their combined corpora.
    """
    values = F.array(
        *(
            F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in SIGNALS
        )
    )
    observations = stats.select(
        *group_cols, F.inline(F.when(~F.col("base_failed"), values))
    )
    return build_sketches(observations, [*group_cols, "signal"], "value")


def fit_thresholds(
    sketches: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Compute `limits` (low and high per signal) for each `scope` with enough documents.

    A scope is a rollup key made of the first `depth` group values: by default a language and source,
    a language, or the whole corpus. Sketches for a parent scope are merged from those of its groups.
    """
    scopes = [
        F.struct(
            F.lit(n).alias("depth"), _scope_join_key(group_cols[:n]).alias("scope")
        )
        for n in range(len(group_cols) + 1)
    ]
    keys = ["depth", "scope", "signal"]
    merged = merge_sketches(
        sketches.select(F.inline(F.array(*scopes)), "signal", "bucket", "count"), keys
    )
    quartiles = sketch_quantiles(merged, keys, {"lower": 0.25, "upper": 0.75})

    def compute_limits(signal: QualitySignal) -> Column:
        q1, q3 = (
            F.max(F.when(F.col("signal") == signal.name, F.col(quartile)))
            for quartile in ("lower", "upper")
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.least_range))
        low = q1 - margin if signal.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    eligible_scopes = quartiles.filter(
        (F.col("count") >= min_docs) | (F.col("depth") == 0)
    )
    return eligible_scopes.groupBy("depth", "scope").agg(
        F.struct(*map(compute_limits, SIGNALS)).alias("limits")
    )


def apply_quality_rules(
    stats: DataFrame, thresholds: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Join each document to the thresholds of its most specific scope, and add `failed_rules` and `kept`.

    Thresholds are inclusive, and a signal with no threshold passes. Documents that fail a base rule are
    always rejected. If the thresholds are too large to broadcast, large groups are salted by `doc_id`.
    """
    lookup = Lookup(thresholds)
    scope_col = unique_column_name(stats, "scope")
    global_limits = lookup.table.filter(F.col("depth") == 0).select("limits").scalar()
    limit_cols = [
        unique_column_name(stats, f"limits_{i}") for i in range(len(group_cols))
    ]
    for depth, limit_col in enumerate(limit_cols, 1):
        columns = F.col("scope").alias(scope_col), F.col("limits").alias(limit_col)
        level_lookup = lookup.reduced(
            lambda table: table.filter(F.col("depth") == depth).select(*columns)
        )
        stats = level_lookup.join(
            stats.withColumn(scope_col, _scope_join_key(group_cols[:depth])),
            [scope_col],
            "left",
        ).drop(scope_col)

    def check_signal(signal: QualitySignal) -> Column:
        limits = F.coalesce(*reversed(limit_cols), global_limits)[signal.name]
        return F.when(~signal.value.between(limits["low"], limits["high"]), signal.name)

    results = stats.withColumn(
        "failed_rules", F.array_compact(F.array(*map(check_signal, SIGNALS)))
    ).drop(*limit_cols)
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def filter_by_quality_rules(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Fit thresholds on `docs` and return the rows that pass, leaving their columns unchanged.

    Statistics are computed twice, to fit and to filter, which is cheaper than storing or shuffling the texts.
    """
    row_col = unique_column_name(docs, "row")
    stats = compute_text_stats(
        docs.select("doc_id", "text", *group_cols, F.struct("*").alias(row_col))
    )
    thresholds = fit_thresholds(sketch_signals(stats, group_cols), group_cols)
    return (
        apply_quality_rules(stats, thresholds, group_cols)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def _scope_join_key(columns: Sequence[str]) -> Column:
    """Build a null-safe join key by encoding the column values as a JSON array."""
    return F.to_json(
        F.array(*(F.col(name).cast("string") for name in columns)).cast("array<string>")
    )
