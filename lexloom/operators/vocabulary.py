"""Vocabulary operators: count, conflate, number and look up the terms of a collection."""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import unnest
from lexloom.functions.numeric import or_zero
from lexloom.functions.term_vectors import count_terms
from lexloom.index.inversion import sum_by_field
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import number_rows, number_rows_within_groups
from lexloom.operators.pruning import range_filter
from lexloom.runtime.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

# Maximum length of the prefix used as the join key between term ranges and the lexicon.
_MAX_PREFIX_LENGTH = 4


def token_counts(
    documents: DataFrame, tokens: Column, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per document and distinct `term` in its `tokens`, with `tf` and `keep_cols`."""
    entries = unnest(
        documents, count_terms(tokens)["vector"], "entry", "doc_id", *keep_cols
    )
    return entries.select("*", "entry.*").drop("ord", "entry")


def conflate(
    counts: DataFrame, stemmer: Callable[[DataFrame], DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Compute document frequency `df`, collection frequency `cf` and distinct term count `n_forms` per `stem`.

    `stemmer` receives the distinct terms from `token_counts` with their pass-through columns and adds a
    `stem`, or null to drop the term. Each is processed once, so it can be expensive. A document with two
    forms of a stem must count once; only postings of stems with multiple forms are shuffled to deduplicate.
    """
    counts = materialize(counts)
    form_keys = counts.drop("doc_id", "tf").columns
    keys = [*by, "stem"]
    forms = counts.groupBy(*form_keys).agg(
        F.count("*").alias("df"), F.sum("tf").alias("cf")
    )
    forms = Lookup(stemmer(forms))
    aggs = [
        F.sum("df").alias("df"),
        F.sum("cf").alias("cf"),
        F.count_distinct("term").alias("n_forms"),
    ]
    stems = Lookup(
        forms.table.dropna(subset="stem")
        .groupBy(*keys)
        .agg(*aggs, (F.count("*") > 1).alias("is_shared"))
    )
    shared_stems = stems.reduced(lambda df: df.filter("is_shared").select(*keys))
    form_stems = forms.reduced(
        lambda df: shared_stems.join(df, keys, "left_semi", "term").select(
            *form_keys, "stem"
        )
    )
    exact_counts = (
        form_stems.join(counts, form_keys)
        .groupBy(*keys)
        .agg(F.count_distinct("doc_id").alias("exact_df"))
    )
    return stems.table.join(exact_counts, keys, "left").select(
        *keys, F.coalesce("exact_df", "df").alias("df"), "cf", "n_forms"
    )


def dictionary_stems(terms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the minimum non-empty `stem`, joining on the dictionary's other columns and defaulting to the term."""
    join_keys = dictionary.drop("stem").columns
    entries = (
        dictionary.filter(F.col("stem") != "")
        .groupBy(*join_keys)
        .agg(F.min("stem").alias("stem"))
    )
    return terms.join(entries, join_keys, "left").withColumn(
        "stem", F.coalesce("stem", "term")
    )


def estimate_size(documents: DataFrame, tokens: Column, by: str) -> DataFrame:
    """Return exact `n_docs` and `n_tokens` and approximate `n_terms` per `by` value, plus an `is_total` row.

    Only fixed-size HyperLogLog sketches are shuffled, and the overall estimate comes from their union.
    """
    with_length = documents.select(by, tokens.alias("_tokens")).withColumn(
        "_length", F.size("_tokens")
    )
    terms = with_length.select(
        by, "_length", F.posexplode_outer("_tokens").alias("ord", "term")
    )
    is_document_start = or_zero(F.col("ord")) == 0
    groups = terms.groupBy(by).agg(
        F.count_if(is_document_start).alias("n_docs"),
        F.count("term").alias("n_tokens"),
        F.hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
    )
    groups = materialize(groups)
    sums = [or_zero(F.sum(name)).alias(name) for name in ("n_docs", "n_tokens")]
    overall = groups.agg(*sums, F.hll_union_agg("sketch").alias("sketch"))
    combined = groups.withColumn("is_total", F.lit(False)).unionByName(
        overall.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    return combined.select(
        "is_total",
        by,
        "n_docs",
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("n_terms"),
    )


def numbered_lexicon(postings: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Build a lexicon from positional postings, with dense ids by term, first occurrence and descending frequency."""
    # Pack doc_id and position into one decimal so that min() can use hash aggregation; a struct would need a sort.
    first_seen = (
        F.col("doc_id").cast("decimal(19,0)") * (1 << 31) + F.col("positions")[0]
    )
    lexicon = postings.groupBy("term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("cf"),
        *sum_by_field("field_tf", fields, "field_cf"),
        F.min(first_seen).alias("_first_seen"),
    )
    orderings = {
        "id_by_term": [],
        "id_by_first_seen": ["_first_seen"],
        "id_by_frequency": [F.col("cf").desc()],
    }
    for id_col, sort_keys in orderings.items():
        lexicon = number_rows(lexicon, [*sort_keys, "term"], id_col)
    return lexicon.drop("_first_seen")


def look_up_terms(
    lexicon: DataFrame, requests: DataFrame, by: str = "term"
) -> DataFrame:
    """Left-join `requests` to the lexicon on `term` or `term_id`; unmatched rows get a `df` and `cf` of 0."""
    keys = Lookup(requests.select(by).distinct())
    matched = keys.join(keys.prune(lexicon, by), [by], spread_by=None)
    return requests.join(matched, by, "left").fillna(0, ["df", "cf"])


def terms_in_ranges(lexicon: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each row of `ranges` to the lexicon entries from `low` (inclusive) to `high` (exclusive).

    The bounds are pushed down to the Parquet scan. The common prefix of each range's bounds is the
    join key, so this is an equi-join and does not compare every term with every range.
    """
    lengths = range(_MAX_PREFIX_LENGTH, -1, -1)
    low, high = (
        [F.substring(bound, 1, n) for n in lengths] for bound in ("low", "high")
    )
    lookup = Lookup(
        ranges.withColumn(
            "_start", F.coalesce(*(F.when(a == b, a) for a, b in zip(low, high)))
        )
    )
    prefixes = F.explode(
        F.array_distinct(F.array(*(F.substring("term", 1, n) for n in lengths)))
    )
    entries = lexicon.filter(
        range_filter(lookup.table, "low", "high", "term")
    ).withColumn("_start", prefixes)
    candidates = lookup.join(entries, ["_start"], spread_by="term").drop("_start")
    return candidates.filter(
        (F.col("term") >= F.col("low")) & (F.col("term") < F.col("high"))
    )


def prefix_range(prefix: Column) -> list[Column]:
    """Return the `low` and `high` bounds of the terms that start with `prefix`."""
    return [
        prefix.alias("low"),
        F.concat(prefix, F.lit(chr(sys.maxunicode))).alias("high"),
    ]


def terms_with_prefix(
    lexicon: DataFrame, prefixes: DataFrame, length: int
) -> DataFrame:
    """Return the entries matching each prefix `lo` of `length` characters, with their `ordinal` within that prefix.

    Equal-length prefixes allow an equi-join, which avoids comparing every term with every bound.
    """
    with_prefix = lexicon.withColumn("lo", F.substring("term", 1, length))
    matched = Lookup(prefixes.select("lo").distinct()).join(
        with_prefix, ["lo"], spread_by="term"
    )
    return number_rows_within_groups(matched, ["lo"], ["term"], "ordinal")
