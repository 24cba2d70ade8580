"""Session-scoped indexes, built in a single pass over tokenised documents without sorting the postings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import bind, or_empty
from lexloom.functions.numeric import or_zero
from lexloom.index.inversion import build_lexicon, invert, term_vectors
from lexloom.index.model import CollectionStats, Index, IndexSpec
from lexloom.operators.joins import Lookup
from lexloom.runtime.scratch import materialize, materialize_with_totals

# Above this limit, query terms match much of each document and an aggregation would buffer all of a task's postings.
_MAX_AGGREGATED_TERMS = 2000


def transient_index(documents: DataFrame, spec: IndexSpec) -> Index:
    """Build a complete session-scoped index, including the direct index."""
    vectors, stats = _vectors_with_stats(documents, spec)
    postings = invert(vectors)
    return Index(
        spec,
        stats,
        postings,
        materialize(build_lexicon(postings, spec.fields)),
        documents=vectors.drop("vector"),
        direct=vectors.drop(*spec.meta),
    )


def index_for_terms(documents: DataFrame, spec: IndexSpec, terms: DataFrame) -> Index:
    """Build an index for one query batch, with postings only for the `term` values in `terms`.

    Lengths, positions and token totals are computed over whole documents. Distinct terms are not counted,
    so `n_terms`, `stats.n_postings` and the direct index are unavailable. When the terms are small enough
    to broadcast, all other tokens are filtered out on read to minimise the shuffle.
    """
    if spec.direct:
        raise ValueError("an index of only some terms cannot have a direct index")
    lookup = Lookup(terms)
    has_delimiters = spec.positions and spec.positions.delimiters
    if lookup.is_small and not (
        spec.meta or spec.skip_empty or spec.leading_terms is not None or has_delimiters
    ):
        stats, postings, doc_table = _count_query_terms(documents, spec, lookup)
    else:
        vectors, stats = _vectors_with_stats(documents, spec)
        postings = materialize(lookup.join(invert(vectors), ["term"], "left_semi"))
        doc_table = vectors

    def get_columns(table: str) -> list[str]:
        return [
            name
            for name in spec.schema(table).names
            if name not in ("n_terms", "segment")
        ]

    postings = postings.select(*get_columns("postings"))
    doc_table = doc_table.select(*get_columns("documents"))
    return Index(
        spec,
        replace(stats, n_postings=None),
        postings,
        build_lexicon(postings, spec.fields),
        doc_table,
    )


def _vectors_with_stats(
    documents: DataFrame, spec: IndexSpec
) -> tuple[DataFrame, CollectionStats]:
    vectors, totals = materialize_with_totals(
        term_vectors(documents, spec), *CollectionStats.aggregates(spec.fields)
    )
    return vectors, CollectionStats.from_totals(totals, spec.fields)


def _count_query_terms(
    documents: DataFrame, spec: IndexSpec, terms: Lookup
) -> tuple[CollectionStats, DataFrame, DataFrame]:
    """Return the statistics, postings for `terms` and document table. Small term sets are counted in the JVM."""
    length_columns = ["dl", "field_len"] if spec.fields else ["dl"]
    # Also keep each document's first token, with a null term if unmatched, so that every document is counted.
    is_first_token = or_zero(F.col("ord")) == 0
    matched_term = F.when(
        F.col("term").isin(F.broadcast(terms.table.select("term"))), F.col("term")
    )

    def filter_query_terms(df: DataFrame) -> DataFrame:
        return df.withColumn("term", matched_term).filter(
            F.col("term").isNotNull() | is_first_token
        )

    if terms.n_rows > _MAX_AGGREGATED_TERMS:
        vectors = term_vectors(documents, spec)
        entries = vectors.select(
            "doc_id",
            *length_columns,
            F.posexplode_outer("vector").alias("ord", "entry"),
        )
        term_counts = filter_query_terms(entries.select("*", "entry.*")).withColumn(
            "opens_document", is_first_token
        )
        term_counts = term_counts.drop("ord", "entry")
    else:
        term_counts = (
            filter_query_terms(
                _explode_terms(spec.analyzer.screen(documents, "doc_id"), spec)
            )
            .groupBy("doc_id", *length_columns, "term")
            .agg(
                F.some(is_first_token).alias("opens_document"),
                *_posting_aggregates(spec),
            )
        )
    is_document = F.col("opens_document")
    term_counts, totals = materialize_with_totals(
        term_counts.withColumn("n_terms", F.lit(None).cast("long")),
        *CollectionStats.aggregates(spec.fields, is_document),
    )
    stats = CollectionStats.from_totals(totals, spec.fields)
    return (
        stats,
        term_counts.filter(F.col("term").isNotNull()),
        term_counts.filter(is_document),
    )


def _explode_terms(documents: DataFrame, spec: IndexSpec) -> DataFrame:
    """Explode to rows of `term`, position `ord`, field `mask` and lengths. Empty documents yield one null-term row."""
    entries = spec.analyzer.normalize(or_empty(F.col("tokens")))
    if spec.fields:
        entries = F.arrays_zip(
            entries.alias("term"), F.col("field_masks").alias("mask")
        )
    if spec.analyzer.stages:
        entries = F.filter(
            entries, lambda entry: (entry.term if spec.fields else entry).isNotNull()
        )
    lengths = {"dl": F.size("entries").cast("long")}
    if spec.fields:
        lengths["field_len"] = _field_lengths(F.col("entries.mask"), spec)
    with_lengths = documents.select(
        F.col("doc_id").cast("long"), entries.alias("entries")
    ).withColumns(lengths)
    exploded = with_lengths.select(
        "doc_id", *lengths, F.posexplode_outer("entries").alias("ord", "entry")
    )
    return (
        exploded.select("*", "entry.*")
        if spec.fields
        else exploded.withColumnRenamed("entry", "term")
    )


def _in_field(mask: Column, field_index: int) -> Column:
    return mask.bitwiseAND(1 << field_index) != 0


def _field_lengths(masks: Column, spec: IndexSpec) -> Column:
    """Compute field lengths by counting a document's few distinct masks instead of testing every token per field."""

    def count_masks(mask_array: Column) -> Column:
        def with_count(mask: Column) -> Column:
            return F.struct(
                mask.alias("mask"),
                (F.size(mask_array) - F.size(F.array_remove(mask_array, mask))).alias(
                    "tokens"
                ),
            )

        return F.transform(F.array_distinct(mask_array), with_count)

    def sum_field_tokens(mask_counts: Column, field_index: int) -> Column:
        field_counts = F.filter(mask_counts, lambda x: _in_field(x.mask, field_index))
        return F.aggregate(
            field_counts, F.lit(0).cast("long"), lambda acc, x: acc + x.tokens
        )

    def build_lengths_struct(mask_counts: Column) -> Column:
        return F.struct(
            *(
                sum_field_tokens(mask_counts, i).alias(name)
                for i, name in enumerate(spec.fields)
            )
        )

    return bind(bind(masks, count_masks), build_lengths_struct)


def _posting_aggregates(spec: IndexSpec) -> list[Column]:
    aggregates = [F.count("*").alias("tf")]
    if spec.fields:
        counts = [
            F.count_if(_in_field(F.col("mask"), i)).alias(name)
            for i, name in enumerate(spec.fields)
        ]
        aggregates.append(F.struct(*counts).alias("field_tf"))
    if config := spec.positions:
        position = F.least(
            F.floor(F.col("ord") / config.block_size), F.lit(config.limit)
        ).cast("int")
        aggregates.append(F.sort_array(F.collect_set(position)).alias("positions"))
    return aggregates
