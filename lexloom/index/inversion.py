"""Convert tokenised documents to term vectors, postings and a lexicon, and postings back to term vectors.

A tokenised document has a unique `doc_id`, its `tokens`, their `field_masks` if the index has
fields, the spec's metadata columns and an optional `segment`. A row with a non-null `problem` is a
rejected input: it is passed through with its `detail` only to be stored in the index's reject table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.arrays import or_empty
from lexloom.functions.numeric import or_zero
from lexloom.index.model import IndexSpec
from lexloom.runtime.session import limit_arrow_batches


def _existing_columns(df: DataFrame, *columns: str) -> list[str]:
    return [column for column in columns if column in df.columns]


def _meta_columns(spec: IndexSpec) -> list[Column]:
    return [
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias(key) for key in spec.meta
    ]


def sum_by_field(column: str, fields: Sequence[str], alias: str) -> list[Column]:
    """Return the aggregate that sums a struct of per-field counts, or an empty list if there are no fields."""
    sums = [or_zero(F.sum(F.col(column)[field])).alias(field) for field in fields]
    return [F.struct(*sums).alias(alias)] if fields else []


def term_vectors(documents: DataFrame, spec: IndexSpec) -> DataFrame:
    """Analyse tokenised documents and compute their term vectors. Only a stopword table requires a shuffle."""
    limit_arrow_batches(documents.sparkSession)
    documents = spec.analyzer.screen(documents, "doc_id")
    counts = spec.analyzer.count(
        or_empty(F.col("tokens")),
        field_masks=F.col("field_masks"),
        fields=spec.fields,
        positions=spec.positions,
        leading=spec.leading_terms,
    )
    passthrough_columns = _existing_columns(documents, "segment", "problem", "detail")
    vectors = documents.select(
        F.col("doc_id").cast("long"),
        *passthrough_columns,
        *_meta_columns(spec),
        counts.alias("_counts"),
    )
    return _filter_indexable_vectors(
        vectors.select("*", "_counts.*").drop("_counts"), spec
    )


def _filter_indexable_vectors(vectors: DataFrame, spec: IndexSpec) -> DataFrame:
    if not spec.skip_empty:
        return vectors
    is_reject = (
        F.col("problem").isNotNull() if "problem" in vectors.columns else F.lit(False)
    )
    return vectors.filter((F.col("dl") > 0) | is_reject)


def vectors_from_counts(
    documents: DataFrame,
    counts: DataFrame,
    spec: IndexSpec,
    partitioner: Callable[[DataFrame], DataFrame] = lambda df: df.repartition("doc_id"),
) -> DataFrame:
    """Build term vectors for `documents` from rows of doc_id, term, tf and optionally field_tf and positions.

    `counts` can be postings or externally computed term counts. Counts without fields are assigned
    to the index's last field, and counts without positions never match a phrase. The job fails if
    a doc_id in `counts` is missing from `documents`.

    `partitioner` partitions rows by doc_id. It runs before the aggregation, since partial
    aggregation would require a sort without reducing the shuffle size.
    """
    if spec.fields and "field_tf" not in counts.columns:
        field_counts = [
            (F.col("tf") if name == spec.fields[-1] else F.lit(0)).alias(name)
            for name in spec.fields
        ]
        counts = counts.withColumn("field_tf", F.struct(*field_counts))
    if spec.positions and "positions" not in counts.columns:
        counts = counts.withColumn("positions", F.array())
    entry_type = spec.schema("direct")["vector"].dataType.elementType
    entries = counts.select(
        "doc_id", F.struct(*entry_type.names).cast(entry_type).alias("entry")
    )
    # Aggregating over the union preserves empty documents without the second shuffle an outer join would need.
    doc_metadata = documents.select(
        F.col("doc_id").cast("long"),
        *_existing_columns(documents, "segment"),
        *_meta_columns(spec),
    )
    missing_doc_error = F.raise_error(
        F.format_string(
            "there are counts for doc_id %s, but no such document", "doc_id"
        )
    )
    vectors = (
        entries.unionByName(
            doc_metadata.select("doc_id", F.struct("*").alias("document")),
            allowMissingColumns=True,
        )
        .transform(partitioner)
        .groupBy("doc_id")
        .agg(
            F.any_value("document", True).alias("document"),
            or_zero(F.sum("entry.tf")).alias("dl"),
            F.count("entry").alias("n_terms"),
            *sum_by_field("entry.field_tf", spec.fields, "field_len"),
            F.sort_array(F.collect_list("entry")).alias("vector"),
        )
        .withColumn("document", F.coalesce("document", missing_doc_error))
        .drop("doc_id")
        .select("document.*", "*")
        .drop("document")
    )
    return _filter_indexable_vectors(vectors, spec)


def invert(vectors: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode term vectors into one posting per entry. A term's postings are never collected into a single row."""
    doc_columns = [
        "doc_id",
        *_existing_columns(vectors, "dl", "field_len", "segment"),
        *extra_columns,
    ]
    entries = vectors.select(*doc_columns, F.explode_outer("vector").alias("entry"))
    return entries.select("entry.*", *doc_columns).filter(F.col("term").isNotNull())


def build_lexicon(
    postings: DataFrame, fields: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute document frequency `df` and collection frequency `cf`, grouped by term and the `by` columns."""
    return postings.groupBy(*by, "term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("cf"),
        *sum_by_field("field_tf", fields, "field_cf"),
    )


def aggregate_lexicons(
    entries: DataFrame,
    fields: Sequence[str],
    *extra_aggs: Column,
    by: Sequence[str] = ()
) -> DataFrame:
    """Sum the entries of lexicons built from disjoint document sets into one entry per term."""
    return entries.groupBy(*by, "term").agg(
        F.sum("df").alias("df"),
        F.sum("cf").alias("cf"),
        *sum_by_field("field_cf", fields, "field_cf"),
        *extra_aggs,
    )
