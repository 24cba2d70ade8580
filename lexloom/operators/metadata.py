"""Document metadata: truncation, forward and reverse lookups, and filtering by docno."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions.names import natural_sort_key
from lexloom.functions.numeric import or_zero, total
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import number_rows, running_total


def text_or_empty(column: str) -> Column:
    """Replace nulls with the empty string, preserving the column name."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def truncate_columns(
    documents: DataFrame, widths: Mapping[str, int], strict: bool = False
) -> DataFrame:
    """Truncate columns to `widths` and count the truncated values in `n_cropped`; nulls become empty strings.

    With `strict`, an over-long value fails the job instead, and the error names its key.
    """
    too_long = {
        key: F.length(text_or_empty(key)) > width for key, width in widths.items()
    }

    def enforce_width(key: str, width: int) -> Column:
        if not strict:
            return F.substring(text_or_empty(key), 1, width)
        error = F.raise_error(
            f"a value of metadata key {key!r} is longer than {width} characters"
        )
        return F.when(too_long[key], error).otherwise(text_or_empty(key))

    n_cropped = total(is_long.cast("int") for is_long in too_long.values())
    return documents.withColumns(
        {"n_cropped": n_cropped}
        | {key: enforce_width(key, w) for key, w in widths.items()}
    )


def build_reverse_lookup(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest `doc_id` and the document count for each `meta_key` and `meta_value`."""
    values = documents.select("doc_id", *map(text_or_empty, keys)).unpivot(
        "doc_id", keys, "meta_key", "meta_value"
    )
    return values.groupBy("meta_key", "meta_value").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs")
    )


def attach_meta(run: DataFrame, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join document columns onto a run. Call this after top-k to avoid shuffling the documents."""
    hits = Lookup(run)
    return hits.join(
        hits.prune(documents.select("doc_id", *keys), "doc_id"), ["doc_id"]
    ).select(*run.columns, *keys)


def resolve_names(
    names: DataFrame, documents: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the match count `n_docs` and the first match's doc_id and `columns` per distinct `key` in `names`."""
    lookup = Lookup(names.select(key).distinct())
    first_doc = F.min_by(F.struct("doc_id", *columns), "doc_id")
    matched_docs = lookup.join(documents, [key], "left_semi")
    resolved = matched_docs.groupBy(key).agg(
        F.count("*").alias("n_docs"), first_doc.alias("first")
    )
    return lookup.table.join(resolved, key, "left").select(
        key, or_zero(F.col("n_docs")).alias("n_docs"), "first.*"
    )


def exclude_docnos(documents: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop documents whose docno is in the `docno` column of `blacklist`; null docnos are kept."""
    return Lookup(blacklist.select("docno").distinct()).join(
        documents, ["docno"], "left_anti"
    )


def deduplicate_docnos(documents: DataFrame) -> DataFrame:
    """Return the lowest `doc_id` and the duplicate count `n_dropped` per docno, treating null as empty.

    Only ids are aggregated, so even a heavily duplicated docno costs one row per task.
    """
    by_docno = documents.groupBy(text_or_empty("docno"))
    return by_docno.agg(
        F.min("doc_id").alias("doc_id"), (F.count("*") - 1).alias("n_dropped")
    ).drop("docno")


def renumber(
    documents: DataFrame, selected_ids: DataFrame | None = None, first: int = 0
) -> DataFrame:
    """Renumber unique doc_ids consecutively from `first`, preserving order and keeping the old id as `source_id`.

    `selected_ids`, a table of doc_id, filters the documents. The id mapping is stored as one bitmap row per
    range of 64 ids, so it can be broadcast for far larger collections, which avoids shuffling the text.
    """
    id_range = F.shiftright(F.col("doc_id").cast("long"), 6).alias("_id_range")
    id_bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    lower_mask = F.expr("~shiftleft(-1L, int(doc_id & 63))")
    ranges = (
        (documents if selected_ids is None else selected_ids)
        .groupBy(id_range)
        .agg(F.bit_or(id_bit).alias("_ids"))
    )
    ranges = running_total(
        ranges.withColumn("_size", F.bit_count("_ids")),
        ["_id_range"],
        "_size",
        "_before",
    )
    joined = Lookup(ranges.drop("_size")).join(
        documents.select("*", id_range), ["_id_range"], spread_by=None
    )
    new_id = (
        first + F.col("_before") + F.bit_count(lower_mask.bitwiseAND(F.col("_ids")))
    )
    selected_docs = joined.filter(id_bit.bitwiseAND(F.col("_ids")) != 0).withColumn(
        "source_id", F.col("doc_id")
    )
    return selected_docs.withColumn("doc_id", new_id).drop(
        "_id_range", "_ids", "_before"
    )


def with_docno_rank(documents: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, the zero-based rank in natural docno order: news-2 before news-10, null docnos last."""
    keyed = documents.withColumn("_key", natural_sort_key(F.col("docno")))
    return number_rows(
        keyed, [F.col("_key").asc_nulls_last(), "doc_id"], output_col
    ).drop("_key")
