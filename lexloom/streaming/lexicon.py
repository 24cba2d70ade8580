"""Incrementally maintain term statistics and collection totals for a document stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexloom.functions.term_vectors import count_terms
from lexloom.streaming.batches import start
from lexloom.streaming.tables import BatchTable, sum_by_keys


def _lexicon_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, folder, sum_by_keys(["term"]))


def track_lexicon(
    documents: DataFrame, terms: Column, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count the `terms` in each batch and add the counts to a stored table. The stream itself is stateless.

    Collection totals are stored under a null sentinel term whose `tf` in each document is the document
    length. They are therefore committed atomically with the term counts, so readers always see both in sync.
    """

    def add_counts(batch_df: DataFrame, batch_no: int) -> None:
        counts = F.col("counts")
        totals_entry = F.struct(
            F.lit(None).cast("string").alias("term"), counts["dl"].alias("tf")
        )
        entries = batch_df.select(
            F.inline(F.array_append(counts["vector"], totals_entry))
        )
        _lexicon_table(batch_df.sparkSession, folder).add(
            entries.selectExpr("term", "1L AS df", "tf AS cf"), batch_no
        )

    return start(
        documents.select(count_terms(terms).alias("counts")),
        add_counts,
        folder,
        interval,
    )


def read_running_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's `df` and `cf` as of the latest batch, with the totals `n_docs` and `n_tokens`."""
    entries = _lexicon_table(spark, folder).read()
    n_docs, n_tokens = entries.filter(F.col("term").isNull()).select(
        "df", "cf"
    ).first() or (0, 0)
    totals = {
        "n_docs": F.lit(n_docs).cast("long"),
        "n_tokens": F.lit(n_tokens).cast("long"),
    }
    return entries.filter(F.col("term").isNotNull()).withColumns(totals)
