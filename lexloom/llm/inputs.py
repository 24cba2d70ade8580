"""Readers for the input tables of the built-in corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.sources.parquet import read_corpus

_FOLDS = 4
_HELD_OUT_FOLD = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_corpus(spark, f"{data_dir}/documents.parquet", "doc_id")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fixed 25% holdout set, which is excluded from training for evaluation."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS
        == _HELD_OUT_FOLD
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` and quality `label` of the labelled documents, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
