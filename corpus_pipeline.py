"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, including any extra ones. Texts are not truncated, null text is treated as empty, and an
empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.llm.inputs import documents, quality_labels
from lexloom.llm.packing import assemble_sequences, pack_documents
from lexloom.llm.plans import piece_layout
from lexloom.llm.quality_classifier import keep_high_quality, train_quality_model
from lexloom.llm.quality_rules import filter_by_quality_rules
from lexloom.llm.simhash import drop_near_duplicates
from lexloom.llm.substring_dedup import remove_repeated_spans
from lexloom.runtime import folders
from lexloom.runtime.scratch import new_folder
from lexloom.runtime.session import build_session
from lexloom.sources.parquet import write_and_reload


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels in `sf_dir`.

    Identical texts get the same prediction. If no document has a usable label, the result is empty.
    """
    return keep_high_quality(
        docs, train_quality_model(docs, quality_labels(spark, sf_dir))
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are outliers for their language and source.

    A null language or source forms its own group. Null, empty and very short texts are dropped.
    """
    return filter_by_quality_rules(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Duplicate rows are reduced to one, as are all texts without words. A null doc_id sorts last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each long repeated span from all but the first document containing it, and drop emptied documents.

    Rows with equal or null ids are not deduplicated against each other. Unaffected texts, including nulls, are kept.
    """
    return remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Every row is packed, including duplicates. A null or empty text yields only the end-of-document id.
    """
    return piece_layout(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage writes a new Parquet table to the shared scratch folder. It is deleted once the next stage completes.
    """
    docs = documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        docs = write_and_reload(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            folders.remove(spark, previous_dir)
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a corpus."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.input)).write.parquet(args.output)
