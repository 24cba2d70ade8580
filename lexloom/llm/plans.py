"""Predefined reports, each applying one operator to all documents in a directory.

Reports return digests instead of token ids and texts, so that runs or corpora are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.arrays import join_with_commas
from lexloom.llm.fragments import TOKEN_ID
from lexloom.llm.inputs import documents, is_held_out, quality_labels
from lexloom.llm.language_id import identify_languages, train_languages
from lexloom.llm.license_templates import FAMILY_NAMES, NOTICES
from lexloom.llm.licenses import scan_licenses
from lexloom.llm.packing import pack_documents
from lexloom.llm.quality_classifier import score_quality, train_quality_model
from lexloom.llm.quality_rules import (
    GROUP_COLUMNS,
    fit_thresholds,
    apply_quality_rules,
    compute_text_stats,
    sketch_signals,
)
from lexloom.llm.sentence_pieces import round_trip_pieces
from lexloom.llm.simhash import near_duplicate_groups
from lexloom.llm.substring_dedup import find_repeated_spans
from lexloom.llm.token_counts import count_tokens
from lexloom.runtime.scratch import materialize

CONTEXT_TOKENS = 4096


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return piece_layout(pack_documents(documents(spark, data_dir))).drop("ids")


def piece_layout(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that a data loader can verify them."""
    layout_cols = "sequence_id", "offset", "size_class"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *layout_cols,
        "ids"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return round_trip_pieces(documents(spark, data_dir)).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. Held-out documents show how well the model generalises."""
    docs = documents(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, quality_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, excluding held-out documents from training."""
    docs = documents(spark, data_dir)
    predictions = identify_languages(docs, train_languages(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the thresholds for its language and source."""
    stats = materialize(
        compute_text_stats(
            documents(spark, data_dir).select("doc_id", "text", *GROUP_COLUMNS)
        ).drop("text")
    )
    results = apply_quality_rules(stats, fit_thresholds(sketch_signals(stats)))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        join_with_commas("failed_rules").alias("failed_rules")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and positions of licence family mentions (base findings) and all labels per document."""

    def format_labels(matches: Column) -> Column:
        return join_with_commas(F.sort_array(F.array_distinct(matches["label"])))

    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scan_licenses(documents(spark, data_dir), FAMILY_NAMES + NOTICES).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).cast("long").alias("first_word"),
        F.array_max(family_matches["start"]).cast("long").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier documents, and hash the rest joined by single spaces."""
    deduplicated_text = F.trim(
        F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " ")
    )
    with_spans = find_repeated_spans(documents(spark, data_dir))
    return with_spans.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(deduplicated_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = count_tokens(documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
