"""Test all operators and pipeline stages on nulls, duplicates, very long texts, empty input and extra columns."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from lexloom.llm.batches import CHUNK_BYTES
from lexloom.llm.inputs import quality_labels
from lexloom.llm.language_id import identify_languages, train_languages
from lexloom.llm.licenses import scan_licenses
from lexloom.llm.packing import pack_documents
from lexloom.llm.quality_classifier import score_quality, train_quality_model
from lexloom.llm.quality_rules import (
    fit_thresholds,
    apply_quality_rules,
    compute_text_stats,
    sketch_signals,
)
from lexloom.llm.sentence_pieces import round_trip_pieces
from lexloom.llm.simhash import near_duplicate_groups
from lexloom.llm.substring_dedup import find_repeated_spans
from lexloom.llm.syncmers import fingerprint_documents
from lexloom.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose
from tests.support import local_table, selected_names


def judge(docs):
    return apply_quality_rules(
        compute_text_stats(docs),
        fit_thresholds(sketch_signals(compute_text_stats(docs))),
    )


ROW_WISE_STEPS = {
    "pieces": lambda spark, docs, _: round_trip_pieces(docs),
    "tokens": lambda spark, docs, _: count_tokens(docs),
    "scores": lambda spark, docs, data_dir: score_quality(
        docs, train_quality_model(docs, quality_labels(spark, data_dir))
    ),
    "languages": lambda spark, docs, _: identify_languages(docs, train_languages(docs)),
    "rules": lambda spark, docs, _: judge(docs),
    "licenses": lambda spark, docs, _: scan_licenses(docs),
    "spans": lambda spark, docs, _: find_repeated_spans(docs),
    "fingerprints": lambda spark, docs, _: fingerprint_documents(docs),
}
FILTER_STEPS = dict(STAGES[:-1])
RESHAPING_STEPS = {
    "groups": lambda spark, docs, _: near_duplicate_groups(docs),
    "packed": lambda spark, docs, _: pack_documents(docs),
    **dict(STAGES[-1:]),
}
STEPS = ROW_WISE_STEPS | FILTER_STEPS | RESHAPING_STEPS

# Names that collide with output or intermediate columns, some differing only in case.
CONFLICTING_COLUMNS = """ids decoded n_tokens n_bytes SCORE predicted label lang_pred n_words kept base_failed failed_rules matches
    spans kept_text n_removed anchors Fingerprint component_id group root start length offset sequence_id count signal
    value scope depth bucket lot excerpt word words block source_id section numbers shard
    _record _RECORD_ _row _salt _key _ways _scope _owner _references _identity _limits_0 a.b""".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    texts = [prose(rng, 80) for _ in range(60)] + [junk(rng, 80) for _ in range(20)]
    texts += [*EDGE_CASE_TEXTS, texts[0], prose(rng, CHUNK_BYTES // 6)]
    rows = [
        (doc_id, text, rng.choice(["aa", "aa", None]), rng.choice(["web", None]))
        for doc_id, text in enumerate(texts)
    ]
    return documents(
        spark,
        [
            *rows,
            *rows[:5],
            (None, texts[1]),
            (None, prose(rng, 80)),
            (None, None),
            (7, texts[9]),
        ],
    )


@pytest.fixture(scope="module")
def results(request, spark, odd_docs, tmp_path_factory, piece_library):
    """Return (schema, rows) futures keyed by (step, input variant), using threads to parallelize query planning."""
    data_dir = str(tmp_path_factory.mktemp("labels"))
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)] + [
        (None, 1),
        (81, None),
    ]
    local_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    odd_docs.write.parquet(f"{data_dir}/documents.parquet")
    plain_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    extended_df = plain_df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )
    variants = {
        "plain": plain_df,
        "extended": extended_df,
        "empty": plain_df.filter("doc_id < 0"),
    }

    def run_step(name, docs):
        table = STEPS[name](spark, docs, data_dir).toArrow()
        return table.schema, table.to_pylist()

    test_names = (
        "test_further_columns_change_no_result",
        "test_no_rows",
        "test_rows_and_columns_pass_through",
    )
    step_names = {
        name for test_name in test_names for name in selected_names(request, test_name)
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, variant): pool.submit(run_step, name, docs)
            for name in step_names
            for variant, docs in variants.items()
        }


def values(rows, columns):
    return sorted(repr([row[column] for column in columns]) for row in rows)


@pytest.mark.parametrize("name", STEPS)
def test_further_columns_change_no_result(name, results):
    (schema, rows), (extended_schema, extended_rows) = (
        results[name, variant].result() for variant in ("plain", "extended")
    )
    assert rows and values(extended_rows, schema.names) == values(rows, schema.names)
    if name not in RESHAPING_STEPS:
        passthrough_columns = [
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in schema.names
        ]
        assert sorted(extended_schema.names) == sorted(
            [*schema.names, *passthrough_columns]
        )
        assert {
            row[column] for row in extended_rows for column in passthrough_columns
        } == {"own"}


@pytest.mark.parametrize("name", STEPS)
def test_no_rows(name, results):
    schema, rows = results[name, "empty"].result()
    assert rows == [] and schema.names == results[name, "plain"].result()[0].names


@pytest.mark.parametrize("name", ROW_WISE_STEPS | FILTER_STEPS)
def test_rows_and_columns_pass_through(name, results, odd_docs):
    schema, rows = results[name, "plain"].result()
    if name in FILTER_STEPS:
        assert schema.names == odd_docs.columns
        assert max(row["n_chars"] or 0 for row in rows) > CHUNK_BYTES
    else:
        assert values(rows, odd_docs.columns) == values(
            odd_docs.collect(), odd_docs.columns
        )
