"""Integration tests for the built-in reports and the pipeline on the sample tables."""

import re
import zlib
from hashlib import sha256
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lexloom.llm import plans
from lexloom.llm.definitions import REPEATED_PASSAGES
from lexloom.llm.license_templates import FAMILY_NAMES
from lexloom.sources.parquet import write_and_reload
from tests.llm import brute
from tests.support import sorted_rows


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return column(data_dir, "documents", "text")


def reference_token_ids(tokenizer, texts):
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def test_packed_pieces(spark, data_dir, texts, byte_library):
    assert (
        brute.check_packing(
            plans.packed_pieces(spark, data_dir).collect(),
            reference_token_ids(byte_library, texts),
        )
        < 0.01
    )


def test_piece_round_trips_and_token_counts(spark, data_dir, texts, piece_library):
    ids_by_doc = {
        doc_id: piece_library.encode(text, add_bos=True, add_eos=True)
        for doc_id, text in texts.items()
    }
    assert sorted_rows(plans.piece_round_trips(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(brute.pack_uint32(ids)).hexdigest(),
            sha256(piece_library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
    assert sorted_rows(plans.token_counts(spark, data_dir)) == [
        (doc_id, len(texts[doc_id].encode()), len(ids) - 2, len(ids) - 2 > 4096)
        for doc_id, ids in ids_by_doc.items()
    ]


def test_near_duplicates(spark, data_dir, texts):
    component_ids = brute.component_ids(texts)
    expected = [
        (doc_id, f"{brute.simhash(text):016x}", component_ids[doc_id])
        for doc_id, text in texts.items()
    ]
    assert sorted_rows(plans.near_duplicates(spark, data_dir)) == expected


def test_quality_scores(spark, data_dir, texts):
    rows = sorted_rows(plans.quality_scores(spark, data_dir))
    labels = column(data_dir, "labels", "quality")
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in texts
    ]
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in rows)
    for label in 0, 1:
        assert (
            fmean(
                predicted == label
                for doc_id, held_out, _, predicted in rows
                if held_out and labels.get(doc_id) == label
            )
            > 0.9
        )


def test_predicted_languages(spark, data_dir, texts):
    rows = sorted_rows(plans.predicted_languages(spark, data_dir))
    langs = column(data_dir, "documents", "lang")
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in texts
    ]
    assert (
        fmean(
            predicted == langs[doc_id]
            for doc_id, held_out, predicted, _ in rows
            if held_out
        )
        > 0.98
    )


def test_quality_rule_results(spark, data_dir, texts):
    rows = sorted(plans.quality_rule_results(spark, data_dir).collect())
    labels = column(data_dir, "labels", "quality")
    assert [row[:7] for row in rows] == [
        (doc_id, *brute.rule_counts(text)) for doc_id, text in texts.items()
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        fmean(
            row.kept == labels[row.doc_id]
            for row in rows
            if row.doc_id in labels and not row.base_failed
        )
        > 0.98
    )


def test_license_findings(spark, data_dir, texts):
    rows = sorted(plans.license_findings(spark, data_dir).collect())
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels != "" for row in rows
    )
    for row, (doc_id, text) in zip(rows, texts.items()):
        matches = {
            start: template.label
            for template in FAMILY_NAMES
            for start in brute.template_starts(text, template)
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[:6] == (
            doc_id,
            len(brute.license_words(text)),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)


def test_repeated_passages(spark, data_dir, texts):
    word_counts = {doc_id: len(brute.words(text)) for doc_id, text in texts.items()}
    assert sorted_rows(plans.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(deduped_words),
            sha256(" ".join(deduped_words).encode()).hexdigest(),
        )
        for doc_id, deduped_words in brute.deduplicated_words(texts).items()
    ]


def test_repeated_passages_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.execute(REPEATED_PASSAGES).fetchall()
    assert sorted_rows(plans.repeated_passages(spark, data_dir)) == sorted(expected)


def test_readme_example(spark, tmp_path, data_dir, byte_library):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(plans.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark}
    exec(
        example.replace('"corpus/', f'"{data_dir}/').replace('"work/', f'"{tmp_path}/'),
        namespace,
    )
    assert fmean(row.n_tokens for row in namespace["sequences"].collect()) > 2000


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, tmp_path, data_dir, texts, byte_library
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = write_and_reload(stage(spark, docs, data_dir), str(tmp_path / name))
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    classifier_filtered, rule_filtered, deduped, cleaned = stage_outputs

    labels = column(data_dir, "labels", "quality")
    assert (
        fmean(
            (doc_id in classifier_filtered) == label for doc_id, label in labels.items()
        )
        > 0.98
    )
    passing_base_rules = {
        doc_id
        for doc_id, text in classifier_filtered.items()
        if not brute.rule_counts(text)[-1]
    }
    assert rule_filtered.keys() <= passing_base_rules and len(
        rule_filtered
    ) > 0.98 * len(passing_base_rules)
    assert deduped == {
        doc_id: texts[doc_id] for doc_id in brute.component_ids(rule_filtered).values()
    }
    expected_words = {
        doc_id: words
        for doc_id, words in brute.deduplicated_words(deduped).items()
        if words
    }
    assert {
        doc_id: brute.words(text) for doc_id, text in cleaned.items()
    } == expected_words
    assert (
        len(texts) > len(classifier_filtered) > len(rule_filtered) > len(deduped)
        and cleaned != deduped
    )
    brute.check_packing(
        corpus_pipeline.run(spark, data_dir).collect(),
        reference_token_ids(byte_library, cleaned),
    )
