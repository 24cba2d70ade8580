"""Tests for ingesting raw files and crawled pages. All corrupt input is synthetic."""

import io
import json
import lzma
import random
import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from lexloom.functions.display import clean_text
from lexloom.index.build import REJECTS
from lexloom.index.model import IndexSpec
from lexloom.jobs import indexing, ingest
from lexloom.operators.analysis import Analyzer, english, tokenize_spans
from lexloom.operators.clauses import match_phrases
from lexloom.plans import inputs
from lexloom.plans.documents import SELECTED_TAGS
from lexloom.sources import pages, thrift, xml_files
from lexloom.sources.chunks import ITEM_LAYOUT
from lexloom.sources.files import DECOMPRESSION_ERRORS, read_decompressed_blocks
from lexloom.sources.items import META_WIDTHS
from lexloom.sources.xml_files import XmlLayout, read_records
from tests.brute import text
from tests.odd_tables import make_citation, encode_item, make_item, write_files
from tests.support import local_table, sorted_rows


@pytest.fixture
def spec(odd):
    return IndexSpec(english(odd.stop_words()))


def write_corpus_folder(tmp_path, odd, corpus):
    return write_files(
        tmp_path / "in put",
        [row for row in odd["corpus_files"] if row["corpus"] == corpus],
    )


def collect_rejects(index):
    return {(row.file_path, row.problem) for row in index.attachment(REJECTS).collect()}


def test_phrase_matches_at_end_of_long_item(spark, tmp_path, folder):
    body = {"clean_visible": "a b " * 50_005 + "ripe fig", "sentences": None}
    item = make_item(random.Random(1)) | {
        "doc_id": "long",
        "body": body,
        "other_content": None,
    }
    root = write_files(
        tmp_path / "in", [{"file_path": "long.sc", "file_bytes": encode_item(item)}]
    )
    file_list = local_table(spark, [(0, "long.sc")], "line_no long, line_text string")
    index = indexing.index_chunk_files(file_list, root, folder)
    clause = local_table(
        spark, [(0, "q", "phrase", ["ripe", "fig"])], inputs.SCHEMAS["query_clauses"]
    )
    assert match_phrases(index.open(), clause).first().starts == [100_010]


def test_configured_metadata_truncation_is_counted_and_logged(
    spark, folder, odd, odd_dir, caplog
):
    items = inputs.table(spark, odd_dir, "stream_items")
    index = indexing.index_items(items, folder, Analyzer(), meta_widths={"url": 20})
    n_truncated = sum(len(item["schost"] or "") > 20 for item in odd.items.values())
    assert (
        index.table("documents").filter("length(url) = 20 and n_cropped = '1'").count()
        == n_truncated
        > 0
    )
    assert f"{n_truncated} metadata values were cut" in caplog.text


@given(st.integers(0, 99), st.integers(1, 400), st.floats(0, 1))
def test_thrift_reader_recovers_complete_records_for_any_block_size_or_truncation(
    seed, block_size, keep_fraction
):
    rng = random.Random(seed)
    items = [make_item(rng) for _ in range(3)]
    encoded = [encode_item(item) for item in items]
    end_offsets = [len(b"".join(encoded[: i + 1])) for i in range(3)]
    data = b"".join(encoded)[: round(keep_fraction * end_offsets[-1])]
    actual, is_corrupt = [], False
    try:
        actual.extend(
            thrift.read_records(
                (data[i : i + block_size] for i in range(0, len(data), block_size)),
                ITEM_LAYOUT,
            )
        )
    except thrift.ProtocolError:
        is_corrupt = True
    expected = [
        (item["doc_id"], end)
        for item, end in zip(items, end_offsets)
        if end <= len(data)
    ]
    assert [(record.get("doc_id"), end) for record, end in actual] == expected
    assert is_corrupt == (len(data) not in [0, *end_offsets])


@pytest.mark.parametrize(
    "data",
    [
        b"\x0c\0\7" * 100_000,
        b"\x0b\0\2\xff\xff\xff\xf0",
        b"\x0f\0\1\x02\x7f\xff\xff\xff",
    ],
    ids=["deep", "negative", "huge"],
)
def test_malformed_thrift_records_raise_protocol_error(data):
    with pytest.raises(thrift.ProtocolError):
        list(thrift.read_records([data], ITEM_LAYOUT))


def test_decompression_recovers_data_before_checksum_failure():
    content = random.Random(4).randbytes(100_000)
    compressed = bytearray(lzma.compress(content))
    compressed[-30] ^= 0xFF
    blocks = []
    with pytest.raises(DECOMPRESSION_ERRORS):
        blocks.extend(read_decompressed_blocks("x.xz", io.BytesIO(compressed)))
    recovered = b"".join(blocks)
    assert content.startswith(recovered) and len(recovered) >= len(content) - 1


def test_xml_layout_is_configurable(spark, tmp_path, folder):
    xml = b'<r><Book ISBN="7" by="Ann"><p>one <q>two</q></p><img alt="three"/></Book><mag><p>four</p></mag></r>'
    root = write_files(
        tmp_path / "in", [{"file_path": "a.xml.xz", "file_bytes": lzma.compress(xml)}]
    )
    layout = XmlLayout(
        ["book", "mag"],
        ["book@isbn"],
        {"text": ["p", "img@alt"], "quote": ["q"]},
        {"author": ("book@by", 2)},
    )
    index = indexing.index_xml_files(spark, root, folder, IndexSpec(), layout=layout)
    assert sorted_rows(index.table("documents"), "docno", "author", "dl") == [
        ("", "", 1),
        ("7", "An", 3),
    ]
    expected = [("four", (1, 0)), ("one", (1, 0)), ("three", (1, 0)), ("two", (1, 1))]
    assert sorted_rows(index.table("postings"), "term", "field_tf") == expected


@pytest.mark.parametrize(("n_records", "split_bytes"), [(300, 9000), (4, 1)])
def test_records_are_numbered_consecutively_across_file_splits(
    spark, tmp_path, n_records, split_bytes
):
    content = "\n".join(
        make_citation(i, "word " * (i % 50)) for i in range(n_records)
    ).encode()
    files = {
        "a.xml": content,
        "b.xml.xz": lzma.compress(content),
        "c.xml": content[:-18],
        "d.xml.gz": b"not packed",
    }
    root = write_files(
        tmp_path,
        [{"file_path": path, "file_bytes": data} for path, data in files.items()],
    )
    records = read_records(spark, root, split_bytes=split_bytes)
    expected = [
        (doc_id, doc_id % n_records, str(doc_id % n_records))
        for doc_id in range(3 * n_records - 1)
    ]
    assert (
        sorted_rows(records.filter("problem is null"), "doc_id", "record_no", "docno")
        == expected
    )
    assert sorted_rows(records.select("problem").dropna()) == [
        ("damaged file",),
        ("unfinished record",),
    ]


def test_xml_parser_does_not_load_entire_file_into_memory():
    stream = io.BytesIO(
        b"<set>"
        + b"<document><text>%s</text></document>" % (b"word " * 200) * 8000
        + b"</set>"
    )
    tracemalloc.start()
    n_documents = sum(
        1
        for _ in xml_files._parse_file_documents(
            "large.xml", stream, xml_files.DOCUMENT_LAYOUT
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_documents == 8000 and peak_bytes < stream.tell() / 4


def test_page_tokenizers_match_reference_scanner_on_malformed_html(spark):
    rng = random.Random(5)
    fragments = [
        f"<{slash}{tag}{suffix}"
        for slash in ("", "/")
        for tag in ("title", "P", "Script", "code")
        for suffix in ("", ">", " a>")
    ]
    fragments += [
        "<",
        ">",
        "&",
        ";",
        " ",
        "\n",
        "<![CDATA[",
        "<!--",
        "/",
        "fig",
        "kiwi",
        " Date ",
    ] * 3
    html_pages = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    html_pages.append("<title>" + "<b>x</b>" * 50_000 + "<script>" + "<" * 100_000)
    df = spark.createDataFrame(enumerate(html_pages), "page_no long, html string")

    flat = tokenize_spans(
        df.withColumn("spans", pages.page_spans(F.col("html"))), Analyzer()
    )
    expected = [
        (page_no, i, *token)
        for page_no, html in enumerate(html_pages)
        for i, token in enumerate(text.page_tokens(html))
    ]
    assert (
        sorted_rows(
            pages.explode_tokens(flat, pages.DEFAULT_PAGE_LAYOUT.fields, "page_no")
        )
        == expected
    )

    nested = pages.explode_tokens(
        pages.tokenize_nested(df, SELECTED_TAGS, Analyzer()),
        SELECTED_TAGS.fields,
        "page_no",
    )
    expected = [
        (page_no, i, *term)
        for page_no, html in enumerate(html_pages)
        for i, term in enumerate(text.selected_terms(html))
    ]
    assert sorted_rows(nested, "page_no", "ord", "field_name", "token") == expected


def test_valid_and_dropped_counts_reconcile_with_input(spark, folder, odd, odd_dir):
    valid_items = ingest.validate_items(
        inputs.table(spark, odd_dir, "stream_items"), folder
    )
    dropped_counts = dict(spark.read.parquet(f"{folder}/dropped").collect())
    assert valid_items.count() + sum(dropped_counts.values()) == len(
        {item["item_no"] for item in odd["stream_items"]}
    )
    assert (
        spark.read.parquet(f"{folder}/quarantine").count()
        == dropped_counts["no doc_id"]
        > 0
    )


def test_strict_mode_reports_key_of_oversized_metadata_value(spark, folder, odd_dir):
    with pytest.raises(PySparkException, match="metadata key 'url'"):
        ingest.write_item_meta(
            inputs.table(spark, odd_dir, "stream_items"), folder, strict=True
        )


def test_load_priors_reports_unknown_documents_and_scales_constant_priors_to_zero(
    spark, folder
):
    documents = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, docno string")
    priors = spark.createDataFrame(
        [(0, "a", 4.0), (1, "b", 9.0)], inputs.SCHEMAS["doc_priors"]
    )
    assert sorted_rows(ingest.load_priors(documents, priors, folder)) == [
        (doc_id, 4.0, 1.0, 0.0, 0.0) for doc_id in (1, 2)
    ]
    assert sorted_rows(spark.read.parquet(folder), "line_no") == [(1,)]


def test_clean_text_supports_ascii_only(spark):
    value = F.lit("é\tx")
    assert tuple(
        spark.range(1)
        .select(clean_text(value), clean_text(value, ascii_only=True))
        .first()
    ) == ("éx", "x")
