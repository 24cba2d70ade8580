"""Build a stored index from each supported collection type.

Every job fails if the folder already contains an index, and an interrupted job leaves no readable index.
Input that cannot be indexed never fails a job; any such input is recorded in the 'rejects' attachment.
The returned index's `stats` report the number of documents, empty documents, tokens and postings.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.display import text_prefix
from lexloom.functions.term_vectors import EXACT_POSITIONS, Positions
from lexloom.index.build import build_index
from lexloom.index.model import IndexSpec
from lexloom.index.segments import append_documents, next_free_id
from lexloom.index.store import StoredIndex
from lexloom.operators.analysis import (
    Analyzer,
    Stem,
    Words,
    tokenize_columns,
    tokenize_spans,
)
from lexloom.operators.joins import Lookup
from lexloom.operators.metadata import (
    deduplicate_docnos,
    truncate_columns,
    renumber,
    exclude_docnos,
)
from lexloom.runtime.scratch import materialize
from lexloom.sources import items as stream_items
from lexloom.sources import pages as html_pages
from lexloom.sources import xml_files
from lexloom.sources.chunks import decode_chunks
from lexloom.sources.files import list_files, record_id
from lexloom.sources.lists import resolve_file_list
from lexloom.sources.tree import read_tree

logger = logging.getLogger(__name__)

# Stream items are pre-tokenised by taggers and may use any script, so queries are tokenised into Unicode words.
ITEM_ANALYZER = Analyzer(Words("unicode"), [Stem()])

# Abstracts stored for display, as column name -> (source field, maximum length in characters).
PAGE_ABSTRACTS = {"title_abstract": ("TITLE", 120), "body_abstract": ("ELSE", 500)}


def index_table(
    documents: DataFrame,
    folder: str,
    spec: IndexSpec,
    id_column: str = "doc_id",
    text_columns: Sequence[str] = (),
) -> StoredIndex:
    """Index any table with a unique integer id. `text_columns` defaults to the spec's field names."""
    return build_index(
        tokenize_table(documents, spec, id_column, text_columns), spec, folder
    )


def tokenize_table(
    documents: DataFrame,
    spec: IndexSpec,
    id_column: str = "doc_id",
    text_columns: Sequence[str] = (),
) -> DataFrame:
    """Run the tokenisation step of `index_table`, for callers that shard, append or stream the result."""
    columns = text_columns or spec.fields
    if not columns or (spec.fields and len(columns) != len(spec.fields)):
        raise ValueError(
            "name one text column for each field, or any number for an index without fields"
        )
    tokenized = tokenize_columns(documents, columns, spec.analyzer)
    return tokenized.select(
        F.col(id_column).alias("doc_id"), "tokens", "field_masks", *spec.meta
    )


def append_table(
    documents: DataFrame,
    folder: str,
    batch_name: str,
    order_by: str = "doc_id",
    text_columns: Sequence[str] = (),
) -> StoredIndex:
    """Append documents to an index and assign them new ids. Idempotent per `batch_name`.

    Documents are analysed with the index's settings. Ids continue from the index's highest id, ordered by
    the integer column `order_by`, which must be unique and non-null.
    """
    index = StoredIndex.load(documents.sparkSession, folder)
    if batch_name in index.applied:
        return index
    sort_key = F.coalesce(order_by, F.raise_error(f"a document has no {order_by}"))
    renumbered = renumber(
        documents.withColumn("doc_id", sort_key), first=next_free_id(index)
    )
    return append_documents(
        index,
        tokenize_table(renumbered, index.spec, text_columns=text_columns),
        batch_name,
    )


def index_deduplicated(
    documents: DataFrame, folder: str, spec: IndexSpec
) -> StoredIndex:
    """Deduplicate by docno, keeping the first document, and index the result with new dense ids.

    Each document's `source_id` and `n_dropped`, its number of dropped duplicates, are added to the metadata.
    """
    deduped = materialize(deduplicate_docnos(documents))
    with_counts = (
        Lookup(deduped.filter(F.col("n_dropped") > 0))
        .join(documents, ["doc_id"], "left")
        .fillna(0, ["n_dropped"])
    )
    renumbered = renumber(with_counts, deduped)
    return index_table(
        renumbered, folder, replace(spec, meta=[*spec.meta, "source_id", "n_dropped"])
    )


def index_items(
    items: DataFrame,
    folder: str,
    analyzer: Analyzer,
    fields: Mapping[str, Collection[str]] = stream_items.FIELD_PER_LABEL,
    positions: Positions = EXACT_POSITIONS,
    meta_widths: Mapping[str, int] | None = None,
) -> StoredIndex:
    """Index stream items by item_no, with sections, lemmas and entity types as fields.

    Metadata is truncated only if `meta_widths` is set, which adds `n_cropped`, the truncated value count per document.
    """
    spec = IndexSpec(analyzer, list(fields), positions, list(stream_items.META_WIDTHS))
    tokenized = stream_items.deduplicate_items(
        stream_items.tokenize_items(stream_items.usable(items), fields)
    )
    return _index_with_truncated_meta(
        tokenized.withColumnRenamed("item_no", "doc_id"), spec, folder, meta_widths
    )


def _index_with_truncated_meta(
    documents: DataFrame, spec: IndexSpec, folder: str, widths: Mapping[str, int] | None
) -> StoredIndex:
    if not widths:
        return build_index(documents, spec, folder)
    index = build_index(
        truncate_columns(documents, widths),
        replace(spec, meta=[*spec.meta, "n_cropped"]),
        folder,
    )
    if (
        n_truncated := index.table("documents")
        .agg(F.sum(F.col("n_cropped").cast("int")))
        .first()[0]
    ):
        logger.warning(
            "%s: %d metadata values were cut to their widths", folder, n_truncated
        )
    return index


def index_chunk_files(
    file_list: DataFrame,
    chunk_folder: str,
    folder: str,
    analyzer: Analyzer = ITEM_ANALYZER,
    fields: Mapping[str, Collection[str]] = stream_items.TITLE_AND_REST,
    meta_widths: Mapping[str, int] | None = None,
) -> StoredIndex:
    """Index the chunk files in `file_list`, whose lines are paths relative to `chunk_folder`.

    Each task unpacks, decodes, analyses and counts terms in a single pass; decoded items are never persisted.
    Use `lists.with_stop_lists` to add stop lists to the analyzer. Metadata is handled as in `index_items`.
    """
    meta = [*stream_items.META_WIDTHS, "file_path", "record_no", "end_offset"]
    spec = IndexSpec(analyzer, list(fields), EXACT_POSITIONS, meta, term_ids=True)
    resolved_files = resolve_file_list(
        file_list, list_files(file_list.sparkSession, chunk_folder)
    ).drop("line_no")
    missing_files = resolved_files.filter(~F.col("found")).select(
        "file_path", F.lit("missing file").alias("problem")
    )
    decoded = decode_chunks(resolved_files.filter("found")).unionByName(
        missing_files, allowMissingColumns=True
    )

    rejection_reason = F.coalesce("problem", stream_items.item_rejection_reason())
    item_json = F.when(
        rejection_reason == stream_items.NO_DOC_ID,
        F.to_json(F.struct(*stream_items.ITEM_SCHEMA.names)),
    )
    validated = decoded.withColumns(
        {"problem": rejection_reason, "detail": F.coalesce("detail", item_json)}
    )
    tokenized = stream_items.tokenize_items(validated, fields).withColumn(
        "doc_id", record_id()
    )
    return _index_with_truncated_meta(tokenized, spec, folder, meta_widths)


def index_pages(
    pages: DataFrame,
    folder: str,
    spec: IndexSpec,
    layout: html_pages.PageLayout = html_pages.DEFAULT_PAGE_LAYOUT,
    abstracts: Mapping[str, tuple[str, int]] = PAGE_ABSTRACTS,
) -> StoredIndex:
    """Index a table of `doc_id` and `html`. `layout` defines the fields, and `abstracts` are added to the metadata."""
    spec = replace(spec, fields=list(layout.fields), meta=[*spec.meta, *abstracts])
    return build_index(
        tokenize_spans(with_abstracts(pages, layout, abstracts), spec.analyzer),
        spec,
        folder,
    )


def with_abstracts(
    pages: DataFrame,
    layout: html_pages.PageLayout = html_pages.DEFAULT_PAGE_LAYOUT,
    abstracts: Mapping[str, tuple[str, int]] = PAGE_ABSTRACTS,
) -> DataFrame:
    """Add a `spans` column parsed from each page's `html`, and one column per abstract."""
    columns = {
        key: html_pages.extract_abstract(F.col("spans"), *source, layout)
        for key, source in abstracts.items()
    }
    return pages.withColumn(
        "spans", html_pages.page_spans(F.col("html"), layout)
    ).withColumns(columns)


def index_file_tree(
    spark: SparkSession,
    root: str,
    folder: str,
    spec: IndexSpec,
    default_reader: str | None = None,
    recursive: bool = True,
    abstract_length: int = 200,
) -> StoredIndex:
    """Index every text or markup file under `root` as one document, storing its path and an `abstract`."""
    spec = replace(spec, fields=(), meta=["docno", "file_path", "reader", "abstract"])
    text = F.col("text")
    documents = read_tree(spark, root, default_reader, recursive).withColumns(
        {
            "doc_id": F.col("docno"),
            "tokens": spec.analyzer.tokens(text),
            "abstract": text_prefix(text, abstract_length),
        }
    )
    return build_index(documents, spec, folder)


def index_xml_files(
    spark: SparkSession,
    root: str,
    folder: str,
    spec: IndexSpec,
    blacklist: DataFrame | None = None,
    layout: xml_files.XmlLayout = xml_files.DOCUMENT_LAYOUT,
) -> StoredIndex:
    """Index the documents in the XML files under `root`, excluding those whose `docno` is in `blacklist`."""
    return _index_xml(
        xml_files.read_documents(spark, root, layout), folder, spec, blacklist, layout
    )


def index_citation_files(
    spark: SparkSession,
    root: str,
    folder: str,
    spec: IndexSpec,
    blacklist: DataFrame | None = None,
    layout: xml_files.XmlLayout = xml_files.CITATION_LAYOUT,
) -> StoredIndex:
    """Index very large XML files like `index_xml_files`, but parse them one record at a time."""
    return _index_xml(
        xml_files.read_records(spark, root, layout), folder, spec, blacklist, layout
    )


def _index_xml(
    documents: DataFrame,
    folder: str,
    spec: IndexSpec,
    blacklist: DataFrame | None,
    layout: xml_files.XmlLayout,
) -> StoredIndex:
    spec = replace(
        spec,
        fields=list(layout.fields),
        meta=["docno", "file_path", "record_no", *layout.meta],
    )
    filtered_docs = (
        documents if blacklist is None else exclude_docnos(documents, blacklist)
    )
    return build_index(tokenize_spans(filtered_docs, spec.analyzer), spec, folder)
