"""Validate, flatten and describe input documents before indexing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.arrays import unnest
from lexloom.index.inversion import invert, term_vectors
from lexloom.index.model import IndexSpec
from lexloom.jobs.indexing import PAGE_ABSTRACTS, with_abstracts
from lexloom.jobs.ingest import validate_items, write_item_meta
from lexloom.operators.analysis import tokenize_spans
from lexloom.operators.metadata import with_docno_rank
from lexloom.plans import inputs
from lexloom.plans.inputs import PLAIN_ANALYZER
from lexloom.runtime.scratch import new_folder
from lexloom.sources import items
from lexloom.sources.lists import resolve_file_list
from lexloom.sources.pages import (
    DEFAULT_PAGE_LAYOUT,
    PageLayout,
    page_spans,
    explode_tokens,
    tokenize_nested,
)

SELECTED_TAGS = PageLayout(
    {"HEADING": ["title", "h1", "h2"], "TEXT": ["p"], "CODE": ["code"]},
    skip=["dochdr", "script", "style", "aside"],
    exact=["code"],
)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the manifest of chunk files to index, flagging entries whose file is missing.

    Use this to preview the inputs of a long build. Returns one row per non-blank, non-comment line, with
    the file's sequence number in the manifest and its size.
    """
    size = F.octet_length("file_bytes").cast("long").alias("n_bytes")
    files = inputs.table(spark, data_dir, "chunk_files").select("file_path", size)
    manifest = resolve_file_list(inputs.list_lines(spark, data_dir, "chunks"), files)
    return manifest.select("line_no", "file_no", "file_path", "found", "n_bytes")


def stream_item_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid stream items into documents with a parsed fetch time, and report the rejected ones.

    An item is valid if it has a doc_id and non-empty body text. Repeated deliveries are deduplicated, and
    invalid UTC timestamps become null.
    """
    return validate_items(
        inputs.table(spark, data_dir, "stream_items"), new_folder(spark, "item-checks")
    ).drop("text")


def annotated_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid item's lemmas and surface forms in order, labelled with section and entity type.

    Item indexes are built from these tokens. There is one row per token, with its position `ord` in the
    item. Sections without annotations from a known tagger fall back to plain word tokenisation.
    """
    labelled = items.usable(inputs.items(spark, data_dir)).select(
        "item_no", items.annotated_tokens().alias("tokens")
    )
    return unnest(
        items.deduplicate_items(labelled), F.col("tokens"), "it", "item_no"
    ).select("item_no", "ord", "it.*")


def build_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write item metadata truncated to fixed widths, with a count of the truncated values.

    Fixed widths prevent a single oversized URL from bloating every result page. Returns one row per valid
    item, numbered by `meta_id` in delivery order.
    """
    meta = write_item_meta(
        inputs.table(spark, data_dir, "stream_items"), new_folder(spark, "meta")
    )
    return meta.select("item_no", "meta_id", *items.META_WIDTHS, "n_cropped")


def tagged_page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible tokens of each crawled page in order, labelled as title or non-title text.

    Crawl headers, scripts, styles, markup and entities are stripped, even from malformed HTML.
    """
    pages = tokenize_spans(
        inputs.pages(spark, data_dir).withColumn("spans", page_spans(F.col("html"))),
        PLAIN_ANALYZER,
    )
    return explode_tokens(pages, DEFAULT_PAGE_LAYOUT.fields, "page_no")


def extract_selected_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms in each page's headings, paragraphs and code only, treating a code snippet as one term.

    This excludes menus and asides from an index. Returns one row per page, field and term. Text is assigned
    to the innermost selected tag that encloses it.
    """
    spec = IndexSpec(PLAIN_ANALYZER, list(SELECTED_TAGS.fields))
    postings = invert(
        term_vectors(
            tokenize_nested(
                inputs.pages(spark, data_dir), SELECTED_TAGS, PLAIN_ANALYZER
            ),
            spec,
        )
    )
    counts = postings.select(F.col("doc_id").alias("page_no"), "term", "field_tf.*")
    field_counts = counts.unpivot(
        ["page_no", "term"], list(spec.fields), "field_name", "tf"
    )
    return field_counts.filter(F.col("tf") > 0).select(
        "page_no", "field_name", "term", "tf"
    )


def page_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's truncated title and non-title text, for display in search results.

    There is one row per page. The values are limited to 120 and 500 characters, and are empty if missing.
    """
    return with_abstracts(inputs.pages(spark, data_dir)).select(
        "page_no", "docno", *PAGE_ABSTRACTS
    )


def sort_by_docno(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by docno in natural sort order, comparing digit sequences numerically.

    For example, news-2 sorts before news-10, as users expect in a listing. Null docnos sort last, and ties
    are broken by doc_id.
    """
    return with_docno_rank(
        inputs.table(spark, data_dir, "articles").select("doc_id", "docno"), "sort_pos"
    )
