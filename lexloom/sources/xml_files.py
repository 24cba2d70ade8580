"""Read XML files that each contain multiple documents.

Spark's XML source maps elements to columns, which loses the order of mixed content and cannot match
names case-insensitively. Instead, a lightweight parser runs on the executors and returns labelled text.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import number_rows, running_total
from lexloom.runtime.scratch import materialize
from lexloom.sources.files import (
    DECOMPRESSION_ERRORS,
    is_compressed,
    list_files,
    parse_files,
    record_id,
    read_decompressed_blocks,
)

# Input split size for large, uncompressed record files.
SPLIT_BYTES = 32 << 20

_PARSE_ERRORS = (expat.ExpatError, LookupError, ValueError)


@dataclass(frozen=True)
class XmlLayout:
    """Selectors for a document's ID, fields and metadata. Names are case-insensitive.

    A selector is 'name' for elements at any depth, './name' for children of the document element or
    '.' for that element itself, each optionally followed by '@attribute'. The docno comes from the
    first selector in `ids` that matches, using its last match, or its first if `first_id` is set.
    The matches for a `meta` key are concatenated and truncated to that key's maximum length.
    """

    documents: Collection[str]
    ids: Sequence[str]
    fields: Mapping[str, Collection[str]]
    meta: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    first_id: bool = False

    def schema(self) -> StructType:
        span_type = StructType().add("text", "string").add("mask", "integer")
        record_schema = (
            StructType().add("record_no", "integer").add("spans", ArrayType(span_type))
        )
        for name in ("docno", *self.meta, "problem", "detail"):
            record_schema.add(name, "string")
        return record_schema


DOCUMENT_LAYOUT = XmlLayout(
    ["document"], ["docno", ".@id"], {"text": ["text"]}, {"title": ("title", 120)}
)
CITATION_LAYOUT = XmlLayout(
    ["MedlineCitation"],
    ["./PMID"],
    {"title": ["ArticleTitle"], "abstract": ["AbstractText"]},
    first_id=True,
)


def read_documents(
    spark: SparkSession, folder: str, layout: XmlLayout = DOCUMENT_LAYOUT
) -> DataFrame:
    """Return one row per outermost document element. A malformed file produces a single `problem` row.

    Each task holds one document in memory at a time, regardless of file size.
    """
    files = number_rows(
        materialize(list_files(spark, folder)), ["file_path"], "file_no"
    )
    documents = parse_files(
        files, partial(_parse_file_documents, layout=layout), layout.schema()
    )
    return documents.withColumn("doc_id", record_id()).drop("file_no")


def read_records(
    spark: SparkSession,
    folder: str,
    layout: XmlLayout = CITATION_LAYOUT,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return one row per record from files that are too large or too unreliable to parse as a whole.

    A record extends from the document element's opening tag, which must have attributes, through the
    next closing tag. Large files are split across tasks unless they are compressed. A truncated or
    malformed record has `problem` set and does not affect other records.
    """
    step = F.when(is_compressed(F.col("file_path")), 1 << 62).otherwise(split_bytes)
    split_starts = F.explode(
        F.sequence(F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), step)
    )
    splits = (
        list_files(spark, folder)
        .withColumn("start", split_starts)
        .withColumn("stop", F.col("start") + step)
    )
    parsed = materialize(
        parse_files(
            splits,
            partial(_parse_split_records, layout=layout),
            layout.schema(),
            ["start", "stop"],
        )
    )

    # Record numbers are local to each split, so offset them by the record count of the preceding splits.
    split_keys = ["file_path", "start"]
    split_offsets = running_total(
        parsed.groupBy(*split_keys).count(), split_keys, "count", "first_id"
    )
    first_record = F.col("first_id") - F.min("first_id").over(
        Window.partitionBy("file_path")
    )
    records = Lookup(split_offsets.withColumn("first_record", first_record)).join(
        parsed, split_keys, spread_by=None
    )
    id_columns = {
        "doc_id": F.col("first_id") + F.col("record_no"),
        "record_no": (F.col("first_record") + F.col("record_no")).cast("int"),
    }
    return records.withColumns(id_columns).select(
        "doc_id", "file_path", *layout.schema().names
    )


def _parse_file_documents(
    name: str, stream: BinaryIO, layout: XmlLayout
) -> Iterator[dict]:
    """Check that the whole file is well-formed in a streaming first pass, then yield its documents."""
    try:
        validator = expat.ParserCreate()
        for block in read_decompressed_blocks(name, stream):
            validator.Parse(block)
        validator.Parse(b"", True)
    except (*_PARSE_ERRORS, *DECOMPRESSION_ERRORS) as error:
        yield {"problem": "ill-formed file", "detail": str(error)}
        return
    stream.seek(0)
    for record_no, document in enumerate(
        _iter_outermost_elements(
            read_decompressed_blocks(name, stream), layout.documents
        )
    ):
        yield _extract_document(document, layout) | {"record_no": record_no}


def _parse_split_records(
    name: str, stream: BinaryIO, start: int, stop: int, layout: XmlLayout
) -> Iterator[dict]:
    (tag,) = layout.documents
    opening_tag = f"<{tag} ".encode()
    closing_tag = f"</{tag}>".encode()
    chunks = (
        chunk
        for chunk in _split_on_closing_tag(name, stream, closing_tag, start, stop)
        if opening_tag in chunk
    )
    record_no = -1
    try:
        for record_no, chunk in enumerate(chunks):
            record = chunk[chunk.index(opening_tag) :]
            yield _parse_record(record, record.endswith(closing_tag), layout) | {
                "record_no": record_no
            }
    except DECOMPRESSION_ERRORS as error:
        yield {
            "record_no": record_no + 1,
            "problem": "damaged file",
            "detail": str(error),
        }


def _parse_record(record: bytes, is_complete: bool, layout: XmlLayout) -> dict:
    if is_complete:
        with suppress(*_PARSE_ERRORS):
            (document,) = _iter_outermost_elements([record], layout.documents)
            return _extract_document(document, layout)
    problem = "ill-formed record" if is_complete else "unfinished record"
    return {"problem": problem, "detail": record.decode(errors="replace")}


def _split_on_closing_tag(
    name: str, stream: BinaryIO, closing_tag: bytes, start: int, stop: int
) -> Iterator[bytes]:
    """Split a file after each `closing_tag` and yield the chunks that begin in the byte range [start, stop)."""
    offset = max(0, start - len(closing_tag))
    buffer = bytearray()
    stream.seek(offset)
    for block in read_decompressed_blocks(name, stream):
        search_start = max(0, len(buffer) - len(closing_tag))
        buffer += block
        while (tag_pos := buffer.find(closing_tag, search_start)) >= 0:
            length = tag_pos + len(closing_tag)
            if offset >= start:
                yield bytes(buffer[:length])
            del buffer[:length]
            offset, search_start = offset + length, 0
            if offset >= stop:
                return
    if offset >= start:
        yield bytes(buffer)


def _iter_outermost_elements(
    blocks: Iterable[bytes], tags: Collection[str]
) -> Iterator[Element]:
    """Incrementally yield each outermost element matching `tags`, with tag and attribute names lowercased.

    Comments and other markup become empty elements so that they also act as word boundaries.
    """
    target_tags, completed, parser = (
        {tag.lower() for tag in tags},
        [],
        expat.ParserCreate(),
    )
    builder, depth = None, 0

    def open_element(tag: str, attributes: dict) -> None:
        nonlocal builder, depth
        if depth or tag.lower() in target_tags:
            builder, depth = builder if depth else TreeBuilder(), depth + 1
            builder.start(
                tag.lower(), {name.lower(): value for name, value in attributes.items()}
            )

    def close_element(tag: str) -> None:
        nonlocal depth
        if depth:
            element, depth = builder.end(tag.lower()), depth - 1
            if not depth:
                completed.append(element)

    def add_text(text: str) -> None:
        if depth:
            builder.data(text)

    def add_separator(*_) -> None:
        open_element("", {})
        close_element("")

    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = open_element, close_element
    parser.CharacterDataHandler = add_text
    parser.CommentHandler = parser.ProcessingInstructionHandler = add_separator
    parser.StartCdataSectionHandler = parser.EndCdataSectionHandler = add_separator
    for block in blocks:
        parser.Parse(block)
        yield from completed
        completed.clear()
    parser.Parse(b"", True)
    yield from completed


def _select(document: Element, selector: str) -> list[tuple[Element, str | None]]:
    """Return the elements matching `selector`, each paired with the selected attribute's value, if any."""
    name, _, attribute = selector.lower().partition("@")
    if name.startswith("./"):
        elements = [child for child in document if child.tag == name[2:]]
    else:
        elements = [document] if name == "." else document.iter(name)
    return [
        (element, element.get(attribute))
        for element in elements
        if not attribute or attribute in element.attrib
    ]


def _extract_document(document: Element, layout: XmlLayout) -> dict:
    row = {"docno": "", "spans": list(_extract_spans(document, layout.fields.values()))}
    if id_matches := next(
        filter(None, (_select(document, selector) for selector in layout.ids)), None
    ):
        element, value = id_matches[0 if layout.first_id else -1]
        row["docno"] = "".join(element.itertext()).strip() if value is None else value
    for key, (selector, max_length) in layout.meta.items():
        row[key] = "".join(
            span["text"] for span in _extract_spans(document, [[selector]])
        )[:max_length]
    return row


def _extract_spans(
    document: Element, fields: Iterable[Collection[str]]
) -> Iterator[dict]:
    """Yield the selected attribute values, then each text span with a bitmask of its enclosing fields."""
    masks = {}
    for i, selectors in enumerate(fields):
        for element, value in (
            match for selector in selectors for match in _select(document, selector)
        ):
            if value is None:
                masks[element] = masks.get(element, 0) | 1 << i
            else:
                yield {"text": value, "mask": 1 << i}
    stack = [(document, 0)]
    while stack:
        node, mask = stack.pop()
        if isinstance(node, Element):
            content = [
                node.text,
                *(part for child in node for part in (child, child.tail)),
            ]
            stack.extend(
                (part, mask | masks.get(node, 0)) for part in reversed(content)
            )
        elif node and mask:
            yield {"text": node, "mask": mask}
