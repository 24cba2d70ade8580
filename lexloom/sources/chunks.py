"""Read chunk files, which store stream items as concatenated Thrift binary records, usually compressed."""

from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexloom.sources import thrift
from lexloom.sources.files import (
    DECOMPRESSION_ERRORS,
    parse_files,
    read_decompressed_blocks,
)
from lexloom.sources.items import (
    ENTITY_TYPES,
    ITEM_SCHEMA,
    sentence_tokens,
    title_content,
)
from lexloom.sources.thrift import TEXT

# Thrift field ids and entity type enum values for the stream item format.
_ENTITY_TYPE_LAYOUT = thrift.enum({0: "PER", 1: "ORG", 2: "LOC", 9: "MISC"})
_TOKEN_LAYOUT = thrift.struct_of(
    {2: ("token", TEXT), 5: ("lemma", TEXT), 7: ("entity_type", _ENTITY_TYPE_LAYOUT)}
)
_SENTENCE_LAYOUT = thrift.struct_of({1: ("tokens", thrift.list_of(_TOKEN_LAYOUT))})
_CONTENT_LAYOUT = thrift.struct_of(
    {
        5: ("clean_visible", TEXT),
        9: ("sentences", thrift.map_of(thrift.list_of(_SENTENCE_LAYOUT))),
    }
)
ITEM_LAYOUT = thrift.struct_of(
    {
        2: ("doc_id", TEXT),
        4: ("schost", TEXT),
        6: ("source", TEXT),
        7: ("body", _CONTENT_LAYOUT),
        9: ("stream_id", TEXT),
        10: ("stream_time", thrift.struct_of({2: ("zulu_timestamp", TEXT)})),
        11: ("other_content", thrift.map_of(_CONTENT_LAYOUT)),
    }
)

CORRUPT_FILE = "damaged file"

_RECORD_POSITION_SCHEMA = (
    StructType().add("record_no", "integer").add("end_offset", "long")
)
_DECODED_SCHEMA = (
    StructType([*_RECORD_POSITION_SCHEMA, *ITEM_SCHEMA])
    .add("problem", "string")
    .add("detail", "string")
)


def decode_chunks(files: DataFrame, layout: thrift.Layout = ITEM_LAYOUT) -> DataFrame:
    """Decode the listed files into one item per record, with its `record_no` and `end_offset` in decompressed bytes.

    Reading a file stops at the first corruption and emits one error row with `problem` set and no item data.
    """
    return parse_files(files, partial(_decode, layout=layout), _DECODED_SCHEMA)


def _decode(name: str, stream: BinaryIO, layout: thrift.Layout) -> Iterator[dict]:
    errors = []

    def read_valid_blocks() -> Iterator[bytes]:
        try:
            yield from read_decompressed_blocks(name, stream)
        except DECOMPRESSION_ERRORS as error:
            errors.append(error)

    try:
        for record_no, (item, end_offset) in enumerate(
            thrift.read_records(read_valid_blocks(), layout)
        ):
            yield item | {"record_no": record_no, "end_offset": end_offset}
    except thrift.ProtocolError as error:
        errors.append(error)
    if errors:
        yield {"problem": CORRUPT_FILE, "detail": str(errors[0])}


def summarise_records(items: DataFrame) -> DataFrame:
    """Summarise decoded items, replacing tagger output with the body's token and named entity counts."""
    tokens = sentence_tokens(F.flatten(F.array_compact(F.map_values("body.sentences"))))
    entities = F.filter(tokens, lambda token: token.entity_type.isin(ENTITY_TYPES))
    return items.select(
        "file_path",
        "record_no",
        "end_offset",
        "stream_id",
        "doc_id",
        "schost",
        "source",
        "stream_time.zulu_timestamp",
        F.col("body.clean_visible").alias("body_text"),
        title_content()["clean_visible"].alias("title_text"),
        F.size(tokens).cast("long").alias("n_tokens"),
        F.size(entities).cast("long").alias("n_entities"),
    )
