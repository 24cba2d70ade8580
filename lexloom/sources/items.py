"""Schemas and transformations for stream items: fetched pages whose title and body are annotated by entity taggers."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lexloom.functions.arrays import or_empty
from lexloom.functions.names import parse_utc_timestamp
from lexloom.functions.tokens import Tokenizer, lower_case, word_tokens
from lexloom.operators.analysis import field_mask
from lexloom.operators.bloom import BloomFilter

_TOKEN_SCHEMA = (
    StructType()
    .add("token", "string")
    .add("lemma", "string")
    .add("entity_type", "string")
)
_SENTENCES_SCHEMA = ArrayType(StructType().add("tokens", ArrayType(_TOKEN_SCHEMA)))
_CONTENT_SCHEMA = (
    StructType()
    .add("clean_visible", "string")
    .add("sentences", MapType(StringType(), _SENTENCES_SCHEMA))
)

ITEM_SCHEMA = (
    StructType()
    .add("stream_id", "string")
    .add("doc_id", "string")
    .add("schost", "string")
    .add("source", "string")
    .add("stream_time", StructType().add("zulu_timestamp", "string"))
    .add("body", _CONTENT_SCHEMA)
    .add("other_content", MapType(StringType(), _CONTENT_SCHEMA))
)
DELIVERED_ITEM_SCHEMA = StructType([StructField("item_no", LongType()), *ITEM_SCHEMA])

# Supported taggers in priority order, mapped to their entity label prefixes.
TAGGERS = {"serif": "Serif_", "lingpipecounter": "Lingpipe_"}
ENTITY_TYPES = ["PER", "ORG", "LOC", "MISC"]
ENTITY_LABELS = [
    prefix + entity_type for prefix in TAGGERS.values() for entity_type in ENTITY_TYPES
]

# Two alternative ways to map sections and entity labels to index fields.
FIELD_PER_LABEL = {
    label: [label] for label in ("title", "body", "lemma", *ENTITY_LABELS)
}
TITLE_AND_REST = {"TITLE": ["title"], "ELSE": []}

# Metadata key -> (source column, width in characters).
_META_FIELDS = {
    "stream_id": ("stream_id", 320),
    "docno": ("doc_id", 200),
    "url": ("schost", 500),
    "doc_type": ("source", 140),
    "time_text": ("stream_time.zulu_timestamp", 50),
}
META_WIDTHS = {key: width for key, (_, width) in _META_FIELDS.items()}

NO_DOC_ID = "no doc_id"
SENTENCE_END = "."


def item_rejection_reason() -> Column:
    """Return the reason an item cannot be converted to a document, or null if it is valid."""
    return (
        F.when(F.col("doc_id").isNull(), NO_DOC_ID)
        .when(F.col("body").isNull(), "no body")
        .when(F.coalesce("body.clean_visible", F.lit("")) == "", "no text")
    )


def usable(items: DataFrame) -> DataFrame:
    """Filter to valid items, using a predicate that does not need to read the tagger output."""
    return items.filter(
        F.col("doc_id").isNotNull() & (F.col("body.clean_visible") != "")
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate items by `item_no`. Redelivered items are exact copies.

    Duplicate keys are found by scanning only that column, and only potential duplicates are shuffled.
    """
    duplicate_filter = BloomFilter(
        items.groupBy("item_no").count().filter(F.col("count") > 1), ["item_no"]
    )
    unique_items, duplicate_candidates = duplicate_filter.split(items)
    return unique_items.unionByName(duplicate_candidates.dropDuplicates(["item_no"]))


def item_meta() -> dict[str, Column]:
    """Map each metadata key to its unmodified source column."""
    return {key: F.col(source_col) for key, (source_col, _) in _META_FIELDS.items()}


def title_content() -> Column:
    """Return an item's title struct, including tagger output, or null if it has no title."""
    return F.try_element_at("other_content", F.lit("title"))


def drop_tagger_output(items: DataFrame) -> DataFrame:
    """Drop the tagger output, which accounts for most of an item's size, and keep the text."""
    other_content = F.transform_values(
        "other_content", lambda _, content: content.dropFields("sentences")
    )
    return items.withColumns(
        {"body": F.col("body").dropFields("sentences"), "other_content": other_content}
    )


def flatten_items(items: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten valid items into `keep_cols`, metadata, the parsed `fetched_at`, `title`, `text` and its length `n_chars`."""
    return usable(items).select(
        *keep_cols,
        *(value.alias(key) for key, value in item_meta().items()),
        parse_utc_timestamp(F.col("stream_time.zulu_timestamp")).alias("fetched_at"),
        title_content()["clean_visible"].alias("title"),
        F.col("body.clean_visible").alias("text"),
        F.length("body.clean_visible").cast("long").alias("n_chars"),
    )


def sentence_tokens(sentences: Column) -> Column:
    """Flatten sentences into an ordered array of tokens, skipping nulls at every level."""
    return or_empty(F.array_compact(F.flatten(F.array_compact(sentences["tokens"]))))


def surface_forms(content: Column, tagger: str) -> Column:
    """Return the lowercased surface forms of a tagger's non-empty tokens."""
    tokens = sentence_tokens(F.try_element_at(content["sentences"], F.lit(tagger)))[
        "token"
    ]
    return F.transform(F.filter(tokens, lambda token: token != ""), lower_case)


def sentence_words(tokenizer: Tokenizer) -> Column:
    """Tokenise an item's title and body, appending `SENTENCE_END` to each sentence.

    Each section uses the sentences of the first tagger that produced a non-empty token. If none did, its
    visible text is split on full stops, exclamation marks and question marks followed by whitespace.
    """

    def extract_sentences(content: Column) -> Column:
        candidates = []
        for tagger in TAGGERS:
            tagged = F.try_element_at(content["sentences"], F.lit(tagger))
            texts = F.transform(
                tagged, lambda sentence: F.array_join(sentence["tokens"]["token"], " ")
            )
            candidates.append(
                F.when(
                    F.exists(sentence_tokens(tagged), lambda x: x.token != ""), texts
                )
            )
        return or_empty(
            F.coalesce(*candidates, F.split(content["clean_visible"], r"[.!?]\s"))
        )

    all_sentences = F.concat(
        extract_sentences(title_content()), extract_sentences(F.col("body"))
    )
    return F.flatten(
        F.transform(
            all_sentences,
            lambda sentence: F.array_append(tokenizer(sentence), SENTENCE_END),
        )
    )


def annotated_tokens() -> Column:
    """Return an item's title tokens followed by its body tokens, as an array of (`token`, `section`, `entity`) structs.

    Each tagged token emits its lemma followed by its surface form. Text annotated by two taggers
    appears twice, but only the first tagger's surface forms are assigned to the section.
    """
    title_tokens = F.when(
        title_content()["clean_visible"] != "",
        _section_tokens(title_content(), "title"),
    )
    return F.concat(or_empty(title_tokens), _section_tokens(F.col("body"), "body"))


def _token_struct(
    token: Column, section: Column | str, entity: Column | None = None
) -> Column:
    return F.struct(
        token.alias("token"),
        F.lit(section).alias("section"),
        F.lit(entity).cast("string").alias("entity"),
    )


def _section_tokens(content: Column, section: str) -> Column:
    token_arrays, is_untagged = [], F.lit(True)
    for tagger, prefix in TAGGERS.items():
        sentences = F.try_element_at(content["sentences"], F.lit(tagger))
        token_arrays.append(
            _tagger_tokens(sentences, F.when(is_untagged, section), prefix)
        )
        is_untagged &= sentences.isNull()
    fallback_tokens = F.transform(
        word_tokens(content["clean_visible"]),
        lambda token: _token_struct(token, section),
    )
    return F.when(is_untagged, fallback_tokens).otherwise(F.concat(*token_arrays))


def _tagger_tokens(sentences: Column, section: Column, prefix: str) -> Column:
    def expand_token(tagged: Column) -> Column:
        lemma = F.when(
            (F.length(tagged.lemma) > 1) | (tagged.lemma == "i"),
            lower_case(tagged.lemma),
        )
        entity = F.when(
            tagged.entity_type.isin(ENTITY_TYPES),
            F.concat(F.lit(prefix), tagged.entity_type),
        )
        return F.array(
            _token_struct(lemma, "lemma"),
            _token_struct(lower_case(tagged.token), section, entity),
        )

    return F.filter(
        F.flatten(F.transform(sentence_tokens(sentences), expand_token)),
        lambda x: x.token != "",
    )


def tokenize_items(
    items: DataFrame, fields: Mapping[str, Collection[str]]
) -> DataFrame:
    """Replace item content with `tokens`, `field_masks` and metadata columns. The item's doc_id becomes `docno`."""
    labelled = F.col("_labelled")
    masks = F.transform(labelled, lambda x: field_mask([x.section, x.entity], fields))
    return (
        items.withColumns(item_meta() | {"_labelled": annotated_tokens()})
        .withColumns({"tokens": labelled.token, "field_masks": masks})
        .drop(
            "_labelled",
            *(name for name in ITEM_SCHEMA.names if name not in _META_FIELDS),
        )
    )
