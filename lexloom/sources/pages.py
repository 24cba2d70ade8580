"""Extract text from crawled HTML pages and label it by index field."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions import markup
from lexloom.functions.arrays import unnest
from lexloom.functions.display import text_prefix
from lexloom.functions.tokens import lower_case
from lexloom.operators.analysis import (
    Analyzer,
    field_mask,
    text_span,
    token_run,
    with_token_runs,
)


@dataclass(frozen=True)
class PageLayout:
    """Configuration of the HTML tags that map to each field and the tags to skip, all in lowercase.

    A field with no tags receives all remaining text. Text in `exact` tags, such as identifiers, is
    not split into words; only `tokenize_nested` supports this option.
    """

    fields: Mapping[str, Collection[str]]
    skip: Collection[str] = ()
    exact: Collection[str] = ()

    @property
    def field_tags(self) -> list[str]:
        return [tag for tags in self.fields.values() for tag in tags]


DEFAULT_PAGE_LAYOUT = PageLayout(
    {"TITLE": ["title"], "ELSE": []}, skip=["dochdr", "script", "style"]
)


def page_spans(html: Column, layout: PageLayout = DEFAULT_PAGE_LAYOUT) -> Column:
    """Extract a page's visible text as `text_span`s. Each element ends at the next closing tag with the same name."""
    stripped_html = markup.strip_elements(F.coalesce(html, F.lit("")), layout.skip)
    parts = markup.split_at_elements(stripped_html, layout.field_tags)

    def build_span(part: Column) -> Column:
        mask = field_mask([markup.leading_tag(part, layout.field_tags)], layout.fields)
        return text_span(markup.visible_text(part), mask)

    return F.filter(F.transform(parts, build_span), lambda span: span.mask != 0)


def extract_abstract(
    spans: Column, field: str, length: int, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> Column:
    """Return the first `length` characters of a field's text, with whitespace collapsed."""
    field_bit = 1 << list(layout.fields).index(field)
    return text_prefix(
        F.array_join(
            F.filter(spans, lambda span: span.mask.bitwiseAND(field_bit) != 0)["text"],
            " ",
        ),
        length,
    )


def tokenize_nested(
    pages: DataFrame, layout: PageLayout, analyzer: Analyzer
) -> DataFrame:
    """Tokenise `html`, assigning text to the innermost enclosing tag listed in `layout`.

    A field tag nested in a skipped tag is indexed, while a skipped tag nested in a field tag is not.
    """
    layout_tags = [*layout.field_tags, *layout.skip]
    parts = F.col("_parts")
    enclosing_tags = markup.innermost_open_tags(
        F.transform(parts, lambda part: markup.leading_tag(part, layout_tags))
    )

    def tokenize_part(part: Column, tag: Column) -> Column:
        mask = F.when(tag.isin(list(layout.skip)), 0).otherwise(
            field_mask([tag], layout.fields)
        )
        exact_tokens = F.transform(markup.extract_text_spans(part), lower_case)
        words = analyzer.tokens(markup.visible_text(part))
        tokens = (
            F.when(mask == 0, F.array())
            .when(tag.isin(list(layout.exact)), exact_tokens)
            .otherwise(words)
        )
        return token_run(tokens, mask)

    split_pages = pages.withColumn(
        "_parts", markup.split_at_tags(F.coalesce("html", F.lit("")), layout_tags)
    )
    return with_token_runs(
        split_pages, F.zip_with(parts, enclosing_tags, tokenize_part)
    ).drop("_parts")


def explode_tokens(
    tokenized: DataFrame, fields: Collection[str], *keep_cols: str
) -> DataFrame:
    """Explode tokenised documents into one row per token and matching field, with `ord`, `token` and `field_name`."""
    pairs = unnest(tokenized, F.arrays_zip("tokens", "field_masks"), "pair", *keep_cols)
    field_names = [
        F.when(F.col("pair.field_masks").bitwiseAND(1 << i) != 0, name)
        for i, name in enumerate(fields)
    ]
    exploded = pairs.select(
        *keep_cols,
        "ord",
        F.col("pair.tokens").alias("token"),
        F.explode(F.array(*field_names)).alias("field_name")
    )
    return exploded.filter(F.col("field_name").isNotNull())
