"""Lenient, regex-based parsing of crawled HTML.

Markup runs from '<' through the next '>', and an entity from '&' through the next ';', space or
'>'. Both stop early at another '<'. Every '<' therefore starts markup regardless of context, so
tags can be found without a full parser, even in malformed pages. Entities are dropped, not decoded.
"""

import re
from collections import Counter
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.tokens import lower_case

MARKUP_PATTERN = r"<!\[CDATA\[|<[^<>]*+>?|&[^; <>]*+[; >]?"
_NAME_END = r"(?![^\s<>])"


def _tag_names_pattern(tags: Collection[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, tags))}){_NAME_END}" if tags else "(?!)"


def _until_tag_pattern(tag_pattern: str) -> str:
    """Build a regex that matches up to the next '<' followed by `tag_pattern`, or to the end of the input."""
    return f"(?:[^<]++|<(?!{tag_pattern}))*+"


def _element_pattern(tags: Collection[str]) -> str:
    """Build a regex that matches an opening tag and everything before the next closing tag of the same name."""
    return f"<({_tag_names_pattern(tags)})" + _until_tag_pattern(rf"/\1{_NAME_END}")


def visible_text(html: Column) -> Column:
    """Replace all markup and entities with spaces."""
    return F.regexp_replace(html, MARKUP_PATTERN, " ")


def extract_text_spans(html: Column) -> Column:
    """Return the trimmed, non-blank text spans between markup and entities."""
    spans = F.transform(
        F.split(html, MARKUP_PATTERN),
        lambda text: F.btrim(text, F.lit(" \t\n\x0b\f\r")),
    )
    return F.array_remove(spans, "")


def strip_elements(html: Column, tags: Collection[str]) -> Column:
    """Remove the content of the given elements; an unclosed element extends to the end of the page."""
    return F.regexp_replace(html, f"(?i){_element_pattern(tags)}", "")


def split_at_elements(html: Column, tags: Collection[str]) -> Column:
    """Split the page into the given elements and the fragments between them."""
    return F.regexp_extract_all(
        html,
        F.lit(
            f"(?is){_element_pattern(tags)}|.{_until_tag_pattern(_tag_names_pattern(tags))}"
        ),
        0,
    )


def split_at_tags(html: Column, tags: Collection[str]) -> Column:
    """Split the page before every opening or closing tag named in `tags`."""
    return F.regexp_extract_all(
        html, F.lit(f"(?is).{_until_tag_pattern('/?' + _tag_names_pattern(tags))}"), 0
    )


def leading_tag(fragment: Column, tags: Collection[str]) -> Column:
    """Return the fragment's leading tag as lowercase 'name' or '/name' if it is in `tags`, else an empty string."""
    return lower_case(
        F.regexp_extract(fragment, rf"(?i)\A<(/?{_tag_names_pattern(tags)})", 1)
    )


def innermost_open_tags(tags: Column) -> Column:
    """Return the innermost open tag after each element of an array of `leading_tag` values."""

    def track_tags_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_track_open_tags(page) for page in pages.to_pylist()],
            pa.list_(pa.string()),
        )

    return F.arrow_udf(track_tags_batch, "array<string>")(tags)


def _track_open_tags(tags: list[str]) -> list[str | None]:
    """Return the innermost open tag after each tag.

    A closing tag pops the stack through its most recent opening tag. Unmatched closing tags are ignored.
    """
    stack = [None]
    open_count = Counter()
    innermost = []
    for tag in tags:
        if tag.startswith("/"):
            should_pop = open_count[tag[1:]] > 0
            while should_pop:
                open_count[stack[-1]] -= 1
                should_pop = stack.pop() != tag[1:]
        elif tag:
            stack.append(tag)
            open_count[tag] += 1
        innermost.append(stack[-1])
    return innermost
