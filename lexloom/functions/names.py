"""Column expressions for docnos, URLs and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.tokens import lower_case

_MICROS_PER_HOUR = 3_600_000_000
_ZULU_TIME = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z\z"


def natural_sort_key(docno: Column) -> Column:
    """Build a string key that sorts docnos by segment, comparing all-digit segments numerically.

    Numbers are prefixed with their digit count, so they can be of any length.
    """

    def segment_key(segment: Column) -> Column:
        digits = F.regexp_replace(segment, "^0+", "")
        numeric_key = F.concat(
            F.lit("0"), F.lpad(F.length(digits).cast("string"), 10, "0"), digits
        )
        return F.when(segment.rlike(r"\D"), F.concat(F.lit("1"), segment)).otherwise(
            numeric_key
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(docno, F.lit(r"\w+"), 0), segment_key), " "
    )


def matches_site(url: Column, site: Column) -> Column:
    """Check whether the URL's host ends with `site`. Also true if no site is given or the port is malformed."""
    authority = F.regexp_extract(
        F.coalesce(url, F.lit("")), r"\A(?:[A-Za-z]+://)?([^/?#]*)", 1
    )
    host = F.substring_index(authority, ":", 1)
    return lower_case(host).endswith(
        lower_case(F.coalesce(site, F.lit("")))
    ) | authority.rlike(r":\d*+\D")


def in_scope(docno: Column, scopes: Column) -> Column:
    """Check whether the docno prefix before the first hyphen is in the comma-separated `scopes`; true if unset."""
    scope = lower_case(F.substring_index(F.coalesce(docno, F.lit("")), "-", 1))
    return F.when(
        scopes != "", F.array_contains(F.split(lower_case(scopes), ","), scope)
    ).otherwise(True)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp such as 2021-03-08T10:15:00.25Z; invalid dates and other formats return null."""
    return F.when(text.rlike(_ZULU_TIME), text.try_cast("timestamp_ltz"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the whole hours since 1970-01-01 UTC, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)), F.lit(_MICROS_PER_HOUR)
    )
