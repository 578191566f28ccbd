"""Expressions over raw JSON record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key named exactly "url" with a string value. The key must follow '{' or ','
# so that text inside string values (where quotes are escaped) never matches.
# The value is captured with its quotes so it can be JSON-decoded afterwards.
URL_VALUE_PATTERN = r'[{,]\s*"url"\s*:\s*("(?:[^"\\]++|\\.)*+")'


def url_values(raw: Column) -> Column:
    """Every string value of a key named "url", at any depth, in document order.

    The captured literals are decoded as one JSON array, so escapes such as
    ``\\/`` or ``\\u00e9`` come back as the characters they stand for.
    """
    literals = F.regexp_extract_all(raw, F.lit(URL_VALUE_PATTERN), 1)
    return F.from_json(F.concat(F.lit("["), F.array_join(literals, ","), F.lit("]")), "array<string>")


def commit_urls(raw: Column) -> Column:
    """The "url" values that contain ``commit`` (case-sensitive), repeats kept."""
    return F.filter(url_values(raw), lambda u: u.contains("commit"))


def looks_like_object(raw: Column) -> Column:
    """True when the text starts with '{' and ends with '}' around JSON whitespace."""
    inner = F.trim(raw, F.lit(" \t\n\r"))
    return inner.startswith("{") & inner.endswith("}")


def iso_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp, reading text without a zone as UTC.

    Date-only text means midnight. Text that cannot be parsed gives null. The
    result does not depend on the session time zone.
    """
    has_zone = text.rlike(r"(Z|z|[+-]\d{2}(:?\d{2})?)$")
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    normalized = (
        # First, as the day of "2021-05-03" looks like a zone.
        F.when(date_only, F.concat(text, F.lit("T00:00:00Z")))
        .when(has_zone, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return normalized.try_cast("timestamp")
