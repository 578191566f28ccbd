"""Word splitting for the word statistics of hunks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than ASCII space, tab, line feed,
# carriage return, form feed and vertical tab (an explicit class, so the JVM and
# other engines agree on no-break spaces).
WORD = r"[^ \t\n\r\f\x0B]+"


def words(lines: Column) -> Column:
    """All words of an array of lines, in order. Lines are joined with a line feed
    so a line without a terminator never merges with the next one."""
    return F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(WORD), 0)


def word_lengths(lines: Column) -> Column:
    return F.transform(words(lines), lambda w: F.length(w))


def word_count(lines: Column) -> Column:
    return F.size(words(lines))
