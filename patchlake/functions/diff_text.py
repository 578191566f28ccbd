"""Expressions that cut git diff text into files, hunks and lines.

Lines end at line feeds only (``(?d)``), so a lone carriage return never
starts a line. A file section starts at a line beginning ``diff --git `` and a
hunk at a line ``@@ -a[,b] +c[,d] @@rest``. Body lines always carry a marker
('+', '-', ' ' or '\\'), so they can never look like either boundary; that is
why the split never uses ``--- `` (a removed SQL comment looks the same).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_START = r"(?dm)^(?=diff --git )"
HUNK_HEADER = r"@@ -\d+(?:,\d+)? \+\d+(?:,\d+)? @@"
HUNK_START = r"(?dm)^(?=" + HUNK_HEADER + ")"
HUNK_FIELDS = r"(?s)^@@ -(\d+)(?:,(\d+))? \+(\d+)(?:,(\d+))? @@(.*)$"
SUBJECT = r"(?dm)^Subject: ([^\n]+)"


def sections(diff: Column) -> Column:
    """The file sections of a diff; text before the first section is ignored."""
    return F.filter(F.split(diff, SECTION_START, -1), lambda s: s.startswith("diff --git "))


def has_section(diff: Column) -> Column:
    return diff.rlike(r"(?dm)^diff --git ")


def section_parts(section: Column) -> Column:
    """[header, hunk, hunk, ...]: the text before the first hunk, then each hunk."""
    return F.split(section, HUNK_START, -1)


def _first_line_value(header: Column, prefix: str) -> Column:
    pattern = r"(?dm)^" + prefix + r"([^\n]*)"
    return F.when(header.rlike(pattern), F.regexp_extract(header, pattern, 1))


def file_paths(header: Column) -> Column:
    """struct(source_file, target_file, file, is_binary_file) from a section header.

    source/target come from the '--- '/'+++ ' lines, else from 'rename from'/'rename to'
    with 'a/'/'b/' prefixes, else from the two halves of the 'diff --git' line.
    """
    git_line = F.regexp_extract(header, r"(?d)^diff --git ([^\n]*)", 1)
    n = F.length(git_line)
    half = F.floor((n - 1) / 2).cast("int")
    split_at_b = F.locate(" b/", git_line)
    halves_src = F.when((n % 2) == 1, F.substring(git_line, 1, half)).when(
        split_at_b > 0, F.substring(git_line, 1, split_at_b - 1)
    )
    halves_tgt = F.when((n % 2) == 1, F.substring(git_line, half + 2, n)).when(
        split_at_b > 0, F.substring(git_line, split_at_b + 1, n)
    )
    rename_from = _first_line_value(header, "rename from ")
    rename_to = _first_line_value(header, "rename to ")
    source = F.coalesce(_first_line_value(header, "--- "), F.concat(F.lit("a/"), rename_from), halves_src)
    target = F.coalesce(_first_line_value(header, r"\+\+\+ "), F.concat(F.lit("b/"), rename_to), halves_tgt)
    renames = rename_from.isNotNull() | rename_to.isNotNull()
    strip_b = F.when(target.startswith("b/"), F.substring(target, F.lit(3), F.length(target))).otherwise(target)
    strip_a = F.when(source.startswith("a/"), F.substring(source, F.lit(3), F.length(source))).otherwise(source)
    path = F.when((source == "/dev/null") | renames, strip_b).otherwise(strip_a)
    binary = header.rlike(r"(?dm)^(Binary files |GIT binary patch)")
    return F.struct(
        source.alias("source_file"),
        target.alias("target_file"),
        path.alias("file"),
        binary.alias("is_binary_file"),
    )


# Body-line patterns, applied to the body text of one hunk at once (UNIX lines,
# multiline anchors; '^' never matches after the final line feed).
ADDED = r"(?dm)^\+([^\n]*\n?)"
REMOVED = r"(?dm)^-([^\n]*\n?)"
# Lines that are neither context ('  ', a line holding only a line break) nor
# the given marker: they are cut before joining a side's code.
NOT_BEFORE = r"(?dm)^(?![ \-]|\r?\n)[^\n]*\n?"
NOT_AFTER = r"(?dm)^(?![ +]|\r?\n)[^\n]*\n?"
BEFORE_LINE = r"(?dm)^(?:[ \-]|\r?\n)"
AFTER_LINE = r"(?dm)^(?:[ +]|\r?\n)"
MARKER_BEFORE = r"(?dm)^[ \-]"
MARKER_AFTER = r"(?dm)^[ +]"


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def _line_count(text: Column) -> Column:
    """Lines of a text, the last one possibly without a line feed."""
    feeds = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return feeds + F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)


def hunk_fields(hunk: Column) -> Column:
    """All per-hunk columns of the hunk table from the hunk text.

    The body is handled as one text with line-anchored patterns, so the work
    per hunk is a fixed number of regular-expression passes, not a loop over
    its lines. Context lines are ' ' lines and lines holding only a line break
    (their text is the break); '\\' markers belong to neither side but count
    in ``hunk_length``.
    """
    header = F.regexp_extract(hunk, r"^([^\n]*\n?)", 1)
    body = F.substring(hunk, F.length(header) + 1, F.length(hunk))

    def num(group: int) -> Column:
        return F.nullif(F.regexp_extract(header, HUNK_FIELDS, group), F.lit("")).try_cast("int")

    rest = F.regexp_extract(header, HUNK_FIELDS, 5)
    section_header = F.regexp_replace(F.regexp_replace(rest, r"^ ", ""), r"\n\z", "")
    code_before = F.regexp_replace(F.regexp_replace(body, NOT_BEFORE, ""), MARKER_BEFORE, "")
    code_after = F.regexp_replace(F.regexp_replace(body, NOT_AFTER, ""), MARKER_AFTER, "")
    return F.struct(
        num(1).alias("source_start"),
        F.coalesce(num(2), F.lit(1)).alias("source_length"),
        num(3).alias("target_start"),
        F.coalesce(num(4), F.lit(1)).alias("target_length"),
        section_header.alias("section_header"),
        _line_count(body).alias("hunk_length"),
        F.regexp_extract_all(body, F.lit(ADDED), 1).alias("added_lines"),
        F.regexp_extract_all(body, F.lit(REMOVED), 1).alias("removed_lines"),
        code_before.alias("code_before"),
        code_after.alias("code_after"),
        _count(body, BEFORE_LINE).alias("before_count"),
        _count(body, AFTER_LINE).alias("after_count"),
    )


def subject(patch: Column) -> Column:
    """The first 'Subject: ' line of a mail-format patch, or 'unknown'."""
    found = F.regexp_extract(patch, SUBJECT, 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit("unknown"))


def mail_time(patch: Column) -> Column:
    """When a mail-format patch was made, from its first line starting 'Date: '; null if that holds no valid date.

    The form is 'Sun, 3 Sep 2023 19:35:13 +0200'; the weekday is ignored.
    """
    line = F.regexp_extract(patch, r"(?md)^Date: (.*)$", 1)
    form = r"^[A-Za-z]{3}, (\d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})\s*$"
    return F.try_to_timestamp(F.nullif(F.regexp_extract(line, form, 1), F.lit("")), F.lit("d MMM yyyy HH:mm:ss xx"))
