"""Declared schemas of the inputs and of the JSON fields the record parser reads."""

from __future__ import annotations

from pyspark.sql import types as T

# Record mirror: one row per file.
RECORD_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("raw", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)

# Change feed of the mirror: later file versions in arrival order.
RECORD_CHANGES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("revision", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("change", T.StringType(), False),
        T.StructField("raw", T.StringType(), True),
    ]
)

# Downloaded text per cited commit URL.
LANDED_DIFFS = T.StructType(
    [
        T.StructField("url", T.StringType(), False),
        T.StructField("diff", T.StringType(), True),
        T.StructField("patch", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

LANGUAGE_MAP = T.StructType(
    [T.StructField("ext", T.StringType(), False), T.StructField("language", T.StringType(), False)]
)

# The parts of a record document the cve table is built from. Irregular
# fields are read as JSON text and decoded on their own, so one odd field
# (a lone object where a list is expected) never nulls the whole record.
_CNA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("descriptions", T.StringType()),
        T.StructField("references", T.StringType()),
        T.StructField("problemTypes", T.StringType()),
        T.StructField("impacts", T.StringType()),
        T.StructField("metrics", T.StringType()),
    ]
)
# A list, so that text which holds more than one document can be told apart.
RECORD_DOCUMENTS = "array<struct<cveMetadata: string, containers: string>>"
CONTAINERS = T.StructType([T.StructField("cna", _CNA)])
# Variants, so that types can be checked.
METADATA = "struct<cveId: variant, state: variant, assignerShortName: variant, datePublished: variant, dateUpdated: variant>"

# Decoders for the fields kept as text above.
DESCRIPTIONS = "array<struct<value:string>>"
REFERENCES = "array<struct<url:string>>"
PROBLEM_TYPES = "array<struct<descriptions:array<struct<cweId:string>>>>"
IMPACTS = "array<struct<capecId:string>>"
METRICS = "array<map<string,string>>"

# The top level of containers.cna with every value kept as a variant.
CNA_FIELDS = "struct<containers: struct<cna: map<string, variant>>>"

# Columns of the cve table, in order.
CVE_COLUMNS = [
    "cveId",
    "state",
    "assignerShortName",
    "datePublished",
    "dateUpdated",
    "meta_title",
    "meta_state",
    "descriptions",
    "references",
    "problemTypes",
    "impacts",
]
LINK_COLUMNS = ["cveId", "ref_pos", "references", "vcs", "repo", "hash"]
FILE_COLUMNS = [
    "url",
    "file_pos",
    "file_id",
    "source_file",
    "target_file",
    "file",
    "is_binary_file",
    "programming_language",
    "message",
]
HUNK_COLUMNS = [
    "file_id",
    "hunk_pos",
    "file",
    "programming_language",
    "source_start",
    "source_length",
    "target_start",
    "target_length",
    "section_header",
    "hunk",
    "hunk_length",
    "added_lines",
    "removed_lines",
    "code_before",
    "code_after",
]
