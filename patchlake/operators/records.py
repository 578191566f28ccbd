"""Record files to the typed cve table.

Every operator here is narrow (one record in, rows of that record out) except
``flatten_records``, which keeps one row per cveId and therefore shuffles once
on cveId. Downstream link operators reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.functions import json_text

MALFORMED = "malformed"
NO_ID = "no_id"

# Top-level keys of containers.cna that have their own cve columns.
CORE_CNA_KEYS = ("title", "STATE", "descriptions", "references", "problemTypes", "impacts", "metrics")

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_records(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse record files once; ``keep`` lists further columns to carry along.

    Input ``(path, raw)``; only paths ending in '.json' are considered. Output:
    ``path, reject`` ('malformed', 'no_id' or null for a valid record),
    ``cveId``, ``commit_urls`` (every string "url" value containing 'commit',
    at any depth), and the parsed document ``doc`` (its metadata, and the cna
    fields as JSON text).
    """
    considered = files.filter(F.col("path").endswith(".json"))
    documents = F.from_json(F.concat(F.lit("["), "raw", F.lit("]")), schemas.RECORD_DOCUMENTS, _PARSE_OPTIONS)
    parsed = considered.select("path", "raw", documents.alias("documents"), *keep)
    only = F.get("documents", 0)
    # Each part is decoded on its own, so that an odd one leaves the other whole.
    doc = F.struct(
        F.from_json(only["cveMetadata"], schemas.METADATA, _PARSE_OPTIONS).alias("cveMetadata"),
        F.from_json(only["containers"], schemas.CONTAINERS, _PARSE_OPTIONS).alias("containers"),
    )
    one_object = (F.size("documents") == 1) & only.isNotNull() & json_text.looks_like_object(F.col("raw"))
    parsed = parsed.select("path", "raw", doc.alias("doc"), F.coalesce(one_object, F.lit(False)).alias("one_object"), *keep)
    malformed = ~F.col("one_object")
    cve_id = F.col("doc.cveMetadata.cveId")
    id_is_text = F.coalesce(F.schema_of_variant(cve_id) == "STRING", F.lit(False))
    reject = F.when(malformed, F.lit(MALFORMED)).when(~id_is_text, F.lit(NO_ID))
    return parsed.select(
        "path",
        reject.alias("reject"),
        F.when(reject.isNull(), F.variant_get(cve_id, "$", "string")).alias("cveId"),
        F.when(reject.isNull(), json_text.commit_urls(F.col("raw"))).alias("commit_urls"),
        F.col("doc"),
        F.col("raw"),
        *keep,
    )


def file_outcomes(parsed: DataFrame) -> DataFrame:
    """What became of each record file: ``(path, cveId, outcome)``.

    A file is rejected for a reason, has 'no_commit_url', is 'stored', or is
    'superseded' by the greater path of another file with the same record.
    """
    bears = F.col("reject").isNull() & (F.size("commit_urls") > 0)
    files = parsed.select("path", "cveId", "reject", bears.alias("bears"))
    greatest = F.max(F.when(F.col("bears"), F.col("path"))).over(Window.partitionBy("cveId"))
    kept = F.when(F.col("path") == greatest, "stored").otherwise("superseded")
    outcome = F.coalesce("reject", F.when(~F.col("bears"), F.lit("no_commit_url")), kept)
    return files.select("path", "cveId", outcome.alias("outcome"))


def record_rejects(parsed: DataFrame) -> DataFrame:
    """Files that cannot be read as records: ``(path, reason)``."""
    return parsed.filter(F.col("reject").isNotNull()).select("path", F.col("reject").alias("reason"))


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject").isNull())


def commit_bearing(parsed: DataFrame) -> DataFrame:
    """Valid records whose document cites at least one commit URL anywhere."""
    return valid_records(parsed).filter(F.size("commit_urls") > 0)


def _nonempty(arr: Column, value: Column) -> Column:
    """``value`` when ``arr`` has elements, else null (absent or empty lists)."""
    return F.when(F.size(arr) > 0, value)


def _text_list(field: Column, schema: str, key: str) -> Column:
    arr = F.from_json(field, schema)
    return _nonempty(arr, F.transform(arr, lambda e: e[key]))


def _cwe_ids(field: Column) -> Column:
    arr = F.from_json(field, schemas.PROBLEM_TYPES)
    ids = F.filter(
        F.flatten(F.transform(arr, lambda p: F.coalesce(F.transform(p["descriptions"], lambda d: d["cweId"]), F.array().cast("array<string>")))),
        lambda x: x.isNotNull(),
    )
    return _nonempty(arr, F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit("unknown"))))


def _capec_ids(field: Column) -> Column:
    # A lone object decodes as a one-entry list.
    arr = F.from_json(field, schemas.IMPACTS)
    return _nonempty(arr, F.filter(F.transform(arr, lambda e: e["capecId"]), lambda x: x.isNotNull()))


def record_columns(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cve columns of each parsed record, plus ``path``, the raw metrics text and the columns of ``keep``."""
    cna = "doc.containers.cna"

    def meta_text(name: str) -> Column:
        return F.try_variant_get(F.col(f"doc.cveMetadata.{name}"), "$", "string")

    return records.select(
        "path",
        "cveId",
        meta_text("state").alias("state"),
        meta_text("assignerShortName").alias("assignerShortName"),
        json_text.iso_utc_timestamp(meta_text("datePublished")).alias("datePublished"),
        json_text.iso_utc_timestamp(meta_text("dateUpdated")).alias("dateUpdated"),
        F.col(f"{cna}.title").alias("meta_title"),
        F.col(f"{cna}.STATE").alias("meta_state"),
        _text_list(F.col(f"{cna}.descriptions"), schemas.DESCRIPTIONS, "value").alias("descriptions"),
        _text_list(F.col(f"{cna}.references"), schemas.REFERENCES, "url").alias("references"),
        _cwe_ids(F.col(f"{cna}.problemTypes")).alias("problemTypes"),
        _capec_ids(F.col(f"{cna}.impacts")).alias("impacts"),
        F.col(f"{cna}.metrics").alias("metrics_text"),
        *keep,
    )


def keep_greatest_path(rows: DataFrame, key: str = "cveId") -> DataFrame:
    """One row per key: the one from the greatest path. Shuffles once on the key."""
    w = Window.partitionBy(key).orderBy(F.col("path").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def flatten_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cve table: one typed row per commit-bearing record.

    ``keep`` lists extra columns to carry along (for example ``path`` or
    ``metrics_text``) for operators that need them.
    """
    rows = keep_greatest_path(record_columns(commit_bearing(parsed)))
    return rows.select(*schemas.CVE_COLUMNS, *keep)


def metric_entries(metrics_text: Column) -> Column:
    """array<struct<pos, name, value>> of one record's metrics.

    Entry ``pos`` of the metrics list gives, for each key whose value is an
    object, one element per field named ``<key>_<field>``; any other key gives
    one element named by the key. Values are text: strings as they are,
    numbers as written, objects and arrays as JSON text.
    """
    entries = F.from_json(metrics_text, schemas.METRICS)

    def per_key(kv: Column, pos: Column) -> Column:
        inner = F.from_json(kv["value"], "map<string,string>")
        is_object = kv["value"].startswith("{") & inner.isNotNull()
        nested = F.transform(
            F.map_entries(inner),
            lambda f: F.struct(pos.alias("pos"), F.concat(kv["key"], F.lit("_"), f["key"]).alias("name"), f["value"].alias("value")),
        )
        plain = F.array(F.struct(pos.alias("pos"), kv["key"].alias("name"), kv["value"].alias("value")))
        return F.when(is_object, nested).otherwise(plain)

    per_entry = F.transform(
        entries,
        lambda m, pos: F.flatten(F.coalesce(F.transform(F.map_entries(m), lambda kv: per_key(kv, pos)), F.array())),
    )
    return F.flatten(F.coalesce(per_entry, F.array()))


def record_metrics(cve_with_metrics: DataFrame) -> DataFrame:
    """Long metric rows ``(cveId, pos, name, value)``; needs column ``metrics_text``."""
    return cve_with_metrics.select("cveId", F.explode(metric_entries(F.col("metrics_text"))).alias("m")).select(
        "cveId", F.col("m.pos").alias("pos"), F.col("m.name").alias("name"), F.col("m.value").alias("value")
    )


WIDE_METRIC_NAMES = (
    "cvssV3_1_baseScore",
    "cvssV3_1_baseSeverity",
    "cvssV3_0_baseScore",
    "cvssV4_0_baseScore",
    "cvssV2_0_baseScore",
    "format",
)


def wide_metrics(cve_with_metrics: DataFrame, names=WIDE_METRIC_NAMES) -> DataFrame:
    """One row per record with one column per metric name.

    Each column holds the value of the first occurrence (smallest pos) of that
    name. Computed per record from its metric list, so it needs no shuffle.
    Names ending in 'Score' are doubles (null when not a number).
    """
    entries = metric_entries(F.col("metrics_text"))
    cols = [F.col("cveId")]
    for name in names:
        first = F.get(F.filter(entries, lambda e: e["name"] == F.lit(name)), 0)["value"]
        if name.endswith("Score"):
            first = first.try_cast("double")
        cols.append(first.alias(name))
    return cve_with_metrics.select(*cols)


def widen_stored_metrics(cve: DataFrame, metrics: DataFrame, names=WIDE_METRIC_NAMES) -> DataFrame:
    """The columns of ``wide_metrics`` from stored rows ``(cveId, pos, name, value)``, one row per cve row."""
    first = {n: F.min(F.when(F.col("name") == n, F.struct("pos", "value")))["value"] for n in names}
    columns = [(v.try_cast("double") if n.endswith("Score") else v).alias(n) for n, v in first.items()]
    found = metrics.filter(F.col("name").isin(*names)).groupBy("cveId").agg(*columns)
    return cve.select("cveId").join(found, "cveId", "left")


def record_extras(parsed: DataFrame) -> DataFrame:
    """Top-level cna keys outside the core columns as ``(cveId, field, value)`` JSON text.

    Over the records of the cve table (the greatest path per cveId). Keys
    compare case-sensitively and names containing 'x_legacy' are left out. The
    extra fields are cut out of the document before the per-cveId shuffle, so
    the raw text never crosses it.
    """
    cna = F.from_json(F.col("raw"), schemas.CNA_FIELDS)["containers"]["cna"]
    extra = F.map_filter(cna, lambda k, v: ~k.isin(*CORE_CNA_KEYS) & ~k.contains("x_legacy"))
    rows = commit_bearing(parsed).select(
        "path", "cveId", F.transform_values(extra, lambda k, v: F.to_json(v)).alias("extra")
    )
    return keep_greatest_path(rows).select("cveId", F.explode("extra").alias("field", "value"))


def assigner_name(parsed: DataFrame) -> DataFrame:
    """Valid records with their assigner (null when missing or not a string) and qualification."""
    name = F.col("doc.cveMetadata.assignerShortName")
    is_text = F.coalesce(F.schema_of_variant(name) == "STRING", F.lit(False))
    return valid_records(parsed).select(
        "path",
        "cveId",
        F.when(is_text, F.variant_get(name, "$", "string")).alias("assigner"),
        (F.size("commit_urls") > 0).alias("qualifying"),
    )
