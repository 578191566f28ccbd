"""The corpus operators applied to whole tables: functions of (spark, data_dir).

``data_dir`` holds documents, pages, benchmark, labels and embeddings as
``<table>.parquet``. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlake.llm import (
    balanced_packing,
    best_fit_packing,
    decontamination,
    host_reputation,
    importance_resampling,
    line_dedup,
    phrase_mining,
    quality_rules,
    similarity_join,
    token_files,
    web_archive,
    whitening,
)
from patchlake.llm.staging import stage
from patchlake.plans.workspace import run_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie after writing all to binary files, with a checksum."""
    folder = run_dir(spark, "token-files")
    manifest = token_files.write_tokens(_read(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(manifest, folder)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it comes from."""
    docs = _read(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    found = decontamination.find_contamination(docs, _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether it passes the fixed and the adaptive rules."""
    judged = quality_rules.judge(_read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *(f"counts.{c}" for c in counts), "base_failed", "kept")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url passes the rules or, without one, its host's reputation."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    outcomes = host_reputation.page_outcomes(pages, _read(spark, data_dir, "labels"))
    return host_reputation.judge(pages, outcomes).drop("url")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that repeat an earlier line of any document, up to one changed word."""
    return line_dedup.repeated_lines(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every document or piece of one."""
    pieces = best_fit_packing.cut_documents(_read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    return best_fit_packing.pack(pieces)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to read like those labelled as good and not toxic."""
    good = _read(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return importance_resampling.resample(_read(spark, data_dir, "documents"), good)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each belongs to, for three-word shingles and a similarity of 0.9."""
    return similarity_join.link(_read(spark, data_dir, "documents"), shingle=3, percent=90)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an archive of all pages holds of each, after writing it and reading it back."""
    folder = run_dir(spark, "archive")
    files = web_archive.write_archive(web_archive.mark_repeats(_read(spark, data_dir, "pages")), folder)
    read = web_archive.read_archive(files, folder, payload=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every piece, with sequences of about equal cost."""
    packed = balanced_packing.pack(_read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together more often than apart, the strongest 2,000."""
    counts = phrase_mining.count_phrases(_read(spark, data_dir, "documents"))
    top = phrase_mining.top_phrases(phrase_mining.score_phrases(counts))
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    vectors = _read(spark, data_dir, "embeddings")
    fitted = whitening.fit(vectors)
    white = stage(whitening.whiten(vectors, fitted), "whitened")
    error = whitening.identity_error(white, len(fitted.variances) if fitted else 0)
    shares = [v / fitted.total for v in fitted.variances.tolist()] if fitted else []
    rows = white.crossJoin(F.broadcast(error))  # one row
    return rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"), "identity_error").select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"),
        "identity_error",
    )
