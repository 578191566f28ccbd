"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and is written out, so
that a run survives lost executors and every stage reads a plain table:

1. quality_rules drops documents that fail fixed rules or are odd for their language and source;
2. line_dedup removes lines that repeat an earlier line of any document;
3. similarity_join keeps one document of each group of near copies;
4. decontamination drops documents with too much benchmark text;
5. packing places what is left into training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patchlake.llm import best_fit_packing, decontamination, line_dedup, quality_rules, similarity_join
from patchlake.llm.staging import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return similarity_join.keep_first(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return best_fit_packing.pack(best_fit_packing.cut_documents(docs, tokenizer, end_id=0))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("similarity_join", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
