"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from patchlake.plans import queries as q


def _rows(df):
    cols = [F.to_json(F.struct(c)).alias(c) if "array" in t else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", ["flatten_records", "commit_links", "patch_hunks", "word_length_ratio_corpus"])
def test_same_result_for_any_partition_count(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(getattr(q, name)(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(getattr(q, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
