"""Export helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Removes columns that are null in every row.

    One aggregation counts the non-null values of every column; only that
    one-row result (one number per column) is brought back to the Spark driver.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    keep = [c for c in df.columns if counts is not None and counts[c] > 0]
    return df.select(*keep)
