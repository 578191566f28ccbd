"""Statistics helpers: top-k, exact and approximate quantile fences, histograms.

One-row statistics (quantiles, min/max, fits) are computed by a global
aggregation and attached to the rows with ``attach``: a global aggregation has
exactly one row, so broadcasting it is bounded whatever the data size, and it
is computed once per plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row (a broadcast of one row)."""
    return df.join(F.broadcast(one_row), how="inner")


def top_k(counts: DataFrame, key: str, value: str, k: int = 10, nulls_first: bool = True) -> DataFrame:
    """The k rows with the largest ``value``, ties by ``key`` ascending (a TakeOrderedAndProject)."""
    key_order = F.col(key).asc_nulls_first() if nulls_first else F.col(key).asc_nulls_last()
    return counts.orderBy(F.col(value).desc(), key_order).limit(k)


def with_share(top: DataFrame, value: str, name: str = "percent") -> DataFrame:
    """Adds 100 * value / sum(value) over the rows of an already limited top-k.

    The window has no partition key on purpose: it only ever sees the k rows.
    """
    return top.withColumn(name, F.col(value) * F.lit(100.0) / F.sum(value).over(Window.partitionBy()))


def quantile_row(df: DataFrame, column: str, probs: dict[str, float], approx: bool = False) -> DataFrame:
    """One row with one column per named quantile of ``column``.

    Exact quantiles interpolate linearly between neighbours (position
    q * (n - 1)); they keep a map of distinct values, which is small for
    integer lengths and counts. Approximate ones return data values whose rank
    is within n / 10000 of the exact position.
    """
    arr = F.array(*[F.lit(p) for p in probs.values()])
    agg = F.percentile_approx(F.col(column), arr, 10000) if approx else F.percentile(F.col(column), arr)
    q = df.agg(agg.cast("array<double>").alias("_q"))
    return q.select(*[F.get("_q", i).alias(n) for i, n in enumerate(probs)])


def iqr_inliers(df: DataFrame, column: str, approx: bool = False) -> DataFrame:
    """Rows with Q1 - 1.5 IQR <= column <= Q3 + 1.5 IQR, bounds included."""
    q = quantile_row(df, column, {"_q1": 0.25, "_q3": 0.75}, approx)
    iqr = F.col("_q3") - F.col("_q1")
    lo, hi = F.col("_q1") - F.lit(1.5) * iqr, F.col("_q3") + F.lit(1.5) * iqr
    return attach(df, q).filter(F.col(column).between(lo, hi)).select(*df.columns)


def equal_width_histogram(df: DataFrame, column: str, bins: int, count_name: str) -> DataFrame:
    """Equal-width histogram from min to max, empty bins included.

    A value goes to bin floor((v - lo) * bins / (hi - lo)), hi to the last bin.
    If lo == hi there is one bin, 0. With no rows there are no bins.
    """
    spark = df.sparkSession
    lo_hi = df.agg(F.min(column).cast("long").alias("_lo"), F.max(column).cast("long").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    v = F.col(column).cast("long")
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.lit(bins - 1), F.floor((v - lo) * bins / (hi - lo)))).cast("int")
    counts = attach(df.select(column), lo_hi).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = attach(spark.range(bins).select(F.col("id").cast("int").alias("bin")), lo_hi).filter(
        lo.isNotNull() & ((F.col("bin") == 0) | (hi != lo))
    )
    width = (hi - lo).cast("double") / F.lit(float(bins))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo.cast("double") + F.col("bin") * width).alias("lower"),
        (lo.cast("double") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )


def least_squares(df: DataFrame, y: str, x: str, prefix: str = "") -> DataFrame:
    """One row: ``<prefix>slope`` and ``<prefix>intercept`` of y on x; null below two points."""
    return df.agg(
        F.regr_slope(F.col(y), F.col(x)).alias(f"{prefix}slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias(f"{prefix}intercept"),
    )
