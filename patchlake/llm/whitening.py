"""Whiten embeddings: independent components of equal variance.

Vectors are scaled to whole numbers, so that their covariance can be exact. A
task shifts each dimension of a batch to start at zero and packs bit b of 64
rows into one word. The cross-product of two dimensions is then the number of
common bits of each pair of planes, times 2 to the sum of their places. One
more dimension that is always 1 gives the sums and the number of rows. What
the tasks return has one row for each pair of dimensions, however many vectors
there are. The covariance is centred as whole numbers before its eigenvectors
are taken.

Left out are vectors that are null or empty, that hold a null, an infinity, a
NaN or a number beyond ``LARGEST``, or that are of another length than most.
Repeated rows count as often as they occur. Components without variance are
left out, so vectors that are all equal have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A number c of a vector becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0**50
#: Variance of a component, as a share of all, that is only rounding.
NO_VARIANCE = 1e-13


class Components(NamedTuple):
    """What whitening needs: exact sums, and unit eigenvectors (a column each) by falling variance."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    total: float


def whole_numbers(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and vectors as integers, for each length of vector in a list column."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
    begins = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        vectors = values[begins[rows, None] + np.arange(length)]
        usable = (np.abs(vectors) <= LARGEST).all(axis=1)
        yield rows[usable], np.floor(SCALE * vectors[usable]).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of x[:, i] * x[:, j], as Python integers."""
    least = x.min(axis=0)
    shifted = x - least
    bits = max(int(shifted.max()).bit_length(), 1)
    n, dims = x.shape
    padded = np.zeros((-(-n // 64) * 64, dims), np.int64)
    padded[:n] = shifted
    planes = np.stack([np.packbits((padded >> b & 1).astype(bool), axis=0).T for b in range(bits)], axis=1)
    planes = np.ascontiguousarray(planes.reshape(dims * bits, -1)).view(np.uint64)
    common = np.zeros((dims * bits, dims * bits), np.int64)
    for i in range(len(planes)):
        common[i, i:] = common[i:, i] = np.bitwise_count(planes[i] & planes[i:]).sum(axis=1, dtype=np.int64)
    number = np.int64 if 2 * bits + n.bit_length() < 62 else object
    weights = np.array([1 << b for b in range(bits)], number)
    products = np.tensordot(common.reshape(dims, bits, dims, bits).astype(number) @ weights, weights, axes=(1, 0)).astype(object)
    least, sums = least.astype(object), shifted.astype(object).sum(axis=0)
    return products + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)


def scatter(vectors: DataFrame) -> DataFrame:
    """(dims, i, j, total): exact sums of products for each length of vector; dimension ``dims`` is always 1."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in whole_numbers(batch["embedding"]):
                if len(rows):
                    dims = x.shape[1]
                    products = cross_products(np.column_stack([x, np.ones(len(x), np.int64)]))
                    i, j = zip(*combinations_with_replacement(range(dims + 1), 2), strict=True)
                    total = pa.array([Decimal(int(t)) for t in products[i, j]], pa.decimal128(38, 0))
                    yield pa.RecordBatch.from_arrays([pa.array([dims] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), total], ["dims", "i", "j", "total"])

    partial = vectors.select("embedding").mapInArrow(multiply, "dims int, i int, j int, total decimal(38,0)")
    return partial.groupBy("dims", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


def fit(vectors: DataFrame, components: int = 8) -> Components | None:
    """The first components of all vectors; None without any vector."""
    sums = scatter(vectors).persist()
    try:
        most = sums.where("i = dims and j = dims").orderBy(F.desc("total"), F.desc("dims")).first()
        if most is None:
            return None
        rows = sums.where(F.col("dims") == most.dims).collect()  # one row for each two dimensions
    finally:
        sums.unpersist()
    products = np.zeros((most.dims + 1, most.dims + 1), object)
    for r in rows:
        products[r.i, r.j] = products[r.j, r.i] = int(r.total)
    n, total = products[-1, -1], products[-1, :-1]
    centred = n * products[:-1, :-1] - np.outer(total, total)
    covariance = (centred / (n * n)).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > NO_VARIANCE * max(np.trace(covariance), 1e-300)]
    return Components(n, total.tolist(), directions[:, order], variances[order], float(np.trace(covariance)))


def _deviations(x: np.ndarray, fitted: Components) -> np.ndarray:
    """n * x - sums, exactly."""
    fits = fitted.n * max(int(np.abs(x).max(initial=0)), 1) < 1 << 62
    number = np.int64 if fits else object
    return x.astype(number) * fitted.n - np.array(fitted.sums, number)


def whiten(vectors: DataFrame, fitted: Components | None) -> DataFrame:
    """(vec_id, deviation, whitened): for each vector its squared distance to the mean, times n squared, and its components."""
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches if fitted else ():
            for rows, x in whole_numbers(batch["embedding"]):
                if x.shape[1] != len(fitted.sums) or not len(rows):
                    continue
                away = _deviations(x, fitted)
                small = int(np.abs(away).max()) ** 2 * x.shape[1] < 1 << 63
                squares = (away if small else away.astype(object)) ** 2
                white = away.astype(np.float64) / fitted.n @ fitted.vectors / np.sqrt(fitted.variances)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"].take(pa.array(rows)),
                        pa.array([Decimal(int(s)) for s in squares.sum(axis=1)], pa.decimal128(38, 0)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> DataFrame:
    """One row: the largest distance of an entry of the whitened vectors' covariance from the identity."""
    entry = lambda i, j: F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
    entries = [entry(i, j) for i, j in combinations_with_replacement(range(components), 2)]
    return whitened.agg(F.array_max(F.array(*entries, F.lit(0.0))).alias("identity_error"))
