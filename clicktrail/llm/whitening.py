"""Whitening of embeddings: components without correlation and with a variance of one.

Equal vectors are grouped first, and each distinct vector carries the number of
its copies as its weight. All matrix work, and the whitening itself, is done on
distinct vectors only; the results are joined back to the rows. However many
copies a vector has, they cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import written

COMPONENTS = 8

#: A component whose variance is under this share of the largest one is rounding noise.
LEAST_SHARE = 1e-12


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector holds a number, and only finite numbers, as vec_id and an array of doubles."""
    values = F.col("embedding").cast("array<double>")
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))
    finite = F.forall("values", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return kept.where((F.size("values") > 0) & finite)


def whole_numbers(values: Column | str, scale: int = 1024, shift: int = 100_000) -> Column:
    """Each component as the whole number floor(scale * c) + shift."""
    return F.transform(values, lambda c: F.floor(c * scale) + F.lit(shift).cast("long"))


def _matrix(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    lists = batch.column(column)
    flat = pa.concat_arrays([c.flatten() for c in lists.chunks]) if isinstance(lists, pa.ChunkedArray) else lists.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(distinct: DataFrame, column: str, terms) -> np.ndarray:
    """``terms(matrix, weights)``, an array of doubles for each batch, summed over all rows.

    Tasks send their sums by place, so the driver gets one array whatever the number of tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(_matrix(batch, column), batch.column("weight").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    parts = distinct.select(column, "weight").mapInArrow(run, "place bigint, value double")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(rows.num_rows)
    out[rows.column("place").to_numpy()] = rows.column("value").to_numpy()
    return out


def covariance(distinct: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance, with divisor ``n``, of the rows of ``column`` counted ``weight`` times; centred before multiplying."""

    def products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * weights[:, None]).T @ centred

    return _summed(distinct, column, products).reshape(len(mean), len(mean)) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects vectors of whole numbers on their principal components, each scaled to a variance of one.

    Takes vec_id and ``x``, an array of longs without nulls; all must have the
    same length, else an error is raised. Repeated ids are rows of their own. A
    component without variance can't be scaled and is left out; so a table of
    equal vectors, or an empty one, has no result.

    Returns a row for each vector and component: vec_id, component (from 1, by
    falling variance), n (vectors), deviation (the squared distance of n * x from
    the sum of all vectors, exact, decimal(38,0)), whitened, explained (the
    component's share of the variance) and identity_error (the largest entry by
    which the covariance of the whitened vectors differs from the identity).
    """
    spark = vectors.sparkSession
    result = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    distinct = written(vectors.groupBy("x").agg(F.count("*").alias("weight")), "distinct-vectors")
    shape = distinct.agg(F.sum("weight").alias("n"), F.min(F.size("x")).alias("low"), F.max(F.size("x")).alias("high")).first()
    if not shape["n"]:
        return spark.createDataFrame([], result)
    n, size = shape["n"], shape["high"]
    if shape["low"] != size:
        raise ValueError(f"vectors have from {shape['low']} to {size} components")
    totals = distinct.agg(*[F.sum(F.col("x")[d] * F.col("weight")).alias(str(d)) for d in range(size)]).first()
    sums = [int(s) for s in totals]
    mean = np.array([s // n + s % n / n for s in sums])

    variances, axes = np.linalg.eigh(covariance(distinct, "x", mean, n))
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max() * LEAST_SHARE, 0)]
    if not len(order):
        return spark.createDataFrame([], result)
    scaled = axes[:, order] / np.sqrt(variances[order])
    explained = [float(e) for e in variances[order] / variances.sum()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, "x")
                far = (x.astype(object) * n - np.array(sums, dtype=object)) if _may_overflow(x, n) else x * n - np.array(sums)
                high = np.abs(far).max() if far.size else 0
                far = far.astype(object) if int(high) ** 2 * far.shape[1] >= 2**63 else far
                deviation = pa.array([str(d) for d in (far * far).sum(axis=1).tolist()], pa.string())
                points = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("weight"), deviation, points], ["x", "weight", "deviation", "whitened"])

    projected = distinct.mapInArrow(project, "x array<bigint>, weight bigint, deviation string, whitened array<double>")
    key = F.sha2(F.concat_ws(",", F.col("x").cast("array<string>")).cast("binary"), 256)
    points = projected.select(F.unhex(key).alias("key"), "weight", F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened")
    points = written(points, "whitened-vectors")

    centre = _summed(points, "whitened", lambda z, weights: weights @ z) / n
    error = float(np.abs(covariance(points, "whitened", centre, n) - np.eye(len(order))).max())
    own = vectors.select("vec_id", F.unhex(key).alias("key")).join(points.drop("weight"), "key")
    shares = F.array(*[F.lit(e) for e in explained])
    return own.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _may_overflow(x: np.ndarray, n: int) -> bool:
    return int(np.abs(x).max(initial=0)) * n >= 2**62
