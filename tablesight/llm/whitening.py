"""Whitening of embeddings: principal components scaled to unit variance.

Covariances come from variances alone: the variance of the sum of two dimensions is that of both plus twice
their covariance. So only squares are added up, one sum per dimension and per pair of dimensions. Entries are
rounded down to whole steps first, which makes all sums exact, whatever the order or number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.common import written
from tablesight.sources.tables import read_table

STEPS = 64
#: Number of the step at zero.
ORIGIN = 1_000_000
COMPONENTS = 16
#: A component with a smaller share of the variance than this has none but rounding errors.
NO_VARIANCE = 1e-13
_LOW = 1 << 62
#: Vectors handled at once.
_BLOCK = 4_096


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(at, _BLOCK)
            yield part, part[column].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def exact(values: np.ndarray, times: int) -> np.ndarray:
    """The values as Python integers if ``times`` a square of the largest might not fit 64 bits."""
    most = int(np.abs(values).max(initial=0))
    return values if most * most * times < 1 << 62 else values.astype(object)


def step_sums(x: np.ndarray) -> list[int]:
    """Number of vectors and the sum of each dimension."""
    return [len(x), *exact(x, len(x)).sum(axis=0).tolist()]


def pair_squares(x: np.ndarray, centre: np.ndarray) -> list[int]:
    """Sums of the squares of x_i (i = j) and x_i + x_j (i < j), x less ``centre``, by i and then j."""
    x = np.ascontiguousarray(exact(x - centre, 4 * len(x)).T)
    out = []
    for i in range(len(x)):
        pairs = x[i:] + x[i]
        pairs[0] = x[i]
        out += (pairs * pairs).sum(axis=1).tolist()
    return out


def _added(fit: DataFrame, measure: Callable[[np.ndarray], list[int]]) -> list[int]:
    """Exact sums over all blocks of vectors of the whole numbers that ``measure`` gives for one block."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list[int] = []
        for _, x in _blocks(batches, "x"):
            found = measure(x)
            sums = [a + b for a, b in zip(sums or [0] * len(found), found, strict=True)]
        high = pa.array([v // _LOW for v in sums], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), high, pa.array([v % _LOW for v in sums], pa.decimal128(38, 0))], ["place", "high", "low"])

    parts = fit.mapInArrow(partial, "place int, high decimal(38,0), low decimal(38,0)").groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return [int(r.high) * _LOW + int(r.low) for r in parts.orderBy("place").collect()]


def covariances(n: int, rest: np.ndarray, squares: list[int]) -> np.ndarray:
    """Covariance matrix from :func:`pair_squares`, where ``rest`` are the sums of the values that were squared."""
    rest, d = rest.tolist(), len(rest)
    first = [i * d - i * (i - 1) // 2 for i in range(d)]
    own = [n * squares[first[i]] - rest[i] ** 2 for i in range(d)]
    out = np.zeros((d, d))
    for i in range(d):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, d):
            both = n * squares[first[i] + j - i] - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return out


def _steps(table: DataFrame, id_col: str, vector_col: str, steps: int, origin: int) -> DataFrame:
    """(id, x): the vectors in whole steps; those that can't be used are left out."""
    entries = F.col(vector_col).cast("array<double>")
    # beyond 2^61 steps a number would not fit a long; NaN counts as larger than any number
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c * steps) < float(1 << 61), F.lit(False)))
    return table.where(usable & (F.size(entries) > 0)).select(F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * steps) + origin).alias("x"))


def whiten(table: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = STEPS, origin: int = ORIGIN) -> DataFrame:
    """One row per usable vector: its coordinates along the leading principal components, each with unit variance.

    Columns: ``id_col``, ``whitened`` and ``explained`` (arrays by component, largest variance first; explained
    is the component's share of all variance), ``n`` (distinct vectors, each of which counts once in all sums),
    ``deviation`` (sum of the squares of n * x less the sum of x over the dimensions; null if that does not fit a long) and ``identity_error`` (how far the
    covariances of the whitened vectors are from the identity matrix, one value for all rows).

    Vectors that are null or empty or hold a null, NaN, infinity or number beyond 64 bits are left out, and so are those
    of another size than most (the larger of equally frequent ones). Coordinates along a component without variance are null. Repeated rows get a row each.
    """
    spark = table.sparkSession
    points = _steps(table, id_col, vector_col, steps, origin)
    fit = written(points.select("x").distinct(), "distinct-vectors")
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"id {table.schema[id_col].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if sizes is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    size = sizes["size"]
    fit, points = fit.where(F.size("x") == size), points.where(F.size("x") == size)

    n, *sums = _added(fit, step_sums)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])  # the whole number next to the mean
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)])
    v = covariances(n, rest, _added(fit, lambda x: pair_squares(x, centre)))
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = float(np.trace(v))
    varied = values > NO_VARIANCE * total
    scaled = vectors[:, varied] / np.sqrt(values[varied])
    explained = (values / total if total else np.zeros(len(values))).tolist()
    along = np.where(varied, np.cumsum(varied) - 1, -1).tolist()

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest / n) @ scaled

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((scaled.shape[1] + 1, scaled.shape[1]))
        for _, x in _blocks(batches, "x"):
            w = project(x)
            held += np.concatenate([w.T @ w, w.sum(axis=0)[None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(held.size), pa.int32()), pa.array(held.ravel())], ["place", "value"])

    added = fit.mapInArrow(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    held = np.array([r.value for r in added]).reshape(scaled.shape[1] + 1, scaled.shape[1]) / n
    error = float(np.abs(held[:-1] - np.outer(held[-1], held[-1]) - np.eye(len(held) - 1)).max(initial=0))

    spread = sum(int(r) ** 2 for r in rest)

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, "x"):
            y = exact(x - centre, 2 * size)
            own, cross = (y * y).sum(axis=1).tolist(), exact(y, n * size).dot(rest).tolist()
            deviation = [d if d < 1 << 63 else None for d in (n * n * a - 2 * n * b + spread for a, b in zip(own, cross, strict=True))]
            w = project(x).tolist()
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.repeat(n, rows), pa.array(deviation, pa.int64()), pa.array([[r[i] if i >= 0 else None for i in along] for r in w], pa.list_(pa.float64())), pa.array([explained] * rows, pa.list_(pa.float64())), pa.repeat(error, rows)],
                ["id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return points.mapInArrow(output, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored embedding and leading component, numbered from 1."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    by_component = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return by_component.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
