"""Whiten vectors: decorrelate them and scale every direction to variance one, by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import stored, table

#: Vector entries are counted in steps of 1/64 from a point far below them, so that sums over them are exact.
STEPS, ORIGIN = 64, 1_000_000
#: Directions with less than this share of the largest variance are taken for rounding.
LEAST_SHARE = 1e-10


def grid(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long vectors as whole numbers; entries beyond 2^40 steps are set to that."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * flat).clip(-2.0 ** 40, 2.0 ** 40).astype(np.int64).reshape(-1, size) + ORIGIN


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for each batch of them, added up per task and then per cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
        if not np.isscalar(total):
            yield pa.record_batch([np.arange(total.size), total.ravel()], names=["cell", "value"])

    cells = rows.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy()


def upper_factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, which is shifted if asked or if it is singular in working precision."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    d = len(gram)
    shift = 11 * d * (d + 1) * np.finfo(float).eps * max(np.linalg.norm(gram, 2), 1e-30)
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def triangular_factor(rows: DataFrame, n: int, total: np.ndarray, passes: int = 3) -> np.ndarray:
    """R of the QR decomposition of all centred vectors.

    Each pass sums the Gram matrix of the rows as orthogonalised so far (a triangular solve in every task), takes its
    Cholesky factor and multiplies it onto R. The first one shifts the matrix, so that it has a factor however
    ill-conditioned the vectors are; the next two remove the error this leaves.
    """
    size = len(total)
    r = np.eye(size)
    for k in range(passes):
        def gram(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            q = np.linalg.solve(r.T, ((n * x - total) / n).T)
            return q @ q.T
        r = upper_factor(summed(rows, gram, size, "double").reshape(size, size), shifted=k == 0) @ r
    return r


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Coordinates of every vector along the directions of greatest variance, each scaled to variance one.

    Entries are rounded down to steps of 1/64; mean and covariance are those of the distinct vectors, so copies
    don't pull them. Returns per vector and component (from 1, falling variance): ``vec_id``, ``component``, ``n``
    (distinct vectors), ``deviation`` (exact sum of squares of n times the distance from the mean; it must fit 64
    bits), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (greatest entry by
    which the covariance of the result differs from the identity).

    Vectors that are null or empty or hold null or non-finite entries give no rows, nor do those of another length than
    most (of several such lengths the largest counts). Directions without variance are left out: equal vectors and an
    empty table give no rows. Rows with equal or null ids are treated one by one; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[embedding].cast("array<double>").alias("v"))
    rows = rows.where((F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    out_type = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if length is None:
        return spark.createDataFrame([], out_type)
    size = length["size"]
    rows = rows.where(F.size("v") == size)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grid(batch.column(0), size)
            yield pa.record_batch([pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, x.ravel())], names=["x"])

    distinct = stored(rows.select("v").mapInArrow(steps, "x array<long>").distinct(), "distinct-vectors")
    n = distinct.count()
    total = summed(distinct, lambda x: x.sum(0), size, "long")
    # the right singular vectors of R are those of the centred vectors, so the covariance is never formed from them
    _, spread, directions = np.linalg.svd(triangular_factor(distinct, n, total))
    variance = spread ** 2 / n
    used = np.flatnonzero(variance > LEAST_SHARE * max(variance[0], 1e-9))[:components]
    project = directions[used].T / np.sqrt(variance[used])
    if not len(used):
        return spark.createDataFrame([], out_type)

    def products(x: np.ndarray) -> np.ndarray:
        w = (n * x - total) / n @ project
        return w.T @ w

    error = float(np.abs(summed(distinct, products, size, "double").reshape(len(used), -1) / n - np.eye(len(used))).max())
    explained = variance[used] / variance.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(used)
        for batch in batches:
            if not len(batch):
                continue
            far = n * grid(batch.column(1), size) - total
            of = np.repeat(np.arange(len(batch)), k)
            yield pa.record_batch([
                batch.column(0).take(pa.array(of)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))), pa.array(np.full(len(of), n)),
                pa.array((far * far).sum(1)[of]), pa.array((far / n @ project).ravel()), pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(of), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, out_type)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in up to 16 uncorrelated coordinates of variance one."""
    return whiten(table(spark, data_dir, "embeddings"))
