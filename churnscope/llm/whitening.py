"""Whitening of embedding vectors by their principal components.

The covariance of the vectors is a small matrix however many there are, so it
is summed up by all tasks and decomposed in one place. The decomposition is
spectral divide-and-conquer: the polar factor of the matrix, shifted by a value
among its eigenvalues, is +1 on the space of the larger ones and -1 on that of
the smaller ones. Each of the two spaces is split again until single components
are left. They go to all executors, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.store import stored
from churnscope.llm.text import map_batches
from churnscope.llm.vectors import by_length, matrix
from churnscope.sources.tables import read_table

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a symmetric matrix, by the dynamically
    weighted Halley iteration with QR (QDWH); None if the matrix is singular
    to working precision."""
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # no singular value is smaller
    except np.linalg.LinAlgError:
        return None
    if not low > 8 * _EPS:
        return None
    one = np.eye(len(x))
    for _ in range(30):
        square = low * low
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        wa = root + np.sqrt(max(0.0, 8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack((np.sqrt(wc) * x, one)))[0]
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[: len(x)] @ q[len(x) :].T
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        moved, x = np.linalg.norm(new - x), new
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def eigenvectors(a: np.ndarray, negligible: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns in no order.
    Eigenvalues that differ by rounding errors only share any basis of their
    space."""
    n = len(a)
    if negligible is None:
        negligible = 4 * _EPS * float(np.linalg.norm(a))
    middle = float(np.trace(a)) / max(n, 1)
    spread = float(np.linalg.norm(a - middle * np.eye(n))) / np.sqrt(max(n, 1))
    if n < 2 or spread <= negligible:
        return np.eye(n)
    # The mean lies among the eigenvalues. Should it be one of them, a value
    # next to it divides them as well.
    for step in (0.0, 1e-6, -1e-6, 1e-4, -1e-4, 1e-2, -1e-2):
        sign = polar_factor(a - (middle + step * spread) * np.eye(n))
        if sign is None:
            continue
        larger = (sign + np.eye(n)) / 2
        k = round(float(np.trace(larger)))
        if 0 < k < n:
            break
    else:
        raise ArithmeticError("no value divides the eigenvalues of this matrix")
    basis = np.linalg.qr(larger @ np.random.default_rng(0).standard_normal((n, k)), mode="complete")[0]
    basis = np.linalg.qr(larger @ basis[:, :k], mode="complete")[0]
    halves = []
    for half in (basis[:, :k], basis[:, k:]):
        inner = half.T @ a @ half
        halves.append(half @ eigenvectors((inner + inner.T) / 2, negligible))
    return np.concatenate(halves, axis=1)


def principal_components(covariance: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) and eigenvalues of a covariance by falling
    eigenvalue, ``limit`` at most. Left out are directions in which the vectors
    do not vary beyond rounding errors, as nothing can be scaled to one there."""
    vectors = eigenvectors(covariance)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:limit]
    order = order[values[order] > 64 * _EPS * len(covariance) * max(float(np.trace(covariance)), 0.0)]
    return vectors[:, order], values[order]


def _fit(points: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of the distinct vectors ``x`` (whole
    numbers). Tasks send on sums only."""

    def totals(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = matrix(batch.column(0))
        if len(x):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(np.append(x.sum(axis=0), len(x)))], names=["i", "total"])

    summed = map_batches(points.select("x"), totals, "i long, total long").groupBy("i").agg(F.sum("total")).collect()  # one row per dimension
    total = np.array([t for _, t in sorted(summed)], dtype=np.int64)
    n, sums = int(total[-1]), total[:-1]
    mean, rest = np.divmod(sums, n)

    def products(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = matrix(batch.column(0))
        if len(x):
            centred = (x - mean) - rest / n
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array((centred.T @ centred).ravel())], names=["i", "total"])

    summed = map_batches(points.select("x"), products, "i long, total double").groupBy("i").agg(F.sum("total")).collect()  # dimensions squared
    covariance = np.array([t for _, t in sorted(summed)]).reshape(size, size) / n
    return n, sums, (covariance + covariance.T) / 2


def whiten_vectors(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, scaled to variance one.

    ``table`` has ``vec_id`` and ``embedding``. Each entry c counts as the
    whole number floor(64 c) + 1000000, so that sums are exact. The components
    are fitted on every distinct vector once. Returns for each row ``vec_id``,
    ``n`` (the distinct vectors), ``deviation`` (the sum over all dimensions of
    (n x - S)^2 with the sums S, exact; a decimal), ``whitened`` (one double
    per component, by falling variance), ``explained`` (the share of each
    component in the whole variance) and ``identity_error``, the largest entry
    by which the covariance of the whitened vectors differs from the identity.

    Left out are vectors that are NULL or hold NULL or non-finite entries.
    Repeated rows and ids give a row each. Vectors of different lengths are
    fitted and projected each among their own. There are fewer components if
    the vectors vary in fewer directions, none if all are equal. An empty table
    gives no rows.
    """
    entries = F.col("embedding")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    rows = stored(table.where(entries.isNotNull() & finite & (F.size(entries) > 0)).select("vec_id", whole.alias("x")), "whole-vectors")
    parts = [_whiten(part, components) for part in by_length(rows, "x")]
    whitened = parts[0]
    for part in parts[1:]:
        whitened = whitened.union(part)
    return whitened


def _whiten(rows: DataFrame, components: int) -> DataFrame:
    schema = "vec_id {}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    schema = schema.format(rows.schema["vec_id"].dataType.simpleString())
    points = stored(rows.select("x").distinct(), "distinct-vectors")
    one = points.select(F.size("x")).first()
    if one is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, covariance = _fit(points, one[0])
    vectors, values = principal_components(covariance, components)
    axes = vectors / np.sqrt(values)
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0.0))
    explained = (values / max(float(np.trace(covariance)), 1e-300)).tolist()
    mean, rest = np.divmod(sums, n)
    names = ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = matrix(batch.column(1)) - mean
        if not len(x):
            return
        far = float(np.abs(x).max()) + 1
        off = (x if n * far < 2**31 and (n * far) ** 2 * len(mean) < 2**63 else x.astype(object)) * n - rest
        deviation = pa.array([int(d) for d in (off * off).sum(axis=1)], pa.decimal128(38, 0))
        scores = (x - rest / n) @ axes
        lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(explained), scores.ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(x), n)), deviation, lists, pa.array([explained] * len(x), pa.list_(pa.float64())), pa.array(np.full(len(x), error))], names=names)

    return map_batches(rows.select("vec_id", "x"), project, schema)


def whiten_embeddings_job(spark: SparkSession, tables: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each. A
    deviation too large for a long is NULL."""
    whitened = whiten_vectors(read_table(spark, tables, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    rows = whitened.select("vec_id", "n", "deviation", "identity_error", each)
    deviation = F.expr("try_cast(deviation AS bigint)").alias("deviation")
    return rows.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", deviation, "of.whitened", "of.explained", "identity_error")
