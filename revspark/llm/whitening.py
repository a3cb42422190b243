"""Whitening of embeddings along their leading principal components.

The components come from contour integration (the FEAST method): quadrature of
shifted solves filters a block of vectors down to those that belong to one
interval of eigenvalues, and inertia counts say how many that interval holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.storage import saved

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
QUADRATURE_NODES = 8
# Eigenvalues below this share of the largest are rounding noise of a singular covariance.
NOISE = 1e-12
_ROUNDS = 40


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the tridiagonal matrix similar to symmetric ``a``, by Householder reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix, by Sylvester's law of inertia."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, above = 1.0, 0
    for d, b in zip(diagonal.tolist(), [0.0, *off.tolist()], strict=True):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def _eigenvalue(count: Callable[[float], int], rank: int, top: float) -> float:
    """The ``rank``-th largest eigenvalue from below, by bisection of inertia counts over 0 to ``top``."""
    low, high = 0.0, top
    while (mid := (low + high) / 2) not in (low, high) and high - low > 1e-14 * top:
        low, high = (mid, high) if count(mid) >= rank else (low, mid)
    return low


def project_on_interval(a: np.ndarray, block: np.ndarray, low: float, high: float, nodes: int = QUADRATURE_NODES) -> np.ndarray:
    """``block`` with all parts outside the eigenvalues from ``low`` to ``high`` damped.

    The projector is the contour integral of the resolvent around the interval.
    Each Gauss-Legendre node on the upper half of the circle is one complex
    shifted solve; the lower half is its conjugate.
    """
    centre, radius = (low + high) / 2, (high - low) / 2
    at, weights = np.polynomial.legendre.leggauss(nodes)
    total = np.zeros_like(block)
    for t, w in zip(at, weights, strict=True):
        turn = radius * np.exp(1j * np.pi * (t + 1) / 2)
        total += (w / 2 * turn * np.linalg.solve((centre + turn) * np.eye(len(a)) - a, block.astype(complex))).real
    return total


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of covariance ``a``, falling, and their unit eigenvectors as columns.

    Fewer come back when fewer stand above rounding noise.  Each round filters
    a block of vectors by contour integration and takes the best approximations
    in its span (Rayleigh-Ritz).  It ends once the interval holds as many
    converged eigenvalues as the inertia count says; a block that stays short
    grows.
    """
    top = float(np.abs(a).sum(axis=1).max(initial=0.0))
    if top == 0:
        return np.empty(0), np.empty((len(a), 0))
    unit = a / top
    diagonal, off = tridiagonal(unit)

    def above(shift: float) -> int:
        return count_above(diagonal, off, shift)

    largest = _eigenvalue(above, 1, 1.0 + 1e-12)
    count = min(count, above(NOISE * largest))
    smallest = _eigenvalue(above, count, 1.0 + 1e-12)
    margin = max((largest - smallest) / 10, 1e-6 * largest)
    low, high = max(smallest - margin, smallest / 2), largest + margin
    inside = above(low)
    width = min(len(a), inside + max(8, inside // 2))
    block = np.random.default_rng(7).standard_normal((len(a), width))
    for turn in range(1, _ROUNDS + 1):
        basis, _ = np.linalg.qr(project_on_interval(unit, block, low, high))
        values, mixes = np.linalg.eigh(basis.T @ unit @ basis)
        values, block = values[::-1], basis @ mixes[:, ::-1]
        errors = np.linalg.norm(unit @ block - block * values, axis=0)
        found = int(((values > low) & (errors < 1e-14 * np.sqrt(len(a)))).sum())
        if found == inside:
            vectors = block[:, :count] * np.where(np.take_along_axis(block, np.abs(block).argmax(axis=0)[None], 0)[0] < 0, -1, 1)[:count]
            return values[:count] * top, vectors
        if turn % 10 == 0 and width < len(a):
            width = min(len(a), 2 * width)
            block = np.hstack([block, np.random.default_rng(turn).standard_normal((len(a), width - block.shape[1]))])
    raise ArithmeticError(f"{found} of {inside} eigenvalues converged")


def exact_products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` of whole numbers as Python integers, whatever their size."""
    largest = int(np.abs(y).max(initial=0)) ** 2
    rows = (1 << 53) // max(largest, 1)  # so many rows sum exactly in doubles
    if not rows:
        return y.astype(object).T @ y.astype(object)
    total = np.zeros((y.shape[1], y.shape[1]), object)
    for first in range(0, len(y), rows):
        part = y[first : first + rows].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    lengths = np.asarray(lists.value_lengths())
    if (lengths != size).any():
        raise ValueError(f"vectors must all have {size} entries, found {sorted(set(lengths.tolist()))}")
    return np.asarray(lists.flatten(), dtype=np.int64).reshape(len(lists), size)


def _summed(parts: DataFrame) -> dict[tuple[int, int], int]:
    """Totals by (i, j) of a table of partial sums: at most one row for each pair of dimensions."""
    rows = parts.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    return {(r.i, r.j): int(r.v) for r in rows}


def _partial(size: int, centre: np.ndarray | None):
    """One partition's sums of x, or of the products of x less ``centre``, one row an entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 if centre is None else size, size), object)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            total += x.sum(axis=0).astype(object)[None] if centre is None else exact_products(x - centre)
        i, j = np.triu_indices(len(total), m=size)
        columns = [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array([str(v) for v in total[i, j]], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "v"])

    return run


def _whiten(centre: np.ndarray, rest: np.ndarray, sums: np.ndarray, n: int, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(centre))
            far = x.astype(object) * n - sums if n * (np.abs(x).max(initial=0) + 1) >= 1 << 62 else x * n - sums.astype(np.int64)
            if len(centre) * int(np.abs(far).max(initial=0)) ** 2 < 1 << 63:
                deviation = pa.array((far.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(int(v)) for v in (far.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))
            white = ((x - centre) - rest) @ axes
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1])
            columns = [batch.column(0), deviation, pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "deviation", "white"])

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error): rows along the leading components.

    Rows whose vector is null, empty or holds a null or non-finite entry go;
    repeated rows count as often as they stand.  Entries become whole numbers
    (``SCALE`` steps a unit), so that their sums and products are exact in any
    order of adding.  ``deviation`` is the squared distance from the mean times
    n squared.  Components fall by eigenvalue; a table with fewer than
    ``components`` of them above rounding noise gives as many as it has, and
    one without any gives no rows.  Vectors of different lengths are an error.

    The driver holds one matrix of dimensions by dimensions, however many rows
    there are.  ``identity_error`` is measured on the whitened rows.
    """
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    )
    fixed = vectors.where(usable).select(
        F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT).alias("x")
    )
    shape = fixed.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("size")).first()
    n, size = shape.n, shape.size or 0
    sums = np.zeros(size, object)
    axes, explained = np.empty((size, 0)), []
    centre, rest = np.zeros(size, np.int64), np.zeros(size)
    if n:
        for (_, j), v in _summed(fixed.select("x").mapInArrow(_partial(size, None), "i int, j int, v string")).items():
            sums[j] = v
        centre = np.array([s // n for s in sums], np.int64)
        left = [int(s - n * int(c)) for s, c in zip(sums, centre, strict=True)]
        covariance = np.empty((size, size))
        for (i, j), v in _summed(fixed.select("x").mapInArrow(_partial(size, centre), "i int, j int, v string")).items():
            covariance[i, j] = covariance[j, i] = (n * v - left[i] * left[j]) / (n * n)
        values, directions = leading_components(covariance, components)
        rest = np.array([v / n for v in left])
        axes, explained = directions / np.sqrt(values), (values / np.trace(covariance)).tolist()

    key_type = vectors.schema[key].dataType.simpleString()
    white = fixed.mapInArrow(_whiten(centre, rest, sums, n, axes), f"key {key_type}, deviation decimal(38,0), white array<double>")
    white = saved(white, "whitened")
    k = len(explained)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    gaps = [F.abs(F.covar_pop(F.col("white")[i], F.col("white")[j]) - float(i == j)) for i, j in pairs]
    error = max(white.agg(*gaps).first()) if pairs else None
    return white.select("key", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading components; a deviation beyond a long is null."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
