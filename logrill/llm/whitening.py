"""Whitened principal components of embeddings.

The covariance of the distinct vectors is summed up by Spark; it has as many
rows as a vector has dimensions, so its eigenvectors are found on the driver.
They come from contour integration (FEAST): an integral of the resolvent
around an interval of the real line, by quadrature a sum of solves with the
covariance at complex shifts, projects random vectors onto the eigenvectors
whose eigenvalues lie inside.  Rayleigh-Ritz extracts these from the projected
space, and the inertia of the covariance shifted to both ends says how many
there must be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from logrill.llm.common import stored
from logrill.llm.vectors import matrix
from logrill.session import ship_to_executors

NODES = 12              # quadrature points on the upper half of the contour
PER_INTERVAL = 24       # eigenvalues to look for at a time
SPAN = 8                # how many times the smallest of them the largest may be
SAME = 1e-6             # eigenvalues that differ by less than this part stay in one interval
GROUPS = 64             # totals that the driver receives of each sum over the rows
ZERO = 1e-12            # eigenvalues below this part of the largest row sum are rounding errors


class Spectrum:
    """Counts eigenvalues of a symmetric matrix by the inertia of its shifts."""

    def __init__(self, symmetric: np.ndarray) -> None:
        """Householder reflections bring the matrix to tridiagonal form, once for all shifts."""
        a = symmetric.copy()
        for k in range(len(a) - 2):
            v = a[k + 1:, k].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            if norm := np.linalg.norm(v):
                v /= norm
                a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        self.diagonal, self.squares = a.diagonal().tolist(), [0.0, *(a.diagonal(1) ** 2).tolist()]
        self.reach = float(np.linalg.norm(symmetric, np.inf))
        self.tiny = np.finfo(float).eps * self.reach or 1.0

    def above(self, shift: float) -> int:
        """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
        count, pivot = 0, 1.0
        for diagonal, square in zip(self.diagonal, self.squares):
            pivot = diagonal - shift - square / (pivot or self.tiny)
            count += pivot > 0
        return count

    def near(self, number: int) -> float:
        """The eigenvalue of this number, from 0 for the largest, to within a part of ``SAME / 8``."""
        low, high = 0.0, 1.01 * self.reach
        while high - low > max(SAME / 8 * high, self.tiny):
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) > number else (low, middle)
        return (low + high) / 2


def _project(symmetric: np.ndarray, low: float, high: float, start: np.ndarray) -> np.ndarray:
    """``start`` without the eigenvectors whose eigenvalues lie outside the interval."""
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (points + 1)) * (high - low) / 2
    shifted = ((low + high) / 2 + turn)[:, None, None] * np.eye(len(symmetric)) - symmetric
    solved = np.linalg.solve(shifted, np.broadcast_to(start.astype(complex), (NODES, *start.shape)))
    return np.einsum("i,ijk->jk", weights * turn / 2, solved).real


def eigenpairs_within(symmetric: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns."""
    size = len(symmetric)
    vectors = np.random.default_rng(0).standard_normal((size, min(size, count + count // 2 + 4)))
    scale, error = np.linalg.norm(symmetric, np.inf), np.inf
    for _ in range(60):
        space, _ = np.linalg.qr(_project(symmetric, low, high, vectors))
        values, turned = np.linalg.eigh(space.T @ symmetric @ space)
        vectors = space @ turned
        residual = np.linalg.norm(symmetric @ vectors - vectors * values, axis=0)
        # Vectors that noise brings into the interval aren't eigenvectors and keep a large residual.
        inside = np.flatnonzero((low < values) & (values < high) & (residual < 1e-8 * scale))[::-1]
        if len(inside) == count:
            last, error = error, residual[inside].max(initial=0)
            if error < 1e-15 * scale or error > last / 2:
                return values[inside], vectors[:, inside]
    raise ArithmeticError(f"{len(inside)} of {count} eigenvalues found between {low} and {high}")


def _gap_below(spectrum: Spectrum, number: int, size: int) -> float:
    """A shift between the eigenvalue of this number, with those about equal to it, and the next."""
    value = spectrum.near(number)
    for following in range(number + 1, size):
        lower = spectrum.near(following)
        if lower < value * (1 - SAME):
            return (lower + value) / 2
        value = lower
    return value / 2


def largest_eigenpairs(symmetric: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``many`` largest eigenvalues, and unit eigenvectors as columns, of a covariance.

    Those that are zero but for rounding errors are left out.
    """
    size, spectrum = len(symmetric), Spectrum(symmetric)
    many = min(many, spectrum.above(ZERO * spectrum.reach))
    values, vectors, low = np.empty(0), np.empty((size, 0)), np.inf
    while (start := len(values)) < many:
        largest = spectrum.near(start)
        end = min(start + PER_INTERVAL, many, max(spectrum.above(largest / SPAN), start + 1))
        low, high = _gap_below(spectrum, end - 1, size), min(low, 2 * largest)
        more = eigenpairs_within(symmetric, low, high, spectrum.above(low) - start)
        values, vectors = np.append(values, more[0]), np.hstack([vectors, more[1]])
    # Vectors of different intervals are orthogonal but for rounding errors, which this removes.
    return values[:many], np.linalg.qr(vectors[:, :many])[0]


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of ``part``, which maps the vectors of a batch to a flat array.

    Each task returns one total.  These are added up in ``GROUPS`` groups, so
    that the driver gets a fixed number of them.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch["x"])) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.record_batch({"part": [TaskContext.get().partitionId() % GROUPS], "total": [total]})

    def add_up(totals: pa.Table) -> pa.Table:
        return pa.table({"part": totals["part"][:1], "total": [matrix(totals["total"]).sum(axis=0)]})

    schema = f"part bigint, total array<{kind}>"
    totals = rows.select("x").mapInArrow(add, schema).groupBy("part").applyInArrow(add_up, schema).collect()
    return np.sum([row["total"] for row in sorted(totals)], axis=0)


def _squares(whole: np.ndarray) -> pa.Array:
    """Exact sums of the squares in each row; NULL where one doesn't fit 64 bits."""
    if np.abs(whole).max(initial=0) ** 2.0 * whole.shape[1] < 2.0 ** 62:
        return pa.array((whole ** 2).sum(axis=1))
    sums = (whole.astype(object) ** 2).sum(axis=1)
    return pa.array([n if n < 1 << 63 else None for n in sums], pa.int64())


RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector projected on the main axes of the corpus, each scaled to variance one.

    ``vectors`` has ``vec_id`` and whole numbers in ``x``, all of one length.
    Each distinct vector counts once in the mean and the covariance, however
    often it occurs; ``n`` is their number.  One row for each given row (also if
    it has no id or is repeated) and component, numbered from 1 by falling
    variance.  ``deviation`` is ``n`` squared times the vector's squared
    distance from the mean, exactly, or NULL beyond 64 bits.  ``explained`` is
    the component's part of the total variance.  ``identity_error`` is how far
    the covariance of the result is from the identity, at most.

    Directions in which the vectors don't vary can't be scaled and have no
    component, so equal vectors, a single one or none give no rows.
    """
    ship_to_executors(vectors.sparkSession)
    distinct = stored(vectors.select("x").distinct())
    n = distinct.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], RESULT)
    sums = _total(distinct, lambda x: x.sum(axis=0), "bigint")
    size = len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    covariance = _total(distinct, lambda x: (centred(x).T @ centred(x)).ravel(), "double").reshape(size, size) / n
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    scaled, explained = axes / np.sqrt(values), values / covariance.trace()
    many = len(values)

    def products(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    found = _total(distinct, products, "double") / n
    means = found[many * many:]
    error = float(np.abs(found[:many * many].reshape(many, many) - np.outer(means, means) - np.eye(many)).max(initial=0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            rows = np.repeat(np.arange(len(x)), many)
            if not len(rows):
                continue
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(rows)),
                "component": np.tile(np.arange(1, many + 1, dtype=np.int32), len(x)),
                "n": np.full(len(rows), n), "deviation": _squares(n * x - sums).take(pa.array(rows)),
                "whitened": (centred(x) @ scaled).ravel(), "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(rows), error)})

    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").mapInArrow(run, RESULT)
