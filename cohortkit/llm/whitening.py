"""Whitening of embeddings: projections on their leading components, each scaled to unit variance.

The components are the right singular vectors of the centred vectors X, one row for each embedding. Golub-Kahan-Lanczos
bidiagonalisation finds them: it alternates the products Xv and X'u, keeps all v and all u orthogonal, and leaves a small
matrix whose singular value decomposition gives components and deviations. Spark computes both products in one pass over
the table, task by task. A vector u has an entry for each embedding, so it is never stored: it is X times a short vector,
and what it has in common with earlier ones follows from products that are already known.

Vectors are whole numbers (``quantised``), which keeps sums and deviations exact. Rows whose vector is null or holds null,
infinite or undefined entries are left out, as are those whose length isn't the most frequent one. Directions in which the
vectors don't vary can't be whitened and give no component: a table of equal vectors, or of one, gives no rows, nor does
an empty one. Repeated rows and ids count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.storage import saved

SCALE = 1024
OFFSET = 100_000
TOLERANCE = 1e-13
#: Deviations below this share of the greatest are rounding errors.
NOTHING = 1e-10


def quantised(vector: Column, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """The vector's entries as whole numbers; null if one of them is null, infinite or undefined."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.int64).reshape(-1, size)


def _totals(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum over all tasks of what ``of`` returns for their vectors; only that sum goes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column(0), size)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select("x").mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` leading right singular vectors (columns) and singular values of a matrix X with ``size`` columns.

    ``product(q)`` returns X'Xq and the squared length of Xq. Once the leading vectors have converged, the process starts
    again from a random direction for as many steps, as one start finds a repeated singular value only once.
    """
    rng = np.random.default_rng(0)
    right, images, short = (np.zeros((size, 0)) for _ in range(3))  # v; X'u; and the short vectors that X turns into u
    columns: list[np.ndarray] = []
    greatest, steps, following = 0.0, size, None
    while right.shape[1] < steps:
        v = rng.standard_normal(size) if following is None else following
        for _ in range(2 if following is None else 1):
            v = v - right @ (right.T @ v)
        v /= np.linalg.norm(v)
        right = np.column_stack([right, v])
        shared = images.T @ v
        q = v - short @ shared
        image, square = product(q)
        again = short.T @ image
        q, image, square, shared = q - short @ again, image - images @ again, square - again @ again, shared + again
        length, following = np.sqrt(max(square, 0.0)), None
        greatest = max(greatest, length, *np.abs(shared), 0.0)
        if length > NOTHING * greatest:
            short, images = np.column_stack([short, q / length]), np.column_stack([images, image / length])
            shared = np.append(shared, length)
            rest = images[:, -1]
            for _ in range(2):
                rest = rest - right @ (right.T @ rest)
            if np.linalg.norm(rest) > NOTHING * greatest:
                following = rest / np.linalg.norm(rest)
        columns.append(shared)
        small = np.zeros((images.shape[1], len(columns)))
        for k, column in enumerate(columns):
            small[:len(column), k] = column
        left, values, turned = np.linalg.svd(small, full_matrices=False)
        left, values, found = left[:, :count], values[:count], right @ turned[:count].T
        if steps == size and len(values) == count:
            off = np.linalg.norm(images @ left - found * values, axis=0)
            if off.max() <= TOLERANCE * greatest:
                steps, following = min(size, 2 * right.shape[1]), None
    return found, values


@dataclass
class Whitening:
    """What the fit found: one column of ``components`` and one variance for each direction."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, count: int = 8) -> Whitening | None:
    """Fit on all rows of ``vectors``, whose column ``x`` has whole numbers, equally many in each row; None without variance.

    The table is read once for each step, at most as often as a vector has entries and a few times more, so it should be
    a written one.
    """
    first = vectors.select(F.size("x").alias("size")).head(1)
    if not first or not first[0].size:
        return None
    size = first[0].size
    *sums, n = _totals(vectors, lambda x: np.append(x.sum(axis=0), len(x)), size, "bigint").tolist()
    fit = Whitening(n, np.array(sums), np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    fit.total_variance = float(_totals(vectors, lambda x: np.array([(fit.centred(x) ** 2).sum()]), size)[0]) / n
    if not fit.total_variance:
        return None

    def product(q: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            rows = fit.centred(x)
            u = rows @ q
            return np.append(u @ rows, u @ u)

        *image, square = _totals(vectors, both, size)
        return np.array(image), square

    components, values = bidiagonalise(product, size, min(count, size))
    varies = values > NOTHING * values[0]
    fit.components, fit.variances = components[:, varies], values[varies] ** 2 / n

    def moments(x: np.ndarray) -> np.ndarray:
        white = fit.project(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found, k = _totals(vectors, moments, size) / n, len(fit.variances)
    fit.identity_error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())
    return fit


def usable_vectors(table: DataFrame, keep: list[str], vector: str, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """A written table of ``x``, the whole numbers, and the columns ``keep`` in the struct ``kept``."""
    rows = saved(table.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
                              quantised(F.col(f"`{vector}`"), scale, offset).alias("x")).where("x IS NOT NULL"), "vectors")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(2).collect()
    return rows.where(F.size("x") == sizes[0].size) if len(sizes) > 1 else rows


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n * x - sums) ** 2 for each row, exact; null where it exceeds 64 bits."""
    apart = x * n - sums
    return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=(apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``kept``, the exact ``deviation`` from the mean (squared, times n squared) and the array ``whitened`` of each row."""
    size, k = len(fit.sums), len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            white = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), pa.array(fit.project(x).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), _deviations(x, fit.n, fit.sums), white], ["kept", "deviation", "whitened"])

    schema = T.StructType([vectors.schema["kept"], *T.StructType.fromDDL("deviation bigint, whitened array<double>")])
    return vectors.select("kept", "x").mapInArrow(run, schema)
