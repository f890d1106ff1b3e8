"""Whitening of embeddings by a spectral divide and conquer of their covariance.

The orthogonal factor of a shifted covariance has eigenvalues 1 and -1 only: 1
on the subspace of the components whose variance lies above the shift, -1 on
the rest. It comes from a few steps of dynamically weighted Halley iteration
(QDWH). The covariance is then split along both subspaces, again and again,
until each holds one component. The components are broadcast, and every
vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixprep.llm.vectors import finite, matrix, summed_products, usual_length
from mixprep.llm.workers import map_batches

_EXACT = np.finfo(float).eps


def orthogonal_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix.

    Directions that ``a`` maps to zero have none; the result is not orthogonal there.
    """
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        low = _EXACT
    low = min(max(low, _EXACT), 1.0)
    size = len(a)
    for _ in range(12):
        before = x
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * (basis[:size] @ basis[size:].T)
        x = (x + x.T) / 2
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if np.linalg.norm(x - before) <= size * _EXACT ** (2 / 3):
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first vectors, as many as the number says, span the components of greater variance."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size))
    starts = np.random.default_rng(size).standard_normal((size, size))
    # The mean lies between the least and the greatest variance, and so do the others next to it.
    shifts = [np.median(np.diag(a)), *(mean + spread / size * k for k in (0, 0.31, -0.29, 0.67, -0.71))]
    for shift in shifts:
        above = (np.eye(size) + orthogonal_factor(a - shift * np.eye(size))) / 2
        rank = int(round(np.trace(above)))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            basis = np.hstack([above @ starts[:, :rank], starts[:, rank:] - above @ starts[:, rank:]])
            for _ in range(2):
                basis = np.linalg.qr(basis)[0]
                basis = np.hstack([above @ basis[:, :rank], basis[:, rank:] - above @ basis[:, rank:]])
            return np.linalg.qr(basis)[0], rank
    return None


def _components(a: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    size = len(a)
    if size > 1 and np.linalg.norm(a - np.trace(a) / size * np.eye(size)) > noise and (found := _halves(a)):
        basis, rank = found
        turned = basis.T @ a @ basis
        turned = (turned + turned.T) / 2
        upper, lower = _components(turned[:rank, :rank], noise), _components(turned[rank:, rank:], noise)
        vectors = np.hstack([basis[:, :rank] @ upper[1], basis[:, rank:] @ lower[1]])
        return np.concatenate([upper[0], lower[0]]), vectors
    return np.diag(a).copy(), np.eye(size)


def spectral_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order and the unit vectors they belong to, as columns.

    The largest entry of each vector is positive, so reruns give equal signs.
    Components whose variances can't be told apart are some basis of their space.
    """
    values, vectors = _components(covariance, 4 * _EXACT * np.linalg.norm(covariance))
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]
    return values[order], vectors * np.where(largest < 0, -1.0, 1.0)


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``rows`` vectors with the entry-wise sums ``sums``.

    ``explained`` is each component's share of the total variance, and ``error``
    the largest difference between the whitened vectors' covariance and the
    identity. Both leave out components without variance, which can't be whitened.
    """

    rows: int
    sums: tuple[float, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: tuple[float | None, ...]
    error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean, by whole numbers first so that large means cost no digits."""
        whole = np.array([s // self.rows for s in self.sums], float)
        rest = np.array([(s % self.rows) / self.rows for s in self.sums], float)
        return (x - whole) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """``x`` along each component in units of its deviation; NaN where it has none."""
        varies = self.variances > 0
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, self.variances, 1)), np.nan)
        return self.centred(x) @ self.axes * scale


def usable_vectors(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector is finite and as long as most, and that length."""
    rows = df.where(finite(column))
    length = usual_length(rows, column)
    return rows.where(F.size(column) == length), length


def fit_whitening(df: DataFrame, column: str, most: int = 32) -> Whitening | None:
    """Learn up to ``most`` components from every vector in ``column``; None if there is none.

    Null vectors, and those with null or non-finite entries or of an unusual length, are left out.
    """
    rows, length = usable_vectors(df, column)
    entries = rows.select(F.posexplode(column).alias("place", "entry"))
    found = entries.groupBy("place").agg(F.count("*").alias("rows"), F.sum("entry").alias("sum")).orderBy("place").collect()
    if not found:
        return None
    count, sums = found[0]["rows"], tuple(r["sum"] for r in found)
    blank = Whitening(count, sums, np.zeros((length, 0)), np.zeros(0), ())
    covariance = summed_products(rows, column, length, blank.centred) / count
    total = float(np.trace(covariance))
    variances, axes = spectral_components(covariance)
    variances = np.where(variances > length * _EXACT * max(total, 0), variances, 0)[:most]
    share = tuple(float(v / total) if total > 0 else None for v in variances)
    fit = Whitening(count, sums, axes[:, :most], variances, share)
    varies = variances > 0
    if not varies.any():
        return fit
    after = summed_products(rows, column, int(varies.sum()), lambda x: fit.whitened(x)[:, varies]) / count
    return Whitening(count, sums, fit.axes, variances, share, float(np.abs(after - np.eye(len(after))).max()))


def whiten(df: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """The rows of ``df`` that can be whitened, with their vector's part along each component as ``whitened``.

    A component without variance gives null. Other columns stay, but for an earlier ``whitened``, and repeated rows too.
    """
    rows = df.where(finite(column)).where(F.size(column) == len(fit.sums))
    others = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != "whitened"]).alias("row")
    kept = rows.select(others, F.col(column).alias("vector"))
    shared = df.sparkSession.sparkContext.broadcast(fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = shared.value.whitened(matrix(batch["vector"]).astype(float))
            ends = pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1])
            lists = pa.ListArray.from_arrays(ends, pa.array(out.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch["row"], lists], ["row", "whitened"])

    schema = T.StructType([kept.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return map_batches(kept, project, schema).select("row.*", "whitened")
