"""Whiten embeddings: project them on the components of their covariance, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Corrections of the eigenvectors at most; each one squares their error.
ROUNDS = 12
#: A component whose share of all variance is below this carries only rounding errors.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``rows`` vectors with per-dimension ``sums``.

    ``components`` has one unit eigenvector per row, by falling ``variances``;
    ``total_variance`` is that of all dimensions together.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.rows)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates; not a number where a component has no variance."""
        real = self.variances > LEAST_SHARE * self.total_variance
        scale = np.where(real, np.sqrt(np.where(real, self.variances, 1.0)), np.nan)
        return (vectors - self.mean) @ self.components.T / scale


def _usable(vectors: pa.Array, dims: int) -> tuple[pa.Array, np.ndarray]:
    """Which vectors have ``dims`` finite entries, and those as a matrix."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    entries = pc.fill_null(vectors.filter(fits).flatten().cast(pa.float64()), np.nan)
    matrix = entries.to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(matrix).all(axis=1)
    mask = fits.to_numpy(zero_copy_only=False).copy()
    mask[mask] = finite
    return pa.array(mask), matrix[finite]


def _numbered(matrix: np.ndarray) -> pa.RecordBatch:
    values = pa.array(list(matrix), pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(range(len(matrix)), pa.int32()), values], ["row", "row_values"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows with one number as they stream by; only the sums are held."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, values in zip(batch["row"].to_pylist(), batch["row_values"]):
            entries = values.values.to_numpy()
            sums[row] = sums[row] + entries if row in sums else entries
    for row, values in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([values], pa.list_(pa.float64()))], ["row", "row_values"])


def _total(vectors: DataFrame, column: str, dims: int, measure) -> np.ndarray:
    """The sum over all vectors of ``measure(matrix)``, itself a small matrix.

    Each task adds up its own vectors; the rows of those sums meet by their number.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = measure(_usable(batch[column], dims)[1])
            total = found if total is None else total + found
        if total is not None:
            yield _numbered(total)

    schema = "row int, row_values array<double>"
    parts = vectors.select(column).mapInArrow(partial, schema)
    rows = parts.repartition("row").mapInArrow(_added, schema).toPandas().sort_values("row")
    return np.array(rows["row_values"].tolist(), float)


def refined_eigenvectors(matrix: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns of a symmetric matrix.

    A solution in single precision is corrected by matrix products in double precision
    (the iteration of Ogita and Aishima). Eigenvalues that the error of the moment cannot
    tell apart form a cluster; the small problem inside each cluster, shifted to its mean,
    is solved on its own, after which the next round can separate it.
    """
    size = np.abs(matrix).max(initial=0.0) or 1.0
    scaled, one = matrix / size, np.eye(len(matrix))
    x = np.linalg.eigh(scaled.astype(np.float32))[1].astype(float)
    norm, best = np.linalg.norm(scaled, 2), np.inf
    for _ in range(rounds):
        off, inner = one - x.T @ x, x.T @ scaled @ x
        inner = (inner + inner.T) / 2  # or rounding errors would bend close eigenvectors towards each other
        values = np.diag(inner) / (1 - np.diag(off))
        error = 2 * (np.linalg.norm(inner - np.diag(values), 2) + norm * np.linalg.norm(off, 2))
        if error >= best / 2:  # rounding errors are all that is left
            break
        best = error
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        x = x + x @ np.where(apart, (inner + values[None, :] * off) / np.where(apart, gaps, 1.0), off / 2)
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1):
            if len(cluster) > 1:
                block = x[:, cluster]
                small = block.T @ (scaled - values[cluster].mean() * one) @ block
                x[:, cluster] = block @ np.linalg.eigh((small + small.T) / 2)[1]
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, scaled @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, (x / np.linalg.norm(x, axis=0))[:, order]


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit on every usable vector of an array ``column``; None if there is none.

    Vectors that are null, or have a null or non-finite entry, are left out, as are those
    whose length is not the most frequent one (ties: the longer). The mean is taken off
    before entries are multiplied, so a large common offset costs no precision. Only sums
    of one number per pair of dimensions reach the driver.
    """
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return None
    dims = common["dims"]
    sums = _total(vectors, column, dims, lambda m: np.append(m.sum(axis=0), len(m))[None, :])
    rows, sums = int(sums[0, -1]), sums[0, :-1]
    if not rows:
        return None
    mean = sums / rows
    covariance = _total(vectors, column, dims, lambda m: (m - mean).T @ (m - mean)) / rows
    variances, axes = refined_eigenvectors((covariance + covariance.T) / 2)
    return Whitening(rows, sums, axes.T[:components], np.maximum(variances[:components], 0.0), float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add the whitened coordinates of each usable vector as ``output``; other rows go.

    A coordinate is null where all vectors agree, so that there is no variance to scale.
    Without a model no row stays. An existing column named ``output`` is replaced.
    """
    vectors = vectors.select(*[c for c in vectors.columns if c != output])
    schema = T.StructType([*vectors.schema.fields, T.StructField(output, T.ArrayType(T.DoubleType()))])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims = len(shared.value.sums)
        for batch in batches:
            mask, matrix = _usable(batch[column], dims)
            found = shared.value.project(matrix)
            flat = pa.array(found.ravel(), pa.float64(), mask=np.isnan(found.ravel()))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            kept = batch.filter(mask)
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(ends, flat)], [*batch.schema.names, output])

    return vectors.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, model: Whitening | None, column: str = "whitened") -> float | None:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry.

    Measured on the vectors themselves. Components without variance are left out.
    """
    if model is None or not len(model.variances):
        return None
    products = _total(whitened.select(F.transform(column, lambda c: F.coalesce(c, F.lit(0.0))).alias(column)), column,
                      len(model.variances), lambda m: m.T @ m) / model.rows
    real = model.variances > LEAST_SHARE * model.total_variance
    return float(np.abs(products - np.eye(len(products)))[np.ix_(real, real)].max(initial=0.0))
