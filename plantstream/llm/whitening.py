"""Whitens vectors with their leading principal components, found without a covariance matrix.

The covariance is only ever multiplied with a few directions at a time: every
task centres its vectors and multiplies them, and the small products are added
up.  Around that product runs the Jacobi-Davidson method.  A search space gives
the best approximate components (Rayleigh-Ritz), a few steps of the minimal
residual method solve the correction equation of each of them, all side by
side, and the corrections widen the space.  Components whose residual is down
to rounding errors are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import quoted, written

# Residual, as a share of the largest variance, that counts as exact: a few hundred rounding errors.
EXACT = 1e-13
# Steps on each correction equation, further directions searched beside the wanted ones, and the widest search space.
STEPS, SPARE, WIDEST = 6, 2, 96

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned; components are columns, by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Directions that ``new`` adds to the orthonormal columns of ``others``."""
    for _ in range(3):  # each pass also removes the errors that the one before magnified
        for old in others:
            new = new - old @ (old.T @ new)
        size = np.linalg.norm(new, axis=0)
        new, left = np.linalg.qr(new[:, size > 0] / size[size > 0])
        new = new[:, np.abs(np.diag(left)) > 1e-8]
    return new


def _corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions of the correction equations, one for each residual.

    Each lies in the space that the residual and its images span, outside
    ``found``, and makes what is left of its equation as small as possible.
    """
    size = np.linalg.norm(residuals, axis=0)
    steps, last = [-residuals / size], np.zeros_like(residuals)
    diagonal, beside = [], []
    for _ in range(STEPS):
        image = product(steps[-1])
        image = image - found @ (found.T @ image) - values * steps[-1]
        diagonal.append((steps[-1] * image).sum(axis=0))
        for old in steps:
            image = image - old * (old * image).sum(axis=0)
        beside.append(np.linalg.norm(image, axis=0))
        steps.append(np.divide(image, beside[-1], out=np.zeros_like(image), where=beside[-1] > 1e-12 * np.abs(values).max()))
    for i in range(len(size)):
        table = np.zeros((STEPS + 1, STEPS))
        for j in range(STEPS):
            table[j, j], table[j + 1, j] = diagonal[j][i], beside[j][i]
            if j + 1 < STEPS:
                table[j, j + 1] = beside[j][i]
        weights = np.linalg.lstsq(table, np.r_[size[i], np.zeros(STEPS)], rcond=None)[0]
        last[:, i] = sum(w * step[:, i] for w, step in zip(weights, steps))
    return last


def leading_components(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric map of ``size`` dimensions, and their unit eigenvectors."""
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).normal(size=(size, min(size, count + SPARE))))
    images = product(basis)
    while True:
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = max(1, count - len(values))
        residuals = images[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        residuals = residuals - locked @ (locked.T @ residuals)
        largest = max([*values, *np.abs(ritz)])
        exact = np.linalg.norm(residuals, axis=0) <= EXACT * largest
        if basis.shape[1] + len(values) == size:  # nothing is left to search
            exact[:] = True
        done = len(exact) if exact.all() else int(exact.argmin())
        locked, values = np.hstack([locked, basis[:, :done]]), np.r_[values, ritz[:done]]
        basis, images, ritz, residuals = basis[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        # A component that turned up late may be larger than one locked before.
        if len(values) >= count and (not len(ritz) or ritz[0] <= np.sort(values)[-count]):
            order = np.argsort(-values, kind="stable")[:count]
            return values[order], locked[:, order]
        if not residuals.shape[1]:
            residuals = images[:, :1] - basis[:, :1] * ritz[:1]
        n = residuals.shape[1]
        if basis.shape[1] + n > WIDEST:
            basis, images = basis[:, :WIDEST // 2], images[:, :WIDEST // 2]
        found = np.hstack([locked, basis[:, :n]])
        new = _corrections(product, found, ritz[:n], residuals)
        new = _orthonormal(np.hstack([new, residuals]) if size <= WIDEST else new, locked, basis)
        new = new[:, :size - len(values) - basis.shape[1]]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def _summed(blocks: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of vectors of the array that ``measure`` makes of each."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(np.frombuffer(raw).reshape(-1, size)).ravel() for part in parts for raw in part["block"])
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    summed = blocks.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(summed.collect())])


def _blocks(vectors: DataFrame, name: str, size: int) -> DataFrame:
    """Vectors of ``size`` entries as rows of bytes that each hold many of them."""

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield pd.DataFrame({"block": [np.stack(part["vector"]).astype(np.float64).tobytes()]})

    return written(vectors.where(F.size("vector") == size).mapInPandas(pack, "block binary"), name)


def fit_whitening(vectors: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening:
    """Learn the mean and the leading components of all usable vectors; the covariance is divided by their number.

    Null vectors and vectors with a null or non-finite entry take no part, nor
    do vectors whose length isn't the commonest one.  Repeated rows count each
    time.  Components without any variance are left out, so there can be fewer
    than asked for, and none in an empty table.
    """
    rows = vectors.select(quoted(vector_col).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().where("size > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    size, n = common["size"], common["count"]
    blocks = _blocks(rows, "whitening-vectors", size)
    sums = _summed(blocks, size, lambda x: x.sum(axis=0))
    mean = sums / n
    total = float(_summed(blocks, size, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)

        return _summed(blocks, size, measure).reshape(directions.shape) / n

    variances, found = leading_components(product, size, components)
    real = variances > EXACT * max(total, 0.0)
    return Whitening(n, sums, found[:, real], variances[real], total)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Adds ``whitened``, the centred vector along each component in units of its standard deviation.

    It is null where the model has no use for the vector (see
    :func:`fit_whitening`).  A column of that name is replaced.
    """
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(column) - mean) @ scaled) if len(column) else [], index=column.index, dtype=object)

    vector = quoted(vector_col).cast("array<double>")
    fits = usable(vector) & (F.size(vector) == len(mean))
    blank = F.array_repeat(F.lit(0.0), len(mean))
    others = [quoted(c) for c in vectors.columns if c.lower() != "whitened"]
    if not model.rows:
        return vectors.select(*others, F.lit(None).cast("array<double>").alias("whitened"))
    return vectors.select(*others, F.when(fits, project(F.when(fits, vector).otherwise(blank))).alias("whitened"))


def whiteness_error(whitened: DataFrame) -> float:
    """The largest entry, in size, of the covariance of the column ``whitened`` minus the identity; 0 without rows."""
    rows = whitened.select(F.col("whitened").alias("vector")).where("vector is not null")
    first = rows.select(F.size("vector")).first()
    if first is None or not first[0]:
        return 0.0
    size = first[0]
    blocks = _blocks(rows, "whitening-check", size)
    products = _summed(blocks, size, lambda x: np.vstack([x.T @ x, x.sum(axis=0), np.full(size, len(x))])).reshape(size + 2, size)
    n, mean = products[-1, 0], products[-2] / products[-1, 0]
    return float(np.abs(products[:size] / n - np.outer(mean, mean) - np.eye(size)).max())
