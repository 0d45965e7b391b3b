"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The components are eigenvectors of the covariance matrix, which is never
formed.  Spark multiplies it with a few vectors at a time, in one pass over the
embeddings, and a block Jacobi-Davidson iteration asks for these products: the
best approximations from a small subspace (Rayleigh-Ritz) are improved by
corrections orthogonal to them, each found by a few steps of MINRES, which all
share their passes.  An eigenvector is locked once its residual has reached
double precision, and later ones are kept orthogonal to it.

Only matrices of (dimensions x a few columns) reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.documents import settled

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Components that are returned, at most.
COMPONENTS = 8

#: Entries are compared as integers, so that means and deviations are exact: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000

#: MINRES steps for each correction, and columns of the subspace before it shrinks to its best part.
INNER_STEPS = 3
WIDEST = 64

EPSILON = float(np.finfo(float).eps)

Product = Callable[[np.ndarray], np.ndarray]


def unit(columns: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(columns, axis=0)
    return columns / np.where(lengths > 0, lengths, 1)


def added_directions(columns: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal columns of ``known``; none if they add nothing."""
    columns = unit(columns)
    for _ in range(2):
        for base in known:
            columns = columns - base @ (base.T @ columns)
        left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, sizes > 1e-10]
    return columns


def corrections(multiply: Product, shifts: np.ndarray, known: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (V - shift) t = -residual, all orthogonal to ``known``: MINRES, side by side."""
    outside = lambda y: y - known @ (known.T @ y)
    divided = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    v = outside(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v, before, found = divided(v, np.broadcast_to(beta, v.shape)), np.zeros_like(v), np.zeros_like(v)
    w_old, w, rest = np.zeros_like(v), np.zeros_like(v), beta
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        image = outside(multiply(v) - v * shifts)
        alpha = (v * image).sum(0)
        following = image - v * alpha - before * beta
        beta_next = np.linalg.norm(following, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        diagonal = np.hypot(delta, beta_next)
        w_old, w = w, divided(v - w_old * (sin_old * beta) - w * (sin * alpha + cos_old * cos * beta), np.broadcast_to(diagonal, v.shape))
        cos_old, cos, sin_old, sin = cos, divided(delta, diagonal), sin, divided(beta_next, diagonal)
        found += w * (cos * rest)
        rest = -sin * rest
        before, v, beta = v, divided(following, np.broadcast_to(beta_next, v.shape)), beta_next
    return found


def leading_eigenpairs(multiply: Product, dimensions: int, wanted: int, trace: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    ``multiply`` gives the matrix times some columns.  Eigenvalues that are
    zero to double precision are left out.
    """
    values, locked = np.zeros(0), np.zeros((dimensions, 0))
    wanted = min(wanted, dimensions)
    basis = added_directions(np.random.default_rng(7).standard_normal((dimensions, min(2 * wanted, dimensions))))
    images = multiply(basis)
    while basis.shape[1] and len(values) < wanted:
        small = basis.T @ images
        thetas, mix = np.linalg.eigh((small + small.T) / 2)
        thetas, mix = thetas[::-1], mix[:, ::-1]
        basis, images = basis @ mix, images @ mix
        residuals = images - basis * thetas
        residuals -= locked @ (locked.T @ residuals)
        exact = EPSILON * dimensions * max([thetas[0], *values])
        complete = basis.shape[1] + len(values) == dimensions
        done = 0
        while done < basis.shape[1] and len(values) + done < wanted and (complete or np.linalg.norm(residuals[:, done]) <= exact):
            done += 1
        values, locked = np.concatenate([values, thetas[:done]]), np.hstack([locked, basis[:, :done]])
        basis, images, thetas, residuals = basis[:, done:], images[:, done:], thetas[done:], residuals[:, done:]
        missing = wanted - len(values)
        if not missing or not basis.shape[1] or thetas[0] <= EPSILON * dimensions * trace:
            break
        if basis.shape[1] + missing > WIDEST:
            basis, images = basis[:, :2 * missing], images[:, :2 * missing]
        near = basis[:, :missing]
        wishes = corrections(multiply, thetas[:missing], np.hstack([locked, near]), residuals[:, :missing])
        added = added_directions(wishes, locked, basis)
        if not added.shape[1]:
            added = added_directions(np.random.default_rng(basis.shape[1]).standard_normal((dimensions, missing)), locked, basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, multiply(added)])
    kept = values > EPSILON * dimensions * trace
    return values[kept], locked[:, kept]


@dataclass
class Whitening:
    """Sums of all vectors and the leading components: eigenvalues, unit eigenvectors as columns, the covariance's trace."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean; whole numbers are subtracted before anything is rounded."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of (n * x - sums)**2 of each vector, exact; null beyond the range of a long."""
        apart = np.int64(self.n) * x - self.sums
        # whole numbers wrap around at 2**64, so a sum within the range is right whatever came before it
        fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        return pa.array((apart * apart).sum(1), mask=~fits)


def entries(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of a matrix."""
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def integer_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and x, the integer vector, of every row with a usable vector."""
    beyond = float(2 ** 40)
    given = embeddings.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("given"))
    unusable = F.exists("given", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > beyond))
    rows = given.where(F.col("given").isNotNull() & (F.size("given") > 0) & ~unusable)
    return rows.select("key", F.transform("given", lambda c: F.floor(SCALE * c).cast("long") + SHIFT).alias("x"))


def summed(vectors: DataFrame, dimensions: int, columns: int, kind: str, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``partial`` gives for some of them: a matrix of (dimensions x columns)."""
    names = [f"y{i}" for i in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(entries(batch)) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), *(pa.array(total[:, i]) for i in range(columns))], ["row", *names])

    parts = vectors.select("x").mapInArrow(run, ", ".join(["row BIGINT", *(f"{name} {kind}" for name in names)]))
    rows = parts.groupBy("row").agg(*[F.sum(name).alias(name) for name in names]).collect()
    return np.array([tuple(r)[1:] for r in sorted(rows)]).reshape(dimensions, columns)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of ``vectors`` (column x, all of one length); None for an empty table."""
    first = vectors.select(F.size("x").alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    totals = summed(vectors, size, 2, "BIGINT", lambda x: np.stack([x.sum(0), np.full(size, len(x))], axis=1))
    fitted = Whitening(int(totals[0, 1]), totals[:, 0], 0.0, np.zeros(0), np.zeros((size, 0)))

    def multiply(columns: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            apart = fitted.centred(x)
            return apart.T @ (apart @ columns)
        return summed(vectors, size, columns.shape[1], "DOUBLE", partial) / fitted.n

    trace = float(summed(vectors, size, 1, "DOUBLE", lambda x: (fitted.centred(x) ** 2).sum(0)[:, None]).sum()) / fitted.n
    values, directions = leading_eigenpairs(multiply, size, components, trace)
    return Whitening(fitted.n, fitted.sums, trace, values, directions)


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates on the leading principal components, each of variance one.

    One row for each vector and component: ``key``, component (from 1, by
    falling variance), n (vectors), deviation (squared distance from the mean,
    times n squared, in integer units; null where a long can't hold it), whitened,
    explained (the component's part of the total variance) and identity_error
    (how far the covariance of all whitened vectors is from the identity).

    Left out are rows whose vector is null or empty, holds null, NaN or an
    entry beyond 2**40, or has another length than most vectors.  Repeated
    rows count each time.  A direction without variance has no component: a
    table with a single vector, or only equal ones, gives no rows, like an
    empty one.  Columns other than ``key`` and ``vector`` are not read.
    """
    usable = settled(integer_vectors(embeddings, key, vector))
    kind = usable.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    usual = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = usable.where(F.size("x") == (usual["size"] if usual else 0))
    fitted = fit_whitening(vectors, components)
    found = 0 if fitted is None else len(fitted.values)
    if not found:
        return usable.sparkSession.createDataFrame([], schema)

    def products(x: np.ndarray) -> np.ndarray:
        w = fitted.whitened(x)
        return np.concatenate([w.T @ w, w.sum(0)[:, None]], axis=1)

    moments = summed(vectors, found, found + 1, "DOUBLE", products) / fitted.n
    mean = moments[:, found]
    error = float(np.abs(moments[:, :found] - np.outer(mean, mean) - np.eye(found)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = entries(batch), len(batch) * found
            each = np.repeat(np.arange(len(batch)), found)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))), pa.array(np.full(rows, fitted.n)),
                 fitted.deviations(x).take(pa.array(each)), pa.array(fitted.whitened(x).ravel()),
                 pa.array(np.tile(fitted.values / fitted.trace, len(batch))), pa.array(np.full(rows, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, area: str) -> DataFrame:
    """The ``embeddings`` table on its eight leading principal components."""
    return whiten(spark.read.parquet(f"{area.rstrip('/')}/embeddings.parquet"))
