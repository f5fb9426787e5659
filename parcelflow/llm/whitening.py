"""Whitening of embeddings along their leading principal components.

The components come from a filtered subspace iteration. Each step multiplies a small block Q of
directions by the covariance, as the sum of XᵀXQ over centred blocks of rows, so that only
matrices of the embedding's width reach the driver. A Chebyshev recurrence over these products
damps the unwanted end of the spectrum. QR and a Rayleigh-Ritz step then give the components, and
iteration goes on until their residuals show that they are exact to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import materialize
from parcelflow.sources.shipping import ship_package

SCALE, SHIFT = 1024, 100_000
# Products in one filter; directions kept besides the wanted ones speed up convergence.
DEGREE = 8
_SPARE = 24
# Larger entries have no exact whole number at this scale.
_LARGEST = 2.0**40
_SMALLEST_SHARE = 1e-12
# Whole numbers that differ have a larger variance than this, which rounding of their mean cannot reach.
_NO_VARIANCE = 1e-14


def fixed_point(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, x): vectors as whole numbers ``floor(1024 * c) + 100000``.

    Vectors that are missing, or hold a missing, infinite or undefined entry or one beyond 2**40,
    are left out. So are vectors of another length than most have (the longest of equally common).
    """
    entries = F.col(vector).cast("array<double>")
    usable = F.size(entries) > 0
    usable &= F.forall(entries, lambda c: F.coalesce(F.abs(c) < _LARGEST, F.lit(False)))
    kept = embeddings.where(usable).select(
        F.col(key).alias(key), F.transform(entries, lambda c: F.floor(c * SCALE) + SHIFT).alias("x")
    )
    kept = materialize(kept, "fixed-point")
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size("x") == (lengths.length if lengths else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


@dataclass
class Covariance:
    """The covariance of a table of vectors, as an operator: it is never formed from the rows."""

    rows: DataFrame
    n: int
    sums: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> Covariance:
        """Exact count and sums per dimension."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, x in _blocks(batches):
                n = np.full(x.shape[1], len(x))
                yield pa.record_batch([pa.array(np.arange(len(n))), pa.array(x.sum(axis=0)), pa.array(n)], ["i", "s", "n"])

        parts = rows.select("x").mapInArrow(add, "i bigint, s bigint, n bigint")
        sums = parts.groupBy("i").agg(F.sum(F.col("s").cast("decimal(20,0)")).alias("s"), F.sum("n").alias("n"))
        found = sorted(sums.collect())
        return cls(rows, found[0].n if found else 0, [int(r.s) for r in found])

    def _product(self, directions: np.ndarray, centre: np.ndarray, square: bool) -> np.ndarray:
        """Sum of XᵀXQ over the centred rows, or of (XQ)ᵀ(XQ) if ``square``."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for _, x in _blocks(batches):
                centred = x - centre
                projected = centred @ directions
                total = total + (projected if square else centred).T @ projected
            if not isinstance(total, float):
                names = ["i", *(f"c{j}" for j in range(total.shape[1]))]
                yield pa.record_batch([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], names)

        names = [f"c{j}" for j in range(directions.shape[1])]
        parts = self.rows.select("x").mapInArrow(multiply, "i bigint, " + ", ".join(f"{c} double" for c in names))
        summed = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).collect()
        return np.array([r[1:] for r in sorted(summed)])

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times a block of directions: one pass over the rows."""
        return self._product(directions, self.mean, square=False) / self.n

    def of_projection(self, directions: np.ndarray) -> np.ndarray:
        """Covariance of the rows projected on ``directions``: one pass over the rows."""
        return self._product(directions, self.mean, square=True) / self.n


def _filter(covariance: Covariance, block: np.ndarray, high: float, degree: int) -> np.ndarray:
    """Chebyshev polynomial of the covariance, at most 1 on [0, high] and growing fast above, times ``block``."""
    half = high / 2
    before, now = block, covariance.times(block) / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (covariance.times(now) / half - now) - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return now


def principal_components(
    covariance: Covariance, components: int, rounds: int = 60, tolerance: float = 1e-15
) -> tuple[np.ndarray, np.ndarray, float]:
    """Largest eigenvalues (falling), their unit eigenvectors as columns, and the sum of all eigenvalues.

    A component is accepted when its residual is below ``tolerance`` times the largest eigenvalue,
    or when a further filter no longer lowers it, which is the limit of the arithmetic. Components
    without variance are left out. Raises if ``rounds`` do not suffice.
    """
    width = len(covariance.sums)
    size = min(width, components + _SPARE)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    trace, last = total_variance(covariance), np.inf
    if trace < _NO_VARIANCE:
        return np.empty(0), np.empty((width, 0)), trace
    for _ in range(rounds):
        image = covariance.times(block)
        ritz = block.T @ image
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = slice(0, min(components, size))
        residual = float(np.linalg.norm(image - block * values, axis=0)[wanted].max())
        if residual <= tolerance * values[0] or (residual <= 1e-12 * values[0] and residual > last / 4):
            kept = values[wanted] > max(_NO_VARIANCE, _SMALLEST_SHARE * trace)
            return values[wanted][kept], block[:, wanted][:, kept], trace
        last = residual
        block = np.linalg.qr(_filter(covariance, block, max(values[-1], 1e-6 * values[0]), DEGREE))[0]
    raise ArithmeticError(f"principal components have a residual of {last} after {rounds} rounds")


def total_variance(covariance: Covariance) -> float:
    """Sum of the variances of all dimensions, exact to rounding, by a pass over the rows."""
    mean = F.array(*map(F.lit, covariance.mean.tolist()))
    squares = F.aggregate(
        F.zip_with("x", mean, lambda x, m: (x - m) * (x - m)), F.lit(0.0), lambda total, square: total + square
    )
    return covariance.rows.agg(F.sum(squares)).first()[0] / covariance.n


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum over the dimensions of (n * x - S)²; null where it takes more than 63 bits."""
    far = n * x.astype(object) - sums if n * (int(abs(x).max()) + 1) >= 2**62 else n * x - sums.astype(np.int64)
    if int(abs(far).max()) ** 2 * x.shape[1] < 2**63:
        return (far.astype(np.int64) ** 2).sum(axis=1).tolist()
    return [total if total < 2**63 else None for total in (far.astype(object) ** 2).sum(axis=1)]


def whiten(embeddings: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector on each of the leading components, scaled to unit variance.

    One row per vector and component: ``component`` (from 1, by falling variance), ``n`` (vectors
    fitted on), ``deviation`` (see ``_deviation``), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of ``whitened`` is from
    the identity). ``fixed_point`` says which vectors are left out. Repeated rows count each time.
    Vectors that are all equal have no components, and give no rows.
    """
    ship_package(embeddings.sparkSession)
    rows = fixed_point(embeddings, key, vector)
    kind = dict(rows.dtypes)[key]
    schema = (
        f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    covariance = Covariance.of(rows)
    if not covariance.n:
        return embeddings.sparkSession.createDataFrame([], schema)
    values, directions, trace = principal_components(covariance, components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(covariance.of_projection(scaled) - np.eye(len(values))).max())
    n, mean, sums = covariance.n, covariance.mean, np.array(covariance.sums, object)
    explained = values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches):
            count, width = len(x), len(values)
            each = pa.array(np.repeat(np.arange(count), width))
            columns = [
                batch[key].take(each),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                pa.array(np.full(count * width, n)),
                pa.array(_deviation(x, n, sums), pa.int64()).take(each),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, count)),
                pa.array(np.full(count * width, error)),
            ]
            names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.record_batch(columns, names)

    return rows.mapInArrow(project, schema)
