"""Whitening of embeddings through the variances of sums.

Vectors are made whole numbers, so that every sum over them is exact. Spark adds up
the squares of each centred dimension and of the sum of each pair of dimensions.
Since var(a + b) = var(a) + var(b) + 2 cov(a, b), these variances hold the whole
covariance matrix. It has one row per dimension, however many vectors there are, so
its eigenvectors are found on Spark's driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved

LARGEST = 1 << 53  # whole numbers from here on are not exact as doubles
RANK = 1e-10  # eigenvalues below this share of the largest one are rounding errors
BLOCK = 4096  # vectors whose pairs of dimensions are added at a time


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: `n` vectors of whole numbers floor(scale * entry) + offset
    with `sums` by dimension; their `eigenvalues`, falling, `axes` and total variance."""

    scale: int
    offset: int
    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    axes: np.ndarray
    variance: float

    def read(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which of `vectors` can be used, and those as whole numbers."""
        return whole_numbers(vectors, len(self.sums), self.scale, self.offset)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """`x` less the mean, along each axis, with unit variance. The mean's whole part is taken off first, exactly."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole - rest) @ self.axes / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - sum)^2 over the dimensions of each vector; null beyond 64 bits."""
        off = x.astype(object) * self.n - np.array(self.sums, object)
        return [d if d < 1 << 63 else None for d in (off * off).sum(axis=1)]


def whole_numbers(vectors: pa.Array, width: int, scale: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of `vectors` have `width` finite entries, and floor(scale * entry) + offset for those."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False) & (width > 0)
    entries = vectors.filter(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(entries * scale).reshape(-1, max(1, width))
    fine = (np.abs(scaled) < LARGEST).all(axis=1)  # false for what is no number, too
    usable[usable] = fine
    return usable, scaled[fine].astype(np.int64) + offset


def _added(vectors: DataFrame, sums_of) -> DataFrame:
    """Exact totals of what `sums_of` finds in each batch of vectors: rows of `width`, `i`, `j` and a whole number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[tuple[int, int, int]] = Counter()
        for batch in batches:
            for width, i, sums in sums_of(batch.column(0)):
                for j, total in enumerate(sums, i):
                    totals[width, i, j] += int(total)
        if totals:
            width, i, j = (pa.array(k, pa.int32()) for k in zip(*totals))
            total = pa.array(map(Decimal, totals.values()), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([width, i, j, total], ["width", "i", "j", "total"])

    partial = vectors.mapInArrow(add, "width int, i int, j int, total decimal(38,0)")
    return partial.groupBy("width", "i", "j").agg(F.sum("total").alias("total"))


def _squares(y: np.ndarray) -> np.ndarray:
    """Column sums of squares, in unbounded integers where 64 bits may not do."""
    if y.size and int(np.abs(y).max()) ** 2 * len(y) >= 1 << 63:
        y = y.astype(object)
    return (y * y).sum(axis=0)


def fit_whitening(vectors: DataFrame, most: int = 32, scale: int = 64, offset: int = 1_000_000,
                  vector_col: str = "embedding") -> Whitening:
    """Fit the first `most` whitened components to all usable vectors.

    Null vectors and those with null, non-finite or huge entries (`scale` times as
    large as 2^53) are left out. So are vectors of another length than the most
    frequent one (the longest of several). Repeated vectors count repeatedly. There
    are fewer components if the vectors vary in fewer directions.
    """
    vectors = vectors.select(F.col(vector_col))

    def sums(column: pa.Array) -> Iterator[tuple[int, int, list[int]]]:
        for width in pc.unique(pc.list_value_length(column).drop_null()).to_pylist():
            _, x = whole_numbers(column, width, scale, offset)
            if len(x):
                yield width, -1, [len(x)]
                yield width, 0, x.sum(axis=0, dtype=object)

    found = saved(_added(vectors, sums), "vector-sums")
    widths = found.where("i = -1").select("width", F.col("total").alias("n"))
    width = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if width is None:
        return Whitening(scale, offset, 0, [], np.empty(0), np.empty((0, 0)), 0.0)
    width, n = width["width"], int(width["n"])
    total = {r["j"]: int(r["total"]) for r in found.where((F.col("width") == width) & (F.col("i") == 0)).collect()}
    sums_x = [total[j] for j in range(width)]
    centre = np.array([s // n for s in sums_x], np.int64)

    def squares(column: pa.Array) -> Iterator[tuple[int, int, list[int]]]:
        y = whole_numbers(column, width, scale, offset)[1] - centre
        for block in (y[at:at + BLOCK] for at in range(0, len(y), BLOCK)):
            yield width, -1, _squares(block)
            for i in range(width - 1):
                yield width, i, [0, *_squares(block[:, i + 1:] + block[:, i:i + 1])]

    rest = [s % n for s in sums_x]  # sums after centring on whole numbers
    alone, pairs = np.zeros(width, object), np.zeros((width, width), object)
    for r in _added(vectors, squares).collect():
        i, j, square = r["i"], r["j"], int(r["total"])
        if i < 0:
            alone[j + 1] = n * square - rest[j + 1] ** 2
        elif i < j:
            pairs[i, j] = n * square - (rest[i] + rest[j]) ** 2
    covariance = np.diag([v / n ** 2 for v in alone])
    for i in range(width):
        for j in range(i + 1, width):
            covariance[i, j] = covariance[j, i] = (pairs[i, j] - alone[i] - alone[j]) / (2 * n ** 2)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(most, int((values > max(values[0], 0) * RANK).sum()))
    return Whitening(scale, offset, n, sums_x, values[:kept], axes[:, :kept], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The id, exact `deviation` and `whitened` components of every usable vector; see `fit_whitening`."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = model.read(batch.column(1))
            if len(x):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).filter(pa.array(usable)), pa.array(model.deviations(x), pa.int64()),
                    pa.array(list(model.whitened(x)), pa.list_(pa.float64()))], [id_col, "deviation", "whitened"])

    source = vectors.select(F.col(id_col), F.col(vector_col))
    return source.mapInArrow(apply, f"`{id_col}` {source.schema[0].dataType.simpleString()}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """The largest absolute difference between the covariance of the whitened vectors and the identity."""
    size = len(model.eigenvalues)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            x = model.read(batch.column(0))[1]
            if len(x):
                w = model.whitened(x)
                total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    if not size:
        return 0.0
    sums = vectors.select(F.col(vector_col)).mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.array([r["total"] for r in sums.orderBy("at").collect()]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())
