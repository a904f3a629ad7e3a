"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The covariance matrix is never built. Its products with blocks of vectors are sums over
the table, which Spark computes where the rows lie; :mod:`clicklens.llm.eigen` finds the
eigenvectors from such products. Only sums with one number for each dimension and vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.eigen import leading_eigenpairs
from clicklens.llm.search import usable
from clicklens.llm.tables import map_batches

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16

_RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    """Lists of `size` numbers as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(rows: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of part(block) over all blocks of `rows`, whose only column holds
    lists of `size` numbers. Every block gives an array of the same shape."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(rows_of(batch.column(0), size)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    shape = part(np.zeros((1, size), np.int64 if kind == "long" else np.float64)).shape
    value = F.col("value") if kind == "double" else F.col("value").cast("decimal(38,0)")
    sums = rows.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum(value).alias("value")).collect()
    out = np.zeros(int(np.prod(shape)), object if kind == "long" else np.float64)
    for place, value in sums:
        out[place] = int(value) if isinstance(value, Decimal) else value
    return out.reshape(shape)


class Centre:
    """Number of fitted vectors and their sums, to centre integer vectors without loss."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n, self.mean = n, np.array([s / n for s in sums])
        self.low = np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)

    def exact(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums in 64 bits: exact where the result fits, whatever its parts are."""
        return x * np.int64(self.n) - self.low

    def centred(self, x: np.ndarray) -> np.ndarray:
        about = x - self.mean
        return np.where(np.abs(about) < 2.0**62 / self.n, self.exact(x) / self.n, about)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The sum of squares of n * x - sums for each row; null where no long can hold it."""
        about = ((x - self.mean) * float(self.n)) ** 2
        return pa.array((self.exact(x) ** 2).sum(1), mask=about.sum(1) >= 2.0**63)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects `vectors` (vec_id, embedding) on their leading principal components.

    Each entry becomes an integer, floor(64 * entry) + 1000000. The components are fitted on the distinct
    integer vectors. One row for each vector and component: vec_id, component (from 1, by falling
    variance), n (fitted vectors), deviation (the squared distance from the centre, times n squared),
    whitened, explained (the component's share of the variance) and identity_error (how
    far the covariance of all whitened values is from the identity).

    Rows whose vector is null or holds null or non-finite entries are left out; repeated rows and rows without
    vec_id stay. Shorter vectors end with zeros. Entries that no long can hold are clipped. There
    are fewer components where the vectors have fewer dimensions or do not vary in more, so none for a single vector."""
    spark = vectors.sparkSession
    edge = F.lit(2.0**60)
    entry = F.transform("embedding", lambda c: F.floor(F.least(edge, F.greatest(-edge, c.cast("double") * SCALE))) + OFFSET)
    own = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), entry.alias("x"))
    size = own.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(size) - F.size("x")))
    own = materialize(own.select("vec_id", filled.alias("x")))
    distinct = materialize(own.select("x").distinct())
    n = distinct.count()
    if n < 2 or not size:
        return spark.createDataFrame([], _RESULT)
    # Halves of 32 bits, so that sums of large entries fit.
    halves = summed(distinct, size, lambda x: np.stack([(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)]), "long")
    centre = Centre(n, [(int(high) << 32) + int(low) for high, low in halves.T])

    def centred(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = centre.centred(rows_of(batch.column(0), size))
        lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, size, dtype=np.int32), pa.array(rows.ravel()))
        return pa.RecordBatch.from_arrays([lists], ["x"])

    fit = materialize(map_batches(distinct, centred, "x array<double>"))
    total = float(summed(fit, size, lambda x: np.array([(x**2).sum()]))[0]) / n
    values, axes = leading_eigenpairs(lambda v: summed(fit, size, lambda x: x.T @ (x @ v)) / n, size, components)
    varied = values > size * np.finfo(float).eps * total
    values, axes = values[varied], axes[:, varied]
    if not len(values):
        return spark.createDataFrame([], _RESULT)
    scaled = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        y = x @ scaled
        return np.vstack([y.T @ y, y.sum(0)]) / n

    found = summed(fit, size, moments)
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())
    count = len(values)

    def project(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = rows_of(batch.column(1), size)
        each = np.repeat(np.arange(len(x)), count)
        columns = [
            batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(each), n)), centre.deviation(x).take(pa.array(each)), pa.array((centre.centred(x) @ scaled).ravel()),
            pa.array(np.tile(values / total, len(x))), pa.array(np.full(len(each), error)),
        ]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _RESULT.split(", ")])

    return map_batches(own, project, _RESULT)
