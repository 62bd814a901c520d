"""Whitening of embeddings: centred vectors as uncorrelated components of unit variance.

The centred rows X are factored as X = QR without ever being in one place. Each
distributed pass sums the Gram matrix of the rows divided by the R found so far,
and its Cholesky factor extends R; a shift keeps the first factor defined however
close to dependent the dimensions are. The passes end once the divided rows are
orthonormal. R is as small as a Gram matrix but holds the data's singular values
to double precision, which the Gram matrix of the plain rows would lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows divided by R count as orthonormal when their Gram matrix is this close to the identity:
# its own Cholesky factor then removes the rest without loss.
CLOSE = 1e-2
# Components whose deviation is a smaller part of the first one's are rounding noise.
NOISE = 1e-9
MOST_PASSES = 12


@dataclass
class Centre:
    """Number of vectors, their length and their sum per dimension."""

    n: int
    sums: list

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) / self.n for s in self.sums])

    def deviation(self, vector: str) -> Column:
        """Squared distance from the centre times ``n`` squared; exact for whole numbers, an error beyond a bigint."""
        offsets = F.zip_with(vector, F.array(*map(F.lit, self.sums)), lambda x, s: x * F.lit(self.n) - s)
        return F.aggregate(offsets, F.lit(type(self.sums[0])(0)).cast("bigint" if isinstance(self.sums[0], int) else "double"), lambda total, d: total + d * d)


def usable(vector: str) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def centre(vectors: DataFrame, vector_col: str = "vector") -> Centre | None:
    """The centre of the vectors of the most frequent length (the greater of equally frequent ones); None without any."""
    entries = vectors.filter(usable(vector_col)).select(F.size(vector_col).alias("length"), F.posexplode(vector_col).alias("place", "x"))
    found = entries.groupBy("length", "place").agg(F.sum("x").alias("total"), F.count("*").alias("n")).collect()
    if not found:
        return None
    n, length = max((row["n"], row["length"]) for row in found)
    return Centre(n, [row["total"] for row in sorted(found, key=lambda row: row["place"]) if row["length"] == length])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _gram(vectors: DataFrame, mean: np.ndarray, divisors: list[np.ndarray], basis: np.ndarray) -> np.ndarray:
    """Sum of the outer products of centred rows times ``basis``, divided by each of ``divisors``."""
    width = basis.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = (_matrix(batch.column(0), len(mean)) - mean) @ basis
            for factor in divisors:
                rows = np.linalg.solve(factor.T, rows.T).T
            total += rows.T @ rows
        at = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["i", "j", "value"])

    gram = np.zeros((width, width))
    for i, j, value in vectors.mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        gram[i, j] = value
    return gram


def _cholesky(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper factor of a Gram matrix, shifted by its rounding error if it isn't clearly positive definite."""
    width = len(gram)
    shift = 0.0 if np.abs(gram - np.eye(width)).max() < CLOSE else 11 * (n * width + width * (width + 1)) * 2.0**-53 * np.linalg.norm(gram, 2)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift *= 10


def triangular_factor(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """R of the QR factorisation of the centred rows of a one-column table of vectors."""
    whole, divisors = np.eye(len(mean)), []
    for _ in range(MOST_PASSES):
        gram = _gram(vectors, mean, divisors, np.eye(len(mean)))
        if not gram.any():
            return gram
        factor = _cholesky(gram, n)
        whole = factor @ whole
        if np.abs(gram - np.eye(len(mean))).max() < CLOSE:
            break
        divisors.append(factor)
    return whole


def whiten(vectors: DataFrame, about: Centre | None = None, components: int = 8, id_col: str = "id", vector_col: str = "vector", carry: tuple[str, ...] = ()) -> DataFrame:
    """The first whitened components of every vector, one row each.

    Columns: id, component (from 1, by falling variance), whitened, explained (the
    component's share of all variance), identity_error (how far the covariance of
    all whitened components is from the identity at most) and the columns ``carry``.

    Vectors that are null, hold null, NaN or infinite entries, or have another length than most
    take no part. Repeated vectors and ids count each time. Dimensions that depend
    on others give no component of their own, so equal vectors and an empty table give no rows.
    """
    spark = vectors.sparkSession
    about = about or centre(vectors, vector_col)
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *carry)
    schema = f"id {kept.schema['id'].dataType.simpleString()}, component int, whitened double, explained double, identity_error double"
    schema += "".join(f", `{name}` {kept.schema[name].dataType.simpleString()}" for name in carry)
    if about is None:
        return spark.createDataFrame([], schema)
    mean, n = about.mean, about.n
    kept = kept.filter(usable("vector") & (F.size("vector") == len(mean)))
    rows = kept.select("vector")
    _, spread, directions = np.linalg.svd(triangular_factor(rows, mean, n))
    found = min(components, int((spread > NOISE * spread[0]).sum()))
    if not found:
        return spark.createDataFrame([], schema)
    explained = (spread**2 / (spread**2).sum())[:found]
    basis = (directions[:found] / spread[:found, None]).T * np.sqrt(n)
    error = float(np.abs(_gram(rows, mean, [], basis) / n - np.eye(found)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch.column("vector"), len(mean)) - mean) @ basis
            source = pa.array(np.repeat(np.arange(len(values)), found))
            numbers = [np.tile(np.arange(1, found + 1, dtype=np.int32), len(values)), values.ravel(), np.tile(explained, len(values)), np.full(values.size, error)]
            columns = [batch.column("id").take(source), *map(pa.array, numbers), *[batch.column(name).take(source) for name in carry]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "whitened", "explained", "identity_error", *carry])

    return kept.mapInArrow(run, schema)
