"""Whitening of vectors through the leading components of their covariance.

Golub-Kahan-Lanczos bidiagonalisation: starting from a random direction v, the table of centred
rows X gives u = Xv and then the next direction from X'u.  Both products run over all rows at
once and leave only numbers as long as a vector.  A u is as long as the table, so it is never
stored: it equals Xw for a short vector w, which is kept instead.  New directions of either kind
are made orthogonal to all before them.  The singular values of the small bidiagonal matrix give
the deviations, its right vectors the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import work_dir

#: A direction shorter than this share of the table's size is rounding error.
NEGLIGIBLE = 1e-10


def quantize(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Turn a vector into whole numbers, floor(scale * x) + shift; null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(centred: DataFrame, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of rows of `product`, an array of numbers of one size."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product(_matrix(batch["centred"])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = centred.select("centred").mapInArrow(added, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(sums.collect())])


def components(centred: DataFrame, size: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """All components of a table of centred rows, as columns, with their singular values, falling.

    `centred` is a list of `size` numbers per row.  Takes one pass over the rows per number, so
    that equal deviations are all found.  A direction without any deviation gets the value 0.
    """
    rng = np.random.default_rng(seed)
    right = np.zeros((size, size))   # directions v
    short = np.zeros((size, size))   # the w of each u = Xw
    back = np.zeros((size, size))    # X'u
    diagonal, above = np.zeros(size), np.zeros(size)
    rest, scale = np.zeros(size), 0.0
    for k in range(size):
        length = np.linalg.norm(rest)
        if length > NEGLIGIBLE * scale:
            above[k - 1] = length
        else:  # the directions so far are closed under both products; go on in a new one
            rest = rng.standard_normal(size)
        for _ in range(2):
            rest = rest - right[:, :k] @ (right[:, :k].T @ rest)
        right[:, k] = rest / np.linalg.norm(rest)
        way = right[:, k] - (above[k - 1] * short[:, k - 1] if k else 0)
        ways = np.column_stack([short[:, :k], way])

        def products(rows: np.ndarray, ways: np.ndarray = ways) -> np.ndarray:
            left = rows @ ways
            return np.concatenate([left.T @ left[:, -1], rows.T @ left[:, -1]])

        found = _total(centred, products)
        if not len(found):
            break
        shared, square, returned = found[:k], found[k], found[k + 1:]
        square -= shared @ shared
        scale = max(scale, np.sqrt(max(square, 0.0)))
        if square > (NEGLIGIBLE * scale) ** 2:
            diagonal[k] = np.sqrt(square)
            short[:, k] = (way - short[:, :k] @ shared) / diagonal[k]
            back[:, k] = (returned - back[:, :k] @ shared) / diagonal[k]
        rest = back[:, k] - diagonal[k] * right[:, k]
        for _ in range(2):
            rest = rest - right[:, :k + 1] @ (right[:, :k + 1].T @ rest)
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return right @ turned.T, values


def whiten(vectors: DataFrame, limit: int = 32) -> DataFrame:
    """Project vectors on their leading components, each scaled to a deviation of 1.

    `vectors` has vec_id and vector (array of whole numbers).  Rows without a vector take no
    part; a number that one vector lacks counts as 0.  Returns a row for each vector and
    component up to `limit`, by falling deviation: vec_id, component from 1, n (number of
    vectors), deviation (squared distance from the mean, times n squared, exact), whitened,
    explained (the component's share of the total variance) and identity_error (how far the
    covariance of the whitened numbers is from the identity).  Components without any
    deviation are left out, so equal vectors, or a single one, give no row.  Repeated rows and
    null ids stay; further columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector")
    n, size = usable.agg(F.count("vector"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    even = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    sums = usable.select(F.posexplode(even)).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    path = work_dir(spark, "whitening")
    exact = F.zip_with(even, F.lit([row.total for row in sorted(sums)]).cast("array<long>"), lambda x, s: x * n - s)
    squares = F.aggregate("exact", F.lit(0).cast("decimal(38,0)"),
                          lambda total, x: (total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"))
    usable.select("vec_id", exact.alias("exact")).select(
        "vec_id", squares.alias("deviation"), F.transform("exact", lambda x: x.cast("double") / n).alias("centred")).write.parquet(path)
    centred = spark.read.parquet(path)
    found, values = components(centred, size)
    kept = min(limit, int((values > 1e-9 * values.max(initial=0)).sum()))
    scaled = found[:, :kept] / (values[:kept] / np.sqrt(max(n, 1)))

    def moments(rows: np.ndarray) -> np.ndarray:
        white = rows @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    error = 0.0
    if kept:
        both = _total(centred, moments) / n
        error = float(np.abs(both[kept:].reshape(kept, kept) - np.outer(both[:kept], both[:kept]) - np.eye(kept)).max())
    shares = values[:kept] ** 2 / (values @ values) if kept else np.zeros(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if kept else ():
            rows = np.repeat(np.arange(len(batch)), kept)
            whitened = _matrix(batch["centred"]) @ scaled if len(batch) else np.zeros((0, kept))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(rows)), "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(batch)),
                "deviation": batch["deviation"].take(pa.array(rows)), "whitened": whitened.ravel(),
                "explained": np.tile(shares, len(batch))})

    projected = centred.mapInArrow(
        project, f"vec_id {centred.schema['vec_id'].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double, explained double")
    return projected.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                            F.lit(error).alias("identity_error"))
