"""Whitening of embeddings: uncorrelated components of equal variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut_lineage, read_table, share_code
from ledgerflow.llm.contour import largest_eigenpairs

COMPONENTS = 16
# Entries become whole numbers of this many steps per unit, moved up by the offset.
STEPS, OFFSET = 64, 1_000_000
# Larger entries would not leave room for exact sums.
LARGEST = 2.0**39
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Whitening:
    """What the fit learned: ``near`` + ``rest`` is the mean, in whole numbers and what is left of them."""

    n: int
    near: np.ndarray
    rest: np.ndarray
    left: np.ndarray  # n * rest, exactly
    projection: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.near).astype(float) - self.rest

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The squared distance of n * x from the sum of all vectors, exactly; NULL if it passes 64 bits."""
        too_large = np.square(self.n * self.centred(x)).sum(axis=1) > 9e18
        with np.errstate(over="ignore"):
            exact = np.square(self.n * (x - self.near) - self.left).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=too_large)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers of every usable vector.

    Vectors that are NULL, empty, or hold NULL, non-finite or huge entries are
    left out, and so are those of another length than most (the longer if two
    lengths are equally frequent).
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    rows = embeddings.where(usable & (F.size("embedding") > 0))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return rows.where(F.size("embedding") == (lengths["size"] if lengths else 0)).select("vec_id", x.alias("x"))


def sums(fit: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and their sum in every dimension, exactly."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = matrix(batch["x"]).sum(axis=0)
                yield pa.record_batch({"n": [batch.num_rows], "total": [total.tolist()]})

    parts = fit.mapInArrow(add, "n long, total array<long>").select("n", F.posexplode("total").alias("place", "value"))
    totals = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("s"))
    rows = totals.orderBy("place").collect()
    return (rows[0]["n"], [int(row["s"]) for row in rows]) if rows else (0, [])


def covariance(fit: DataFrame, whitening: Whitening) -> np.ndarray:
    """The covariance of the whitened vectors of ``fit``.

    Each task sends one matrix, whose size depends on the dimensions only.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            z = whitening.centred(matrix(batch["x"])) @ whitening.projection if batch.num_rows else np.zeros((0, 1))
            total = total + z.T @ z
        if np.ndim(total) == 2:
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()), "value": list(total)})

    parts = fit.mapInArrow(multiply, "row int, value array<double>")
    cells = parts.select("row", F.posexplode("value").alias("column", "value")).groupBy("row", "column").agg(F.sum("value"))
    size = whitening.projection.shape[1]
    result = np.zeros((size, size))
    for row, column, value in cells.collect():
        result[row, column] = value / whitening.n
    return (result + result.T) / 2


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector projected on the main components, each scaled to variance 1.

    Mean and covariance come from all distinct vectors, so copies do not pull
    them.  Returns one row per vector and ``component`` (from 1, by falling
    variance): ``n`` distinct vectors, ``deviation`` from the mean (of n times
    the vector, squared, exact; NULL beyond 64 bits), the ``whitened`` value,
    the share of all variance ``explained`` and the ``identity_error`` of the
    result's covariance.  Components without variance do not exist: equal
    vectors alone give no rows.  ``usable_vectors`` says which rows take part;
    repeated ids are rows of their own.
    """
    share_code(embeddings.sparkSession)
    vectors = usable_vectors(embeddings.select("vec_id", "embedding"))
    fit = cut_lineage(vectors.select("x").distinct())
    n, s = sums(fit)
    near = [round(total / n) for total in s]
    left = [total - n * whole for total, whole in zip(s, near)]
    whitening = Whitening(n, np.array(near, np.int64), np.array([v / n for v in left]), np.array(left, np.int64), np.eye(len(s)))
    v = covariance(fit, whitening)
    values, vectors_of = largest_eigenpairs(v, components) if n else (np.zeros(0), v)
    whitening.projection = vectors_of / np.sqrt(values) if len(values) else np.zeros((len(s), 0))
    explained = values / np.trace(v) if len(values) else values
    error = float(np.abs(covariance(fit, whitening) - np.eye(len(values))).max()) if len(values) else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = matrix(batch["x"])
            each = pa.array(np.repeat(np.arange(len(x)), count))
            size = len(each)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(each),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(size, n)),
                "deviation": whitening.deviation(x).take(each),
                "whitened": (whitening.centred(x) @ whitening.projection).reshape(-1),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(size, error),
            })

    return vectors.mapInArrow(apply, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {RESULT}")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The main components of every vector of ``embeddings``."""
    return whiten(read_table(spark, folder, "embeddings"))
