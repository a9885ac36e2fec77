"""Clusters vectors around centroids with exact integer arithmetic.

Every vector keeps its dot product with every centroid. When centroids move, only the components
that changed are multiplied again and added to the kept products; the squared distances, and with
them the nearest centroid, follow from those. All numbers are integers, so the result is the same
however the vectors are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import checkpointed
from marketlens.workers import share_package

#: Scaled components stay below this, so that a squared distance fits into 64 bits.
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """``vectors`` has vec_id, cluster and distance; ``centroids`` one row of integers for each."""

    vectors: DataFrame
    centroids: np.ndarray


def _scaled(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def _fits(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components, all of them numbers that stay in range."""
    inside = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    return F.coalesce((F.size(vector) == size) & inside, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width).astype(np.int64)


def _list_column(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()).cast(kind))


def move(vectors: np.ndarray, dots: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The dot products after the centroids moved by ``change``."""
    dots = dots.copy()
    for centroid, steps in enumerate(change):
        moved = np.flatnonzero(steps)
        if len(moved):
            dots[:, centroid] += vectors[:, moved] @ steps[moved]
    return dots


def nearest_centroid(vectors: np.ndarray, dots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, the smaller of equals, and its squared distance)."""
    apart = (vectors ** 2).sum(axis=1)[:, None] - 2 * dots + (centroids ** 2).sum(axis=1)
    nearest = apart.argmin(axis=1)
    return nearest, apart[np.arange(len(apart)), nearest]


def _assign(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The vectors with their products and nearest centroids after a move from old to new."""
    k, size = new.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            dots = move(vectors, _matrix(batch.column("dots"), k), new - old)
            cluster, distance = nearest_centroid(vectors, dots, new)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), _list_column(dots, pa.int64()),
                 pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "vector", "dots", "cluster", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(run, f"vec_id {kind}, vector array<int>, dots array<long>, cluster int, distance long")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster keeps its centroid."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            cluster = np.asarray(batch.column("cluster"))
            np.add.at(sums, cluster, np.pad(_matrix(batch.column("vector"), size), ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(sums.ravel()[at])], names=["at", "sum"])

    totals = state.select("cluster", "vector").mapInArrow(add, "at int, sum long").groupBy("at").agg(F.sum("sum").alias("sum"))
    sums = np.zeros(k * (size + 1), np.int64)
    for at, total in totals.collect():
        sums[at] = total
    sums = sums.reshape(k, size + 1)
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: int = 2) -> Clusters:
    """Assigns each of ``vectors`` (vec_id, embedding) to the nearest of ``k`` centroids.

    A component x counts as the integer floor(scale * x). The centroids start as the vectors whose
    ids come first by the SHA-256 of ``<seed>:<vec_id>``. In each of the ``rounds`` every vector goes
    to its nearest centroid and every centroid to the floor of its vectors' mean; then vectors are
    assigned once more. Equal distances go to the smaller number, and a centroid without vectors
    stays where it is.

    Vectors take no part if they are null, haven't exactly ``size`` components, hold a null, NaN or
    infinite one, or one whose scaled magnitude is 2^27 or more. Repeated rows count each. With fewer
    than ``k`` vectors there are as many centroids as vectors. Other columns are ignored.

    The vectors' products are kept in Spark's cache for one round each; a lost executor's part is
    computed again.
    """
    spark = vectors.sparkSession
    share_package(spark)
    embedding = F.col("embedding")
    kept = vectors.select("vec_id", "embedding").where(_fits(embedding, size, scale))
    kept = kept.select("vec_id", _scaled(embedding, scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return Clusters(spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), centroids)
    state = kept.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    state = _assign(state, np.zeros_like(centroids), centroids).persist()
    for _ in range(rounds):
        moved = _means(state, centroids)
        if (moved == centroids).all():
            break
        before, state = state, _assign(state, centroids, moved).persist()
        state.count()
        before.unpersist()
        centroids = moved
    found = checkpointed(state.select("vec_id", "cluster", "distance"))
    state.unpersist()
    return Clusters(found, centroids)
