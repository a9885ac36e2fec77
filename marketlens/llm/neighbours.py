"""Approximate nearest neighbours with a forest of random-projection trees.

A bounded sample of the vectors fixes the trees' planes. Every vector is then sent to its leaf in
each tree. A query walks all trees through one priority queue, nearest planes first, until the
leaves it has reached hold enough vectors; those are measured exactly where the leaves lie.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import checkpointed
from marketlens.workers import share_package


class Forest(NamedTuple):
    """The trees' inner nodes in one list. A child below 0 is leaf -1 - child."""

    roots: list[int]
    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int


def grow(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 0) -> Forest:
    """Trees that split the sample at the median of a random direction down to ``leaf_size``."""
    random = np.random.default_rng(seed)
    planes, offsets, children, roots, leaves = [], [], [], [], 0
    for _ in range(trees):
        roots.append(len(planes))
        waiting = [(np.arange(len(sample)), None, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = -1 - leaves
            if len(rows) > leaf_size or parent is None:
                direction = random.standard_normal(sample.shape[1])
                direction /= np.linalg.norm(direction)
                along = sample[rows] @ direction
                middle = float(np.median(along)) if len(rows) else 0.0
                left = along < middle
                if parent is None or 0 < left.sum() < len(rows):
                    node = len(planes)
                    planes.append(direction)
                    offsets.append(middle)
                    children.append([0, 0])
                    waiting += [(rows[left], node, 0), (rows[~left], node, 1)]
            if node < 0:
                leaves += 1
            if parent is not None:
                children[parent][side] = node
    return Forest(roots, np.array(planes), np.array(offsets), np.array(children), leaves)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree."""
    found = np.empty((len(vectors), len(forest.roots)), np.int32)
    for tree, root in enumerate(forest.roots):
        node = np.full(len(vectors), root)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            right = np.einsum("ij,ij->i", vectors[inner], forest.planes[at]) >= forest.offsets[at]
            node[inner] = forest.children[at, right.astype(int)]
        found[:, tree] = -1 - node
    return found


def search(forest: Forest, sizes: np.ndarray, query: np.ndarray, wanted: int) -> list[int]:
    """The leaves a query reaches, best first, until they hold ``wanted`` vectors.

    All trees share the queue. A branch waits there with the smallest distance to a plane that
    the query had to cross to reach it."""
    margins = (forest.planes @ query - forest.offsets).tolist()
    children = forest.children
    queue = [(0.0, root) for root in forest.roots]
    reached, total = [], 0
    while queue and total < wanted:
        crossed, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[node]
            near, far = (children[node, 1], children[node, 0]) if margin >= 0 else (children[node, 0], children[node, 1])
            heapq.heappush(queue, (max(crossed, abs(margin)), int(far)))
            node = int(near)
        leaf = -1 - node
        if sizes[leaf]:
            reached.append(leaf)
            total += int(sizes[leaf])
    return reached


def needed_share(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> float:
    """How many entries a query has to look at, as a multiple of the vectors, to find this share of its k
    nearest neighbours; measured on some of the sample's vectors against all of it."""
    leaves = leaves_of(forest, sample)
    sizes = np.bincount(leaves.ravel(), minlength=forest.leaves)
    looked_at = []
    for query in np.unique(np.linspace(0, len(sample) - 1, queries).astype(int)) if len(sample) > k else []:
        apart = ((sample - sample[query]) ** 2).sum(axis=1)
        apart[query] = np.inf
        nearest = np.argpartition(apart, k - 1)[:k]
        order = search(forest, sizes, sample[query], leaves.size)
        entries = np.full(forest.leaves, leaves.size)
        entries[order] = np.cumsum(sizes[order])
        looked_at.append(entries[leaves[nearest]].min(axis=1))
    if not looked_at:
        return float(len(forest.roots))
    return float(np.quantile(np.concatenate(looked_at), recall)) / len(sample)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(-1, size).astype(np.float64)


def _with_blocks(rows: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
    """Rows dealt to one of the leaf's ``own`` blocks and copied to all ``other`` ones."""
    return (rows.join(F.broadcast(blocks), "leaf")
            .withColumn(own, F.pmod(F.xxhash64("rep"), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, recall: float = 0.98, share: float | None = None,
            trees: int = 10, sample_rows: int = 20_000, leaf_share: float = 0.01, block_rows: int = 20_000) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``queries`` picks, its k nearest others.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. All rows are candidates, only the query's own is
    not. Vectors that are null, zero or hold a null or non-finite component take no part, nor do
    those whose length isn't the most frequent one. Rows with a null vec_id take no part either.

    The planes are fitted to at most ``sample_rows`` vectors, first by hash; all are indexed. How many
    entries a query looks at is measured on that sample, so that it finds ``recall`` of its neighbours
    there: the more structure the vectors have, the fewer. ``share`` sets it instead, as a multiple of
    the vectors; see ``needed_share``. A leaf's vectors and its queries are split into blocks of
    ``block_rows``. Of equal vectors only the k + 1 with the smallest ids are kept, as no others
    can be in a result.
    """
    spark = vectors.sparkSession
    share_package(spark)
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.distinct()
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths.n
    rows = rows.where(F.size("embedding") == size)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    classes = (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
               .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    classes = classes.withColumn("rep", F.col("ids")[0])
    sample = classes.orderBy(F.xxhash64("rep")).limit(sample_rows).select("embedding").toArrow()
    fitted = _matrix(sample.column(0), size)
    forest = grow(fitted, trees, max(20, int(len(fitted) * leaf_share)))
    share = needed_share(forest, fitted, k, recall) if share is None else share
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = leaves_of(shared.value, _matrix(batch.column("embedding"), size))
            ends = pa.array((np.arange(batch.num_rows + 1) * trees).astype(np.int32))
            yield batch.append_column("leaf", pa.ListArray.from_arrays(ends, pa.array(found.ravel())))

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = checkpointed(classes.mapInArrow(place, f"embedding {kind}, ids array<long>, rep long, leaf array<int>"))
    placed = placed.withColumn("leaf", F.explode("leaf"))
    sizes = np.zeros(forest.leaves, np.int64)
    for leaf, count in placed.groupBy("leaf").count().collect():
        sizes[leaf] = count
    shared_sizes = spark.sparkContext.broadcast(sizes)
    wanted = max(20 * k, int(share * sizes.sum() / trees))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                piece = batch.slice(at, 200)
                found = [search(shared.value, shared_sizes.value, q, wanted) for q in _matrix(piece.column("embedding"), size)]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield piece.take(row).append_column("leaf", pa.array(np.concatenate(found).astype(np.int32)))

    asked = rows.where(queries)
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("rep"))
    probes = checkpointed(distinct.mapInArrow(walk, f"embedding {kind}, rep long, leaf int"))
    blocks = spark.createDataFrame(
        [(leaf, int(sizes[leaf]) // block_rows + 1, count // block_rows + 1)
         for leaf, count in probes.groupBy("leaf").count().collect()], "leaf int, v int, q int")

    def measure(candidates: pa.Table, probes: pa.Table) -> pa.Table:
        near, far = _matrix(probes.column("embedding"), size), _matrix(candidates.column("embedding"), size)
        index, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        rep = candidates.column("rep").to_numpy()
        for query in near if len(far) else []:
            score = np.sqrt(((far - query) ** 2).sum(axis=1))
            best = np.lexsort((rep, score))[:k + 1] if len(score) <= 4 * k else None
            if best is None:
                some = np.flatnonzero(score <= np.partition(score, k)[k])
                best = some[np.lexsort((rep[some], score[some]))][:k + 1]
            index.append(best)
            scores.append(score[best])
        row = np.repeat(np.arange(len(index) - 1), [len(i) for i in index[1:]])
        index = np.concatenate(index)
        return pa.table({"query": probes.column("rep").take(pa.array(row)), "ids": candidates.column("ids").take(pa.array(index)),
                         "score": pa.array(np.concatenate(scores))})

    keys = ["leaf", "v", "q"]
    near = (_with_blocks(placed, blocks, "v", "q").groupBy(*keys)
            .cogroup(_with_blocks(probes, blocks, "q", "v").groupBy(*keys))
            .applyInArrow(measure, "query long, ids array<long>, score double"))
    best = Window.partitionBy("query").orderBy("score", F.col("ids")[0])
    near = (near.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
            .join(distinct.withColumnRenamed("rep", "query"), "query"))
    rank = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "embedding").join(near, "embedding")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
