import hashlib
import math

import numpy as np

from marketlens.llm import clusters, queries


def plain_clusters(rows, k, rounds, size, scale=256, seed=2):
    """The same clustering with Python numbers, one vector after the other."""
    kept = [(i, [math.floor(float(x) * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]
    centroids = [list(v) for _, v in first]

    def assign():
        found = []
        for i, v in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, apart.index(min(apart)), min(apart)))
        return found

    for _ in range(rounds):
        groups = {}
        for (_, c, _), (_, v) in zip(assign(), kept):
            groups.setdefault(c, []).append(v)
        for c, vectors in groups.items():
            centroids[c] = [sum(x) // len(vectors) for x in zip(*vectors)]
    return sorted(assign()), centroids


def odd_vectors(seed=1, n=300, size=6):
    random = np.random.default_rng(seed)
    rows = [(i, [float(np.float32(x)) for x in random.normal(size=size) + 3 * (i % 4)]) for i in range(n)]
    same = rows[5][1]
    return rows + [(1000 + i, same) for i in range(60)] + [
        (2000, None), (2001, [1.0] * (size - 1)), (2002, [None] + [1.0] * (size - 1)), (2003, [float("nan")] * size),
        (2004, [float("inf")] * size), (2005, [0.0] * size)]


def test_clusters_equal_a_plain_run(spark):
    rows = odd_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumnRenamed("vec_id", "VEC_ID")
    df = df.withColumnRenamed("VEC_ID", "vec_id").selectExpr("*", "1 as cluster", "2 as dots")
    for k, rounds in ((7, 5), (3, 0), (1000, 2)):
        found = clusters.cluster_vectors(df.repartition(5), k=k, rounds=rounds, size=6)
        wanted, centroids = plain_clusters(rows, k, rounds, 6)
        assert sorted(map(tuple, found.vectors.collect())) == wanted
        assert found.centroids.tolist() == centroids


def test_only_changed_components_are_added_to_the_products():
    vectors = np.array([[1, 2, 3], [4, 5, 6]])
    old, new = np.array([[1, 1, 1], [2, 2, 2]]), np.array([[1, 9, 1], [2, 2, 2]])
    assert (clusters.move(vectors, vectors @ old.T, new - old) == vectors @ new.T).all()


def test_no_vectors_give_no_rows(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(df).vectors.count() == 0


def test_query_gives_spread_and_digest_of_each_cluster(spark, tmp_path):
    random = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in random.normal(size=64)]) for i in range(120)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    wanted, centroids = plain_clusters(rows, 40, 5, 64)
    found = queries.clustered_vectors(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == wanted
    for r in found:
        assert r.inertia == sum(d for *_, d in wanted)
        assert r.cluster_inertia == sum(d for _, c, d in wanted if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
