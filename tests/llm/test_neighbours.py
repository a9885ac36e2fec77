import math

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.neighbours import grow, nearest, needed_share

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, pick, k):
    usable = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
              if v and None not in v and all(map(math.isfinite, v)) and any(v) and i is not None}
    return {q: sorted((math.dist(usable[q], v), i) for i, v in usable.items() if i != q)[:k]
            for q in usable if pick(q)}


def test_recall_and_exact_scores(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.standard_normal(16).tolist(), 0) for i in range(3000)]
    expected = brute_force(rows, lambda i: i % 100 == 0, 10)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest(vectors, F.col("vec_id") % 100 == 0, share=0.7, block_rows=100).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert found.keys() == expected.keys()
    hits = 0
    for q, near in found.items():
        assert near == sorted(near) and len(near) == 10
        truth = {i: d for d, i in expected[q]}
        hits += len(truth.keys() & {i for _, i in near})
        assert all(math.isclose(d, truth[i], rel_tol=1e-12) for d, i in near if i in truth)
    assert hits >= 0.9 * 10 * len(expected)


def test_ties_copies_and_unusable_vectors(spark):
    # Made-up vectors: many equal ones, and some that take no part.
    rows = [(i, [1.0, 0.0], 0) for i in range(40)] + [(100 + i, [0.0, 1.0 + i], 0) for i in range(5)]
    rows += [(200, None, 0), (201, [0.0, 0.0], 0), (202, [1.0, None], 0), (203, [float("nan"), 1.0], 0),
             (204, [float("inf"), 1.0], 0), (205, [], 0), (206, [1.0, 2.0, 3.0], 0), (None, [1.0, 1.0], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    rows = [r for r in rows if r[0] != 206]
    assert got == brute_force(rows, lambda i: i % 20 == 0, 10)


def test_few_rows(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert nearest(spark.createDataFrame([(1, [1.0], 0)], SCHEMA), F.lit(True)).count() == 0
    two = nearest(spark.createDataFrame([(1, [1.0], 0), (2, [3.0], 0)], SCHEMA), F.lit(True))
    assert sorted(map(tuple, two.collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]


def test_vectors_with_structure_are_searched_with_less_effort(spark):
    """Made-up vectors in 60 tight groups, and some without any structure."""
    random = np.random.default_rng(7)
    grouped = random.standard_normal((60, 16))[random.integers(0, 60, 4000)] * 5 + random.standard_normal((4000, 16))
    plain = random.standard_normal((4000, 16))
    shares = [needed_share(grow(v, 10, 40), v, 10, 0.98) for v in (grouped, plain)]
    assert shares[0] < 0.4 and shares[0] < shares[1] / 2
    rows = [(i, v, 0) for i, v in enumerate(grouped.tolist())]
    expected = brute_force(rows, lambda i: i % 100 == 0, 10)
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    assert sum(r.vec_id in {i for _, i in expected[r.query_id]} for r in found) >= 0.93 * 10 * len(expected)
