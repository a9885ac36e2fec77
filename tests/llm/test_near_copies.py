import random

import pytest

from marketlens.llm.components import connected_components
from marketlens.llm.near_copies import prefix_length, similar_documents


def brute_force(docs, n=5, threshold=0.8):
    sets = {}
    for i, text in docs:
        w = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    links = {i: {j for j, b in sets.items() if i != j and a and b and len(a & b) >= threshold * len(a | b)}
             for i, a in sets.items()}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(links[i]))
    return out


@pytest.mark.parametrize("block_rows", [1500, 7])
def test_equals_brute_force(spark, block_rows):
    r = random.Random(8)
    text = lambda k: [r.choice("abcdefghijklmnop") + r.choice("aeiou") for _ in range(k)]
    docs = []
    for _ in range(25):
        base = text(r.randint(1, 120))
        for _ in range(r.choice([1, 1, 3, 12])):
            copy = list(base)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = text(1)[0]
            docs.append(" ".join(copy) if r.random() < 0.7 else ", ".join(copy).upper())
    docs += [None, "", "!!", "one", "One.", "one two", docs[0], docs[0], "long " + " ".join(text(30_000))]
    r.shuffle(docs)
    docs = list(enumerate(docs))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_links int").repartition(3)
    got = {r.doc_id: (r.group_id, r.n_links) for r in similar_documents(frame, block_rows=block_rows).collect()}
    assert got == brute_force(docs)


def test_components(spark):
    r = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100 + r.randrange(60), 100 + r.randrange(60)) for _ in range(40)]
    expected = {n: n for e in edges for n in e}
    for _ in expected:
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(expected.items())


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = similar_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], schema)).collect()
    assert len(rows) == 4 and {r.group_id for r in rows if r.doc_id} == {1}
    assert prefix_length(0.8, 32, 0.9999) == 6
