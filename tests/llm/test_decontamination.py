import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.decontamination import END, FMIndex, contaminated, find_test_passages, suffix_array

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, n):
    phrases = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - n + 1)) if w else []:
            phrases.setdefault(tuple(w[k:k + n]), set()).add(i)
    out = {}
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for phrase, ids in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= ids
        out[d] = (len(w), sorted(hit), sorted(found - {None}))
    return out


def test_suffix_array_and_search():
    r = np.random.default_rng(3)
    for size in (1, 2, 50, 400):
        text = np.append(r.integers(1, 5, size), END)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        index, phrases = FMIndex(text), r.integers(1, 7, (60, 3))
        low, high = index.search(phrases, np.full(60, 3))
        for phrase, a, b in zip(phrases, low, high):
            expected = [i for i in range(size) if text[i:i + 3].tolist() == phrase.tolist()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


@pytest.mark.parametrize("n, block_words", [(3, 1_000_000), (3, 40), (13, 1_000_000)])
def test_equals_brute_force(spark, n, block_words):
    r = random.Random(n)
    vocabulary = ["a", "B", "c", "été", "Été", "d9", "x"]
    sentence = lambda k: "".join(r.choice(vocabulary) + r.choice([" ", ", ", "\n", "-"]) for _ in range(k))
    items = [(i, sentence(r.randint(1, 30))) for i in range(12)] + [(3, "B c"), (50, None), (51, ""), (52, "!?"), (None, "x x x")]
    docs = [(i, sentence(r.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, sentence(5) + items[i][1] + sentence(9)) for i in range(12)]
    docs += [(200, None), (201, ""), (202, " ... "), (203, "q " * 100_000 + items[0][1])]
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, note string").repartition(3)
    got = find_test_passages(frame, spark.createDataFrame(items, "item_id long, text string"), n, block_words)
    rows = got.withColumn("bad", contaminated(0.05)).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, sorted(r["items"])) for r in rows} == brute_force(docs, items, n)
    assert all(r.bad == (len(r.hit_words) > 0 and 20 * len(r.hit_words) >= r.n_words) and r.note == "kept" for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)
    assert [(r.n_words, r.hit_words) for r in find_test_passages(docs, none).collect()] == [(2, [])]
    assert find_test_passages(docs.limit(0), none).count() == 0
