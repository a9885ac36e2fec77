import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import queries, ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    """Scores every document for every item."""
    found = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, total = len(found), sum(c.total() for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    result = {}
    for item, text in items:
        scores = []
        for doc, counts in found.items():
            size = 10 + (90 * counts.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * size))
                        for t in set(terms(text)) if counts[t])
            if score:
                scores.append((-score, doc))
        result |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return result


def found_by(df):
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in df.collect()}


@pytest.mark.parametrize("shard_bytes", [3_000, 16_000_000])
def test_search_equals_scoring_every_document(spark, shard_bytes):
    """Made-up texts: words of every frequency, many copies, long documents, no words, no text."""
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(200)] + ["Été", "ABC", "x1"]
    chance = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(random.choice(words, int(random.integers(1, 60)), p=chance / chance.sum()))) for i in range(700)]
    docs += [(1000 + i, "w5 w17 W90, abc") for i in range(300)] + [(2000, None), (2001, " .,"), (2002, "w1 " * 70_000 + "w3")]
    items = [(i, " ".join(random.choice(words, 12))) for i in range(25)] + [(50, "abc w90"), (51, None), (52, "unknown"), (53, "w0"), (54, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as terms", "2 as ids")
    index = ranked_search.index_documents(df.repartition(4), shard_bytes)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id")
    wanted = plain_search(docs, items)
    assert found_by(ranked_search.search(index, asked)) == wanted
    assert found_by(ranked_search.search(index, asked, block_bytes=200)) == wanted


def test_small_shards_prune_as_large_ones(spark):
    """A shard whose documents can't reach the limit gives nothing, and unpacks no list but the strongest."""
    lengths = np.full(500, 4)
    doc, term = np.arange(500), np.full(500, 9, np.uint64)
    rare = np.array([3, 400]), np.array([7, 7], np.uint64)
    arrays = ranked_search.build_shard(doc, np.concatenate([doc, rare[0]]), np.concatenate([term, rare[1]]), np.ones(502, np.int64), lengths)
    shard = ranked_search.Shard({n: a.astype(ranked_search.SHARD[n]) for n, a in arrays.items()}, ranked_search.Corpus(500, 2000))
    ids, scores = ranked_search.search_shard(shard, np.array([7, 9], np.uint64), np.array([5000, 1]), 2, 1)
    assert ids.tolist() == [3, 400] and len(shard.known) == 1
    assert not len(ranked_search.search_shard(shard, np.array([9], np.uint64), np.array([1]), 2, int(scores[-1]))[0])


def test_query_equals_scoring_every_document_of_an_extract(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs, items = (queries.table(spark, folder, n).select(i, "text").collect() for n, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found_by(queries.best_documents(spark, folder)) == plain_search(docs, items)


def test_no_documents_or_no_items_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(ranked_search.index_documents(docs.where("false")), items).count() == 0
    assert ranked_search.search(ranked_search.index_documents(docs), items.where("false")).count() == 0
