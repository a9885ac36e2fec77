import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import repeated_passages
from marketlens.llm.repeated_passages import drop_repeated_passages
from marketlens.llm.text import WHITE_SPACE, split_words, utf8


def brute_force(docs, n):
    words = {i: re.findall("[^\x20\x09-\x0d]+", text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k:k + n]), i)
    out = {}
    for i, text in docs:
        w, gone = words[i], set()
        for k in range(len(w) - n + 1):
            if first[tuple(w[k:k + n])] < i:
                gone.update(range(k, k + n))
        out[i] = (None if text is None else " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    return out


@pytest.mark.parametrize("n, spread", [(3, 1), (3, 50), (13, 20)])
def test_equals_brute_force(spark, n, spread):
    r = random.Random(n)
    passage = [" ".join(r.choice("a b c d é ñ. X, yy".split()) for _ in range(r.randint(n, 3 * n))) for _ in range(6)]
    docs = []
    for _ in range(80):
        parts = [r.choice(passage) if r.random() < 0.4 else " \t\n".join(f"w{r.randrange(99)}" for _ in range(r.randint(0, 20)))
                 for _ in range(r.randint(0, 5))]
        docs.append(r.choice([" ", "\n", "\r\n  "]).join(parts))
    docs += [None, "", " \n ", docs[5], docs[5], "same " * 20_000, "same " * (n + 1)]
    docs = [(i * spread - 40, text) for i, text in enumerate(docs)]
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, n_words string").repartition(3)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(frame, n).collect()}
    assert got == brute_force(docs, n)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert drop_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x y z"), (None, "x y z")]
    got = [tuple(r) for r in drop_repeated_passages(spark.createDataFrame(rows, schema), 3).collect()]
    assert sorted(map(str, got)) == sorted(map(str, [(1, "a b c", 3, 0)] * 2 + [(None, "", 3, 3)] + [(None, "x y z", 3, 0)] * 2))


def test_blocks_with_more_words_than_characters_keep_all_results(spark):
    """Made-up texts with 1.3 million different words, of which the second repeats a stretch of the first."""
    first = [f"w{i}" for i in range(1_300_000)]
    docs = spark.createDataFrame([(1, " ".join(first)), (2, "a b " + " ".join(first[500_000:500_100]) + " c")], "doc_id long, text string")
    found = repeated_passages.drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [0, 100] and found[1].text == "a b c"


def test_phrases_are_dealt_to_several_automata(monkeypatch):
    words = split_words(*utf8(pa.array(["a b c d e f g h i", "x a b c d", "e f g y g h i"])), ~WHITE_SPACE)
    first, owner, age = np.arange(7), np.ones(7, np.int64), np.array([1, 2, 3])
    whole = repeated_passages._occurrences(words, first, owner, age, 3)
    monkeypatch.setattr(repeated_passages, "MAX_SYMBOLS", 6)
    parts = repeated_passages._occurrences(words, first, owner, age, 3)
    assert sorted(parts) == sorted(whole) == [10, 11, 14, 18]


def test_columns_named_like_internal_ones_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x a b c")], "doc_id long, text string").selectExpr("*", "'kept' as _block", "'too' as block")
    found = drop_repeated_passages(docs, n=3).orderBy("doc_id").collect()
    assert [(r.text, r._block, r.block) for r in found] == [("a b c d", "kept", "too"), ("x", "kept", "too")]
