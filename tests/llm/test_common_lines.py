import re
from collections import defaultdict

import pytest

from marketlens.llm.common_lines import drop_common_lines

# Made-up lines: a notice in several spellings, white space, accents and empty lines.
NOTICE = ["Share this page", "  share THIS page\t", "SHARE this page\r"]
ROWS = ([(i, f"own line {i}\n{NOTICE[i % 3]}\n\nÉté {i}", "x") for i in range(6)]
        + [(10, None, "x"), (11, "", "x"), (12, "\n", None), (13, NOTICE[0], "x"), (14, "é\né\nÉ", "y"),
           (15, "twice\ntwice", "x"), (16, "twice", "x"), (17, "long " * 200_000 + "\n" + NOTICE[1], "x"),
           (18, " \n" + NOTICE[2] + "\ntail\n", "x")])


def brute_force(rows, min_docs, keep_first=False):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    seen = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(i)
    out = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(seen[key(x)]) < min_docs
                or keep_first and min(seen[key(x)]) == i]
        out[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("min_docs, keep_first", [(2, False), (2, True), (5, False), (100, False)])
def test_equals_brute_force(spark, min_docs, keep_first):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_lines string").repartition(3)
    got = drop_common_lines(docs, min_docs, keep_first=keep_first, filter_bits=1 << 20)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == brute_force(ROWS, min_docs, keep_first)


def test_repeated_rows_count_as_one_document(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 3 + [(None, "b")] * 2, "doc_id long, text string")
    got = [r.text for r in drop_common_lines(docs, 3, filter_bits=1 << 20).collect()]
    assert sorted(got) == ["a\nb"] * 3 + ["b"] * 2
    got = [r.text for r in drop_common_lines(docs, 2, filter_bits=1 << 20).collect()]
    assert sorted(got) == [""] * 2 + ["a"] * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(docs, filter_bits=1 << 20).count() == 0


def test_columns_named_like_internal_ones_stay(spark):
    docs = spark.createDataFrame([(k, "same\nown" + str(k)) for k in range(3)], "doc_id long, text string").selectExpr(
        "*", "'a' as _id", "'b' as id", "'c' as drop", "'d' as _drop")
    rows = drop_common_lines(docs, min_docs=3).collect()
    assert {(r.text, r._id, r.id, r.drop, r._drop) for r in rows} == {(f"own{k}", "a", "b", "c", "d") for k in range(3)}
