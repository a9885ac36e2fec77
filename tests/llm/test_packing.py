import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import packing, queries

# Made-up texts: odd white space, marks after a space, emoji, a very long word, many equal texts.
TEXTS = [None, "", " \n ", "Hello, World's end", "a ́b  c d", "\U0001f600\U0001f600 don't STOP", "x" * 5000,
         *["the same few words again"] * 300, "long text " * 4000, "İstanbul ΣΣ 12345 a_b",
         *["word " * n for n in range(0, 900, 7)]]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_pieces(rows, texts, tokenizer, length):
    """All pieces of each document put together are its ids, and sequences have no gaps."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(pieces[doc_id])
        assert [start for start, _, _ in found] == np.cumsum([0] + [len(p) for _, p, _ in found[:-1]]).tolist()
        assert sum((p for _, p, _ in found), []) == ids
        assert {total for *_, total in found} == {len(ids)}
    free = 0
    for slots in sequences.values():
        end = 0
        for offset, size in sorted(slots):
            assert offset == end
            end += size
        assert end <= length
        free += length - end
    assert free <= length + 0.004 * sum(r.length for r in rows)


@pytest.mark.parametrize("length", [2048, 64])
def test_pieces_make_up_the_documents_and_fill_the_sequences(spark, path, length):
    texts = dict(enumerate(TEXTS))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "7 as part", "8 as ids", "9 as before")
    rows = packing.pack_documents(df.repartition(6), path, length=length).collect()
    check_pieces(rows, texts, Tokenizer.from_file(path), length)


def test_whole_extract_is_packed_with_little_padding(spark, data_dir, path):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in queries.table(spark, folder, "documents").collect()}
    rows = packing.pack_documents(queries.table(spark, folder, "documents"), path).collect()
    check_pieces(rows, texts, Tokenizer.from_file(path), 2048)
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in queries.packed_documents(spark, folder).collect()}
    assert digests == {(r.doc_id, r.start): zlib.crc32(r.ids) for r in rows}


def test_longest_rests_come_first_and_go_to_the_emptiest_pack():
    histogram = np.zeros(10, np.int64)
    histogram[[7, 6, 3, 1]] = [1, 1, 1, 4]
    patterns = packing.pack_lengths(histogram, 10, 1)
    assert sorted([s.length for s in p.slots] for p in patterns) == [[6, 3, 1], [7, 1, 1, 1]]


def test_rests_are_cut_where_they_leave_gaps():
    histogram = np.zeros(10, np.int64)
    histogram[6] = 5
    patterns = packing.pack_lengths(histogram, 10, 0)
    assert sum(p.packs for p in patterns) == 3 and sum(p.packs * p.used for p in patterns) == 30


def test_work_depends_on_lengths_and_not_on_documents():
    histogram = np.zeros(2048, np.int64)
    histogram[1100], histogram[5], histogram[900] = 10 ** 12, 10 ** 12 + 3, 10 ** 11
    patterns = packing.pack_lengths(histogram, 2048, 0.004)
    assert len(patterns) < 5000
    assert sum(p.packs * p.used for p in patterns) == (histogram * np.arange(2048)).sum()
    assert sum(p.packs * (2048 - p.used) for p in patterns) <= 2048 + 0.004 * (histogram * np.arange(2048)).sum()


def test_no_documents_give_no_pieces(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
