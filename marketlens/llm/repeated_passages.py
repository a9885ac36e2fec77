"""Removes passages that an earlier document already has, down to a given number of words.

Documents are handled in blocks of neighbouring ids. Every block sends hashes of its phrases, each
once, to the shards of a catalogue, which answer with one bit per phrase: does an earlier block
have it? So recurring phrases are confirmed without moving texts. Each block then compiles those
that occur in it into an Aho-Corasick automaton, and its documents stream through the automaton,
which locates every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import free_name, schema_with
from marketlens.llm.text import (WHITE_SPACE, Words, covered, keep_rows_bytes, ranges, split_words,
                                 utf8, windows)
from marketlens.workers import share_package

BLOCK_IDS = 128
SHARD_BYTES = 8_000_000
MAX_SYMBOLS = 1_000_000
_LAST_BLOCK = 1 << 62


def _phrases(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray]:
    """The bytes, row offsets and words of the texts, and first word and hash of each phrase."""
    data, offsets = utf8(texts)
    words = split_words(data, offsets, ~WHITE_SPACE)
    return data, offsets, words, *windows(words, n)


def _symbols(words: Words, used: np.ndarray) -> str:
    """The words as one string: a character for each distinct word of those at ``used``, another one
    for all other words."""
    known = np.unique(words.hash[used])
    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    code = np.where(known[at] == words.hash, at + 1, 0).astype(np.uint32)
    code[code >= 0xD800] += 0x800  # no surrogates
    return code.astype("<u4").tobytes().decode("utf-32-le")


def _occurrences(words: Words, first: np.ndarray, owner: np.ndarray, age: np.ndarray, n: int) -> np.ndarray:
    """First words of all phrases in rows of a greater age than the phrase's owner.

    ``first`` and ``owner`` give a place where each recurring phrase stands, and the age of the
    oldest row that has it. An automaton takes so many phrases that there is a character for each of
    their words."""
    most = MAX_SYMBOLS // n
    if len(first) > most:
        parts = [slice(k, k + most) for k in range(0, len(first), most)]
        return np.concatenate([_occurrences(words, first[p], owner[p], age, n) for p in parts])
    text = _symbols(words, ranges(first, np.full(len(first), n)))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for at, value in zip(first.tolist(), owner.tolist(), strict=True):
        automaton.add_word(text[at:at + n], value)
    automaton.make_automaton()
    found = []
    bounds = words.offsets.tolist()
    for row in range(len(bounds) - 1):
        if bounds[row + 1] - bounds[row] >= n:
            own = int(age[row])
            found += [end - n + 1 for end, value in automaton.iter(text, bounds[row], bounds[row + 1]) if value < own]
    return np.array(found, np.int64)


def drop_repeated_passages(docs: DataFrame, n: int = 13) -> DataFrame:
    """Documents without the words that lie in a run of ``n`` words which also starts in a
    document with a smaller doc_id.

    ``docs`` has an integer doc_id and text; other columns stay. Words are parted by white space
    [\\x20\\x09-\\x0D]. ``text`` becomes the kept words, joined by one space; n_words (before) and
    n_removed are added. All runs are judged on the texts as they came. A null text stays null and
    has no words. Rows with equal doc_id count as one document; those with a null doc_id count as
    later than all others, and as one.

    Phrases are told apart by 64-bit hashes between blocks and by their words within one.
    """
    share_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(16, size // SHARD_BYTES)
    width = np.uint64((1 << 64) // shards + 1)
    block = F.coalesce(F.floor(F.col("doc_id") / BLOCK_IDS).cast("long"), F.lit(_LAST_BLOCK))
    block_name = free_name(docs, "block")
    blocks = docs.withColumn(block_name, block)

    def send(rows: pa.Table) -> pa.Table:
        hashes = np.unique(_phrases(rows.column("text"), n)[-1])
        shard, start = np.unique(hashes // width, return_index=True)
        ends = np.append(start, len(hashes))[1:]
        return pa.table({"block": pa.array([rows.column(block_name)[0].as_py()] * len(shard), pa.int64()),
                         "shard": pa.array(shard.astype(np.int32)),
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(start, ends)], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(h, np.uint64) for h in rows.column("hashes").to_pylist()]
        sizes = [len(s) for s in sent]
        block = np.repeat(rows.column("block").to_numpy(), sizes)
        hashes = np.concatenate(sent)
        order = np.lexsort((block, hashes))
        earlier = np.zeros(len(hashes), bool)
        earlier[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        bits = [np.packbits(e).tobytes() for e in np.split(earlier, np.cumsum(sizes)[:-1])]
        return pa.table({"block": rows.column("block"), "shard": rows.column("shard"),
                         "size": pa.array(sizes, pa.int32()), "earlier": pa.array(bits, pa.binary())})

    schema = schema_with(docs, "n_words long, n_removed long")

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets, words, first, key = _phrases(rows.column("text"), n)
        ids = rows.column("doc_id").to_pandas()
        age = np.nan_to_num(ids.rank(method="dense").to_numpy(), nan=len(ids) + 1).astype(np.int64)
        gone = np.zeros(len(words.hash), bool)
        if len(first):
            answers = answers.sort_by("shard")
            earlier = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=size) for bits, size in zip(
                answers.column("earlier").to_pylist(), answers.column("size").to_pylist(), strict=True)]).astype(bool)
            which = np.unique(key, return_inverse=True)[1]
            row_age = age[np.searchsorted(words.offsets, first, "right") - 1]
            order = np.lexsort((row_age, which))
            oldest = order[np.searchsorted(which[order], np.arange(len(earlier)))]
            owner = np.where(earlier, 0, row_age[oldest])
            newest = np.zeros(len(earlier), np.int64)
            np.maximum.at(newest, which, row_age)
            recurring = owner < newest
            if recurring.any():
                start = _occurrences(words, first[oldest[recurring]], owner[recurring], age, n)
                gone = covered(start, start + n, len(gone))
        kept = np.flatnonzero(~gone)
        row = np.searchsorted(words.offsets, kept, "right") - 1
        followed = np.zeros(len(kept), bool)
        followed[:-1] = row[1:] == row[:-1]
        keep = np.zeros(len(data) + 1, bool)
        keep[ranges(words.start[kept], (words.end - words.start)[kept])] = True
        gaps = words.end[kept[followed]]
        keep[gaps] = True
        data = data.copy()
        data[gaps] = 0x20
        text = keep_rows_bytes(data, offsets, keep[:-1])
        text = pa.compute.if_else(rows.column("text").combine_chunks().is_null(), pa.scalar(None, pa.string()), text)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
        new = {"text": text, "n_words": pa.array(np.diff(words.offsets)), "n_removed": pa.array(removed)}
        return pa.table({name: new[name] if name in new else rows.column(name) for name in schema.fieldNames()})

    grouped = blocks.groupBy(block_name)
    answers = (grouped.applyInArrow(send, "block long, shard int, hashes binary")
               .groupBy("shard").applyInArrow(answer, "block long, shard int, size int, earlier binary"))
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(remove, schema)
