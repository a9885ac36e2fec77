"""Finds passages of benchmark items in training documents, with an FM-index for each shard.

Every task indexes its documents shard by shard: a suffix array gives the Burrows-Wheeler
transform of the words, a wavelet matrix counts symbols in any prefix of it, and all test phrases
are searched backwards at once. Sampled suffix positions tell where the matches lie, and
overlapping matches are merged into spans. Documents never leave their task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import map_texts
from marketlens.llm.text import ALPHANUMERIC, Words, covered, ranges, split_words, utf8, windows

SHARD_BYTES = 2_000_000
SAMPLING = 16
END, GAP, FIRST_WORD = 0, 1, 2


class Phrases(NamedTuple):
    """Distinct test phrases as rows of symbols, aligned right, and the items that hold each."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array


def phrases_of(texts: pa.Array, item_ids: pa.Array, n: int) -> Phrases:
    """Every run of n words of every item; an item of fewer words, but not none, is one phrase."""
    words = split_words(*utf8(texts), ALPHANUMERIC, lower=True)
    counts = np.diff(words.offsets)
    first, key = windows(words, n)
    short = np.flatnonzero((counts > 0) & (counts < n))
    vocabulary, symbol = np.unique(words.hash, return_inverse=True)
    starts = np.concatenate([first, words.offsets[short]])
    length = np.concatenate([np.full(len(first), n), counts[short]]).astype(np.int64)
    rows = np.zeros((len(starts), n), np.int64)
    filled = np.arange(n)[None, :] >= n - length[:, None]
    rows[filled] = symbol[ranges(starts, length)] + FIRST_WORD
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    item = np.searchsorted(words.offsets, starts, "right") - 1
    order = np.lexsort((item, which.ravel()))
    return Phrases(vocabulary, rows, (rows > 0).sum(axis=1), item[order],
                   np.searchsorted(which.ravel()[order], np.arange(len(rows) + 1)), item_ids)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order. The text ends in a symbol found only there."""
    n = len(text)
    rank, width = text.astype(np.int64), 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (max(n, int(rank.max()) + 1) + 1) + ahead
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Counts and locates symbol sequences in a text that ends in ``END``."""

    def __init__(self, text: np.ndarray):
        order = suffix_array(text)
        self.bwt = text[order - 1]
        self.sampled = order % SAMPLING == 0
        self.position = order[self.sampled]
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        row = self.bwt
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(row) - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])

    def rank(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each symbol occurs in the first ``end`` places of the transform."""
        at = [np.zeros_like(symbol), *ends]
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = [np.where(one, zeros + ones[a], a - ones[a]) for a in at]
        return [a - at[0] for a in at[1:]]

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.bwt))
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((length >= back) & (low < high))
            symbol = phrases[live, -back]
            present = symbol < len(self.before) - 1
            high[live[~present]] = low[live[~present]]
            live, symbol = live[present], symbol[present]
            a, b = self.rank(symbol, low[live], high[live])
            low[live], high[live] = self.before[symbol] + a, self.before[symbol] + b
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text positions: from each suffix back to the nearest sampled one."""
        found, steps, suffix = np.zeros(len(suffix), np.int64), 0, suffix.copy()
        waiting = np.arange(len(suffix))
        while len(waiting):
            here = self.sampled[suffix]
            found[waiting[here]] = self.position[self.sample_rank[suffix[here]]] + steps
            waiting, suffix = waiting[~here], suffix[~here]
            symbol = self.bwt[suffix]
            suffix = self.before[symbol] + self.rank(symbol, suffix)[0]
            steps += 1
        return found


def _index_text(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, word at each symbol) of all stretches that could hold a phrase: runs of test
    words in one document, as long as the shortest phrase. Gaps part them."""
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == words.hash
    run_start = known.copy()
    run_start[1:] &= ~known[:-1]
    heads = words.offsets[:-1][np.diff(words.offsets) > 0]
    run_start[heads] = known[heads]
    number = np.cumsum(run_start) - 1
    sizes = np.bincount(number[known], minlength=0)
    kept = np.flatnonzero(known)
    kept = kept[sizes[number[kept]] >= phrases.length.min()]
    place = np.arange(len(kept)) + np.concatenate([[0], np.cumsum(np.diff(number[kept]) > 0)])[:len(kept)]
    text = np.full(place[-1] + 3 if len(kept) else 1, GAP, np.int64)
    word = np.zeros(len(text), np.int64)
    text[place], word[place], text[-1] = at[kept] + FIRST_WORD, kept, END
    return text, word


def _mark(docs: DataFrame, items: pa.Table, n: int) -> DataFrame:
    """Adds one block of items' matches to hit_words and items."""
    phrases = phrases_of(items.column("text").combine_chunks(), items.column("item_id").combine_chunks(), n)
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    item_type = docs.schema["items"].dataType.simpleString()

    def mark(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        phrases = shared.value
        words = split_words(*utf8(piece.column("text")), ALPHANUMERIC, lower=True)
        old = piece.column("hit_words")
        sizes = np.asarray(old.value_lengths())
        hit = np.zeros(len(words.hash), bool)
        hit[np.repeat(words.offsets[:-1], sizes) + np.asarray(old.flatten())] = True
        rows, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(phrases.symbols) and len(words.hash):
            text, word = _index_text(words, phrases)
            index = FMIndex(text)
            low, high = index.search(phrases.symbols, phrases.length)
            phrase = np.repeat(np.arange(len(low)), high - low)
            start = word[index.locate(ranges(low, high - low))]
            hit |= covered(start, start + phrases.length[phrase], len(hit))
            count = np.diff(phrases.item_offsets)[phrase]
            rows = np.repeat(np.searchsorted(words.offsets, start, "right") - 1, count)
            found = phrases.item[ranges(phrases.item_offsets[phrase], count)]
        pairs = np.unique(rows * (len(phrases.item_ids) + 1) + found)
        rows, found = np.divmod(pairs, len(phrases.item_ids) + 1)
        before = piece.column("items")
        new = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(piece.num_rows + 1)).astype(np.int32)),
                                       phrases.item_ids.take(pa.array(found)))
        if len(before.flatten()):
            new = pa.array([a + b for a, b in zip(before.to_pylist(), new.to_pylist(), strict=True)], before.type)
        at = np.flatnonzero(hit)
        row = np.searchsorted(words.offsets, at, "right") - 1
        ends = np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32)
        return {"n_words": pa.array(np.diff(words.offsets)), "items": new,
                "hit_words": pa.ListArray.from_arrays(pa.array(ends), pa.array((at - words.offsets[row]).astype(np.int32)))}

    return map_texts(docs, mark, f"n_words long, hit_words array<int>, items {item_type}", size=SHARD_BYTES)


def find_test_passages(docs: DataFrame, benchmark: DataFrame, n: int = 13, block_words: int = 1_000_000) -> DataFrame:
    """Documents with n_words, hit_words and items: what they share with ``benchmark``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased. A
    test phrase is any run of ``n`` words of an item (item_id, text), or all words of a shorter
    one. hit_words lists the numbers, from 0, of the document's words inside any occurrence of a
    phrase; items has the ids of the items whose phrases occur. A null text has no words, and an
    item with a null id hits words but isn't listed. Other columns stay.

    The phrases are sent to all tasks. Items of more than about ``block_words`` words are dealt
    out by hash into blocks of that size, and the documents are searched for one after the other.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    blocks = int(total // block_words) + 1
    kind = benchmark.schema["item_id"].dataType.simpleString()
    marked = (docs.withColumn("hit_words", F.array().cast("array<int>"))
              .withColumn("items", F.array().cast(f"array<{kind}>")))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        marked = _mark(marked, block, n)
    return marked.withColumn("items", F.array_distinct(F.array_compact("items")))


def contaminated(min_share: float = 0.05) -> F.Column:
    """Whether hit words are at least ``min_share`` of a document's words, and there are any."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits >= F.lit(min_share).cast("decimal(10,6)") * F.col("n_words"))
