"""Packs tokenised documents into training sequences of one length.

Each document gives as many full sequences as it can; what is left of it is shorter than a sequence.
These rests are packed over the histogram of their lengths, longest first, each into the pack that is
emptiest so far. As rests of one length are alike, whole groups of packs are filled in one step: the
work depends on the sequence length, not on the number of documents. Packs that stay short are used
to fill the gaps in others. Documents then find their places by their rank among equal lengths.
"""

from __future__ import annotations

import heapq
import string
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.piece_tokenizer import read_model
from marketlens.llm.text import WHITE_SPACE, pieces, ranges, split_words, utf8
from marketlens.sources.store import session_store
from marketlens.workers import share_package

_PART_BITS = 33
CACHED_WORDS = 1_000_000
LETTERS = string.ascii_letters


class WordTokenizer:
    """A ``tokenizers`` file whose tokens never span white space. Each distinct word is encoded once."""

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(data)
        normaliser, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.letters_whole = bool(normaliser and splitter and normaliser.normalize_str(LETTERS) == LETTERS.lower() and [
            part for part, _ in splitter.pre_tokenize_str(LETTERS.lower())] == [LETTERS.lower()])
        self.known = np.zeros(0, np.uint64)  # hashes of encoded words, sorted
        self.uses = self.first = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Drops the words that were met in one piece only."""
        kept = self.uses > 1
        self.ids = self.ids[ranges(self.first[kept], self.size[kept])]
        self.known, self.size = self.known[kept], self.size[kept]
        self.first, self.uses = np.cumsum(self.size) - self.size, np.ones(len(self.size), np.int64)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. If the file only lower-cases words of ASCII letters and never splits
        them, they go to its model directly, which is several times faster."""
        model = self.tokenizer.model
        found = [[t.id for t in model.tokenize(w.lower())] if self.letters_whole and w.isascii() and w.isalpha()
                 else None for w in words]
        others = [k for k, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False)
        for k, e in zip(others, encoded, strict=True):
            found[k] = e.ids
        return found

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = self._encode(words)
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.known, keys)
        self.known, self.uses = np.insert(self.known, at, keys), np.insert(self.uses, at, 0)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, size.sum())])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids per text); a null is an empty text."""
        data, offsets = utf8(texts)
        words = split_words(data, offsets, ~WHITE_SPACE)
        keys, where, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = where[np.append(self.known, 0)[np.searchsorted(self.known, keys)] != keys]
        if len(new):
            raw = data.tobytes()
            self._learn(words.hash[new], [raw[a:b].decode() for a, b in zip(words.start[new].tolist(), words.end[new].tolist(), strict=True)])
        part = np.searchsorted(self.known, keys)
        self.uses[part] += 1
        size = self.size[part][back]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[ranges(self.first[part][back], size)], np.diff(ends[words.offsets])


_loaded: dict[int, WordTokenizer] = {}


def _tokenizer(data: bytes) -> WordTokenizer:
    """The worker's tokenizer for a file, built once."""
    key = hash(data)
    if key not in _loaded:
        _loaded[key] = WordTokenizer(data)
    return _loaded[key]


class Slot(NamedTuple):
    """A stretch of a rest: ``length`` ids from ``start`` on, of the rests with ``size`` ids whose
    ranks begin at ``rank``."""

    size: int
    rank: int
    start: int
    length: int


class Pattern(NamedTuple):
    """``packs`` packs that are filled alike. In pack number i, each slot holds the rest that comes i
    ranks after the slot's own."""

    packs: int
    used: int
    slots: tuple[Slot, ...]

    def split(self, packs: int) -> tuple[Pattern, Pattern]:
        """The first ``packs`` packs and the others."""
        later = tuple(s._replace(rank=s.rank + packs) for s in self.slots)
        return self._replace(packs=packs), Pattern(self.packs - packs, self.used, later)

    def add(self, slot: Slot) -> Pattern:
        return Pattern(self.packs, self.used + slot.length, (*self.slots, slot))

    def take(self, amount: int) -> tuple[tuple[Slot, ...], Pattern]:
        """The first ``amount`` ids of each pack, and what is left."""
        taken, slots = [], list(self.slots)
        left = amount
        while left:
            slot = slots.pop(0)
            size = min(left, slot.length)
            taken.append(slot._replace(length=size))
            if size < slot.length:
                slots.insert(0, slot._replace(start=slot.start + size, length=slot.length - size))
            left -= size
        return tuple(taken), Pattern(self.packs, self.used - amount, tuple(slots))


def pack_lengths(histogram: np.ndarray, length: int, padding: float) -> list[Pattern]:
    """Patterns for histogram[n] rests of n ids each, n below ``length``.

    Lengths are placed longest first, always into the packs with the fewest ids; new packs are opened
    only if there is no room in those. In the end the free places are at most ``padding`` times as many
    as the ids, besides those of one pack.
    """
    open_packs: list[tuple[int, int, Pattern]] = []
    full, order = [], count()

    def put(pattern: Pattern) -> None:
        if pattern.packs:
            if length - pattern.used > 0:
                heapq.heappush(open_packs, (pattern.used, next(order), pattern))
            else:
                full.append(pattern)

    for size in range(len(histogram) - 1, 0, -1):
        rank, left = 0, int(histogram[size])
        while left:
            if open_packs and open_packs[0][0] + size <= length:
                pattern = heapq.heappop(open_packs)[2]
            else:
                pattern = Pattern(-(-left // (length // size)), 0, ())
            filled, others = pattern.split(min(left, pattern.packs))
            put(filled.add(Slot(size, rank, 0, size)))
            put(others)
            rank, left = rank + filled.packs, left - filled.packs
    rest = sorted((entry[-1] for entry in open_packs), key=lambda p: -p.used)
    free = np.cumsum([p.packs * (length - p.used) for p in rest])
    kept = int(np.searchsorted(free, padding * (histogram * np.arange(len(histogram))).sum(), "right"))
    return full + rest[:kept] + _fill_gaps(rest[kept:], length)


def _giver_and_taker(patterns: list[Pattern], length: int) -> tuple[Pattern, Pattern]:
    """Takes the most numerous packs out of the list and splits them, so that about all of the first
    part is needed to fill the second. Of single packs, the emptiest and the fullest are taken."""
    patterns.sort(key=lambda p: (p.packs, p.used))
    taker = patterns.pop()
    if taker.packs == 1:
        return patterns.pop(0), taker
    gap = length - taker.used
    if taker.used >= gap:
        return taker.split(max(1, taker.packs // (taker.used // gap + 1)))
    return taker.split(taker.packs - max(1, taker.packs // (gap // taker.used + 1)))


def _fill_gaps(patterns: list[Pattern], length: int) -> list[Pattern]:
    """Empties some packs to fill all others but one, and cuts their contents where needed. Each step at
    least halves the most numerous packs."""
    done = []
    while True:
        done += [p for p in patterns if p.used == length]
        patterns = [p for p in patterns if p.packs and 0 < p.used < length]
        if sum(p.packs for p in patterns) < 2:
            return [p for p in done + patterns if p.packs]
        giver, taker = _giver_and_taker(patterns, length)
        gap = length - taker.used
        if giver.used >= gap:  # one fills several
            each = min(giver.used // gap, taker.packs)
            giver, others = giver.split(min(giver.packs, taker.packs // each))
            for _ in range(each):
                filled, taker = taker.split(giver.packs)
                moved, giver = giver.take(gap)
                patterns.append(Pattern(filled.packs, length, filled.slots + moved))
            patterns += [giver, others, taker]
        else:  # several go into one
            each = min(gap // giver.used, giver.packs)
            taker, others = taker.split(min(taker.packs, giver.packs // each))
            for _ in range(each):
                emptied, giver = giver.split(taker.packs)
                taker = Pattern(taker.packs, taker.used + emptied.used, taker.slots + emptied.slots)
            patterns += [giver, others, taker]


class Places(NamedTuple):
    """Where the stretches of rests lie, sorted by ``key``: the rest's size and the stretch's start,
    then by the first rank."""

    key: np.ndarray
    rank: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, size: np.ndarray, start: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The entry that holds the stretch from ``start`` on of each rest."""
        wanted = np.stack([size, start, rank], axis=1)
        groups, back = np.unique(wanted[:, 0] << 32 | wanted[:, 1], return_inverse=True)
        low, high = np.searchsorted(self.key, groups), np.searchsorted(self.key, groups, "right")
        found = np.empty(len(size), np.int64)
        for group, rows in enumerate(np.split(np.argsort(back, kind="stable"), np.cumsum(np.bincount(back))[:-1])):
            found[rows] = low[group] + np.searchsorted(self.rank[low[group]:high[group]], rank[rows], "right") - 1
        return found


def places_of(patterns: list[Pattern]) -> tuple[Places, int]:
    """The places of all stretches, and the number of sequences."""
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for slot in pattern.slots:
            rows.append((slot.size << 32 | slot.start, slot.rank, slot.length, sequence, offset))
            offset += slot.length
        sequence += pattern.packs
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T.copy()), sequence


def _tokenised(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """Documents as ids, each with the size of its rest, and numbers that are unique in a task: the
    rank of the rest among equal ones, and the first of its full sequences."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(docs, tokenizer_path))
    names = ["doc_id", "ids", "rest", "part", "place", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(shared.value), TaskContext.get().partitionId()
        seen, whole = np.zeros(length, np.int64), 0
        for piece in pieces(batches):
            ids, counts = tokenizer.encode(piece.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            sizes = counts + 1
            rest, full = sizes % length, sizes // length
            order = np.argsort(rest, kind="stable")
            equal = np.bincount(rest, minlength=length)
            place = np.empty(len(rest), np.int64)
            place[order] = np.arange(len(rest)) - np.repeat(np.cumsum(equal) - equal, equal) + seen[rest[order]]
            seen += equal
            first = whole + np.cumsum(full) - full
            whole += full.sum()
            bounds = np.concatenate([[0], np.cumsum(sizes)]) * 4
            binary = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), binary.cast(pa.binary()), pa.array(rest.astype(np.int32)),
                 pa.array(np.full(len(rest), part, np.int32)), pa.array(place), pa.array(first)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, rest int, part int, place long, whole long")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, padding: float = 0.004) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text), packed into sequences of ``length`` ids.

    A document is the ids of its text and then ``end_id``; a null text is an empty one. Returns for
    every piece doc_id, start (the document's ids before it), length, ids (unsigned 32-bit numbers,
    little-endian), doc_tokens (ids of the document), sequence_id and offset, its place there.
    Sequences have no gaps. The places to pad at their ends are at most ``padding`` times as many as all
    ids, besides those of one sequence; documents are cut further only where it takes that.

    Rows with equal or null doc_id are documents of their own. Other columns are ignored. The
    tokenizer must be a ``tokenizers`` file whose tokens don't span white space. Ids are kept in a
    table below the session's checkpoint folder, so texts are encoded once.
    """
    spark = docs.sparkSession
    share_package(spark)
    store = session_store(spark, "packing")
    tokens = store.save_stage(_tokenised(docs, tokenizer_path, length, end_id), "tokens")
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = store.save_stage(
        tokens.groupBy("rest", "part").agg(F.count(F.lit(1)).alias("rests"))
        .withColumn("before", F.coalesce(F.sum("rests").over(earlier), F.lit(0))), "rests")
    histogram = np.zeros(length, np.int64)
    for rest, rests in sizes.groupBy("rest").agg(F.sum("rests")).collect():
        histogram[rest] = rests
    places, sequences = places_of(pack_lengths(histogram, length, padding))
    shared = spark.sparkContext.broadcast(places)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for piece in pieces(batches, "ids", 4_000_000):
            data, offsets = utf8(piece.column("ids"))
            ids = data.view("<u4")
            total = np.diff(offsets) // 4
            rest, part, place, whole, before = (
                np.asarray(piece.column(n)).astype(np.int64) for n in ("rest", "part", "place", "whole", "before"))
            full = total // length
            number = ranges(np.zeros(len(full), np.int64), full)
            row = np.repeat(np.arange(len(full)), full)
            found = [(row, number * length, np.full(len(row), length), sequences + (part[row] << _PART_BITS) + whole[row] + number,
                      np.zeros(len(row), np.int64))]
            row, start = np.flatnonzero(rest), np.zeros(np.count_nonzero(rest), np.int64)
            while len(row):
                rank = before[row] + place[row]
                at = places.find(rest[row], start, rank)
                found.append((row, full[row] * length + start, places.length[at],
                              places.sequence[at] + rank - places.rank[at], places.offset[at]))
                start = start + places.length[at]
                more = start < rest[row]
                row, start = row[more], start[more]
            row, start, size, sequence, offset = map(np.concatenate, zip(*found))
            at = offsets[row] // 4 + start
            bounds = np.concatenate([[0], np.cumsum(size)]) * 4
            cut = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int32)),
                                                                      pa.py_buffer(ids[ranges(at, size)])])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(size), cut, pa.array(total[row]),
                 pa.array(sequence), pa.array(offset)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ranked = tokens.join(sizes.select("rest", "part", "before"), ["rest", "part"])
    return ranked.mapInArrow(deal, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long")
