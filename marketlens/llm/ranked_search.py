"""Ranked word search: the documents that match each query best, by Block-Max MaxScore.

Documents are indexed in shards, each a compressed inverted index of some megabytes of text. A term's
postings lie in blocks, and every block keeps the (frequency, document length) pairs that could score
best in it, so the most that a block can add to a score is known exactly without unpacking it.

A shard is searched query by query. Terms whose greatest possible scores don't reach the tenth best
score together are non-essential: documents that have no other term can't get into the result. The
others' documents are candidates. For these, the bounds of the non-essential terms' blocks are added
up, and blocks are unpacked only where a candidate could still get into the result. The best of all
shards are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import checkpointed
from marketlens.llm.text import ALPHANUMERIC, pieces, ranges, split_words, utf8
from marketlens.workers import share_package

SHARD_BYTES = 16_000_000
BLOCK = 128

#: The arrays of a shard, and their NumPy types.
SHARD = {"ids": "i8", "lengths": "i8", "terms": "u8", "docs": "i4", "last": "i4", "gap_bytes": "u1",
         "count_bytes": "u1", "peaks": "i4", "peak_count": "i4", "peak_length": "i4", "data": "u1"}


class Corpus(NamedTuple):
    """Documents with a term, and all their terms with repeats."""

    docs: int
    terms: int

    def rarity(self, docs: np.ndarray) -> np.ndarray:
        """A term's weight, from the number of documents that have it."""
        return np.floor(1000 * np.log((2 * self.docs + 2) / (2 * docs + 1))).astype(np.int64)

    def impact(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to a score for each unit of weight, if a document of ``length`` terms has
        it ``count`` times. Rises with the count and falls with the length."""
        size = 10 + 90 * length * self.docs // max(self.terms, 1)
        return 1_000_000_000 * count // (1000 * count + 8 * size)


def _widths(largest: np.ndarray) -> np.ndarray:
    """Bytes that hold each number: 1, 2 or 4."""
    return np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4)).astype(np.uint8)


def _packed(values: np.ndarray, block: np.ndarray, width: np.ndarray, at: np.ndarray, data: np.ndarray) -> None:
    """Writes each block's values into ``data`` from byte ``at`` on."""
    first = np.searchsorted(block, np.arange(len(width)))
    for size in (1, 2, 4):
        some = np.flatnonzero(width[block] == size)
        start = at[block[some]] + (some - first[block[some]]) * size
        data[start[:, None] + np.arange(size)] = values[some].astype(f"<u{size}").view(np.uint8).reshape(-1, size)


def build_shard(ids: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of one shard from its postings: document number, term and frequency, any order."""
    order = np.lexsort((doc, term))
    doc, term, count = doc[order], term[order], count[order]
    terms, first, docs = np.unique(term, return_index=True, return_counts=True)
    place = np.arange(len(term)) - np.repeat(first, docs)
    begins = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(np.append(begins, len(term)))
    block = np.repeat(np.arange(len(begins)), sizes)
    last = doc[begins + sizes - 1]
    gap = doc - np.where(place > 0, np.roll(doc, 1), 0)
    gap_bytes, count_bytes = (_widths(np.maximum.reduceat(x, begins) if len(x) else x) for x in (gap, count))
    at = np.cumsum(sizes * gap_bytes + sizes * count_bytes)
    data = np.zeros(at[-1] if len(at) else 0, np.uint8)
    at = at - sizes * gap_bytes - sizes * count_bytes
    _packed(gap, block, gap_bytes, at, data)
    _packed(count, block, count_bytes, at + sizes * gap_bytes, data)
    # Best pairs of a block: no other posting has as many occurrences in as short a document.
    order = np.lexsort((-count, lengths[doc], block))
    level = count[order] + (block << 40)[order]
    best = np.ones(len(order), bool)
    best[1:] = level[1:] > np.maximum.accumulate(level)[:-1]
    best = order[best]
    return {"ids": ids, "lengths": lengths, "terms": terms, "docs": docs, "last": last, "gap_bytes": gap_bytes,
            "count_bytes": count_bytes, "peaks": np.bincount(block[best], minlength=len(begins)),
            "peak_count": count[best], "peak_length": lengths[doc[best]], "data": data}


def index_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """An index of ``docs`` (doc_id, text), a row for each shard of about ``shard_bytes`` of text, kept
    below the checkpoint folder.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased. Documents
    without terms and those with a null doc_id are left out. Rows with equal doc_id are documents of
    their own. Other columns are ignored.
    """
    share_package(docs.sparkSession)

    def shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        found = build_shard(*(np.concatenate(p) for p in zip(*parts)))
        return pa.RecordBatch.from_pydict({n: pa.array([found[n].astype(kind).tobytes()], pa.binary()) for n, kind in SHARD.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, rows = [], 0, 0
        for piece in pieces(batches):
            words = split_words(*utf8(piece.column("text")), ALPHANUMERIC, lower=True)
            lengths = np.diff(words.offsets)
            some = lengths > 0
            number = np.cumsum(some) - 1 + rows
            order = np.lexsort((words.hash, words.row))
            doc, term = words.row[order], words.hash[order]
            new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])))[:len(doc)]
            parts.append((np.asarray(piece.column("doc_id"))[some].astype(np.int64), number[doc[new]], term[new],
                          np.diff(np.append(new, len(doc))), lengths[some]))
            rows, held = rows + int(some.sum()), held + len(words.hash) * 8
            if held > shard_bytes:
                yield shard(parts)
                parts, held, rows = [], 0, 0
        if rows:
            yield shard(parts)

    return checkpointed(docs.select("doc_id", "text").where("doc_id is not null and text is not null")
                        .mapInArrow(run, ", ".join(f"{n} binary" for n in SHARD)))


class Shard:
    """One shard, ready to be searched. Unpacked blocks are kept for the queries that follow."""

    def __init__(self, arrays: dict[str, np.ndarray], corpus: Corpus):
        self.__dict__.update(arrays)
        self.corpus = corpus
        blocks = -(-self.docs.astype(np.int64) // BLOCK)
        self.block_ends = np.cumsum(blocks)
        self.sizes = np.full(len(self.last), BLOCK)
        self.sizes[self.block_ends - 1] = self.docs - (blocks - 1) * BLOCK
        widths = self.gap_bytes.astype(np.int64) + self.count_bytes
        self.at = np.cumsum(self.sizes * widths) - self.sizes * widths
        peaks = corpus.impact(self.peak_count.astype(np.int64), self.peak_length.astype(np.int64))
        self.block_bound = np.maximum.reduceat(peaks, np.cumsum(self.peaks) - self.peaks)
        self.list_bound = np.maximum.reduceat(self.block_bound, self.block_ends - blocks)
        self.first = np.zeros(len(self.last), np.int64)  # what a block's first gap counts from
        self.first[1:] = self.last[:-1]
        self.first[self.block_ends - blocks] = 0
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term's list, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def blocks(self, term: int) -> slice:
        return slice(self.block_ends[term - 1] if term else 0, self.block_ends[term])

    def _values(self, blocks: np.ndarray, at: np.ndarray, width: np.ndarray) -> np.ndarray:
        sizes = self.sizes[blocks]
        values = np.empty(sizes.sum(), np.int64)
        place = np.cumsum(sizes) - sizes
        for size in (1, 2, 4):
            some = width[blocks] == size
            if some.any():
                raw = self.data[ranges(at[some], sizes[some] * size)]
                values[ranges(place[some], sizes[some])] = raw.view(f"<u{size}")
        return values

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, impacts) of the postings in some blocks."""
        sizes, at = self.sizes[blocks], self.at[blocks]
        gaps = self._values(blocks, at, self.gap_bytes)
        counts = self._values(blocks, at + sizes * self.gap_bytes[blocks], self.count_bytes)
        sums = np.cumsum(gaps)
        before = sums[np.cumsum(sizes) - sizes] - gaps[np.cumsum(sizes) - sizes]
        doc = sums + np.repeat(self.first[blocks] - before, sizes)
        return doc, self.corpus.impact(counts, self.lengths[doc])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """All postings of an essential term, unpacked once."""
        if term not in self.known:
            blocks = self.blocks(term)
            self.known[term] = self.unpack(np.arange(blocks.start, blocks.stop))
        return self.known[term]


def search_shard(shard: Shard, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the shard's k best documents that score ``least`` or more, best first."""
    lists = shard.find(terms)
    lists, weights = lists[(lists >= 0) & (weights > 0)], weights[(lists >= 0) & (weights > 0)]
    bounds = shard.list_bound[lists] * weights
    order = np.argsort(bounds, kind="stable")
    lists, weights, below = lists[order], weights[order], np.cumsum(bounds[order])
    best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The first pass looks at the strongest term's documents only, to get a high limit for the second.
    for essential in (len(lists) - 1, None):
        if essential is None:
            essential = int(np.searchsorted(below, least))
        if not 0 <= essential < len(lists):
            continue
        scores = np.zeros(len(shard.ids), np.int64)
        for term, weight in zip(lists[essential:], weights[essential:]):
            doc, impact = shard.postings(term)
            scores[doc] += weight * impact
        doc = np.flatnonzero(scores)
        doc, score = _refine(shard, lists[:essential], weights[:essential], doc, scores[doc], least)
        top = np.lexsort((shard.ids[doc], -score))[:k]
        best = shard.ids[doc[top]], score[top]
        if len(top) == k:
            least = max(least, int(score[top[-1]]))
    return best


def _refine(shard: Shard, lists: np.ndarray, weights: np.ndarray, doc: np.ndarray, score: np.ndarray,
            least: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that reach ``least`` with what the non-essential terms add."""
    places = [shard.blocks(t).start + np.searchsorted(shard.last[shard.blocks(t)], doc) for t in lists]
    ends = [shard.blocks(t).stop for t in lists]
    bounds = [w * np.where(p < e, shard.block_bound[np.minimum(p, e - 1)], 0) for w, p, e in zip(weights, places, ends)]
    could = score + sum(bounds)
    left = np.flatnonzero(could >= least)
    for term in reversed(range(len(lists))):
        if not len(left):
            break
        hit = places[term][left]
        blocks = np.unique(hit[hit < ends[term]])
        found, impact = shard.unpack(blocks) if len(blocks) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        at = np.searchsorted(found, doc[left])
        same = np.append(found, -1)[at] == doc[left]
        adds = np.where(same, weights[term] * np.append(impact, 0)[at], 0)
        score[left] += adds
        could[left] += adds - bounds[term][left]
        left = left[could[left] >= least]
    return doc[left], score[left]


def _query_terms(queries: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(item ids, number of the item and hash of each of its distinct terms)."""
    rows = queries.toArrow().combine_chunks()
    words = split_words(*utf8(rows.column("text")), ALPHANUMERIC, lower=True)
    ids = rows.column("item_id").combine_chunks().dictionary_encode()
    pairs = np.unique(np.stack([np.asarray(ids.indices)[words.row].astype(np.uint64), words.hash], axis=1), axis=0)
    return ids.dictionary, pairs[:, 0].astype(np.int64), pairs[:, 1]


def search(index: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents of an index for every one of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, the best first; equal scores go to the smaller
    doc_id. Documents that score 0 aren't listed. A score sums weight times impact over the item's
    distinct terms, see ``Corpus``. Rows with equal item_id are one query; those with a null item_id or
    text are left out.

    Queries are sent to all tasks, at most about ``block_bytes`` of text at a time.
    """
    spark = index.sparkSession
    share_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(x, SHARD["lengths"]) for x in batch.column("lengths").to_pylist()]
            yield pa.RecordBatch.from_pydict({"docs": [len(x) for x in lengths], "terms": [int(x.sum()) for x in lengths]})

    sums = index.select("lengths").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    corpus = Corpus(sums[0] or 0, sums[1] or 0)
    queries = queries.select("item_id", "text").where("item_id is not null and text is not null")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    kind = queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for number in range(blocks):
        found = found.union(_search(index, corpus, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number), k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search(index: DataFrame, corpus: Corpus, queries: DataFrame, k: int) -> DataFrame:
    """The best documents of each task's shards for one block of queries."""
    items, item, term = _query_terms(queries)
    terms = np.unique(term)
    spark = index.sparkSession
    shared_terms = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared_terms.value
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for known, docs in zip(batch.column("terms").to_pylist(), batch.column("docs").to_pylist(), strict=True):
                known, docs = np.frombuffer(known, SHARD["terms"]), np.frombuffer(docs, SHARD["docs"])
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                total += np.where(known[at] == wanted, docs[at], 0)
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(total), "docs": total[total > 0]})

    docs = np.zeros(len(terms), np.int64)
    for at, total in index.select("terms", "docs").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        docs[at] = total
    weights = corpus.rarity(docs)[np.searchsorted(terms, term)]
    shared = spark.sparkContext.broadcast((items, np.searchsorted(item, np.arange(len(items) + 1)), term, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, ends, term, weights = shared.value
        heaps = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard({n: np.frombuffer(batch.column(n)[row].as_py(), kind) for n, kind in SHARD.items()}, corpus)
                for query, (ids, scores) in enumerate(heaps):
                    own = slice(ends[query], ends[query + 1])
                    least = int(scores[-1]) if len(scores) == k else 1
                    new = search_shard(shard, term[own], weights[own], k, least)
                    ids, scores = np.concatenate([ids, new[0]]), np.concatenate([scores, new[1]])
                    top = np.lexsort((ids, -scores))[:k]
                    heaps[query] = ids[top], scores[top]
        yield pa.RecordBatch.from_arrays(
            [items.take(pa.array(np.repeat(np.arange(len(items)), [len(ids) for ids, _ in heaps]))),
             *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in zip(*heaps))] if len(items) else
            [items, *(pa.array([], pa.int64()),) * 2], names=["item_id", "doc_id", "score"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return index.mapInArrow(run, f"item_id {kind}, doc_id long, score long")
