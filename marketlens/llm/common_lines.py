"""Removes lines that many documents share: menus, notices, licence lines.

Two Bloom filters, one for line keys seen in some document and one for keys seen in a second
document, are built where the documents are read. Only lines that pass the second filter are
shuffled, counted exactly and, if common, removed. Most lines occur once and never leave their
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import checkpointed, free_name, join_counted, map_texts
from marketlens.llm.text import (LOWER, WHITE_SPACE, keep_rows_bytes, mix, pieces, placed_hash,
                                 ranges, span_hash, utf8)
from marketlens.workers import share_package

SEGMENT_BITS = 1 << 20

#: A random-looking value per byte, the same for a letter in either case.
_LETTERS = mix(LOWER.astype(np.uint64), 11)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, lines per row) of the lines of every row, split at newlines.

    A row of n newlines has n + 1 lines, so an empty row has one empty line."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets)
    counts = np.diff(before) + 1
    first = np.cumsum(counts) - counts
    start = np.empty(counts.sum(), np.int64)
    end = np.empty(counts.sum(), np.int64)
    inner = np.arange(len(breaks)) + np.repeat(np.arange(len(counts)), counts - 1)
    end[inner] = breaks
    start[inner + 1] = breaks + 1
    start[first] = offsets[:-1]
    end[first + counts - 1] = offsets[1:]
    return start, end, counts


def line_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray,
              min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(which lines have a key, start, end and hash of each such key): the line without outer white
    space, A-Z lower-cased, if it has ``min_chars`` characters."""
    solid = np.flatnonzero(~WHITE_SPACE[data])
    a, b = np.searchsorted(solid, start), np.searchsorted(solid, end)
    some = np.flatnonzero(b > a)
    start, end = solid[a[some]], solid[b[some] - 1] + 1
    if min_chars > 1:
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = chars[end] - chars[start] >= min_chars
        some, start, end = some[long], start[long], end[long]
    return some, start, end, span_hash(_LETTERS[data], start, end)


def _places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(mix(keys, seed) % np.uint64(bits)).astype(np.int64) for seed in (21, 22)]


def _holds(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    a, b = _places(keys, len(bloom))
    return bloom[a] & bloom[b]


def _repeat_filter(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The packed Bloom filter of line keys that occur in more than one document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            start, end, counts = line_spans(data, offsets)
            some, _, _, key = line_keys(data, start, end, min_chars)
            row = np.repeat(np.arange(len(counts)), counts)[some]
            order = np.lexsort((row, key))
            key, row = key[order], row[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
            key = key[new]  # one for each document that has it
            again = np.zeros(len(key), bool)
            again[1:] = key[1:] == key[:-1]
            again |= _holds(once, key)
            for bloom, keys in ((once, key), (twice, key[again])):
                for place in _places(keys, bits):
                    bloom[place] = True
        for k in range(0, bits, SEGMENT_BITS):
            if once[k:k + SEGMENT_BITS].any():
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([k // SEGMENT_BITS], pa.int32()),
                    "once": pa.array([np.packbits(once[k:k + SEGMENT_BITS]).tobytes()], pa.binary()),
                    "twice": pa.array([np.packbits(twice[k:k + SEGMENT_BITS]).tobytes()], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, once, twice in zip(*(batch.column(n).to_pylist() for n in ("segment", "once", "twice")), strict=True):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if segment in found:
                    seen, repeated = found[segment]
                    twice = twice | repeated | (once & seen)
                    once = once | seen
                found[segment] = once, twice
        for segment, (_, twice) in found.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()),
                                              "twice": pa.array([twice.tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(build, "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(merge, "segment int, twice binary").collect()
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged:
        k = row.segment * SEGMENT_BITS // 8
        whole[k:k + SEGMENT_BITS // 8] = np.frombuffer(row.twice, np.uint8)
    return whole


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      keep_first: bool = False, filter_bits: int = 1 << 25) -> DataFrame:
    """The documents without the lines whose key occurs in ``min_docs`` documents or more.

    ``docs`` has doc_id and text; its other columns stay. n_lines (before) and n_dropped are
    added. A line's key is the line without outer white space and with A-Z lower-cased; keys of
    fewer than ``min_chars`` characters are never removed, so empty lines stay. With
    ``keep_first`` the document with the smallest doc_id keeps its copies of a common line.

    A null text stays null and counts as one empty line. Rows with equal doc_id count as one
    document, as do those whose doc_id is null.

    ``filter_bits`` is the size of each Bloom filter, a multiple of 2^20; about ten for each
    distinct line keep out nearly all lines that occur once. Fuller filters only let more
    lines through to the exact count; the result is the same.
    """
    spark = docs.sparkSession
    share_package(spark)
    shared = spark.sparkContext.broadcast(_repeat_filter(docs, min_chars, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.unpackbits(shared.value).view(bool)
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            start, end, counts = line_spans(data, offsets)
            some, start, end, key = line_keys(data, start, end, min_chars)
            hit = _holds(repeated, key)
            some, key, check = some[hit], key[hit], placed_hash(_LETTERS[data], start[hit], end[hit])
            row = np.repeat(np.arange(len(counts)), counts)[some]
            number = ranges(np.zeros(len(counts), np.int64), counts)[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(check.view(np.int64)),
                 piece.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32))],
                names=["key", "check", "doc_id", "line"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = checkpointed(docs.select("doc_id", "text").mapInArrow(
        suspects, f"key long, check long, doc_id {id_type}, line int"))
    common = (found.select("key", "check", "doc_id").distinct()
              .groupBy("key", "check").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first"))
              .where(F.col("docs") >= min_docs))
    drops = join_counted(found, checkpointed(common), ["key", "check"], "docs")
    if keep_first:
        drops = drops.where(~F.col("doc_id").eqNullSafe(F.col("first")))
    id_name, drop_name = free_name(docs, "id"), free_name(docs, "drop")
    drops = (drops.groupBy(F.col("doc_id").alias(id_name))
             .agg(F.sort_array(F.collect_set("line")).alias(drop_name)))

    def remove(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        data, offsets = utf8(piece.column("text"))
        start, end, counts = line_spans(data, offsets)
        drop = piece.column(drop_name)
        sizes = np.asarray(drop.value_lengths().fill_null(0))
        first = np.cumsum(counts) - counts
        gone = np.zeros(len(start), bool)
        gone[np.repeat(first, sizes) + np.asarray(drop.flatten())] = True
        keep = np.ones(len(data), bool)
        keep[ranges(start[gone], (end - start)[gone])] = False
        # A line goes with the newline before it; the first line left in a row has none.
        row = np.repeat(np.arange(len(counts)), counts)
        left = np.flatnonzero(~gone)
        leading = left[np.unique(row[left], return_index=True)[1]]
        bare = gone.copy()
        bare[leading] = True
        bare[first] = False
        keep[start[bare] - 1] = False
        text = keep_rows_bytes(data, offsets, keep)
        missing = piece.column("text").is_null()
        return {"text": pa.compute.if_else(missing, pa.scalar(None, pa.string()), text),
                "n_lines": pa.array(counts.astype(np.int64)),
                "n_dropped": pa.array(np.bincount(row[gone], minlength=len(counts)).astype(np.int64))}

    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops[id_name]), "left")
    return map_texts(joined, remove, "n_lines long, n_dropped long", without=(id_name, drop_name))
