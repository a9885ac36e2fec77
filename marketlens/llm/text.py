"""Vectorised text helpers for Arrow batches: byte views, word spans, span hashes.

Tasks receive documents as Arrow batches. These helpers work on a batch's UTF-8 buffer with
NumPy, so no Python code runs per word. Batches are cut into pieces of half a megabyte, because
the temporary arrays take several times the size of the text; one very long document is a piece
of its own and is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 500_000

#: Odd multiplier of the polynomial span hash and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of the white space [\x20\x09-\x0D].
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.ones(256, bool)
ALPHANUMERIC[:0x80] = [chr(c).isalnum() for c in range(0x80)]

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a piece: byte spans, a 64-bit hash each, and each row's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string or binary column; a null is an empty row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if "binary" in str(column.type) else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(ends), np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts together hold about ``size`` bytes."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
            end = max(begin + 1, end)
            yield batch.slice(begin, end - begin)
            begin = end


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers; each seed gives another hash."""
    x = values.astype(np.uint64) + np.uint64((seed * 0xD1342543DE82EF95 + _BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next piece."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def span_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), dtype=np.uint64, out=sums[1:])
    back = _power(_INVERSE, len(values) + 1)
    return mix((sums[end] - sums[start]) * back[start], 1) + (end - start).astype(np.uint64)


def placed_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A second 64-bit hash of every span. Each value is mixed with its place in the span first, so
    spans that ``span_hash`` confuses, as it may if they repeat one pattern, differ here."""
    size = end - start
    place = ranges(np.zeros(len(size), np.int64), size).astype(np.uint64)
    sums = np.zeros(size.sum() + 1, np.uint64)
    np.cumsum(mix(values[ranges(start, size)] + place * np.uint64(_INVERSE), 2), dtype=np.uint64, out=sums[1:])
    ends = np.cumsum(size)
    return mix(sums[ends] - sums[ends - size], 3)


#: A random-looking value per byte, so that similar bytes give unrelated sums.
_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` within each row, hashed as they are or lower-cased."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    change = inside[1:] != inside[:-1]
    begins = change & inside[1:]
    ends = change & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word that would run on into the next row
    begins[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    return Words(start, end, span_hash(values[data], start, end),
                 np.searchsorted(start, offsets, "left"))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of n consecutive words of one row."""
    counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
    first = np.repeat(words.offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return first, span_hash(words.hash, first, first + n)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, .. for length[0] steps, then the same for every other range."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any of the half-open spans."""
    steps = np.bincount(start, minlength=n + 1)[:n + 1] - np.bincount(end, minlength=n + 1)[:n + 1]
    return np.cumsum(steps)[:n] > 0


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """A string column from UTF-8 bytes and row offsets."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))


def keep_rows_bytes(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.StringArray:
    """The rows with only the bytes marked in ``keep``."""
    counts = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])
    return text_array(data[keep], counts[offsets])
