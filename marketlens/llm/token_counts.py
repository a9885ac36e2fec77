"""Token counts for the sections of documents, without encoding any section by itself.

Each document is encoded once as a whole. The byte length of every token gives its character
span, the spans are joined with the sections' intervals, and a token that crosses a boundary is
counted in one section by an explicit rule.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.frames import map_texts
from marketlens.llm.piece_tokenizer import read_model
from marketlens.llm.text import utf8

#: The split pattern that belongs to the usual byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SECTION = "struct<name:string,start:int,end:int>"


class Encoder:
    """A tiktoken encoding read from a rank file, and the length in bytes of each token."""

    def __init__(self, ranks: bytes, pattern: str):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        self.sizes[list(table.values())] = [len(token) for token in table]

    def spans(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of every token of a text. A token of some bytes of a
        character spans that character."""
        ends = np.cumsum(self.sizes[self.encoding.encode_to_numpy(text, disallowed_special=())])
        char = np.cumsum((data & 0xC0) != 0x80)  # of each byte, from 1
        starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
        return char[starts] - 1, char[ends - 1]


_loaded: dict[int, Encoder] = {}


def _encoder(ranks: bytes, pattern: str) -> Encoder:
    key = hash((ranks, pattern))
    if key not in _loaded:
        _loaded[key] = Encoder(ranks, pattern)
    return _loaded[key]


def attribute(start: np.ndarray, end: np.ndarray, section_start: np.ndarray, section_end: np.ndarray,
              rule: str) -> np.ndarray:
    """Tokens per section, for token spans and disjoint ascending sections.

    Rule "first": a token belongs to the section that holds its first character. Rule "most": to
    the one that holds most of its characters, the earlier of equals. A token that no section
    claims is not counted.
    """
    n = len(section_start)
    at = np.searchsorted(section_end, start, "right")  # the first section that ends after the token begins
    counts = np.zeros(n + 1, np.int64)
    if rule == "first":
        hit = np.append(section_start, np.iinfo(np.int64).max)[at] <= start
        np.add.at(counts, at[hit], 1)
        return counts[:n]
    last = np.searchsorted(section_start, end, "left")  # sections from here on begin after the token
    single = last - at == 1
    np.add.at(counts, at[single], 1)
    for k in np.flatnonzero(last - at > 1):
        s = slice(at[k], last[k])
        shared = np.minimum(section_end[s], end[k]) - np.maximum(section_start[s], start[k])
        counts[at[k] + int(np.argmax(shared))] += 1
    return counts[:n]


def count_section_tokens(docs: DataFrame, ranks_path: str, rule: str = "first", pattern: str = PATTERN) -> DataFrame:
    """Documents with n_tokens and section_tokens, the tokens of each of their ``sections``.

    ``sections`` is an array of struct<name, start, end>: character spans of ``text``, ascending
    and disjoint. Tokens outside all sections count only in n_tokens. A null or empty text has no
    tokens; null sections give null counts. See ``attribute`` for the rules.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    shared = docs.sparkSession.sparkContext.broadcast(read_model(docs, ranks_path))

    def count(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        encoder = _encoder(shared.value, pattern)
        data, offsets = utf8(piece.column("text"))
        sections = piece.column("sections")
        sizes = np.asarray(sections.value_lengths().fill_null(0))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        flat = sections.flatten()
        starts, ends = (np.asarray(flat.field(n)).astype(np.int64) for n in ("start", "end"))
        totals, counts = [], [np.zeros(0, np.int64)]
        for k, text in enumerate(piece.column("text").fill_null("").to_pylist()):
            s = slice(bounds[k], bounds[k + 1])
            if (starts[s][1:] < ends[s][:-1]).any() or (starts[s] > ends[s]).any():
                raise ValueError("sections must be ascending and disjoint")
            if text:
                begin, end = encoder.spans(text, data[offsets[k]:offsets[k + 1]])
                counts.append(attribute(begin, end, starts[s], ends[s], rule))
                totals.append(len(begin))
            else:
                counts.append(np.zeros(sizes[k], np.int64))
                totals.append(0)
        values = pa.array(np.concatenate(counts).astype(np.int32))
        return {"n_tokens": pa.array(totals, pa.int64()),
                "section_tokens": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values,
                                                           mask=sections.is_null())}

    return map_texts(docs, count, "n_tokens long, section_tokens array<int>")


def line_sections(docs: DataFrame) -> DataFrame:
    """Documents with ``sections``: one for each line, named by its number from 1, its newline
    included. A null or empty text has one empty section."""
    from marketlens.llm.common_lines import line_spans
    from marketlens.llm.text import ranges

    def lines(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        data, offsets = utf8(piece.column("text"))
        start, end, counts = line_spans(data, offsets)
        end = np.minimum(end + 1, np.repeat(offsets[1:], counts))
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = np.repeat(chars[offsets[:-1]], counts)
        number = ranges(np.ones(len(counts), np.int64), counts)
        spans = pa.StructArray.from_arrays(
            [pa.array(number).cast(pa.string()), pa.array((chars[start] - base).astype(np.int32)),
             pa.array((chars[end] - base).astype(np.int32))], names=["name", "start", "end"])
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return {"sections": pa.ListArray.from_arrays(pa.array(bounds), spans)}

    return map_texts(docs, lines, f"sections array<{SECTION}>")
