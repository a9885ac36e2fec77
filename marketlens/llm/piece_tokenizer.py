"""Encodes and decodes texts with a SentencePiece model, through the ``tokenizers`` library.

The model file's protobuf is read here, and its normaliser, white-space marker, piece scores and
byte fallback are rebuilt as ``tokenizers`` components. No token can run over two characters that
stand side by side in no piece, so texts are cut there, which in most vocabularies leaves words
and punctuation. Each distinct part in a task is encoded once, in multithreaded batches, and
looked up from then on. The ids of every text are compared with those of the original library.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import chain
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.frames import schema_with
from marketlens.llm.text import mix, pieces, ranges, span_hash, utf8
from marketlens.workers import share_package

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
CACHED_PARTS = 400_000


class PieceModel(NamedTuple):
    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at:at + size]
            at += size


def parse_model(data: bytes) -> PieceModel:
    """The parts of a SentencePiece model that encoding and decoding need."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, b"\0" * 4))[0],
                           piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return PieceModel(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
                      bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))


def _merges(vocabulary: dict[str, int], pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """The pairs that make each piece, best score first."""
    found = []
    for piece, score, kind in pieces:
        if kind == NORMAL:
            pairs = [(piece[:k], piece[k:]) for k in range(1, len(piece))]
            pairs = [p for p in pairs if p[0] in vocabulary and p[1] in vocabulary]
            found += [(-score, vocabulary[a], vocabulary[b], (a, b)) for a, b in pairs]
    return [x[-1] for x in sorted(found)]


def _joined(pieces: list[tuple[str, float, int]]) -> np.ndarray:
    """Which pairs of bytes may lie in one token. Only ASCII pairs can be ruled out; where both
    characters are unknown they can't, as a run of unknown characters is one token."""
    texts = [p.replace(MARK, " ") for p, _, kind in pieces if kind in (NORMAL, UNUSED)]
    joined = np.ones((256, 256), bool)
    known = np.zeros(128, bool)
    known[[ord(t) for t in texts if len(t) == 1 and t.isascii()]] = True
    joined[:128, :128] = ~known[:, None] & ~known[None, :]
    for text in texts:
        for a, b in zip(text.encode(), text.encode()[1:]):
            joined[a, b] = True
    return joined


class PieceTokenizer:
    """The ``tokenizers`` components rebuilt from one model, and a store of encoded parts."""

    def __init__(self, data: bytes):
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        model = parse_model(data)
        if model.kind not in (UNIGRAM, BPE) or any(k == USER_DEFINED for *_, k in model.pieces):
            raise ValueError("only unigram and BPE models without user-defined pieces are supported")
        vocabulary = {piece: i for i, (piece, *_) in enumerate(model.pieces)}
        unknown = next(i for i, (*_, kind) in enumerate(model.pieces) if kind == UNKNOWN)
        if model.kind == BPE:
            self.tokenizer = Tokenizer(models.BPE(
                vocabulary, _merges(vocabulary, model.pieces), unk_token=model.pieces[unknown][0],
                fuse_unk=True, byte_fallback=model.byte_fallback))
        else:
            self.tokenizer = Tokenizer(models.Unigram(
                [(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback))
        steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
        if model.squeeze_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        self.normaliser = normalizers.Sequence(steps) if steps else None
        self.prefix = " " if model.dummy_prefix else ""
        strip = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
        self.tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        self.joined = _joined(model.pieces)
        plain = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
                 else " \u2047 ".encode() if kind == UNKNOWN else p.replace(MARK, " ").encode()
                 for p, _, kind in model.pieces]
        self.piece_size = np.fromiter(map(len, plain), np.int64, len(plain))
        self.piece_first = np.cumsum(self.piece_size) - self.piece_size
        self.piece_bytes = np.frombuffer(b"".join(plain), np.uint8)
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def normalise(self, texts: list[str]) -> list[str]:
        """Texts as the model sees them, with a space for every white-space marker."""
        if self.normaliser:
            texts = [self.normaliser.normalize_str(t) for t in texts]
        return [self.prefix + t.replace(MARK, " ") if t else "" for t in texts]

    def _learn(self, parts: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, size.sum())])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids per text)."""
        data, offsets = utf8(pa.array(self.normalise(texts), pa.string()))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = ~self.joined[data[:-1], data[1:]]
        begins[offsets] = True
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))
        keys, at, back = np.unique(span_hash(mix(np.arange(256))[data], start, end),
                                   return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PARTS:
            self._clear()
        keys = keys.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            raw = data.tobytes()
            self.known.update(zip([keys[k] for k in new], range(len(self.known), len(self.known) + len(new)), strict=True))
            self._learn([raw[a:b].decode().replace(" ", MARK)
                         for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist(), strict=True)])
        part = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[back]
        size = self.size[part]
        first = np.cumsum(self.size) - self.size
        ends = np.concatenate([[0], np.cumsum(size)])
        counts = np.diff(ends[np.searchsorted(start, offsets)])
        return self.ids[ranges(first[part], size)], counts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids. Runs that aren't valid UTF-8, as ids that no text gives
        may be, are left to the ``tokenizers`` decoder."""
        size = self.piece_size[ids]
        raw = self.piece_bytes[ranges(self.piece_first[ids], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[offsets].tolist()
        texts = []
        for k, (a, b) in enumerate(zip(ends, ends[1:])):
            try:
                texts.append(raw[a:b].decode().removeprefix(self.prefix))
            except UnicodeDecodeError:
                run = ids[offsets[k]:offsets[k + 1]].tolist()
                texts.append(self.tokenizer.decode(run, skip_special_tokens=False))
        return texts


_loaded: dict[int, PieceTokenizer] = {}


def _tokenizer(data: bytes, threads: int) -> PieceTokenizer:
    """The worker's tokenizer for a model, built once."""
    key = hash(data)
    if key not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        _loaded[key] = PieceTokenizer(data)
    return _loaded[key]


def read_model(docs: DataFrame, path: str) -> bytes:
    """A model file's bytes, read from any path that Spark or the driver can open."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return docs.sparkSession.read.format("binaryFile").load(path).select("content").first()[0]


def _verify(original: SentencePieceProcessor, texts: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
    """Raises if the original library encodes one of the texts otherwise."""
    ends = np.cumsum(counts)
    for k, text in enumerate(texts):
        if original.encode(text) != ids[ends[k] - counts[k]:ends[k]].tolist():
            raise ValueError(f"ids differ from those of sentencepiece for {text[:200]!r}")


def encode_texts(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Documents with token_ids, the SentencePiece ids of ``text``, n_tokens, and round_trip:
    whether the ids decode to the text again.

    Every text is also encoded with the original library; a task fails if an id differs. A null or empty text has no tokens and makes the round
    trip. A text does not if it holds the marker character U+2581 or if the model's normaliser
    changes it. Other columns stay; those named like a new column are replaced.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_model(docs, model_path))
    schema = schema_with(docs, "token_ids array<int>, n_tokens long, round_trip boolean")
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        tokenizer = _tokenizer(shared.value, threads)
        original = SentencePieceProcessor(model_proto=shared.value)
        for piece in pieces(batches):
            texts = piece.column("text").fill_null("").to_pylist()
            ids, counts = tokenizer.encode(texts)
            _verify(original, texts, ids, counts)
            ends = np.concatenate([[0], np.cumsum(counts)])
            same = [a == b for a, b in zip(tokenizer.decode(ids, ends), texts, strict=True)]
            new = {"token_ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                   "n_tokens": pa.array(counts), "round_trip": pa.array(same, pa.bool_())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else piece.column(n) for n in names], names=names)

    return docs.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, model_path: str, column: str = "token_ids", into: str = "decoded",
               threads: int = 2) -> DataFrame:
    """Rows with ``into``, the text of the token ids in ``column``; null ids give a null text."""
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_model(docs, model_path))
    schema = schema_with(docs, f"`{into}` string")
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, threads)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                piece = batch.slice(at, 100)
                ids = piece.column(column)
                ends = np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))])
                texts = pa.array(tokenizer.decode(np.asarray(ids.flatten()), ends), pa.string())
                texts = pa.compute.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)
                yield pa.RecordBatch.from_arrays([texts if n == into else piece.column(n) for n in names], names=names)

    return docs.mapInArrow(run, schema)
