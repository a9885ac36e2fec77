"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank. A document is compared with
each profile by the out-of-place distance: how far each of its own most frequent n-grams lies
from the place it has in the profile. The smallest distance names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import map_texts
from marketlens.llm.text import mix, pieces, utf8
from marketlens.workers import share_package

UNDETERMINED = "und"
_GRAM_BITS = 40
_TABLE = 0x20000
_HELD_GRAMS = 500_000

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """The lower-case code of every letter below U+20000, 0 for all other characters."""
    if not _letters:
        _letters.append(np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(_TABLE)], np.uint32))
    return _letters[0]


def ranked_grams(texts: pa.Array, size: float = np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, n-gram, count, rank from 0) of the ``size`` most frequent n-grams of each text, or all.

    N-grams have one to three letters of one word; a word's edge counts as a letter, but not
    alone. Ties go to the n-gram with the smaller hash."""
    data, offsets = utf8(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = _letter_table()[np.minimum(codes, _TABLE - 1)]
    letters[codes >= _TABLE] = codes[codes >= _TABLE]
    # One gap between rows and none doubled, so that each word has an edge on both sides.
    row = np.repeat(np.arange(len(texts)), np.diff(chars) + 1)
    spaced = np.zeros(len(row) + 1, np.uint64)
    spaced[1 + np.arange(len(codes)) + np.repeat(np.arange(len(texts)), np.diff(chars))] = letters
    keep = np.ones(len(spaced), bool)
    keep[1:] = (spaced[1:] > 0) | (spaced[:-1] > 0)
    row, x = np.append(row, len(texts))[keep], spaced[keep]
    row[1:] = np.where(x[1:] > 0, row[1:], row[:-1])
    one = x > 0
    two = (x[:-1] > 0) | (x[1:] > 0)
    three = x[1:-1] > 0
    shift = np.uint64(21)
    grams = np.concatenate([x[one], (x[:-1] << shift | x[1:])[two] + np.uint64(1 << 62),
                            (x[:-2] << shift << shift | x[1:-1] << shift | x[2:])[three] + np.uint64(1 << 63)])
    rows = np.concatenate([row[one], np.where(one[:-1], row[:-1], row[1:])[two], row[1:-1][three]])
    keys = np.sort(rows.astype(np.uint64) << np.uint64(_GRAM_BITS) | mix(grams) >> np.uint64(64 - _GRAM_BITS))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    rows = (keys >> np.uint64(_GRAM_BITS)).astype(np.int64)
    order = np.lexsort((keys, -counts, rows))
    rows, keys, counts = rows[order], keys[order], counts[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top = rank < size
    return rows[top], (keys[top] & np.uint64((1 << _GRAM_BITS) - 1)).astype(np.int64), counts[top], rank[top]


def fit_profiles(docs: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """The profile of every non-null ``lang`` of ``docs`` (text, lang), best n-gram first.

    All documents count, each with the shares that all its n-grams have in it, so a long text
    weighs no more than a short one."""
    share_package(docs.sparkSession)

    def summed(found: dict[tuple[str, int], int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([n for n, _ in found]), "gram": pa.array([g for _, g in found], pa.int64()),
            "weight": pa.array(found.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], int] = {}
        for piece in pieces(batches):
            rows, grams, counts, _ = ranked_grams(piece.column("text"))
            share = np.ceil(counts / np.bincount(rows, counts, piece.num_rows)[rows] * 1e9)
            names, which = np.unique(np.asarray(piece.column("lang").to_pylist(), object), return_inverse=True)
            keys, back = np.unique(which[rows] << _GRAM_BITS | grams, return_inverse=True)
            sums = np.bincount(back, share, len(keys)).astype(np.int64)
            for key, total in zip(keys.tolist(), sums.tolist(), strict=True):
                name = names[key >> _GRAM_BITS], key & ((1 << _GRAM_BITS) - 1)
                found[name] = found.get(name, 0) + total
            if len(found) > _HELD_GRAMS:
                yield summed(found)
                found = {}
        if found:
            yield summed(found)

    best = Window.partitionBy("lang").orderBy(F.desc("weight"), "gram")
    rows = (docs.where("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(count, "lang string, gram long, weight long")
            .groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
            .orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r.lang, []).append(r.gram)
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 400) -> DataFrame:
    """Documents with lang_pred and score, 1 less the distance as a share of the largest possible.

    Only ``text`` is looked at. A null text or one without letters is "und" with score 0, and so
    is every text if there are no profiles. Equal distances go to the first name by alphabet.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    places = np.full((len(known) + 1, len(names)), -1)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))
    shared = docs.sparkSession.sparkContext.broadcast((names, known, places))

    def predict(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        names, known, places = shared.value
        n = piece.num_rows
        rows, grams, _, rank = ranked_grams(piece.column("text"), size)
        if not names or not len(rows):
            return {"lang_pred": pa.array([UNDETERMINED] * n), "score": pa.array(np.zeros(n))}
        at = np.searchsorted(known, grams)
        at[np.append(known, -1)[at] != grams] = len(known)
        place = places[at]
        apart = np.where(place < 0, size, np.abs(place - rank[:, None]))
        total = np.stack([np.bincount(rows, a, n) for a in apart.T], axis=1)
        best = total.argmin(axis=1)
        grams_in = np.bincount(rows, minlength=n)
        score = 1 - total[np.arange(n), best] / np.maximum(grams_in * size, 1)
        return {"lang_pred": pa.array([names[b] if g else UNDETERMINED for b, g in zip(best, grams_in, strict=True)]),
                "score": pa.array(np.where(grams_in > 0, np.clip(score, 0, 1), 0.0))}

    return map_texts(docs, predict, "lang_pred string, score double")
