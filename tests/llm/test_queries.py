"""The corpus queries on an extract, each against plain Python over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import grades, queries

WHITE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def runs(words, n):
    return [tuple(words[k:k + n]) for k in range(len(words) - n + 1)]


def by_id(rows, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in rows.collect()}


def test_repeated_passages(spark, folder, texts):
    words = {i: re.findall(f"[^{WHITE}]+", t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for run in runs(words[i], 13):
            first.setdefault(run, i)
    wanted = {}
    for i, own in words.items():
        gone = {k + j for k, run in enumerate(runs(own, 13)) if first[run] < i for j in range(13)}
        wanted[i] = len(own), len(gone), digest(" ".join(w for k, w in enumerate(own) if k not in gone))
    assert by_id(queries.repeated_passages_removed(spark, folder), "n_words", "n_removed", "kept_sha256") == wanted
    assert any(w[1] for w in wanted.values())


def test_shared_lines(spark, folder, texts):
    key = lambda line: lower(line.strip(WHITE))
    holders = Counter(k for t in texts.values() for k in {key(line) for line in t.split("\n")} if k)
    wanted = {}
    for i, t in texts.items():
        kept = [line for line in t.split("\n") if holders[key(line)] < 10]
        wanted[i] = t.count("\n") + 1, t.count("\n") + 1 - len(kept), digest("\n".join(kept))
    assert by_id(queries.shared_lines_removed(spark, folder), "n_lines", "n_dropped", "kept_sha256") == wanted
    assert any(w[1] for w in wanted.values())


def test_benchmark_passages(spark, folder, texts):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t or ""))
    items = defaultdict(set)
    for r in queries.table(spark, folder, "benchmark").collect():
        words = split(r.text)
        for run in runs(words, 13) if len(words) >= 13 else [tuple(words)] if words else []:
            items[run].add(str(r.item_id))
    sizes, wanted = {len(run) for run in items}, {}
    for i, t in texts.items():
        words, hit, found = split(t), set(), set()
        for n in sizes:
            for k, run in enumerate(runs(words, n)):
                if run in items:
                    hit.update(range(k, k + n))
                    found |= items[run]
        wanted[i] = len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)
    assert by_id(queries.benchmark_passages(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == wanted
    assert any(w[-1] for w in wanted.values())


def test_near_copies(spark, folder, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
        sets[i] = set(runs(words, 5)) if len(words) >= 5 else {tuple(words)} - {()}
    links = {i: [j for j, b in sets.items() if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)] for i, a in sets.items()}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
    assert by_id(queries.near_copy_classes(spark, folder), "class_id", "n_links") == {i: (group[i], len(links[i])) for i in sets}
    assert any(links.values())


def test_web_archive(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in queries.table(spark, folder, "pages").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    wanted = {}
    for i, body in pages.items():
        again = len(body) >= 100 and first[body] != i
        wanted[i] = len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first[body] if again else None
    rows = queries.archived_pages(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == wanted


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    langs = {r.doc_id: (r.lang, r.text) for r in queries.table(spark, folder, "documents").collect()}
    found = by_id(queries.document_languages(spark, folder), "held_out", "lang_pred", "score")
    assert all(held == (zlib.crc32(str(i).encode()) % 5 == 0) for i, (held, *_) in found.items())
    judged = [pred == langs[i][0] for i, (held, pred, _) in found.items() if held and langs[i][0] and pred != "und"]
    assert len(judged) > 100 and np.mean(judged) > 0.97
    assert all(0 <= score <= 1 for *_, score in found.values())
    assert all((pred == "und") == (not re.search(r"[^\W\d_]", langs[i][1] or "")) for i, (_, pred, _) in found.items())


def test_grades_of_documents_that_were_not_fitted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = queries.table(spark, folder, "documents").select("doc_id", "text")
    ratings = queries.text_ratings(queries.table(spark, folder, "labels"))
    model = grades.fit_grades(docs, ratings.where("crc32(cast(cast(doc_id as string) as binary)) % 4 != 0"))
    rest = docs.join(ratings.where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 0 and grade is not null"), "doc_id")
    found = grades.grade_documents(rest, model, wanted=2, min_probability=queries.CLEAN_PROBABILITY).collect()
    assert len(found) > 20 and np.mean([r.selected == (r.grade == 2) for r in found]) > 0.9
    assert all(r.selected == (r.tail_probability >= 0.85) for r in found)


def test_encodings_and_line_counts(spark, folder, texts):
    encoded = by_id(queries.encoded_documents(spark, folder), "token_ids", "n_tokens")
    from sentencepiece import SentencePieceProcessor
    original = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    assert encoded == {i: (ids, len(ids)) for i, t in texts.items() for ids in [original.encode(t)]}
    counted = by_id(queries.line_token_counts(spark, folder), "n_tokens", "section_tokens")
    assert all(total == sum(parts) and len(parts) == texts[i].count("\n") + 1 for i, (total, parts) in counted.items())
