import os
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from marketlens.llm.piece_tokenizer import PieceTokenizer, decode_ids, encode_texts
from marketlens.llm.token_counts import Encoder, PATTERN, count_section_tokens, line_sections

TEXTS = [None, "", " ", "  two  spaces ", "tab\t and\n\nlines", "Crème brûlée, naïve 日本語 🎉", "\x00 </s> <0x41>",
         "word " * 30_000, "...!!!???", "ALL caps AND 12345.67", "a▁b", "it's we'll 'quoted'"]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def test_ids_equal_sentencepiece_and_decode_again(spark, folder):
    model = f"{folder}/piece_bpe_32k.model"
    original = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, n_tokens int")
    encoded = encode_texts(docs, model)
    assert encoded.columns == ["doc_id", "text", "token_ids", "n_tokens", "round_trip"]
    rows = decode_ids(encoded, model).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert r.token_ids == original.encode(r.text or "")
        assert r.n_tokens == len(r.token_ids)
        assert r.decoded == original.decode(r.token_ids)
        assert r.round_trip == ("▁" not in (r.text or ""))


def field(number, value):
    """A protobuf field holding bytes, a float or a small integer."""
    if isinstance(value, bytes):
        return bytes([number << 3 | 2, len(value)]) + value
    return bytes([number << 3 | 5]) + struct.pack("<f", value) if isinstance(value, float) else bytes([number << 3, value])


@pytest.mark.parametrize("squeeze", [0, 1])
def test_unigram_model(squeeze):
    # A made-up model of a few pieces, since none is at hand.
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("▁", -3.0, 1), ("▁a", -2.0, 1), ("a", -4.0, 1),
              ("b", -4.0, 1), ("ab", -5.0, 1), ("ba", -4.5, 1), ("▁ab", -6.5, 1), (".", -3.0, 1), ("bab", -9.5, 1)]
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    data += field(2, field(3, 1)) + field(3, field(3, 1) + field(4, squeeze) + field(5, 1))
    original, tokenizer = SentencePieceProcessor(model_proto=data), PieceTokenizer(data)
    texts = ["abab ba.", "a", "", "  b  ab ", "xyz a?!b", "bababab. a.b", "éa"]
    ids, counts = tokenizer.encode(texts)
    assert [len(original.encode(t)) for t in texts] == counts.tolist()
    assert [i for t in texts for i in original.encode(t)] == ids.tolist()


def test_a_wrong_id_in_any_text_is_an_error(spark, tmp_path):
    # A made-up model that keeps plain spaces, which the rebuilt tokenizer does not support.
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -4.0, 1), ("b", -4.0, 1)]
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    path = tmp_path / "spaces.model"
    path.write_bytes(data + field(2, field(3, 1)) + field(3, field(3, 0) + field(4, 0) + field(5, 0)))
    texts = ["ab" * 50_000, "ab", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert [r.n_tokens for r in encode_texts(docs.where("doc_id < 2"), str(path)).collect()] == [100_000, 2]
    with pytest.raises(Exception, match="ids differ"):
        encode_texts(docs, str(path)).collect()


@pytest.mark.parametrize("rule", ["first", "most"])
def test_tokens_per_line(spark, folder, rule):
    ranks = f"{folder}/byte_bpe_50k.tiktoken"
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = count_section_tokens(line_sections(docs), ranks, rule).collect()
    with open(ranks, "rb") as file:
        encoding = Encoder(file.read(), PATTERN).encoding
    for r in got:
        text = r.text or ""
        ids = encoding.encode_ordinary(text)
        expected = [0] * (text.count("\n") + 1)
        line_of = [line for line, part in enumerate(text.split("\n")) for _ in part + "\n"]
        at = 0
        for token in map(encoding.decode_single_token_bytes, ids):
            first = len(text.encode()[:at + 1].decode(errors="ignore") or "") - 1
            chars = [i for i, c in enumerate(text) if len(text[:i].encode()) < at + len(token) and len(text[:i + 1].encode()) > at] \
                if len(text) < 1000 else [first]
            lines = [line_of[c] for c in chars]
            expected[lines[0] if rule == "first" else max(sorted(set(lines)), key=lines.count)] += 1
            at += len(token)
        assert (r.n_tokens, r.section_tokens) == (len(ids), expected), text[:50]


def test_sections_with_gaps_and_bad_sections(spark, folder):
    ranks = f"{folder}/byte_bpe_50k.tiktoken"
    schema = "doc_id long, text string, sections array<struct<name:string,start:int,end:int>>"
    docs = spark.createDataFrame([(1, "one two three", [("a", 0, 3), ("b", 8, 13)]), (2, "x", None), (3, None, [("a", 0, 0)])], schema)
    got = {r.doc_id: (r.n_tokens, r.section_tokens) for r in count_section_tokens(docs, ranks, "most").collect()}
    assert got == {1: (3, [1, 1]), 2: (1, None), 3: (0, [0])}
    with pytest.raises(Exception, match="disjoint"):
        count_section_tokens(spark.createDataFrame([(1, "abc", [("a", 0, 2), ("b", 1, 3)])], schema), ranks).collect()
