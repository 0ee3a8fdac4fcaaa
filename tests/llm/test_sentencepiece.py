"""Ids and texts against the tokenizer's own library. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from quire.llm.sentencepiece import Codec, encode_documents, load_vocabulary

ODD = ["", " ", "a", "  two  spaces ", "\n\n", "tab\tand\x00", "ﬁ½Ａ", "中文字符", "😀 é", "▁ ▁▁", "x" * 700,
       "https://www.example.com/a/b?c=d#e" * 9, *(" " * k + "½" for k in range(1, 45))]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(n):
    rng = random.Random(4)
    parts = [*"abcdefghij   \n\t'\"019.,-éßñ▁", "the", "ing", "tion", "  ", "中", "文", "😀", "\xa0", "\u3000"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(path):
    from sentencepiece import SentencePieceProcessor

    texts = ODD + random_texts(1500)
    codec = Codec(load_vocabulary(path))
    ids, counts = codec.encode(texts)
    want = SentencePieceProcessor(model_file=path).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert codec.decode(ids, counts) == [t.replace("▁", " ") for t in texts]


def test_forgotten_words_are_encoded_again(path, monkeypatch):
    from quire.llm import sentencepiece

    texts = random_texts(60)
    want = Codec(load_vocabulary(path)).encode(texts)
    monkeypatch.setattr(sentencepiece, "WORDS_KEPT", 10)
    monkeypatch.setattr(sentencepiece, "TEXT_AT_ONCE", 50)
    got = Codec(load_vocabulary(path)).encode(texts)
    assert all((a == b).all() for a, b in zip(want, got))


def test_a_unigram_vocabulary_takes_the_best_total():
    from quire.llm.sentencepiece import NONE, Vocabulary

    pieces = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a"]
    scores = np.array([-2.0, -3.0, -3.0, -3.5, -4.0, -1.0, -9.0, -2.5])
    bytes_from = len(pieces)
    n = bytes_from + 256
    none = np.full(n, NONE)
    vocabulary = Vocabulary(
        [p.replace("▁", " ").encode() for p in pieces] + [bytes([i]) for i in range(256)], pieces + [""] * 256,
        np.r_[scores, np.zeros(256)], np.arange(256) + bytes_from, False, none, none, np.zeros(n, int), np.zeros(n, int),
        np.arange(n) < bytes_from)
    ids, counts = Codec(vocabulary).encode(["abc", "aé"])
    assert ids.tolist() == [7, 5, 7, bytes_from + 0xC3, bytes_from + 0xA9] and counts.tolist() == [2, 3]


def test_documents_and_odd_rows(spark, path):
    rows = [(1, "some text"), (None, "some text"), (2, None), (2, ""), (3, " a\n" * 1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as ids", "1 as decoded")
    vocabulary = load_vocabulary(path)
    got = encode_documents(docs, vocabulary).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in got) == sorted((str(i), t or "") for i, t in rows)
    assert all(len(r.ids) == r.n_tokens for r in got)
    assert encode_documents(docs.limit(0), vocabulary).count() == 0
