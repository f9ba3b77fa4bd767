"""Token counts by the compiled transducer against the tokenizer library."""

import os
import random

import pytest
import sentencepiece

from chainlens.llm import transducer

ALPHABETS = [" ab", " aeinst", "  -=*", "0123456789 .", "théêreçs ", "ABab_()[]{}; \n\t", "日本語中文 の😀a", " \n\t\r\0", "▁ a", "<s>/unk0xA ", "=", "ab"]


@pytest.fixture(scope="module")
def model():
    return transducer.model_bytes(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_counts_equal_the_library(model, library):
    luck = random.Random(4)
    texts = ["", " ", "<s>", "<unk> </s>", "<0x0A>", "a" * 5000, "=" * 4001, "ab" * 3000, " " * 1000 + "x"]
    texts += ["".join(luck.choices(luck.choice(ALPHABETS), k=luck.choice([3, 20, 60, 700]))) for _ in range(4000)]
    want = [len(ids) for ids in library.encode(texts)]
    own = transducer.transducer(model)
    assert own.count(texts).tolist() == want
    # the same, one by one and with nothing compiled
    own.clear()
    assert [own.count([t])[0] for t in texts[:300]] == want[:300]


def test_small_vocabularies_are_compiled_too():
    own = transducer.Transducer({"▁": -9.0, "a": -8.0, "b": -7.0, "ab": -1.0, "aa": -2.0, "▁a": -3.0, "abab": -4.0})
    for text in ("abab", "aab", "aaab b", "é", "bbbaaaaaaaab"):
        pieces = own.merged("▁" + text.replace(" ", "▁"))
        assert own.count([text]).tolist() == [sum(1 if p in own.scores else len(p.encode()) for p in pieces)]


def test_states_are_dropped_when_there_are_too_many(model, library, monkeypatch):
    monkeypatch.setattr(transducer, "MOST_STATES", 50)
    own, texts = transducer.Transducer(transducer.transducer(model).scores), ["the quick brown fox", "über alles", "x = y + 1"]
    assert [own.count([t])[0] for t in texts * 2] == [len(library.encode(t)) for t in texts * 2]


def test_a_model_of_another_kind_is_refused():
    with pytest.raises(Exception):
        transducer.transducer(b"no model")


def test_every_row_is_counted(spark, model, library):
    long = "word " * 6000
    rows = [(1, "a b", 5), (1, "a b", 5), (2, None, 6), (None, "", 7), (3, long, 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    n, m = len(library.encode("a b")), len(library.encode(long))
    got = sorted(map(tuple, transducer.with_token_counts(documents, model).collect()), key=str)
    assert got == sorted([(1, 3, n, False), (1, 3, n, False), (2, 0, 0, False), (None, 0, 0, False), (3, 30000, m, True)], key=str)
    assert transducer.with_token_counts(documents.limit(0), model).collect() == []
