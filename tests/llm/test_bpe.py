"""Byte-level BPE, against the tiktoken library."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from chainlens.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", " ", "\n", "don't we'll  they've 'd'll x'reX", " a  b\t\tc \n\n d e　 f", "é1２३x²½", "😀 👩‍👩‍👧 ‍﻿", "a" * 5000, " " * 3000 + "x", "<|endoftext|>", "''s's ''' 's", "\x1c\x85 x"]


@pytest.fixture(scope="module")
def both():
    ranks = bpe.parse_ranks(bpe.vocabulary_bytes(os.environ["TOKENIZER_DIR"]))
    return bpe.Encoder(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def same(both, text):
    own, library = both
    ids, offsets = own.encode(text)
    assert ids.tolist() == library.encode_ordinary(text), repr(text)
    assert own.decode(ids) == text.encode()
    assert (np.diff(offsets) > 0).all() and (len(offsets) == 0) == (text == "")


@pytest.mark.parametrize("text", TEXTS)
def test_chosen_texts(both, text):
    same(both, text)


def test_random_texts(both, monkeypatch):
    random.seed(6)
    signs = list("ab stmdrevl'  \n\t.,1é中😀 ​²IVß") + ["'s", "'ll", "  "]
    for window in (bpe.WINDOW, 7):
        monkeypatch.setattr(bpe, "WINDOW", window)
        for _ in range(4000):
            same(both, "".join(random.choices(signs, k=random.randint(0, 30))))
    for c in range(0x3000):
        same(both, f"a{chr(c)}b {chr(c)}1")


def test_every_code_point_is_cut_as_the_library_does(both):
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(points), 50_000):
        same(both, "".join(f"a{chr(c)}1" for c in points[at : at + 50_000]))


def test_rows(spark):
    rows = [(1, "hello there"), (1, "hello there"), (2, None), (3, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = bpe.round_trip(docs, bpe.vocabulary_bytes()).collect()
    assert len(found) == 5 and [r["n_tokens"] for r in found if r["doc_id"] in (2, 3)] == [0, 0]
    assert {r["decoded_sha256"] for r in found if r["doc_id"] == 1} == {hashlib.sha256(b"hello there").hexdigest()}


def test_ids_and_offsets_come_with_their_rows(spark, both, monkeypatch):
    rows = [(i, "x y's  z" * (i % 4)) for i in range(600)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = bpe.encode_rows(docs.withColumn("ids", docs.doc_id), bpe.vocabulary_bytes())
    assert found.columns == ["doc_id", "n_tokens", "ids", "offsets"]
    for r in found.collect():
        text = "" if r["doc_id"] is None else rows[r["doc_id"]][1]
        ids, offsets = both[0].encode(text)
        assert (r["n_tokens"], r["ids"], r["offsets"]) == (len(ids), ids.tolist(), offsets.tolist())
    assert bpe.encode_rows(docs.limit(0), bpe.vocabulary_bytes()).count() == 0
