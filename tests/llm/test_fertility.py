"""Vocabulary figures against plain sums over the tokens of each word, and verdicts on short texts."""

import math
import os
from collections import Counter

import pytest

from chainlens.llm import fertility

SHORT = "The shop opens at nine and closes late on Friday evenings."
NOISE = "x7#Q9$z k@2!vB& 0%zR^8 q~W3}u j|5;Yp =6Lm+ {D1:s] <4Ft> 9/hN? g*C2_ &e8-K"  # made-up junk of over ten words


def test_figures_are_sums_over_words():
    folder = os.environ["TOKENIZER_DIR"]
    plain, pieces, is_byte, _ = fertility.vocabularies(folder)
    texts = [SHORT, NOISE, "ein Über-Satz 日本 😀 \n\n x", SHORT * 5]
    for text, row in zip(texts, fertility.measure([t.encode() for t in texts], folder).to_dict("records")):
        words = text.split()
        ids = [i for w in words for i in pieces.encode(w)]
        chars, n = sum(map(len, words)), sum(len(plain.encode_ordinary(" " + w)) for w in words)
        shares = [k / len(ids) for k in Counter(ids).values()]
        assert (row["n_pieces"], row["chars_per_token"], row["chars_per_piece"]) == (len(ids), chars / n, chars / len(ids))
        assert row["byte_fallback"] == pytest.approx(sum(map(bool, is_byte[ids])) / len(ids))
        assert row["token_entropy"] == pytest.approx(-sum(p * math.log2(p) for p in shares))


def test_short_texts_are_judged_too(spark):
    rows = [(1, SHORT, "en"), (2, NOISE, "en"), (2, NOISE, "en"), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = sorted((r.doc_id, r.base_failed, r.kept) for r in fertility.judged(documents).collect())
    assert found == [(1, False, True), (2, False, False), (2, False, False), (3, True, False)]
    assert fertility.judged(documents.limit(0)).collect() == []
