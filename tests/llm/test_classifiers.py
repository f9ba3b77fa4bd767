"""Quality and toxicity scores on held-out rows, vocabulary rules, and odd rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import fertility, quality, toxicity
from chainlens.llm.boosting import Calibration


@pytest.mark.parametrize("scores, column", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_held_out_accuracy(spark, data_root, scores, column):
    folder = os.path.join(data_root, "sf0.1")
    found = scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").groupBy(column, "predicted").count().collect()
    right = {y: sum(r["count"] for r in found if r[column] == y == r["predicted"]) / sum(r["count"] for r in found if r[column] == y) for y in (0, 1)}
    assert min(right.values()) > 0.85, right


@pytest.mark.parametrize("module, column", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows(spark, module, column):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (None, ""), (3, "x" * 2_000_000)], "doc_id long, text string").withColumn("y", F.lit(5))
    for labels in ([], [(1, 1), (2, None), (None, 0)], [(1, 1), (1, 0), (2, 0), (3, 1)]):
        model = module.fit_on(docs, spark.createDataFrame(labels, f"doc_id long, {column} int"), F.lit(True))
        found = [r[0] for r in docs.select(module.score(model, module.text_bytes())).collect()]
        assert len(found) == 5 and all(0 <= s <= 1 for s in found)
    assert docs.limit(0).select(module.score(model, module.text_bytes())).count() == 0


def test_network_gradients():
    random.seed(1)
    texts = [bytes(random.choices(b"abc XY#\n", k=n)) for n in (0, 30, 200, 500)]
    net, y, weight = quality.Network.fresh(), np.array([0, 1, 1, 0]), np.array([1.0, 2.0, 1.0, 1.0])

    net.filter_bias += 0.01  # padding would else lie on the edge of a filter's range

    def loss():
        p = net.scores(texts)
        return -(weight * np.where(y == 1, np.log(p), np.log(1 - p))).sum() / weight.sum()

    fields = [net.filters, net.filter_bias, net.units, net.unit_bias, net.out, net.out_bias]
    for field, slope in zip(fields, net.gradients(texts, y, weight)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        field[at] += 5e-4
        up = loss()
        field[at] -= 1e-3
        assert (up - loss()) / 1e-3 == pytest.approx(slope[at], rel=0.05)
        field[at] += 5e-4


def test_long_texts_are_scored_whole(monkeypatch):
    net = quality.Network.fresh()
    texts = [bytes(np.random.default_rng(i).integers(32, 120, 3000 * i, np.uint8)) for i in range(5)]
    whole = net.scores(texts)
    monkeypatch.setattr(quality, "WINDOW", 16 * quality.HALF)
    assert np.allclose(net.scores(texts), whole, atol=0.02)


def test_calibration_rises():
    r = np.random.default_rng(2)
    margin = r.normal(size=500)
    fitted = Calibration.fit(margin, (r.random(500) < 1 / (1 + np.exp(-margin))).astype(int), np.ones(500))
    assert (np.diff(fitted(np.linspace(-4, 4, 99))) >= 0).all()


def test_counts_of_texts(spark):
    random.seed(2)
    texts = ["", None, "one two\n\nthree\none two \none two", "a # b\n" * 12] + ["".join(random.choices("ab #é\n\t", k=random.randint(0, 90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, script int")
    for r in fertility.judged(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = text.split()
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), text.count("#"))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert r["kept"] <= (not r["base_failed"])


def test_bands_reject_what_no_vocabulary_fits(spark):
    r = random.Random(1)
    noise = " ".join("".join(r.choices("QXZ#7~^", k=9)) for _ in range(200))
    plain = "The town hall was built in the last century, and people still meet there when the weather turns cold or a decision is due. " * 2 + " ".join(str(i) for i in range(60))
    found = {x["doc_id"]: x["kept"] for x in fertility.judged(spark.createDataFrame([(1, noise, None), (2, plain[:124] + "Nobody minds.", "en")], "doc_id long, text string, lang string")).collect()}
    assert found == {1: False, 2: True}
