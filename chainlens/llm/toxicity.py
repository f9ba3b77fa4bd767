"""Toxicity: boosted trees over dense text features, calibrated by isotonic regression.

The lexicon holds words that are far more common in toxic texts of a labelled
sample.  While learning, each text gets its features from a lexicon of the other
texts, and the calibration uses texts that the trees have not seen, so nothing
is judged by what was learned from it.
Scoring is a map over the documents: nothing is shuffled.

Null texts count as empty.  An empty text has all features at zero and gets the
score that the model gives such a text.  With no labelled rows, or only one
label, every document gets the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.boosting import Calibration, Trees
from chainlens.llm.tables import id_remainder, labelled_sample, read_table, text_bytes

#: Labelled documents of each class that are learned from, and the longest text among them in bytes.
SAMPLE_PER_CLASS, SAMPLE_TEXT_BYTES = 4000, 30_000
#: A lexicon word is in this share of toxic sample texts at least, and this many times as common there as in others.
LEXICON_SHARE, LEXICON_LIFT = 0.004, 8.0
#: Parts of the sample that take turns in being left out.
FOLDS = 4
#: A second-person word within so many words of a lexicon word counts as addressed.
NEAR = 6

SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine euch ihr sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros").split())

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
TO_LOWER = bytes.maketrans(UPPER, LOWER)
#: Digits and signs that stand for letters in disguised words.
DISGUISE = bytes.maketrans(UPPER + b"013457@$", LOWER + b"oieastas")
PLAIN_MARKS = bytes(set(PUNCTUATION) - set(b"@$"))

FEATURES = (
    "lexicon weight per word", "lexicon words per word", "lexicon words", "strongest word", "addressed lexicon words",
    "second-person rate", "capitals", "exclamation and question marks", "punctuation", "disguised lexicon words", "words",
)


def plain_words(text: bytes) -> list[bytes]:
    """Words with capitals A-Z lowered and punctuation taken out."""
    return text.translate(TO_LOWER, PUNCTUATION).split()


def features(text: bytes, lexicon: dict[bytes, float]) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``."""
    words = plain_words(text)
    n = len(words) or 1
    hits = [i for i, w in enumerate(words) if w in lexicon]
    weights = [lexicon[words[i]] for i in hits]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    second = sum(map(SECOND_PERSON.__contains__, words))
    disguised = 0
    if len(text.translate(None, b"013457@$")) < len(text):
        disguised = max(0, sum(map(lexicon.__contains__, text.translate(DISGUISE, PLAIN_MARKS).split())) - len(hits))
    size = len(text) or 1
    marks = size - len(text.translate(None, PUNCTUATION)) if text else 0
    capitals = size - len(text.translate(None, UPPER)) if text else 0
    return [
        sum(weights) / n, len(hits) / n, np.log1p(len(hits)), max(weights, default=0.0), np.log1p(near), second / n,
        capitals / size, (text.count(b"!") + text.count(b"?")) / size, marks / size, np.log1p(disguised), np.log1p(len(words)),
    ]


def learn_lexicon(texts: list[bytes], toxic: np.ndarray) -> dict[bytes, float]:
    """Words by their log odds of being in toxic texts rather than in others."""
    counts: tuple[dict, dict] = ({}, {})
    for text, y in zip(texts, toxic):
        own = counts[int(y)]
        for word in set(plain_words(text)):
            own[word] = own.get(word, 0) + 1
    n, rest = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    found = {}
    for word, c in counts[1].items():
        lift = (c / n) / ((counts[0].get(word, 0) + 0.5) / rest)
        if c >= max(3, LEXICON_SHARE * n) and lift >= LEXICON_LIFT:
            found[word] = float(np.log(lift))
    return found


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, float]
    trees: Trees | None
    calibration: Calibration | None
    base: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if self.trees is None:
            return np.full(len(texts), self.base)
        rows = np.array([features(t, self.lexicon) for t in texts], float).reshape(-1, len(FEATURES))
        return self.calibration(self.trees.margin(rows))


def fit(texts: list[bytes], toxic: np.ndarray, share: np.ndarray) -> ToxicityModel:
    """Learn from labelled texts; ``share`` is how many documents each stands for."""
    total = share.sum()
    base = float((share * toxic).sum() / total) if total else 0.0
    part = np.arange(len(texts)) % FOLDS  # rows come in the order of a hash of their ids
    if any(len(set(toxic[part == k].tolist())) < 2 for k in range(FOLDS)):
        return ToxicityModel({}, None, None, base)
    rows = np.zeros((len(texts), len(FEATURES)))
    for k in range(FOLDS):
        others = learn_lexicon([t for t, p in zip(texts, part) if p != k], toxic[part != k])
        rows[part == k] = [features(t, others) for t, p in zip(texts, part) if p == k]
    last = part == FOLDS - 1
    trees = Trees.fit(rows[~last], toxic[~last])
    calibration = Calibration.fit(trees.margin(rows[last]), toxic[last], share[last])
    return ToxicityModel(learn_lexicon(texts, toxic), trees, calibration, base)


def fit_on(documents: DataFrame, labels: DataFrame, train: Column) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents for which ``train`` holds."""
    sample = labelled_sample(documents, labels, "toxic", train, SAMPLE_PER_CLASS, SAMPLE_TEXT_BYTES)
    rows = sample.orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").collect()
    return fit([bytes(r["text"]) for r in rows], np.array([r["y"] for r in rows], int), np.array([r["share"] for r in rows], float))


def score(model: ToxicityModel, text: Column) -> Column:
    """The chance (0 to 1) that a text is toxic."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t or b"" for t in texts]))

    return scored(text)


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return id_remainder("doc_id", 5) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance of being toxic; a fifth of the labels is held out for judging the scores."""
    documents = read_table(spark, folder, "documents")
    model = fit_on(documents, read_table(spark, folder, "labels"), ~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), score(model, text_bytes()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
