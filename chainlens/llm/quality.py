"""Quality classifier: a byte-level convolutional network in numpy.

Bytes become a few numbers each (kind of character, and where a letter stands
in the alphabet).  Learned filters over 8 bytes slide in steps of 4 across the
whole text, their responses are averaged over overlapping chunks of 128 bytes,
a second learned layer looks at each chunk, its strongest response anywhere in
the document is kept, and these maxima are combined into one probability.  So
one bad passage is seen wherever it stands, however long the text is.

Null texts count as empty; an empty text is one chunk of padding.  With no
labelled rows, or only one label, every document gets the share of good labels
(0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.tables import id_remainder, labelled_sample, read_table, text_bytes

#: Labelled documents of each class that are learned from, and the longest text among them in bytes.
SAMPLE_PER_CLASS, SAMPLE_TEXT_BYTES = 2500, 4000

STEP, HOP, FILTERS, UNITS = 4, 16, 24, 32
#: Half a chunk; texts are padded to a multiple of it, plus one half.
HALF = STEP * HOP
#: Bytes handled at once; longer texts are passed in overlapping windows whose maxima are joined.
WINDOW = 1 << 19


def byte_codes() -> np.ndarray:
    """Eight numbers for each byte; byte 0 is padding."""
    b = np.arange(256)
    upper, lower = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122)
    letter = np.where(upper | lower, b % 32, 0)
    code = [
        upper, (b >= 48) & (b <= 57), np.isin(b, [9, 10, 11, 12, 13]), b == 32, (b > 32) & (b < 127) & ~upper & ~lower & ((b < 48) | (b > 57)),
        b >= 128, np.where(letter > 0, np.sin(letter * 2.4), 0), np.where(letter > 0, np.cos(letter * 2.4), 0),
    ]
    return np.stack(code, 1).astype(np.float32) * (b > 0)[:, None]


CODES = byte_codes()
WIDTH = STEP * CODES.shape[1]


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of half chunks, and the half chunk at which each begins."""
    halves = np.array([len(t) // HALF + 2 for t in texts])
    joined = b"".join([t.ljust(h * HALF, b"\0") for t, h in zip(texts, halves.tolist())])
    return CODES[np.frombuffer(joined, np.uint8)].reshape(-1, WIDTH), np.concatenate([[0], np.cumsum(halves)[:-1]])


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


@dataclass
class Network:
    filters: np.ndarray  # 2 x WIDTH x FILTERS: the two halves of 8 bytes
    filter_bias: np.ndarray
    units: np.ndarray
    unit_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 1) -> Network:
        r = np.random.default_rng(seed)
        draw = lambda *shape, scale: r.normal(0, scale, shape).astype(np.float32)
        return cls(draw(2, WIDTH, FILTERS, scale=0.25), np.zeros(FILTERS, np.float32), draw(FILTERS, UNITS, scale=0.5),
                   np.full(UNITS, -0.2, np.float32), draw(UNITS, scale=0.2), np.zeros(1, np.float32))

    def chunks(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses at each step, and their means over each chunk of two halves, within each text."""
        a = x @ self.filters[0] + self.filter_bias
        after = x[1:] @ self.filters[1]
        after[starts[1:] * HOP - 1] = 0
        a[:-1] += after
        np.maximum(a, 0, out=a)
        half = a.reshape(-1, HOP, FILTERS).mean(1)
        mean = half.copy()
        mean[:-1] += half[1:]
        last = np.append(starts[1:], len(mean)) - 1
        mean[last] = mean[last - 1]  # the last half has no fellow
        return a, mean / 2

    def maxima(self, texts: list[bytes]) -> np.ndarray:
        """Strongest response of each unit in each text."""
        x, starts = padded(texts)
        _, mean = self.chunks(x, starts)
        return np.maximum.reduceat(np.maximum(mean @ self.units + self.unit_bias, 0), starts)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance that each text is good, over all its bytes."""
        pieces, owner = [], []
        for i, text in enumerate(texts):
            for at in range(0, max(len(text), 1), WINDOW):
                pieces.append(text[at : at + WINDOW + HALF])
                owner.append(i)
        top, size, at = np.zeros((len(texts), UNITS), np.float32), 0, 0
        for end, piece in enumerate(pieces, 1):
            size += len(piece) + 2 * HALF
            if size >= WINDOW or end == len(pieces):
                np.maximum.at(top, owner[at:end], self.maxima(pieces[at:end]))
                size, at = 0, end
        return chance(top @ self.out + self.out_bias)

    def gradients(self, texts: list[bytes], y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Slopes of the weighted log loss, in the order of the fields."""
        x, starts = padded(texts)
        a, mean = self.chunks(x, starts)
        u = mean @ self.units + self.unit_bias
        ends = [*starts[1:].tolist(), len(u)]
        where = np.stack([s + u[s:e].argmax(0) for s, e in zip(starts.tolist(), ends)])
        top = np.take_along_axis(u, where, 0)
        p = chance(np.maximum(top, 0) @ self.out + self.out_bias)
        slope = ((p - y) * weight / weight.sum()).astype(np.float32)
        d_top = slope[:, None] * self.out * (top > 0)
        d_u = np.zeros_like(u)
        np.add.at(d_u, (where, np.arange(UNITS)), d_top)
        d_mean = d_u @ self.units.T / (2 * HOP)
        d_half = d_mean.copy()
        d_half[1:] += d_mean[:-1]
        d_a = np.repeat(d_half, HOP, 0) * (a > 0)
        d_after = d_a[:-1].copy()
        d_after[starts[1:] * HOP - 1] = 0
        return [np.stack([x.T @ d_a, x[1:].T @ d_after]), d_a.sum(0), mean.T @ d_u, d_u.sum(0), np.maximum(top, 0).T @ slope, slope.sum(keepdims=True)]


def fit(texts: list[bytes], good: np.ndarray, share: np.ndarray, epochs: int = 10, batch: int = 48, rate: float = 0.01) -> Network | float:
    """Train on labelled texts; ``share`` is how many documents each stands for.  One label only: its share."""
    if len(set(good.tolist())) < 2:
        return float(good.mean()) if len(good) else 0.0
    net = Network.fresh()
    fields = [net.filters, net.filter_bias, net.units, net.unit_bias, net.out, net.out_bias]
    first, second = [np.zeros_like(f) for f in fields], [np.zeros_like(f) for f in fields]
    random, step, steps = np.random.default_rng(2), 0, epochs * -(-len(texts) // batch)
    weight = share**0.5  # between balanced classes and the true shares
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            own, step = order[at : at + batch], step + 1
            now = rate * min(1.0, 1.5 * (1 - step / (steps + 1)))
            for f, g, m, v in zip(fields, net.gradients([texts[i] for i in own], good[own], weight[own]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                f -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def fit_on(documents: DataFrame, labels: DataFrame, train: Column) -> Network | float:
    """Fit on a bounded sample of the labelled documents for which ``train`` holds."""
    sample = labelled_sample(documents, labels, "quality", train, SAMPLE_PER_CLASS, SAMPLE_TEXT_BYTES)
    rows = sample.orderBy("doc_id").collect()
    return fit([bytes(r["text"]) for r in rows], np.array([r["y"] for r in rows], int), np.array([r["share"] for r in rows], float))


def score(model: Network | float, text: Column) -> Column:
    """The chance (0 to 1) that a text is good."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(texts), model))
        return pd.Series(model.scores([t or b"" for t in texts]))

    return scored(text)


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return id_remainder("doc_id", 3) == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance of being good text; a third of the labels is held out for judging the scores."""
    documents = read_table(spark, folder, "documents")
    model = fit_on(documents, read_table(spark, folder, "labels"), ~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), score(model, text_bytes()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
