"""Personal data and credentials in texts.

E-mail and IP addresses, card and phone numbers are found by their patterns and
always count.  Other runs of letters and digits are only candidates.  Labelers
vote on each: two know the shapes of keys (regular expressions), one knows the
words that announce a credential (a gazetteer), one reads the characters around
the candidate, and one recognises ordinary text such as versions and dates.
Expectation-maximisation over the vote counts of the whole corpus estimates how
reliable each labeler is, and the resulting beliefs train the final span
classifier, a logistic regression on a candidate's shape and surroundings.

Only counts of (votes, shape) codes leave the tasks, of which there are fewer
than ``CODES``.  Null texts count as empty and have no spans; a corpus without
candidates gets a classifier that accepts what a majority of labelers would.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: A candidate is a run of these with a letter and a digit in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{8,}+")
KEY_SHAPES = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9_-]{20,}|xox[abpr]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{30,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}|[0-9A-F]{16,}")
ANNOUNCED = re.compile(r"(?:password|passwd|passwort|passwd|pwd|token|secret|api[ _-]?key|access[ _-]?key|clave|contraseña|mot de passe|kennwort|credential)s?\W{0,4}$", re.IGNORECASE)
ORDINARY = re.compile(r"v?[0-9]+(?:[/_-][0-9]+)*[a-z]{0,3}|[A-Za-z]+(?:[/_-][A-Za-z]+)*[0-9]{0,4}|[0-9]{1,4}[A-Za-z]+")


class Span(NamedTuple):
    start: int  # in code points
    kind: int
    end: int


def emails(text: str) -> list[Span]:
    """Addresses from left to right; each ``@`` is looked at once, so long runs cost no more than their length."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        reach = 64
        while True:  # the local part goes back as far as its characters do
            low = max(last, at - reach)
            start = low + len(text[low:at].rstrip(LOCAL))
            if start > low or low == last:
                break
            reach *= 4
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append(Span(start, 0, last))
        at = text.find("@", max(at + 1, last))
    return found


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Addresses and numbers that their patterns prove."""
    found = emails(text)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m.groups()):
                found.append(Span(m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


#: Votes are 0 (no opinion), 1 (not private) and 2 (private); shapes are numbers below these sizes.
VOTES, SHAPES = (3,) * 5, (4, 3, 2, 3, 2, 2)
CODES = int(np.prod(VOTES) * np.prod(SHAPES))


def code_of(text: str, start: int, end: int) -> int:
    """A candidate's votes and shape as one number."""
    word = text[start:end]
    before, after = text[max(0, start - 24) : start], text[end : end + 1]
    announced = bool(ANNOUNCED.search(before))
    fenced = before[-1:] in ("=", '"', "'", ":") and before != ""
    digits = sum(map(str.isdigit, word))
    changes = len(re.findall(r"[0-9](?=[^0-9])|[^0-9](?=[0-9])", word))
    votes = (
        2 if KEY_SHAPES.fullmatch(word) else 0,
        2 if HEXADECIMAL.fullmatch(word) else 0,
        2 if announced else 0,
        2 if fenced else 1 if len(word) < 12 else 0,
        1 if ORDINARY.fullmatch(word) else 2 if len(word) >= 16 and changes >= 4 else 0,
    )
    case = 0 if word == word.lower() else 1 if word == word.upper() else 2
    share = digits / len(word)
    shape = (min(3, len(word) // 12), 0 if share < 0.15 else 1 if share < 0.7 else 2, int(changes >= 4), case, int(fenced), int(announced and after != "("))
    return int(np.ravel_multi_index(votes + shape, VOTES + SHAPES))


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int, int]]:
    """Start, end and code of the runs that may be credentials and touch no plain span."""
    found = []
    if DIGIT.search(text):
        for m in CANDIDATE.finditer(text):
            word = m.group()
            if not word.isalpha() and DIGIT.search(word) and re.search("[A-Za-z]", word) and not any(s.start < m.end() and m.start() < s.end for s in taken):
                found.append((m.start(), m.end(), code_of(text, m.start(), m.end())))
    return found


def reliabilities(votes: np.ndarray, counts: np.ndarray, passes: int = 50) -> np.ndarray:
    """Belief that each vote pattern means private data, by expectation-maximisation.

    Every labeler votes independently given the truth; its chances of each vote
    start from the majority and carry a few made-up observations, so that rare
    votes do not run to 0 or 1.
    """
    belief = np.clip(0.5 + 0.2 * ((votes == 2).sum(1) - (votes == 1).sum(1)), 0.05, 0.95)
    for _ in range(passes):
        weight = np.stack([counts * (1 - belief), counts * belief])
        log = np.log((weight.sum(1) + 1) / (counts.sum() + 2))[:, None] + np.zeros((2, len(votes)))
        for j in range(votes.shape[1]):
            prior = np.array([[4.0, 2.0, 0.5], [4.0, 0.5, 2.0]])
            chance = np.stack([np.bincount(votes[:, j], w, 3) for w in weight]) + prior
            log += np.log(chance / chance.sum(1, keepdims=True))[:, votes[:, j]]
        belief = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return belief


def train(counts: dict[int, int]) -> np.ndarray:
    """For every code, whether the span classifier takes it for private data."""
    codes = np.array(sorted(counts), int)
    table = np.array(np.unravel_index(np.arange(CODES), VOTES + SHAPES)).T
    belief = np.zeros(len(codes))
    if len(codes):
        times = np.array([counts[c] for c in codes.tolist()], float)
        belief = reliabilities(table[codes, : len(VOTES)], times)
    else:
        every = table[:, : len(VOTES)]
        return (every == 2).sum(1) > (every == 1).sum(1)
    shapes = table[:, len(VOTES) :]
    one_hot = np.concatenate([np.ones((CODES, 1)), *[np.eye(n)[shapes[:, j]] for j, n in enumerate(SHAPES)]], 1)
    x, w, importance = one_hot[codes], np.zeros(one_hot.shape[1]), np.sqrt(times)
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (belief - p)) - 0.05 * w
        w += np.linalg.solve((x.T * (importance * p * (1 - p))) @ x + 0.05 * np.eye(len(w)), slope)
    return one_hot @ w >= 0


def fit(documents: DataFrame) -> np.ndarray:
    """Train the span classifier on the candidates of all documents."""

    def count(batches):
        for batch in batches:
            found = Counter(c for text in batch["text"] if text for *_, c in candidates(text, plain_spans(text)))
            yield pd.DataFrame({"code": list(found), "times": list(found.values())}, dtype="int64")

    counted = documents.select("text").mapInPandas(count, "code bigint, times bigint").groupBy("code").agg(F.sum("times").alias("times"))
    return train({r["code"]: r["times"] for r in counted.collect()})  # fewer rows than CODES


def spans(text: str, accepted: np.ndarray) -> list[Span]:
    """All private spans of a text, by start and then by kind."""
    plain = plain_spans(text)
    return sorted(plain + [Span(a, 4, b) for a, b, code in candidates(text, plain) if accepted[code]])


def written_out(found: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in found)


def digests(accepted: np.ndarray, text: Column) -> Column:
    """Counts per plain kind, a digest of the plain spans, and all spans as text."""

    @F.pandas_udf("n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, n_secret bigint")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = spans(text or "", accepted)
            kinds = [s.kind for s in found]
            plain = written_out([s for s in found if s.kind < 4])
            rows.append((*map(kinds.count, range(4)), hashlib.sha256(plain.encode()).hexdigest(), written_out(found), kinds.count(4)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_secret"])

    return digest(text)


def masked(accepted: np.ndarray, text: Column) -> Column:
    """The text with every private span replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for s in spans(text, accepted) if text else ():
                if s.start >= at:
                    parts += [text[at : s.start], f"<{KINDS[s.kind]}>"]
                at = max(at, s.end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return mask(text)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its private spans: counts, a digest of the plain ones, and the list of all."""
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", digests(fit(documents), F.col("text")).alias("_d")).select("doc_id", "_d.*")
