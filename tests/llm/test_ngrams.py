"""The trie, against plain dictionaries."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from chainlens.llm import eliasfano, ngrams


@pytest.mark.parametrize("top", [30, 5000, 10**6, 2**62])
def test_file_finds_every_key(top):
    r = np.random.default_rng(top % 97)
    keys = np.unique(np.concatenate([r.integers(0, top, 700), r.integers(0, min(top, 900), 300)]))
    values = r.integers(0, 2**32, len(keys))
    file = eliasfano.File(np.frombuffer(eliasfano.encoded(keys, values), np.uint8))
    known = dict(zip(keys.tolist(), range(len(keys))))
    asked = np.concatenate([keys, keys + 1, np.maximum(keys - 1, 0), r.integers(0, top, 3000), [0, 2**63 - 1]])
    assert file.find(asked).tolist() == [known.get(k, -1) for k in asked.tolist()]
    assert (file.values == values).all()


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(eliasfano, "KEYS_PER_FILE", 40)
    monkeypatch.setattr(ngrams, "TOKENS_PER_PART", 90)  # the end of a text is a context of several parts
    random.seed(3)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(300):  # each word tends to follow the one before it
        at, text = random.randrange(150), []
        for _ in range(random.randint(0, 40)):
            at = (at + 1) % 150 if random.random() < 0.7 else random.randrange(150)
            text.append(words[at].upper() if random.random() < 0.2 else words[at])
        texts.append(" ".join(text))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(900, None, 0), (901, "", 0), (901, "", 0), (902, "never seen words", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    learn = docs.where("doc_id % 3 <> 0")
    trie = ngrams.fit(learn)
    split = {r: [*(r or "").lower().split(), "\n"] for _, r, _ in rows}
    c = Counter(w for i, t, _ in rows if i % 3 for w in split[t])
    assert trie.total == sum(c.values()) and trie.size == len(c)
    found = docs.select("text", ngrams.scores(trie, ngrams.text_bytes()).alias("s")).select("text", "s.*").collect()
    assert len(found) == len(rows)
    pairs = Counter(p for i, t, _ in rows if i % 3 for p in zip(["\n", *split[t]], split[t]))
    seen = [max(1, sum(n == k for n in pairs.values())) for k in (1, 2, 3, 4)]
    share = seen[0] / (seen[0] + 2 * seen[1])
    discount = [min(k - 0.05, max(0.1, k - (k + 1) * share * b / a)) for k, a, b in zip((1, 2, 3), seen, seen[1:])]
    taken = Counter()
    for (before, _), n in pairs.items():
        taken[before] += discount[min(n, 3) - 1]

    def chance(before, w):
        alone = (c[w] + 0.5) / (trie.total + 0.5 * (trie.size + 1))
        n = pairs[before, w]
        return (n - discount[min(n, 3) - 1] if n else 0) / max(1, c[before]) + (taken[before] / c[before] if c[before] else 1) * alone

    for r in found:
        own = split[r["text"]]
        assert r["score"] == pytest.approx(sum(math.log10(chance(*p)) for p in zip(["\n", *own], own)), rel=1e-3)
        base = sum(math.log10((c[w] + 0.5) / (trie.total + 0.5 * (trie.size + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(c[w] > 0 for w in own))
        assert r["base_score"] == pytest.approx(base, rel=1e-12)
    assert sum(r["score"] for r in found) > 0.8 * sum(r["base_score"] for r in found)  # logarithms: nearer to 0 is likelier
    # after any word, the chances of all words, the end and an unknown word sum to 1
    for before in (b"w5", b"w77", b"unseen"):
        after = ngrams.Numbered.of([[before, w.encode()] for w in [*c, "unknown"]])
        _, _, chance = trie.token_chances(after)
        assert chance[1::2].sum() == pytest.approx(1.0, abs=1e-3)
    assert ngrams.fit(docs.limit(0)).total == 0


def test_pair_seen_once_is_likelier_than_one_never_seen(spark):
    texts = ["red fox", "blue hen", "red hen", "red hen", "old fox", "old fox"]
    trie = ngrams.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    once, never = (trie.score([t])["score"][0] for t in (b"blue hen", b"blue fox"))
    assert trie.score([b"hen"])["base_score"][0] == trie.score([b"fox"])["base_score"][0]
    assert once > never + 0.1
