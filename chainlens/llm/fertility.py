"""Quality rules from how well public vocabularies fit a text.

Ordinary text takes few tokens for its characters, hardly ever falls back to
single bytes, and spreads over many tokens.  Each word is encoded once with a
byte-level and with a piece vocabulary; a text's figures are sums over its words:

* characters per token, in either vocabulary,
* byte fallback: the share of piece tokens that stand for a single byte,
* entropy (bits) of the text's piece tokens.

A text is rejected if a figure leaves the band of its language or, where the
language has none, of its main script.  Two plain rules come first: texts of
under 10 words, and texts in which over a fifth of the words lie in repeated
5-word passages, fail.  Null texts count as empty, so they fail as too short.
Repeated rows are judged each for itself, and a table without rows gives none.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.tables import read_table, text_bytes
from chainlens.llm.words import Numbered, slices

MIN_WORDS, MAX_REPEATED_PERCENT, PASSAGE = 10, 20, 5
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
SPACES, CONTINUATIONS = b" \t\n\x0b\x0c\r", bytes(range(0x80, 0xC0))
#: The figures of texts of fewer tokens vary by chance, so their bands widen with the root of what is lacking.
STEADY_TOKENS = 100
#: Words whose tokens a Python worker remembers.
CACHED_WORDS = 200_000


class Band(NamedTuple):
    """Limits of ordinary text."""

    least_chars: float  # characters per token, in both vocabularies
    most_chars: float
    most_fallback: float
    least_entropy: float


#: Scripts by the first code point of their main block; a word belongs to the last one that starts at or before its first letter.
SCRIPTS = {0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "other", 0x0590: "hebrew", 0x0600: "arabic", 0x0780: "other",
           0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana",
           0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other"}
NAMES, FROM = list(SCRIPTS.values()), np.array(list(SCRIPTS))

#: Bands by language, and by script for other languages.  The least characters per token lie below
#: what running text of invented words needs, and above what the same text needs in capitals.
BANDS = {
    "en": Band(1.75, 9.0, 0.10, 3.0), "de": Band(1.75, 9.0, 0.10, 3.0), "fr": Band(1.6, 9.0, 0.10, 3.0), "es": Band(1.62, 9.0, 0.10, 3.0),
    "latin": Band(1.3, 9.0, 0.20, 3.0), "cyrillic": Band(0.9, 9.0, 0.30, 3.0), "greek": Band(0.6, 7.0, 0.60, 3.0),
    "hebrew": Band(0.5, 7.0, 0.80, 3.0), "arabic": Band(0.5, 7.0, 0.80, 3.0), "indic": Band(0.3, 7.0, 0.95, 2.5), "thai": Band(0.3, 7.0, 0.95, 2.5),
    "kana": Band(0.3, 5.0, 0.90, 3.0), "han": Band(0.3, 5.0, 0.90, 3.0), "hangul": Band(0.3, 5.0, 0.95, 3.0), "other": Band(0.2, 9.0, 1.0, 2.0),
}


@functools.cache
def vocabularies(folder: str) -> tuple:
    with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("words", pat_str=r"""\s?\S+|\s+""", mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
    return plain, pieces, np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())]), {}


def word_tokens(words: list[bytes], folder: str) -> list[tuple[int, np.ndarray, int]]:
    """For each word: tokens in the byte vocabulary, ids in the piece vocabulary, and its script."""
    plain, pieces, _, known = vocabularies(folder)
    if len(known) > CACHED_WORDS:
        known.clear()
    if new := [w for w in words if w not in known]:
        texts = [w.decode("utf-8", "replace") for w in new]
        script = np.searchsorted(FROM, [next((ord(c) for c in t if c.isalpha()), 0) for t in texts], "right") - 1
        for word, text, ids, s in zip(new, texts, pieces.encode(texts, num_threads=1), script.tolist()):
            known[word] = len(plain.encode_ordinary(" " + text)), np.array(ids, np.uint16), s
    return [known[w] for w in words]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a passage of five words which the text has twice or more."""
    passages = list(zip(*(words[i:] for i in range(PASSAGE))))
    if len(set(passages)) == len(passages):
        return 0
    counts = Counter(passages)
    inside = np.zeros(len(words) + 1, int)
    at = np.array([i for i, p in enumerate(passages) if counts[p] > 1])
    np.add.at(inside, at, 1)
    np.add.at(inside, at + PASSAGE, -1)
    return int((np.cumsum(inside) > 0).sum())


def repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def entropies(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits per token of each text, from the ids of all texts in a row."""
    owner = np.repeat(np.arange(len(counts)), counts)
    keys, times = np.unique(owner * 65536 + ids, return_counts=True)
    part = times / counts[keys >> 16]
    return np.bincount(keys >> 16, -part * np.log2(part), len(counts))


def measure(texts: list[bytes], folder: str) -> pd.DataFrame:
    """One row of counts and figures for each text."""
    split = [t.split() for t in texts]
    words = Numbered.of(split)
    tokens = word_tokens(words.distinct, folder)
    is_byte = vocabularies(folder)[2]
    plain = np.array([t[0] for t in tokens], int)
    sizes = np.array([len(t[1]) for t in tokens], int)
    flat = np.concatenate([t[1] for t in tokens]).astype(int) if tokens else np.zeros(0, int)
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[words.codes]
    ids = flat[np.repeat(starts[words.codes] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
    n_pieces = words.sums(lengths)
    script = np.array([t[2] for t in tokens], int)[words.codes]
    of_script = np.stack([words.sums(script == s) for s in range(len(NAMES))], 1)
    chars = np.array([len(t.translate(None, SPACES + CONTINUATIONS)) for t in texts], int)
    fallback = np.bincount(np.repeat(np.arange(len(texts)), n_pieces), is_byte[ids], len(texts))
    return pd.DataFrame({
        "n_words": words.counts, "word_chars": chars, "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        "n_dup_lines": [repeated_lines(t) for t in texts], "n_repeat_words": [repeated_words(w) for w in split],
        "chars_per_token": chars / np.maximum(1, words.sums(plain[words.codes])), "chars_per_piece": chars / np.maximum(1, n_pieces),
        "byte_fallback": fallback / np.maximum(1, n_pieces), "token_entropy": entropies(ids, n_pieces), "n_pieces": n_pieces,
        "script": [NAMES[i] for i in of_script.argmax(1)],
    })


def measures(text: Column, folder: str) -> Column:
    """Counts and vocabulary figures of a text column (as bytes), as a struct."""

    @F.pandas_udf("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, chars_per_token double, "
                  "chars_per_piece double, byte_fallback double, token_entropy double, n_pieces bigint, script string")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([measure(part, folder) for part in slices([t or b"" for t in texts])], ignore_index=True)

    return measured(text)


def within_band(language: Column, bands: dict[str, Band] = BANDS) -> Column:
    """Whether the figures of a measured row lie in the band of its language, or else of its script."""
    table = F.create_map(*[x for name, band in bands.items() for x in (F.lit(name), F.array(*map(F.lit, map(float, band))))])
    band = F.coalesce(table[F.coalesce(language, F.lit(""))], table[F.col("script")])
    fewest, most = F.least("chars_per_token", "chars_per_piece"), F.greatest("chars_per_token", "chars_per_piece")
    slack = F.greatest(F.lit(0.0), F.sqrt(STEADY_TOKENS / F.greatest("n_pieces", F.lit(1))) - 1) / 2
    return (
        (fewest >= band[0] * (1 - slack)) & (most <= band[1] * (1 + slack))
        & (F.col("byte_fallback") <= band[2] + slack / 2) & (F.col("token_entropy") >= band[3] * (1 - slack))
    )


def judged(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Every document with its counts, figures and verdict; a map over the documents, without a shuffle."""
    measured = documents.select("doc_id", "lang", measures(text_bytes(), folder or os.environ["TOKENIZER_DIR"]).alias("_m"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.select("doc_id", "lang", "_m.*").withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within_band(F.col("lang"))).drop("lang")
    )


def tokeniser_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, vocabulary figures and the verdict for every document."""
    return judged(read_table(spark, folder, "documents"))
