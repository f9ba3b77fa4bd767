"""Token alignment against the tokenizer libraries and a plain comparison of byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chainlens.llm import alignment


@pytest.fixture(scope="module")
def vocabularies():
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]


def _plain(texts, vocabularies):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, digest), by comparing all ranges of each text."""
    left = Tokenizer.from_str(vocabularies[0].decode())
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    characters = alignment.byte_characters()

    def ranges(pieces):
        at, out = 0, []
        for i, data in pieces:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    linked, groups = [], []
    for text in texts:
        a = [(i, bytes(characters[c] for c in left.id_to_token(i))) for i in left.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i in right.encode(text or "") for p in [right.id_to_piece(i)]]
        if not text or b"".join(x for _, x in b) != (" " + text).encode():
            a = b = []
        a, b = ranges(a), ranges(b)
        linked.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        cuts = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        groups.append((len(a), len(b), [
            ",".join(str(i) for i, s, _ in a if x <= s < y) + "|" + ",".join(str(i) for i, s, _ in b if x <= s < y) for x, y in zip(cuts, cuts[1:])
        ]))
    count, best = Counter(p for pairs in linked for p in set(pairs)), defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [
        (n, m, len(g), len(pairs), sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for (n, m, g), pairs in zip(groups, linked)
    ]


def test_alignments_equal_a_comparison_of_all_ranges(spark, vocabularies, monkeypatch):
    luck = random.Random(2)
    words = ["the", "tokeniser", "Zukeitpf", "théâtre", "12345", "x=y+1;", "日本", "😀", "a_b", "\n", "\t", "<|endoftext|>", "<s>", "don't", ".\x1c", "", ""]
    texts = [None, "", " ", "  ", "a ", " a", "a \n ", "▁x y", "x ▁", " x", "\x00", "e" * 300, *[" ".join(luck.choices(words, k=luck.choice([1, 5, 40]))) for _ in range(150)]]
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", 500)
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a long, block string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in alignment.aligned_documents(documents, *vocabularies).collect()}
    want = _plain(texts, vocabularies)
    assert [i for i, w in enumerate(want) if got[i] != w] == [] and len(got) == len(texts)


def test_repeated_rows_count_as_documents_and_empty_tables_give_none(spark, vocabularies):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    got = sorted(map(tuple, alignment.aligned_documents(documents, *vocabularies).collect()), key=str)
    want = _plain(["a b", "a b", "a"], vocabularies)
    assert got == sorted([(i, *w) for i, w in zip([1, 1, None], want)], key=str)
    assert alignment.aligned_documents(documents.limit(0), *vocabularies).collect() == []


def test_words_are_aligned_anew_when_too_many_are_kept(vocabularies, monkeypatch):
    monkeypatch.setattr(alignment, "MOST_WORDS", 2)
    own = alignment.Aligner(alignment.Tokenizers(*vocabularies))
    first, again = (own.block(["one two three", "four"])[0] for _ in range(2))
    assert first.equals(again)
