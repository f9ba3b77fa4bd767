"""Splitting many texts into numbered words at once, for work on arrays inside tasks.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed
and carriage return, which is what ``bytes.split()`` gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

#: Bytes of text that are held as words at once; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of up to ``most`` bytes."""
    size, at = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield texts[at:i]
            size, at = 0, i
        size += len(text)
    if at < len(texts):
        yield texts[at:]


@dataclass
class Numbered:
    """Words of several texts as numbers into a list of different words."""

    distinct: list[bytes]
    codes: np.ndarray  # of all words, text after text
    counts: np.ndarray  # words of each text

    @classmethod
    def of(cls, texts: list[list[bytes]]) -> Numbered:
        index = dict.fromkeys(chain.from_iterable(texts))
        index = dict(zip(index, range(len(index))))
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        return cls(list(index), np.fromiter(map(index.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum())), counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value that each word has."""
        return sums_of(values, self.counts)


def sums_of(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` whose lengths are ``counts`` (zero for empty runs)."""
    ends = np.concatenate([[0], np.cumsum(values)])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return ends[bounds[1:]] - ends[bounds[:-1]]
