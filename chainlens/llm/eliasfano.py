"""Sorted maps of 63-bit keys in Elias-Fano form, spread over memory-mapped files.

A key's high bits are written in unary, its low bits as they are, which takes
about two bits more than log2 of the mean gap between keys.  A search jumps to
the keys with the same high bits and looks for the first key that is not
smaller.  Spark builds the files and writes them to the shared work folder.
Where that is a mounted folder, tasks map what they need straight from it; files
in a store that can't be mapped are first copied to the executors.
"""

from __future__ import annotations

import functools
import os
import re
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.session import scratch_path

#: Keys in one file.
KEYS_PER_FILE = 1_000_000
HEAD = 7  # 64-bit numbers: first key, keys, low bits per key, the lengths of the three arrays, and bytes per value
#: 16-bit values above this stand for steps of a logarithm.
EXACT, STEPS = 1 << 15, 1000.0


def quantised(values: np.ndarray) -> np.ndarray:
    """Numbers in 16 bits: exact up to ``EXACT``, then to a thousandth."""
    steps = EXACT + np.rint(STEPS * np.log(np.maximum(values, EXACT) / EXACT))
    return np.where(values <= EXACT, values, np.minimum(steps, 65535)).astype("<u2")


def restored(codes: np.ndarray) -> np.ndarray:
    """The numbers that ``quantised`` stands for."""
    codes = codes.astype(np.int64)
    return np.where(codes <= EXACT, codes, np.rint(EXACT * np.exp((codes - EXACT) / STEPS)).astype(np.int64))


def packed(lows: np.ndarray, width: int) -> np.ndarray:
    """Numbers of ``width`` bits, one after another."""
    parts = []
    for at in range(0, len(lows), 1 << 17):  # a multiple of 8 numbers fills whole bytes
        bits = (lows[at : at + (1 << 17), None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        parts.append(np.packbits(bits.astype(np.uint8), bitorder="little"))
    found = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    return np.pad(found, (0, 16 - len(found) % 8)).view("<u8")


def encoded(keys: np.ndarray, values: np.ndarray) -> bytes:
    """A file of rising ``keys`` (int64) and their ``values`` (unsigned, of 16 or 32 bits)."""
    n, first = len(keys), int(keys[0])
    offsets = (keys - first).astype(np.uint64)
    width = max(0, (int(offsets[-1]) // n).bit_length() - 1)
    highs = (offsets >> np.uint64(width)).astype(np.int64)
    bits = np.zeros((int(highs[-1]) + n + 1 + 63) // 64 * 64 + 64, np.uint8)
    bits[highs + np.arange(n)] = 1
    upper = np.packbits(bits, bitorder="little").view("<u8")
    lower = packed(offsets & np.uint64((1 << width) - 1), width)
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(upper).astype(np.int64))]).astype("<u8")
    head = np.array([first, n, width, len(upper), len(lower), len(zeros), values.itemsize], "<u8")
    return b"".join(x.tobytes() for x in (head, upper, lower, zeros, values))


class File:
    """One mapped file."""

    def __init__(self, data: np.ndarray):
        self.first, self.n, self.width, upper, lower, zeros, size = map(int, data[: HEAD * 8].view("<u8"))
        cuts = np.cumsum([HEAD, upper, lower, zeros]) * 8
        self.upper, self.lower, self.zeros = (data[a:b].view("<u8") for a, b in zip(cuts, cuts[1:]))
        self.values = data[cuts[3] : cuts[3] + size * self.n].view(f"<u{size}")

    def keys_before(self, high: np.ndarray) -> np.ndarray:
        """Number of keys whose high bits are below ``high``: the ones before the zero number ``high - 1``."""
        k = np.maximum(high - 1, 0).astype(np.uint64)
        word = np.searchsorted(self.zeros, k, "right") - 1
        left, bits = (k - self.zeros[word]).astype(np.int64), ~self.upper[word]
        at = np.zeros(len(k), np.int64)
        for step in (32, 16, 8, 4, 2, 1):  # halve the word until the wanted zero is alone
            lows = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            right = left >= lows
            left -= np.where(right, lows, 0)
            at += np.where(right, step, 0)
            bits = np.where(right, bits >> np.uint64(step), bits)
        return np.where(high > 0, word * 64 + at - k.astype(np.int64), 0)

    def low(self, i: np.ndarray) -> np.ndarray:
        if self.width == 0:
            return np.zeros(len(i), np.uint64)
        bit = i * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        above = np.where(shift > 0, self.lower[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), 0)
        return (self.lower[word] >> shift | above) & np.uint64((1 << self.width) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        offset = np.maximum(keys - self.first, 0).astype(np.uint64)
        high, low = (offset >> np.uint64(self.width)).astype(np.int64), offset & np.uint64((1 << self.width) - 1)
        inside = (keys >= self.first) & (high < int(self.zeros[-1]))
        high = np.where(inside, high, 0)
        at, end = self.keys_before(high), np.minimum(self.keys_before(high + 1), self.n)
        last = end.copy()
        while (open_ := at < end).any():  # successor search among keys with the same high bits
            middle = (at + end) // 2
            less = open_ & (self.low(np.minimum(middle, self.n - 1)) < low)
            at, end = np.where(less, middle + 1, at), np.where(open_ & ~less, middle, end)
        hit = inside & (at < last)
        return np.where(hit & (self.low(np.minimum(at, self.n - 1)) == low), at, -1)


    def keys(self) -> np.ndarray:
        """All keys."""
        bits = np.unpackbits(self.upper.view(np.uint8), bitorder="little")
        highs = np.flatnonzero(bits)[: self.n] - np.arange(self.n)
        return (highs << self.width | self.low(np.arange(self.n)).astype(np.int64)) + self.first


def mapped(name: str) -> File | None:
    """A file by its path, or by its name where it was copied; None if it has no keys."""
    path = name if os.path.isabs(name) else SparkFiles.get(name)
    return File(np.memmap(path, np.uint8, "r")) if os.path.getsize(path) > HEAD * 8 else None


@functools.lru_cache(maxsize=8)
def opened(names: tuple[str, ...]) -> tuple[list[File], np.ndarray, np.ndarray]:
    """A map's files in the order of their keys, their first keys, and the place at which each begins."""
    files = [f for f in map(mapped, names) if f]
    files.sort(key=lambda f: f.first)
    return files, np.array([f.first for f in files], np.int64), np.cumsum([0, *[f.n for f in files]])


@dataclass(frozen=True)
class SortedMap:
    """A map from keys to numbers, by the names of its files; usable in any task."""

    names: tuple[str, ...]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key in the order of all keys (-1: none), and its value (0: none)."""
        files, firsts, starts = opened(self.names)
        place, value = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        order = np.argsort(keys, kind="stable")
        cuts = np.searchsorted(keys[order], firsts)
        for file, start, a, b in zip(files, starts.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(keys)]):
            if a < b:
                own = order[a:b]
                at = file.find(keys[own])
                hit = at >= 0
                place[own[hit]], value[own[hit]] = at[hit] + start, file.values[at[hit]]
        return place, value


@functools.lru_cache(maxsize=2)
def opened_parts(names: tuple[tuple[int, str], ...]) -> dict[int, File]:
    return {part: file for part, name in names if (file := mapped(name))}


@dataclass(frozen=True)
class DealtMap:
    """A map whose keys were dealt to numbered parts, each with a file of its own and quantised values."""

    names: tuple[tuple[int, str], ...]

    def find(self, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Value of each key (0: none), looked up in its part."""
        files, value = opened_parts(self.names), np.zeros(len(keys), np.int64)
        order = np.argsort(parts, kind="stable")
        numbers, first = np.unique(parts[order], return_index=True)
        for part, a, b in zip(numbers.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)]):
            if part in files:
                own = order[a:b]
                at = files[part].find(keys[own])
                hit = at >= 0
                value[own[hit]] = restored(files[part].values[at[hit]])
        return value


def shared_files(spark: SparkSession, path: str) -> list[str]:
    """Names by which tasks can map the files of a written table."""
    names = []
    for file in spark.read.text(path).inputFiles():
        url = urlsplit(file)
        if url.scheme == "file":
            names.append(unquote(url.path))
        else:
            spark.sparkContext.addFile(file)
            names.append(os.path.basename(file))
    return names


def sorted_map(rows: DataFrame, size: int, name: str) -> SortedMap:
    """Build the map of ``key`` (long, not negative, each once) to ``value`` (below 2**32) from ``size`` rows."""

    def build(batches):
        parts = [(b["key"].to_numpy(), b["value"].to_numpy()) for b in batches if len(b)]
        if parts:
            keys, values = map(np.concatenate, zip(*parts))
            yield pd.DataFrame({"data": [encoded(keys, values.astype("<u4"))]})

    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
    ranged = rows.select("key", "value").repartitionByRange(max(1, -(-size // KEYS_PER_FILE)), "key").sortWithinPartitions("key")
    # a text file holds a string's bytes as they are
    ranged.mapInPandas(build, "data binary").select(F.col("data").cast("string")).write.text(path)
    return SortedMap(tuple(shared_files(spark, path)) if size else ())


def dealt_map(rows: DataFrame, parts: int, name: str) -> DealtMap:
    """Build the map of ``key`` to the sum of its ``n``, from rows that name each key's ``part``.

    One exchange brings a part's rows together, and its task writes the finished file.
    """

    def build(batches):
        part, held = None, []

        def file() -> pd.DataFrame:
            keys, values = (np.concatenate(x) for x in zip(*held))
            return pd.DataFrame({"part": [part], "data": [encoded(keys, quantised(values))]})

        for batch in batches:
            for number, own in batch.groupby("part"):  # sorted, so a part's rows follow each other
                if number != part and held:
                    yield file()
                    held = []
                part = number
                held.append((own["key"].to_numpy(), own["n"].to_numpy()))
        if held:
            yield file()

    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
    summed = rows.repartition(parts, "part").groupBy("part", "key").agg(F.sum("n").alias("n")).sortWithinPartitions("part", "key")
    summed.mapInPandas(build, "part int, data binary").select("part", F.col("data").cast("string")).write.partitionBy("part").text(path)
    names = shared_files(spark, path)
    return DealtMap(tuple(sorted((int(re.search(r"/part=(\d+)/", name)[1]), name) for name in names)))
