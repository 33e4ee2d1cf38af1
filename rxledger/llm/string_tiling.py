"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a run of five words are compared:
again and again the longest run of words that both share, and that no earlier
tile covers, becomes a tile. An item whose words are mostly covered has leaked
into the document, also if its passages stand there in another order.

Shared runs are found by running Karp-Rabin hashes over windows of five words.
The benchmark is taken in blocks of bounded size, each sent to all executors,
so a benchmark of any size is handled and no document is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.blocks import blocks
from rxledger.llm.selecting import by_id
from rxledger.llm.words import LOWER, mixed, slices, split_words, text_bytes, word_hashes
from rxledger.session import materialize

RUN = 5
#: An item has leaked if tiles cover at least this share of its words.
LEAST_COVERED = 0.8
#: Characters of benchmark text that are sent to the executors at once.
BLOCK_CHARS = 16 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, and where each row begins. Case and punctuation (ASCII) make no difference."""
    data, offsets = text_bytes(column)
    plain = LOWER[data].copy()
    plain[(plain < 128) & ~np.isin(plain, list(b"abcdefghijklmnopqrstuvwxyz0123456789"))] = 32
    words = split_words(plain, offsets)
    return word_hashes(words), words.row_at


def run_hashes(hashed: np.ndarray) -> np.ndarray:
    """The Karp-Rabin hash of the window of ``RUN`` words that begins at each word."""
    total = np.zeros(max(0, hashed.size - RUN + 1), np.uint64)
    for k in range(RUN):
        total = total * _BASE + hashed[k : k + total.size]
    return mixed(total)


def before(hashed: np.ndarray, begins: np.ndarray, none: int) -> np.ndarray:
    """The word before each word; ``none`` for the first of a row."""
    last = np.append(np.uint64(none), hashed[:-1])[: hashed.size]
    last[begins[begins < hashed.size]] = none
    return last


class Sums:
    """Running sums of word hashes times powers, which give the Karp-Rabin hash of any stretch."""

    def __init__(self, hashed: np.ndarray):
        self.power = np.multiply.accumulate(np.append(np.uint64(1), np.full(hashed.size, _BASE)))
        self.total = np.append(np.uint64(0), np.cumsum(hashed * self.power[:-1], dtype=np.uint64))

    def shared(self, i: np.ndarray, other: Sums, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from ``i`` on equal those of ``other`` from ``j`` on: between ``RUN`` and ``most``."""
        low, high = np.full(i.size, RUN), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = (self.total[i + middle] - self.total[i]) * other.power[j] == (other.total[j + middle] - other.total[j]) * self.power[i]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _longest_gap(covered: np.ndarray) -> int:
    """The longest stretch that is not covered."""
    return int(np.diff(np.flatnonzero(np.concatenate([[True], covered, [True]]))).max()) - 1


def tiles(i: np.ndarray, j: np.ndarray, length: np.ndarray, size: int) -> int:
    """How many words of an item the tiles cover.

    ``i`` and ``j`` are the places in document and item where runs of shared
    words begin, ``size`` is the item's number of words. The longest run
    becomes a tile; of a run that overlaps tiles, what is left over, if long
    enough, takes part again.
    """
    runs = list(zip((-length).tolist(), i.tolist(), j.tolist()))
    heapq.heapify(runs)
    first = int(i.min())
    taken, covered = np.zeros(int((i + length).max()) - first, bool), np.zeros(size, bool)
    while runs and _longest_gap(covered) >= RUN:
        negative, at, to = heapq.heappop(runs)
        used = taken[at - first : at - first - negative] | covered[to : to - negative]
        if not used.any():
            taken[at - first : at - first - negative] = covered[to : to - negative] = True
            continue
        edges = np.flatnonzero(np.concatenate([[True], used, [True]]))
        for k in np.flatnonzero(np.diff(edges) > RUN):
            heapq.heappush(runs, (int(edges[k] - edges[k + 1] + 1), at + int(edges[k]), to + int(edges[k])))
    return int(covered.sum())


class Block:
    """Items of the benchmark with their windows, sorted by hash and the word before."""

    def __init__(self, rows: list):
        self.ids = [r[0] for r in rows]
        hashed, self.at = word_sequence(pa.array([r[1] for r in rows], pa.large_string()))
        window, last = run_hashes(hashed), before(hashed, self.at[:-1], 0)
        self.sums = Sums(hashed)
        item = np.repeat(np.arange(len(rows)), np.diff(self.at))[: window.size]
        inside = np.flatnonzero(np.arange(window.size) + RUN <= self.at[1:][item])
        order = inside[np.lexsort((last[inside], window[inside]))]
        self.window, self.item, self.word = window[order], item[order], order
        continued = mixed(self.window + mixed(last[order]))
        self.continued, self.low = np.unique(continued, return_index=True)
        self.high = self.low + np.unique(continued, return_counts=True)[1]

    def runs(self, window: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a document's window and an equal one of an item where a shared run begins: the words before differ.

        Texts that repeat a word have far more equal windows than runs.
        """
        low, high = (np.searchsorted(self.window, window, side) for side in ("left", "right"))
        if not self.window.size:
            return low, low
        continued = mixed(window + mixed(last))
        at = np.minimum(np.searchsorted(self.continued, continued), self.continued.size - 1)
        known = self.continued[at] == continued
        skip, skipped = np.where(known, self.low[at], low), np.where(known, self.high[at] - self.low[at], 0)
        count = high - low - skipped
        seed = np.repeat(np.arange(window.size), count)
        match = low[seed] + np.arange(seed.size) - np.repeat(count.cumsum() - count, count)
        return seed, match + np.where(match >= skip[seed], skipped[seed], 0)

    def leaks(self, batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
        """Turns batches of (doc_id, text) into (doc_id, item_id, coverage) of leaked items."""
        filled = np.zeros(1 << 22, bool)
        filled[self.window >> np.uint64(42)] = True
        for batch in slices(batches):
            hashed, row_at = word_sequence(batch.column("text"))
            window, last = run_hashes(hashed), before(hashed, row_at[:-1], 1)
            place = np.flatnonzero(filled[window >> np.uint64(42)])
            row = np.searchsorted(row_at, place, "right") - 1
            inside = place + RUN <= row_at[row + 1]
            place, row = place[inside], row[inside]
            seed, match = self.runs(window[place], last[place])
            if not seed.size:
                continue
            i, row, j, item = place[seed], row[seed], self.word[match], self.item[match]
            length = Sums(hashed).shared(i, self.sums, j, np.minimum(row_at[row + 1] - i, self.at[item + 1] - j))
            order = np.lexsort((item, row))
            ends = np.flatnonzero(np.diff(row[order]) | np.diff(item[order])) + 1
            rows, keys = [], batch.column("doc_id")
            for own in np.split(order, ends):
                r, x = row[own[0]], item[own[0]]
                size = int(self.at[x + 1] - self.at[x])
                share = tiles(i[own], j[own] - self.at[x], length[own], size) / size
                if share >= least:
                    rows.append((keys[int(r)].as_py(), self.ids[x], share))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "coverage"])


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERED, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document that contains a benchmark item, with the item: ``doc_id, item_id, coverage``.

    Items and documents of fewer than five words, null texts included, match
    nothing. Repeated items each give a row; repeated documents too.
    """
    spark = docs.sparkSession
    found = []
    for rows in blocks(benchmark.where("length(text) > 0").select("item_id", "text"), F.pmod(F.xxhash64("item_id", "text"), F.lit(1 << 16)), F.length("text"), block_chars):
        block = spark.sparkContext.broadcast(Block([tuple(r) for r in rows]))
        found.append(docs.select("doc_id", "text").mapInArrow(
            lambda batches, block=block: block.value.leaks(batches, least), "doc_id long, item_id long, coverage double"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "doc_id long, item_id long, coverage double")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    return by_id(docs, materialize(leaked_items(docs, benchmark).select("doc_id").distinct(), "string_tiling"), keep=False)
