"""Ranked search of documents for the terms of query items, by one automaton over the running text.

The terms of all items form an Aho-Corasick automaton, which every executor
gets. A term carries a guard on either side, and so do the words of a text, so
only whole words match. Each hit names a term, and a term names the items that
hold it: a document's counts turn into scores of items as its text is read,
without an index of the documents.

The texts are read twice: to learn how many documents hold each term, then to
score. A task keeps only the best documents of each item. The items are taken
in blocks of bounded size, so any number of them is handled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.blocks import best, blocks, hashed, ordered
from rxledger.llm.words import LOWER, slices, text_bytes

#: Documents returned for each item.
MOST_FOUND = 20
#: Characters of items whose terms are sent to the executors at once.
BLOCK_CHARS = 16 << 20
#: Scores (documents times items) that a task holds at once.
MOST_SCORES = 1 << 18

GUARD = 32
#: A term's bytes: ASCII digits and letters, A-Z as a-z, and all of other characters.
TERM = np.where(np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (np.arange(256) > 127), LOWER, GUARD).astype(np.uint8)


def guarded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all rows with guards around them, and the place of the guard before each row."""
    data, offsets = text_bytes(column)
    return np.insert(TERM[data], offsets, GUARD), offsets + np.arange(offsets.size)


class Items:
    """The terms of a block of items as an automaton, and the items that hold each term."""

    def __init__(self, rows: list):
        text, begins = guarded(pa.array([r["text"] for r in rows], pa.large_string()))
        held = Counter()
        self.ids = sorted({r["item_id"] for r in rows}, key=lambda i: (i is not None, i))
        place = {i: k for k, i in enumerate(self.ids)}
        for r, a, b in zip(rows, begins, begins[1:]):
            held.update((t, place[r["item_id"]]) for t in text[a:b].tobytes().split())
        self.terms = sorted({t for t, _ in held})
        code = {t: k for k, t in enumerate(self.terms)}
        entries = np.array(sorted((code[t], i, n) for (t, i), n in held.items()), np.int64).reshape(-1, 3)
        self.item, self.repeats = entries[:, 1], entries[:, 2]
        self.at = np.searchsorted(entries[:, 0], np.arange(len(self.terms) + 1))
        self.automaton = ahocorasick.Automaton()
        for t, k in code.items():
            self.automaton.add_word(f" {t.decode('latin-1')} ", k)
        self.automaton.make_automaton()

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of each row; and row, term and count of each of these items' terms found there."""
        text, begins = guarded(column)
        inside = text != GUARD
        n = np.diff(np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]), begins))
        hits = np.fromiter(self.automaton.iter(text.tobytes().decode("latin-1")), "i8,i8")
        row = np.searchsorted(begins, hits["f0"]) - 1
        found, count = np.unique(row * len(self.terms) + hits["f1"], return_counts=True)
        return n, *np.divmod(found, len(self.terms)), count

    def spread(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents hold each term. Term -1 stands for any term, and also has the number of all terms."""
        for batch in slices(batches):
            n, _, term, _ = self.counts(batch.column("text"))
            holding = np.bincount(term, minlength=len(self.terms))
            some = np.flatnonzero(holding)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(-1, some)), pa.array(np.append((n > 0).sum(), holding[some])), pa.array(np.append(n.sum(), 0 * some)),
            ], ["term", "documents", "terms"])

    def ranked(self, batches: Iterator[pa.RecordBatch], weight: np.ndarray, documents: int, terms: int, most: int) -> Iterator[pa.RecordBatch]:
        """The best documents of each item among those of ``batches``: ``item_id, doc_id, score``."""
        least = np.ones(len(self.ids), np.int64)
        kept = np.zeros((3, 0), np.int64)
        step = max(1, MOST_SCORES // len(self.ids))
        for batch in slices(batches):
            n, row, term, count = self.counts(batch.column("text"))
            ids = np.asarray(batch.column("doc_id"))
            length = 75 + 25 * n * documents // terms
            gain = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * length[row]))
            for k in range(0, n.size, step):
                a, b = np.searchsorted(row, (k, k + step))
                holders = self.at[term[a:b] + 1] - self.at[term[a:b]]
                one = np.repeat(np.arange(a, b), holders)
                entry = np.arange(one.size) + np.repeat(self.at[term[a:b]] - holders.cumsum() + holders, holders)
                score = np.zeros((min(step, n.size - k), len(self.ids)), np.int64)
                np.add.at(score.reshape(-1), (row[one] - k) * len(self.ids) + self.item[entry], gain[one] * self.repeats[entry])
                doc, item = np.nonzero(score >= least)
                kept = np.concatenate([kept, [item, -score[doc, item], ids[k + doc]]], 1)
                if kept.shape[1] > 2 * most * len(self.ids):
                    kept = self._first(kept, most, least)
        item, score, doc = self._first(kept, most, least)
        yield pa.RecordBatch.from_arrays([pa.array([self.ids[i] for i in item], pa.int64()), pa.array(doc), pa.array(-score)], ["item_id", "doc_id", "score"])

    @staticmethod
    def _first(kept: np.ndarray, most: int, least: np.ndarray) -> np.ndarray:
        """The first ``most`` entries of each item; raises ``least`` to the last score of full lists."""
        order, place = ordered(*kept)
        kept = kept[:, order]
        last = place == most - 1
        least[kept[0, last]] = -kept[1, last]
        return kept[:, place < most]


def search(docs: DataFrame, items: DataFrame, most: int = MOST_FOUND, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The best documents of every item: ``item_id, rank, doc_id, score``.

    A term is a run of letters and digits; only A-Z are lower-cased. A
    document's score grows with how often it holds the item's terms and how rare they
    are, and falls with its length. All arithmetic but the logarithm is in
    whole numbers. An item with a null or empty text, or terms that no document
    holds, gets no row. Repeated items count once; different texts under one id
    are one item. Each document row ranks on its own, those without an id are
    left out.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    found = []
    for rows in blocks(items.where("length(text) > 0").select("item_id", "text").distinct(), hashed("item_id"), F.length("text"), block_chars):
        block = Items(rows)
        shared = spark.sparkContext.broadcast(block)
        spread = texts.select("text").mapInArrow(lambda b, shared=shared: shared.value.spread(b), "term long, documents long, terms long")
        held = {r["term"]: r for r in spread.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
        if not held or not held[-1]["terms"]:
            continue
        n, total = held[-1]["documents"], held[-1]["terms"]
        weight = np.zeros(len(block.terms), np.int64)
        for term, r in held.items():
            if term >= 0:
                weight[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * r["documents"] + 1)))
        weights = spark.sparkContext.broadcast(weight)
        found.append(texts.mapInArrow(
            lambda b, shared=shared, weights=weights, n=n, total=total: shared.value.ranked(b, weights.value, n, total, most),
            "item_id long, doc_id long, score long"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return best(reduce(DataFrame.union, found), "item_id", "doc_id", most).select("item_id", "rank", "doc_id", "score")
