"""Document rules, and verdicts on hosts whose documents mostly fail them.

Each text is measured and held against two base rules: enough words, and not
mostly repeated three-word windows. Two more reject texts full of symbols and
texts full of repeated lines. Failures of any rule are counted by host, and each
host's failure rate is drawn towards the rate of all hosts by a beta prior
fitted to them, so that a host with few documents needs more evidence. The
documents of a host above the highest allowed rate go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.selecting import by_id
from rxledger.llm.words import SPACE, mixed, slices, split_words, strings, text_bytes
from rxledger.session import materialize

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Most symbols for 100 words, and most repeated lines of 100. In short clean texts a third of the lines can be repeats.
MOST_SYMBOLS_PERCENT, MOST_REPEATED_LINES_PERCENT = 10, 40
#: A host is rejected if more than this share of its documents is expected to fail.
MOST_HOST_FAILURES = 0.5

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each row that hold a word, and how many of them equal an earlier line of the row."""
    rows = offsets.size - 1
    text = data != 10
    first = text.copy()
    first[1:] &= ~text[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = text[begins]
    start = np.flatnonzero(first)
    if not start.size:
        return np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    letters = data[text]
    at = np.flatnonzero(first[text])
    code = np.asarray(strings(letters, np.append(at, letters.size)).dictionary_encode().indices).astype(np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    holds = np.logical_or.reduceat(~SPACE[letters], at)
    different = np.unique(row[holds] * (code.size + 1) + code[holds]) // (code.size + 1)
    lines = np.bincount(row[holds], minlength=rows)
    return lines, lines - np.bincount(different, minlength=rows)


def _repeated_words(code: np.ndarray, row: np.ndarray, row_at: np.ndarray) -> np.ndarray:
    """Words in three-word windows that occur twice or more in the row."""
    if code.size < 3:
        return np.zeros(row_at.size - 1, np.int64)
    wide = code.astype(np.uint64)
    window = mixed(mixed(mixed(wide[:-2] + np.uint64(1)) + wide[1:-1]) + wide[2:]) + mixed(row[:-2].astype(np.uint64))
    inside = np.flatnonzero(row[:-2] == row[2:])
    window = window[inside]
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(code.size, bool)
    if twice.size:
        hit = inside[twice[np.minimum(np.searchsorted(twice, window), twice.size - 1)] == window]
        for k in range(3):
            covered[hit + k] = True
    return _per_row(covered, row_at)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        found = (
            np.diff(words.row_at),
            _per_row(~SPACE[data] & (data & 0xC0 != 0x80), offsets),
            _per_row(SYMBOL[data], offsets),
            *_lines(data, offsets),
            _repeated_words(words.code, words.rows(), words.row_at),
        )
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), *map(pa.array, found)], ["doc_id", "source", *MEASURES])


def measure(docs: DataFrame) -> DataFrame:
    """The measures of every text, and whether it fails a base rule, or any: ``doc_id, source``, the measures, ``base_failed, failed``.

    A null or empty text has no words and fails.
    """
    kinds = ", ".join(f"{m} long" for m in MEASURES)
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > MOST_REPEATED_LINES_PERCENT * F.col("n_lines")
    measured = docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(_measured, f"doc_id long, source string, {kinds}")
    return measured.withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | symbols | lines)


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate after shrinking (``host, documents, failures, rate``).

    The beta prior has the mean rate of the hosts, and as many pseudo-documents
    as the spread of rates beyond chance implies: none beyond chance means that
    all hosts count as alike. Rows without a host belong to none.
    """
    hosts = measured.where("source is not null").groupBy(F.col("source").alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"),
    )
    own = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(own).alias("mean"), F.coalesce(F.var_samp(own), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("documents")).alias("chance")).first()
    mean = prior["mean"] or 0.0
    beyond = (prior["spread"] or 0.0) - mean * (1 - mean) * (prior["chance"] or 0.0)
    weight = min(1e6, max(0.0, mean * (1 - mean) / beyond - 1)) if beyond > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge(measured: DataFrame, most: float = MOST_HOST_FAILURES) -> DataFrame:
    """Adds ``kept``: the document fails no rule, and its host is not rejected.

    ``measured`` is read twice, so it should be stored. A document without a
    host is judged by its own text alone.
    """
    bad = host_rates(measured).where(F.col("rate") > most).select("host", F.lit(True).alias("bad_host"))
    joined = measured.join(bad, measured["source"] == bad["host"], "left")
    return joined.withColumn("kept", ~F.col("failed") & F.col("bad_host").isNull()).drop("host", "bad_host")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row per row of ``docs``."""
    return judge(materialize(measure(docs), "quality_rules")).drop("n_lines", "failed")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    verdicts = quality_verdicts(docs)
    return by_id(docs, verdicts.where(~F.col("kept")), keep=False)
