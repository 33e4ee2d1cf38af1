"""Near-duplicate documents: SetSketch registers, banding, and exact confirmation.

A document's set is its distinct five-word shingles. Each of its registers
holds the smallest of exponentially distributed hash values, rounded on a
logarithmic scale, so the registers of a union are the larger ones of both
sets. Documents that agree on all registers of a band become candidates; the
likelihood of both sketches drops pairs that are clearly less alike than asked
for; the full sets decide about the rest.

Only documents with different sets are compared, and only sets so large that
one shingle more or less leaves them alike enough: so very many short texts that
share a shingle are never paired. In each bucket everyone is
first held against the smallest id. That connects most groups at the cost of a
link for each document. Buckets whose documents are still apart can hold many
that are almost alike enough; there a pair is only looked at if it shares one of
the shingles that are rare among them, of which any pair alike enough must
share some. So no link is lost, and no group is turned into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxledger.llm.components import components
from rxledger.llm.selecting import by_id
from rxledger.llm.words import LOWER, mixed, shingle_hashes, slices, split_words, text_bytes, word_hashes
from rxledger.session import materialize

#: Links need 100 * intersection >= percent * union: to report groups, and to keep one document of each.
LEAST_PERCENT, KEEP_PERCENT = 85, 80
BANDS, BAND_SIZE = 30, 7
REGISTERS = BANDS * BAND_SIZE
#: Ratio of neighbouring register values, and the rate of the exponential values; 8 bits hold sets of 1 to 10 million.
BASE, RATE = 1.13, 20.0
#: A pair is dropped if its sketches are this much less likely (natural log) at the asked similarity than at the best.
UNLIKELY = 9.0
_SEEDS = np.random.default_rng(20240501)
_XOR, _FACTOR = _SEEDS.integers(0, 1 << 32, REGISTERS, np.uint32), _SEEDS.integers(0, 1 << 31, REGISTERS, np.uint32) * 2 + 1


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, end to end, and their offsets; A-Z count as a-z."""
    data, offsets = text_bytes(column)
    words = split_words(LOWER[data], offsets)
    hashed, at = shingle_hashes(word_hashes(words), words.row_at)
    own = [np.unique(hashed[a:b]) for a, b in zip(at, at[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *own]), np.append(0, np.fromiter(map(len, own), np.int64, len(own)).cumsum())


def registers(hashed: np.ndarray, at: np.ndarray, most: int = 1 << 16) -> np.ndarray:
    """One row of register values for each non-empty set."""
    full = np.flatnonzero(np.diff(at))
    least = np.empty((full.size, REGISTERS), np.uint32)
    begins = at[:-1][full]
    k = 0
    while k < full.size:
        end = max(k + 1, int(np.searchsorted(begins, begins[k] + most)))
        own = (hashed[begins[k] : at[full[end - 1] + 1]] >> np.uint64(32)).astype(np.uint32)
        runs = begins[k:end] - begins[k]
        for r in range(REGISTERS):
            least[k:end, r] = np.minimum.reduceat((own ^ _XOR[r]) * _FACTOR[r], runs)
        k = end
    value = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 255).astype(np.uint8)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashed, at = shingle_sets(batch.column("text"))
        size = np.diff(at)
        total = np.append(np.uint64(0), mixed(hashed).cumsum(dtype=np.uint64))
        key = np.stack([total[at[1:]] - total[at[:-1]], size.astype(np.uint64)], 1)
        sketch = iter(registers(hashed, at))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(size), pa.array([k.tobytes() for k in key], pa.binary()),
            pa.array([next(sketch).tobytes() if n else None for n in size], pa.binary()),
        ], ["doc_id", "n_shingles", "set_key", "sketch"])


def likely(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int = LEAST_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest similarity of pairs of sketches, and whether the asked one is possible.

    Uses how many registers are larger in one, larger in the other, or equal,
    and the known sizes of both sets.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    least = percent / 100
    highest = np.minimum(u / v, v / u)
    j = np.concatenate([np.minimum(least, highest), highest * np.linspace(0, 1, 101)], 1)
    share = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = share(u - v * j), share(v - u * j)
    fit = more * np.log(above + 1e-9) + less * np.log(below + 1e-9) + (REGISTERS - more - less) * np.log(np.maximum(1 - above - below, 1e-9))
    best = fit.argmax(1)
    found = j[np.arange(best.size), best]
    return found, (highest[:, 0] >= least - 1e-9) & ((found >= least) | (fit.max(1) - fit[:, 0] <= UNLIKELY))


def _plausible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
        found, keep = likely(a, b, np.asarray(batch.column("n_a")), np.asarray(batch.column("n_b")), percent)
        whole = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "likeness"])
        yield whole.filter(pa.array(keep))


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, "text_a"), "text_b"):
        (x, x_at), (y, y_at) = shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))
        keep = []
        for k in range(batch.num_rows):
            own, other = x[x_at[k] : x_at[k + 1]], y[y_at[k] : y_at[k + 1]]
            both = np.intersect1d(own, other, assume_unique=True).size
            keep.append(100 * both >= percent * (own.size + other.size - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def sketch(docs: DataFrame) -> DataFrame:
    """Set size, a key that equal sets share, and the registers of every text: ``doc_id, n_shingles, set_key, sketch``."""
    return docs.select("doc_id", "text").mapInArrow(_sketched, "doc_id long, n_shingles long, set_key binary, sketch binary")


def plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that may be alike enough, with their estimated ``likeness``."""
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(lambda b: _plausible(b, percent), "a long, b long, likeness double")


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are alike enough."""
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").mapInArrow(lambda b: _linked(b, percent), "a long, b long")


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashed, at = shingle_sets(batch.column("text"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(at))
        for k in range(0, row.size, 100_000):
            own = pa.array(row[k : k + 100_000])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(own), batch.column("part").take(own), pa.array(np.diff(at)[row[k : k + 100_000]]), pa.array(hashed[k : k + 100_000].view(np.int64)),
            ], ["doc_id", "part", "n", "shingle"])


def rare_pairs(apart: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different parts that may be alike enough, by their rarest shingles.

    Of two sets alike enough, ordered by rarity, the first shingle that both
    share comes so early that what follows still suffices for the overlap.
    """
    least = percent / 100
    rows = texts.join(apart, "doc_id").select("doc_id", "part", "text").mapInArrow(_exploded, "doc_id long, part long, n long, shingle long")
    rows = materialize(rows, "near_duplicates/shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("documents"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("documents", "shingle"))
    early = rows.join(common, "shingle").withColumn("rank", rank).where(
        (F.col("documents") > 1) & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * least - 1e-6) + 1))
    early = materialize(early.drop("documents"), "near_duplicates/rare")
    side = lambda c: early.select("shingle", *(F.col(x).alias(f"{x}_{c}") for x in ("doc_id", "part", "n", "rank")))
    enough = f"1 + least(n_a - rank_a, n_b - rank_b) >= {least / (1 + least)} * (n_a + n_b) - 1e-6"
    return side("a").join(side("b"), "shingle").where(f"doc_id_a < doc_id_b and part_a <> part_b and {enough}").select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def labelled(rows: DataFrame, column: str, groups: DataFrame, to: str) -> DataFrame:
    """Adds the component of ``column`` as ``to``; an id in no link is its own."""
    own = groups.select(F.col("id").alias(column), F.col("component").alias(to))
    return rows.join(own, column, "left").withColumn(to, F.coalesce(to, column))


def near_duplicate_groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks
    the document that has it. Sets are linked if they share ``percent`` of their
    union. A text with fewer than five words has its whole
    sequence as its one shingle; a null text, or one without words, has none
    and is linked with nothing.
    """
    sketches = materialize(sketch(docs), "near_duplicates/sketches")
    first = materialize(sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first")), "near_duplicates/sets")
    different = sketches.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").where(F.col("n_shingles") * (100 - percent) >= percent)
    band = f"transform(sequence(0, {BANDS - 1}), k -> xxhash64(k, substring(sketch, k * {BAND_SIZE} + 1, {BAND_SIZE})))"
    entries = different.select("doc_id", F.explode(F.expr(band)).alias("bucket"))
    leads = entries.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(entries.join(leads, "bucket"), "near_duplicates/buckets")
    texts = materialize(by_id(docs.select("doc_id", "text"), members.select("doc_id").distinct(), keep=True), "near_duplicates/texts")

    stars = members.where("doc_id <> lead").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct()
    stars = plausible(stars, different, percent).groupBy("b").agg(F.max_by("a", "likeness").alias("a"))
    tried = materialize(stars.select("a", "b"), "near_duplicates/tried")
    links = materialize(confirm(tried, texts, percent), "near_duplicates/links")
    placed = labelled(members, "doc_id", components(links), "part")
    mixed_buckets = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("bucket")
    apart = placed.join(mixed_buckets, "bucket", "left_semi").select("doc_id", "part").distinct()
    pairs = rare_pairs(materialize(apart, "near_duplicates/apart"), texts, percent).join(tried, ["a", "b"], "left_anti")
    links = links.union(materialize(confirm(plausible(pairs, different, percent), texts, percent), "near_duplicates/links"))

    sets = labelled(first, "first", components(links), "component_id").select("set_key", "component_id")
    found = sketches.select("doc_id", "n_shingles", "set_key").join(sets, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def keep_first(docs: DataFrame, percent: int = KEEP_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are kept, one of each group, with all their columns."""
    groups = materialize(near_duplicate_groups(docs, percent), "near_duplicates/groups")
    return by_id(docs, groups.where(~F.col("kept")), keep=False)
