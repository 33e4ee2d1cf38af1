"""Contiguous shards of nearly equal size that never split equal texts.

Groups of equal texts stand in the order of their hash. The best cut has the
smallest capacity at which taking groups greedily, shard after shard, needs no
more shards than asked for; a binary search finds it. A group that is larger
has a shard of its own, so it does not make the others larger. The search first sees
sums over ranges of hashes. Then only the ranges in which a cut may lie are
split further, until they hold single groups. So a bounded number of sums
leaves Spark, however many groups there are.

Everything that touches rows is made of built-in functions.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxledger.session import materialize

#: Bits of the hash that one pass splits a range by.
FIRST_BITS, MORE_BITS = 12, 6
#: Rows that are numbered by one task, about.
NUMBERED_ROWS = 100_000


def _end(total: list[int], alone: list[bool], start: int, capacity: int) -> int:
    """Where a shard ends that begins at ``start`` and takes all it can; ``total`` are prefix sums from 0 on."""
    end = bisect_right(total, total[start] + capacity) - 1
    return start + 1 if end == start < len(alone) and alone[start] else end


def _cuts(total: list[int], alone: list[bool], shards: int, capacity: int) -> list[int] | None:
    """The end of each shard; None if something is left over."""
    ends = [0]
    for _ in range(shards):
        ends.append(_end(total, alone, ends[-1], capacity))
    return ends[1:] if ends[-1] == len(alone) else None


def smallest_capacity(sizes: list[int], shards: int, alone: list[bool] | None = None) -> int:
    """The smallest capacity at which greedy shards hold all sizes, in order; those marked ``alone`` may exceed it in a shard of their own."""
    alone = alone or [False] * len(sizes)
    total = [0, *accumulate(sizes)]
    low, high = 0, total[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _cuts(total, alone, shards, middle) else (middle + 1, high)
    return low


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """The last key of each shard but the last, for rows ``key, size`` of a table of groups with distinct keys.

    The largest groups, as many as shards, stand alone from the start: no other
    can exceed the capacity. The rest is summed by range: the number of large
    groups before it, its high bits, and how many low bits it leaves open. For any
    refinement the right capacity lies between the one found for the ranges,
    less their largest size, and the one found; so each cut lies between those
    of these two capacities, and only ranges there are split.
    """
    large = sorted((r["key"], r["size"]) for r in groups.orderBy(F.desc("size"), "key").limit(shards).collect())
    keys = [k for k, _ in large]
    rest = groups.where(~F.col("key").isin(keys)).withColumn("after", F.expr(" + ".join(["0", *(f"int(key > {k})" for k in keys)])))

    def summed(rows: DataFrame, bits: int) -> dict[tuple[int, int, int], tuple[int, int, int]]:
        """Size, number of groups and last key of each range."""
        found = rows.groupBy("after", F.shiftright("key", bits).alias("at")).agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("key").alias("last"))
        return {(r["after"], r["at"], bits): (r["size"], r["n"], r["last"]) for r in found.collect()}

    ranges = {(k, key, 0): (size, 1, key) for k, (key, size) in enumerate(large)} | summed(rest, 64 - FIRST_BITS)
    while True:
        order = sorted(ranges, key=lambda r: (r[0], ranges[r][2]))
        sizes, alone = [ranges[r][0] for r in order], [ranges[r][1] == 1 for r in order]
        capacity = smallest_capacity(sizes, shards, alone)
        total = [0, *accumulate(sizes)]
        least = max(0, capacity - max((s for s, a in zip(sizes, alone) if not a), default=0))
        split, low, high = set(), 0, 0
        for _ in range(shards):
            low, high = _end(total, alone, low, least), min(len(order), _end(total, alone, high, capacity) + 1)
            split.update(r for r in order[low:high] if ranges[r][1] > 1)
        if not split:
            ends = _cuts(total, alone, shards, capacity)
            return [ranges[order[e - 1]][2] for e in ends[:-1] if 0 < e < len(order)]
        for width in {r[2] for r in split}:
            own = {r[1] for r in split if r[2] == width}
            ranges = {r: v for r, v in ranges.items() if r[2] != width or r[1] not in own}
            ranges |= summed(rest.where(F.shiftright("key", width).isin(list(own))), max(0, width - MORE_BITS))


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deals all rows into shards: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the UTF-8 length plus 8; a null text has none and goes where
    empty texts go. ``slot`` numbers the rows of a shard from 0 without gaps.
    A group larger than the other shards has one of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"),
    ), "sharding/rows")
    groups = materialize(rows.groupBy("key").agg(F.sum("size").alias("size")), "sharding/groups")
    bounds = shard_bounds(groups, shards)
    dealt = rows.withColumn("shard", F.expr(" + ".join(["0", *(f"int(key > {b})" for b in bounds)])))

    parts = max(1, rows.count() // (NUMBERED_ROWS * shards) + 1) * 8
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return dealt.withColumn("number", number).join(counts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("number") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
