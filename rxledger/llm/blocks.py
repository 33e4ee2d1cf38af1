"""Query tables taken in blocks of bounded size, and the best rows of each query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def hashed(key: str) -> Column:
    """One of 65,536 buckets for rows with equal ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 16))


def blocks(table: DataFrame, bucket: Column, size: Column, most: int) -> Iterator[list[Row]]:
    """The rows of ``table``, collected block by block, each of about ``most`` in total ``size``.

    Blocks follow the order of ``bucket`` and never part rows of one bucket.
    There should be few different buckets, as their sizes are added up in one task. Only one block
    is held at a time, unless the caller keeps it.
    """
    placed = table.withColumn("_bucket", bucket)
    before = F.sum("size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy("_bucket").agg(F.sum(size).alias("size"))
    numbered = sizes.withColumn("block", F.floor(F.coalesce(before, F.lit(0)) / most))
    for b in numbered.groupBy("block").agg(F.min("_bucket").alias("low"), F.max("_bucket").alias("high")).orderBy("block").collect():
        yield placed.where(F.col("_bucket").between(F.lit(b["low"]), F.lit(b["high"]))).drop("_bucket").collect()


def best(found: DataFrame, query: str, answer: str, most: int) -> DataFrame:
    """The ``most`` rows of each ``query`` with the highest ``score``, ties by ascending ``answer``; adds ``rank`` from 1.

    Each query's rows are first cut down in 64 parts, so that no task reads all of them.
    """
    order = F.col("score").desc(), F.col(answer)
    part = F.pmod(F.xxhash64(answer), F.lit(64))
    for keys in ([F.col(query), part], [F.col(query)]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return found


def ordered(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by group, then keys; and each ordered row's place in its group, from 0."""
    order = np.lexsort((*keys[::-1], group))
    group = group[order]
    return order, np.arange(group.size) - np.searchsorted(group, group)
