"""Keeping or dropping rows by a list of ids, without moving the texts if the list is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most ids that are sent to every executor: 16 MB of longs. A longer list is joined by a shuffle.
BROADCAST_IDS = 2_000_000


def by_id(docs: DataFrame, ids: DataFrame, keep: bool, column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids`` (``keep``) or is not; all columns stay.

    ``ids`` should be stored or cheap, as it is counted first. A null id is in no list.
    """
    ids = ids.select(F.col(column).alias("listed_id"))
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, docs[column] == ids["listed_id"], "left_semi" if keep else "left_anti")
