"""Images of the claims table, so that its past states are rebuilt from a short part of the audit log.

An image is the whole table as it stood at a given time, stored now and then
beside the audit log. To rebuild a past state, the newest image before it is
taken and only the log parts after that image are replayed. Changes must be
logged in the order of their times.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import history
from ..sources.warehouse import Warehouse
from .etl import AUDIT_SCHEMA

IMAGES = "claims_images"


def take_image(wh: Warehouse, claims: DataFrame, taken_at: datetime) -> None:
    """Stores ``claims`` as the state of the table after all changes logged so far, the last at ``taken_at``."""
    version = wh.stage(IMAGES, claims)
    wh.commit([(IMAGES, version, "append", wh.read_version(IMAGES, version).count())], note=taken_at.isoformat())


def claims_at(wh: Warehouse, at: datetime) -> DataFrame:
    """The claims table as it stood at ``at``; empty before the first change."""
    images = [r for r in wh.commits() if r.table_name == IMAGES]
    before = [r for r in images if datetime.fromisoformat(r.note) <= at]
    first = before[-1].seq if before else -1
    last = min((r.seq for r in images if datetime.fromisoformat(r.note) > at), default=float("inf"))
    parts = [r.version for r in wh.commits() if r.table_name == "audit_log" and first < r.seq < last]
    log = wh.read_versions("audit_log", parts, AUDIT_SCHEMA) if parts else wh.spark.createDataFrame([], AUDIT_SCHEMA)
    replayed = history.replay(log, history.ts(at))
    if not before:
        return replayed
    image = wh.read_version(IMAGES, before[-1].version)
    changed = log.where(F.col("changed_at") <= history.ts(at)).select("record_id").distinct()
    return image.join(changed, F.col("claim_id").eqNullSafe(F.col("record_id")), "left_anti").unionByName(replayed)
