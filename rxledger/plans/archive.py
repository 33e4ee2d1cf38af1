"""Moves old claims and their dispensing events out of a warehouse into its archive.

The archive is a pair of tables beside the live ones, ``claims_archive`` and
``dispensing_events_archive``, so reports can read both together
(``catalog.StoredTables``). The live tables without the moved rows, the
archived rows and the audit rows of the removal are published by one commit:
a run that stops part-way has moved nothing and can be repeated.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import TABLES
from ..operators import history
from ..session import materialize
from ..sources.warehouse import Warehouse
from .etl import last_log_id


def archived(table: str) -> str:
    return f"{table}_archive"


def archive_claims(wh: Warehouse, keep_from: date, as_of: datetime, changed_by: str) -> DataFrame:
    """Archives claims serviced before ``keep_from`` and every event that names an archived claim.

    Returns the rows archived and kept per table and year of service. Claims
    without a date and events of unknown claims stay. An event that comes after
    its claim was archived follows it on the next run.
    """
    spec, events_spec = TABLES["claims"], TABLES["dispensing_events"]
    old = F.coalesce(F.col("service_date") < F.lit(keep_from), F.lit(False))
    claims = wh.read("claims", spec.stored_schema).withColumn("_moves", old)
    dated = claims.select("claim_id", "service_date", "_moves")
    before = wh.read(archived("claims"), spec.stored_schema).select("claim_id", "service_date", F.lit(True).alias("_moves"))
    known = dated.unionByName(before.join(dated, "claim_id", "left_anti")).where(F.col("claim_id").isNotNull())
    events = wh.read("dispensing_events", events_spec.stored_schema).join(known, "claim_id", "left").fillna(False, ["_moves"])
    # Stored, as the counts, the kept rows and the archived rows are all read from them.
    tagged = {"claims": materialize(claims, "archive/claims"), "dispensing_events": materialize(events, "archive/events")}

    moved = tagged["claims"].where("_moves").select(*spec.stored_schema.fieldNames())
    entries = []
    for table, rows in tagged.items():
        if rows.where("_moves").isEmpty():
            continue
        columns = TABLES[table].stored_schema.fieldNames()
        version = wh.stage(archived(table), rows.where("_moves").select(*columns))
        entries.append((archived(table), version, "append", wh.read_version(archived(table), version).count()))
        entries += wh.stage_whole(table, rows.where("not _moves").select(*columns), TABLES[table].key)
    if entries:
        audit = wh.stage("audit_log", history.deletions(moved, "claim_id", history.ts(as_of), changed_by, last_log_id(wh)))
        entries.append(("audit_log", audit, "append", wh.read_version("audit_log", audit).count()))
        wh.commit(entries, note="archive claims")

    counts = [
        rows.groupBy(F.lit(table).alias("table_name"), F.year("service_date").alias("service_year"))
        .agg(F.count_if("_moves").alias("rows_archived"), F.count_if(~F.col("_moves")).alias("rows_kept"))
        for table, rows in tagged.items()
    ]
    return counts[0].unionByName(counts[1]).orderBy("table_name", "service_year")
