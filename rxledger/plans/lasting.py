"""Loads into a warehouse that lasts, setting aside only the rows that break a rule.

Each load cleanses a delivery, holds every row against the declared rules and
the stored parents, and upserts the rows that pass. The others go to the table
``set_aside`` with the rules they break and their values as JSON, so that they
can be corrected and sent again. Parents are loaded first: a row whose parent
was set aside is set aside too, so the stored tables never break a rule.

A table, its audit rows and its rows set aside are published by one commit. A
load that stops part-way can be repeated. Claims and dispensing events are
stored in buckets, so a small batch rewrites a small part of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import LOAD_ORDER, TABLES
from ..operators import cleanse, history, integrity
from ..session import materialize
from ..sources.warehouse import Warehouse, bucket_of
from .etl import last_log_id

LOADED = "table_name string, rows_inserted bigint, rows_updated bigint, rows_set_aside bigint"
SET_ASIDE = "set_aside"


def with_broken_rules(staged: DataFrame, table: str, wh: Warehouse) -> DataFrame:
    """The cleansed rows with ``broken_rules``, the names of all rules that each breaks.

    Besides the rules of the row itself these are unique values that another
    key holds, in the batch or in the warehouse, and parents that the warehouse lacks.
    """
    spec = TABLES[table]
    # Many rules read each column: stored first, a row is parsed once.
    rows = materialize(staged.where(F.col(cleanse.REJECT).isNull()), f"lasting/cleansed_{table}")
    broken = [F.when(rule, F.lit(name)) for _, name, rule in integrity.row_rules(spec, rows.columns)]
    for name, column in spec.unique:
        if column == spec.key:
            continue
        holders = rows.select(column, spec.key).union(wh.read(table, spec.stored_schema).select(column, spec.key)).distinct()
        shared = holders.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(f"_{name}")).count().where("count > 1").drop("count")
        rows = rows.join(shared, F.col(column) == F.col(f"_{name}"), "left")
        broken.append(F.when(F.col(f"_{name}").isNotNull(), F.lit(name)))
    for fk in spec.foreign_keys:
        parents = wh.read(fk.parent, TABLES[fk.parent].stored_schema).select(F.col(fk.parent_column).alias(f"_{fk.name}"))
        rows = rows.join(parents, F.col(fk.column) == F.col(f"_{fk.name}"), "left")
        broken.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_{fk.name}").isNull(), F.lit(fk.name)))
    return rows.select(*spec.column_names, *cleanse.ORDER, F.array_compact(F.array(*broken)).alias("broken_rules"))


def load_table(wh: Warehouse, table: str, staged: DataFrame, as_of: datetime, changed_by: str) -> tuple[str, int, int, int]:
    """Upserts the rows that break no rule; returns the table's name and its rows inserted, updated and set aside."""
    spec, at = TABLES[table], history.ts(as_of)
    checked = materialize(with_broken_rules(staged, table, wh), f"lasting/{table}")
    good = F.size("broken_rules") == 0
    batch = checked.where(good).select(*spec.column_names)
    touched = [r[0] for r in batch.select(bucket_of(spec.key)).distinct().collect()] if spec.feed else None
    stored = wh.read(table, spec.stored_schema, touched)
    updated = batch.join(stored.select(spec.key), spec.key, "left_semi").count()
    rows = checked.agg(F.count("*"), F.count_if(good)).first()
    entries = []
    if table == "claims":
        merged, audit = history.audited_upsert(stored, batch, spec.key, at, changed_by, last_log_id(wh))
        entries.append(("audit_log", wh.stage("audit_log", audit), "append", rows[1]))
    else:
        merged = history.upsert(stored, batch, spec.key, as_of=at)
    if spec.feed:
        entries += wh.stage_buckets(table, merged, spec.key)
    else:
        entries.append((table, wh.stage(table, merged), "snapshot", wh.rows(table) + rows[1] - updated))
    aside = checked.where(~good).select(
        F.lit(table).alias("table_name"), F.col(spec.key).alias("key_value"), "broken_rules", *cleanse.ORDER,
        history.image(spec.column_names).alias("row"), at.alias("set_aside_at"))
    entries.append((SET_ASIDE, wh.stage(SET_ASIDE, aside), "append", rows[0] - rows[1]))
    wh.commit(entries, note=f"load {table}")
    return table, rows[1] - updated, updated, rows[0] - rows[1]


def load(wh: Warehouse, staged: Mapping[str, DataFrame], as_of: datetime, changed_by: str = "etl") -> DataFrame:
    """Loads cleansed batches (``cleanse.stage``), parents first: one row per table with its counts."""
    return wh.spark.createDataFrame([load_table(wh, t, staged[t], as_of, changed_by) for t in LOAD_ORDER if t in staged], LOADED)
