"""Keyed upserts, audited changes and point-in-time replay of the claims table.

Parquet tables have no MERGE, so an upsert is a pure function: the target
full-outer-joined to the batch on the key, each listed column taken from the
batch where the key is in the batch (nulls included) and from the target
otherwise. A presence marker decides, never ``coalesce(new, old)``, so a batch
can overwrite a value with null. The audit rows come from the same join, so
the merged table and its audit trail always agree.

Audit ids are ``last_log_id + 1 + monotonically_increasing_id()``: distinct,
above every earlier id, computed per partition without a global sort. They are
fixed when the audit rows are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import CLAIM_COLUMNS

IN_TARGET = "_in_target"
IN_BATCH = "_in_batch"

# JSON images: null fields kept, timestamps as ISO-8601 text with microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

CLAIM_IMAGE_SCHEMA = T.StructType(
    [T.StructField(c, t, True) for c, t in CLAIM_COLUMNS]
    + [T.StructField("created_at", T.TimestampNTZType(), True), T.StructField("updated_at", T.TimestampNTZType(), True)]
)


def ts(value: datetime | str) -> Column:
    """A timestamp_ntz literal."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def stamp(df: DataFrame, created: Column | None, updated: Column | None = None) -> DataFrame:
    """Adds load timestamps (``created_at`` and, when given, ``updated_at``)."""
    cols = {}
    if created is not None:
        cols["created_at"] = created
    if updated is not None:
        cols["updated_at"] = updated
    return df.withColumns(cols)


def apply_defaults(df: DataFrame, spec, as_of: Column, changed_by: str | None = None) -> DataFrame:
    """Adds the declared columns an insert omits, with their defaults; present columns (nulls too) stay.

    Load timestamps default to ``as_of``; the audit log's user defaults to
    ``changed_by`` (or the session user) and its time to ``as_of``.
    """
    types = dict(spec.columns) | {c: T.TimestampNTZType() for c in spec.timestamps}
    absent = {}
    for c, dtype in types.items():
        if c in df.columns:
            continue
        if c in spec.timestamps or spec.defaults.get(c) == "now":
            absent[c] = as_of.cast(dtype)
        elif spec.defaults.get(c) == "current_user":
            absent[c] = (F.lit(changed_by) if changed_by is not None else F.current_user()).cast(dtype)
        elif c in spec.defaults:
            absent[c] = F.lit(spec.defaults[c]).cast(dtype)
        else:
            absent[c] = F.lit(None).cast(dtype)
    ordered = [c for c in types] + [c for c in df.columns if c not in types]
    return df.withColumns(absent).select(*ordered)


def merge_join(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target and batch side by side on ``key`` (null-safe), with presence markers.

    Target columns are prefixed ``t_`` and batch columns ``b_``; ``key`` is the
    merged key. The batch must hold at most one row per key.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias(IN_TARGET))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns], F.lit(True).alias(IN_BATCH))
    joined = t.join(b, t[f"t_{key}"].eqNullSafe(b[f"b_{key}"]), "full_outer")
    return joined.withColumns({
        key: F.when(F.col(IN_BATCH), F.col(f"b_{key}")).otherwise(F.col(f"t_{key}")),
        IN_TARGET: F.coalesce(F.col(IN_TARGET), F.lit(False)),
        IN_BATCH: F.coalesce(F.col(IN_BATCH), F.lit(False)),
    })


def merged_columns(
    columns: Sequence[str], key: str, update: Sequence[str], as_of: Column | None,
    created: str | None = "created_at", updated: str | None = "updated_at",
) -> list[Column]:
    """Select list turning a ``merge_join`` result into the merged table."""
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c in update:
            out.append(F.when(F.col(IN_BATCH), F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        elif c == created and as_of is not None:
            out.append(F.when(F.col(IN_TARGET), F.col(f"t_{c}")).otherwise(as_of).alias(c))
        elif c == updated and as_of is not None:
            out.append(F.when(F.col(IN_BATCH), as_of).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.col(f"t_{c}").alias(c))
    return out


def upsert(
    target: DataFrame, batch: DataFrame, key: str, update: Sequence[str] | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """Insert new keys, overwrite ``update`` columns of existing keys, keep everything else.

    With ``as_of``, ``created_at`` is kept for existing rows and set to
    ``as_of`` for new ones, and ``updated_at`` is stamped on every batch row.
    An empty batch leaves the target as it is.
    """
    columns = target.columns
    update = [c for c in (update if update is not None else batch.columns) if c != key]
    joined = merge_join(target, batch.select(key, *update), key)
    return joined.select(*merged_columns(columns, key, update, as_of))


def image(columns: Sequence[str], prefix: str = "") -> Column:
    """The row as a JSON object of ``columns`` (by name, nulls as JSON null)."""
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns]), JSON_OPTIONS)


def log_ids(last_log_id: int) -> Column:
    return (F.lit(last_log_id + 1) + F.monotonically_increasing_id()).cast("bigint")


def audited_upsert(
    target: DataFrame, batch: DataFrame, key: str, as_of: Column, changed_by: str, last_log_id: int,
    table_name: str = "claims",
) -> tuple[DataFrame, DataFrame]:
    """(merged table, audit rows) of upserting ``batch`` into ``target``.

    ``target`` carries ``created_at`` and ``updated_at``; ``batch`` has the
    table's other columns. Every batch row gets one audit row: INSERT with
    the new image when its key was not in the target, else UPDATE with both
    images (also when nothing changed).
    """
    columns = target.columns
    update = [c for c in batch.columns if c != key]
    joined = merge_join(target, batch.select(key, *update), key)
    merged_cols = merged_columns(columns, key, update, as_of)
    merged = joined.select(*merged_cols)
    with_new = joined.select("*", *[c.alias(f"n_{name}") for c, name in zip(merged_cols, columns)])
    audit = with_new.where(F.col(IN_BATCH)).select(
        log_ids(last_log_id).alias("log_id"),
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("record_id"),
        F.when(F.col(IN_TARGET), F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias("action"),
        F.lit(changed_by).alias("changed_by"),
        as_of.alias("changed_at"),
        F.when(F.col(IN_TARGET), image(columns, "t_")).alias("old_values"),
        image(columns, "n_").alias("new_values"),
    )
    return merged, audit


def insert_audit(rows: DataFrame, key: str, at: Column, changed_by: str, last_log_id: int, table_name: str = "claims") -> DataFrame:
    """INSERT audit rows (new image only) for rows loaded into an empty table."""
    return rows.select(
        log_ids(last_log_id).alias("log_id"),
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("record_id"),
        F.lit("INSERT").alias("action"),
        F.lit(changed_by).alias("changed_by"),
        at.alias("changed_at"),
        F.lit(None).cast("string").alias("old_values"),
        image(rows.columns).alias("new_values"),
    )


def delete_audit(
    claims: DataFrame, ids: DataFrame, key: str, as_of: Column, changed_by: str, last_log_id: int,
    table_name: str = "claims",
) -> tuple[DataFrame, DataFrame]:
    """(claims without the deleted keys, DELETE audit rows with the old image).

    ``ids`` holds the keys to delete in column ``key``; keys not in ``claims``
    are ignored.
    """
    keys = ids.select(key).where(F.col(key).isNotNull()).distinct()
    survivors = claims.join(keys, key, "left_anti")
    return survivors, deletions(claims.join(keys, key, "left_semi"), key, as_of, changed_by, last_log_id, table_name)


def deletions(rows: DataFrame, key: str, as_of: Column, changed_by: str, last_log_id: int, table_name: str = "claims") -> DataFrame:
    """One DELETE audit row with the old image for each of ``rows``."""
    return rows.select(
        log_ids(last_log_id).alias("log_id"),
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("record_id"),
        F.lit("DELETE").alias("action"),
        F.lit(changed_by).alias("changed_by"),
        as_of.alias("changed_at"),
        image(rows.columns).alias("old_values"),
        F.lit(None).cast("string").alias("new_values"),
    )


def replay(audit: DataFrame, as_of: Column, image_schema: T.StructType = CLAIM_IMAGE_SCHEMA) -> DataFrame:
    """The table as it stood at ``as_of``, rebuilt from its audit log.

    Per record the latest audit row at or before ``as_of`` wins (ties broken by
    ``log_id``); a DELETE removes the record. The winner is found with a
    grouped ``max_by`` (partial aggregation), and its image is parsed with the
    table's types.
    """
    latest = (
        audit.where(F.col("changed_at") <= as_of)
        .groupBy("record_id")
        .agg(F.max_by(F.struct("action", "new_values"), F.struct("changed_at", "log_id")).alias("_last"))
        .where(F.col("_last.action") != "DELETE")
    )
    parsed = latest.select(F.from_json(F.col("_last.new_values"), image_schema, JSON_OPTIONS).alias("_row"))
    return parsed.select(*[F.col(f"_row.{f.name}").alias(f.name) for f in image_schema.fields])


def status_changes(audit: DataFrame) -> DataFrame:
    """Audited claims by old and new status, with the paid amounts before and after; a new claim has no old status."""
    value = lambda image, name: F.get_json_object(image, f"$.{name}")
    paid = lambda image: F.coalesce(F.sum(value(image, "paid_amount_usd").cast("decimal(10,2)")), F.lit(0)).cast("decimal(20,2)")
    return (
        audit.groupBy(value("old_values", "claim_status").alias("old_status"), value("new_values", "claim_status").alias("new_status"))
        .agg(F.count("*").alias("claims"), paid("old_values").alias("paid_before"), paid("new_values").alias("paid_after"))
        .orderBy(F.col("old_status").asc_nulls_first(), "new_status")
    )
