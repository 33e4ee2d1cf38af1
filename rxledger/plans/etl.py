"""Loading raw extracts into the versioned warehouse.

``run_load`` loads the six tables in key order. For each table it cleanses the
raw extract, checks the batch (every integrity rule that its rows can break, with
unique values against the stored rows and foreign keys against the tables
already loaded) and, only if it breaks none, upserts it over the table's
current version into a new version and commits that. A refused table changes nothing and ends the run; tables
loaded before it stay. Claims get audit rows (INSERT for new claims, UPDATE for
reloaded ones) committed together with the claims version, and reject counts
go to an append-only issue log.

Because only committed versions are ever read, a run stopped at any point
leaves the warehouse as it was after its last commit; running the load again
upserts every table over it and converges to the state of one uninterrupted
run (apart from load timestamps and the audit log, which records the reload).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import AUDIT_COLUMNS, LOAD_ORDER, TABLES
from ..operators import cleanse, history, integrity
from ..session import materialize
from ..sources.warehouse import Warehouse

STATUS_SCHEMA = "table_name string, status string, rows_loaded bigint"
ISSUE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("issue_count", T.LongType()),
])
AUDIT_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in AUDIT_COLUMNS])


class StopRun(Exception):
    """Raised to stop a load part-way (used to exercise restarts)."""


def last_log_id(wh: Warehouse) -> int:
    if not wh.exists("audit_log"):
        return 0
    value = wh.read("audit_log", AUDIT_SCHEMA).agg(F.max("log_id")).first()[0]
    return int(value or 0)


def load_table(
    wh: Warehouse, table: str, staged: DataFrame, loaded: dict[str, DataFrame], as_of: datetime,
    changed_by: str, stop_before_commit: bool = False,
) -> tuple[str, int | None]:
    """Validate a cleansed batch → upsert → commit; returns (status, rows loaded)."""
    spec, at = TABLES[table], history.ts(as_of)
    current = wh.read(table, spec.stored_schema)
    parents = {p: loaded[p] for p in loaded if p != table}
    report = integrity.batch_report(table, staged.where(F.col(cleanse.REJECT).isNull()), current, parents)
    if report.where("violations > 0").count():
        return "refused", None
    batch = cleanse.kept(staged, table)
    entries = []
    if table == "claims":
        merged, audit = history.audited_upsert(current, batch, spec.key, at, changed_by, last_log_id(wh))
        version = wh.stage("audit_log", audit)
        entries.append(("audit_log", version, "append", wh.read_version("audit_log", version).count()))
    else:
        merged = history.upsert(current, batch, spec.key, as_of=at)
    version = wh.stage(table, merged)
    entries.append((table, version, "snapshot", wh.read_version(table, version).count()))
    if stop_before_commit:
        raise StopRun(table)
    wh.commit(entries, note=f"load {table}")
    return "loaded", batch.count()


def run_load(
    spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse, as_of: datetime, changed_by: str = "etl",
    run_id: str = "run", stop_before_commit_of: str | None = None, tables: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Loads ``tables`` in order; one (table_name, status, rows_loaded) row per table."""
    results: list[tuple[str, str, int | None]] = []
    loaded: dict[str, DataFrame] = {t: wh.read(t) for t in tables if wh.exists(t)}
    issues: list[DataFrame] = []
    refused = False
    for table in tables:
        if refused:
            results.append((table, "not_run", None))
            continue
        # Stored once: the checks, the upsert and the issue log all read it.
        staged = materialize(cleanse.stage(raw[table], table), f"load/{table}")
        issues.append(cleanse.issue_counts(staged))
        status, rows = load_table(
            wh, table, staged, loaded, as_of, changed_by, stop_before_commit=(table == stop_before_commit_of)
        )
        results.append((table, status, rows))
        if status == "refused":
            refused = True
        else:
            loaded[table] = wh.read(table)
    log = issues[0]
    for part in issues[1:]:
        log = log.unionByName(part)
    wh.write("issue_log", log.select(F.lit(run_id).alias("run_id"), "check", "issue_count"), mode="append")
    return spark.createDataFrame(results, STATUS_SCHEMA)


def rerun_after_stop(
    spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse, stop_in: str, first_as_of: datetime,
    rerun_as_of: datetime, changed_by: str = "etl",
) -> DataFrame:
    """Stops a load while ``stop_in`` is written but not committed, then loads everything again."""
    try:
        run_load(spark, raw, wh, first_as_of, changed_by, run_id="stopped", stop_before_commit_of=stop_in)
    except StopRun:
        pass
    return run_load(spark, raw, wh, rerun_as_of, changed_by, run_id="rerun")


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same rows as multisets, in one aggregation.

    Rows of ``a`` count +1 and rows of ``b`` count -1; grouping on every column
    (nulls group together) leaves a non-zero tally exactly where they differ.
    """
    tally = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return tally.groupBy(*a.columns).agg(F.sum("_side").alias("_net")).where(F.col("_net") != 0).isEmpty()


def roundtrip(spark: SparkSession, cleaned: dict[str, DataFrame], wh: Warehouse, loaded_at: datetime) -> DataFrame:
    """Resets the seven typed tables with the cleansed rows and checks what reads back."""
    at = history.ts(loaded_at)
    out = []
    for table in LOAD_ORDER:
        spec = TABLES[table]
        # The cleansed rows are written and then compared twice: persist them so they are cleansed once.
        expected = cleaned[table].select(*[F.col(c).cast(t) for c, t in spec.columns]).persist()
        wh.write(table, history.apply_defaults(expected, spec, at))
        back = wh.read(table).select(*spec.column_names)
        out.append((table, wh.rows(table), same_multiset(back, expected)))
        expected.unpersist()
    wh.write("audit_log", spark.createDataFrame([], AUDIT_SCHEMA))
    out.append(("audit_log", wh.read("audit_log").count(), True))
    return spark.createDataFrame(out, "table_name string, rows_stored bigint, same_rows boolean")


def delta_merge(
    wh: Warehouse, target: DataFrame, batch: DataFrame, t0: datetime, as_of: datetime, changed_by: str,
    last_id: int,
) -> tuple[DataFrame, DataFrame]:
    """Upserts the cleansed adjustment batch over stored claims; commits claims and audit together.

    Both inputs are persisted while the two versions are written, so each is
    cleansed once; a lost executor recomputes its share from the lineage.
    """
    target, batch = target.persist(), batch.persist()
    stored = history.stamp(target, history.ts(t0), history.ts(t0))
    merged, audit = history.audited_upsert(stored, batch, "claim_id", history.ts(as_of), changed_by, last_id)
    claims_version = wh.stage("claims", merged)
    audit_version = wh.stage("audit_log", audit)
    target.unpersist()
    batch.unpersist()
    wh.commit([
        ("claims", claims_version, "snapshot", wh.read_version("claims", claims_version).count()),
        ("audit_log", audit_version, "append", wh.read_version("audit_log", audit_version).count()),
    ], note="delta merge")
    return wh.read_version("claims", claims_version), wh.read_version("audit_log", audit_version)


def delete_claims(
    wh: Warehouse, claims: DataFrame, events: DataFrame, ids: DataFrame, as_of: datetime, changed_by: str,
    last_id: int,
) -> DataFrame:
    """Deletes claims with DELETE audit rows, refused whole while an event names one of them."""
    keys = ids.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    referenced = events.select("claim_id").join(keys, "claim_id", "left_semi").limit(1).count() > 0
    if referenced:
        return wh.spark.createDataFrame([], AUDIT_SCHEMA)
    survivors, audit = history.delete_audit(claims, keys, "claim_id", history.ts(as_of), changed_by, last_id)
    claims_version = wh.stage("claims", survivors)
    audit_version = wh.stage("audit_log", audit)
    wh.commit([
        ("claims", claims_version, "snapshot", wh.read_version("claims", claims_version).count()),
        ("audit_log", audit_version, "append", wh.read_version("audit_log", audit_version).count()),
    ], note="delete claims")
    return wh.read_version("audit_log", audit_version)


# ------------------------------------------------------------------ backfill

BACKFILL_SCHEMA = T.StructType(TABLES["claims"].schema.fields + [T.StructField("loaded_on", T.DateType())])
DAYS_SCHEMA = "day date"


def backfilled_claims(wh: Warehouse) -> DataFrame:
    """The claims table after all applied days: each claim's row of its latest day, with its first and last day."""
    names = [c for c in TABLES["claims"].column_names if c != "claim_id"]
    latest = wh.read("claims_backfill", BACKFILL_SCHEMA).groupBy("claim_id").agg(
        F.max_by(F.struct(*names), "loaded_on").alias("latest"),
        F.min("loaded_on").alias("first_loaded"), F.max("loaded_on").alias("last_loaded"),
    )
    return latest.select("claim_id", *[f"latest.{c}" for c in names], "first_loaded", "last_loaded")


def backfill_by_day(spark: SparkSession, raw_claims: DataFrame, wh: Warehouse, through: date | None = None, complete: bool = False) -> DataFrame:
    """Applies the daily batches of the raw feed that are not applied yet.

    Days up to ``through`` count as delivered in full. Without it the newest
    day may still get lines, so it is left for a later run unless ``complete``.

    Every day is cleansed on its own, so the first line of a claim counts once
    a day. All days of a run are cleansed side by side in one job and stored
    under their day; on reading, a claim's latest day replaces the earlier
    ones, as if the days had been applied in turn. Each applied day is recorded
    in the same commit as the rows, so a restart reads only lines that arrived
    after the last one.
    """
    day = F.to_date("received_at")
    last = wh.read("backfill_days", DAYS_SCHEMA).agg(F.max("day")).first()[0]
    lines = raw_claims
    if last is not None:
        lines = lines.where(F.col("received_at") >= F.lit(last + timedelta(days=1)).cast("timestamp_ntz"))
    newest = None if complete or through is not None else raw_claims.agg(F.to_date(F.max("received_at"))).first()[0]
    end = through + timedelta(days=1) if through is not None else newest
    if end is not None:
        lines = lines.where(F.col("received_at") < F.lit(end).cast("timestamp_ntz"))
    days = wh.stage("backfill_days", lines.select(day.alias("day")).distinct())
    applied = wh.read_version("backfill_days", days).count()
    if applied:
        first = cleanse.keep_first(lines.where("claim_id is not null").withColumn("_day", day), ["claim_id", "_day"])
        batches = cleanse.parse_rows(first, "claims").where(F.col(cleanse.REJECT).isNull())
        rows = wh.stage("claims_backfill", batches.select(*TABLES["claims"].column_names, day.alias("loaded_on")))
        wh.commit([
            ("claims_backfill", rows, "append", wh.read_version("claims_backfill", rows).count()),
            ("backfill_days", days, "append", applied),
        ], note="backfill")
    return backfilled_claims(wh)
