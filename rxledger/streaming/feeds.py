"""Structured Streaming jobs over the claims and dispensing feeds.

Feed files land in a folder; each job reads them with ``readStream`` and applies
every micro-batch with ``foreachBatch`` to versioned warehouse tables
(``sources.warehouse``). A micro-batch is applied at most once: its batch id
is recorded in the same commit as the table version it produced, and a batch
replayed after a restart (Spark replays the last unfinished batch from its
checkpoint) finds its id already committed and is skipped. Batch ids count per
stream, so the stream's own id, kept in its checkpoint, is recorded with them: a
new stream over a stored table skips nothing, and lines it reads again change
nothing. Results therefore do not depend on where a stream was stopped.

* ``ingest_claims`` keeps, per claim, the cleansed columns of its last valid
  line in arrival order (``received_at``, then ``source_file``, ``line_no``);
  a batch's lines are reduced per claim with ``max_by`` (partial aggregation).

Each job stores what a micro-batch contributes as an appended part (so a
batch costs what its own rows cost, not what the stored table holds) and
compacts the parts into a snapshot every few batches; readers reduce the
snapshot and the parts after it.
* ``monitor_arrivals`` counts lines, invalid statuses and late lines per hour
  of arrival. Each batch adds what its new lines count; copies count once
  however far apart they are delivered, and files may land in any order.
* ``ingest_lag`` measures how far arrivals trail the newest line, by the days on
  which files landed.
* ``dispensing_sla`` counts the first arriving line of each dispense id per
  (dispense date, method), unless it is reported 31 or more days after
  dispensing. A day is final, and its events are let go, once arrivals have
  moved 31 days past it, since no later line can still count for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.measures import pct
from ..functions.text import iso_date_or_null, strip
from ..model import CLAIM_STATUSES, CLAIMS, DISPENSING
from ..operators import cleanse
from ..session import materialize
from ..sources.raw import bind_raw
from ..sources.warehouse import Warehouse

ARRIVAL = ("received_at", "source_file", "line_no")


def feed_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Raw feed lines of ``table`` as a stream of text rows with null markers applied.

    Reads ``<table>.parquet`` below ``folder``, a file or a folder of part
    files, or all files of ``folder`` that match ``glob``.
    """
    spec = {"claims": CLAIMS, "dispensing_events": DISPENSING}[table]
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        return bind_raw(reader.option("pathGlobFilter", glob).parquet(folder), spec)
    # Streams take a single file only by a pattern; this one matches the one name.
    return bind_raw(reader.parquet(f"{folder}/{table}.parque[t]"), spec)


def _applied_batches(wh: Warehouse, table: str) -> set[str]:
    return {r.note for r in wh.commits() if r.table_name == table}


def _batch_tag(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names a batch by the stream's own id, which Spark keeps in the checkpoint, and its number."""
    return f"{spark.read.text(f'{checkpoint}/metadata').first()[0]} batch {batch_id}"


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ------------------------------------------------------------ claims ingest

INGEST_COLUMNS = [c for c, _ in CLAIMS.columns]
INGEST_SCHEMA = T.StructType(
    CLAIMS.schema.fields
    + [T.StructField("last_received_at", T.TimestampNTZType()), T.StructField("_source_file", T.StringType()),
       T.StructField("_line_no", T.IntegerType())]
)


def _latest_per_claim(rows: DataFrame) -> DataFrame:
    """One row per claim: the one with the latest arrival (grouped ``max_by``, combined map-side)."""
    at = F.struct(F.col("last_received_at"), F.col("_source_file"), F.col("_line_no"))
    others = [c for c in INGEST_SCHEMA.fieldNames() if c != "claim_id"]
    return rows.groupBy("claim_id").agg(F.max_by(F.struct(*[F.col(c) for c in others]), at).alias("_row")).select(
        "claim_id", *[F.col(f"_row.{c}").alias(c) for c in others]
    )


def current_claims(wh: Warehouse, table: str = "claims_stream") -> DataFrame:
    """The ingested claims table: the latest snapshot and the batch parts appended after it, reduced."""
    return _latest_per_claim(wh.read(table, INGEST_SCHEMA)).select(*INGEST_SCHEMA.fieldNames())


def ingest_claims(
    spark: SparkSession, lines: DataFrame, wh: Warehouse, checkpoint: str, table: str = "claims_stream",
    compact_every: int = 16,
) -> DataFrame:
    """Upserts each micro-batch of raw claim lines into ``table``; latest valid line per claim wins.

    A micro-batch writes only its own claims (one row each, its latest line) as
    an appended part, so its cost follows the batch, not the table. Every
    ``compact_every`` parts the snapshot and parts are reduced into a new
    snapshot. Readers reduce the snapshot and the parts after it, so the
    latest line in arrival order wins whichever part holds it.
    """
    parsed = cleanse.parse_rows(lines, "claims")
    valid = parsed.where(F.col(cleanse.REJECT).isNull() & F.col("claim_id").isNotNull()).select(
        *INGEST_COLUMNS, F.col("received_at").alias("last_received_at"), F.col("source_file").alias("_source_file"),
        F.col("line_no").alias("_line_no"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(spark, checkpoint, batch_id)
        if tag in _applied_batches(wh, table):
            return
        latest = _latest_per_claim(batch).select(*INGEST_SCHEMA.fieldNames())
        parts = len(wh.versions(table))
        if parts >= compact_every:
            merged = current_claims(wh, table).unionByName(latest)
            version = wh.stage(table, _latest_per_claim(merged).select(*INGEST_SCHEMA.fieldNames()))
            mode = "snapshot"
        else:
            version = wh.stage(table, latest)
            mode = "append"
        wh.commit([(table, version, mode, wh.read_version(table, version).count())], note=tag)

    _run(valid, apply, checkpoint)
    return current_claims(wh, table).select(*INGEST_COLUMNS, "last_received_at")


# ---------------------------------------------------------- lines that arrived

LINE = ["source_file", "line_no"]


def store_lines(lines: DataFrame, wh: Warehouse, checkpoint: str, table: str, compact_every: int = 16) -> DataFrame:
    """Streams ``lines`` into ``table`` and returns what is stored there, each line once, however often it was delivered.

    Each micro-batch appends its lines; every ``compact_every`` parts, copies
    are dropped from what is stored.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(wh.spark, checkpoint, batch_id)
        if tag in _applied_batches(wh, table):
            return
        own = batch.dropDuplicates(LINE)
        if len(wh.versions(table)) >= compact_every:
            version, mode = wh.stage(table, wh.read(table, lines.schema).unionByName(own).dropDuplicates(LINE)), "snapshot"
        else:
            version, mode = wh.stage(table, own), "append"
        wh.commit([(table, version, mode, wh.read_version(table, version).count())], note=tag)

    _run(lines, apply, checkpoint)
    return wh.read(table, lines.schema).dropDuplicates(LINE)


def ingest_lag(lines: DataFrame, landings: DataFrame, wh: Warehouse, checkpoint: str, table: str) -> DataFrame:
    """How far arrival times trail the newest line seen, per day on which files of the feed landed.

    ``landings`` says when each file could be read (``file_name, landed_at``);
    files without a landing are left out. The newest arrival is carried from
    day to day, so a file that lands late shows how long a watermark would have to wait for it.
    """
    stored = store_lines(lines.select(*LINE, "received_at"), wh, checkpoint, table)
    files = stored.groupBy("source_file").agg(F.count("*").alias("lines"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    days = files.join(landings, files["source_file"] == landings["file_name"]).groupBy(F.to_date("landed_at").alias("batch_date")).agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines"), F.min("first").alias("first"), F.max("last").alias("last"))
    # One row for each day reaches the window.
    newest = F.max("last").over(Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seconds = F.expr("(timestampdiff(MICROSECOND, first, newest_received_at) + 999999) div 1000000")
    return days.withColumn("newest_received_at", newest).select("batch_date", "files", "lines", "newest_received_at", seconds.alias("max_lag_seconds"))


# ---------------------------------------------------------- arrival monitor

ARRIVED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("invalid", T.BooleanType()), T.StructField("late", T.BooleanType()),
])


def monitor_arrivals(
    spark: SparkSession, lines: DataFrame, wh: Warehouse, checkpoint: str, table: str = "claims_arrivals",
    late_after_days: int = 30,
) -> DataFrame:
    """Hourly arrival counts, kept current as the stream runs.

    A micro-batch counts its own new lines only and stores what they add to
    their hours, so an hour that gets no more lines is never counted again.
    A copy arrives in the hour of its first line, so copies are looked for only
    in the hours that the batch spans.
    """
    status = strip("claim_status")
    arrived = lines.select(
        *LINE, F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("window_start"),
        (~F.coalesce(status.isin(*CLAIM_STATUSES), F.lit(False))).alias("invalid"),
        F.coalesce(F.datediff(F.to_date("received_at"), iso_date_or_null("service_date")) > late_after_days, F.lit(False)).alias("late"),
    )
    hours = f"{table}_hours"

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(spark, checkpoint, batch_id)
        if tag in _applied_batches(wh, hours):
            return
        first, last = batch.agg(F.min("window_start"), F.max("window_start")).first()
        if first is None:
            return
        known = wh.read(table, ARRIVED_SCHEMA).where(F.col("window_start").between(F.lit(first), F.lit(last))).select(*LINE)
        fresh = batch.dropDuplicates(LINE).join(known, LINE, "left_anti")
        # Sorted by hour, so that Parquet's statistics let a later batch skip other hours.
        version = wh.stage(table, fresh.select(*ARRIVED_SCHEMA.fieldNames()).sortWithinPartitions("window_start"))
        new = wh.read_version(table, version)
        added = wh.stage(hours, new.groupBy("window_start").agg(
            F.count("*").alias("lines"), F.count_if("invalid").alias("invalid_status_lines"), F.count_if("late").alias("late_lines")))
        wh.commit([(table, version, "append", new.count()), (hours, added, "append", wh.read_version(hours, added).count())], note=tag)

    _run(arrived, apply, checkpoint)
    counts = ["lines", "invalid_status_lines", "late_lines"]
    added = wh.read(hours, T.StructType([T.StructField("window_start", T.TimestampNTZType())] + [T.StructField(c, T.LongType()) for c in counts]))
    return added.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in counts]).orderBy("window_start")


# ------------------------------------------------------------ dispensing SLA

SLA_EVENT_SCHEMA = T.StructType([
    T.StructField("dispense_id", T.StringType()), T.StructField("dispense_date", T.DateType()),
    T.StructField("delivery_method", T.StringType()), T.StructField("days_to_deliver", T.ShortType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])
SLA_DAY_SCHEMA = T.StructType([
    T.StructField("dispense_date", T.DateType()), T.StructField("delivery_method", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("late_deliveries", T.LongType()),
])
SETTLED_SCHEMA = T.StructType([T.StructField("dispense_id", T.StringType())])


def _first_arrivals(events: DataFrame) -> DataFrame:
    """One row per dispense id: its earliest arriving line (grouped ``min_by``, combined map-side)."""
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    others = [c for c in SLA_EVENT_SCHEMA.fieldNames() if c != "dispense_id"]
    return events.groupBy("dispense_id").agg(F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_e")).select(
        "dispense_id", *[F.col(f"_e.{c}").alias(c) for c in others]
    )


def _daily_counts(events: DataFrame, report_within_days: int, late_after_days: int) -> DataFrame:
    """Events reported in time, and late deliveries among them, per dispense date and method."""
    in_time = F.col("received_at") < F.date_add("dispense_date", report_within_days).cast("timestamp_ntz")
    return events.where(in_time).groupBy("dispense_date", "delivery_method").agg(
        F.count("*").alias("events"), F.count_if(F.col("days_to_deliver") > late_after_days).alias("late_deliveries")
    )


def dispensing_sla(
    spark: SparkSession, lines: DataFrame, wh: Warehouse, checkpoint: str, table: str = "dispensing_sla",
    report_within_days: int = 31, late_after_days: int = 7,
) -> DataFrame:
    """Daily delivery performance per method over the first arriving line of each event.

    Only events of open days are kept as rows (``<table>_open``). Once arrivals
    are ``report_within_days`` past a day, no later line can count for it: its
    counts go to ``<table>_final``, which is only ever added to, and its events
    leave nothing but their ids (``<table>_settled``), so that an id sent again
    doesn't count twice. A file that lands after its days are final still
    adds its new events to them.
    """
    parsed = cleanse.parse_rows(lines, "dispensing_events").where(F.col("dispense_id").isNotNull())
    opened, final, settled = f"{table}_open", f"{table}_final", f"{table}_settled"

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(spark, checkpoint, batch_id)
        if tag in _applied_batches(wh, opened):
            return
        new = _first_arrivals(batch.select(*SLA_EVENT_SCHEMA.fieldNames())).join(wh.read(settled, SETTLED_SCHEMA), "dispense_id", "left_anti")
        events = materialize(_first_arrivals(wh.read(opened, SLA_EVENT_SCHEMA).unionByName(new)), "sla_events")
        newest = events.agg(F.max("received_at")).first()[0]
        due = F.date_add("dispense_date", report_within_days).cast("timestamp_ntz")
        is_open = F.coalesce((due > F.lit(newest).cast("timestamp_ntz")) & (F.col("received_at") < due), F.lit(False))
        over = events.where(~is_open)
        parts = [
            (opened, events.where(is_open), "snapshot"), (settled, over.select("dispense_id"), "append"),
            (final, _daily_counts(over, report_within_days, late_after_days), "append"),
        ]
        staged = [(name, wh.stage(name, rows), mode) for name, rows, mode in parts]
        wh.commit([(name, version, mode, wh.read_version(name, version).count()) for name, version, mode in staged], note=tag)

    _run(parsed, apply, checkpoint)
    still_open = _daily_counts(wh.read(opened, SLA_EVENT_SCHEMA), report_within_days, late_after_days)
    return wh.read(final, SLA_DAY_SCHEMA).unionByName(still_open).groupBy("dispense_date", "delivery_method").agg(
        F.sum("events").alias("events"), F.sum("late_deliveries").alias("late_deliveries")
    ).withColumn("late_rate_pct", pct("late_deliveries", "events")).orderBy("dispense_date", F.col("delivery_method").asc_nulls_last())
