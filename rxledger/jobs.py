"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads ``<folder>/<table>.parquet`` raw extracts, cleanses what it needs
and returns its result as a DataFrame. Jobs that must persist something
(warehouse loads, quarantine tables, streams) write below the session's shared
folder (``session.run_dir``) and return what they read back. Run one from the
command line with ``python -m rxledger <job> <folder>``.
"""

from __future__ import annotations

import secrets
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .catalog import Sources, StoredTables, named_warehouse, open_sources
from .model import LOAD_ORDER, TABLES
from .operators import approx, cleanse, dispensing, feed, history, integrity
from .plans import dashboard as dash
from .plans import archive, etl, images, lasting, reports, risk, sharing, suites, totals
from .sources import exports
from .session import materialize_all, run_dir
from .sources.raw import typed_claims
from .sources.warehouse import Warehouse
from .streaming import feeds


# ------------------------------------------------------------------ sources

def raw_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Raw claims as text with missing-value markers as nulls, file order columns kept."""
    return open_sources(spark, folder).raw("claims")


def typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw claims with dates, amounts and counts typed, nothing cleansed."""
    return typed_claims(open_sources(spark, folder).raw("claims"))


# ---------------------------------------------------------------- cleansing

def clean_payers(spark: SparkSession, folder: str) -> DataFrame:
    return open_sources(spark, folder).clean("payers")


def clean_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return open_sources(spark, folder).clean("drugs")


def clean_prescribers(spark: SparkSession, folder: str) -> DataFrame:
    return open_sources(spark, folder).clean("prescribers")


def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    return open_sources(spark, folder).clean("patients")


def clean_claims(spark: SparkSession, folder: str) -> DataFrame:
    return open_sources(spark, folder).clean("claims")


def clean_dispensing(spark: SparkSession, folder: str) -> DataFrame:
    return open_sources(spark, folder).clean("dispensing_events")


def claim_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed claims counted by status."""
    claims = open_sources(spark, folder).clean("claims")
    return claims.groupBy("claim_status").agg(F.count("*").alias("claim_count")).orderBy("claim_status")


def etl_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero reject counts of cleansing the six raw tables, by rule label."""
    src = open_sources(spark, folder)
    out = None
    for table in cleanse.REJECT_LABELS:
        if not cleanse.REJECT_LABELS[table]:
            continue
        part = cleanse.issue_counts(src.staged(table))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("check")


# ------------------------------------------------------------------ reports

def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.executive_summary(open_sources(spark, folder).clean("claims"))


def monthly_therapy_trend(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.monthly_therapy_trend(s.clean("claims"), s.clean("drugs"))


def top_drugs_by_paid(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.top_drugs_by_paid(s.clean("claims"), s.clean("drugs"))


def denial_reason_share(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.denial_reason_share(s.clean("claims"), s.clean("drugs"))


def payer_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.payer_mix(s.clean("claims"), s.clean("payers"))


def dispensing_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dispensing_performance(open_sources(spark, folder).clean("dispensing_events"))


def patient_refills(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.patient_refills(s.clean("claims"), s.clean("dispensing_events"), s.clean("drugs"))


def refill_adherence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refill_adherence(patient_refills(spark, folder))


def top_prescribers(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.top_prescribers(s.clean("claims"), s.clean("prescribers"))


def claims_by_state(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.claims_by_state(s.clean("claims"), s.clean("patients"))


def quarterly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_trend(open_sources(spark, folder).clean("claims"))


def warehouse_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.warehouse_quality_checks(s.clean("claims"), s.clean("dispensing_events"), s.clean("patients"))


def claim_fulfilment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return reports.claim_fulfilment_funnel(s.clean("claims"), s.clean("drugs"), s.clean("dispensing_events"))


def therapy_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.therapy_episodes(open_sources(spark, folder).clean("claims"))


def enrolment_at_service(spark: SparkSession, folder: str) -> DataFrame:
    """Claims with the plan and state their patients had when served, from all enrolment lines."""
    s = open_sources(spark, folder)
    return reports.enrolment_at_service(s.clean("claims"), cleanse.enrolments(s.raw("patients")))


# ---------------------------------------------------------------- dashboard

def _wide(src: Sources) -> DataFrame:
    return dash.enriched_claims(
        src.clean("claims"), src.clean("drugs"), src.clean("patients"), src.clean("payers"), src.clean("prescribers")
    )


def enriched_claims(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(open_sources(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return dash.filter_options(_wide(open_sources(spark, folder)))


def slice_claims(spark: SparkSession, folder: str, **selection) -> DataFrame:
    """The wide view's rows of a selection: ``years``, ``therapy_areas``, ``payer_types`` and ``statuses``, as the datasets below take it too."""
    return dash.slice_claims(_wide(open_sources(spark, folder)), **selection)


def kpi_cards(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.kpi_cards(slice_claims(spark, folder, **selection))


def monthly_volume_by_status(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.monthly_volume_by_status(slice_claims(spark, folder, **selection))


def monthly_paid_by_therapy(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.monthly_paid_by_therapy(slice_claims(spark, folder, **selection))


def quarterly_billed_vs_paid(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.quarterly_billed_vs_paid(slice_claims(spark, folder, **selection))


def top_brands_by_paid(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.top_brands_by_paid(slice_claims(spark, folder, **selection))


def denial_rate_by_drug(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.denial_rate_by_drug(slice_claims(spark, folder, **selection))


def denial_reason_breakdown(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.denial_reason_breakdown(slice_claims(spark, folder, **selection))


def claims_by_therapy(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.claims_by_therapy(slice_claims(spark, folder, **selection))


def paid_by_payer(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.paid_by_payer(slice_claims(spark, folder, **selection))


def denial_rate_by_payer(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.denial_rate_by_payer(slice_claims(spark, folder, **selection))


def insurance_mix(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.insurance_mix(slice_claims(spark, folder, **selection))


def enriched_dispensing(spark: SparkSession, folder: str) -> DataFrame:
    src = open_sources(spark, folder)
    return dash.enriched_dispensing(src.clean("dispensing_events"), _wide(src))


def delivery_time_by_method(spark: SparkSession, folder: str) -> DataFrame:
    return dash.delivery_time_by_method(enriched_dispensing(spark, folder))


def delivery_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return dash.delivery_method_mix(enriched_dispensing(spark, folder))


def refill_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dash.refill_histogram(enriched_dispensing(spark, folder))


def dashboard_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return dash.dashboard_quality_checks(_wide(open_sources(spark, folder)))


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    return dash.quality_score(dashboard_quality_checks(spark, folder))


def claims_sample(spark: SparkSession, folder: str, **selection) -> DataFrame:
    return dash.claims_sample(slice_claims(spark, folder, **selection))


def quality_checks_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return dash.quality_checks_by_month(_wide(open_sources(spark, folder)))


def dashboard_selection_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the totals that answer any selection (``plans.totals``), and returns them."""
    wh = _warehouse(spark, "dashboard")
    wh.write("selection_totals", totals.selection_totals(_wide(open_sources(spark, folder))))
    return wh.read("selection_totals")


def patients_by_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Stores sketches of distinct patients, and answers every single-value selection from them."""
    wh = _warehouse(spark, "dashboard")
    wh.write("patient_sketches", totals.patient_sketches(_wide(open_sources(spark, folder))))
    return totals.patients_by_selection(wh.read("patient_sketches"))


# ------------------------------------------------------- quarantine and feed

def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row cleansing drops, with its reason, written to a quarantine table."""
    src = open_sources(spark, folder)
    out = None
    for table in cleanse.REJECT_LABELS:
        part = cleanse.rejected_rows(src.raw(table), src.staged(table), table)
        out = part if out is None else out.unionByName(part)
    path = f"{run_dir(spark, 'quarantine')}/rejected_rows"
    out.write.parquet(path)
    return spark.read.parquet(path)


def late_claims_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_claims_report(open_sources(spark, folder).delivered("claims"))


def claim_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.claim_resubmissions(open_sources(spark, folder).delivered("claims"))


def denial_rate_by_payer_and_drug(spark: SparkSession, folder: str) -> DataFrame:
    return feed.denial_rate_by_payer_and_drug(open_sources(spark, folder).clean("claims"))


def fulfilment_lags(spark: SparkSession, folder: str) -> DataFrame:
    return dispensing.fulfilment_lags(open_sources(spark, folder).clean("dispensing_events"))


def dispensing_from_claims(spark: SparkSession, folder: str) -> DataFrame:
    return dispensing.dispensing_from_claims(open_sources(spark, folder).clean("claims"))


# ---------------------------------------------------------------- integrity

def _checked(src: Sources) -> dict[str, DataFrame]:
    """Cleansed tables with the raw text of their numerically bounded columns.

    Each table feeds a dozen or more checks, so it is computed once and stored
    below the session's shared folder; every check then scans the stored rows
    instead of repeating the cleansing.
    """
    return materialize_all(_cleansed(src), "checked")


def _cleansed(src: Sources) -> dict[str, DataFrame]:
    """The rows of ``_checked`` without storing them, for checks that read each table once."""
    return {t: src.staged(t).where(F.col(cleanse.REJECT).isNull()) for t in LOAD_ORDER}


def _delta_audit(src: Sources, claims: DataFrame | None = None) -> DataFrame:
    """Audit rows of applying the adjustment batch to the cleansed claims (``claims`` if already stored)."""
    target = (claims if claims is not None else src.clean("claims")).select(*TABLES["claims"].column_names)
    _, audit = history.audited_upsert(
        history.stamp(target, history.ts(T0), history.ts(T0)), src.clean("claims_delta"),
        "claim_id", history.ts(AS_OF), CHANGED_BY, LAST_LOG_ID,
    )
    return audit


def claim_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the adjustment batch moves claims between statuses, from its audit rows."""
    return history.status_changes(_delta_audit(open_sources(spark, folder)))


def _with_audit(src: Sources) -> dict[str, DataFrame]:
    checked = _checked(src)
    return {**checked, "audit_log": _delta_audit(src, checked["claims"])}


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.not_null_violations(_cleansed(open_sources(spark, folder)))


def duplicate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.duplicate_key_violations(_cleansed(open_sources(spark, folder)))


def check_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    src = open_sources(spark, folder)
    return integrity.check_rule_violations({**_cleansed(src), "audit_log": _delta_audit(src)})


def type_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.type_bound_violations(_cleansed(open_sources(spark, folder)))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.orphan_references(_checked(open_sources(spark, folder)))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.integrity_report(_with_audit(open_sources(spark, folder)))


def integrity_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Offending rows with the constraint each breaks, written to their own table."""
    rows = integrity.violation_rows(_with_audit(open_sources(spark, folder)))
    path = f"{run_dir(spark, 'integrity')}/violation_rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def load_gate(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.load_gate(integrity.integrity_report(_checked(open_sources(spark, folder))))


# ------------------------------------------------------ warehouse and history

# Load parameters of the registered jobs: the stored claims are taken as loaded
# at T0, the adjustment batch applied at AS_OF.
T0 = datetime(2025, 1, 1, 0, 0, 0)
AS_OF = datetime(2025, 4, 1, 0, 0, 0)
CHANGED_BY = "etl"
LAST_LOG_ID = 0


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, purpose))


def etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the six raw tables into an empty warehouse; stops at the first refused table."""
    src = open_sources(spark, folder)
    return etl.run_load(spark, {t: src.raw(t) for t in LOAD_ORDER}, _warehouse(spark, "warehouse"), AS_OF)


def lasting_warehouse_load(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Loads the six tables, then the adjustment batch, into a named warehouse, setting aside rows that break a rule.

    Any job reads the result at ``warehouse:<name>``. Without a name a new one is made up.
    """
    src, name = open_sources(spark, folder), name or uuid.uuid4().hex
    first = lasting.load(named_warehouse(spark, name), {t: src.staged(t) for t in LOAD_ORDER}, T0, CHANGED_BY)
    second = lasting.load(named_warehouse(spark, name), {"claims": src.staged("claims_delta")}, AS_OF, CHANGED_BY)
    numbered = lambda run, rows: rows.select(F.lit(run).alias("run_no"), "*")
    return numbered(1, first).union(numbered(2, second))


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines and cleansed rows of each table of a delivery."""
    src = open_sources(spark, folder)
    raw = materialize_all({t: src.raw(t) for t in LOAD_ORDER}, "delivery")
    rows = []
    for table, lines in raw.items():
        files = lines.agg(F.count_distinct("source_file"), F.count("*")).first()
        rows.append((table, *files, cleanse.clean(lines, table).count()))
    return spark.createDataFrame(rows, "table_name string, files bigint, lines bigint, clean_rows bigint")


def etl_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stops a load while payers are half-written, then reruns all six tables."""
    src = open_sources(spark, folder)
    raw = {t: src.raw(t) for t in LOAD_ORDER}
    return etl.rerun_after_stop(spark, raw, _warehouse(spark, "warehouse"), "payers", T0, AS_OF)


def warehouse_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    src = open_sources(spark, folder)
    return etl.roundtrip(spark, src.clean_all(), _warehouse(spark, "warehouse"), T0)


def claims_delta_merge(spark: SparkSession, folder: str) -> DataFrame:
    src = open_sources(spark, folder)
    merged, _ = etl.delta_merge(
        _warehouse(spark, "warehouse"), src.clean("claims"), src.clean("claims_delta"), T0, AS_OF, CHANGED_BY, LAST_LOG_ID
    )
    return merged


def claims_delta_audit(spark: SparkSession, folder: str) -> DataFrame:
    src = open_sources(spark, folder)
    _, audit = etl.delta_merge(
        _warehouse(spark, "warehouse"), src.clean("claims"), src.clean("claims_delta"), T0, AS_OF, CHANGED_BY, LAST_LOG_ID
    )
    return audit


def claims_delete_with_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes every Reversed claim with a DELETE audit row, unless an event refers to one."""
    src = open_sources(spark, folder)
    claims = src.clean("claims")
    ids = claims.where(F.col("claim_status") == "Reversed").select("claim_id")
    return etl.delete_claims(
        _warehouse(spark, "warehouse"), claims, src.clean("dispensing_events"), ids, AS_OF, CHANGED_BY, LAST_LOG_ID
    )


def claims_as_of(spark: SparkSession, folder: str, at: datetime = AS_OF) -> DataFrame:
    """Claims rebuilt from the audit log (initial load at T0, adjustments at AS_OF) as of ``at``."""
    src = open_sources(spark, folder)
    initial = history.insert_audit(
        history.stamp(src.clean("claims"), history.ts(T0), history.ts(T0)), "claim_id", history.ts(T0), CHANGED_BY, LAST_LOG_ID
    )
    wh = _warehouse(spark, "warehouse")
    wh.write("audit_log", initial, mode="append")
    images.take_image(wh, history.replay(wh.read("audit_log"), history.ts(T0)), T0)
    etl.delta_merge(wh, src.clean("claims"), src.clean("claims_delta"), T0, AS_OF, CHANGED_BY, etl.last_log_id(wh))
    return images.claims_at(wh, at)


def claims_archive(spark: SparkSession, folder: str, keep_from: date = date(2022, 1, 1)) -> DataFrame:
    """Moves claims from before ``keep_from`` and their events into the warehouse's archive; counts what moved and what stayed.

    A named warehouse (``warehouse:<name>``) is archived in place; other places are loaded into a new one first.
    """
    src = open_sources(spark, folder)
    if isinstance(src, StoredTables):
        wh = src.warehouse
    else:
        wh = _warehouse(spark, "warehouse")
        for table in ("claims", "dispensing_events"):
            wh.write(table, history.apply_defaults(src.clean(table), TABLES[table], history.ts(T0)))
    return archive.archive_claims(wh, keep_from, AS_OF, CHANGED_BY)


def claims_backfill_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return etl.backfill_by_day(spark, open_sources(spark, folder).raw("claims"), _warehouse(spark, "backfill"), complete=True)


# ----------------------------------------------------------------- exports

def warehouse_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each cleansed table as a CSV folder with header; counts the rows read back."""
    src = open_sources(spark, folder)
    root = run_dir(spark, "csv_export")
    out = []
    for table in LOAD_ORDER:
        path = f"{root}/{table}"
        exports.write_csv(src.clean(table), path)
        out.append((table, exports.read_csv_text(spark, path, TABLES[table]).count()))
    return spark.createDataFrame(out, "table_name string, rows_written bigint")


def warehouse_jdbc_export(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Upserts each cleansed table into a database table of the same name.

    Without ``url`` the database is an in-memory Derby database inside this
    process, which only a local session (driver and executors in one JVM) sees.
    """
    src = open_sources(spark, folder)
    db = exports.Database(spark, url or f"jdbc:derby:memory:rxledger_{uuid.uuid4().hex};create=true")
    out = [(t, db.upsert(src.clean(t), t, TABLES[t].key, [k.column for k in TABLES[t].foreign_keys])) for t in LOAD_ORDER]
    return spark.createDataFrame(out, "table_name string, rows_sent bigint")


# ------------------------------------------------------- sketches and models

def approx_distinct_patients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return approx.approx_distinct_patients_by_month(s.clean("claims"), s.clean("drugs"))


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_delivery_quantiles(open_sources(spark, folder).clean("dispensing_events"))


def approx_top_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_drugs(open_sources(spark, folder).clean("claims"))


def denial_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return risk.denial_risk_scores(_wide(open_sources(spark, folder)))


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    s = open_sources(spark, folder)
    return risk.late_delivery_risk(s.clean("dispensing_events"), s.clean("claims"), s.clean("drugs"))


# ------------------------------------------------------------------ suites

def report_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    return suites.report_suite_run(spark, open_sources(spark, folder).clean_all(), _warehouse(spark, "reports"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return suites.dashboard_refresh(spark, open_sources(spark, folder).clean_all(), _warehouse(spark, "dashboard"))


# ---------------------------------------------------------------- streams

def _stream_run(spark: SparkSession, purpose: str) -> tuple[Warehouse, str]:
    root = run_dir(spark, purpose)
    return Warehouse(spark, f"{root}/warehouse"), f"{root}/checkpoint"


def claims_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the claims feed into a claims table, latest valid line per claim winning."""
    wh, checkpoint = _stream_run(spark, "claims_stream")
    return feeds.ingest_claims(spark, feeds.feed_stream(spark, folder, "claims"), wh, checkpoint)


def claims_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly arrival counts of claim lines, computed on the claims stream."""
    wh, checkpoint = _stream_run(spark, "claims_arrivals")
    return feeds.monitor_arrivals(spark, feeds.feed_stream(spark, folder, "claims"), wh, checkpoint)


def dispensing_sla_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivery performance per method, computed on the dispensing stream."""
    wh, checkpoint = _stream_run(spark, "dispensing_sla")
    return feeds.dispensing_sla(spark, feeds.feed_stream(spark, folder, "dispensing_events"), wh, checkpoint)


def claims_stream_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far the lines of both feeds trail the newest one, per day of landing, to size watermarks."""
    wh, checkpoint = _stream_run(spark, "ingest_lag")
    landings = spark.read.parquet(f"{folder}/feed_landings.parquet")
    claims, events = (
        feeds.ingest_lag(feeds.feed_stream(spark, folder, t), landings, wh, f"{checkpoint}/{t}", f"{t}_lines").select(F.lit(t).alias("table_name"), "*")
        for t in ("claims", "dispensing_events")
    )
    return claims.union(events)


# ------------------------------------------------------------ added reports

def prescriber_npi_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs shared by several cleansed prescribers, listing who holds each."""
    return integrity.npi_conflicts(open_sources(spark, folder).clean("prescribers"))


def payer_denial_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly claims and denial rate per payer."""
    s = open_sources(spark, folder)
    return reports.payer_denial_trend(s.clean("claims"), s.clean("payers"))


def concurrent_therapies(spark: SparkSession, folder: str) -> DataFrame:
    """Patients supplied with two drugs of one therapy area at the same time."""
    s = open_sources(spark, folder)
    return reports.concurrent_therapies(s.clean("claims"), s.clean("drugs"))


def therapy_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Which drug of the same therapy area each drug's new patients left."""
    s = open_sources(spark, folder)
    return reports.therapy_switches(s.clean("claims"), s.clean("drugs"))


def paid_completion_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """What each service month will have cost once its late claims are in."""
    return reports.paid_completion_estimate(open_sources(spark, folder).staged("claims").where(F.col(cleanse.REJECT).isNull()))


def deidentified_claims(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Writes a copy of the claims for research to its own table.

    Give the same ``secret`` to each run whose patient codes must agree; without one, codes hold for this copy only.
    """
    wh = _warehouse(spark, "research")
    wh.write("deidentified_claims", sharing.deidentified_claims(_wide(open_sources(spark, folder)), secret or secrets.token_bytes(32)))
    return wh.read("deidentified_claims")
