"""Suites that produce many results from one consistent state.

``report_suite_run`` stores one snapshot of every cleansed table in a
warehouse, then runs the eleven warehouse reports over that snapshot (not over
the raw files, which could change between reports) and stores each result.
``dashboard_refresh`` builds the wide view once, stores it, and produces every
dashboard dataset for a selection from the stored view.

Storing the shared inputs first cuts their lineage, so each report plans a
short scan of a stored table rather than re-running cleansing and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..model import LOAD_ORDER
from ..sources.warehouse import Warehouse
from . import dashboard as dash
from . import reports

SUMMARY_SCHEMA = "name string, rows bigint, version string"

REPORTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "executive_summary": lambda t: reports.executive_summary(t["claims"]),
    "monthly_therapy_trend": lambda t: reports.monthly_therapy_trend(t["claims"], t["drugs"]),
    "top_drugs_by_paid": lambda t: reports.top_drugs_by_paid(t["claims"], t["drugs"]),
    "denial_reason_share": lambda t: reports.denial_reason_share(t["claims"], t["drugs"]),
    "payer_mix": lambda t: reports.payer_mix(t["claims"], t["payers"]),
    "dispensing_performance": lambda t: reports.dispensing_performance(t["dispensing_events"]),
    "refill_adherence": lambda t: reports.refill_adherence(
        reports.patient_refills(t["claims"], t["dispensing_events"], t["drugs"])
    ),
    "top_prescribers": lambda t: reports.top_prescribers(t["claims"], t["prescribers"]),
    "claims_by_state": lambda t: reports.claims_by_state(t["claims"], t["patients"]),
    "quarterly_trend": lambda t: reports.quarterly_trend(t["claims"]),
    "warehouse_quality_checks": lambda t: reports.warehouse_quality_checks(
        t["claims"], t["dispensing_events"], t["patients"]
    ),
}

DASHBOARD: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]] = {
    # (wide, sliced, enriched dispensing) -> dataset
    "kpi_cards": lambda w, s, d: dash.kpi_cards(s),
    "monthly_volume_by_status": lambda w, s, d: dash.monthly_volume_by_status(s),
    "monthly_paid_by_therapy": lambda w, s, d: dash.monthly_paid_by_therapy(s),
    "quarterly_billed_vs_paid": lambda w, s, d: dash.quarterly_billed_vs_paid(s),
    "top_brands_by_paid": lambda w, s, d: dash.top_brands_by_paid(s),
    "denial_rate_by_drug": lambda w, s, d: dash.denial_rate_by_drug(s),
    "denial_reason_breakdown": lambda w, s, d: dash.denial_reason_breakdown(s),
    "claims_by_therapy": lambda w, s, d: dash.claims_by_therapy(s),
    "paid_by_payer": lambda w, s, d: dash.paid_by_payer(s),
    "denial_rate_by_payer": lambda w, s, d: dash.denial_rate_by_payer(s),
    "insurance_mix": lambda w, s, d: dash.insurance_mix(s),
    "delivery_time_by_method": lambda w, s, d: dash.delivery_time_by_method(d),
    "delivery_method_mix": lambda w, s, d: dash.delivery_method_mix(d),
    "refill_histogram": lambda w, s, d: dash.refill_histogram(d),
    "dashboard_quality_checks": lambda w, s, d: dash.dashboard_quality_checks(w),
    "quality_score": lambda w, s, d: dash.quality_score(dash.dashboard_quality_checks(w)),
    "claims_sample": lambda w, s, d: dash.claims_sample(s),
}


def _store(wh: Warehouse, name: str, df: DataFrame) -> tuple[str, int, str]:
    version = wh.stage(name, df)
    rows = wh.read_version(name, version).count()
    return name, rows, version


def report_suite_run(spark: SparkSession, cleaned: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Snapshots the cleansed tables, runs the eleven reports on the snapshot, stores each result."""
    snapshot = [_store(wh, t, cleaned[t]) for t in LOAD_ORDER]
    wh.commit([(t, v, "snapshot", n) for t, n, v in snapshot], note="report snapshot")
    tables = {t: wh.read(t) for t in LOAD_ORDER}
    results = [_store(wh, f"report_{name}", build(tables)) for name, build in REPORTS.items()]
    wh.commit([(t, v, "snapshot", n) for t, n, v in results], note="report results")
    return spark.createDataFrame([(t.removeprefix("report_"), n, v) for t, n, v in results], SUMMARY_SCHEMA)


def dashboard_refresh(
    spark: SparkSession, cleaned: dict[str, DataFrame], wh: Warehouse, years=None, therapy_areas=None,
    payer_types=None, statuses=dash.DEFAULT_STATUSES,
) -> DataFrame:
    """Builds the wide view once and every dashboard dataset for one selection."""
    wide_df = dash.enriched_claims(
        cleaned["claims"], cleaned["drugs"], cleaned["patients"], cleaned["payers"], cleaned["prescribers"]
    )
    stored = [_store(wh, "wide", wide_df)]
    wh.commit([("wide", stored[0][2], "snapshot", stored[0][1])], note="wide view")
    wide = wh.read("wide")
    events = dash.enriched_dispensing(cleaned["dispensing_events"], wide)
    sliced = dash.slice_claims(wide, years, therapy_areas, payer_types, statuses)
    results = [_store(wh, f"dashboard_{name}", build(wide, sliced, events)) for name, build in DASHBOARD.items()]
    wh.commit([(t, v, "snapshot", n) for t, n, v in results], note="dashboard datasets")
    return spark.createDataFrame([(t.removeprefix("dashboard_"), n, v) for t, n, v in results], SUMMARY_SCHEMA)
