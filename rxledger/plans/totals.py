"""Stored summaries that answer the dashboard for any selection without reading claims again.

``selection_totals`` adds up claims and amounts, and ``patient_sketches``
sketches the distinct patients, of every combination of the values that can be
selected. Both tables grow with the number of combinations, not of claims.
``select`` picks the rows of a selection; the functions after it turn them into
the dashboard's cards and charts, as ``plans.dashboard`` does from claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import APPROVED, DENIED, share_pct, status_is
from . import dashboard

TOTAL_KEYS = ("month", "therapy_area", "payer_type", "payer_name", "claim_status")
SKETCH_KEYS = ("year", "therapy_area", "payer_type", "claim_status", "insurance_type")
#: 2^14 registers: a standard error below 1%.
SKETCH_BITS = 14


def _present(wide: DataFrame, *columns: str) -> DataFrame:
    return wide.dropna(subset=list(columns))


def selection_totals(wide: DataFrame) -> DataFrame:
    """Claims and amounts per month, therapy area, payer type, payer name and status. Rows that no selection can hold are left out."""
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")
    return _present(wide, "month", "therapy_area", "payer_type").groupBy(*TOTAL_KEYS).agg(
        F.count("*").alias("claims"), amount("billed_amount_usd").alias("billed"), amount("paid_amount_usd").alias("paid"))


def patient_sketches(wide: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct patients per year, therapy area, payer type, status and insurance type."""
    return _present(wide, "year", "therapy_area", "payer_type", "insurance_type", "patient_id").groupBy(*SKETCH_KEYS).agg(
        F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"))


def select(stored: DataFrame, **selection) -> DataFrame:
    """The rows of stored totals or sketches that match a selection, given as to ``dashboard.slice_claims``."""
    if "year" not in stored.columns:
        stored = stored.withColumn("year", F.year("month"))
    return dashboard.slice_claims(stored, **selection)


# --------------------------------------------------- answers from selected totals

def _sum(column: str, where: Column | None = None) -> Column:
    return F.coalesce(F.sum(F.col(column) if where is None else F.when(where, F.col(column))), F.lit(0))


def kpi_cards(totals: DataFrame) -> DataFrame:
    counted = totals.agg(
        _sum("claims").alias("total"), _sum("claims", status_is(APPROVED)).alias("approved"), _sum("claims", status_is(DENIED)).alias("denied"),
        _sum("billed").cast("decimal(20,2)").alias("total_billed"), _sum("paid").cast("decimal(20,2)").alias("total_paid"))
    rate = F.coalesce(share_pct("approved", "total"), F.lit(0.0)).alias("approval_rate")
    return counted.select("total", "approved", "denied", rate, "total_billed", "total_paid")


def monthly_volume_by_status(totals: DataFrame) -> DataFrame:
    return totals.groupBy("month", "claim_status").agg(F.sum("claims").alias("count")).orderBy("month", "claim_status")


def monthly_paid_by_therapy(totals: DataFrame) -> DataFrame:
    return totals.where(status_is(APPROVED)).groupBy("month", "therapy_area").agg(F.sum("paid").alias("paid_amount_usd")).orderBy("month", "therapy_area")


def quarterly_billed_vs_paid(totals: DataFrame) -> DataFrame:
    quarter = F.trunc("month", "quarter").alias("quarter")
    return totals.groupBy(quarter).agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid")).orderBy("quarter")


def claims_by_therapy(totals: DataFrame) -> DataFrame:
    counted = totals.groupBy("therapy_area").agg(F.sum("claims").alias("claims"))
    return dashboard.with_share(counted, "claims").orderBy(F.col("claims").desc(), "therapy_area")


def paid_by_payer(totals: DataFrame) -> DataFrame:
    paid = totals.where(status_is(APPROVED) & F.col("payer_name").isNotNull()).groupBy("payer_name", "payer_type").agg(F.sum("paid").alias("paid_amount_usd"))
    return paid.orderBy(F.desc("paid_amount_usd"), "payer_name", "payer_type")


def denial_rate_by_payer(totals: DataFrame) -> DataFrame:
    counted = totals.dropna(subset=["payer_name"]).groupBy("payer_name").agg(F.sum("claims").alias("volume"), _sum("claims", status_is(DENIED)).alias("denied"))
    return counted.select("payer_name", share_pct("denied", "volume").alias("denial_rate"), "volume").orderBy("payer_name")


# ------------------------------------------------- answers from selected sketches

def _estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double")


def insurance_mix(sketches: DataFrame) -> DataFrame:
    """Estimated distinct patients per insurance type."""
    return sketches.groupBy("insurance_type").agg(_estimate().alias("patients")).orderBy(F.desc("patients"), "insurance_type")


def patients_by_selection(sketches: DataFrame) -> DataFrame:
    """Estimated patients per insurance type for every choice of one value, or all (null), of each selectable column."""
    return sketches.cube(*SKETCH_KEYS).agg(_estimate().alias("patients_estimate")).where("insurance_type is not null")
