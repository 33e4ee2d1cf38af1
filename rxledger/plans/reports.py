"""Warehouse KPI reports over cleansed tables.

Every report is a function of cleansed DataFrames that returns one DataFrame.
Joins are inner equi-joins from the claims fact to a dimension; amounts are
exact decimal sums, and means and percentages are rounded half away from
zero to two places (``functions.measures``). Each aggregation runs partial
aggregates before its shuffle, so a hot drug, payer or prescriber key costs one
row per input split on the wire. Global windows only ever run over
already-aggregated rows (one per group), never over claim rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import (
    APPROVED, DENIED, PENDING, count_status, exact_mean, pct, status_is, when_status,
)


def executive_summary(claims: DataFrame) -> DataFrame:
    """One headline row over all claims; ratios are null when there are no claims."""
    agg = claims.agg(
        F.count("*").alias("total_claims"),
        count_status(APPROVED).alias("approved_claims"),
        count_status(DENIED).alias("denied_claims"),
        count_status(PENDING).alias("pending_claims"),
        F.sum("billed_amount_usd").alias("total_billed_usd"),
        F.sum("paid_amount_usd").alias("total_paid_usd"),
        exact_mean(when_status(APPROVED, "patient_copay_usd")).alias("avg_patient_copay_usd"),
    )
    return agg.select(
        "total_claims", "approved_claims", "denied_claims", "pending_claims",
        pct("approved_claims", "total_claims").alias("approval_rate_pct"),
        "total_billed_usd", "total_paid_usd", "avg_patient_copay_usd",
        pct("total_paid_usd", "total_billed_usd").alias("payment_ratio_pct"),
    )


def monthly_therapy_trend(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Volume and spend per service month and therapy area; the mean is of billed."""
    joined = claims.join(drugs.select("drug_id", "therapy_area"), "drug_id")
    return (
        joined.groupBy(F.trunc("service_date", "month").alias("month"), "therapy_area")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("billed_amount_usd").alias("total_billed"),
            F.sum("paid_amount_usd").alias("total_paid"),
            exact_mean("billed_amount_usd").alias("avg_claim_value"),
        )
        .orderBy(F.col("month").asc_nulls_last(), F.col("therapy_area").asc_nulls_last())
    )


def top_drugs_by_paid(claims: DataFrame, drugs: DataFrame, limit: int = 10) -> DataFrame:
    """The drugs with the highest total paid and their share of all paid, taken before the cut."""
    dims = drugs.select("drug_id", "brand_name", "generic_name", "therapy_area", "manufacturer")
    per_drug = (
        claims.join(dims, "drug_id")
        .groupBy("drug_id", "brand_name", "generic_name", "therapy_area", "manufacturer")
        .agg(
            F.count("*").alias("total_claims"),
            count_status(APPROVED).alias("approved_claims"),
            F.sum("paid_amount_usd").alias("total_paid_usd"),
            exact_mean(when_status(APPROVED, "paid_amount_usd")).alias("avg_paid_per_claim"),
        )
    )
    # One row per drug reaches this window, so the single partition it needs is small.
    everything = Window.partitionBy()
    ranked = per_drug.withColumn(
        "pct_of_total_spend", pct("total_paid_usd", F.sum("total_paid_usd").over(everything))
    )
    return (
        ranked.orderBy(F.col("total_paid_usd").desc_nulls_first(), F.col("drug_id").asc_nulls_last())
        .limit(limit)
        .select(
            "brand_name", "generic_name", "therapy_area", "manufacturer", "total_claims", "approved_claims",
            "total_paid_usd", "avg_paid_per_claim", "pct_of_total_spend",
        )
    )


def denial_reason_share(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Denied claims per brand and reason, as a share of that brand's denials."""
    per_reason = (
        claims.where(status_is(DENIED))
        .join(drugs.select("drug_id", "brand_name"), "drug_id")
        .groupBy("brand_name", "denial_reason")
        .agg(F.count("*").alias("denial_count"))
    )
    brand = Window.partitionBy("brand_name")
    return (
        per_reason.withColumn("pct_of_drug_denials", pct("denial_count", F.sum("denial_count").over(brand)))
        .orderBy(F.col("brand_name").asc_nulls_last(), F.col("denial_count").desc_nulls_first())
    )


def payer_mix(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Claims, billed, paid, mean approved copay and denial rate per payer."""
    return (
        claims.join(payers.select("payer_id", "payer_name", "payer_type"), "payer_id")
        .groupBy("payer_id", "payer_name", "payer_type")
        .agg(
            F.count("*").alias("total_claims"),
            F.sum("billed_amount_usd").alias("total_billed"),
            F.sum("paid_amount_usd").alias("total_paid"),
            exact_mean(when_status(APPROVED, "patient_copay_usd")).alias("avg_copay"),
            count_status(DENIED).alias("_denied"),
        )
        .withColumn("denial_rate_pct", pct("_denied", "total_claims"))
        .orderBy(F.col("total_paid").desc_nulls_first(), F.col("payer_id").asc_nulls_last())
        .select("payer_name", "payer_type", "total_claims", "total_billed", "total_paid", "avg_copay", "denial_rate_pct")
    )


def dispensing_performance(events: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivery method: counts, mean lags, exact median delivery days and late share.

    The exact median keeps a value-to-count map per group, which stays small
    because delivery days take few distinct values.
    """
    return (
        events.groupBy("delivery_method")
        .agg(
            F.count("*").alias("dispense_count"),
            exact_mean("days_to_ship").alias("avg_days_to_ship"),
            exact_mean("days_to_deliver").alias("avg_days_to_deliver"),
            F.round(F.percentile(F.col("days_to_deliver"), F.lit(0.5)).cast("decimal(20,6)"), 1).cast("double").alias("median_days_to_deliver"),
            F.count_if(F.col("days_to_deliver") > late_after_days).alias("late_deliveries"),
        )
        .withColumn("late_delivery_rate_pct", pct("late_deliveries", "dispense_count"))
        .orderBy(F.col("avg_days_to_deliver").asc_nulls_last(), F.col("delivery_method").asc_nulls_last())
    )


def patient_refills(claims: DataFrame, events: DataFrame, drugs: DataFrame) -> DataFrame:
    """Per patient and therapy area over approved dispensed claims; one joined row per event."""
    approved = claims.where(status_is(APPROVED)).select("claim_id", "patient_id", "drug_id", "service_date", "paid_amount_usd")
    joined = (
        approved.join(events.select("claim_id", "refill_number"), "claim_id")
        .join(drugs.select("drug_id", "therapy_area"), "drug_id")
    )
    return joined.groupBy("patient_id", "therapy_area").agg(
        F.count("*").alias("total_fills"),
        F.max("refill_number").alias("max_refill_num"),
        F.min("service_date").alias("first_fill_date"),
        F.max("service_date").alias("last_fill_date"),
        F.sum("paid_amount_usd").alias("total_paid"),
    )


def refill_adherence(refills: DataFrame, adherent_fills: int = 3) -> DataFrame:
    """Rolls patient refills up by therapy area; adherent means at least ``adherent_fills`` fills."""
    return (
        refills.groupBy("therapy_area")
        .agg(
            F.count("*").alias("patient_count"),
            exact_mean("total_fills").alias("avg_fills_per_patient"),
            exact_mean("max_refill_num").alias("avg_max_refill"),
            exact_mean("total_paid").alias("avg_total_paid_per_patient"),
            F.count_if(F.col("total_fills") >= adherent_fills).alias("adherent_patients"),
        )
        .withColumn("adherence_rate_pct", pct("adherent_patients", "patient_count"))
        .orderBy(F.col("adherence_rate_pct").desc_nulls_first(), F.col("therapy_area").asc_nulls_last())
    )


def _prescriber_measures(grouped) -> DataFrame:
    return grouped.agg(
        F.count("*").alias("total_claims"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.sum("paid_amount_usd").alias("total_paid_usd"),
        exact_mean(when_status(APPROVED, "paid_amount_usd")).alias("avg_claim_value"),
        count_status(DENIED).alias("_denied"),
    ).withColumn("denial_rate_pct", pct("_denied", "total_claims")).drop("_denied")


def top_prescribers(claims: DataFrame, prescribers: DataFrame, min_claims: int = 10, limit: int = 20) -> DataFrame:
    """Prescribers with at least ``min_claims`` claims, top ``limit`` by total paid."""
    joined = claims.join(prescribers.select("prescriber_id", "specialty", "state"), "prescriber_id")
    measured = _prescriber_measures(joined.groupBy("prescriber_id", "specialty", "state"))
    return (
        measured.where(F.col("total_claims") >= min_claims)
        .orderBy(F.col("total_paid_usd").desc_nulls_first(), F.col("prescriber_id").asc_nulls_last())
        .limit(limit)
    )


def claims_by_state(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Prescriber-style measures grouped by the patient's state."""
    joined = claims.join(patients.select("patient_id", "state"), "patient_id")
    return _prescriber_measures(joined.groupBy("state")).orderBy(
        F.col("total_claims").desc_nulls_first(), F.col("state").asc_nulls_last()
    )


def quarterly_trend(claims: DataFrame) -> DataFrame:
    """Per service year and quarter, with the change in paid from the previous quarter present."""
    per_quarter = claims.groupBy(
        F.year("service_date").alias("year"), F.quarter("service_date").alias("quarter")
    ).agg(
        F.count("*").alias("total_claims"),
        count_status(APPROVED).alias("approved_claims"),
        F.sum("billed_amount_usd").alias("total_billed"),
        F.sum("paid_amount_usd").alias("total_paid"),
    )
    # A handful of quarter rows: the ordered global window runs on aggregated rows only.
    in_order = Window.orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last())
    change = (F.col("total_paid") - F.lag("total_paid").over(in_order)).cast("decimal(20,2)")
    return per_quarter.withColumn("qoq_spend_change", change).orderBy(
        F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last()
    )


def warehouse_quality_checks(claims: DataFrame, events: DataFrame, patients: DataFrame) -> DataFrame:
    """Five warehouse data-quality counts, zeros included; one scan per table."""
    c = claims.agg(
        F.count_if(F.col("diagnosis_code").isNull()).alias("claims_missing_diagnosis"),
        F.count_if(F.col("paid_amount_usd") > F.col("billed_amount_usd")).alias("claims_paid_exceeds_billed"),
        F.count_if(status_is(APPROVED) & (F.col("paid_amount_usd") == 0)).alias("claims_approved_zero_paid"),
    )
    d = events.agg(F.count_if(F.col("delivery_date").isNull()).alias("dispensing_missing_delivery_date"))
    p = patients.agg(
        F.count_if(F.col("state").isNull() | (F.col("state") == "")).alias("patients_missing_state")
    )
    order = {
        "claims_missing_diagnosis": 0, "claims_paid_exceeds_billed": 1, "dispensing_missing_delivery_date": 2,
        "claims_approved_zero_paid": 3, "patients_missing_state": 4,
    }
    long = None
    for part in (c, d, p):
        rows = part.unpivot([], part.columns, "check_name", "issue_count")
        long = rows if long is None else long.unionByName(rows)
    rank = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    return long.orderBy(rank[F.col("check_name")]).select("check_name", "issue_count")


def payer_denial_trend(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Claims and denial rate per payer and service month, to see when a payer's denials rose."""
    return (
        claims.join(payers.select("payer_id", "payer_name"), "payer_id")
        .groupBy("payer_id", "payer_name", F.trunc("service_date", "month").alias("month"))
        .agg(F.count("*").alias("total_claims"), count_status(DENIED).alias("denied_claims"))
        .withColumn("denial_rate_pct", pct("denied_claims", "total_claims"))
        .orderBy(F.col("payer_id").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def claim_fulfilment_funnel(claims: DataFrame, drugs: DataFrame, events: DataFrame) -> DataFrame:
    """Per service month and therapy area: claims, and how many were approved, dispensed, shipped and delivered.

    Events are reduced to one row per claim first, so a claim counts once
    however many it has. Each column counts only claims of the one before.
    """
    shipped = F.col("ship_date").isNotNull()
    reached = events.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.count("*").alias("events"), F.max(shipped).alias("has_ship"),
        F.max(shipped & F.col("delivery_date").isNotNull()).alias("has_delivery"),
    )
    joined = claims.join(drugs.select("drug_id", "therapy_area"), "drug_id", "left").join(reached, "claim_id", "left")
    approved = status_is(APPROVED)
    return (
        joined.groupBy(F.trunc("service_date", "month").alias("month"), "therapy_area")
        .agg(
            F.count("*").alias("claims"),
            F.count_if(approved).alias("approved"),
            F.count_if(approved & (F.col("events") > 0)).alias("dispensed"),
            F.count_if(approved & F.col("has_ship")).alias("shipped"),
            F.count_if(approved & F.col("has_delivery")).alias("delivered"),
        )
        .orderBy(F.col("month").asc_nulls_last(), F.col("therapy_area").asc_nulls_last())
    )


def therapy_episodes(claims: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Each patient's spells on a drug: first and last supplied day, claims, and distinct days supplied.

    A spell ends when more than ``max_gap_days`` days in a row have no supply.
    Claims of the same day are combined first, so the window over a patient's
    drug holds at most one row per calendar day.
    """
    own = ["patient_id", "drug_id"]
    supplied = claims.where(status_is(APPROVED)).dropna(subset=[*own, "service_date"])
    days = supplied.groupBy(*own, "service_date").agg(F.count("*").alias("n"), F.max("days_supply").cast("int").alias("days"))
    days = days.withColumn("last_day", F.date_add("service_date", F.col("days") - 1))
    by_day = Window.partitionBy(*own).orderBy("service_date")
    days = days.withColumn("before", F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    begins = F.coalesce(F.datediff("service_date", "before") > max_gap_days + 1, F.lit(False))
    newly = F.datediff("last_day", F.greatest("before", F.date_sub("service_date", 1)))
    return (
        days.withColumn("episode", F.sum(begins.cast("int")).over(by_day))
        .groupBy(*own, "episode")
        .agg(
            F.min("service_date").alias("start_date"), F.max("last_day").alias("end_date"), F.sum("n").alias("claims"),
            F.sum(F.greatest(newly, F.lit(0))).alias("covered_days"),
        )
        .drop("episode")
    )


def enrolment_at_service(claims: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Every claim with the plan and state its patient had on the service date; null before the first enrolment.

    ``enrolments`` has one row per patient and ``enrollment_date``. Each holds
    until the patient's next, so a claim matches one at most, and a patient
    with very many claims is split like any skewed join key.
    """
    following = F.lead("enrollment_date").over(Window.partitionBy("patient_id").orderBy("enrollment_date"))
    periods = enrolments.select(F.col("patient_id").alias("enrolled"), "enrollment_date", "insurance_type", "state", following.alias("until"))
    held = (
        (F.col("patient_id") == F.col("enrolled")) & (F.col("service_date") >= F.col("enrollment_date"))
        & (F.col("until").isNull() | (F.col("service_date") < F.col("until")))
    )
    return claims.select("claim_id", "patient_id", "service_date").join(periods, held, "left").drop("enrolled", "until")


def concurrent_therapies(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Patients supplied with two drugs of one therapy area on the same days, one row per pair of drugs.

    Each drug's claims are merged into spells without a gap first. A patient
    then has a few rows per drug, and overlaps of two drugs' spells share no day.
    """
    areas = drugs.where(F.col("therapy_area").isNotNull()).select("drug_id", "therapy_area")
    spells = therapy_episodes(claims, max_gap_days=0).join(areas, "drug_id")
    side = lambda s: spells.select("patient_id", "therapy_area", *[F.col(c).alias(f"{c}_{s}") for c in ("drug_id", "start_date", "end_date")])
    both = side("a").join(side("b"), ["patient_id", "therapy_area"]).where(
        "drug_id_a < drug_id_b and start_date_a <= end_date_b and start_date_b <= end_date_a")
    first, last = F.greatest("start_date_a", "start_date_b"), F.least("end_date_a", "end_date_b")
    return both.groupBy("patient_id", F.col("drug_id_a").alias("drug_a"), F.col("drug_id_b").alias("drug_b"), "therapy_area").agg(
        F.min(first).alias("first_day"), F.max(last).alias("last_day"), F.sum(F.datediff(last, first) + 1).alias("overlap_days"))


def therapy_switches(claims: DataFrame, drugs: DataFrame, within_days: int = 60) -> DataFrame:
    """Where each drug's new patients come from: one row per drug and the drug of its therapy area they left.

    A patient is new to a drug with its first approved claim. They left the drug
    that they had last filled before that day and never filled again, the
    smaller id if there are two. ``from_drug_id`` is null if there is none, or if its
    supply had ended more than ``within_days`` days before. Claims are reduced to one row per
    patient and drug before the window.
    """
    areas = drugs.where(F.col("therapy_area").isNotNull()).select("drug_id", "therapy_area")
    supplied = claims.where(status_is(APPROVED)).dropna(subset=["patient_id", "service_date"])
    taken = supplied.groupBy("patient_id", "drug_id").agg(
        F.min("service_date").alias("first_fill"), F.max("service_date").alias("last_fill"),
        F.max(F.date_add("service_date", F.col("days_supply").cast("int") - 1)).alias("supplied_to"),
    ).join(areas, "drug_id")
    change = lambda day, stops: F.struct(F.col(day).alias("day"), F.lit(stops).alias("stops"))
    changes = taken.withColumn("change", F.explode(F.array(change("first_fill", False), change("last_fill", True))))
    # A stop on the day of a start comes after it, so it is no reason for the start.
    earlier = Window.partitionBy("patient_id", "therapy_area").orderBy("change", F.desc("drug_id")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.last(F.when(F.col("change.stops"), F.struct("drug_id", "supplied_to")), ignorenulls=True).over(earlier)
    starts = changes.withColumn("left", left).where(~F.col("change.stops"))
    recent = F.datediff("first_fill", "left.supplied_to") <= within_days
    sources = starts.groupBy("therapy_area", "drug_id", F.when(recent, F.col("left.drug_id")).alias("from_drug_id")).agg(F.count("*").alias("patients"))
    return sources.withColumn("pct_of_new_patients", pct("patients", F.sum("patients").over(Window.partitionBy("drug_id"))))


def paid_completion_estimate(claims: DataFrame, last_month: date = date(2024, 12, 1)) -> DataFrame:
    """Paid amount per service month so far, and what it will come to once its late claims are in.

    ``claims`` carry ``received_at``. How much earlier months grew from one month
    of delay to the next is applied to the months that have yet to grow (the
    chain-ladder method). After the first grouping there is one row per service
    month and delay.
    """
    number = lambda day: F.year(day) * 12 + F.month(day)
    last = last_month.year * 12 + last_month.month
    service, received = number("service_date"), number("received_at")
    cells = claims.where((service <= last) & (received <= last)).groupBy(
        F.trunc("service_date", "month").alias("month"), F.greatest(received - service, F.lit(0)).alias("delay")
    ).agg(F.sum(F.coalesce("paid_amount_usd", F.lit(0).cast("decimal(10,2)"))).alias("paid"))
    months = cells.select("month", (F.lit(last) - number("month")).alias("age")).distinct()
    by_delay = Window.partitionBy("month").orderBy("delay")
    grown = months.withColumn("delay", F.explode(F.sequence(F.lit(0), "age"))).join(cells, ["month", "delay"], "left").withColumn(
        "so_far", F.coalesce(F.sum("paid").over(by_delay), F.lit(0)).cast("decimal(20,2)")
    ).withColumn("next", F.lead("so_far").over(by_delay))
    total = lambda c: F.sum(c).cast("double")
    factors = grown.where("delay < age").groupBy(F.col("delay").alias("from_delay")).agg(
        F.when(total("so_far") == 0, 1.0).otherwise(total("next") / total("so_far")).alias("factor"))
    # One row for each month of delay reaches the window.
    growth = factors.select("from_delay", F.product("factor").over(Window.orderBy(F.desc("from_delay"))).alias("growth"))
    return grown.where("delay = age").join(growth, F.col("age") == F.col("from_delay"), "left").select(
        "month", F.col("so_far").alias("paid_so_far"), (F.col("so_far").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("expected_paid"),
    ).orderBy("month")
