"""Datasets behind the claims dashboard.

``enriched_claims`` builds the wide view once (claims left-joined to the four
dimensions, plus calendar columns); ``slice_claims`` applies the four
multi-select filters; every chart dataset is then a small aggregation of the
slice. Grouped charts drop rows whose grouping key is null, as the charts do.

Dimension joins are left equi-joins on exact text. The drug and payer tables
are small reference lists; patients and prescribers grow with the feed, so no
side is forced to broadcast: adaptive execution measures each dimension after
its deduplication shuffle and broadcasts it only when it is under the
broadcast threshold, falling back to a sort-merge join (with skew splitting
of hot claim keys) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import APPROVED, DENIED, share_pct, status_is
from ..model import CLAIM_COLUMNS

DEFAULT_STATUSES = ("Approved", "Denied", "Pending")

WIDE_COLUMNS = (
    *[c for c, _ in CLAIM_COLUMNS],
    "brand_name", "generic_name", "therapy_area", "manufacturer", "avg_monthly_cost_usd", "formulary_tier",
    "requires_prior_auth", "is_cold_chain",
    "gender", "age", "state", "insurance_type", "enrollment_date", "is_active",
    "payer_name", "payer_type",
    "npi", "specialty", "state_pr", "is_active_pr",
    "month", "quarter", "year",
)

QUALITY_CHECKS = (
    ("Claims with missing diagnosis code", lambda: F.col("diagnosis_code").isNull()),
    ("Approved claims with $0 paid", lambda: status_is(APPROVED) & (F.col("paid_amount_usd") == 0)),
    ("Paid amount exceeds billed", lambda: F.col("paid_amount_usd") > F.col("billed_amount_usd")),
    ("Missing denial reason on denials", lambda: status_is(DENIED) & F.col("denial_reason").isNull()),
    ("Patients with missing state", lambda: F.col("state").isNull()),
)


def calendar_columns(df: DataFrame, date_col: str = "service_date") -> DataFrame:
    """Adds month start, quarter start (both dates) and year of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({"month": F.trunc(d, "month"), "quarter": F.trunc(d, "quarter"), "year": F.year(d)})


def enriched_claims(
    claims: DataFrame, drugs: DataFrame, patients: DataFrame, payers: DataFrame, prescribers: DataFrame
) -> DataFrame:
    """The wide view: each claim with its dimension attributes and calendar columns.

    A claim with an unknown (or null) key keeps null attributes. Cleansed
    dimensions hold each key once; saying so lets Spark leave out the join of
    a dimension that a report does not read.
    """
    drugs, patients, payers, prescribers = (
        d.dropDuplicates([k]) for d, k in ((drugs, "drug_id"), (patients, "patient_id"), (payers, "payer_id"), (prescribers, "prescriber_id"))
    )
    drug_dim = drugs.select(
        "drug_id", "brand_name", "generic_name", "therapy_area", "manufacturer", "avg_monthly_cost_usd",
        "formulary_tier", "requires_prior_auth", "is_cold_chain",
    )
    patient_dim = patients.select("patient_id", "gender", "age", "state", "insurance_type", "enrollment_date", "is_active")
    payer_dim = payers.select("payer_id", "payer_name", "payer_type")
    prescriber_dim = prescribers.select(
        "prescriber_id", "npi", "specialty", F.col("state").alias("state_pr"), F.col("is_active").alias("is_active_pr")
    )
    wide = (
        claims.join(drug_dim, "drug_id", "left")
        .join(patient_dim, "patient_id", "left")
        .join(payer_dim, "payer_id", "left")
        .join(prescriber_dim, "prescriber_id", "left")
    )
    return calendar_columns(wide).select(*WIDE_COLUMNS)


def filter_options(wide: DataFrame) -> DataFrame:
    """Selectable values per dimension, as text, ordered by dimension then value.

    One pass over the wide view: the three columns are unpivoted to
    (dimension, value) rows and deduplicated with a partial aggregation.
    """
    picked = wide.select(F.col("year").cast("string").alias("year"), "therapy_area", "payer_type")
    present = (
        picked.unpivot([], ["year", "therapy_area", "payer_type"], "dimension", "value")
        .where(F.col("value").isNotNull()).distinct()
    )
    statuses = wide.sparkSession.createDataFrame(
        [("claim_status", s) for s in DEFAULT_STATUSES], "dimension string, value string"
    )
    return present.unionByName(statuses).orderBy("dimension", "value")


def slice_claims(
    wide: DataFrame,
    years: Sequence[int] | None = None,
    therapy_areas: Sequence[str] | None = None,
    payer_types: Sequence[str] | None = None,
    statuses: Sequence[str] | None = DEFAULT_STATUSES,
) -> DataFrame:
    """Rows whose year, area, payer type and status are each selected.

    ``None`` selects every non-null value (for statuses, the default list);
    an empty list selects nothing; a null value is never selected.
    """

    def selected(c: str, values) -> F.Column:
        if values is None:
            return F.col(c).isNotNull()
        if len(values) == 0:
            return F.lit(False)
        return F.coalesce(F.col(c).isin(*values), F.lit(False))

    cond = (
        selected("year", years) & selected("therapy_area", therapy_areas) & selected("payer_type", payer_types)
        & selected("claim_status", statuses if statuses is not None else DEFAULT_STATUSES)
    )
    return wide.where(cond)


def kpi_cards(sliced: DataFrame) -> DataFrame:
    """Headline numbers of a slice; zeros when the slice is empty."""
    agg = sliced.agg(
        F.count("*").alias("total"),
        F.count_if(status_is(APPROVED)).alias("approved"),
        F.count_if(status_is(DENIED)).alias("denied"),
        F.sum("billed_amount_usd").alias("_billed"),
        F.sum("paid_amount_usd").alias("_paid"),
    )
    return agg.select(
        "total", "approved", "denied",
        F.coalesce(share_pct("approved", "total"), F.lit(0.0)).alias("approval_rate"),
        F.coalesce("_billed", F.lit(0).cast("decimal(20,2)")).alias("total_billed"),
        F.coalesce("_paid", F.lit(0).cast("decimal(20,2)")).alias("total_paid"),
    )


def monthly_volume_by_status(sliced: DataFrame) -> DataFrame:
    return (
        sliced.where(F.col("month").isNotNull() & F.col("claim_status").isNotNull())
        .groupBy("month", "claim_status").agg(F.count("*").alias("count"))
        .orderBy("month", "claim_status")
    )


def monthly_paid_by_therapy(sliced: DataFrame) -> DataFrame:
    return (
        sliced.where(status_is(APPROVED) & F.col("month").isNotNull() & F.col("therapy_area").isNotNull())
        .groupBy("month", "therapy_area").agg(F.sum("paid_amount_usd").alias("paid_amount_usd"))
        .orderBy("month", "therapy_area")
    )


def quarterly_billed_vs_paid(sliced: DataFrame) -> DataFrame:
    return (
        sliced.where(F.col("quarter").isNotNull())
        .groupBy("quarter")
        .agg(F.sum("billed_amount_usd").alias("billed"), F.sum("paid_amount_usd").alias("paid"))
        .orderBy("quarter")
    )


def top_brands_by_paid(sliced: DataFrame, limit: int = 10) -> DataFrame:
    """Top (brand, area) pairs by approved paid; differs from the drug report in grain and filter."""
    return (
        sliced.where(status_is(APPROVED) & F.col("brand_name").isNotNull() & F.col("therapy_area").isNotNull())
        .groupBy("brand_name", "therapy_area").agg(F.sum("paid_amount_usd").alias("paid_amount_usd"))
        .orderBy(F.col("paid_amount_usd").desc_nulls_last(), "brand_name", "therapy_area")
        .limit(limit)
    )


def _rate_by(sliced: DataFrame, key: str, volume: str) -> DataFrame:
    return (
        sliced.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(volume), F.count_if(status_is(DENIED)).alias("_denied"))
        .withColumn("denial_rate", share_pct("_denied", volume))
    )


def denial_rate_by_drug(sliced: DataFrame, limit: int = 10) -> DataFrame:
    return (
        _rate_by(sliced, "brand_name", "total_claims")
        .orderBy(F.col("denial_rate").desc_nulls_last(), "brand_name")
        .limit(limit)
        .select("brand_name", "denial_rate", "total_claims")
    )


def with_share(counted: DataFrame, count_col: str) -> DataFrame:
    # One row per group reaches the window, so its single partition stays small.
    total = F.sum(count_col).over(Window.partitionBy())
    return counted.withColumn("share_pct", share_pct(count_col, total))


def denial_reason_breakdown(sliced: DataFrame) -> DataFrame:
    counted = (
        sliced.where(status_is(DENIED) & F.col("denial_reason").isNotNull())
        .groupBy(F.col("denial_reason").alias("reason")).agg(F.count("*").alias("count"))
    )
    return with_share(counted, "count").orderBy(F.col("count").desc(), "reason")


def claims_by_therapy(sliced: DataFrame) -> DataFrame:
    counted = sliced.where(F.col("therapy_area").isNotNull()).groupBy("therapy_area").agg(F.count("*").alias("claims"))
    return with_share(counted, "claims").orderBy(F.col("claims").desc(), "therapy_area")


def paid_by_payer(sliced: DataFrame) -> DataFrame:
    return (
        sliced.where(status_is(APPROVED) & F.col("payer_name").isNotNull() & F.col("payer_type").isNotNull())
        .groupBy("payer_name", "payer_type").agg(F.sum("paid_amount_usd").alias("paid_amount_usd"))
        .orderBy(F.col("paid_amount_usd").desc_nulls_last(), "payer_name", "payer_type")
    )


def denial_rate_by_payer(sliced: DataFrame) -> DataFrame:
    return _rate_by(sliced, "payer_name", "volume").select("payer_name", "denial_rate", "volume").orderBy("payer_name")


def insurance_mix(sliced: DataFrame) -> DataFrame:
    return (
        sliced.where(F.col("insurance_type").isNotNull())
        .groupBy("insurance_type").agg(F.count_distinct("patient_id").alias("patients"))
        .orderBy(F.col("patients").desc(), "insurance_type")
    )


def enriched_dispensing(events: DataFrame, wide: DataFrame) -> DataFrame:
    """Every event with its claim's therapy area and brand from the unsliced wide view.

    One row of labels per claim is joined, so events never repeat, and charts
    that read no label do not read the claims.
    """
    labels = wide.select("claim_id", "therapy_area", "brand_name").dropDuplicates(["claim_id"])
    return events.join(labels, "claim_id", "left").select(*events.columns, "therapy_area", "brand_name")


def delivery_time_by_method(dispensing: DataFrame) -> DataFrame:
    return (
        dispensing.where(F.col("delivery_method").isNotNull())
        .groupBy("delivery_method")
        .agg(
            F.avg("days_to_ship").alias("avg_ship"),
            F.avg("days_to_deliver").alias("avg_deliver"),
            F.count("dispense_id").alias("count"),
        )
        .orderBy("delivery_method")
    )


def delivery_method_mix(dispensing: DataFrame) -> DataFrame:
    counted = (
        dispensing.where(F.col("delivery_method").isNotNull())
        .groupBy(F.col("delivery_method").alias("method")).agg(F.count("*").alias("count"))
    )
    return with_share(counted, "count").orderBy(F.col("count").desc(), "method")


def refill_histogram(dispensing: DataFrame, max_bins: int = 10) -> DataFrame:
    """Equal-width integer bins of refill numbers from the smallest value; non-empty bins only.

    Events are first counted per refill number (a partial aggregation); the
    bounds are then a window over those per-value rows, of which there are at
    most as many as distinct small integers, so its single partition stays small.
    """
    values = dispensing.where(F.col("refill_number").isNotNull()).select(F.col("refill_number").cast("int").alias("v"))
    per_value = values.groupBy("v").agg(F.count("*").alias("n"))
    everything = Window.partitionBy()
    bounded = per_value.withColumns({"lo": F.min("v").over(everything), "hi": F.max("v").over(everything)})
    width = F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(max_bins)).cast("int")
    start = (F.col("lo") + F.floor((F.col("v") - F.col("lo")) / width) * width).cast("int")
    return (
        bounded.groupBy(start.alias("bin_start"), width.alias("_width"))
        .agg(F.sum("n").alias("count"))
        .select("bin_start", (F.col("bin_start") + F.col("_width") - 1).cast("int").alias("bin_end"), "count")
        .orderBy("bin_start")
    )


def dashboard_quality_checks(wide: DataFrame) -> DataFrame:
    """The five dashboard checks over the unsliced view, each Pass (0 rows) or Review."""
    counts = wide.agg(*[F.count_if(cond()).alias(f"c{i}") for i, (_, cond) in enumerate(QUALITY_CHECKS)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("issues_found"), F.lit(i).alias("_pos"))
        for i, (name, _) in enumerate(QUALITY_CHECKS)
    ]))
    return (
        counts.select(stack)
        .withColumn("status", F.when(F.col("issues_found") == 0, "Pass").otherwise("Review"))
        .orderBy("_pos").select("check", "issues_found", "status")
    )


def quality_score(checks: DataFrame, healthy_above: float = 80.0) -> DataFrame:
    """Share of passing checks; healthy only when the score is above ``healthy_above``."""
    return checks.agg(
        F.count_if(F.col("issues_found") == 0).alias("passed"), F.count("*").alias("total_checks")
    ).select(
        "passed", "total_checks",
        F.coalesce(share_pct("passed", "total_checks"), F.lit(0.0)).alias("score"),
    ).withColumn("healthy", F.col("score") > F.lit(healthy_above))


def claims_sample(sliced: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` rows of a slice by claim id (a top-k, not a scan of all rows)."""
    return (
        sliced.select(
            "claim_id", "patient_id", "brand_name", "claim_status", "billed_amount_usd", "paid_amount_usd",
            "service_date", "payer_name",
        )
        .orderBy(F.col("claim_id").asc_nulls_last())
        .limit(limit)
    )


def quality_checks_by_month(wide: DataFrame) -> DataFrame:
    """The five dashboard checks per service month, zeros included."""
    counts = wide.where(F.col("month").isNotNull()).groupBy("month").agg(
        *[F.count_if(cond()).alias(f"c{i}") for i, (_, cond) in enumerate(QUALITY_CHECKS)]
    )
    stack = F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("issues_found"))
        for i, (name, _) in enumerate(QUALITY_CHECKS)
    ]))
    return counts.select("month", stack).orderBy("month", "check")
