"""Approximate sketches against exact answers, risk models, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from rxledger import jobs
from rxledger.catalog import Sources
from rxledger.operators import approx
from rxledger.plans import risk

from .rows import claim, clean


def test_distinct_patient_estimates_within_five_percent(spark, mid_dir):
    s = Sources(spark, mid_dir)
    est = approx.approx_distinct_patients_by_month(s.clean("claims"), s.clean("drugs"))
    joined = s.clean("claims").join(s.clean("drugs").select("drug_id", "therapy_area"), "drug_id")
    exact = joined.groupBy(F.trunc("service_date", "month").alias("month"), "therapy_area").agg(F.count_distinct("patient_id").alias("n"))
    both = est.join(exact, ["month", "therapy_area"], "full_outer").collect()
    assert all(r.n is not None and r.patients_estimate is not None for r in both)
    assert all(abs(r.patients_estimate - r.n) <= 0.05 * r.n for r in both)


def test_delivery_quantiles_within_rank_error(spark, mid_dir):
    events = Sources(spark, mid_dir).clean("dispensing_events")
    est = {r.delivery_method: r for r in approx.approx_delivery_quantiles(events).collect()}
    values: dict = {}
    for r in events.select("delivery_method", "days_to_deliver").collect():
        values.setdefault(r.delivery_method, []).append(r.days_to_deliver)
    for method, vals in values.items():
        vals = [v for v in vals if v is not None]
        row = est[method]
        assert row.events == len(values[method])
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            at_most = sum(x <= v for x in vals) / len(vals)
            below = sum(x < v for x in vals) / len(vals)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_heavy_hitter_drugs(spark, mid_dir):
    claims = Sources(spark, mid_dir).clean("claims")
    n = claims.count()
    counts = {r.drug_id: r["count"] for r in claims.groupBy("drug_id").count().collect()}
    got = {r.drug_id: r.claims_estimate for r in approx.approx_top_drugs(claims).collect()}
    assert all(abs(got[d] - counts[d]) <= 0.001 * n for d in got)
    assert all(d in got for d, c in counts.items() if c >= 0.011 * n)
    assert all(counts[d] >= 0.009 * n for d in got)


def test_denial_scores_are_calibrated_per_drug_and_payer(spark, mid_dir):
    scores = jobs.denial_risk_scores(spark, mid_dir)
    claims = Sources(spark, mid_dir).clean("claims")
    train = claims.where(F.col("claim_status").isin("Approved", "Denied")).join(scores, "claim_id")
    assert scores.where((F.col("denial_probability") < 0) | (F.col("denial_probability") > 1)).count() == 0
    for key in ("drug_id", "payer_id"):
        groups = train.groupBy(key).agg(
            F.count("*").alias("n"), F.avg("denial_probability").alias("p"),
            F.avg((F.col("claim_status") == "Denied").cast("double")).alias("share"),
        ).where("n >= 500").collect()
        assert groups, key
        assert all(abs(g.p - g.share) <= 0.03 for g in groups)


def test_late_delivery_model_beats_the_base_rate_on_held_out_events(spark, mid_dir):
    s = Sources(spark, mid_dir)
    feats = risk.late_delivery_features(s.clean("dispensing_events"), s.clean("claims"), s.clean("drugs"))
    labelled = feats.where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = risk.fit_late_delivery(train)
    scored = model.transform(test).select("label", F.col("probability"))
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc > 0.55


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PLAN_JOBS = [
    "clean_claims", "executive_summary", "monthly_therapy_trend", "top_drugs_by_paid", "denial_reason_share",
    "payer_mix", "dispensing_performance", "refill_adherence", "top_prescribers", "claims_by_state",
    "quarterly_trend", "warehouse_quality_checks", "enriched_claims", "kpi_cards", "insurance_mix",
    "enriched_dispensing", "refill_histogram", "dashboard_quality_checks", "quality_checks_by_month",
    "late_claims_report", "claim_resubmissions", "denial_rate_by_payer_and_drug", "fulfilment_lags",
    "approx_distinct_patients_by_month", "approx_delivery_quantiles", "approx_top_drugs",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_keep_first_limits_before_the_shuffle_and_prunes_columns(spark, small_dir):
    plan = _plan(jobs.executive_summary(spark, small_dir))
    assert "WindowGroupLimit" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "diagnosis_code" not in scan and "patient_id" not in scan


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.payer_mix(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.payer_mix(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_skewed_key_is_reduced_before_the_shuffle(spark):
    # A third of all rows share one made-up drug id; the per-drug aggregate must still be exact.
    rows = [claim(i, drug_id="DRGHOT" if i % 3 == 0 else f"DRG{i % 50:04d}") for i in range(3000)]
    claims = clean(spark, "claims", rows).repartition(8)
    counts = {r.drug_id: r["count"] for r in claims.groupBy("drug_id").count().collect()}
    got = {r.drug_id: r.claims_estimate for r in approx.approx_top_drugs(claims).collect()}
    assert got["DRGHOT"] == counts["DRGHOT"] == 1000


def test_suite_runs_store_the_same_results_as_single_jobs(spark, small_dir):
    summary = {r.name: r for r in jobs.report_suite_run(spark, small_dir).collect()}
    assert len(summary) == 11
    for name in ("executive_summary", "payer_mix", "quarterly_trend"):
        direct = getattr(jobs, name)(spark, small_dir)
        assert summary[name].rows == direct.count()
    dash = {r.name: r.rows for r in jobs.dashboard_refresh(spark, small_dir).collect()}
    assert dash["kpi_cards"] == 1 and dash["dashboard_quality_checks"] == 5
    assert dash["claims_by_therapy"] == jobs.claims_by_therapy(spark, small_dir).count()
