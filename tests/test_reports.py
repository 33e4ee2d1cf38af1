"""Warehouse reports and dashboard datasets on hand-written cleansed rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from rxledger.plans import dashboard as dash
from rxledger.plans import reports

from .rows import claim, clean, money


def test_median_and_late_share(spark):
    events = clean(spark, "dispensing_events", [
        {"dispense_id": f"DSP{i}", "days_to_deliver": d} for i, d in enumerate([1, 2, 7, 8])
    ])
    row = reports.dispensing_performance(events).first()
    assert row.median_days_to_deliver == 4.5
    assert row.late_deliveries == 1
    assert row.late_delivery_rate_pct == 25.0
    assert row.avg_days_to_deliver == 4.5


def test_quarter_change_skips_missing_quarters(spark):
    claims = clean(spark, "claims", [
        claim(1, service_date=dt.date(2022, 11, 1), paid_amount_usd=money(100)),
        claim(2, service_date=dt.date(2023, 5, 1), paid_amount_usd=money(130)),
    ])
    rows = [(r.year, r.quarter, r.qoq_spend_change) for r in reports.quarterly_trend(claims).collect()]
    assert rows == [(2022, 4, None), (2023, 2, money(30))]


def test_refills_count_events_and_repeat_paid(spark):
    claims = clean(spark, "claims", [claim(1, paid_amount_usd=money(100))])
    events = clean(spark, "dispensing_events", [
        {"dispense_id": f"DSP{i}", "claim_id": "CLM000000001", "refill_number": i} for i in range(3)
    ])
    drugs = clean(spark, "drugs", [{}])
    refills = reports.patient_refills(claims, events, drugs)
    row = refills.first()
    assert (row.total_fills, row.max_refill_num, row.total_paid) == (3, 2, money(300))
    adherence = reports.refill_adherence(refills).first()
    assert (adherence.adherent_patients, adherence.adherence_rate_pct) == (1, 100.0)


def test_percentages_round_half_away_from_zero_on_exact_values(spark):
    rows = [claim(i, claim_status="Denied" if i < 23 else "Approved") for i in range(160)]
    payers = clean(spark, "payers", [{}])
    row = reports.payer_mix(clean(spark, "claims", rows), payers).first()
    assert row.denial_rate_pct == 14.38


def test_exact_mean_is_not_pre_rounded(spark):
    # 0.01 + 0.00 + 0.00 + ... : a mean of 0.005 exactly must round up to 0.01.
    rows = [claim(1, patient_copay_usd=money("0.01")), claim(2, patient_copay_usd=money("0.00"))]
    row = reports.executive_summary(clean(spark, "claims", rows)).first()
    assert row.avg_patient_copay_usd == 0.01


def test_no_claims_gives_zero_counts_and_null_ratios(spark):
    empty = clean(spark, "claims", []).limit(0)
    row = reports.executive_summary(empty).first()
    assert (row.total_claims, row.approved_claims, row.total_billed_usd, row.approval_rate_pct, row.payment_ratio_pct) == (
        0, 0, None, None, None
    )
    cards = dash.kpi_cards(empty.withColumn("x", empty.claim_id)).first()
    assert (cards.total, cards.approval_rate, float(cards.total_billed)) == (0, 0.0, 0.0)


def test_top_drugs_tie_keeps_lower_drug_id(spark):
    drugs = clean(spark, "drugs", [{"drug_id": f"DRG{i:04d}", "brand_name": f"B{i}"} for i in range(11)])
    claims = clean(spark, "claims", [claim(i, drug_id=f"DRG{i:04d}", paid_amount_usd=money(100 - min(i, 9))) for i in range(11)])
    top = reports.top_drugs_by_paid(claims, drugs).collect()
    assert len(top) == 10
    assert [r.brand_name for r in top][-1] == "B9"
    assert sum(r.pct_of_total_spend for r in top) < 100.0


def test_prescriber_minimum_claims(spark):
    prescribers = clean(spark, "prescribers", [{"prescriber_id": "PRX9"}, {"prescriber_id": "PRX10"}])
    rows = [claim(i, prescriber_id="PRX9") for i in range(9)] + [claim(100 + i, prescriber_id="PRX10") for i in range(10)]
    top = reports.top_prescribers(clean(spark, "claims", rows), prescribers).collect()
    assert [r.prescriber_id for r in top] == ["PRX10"]


def _wide(spark, claims, drugs=None, patients=None, payers=None, prescribers=None):
    return dash.enriched_claims(
        claims,
        drugs if drugs is not None else clean(spark, "drugs", [{}]),
        patients if patients is not None else clean(spark, "patients", [{}]),
        payers if payers is not None else clean(spark, "payers", [{}]),
        prescribers if prescribers is not None else clean(spark, "prescribers", [{}]),
    )


def test_null_reason_group_in_report_but_not_in_chart(spark):
    claims = clean(spark, "claims", [claim(1, claim_status="Denied", denial_reason=None), claim(2, claim_status="Denied", denial_reason="Step therapy")])
    share = reports.denial_reason_share(claims, clean(spark, "drugs", [{}])).collect()
    assert sorted((r.denial_reason or "", r.denial_count) for r in share) == [("", 1), ("Step therapy", 1)]
    breakdown = dash.denial_reason_breakdown(dash.slice_claims(_wide(spark, claims))).collect()
    assert [(r.reason, r["count"], r.share_pct) for r in breakdown] == [("Step therapy", 1, 100.0)]


def test_default_slice_drops_reversed_and_unknown_drug(spark):
    claims = clean(spark, "claims", [claim(1), claim(2, claim_status="Reversed"), claim(3, drug_id="DRG9999")])
    wide = _wide(spark, claims)
    assert wide.count() == 3
    assert [r.claim_id for r in dash.slice_claims(wide).collect()] == ["CLM000000001"]
    assert dash.slice_claims(wide, years=[]).count() == 0
    assert dash.slice_claims(wide, statuses=["Reversed"], therapy_areas=["Oncology"]).count() == 1


def test_missing_state_counts_patients_in_one_suite_and_claim_rows_in_the_other(spark):
    patients = clean(spark, "patients", [{"state": None}])
    claims = clean(spark, "claims", [claim(i) for i in range(3)])
    events = clean(spark, "dispensing_events", [{}])
    warehouse = dict(tuple(r) for r in reports.warehouse_quality_checks(claims, events, patients).collect())
    assert warehouse["patients_missing_state"] == 1
    checks = {r.check: (r.issues_found, r.status) for r in dash.dashboard_quality_checks(_wide(spark, claims, patients=patients)).collect()}
    assert checks["Patients with missing state"] == (3, "Review")
    assert checks["Claims with missing diagnosis code"] == (0, "Pass")


def test_refill_histogram_bins(spark):
    events = clean(spark, "dispensing_events", [{"dispense_id": f"D{i}", "refill_number": i} for i in range(25)])
    bins = [(r.bin_start, r.bin_end, r["count"]) for r in dash.refill_histogram(events).collect()]
    assert bins[0] == (0, 2, 3) and bins[-1] == (24, 26, 1) and len(bins) == 9
    small = clean(spark, "dispensing_events", [{"dispense_id": f"D{i}", "refill_number": i % 6} for i in range(12)])
    assert [(r.bin_start, r.bin_end) for r in dash.refill_histogram(small).collect()] == [(i, i) for i in range(6)]


def test_quality_score_needs_more_than_eighty(spark):
    checks = spark.createDataFrame([(f"c{i}", 0 if i < 4 else 2, "x") for i in range(5)], "check string, issues_found long, status string")
    row = dash.quality_score(checks).first()
    assert (row.passed, row.total_checks, row.score, row.healthy) == (4, 5, 80.0, False)


def test_enriched_dispensing_never_multiplies_events(spark):
    claims = clean(spark, "claims", [claim(1), claim(1)])
    events = clean(spark, "dispensing_events", [{"dispense_id": "D1", "claim_id": "CLM000000001"}, {"dispense_id": "D2", "claim_id": "CLM404"}])
    wide = _wide(spark, claims)
    assert wide.count() == 2
    out = sorted((r.dispense_id, r.brand_name) for r in dash.enriched_dispensing(events, wide).collect())
    assert out == [("D1", "Brandone"), ("D2", None)]


def test_a_dimension_key_given_twice_never_multiplies_claims(spark):
    drugs = clean(spark, "drugs", [{"drug_id": "DRG0001"}, {"drug_id": "DRG0001"}])
    wide = _wide(spark, clean(spark, "claims", [claim(1), claim(2)]), drugs=drugs)
    assert sorted((r.claim_id, r.brand_name) for r in wide.collect()) == [("CLM000000001", "Brandone"), ("CLM000000002", "Brandone")]


def test_claims_sample_is_first_fifty_by_id(spark):
    claims = clean(spark, "claims", [claim(i) for i in range(60, 0, -1)])
    sample = dash.claims_sample(dash.slice_claims(_wide(spark, claims))).collect()
    assert [r.claim_id for r in sample] == [f"CLM{i:09d}" for i in range(1, 51)]


def test_funnel_counts_a_claim_once(spark):
    claims = clean(spark, "claims", [claim(1), claim(2), claim(3), claim(4, claim_status="Denied"), claim(5, drug_id="DRG9999")])
    event = lambda i, n, **dates: {"dispense_id": f"DSP{i}", "claim_id": f"CLM{n:09d}", **dates}
    events = clean(spark, "dispensing_events", [
        event(1, 1), event(2, 1), event(3, 2, delivery_date=None), event(4, 3, ship_date=None), event(5, 4), event(6, 99),
    ])
    rows = reports.claim_fulfilment_funnel(claims, clean(spark, "drugs", [{}]), events).collect()
    assert [tuple(r)[1:] for r in rows] == [("Oncology", 4, 3, 3, 2, 1), (None, 1, 1, 0, 0, 0)]


def test_episodes_join_overlaps_and_split_at_long_gaps(spark):
    day = dt.date(2023, 1, 1)
    starts = [0, 0, 20, 80, 141]
    claims = clean(spark, "claims", [claim(i, service_date=day + dt.timedelta(s), days_supply=30) for i, s in enumerate(starts)])
    rows = reports.therapy_episodes(claims).orderBy("start_date").collect()
    found = [((r.start_date - day).days, (r.end_date - day).days, r.claims, r.covered_days) for r in rows]
    assert found == [(0, 109, 4, 80), (141, 170, 1, 30)]


def test_new_patients_come_from_the_drug_they_left_last(spark):
    day = dt.date(2023, 1, 1)
    fills = {
        "switches": [("A", 0), ("A", 30), ("B", 60)],
        "adds": [("A", 0), ("B", 30), ("A", 40)],
        "pauses": [("A", 0), ("B", 90)],
        "same day": [("A", 0), ("C", 0), ("B", 20)],
        "starts both": [("A", 0), ("B", 0)],
        "other area": [("O", 0), ("B", 5)],
        None: [("A", 0), ("B", 30)],
    }
    rows = [(patient, drug, n) for patient, own in fills.items() for drug, n in own]
    claims = clean(spark, "claims", [
        claim(k, patient_id=patient, drug_id=drug, service_date=day + dt.timedelta(n), days_supply=30) for k, (patient, drug, n) in enumerate(rows)])
    drugs = clean(spark, "drugs", [{"drug_id": "A"}, {"drug_id": "B"}, {"drug_id": "C"}, {"drug_id": "O", "therapy_area": "Other"}])
    found = {(r.drug_id, r.from_drug_id): (r.patients, r.pct_of_new_patients) for r in reports.therapy_switches(claims, drugs).collect()}
    # The pause of 61 days after the last supplied day is too long.
    assert found == {("A", None): (5, 100.0), ("C", None): (1, 100.0), ("O", None): (1, 100.0), ("B", "A"): (2, 33.33), ("B", None): (4, 66.67)}
