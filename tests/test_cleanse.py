"""Cleansing rules on hand-written raw rows (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxledger.operators import cleanse
from rxledger.sources.raw import typed_claims

from .rows import raw, raw_text


def _clean(spark, table, rows):
    return cleanse.clean(raw(spark, table, rows), table)


def test_first_row_in_file_order_wins_before_validation(spark):
    df = raw(spark, "claims", [
        {"claim_status": "Bogus", "line_no": 1},
        {"claim_status": "Approved", "line_no": 2},
    ])
    staged = cleanse.stage(df, "claims")
    assert cleanse.kept(staged, "claims").count() == 0
    assert [tuple(r) for r in cleanse.issue_counts(staged).collect()] == [("claims: invalid status", 1)]


def test_file_order_is_file_then_line(spark):
    df = raw(spark, "payers", [
        {"payer_name": "later file", "source_file": "b.csv", "line_no": 1},
        {"payer_name": "earlier file", "source_file": "a.csv", "line_no": 9},
    ])
    assert [r.payer_name for r in _clean(spark, "payers", []).collect()] == []
    assert [r.payer_name for r in cleanse.clean(df, "payers").collect()] == ["earlier file"]


def test_null_ids_collapse_to_one_rejection(spark):
    df = raw(spark, "payers", [{"payer_id": None}, {"payer_id": "NULL"}, {"payer_id": None}, {"payer_id": "PAY002"}])
    staged = cleanse.stage(df, "payers")
    assert [tuple(r) for r in cleanse.issue_counts(staged).collect()] == [("payers: missing payer_id", 1)]
    assert [r.payer_id for r in cleanse.kept(staged, "payers").collect()] == ["PAY002"]


def test_first_failing_rule_only(spark):
    df = raw(spark, "patients", [{"gender": None, "insurance_type": "Self"}])
    staged = cleanse.stage(df, "patients")
    assert [tuple(r) for r in cleanse.issue_counts(staged).collect()] == [("patients: invalid gender", 1)]


def test_status_stripping_is_unicode_and_case_sensitive(spark):
    rows = [
        {"claim_id": "CLM000000001", "claim_status": "\tApproved\n"},
        {"claim_id": "CLM000000002", "claim_status": " Denied　"},
        {"claim_id": "CLM000000003", "claim_status": "approved"},
    ]
    out = {r.claim_id: r.claim_status for r in _clean(spark, "claims", rows).collect()}
    assert out == {"CLM000000001": "Approved", "CLM000000002": "Denied"}


def test_npi_padding_never_truncates(spark):
    rows = [
        {"prescriber_id": "PRX1", "npi": " 123 "},
        {"prescriber_id": "PRX2", "npi": "123456789012"},
        {"prescriber_id": "PRX3", "npi": None},
        {"prescriber_id": "PRX4", "npi": "NPI PENDING"},
    ]
    out = {r.prescriber_id: r.npi for r in _clean(spark, "prescribers", rows).collect()}
    assert out == {"PRX1": "0000000123", "PRX2": "123456789012", "PRX3": None, "PRX4": "NPI PENDING"}


def test_denied_without_reason_gets_unspecified(spark):
    rows = [
        {"claim_id": "CLM000000001", "claim_status": "Denied", "denial_reason": "N/A"},
        {"claim_id": "CLM000000002", "claim_status": "Approved", "denial_reason": None},
        {"claim_id": "CLM000000003", "claim_status": "Denied", "denial_reason": " NA"},
    ]
    out = {r.claim_id: r.denial_reason for r in _clean(spark, "claims", rows).collect()}
    assert out == {"CLM000000001": "Unspecified", "CLM000000002": None, "CLM000000003": " NA"}


def test_counts_truncate_and_default(spark):
    rows = [
        {"claim_id": "CLM000000001", "days_supply": "60.9", "quantity_dispensed": "2.0"},
        {"claim_id": "CLM000000002", "days_supply": "45", "quantity_dispensed": "1.5"},
        {"claim_id": "CLM000000003", "days_supply": "abc", "quantity_dispensed": None},
        {"claim_id": "CLM000000004", "days_supply": "90.0", "quantity_dispensed": "-1.5"},
    ]
    out = {r.claim_id: (r.days_supply, r.quantity_dispensed) for r in _clean(spark, "claims", rows).collect()}
    assert out == {"CLM000000001": (60, 2), "CLM000000002": (30, 1), "CLM000000003": (30, 1), "CLM000000004": (90, -1)}


def test_amounts_parse_default_and_overflow(spark):
    rows = [
        {"claim_id": "CLM000000001", "billed_amount_usd": "1,204.50", "paid_amount_usd": "-5", "patient_copay_usd": "n/a"},
        {"claim_id": "CLM000000002", "billed_amount_usd": "123456789.00", "paid_amount_usd": "NaN", "patient_copay_usd": "7.5"},
    ]
    out = {r.claim_id: (r.billed_amount_usd, r.paid_amount_usd, r.patient_copay_usd) for r in _clean(spark, "claims", rows).collect()}
    assert out["CLM000000001"] == (Decimal("0.00"), Decimal("-5.00"), Decimal("0.00"))
    assert out["CLM000000002"] == (None, Decimal("0.00"), Decimal("7.50"))


def test_strict_service_date_fails_the_job(spark):
    df = raw(spark, "claims", [{"service_date": "2023-02-30"}])
    with pytest.raises(PySparkException):
        cleanse.clean(df, "claims").collect()


def test_lenient_dispensing_dates(spark):
    rows = [
        {"dispense_id": "DSP1", "ship_date": "2023-02-30", "delivery_date": "03/15/2023"},
        {"dispense_id": "DSP2", "ship_date": "2023-2-3", "delivery_date": "TBD", "days_to_deliver": "n/a"},
    ]
    out = {r.dispense_id: (r.ship_date, r.delivery_date, r.days_to_deliver) for r in _clean(spark, "dispensing_events", rows).collect()}
    assert out == {"DSP1": (None, None, 3), "DSP2": (None, None, 0)}


def test_payer_type_repair_is_case_sensitive(spark):
    rows = [
        {"payer_id": "PAY1", "payer_type": "commercial"},
        {"payer_id": "PAY2", "payer_type": " Government "},
        {"payer_id": "PAY3", "payer_type": None},
        {"payer_id": "PAY4", "payer_type": "Medicare Advantage"},
    ]
    out = {r.payer_id: r.payer_type for r in _clean(spark, "payers", rows).collect()}
    assert out == {"PAY1": "Commercial", "PAY2": "Government", "PAY3": "Commercial", "PAY4": "Commercial"}


def test_drug_cost_rules_and_cold_chain(spark):
    rows = [
        {"drug_id": "DRG1", "avg_monthly_cost_usd": "abc"},
        {"drug_id": "DRG2", "avg_monthly_cost_usd": "-5"},
        {"drug_id": "DRG3", "brand_name": "Humira"},
        {"drug_id": "DRG4", "brand_name": "Humira "},
        {"drug_id": None},
    ]
    staged = cleanse.stage(raw(spark, "drugs", rows), "drugs")
    kept = {r.drug_id: r.is_cold_chain for r in cleanse.kept(staged, "drugs").collect()}
    assert kept == {"DRG3": True, "DRG4": False}
    issues = dict(tuple(r) for r in cleanse.issue_counts(staged).collect())
    assert issues == {"drugs: invalid cost": 2, "drugs: missing drug_id": 1}


def test_patient_age_and_rejects(spark):
    rows = [
        {"patient_id": "PT1", "age": "47.0", "state": " tx "},
        {"patient_id": "PT2", "age": "unknown", "gender": "f"},
        {"patient_id": "PT3", "age": "-1", "insurance_type": "Tricare"},
    ]
    staged = cleanse.stage(raw(spark, "patients", rows), "patients")
    kept = [(r.patient_id, r.age, r.state) for r in cleanse.kept(staged, "patients").collect()]
    assert kept == [("PT1", 47, "TX")]
    issues = dict(tuple(r) for r in cleanse.issue_counts(staged).collect())
    assert issues == {"patients: invalid gender": 1, "patients: invalid insurance type": 1}


def test_kept_plus_rejected_equals_raw(spark):
    rows = [
        {"claim_id": "CLM000000001", "line_no": 1},
        {"claim_id": "CLM000000001", "line_no": 1},
        {"claim_id": "CLM000000001", "line_no": 2},
        {"claim_id": "CLM000000002", "claim_status": "Paid", "line_no": 3},
        {"claim_id": None, "line_no": 4},
        {"claim_id": None, "line_no": 5},
    ]
    df = raw(spark, "claims", rows)
    staged = cleanse.stage(df, "claims")
    rejected = cleanse.rejected_rows(df, staged, "claims")
    reasons = sorted((r.key_value or "", r.reason, r.line_no) for r in rejected.collect())
    assert reasons == [
        ("", "duplicate key", 5),
        ("CLM000000001", "duplicate key", 1),
        ("CLM000000001", "duplicate key", 2),
        ("CLM000000002", "claims: invalid status", 3),
    ]
    assert cleanse.kept(staged, "claims").count() + rejected.count() == df.count()


def test_typed_load_converts_without_cleansing(spark):
    rows = [
        {"claim_id": " CLM1 ", "billed_amount_usd": "1,204.50", "paid_amount_usd": "12.5", "days_supply": "30.0",
         "quantity_dispensed": "1.5", "service_date": "2023-2-3"},
        {"claim_id": " CLM1 ", "billed_amount_usd": "+5", "paid_amount_usd": "-3", "days_supply": "-30"},
    ]
    out = typed_claims(raw(spark, "claims", rows)).orderBy("line_no").collect()
    assert [(r.claim_id, r.billed_amount_usd, r.paid_amount_usd, r.days_supply, r.quantity_dispensed, r.service_date) for r in out] == [
        (" CLM1 ", None, Decimal("12.50"), 30, None, None),
        (" CLM1 ", None, Decimal("-3.00"), None, 1, dt.date(2023, 1, 15)),
    ]


def test_null_markers_are_exact(spark):
    from rxledger.sources.raw import bind_raw
    from rxledger.model import PAYERS

    df = raw_text(spark, "payers", [{"payer_name": " NA"}, {"payer_name": "#N/A N/A", "line_no": 2}, {"payer_name": "nan", "line_no": 3}])
    names = [r.payer_name for r in bind_raw(df, PAYERS).orderBy("line_no").collect()]
    assert names == [" NA", None, None]
    assert bind_raw(df, PAYERS).where(F.col("payer_name").isNull()).count() == 2
