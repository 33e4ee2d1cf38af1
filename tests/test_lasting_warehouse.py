"""Loads that set rows aside, delivered CSV files and stored dashboard totals, on small rows made up here."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rxledger import jobs
from rxledger.catalog import named_warehouse, open_sources
from rxledger.model import TABLES
from rxledger.operators import cleanse, history
from rxledger.plans import dashboard, lasting, totals

FIRST, LATER = datetime(2025, 1, 1), datetime(2025, 2, 1)


def _staged(spark, table: str, rows: list[dict]):
    """Cleansed rows from raw ones; columns not given are null."""
    spec = TABLES[table]
    lines = [tuple(r.get(c) for c in spec.raw_columns) + ("made_up.csv", k) for k, r in enumerate(rows, 1)]
    return cleanse.stage(spark.createDataFrame(lines, ", ".join(f"{c} string" for c in spec.raw_columns) + ", source_file string, line_no int"), table)


def _claim(claim: str | None, patient: str = "PT1", prescriber: str = "PR1", **other) -> dict:
    return {"claim_id": claim, "patient_id": patient, "drug_id": "D1", "prescriber_id": prescriber, "payer_id": "P1", "service_date": "2024-03-01",
            "claim_status": "Approved", "billed_amount_usd": "10", "paid_amount_usd": "8", "quantity_dispensed": "1", **other}


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse after one load, and the counts of the load."""
    wh = named_warehouse(spark, uuid.uuid4().hex)
    prescriber = lambda k, npi, state="NY": {"prescriber_id": k, "npi": npi, "specialty": "Oncology", "state": state}
    patient = lambda k, state: {"patient_id": k, "gender": "F", "age": "40", "state": state, "insurance_type": "Medicare", "enrollment_date": "2020-01-01"}
    event = lambda k, claim: {"dispense_id": k, "claim_id": claim, "dispense_date": "2024-03-01", "delivery_method": "Courier"}
    batches = {
        "payers": [{"payer_id": "P1", "payer_name": "One", "payer_type": "Commercial"}],
        "drugs": [{"drug_id": "D1", "brand_name": "B", "generic_name": "G", "therapy_area": "Oncology", "manufacturer": "M", "avg_monthly_cost_usd": "5"}],
        "prescribers": [prescriber("PR1", "1"), prescriber("PR2", "7"), prescriber("PR3", "7"), prescriber("PR4", None)],
        "patients": [patient("PT1", "NY"), patient("PT2", None)],
        "claims": [_claim("C1"), _claim("C2", patient="PT2"), _claim("C3", prescriber="PR2"), _claim(None), _claim("C5", billed_amount_usd="-1", quantity_dispensed="0")],
        "dispensing_events": [event("E1", "C1"), event("E2", "C2")],
    }
    counts = lasting.load(wh, {t: _staged(spark, t, rows) for t, rows in batches.items()}, FIRST)
    return wh, {r[0]: tuple(r[1:]) for r in counts.collect()}


def test_only_rows_that_break_a_rule_are_set_aside_with_their_children(loaded):
    wh, counts = loaded
    assert counts == {"payers": (1, 0, 0), "drugs": (1, 0, 0), "prescribers": (1, 0, 3), "patients": (1, 0, 1), "claims": (1, 0, 4), "dispensing_events": (1, 0, 1)}
    broken = {(r.table_name, r.key_value): sorted(r.broken_rules) for r in wh.read("set_aside").collect()}
    assert broken == {
        ("prescribers", "PR2"): ["prescribers_npi_key"], ("prescribers", "PR3"): ["prescribers_npi_key"], ("prescribers", "PR4"): ["npi_not_null"],
        ("patients", "PT2"): ["state_not_null"], ("claims", "C2"): ["claims_patient_id_fkey"], ("claims", "C3"): ["claims_prescriber_id_fkey"],
        ("claims", None): ["claim_id_not_null"], ("claims", "C5"): ["claims_billed_amount_usd_check", "claims_quantity_dispensed_check"],
        ("dispensing_events", "E2"): ["dispensing_events_claim_id_fkey"],
    }


def test_later_loads_update_the_same_warehouse_and_can_be_repeated(spark, loaded):
    root = loaded[0].root.rsplit("/", 1)[1]
    batch = {"claims": _staged(spark, "claims", [_claim("C1", claim_status="Denied", paid_amount_usd="0"), _claim("C6"), _claim("C1x", patient="PT9")])}
    again = lambda at: tuple(lasting.load(named_warehouse(spark, root), batch, at).first()[1:])
    assert again(LATER) == (1, 1, 1)
    wh = named_warehouse(spark, root)
    before = wh.read("claims").drop("updated_at").collect()
    assert again(datetime(2025, 3, 1)) == (0, 2, 1)
    wh = named_warehouse(spark, root)
    assert sorted(wh.read("claims").drop("updated_at").collect()) == sorted(before)
    stored = {r.claim_id: (r.claim_status, r.created_at) for r in wh.read("claims").collect()}
    assert stored == {"C1": ("Denied", FIRST), "C6": ("Approved", LATER)}
    assert [tuple(r) for r in wh.read("audit_log").groupBy("action").count().orderBy("action").collect()] == [("INSERT", 2), ("UPDATE", 3)]
    summary = jobs.executive_summary(spark, f"warehouse:{root}").first()
    assert (summary.total_claims, summary.denied_claims) == (2, 1)
    assert jobs.load_gate(spark, f"warehouse:{root}").where("not accepted").isEmpty()


def test_a_first_load_joins_its_rows_with_no_stored_ones(spark, loaded):
    spec, batch = TABLES["claims"], loaded[0].read("claims").select(*TABLES["claims"].column_names)
    stored = named_warehouse(spark, "never_loaded").read("claims", spec.stored_schema)
    merged = history.upsert(stored, batch, spec.key, as_of=history.ts(LATER))
    assert "Join" not in merged._jdf.queryExecution().optimizedPlan().toString()
    assert merged.count() == batch.count() and merged.where(F.col("created_at") != F.lit(LATER)).isEmpty()


def test_a_small_batch_rewrites_only_its_buckets(spark, loaded):
    root = loaded[0].root.rsplit("/", 1)[1]
    lasting.load(named_warehouse(spark, root), {"claims": _staged(spark, "claims", [_claim(f"CB{k}") for k in range(100)])}, LATER)
    before = set(named_warehouse(spark, root).versions("claims"))
    assert lasting.load(named_warehouse(spark, root), {"claims": _staged(spark, "claims", [_claim("CB7", paid_amount_usd="3")])}, LATER).first().rows_updated == 1
    after = named_warehouse(spark, root)
    assert len(set(after.versions("claims")) - before) == 1 < len(before) == len(after.versions("claims"))
    rows = {r.claim_id: r.paid_amount_usd for r in after.read("claims").where("claim_id like 'CB%'").collect()}
    assert len(rows) == 100 and [k for k, paid in rows.items() if paid == 3] == ["CB7"]
    assert after.rows("claims") == after.read("claims").count()


def test_an_npi_of_a_stored_prescriber_is_taken(spark, loaded):
    root = loaded[0].root.rsplit("/", 1)[1]
    batch = _staged(spark, "prescribers", [{"prescriber_id": "PR8", "npi": "1", "specialty": "Oncology", "state": "NY"}])
    assert tuple(lasting.load(named_warehouse(spark, root), {"prescribers": batch}, LATER).first()[1:]) == (0, 0, 1)


def test_files_with_their_own_column_order_cleanse_to_the_same_rows(spark, tmp_path):
    folder = tmp_path / "payers"
    folder.mkdir()
    (folder / "b.csv").write_text('payer_id,payer_name,payer_type\nP2,"Two, ""big""\nand odd",commercial\nP1,Late,Government\n')
    (folder / "a.csv").write_text('﻿ Payer_Type ,extra,PAYER_ID,payer_name\nGovernment,x,P1,One\n,,P3,\nGovernment,x,P1,One\n')
    (folder / "empty.csv").write_text("payer_id,payer_name,payer_type\n")
    src = open_sources(spark, f"csv:{tmp_path}")
    assert sorted(tuple(r)[3:] for r in src.raw("payers").collect()) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2)]
    assert sorted(map(tuple, src.clean("payers").fillna("").collect())) == [
        ("P1", "One", "Government"), ("P2", 'Two, "big"\nand odd', "Commercial"), ("P3", "", "Commercial")]


def test_a_delivery_is_read_with_no_more_fields_than_its_headers_have(spark, tmp_path):
    folder = tmp_path / "payers"
    folder.mkdir()
    (folder / "a.csv").write_text("payer_id,payer_name,payer_type\nP1,One,Government\n")
    (folder / "b.csv").write_text('\n"x, y",payer_id,payer_name,payer_type\n"1\n,2,3,4,5,6,7,8,9",P2,Two,Government\n')
    read = lambda: open_sources(spark, f"csv:{tmp_path}").raw("payers")
    plan = read()._jdf.queryExecution().toString()
    assert "_f4" in plan and "_f5" not in plan
    assert sorted(tuple(r)[:2] for r in read().collect()) == [("P1", "One"), ("P2", "Two")]
    (folder / "c.csv").write_text('"two\nlines",a,b,c,d,payer_id,payer_name,payer_type\n,,,,,P3,Three,Government\n')
    assert sorted(tuple(r)[:2] for r in read().collect()) == [("P1", "One"), ("P2", "Two"), ("P3", "Three")]


def test_a_file_without_a_column_is_refused(spark, tmp_path):
    (tmp_path / "payers").mkdir()
    (tmp_path / "payers" / "a.csv").write_text("payer_id,payer_name\nP1,One\n")
    with pytest.raises(Exception, match="has no column payer_type"):
        open_sources(spark, f"csv:{tmp_path}").raw("payers").collect()


@pytest.fixture(scope="module")
def wide(spark, odd_dir):
    rows = jobs.enriched_claims(spark, odd_dir).cache()
    yield rows
    rows.unpersist()


SELECTIONS = [{}, {"years": [2022, 2023], "statuses": ["Denied", "Reversed"]}, {"therapy_areas": ["Oncology"], "payer_types": ["Commercial"]}, {"years": []}]


@pytest.mark.parametrize("selection", SELECTIONS)
def test_stored_totals_answer_cards_and_charts(wide, selection):
    sliced = dashboard.slice_claims(wide, **selection)
    selected = totals.select(totals.selection_totals(wide), **selection)
    for name in ("kpi_cards", "monthly_volume_by_status", "monthly_paid_by_therapy", "quarterly_billed_vs_paid", "claims_by_therapy", "paid_by_payer", "denial_rate_by_payer"):
        assert getattr(totals, name)(selected).collect() == getattr(dashboard, name)(sliced.where("month is not null")).collect(), name


@pytest.mark.parametrize("selection", SELECTIONS)
def test_sketches_estimate_patients_of_any_selection(wide, selection):
    exact = {r[0]: r[1] for r in dashboard.insurance_mix(dashboard.slice_claims(wide, **selection)).collect()}
    found = {r[0]: r[1] for r in totals.insurance_mix(totals.select(totals.patient_sketches(wide), **selection)).collect()}
    assert found == pytest.approx(exact, rel=0.05)


def test_every_single_value_selection_has_its_patients(wide):
    found = {tuple(r)[:5]: r.patients_estimate for r in totals.patients_by_selection(totals.patient_sketches(wide)).collect()}
    rows = wide.dropna(subset=["year", "therapy_area", "payer_type", "insurance_type", "patient_id"])
    exact = rows.groupBy("year", "insurance_type").agg(F.count_distinct("patient_id")).collect()
    assert {k: v for k, v in found.items() if k[0] and k[1:4] == (None,) * 3} == pytest.approx({(y, None, None, None, i): n for y, i, n in exact}, rel=0.05)
