"""Upserts, audit trails, deletes, replay, integrity rules and warehouse loads (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rxledger.model import LOAD_ORDER
from rxledger.operators import cleanse, history, integrity
from rxledger.plans import etl
from rxledger.sources.warehouse import Warehouse

from .rows import claim, clean, money, raw

T0 = dt.datetime(2025, 1, 1)
AS_OF = dt.datetime(2025, 4, 1)


def _target(spark, rows):
    return history.stamp(clean(spark, "claims", rows), history.ts(T0), history.ts(T0))


def test_upsert_overwrites_with_nulls_and_keeps_created_at(spark):
    target = _target(spark, [claim(1), claim(2), claim(3)])
    batch = clean(spark, "claims", [claim(1, diagnosis_code=None), claim(4)])
    merged, audit = history.audited_upsert(target, batch, "claim_id", history.ts(AS_OF), "tester", 41)
    rows = {r.claim_id: r for r in merged.collect()}
    assert len(rows) == 4
    assert rows["CLM000000001"].diagnosis_code is None
    assert (rows["CLM000000001"].created_at, rows["CLM000000001"].updated_at) == (T0, AS_OF)
    assert (rows["CLM000000004"].created_at, rows["CLM000000004"].updated_at) == (AS_OF, AS_OF)
    assert (rows["CLM000000002"].updated_at, rows["CLM000000002"].diagnosis_code) == (T0, "D01")
    log = {r.record_id: r for r in audit.collect()}
    assert {k: r.action for k, r in log.items()} == {"CLM000000001": "UPDATE", "CLM000000004": "INSERT"}
    assert log["CLM000000004"].old_values is None
    assert '"diagnosis_code":null' in log["CLM000000001"].new_values
    assert '"diagnosis_code":"D01"' in log["CLM000000001"].old_values
    assert all(r.log_id > 41 for r in log.values()) and len({r.log_id for r in log.values()}) == 2


def test_reloading_the_same_claim_logs_insert_then_update(spark):
    empty = _target(spark, []).limit(0)
    batch = clean(spark, "claims", [claim(7)])
    first, audit1 = history.audited_upsert(empty, batch, "claim_id", history.ts(T0), "tester", 0)
    _, audit2 = history.audited_upsert(first, batch, "claim_id", history.ts(AS_OF), "tester", 10)
    assert [r.action for r in audit1.collect()] == ["INSERT"]
    assert [r.action for r in audit2.collect()] == ["UPDATE"]


def test_delete_is_refused_while_an_event_refers(spark, scratch):
    claims = clean(spark, "claims", [claim(1, claim_status="Reversed"), claim(2)])
    ids = claims.where("claim_status = 'Reversed'").select("claim_id")
    wh = Warehouse(spark, f"{scratch}/wh")
    busy = clean(spark, "dispensing_events", [{"claim_id": "CLM000000001"}])
    assert etl.delete_claims(wh, claims, busy, ids, AS_OF, "tester", 0).count() == 0
    assert wh.commits() == []
    idle = clean(spark, "dispensing_events", [{"claim_id": "CLM000000002"}])
    audit = etl.delete_claims(wh, claims, idle, ids, AS_OF, "tester", 0).collect()
    assert [(r.record_id, r.action, r.new_values) for r in audit] == [("CLM000000001", "DELETE", None)]
    assert [r.claim_id for r in wh.read("claims").collect()] == ["CLM000000002"]


def test_replay_of_the_audit_log(spark):
    target_rows = [claim(1), claim(2)]
    target = _target(spark, target_rows)
    initial = history.insert_audit(target, "claim_id", history.ts(T0), "tester", 0)
    batch = clean(spark, "claims", [claim(2, claim_status="Denied", denial_reason="Step therapy"), claim(3)])
    merged, delta = history.audited_upsert(target, batch, "claim_id", history.ts(AS_OF), "tester", 100)
    log = initial.unionByName(delta)

    def at(t):
        return sorted(tuple(r) for r in history.replay(log, history.ts(t)).collect())

    assert at(AS_OF + dt.timedelta(days=1)) == sorted(tuple(r) for r in merged.collect())
    assert at(AS_OF - dt.timedelta(seconds=1)) == sorted(tuple(r) for r in target.collect())
    assert at(T0 - dt.timedelta(seconds=1)) == []


def test_every_integrity_rule_fires(spark):
    tables = {
        "payers": clean(spark, "payers", [{"payer_name": None}]),
        "drugs": clean(spark, "drugs", [{"avg_monthly_cost_usd": None}]),
        "prescribers": clean(spark, "prescribers", [{"prescriber_id": "PRX1"}, {"prescriber_id": "PRX2"}, {"prescriber_id": "PRX3", "state": "TEX"}]),
        "patients": clean(spark, "patients", [{"age": 130}]),
        "claims": clean(spark, "claims", [
            claim(1, billed_amount_usd=money(-1), days_supply=45, patient_id="PT404"),
            claim(2, claim_status="Denied", denial_reason=None),
        ]),
        "dispensing_events": clean(spark, "dispensing_events", [{"ship_date": dt.date(2023, 1, 1), "claim_id": "CLM404"}]),
    }
    report = {(r.table_name, r.constraint_name): r.violations for r in integrity.integrity_report(tables).collect()}
    assert report[("payers", "payer_name_not_null")] == 1
    assert report[("drugs", "avg_monthly_cost_usd_not_null")] == 1
    assert report[("prescribers", "prescribers_npi_key")] == 1
    assert report[("prescribers", "state_length")] == 1
    assert report[("patients", "patients_age_check")] == 1
    assert report[("claims", "claims_billed_amount_usd_check")] == 1
    assert report[("claims", "claims_days_supply_check")] == 1
    assert report[("claims", "chk_denial_reason")] == 1
    assert report[("claims", "claims_patient_id_fkey")] == 1
    assert report[("dispensing_events", "chk_ship_after_dispense")] == 1
    assert report[("dispensing_events", "dispensing_events_claim_id_fkey")] == 1
    assert report[("payers", "payers_pkey")] == 0
    rows = integrity.violation_rows(tables).collect()
    npi = [r.key_value for r in rows if r.constraint_name == "prescribers_npi_key"]
    assert sorted(npi) == ["PRX0000001", "PRX1", "PRX2", "PRX3"][1:]
    gate = {r.table_name: r.accepted for r in integrity.load_gate(integrity.integrity_report(tables)).collect()}
    assert gate == {t: False for t in LOAD_ORDER}


def test_range_rule_reads_raw_text(spark):
    staged = cleanse.stage(raw(spark, "claims", [{"billed_amount_usd": "123456789.00", "days_supply": "40000"}]), "claims")
    checked = staged.where(F.col(cleanse.REJECT).isNull())
    bounds = {r.constraint_name: r.violations for r in integrity.type_bound_violations({"claims": checked}).collect()}
    assert bounds["billed_amount_usd_range"] == 1
    assert bounds["days_supply_range"] == 1
    assert bounds["paid_amount_usd_range"] == 0


def _raw_tables(spark, npi_clash=False):
    prescribers = [{"prescriber_id": "PRX0000001"}]
    if npi_clash:
        prescribers.append({"prescriber_id": "PRX0000002"})
    return {
        "payers": raw(spark, "payers", [{}]),
        "drugs": raw(spark, "drugs", [{}]),
        "prescribers": raw(spark, "prescribers", prescribers),
        "patients": raw(spark, "patients", [{}]),
        "claims": raw(spark, "claims", [{"claim_id": f"CLM00000000{i}"} for i in range(1, 4)]),
        "dispensing_events": raw(spark, "dispensing_events", [{}]),
    }


def test_load_stops_at_the_first_refused_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    status = [tuple(r) for r in etl.run_load(spark, _raw_tables(spark, npi_clash=True), wh, AS_OF).collect()]
    assert status == [
        ("payers", "loaded", 1), ("drugs", "loaded", 1), ("prescribers", "refused", None),
        ("patients", "not_run", None), ("claims", "not_run", None), ("dispensing_events", "not_run", None),
    ]
    assert wh.exists("payers") and not wh.exists("prescribers")


def test_rerun_after_a_stop_converges(spark, scratch):
    fresh = Warehouse(spark, f"{scratch}/fresh")
    expected = [tuple(r) for r in etl.run_load(spark, _raw_tables(spark), fresh, AS_OF).collect()]
    assert all(s == "loaded" for _, s, _ in expected)
    wh = Warehouse(spark, f"{scratch}/stopped")
    etl.run_load(spark, _raw_tables(spark), wh, T0, tables=("payers", "drugs", "prescribers", "patients", "claims"))
    got = [tuple(r) for r in etl.rerun_after_stop(spark, _raw_tables(spark), wh, "dispensing_events", T0, AS_OF).collect()]
    assert got == expected
    for t in LOAD_ORDER:
        cols = [c for c in fresh.read(t).columns if c not in ("created_at", "updated_at")]
        assert sorted(map(tuple, wh.read(t).select(cols).collect())) == sorted(map(tuple, fresh.read(t).select(cols).collect()))
    actions = wh.read("audit_log").groupBy("record_id", "action").count().collect()
    assert all(r["count"] == 1 for r in actions if r.action == "INSERT")
    assert sorted({r.action for r in actions}) == ["INSERT", "UPDATE"]


def test_backfill_resumes_after_a_stop(spark, scratch):
    def day(d):
        return dt.datetime(2023, 3, d, 9, 0)

    lines = raw(spark, "claims", [
        {"claim_id": "CLM000000001", "paid_amount_usd": "1", "received_at": day(1)},
        {"claim_id": "CLM000000001", "paid_amount_usd": "2", "received_at": day(2)},
        {"claim_id": "CLM000000002", "claim_status": "Paid", "received_at": day(2)},
        {"claim_id": "CLM000000002", "paid_amount_usd": "5", "received_at": day(3)},
        {"claim_id": "CLM000000001", "claim_status": "bad", "received_at": day(4)},
        {"claim_id": None, "received_at": day(4)},
    ])
    whole = etl.backfill_by_day(spark, lines, Warehouse(spark, f"{scratch}/a"), complete=True)
    wh = Warehouse(spark, f"{scratch}/b")
    for d in (1, 2, 2):
        etl.backfill_by_day(spark, lines, wh, through=dt.date(2023, 3, d))
    assert sorted(r.day.day for r in wh.read("backfill_days").collect()) == [1, 2]
    etl.backfill_by_day(spark, lines.where("received_at < timestamp_ntz'2023-03-04 00:00:00' and coalesce(paid_amount_usd, '') <> '5'"), wh)
    resumed = etl.backfill_by_day(spark, lines, wh, complete=True)
    assert sorted(r.day.day for r in wh.read("backfill_days").collect()) == [1, 2, 3, 4]
    expect = {
        "CLM000000001": ("2.00", dt.date(2023, 3, 1), dt.date(2023, 3, 2)),
        "CLM000000002": ("5.00", dt.date(2023, 3, 3), dt.date(2023, 3, 3)),
    }
    for result in (whole, resumed):
        got = {r.claim_id: (str(r.paid_amount_usd), r.first_loaded, r.last_loaded) for r in result.collect()}
        assert got == expect


def test_defaults_fill_only_omitted_columns(spark):
    from rxledger.model import AUDIT_LOG, DRUGS

    partial = spark.createDataFrame([("DRG1", "Brand", None)], "drug_id string, brand_name string, is_cold_chain boolean")
    row = history.apply_defaults(partial, DRUGS, history.ts(T0)).first()
    assert (row.formulary_tier, row.requires_prior_auth, row.is_cold_chain, row.created_at, row.generic_name) == (4, True, None, T0, None)
    audit = spark.createDataFrame([(1, "claims", "CLM1", "INSERT")], "log_id long, table_name string, record_id string, action string")
    log = history.apply_defaults(audit, AUDIT_LOG, history.ts(AS_OF), "loader").first()
    assert (log.changed_by, log.changed_at, log.old_values) == ("loader", AS_OF, None)


def test_same_multiset_counts_copies_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "k int, v string")
    c = spark.createDataFrame([(2, "x"), (1, None)], "k int, v string")
    assert etl.same_multiset(a, b)
    assert not etl.same_multiset(a, c)
