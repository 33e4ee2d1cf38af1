"""Archived claims, past states from images, research copies and batch checks, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from rxledger.catalog import StoredTables
from rxledger.operators import history, integrity
from rxledger.plans import archive, images, reports, sharing
from rxledger.sources.warehouse import Warehouse

from .rows import claim, clean

DAYS = [dt.datetime(2025, m, 1) for m in range(1, 6)]


def _stored(spark, table, rows):
    from rxledger.model import TABLES
    return history.apply_defaults(clean(spark, table, rows), TABLES[table], history.ts(DAYS[0]))


@pytest.mark.parametrize("bucketed", [False, True])
def test_events_follow_their_claims_into_the_archive(spark, scratch, bucketed):
    wh = Warehouse(spark, f"{scratch}/wh")
    old, new = dt.date(2021, 5, 1), dt.date(2023, 5, 1)
    claims = _stored(spark, "claims", [claim(1, service_date=old), claim(2, service_date=new), claim(3, service_date=None), {"claim_id": None, "service_date": old}])
    event = lambda k, of: {"dispense_id": k, "claim_id": of}
    events = _stored(spark, "dispensing_events", [event("E1", "CLM000000001"), event("E2", "CLM000000001"), event("E3", "CLM000000002"), event("E4", None), event("E5", "?")])
    for table, rows, key in (("claims", claims, "claim_id"), ("dispensing_events", events, "dispense_id")):
        if bucketed:
            wh.commit(wh.stage_buckets(table, rows, key))
        else:
            wh.write(table, rows)
    found = [tuple(r) for r in archive.archive_claims(wh, dt.date(2022, 1, 1), DAYS[1], "tester").collect()]
    assert found == [("claims", None, 0, 1), ("claims", 2021, 2, 0), ("claims", 2023, 0, 1),
                     ("dispensing_events", None, 0, 2), ("dispensing_events", 2021, 2, 0), ("dispensing_events", 2023, 0, 1)]
    assert sorted(str(r.claim_id) for r in wh.read("claims").collect()) == ["CLM000000002", "CLM000000003"]
    assert sorted(r.dispense_id for r in wh.read("dispensing_events_archive").collect()) == ["E1", "E2"]
    assert [(r.record_id, r.action) for r in wh.read("audit_log").orderBy("record_id").collect()] == [(None, "DELETE"), ("CLM000000001", "DELETE")]
    together = StoredTables(wh, with_archive=True)
    assert together.clean("claims").exceptAll(clean(spark, "claims", []).unionByName(claims.select(*together.clean("claims").columns))).count() == 0
    assert together.clean("claims").count() == 4 and together.clean("dispensing_events").count() == 5
    commits = len(wh.commits())
    again = archive.archive_claims(wh, dt.date(2022, 1, 1), DAYS[2], "tester").collect()
    assert sum(r.rows_archived for r in again) == 0 and len(wh.commits()) == commits


def test_past_states_start_at_the_nearest_image(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    state = history.stamp(clean(spark, "claims", []), history.ts(DAYS[0]), history.ts(DAYS[0]))
    batches = [[claim(1), claim(2), {"claim_id": None}], [claim(2, diagnosis_code=None), claim(3)], None, [claim(1, claim_status="Denied"), {"claim_id": None, "diagnosis_code": "D9"}]]
    for k, (day, rows) in enumerate(zip(DAYS, batches)):
        if rows is None:
            gone = spark.createDataFrame([("CLM000000003",)], "claim_id string")
            state, audit = history.delete_audit(state, gone, "claim_id", history.ts(day), "tester", 100 * k)
        else:
            state, audit = history.audited_upsert(state, clean(spark, "claims", rows), "claim_id", history.ts(day), "tester", 100 * k)
        wh.write("audit_log", audit, mode="append")
        if k == 1:
            images.take_image(wh, state, day)
    log = wh.read("audit_log")
    ordered = lambda rows: sorted((tuple(r) for r in rows.collect()), key=str)
    for at in [dt.datetime(2024, 1, 1), *DAYS]:
        assert ordered(images.claims_at(wh, at)) == ordered(history.replay(log, history.ts(at))), at
    parts = {f.split("/")[-2] for f in images.claims_at(wh, DAYS[4]).inputFiles() if "/audit_log/" in f}
    assert parts == set(wh.versions("audit_log")[2:])


def test_patient_codes_are_keyed_hashes(spark):
    secret = b"made up for the test"
    ids = spark.createDataFrame([("PT1",), ("PTé",), (None,)], "patient_id string")
    code = lambda text: text and hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()
    assert all(r.code == code(r.patient_id) for r in ids.select("patient_id", sharing.keyed_code("patient_id", secret).alias("code")).collect())
    with pytest.raises(ValueError):
        sharing.keyed_code("patient_id", b"short")


def test_batch_report_equals_the_report_of_the_whole_table(spark):
    doctor = lambda k, npi: {"prescriber_id": k, "npi": npi}
    stored = clean(spark, "prescribers", [doctor("P1", "1000000001"), doctor("P2", "1000000002"), doctor("P3", "1000000003")])
    for rows in ([doctor("P4", "1000000001")], [doctor("P1", "1000000004"), doctor("P4", "1000000001")], [doctor("P4", None), doctor("P5", None)], []):
        batch = clean(spark, "prescribers", rows)
        whole = integrity.integrity_report({"prescribers": history.upsert(stored, batch, "prescriber_id")})
        seen = lambda report: sorted((r.constraint_name, r.violations) for r in report.collect())
        assert seen(integrity.batch_report("prescribers", batch, stored, {})) == seen(whole)


def test_shared_days_of_two_drugs_count_once(spark):
    taken = lambda k, drug, day, days=30, **other: claim(k, drug_id=drug, service_date=dt.date.fromisoformat(day), days_supply=days, **other)
    drugs = clean(spark, "drugs", [{"drug_id": "A"}, {"drug_id": "B"}, {"drug_id": "C", "therapy_area": "Other"}, {"drug_id": "N", "therapy_area": None}])
    claims = clean(spark, "claims", [
        taken(1, "A", "2023-01-01"), taken(2, "A", "2023-01-11"), taken(3, "B", "2023-02-09", 60), taken(4, "A", "2023-04-01"), taken(5, "C", "2023-01-01"),
        taken(6, "N", "2023-01-01"), taken(7, "B", "2023-01-01", claim_status="Denied"), taken(8, "B", "2023-01-01", patient_id=None)])
    day = dt.date
    found = [tuple(r) for r in reports.concurrent_therapies(claims, drugs).collect()]
    # A covers 1 January to 9 February and all of April; B covers 9 February to 9 April.
    assert found == [("PT00000001", "A", "B", "Oncology", day(2023, 2, 9), day(2023, 4, 9), 10)]
