"""Claims take the plan and state their patient had on the day of service."""

from __future__ import annotations

import datetime as dt

from rxledger.operators import cleanse
from rxledger.plans import reports

from .rows import raw


def test_each_claim_takes_the_enrolment_of_its_day(spark):
    patient = lambda day, state, k="PT1", **other: {"patient_id": k, "enrollment_date": day, "state": state, **other}
    lines = raw(spark, "patients", [
        patient("2022-01-01", "TX"), patient("2020-01-01", "NY"), patient("2022-01-01", "CA"), patient("2022-01-01", "TX"),
        patient("2023-01-01", "WA", gender="?"), patient("2020-01-01", "FL", k=None),
    ])
    claim = lambda k, day, patient="PT1": {"claim_id": k, "service_date": day, "patient_id": patient}
    claims = cleanse.clean(raw(spark, "claims", [
        claim("C1", "2019-12-31"), claim("C2", "2020-01-01"), claim("C3", "2021-12-31"), claim("C4", "2022-01-01"), claim("C5", "2024-05-05"),
        claim("C6", "2024-05-05", "PT9"), claim("C7", "2024-05-05", None), claim("C8", None),
    ]), "claims")
    found = reports.enrolment_at_service(claims, cleanse.enrolments(lines))
    assert found.columns == ["claim_id", "patient_id", "service_date", "enrollment_date", "insurance_type", "state"]
    old, new, none = (dt.date(2020, 1, 1), "NY"), (dt.date(2022, 1, 1), "TX"), (None, None)
    rows = found.collect()
    assert len(rows) == 8
    assert {r.claim_id: (r.enrollment_date, r.state) for r in rows} == {"C1": none, "C2": old, "C3": old, "C4": new, "C5": new, "C6": none, "C7": none, "C8": none}
