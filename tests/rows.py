"""Builders for small hand-written tables.

All rows built here are made up for the tests: ids, names, amounts and dates
are invented and describe no real patient, prescriber or payer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rxledger.model import CLAIMS, TABLES
from rxledger.sources.raw import bind_raw

RAW_DEFAULTS = {
    "payers": {"payer_id": "PAY001", "payer_name": "Test Plan", "payer_type": "Commercial"},
    "drugs": {
        "drug_id": "DRG0001", "brand_name": "Brandone", "generic_name": "genericone", "therapy_area": "Oncology",
        "manufacturer": "Maker", "avg_monthly_cost_usd": "1000.00",
    },
    "prescribers": {"prescriber_id": "PRX0000001", "specialty": "Oncology", "state": "TX", "npi": "1000000001"},
    "patients": {
        "patient_id": "PT00000001", "gender": "F", "age": "50", "state": "TX", "insurance_type": "Commercial",
        "enrollment_date": "2020-01-01",
    },
    "claims": {
        "claim_id": "CLM000000001", "patient_id": "PT00000001", "drug_id": "DRG0001", "prescriber_id": "PRX0000001",
        "payer_id": "PAY001", "service_date": "2023-01-15", "claim_status": "Approved", "billed_amount_usd": "100.00",
        "paid_amount_usd": "80.00", "patient_copay_usd": "10.00", "diagnosis_code": "D01", "denial_reason": None,
        "days_supply": "30", "quantity_dispensed": "1",
    },
    "dispensing_events": {
        "dispense_id": "DSP000000001", "claim_id": "CLM000000001", "dispense_date": "2023-01-16",
        "ship_date": "2023-01-17", "delivery_date": "2023-01-19", "delivery_method": "Home Delivery",
        "pharmacist_notes": None, "refill_number": "0", "days_to_ship": "1", "days_to_deliver": "3",
    },
}


def raw(spark: SparkSession, table: str, rows: list[dict], source_file: str = "feed_00.csv") -> DataFrame:
    """A raw extract as the readers return it: text with missing-value markers as nulls."""
    return bind_raw(raw_text(spark, table, rows, source_file), TABLES["claims" if table == "claims_delta" else table])


def raw_text(spark: SparkSession, table: str, rows: list[dict], source_file: str = "feed_00.csv") -> DataFrame:
    """A raw extract as delivered: text columns from ``rows`` over the table defaults, file order as listed."""
    spec = TABLES["claims" if table == "claims_delta" else table]
    out = []
    for i, r in enumerate(rows, start=1):
        row = {**RAW_DEFAULTS[spec.name], **r}
        values = [row.get(c) for c in spec.raw_columns]
        values += [row.get("source_file", source_file), row.get("line_no", i)]
        if spec.feed:
            values.append(row.get("received_at", dt.datetime(2023, 2, 1, 12, 0, 0)))
        out.append(tuple(values))
    return spark.createDataFrame(out, spec.raw_schema)


CLEAN_DEFAULTS = {
    "payers": {"payer_id": "PAY001", "payer_name": "Test Plan", "payer_type": "Commercial"},
    "drugs": {
        "drug_id": "DRG0001", "brand_name": "Brandone", "generic_name": "genericone", "therapy_area": "Oncology",
        "manufacturer": "Maker", "avg_monthly_cost_usd": Decimal("1000.00"), "formulary_tier": 4,
        "requires_prior_auth": True, "is_cold_chain": False,
    },
    "prescribers": {"prescriber_id": "PRX0000001", "npi": "1000000001", "specialty": "Oncology", "state": "TX", "is_active": True},
    "patients": {
        "patient_id": "PT00000001", "gender": "F", "age": 50, "state": "TX", "insurance_type": "Commercial",
        "enrollment_date": dt.date(2020, 1, 1), "is_active": True,
    },
    "claims": {
        "claim_id": "CLM000000001", "patient_id": "PT00000001", "drug_id": "DRG0001", "prescriber_id": "PRX0000001",
        "payer_id": "PAY001", "service_date": dt.date(2023, 1, 15), "claim_status": "Approved",
        "billed_amount_usd": Decimal("100.00"), "paid_amount_usd": Decimal("80.00"), "patient_copay_usd": Decimal("10.00"),
        "diagnosis_code": "D01", "denial_reason": None, "days_supply": 30, "quantity_dispensed": 1,
    },
    "dispensing_events": {
        "dispense_id": "DSP000000001", "claim_id": "CLM000000001", "dispense_date": dt.date(2023, 1, 16),
        "ship_date": dt.date(2023, 1, 17), "delivery_date": dt.date(2023, 1, 19), "delivery_method": "Home Delivery",
        "pharmacist_notes": None, "refill_number": 0, "days_to_ship": 1, "days_to_deliver": 3,
    },
}


def clean(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A cleansed table with declared types from ``rows`` over the table defaults."""
    spec = TABLES[table]
    data = [tuple({**CLEAN_DEFAULTS[table], **r}.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def claim(i: int, **kw) -> dict:
    """A cleansed claim row with id number ``i``."""
    return {"claim_id": f"CLM{i:09d}", **kw}


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


CLAIM_COLUMNS = CLAIMS.column_names
