"""The claims warehouse data model.

One declarative spec per table holds its typed columns, primary key, required
columns, unique constraints, declared text lengths, numeric type bounds, row
rules, foreign keys and insert defaults. Cleansing, integrity checks, loading
and exports all read these specs, so a rule is stated once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Value domains, all case-sensitive.
CLAIM_STATUSES = ("Approved", "Denied", "Pending", "Reversed")
DAYS_SUPPLY = (30, 60, 90)
GENDERS = ("M", "F", "Other")
INSURANCE_TYPES = ("Commercial", "Medicare", "Medicaid")
PAYER_TYPES = ("Commercial", "Government", "Managed Medicaid")
AUDIT_ACTIONS = ("INSERT", "UPDATE", "DELETE")
# Brands shipped cold: exact, unstripped brand names.
COLD_CHAIN_BRANDS = ("Humira", "Enbrel", "Stelara")

# Order in which tables load, parents before children.
LOAD_ORDER = ("payers", "drugs", "prescribers", "patients", "claims", "dispensing_events")

INGEST_COLUMNS = ("source_file", "line_no")
FEED_INGEST_COLUMNS = ("source_file", "line_no", "received_at")

MONEY = T.DecimalType(10, 2)
SMALL = T.ShortType()
TEXT = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()


def _in(c: str, values) -> Callable[[], Column]:
    return lambda: F.col(c).isin(*values)


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[tuple[str, T.DataType], ...]
    raw_columns: tuple[str, ...]
    required: tuple[str, ...]
    unique: tuple[tuple[str, str], ...]
    lengths: dict[str, int] = field(default_factory=dict)
    money_bounds: tuple[str, ...] = ()
    small_bounds: tuple[str, ...] = ()
    checks: tuple[tuple[str, Callable[[], Column]], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    timestamps: tuple[str, ...] = ()
    feed: bool = False
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def stored_schema(self) -> T.StructType:
        """Schema of the warehouse table: the cleansed columns plus load timestamps."""
        return T.StructType(self.schema.fields + [T.StructField(c, TS, True) for c in self.timestamps])

    @property
    def raw_schema(self) -> T.StructType:
        ingest = [T.StructField("source_file", TEXT, True), T.StructField("line_no", T.IntegerType(), True)]
        if self.feed:
            ingest.append(T.StructField("received_at", TS, True))
        return T.StructType([T.StructField(c, TEXT, True) for c in self.raw_columns] + ingest)


PAYERS = TableSpec(
    name="payers",
    key="payer_id",
    columns=(("payer_id", TEXT), ("payer_name", TEXT), ("payer_type", TEXT)),
    raw_columns=("payer_id", "payer_name", "payer_type"),
    required=("payer_id", "payer_name", "payer_type"),
    unique=(("payers_pkey", "payer_id"),),
    lengths={"payer_id": 10, "payer_name": 100, "payer_type": 30},
    checks=(("payers_payer_type_check", _in("payer_type", PAYER_TYPES)),),
)

DRUGS = TableSpec(
    name="drugs",
    key="drug_id",
    columns=(
        ("drug_id", TEXT), ("brand_name", TEXT), ("generic_name", TEXT), ("therapy_area", TEXT),
        ("manufacturer", TEXT), ("avg_monthly_cost_usd", MONEY), ("formulary_tier", SMALL),
        ("requires_prior_auth", BOOL), ("is_cold_chain", BOOL),
    ),
    raw_columns=("drug_id", "brand_name", "generic_name", "therapy_area", "manufacturer", "avg_monthly_cost_usd"),
    required=("drug_id", "brand_name", "generic_name", "therapy_area", "manufacturer", "avg_monthly_cost_usd"),
    unique=(("drugs_pkey", "drug_id"),),
    lengths={"drug_id": 10, "brand_name": 100, "generic_name": 100, "therapy_area": 60, "manufacturer": 100},
    money_bounds=("avg_monthly_cost_usd",),
    checks=(
        ("drugs_avg_monthly_cost_usd_check", lambda: F.col("avg_monthly_cost_usd") > 0),
        ("drugs_formulary_tier_check", lambda: F.col("formulary_tier").between(1, 5)),
    ),
    timestamps=("created_at",),
    defaults={"formulary_tier": 4, "requires_prior_auth": True, "is_cold_chain": False},
)

PRESCRIBERS = TableSpec(
    name="prescribers",
    key="prescriber_id",
    columns=(("prescriber_id", TEXT), ("npi", TEXT), ("specialty", TEXT), ("state", TEXT), ("is_active", BOOL)),
    raw_columns=("prescriber_id", "specialty", "state", "npi"),
    required=("prescriber_id", "npi", "specialty", "state"),
    unique=(("prescribers_pkey", "prescriber_id"), ("prescribers_npi_key", "npi")),
    lengths={"prescriber_id": 10, "npi": 10, "specialty": 80, "state": 2},
    defaults={"is_active": True},
)

PATIENTS = TableSpec(
    name="patients",
    key="patient_id",
    columns=(
        ("patient_id", TEXT), ("gender", TEXT), ("age", SMALL), ("state", TEXT), ("insurance_type", TEXT),
        ("enrollment_date", DATE), ("is_active", BOOL),
    ),
    raw_columns=("patient_id", "gender", "age", "state", "insurance_type", "enrollment_date"),
    required=("patient_id", "state", "insurance_type", "enrollment_date"),
    unique=(("patients_pkey", "patient_id"),),
    lengths={"patient_id": 10, "gender": 6, "state": 2, "insurance_type": 20},
    small_bounds=("age",),
    checks=(
        ("patients_gender_check", _in("gender", GENDERS)),
        ("patients_age_check", lambda: F.col("age").between(0, 120)),
        ("patients_insurance_type_check", _in("insurance_type", INSURANCE_TYPES)),
    ),
    timestamps=("created_at",),
    defaults={"is_active": True},
)

CLAIM_COLUMNS = (
    ("claim_id", TEXT), ("patient_id", TEXT), ("drug_id", TEXT), ("prescriber_id", TEXT), ("payer_id", TEXT),
    ("service_date", DATE), ("claim_status", TEXT), ("billed_amount_usd", MONEY), ("paid_amount_usd", MONEY),
    ("patient_copay_usd", MONEY), ("diagnosis_code", TEXT), ("denial_reason", TEXT), ("days_supply", SMALL),
    ("quantity_dispensed", SMALL),
)

CLAIMS = TableSpec(
    name="claims",
    key="claim_id",
    columns=CLAIM_COLUMNS,
    raw_columns=tuple(c for c, _ in CLAIM_COLUMNS),
    required=(
        "claim_id", "patient_id", "drug_id", "prescriber_id", "payer_id", "service_date", "claim_status",
        "billed_amount_usd", "paid_amount_usd", "patient_copay_usd",
    ),
    unique=(("claims_pkey", "claim_id"),),
    lengths={
        "claim_id": 12, "patient_id": 10, "drug_id": 10, "prescriber_id": 10, "payer_id": 10,
        "claim_status": 20, "diagnosis_code": 10, "denial_reason": 100,
    },
    money_bounds=("billed_amount_usd", "paid_amount_usd", "patient_copay_usd"),
    small_bounds=("days_supply", "quantity_dispensed"),
    checks=(
        ("claims_claim_status_check", _in("claim_status", CLAIM_STATUSES)),
        ("claims_billed_amount_usd_check", lambda: F.col("billed_amount_usd") >= 0),
        ("claims_paid_amount_usd_check", lambda: F.col("paid_amount_usd") >= 0),
        ("claims_patient_copay_usd_check", lambda: F.col("patient_copay_usd") >= 0),
        ("claims_days_supply_check", _in("days_supply", DAYS_SUPPLY)),
        ("claims_quantity_dispensed_check", lambda: F.col("quantity_dispensed") > 0),
        ("chk_denial_reason", lambda: (F.col("claim_status") != "Denied") | F.col("denial_reason").isNotNull()),
    ),
    foreign_keys=(
        ForeignKey("claims_patient_id_fkey", "patient_id", "patients", "patient_id"),
        ForeignKey("claims_drug_id_fkey", "drug_id", "drugs", "drug_id"),
        ForeignKey("claims_prescriber_id_fkey", "prescriber_id", "prescribers", "prescriber_id"),
        ForeignKey("claims_payer_id_fkey", "payer_id", "payers", "payer_id"),
    ),
    timestamps=("created_at", "updated_at"),
    feed=True,
    defaults={"paid_amount_usd": 0, "patient_copay_usd": 0},
)

DISPENSING = TableSpec(
    name="dispensing_events",
    key="dispense_id",
    columns=(
        ("dispense_id", TEXT), ("claim_id", TEXT), ("dispense_date", DATE), ("ship_date", DATE),
        ("delivery_date", DATE), ("delivery_method", TEXT), ("pharmacist_notes", TEXT), ("refill_number", SMALL),
        ("days_to_ship", SMALL), ("days_to_deliver", SMALL),
    ),
    raw_columns=(
        "dispense_id", "claim_id", "dispense_date", "ship_date", "delivery_date", "delivery_method",
        "pharmacist_notes", "refill_number", "days_to_ship", "days_to_deliver",
    ),
    required=("dispense_id", "claim_id", "dispense_date", "delivery_method"),
    unique=(("dispensing_events_pkey", "dispense_id"),),
    lengths={"dispense_id": 12, "claim_id": 12, "delivery_method": 40},
    small_bounds=("refill_number", "days_to_ship", "days_to_deliver"),
    checks=(
        ("dispensing_events_refill_number_check", lambda: F.col("refill_number") >= 0),
        ("chk_ship_after_dispense", lambda: F.col("ship_date") >= F.col("dispense_date")),
        ("chk_deliver_after_ship", lambda: F.col("delivery_date") >= F.col("ship_date")),
    ),
    foreign_keys=(ForeignKey("dispensing_events_claim_id_fkey", "claim_id", "claims", "claim_id"),),
    timestamps=("created_at",),
    feed=True,
    defaults={"refill_number": 0},
)

AUDIT_COLUMNS = (
    ("log_id", T.LongType()), ("table_name", TEXT), ("record_id", TEXT), ("action", TEXT), ("changed_by", TEXT),
    ("changed_at", TS), ("old_values", TEXT), ("new_values", TEXT),
)

AUDIT_LOG = TableSpec(
    name="audit_log",
    key="log_id",
    columns=AUDIT_COLUMNS,
    raw_columns=(),
    required=("log_id", "table_name", "record_id", "action"),
    unique=(("audit_log_pkey", "log_id"),),
    lengths={"table_name": 50, "record_id": 20, "action": 10, "changed_by": 50},
    checks=(("audit_log_action_check", _in("action", AUDIT_ACTIONS)),),
    defaults={"changed_by": "current_user", "changed_at": "now"},
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in (PAYERS, DRUGS, PRESCRIBERS, PATIENTS, CLAIMS, DISPENSING)
}

AUDIT_SCHEMA = AUDIT_LOG.schema
