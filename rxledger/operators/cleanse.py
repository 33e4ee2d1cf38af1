"""Cleansing of raw extracts into warehouse rows.

Each raw table goes through the same shape of job:

1. keep the first row per primary key in file order (``keep_first``);
2. parse, trim and repair columns with built-in expressions;
3. label each row with the first reject rule it fails (``_reject``), in the
   rule order of its table, so a row counts under one rule only.

``stage`` returns step 3's rows (parsed columns, ingest columns, the raw text
of numerically bounded columns, and ``_reject``). ``kept`` keeps the rows
without a label, ``issue_counts`` counts the labels, and ``rejected_rows``
lists every dropped raw row with its reason, duplicates included.

Keep-first is ``row_number() == 1`` over the key in file order. Spark plans it
with a partial group limit before the shuffle, so even a key that holds a large
share of all rows reaches its reducer as one row per input split, and columns
that no caller reads are pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    failing_on_date, iso_date_or_null, iso_date_strict, money_or_zero, strip, truncated_int, upper_strip, whole_number,
)
from ..model import (
    CLAIM_STATUSES, COLD_CHAIN_BRANDS, DAYS_SUPPLY, GENDERS, INSURANCE_TYPES, PAYER_TYPES, TABLES,
)

ORDER = ("source_file", "line_no")
REJECT = "_reject"
DUPLICATE = "duplicate key"

# Reject rule labels, in the order each table applies them.
REJECT_LABELS = {
    "payers": ("payers: missing payer_id",),
    "drugs": ("drugs: missing drug_id", "drugs: invalid cost"),
    "prescribers": (),
    "patients": ("patients: invalid gender", "patients: invalid insurance type"),
    "claims": ("claims: invalid status",),
    "dispensing_events": (),
}


# ---------------------------------------------------------------- generic steps

def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """One row per ``key`` (all null keys are one key): the first in ``order``.

    Rows that tie on ``order`` are copies of one delivered line, so which copy
    survives does not matter. ``row_number() == 1`` lets the optimizer insert a
    partial group limit before the shuffle (each input split sends at most one
    row per key, so a hot key cannot flood one reducer) and still prune the
    columns a caller never reads down to the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).drop("_rank")


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """Label of the first rule whose condition holds, else null (one ordered ``when`` chain)."""
    chain = None
    for label, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain if chain is not None else F.lit(None).cast("string")


def not_in(c: str | Column, allowed: Sequence) -> Column:
    """True when the value is outside ``allowed``; a null is outside too."""
    c = F.col(c) if isinstance(c, str) else c
    return ~F.coalesce(c.isin(*allowed), F.lit(False))


def repair_domain(c: Column, allowed: Sequence, fallback) -> Column:
    """The value when it is in ``allowed``, else ``fallback`` (nulls included)."""
    return F.when(c.isin(*allowed), c).otherwise(F.lit(fallback))


def impute_when(c: Column, cond: Column, value) -> Column:
    """``value`` where ``cond`` holds and the value is null, else the value."""
    return F.when(cond & c.isNull(), F.lit(value)).otherwise(c)


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer text is kept whole, never cut."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def flag_in(c: Column, values: Sequence) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


# ------------------------------------------------------------ table cleansers

def _raw_copies(df: DataFrame, spec_name: str) -> list[Column]:
    spec = TABLES[spec_name]
    return [F.col(c).alias(f"_raw_{c}") for c in (*spec.money_bounds, *spec.small_bounds)]


def _payers(d: DataFrame) -> DataFrame:
    ptype = strip("payer_type")
    return d.select(
        "payer_id",
        strip("payer_name").alias("payer_name"),
        repair_domain(ptype, PAYER_TYPES, "Commercial").alias("payer_type"),
        *ORDER,
        first_failing([("payers: missing payer_id", F.col("payer_id").isNull())]).alias(REJECT),
    )


def _drugs(d: DataFrame, cold_chain_brands: Sequence[str]) -> DataFrame:
    cost = money_or_zero("avg_monthly_cost_usd")
    return d.select(
        "drug_id", "brand_name", "generic_name", "therapy_area", "manufacturer",
        cost.alias("avg_monthly_cost_usd"),
        F.lit(4).cast("smallint").alias("formulary_tier"),
        F.lit(True).alias("requires_prior_auth"),
        flag_in(F.col("brand_name"), cold_chain_brands).alias("is_cold_chain"),
        *ORDER,
        *_raw_copies(d, "drugs"),
        first_failing([
            ("drugs: missing drug_id", F.col("drug_id").isNull()),
            ("drugs: invalid cost", cost <= 0),
        ]).alias(REJECT),
    )


def _prescribers(d: DataFrame) -> DataFrame:
    return d.select(
        "prescriber_id",
        zero_pad(strip("npi"), 10).alias("npi"),
        strip("specialty").alias("specialty"),
        upper_strip("state").alias("state"),
        F.lit(True).alias("is_active"),
        *ORDER,
        F.lit(None).cast("string").alias(REJECT),
    )


def _patients(d: DataFrame) -> DataFrame:
    gender = strip("gender")
    insurance = strip("insurance_type")
    return d.select(
        "patient_id",
        gender.alias("gender"),
        whole_number("age").alias("age"),
        upper_strip("state").alias("state"),
        insurance.alias("insurance_type"),
        iso_date_strict("enrollment_date", "enrollment_date").alias("enrollment_date"),
        F.lit(True).alias("is_active"),
        *ORDER,
        *_raw_copies(d, "patients"),
        failing_on_date("enrollment_date", "enrollment_date", first_failing([
            ("patients: invalid gender", not_in(gender, GENDERS)),
            ("patients: invalid insurance type", not_in(insurance, INSURANCE_TYPES)),
        ])).alias(REJECT),
    )


def _claims(d: DataFrame) -> DataFrame:
    status = strip("claim_status")
    days = truncated_int("days_supply", 30)
    denied = status == F.lit("Denied")
    extra = [c for c in ("received_at",) if c in d.columns]
    return d.select(
        "claim_id", "patient_id", "drug_id", "prescriber_id", "payer_id",
        iso_date_strict("service_date", "service_date").alias("service_date"),
        status.alias("claim_status"),
        money_or_zero("billed_amount_usd").alias("billed_amount_usd"),
        money_or_zero("paid_amount_usd").alias("paid_amount_usd"),
        money_or_zero("patient_copay_usd").alias("patient_copay_usd"),
        "diagnosis_code",
        impute_when(F.col("denial_reason"), denied, "Unspecified").alias("denial_reason"),
        repair_domain(days, DAYS_SUPPLY, 30).cast("smallint").alias("days_supply"),
        truncated_int("quantity_dispensed", 1).alias("quantity_dispensed"),
        *ORDER, *extra,
        *_raw_copies(d, "claims"),
        failing_on_date(
            "service_date", "service_date", first_failing([("claims: invalid status", not_in(status, CLAIM_STATUSES))]),
        ).alias(REJECT),
    )


def _dispensing(d: DataFrame) -> DataFrame:
    extra = [c for c in ("received_at",) if c in d.columns]
    return d.select(
        "dispense_id", "claim_id",
        iso_date_or_null("dispense_date").alias("dispense_date"),
        iso_date_or_null("ship_date").alias("ship_date"),
        iso_date_or_null("delivery_date").alias("delivery_date"),
        "delivery_method", "pharmacist_notes",
        truncated_int("refill_number", 0).alias("refill_number"),
        truncated_int("days_to_ship", 0).alias("days_to_ship"),
        truncated_int("days_to_deliver", 0).alias("days_to_deliver"),
        *ORDER, *extra,
        *_raw_copies(d, "dispensing_events"),
        F.lit(None).cast("string").alias(REJECT),
    )


def parse_rows(deduped: DataFrame, table: str, cold_chain_brands: Sequence[str] = COLD_CHAIN_BRANDS) -> DataFrame:
    """Row-wise parsing, repairs and reject labels of one table, without deduplication."""
    builders: dict[str, Callable[[DataFrame], DataFrame]] = {
        "payers": _payers,
        "drugs": lambda d: _drugs(d, cold_chain_brands),
        "prescribers": _prescribers,
        "patients": _patients,
        "claims": _claims,
        "dispensing_events": _dispensing,
    }
    return builders[table](deduped)


def stage(raw: DataFrame, table: str, cold_chain_brands: Sequence[str] = COLD_CHAIN_BRANDS) -> DataFrame:
    """Deduplicated, parsed rows of a raw table with their reject label."""
    spec = TABLES[table]
    return parse_rows(keep_first(raw, spec.key), table, cold_chain_brands)


def kept(staged: DataFrame, table: str) -> DataFrame:
    """The cleansed table: staged rows without a reject label, in declared columns."""
    return staged.where(F.col(REJECT).isNull()).select(*TABLES[table].column_names)


def clean(raw: DataFrame, table: str, cold_chain_brands: Sequence[str] = COLD_CHAIN_BRANDS) -> DataFrame:
    return kept(stage(raw, table, cold_chain_brands), table)


def enrolments(raw_patients: DataFrame) -> DataFrame:
    """All valid enrolments of every patient instead of only the first line: one per patient and enrollment date."""
    lines = parse_rows(raw_patients, "patients").where(F.col(REJECT).isNull()).dropna(subset=["patient_id", "enrollment_date"])
    return keep_first(lines, ["patient_id", "enrollment_date"])


def issue_counts(staged: DataFrame) -> DataFrame:
    """(check, issue_count) for every reject rule that removed at least one row."""
    return (
        staged.where(F.col(REJECT).isNotNull())
        .groupBy(F.col(REJECT).alias("check"))
        .agg(F.count("*").alias("issue_count"))
    )


def duplicate_rows(raw: DataFrame, key: str) -> DataFrame:
    """Raw rows that keep-first drops as later copies of a key: key, source_file, line_no.

    Lines are first counted per (key, file, line), so a line delivered twice is
    one row with a count; the first line of each key contributes its count less
    one, every other line its full count.
    """
    lines = raw.groupBy(key, *ORDER).agg(F.count("*").alias("_copies"))
    firsts = raw.groupBy(key).agg(F.min(F.struct(*ORDER)).alias("_first"))
    joined = lines.join(firsts, lines[key].eqNullSafe(firsts[key])).drop(firsts[key])
    is_first = (F.col("source_file") == F.col("_first.source_file")) & (F.col("line_no") == F.col("_first.line_no"))
    extra = F.col("_copies") - F.when(is_first, 1).otherwise(0)
    return (
        joined.where(extra > 0)
        .select(key, *ORDER, F.explode(F.array_repeat(F.lit(1), extra.cast("int"))).alias("_n"))
        .drop("_n")
    )


def rejected_rows(raw: DataFrame, staged: DataFrame, table: str) -> DataFrame:
    """Every raw row the cleanser drops: table_name, key_value, reason, source_file, line_no."""
    key = TABLES[table].key
    dups = duplicate_rows(raw, key).select(
        F.lit(table).alias("table_name"), F.col(key).alias("key_value"), F.lit(DUPLICATE).alias("reason"), *ORDER
    )
    rules = staged.where(F.col(REJECT).isNotNull()).select(
        F.lit(table).alias("table_name"), F.col(key).alias("key_value"), F.col(REJECT).alias("reason"), *ORDER
    )
    return dups.unionByName(rules)
