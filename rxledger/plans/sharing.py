"""A copy of the claims for research that doesn't say who a patient is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length in bytes of the blocks that SHA-256 hashes; a longer secret is refused.
BLOCK = 64
#: The highest age given out; all above are shown as this one.
TOP_AGE = 90

SHARED_COLUMNS = (
    "patient_code", "year", "age", "gender", "state", "insurance_type", "payer_type", "specialty", "brand_name",
    "therapy_area", "diagnosis_code", "claim_status", "days_supply", "quantity_dispensed", "billed_amount_usd",
    "paid_amount_usd", "patient_copay_usd",
)


def keyed_code(column: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text column in lowercase hex; null for null.

    Equal ids get equal codes, and only a holder of the secret can compute or
    look one up. The two padded keys are part of the query plan, so keep plans
    and event logs of this job as safe as the secret.
    """
    if not 16 <= len(secret) <= BLOCK:
        raise ValueError(f"the secret must have 16 to {BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))), 256)


def deidentified_claims(wide: DataFrame, secret: bytes) -> DataFrame:
    """Every claim of the wide view with a code for its patient, the year of service and no ids, dates or free text."""
    age = F.when(F.col("age") >= TOP_AGE, F.lit(TOP_AGE)).otherwise(F.col("age")).cast("smallint")
    return wide.withColumns({"patient_code": keyed_code("patient_id", secret), "age": age}).select(*SHARED_COLUMNS)
