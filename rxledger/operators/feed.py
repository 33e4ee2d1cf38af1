"""Reports on the raw claims feed itself: late arrivals, resubmissions and denial hot spots.

These read raw lines, not cleansed claims, because they describe how the feed
arrives. A line delivered twice (the same ``source_file`` and ``line_no``) is
one line, so raw rows are first collapsed on those two columns; the collapse is
a partial aggregation, so repeated lines are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import DENIED, pct, status_is
from ..functions.text import iso_date_or_null
from ..model import CLAIMS


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per delivered line (copies of a line are identical in every column)."""
    return raw.dropDuplicates(["source_file", "line_no"])


def late_claims_report(raw_claims: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per service month and raw payer id: lines and lines arriving more than ``late_after_days`` late."""
    lines = distinct_lines(raw_claims)
    service = iso_date_or_null("service_date")
    late = F.datediff(F.to_date("received_at"), service) > late_after_days
    return (
        lines.groupBy(F.trunc(service, "month").alias("month"), "payer_id")
        .agg(F.count("*").alias("lines"), F.count_if(late).alias("late_lines"))
        .withColumn("late_pct", pct("late_lines", "lines"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("payer_id").asc_nulls_last())
    )


def claim_resubmissions(raw_claims: DataFrame) -> DataFrame:
    """Claims sent on two or more distinct lines, with the number of distinct versions sent.

    A version is a distinct combination of the fourteen claim columns as raw
    text; ``versions`` counts distinct null-aware JSON encodings of them.
    """
    lines = distinct_lines(raw_claims).where(F.col("claim_id").isNotNull())
    # to_json keeps nulls distinct from empty text and is exact, so equal versions encode equally.
    encoded = F.to_json(F.struct(*[F.col(c) for c in CLAIMS.raw_columns]), {"ignoreNullFields": "false"})
    return (
        lines.groupBy("claim_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(encoded).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("lines") >= 2)
        .orderBy("claim_id")
    )


def denial_rate_by_payer_and_drug(claims: DataFrame) -> DataFrame:
    """Denial rate of every (payer, drug) pair present in the cleansed claims."""
    return (
        claims.groupBy("payer_id", "drug_id")
        .agg(F.count("*").alias("total_claims"), F.count_if(status_is(DENIED)).alias("denied_claims"))
        .withColumn("denial_rate_pct", pct("denied_claims", "total_claims"))
        .orderBy(F.col("payer_id").asc_nulls_last(), F.col("drug_id").asc_nulls_last())
    )
