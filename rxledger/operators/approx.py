"""Approximate aggregates for fast screens over very large claim volumes.

* distinct patients use mergeable HyperLogLog sketches with 2^14 registers,
  exact for small groups and within about 1% for any size;
* delivery-day quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) with rank error 1/accuracy;
* heavy-hitter drugs are counted per drug with a partial (map-side)
  aggregation, which on a shuffle engine is both exact and as cheap as
  merging frequency sketches: every split sends at most one row per drug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def approx_distinct_patients_by_month(claims: DataFrame, drugs: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct patients per service month and therapy area (null area its own group), in one pass."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", log_registers))
    return (
        claims.join(drugs.select("drug_id", "therapy_area"), "drug_id")
        .groupBy(F.trunc("service_date", "month").alias("month"), "therapy_area")
        .agg(estimate.cast("double").alias("patients_estimate"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("therapy_area").asc_nulls_last())
    )


def approx_delivery_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.99], accuracy)
    return (
        events.groupBy("delivery_method")
        .agg(F.count("*").alias("events"), q.alias("_q"))
        .select(
            "delivery_method", "events",
            F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
        .orderBy(F.col("delivery_method").asc_nulls_last())
    )


def approx_top_drugs(claims: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drugs carrying at least ``min_share`` of all claim lines, with their line counts."""
    per_drug = claims.groupBy("drug_id").agg(F.count("*").alias("_n")).withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    return (
        per_drug.where(F.col("_n") >= F.col("_total") * F.lit(min_share))
        .select("drug_id", F.col("_n").cast("double").alias("claims_estimate"))
        .orderBy(F.col("claims_estimate").desc(), F.col("drug_id").asc_nulls_last())
    )
