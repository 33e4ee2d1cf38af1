"""Risk scores learned with Spark MLlib.

Both models are logistic regressions over one-hot categories and a few
numeric features, fitted by MLlib's distributed L-BFGS: each iteration is one
pass of partial gradient sums over the partitions, so training scales with
the data and nothing is collected to the driver but the coefficients.

An unregularised logistic regression with one-hot drug and payer indicators
is calibrated on those groups: at the optimum, the mean predicted probability
of every drug (and every payer) equals its observed denial share.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DENIAL_CATEGORIES = ("drug_id", "payer_id", "specialty", "insurance_type", "service_month")
DENIAL_NUMBERS = ("days_supply", "quantity_dispensed", "log_billed")


def _features(categories, numbers) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categories]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categories], outputCols=[f"{c}_vec" for c in categories], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in categories] + list(numbers), outputCol="features")
    return [*idx, enc, asm]


def denial_features(wide: DataFrame) -> DataFrame:
    """Features known when a claim is submitted; never paid, copay or denial reason."""
    return wide.select(
        "claim_id", "claim_status",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ("drug_id", "payer_id", "specialty", "insurance_type")],
        F.coalesce(F.month("service_date").cast("string"), F.lit("(none)")).alias("service_month"),
        F.coalesce(F.col("days_supply").cast("double"), F.lit(30.0)).alias("days_supply"),
        F.coalesce(F.col("quantity_dispensed").cast("double"), F.lit(1.0)).alias("quantity_dispensed"),
        F.log1p(F.greatest(F.coalesce(F.col("billed_amount_usd").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_billed"),
    )


def denial_risk_scores(wide: DataFrame, max_iter: int = 200) -> DataFrame:
    """Denial probability of every Approved, Denied or Pending claim, learned from decided claims."""
    # The indexers and every solver iteration pass over the features: persist them once (memory, then disk).
    feats = denial_features(wide).persist()
    train = feats.where(F.col("claim_status").isin("Approved", "Denied")).withColumn(
        "label", (F.col("claim_status") == "Denied").cast("double")
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=max_iter, tol=1e-9)
    model = Pipeline(stages=[*_features(DENIAL_CATEGORIES, DENIAL_NUMBERS), lr]).fit(train)
    scored = model.transform(feats.where(F.col("claim_status").isin("Approved", "Denied", "Pending")))
    return scored.select("claim_id", vector_to_array("probability")[1].alias("denial_probability"))


LATE_CATEGORIES = ("delivery_method", "drug_id", "therapy_area", "dispense_weekday", "dispense_month")
LATE_NUMBERS = ("days_to_ship", "refill_number", "days_supply", "quantity_dispensed")


def late_delivery_features(events: DataFrame, claims: DataFrame, drugs: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Event features known at dispatch, with the label where the delivery date is known."""
    claim_cols = claims.select("claim_id", "drug_id", "days_supply", "quantity_dispensed")
    joined = events.join(claim_cols, "claim_id", "left").join(drugs.select("drug_id", "therapy_area"), "drug_id", "left")
    return joined.select(
        "dispense_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ("delivery_method", "drug_id", "therapy_area")],
        F.coalesce(F.dayofweek("dispense_date").cast("string"), F.lit("(none)")).alias("dispense_weekday"),
        F.coalesce(F.month("dispense_date").cast("string"), F.lit("(none)")).alias("dispense_month"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LATE_NUMBERS],
        F.when(F.col("delivery_date").isNotNull(), (F.col("days_to_deliver") > late_after_days).cast("double")).alias("label"),
    )


def fit_late_delivery(features: DataFrame, max_iter: int = 100, reg: float = 0.001):
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[*_features(LATE_CATEGORIES, LATE_NUMBERS), lr]).fit(features.where(F.col("label").isNotNull()))


def late_delivery_risk(events: DataFrame, claims: DataFrame, drugs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability that each event's delivery takes more than seven days, and the prediction."""
    feats = late_delivery_features(events, claims, drugs).persist()
    model = fit_late_delivery(feats)
    scored = model.transform(feats)
    p = vector_to_array("probability")[1]
    return scored.select(
        "dispense_id", p.alias("late_probability"), (p >= threshold).alias("predicted_late"),
        F.col("label").cast("boolean").alias("was_late"),
    )
