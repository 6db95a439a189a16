"""Per-application risk assessments: score, grade, probability of default and recommendation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import date_literal
from loanloom.functions.money import ratio
from loanloom.operators.keys import assign_surrogate_keys
from loanloom.sources.merging import (
    AffectedRecords,
    read_max_surrogate_key,
    with_max_key_write,
)
from loanloom.sources.store import TableStore

ASSESSMENTS = "risk_assessments"

# Probabilities of default at or above which the recommendation is to review or decline.
REVIEW_THRESHOLD = 0.10
DECLINE_THRESHOLD = 0.30


def assess_applications(
    scored_df: DataFrame,
    predictions: DataFrame,
    model_version: str,
    review_from: float,
    decline_from: float,
) -> DataFrame:
    """Join risk-scored applications to their default predictions and add a recommendation."""
    probability = F.col("probability_of_default")
    income = F.col("monthly_income")
    recommendation = (
        F.when(probability >= decline_from, "DECLINE")
        .when(probability >= review_from, "REVIEW")
        .otherwise("APPROVE")
    )
    applications = scored_df.withColumnRenamed("id", "application_id")
    return applications.join(
        predictions.select("application_id", probability), "application_id"
    ).select(
        "application_id",
        "applicant_id",
        F.col("risk_score").alias("score"),
        F.col("risk_band").alias("grade"),
        F.when(income > 0, ratio("existing_debt", income, 25, 3)).alias("dti_ratio"),
        probability,
        F.lit(model_version).alias("model_version"),
        recommendation.alias("recommendation"),
    )


def upsert_assessments(store: TableStore, assessments_df: DataFrame, day: date) -> None:
    """Upsert assessments by `application_id`, reusing existing surrogate keys."""
    affected = AffectedRecords(store, assessments_df.select("application_id"))
    if (existing_df := affected.stored(ASSESSMENTS)) is not None:
        existing_keys = existing_df.select("application_id", "assessment_id")
        assessments_df = assessments_df.join(existing_keys, "application_id", "left")
    keyed_df = assign_surrogate_keys(
        assessments_df,
        "assessment_id",
        ["application_id"],
        read_max_surrogate_key(store, ASSESSMENTS),
    )
    write = affected.supersede(
        ASSESSMENTS, keyed_df.withColumn("assessed_on", date_literal(day))
    )
    store.commit(*with_max_key_write(store, write, "assessment_id"))
