"""Logistic regression default model, trained on closed loans using application-time features."""

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanloom.functions.credit import grade_rank
from loanloom.functions.dates import time_literal
from loanloom.operators.asof import join_as_of
from loanloom.operators.joins import filter_by_values
from loanloom.session import create_local_df
from loanloom.sources.store import TableStore, append

MODELS = "default_models"
TEST_FROM = date(2025, 1, 1)

# Fallback probability of default, used until the training data contains both classes.
PRIOR = 0.05

# Each feature is 0 for a typical applicant, and nulls are imputed as 0. Monetary amounts are used
# only as ratios to income, making them currency-independent, and outliers are clipped.
FEATURES = {
    "score": "(score - 680) / 100",
    "no_score": "int(score IS NULL)",
    "grade": "grade - 3",
    "debt_to_income": "ln(least(greatest(coalesce(existing_debt / income, 1), 0.05), 20))",
    "amount_to_income": "ln(least(greatest(coalesce(amount / income, 1), 0.05), 20))",
    "no_budget": "int(income IS NULL OR existing_debt IS NULL)",
    "term": "ln(least(greatest(term_months, 1), 60) / 12)",
    "over_a_year": "int(term_months > 12)",
    "collateral": "int(collateral_flag)",
}

_REGISTRY_SCHEMA = """
    version int, path string, test_from date, train_rows bigint, test_rows bigint,
    test_auc double, grade_only_auc double"""


def build_examples(
    applications: DataFrame, loans: DataFrame, user_versions: DataFrame, test_from: date
) -> DataFrame:
    """Return each application's `label`, time-based `split` and feature array (`signals`).

    Uses the credit score as of the application time to avoid target leakage.
    """
    labels = (
        loans.filter("status IN ('defaulted', 'paid_off')")
        .groupBy(F.col("application_id").alias("id"))
        .agg(F.expr("max(int(status = 'defaulted')) AS label"))
    )
    score_history = user_versions.selectExpr(
        "id AS applicant_id", "updated_at AS created_at", "credit_score"
    ).distinct()
    enriched_df = join_as_of(
        applications,
        score_history,
        "applicant_id",
        "created_at",
        "id",
        into="applicant",
    )
    features_sql = ", ".join(
        f"coalesce(double({expr}), 0)" for expr in FEATURES.values()
    )
    is_before_cutoff = F.col("created_at") < time_literal(test_from)
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    credit_score = F.col("applicant.credit_score")
    return (
        enriched_df.join(labels, "id", "left")
        .withColumns(
            {
                "score": F.when(credit_score.between(300, 850), credit_score),
                "income": F.expr(
                    "if(monthly_income > 0, double(monthly_income), NULL)"
                ),
                "grade": F.coalesce(grade_rank("risk_band"), F.lit(3)),
                "split": split,
            }
        )
        .withColumn("signals", F.expr(f"array({features_sql})"))
        .selectExpr("id AS application_id", "split", "label", "grade", "signals")
    )


def train(store: TableStore, examples: DataFrame, test_from: date) -> None:
    """Fit on the train split of the materialized `examples` and save a new model version.

    The registry entry records the model's test AUC and that of a grade-only baseline.
    """
    label_counts_df = (
        examples.filter("label IS NOT NULL").groupBy("split", "label").count()
    )
    counts = {
        (split, label): count for split, label, count in label_counts_df.collect()
    }
    train_counts = [counts.get(("train", label), 0) for label in (0, 1)]
    test_counts = [counts.get(("test", label), 0) for label in (0, 1)]

    version, path = store.commits + 1, None
    if all(train_counts):
        path = f"{store.root}/models/default-v{version}-{uuid.uuid4().hex[:8]}"
        estimator = LogisticRegression(regParam=0.01, tol=1e-4)
        estimator.fit(_with_features(examples.filter("split = 'train'"))).save(path)

    test_predictions = score(examples.filter("split = 'test'"), path)
    score_cols = F.col("probability_of_default"), F.col("grade").cast("double")
    aucs = [
        _area_under_roc(test_predictions, col) if all(test_counts) else None
        for col in score_cols
    ]
    entry = version, path, test_from, sum(train_counts), sum(test_counts), *aucs
    store.commit(
        append(MODELS, create_local_df(store.spark, [entry], _REGISTRY_SCHEMA))
    )


def get_registry_entry(store: TableStore, version: int | None = None) -> Row:
    """Return the model registry entry for `version`, defaulting to the latest."""
    entry = (
        filter_by_values(store.read(MODELS), version=version)
        .orderBy(F.desc("version"))
        .first()
    )
    if entry is None:
        raise LookupError(f"{store.root} has no default model of version {version}")
    return entry


def score(df: DataFrame, model_path: str | None) -> DataFrame:
    """Add `probability_of_default` from a saved model, or the prior if there is none."""
    if model_path is None:
        return df.withColumn("probability_of_default", F.lit(PRIOR))
    predictions = LogisticRegressionModel.load(model_path).transform(_with_features(df))
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(*df.columns, probability.alias("probability_of_default"))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("signals")))


def _area_under_roc(predictions: DataFrame, score_col: Column) -> float:
    evaluation_df = predictions.select(score_col.alias("rawPrediction"), "label")
    return BinaryClassificationEvaluator().evaluate(evaluation_df)
