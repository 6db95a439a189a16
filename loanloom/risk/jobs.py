"""Risk jobs that run on a folder of source extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.domain import BUSINESS_DATE
from loanloom.functions.dates import month_ends_before
from loanloom.ledger.books import Books
from loanloom.risk import (
    anomalies,
    assessments,
    default_model,
    delinquency,
    exposure,
    misuse,
    rings,
    vintages,
    yields,
)
from loanloom.session import materialize
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore, replace, replace_partitions

BUCKET_HISTORY = "delinquency_history"
WALLET_BASELINES = "wallet_norms"
WALLET_SCORES = "wallet_scores"
SNAPSHOT_MONTHS = 13


def application_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every application from its applicant's credit score, active loans and debt."""
    source = Extracts(spark, data_dir)
    applications = source.read("loan_application")
    schedule = source.read("repayment_schedule")
    return exposure.score_applications(
        applications, source.users(), source.loans(), schedule
    )


def active_loan_cap(
    spark: SparkSession, data_dir: str, *, cap: int = exposure.MAX_ACTIVE_LOANS
) -> DataFrame:
    """Find loans that exceed the per-borrower cap on active loans."""
    return exposure.loans_over_cap(Extracts(spark, data_dir).loans(), cap)


def credit_tier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, debt, risk-weighted exposure and expected loss by credit tier."""
    source = Extracts(spark, data_dir)
    return exposure.exposure_by_tier(
        source.users(), source.loans(), source.read("ref_entry")
    )


def payments_due(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """List pending instalments that are due, after applying the postings in `store_dir`."""
    return delinquency.due_instalments(
        Books.open(spark, data_dir, store_dir).instalments(), as_of
    )


def delinquency_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    min_days: int | None = None,
) -> DataFrame:
    """List overdue active loans with risk levels, after applying the postings in `store_dir`."""
    books = Books.open(spark, data_dir, store_dir)
    return delinquency.overdue_loans(
        books.loans(),
        books.instalments(),
        books.payments(),
        books.source.users(),
        as_of,
        min_days,
    )


def delinquency_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    months: int = SNAPSHOT_MONTHS,
) -> DataFrame:
    """Compute delinquency buckets for recent month ends and overwrite those history partitions."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    dates = month_ends_before(as_of, months)
    states = delinquency.loan_states(
        source.read("loan"), source.read("repayment_schedule"), dates
    )
    buckets = delinquency.assign_buckets(states)
    store.commit(replace_partitions(BUCKET_HISTORY, buckets, "snapshot_date", dates))
    return store.read(BUCKET_HISTORY)


def delinquency_roll_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    months: int = SNAPSHOT_MONTHS,
) -> DataFrame:
    """Compute month-over-month roll rates between delinquency buckets for active loans."""
    source = Extracts(spark, data_dir)
    dates = month_ends_before(as_of, months)
    states = delinquency.loan_states(
        source.read("loan"), source.read("repayment_schedule"), dates
    )
    return delinquency.roll_rates(states)


def loan_vintage_losses(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute cumulative default and loss rates by monthly loan cohort and months on book."""
    return vintages.vintage_losses(Extracts(spark, data_dir).read("loan"), as_of)


def loan_realized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each closed loan's internal rate of return from its repayment cash flows."""
    source = Extracts(spark, data_dir)
    return yields.realized_yields(source.loans(), source.read("payment"))


def default_probability_model(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    test_from: date = default_model.TEST_FROM,
) -> DataFrame:
    """Train on closed loans, save the model and predict each application's default probability."""
    examples = _materialize_examples(Extracts(spark, data_dir), test_from)
    store = TableStore(spark, store_dir)
    default_model.train(store, examples, test_from)
    predictions = default_model.score(
        examples, default_model.get_registry_entry(store).path
    )
    return predictions.select(
        "application_id", "split", "label", "probability_of_default"
    )


def application_risk_assessment(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
    model_version: int | None = None,
    review_from: float = assessments.REVIEW_THRESHOLD,
    decline_from: float = assessments.DECLINE_THRESHOLD,
) -> DataFrame:
    """Upsert each application's risk score, grade, probability of default and recommendation.

    The probability comes from a saved model, by default the latest version. If the store has no
    model, one is trained first.
    """
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    examples = _materialize_examples(source, default_model.TEST_FROM)
    if default_model.MODELS not in store.tables():
        default_model.train(store, examples, default_model.TEST_FROM)
    model = default_model.get_registry_entry(store, model_version)
    scored_df = exposure.add_risk_score(
        source.read("loan_application"), source.users(), source.loans()
    )
    predictions = default_model.score(examples, model.path)
    model_name = f"default-v{model.version}"
    assessments_df = assessments.assess_applications(
        scored_df, predictions, model_name, review_from, decline_from
    )
    assessments.upsert_assessments(store, assessments_df, day)
    return store.read(assessments.ASSESSMENTS).select(assessments_df.columns)


def fraud_rings(
    spark: SparkSession, data_dir: str, *, max_holders: int = rings.MAX_HOLDERS
) -> DataFrame:
    """Group accounts linked directly or transitively by a shared phone, document or IP address."""
    source = Extracts(spark, data_dir)
    return rings.find_rings(source.users(), source.read("audit_log"), max_holders)


def suspicious_wallet_scores(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Fit wallet behaviour baselines and rank all wallets for the fraud alert queue."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    ledger = source.read("transaction_ledger")
    wallets = source.read("wallet_account")
    features = materialize(anomalies.build_wallet_features(ledger, wallets))
    baselines = materialize(anomalies.fit_baselines(features))
    ranked_wallets = anomalies.rank_wallets(features, baselines)
    store.commit(
        replace(WALLET_BASELINES, baselines), replace(WALLET_SCORES, ranked_wallets)
    )
    return store.read(WALLET_SCORES)


def gateway_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past cases to score wallets for card testing, muling, structuring and takeover."""
    source = Extracts(spark, data_dir)
    features = misuse.build_misuse_features(source.read("gateway_entry"))
    return misuse.score_wallets(features, source.read("fraud_case"))


def _materialize_examples(source: Extracts, test_from: date) -> DataFrame:
    applications = source.read("loan_application")
    user_versions = source.read("app_user")
    return materialize(
        default_model.build_examples(
            applications, source.loans(), user_versions, test_from
        )
    )
