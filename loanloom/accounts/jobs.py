"""Account jobs that read from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.accounts import closure, onboarding, profiles
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore


def user_onboarding(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Normalise, validate and register users in bulk, enforcing unique email addresses."""
    user_versions = Extracts(spark, data_dir).read("app_user")
    outcomes = onboarding.register_users(TableStore(spark, store_dir), user_versions)
    return outcomes.selectExpr(
        "id AS user_id", "email", "role", "outcome", "phone_valid"
    )


def kyc_ingest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest each user's first identity document, storing its number only as a hash."""
    user_versions = Extracts(spark, data_dir).read("app_user")
    return onboarding.store_identity_records(
        TableStore(spark, store_dir), user_versions
    )


def user_soft_delete(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Mark accounts with a deletion request as closed, without deleting any rows."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    accounts = closure.close_accounts(store, source.users(), source.read("audit_log"))
    return accounts.selectExpr("id AS user_id", "email", "status", "closed_at")


def user_purge_cascade(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write table copies purged of users who requested erasure, and list the affected records."""
    source = Extracts(spark, data_dir)
    table_names = (
        "app_user",
        "wallet_account",
        "transaction_ledger",
        *closure.SET_NULL_COLUMNS,
    )
    return closure.purge_users(
        TableStore(spark, store_dir), {name: source.raw(name) for name in table_names}
    )


def user_profile_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redacted profiles for analysts, without secrets, full addresses or exact scores."""
    return profiles.redact_profiles(Extracts(spark, data_dir).users())


def recent_users(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the redacted profiles of the most recently registered users."""
    newest_first = F.desc("created_at"), F.desc("user_id")
    return user_profile_safe(spark, data_dir).orderBy(*newest_first).limit(count)


def user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's primary role and access rights, for access reviews."""
    return profiles.get_access_flags(Extracts(spark, data_dir).users())


def user_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by primary role and granted access roles."""
    return profiles.summarize_roles(Extracts(spark, data_dir).users())


def credit_distribution(
    spark: SparkSession, data_dir: str, *, step: int = 50
) -> DataFrame:
    """Compute a histogram of credit scores by tier."""
    return profiles.compute_score_distribution(Extracts(spark, data_dir).users(), step)


def contact_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with an invalid email or phone number, so that support can request a new one."""
    return profiles.find_invalid_contacts(Extracts(spark, data_dir).users())
