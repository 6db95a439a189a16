"""Audit jobs that read from a directory of extracts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanloom.audit import history, trail
from loanloom.domain import BUSINESS_DATE
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore

RECENT_START_DATE = BUSINESS_DATE - timedelta(days=30)


def audit_from_changes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Derive and store audit entries for new users and for loan status and balance changes."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    changes = trail.build_source_change_entries(
        source.raw("app_user"), source.read("loan")
    )
    store.commit(trail.append_source_changes(store, changes))
    return store.read(trail.SOURCE_CHANGES_TABLE)


def audit_search(
    spark: SparkSession,
    data_dir: str,
    *,
    actor: int | None = None,
    action: str | None = None,
    table: str | None = None,
    record_id: int | None = None,
    since: date | None = None,
    newest: int | None = None,
) -> DataFrame:
    """Search the audit log by actor, action, table, record and start date, all optional."""
    audit_log = Extracts(spark, data_dir).read("audit_log")
    entries = history.search(audit_log, actor, action, table, since, record_id)
    if newest is not None:
        entries = entries.orderBy("created_at", "id", ascending=False).limit(newest)
    return entries.withColumnRenamed("id", "audit_id")


def audit_balance_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    actor: int | None = None,
    action: str | None = "update",
    table: str | None = None,
    since: date | None = RECENT_START_DATE,
) -> DataFrame:
    """Extract the old and new balances from recent wallet and loan updates."""
    audit_log = Extracts(spark, data_dir).read("audit_log")
    return history.extract_balance_changes(
        history.search(audit_log, actor, action, table, since)
    )


def audit_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest actor, timestamp and previous values for each audited record."""
    return history.summarize_record_history(Extracts(spark, data_dir).read("audit_log"))


def audit_by_action(
    spark: SparkSession, data_dir: str, *, recent_from: date = RECENT_START_DATE
) -> DataFrame:
    """Count total entries, recent entries and distinct actors by audit action and table."""
    return history.summarize_actions(
        Extracts(spark, data_dir).read("audit_log"), recent_from
    )


def ratings_list(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Extract the valid star ratings and comments that users submitted."""
    return history.ratings(Extracts(spark, data_dir).read("audit_log"), user_id)
