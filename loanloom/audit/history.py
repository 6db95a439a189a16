"""Audit log queries for user activity and record change history."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import time_literal
from loanloom.functions.documents import (
    decimal_member,
    integer_member,
    parse_object,
    text_member,
)
from loanloom.functions.money import MONEY, TOTAL
from loanloom.operators import running
from loanloom.operators.joins import filter_by_values, filter_by_range
from loanloom.operators.versions import deduplicate

MAX_COMMENT_LENGTH = 1000


def search(
    audit_log: DataFrame,
    actor: int | None = None,
    action: str | None = None,
    table: str | None = None,
    since: date | datetime | None = None,
    record_id: int | None = None,
) -> DataFrame:
    """Return the entries that match all given filters, deduplicated by `id`."""
    filtered = filter_by_values(
        audit_log,
        user_id=actor,
        action=action and action.lower(),
        table_name=table,
        record_id=record_id,
    )
    return filter_by_range(filtered, "created_at", low=since).dropDuplicates(["id"])


def extract_balance_changes(entries: DataFrame) -> DataFrame:
    """Extract old and new balances from wallet and loan entries; malformed JSON yields nulls."""
    parsed = entries.withColumns(
        {
            prefix: parse_object(entries.sparkSession, f"{prefix}_values")
            for prefix in ("old", "new")
        }
    )
    balance_columns = {
        f"{prefix}_balance": F.when(
            F.col("table_name") == "loan",
            decimal_member(prefix, "$.outstanding_balance", MONEY),
        ).otherwise(decimal_member(prefix, "$.balance", MONEY))
        for prefix in ("old", "new")
    }
    return (
        parsed.filter("table_name IN ('wallet_account', 'loan')")
        .withColumns(balance_columns)
        .selectExpr(
            "id AS audit_id",
            "table_name",
            "record_id",
            "user_id",
            "created_at",
            "old_balance",
            "new_balance",
            f"cast(new_balance - old_balance AS {TOTAL}) AS balance_change",
        )
    )


def summarize_record_history(audit_log: DataFrame) -> DataFrame:
    """Return the entry count, distinct actor count and latest entry for each audited record."""
    entries = audit_log.filter(
        "table_name IS NOT NULL AND record_id IS NOT NULL"
    ).dropDuplicates(["id"])
    entry_struct = F.struct(
        "created_at", "user_id", "action", "old_values", "new_values"
    )
    return (
        entries.groupBy("table_name", "record_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("user_id").alias("actors"),
            F.min("created_at").alias("first_at"),
            F.max_by(entry_struct, F.struct("created_at", "id")).alias("last"),
        )
        .selectExpr(
            "* EXCEPT (last)",
            "last.created_at AS last_at",
            "last.user_id AS last_user_id",
            "last.action AS last_action",
            "last.old_values AS previous_values",
            "last.new_values AS current_values",
        )
    )


def summarize_actions(audit_log: DataFrame, recent_from: date) -> DataFrame:
    """Count total entries, recent entries and distinct actors by action and table."""
    return (
        deduplicate(audit_log, "id", "action", "table_name", "user_id", "created_at")
        .groupBy("action", F.coalesce("table_name", F.lit("none")).alias("table_name"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("created_at") >= time_literal(recent_from)).alias(
                "recent_entries"
            ),
            F.count_distinct("user_id").alias("actors"),
            F.max("created_at").alias("last_at"),
        )
    )


def ratings(audit_log: DataFrame, user_id: int | None = None) -> DataFrame:
    """Return valid star ratings ranked newest first per reviewer, optionally for a single user."""
    submissions = filter_by_values(
        audit_log, action="rating_submitted", user_id=user_id
    )
    parsed = submissions.withColumn(
        "form", parse_object(audit_log.sparkSession, "new_values")
    ).select(
        F.col("id").alias("rating_id"),
        F.col("user_id").alias("reviewer_id"),
        integer_member("form", "$.rating").try_cast("int").alias("rating"),
        F.coalesce(text_member("form", "$.comment"), F.lit("")).alias("review_text"),
        "created_at",
    )
    valid_ratings = (
        parsed.dropDuplicates(["rating_id"])
        .filter("reviewer_id IS NOT NULL AND rating BETWEEN 1 AND 5")
        .filter(F.length("review_text") <= MAX_COMMENT_LENGTH)
    )
    ranked = running.measure(
        valid_ratings,
        ["reviewer_id"],
        ["created_at", "rating_id"],
        place=running.row_number(),
        ratings=running.group_size(),
    )
    return ranked.selectExpr(*valid_ratings.columns, "ratings - place + 1 AS recency")
