"""Build audit entries for changes made by jobs and changes detected in the extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import ColumnOrName, as_column
from loanloom.functions.documents import json_object
from loanloom.operators import running
from loanloom.operators.joins import union_by_name, anti_join
from loanloom.operators.versions import earliest
from loanloom.sources.store import TableStore, Write, append

AUDIT_LOG_TABLE = "audit_log"
SOURCE_CHANGES_TABLE = "audit_source_changes"


def entries(
    df: DataFrame,
    action: str | Column,
    table: str,
    *,
    record_id: str,
    actor: ColumnOrName,
    at: ColumnOrName,
    new: Column,
    old: Column | None = None,
) -> DataFrame:
    """Build one audit entry per row; `old` and `new` are JSON string columns."""
    return df.select(
        as_column(actor).cast("bigint").alias("user_id"),
        F.lit(action).alias("action"),
        F.lit(table).alias("table_name"),
        F.col(record_id).alias("record_id"),
        F.lit(old).cast("string").alias("old_values"),
        new.alias("new_values"),
        as_column(at).alias("created_at"),
    )


def build_user_insert_entries(new_users: DataFrame) -> DataFrame:
    """Build an INSERT entry for each new user."""
    profile_json = json_object(
        **{name: name for name in ("email", "full_name", "role", "credit_score")}
    )
    return entries(
        new_users,
        "INSERT",
        "user",
        record_id="id",
        actor="id",
        at="updated_at",
        new=profile_json,
    )


def build_update_entries(
    table: str,
    before: DataFrame,
    after: DataFrame,
    tracked_columns: Sequence[str],
    owner: str,
) -> DataFrame:
    """Build an UPDATE entry for each `id` whose tracked columns differ between two snapshots."""
    joined = after.join(
        before.select("id", F.struct(*tracked_columns).alias("old")), "id"
    )
    return entries(
        _filter_changed_rows(joined, tracked_columns),
        "UPDATE",
        table,
        record_id="id",
        actor=owner,
        at="updated_at",
        old=F.col("old_values"),
        new=F.col("new_values"),
    )


def build_source_change_entries(
    user_versions: DataFrame, loan_versions: DataFrame
) -> DataFrame:
    """Build entries for new users and for loan status or balance changes in the extracts."""
    tracked_columns = ("status", "outstanding_balance")
    versions = loan_versions.select(
        "id", "updated_at", "borrower_id", *tracked_columns
    ).distinct()
    with_previous = running.measure(
        versions, ["id"], ["updated_at"], old=running.previous_row(*tracked_columns)
    )
    loan_updates = _filter_changed_rows(
        with_previous.filter("old IS NOT NULL"), tracked_columns
    ).selectExpr(
        "'loan' AS table_name",
        "id AS record_id",
        "updated_at AS changed_at",
        "'UPDATE' AS action",
        "borrower_id AS user_id",
        "old.status AS old_status",
        "status AS new_status",
        "old.outstanding_balance AS old_balance",
        "outstanding_balance AS new_balance",
        "old_values",
        "new_values",
    )
    user_inserts = build_user_insert_entries(earliest(user_versions)).withColumnRenamed(
        "created_at", "changed_at"
    )
    return union_by_name(loan_updates, user_inserts)


def append_source_changes(store: TableStore, changes: DataFrame) -> Write:
    """Return a write that appends the entries not yet stored."""
    existing = store.find(SOURCE_CHANGES_TABLE)
    return append(
        SOURCE_CHANGES_TABLE,
        anti_join(changes, existing, "table_name", "record_id", "changed_at"),
    )


def _filter_changed_rows(df: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Keep rows whose tracked columns differ from the `old` struct, adding both states as JSON."""
    has_changed = " OR ".join(
        f"old.{name} IS DISTINCT FROM {name}" for name in tracked_columns
    )
    return df.filter(has_changed).withColumns(
        {
            "old_values": json_object(
                **{name: f"old.{name}" for name in tracked_columns}
            ),
            "new_values": json_object(**{name: name for name in tracked_columns}),
        }
    )
