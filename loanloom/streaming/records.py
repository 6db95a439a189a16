"""Incremental updates to the current loans and the user history from their change feeds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import (
    broadcast_if_small,
    union_by_name,
    filter_by_range,
    anti_join,
)
from loanloom.operators.versions import earliest, latest
from loanloom.quality import validation
from loanloom.session import materialize, materialize_with_metric
from loanloom.sources.landing import USER_COLUMNS
from loanloom.sources.merging import (
    AffectedRecords,
    id_range_partition_expr,
    rebalance_for_write,
)
from loanloom.sources.store import Write, append
from loanloom.streaming.batches import Stream, StreamSink
from loanloom.warehouse import facts, user_history

CURRENT_LOANS = "current_loans"
QUARANTINED_LOANS = "quarantined_loans"
QUARANTINED_USERS = "quarantined_users"

_VERSION_KEY = ["id", "updated_at"]


def loan_ingest(loan_feed: DataFrame, users: DataFrame) -> Stream:
    """Upsert valid loan rows into the current loans and append one origination fact per loan."""
    return Stream("loan_ingest", loan_feed, partial(_merge_loans, users=users))


def user_versions(user_feed: DataFrame, ref_entries: DataFrame) -> Stream:
    """Merge valid user rows into the user dimension, correcting history for late-arriving rows."""
    user_changes = user_feed.select(*USER_COLUMNS)
    return Stream(
        "user_versions", user_changes, partial(_merge_users, ref_entries=ref_entries)
    )


def _merge_loans(target: StreamSink, batch: DataFrame, users: DataFrame) -> list[Write]:
    checked_loans = materialize(
        validation.check_loans(batch, _get_borrowers(batch, users))
    )
    valid_loans = validation.filter_valid_rows(checked_loans)
    affected = AffectedRecords(target.store, checked_loans.select("id"))
    existing = affected.stored(CURRENT_LOANS)
    merged = latest(
        union_by_name(
            valid_loans.withColumn("first_updated_at", F.col("updated_at")), existing
        ),
        first_seen=F.min("first_updated_at"),
    )
    current_loans = merged.drop("first_updated_at").withColumnRenamed(
        "first_seen", "first_updated_at"
    )
    new_facts = facts.originations(anti_join(earliest(valid_loans), existing, "id"))
    return [
        _quarantine(QUARANTINED_LOANS, checked_loans, affected),
        affected.supersede(CURRENT_LOANS, current_loans),
        *facts.append_new(target.store, facts.ORIGINATIONS, new_facts),
    ]


def _get_borrowers(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Return the users referenced by the loans, filtering by ID range to enable file skipping."""
    id_stats = F.expr(
        "array(count(*), nvl(min(borrower_id), 0), nvl(max(borrower_id), 0))"
    )
    borrower_ids, (id_count, min_id, max_id) = materialize_with_metric(
        loans.select("borrower_id").distinct(), id_stats
    )
    join_keys = broadcast_if_small(borrower_ids.toDF("id"), id_count)
    return filter_by_range(users, "id", min_id, max_id).join(
        join_keys, "id", "left_semi"
    )


def _merge_users(
    target: StreamSink, batch: DataFrame, ref_entries: DataFrame
) -> list[Write]:
    checked_users = validation.check_users(batch)
    rejected = AffectedRecords(
        target.store, validation.failed(checked_users).select("id")
    )
    return [
        _quarantine(QUARANTINED_USERS, checked_users, rejected),
        *user_history.merge(
            target.store, validation.filter_valid_rows(checked_users), ref_entries
        ),
    ]


def _quarantine(
    table: str, checked_rows: DataFrame, affected: AffectedRecords
) -> Write:
    invalid_rows = validation.failed(checked_rows).dropDuplicates(_VERSION_KEY)
    partition_expr = id_range_partition_expr("id")
    new_rows = anti_join(invalid_rows, affected.stored(table), *_VERSION_KEY)
    return append(table, rebalance_for_write(new_rows, partition_expr), partition_expr)
