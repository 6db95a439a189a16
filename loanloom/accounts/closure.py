"""Process deletion requests by soft-deleting accounts or purging them from every table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import history, trail
from loanloom.operators.joins import (
    add_exists_flag,
    materialize_distinct_ids,
    join_lookup,
    union_by_name,
)
from loanloom.operators.versions import latest
from loanloom.session import materialize
from loanloom.sources.extracts import lowercase_codes
from loanloom.sources.store import TableStore, replace

ACCOUNTS_TABLE = "user_accounts"
UNMATCHED_REQUESTS_TABLE = "unmatched_deletion_requests"
RESTRICTED_USERS_TABLE = "restricted_users"

# User foreign keys with ON DELETE SET NULL semantics: the user does not own these rows.
SET_NULL_COLUMNS = {
    "loan": "lender_id",
    "loan_application": "reviewed_by",
    "audit_log": "user_id",
}


def get_deletion_requests(audit_log: DataFrame) -> DataFrame:
    """Return the deletion requests, with the target user's id as `id`."""
    return history.search(audit_log, action="delete_requested").selectExpr(
        "id AS request_id", "record_id AS id", "created_at AS requested_at"
    )


def close_accounts(
    store: TableStore, users: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Write all accounts with their status, plus unmatched requests, and return the accounts."""
    requests = get_deletion_requests(audit_log)
    closures = requests.groupBy("id").agg(F.min("requested_at").alias("closed_at"))
    status = (
        F.when(F.isnotnull("closed_at"), "closed")
        .when(~F.col("is_active"), "suspended")
        .otherwise("active")
    )
    accounts = users.drop("password_hash", "kyc").join(closures, "id", "left")
    store.commit(
        replace(ACCOUNTS_TABLE, accounts.withColumn("status", status)),
        replace(
            UNMATCHED_REQUESTS_TABLE,
            join_lookup(requests, users.select("id"), "id", how="left_anti"),
        ),
    )
    return store.read(ACCOUNTS_TABLE)


def purge_users(store: TableStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Purge users with deletion requests and return the effect on each affected record.

    Applicants and borrowers must be retained. Other users are deleted, cascading to their wallets
    and ledger entries. Remaining references are set to null, including in the store's own audit
    trail. Purged copies of the raw `tables` are written as `purged_<table>`.
    """
    current_tables = {**tables, "loan": latest(tables["loan"])}
    requesting_users = materialize(_get_users_requesting_deletion(current_tables))
    user_ids = materialize_distinct_ids(requesting_users.filter("NOT is_restricted"))
    wallet_ids = materialize_distinct_ids(
        _filter_by_ids(tables["wallet_account"], "user_id", user_ids)
    )
    cascade_deletes = {
        "app_user": ("id", user_ids),
        "wallet_account": ("user_id", user_ids),
        "transaction_ledger": ("wallet_id", wallet_ids),
    }
    restricted_users = requesting_users.filter("is_restricted").select("id")
    writes = [replace(RESTRICTED_USERS_TABLE, restricted_users)]
    effects = [_label_purge_effect("app_user", restricted_users, "restricted")]
    for table, (column, deleted_ids) in cascade_deletes.items():
        retained_rows = join_lookup(
            tables[table], deleted_ids.toDF(column), column, how="left_anti"
        )
        writes.append(replace(f"purged_{table}", retained_rows))
        effects.append(
            _label_purge_effect(
                table, _filter_by_ids(tables[table], column, deleted_ids), "deleted"
            )
        )
    for table, column in SET_NULL_COLUMNS.items():
        writes.append(
            replace(
                f"purged_{table}", _nullify_references(tables[table], column, user_ids)
            )
        )
        effects.append(
            _label_purge_effect(
                table,
                _filter_by_ids(current_tables[table], column, user_ids),
                "set_null",
            )
        )
    if (stored_audit_log := store.find(trail.AUDIT_LOG_TABLE)) is not None:
        writes.append(
            replace(
                trail.AUDIT_LOG_TABLE,
                _nullify_references(stored_audit_log, "user_id", user_ids),
            )
        )
    store.commit(*writes)
    return union_by_name(*effects).distinct()


def _get_users_requesting_deletion(tables: Mapping[str, DataFrame]) -> DataFrame:
    requested_ids = (
        get_deletion_requests(lowercase_codes(tables["audit_log"]))
        .select("id")
        .distinct()
    )
    matched_users = requested_ids.join(tables["app_user"].select("id").distinct(), "id")
    customer_ids = tables["loan_application"].select("applicant_id")
    customer_ids = customer_ids.union(tables["loan"].select("borrower_id"))
    return add_exists_flag(matched_users, "id", customer_ids, "is_restricted")


def _filter_by_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return join_lookup(df, ids.toDF(column), column, how="left_semi")


def _nullify_references(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    joined = join_lookup(df, ids.selectExpr(f"id AS {column}", "id AS gone"), column)
    return joined.withColumn(column, F.nullif(column, "gone")).drop("gone")


def _label_purge_effect(table: str, df: DataFrame, effect: str) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS table_name", "id AS record_id", f"'{effect}' AS effect"
    )
