"""Referential integrity checks that classify foreign key values as matched, null or orphaned."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import add_exists_flag, join_lookup, union_by_name
from loanloom.session import materialize, create_local_df
from loanloom.sources.store import TableStore, replace

ORPHANS = "orphan_records"

# Child table -> {foreign key column: parent table}. Each table's primary key is its first column.
FOREIGN_KEYS = {
    "wallet_account": {"user_id": "app_user"},
    "loan_application": {"applicant_id": "app_user"},
    "loan_offer": {"app_id": "loan_application"},
    "loan": {
        "borrower_id": "app_user",
        "lender_id": "app_user",
        "application_id": "loan_application",
        "offer_id": "loan_offer",
    },
    "repayment_schedule": {"loan_id": "loan"},
    "payment": {
        "loan_id": "loan",
        "from_account_id": "wallet_account",
        "to_account_id": "wallet_account",
    },
    "transaction_ledger": {"loan_id": "loan", "wallet_id": "wallet_account"},
}


def check_foreign_keys(store: TableStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Store the orphaned records and return matched, null and orphan counts per foreign key.

    `tables` must already be deduplicated to one row per record.
    """
    state_counts = materialize(
        union_by_name(
            *[_check_child_references(child, tables) for child in FOREIGN_KEYS]
        )
    )
    orphans = state_counts.filter("state = 'orphan'").select(
        "foreign_key", "record_id", "missing_id"
    )
    store.commit(replace(ORPHANS, orphans))
    fk_names = [
        (f"{child}.{column}",)
        for child, keys in FOREIGN_KEYS.items()
        for column in keys
    ]
    count_exprs = [
        F.expr(f"sum(if(state = '{state}', count, 0)) AS {state}_rows")
        for state in ("matched", "null", "orphan")
    ]
    return (
        union_by_name(
            state_counts, create_local_df(store.spark, fk_names, "foreign_key string")
        )
        .groupBy("foreign_key")
        .agg(*count_exprs, F.count_distinct("missing_id").alias("missing_parents"))
    )


def _check_child_references(child: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Scan `child` once; return a row per orphan, plus matched and null counts per foreign key."""
    foreign_keys = FOREIGN_KEYS[child]
    child_df = tables[child].select(
        F.col(tables[child].columns[0]).alias("record_id"), *foreign_keys
    )
    for column, parent in foreign_keys.items():
        parent_ids = tables[parent].select(tables[parent].columns[0])
        child_df = add_exists_flag(child_df, column, parent_ids, f"{column}_known")
    stack_args = ", ".join(
        f"'{child}.{column}', {column}, {column}_known" for column in foreign_keys
    )
    references = child_df.selectExpr(
        "record_id",
        f"stack({len(foreign_keys)}, {stack_args}) AS (foreign_key, parent_id, is_known)",
    )
    state = F.when(F.col("is_known"), "matched").when(F.isnull("parent_id"), "null")
    return references.groupBy(
        "foreign_key",
        state.otherwise("orphan").alias("state"),
        F.when(state.isNull(), F.col("record_id")).alias("record_id"),
        F.when(state.isNull(), F.col("parent_id")).alias("missing_id"),
    ).count()


def find_orphaned_loans(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Return loans whose `borrower_id` is null or has no matching user."""
    borrowers = users.selectExpr("id AS borrower_id")
    return join_lookup(loans, borrowers, "borrower_id", how="left_anti").selectExpr(
        "id AS loan_id", "borrower_id", "lender_id", "status", "outstanding_balance"
    )


def summarize_wallet_ownership(wallets: DataFrame, users: DataFrame) -> DataFrame:
    """Count all wallets and those whose owner exists in `users`."""
    return add_exists_flag(
        wallets, "user_id", users.select("id"), "is_owned"
    ).selectExpr(
        "count(*) AS total_wallets", "count_if(is_owned) AS wallets_with_valid_users"
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and distinct record count of each raw table."""
    return union_by_name(
        *[
            df.selectExpr(
                f"'{table}' AS table_name",
                "count(*) AS row_count",
                f"count(DISTINCT {df.columns[0]}) AS record_count",
            )
            for table, df in tables.items()
        ]
    )
