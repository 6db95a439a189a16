"""Check the source database's value and uniqueness constraints on the landed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.domain import OPEN_APPLICATION_STATUSES
from loanloom.functions.text import normalize_text
from loanloom.operators.joins import add_exists_flag, join_lookup, union_by_name
from loanloom.operators.rules import explode_violations, at_least, one_of, positive
from loanloom.quality.validation import (
    PRINCIPAL_RULE,
    RATE_RULE,
    ROLE_RULE,
    SCORE_RULE,
    TERM_RULE,
)

# Values allowed by the source schema for each enum column.
KYC_STATUSES = ("pending", "approved", "rejected")
WALLET_STATUSES = ("active", "frozen", "closed")
APPLICATION_STATUSES = (*OPEN_APPLICATION_STATUSES, "approved", "rejected", "withdrawn")
FUNDED_LOAN_STATUSES = ("active", "paid_off", "defaulted", "cancelled")
INSTALMENT_STATUSES = ("pending", "paid", "overdue", "partial")
TRANSACTION_TYPES = (
    "deposit",
    "withdrawal",
    "loan_disbursement",
    "loan_repayment",
    "fee",
    "interest",
    "transfer",
)

CONSTRAINTS = {
    "app_user": (SCORE_RULE, ROLE_RULE, one_of("kyc.status", KYC_STATUSES)),
    "wallet_account": (at_least("balance", 0), one_of("status", WALLET_STATUSES)),
    "loan_application": (
        positive("amount"),
        TERM_RULE,
        RATE_RULE,
        one_of("status", APPLICATION_STATUSES),
    ),
    "loan": (
        PRINCIPAL_RULE,
        TERM_RULE,
        RATE_RULE,
        at_least("outstanding_balance", 0),
        one_of("status", FUNDED_LOAN_STATUSES),
    ),
    "transaction_ledger": (one_of("transaction_type", TRANSACTION_TYPES),),
    "repayment_schedule": (
        at_least("principal_amount", 0),
        at_least("interest_amount", 0),
        at_least("paid_amount", 0),
        one_of("status", INSTALMENT_STATUSES),
    ),
}

USER_HEALTH_CHECKS = {"user_email_null": "email IS NULL"}
LOAN_HEALTH_CHECKS = {
    "loan_borrower_null": "borrower_id IS NULL",
    "loan_principal_null": "principal_amount IS NULL",
    "loan_rate_over_100": "interest_rate > 100",
    "loan_principal_not_positive": PRINCIPAL_RULE.broken_if,
    "loan_term_not_positive": TERM_RULE.broken_if,
    "loan_orphan": "NOT borrower_known",
}


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record and column that violates a table constraint; nulls always pass."""
    violation_dfs = [
        explode_violations(df, CONSTRAINTS[table], "id").selectExpr(
            f"'{table}' AS table_name", "id AS record_id", "field AS column_name"
        )
        for table, df in tables.items()
    ]
    return union_by_name(*violation_dfs).distinct()


def count_failures(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each named predicate in a single scan; return one row per check."""
    count_exprs = [
        f"count_if({predicate}) AS {name}" for name, predicate in checks.items()
    ]
    totals_df = df.selectExpr("count(*) AS rows_checked", *count_exprs)
    unpivoted_df = totals_df.unpivot(
        "rows_checked", list(checks), "check_name", "violations"
    )
    return unpivoted_df.select("check_name", "rows_checked", "violations")


def run_health_checks(users: DataFrame, loans: DataFrame) -> DataFrame:
    """Run the null, range and orphan checks that are reviewed before each load."""
    flagged_loans = add_exists_flag(
        loans, "borrower_id", users.select("id"), "borrower_known"
    )
    return union_by_name(
        count_failures(users, USER_HEALTH_CHECKS),
        count_failures(flagged_loans, LOAN_HEALTH_CHECKS),
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Find unique-key values shared by multiple ids, ignoring case and surrounding whitespace."""
    normalized_df = df.select(normalize_text(column).alias("key_value"), "id").filter(
        "key_value != ''"
    )
    key_counts = (
        normalized_df.distinct()
        .groupBy("key_value")
        .agg(
            F.count("*").alias("record_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    return key_counts.filter("record_count > 1").select(
        F.lit(column).alias("key_name"), "*"
    )


def find_currency_violations(wallets: DataFrame, ref_entries: DataFrame) -> DataFrame:
    """Find wallets whose currency is null, unsupported or used by the owner's earlier wallet."""
    normalized_wallets = wallets.withColumn("code", F.lower("currency"))
    supported_currencies = ref_entries.filter("ref_type = 'currency'").select(
        F.lower("code")
    )
    creation_order = F.struct(F.isnull("created_at"), "created_at", "id")
    first_wallets = normalized_wallets.groupBy("user_id", "code").agg(
        F.min_by("id", creation_order).alias("first_id")
    )
    violations_expr = """array(if(code IS NULL, 'missing_currency', NULL),
                        if(code IS NOT NULL AND NOT is_listed, 'unsupported_currency', NULL),
                        if(id != first_id, 'duplicate_currency', NULL))"""
    return (
        join_lookup(
            add_exists_flag(
                normalized_wallets, "code", supported_currencies, "is_listed"
            ),
            first_wallets,
            "user_id",
            "code",
        )
        .selectExpr("*", f"explode(array_compact({violations_expr})) AS problem")
        .selectExpr(
            "id AS wallet_id",
            "problem",
            "user_id",
            "currency",
            "if(problem = 'duplicate_currency', first_id, NULL) AS first_wallet_id",
        )
    )
