"""Ledger consistency checks and reconciliation against wallets and loan repayments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import TOTAL, money_sum, zero_if_null
from loanloom.operators import running
from loanloom.operators.joins import union_by_name
from loanloom.operators.versions import deduplicate
from loanloom.sources.payments import deduplicate_instalments, posted_repayments

# Sort key that defines the posting order of entries within a wallet.
BOOKING_ORDER = ("created_at", "id")
_MOVEMENT_COLUMNS = ("wallet_id", *BOOKING_ORDER, "amount", "balance_before")


def find_inconsistent_entries(ledger: DataFrame) -> DataFrame:
    """Find entries whose balances conflict with their amount or the wallet's previous entry."""
    with_previous = running.measure(
        deduplicate(ledger, *_MOVEMENT_COLUMNS, "balance_after"),
        ["wallet_id"],
        BOOKING_ORDER,
        previous=running.previous_row("id", "balance_after"),
    )
    return with_previous.selectExpr(
        "id AS entry_id",
        "wallet_id",
        "previous.id AS previous_id",
        f"cast(balance_after - balance_before - amount AS {TOTAL}) AS sum_error",
        f"cast(balance_before - previous.balance_after AS {TOTAL}) AS chain_error",
    ).filter("sum_error != 0 OR chain_error != 0")


def compute_running_balances(ledger: DataFrame) -> DataFrame:
    """Compute each entry's running net amount and the drift of its recorded balance."""
    running_totals = running.measure(
        deduplicate(ledger, *_MOVEMENT_COLUMNS, "balance_after"),
        ["wallet_id"],
        BOOKING_ORDER,
        entry_no=running.row_number(),
        net=running.total("amount"),
        opening=running.first_row("balance_before"),
    )
    return running_totals.selectExpr(
        "id AS entry_id",
        "wallet_id",
        "entry_no",
        f"cast(net AS {TOTAL}) AS net_to_date",
        f"cast(balance_after - coalesce(opening.balance_before, 0) - net AS {TOTAL}) AS drift",
    )


def reconcile_wallets(wallets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each wallet's stored balance with its opening balance plus all ledger entries."""
    opening_balance = zero_if_null(F.min_by("balance_before", F.struct(*BOOKING_ORDER)))
    closing_balance = (opening_balance + F.sum("amount")).cast(TOTAL)
    entries_by_wallet = deduplicate(ledger, *_MOVEMENT_COLUMNS).groupBy("wallet_id")
    ledger_balances = entries_by_wallet.agg(
        F.count("*").alias("entries"), closing_balance.alias("implied")
    )
    stored_balances = wallets.selectExpr(
        "id AS wallet_id", "coalesce(balance, 0) AS stored"
    )
    return stored_balances.join(ledger_balances, "wallet_id", "full").selectExpr(
        "wallet_id",
        "coalesce(entries, 0) AS entries",
        "stored AS stored_balance",
        "implied AS ledger_balance",
        f"cast(stored - implied AS {TOTAL}) AS difference",
        """CASE WHEN stored IS NULL THEN 'no_wallet'
                WHEN implied IS NULL THEN 'no_entries'
                WHEN stored = implied THEN 'balanced'
                ELSE 'drift' END AS result""",
    )


def reconcile_repayments(
    loans: DataFrame, payments: DataFrame, ledger: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Compare each loan's repaid total across payments, the ledger and the repayment schedule."""
    debits = ledger.filter("transaction_type = 'loan_repayment' AND amount < 0")
    combined = union_by_name(
        loans.selectExpr("id AS loan_id", "true AS is_known"),
        posted_repayments(payments).selectExpr("loan_id", "amount AS payments_total"),
        debits.dropDuplicates(["id"]).selectExpr("loan_id", "-amount AS ledger_total"),
        deduplicate_instalments(schedule).selectExpr(
            "loan_id", "paid_amount AS schedule_total"
        ),
    )
    total_columns = ("payments_total", "ledger_total", "schedule_total")
    return (
        combined.groupBy("loan_id")
        .agg(
            F.bool_or("is_known").alias("is_known"),
            *[money_sum(name).alias(name) for name in total_columns],
        )
        .filter("is_known")
        .select(
            "loan_id",
            *total_columns,
            (F.least(*total_columns) == F.greatest(*total_columns)).alias(
                "in_agreement"
            ),
        )
    )
