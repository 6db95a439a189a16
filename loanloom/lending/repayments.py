"""Post pending repayments against borrowers' wallets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import trail
from loanloom.functions.money import MONEY, TOTAL, zero_if_null
from loanloom.ledger.books import (
    Books,
    apply_loan_repayments,
    advance_updated_at,
    funds,
    sum_movements_by,
)
from loanloom.ledger.spending import debit_in_order
from loanloom.operators import running
from loanloom.operators.joins import join_lookup, union_by_name, anti_join
from loanloom.session import materialize
from loanloom.sources.payments import PAYMENT_ORDER, get_pending_repayments
from loanloom.sources.store import Write, append

POSTED_REPAYMENTS_TABLE = "posted_repayments"
REJECTED_REPAYMENTS_TABLE = "refused_repayments"


def validate_repayments(
    repayments: DataFrame, wallets: DataFrame, loans: DataFrame
) -> DataFrame:
    """Add wallet `funds`, the balance `owed`, and any `refusal` code unrelated to funds."""
    active_loans = loans.filter("status = 'active'").select(
        F.col("id").alias("loan_id"),
        "borrower_id",
        zero_if_null("outstanding_balance").alias("owed"),
    )
    wallet_funds = funds(wallets, "from_account_id")
    rejection_reason = (
        F.when(F.col("amount") <= 0, "invalid_amount")
        .when(F.isnull("owed"), "loan_not_active")
        .when(F.expr("(owner_id = borrower_id) IS NOT TRUE"), "wallet_not_found")
    )
    return join_lookup(
        join_lookup(repayments, active_loans, "loan_id"),
        wallet_funds,
        "from_account_id",
    ).select(
        *PAYMENT_ORDER,
        "loan_id",
        "from_account_id",
        "amount",
        "funds",
        "owed",
        rejection_reason.alias("refusal"),
    )


def post_repayments(books: Books, day: date) -> DataFrame:
    """Post unprocessed repayments in one commit and return all stored decisions."""
    books.store.commit(*build_repayment_writes(books, day))
    return union_by_name(
        books.store.read(POSTED_REPAYMENTS_TABLE),
        books.store.read(REJECTED_REPAYMENTS_TABLE),
    )


def build_repayment_writes(books: Books, day: date) -> list[Write]:
    """Build the writes for unprocessed repayments. The first write holds the posted repayments."""
    loans = books.loans()
    pending = get_pending_repayments(books.source.read("payment"))
    for table in (POSTED_REPAYMENTS_TABLE, REJECTED_REPAYMENTS_TABLE):
        pending = anti_join(pending, books.store.find(table), "pay_id")
    validated = materialize(validate_repayments(pending, books.wallets(), loans))
    debit_results = materialize(debit_in_order(validated, "insufficient_funds"))

    posted = debit_results.filter("refusal IS NULL")
    rejected = debit_results.filter("refusal IS NOT NULL").selectExpr(
        "pay_id", "loan_id", "from_account_id", "amount", "refusal AS outcome"
    )
    movements = posted.selectExpr(
        "from_account_id AS wallet_id",
        "-amount AS amount",
        "'loan_repayment' AS transaction_type",
        "loan_id",
        "pay_id",
        "created_at AS ordered_at",
        "concat('REPAYMENT-', pay_id) AS reference_number",
    )
    affected_loans = materialize(
        loans.join(sum_movements_by(movements, "loan_id"), "id")
    )
    updated_loans = apply_loan_repayments(affected_loans).withColumn(
        "updated_at", advance_updated_at(day)
    )
    audited_columns = "status", "outstanding_balance"
    return [
        append(POSTED_REPAYMENTS_TABLE, _build_receipts(posted)),
        append(REJECTED_REPAYMENTS_TABLE, rejected),
        books.change_loans(updated_loans),
        *books.book(
            movements,
            day,
            trail.build_update_entries(
                "loan", affected_loans, updated_loans, audited_columns, "borrower_id"
            ),
        ),
    ]


def _build_receipts(posted: DataFrame) -> DataFrame:
    """Build a receipt for each posted repayment with the resulting wallet and loan balances.

    A loan can be repaid from several wallets, so its balance needs a separate running total.
    """
    totals = running.measure(
        posted, ["loan_id"], PAYMENT_ORDER, repaid=running.total("amount")
    )
    remaining_balance = F.expr("owed - repaid").cast(TOTAL)
    return totals.select(
        "pay_id",
        "created_at",
        "loan_id",
        "from_account_id",
        "amount",
        F.lit("posted").alias("outcome"),
        F.col("balance_after").cast(MONEY).alias("wallet_balance_after"),
        remaining_balance.alias("loan_balance_after"),
        F.when(remaining_balance <= 0, "paid_off")
        .otherwise("active")
        .alias("loan_status_after"),
    )
