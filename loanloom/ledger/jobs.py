"""Wallet and ledger jobs that read from a directory of extracts."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanloom.domain import BUSINESS_DATE
from loanloom.ledger import checks, corrections, settlement, statements, transfers
from loanloom.ledger.books import Books
from loanloom.session import materialize
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore, replace


def transfer_posting(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
) -> DataFrame:
    """Post pending transfers as double entries and record rejections with their deficit."""
    decisions = transfers.post_transfers(Books.open(spark, data_dir, store_dir), day)
    return transfers.build_journal(decisions).selectExpr(
        "pay_id", "direction", "account_id", "amount", "refusal AS reason", "deficit"
    )


def transfer_settlement(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Settle pending transfers in order, letting credits fund later ones; store closing balances."""
    source = Extracts(spark, data_dir)
    wallets = source.read("wallet_account")
    settled = materialize(settlement.settle_transfers(source.read("payment"), wallets))
    closing_balances = settlement.compute_closing_balances(settled, wallets)
    TableStore(spark, store_dir).commit(
        replace(settlement.CLOSING_BALANCES_TABLE, closing_balances)
    )
    return settled.select("pay_id", "outcome", "from_balance_after", "to_balance_after")


def ledger_correction_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
) -> DataFrame:
    """Append audited adjustments for payments with missing, duplicate or incorrect entries."""
    return corrections.post_corrections(Books.open(spark, data_dir, store_dir), day)


def ledger_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose balances conflict with their amount or the wallet's previous entry."""
    return checks.find_inconsistent_entries(
        Extracts(spark, data_dir).read("transaction_ledger")
    )


def ledger_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each wallet's running net amount and report drift in the recorded balances."""
    return checks.compute_running_balances(
        Extracts(spark, data_dir).read("transaction_ledger")
    )


def wallet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wallet's stored balance with the balance derived from the ledger."""
    source = Extracts(spark, data_dir)
    wallets = source.read("wallet_account")
    ledger = source.read("transaction_ledger")
    return checks.reconcile_wallets(wallets, ledger)


def repayment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loan's repaid total across payments, the ledger and the repayment schedule."""
    source = Extracts(spark, data_dir)
    return checks.reconcile_repayments(
        source.read("loan"),
        source.read("payment"),
        source.read("transaction_ledger"),
        source.read("repayment_schedule"),
    )


def ledger_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    transaction_type: str | None = None,
    wallet_id: int | None = None,
    min_amount: Decimal | None = None,
    max_amount: Decimal | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter the ledger by type, wallet, amount and time, and add wallet owner details."""
    source = Extracts(spark, data_dir)
    entries = statements.search(
        source.read("transaction_ledger"),
        transaction_type,
        wallet_id,
        amounts=(min_amount, max_amount),
        times=(since, until),
    )
    return statements.add_wallet_owners(
        entries, source.read("wallet_account"), source.users()
    )


def mid_size_deposits(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Run a predefined search for deposits from 100 to 10,000 in `year`, with owner details."""
    return ledger_monitor(
        spark,
        data_dir,
        transaction_type="deposit",
        min_amount=Decimal(100),
        max_amount=Decimal(10_000),
        since=datetime(year, 1, 1),
        until=datetime.max.replace(year=year),
    )


def wallet_recent_transactions(
    spark: SparkSession, data_dir: str, *, count: int = 50
) -> DataFrame:
    """Return each wallet's latest ledger entries for account statements."""
    return statements.get_latest_entries(
        Extracts(spark, data_dir).read("transaction_ledger"), count
    )


def wallet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each wallet with its available, held and total funds."""
    return statements.compute_wallet_funds(
        Extracts(spark, data_dir).read("wallet_account")
    )


def wallet_balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wallets and sum their funds by currency and balance band."""
    return statements.summarize_balance_bands(
        Extracts(spark, data_dir).read("wallet_account")
    )


def active_wallets_approx(
    spark: SparkSession, data_dir: str, *, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct active wallets per day and over a rolling window of `trailing_days`."""
    ledger = Extracts(spark, data_dir).read("transaction_ledger")
    return statements.estimate_active_wallets(ledger, trailing_days)
