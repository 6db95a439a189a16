"""Search and summary queries for wallets and ledger entries."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.domain import BASE_CURRENCY
from loanloom.functions.money import TOTAL, money_sum
from loanloom.operators import running
from loanloom.operators.joins import join_lookup, filter_by_values, filter_by_range
from loanloom.operators.versions import deduplicate

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def search(
    ledger: DataFrame,
    transaction_type: str | None = None,
    wallet_id: int | None = None,
    amounts: tuple[Decimal | None, Decimal | None] = (None, None),
    times: tuple[datetime | None, datetime | None] = (None, None),
) -> DataFrame:
    """Return entries matching all given filters, deduplicated by id. Ranges are inclusive."""
    normalized_type = transaction_type and transaction_type.lower()
    filtered = filter_by_values(
        ledger, transaction_type=normalized_type, wallet_id=wallet_id
    )
    filtered = filter_by_range(
        filter_by_range(filtered, "amount", *amounts), "created_at", *times
    )
    return filtered.dropDuplicates(["id"])


def add_wallet_owners(
    entries: DataFrame, wallets: DataFrame, users: DataFrame
) -> DataFrame:
    """Add wallet owner details to entries, keeping those with no matching wallet or user."""
    owners = join_lookup(
        wallets.selectExpr("id AS wallet_id", "user_id", "currency"),
        users.selectExpr("id AS user_id", "full_name"),
        "user_id",
    )
    return join_lookup(entries, owners, "wallet_id").selectExpr(
        "id AS entry_id",
        "wallet_id",
        "coalesce(user_id, 0) AS user_id",
        "coalesce(full_name, 'Unknown') AS user_name",
        "amount",
        "currency",
        "description",
        "created_at",
    )


def get_latest_entries(ledger: DataFrame, count: int) -> DataFrame:
    """Return each wallet's latest `count` entries along with its total entry count.

    The total is aggregated separately because a window count would shuffle all rows of a
    high-volume wallet into one partition.
    """
    entries = deduplicate(
        ledger, "id", "wallet_id", "created_at", "transaction_type", "amount"
    )
    latest_entries = running.get_latest_rows(
        entries, ["wallet_id"], ["created_at", "id"], count
    )
    entry_counts = entries.groupBy("wallet_id").agg(F.count("*").alias("total_count"))
    return latest_entries.join(entry_counts, "wallet_id").selectExpr(
        "wallet_id",
        "recency",
        "id AS entry_id",
        "transaction_type",
        "amount",
        "created_at",
        "total_count",
    )


def compute_wallet_funds(wallets: DataFrame) -> DataFrame:
    """Return each wallet's available, held and total funds, and its available balance band."""
    return wallets.selectExpr(
        "id AS wallet_id",
        "user_id",
        f"coalesce(currency, '{BASE_CURRENCY}') AS currency",
        "status",
        """CASE WHEN balance < 1000 THEN 'low'
                WHEN balance < 5000 THEN 'medium'
                WHEN balance IS NOT NULL THEN 'high'
                ELSE 'unknown' END AS band""",
        "coalesce(balance, 0) AS available_balance",
        "hold_balance",
        f"cast(available_balance + hold_balance AS {TOTAL}) AS total_balance",
    )


def summarize_balance_bands(wallets: DataFrame) -> DataFrame:
    """Count wallets and sum their funds by currency and balance band."""
    balance_columns = ("available_balance", "hold_balance", "total_balance")
    return (
        compute_wallet_funds(wallets)
        .groupBy("currency", "band")
        .agg(
            F.count("*").alias("wallet_count"),
            *[money_sum(name).alias(name) for name in balance_columns],
        )
    )


def estimate_active_wallets(ledger: DataFrame, trailing_days: int) -> DataFrame:
    """Estimate daily and rolling distinct wallet counts for each day with entries.

    Each day is aggregated into one HyperLogLog sketch. The rolling count merges those sketches,
    so the ledger is scanned once rather than once per day in the window.
    """
    daily_sketches = (
        deduplicate(ledger, "id", "wallet_id", "to_date(created_at) AS day")
        .groupBy("day")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg("wallet_id", _SKETCH_PRECISION).alias("wallets"),
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {trailing_days - 1:d})) AS age"
    )
    return (
        exploded.groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.expr("max(entries) FILTER (WHERE age = 0) AS entries"),
            F.expr(
                "max(hll_sketch_estimate(wallets)) FILTER (WHERE age = 0) AS daily_wallets"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(wallets)) AS monthly_wallets"),
        )
        .filter("entries IS NOT NULL")
    )
