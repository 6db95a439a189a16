"""Jobs that clean or publish the source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.domain import BUSINESS_DATE
from loanloom.operators.versions import compact_versions
from loanloom.sources import lookups, market
from loanloom.sources.extracts import Extracts
from loanloom.sources.landing import USER_COLUMNS
from loanloom.sources.store import TableStore, replace

COMPACT_LOANS = "loan_compacted"
COMPACT_USERS = "app_user_compacted"


def loan_extract_dedupe(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    keep_first: bool = False
) -> DataFrame:
    """Store the latest (or first) version of each loan and report version and duplicate counts."""
    store = TableStore(spark, store_dir)
    versions = Extracts(spark, data_dir).read("loan")
    loans = compact_versions(
        versions, keep_first, first_status=F.min_by("status", "updated_at")
    )
    store.commit(replace(COMPACT_LOANS, loans))
    return store.read(COMPACT_LOANS).selectExpr(
        "id AS loan_id",
        "borrower_id",
        "principal_amount",
        "outstanding_balance",
        "status",
        "updated_at",
        "first_updated_at",
        "first_status",
        "versions",
        "repeats_dropped",
    )


def dedupe_users(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    keep_first: bool = False
) -> DataFrame:
    """Store one row per user, without sensitive columns; report version and duplicate counts."""
    store = TableStore(spark, store_dir)
    versions = Extracts(spark, data_dir).read("app_user").select(*USER_COLUMNS)
    store.commit(replace(COMPACT_USERS, compact_versions(versions, keep_first)))
    return store.read(COMPACT_USERS)


def market_latest_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = (date(2025, 6, 29), BUSINESS_DATE)
) -> DataFrame:
    """Return the latest FX rates, benchmarks and spreads as of each date, flagging stale ones."""
    return market.get_latest_rates(Extracts(spark, data_dir).read("market_rate"), days)


def payment_fx_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to USD at the latest exchange rate as of its payment date."""
    extracts = Extracts(spark, data_dir)
    payments = extracts.records("payment").select(
        "pay_id", "currency_code", "amount", "created_at"
    )
    rates = extracts.read("market_rate")
    return market.convert_to_usd_as_of(payments, rates, "amount", "created_at").drop(
        "created_at"
    )


def reference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the currencies, loan types, regions, tiers and statuses used as form options."""
    return lookups.build_reference_lists(Extracts(spark, data_dir).read("ref_entry"))
