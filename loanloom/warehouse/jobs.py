"""Warehouse load steps, each runnable as a standalone job on a directory of extracts.

Each job writes to the store in `store_dir`, or to a new one in the shared directory, and returns the
stored data. Jobs that take cutoff dates backfill an extract's history with one load per period.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.domain import BUSINESS_DATE, CALENDAR_END, HISTORY_START
from loanloom.functions.dates import ONE_DAY, to_date_key, time_literal
from loanloom.functions.money import money_sum
from loanloom.operators.joins import union_by_name
from loanloom.quality import validation
from loanloom.session import materialize
from loanloom.sources import market
from loanloom.sources.extracts import Extracts
from loanloom.sources.landing import USER_COLUMNS
from loanloom.sources.store import TableStore
from loanloom.warehouse import (
    dimensions,
    enrichment,
    facts,
    snapshots,
    staging,
    user_history,
)

MID_2025 = date(2025, 7, 1)


def stage_users_csv(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, run_id: int = 1
) -> DataFrame:
    """Bulk-load every user row into staging via CSV files, preserving all values."""
    users = Extracts(spark, data_dir).raw("app_user")
    return staging.bulk_load_users(TableStore(spark, store_dir), users, run_id)


def stage_and_validate(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, run_id: int = 1
) -> DataFrame:
    """Stage the current users and loans for a run, flagging each with the first rule it fails."""
    source = Extracts(spark, data_dir)
    users = source.users().select(*USER_COLUMNS)
    staged = staging.stage(TableStore(spark, store_dir), users, source.loans(), run_id)
    results = union_by_name(
        *[
            validation.get_validation_results(batch.rows, entity)
            for entity, batch in staged.items()
        ]
    )
    return results.drop("source_table", "error_data")


def star_schema_setup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    first: date = HISTORY_START,
    last: date = CALENDAR_END,
) -> DataFrame:
    """Create or extend the date, currency and status dimensions, and return the date dimension."""
    store = TableStore(spark, store_dir)
    ref_entries = Extracts(spark, data_dir).read("ref_entry")
    store.commit(*dimensions.load_static_dimensions(store, ref_entries, first, last))
    is_known_date = F.col("date_key") != to_date_key(dimensions.UNKNOWN_DAY)
    return store.read(dimensions.DIM_DATE).filter(is_known_date)


def dim_user_scd2(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cutoffs: Sequence[date] = (MID_2025,),
) -> DataFrame:
    """Load the SCD Type 2 user dimension, tracking changes to email, role and credit score."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    for versions in _split_by_cutoffs(source.read("app_user"), cutoffs):
        user_history.load(store, versions, source.read("ref_entry"))
    return user_history.read_versions(store).select(
        "user_id",
        "effective_date",
        "user_key",
        "email",
        "full_name",
        "role",
        "credit_score",
        "credit_tier",
        "region_name",
        "expiry_date",
        "is_current",
    )


def dim_user_scd1(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    load_dates: Sequence[date] = (MID_2025, BUSINESS_DATE),
) -> DataFrame:
    """Load the SCD Type 1 user dimension and report the last load's action for each user."""
    store = TableStore(spark, store_dir)
    batches = _split_by_cutoffs(
        Extracts(spark, data_dir).read("app_user"), load_dates[:-1]
    )
    for load_date, versions in zip(load_dates, batches, strict=True):
        store.commit(
            *dimensions.upsert_current_user_dimension(store, versions, load_date)
        )
    return (
        store.read(dimensions.DIM_CURRENT_USER)
        .withColumn("last_action", dimensions.classify_load_action(load_dates[-1]))
        .drop("user_key", "expiry_date", "is_current", "last_load_date")
    )


def dim_product_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    load_dates: Sequence[date] = (BUSINESS_DATE - ONE_DAY, BUSINESS_DATE),
) -> DataFrame:
    """Upsert the product dimension on each load date, preserving existing surrogate keys."""
    store = TableStore(spark, store_dir)
    ref_entries = Extracts(spark, data_dir).read("ref_entry")
    for load_date in load_dates:
        store.commit(
            *dimensions.upsert_product_dimension(store, ref_entries, load_date)
        )
    products = dimensions.read_members(store, dimensions.DIM_PRODUCT, "product_key")
    return products.selectExpr(
        "product_code", "* EXCEPT (product_code, last_load_date)"
    )


def fact_partition_append(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2025, 10, 1),),
    quarters_until: int = facts.QUARTERLY_PARTITIONS_UNTIL,
) -> DataFrame:
    """Append origination facts in overlapping batches and return per-partition totals."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    loans = materialize(validation.filter_valid_loans(source.loans(), source.users()))
    earlier_batches = [
        loans.filter(F.col("updated_at") < time_literal(cutoff)) for cutoff in cutoffs
    ]
    for batch in (*earlier_batches, loans):
        load_id = F.lit(store.commits + 1).alias("load_id")
        originations = facts.originations(batch, load_id, quarters_until=quarters_until)
        store.commit(
            *facts.append_originations(store, facts.ORIGINATIONS, originations)
        )
    return (
        store.read(facts.ORIGINATIONS)
        .groupBy("partition_name")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("load_id") == store.commits).alias("rows_appended"),
            money_sum("principal_amount").alias("total_principal"),
        )
    )


def fact_loan_enrich(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, run_id: int = 1
) -> DataFrame:
    """Enrich valid loans with USD amount, credit spread and benchmark rate, and log missing FX rates."""
    source = Extracts(spark, data_dir)
    users = source.users()
    quotes = market.get_current_quotes(source.read("market_rate"))
    converted = enrichment.with_usd_amount(
        validation.filter_valid_loans(source.loans(), users), quotes
    )
    priced = enrichment.with_market_pricing(
        converted, users, source.read("ref_entry"), quotes
    )
    enriched = materialize(
        priced.select(
            "id",
            "currency_code",
            "product_category",
            "credit_tier",
            "fx_rate",
            "fx_missing",
            "amount_usd",
            "credit_spread_bps",
            "effective_rate",
            "benchmark_rate",
        )
    )
    TableStore(spark, store_dir).commit(
        enrichment.log_missing_fx_rates(enriched, run_id)
    )
    return enriched.withColumnRenamed("id", "loan_id").drop("currency_code")


def fact_loan_events(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    quarters_until: int = facts.QUARTERLY_PARTITIONS_UNTIL,
) -> DataFrame:
    """Idempotently load one fact per origination, status change and repayment."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    events = facts.build_loan_events(source.read("loan"), source.read("payment"))
    store.commit(facts.append_events(store, events, quarters_until))
    return store.read(facts.EVENTS).drop("partition_name")


def fact_user_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with its borrower's credit score and tier, both at origination and now."""
    source = Extracts(spark, data_dir)
    return user_history.with_as_of_and_current_borrower(
        source.loans(), source.read("app_user")
    )


def portfolio_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
) -> DataFrame:
    """Compute portfolio metrics and overwrite the row for `day` in the snapshot table."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    store.commit(snapshots.replace_day(source.users(), source.loans(), day))
    return store.read(snapshots.SNAPSHOTS, [to_date_key(day)])


def portfolio_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    first: date = HISTORY_START,
    last: date = BUSINESS_DATE - ONE_DAY,
    newest: int | None = None,
) -> DataFrame:
    """Backfill the daily portfolio history from loan versions and return the stored rows."""
    store = TableStore(spark, store_dir)
    versions = Extracts(spark, data_dir).read("loan")
    store.commit(snapshots.replace_history(store, versions, first, last))
    return snapshots.read_history(store, first, newest)


def _split_by_cutoffs(
    versions: DataFrame, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Split versions by `updated_at` into one batch per cutoff (exclusive), then the remainder."""
    for cutoff in cutoffs:
        is_before_cutoff = F.col("updated_at") < time_literal(cutoff)
        yield versions.filter(is_before_cutoff)
        versions = versions.filter(~is_before_cutoff)
    yield versions
