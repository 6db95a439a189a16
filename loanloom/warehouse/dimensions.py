"""The date dimension and the SCD Type 1 dimensions.

Every dimension has an unknown member, so a fact with a missing or unrecognized code is kept
without being attributed to a real member.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.domain import BASE_CURRENCY, CALENDAR_END, HISTORY_START
from loanloom.functions import dates
from loanloom.functions.credit import credit_tier, term_category
from loanloom.functions.text import normalize_text
from loanloom.operators.joins import merge_aggregates, union_by_name
from loanloom.operators.keys import reuse_or_assign_keys, assign_surrogate_keys
from loanloom.operators.versions import latest
from loanloom.quality import validation
from loanloom.session import materialize
from loanloom.sources import lookups
from loanloom.sources.merging import upsert, upsert_by_id
from loanloom.sources.store import TableStore, Write, replace

DIM_DATE = "dim_date"
DIM_CURRENCY = "dim_currency"
DIM_STATUS = "dim_loan_status"
DIM_PRODUCT = "dim_loan_product"
DIM_CURRENT_USER = "dim_user_current"
LOAD_COUNTS = "dimension_load_counts"

UNKNOWN_KEY = -1
UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_DAY = dates.EPOCH.date()


def with_unknown_member(members: DataFrame, surrogate_key: str, **values) -> DataFrame:
    """Add the unknown member, with the given `values` and nulls in the remaining columns."""
    columns = [
        F.lit(value).alias(name)
        for name, value in {surrogate_key: UNKNOWN_KEY, **values}.items()
    ]
    return union_by_name(
        members, members.sparkSession.range(1, numPartitions=1).select(*columns)
    )


def read_members(store: TableStore, table: str, surrogate_key: str) -> DataFrame | None:
    """Read a dimension without its unknown member, or return None before its first load."""
    dimension = store.find(table)
    return (
        None
        if dimension is None
        else dimension.filter(f"{surrogate_key} != {UNKNOWN_KEY}")
    )


def build_date_members(
    spark: SparkSession, start_date: date = HISTORY_START, end_date: date = CALENDAR_END
) -> DataFrame:
    """Build one row of calendar attributes per day. The fiscal year is the calendar year."""
    days = dates.build_calendar(spark, start_date, end_date, "full_date").withColumns(
        {
            "date_key": dates.date_key("full_date"),
            "week": dates.sunday_week_number("full_date"),
        }
    )
    return days.selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "week AS week_of_year",
        "day(full_date) AS day_of_month",
        "dayofweek(full_date) AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        "month(full_date + 1) != month AS is_month_end",
        "quarter(full_date + 1) != quarter AS is_quarter_end",
        "year AS fiscal_year",
        "quarter AS fiscal_quarter",
    )


def load_static_dimensions(
    store: TableStore,
    ref_entries: DataFrame,
    start_date: date = HISTORY_START,
    end_date: date = CALENDAR_END,
) -> list[Write]:
    """Upsert currencies, create statuses if missing, and extend the date dimension to the range."""
    currencies = lookups.entries(ref_entries, "currency").selectExpr(
        "code AS currency_code",
        "name AS currency_name",
        f"code = '{BASE_CURRENCY}' AS is_base",
    )
    existing = read_members(store, DIM_CURRENCY, "currency_key")
    keyed_currencies = reuse_or_assign_keys(
        currencies, "currency_key", ["currency_code"], existing
    )
    members = with_unknown_member(
        keyed_currencies, "currency_key", currency_code=UNKNOWN_CODE, is_base=False
    )
    writes = [upsert(store, DIM_CURRENCY, members, ["currency_key"])]
    if DIM_STATUS not in store.tables():
        statuses = lookups.loan_statuses(store.spark)
        statuses = with_unknown_member(statuses, "status_key", status_code=UNKNOWN_CODE)
        writes.append(replace(DIM_STATUS, statuses))
    existing_range = read_calendar_range(store)
    target_range = min([start_date, *existing_range]), max([end_date, *existing_range])
    if target_range != existing_range:
        unknown_day = build_date_members(store.spark, UNKNOWN_DAY, UNKNOWN_DAY)
        includes_unknown_day = target_range[0] <= UNKNOWN_DAY <= target_range[1]
        days = union_by_name(
            build_date_members(store.spark, *target_range),
            None if includes_unknown_day else unknown_day,
        )
        writes.append(replace(DIM_DATE, days))
    return writes


def read_calendar_range(store: TableStore) -> tuple[date, ...]:
    """Return the date dimension's first and last dates, or an empty tuple if it does not exist."""
    if (days := store.find(DIM_DATE)) is None:
        return ()
    known_days = days.filter(F.col("date_key") != dates.to_date_key(UNKNOWN_DAY))
    return tuple(known_days.selectExpr("min(full_date)", "max(full_date)").first())


def apply_scd1(
    incoming: DataFrame,
    existing: DataFrame | None,
    surrogate_key: str,
    natural_key: str,
    load_date: date,
) -> DataFrame:
    """Prepare incoming members for upsert; existing ones keep `surrogate_key` and `effective_date`."""
    load_date_lit = dates.date_literal(load_date)
    if existing is None:
        merged = incoming.withColumn("effective_date", load_date_lit)
    else:
        merged = incoming.join(
            existing.select(natural_key, surrogate_key, "effective_date"),
            natural_key,
            "left",
        ).withColumn("effective_date", F.coalesce("effective_date", load_date_lit))
    return assign_surrogate_keys(merged, surrogate_key, [natural_key], existing).select(
        surrogate_key,
        *incoming.columns,
        "effective_date",
        dates.date_literal(dates.END_OF_TIME).alias("expiry_date"),
        F.lit(True).alias("is_current"),
        load_date_lit.alias("last_load_date"),
    )


def classify_load_action(load_date: date) -> Column:
    """Classify each member as inserted, updated or untouched by the load on `load_date`."""
    load_date_lit = dates.date_literal(load_date)
    return (
        F.when(F.col("effective_date") == load_date_lit, "inserted")
        .when(F.col("last_load_date") == load_date_lit, "updated")
        .otherwise("untouched")
    )


def upsert_product_dimension(
    store: TableStore, ref_entries: DataFrame, load_date: date
) -> list[Write]:
    """Upsert all reference products, including inactive ones, into the dimension by product code."""
    incoming = lookups.entries(ref_entries, "product").select(
        F.col("code").alias("product_code"),
        F.col("name").alias("product_name"),
        "category",
        term_category("max_term_months").alias("term_category"),
        "min_amount",
        "max_amount",
        "base_interest_rate",
        F.lit("standard").alias("risk_tier"),
    )
    existing = read_members(store, DIM_PRODUCT, "product_key")
    merged = apply_scd1(incoming, existing, "product_key", "product_code", load_date)
    members = with_unknown_member(merged, "product_key", product_code=UNKNOWN_CODE)
    return [
        upsert(store, DIM_PRODUCT, members, ["product_key"]),
        _upsert_load_counts(
            store, DIM_PRODUCT, load_date, merged, rejected=incoming.limit(0)
        ),
    ]


def upsert_current_user_dimension(
    store: TableStore, versions: DataFrame, load_date: date
) -> list[Write]:
    """Upsert each user's latest version, skipping users whose latest version is invalid."""
    checked_users = validation.check_users(latest(versions))
    incoming = validation.filter_valid_rows(checked_users).select(
        F.col("id").alias("user_id"),
        normalize_text("email").alias("email"),
        "full_name",
        "role",
        "credit_score",
        credit_tier("credit_score").alias("credit_tier"),
        "region_code",
        "is_active",
    )
    existing = store.find(DIM_CURRENT_USER)
    merged = materialize(
        apply_scd1(incoming, existing, "user_key", "user_id", load_date)
    )
    return [
        upsert_by_id(store, DIM_CURRENT_USER, merged, "user_id"),
        _upsert_load_counts(
            store, DIM_CURRENT_USER, load_date, merged, validation.failed(checked_users)
        ),
    ]


def _upsert_load_counts(
    store: TableStore,
    table: str,
    load_date: date,
    merged: DataFrame,
    rejected: DataFrame,
) -> Write:
    is_new = classify_load_action(load_date) == "inserted"
    counts = merge_aggregates(
        merged.agg(
            F.count_if(is_new).alias("rows_inserted"),
            F.count_if(~is_new).alias("rows_updated"),
        ),
        rejected.selectExpr("count(*) AS rows_rejected"),
    )
    key_cols = F.lit(table).alias("target_table"), dates.date_literal(load_date).alias(
        "load_date"
    )
    return upsert(
        store, LOAD_COUNTS, counts.select(*key_cols, "*"), ["target_table", "load_date"]
    )
