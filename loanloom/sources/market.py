"""Exchange rates, benchmarks and credit spreads, stored as three time series in one table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.domain import BASE_CURRENCY
from loanloom.functions.dates import date_literal, parse_date
from loanloom.functions.money import to_usd
from loanloom.operators.joins import join_lookup, filter_by_range
from loanloom.operators.versions import latest

RATE_TYPE = "decimal(15,6)"
QUOTE_KEY = ("series", "code", "qualifier")
IS_USD_QUOTE = f"series = 'fx' AND qualifier = '{BASE_CURRENCY}'"

# Break ties on `rate_id`: a later entry for the same date is a correction.
_RECENCY_EXPR = "struct(rate_date, rate_id)"


def get_latest_snapshot(rates: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the rows for each series' latest date, on or before `as_of` if given."""
    recency_window = Window.partitionBy("series").orderBy(F.desc("rate_date"))
    as_of_df = filter_by_range(rates, "rate_date", high=as_of)
    return (
        as_of_df.withColumn("_age", F.rank().over(recency_window))
        .filter("_age = 1")
        .drop("_age")
    )


def get_current_quotes(rates: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest snapshot, deduplicated by series, code and qualifier."""
    return latest(get_latest_snapshot(rates, as_of), QUOTE_KEY, by=_RECENCY_EXPR)


def get_latest_rates(rates: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each quote's latest rate as of each date, flagging those in that date's snapshot."""
    as_of = F.explode(F.array(*map(date_literal, as_of_dates)))
    as_of_df = rates.withColumn("as_of", as_of).filter("rate_date <= as_of")
    snapshot_date = F.max("rate_date").over(Window.partitionBy("as_of", "series"))
    return latest(as_of_df, ["as_of", *QUOTE_KEY], by=_RECENCY_EXPR).select(
        "as_of",
        *QUOTE_KEY,
        "rate_date",
        "rate",
        (F.col("rate_date") == snapshot_date).alias("in_snapshot"),
    )


def convert_to_usd_as_of(
    df: DataFrame, rates: DataFrame, amount_col: str, time_col: str
) -> DataFrame:
    """Add `rate_date`, `fx_rate` and `amount_usd` using the latest quote as of each row's date.

    Quotes are forward-filled up to the next quote, which turns the as-of join into an equi-join on
    currency and day against a table that grows only with the date range. Rows without a quote get
    nulls, never a future or default rate.
    """
    valid_rates = rates.filter(IS_USD_QUOTE).filter(
        f"rate > 0 AND code != '{BASE_CURRENCY}'"
    )
    quotes = latest(valid_rates, ["code", "rate_date"], by="rate_id").selectExpr(
        "code AS currency_code", "rate_date", "rate"
    )
    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    valid_until = F.coalesce(F.date_sub(next_date, 1), "rate_date")
    daily_rates = quotes.withColumn("until", valid_until).selectExpr(
        "currency_code",
        "explode(sequence(rate_date, until)) AS day",
        "rate_date",
        "rate",
    )
    last_dates = (
        valid_rates.groupBy("code")
        .agg(F.max("rate_date"))
        .toDF("currency_code", "last_day")
    )
    keyed_df = join_lookup(df, last_dates, "currency_code").withColumn(
        "day", F.least(parse_date(time_col), "last_day")
    )
    fx_rate = (
        F.when(F.col("currency_code") == BASE_CURRENCY, 1)
        .otherwise(F.col("rate"))
        .cast(RATE_TYPE)
    )
    return join_lookup(keyed_df, daily_rates, "currency_code", "day").select(
        *df.columns,
        "rate_date",
        fx_rate.alias("fx_rate"),
        to_usd(amount_col, fx_rate).alias("amount_usd"),
    )
