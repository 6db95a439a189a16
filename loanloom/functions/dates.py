"""Helpers for dates and timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
END_OF_TIME = date(9999, 12, 31)
ONE_DAY = timedelta(days=1)


def midnight(day: date) -> datetime:
    """Return the datetime at the start of `day`."""
    return datetime.combine(day, time.min)


def time_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; a date is treated as the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_literal(day: date) -> Column:
    """Build a DATE literal that, unlike `lit(day)`, does not depend on the system time zone."""
    return F.expr(f"DATE '{day.isoformat()}'")


def parse_date(column: ColumnOrName) -> Column:
    """Cast a timestamp, date or ISO string to a date; return null for unparseable strings."""
    return as_column(column).try_cast("date")


def date_key(column: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer key, or 19700101 if it is null or unparseable."""
    day = F.coalesce(parse_date(column), date_literal(EPOCH.date()))
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyymmdd integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as a quarter label, e.g. 2025-Q3."""
    return F.format_string("%04d-Q%d", F.year(day), F.quarter(day))


def sunday_week_number(day: ColumnOrName) -> Column:
    """Return the Sunday-based week of the year; days before the first Sunday are in week 0."""
    return F.floor((F.dayofyear(day) - F.dayofweek(day) + 7) / 7).cast("int")


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date` inclusive, in `column_name`."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias(column_name)
    )


def month_ends_before(day: date, count: int) -> list[date]:
    """Return the last `count` month-end dates before the month of `day`, oldest first."""
    month_ends = []
    for _ in range(count):
        day = day.replace(day=1) - ONE_DAY
        month_ends.append(day)
    return month_ends[::-1]
