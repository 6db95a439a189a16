"""Daily snapshots of portfolio metrics, so that trend reports do not need to scan the loans."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions import dates
from loanloom.functions.money import (
    TOTAL,
    money_sum,
    zero_if_null,
    ratio_or_zero,
    rounded_mean,
)
from loanloom.operators.joins import merge_aggregates, union_by_name
from loanloom.operators.versions import latest
from loanloom.sources.merging import upsert
from loanloom.sources.store import TableStore, Write, replace_partition

SNAPSHOTS = "fact_daily_portfolio"
HISTORY = "portfolio_history"

# SQL expressions for a single loan's contribution to each history metric.
_METRIC_EXPRS = {
    "total_loans": "1",
    "active_loans": "if(status = 'active', 1, 0)",
    "loans_defaulted": "if(status = 'defaulted', 1, 0)",
    "total_principal": "coalesce(principal_amount, 0)",
    "total_outstanding": "if(status = 'active', coalesce(outstanding_balance, 0), 0)",
}


def compute_daily_snapshot(users: DataFrame, loans: DataFrame, day: date) -> DataFrame:
    """Compute the snapshot row for `day` from the current users and loans, including invalid ones."""
    user_metrics = users.agg(
        F.count("*").alias("total_users"),
        F.expr("count_if(role = 'borrower') AS active_borrowers"),
        F.expr("count_if(role = 'lender') AS active_lenders"),
        rounded_mean("credit_score", 11, 1).alias("weighted_avg_credit_score"),
    )
    is_active = F.expr("status = 'active'")
    is_defaulted = F.expr("status = 'defaulted'")
    principal = money_sum("principal_amount")
    outstanding = money_sum("outstanding_balance", is_active)
    loan_metrics = loans.agg(
        F.count("*").alias("total_loans"),
        F.count_if(is_active).alias("active_loans"),
        principal.alias("total_principal"),
        outstanding.alias("total_outstanding"),
        (principal - outstanding).cast(TOTAL).alias("total_repaid"),
        F.count_if(is_defaulted).alias("loans_defaulted"),
        F.expr("count_if(status = 'paid_off') AS loans_paid_off"),
        ratio_or_zero(F.count_if(is_defaulted), F.count("*"), 5, 4).alias(
            "default_rate"
        ),
        rounded_mean("principal_amount", 15, 2).alias("avg_loan_size"),
        rounded_mean("interest_rate", 5, 2).alias("avg_interest_rate"),
    )
    return merge_aggregates(user_metrics, loan_metrics).select(
        F.lit(dates.to_date_key(day)).alias("date_key"),
        "total_users",
        "active_borrowers",
        "active_lenders",
        *loan_metrics.columns,
        "weighted_avg_credit_score",
    )


def replace_day(users: DataFrame, loans: DataFrame, day: date) -> Write:
    """Return the write that overwrites only the snapshot partition for `day`."""
    snapshot = compute_daily_snapshot(users, loans, day)
    return replace_partition(SNAPSHOTS, snapshot, "date_key", dates.to_date_key(day))


def compute_history(loan_versions: DataFrame, first: date, last: date) -> DataFrame:
    """Compute end-of-day portfolio metrics for each day from `first` to `last` inclusive.

    To avoid evaluating every loan on every day, each version contributes only its delta from the
    previous version. The deltas are summed per day and accumulated into running totals.
    """
    versions_to_date = loan_versions.filter(
        F.col("updated_at") < dates.time_literal(last + dates.ONE_DAY)
    )
    contributions = versions_to_date.select(
        "id",
        dates.parse_date("updated_at").alias("day"),
        "updated_at",
        *[F.expr(expr).alias(name) for name, expr in _METRIC_EXPRS.items()],
    )
    loan_window = Window.partitionBy("id").orderBy("day")
    deltas = latest(contributions, ["id", "day"]).select(
        F.greatest("day", dates.date_literal(first)).alias("counted_from"),
        *[
            (F.col(name) - zero_if_null(F.lag(name).over(loan_window))).alias(name)
            for name in _METRIC_EXPRS
        ],
    )
    calendar = dates.build_calendar(
        loan_versions.sparkSession, first, last, "counted_from"
    )
    # This unpartitioned window runs after aggregation, so it only sees one row per day.
    cumulative_window = Window.orderBy("counted_from")
    totals = (
        union_by_name(deltas, calendar)
        .groupBy("counted_from")
        .agg(
            *[
                zero_if_null(F.sum(F.sum(name)).over(cumulative_window)).alias(name)
                for name in _METRIC_EXPRS
            ]
        )
    )
    return totals.select(
        dates.date_key("counted_from").alias("date_key"),
        "total_loans",
        "active_loans",
        "loans_defaulted",
        F.col("total_principal").cast(TOTAL),
        F.col("total_outstanding").cast(TOTAL),
        ratio_or_zero("loans_defaulted", "total_loans", 5, 4).alias("default_rate"),
    )


def replace_history(
    store: TableStore, loan_versions: DataFrame, first: date, last: date
) -> Write:
    """Return the write that upserts history from `first` to `last`, leaving other days unchanged."""
    return upsert(
        store, HISTORY, compute_history(loan_versions, first, last), ["date_key"]
    )


def read_history(
    store: TableStore, start: date, newest: int | None = None
) -> DataFrame:
    """Read the history from `start` onward, optionally limited to the last `newest` days."""
    history = store.read(HISTORY).filter(F.col("date_key") >= dates.to_date_key(start))
    return (
        history if newest is None else history.orderBy(F.desc("date_key")).limit(newest)
    )
