"""Platform activity reports: current overview, per-period metrics and daily totals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import ONE_DAY, build_calendar, parse_date, time_literal
from loanloom.functions.money import money_sum, percent_sum, share
from loanloom.operators.joins import merge_aggregates, union_by_name, filter_by_range
from loanloom.reports.portfolio import default_rate
from loanloom.reports.revenue import get_revenue_payments
from loanloom.sources.payments import posted_repayments


def admin_overview(
    users: DataFrame,
    loans: DataFrame,
    applications: DataFrame,
    payments: DataFrame,
    month: date,
) -> DataFrame:
    """Summarise users, active loans, pending applications, volume, revenue and the default rate.

    Revenue is counted from the start of `month` onwards.
    """
    revenue_payments = get_revenue_payments(payments, loans, start=month.replace(day=1))
    return merge_aggregates(
        users.selectExpr("count(*) AS total_users"),
        applications.selectExpr("count_if(status = 'pending') AS pending_applications"),
        revenue_payments.agg(
            percent_sum("amount", "interest_rate").alias("revenue_this_month")
        ),
        loans.agg(
            F.expr("count_if(status = 'active') AS active_loans"),
            money_sum("principal_amount").alias("total_loan_volume"),
            default_rate(),
        ),
    ).select(
        "total_users",
        "active_loans",
        "pending_applications",
        "total_loan_volume",
        "revenue_this_month",
        "default_rate",
    )


def reporting_periods(as_of: date) -> dict[str, date]:
    """Return the first day of each period ending at the start of `as_of`; weeks begin on Monday."""
    return {
        "daily": as_of - ONE_DAY,
        "weekly": as_of - timedelta(days=as_of.weekday()),
        "monthly": as_of.replace(day=1),
        "quarterly": date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1),
        "yearly": date(as_of.year, 1, 1),
        "last_30_days": as_of - timedelta(days=30),
    }


def period_metrics(
    users: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    period_starts: dict[str, date],
    end: date,
) -> DataFrame:
    """Compute originations, revenue and registrations for periods ending at the start of `end`.

    Each table is aggregated once, into arrays with one element per period.
    """

    def aggregate_by_period(time_col: str, agg_func, name: str) -> Column:
        end_time = time_literal(end)
        period_filters = [
            F.col(time_col).between(time_literal(start), end_time)
            for start in period_starts.values()
        ]
        return F.array(*map(agg_func, period_filters)).alias(name)

    def sum_revenue(in_period: Column) -> Column:
        return percent_sum(F.when(in_period, F.col("amount")), "interest_rate")

    def sum_volume(in_period: Column) -> Column:
        return money_sum("principal_amount", in_period)

    revenue_payments = get_revenue_payments(
        payments, loans, min(period_starts.values()), end
    )
    totals = merge_aggregates(
        revenue_payments.agg(aggregate_by_period("created_at", sum_revenue, "revenue")),
        users.agg(
            aggregate_by_period("created_at", F.count_if, "joined"),
            F.count_if("is_active").alias("active_users"),
        ),
        loans.agg(
            aggregate_by_period("disbursed_at", F.count_if, "loans"),
            aggregate_by_period("disbursed_at", sum_volume, "volume"),
            default_rate(),
        ),
    )
    periods = totals.withColumn("period", F.lit(list(period_starts))).selectExpr(
        "inline(arrays_zip(period, loans, volume, revenue, joined))",
        "default_rate",
        "active_users",
    )
    return periods.select(
        "period",
        F.col("loans").alias("total_loans_originated"),
        F.col("volume").alias("total_loan_volume"),
        share("volume", "loans").alias("average_loan_size"),
        "default_rate",
        F.col("revenue").alias("revenue_generated"),
        "active_users",
        F.col("joined").alias("new_registrations"),
    )


def daily_activity(
    users: DataFrame,
    applications: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Aggregate new records per day over an inclusive date range, zero-filling empty days."""

    def to_events(df: DataFrame, flag_col: str, *amount_cols: str) -> DataFrame:
        activity_date = parse_date("created_at").alias("activity_date")
        return df.select(activity_date, F.lit(True).alias(flag_col), *amount_cols)

    events = union_by_name(
        build_calendar(users.sparkSession, start_date, end_date, "activity_date"),
        to_events(users, "is_user"),
        to_events(applications, "is_application"),
        to_events(loans, "is_loan", "principal_amount"),
        to_events(posted_repayments(payments), "is_repayment", "amount"),
    )
    return (
        filter_by_range(events, "activity_date", start_date, end_date)
        .groupBy("activity_date")
        .agg(
            F.count("is_user").alias("new_users"),
            F.count("is_application").alias("applications"),
            F.count("is_loan").alias("loans_originated"),
            money_sum("principal_amount").alias("amount_originated"),
            F.count("is_repayment").alias("repayments"),
            money_sum("amount").alias("payments_received"),
        )
    )
