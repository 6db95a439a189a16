"""Delinquency reporting: due instalments, overdue loans, month-end buckets and roll rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import date_literal
from loanloom.functions.money import TOTAL
from loanloom.operators.joins import join_lookup, filter_by_range

# Maps a loan's `state` at a snapshot date to its delinquency bucket.
_BUCKET_SQL_TEMPLATE = """CASE WHEN {state}.status = 'defaulted' THEN 'DEFAULT'
                  WHEN {state}.status IS DISTINCT FROM 'active' THEN 'CLOSED'
                  WHEN {state}.days_past_due >= 90 THEN 'DPD_90'
                  WHEN {state}.days_past_due >= 60 THEN 'DPD_60'
                  WHEN {state}.days_past_due >= 30 THEN 'DPD_30'
                  ELSE 'CURRENT' END"""


def due_instalments(schedule: DataFrame, as_of: date) -> DataFrame:
    """Return pending instalments due on or before `as_of`, with their outstanding amounts."""
    as_of_date = date_literal(as_of)
    return schedule.filter(
        (F.col("status") == "pending") & (F.col("due_date") <= as_of_date)
    ).select(
        F.col("id").alias("schedule_id"),
        "loan_id",
        "installment_number",
        "due_date",
        F.expr(
            f"cast(total_amount - coalesce(paid_amount, 0) AS {TOTAL}) AS amount_due"
        ),
        F.datediff(as_of_date, "due_date").alias("days_overdue"),
    )


def overdue_loans(
    loans: DataFrame,
    schedule: DataFrame,
    payments: DataFrame,
    users: DataFrame,
    as_of: date,
    min_days: int | None = None,
) -> DataFrame:
    """Return active loans with a pending or partially paid instalment due before `as_of`."""
    as_of_date = date_literal(as_of)
    loan_id = F.col("loan_id").alias("id")
    arrears = (
        schedule.filter(
            F.col("status").isin("pending", "partial")
            & (F.col("due_date") < as_of_date)
        )
        .groupBy(loan_id)
        .agg(F.min("due_date").alias("next_payment_due"))
        .withColumn("days_past_due", F.datediff(as_of_date, "next_payment_due"))
    )
    last_payments = (
        payments.filter("status = 'posted'")
        .groupBy(loan_id)
        .agg(F.max("created_at").alias("last_payment_date"))
    )
    overdue_df = (
        loans.filter("status = 'active'")
        .join(filter_by_range(arrears, "days_past_due", low=min_days), "id")
        .join(last_payments, "id", "left")
    )
    borrower_names = users.selectExpr("id AS borrower_id", "full_name")
    return join_lookup(overdue_df, borrower_names, "borrower_id").selectExpr(
        "id AS loan_id",
        "borrower_id",
        "coalesce(full_name, 'Unknown') AS borrower_name",
        "principal_amount AS loan_amount",
        "next_payment_due",
        "days_past_due",
        """CASE WHEN days_past_due >= 90 THEN 'high'
                WHEN days_past_due >= 30 THEN 'medium'
                ELSE 'low' END AS risk_level""",
        "last_payment_date",
    )


def loan_states(
    loan_versions: DataFrame, schedule: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return a `states` array per loan: end-of-day status and days past due for each snapshot date.

    Each date is computed as a filtered aggregate, so both tables are scanned and shuffled once,
    pre-aggregated to one row per loan, regardless of the number of dates.
    """
    status_exprs = []
    oldest_due_exprs = []
    state_exprs = []
    for i, day in enumerate(f"DATE '{day}'" for day in snapshot_dates):
        is_overdue = (
            f"due_date < {day} AND (NOT is_settled OR to_date(paid_at) > {day})"
        )
        status_exprs.append(
            f"max_by(status, updated_at) FILTER (WHERE updated_at < {day} + 1) AS s{i}"
        )
        oldest_due_exprs.append(f"min(due_date) FILTER (WHERE {is_overdue}) AS due{i}")
        state_exprs.append(f"""struct({day} AS day, s{i} AS status,
                       coalesce(datediff({day}, due{i}), 0) AS days_past_due)""")
    arrears = (
        schedule.withColumn(
            "is_settled", F.expr("(status IN ('paid', 'waived')) IS TRUE")
        )
        .filter("NOT is_settled OR to_date(paid_at) > due_date")
        .groupBy("loan_id")
        .agg(*map(F.expr, oldest_due_exprs))
    )
    loans = loan_versions.groupBy(F.col("id").alias("loan_id")).agg(
        *map(F.expr, status_exprs)
    )
    return loans.join(arrears, "loan_id", "left").selectExpr(
        "loan_id", f"array({', '.join(state_exprs)}) AS states"
    )


def assign_buckets(states: DataFrame) -> DataFrame:
    """Assign a delinquency bucket to every active or defaulted loan at each snapshot date."""
    return (
        states.selectExpr("loan_id", "explode(states) AS state")
        .filter("state.status IN ('active', 'defaulted')")
        .selectExpr(
            "state.day AS snapshot_date",
            "loan_id",
            "state.days_past_due",
            f"{_BUCKET_SQL_TEMPLATE.format(state='state')} AS bucket",
        )
    )


def roll_rates(states: DataFrame) -> DataFrame:
    """Compute bucket transition rates for active loans between consecutive snapshots."""
    transitions = (
        states.selectExpr("states", "posexplode(states) AS (n, earlier)")
        .withColumn("later", F.expr("get(states, n + 1)"))
        .filter("earlier.status = 'active' AND later IS NOT NULL")
        .selectExpr(
            "earlier.day AS from_date",
            f"{_BUCKET_SQL_TEMPLATE.format(state='earlier')} AS from_bucket",
            f"{_BUCKET_SQL_TEMPLATE.format(state='later')} AS to_bucket",
        )
    )
    bucket_size = F.sum("loan_count").over(
        Window.partitionBy("from_date", "from_bucket")
    )
    counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("loan_count")
    )
    return counts.withColumn("roll_rate", F.col("loan_count") / bucket_size)
