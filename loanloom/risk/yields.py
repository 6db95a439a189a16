"""Realized internal rate of return (IRR) for closed loans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import TOTAL, zero_if_null
from loanloom.operators.joins import join_lookup
from loanloom.sources.payments import posted_repayments

PERIOD_DAYS = 30

_MAX_STEPS = 100
_TOLERANCE = 1e-12


def realized_yields(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each closed loan's total repayments and `growth_factor` (1 + its 30-day IRR).

    Repayments are summed per day before `collect_list`, so each loan's array has at most one
    element per day regardless of the number of payments.
    """
    closed_loans = loans.filter(
        "status IN ('paid_off', 'defaulted') AND principal_amount > 0 AND disbursed_at IS NOT NULL"
    ).selectExpr("id AS loan_id", "lender_id", "principal_amount", "disbursed_at")
    daily_repayments = (
        join_lookup(
            posted_repayments(payments.filter("amount > 0")),
            closed_loans,
            "loan_id",
            how="inner",
        )
        .withColumn(
            "days", F.expr("datediff(to_date(created_at), to_date(disbursed_at))")
        )
        .filter("days > 0")
        .groupBy("loan_id", "principal_amount", "days")
        .agg(F.sum("amount").alias("amount"))
    )
    cash_flow = F.struct(
        (F.col("days") / PERIOD_DAYS).alias("time"),
        F.expr("double(amount) / principal_amount").alias("share"),
    )
    loan_cash_flows = daily_repayments.groupBy("loan_id").agg(
        F.sum("amount").alias("received"),
        F.sort_array(F.collect_list(cash_flow)).alias("flows"),
    )
    growth_factors = loan_cash_flows.withColumn(
        "root", F.arrow_udf(_solve_growth_factors, "double")("flows")
    )
    return closed_loans.join(growth_factors, "loan_id", "left").select(
        "loan_id",
        "lender_id",
        zero_if_null("received").cast(TOTAL).alias("total_received"),
        F.expr(
            "if(received = principal_amount, 1, coalesce(root, 0)) AS growth_factor"
        ),
    )


def _solve_growth_factors(flows: pa.Array) -> pa.Array:
    """Solve sum(share * g ** -time) = 1 for g, vectorized over a batch of loans.

    The log of the sum is convex and decreasing in log g, so Newton's method converges from any
    initial guess. The log-sum-exp trick keeps the exponentials numerically stable.
    """
    lengths = flows.value_lengths().to_numpy()
    flat_flows = flows.flatten()
    offsets = np.cumsum(lengths) - lengths
    times = flat_flows.field("time").to_numpy()
    log_shares = np.log(flat_flows.field("share").to_numpy())
    log_growth = np.zeros(len(flows))
    for _ in range(_MAX_STEPS):
        exponents = log_shares - np.repeat(log_growth, lengths) * times
        max_exponents = np.maximum.reduceat(exponents, offsets)
        terms = np.exp(exponents - np.repeat(max_exponents, lengths))
        total = np.add.reduceat(terms, offsets)
        step = (
            (max_exponents + np.log(total))
            * total
            / np.add.reduceat(terms * times, offsets)
        )
        log_growth += step
        if (np.abs(step) < _TOLERANCE * np.maximum(np.abs(log_growth), 1)).all():
            return pa.array(np.exp(log_growth))
    raise ArithmeticError(f"a rate of return was not found in {_MAX_STEPS} steps")
