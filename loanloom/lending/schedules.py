"""Build amortizing, interest-only and bullet repayment schedules, exact to the cent.

Interest is rounded monthly, so a closed-form formula would drift from the schedule. An Arrow UDF
computes each loan's balances (at most 360) using integer arithmetic; the rest is native Spark.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import MONEY, from_cents, to_hundredths
from loanloom.lending import intake
from loanloom.operators.folds import Integers

# Converts an annual rate in thousandths of a percent to a fractional monthly rate.
_MONTHLY_RATE_DIVISOR = 1000 * 100 * 12


def monthly_interest(cents: Integers, rate: Integers) -> Integers:
    """Compute one month's interest on a non-negative balance, avoiding int64 overflow."""
    quotient, remainder = divmod(cents, _MONTHLY_RATE_DIVISOR)
    return quotient * rate + _divide_half_up(remainder * rate, _MONTHLY_RATE_DIVISOR)


def filter_schedulable_loans(loans: DataFrame) -> DataFrame:
    """Return active, disbursed loans with a valid principal, rate and term."""
    return loans.filter(
        f"""status = 'active' AND disbursed_at IS NOT NULL AND principal_amount > 0
            AND interest_rate BETWEEN 0 AND 100 AND NOT ({intake.TERM_RULE.broken_if})"""
    )


def build_level_payment_schedules(loans: DataFrame) -> DataFrame:
    """Build a level-payment schedule for each schedulable loan, starting at disbursement."""
    terms = filter_schedulable_loans(loans).selectExpr(
        "*",
        "id AS loan_id",
        "interest_rate AS interest_rate_apr",
        "'AMORTIZING' AS repayment_type",
    )
    schedules = build_instalment_schedules(
        terms, "loan_id", F.to_date("disbursed_at")
    ).drop("repayment_type")
    return schedules.withColumn("interest_amount", F.col("interest_amount").cast(MONEY))


def build_instalment_schedules(
    terms: DataFrame, key: str, start_date: Column
) -> DataFrame:
    """Build instalments for each `key`. `terms` must be valid and use the offer column names.

    The final instalment repays all remaining principal. Any `repayment_type` other than
    INTEREST_ONLY or BULLET uses level payments.
    """
    repayment_type = F.upper("repayment_type")
    months_per_period = F.when(
        repayment_type == "BULLET", F.col("term_months")
    ).otherwise(1)
    schedule = F.arrow_udf(
        _compute_batch_schedules,
        "array<struct<principal: bigint, interest: bigint, rest: bigint>>",
    )(
        to_hundredths("principal_amount"),
        (F.col("interest_rate_apr") * 1000).cast("bigint") * months_per_period,
        F.when(repayment_type == "BULLET", 1).otherwise(F.col("term_months")),
        repayment_type != "INTEREST_ONLY",
    )
    return terms.select("*", F.posexplode(schedule)).select(
        key,
        F.expr("pos + 1 AS installment_number"),
        repayment_type.alias("repayment_type"),
        F.add_months(start_date, F.expr("pos + 1") * months_per_period).alias(
            "due_date"
        ),
        from_cents("col.principal").cast(MONEY).alias("principal_amount"),
        from_cents("col.interest").alias("interest_amount"),
        from_cents(F.expr("col.principal + col.interest")).alias("total_amount"),
        from_cents("col.rest").cast(MONEY).alias("balance_after"),
    )


def _divide_half_up(dividend: Integers, divisor: int) -> Integers:
    """Return the quotient, rounded half up."""
    return (2 * dividend + divisor) // (2 * divisor)


def _level_payment(cents: int, rate: int, periods: int) -> int:
    if rate == 0:
        return _divide_half_up(cents, periods)
    compound_factor = (_MONTHLY_RATE_DIVISOR + rate) ** periods
    return _divide_half_up(
        cents * rate * compound_factor,
        _MONTHLY_RATE_DIVISOR * (compound_factor - _MONTHLY_RATE_DIVISOR**periods),
    )


def _compute_batch_schedules(
    cents: pa.Array, rates: pa.Array, periods: pa.Array, amortizes: pa.Array
) -> pa.Array:
    """Compute schedules one period at a time, vectorized across all loans in the batch."""
    balance, rate, term, is_amortizing = map(
        np.asarray, (cents, rates, periods, amortizes)
    )
    payment = np.array(
        list(map(_level_payment, balance.tolist(), rate.tolist(), term.tolist()))
    )
    offsets = np.concatenate([[0], np.cumsum(term)])
    amounts = np.empty((3, offsets[-1]), np.int64)
    for period in range(term.max(initial=0)):
        interest = monthly_interest(balance, rate)
        regular_principal = np.minimum(payment - interest, balance) * is_amortizing
        principal = np.where(period + 1 == term, balance, regular_principal)
        balance = balance - principal
        is_within_term = period < term
        instalments = (
            principal[is_within_term],
            interest[is_within_term],
            balance[is_within_term],
        )
        amounts[:, offsets[:-1][is_within_term] + period] = instalments
    flat_instalments = pa.StructArray.from_arrays(
        list(amounts), ["principal", "interest", "rest"]
    )
    return pa.ListArray.from_arrays(offsets, flat_instalments)
