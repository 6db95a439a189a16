"""Split posted repayments into interest and principal, and allocate them to instalments."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import MONEY, from_cents, simple_interest, to_hundredths
from loanloom.lending.schedules import monthly_interest
from loanloom.operators import running
from loanloom.operators.folds import Integers, fold_balance
from loanloom.operators.joins import join_lookup, union_by_name
from loanloom.session import materialize
from loanloom.sources.payments import (
    PAYMENT_ORDER,
    deduplicate_instalments,
    posted_repayments,
)


def split_payments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Split each payment into principal and one month's interest on the preceding balance."""
    terms = loans.filter(
        "principal_amount > 0 AND interest_rate BETWEEN 0 AND 100"
    ).selectExpr("id AS loan_id", "principal_amount", "interest_rate")
    repayments = materialize(
        join_lookup(_select_repayments(payments), terms, "loan_id", how="inner")
    )
    balances = fold_balance(
        repayments,
        "loan_id",
        PAYMENT_ORDER,
        "principal_amount",
        ["amount", "interest_rate"],
        _apply_repayment,
    )
    outstanding = F.greatest("balance_before", F.lit(0)).cast(MONEY)
    interest = simple_interest(outstanding, "interest_rate", months=F.lit(1))
    return balances.select(
        "pay_id",
        "loan_id",
        "amount",
        interest.cast(MONEY).alias("interest_portion"),
        F.expr("balance_before - balance_after").cast(MONEY).alias("principal_portion"),
        "balance_after",
    )


def allocate_repayments(payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Allocate all posted repayments to the scheduled instalments."""
    interest = F.greatest(to_hundredths("interest_amount"), F.lit(0))
    principal = F.greatest(to_hundredths("principal_amount"), F.lit(0))
    instalments = deduplicate_instalments(schedule).withColumns(
        {"interest": interest, "cents": interest + principal}
    )
    return allocate_to_instalments(
        materialize(_select_repayments(payments)), instalments
    ).drop("paid_at")


def allocate_to_instalments(payments: DataFrame, instalments: DataFrame) -> DataFrame:
    """Allocate each loan's payments to its instalments in FIFO order, interest before principal.

    `cents` is an instalment's total amount due, including `interest`. Cumulative sums map a loan's
    payments and instalments to intervals, and each payment is allocated to the instalments it
    overlaps. Every overlap begins at the start of a payment or instalment interval, so one ordered
    scan of the start points finds them all without a range join.
    """
    # Unlike a checkpoint, persist preserves partitioning by loan, so the scan avoids a shuffle.
    starts = _compute_interval_starts(
        _compute_cumulative_totals(payments, instalments)
    ).persist(StorageLevel.DISK_ONLY)
    try:
        return materialize(_match_payment_intervals(starts))
    finally:
        starts.unpersist()


def _match_payment_intervals(starts: DataFrame) -> DataFrame:
    forward_filled = running.measure(
        starts,
        ["loan_id"],
        ["start", "is_payment", "id"],
        paying=running.last_non_null("payment"),
        due=running.last_non_null("instalment"),
    )
    overlap_end = F.least("paying.end", "due.end")
    interest_end = F.greatest(F.least(overlap_end, "due.interest_end"), "start")
    return forward_filled.filter("paying.end > start AND due.end > start").select(
        "paying.pay_id",
        "paying.paid_at",
        F.col("due.id").alias("schedule_id"),
        "loan_id",
        from_cents(interest_end - F.col("start")).cast(MONEY).alias("to_interest"),
        from_cents(overlap_end - interest_end).cast(MONEY).alias("to_principal"),
    )


def _select_repayments(payments: DataFrame) -> DataFrame:
    repayments = posted_repayments(payments.filter("amount > 0"))
    return repayments.select("loan_id", *PAYMENT_ORDER, "amount")


def _compute_cumulative_totals(
    payments: DataFrame, instalments: DataFrame
) -> DataFrame:
    """Compute cumulative cents `paid` and `owed` per loan, ordering payments before instalments."""
    payment_rows = payments.select(
        "loan_id",
        F.lit(False).alias("is_instalment"),
        F.col("created_at").alias("paid_at"),
        F.col("pay_id").alias("turn"),
        to_hundredths("amount").alias("pays"),
    )
    instalment_rows = instalments.filter("cents > 0").selectExpr(
        "loan_id",
        "true AS is_instalment",
        "due_date",
        # The hash is constant per loan, so it does not affect ordering. It is used to sample
        # slice boundaries before deduplication.
        "bigint(hash(loan_id)) + installment_number AS turn",
        "cents AS owes",
        "interest",
        "id",
    )
    return running.measure(
        union_by_name(payment_rows, instalment_rows),
        ["loan_id"],
        ["is_instalment", "paid_at", "due_date", "turn"],
        paid=running.total("pays"),
        owed=running.total("owes"),
    )


def _compute_interval_starts(totals: DataFrame) -> DataFrame:
    """Return the start offset of each payment and each fully or partially paid instalment.

    Instalments sort after payments, so their `paid` value is the loan's total repaid amount.
    """
    return totals.filter("NOT is_instalment OR owed - owes < paid").selectExpr(
        "loan_id",
        "if(is_instalment, owed - owes, paid - pays) AS start",
        "NOT is_instalment AS is_payment",
        "if(is_instalment, id, turn) AS id",
        "if(is_instalment, NULL, struct(turn AS pay_id, paid_at, paid AS end)) AS payment",
        "if(is_instalment, struct(id, owed - owes + interest AS interest_end, owed AS end), NULL)"
        " AS instalment",
    )


def _apply_repayment(balance: Integers, amount: Integers, rate: Integers) -> Integers:
    principal = amount - monthly_interest(balance * (balance > 0), 10 * rate)
    return balance - principal * (principal > 0)
