"""Ordered wallet debits with insufficient-funds checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import TOTAL
from loanloom.operators import running
from loanloom.operators.folds import Integers, fold_balance
from loanloom.operators.joins import union_by_name
from loanloom.session import materialize_with_metric
from loanloom.sources.payments import PAYMENT_ORDER


def debit_in_order(payments: DataFrame, shortfall_reason: str) -> DataFrame:
    """Debit each sender's payments in order, adding `balance_before` and `balance_after`.

    `payments` must contain the sender's opening `funds` and a `refusal` column. Payments that were
    already rejected get null balances. A payment that exceeds the remaining balance is rejected
    with `shortfall_reason` and leaves the balance unchanged, so a later, smaller one may succeed.
    A running sum settles payments up to each wallet's first shortfall; only payments from that
    point on are processed sequentially.
    """
    eligible = payments.filter("refusal IS NULL")
    cumulative_amount = running.total("amount")
    running_totals = running.measure(
        eligible, ["from_account_id"], PAYMENT_ORDER, sent=cumulative_amount
    )
    balance_exprs = {
        "balance_before": "funds - sent + amount",
        "balance_after": "funds - sent",
    }
    running_totals = running_totals.withColumns(
        {name: F.expr(sql).cast(TOTAL) for name, sql in balance_exprs.items()}
    )
    is_funded = F.col("balance_after") >= 0
    running_totals, unfunded_count = materialize_with_metric(
        running_totals.drop("sent"), F.count_if(~is_funded)
    )
    decided = union_by_name(
        running_totals.filter(is_funded), payments.filter("refusal IS NOT NULL")
    )
    if not unfunded_count:
        return decided

    undecided = running_totals.filter(~is_funded).selectExpr(
        *payments.columns, "balance_before AS left"
    )
    replayed = fold_balance(
        undecided,
        "from_account_id",
        PAYMENT_ORDER,
        "left",
        ["amount"],
        _debit_if_funded,
    )
    rejection_reason = F.when(
        F.col("amount") > F.col("balance_before"), shortfall_reason
    )
    return union_by_name(
        decided, replayed.withColumn("refusal", rejection_reason).drop("left")
    )


def _debit_if_funded(funds: Integers, amount: Integers) -> Integers:
    return funds - amount * (amount <= funds)
