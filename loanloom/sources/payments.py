"""Filtering and deduplication of payments and loan instalments."""

from pyspark.sql import DataFrame

from loanloom.operators.versions import earliest

# Payments are applied in this order.
PAYMENT_ORDER = ("created_at", "pay_id")


def posted_repayments(payments: DataFrame) -> DataFrame:
    """Return deduplicated posted loan repayments."""
    posted_df = payments.filter("status = 'posted' AND loan_id IS NOT NULL")
    # Including `loan_id` in the key lets Spark push a later filter on it below this shuffle.
    return posted_df.dropDuplicates(["pay_id", "loan_id"])


def get_pending_repayments(payments: DataFrame) -> DataFrame:
    """Return deduplicated pending loan repayments, not yet applied to any balance."""
    return payments.filter("status = 'pending' AND loan_id IS NOT NULL").dropDuplicates(
        ["pay_id"]
    )


def get_pending_transfers(payments: DataFrame) -> DataFrame:
    """Return deduplicated pending wallet transfers, not yet applied to any balance."""
    return payments.filter("status = 'pending' AND loan_id IS NULL").dropDuplicates(
        ["pay_id"]
    )


def deduplicate_instalments(schedule: DataFrame) -> DataFrame:
    """Return one row per loan and instalment number, keeping the earliest entry."""
    return earliest(schedule, ["loan_id", "installment_number"], by="id")
