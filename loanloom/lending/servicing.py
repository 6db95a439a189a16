"""Loan servicing: apply repayments to instalments and close loans as paid off or defaulted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import trail
from loanloom.functions.dates import date_literal
from loanloom.functions.money import (
    MONEY,
    TOTAL,
    money_sum,
    zero_if_null,
    to_hundredths,
)
from loanloom.ledger.books import (
    LOAN_CLOSURES_TABLE,
    INSTALMENT_PAYMENTS_TABLE,
    CHANGED_INSTALMENTS_TABLE,
    Books,
    apply_instalment_payments,
    advance_updated_at,
)
from loanloom.lending import allocation, repayments
from loanloom.operators.joins import union_by_name, anti_join
from loanloom.session import materialize
from loanloom.sources.merging import upsert_by_id
from loanloom.sources.payments import PAYMENT_ORDER, deduplicate_instalments
from loanloom.sources.store import append

SERVICED_REPAYMENTS_TABLE = "serviced_repayments"
DAYS_UNTIL_DEFAULT = 120


def get_unpaid_instalments(schedule: DataFrame) -> DataFrame:
    """Return the deduplicated instalments that have a balance due, with the amount in `unpaid`."""
    unpaid = (F.col("total_amount") - zero_if_null("paid_amount")).cast(TOTAL)
    is_unpaid = F.col("status").isin("pending", "partial", "overdue") & (unpaid > 0)
    keys = "loan_id", "installment_number", "id"
    # Settled rows must still suppress their later duplicates, which only requires their keys. Pack
    # the other columns into a struct, because deduplication reshuffles the id with each column.
    details = F.when(is_unpaid, F.struct(*schedule.drop(*keys).columns))
    return (
        deduplicate_instalments(schedule.select(*keys, details.alias("details")))
        .filter("details IS NOT NULL")
        .select(*keys, "details.*")
        .withColumn("unpaid", unpaid)
    )


def service_loans(books: Books, business_date: date) -> DataFrame:
    """Post pending repayments and allocate them to instalments in a single commit.

    Also allocates repayments that an earlier job posted but did not allocate. Returns the updated
    state of every instalment that was unpaid before this run.
    """
    receipts_write, *posting_writes = repayments.build_repayment_writes(
        books, business_date
    )
    posted = union_by_name(
        receipts_write.rows, books.store.find(repayments.POSTED_REPAYMENTS_TABLE)
    )
    unallocated = anti_join(
        posted, books.store.find(SERVICED_REPAYMENTS_TABLE), "pay_id"
    )
    unallocated = materialize(unallocated.select("loan_id", *PAYMENT_ORDER, "amount"))

    unpaid = materialize(get_unpaid_instalments(books.instalments()))
    interest_due = F.greatest(
        F.col("interest_amount") - zero_if_null("paid_amount"), F.lit(0)
    )
    amounts_due = unpaid.withColumns(
        {"cents": to_hundredths("unpaid"), "interest": to_hundredths(interest_due)}
    )
    allocations = allocation.allocate_to_instalments(unallocated, amounts_due)
    (allocations_write,) = books.store.write_ahead(
        append(INSTALMENT_PAYMENTS_TABLE, allocations)
    )
    updated = materialize(
        apply_instalment_payments(unpaid.drop("unpaid"), allocations_write.rows)
    )
    casts = {
        name: F.col(name).cast(TOTAL)
        for name in updated.columns
        if name.endswith("_amount")
    }
    changed = updated.filter("applied > 0").withColumns(casts).drop("applied")
    books.store.commit(
        receipts_write,
        *posting_writes,
        allocations_write,
        append(SERVICED_REPAYMENTS_TABLE, unallocated.select("pay_id")),
        upsert_by_id(books.store, CHANGED_INSTALMENTS_TABLE, changed),
    )
    return updated.selectExpr(
        "id AS schedule_id",
        "loan_id",
        "nvl(applied, 0) AS applied",
        f"cast(total_amount - nvl(paid_amount, 0) AS {TOTAL}) AS amount_due",
        "status",
        "paid_at",
    )


def evaluate_loan_status(
    loans: DataFrame, schedule: DataFrame, business_date: date, days_until_default: int
) -> DataFrame:
    """Return active loans with their arrears and `new_status` at the start of `business_date`."""
    required_cols = "due_date", "total_amount", "paid_amount", "status"
    arrears = (
        get_unpaid_instalments(
            schedule.select("id", "loan_id", "installment_number", *required_cols)
        )
        .filter(F.col("due_date") < date_literal(business_date))
        .groupBy(F.col("loan_id").alias("id"))
        .agg(money_sum("unpaid").alias("overdue"), F.min("due_date").alias("due_since"))
    )
    days_past_due = F.datediff(date_literal(business_date), "due_since")
    new_status = (
        F.when(F.col("outstanding_balance") <= 0, "paid_off")
        .when(days_past_due >= days_until_default, "defaulted")
        .otherwise("active")
    )
    active_loans = loans.filter("status = 'active'")
    return active_loans.join(arrears, "id", "left").select(
        *loans.columns,
        zero_if_null("overdue").alias("overdue_amount"),
        zero_if_null(days_past_due).alias("days_past_due"),
        new_status.alias("new_status"),
    )


def close_out_loans(
    books: Books, business_date: date, days_until_default: int
) -> DataFrame:
    """Close and audit paid-off or defaulted loans, and return all previously active loans."""
    loans = books.loans()
    evaluated = materialize(
        evaluate_loan_status(
            loans, books.instalments(), business_date, days_until_default
        )
    )
    to_close = evaluated.filter("new_status != 'active'")
    updates = {
        "status": F.col("new_status"),
        "updated_at": advance_updated_at(business_date),
    }
    closed = to_close.withColumns(updates).select(loans.columns)
    audited_cols = "status", "outstanding_balance"
    books.store.commit(
        append(LOAN_CLOSURES_TABLE, to_close.selectExpr("id AS loan_id", "new_status")),
        books.change_loans(closed),
        append(
            trail.AUDIT_LOG_TABLE,
            trail.build_update_entries(
                "loan", to_close, closed, audited_cols, "borrower_id"
            ),
        ),
    )
    return evaluated.selectExpr(
        "id AS loan_id",
        "borrower_id",
        f"cast(outstanding_balance AS {MONEY}) AS outstanding_balance",
        "overdue_amount",
        "days_past_due",
        "new_status",
    )
