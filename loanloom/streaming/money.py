"""Exactly-once ledger ingestion and reconciliation of payments against ledger entries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import parse_date
from loanloom.functions.money import TOTAL, zero_if_null
from loanloom.operators.joins import join_lookup, union_by_name
from loanloom.session import materialize
from loanloom.sources.store import Write
from loanloom.streaming.batches import Stream, StreamSink

LANDED_LEDGER = "streamed_ledger"
DAILY_FLOWS = "wallet_daily_flows"
DEBITS = "payment_debits"
MATCHES = "payment_matches"

BOOKING_DELAY = timedelta(hours=1)


def ledger_flows(ledger_feed: DataFrame) -> Stream:
    """Append each ledger entry exactly once and maintain daily inflows and outflows per wallet."""
    return Stream("ledger_flows", ledger_feed, _merge_ledger_entries)


def payment_matches(payment_feed: DataFrame, ledger_feed: DataFrame) -> Stream:
    """Reconcile each posted payment with its debits from the sender's wallet in the next hour."""
    payments = payment_feed.filter("status = 'posted'").selectExpr(
        "pay_id", "from_account_id AS wallet_id", "amount", "created_at"
    )
    debits = ledger_feed.filter("pay_id IS NOT NULL AND amount < 0").selectExpr(
        "pay_id", "wallet_id", "amount", "created_at", "id AS entry_id"
    )
    return Stream("payment_matches", union_by_name(payments, debits), _merge_matches)


def _merge_ledger_entries(target: StreamSink, batch: DataFrame) -> list[Write]:
    span = target.span_of(batch, "created_at")
    ledger_write = span.append_unseen(LANDED_LEDGER, batch, "id", "created_at")
    amount = F.col("amount")
    flows = ledger_write.rows.select(
        "wallet_id",
        parse_date("created_at").alias("entry_date"),
        F.expr("1L AS entries"),
        F.greatest(amount, F.lit(0)).cast(TOTAL).alias("money_in"),
        F.greatest(-amount, F.lit(0)).cast(TOTAL).alias("money_out"),
    )
    return [
        ledger_write,
        span.add_to_counters(DAILY_FLOWS, flows, ["entry_date", "wallet_id"]),
    ]


def _merge_matches(target: StreamSink, batch: DataFrame) -> list[Write]:
    """Recompute matches in the affected partitions; payments and debits may arrive in any order."""
    # Materialize to avoid rescanning both feeds on every use, even when only one is needed.
    batch = materialize(batch)
    span = target.span_of(batch, "created_at", reach=BOOKING_DELAY)
    is_debit = F.isnotnull("entry_id")
    debits_write = span.append_unseen(
        DEBITS, batch.filter(is_debit), "entry_id", "created_at"
    )
    incoming_payments = batch.filter(~is_debit).drop("entry_id")
    payments = materialize(
        union_by_name(incoming_payments, span.stored(MATCHES))
        .select(incoming_payments.columns)
        .distinct()
    )
    matches = _match_payments_to_debits(
        payments, union_by_name(debits_write.rows, span.with_following().stored(DEBITS))
    )
    return [debits_write, span.rewrite(MATCHES, matches, "created_at")]


def _match_payments_to_debits(payments: DataFrame, debits: DataFrame) -> DataFrame:
    payment_times = payments.selectExpr(
        "pay_id", "wallet_id", "created_at AS ordered_at"
    )
    debit_totals = (
        join_lookup(debits, payment_times, "pay_id", "wallet_id", how="inner")
        .filter(
            (F.col("created_at") - F.col("ordered_at")).between(
                timedelta(0), BOOKING_DELAY
            )
        )
        .groupBy("pay_id")
        .agg(F.count("*").alias("entries"), (-F.sum("amount")).alias("debited"))
    )
    return payments.join(debit_totals, "pay_id", "left").select(
        *payments.columns,
        zero_if_null("entries").alias("bookings"),
        zero_if_null("debited").cast(TOTAL).alias("booked_amount"),
        F.when(F.isnull("debited"), "unbooked")
        .when(F.col("debited") == F.col("amount"), "matched")
        .otherwise("amount_differs")
        .alias("result"),
    )
