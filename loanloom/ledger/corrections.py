"""Append-only ledger corrections derived from payment records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import trail
from loanloom.functions.dates import time_literal
from loanloom.functions.documents import json_object
from loanloom.functions.money import TOTAL, money_sum
from loanloom.ledger.books import LEDGER_TABLE, Books
from loanloom.operators.joins import (
    add_exists_flag,
    join_lookup,
    union_by_name,
    anti_join,
)
from loanloom.operators.versions import deduplicate
from loanloom.session import materialize
from loanloom.sources.store import append, replace

ADJUSTMENT = "ADJUSTMENT"
HELD_CORRECTIONS_TABLE = "held_corrections"


def find_discrepancies(
    payments: DataFrame, ledger: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Find payment and wallet pairs whose ledger total differs from the expected amount.

    If a payment needs an adjustment on an unknown wallet, all its adjustments are marked `held`,
    because adjusting only the other leg would unbalance the ledger.
    """
    completed_payments = payments.filter("status IN ('posted', 'failed')")
    expected_legs = deduplicate(
        completed_payments.filter("status = 'posted'"),
        "pay_id",
        "from_account_id",
        "to_account_id",
        "amount",
    ).selectExpr(
        "pay_id",
        "stack(2, from_account_id, -amount, to_account_id, amount) AS (wallet_id, expected)",
    )
    entries = ledger.filter("pay_id IS NOT NULL")
    entries = deduplicate(
        entries, "id", "reference_number", "pay_id", "wallet_id", "amount AS booked"
    )
    discrepancies = (
        union_by_name(expected_legs, entries)
        .groupBy("pay_id", "wallet_id")
        .agg(*[money_sum(name).alias(name) for name in ("expected", "booked")])
        .filter("expected != booked")
    )
    discrepancies = join_lookup(
        discrepancies,
        completed_payments.select("pay_id").distinct(),
        "pay_id",
        how="left_semi",
    )
    flagged = materialize(
        add_exists_flag(discrepancies, "wallet_id", wallets.select("id"), "is_known")
    )
    held_payment_ids = flagged.filter("NOT is_known").select("pay_id")
    return add_exists_flag(flagged, "pay_id", held_payment_ids, "is_held").selectExpr(
        *discrepancies.columns,
        f"cast(expected - booked AS {TOTAL}) AS adjustment",
        "if(is_held, 'held', 'adjusted') AS outcome",
    )


def post_corrections(books: Books, day: date) -> DataFrame:
    """Append missing adjustments and their audit rows in one commit; return the discrepancies."""
    source = books.source
    ledger = books.source.read("transaction_ledger")
    if (local_entries := books.store.find(LEDGER_TABLE)) is not None:
        prior_adjustments = local_entries.filter(
            F.col("transaction_type") == ADJUSTMENT
        )
        ledger = union_by_name(
            ledger, anti_join(prior_adjustments, ledger, "reference_number")
        )
    discrepancies = find_discrepancies(
        source.read("payment"), ledger, source.read("wallet_account")
    )
    adjustments = discrepancies.filter("outcome = 'adjusted'")
    entries = adjustments.selectExpr(
        "wallet_id",
        "pay_id",
        f"'{ADJUSTMENT}' AS transaction_type",
        "adjustment AS amount",
        f"concat_ws('-', '{ADJUSTMENT}', {books.store.commits + 1}, pay_id, wallet_id)"
        " AS reference_number",
        *[
            f"NULL AS {name}"
            for name in ("line_no", "loan_id", "balance_before", "balance_after")
        ],
    )
    audit_rows = trail.entries(
        adjustments,
        ADJUSTMENT,
        "payment",
        record_id="pay_id",
        actor=F.lit(None),
        at=time_literal(day),
        old=json_object(wallet_id="wallet_id", booked="booked"),
        new=json_object(wallet_id="wallet_id", booked="expected"),
    )
    books.store.commit(
        books.enter(entries, day),
        append(trail.AUDIT_LOG_TABLE, audit_rows),
        replace(HELD_CORRECTIONS_TABLE, discrepancies.filter("outcome = 'held'")),
    )
    return discrepancies
