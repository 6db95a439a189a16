"""Double-entry posting of wallet transfers against each sender's opening balance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import trail
from loanloom.functions.dates import time_literal
from loanloom.functions.documents import json_object
from loanloom.functions.money import TOTAL
from loanloom.ledger.books import Books, funds
from loanloom.ledger.spending import debit_in_order
from loanloom.operators.joins import join_lookup, anti_join
from loanloom.session import materialize
from loanloom.sources.payments import get_pending_transfers
from loanloom.sources.store import append

DECISIONS_TABLE = "transfer_decisions"
INSUFFICIENT_BALANCE = "insufficient_balance"


def validate_transfers(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Add the sender's `owner_id` and `funds`; set `refusal` for invalid amounts or accounts."""
    with_sender = join_lookup(
        transfers, funds(wallets, "from_account_id"), "from_account_id"
    )
    payees = wallets.selectExpr("id AS to_account_id", "true AS has_payee")
    rejection_reason = F.when(F.expr("amount <= 0"), "invalid_amount").when(
        F.expr("funds IS NULL OR has_payee IS NULL"), "account_not_found"
    )
    return join_lookup(with_sender, payees, "to_account_id").select(
        "pay_id",
        "created_at",
        "from_account_id",
        "to_account_id",
        "amount",
        "owner_id",
        "funds",
        rejection_reason.alias("refusal"),
    )


def decide_transfers(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return transfers with any `refusal` and `deficit`. Credits in this batch cannot be spent."""
    decisions = debit_in_order(
        materialize(validate_transfers(transfers, wallets)), INSUFFICIENT_BALANCE
    )
    deficit = F.when(
        F.col("refusal") == INSUFFICIENT_BALANCE, F.expr("amount - balance_before")
    ).cast(TOTAL)
    return decisions.withColumn("deficit", deficit).drop(
        "funds", "balance_before", "balance_after"
    )


def build_journal(decisions: DataFrame) -> DataFrame:
    """Build DEBIT and CREDIT lines per posted transfer and one REJECTED line per rejected one."""
    directions = "if(refusal IS NULL, array('DEBIT', 'CREDIT'), array('REJECTED'))"
    return decisions.selectExpr("*", f"explode({directions}) AS direction").withColumn(
        "account_id", F.expr("if(direction = 'CREDIT', to_account_id, from_account_id)")
    )


def post_transfers(books: Books, day: date) -> DataFrame:
    """Post unprocessed pending transfers in one commit and return all stored decisions."""
    store = books.store
    payments = books.source.read("payment")
    new_transfers = anti_join(
        get_pending_transfers(payments), store.find(DECISIONS_TABLE), "pay_id"
    )
    (decisions_write,) = store.write_ahead(
        append(DECISIONS_TABLE, decide_transfers(new_transfers, books.wallets()))
    )
    movements = build_journal(
        decisions_write.rows.filter("refusal IS NULL")
    ).selectExpr(
        "account_id AS wallet_id",
        "if(direction = 'DEBIT', -amount, amount) AS amount",
        "'transfer' AS transaction_type",
        "cast(NULL AS bigint) AS loan_id",
        "pay_id",
        "created_at AS ordered_at",
        "concat_ws('-', 'TRANSFER', pay_id, if(direction = 'DEBIT', 1, 2)) AS reference_number",
    )
    audit_columns = ("from_account_id", "to_account_id", "amount", "refusal", "deficit")
    audit_rows = trail.entries(
        decisions_write.rows,
        F.expr("if(refusal IS NULL, 'TRANSFER', 'TRANSFER_FAILED')"),
        "payment",
        record_id="pay_id",
        actor="owner_id",
        at=time_literal(day),
        new=json_object(**{name: name for name in audit_columns}),
    )
    store.commit(decisions_write, *books.book(movements, day, audit_rows))
    return store.read(DECISIONS_TABLE)
