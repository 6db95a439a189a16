"""Transfer settlement equivalent to sequential processing, where credits can fund later transfers.

A wallet's balance is always bounded by two running sums. The lower bound assumes that all undecided
debits post and no undecided credits do; the upper bound assumes the reverse. A transfer covered by
the lower bound is always posted, and one that exceeds the upper bound is rejected. Two such passes
decide most of the queue in parallel, including transfers from the highest-volume wallet.

The remaining transfers can only affect each other, and only through payees that have undecided
transfers of their own. Each connected component is replayed in order, batch by batch. Processing is
sequential only within a component, where each outcome may depend on the previous one.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import TOTAL, from_cents, to_hundredths
from loanloom.ledger import books, transfers
from loanloom.operators import running
from loanloom.operators.graphs import connected_components
from loanloom.operators.joins import add_exists_flag, join_lookup, union_by_name
from loanloom.session import materialize
from loanloom.sources.payments import PAYMENT_ORDER, get_pending_transfers

CLOSING_BALANCES_TABLE = "settlement_closing_balances"

_BOUNDING_PASSES = 2


def settle_transfers(payments: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return each pending transfer's `outcome` and, if posted, both wallets' resulting balances."""
    validated = materialize(
        transfers.validate_transfers(get_pending_transfers(payments), wallets)
    )
    queue = validated.filter("refusal IS NULL").select(
        *PAYMENT_ORDER,
        F.col("from_account_id").alias("sender"),
        F.col("to_account_id").alias("payee"),
        to_hundredths("amount").alias("cents"),
        to_hundredths("funds").alias("opening"),
        F.lit(None).cast("boolean").alias("is_posted"),
    )
    for _ in range(_BOUNDING_PASSES):
        queue = materialize(_decide_by_bounds(queue))
    posted = materialize(
        union_by_name(queue, _replay_undecided(queue)).filter("is_posted")
    )
    funding_outcome = F.when(
        F.isnull("from_balance_after"), transfers.INSUFFICIENT_BALANCE
    ).otherwise("posted")
    return validated.join(
        _compute_balances_after(posted, wallets), "pay_id", "left"
    ).select(
        "pay_id",
        "from_account_id",
        "to_account_id",
        "amount",
        F.coalesce("refusal", funding_outcome).alias("outcome"),
        "from_balance_after",
        "to_balance_after",
    )


def compute_closing_balances(settled: DataFrame, wallets: DataFrame) -> DataFrame:
    """Compute each wallet's balance after applying all posted transfers."""
    movements = settled.filter("outcome = 'posted'").selectExpr(
        "stack(2, from_account_id, -amount, to_account_id, amount) AS (wallet_id, funds)"
    )
    return (
        union_by_name(books.funds(wallets, "wallet_id"), movements)
        .groupBy("wallet_id")
        .agg(F.sum("funds").cast(TOTAL).alias("balance"))
    )


def _compute_running_sums(queue: DataFrame, **conditions: str) -> DataFrame:
    """Return one row per transfer and wallet, with a running sum of `change` for each condition."""
    legs = queue.selectExpr(
        "*", "explode(array_distinct(array(sender, payee))) AS wallet_id"
    )
    change = F.expr("cents * (int(wallet_id = payee) - int(wallet_id = sender))")
    sums = {
        name: running.total(F.expr(f"if({condition}, change, 0)"))
        for name, condition in conditions.items()
    }
    return running.measure(
        legs.withColumn("change", change), ["wallet_id"], PAYMENT_ORDER, **sums
    )


def _decide_by_bounds(queue: DataFrame) -> DataFrame:
    bounds = _compute_running_sums(
        queue, low="nvl(is_posted, change < 0)", high="nvl(is_posted, change > 0)"
    )
    decision = """CASE WHEN is_posted IS NOT NULL THEN is_posted
                       WHEN cents <= opening + low - change THEN true
                       WHEN cents > opening + high THEN false END"""
    debits = bounds.filter("wallet_id = sender")
    return debits.withColumn("is_posted", F.expr(decision)).select(queue.columns)


def _replay_undecided(queue: DataFrame) -> DataFrame:
    """Replay undecided transfers. `certain` is the sender's running net from posted transfers."""
    debits = _compute_running_sums(queue, certain="is_posted").filter(
        "wallet_id = sender"
    )
    undecided = materialize(
        debits.filter("is_posted IS NULL").select(*queue.columns, "certain")
    )
    flagged = add_exists_flag(undecided, "payee", undecided.select("sender"), "is_link")
    components = connected_components(
        flagged.filter("is_link").select("sender", "payee")
    )
    sorted_transfers = (
        join_lookup(flagged, components.toDF("sender", "group"), "sender")
        .withColumn("group", F.coalesce("group", "sender"))
        .repartition("group")
        .sortWithinPartitions("group", *PAYMENT_ORDER)
    )
    return sorted_transfers.mapInArrow(
        _replay_partition, sorted_transfers.schema
    ).select(queue.columns)


def _replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay a sorted partition of transfers and set `is_posted`.

    Memory use is limited to one batch plus one net change per sender in the current component.
    """
    column_names = "group", "sender", "payee", "is_link", "cents", "opening", "certain"
    current_component, net_changes = None, None
    for batch in batches:
        outcomes = []
        columns = (batch[name].to_numpy(False).tolist() for name in column_names)
        for (
            component,
            sender,
            payee,
            is_link,
            cents,
            opening_balance,
            posted_net,
        ) in zip(*columns):
            if component != current_component:
                current_component = component
                net_changes = defaultdict(int)
            outcomes.append(cents <= opening_balance + posted_net + net_changes[sender])
            if outcomes[-1]:
                net_changes[sender] -= cents
                if is_link:
                    net_changes[payee] += cents
        column_index = batch.schema.get_field_index("is_posted")
        yield batch.set_column(
            column_index, "is_posted", pa.array(outcomes, pa.bool_())
        )


def _compute_balances_after(posted: DataFrame, wallets: DataFrame) -> DataFrame:
    return (
        join_lookup(
            _compute_running_sums(posted, net="true"),
            books.funds(wallets, "wallet_id"),
            "wallet_id",
        )
        .withColumn("balance", (F.col("funds") + from_cents("net")).cast(TOTAL))
        .groupBy("pay_id")
        .agg(
            F.expr(
                "max(balance) FILTER (WHERE wallet_id = sender) AS from_balance_after"
            ),
            F.expr("max(balance) FILTER (WHERE wallet_id = payee) AS to_balance_after"),
        )
    )
