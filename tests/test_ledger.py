import random
from collections import defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest

from loanloom.audit import trail
from loanloom.ledger import books, corrections, jobs, settlement, spending
from loanloom.sources.extracts import Extracts
from tests.helpers import collect_dict, texts, collect_tuples


def _settle_sequentially(source: Extracts):
    balances = {
        row.id: row.balance or 0 for row in source.raw("wallet_account").collect()
    }
    results = []
    for payment in sorted(
        set(source.read("payment").collect()), key=lambda p: (p.created_at, p[0])
    ):
        sender = payment.from_account_id
        payee = payment.to_account_id
        if payment.status != "pending" or payment.loan_id is not None:
            continue
        if payment.amount <= 0:
            results.append((payment.pay_id, "invalid_amount", None, None))
        elif sender not in balances or payee not in balances:
            results.append((payment.pay_id, "account_not_found", None, None))
        elif payment.amount > balances[sender]:
            results.append((payment.pay_id, "insufficient_balance", None, None))
        else:
            balances[payee] += payment.amount
            balances[sender] -= payment.amount
            results.append(
                (payment.pay_id, "posted", balances[sender], balances[payee])
            )
    return sorted(results), balances


def test_settlement_matches_sequential_reference(spark, any_dir, store, stored):
    expected, balances = _settle_sequentially(Extracts(spark, any_dir))
    assert (
        collect_tuples(jobs.transfer_settlement(spark, any_dir, store_dir=store.root))
        == expected
    )
    assert (
        collect_dict(stored(settlement.CLOSING_BALANCES_TABLE), "wallet_id", "balance")
        == balances
    )


@pytest.mark.parametrize(
    ("seed_money", "outcome"), [(10, "posted"), (9, "insufficient_balance")]
)
def test_chained_transfers_all_post_or_all_fail_across_slices(
    spark, extracts, tiny_slices, configure, seed_money, outcome
):
    configure("spark.sql.shuffle.partitions", 2)
    data_dir = extracts(
        wallet_account=[
            {"id": n, "balance": 0 if n else seed_money} for n in range(501)
        ],
        payment=[
            {
                "pay_id": n,
                "from_account_id": n,
                "to_account_id": n + 1,
                "status": "pending",
            }
            for n in range(500)
        ],
    )
    assert (
        collect_tuples(jobs.transfer_settlement(spark, data_dir), "outcome")
        == [(outcome,)] * 500
    )


def test_underfunded_hot_wallet_matches_sequential_reference(
    spark, extracts, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(6)
    wallet_pairs = [rng.sample([0, rng.randrange(40)], 2) for _ in range(900)]
    data_dir = extracts(
        wallet_account=[{"id": n, "balance": rng.randrange(30)} for n in range(40)],
        payment=[
            {
                "pay_id": n,
                "from_account_id": sender,
                "to_account_id": payee,
                "status": "pending",
            }
            | {"amount": rng.randrange(1, 25)}
            for n, (sender, payee) in enumerate(wallet_pairs)
        ],
    )
    expected, _ = _settle_sequentially(Extracts(spark, data_dir))
    assert collect_tuples(jobs.transfer_settlement(spark, data_dir)) == expected


def test_transfers_resolved_by_running_sums_skip_python_replay(
    spark, extracts, monkeypatch
):
    def assert_no_batches(batches):
        assert not list(batches)
        return iter([])

    funded_transfers = [{"pay_id": n, "status": "pending"} for n in range(10)]
    dependent_transfers = [
        {"pay_id": n, "status": "pending", "from_account_id": 2, "to_account_id": 1}
        | {"amount": amount}
        for n, amount in [(10, 100), (11, 101)]
    ]
    wallets = [{"id": 1, "balance": 100}, {"id": 2}]
    monkeypatch.setattr(settlement, "_replay_partition", assert_no_batches)
    data_dir = extracts(
        wallet_account=wallets, payment=funded_transfers + dependent_transfers
    )
    rejected_df = jobs.transfer_settlement(spark, data_dir).filter(
        "outcome != 'posted'"
    )
    assert collect_tuples(rejected_df, "pay_id") == [(11,)]
    with patch.object(
        spending, "fold_balance", wraps=spending.fold_balance
    ) as fold_spy:
        jobs.transfer_posting(spark, data_dir)
    assert collect_tuples(fold_spy.call_args.args[0], "pay_id") == [(10,), (11,)]


def test_missing_duplicate_and_incorrect_entries_are_adjusted_once(
    spark, extracts, store, stored
):
    postings = [
        (1, 1, -10),
        *[(2, 1, -10)] * 2,
        (2, 2, 10),
        (3, 1, -10),
        (4, 1, -7),
        (5, 1, -1),
    ]
    entries = [
        {"id": n, "pay_id": pay_id, "wallet_id": wallet_id, "amount": amount}
        for n, (pay_id, wallet_id, amount) in enumerate(postings)
    ]
    overrides = [{"status": "failed"}, {"to_account_id": 9}, {"status": "pending"}]
    data_dir = extracts(
        wallet_account=[{"id": 1}, {"id": 2}],
        payment=[
            {"pay_id": n} | values
            for n, values in enumerate([{}, {}, *overrides], start=1)
        ],
        transaction_ledger=entries * 2,
    )
    held_corrections = [(4, 1, -10, -7, -3, "held"), (4, 9, 10, 0, 10, "held")]
    assert collect_tuples(
        jobs.ledger_correction_run(spark, data_dir, store_dir=store.root)
    ) == [
        (1, 2, 10, 0, 10, "adjusted"),
        (2, 1, -10, -20, 10, "adjusted"),
        (3, 1, 0, -10, 10, "adjusted"),
        *held_corrections,
    ]
    assert (
        collect_tuples(
            jobs.ledger_correction_run(spark, data_dir, store_dir=store.root)
        )
        == held_corrections
    )
    assert (
        collect_tuples(stored(corrections.HELD_CORRECTIONS_TABLE)) == held_corrections
    )
    assert (
        stored(books.LEDGER_TABLE).count() == stored(trail.AUDIT_LOG_TABLE).count() == 3
    )
    balances_df = books.Books.open(spark, data_dir, store.root).wallets()
    assert collect_dict(balances_df, "id", "balance") == {1: 0, 2: 0}


def test_ledger_checks_and_reconciliations_report_discrepancies(spark, extracts):
    history = [(1, 10, 100, 110), (2, -30, 110, 81), (3, 5, 90, 95), (4, 1, None, None)]
    entries = [
        {"id": n, "amount": amount, "balance_before": before, "balance_after": after}
        for n, amount, before, after in history
    ]
    orphan_entry = {
        "id": 5,
        "wallet_id": 3,
        "loan_id": 1,
        "transaction_type": "Loan_Repayment",
    }
    data_dir = extracts(
        transaction_ledger=[*entries, *entries, orphan_entry | {"amount": -10}],
        wallet_account=[{"id": 1, "balance": 96}, {"id": 2, "balance": None}],
        loan=[{"id": 1}, {"id": 2}],
        payment=[{"pay_id": 1, "loan_id": 1}, {"pay_id": 2, "loan_id": 2}],
        repayment_schedule=[{"id": 1, "paid_amount": 10}, {"id": 2, "paid_amount": 10}],
    )
    violations = texts(jobs.ledger_invariant_check(spark, data_dir))
    assert violations == ["2 1 1 1.00 0.00", "3 1 2 0.00 9.00"]
    running_balance_df = jobs.ledger_running_balance(spark, data_dir).filter(
        "wallet_id = 1"
    )
    running_totals = collect_tuples(
        running_balance_df, "entry_no", "net_to_date", "drift"
    )
    assert running_totals == [(1, 10, 0), (2, -20, 1), (3, -15, 10), (4, -14, None)]
    assert texts(jobs.wallet_reconciliation(spark, data_dir)) == [
        "1 4 96.00 86.00 10.00 drift",
        "2 0 0.00 - - no_entries",
        "3 1 - -10.00 - no_wallet",
    ]
    reconciliation = collect_tuples(jobs.repayment_reconciliation(spark, data_dir))
    assert reconciliation == [(1, 10, 10, 10, True), (2, 10, 0, 0, False)]


def test_transfer_posting_is_double_entry_and_idempotent(
    spark, extracts, store, stored
):
    transfers = [(1, 2, 70), (2, 1, 5), (1, 2, 40), (1, 1, 30)]
    data_dir = extracts(
        wallet_account=[{"id": 1, "balance": 100}, {"id": 2, "balance": None}],
        payment=[
            {
                "pay_id": n,
                "from_account_id": sender,
                "to_account_id": payee,
                "amount": amount,
            }
            | {"status": "pending"}
            for n, (sender, payee, amount) in enumerate(transfers)
        ],
    )
    for _ in range(2):
        journal_df = jobs.transfer_posting(spark, data_dir, store_dir=store.root)
    assert collect_dict(
        journal_df.filter("direction = 'REJECTED'"), "pay_id", "deficit"
    ) == {1: 5, 2: 10}
    entries = collect_tuples(
        stored(books.LEDGER_TABLE), "wallet_id", "line_no", "amount", "balance_after"
    )
    assert entries == [(1, 1, -70, 30), (1, 2, -30, 0), (1, 3, 30, 30), (2, 1, 70, 70)]
    assert collect_dict(stored(books.CHANGED_WALLETS_TABLE), "id", "balance") == {
        1: 30,
        2: 70,
    }
    action_counts = collect_dict(
        stored(trail.AUDIT_LOG_TABLE).groupBy("action").count(), "action", "count"
    )
    assert action_counts == {"TRANSFER": 2, "TRANSFER_FAILED": 2, "UPDATE": 2}


def test_approx_active_wallet_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    wallets_by_day = defaultdict(set)
    ledger_df = Extracts(spark, data_dir).raw("transaction_ledger")
    for day, wallet_id in (
        ledger_df.selectExpr("to_date(created_at)", "wallet_id").distinct().collect()
    ):
        wallets_by_day[day].add(wallet_id)
    for day, _, daily, monthly in jobs.active_wallets_approx(spark, data_dir).collect():
        wallets_30d = set().union(
            *[wallets_by_day[day - timedelta(days=offset)] for offset in range(30)]
        )
        assert (daily, monthly) == pytest.approx(
            (len(wallets_by_day[day]), len(wallets_30d)), rel=0.05, abs=2
        )


def test_ledger_search_applies_only_specified_filters(spark, extracts):
    old_fee = {
        "id": 2,
        "transaction_type": "FEE",
        "wallet_id": 2,
        "created_at": "2024-01-01",
    }
    data_dir = extracts(transaction_ledger=[{"id": 1, "amount": 100}, old_fee])
    deposits_df = jobs.mid_size_deposits(spark, data_dir)
    assert collect_tuples(deposits_df, "entry_id", "user_name") == [(1, "Unknown")]
    assert collect_tuples(
        jobs.ledger_monitor(spark, data_dir, wallet_id=2), "entry_id"
    ) == [(2,)]
