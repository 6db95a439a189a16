"""Tests for the loan lifecycle from offer to closeout, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from loanloom.audit import trail
from loanloom.ledger import books
from loanloom.lending import jobs, servicing
from loanloom.risk.jobs import delinquency_report, payments_due
from loanloom.sources.extracts import Extracts
from tests.helpers import (
    get_executed_plan,
    make_source_df,
    collect_dict,
    texts,
    collect_tuples,
)

TERMS = {"principal_amount": 100_000, "interest_rate_apr": 12.345, "term_months": 2}
REPAYMENT_TYPES = ["amortizing", "Interest_Only", "BULLET"]
SCHEDULE_COLUMNS = (
    "installment_number",
    "due_date",
    "principal_amount",
    "interest_amount",
)
# The monthly rate is 0.0102875 and the level payment is 50,772.88.
EXPECTED_SCHEDULES = [
    "0 1 2026-02-28 49744.13 1028.75",
    "0 2 2026-03-31 50255.87 517.01",
    "1 1 2026-02-28 0.00 1028.75",
    "1 2 2026-03-31 100000.00 1028.75",
    "2 1 2026-03-31 100000.00 2057.50",
]


def instalment(number: int, **overrides) -> dict:
    return {
        "id": number,
        "installment_number": number,
        "due_date": f"2025-0{number}-01",
    } | overrides


def make_repayment(pay_id: int, amount: int) -> dict:
    defaults = {"loan_id": 1, "status": "pending", "created_at": f"2026-02-{pay_id:02}"}
    return {"pay_id": pay_id, "amount": amount} | defaults


def test_schedule_for_each_repayment_type_uses_unrounded_rate(
    spark, extracts, store, stored
):
    offers = [
        TERMS | {"offer_id": n, "app_id": n, "repayment_type": REPAYMENT_TYPES[n]}
        for n in range(3)
    ]
    invalid_offers = [
        {"offer_id": 3, "repayment_type": "BULLET "},
        {"offer_id": 4, "term_months": 0},
    ]
    data_dir = extracts(
        loan_offer=offers + invalid_offers,
        loan_application=[{"id": n} for n in range(3)],
        audit_log=[
            {"id": n, "action": "accept_requested", "record_id": n} for n in range(3)
        ],
    )
    start = date(2026, 1, 31)
    schedules_df = jobs.offer_schedules(
        spark, data_dir, store_dir=store.root, start=start
    )
    assert texts(schedules_df, "offer_id", *SCHEDULE_COLUMNS) == EXPECTED_SCHEDULES
    reasons = collect_dict(
        stored(jobs.UNPLANNED_OFFERS_TABLE), "offer_id", "split(reason, ' ')[0]"
    )
    assert reasons == {3: "repayment_type", 4: "term_months"}

    originations_df = jobs.loan_origination(
        spark, data_dir, store_dir=store.root, day=start
    )
    instalments_df = stored(books.NEW_INSTALMENTS_TABLE).join(
        originations_df.select("loan_id", "offer_id"), "loan_id"
    )
    assert texts(instalments_df, "offer_id", *SCHEDULE_COLUMNS) == EXPECTED_SCHEDULES
    due_df = payments_due(
        spark, data_dir, store_dir=store.root, as_of=date(2026, 3, 31)
    )
    assert len(collect_dict(due_df, "schedule_id", "loan_id")) == 5


def test_offers_are_ranked_by_rate_and_total_payable_includes_fees(spark, extracts):
    fees = {"fees_flat": 7, "fees_percent": 2}
    data_dir = extracts(
        loan_application=[{"id": 1}, {"id": 2, "applicant_id": 5}],
        loan_offer=[
            {"offer_id": 1, "repayment_type": "bullet"} | fees,
            {"offer_id": 2, "term_months": 1},
            {"offer_id": 3, "interest_rate_apr": 0},
            {
                "offer_id": 4,
                "interest_rate_apr": 0,
                "status": "withdrawn",
                "principal_amount": 24,
            },
            {"offer_id": 5, "app_id": 2, "interest_rate_apr": 100.001},
            {"offer_id": 6, "app_id": 9},
        ],
    )
    offers_df = jobs.application_offers(spark, data_dir)
    assert collect_dict(offers_df, "offer_id", "offer_rank") == {
        1: 2,
        2: 3,
        3: 1,
        4: None,
        5: None,
    }
    expected_totals = {1: 618 * 1.02 + 7, 2: 606, 3: 600, 4: None, 5: None}
    assert collect_dict(offers_df, "offer_id", "total_payable") == pytest.approx(
        expected_totals
    )
    assert collect_tuples(
        jobs.application_offers(spark, data_dir, applicant_id=5), "offer_id"
    ) == [(5,)]


def test_paid_instalments_are_excluded_from_reports_and_later_runs(
    spark, extracts, store, stored
):
    tables = {
        "loan": [{"id": 1}],
        "wallet_account": [{"id": 1, "balance": 200}],
        "repayment_schedule": [
            instalment(1, paid_amount=60, status="partial"),
            instalment(2),
            instalment(3),
            instalment(4),
            instalment(5, status="paid"),
        ],
    }
    payments = [make_repayment(1, 40), make_repayment(2, 500), make_repayment(3, 130)]
    data_dir = extracts(**tables, payment=payments)
    options = {"store_dir": store.root}
    first_run_df = jobs.loan_servicing_run(spark, data_dir, **options)
    assert collect_tuples(
        first_run_df, "schedule_id", "applied", "amount_due", "status", "day(paid_at)"
    ) == [
        (1, 50, 0, "paid", 3),
        (2, 110, 0, "paid", 3),
        (3, 10, 100, "partial", 3),
        (4, 0, 110, "pending", None),
    ]
    assert collect_tuples(payments_due(spark, data_dir, **options), "schedule_id") == [
        (4,)
    ]
    report_df = delinquency_report(spark, data_dir, **options)
    assert collect_tuples(
        report_df, "month(next_payment_due)", "day(last_payment_date)"
    ) == [(3, 3)]

    updated_dir = extracts(
        **tables, payment=[*payments, make_repayment(4, 31), make_repayment(5, 30)]
    )
    jobs.repayment_posting(spark, updated_dir, **options)
    second_run_df = jobs.loan_servicing_run(spark, updated_dir, **options)
    assert collect_tuples(second_run_df, "schedule_id", "applied", "amount_due") == [
        (3, 30, 70),
        (4, 0, 110),
    ]
    assert collect_dict(
        stored(books.CHANGED_INSTALMENTS_TABLE), "id", "paid_amount"
    ) == {1: 110, 2: 110, 3: 40}
    assert collect_dict(stored(books.LEDGER_TABLE), "pay_id", "balance_after") == {
        1: 160,
        3: 30,
        5: 0,
    }
    assert collect_dict(
        stored(books.CHANGED_LOANS_TABLE), "id", "outstanding_balance"
    ) == {1: 800}


def test_unpaid_instalments_are_deduplicated_to_first_entry(spark):
    schedule = [
        instalment(1, status="paid"),
        instalment(1, id=11),
        instalment(2, paid_amount=10, paid_at="2025-02-03", status="Partial"),
        instalment(2, id=12, status="paid"),
        instalment(3, status=None),
        instalment(3, id=13),
        instalment(4, total_amount=None),
        instalment(5, id=None),
        instalment(6, loan_id=None, installment_number=None, due_date=None),
    ]
    unpaid_df = servicing.get_unpaid_instalments(
        make_source_df(spark, "repayment_schedule", schedule * 2)
    )
    assert texts(unpaid_df) == [
        "- - 6 - 100.00 10.00 110.00 - - pending 2025-01-01 00:00:00 110.00",
        "1 2 2 2025-02-01 100.00 10.00 110.00 10.00 2025-02-03 00:00:00 partial"
        " 2025-01-01 00:00:00 100.00",
    ]
    assert (
        texts(
            servicing.get_unpaid_instalments(
                make_source_df(spark, "repayment_schedule", [])
            )
        )
        == []
    )


def test_duplicate_detection_does_not_shuffle_id_per_column(spark):
    unpaid_df = servicing.get_unpaid_instalments(
        make_source_df(spark, "repayment_schedule", [instalment(1)])
    )
    assert get_executed_plan(unpaid_df).count("partial_min_by") == 2


def test_servicing_result_reuses_instalment_update_join(spark, extracts):
    data_dir = extracts(
        loan=[{"id": 1}],
        wallet_account=[{"id": 1, "balance": 200}],
        repayment_schedule=[instalment(1), instalment(2)],
        payment=[make_repayment(1, 40)],
    )
    plan = get_executed_plan(jobs.loan_servicing_run(spark, data_dir))
    assert "Join" not in plan and "Exchange" not in plan


def test_evaluate_loan_status_prunes_unused_columns(spark, extracts):
    source = Extracts(
        spark, extracts(loan=[{"id": 1}], repayment_schedule=[instalment(1)])
    )
    schedule_df = source.read("repayment_schedule")
    plan = get_executed_plan(
        servicing.evaluate_loan_status(
            source.loans(), schedule_df, date(2026, 1, 1), 120
        )
    )
    assert (
        "total_amount" in plan
        and "interest_amount" not in plan
        and "paid_at" not in plan
    )


def test_loans_are_closed_and_audited_once(spark, extracts, store, stored):
    balances = {1: 0, 2: None, 3: 5, 4: 5}
    data_dir = extracts(
        loan=[
            {"id": n, "outstanding_balance": balance} for n, balance in balances.items()
        ],
        repayment_schedule=[
            {"id": 1, "loan_id": 1},
            {"id": 2, "loan_id": 2, "paid_amount": 110},
            {"id": 3, "loan_id": 2},
            {"id": 4, "loan_id": 3, "due_date": "2025-10-18", "paid_amount": 109.99},
            {"id": 5, "loan_id": 4, "due_date": "2025-10-19", "status": "Overdue"},
        ],
    )
    first_run_df = jobs.loan_closeout_run(spark, data_dir, store_dir=store.root)
    assert collect_tuples(
        first_run_df, "loan_id", "overdue_amount", "days_past_due", "new_status"
    ) == [
        (1, 110, 379, "paid_off"),
        (2, 0, 0, "active"),
        (3, Decimal("0.01"), 120, "defaulted"),
        (4, 110, 119, "active"),
    ]
    second_run_df = jobs.loan_closeout_run(spark, data_dir, store_dir=store.root)
    assert collect_tuples(second_run_df, "loan_id") == [(2,), (4,)]
    assert collect_dict(stored(books.CHANGED_LOANS_TABLE), "id", "status") == {
        1: "paid_off",
        3: "defaulted",
    }
    audit_values = collect_dict(
        stored(trail.AUDIT_LOG_TABLE), "record_id", "new_values"
    )
    assert (
        audit_values[3] == '{"status":"defaulted","outstanding_balance":5.00}'
        and len(audit_values) == 2
    )


def test_payment_split_deducts_monthly_interest_before_principal(spark, extracts):
    amounts = [(1, 110), (2, 5), (3, 1000), (4, 7)]
    data_dir = extracts(
        loan=[{"id": n, "principal_amount": 1000.5} for n in range(20)],
        payment=[
            {"pay_id": 10 * loan_id + n, "loan_id": loan_id, "amount": amount}
            for loan_id in range(20)
            for n, amount in amounts[: 4 if loan_id == 0 else 2]
        ],
    )
    assert texts(
        jobs.payment_split(spark, data_dir).filter("loan_id = 0").drop("loan_id")
    ) == [
        "1 110.00 10.01 99.99 900.51",
        "2 5.00 9.01 0.00 900.51",
        "3 1000.00 9.01 990.99 -90.48",
        "4 7.00 0.00 7.00 -97.48",
    ]


def test_payments_are_allocated_to_oldest_instalment_interest_first(spark, extracts):
    payments = [
        {"pay_id": n, "loan_id": 1, "amount": amount}
        for n, amount in enumerate([4, 111, 500])
    ]
    schedule = [instalment(2), instalment(1), instalment(1, id=9)]
    data_dir = extracts(payment=payments * 2, repayment_schedule=schedule)
    allocations_df = jobs.repayment_allocation(spark, data_dir)
    assert collect_tuples(
        allocations_df, "pay_id", "schedule_id", "to_interest", "to_principal"
    ) == [
        (0, 1, 4, 0),
        (1, 1, 6, 100),
        (1, 2, 5, 0),
        (2, 2, 5, 100),
    ]
