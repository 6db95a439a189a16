import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from dateutil.relativedelta import relativedelta
from pyspark.sql import Row

from loanloom.audit import trail
from loanloom.ledger import books
from loanloom.ledger.jobs import transfer_posting
from loanloom.lending import intake, jobs, repayments
from loanloom.sources.extracts import Extracts
from tests.helpers import collect_dict, collect_tuples


def _round_to_cents(amount: Fraction) -> Fraction:
    return Fraction(math.floor(amount * 100 + Fraction(1, 2)), 100)


def _compute_exact_schedule(loan):
    balance = Fraction(loan.principal_amount)
    months = loan.term_months
    rate = Fraction(loan.interest_rate) / 1200
    payment = _round_to_cents(
        balance * rate / (1 - (1 + rate) ** -months) if rate else balance / months
    )
    for month in range(1, months + 1):
        interest = _round_to_cents(balance * rate)
        principal = min(payment - interest, balance) if month < months else balance
        balance -= principal
        due_date = loan.disbursed_at.date() + relativedelta(months=month)
        yield loan.id, month, due_date, principal, interest, principal + interest, balance


def test_amortization_schedules_match_exact_arithmetic(spark, any_dir):
    loans_df = (
        Extracts(spark, any_dir)
        .loans()
        .dropna(
            subset=["principal_amount", "interest_rate", "term_months", "disbursed_at"]
        )
    )
    expected = [
        instalment
        for loan in sorted(loans_df.collect())
        if loan.status == "active" and loan.principal_amount > 0
        if 0 <= loan.interest_rate <= 100 and 1 <= loan.term_months <= 360
        for instalment in _compute_exact_schedule(loan)
    ]
    assert (
        expected
        and collect_tuples(jobs.amortization_schedule(spark, any_dir)) == expected
    )


def test_offer_schedules_match_exact_arithmetic(spark, any_dir):
    expected, start = [], datetime(2026, 2, 15)
    for offer in sorted(Extracts(spark, any_dir).raw("loan_offer").collect()):
        principal, apr, months = (
            offer.principal_amount,
            offer.interest_rate_apr,
            offer.term_months,
        )
        if principal < 25 or not 0 <= apr <= 100 or not 1 <= months <= 360:
            continue
        loan = Row(id=0, interest_rate=apr, disbursed_at=start, **offer.asDict())
        interest = Fraction(principal) * Fraction(apr) / 1200
        schedules_by_type = {
            "AMORTIZING": [row[3:5] for row in _compute_exact_schedule(loan)],
            "INTEREST_ONLY": [
                (principal * (n == 1), _round_to_cents(interest))
                for n in range(months, 0, -1)
            ],
            "BULLET": [(principal, _round_to_cents(interest * months))],
        }
        schedule = schedules_by_type.get(offer.repayment_type.upper(), [])
        expected += [
            (offer.offer_id, number, *row)
            for number, row in enumerate(schedule, start=1)
        ]
    columns = "offer_id", "installment_number", "principal_amount", "interest_amount"
    assert (
        expected
        and collect_tuples(jobs.offer_schedules(spark, any_dir), *columns) == expected
    )


def test_level_payment_rounds_half_up(spark, extracts):
    loan = {
        "id": 1,
        "principal_amount": 100.5,
        "term_months": 2,
        "disbursed_at": "2025-01-31",
    }
    first, last = collect_tuples(
        jobs.amortization_schedule(spark, extracts(loan=[loan]))
    )
    assert (str(first[2]), first[5], last[6]) == ("2025-02-28", Decimal("51.01"), 0)


def test_priced_applications_are_queued_as_pending(spark, extracts, store, stored):
    applications = [{"id": 1, "status": "Submitted"}, {"id": 2, "term_months": 361}]
    data_dir = extracts(app_user=[{"id": 1}], loan_application=applications)
    jobs.application_pricing(spark, data_dir, store_dir=store.root)
    assert collect_tuples(
        stored(intake.PRICED_APPLICATIONS_TABLE), "id", "status", "interest_rate"
    ) == [(1, "pending", 8)]
    assert collect_tuples(
        stored(intake.REJECTED_APPLICATIONS_TABLE), "id", "outcome"
    ) == [(2, "invalid_term")]


def test_review_is_applied_once_and_persists_across_runs(
    spark, extracts, store, stored
):
    requests = [
        {"id": n, "action": f"{action}_requested", "record_id": 1, "user_id": 70 + n}
        for n, action in enumerate(["reject", "approve", "approve"])
    ]
    for request_count in (2, 3):
        applications = [{"id": 1, "status": "submitted"}]
        data_dir = extracts(
            loan_application=applications, audit_log=requests[:request_count]
        )
        decisions_df = jobs.application_review_apply(
            spark, data_dir, store_dir=store.root
        )
    assert collect_tuples(decisions_df, "request_id", "outcome", "status_before") == [
        (0, "not_pending", "submitted"),
        (1, "applied", "submitted"),
        (2, "not_pending", "approved"),
    ]
    assert collect_tuples(
        stored(books.CHANGED_APPLICATIONS_TABLE), "status", "reviewed_by"
    ) == [("approved", 71)]
    assert collect_tuples(stored(trail.AUDIT_LOG_TABLE), "action") == [
        ("loan_approval",)
    ]


def test_origination_updates_all_tables_idempotently(spark, extracts, store, stored):
    data_dir = extracts(
        loan=[{"id": 50}],
        loan_application=[{"id": 1}, {"id": 2, "applicant_id": 2}],
        loan_offer=[{"offer_id": 1}, {"offer_id": 2}, {"offer_id": 3, "app_id": 2}],
        wallet_account=[{"id": 7, "currency": "EUR"}, {"id": 8, "balance": 5}],
        audit_log=[
            {"id": n, "action": "accept_requested", "record_id": n} for n in (1, 2, 3)
        ],
    )
    first_run = collect_tuples(
        jobs.loan_origination(spark, data_dir, store_dir=store.root)
    )
    assert (
        collect_tuples(jobs.loan_origination(spark, data_dir, store_dir=store.root))
        == first_run
    )
    assert [row[2] for row in first_run] == ["originated", "loan_exists", "originated"]
    new_loans = collect_dict(stored(books.CHANGED_LOANS_TABLE), "id", "status")
    assert (
        new_loans == {first_run[0][3]: "active", first_run[2][3]: "active"}
        and min(new_loans) > 50
    )
    assert collect_dict(stored(books.CHANGED_OFFERS_TABLE), "offer_id", "status") == {
        1: "accepted",
        3: "accepted",
    }
    assert collect_dict(stored(books.CHANGED_APPLICATIONS_TABLE), "id", "status") == {
        1: "approved",
        2: "approved",
    }
    instalments_df = stored(books.NEW_INSTALMENTS_TABLE)
    assert collect_tuples(instalments_df, "count(*)", "sum(principal_amount)") == [
        (6, 1200)
    ]
    assert collect_tuples(stored(books.LEDGER_TABLE), "wallet_id", "balance_after") == [
        (None, None),
        (8, 605),
    ]
    assert collect_dict(stored(books.CHANGED_WALLETS_TABLE), "id", "balance") == {
        8: 605
    }


def test_repayments_are_posted_once_against_remaining_balance(
    spark, extracts, store, stored
):
    payments = [
        {"pay_id": n, "loan_id": 1, "amount": amount, "status": "pending"}
        for n, amount in enumerate([60, 50, 30, 20, 10])
    ]
    for payment_count in (3, 5):
        data_dir = extracts(
            payment=payments[:payment_count],
            wallet_account=[{"id": 1, "balance": 100}],
            loan=[{"id": 1, "outstanding_balance": 95}],
        )
        decisions_df = jobs.repayment_posting(spark, data_dir, store_dir=store.root)
    balances = collect_dict(decisions_df, "pay_id", "wallet_balance_after")
    assert balances == {0: 40, 1: None, 2: 10, 3: None, 4: 0}
    assert collect_tuples(stored(repayments.REJECTED_REPAYMENTS_TABLE), "pay_id") == [
        (1,),
        (3,),
    ]
    assert collect_tuples(
        stored(books.CHANGED_LOANS_TABLE), "outstanding_balance", "status"
    ) == [(-5, "paid_off")]
    assert collect_tuples(stored(books.CHANGED_WALLETS_TABLE), "balance") == [(0,)]
    entries = collect_tuples(
        stored(books.LEDGER_TABLE),
        "pay_id",
        "balance_before",
        "amount",
        "balance_after",
    )
    assert entries == [(0, 100, -60, 40), (2, 40, -30, 10), (4, 10, -10, 0)]


def test_posting_jobs_read_earlier_writes_from_shared_store(
    spark, extracts, store, stored
):
    tables = {
        "loan_application": [{"id": 1}],
        "loan_offer": [{"offer_id": 1, "principal_amount": 600}],
        "wallet_account": [{"id": 1}, {"id": 2, "user_id": 2}],
        "audit_log": [{"id": 1, "action": "accept_requested", "record_id": 1}],
    }
    (origination,) = jobs.loan_origination(
        spark, extracts(**tables), store_dir=store.root
    ).collect()
    repayment = {
        "pay_id": 1,
        "loan_id": origination.loan_id,
        "amount": 100,
        "status": "pending",
    }
    transfer = {"pay_id": 2, "amount": 450, "status": "pending"}
    data_dir = extracts(**tables, payment=[repayment, transfer])
    jobs.repayment_posting(spark, data_dir, store_dir=store.root)
    transfer_posting(spark, data_dir, store_dir=store.root)
    assert collect_dict(stored(books.CHANGED_WALLETS_TABLE), "id", "balance") == {
        1: 50,
        2: 450,
    }
    assert collect_dict(
        stored(books.CHANGED_LOANS_TABLE), "id", "outstanding_balance"
    ) == {origination.loan_id: 500}
    postings = collect_tuples(
        stored(books.LEDGER_TABLE).filter("wallet_id = 1"),
        "posting_no",
        "balance_after",
    )
    assert postings == [(1, 600), (2, 500), (3, 50)]


def test_auto_lending_skips_own_application_and_stops_at_first_budget_overrun(
    spark, extracts
):
    settings = {"enabled": True, "max_per_loan": 100, "max_total": 150}
    requests = [(9, 100), (1, 101), (1, 100), (1, 60), (1, 1)]
    data_dir = extracts(
        app_user=[
            {"id": 9, "auto_lending": settings},
            {"id": 8, "auto_lending": settings},
        ],
        loan_application=[
            {"id": n, "applicant_id": applicant_id, "amount": amount}
            for n, (applicant_id, amount) in enumerate(requests)
        ],
    )
    assert collect_dict(
        jobs.auto_lending_match(spark, data_dir), "lender_id", "application_id"
    ) == {
        8: 0,
        9: 2,
    }
