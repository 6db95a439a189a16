"""Integration tests for jobs that share one store across successive extracts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from loanloom.accounts.jobs import user_purge_cascade
from loanloom.audit import trail
from loanloom.ledger import books
from loanloom.ledger.books import Books
from loanloom.ledger.jobs import transfer_posting
from loanloom.lending.jobs import loan_origination, repayment_posting
from loanloom.plans.jobs import etl_incremental_run, source_extract
from loanloom.quality.error_log import ERROR_LOG
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore
from loanloom.streaming import streams
from loanloom.warehouse import star, user_history
from loanloom.warehouse.jobs import dim_user_scd2
from tests.helpers import make_arrow_table, collect_dict, collect_tuples

LATER_UPDATE = {"updated_at": "2026-02-15 09:00"}


def make_payment(
    pay_id: int, amount: int, status: str = "pending", **overrides
) -> dict:
    return {"pay_id": pay_id, "amount": amount, "status": status} | overrides


def test_consecutive_daily_runs_preserve_balances_and_records(
    spark, extracts, store, stored
):
    def run_daily_jobs(run_date: date, **tables) -> None:
        extract_dir = extracts(**tables)
        options = {"store_dir": store.root}
        source_extract(spark, extract_dir, modes=["incremental"], **options)
        etl_incremental_run(spark, extract_dir, run_dates=[run_date], **options)
        dim_user_scd2(spark, extract_dir, cutoffs=[], **options)
        for job in (loan_origination, repayment_posting, transfer_posting):
            job(spark, extract_dir, day=run_date, **options)
        user_purge_cascade(spark, extract_dir, **options)

        inbox = Path(streams.get_inbox(store).folder, "app_user")
        inbox.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table("app_user", tables["app_user"][:1]),
            inbox / f"{run_date}.parquet",
        )
        source = Extracts(spark, extract_dir)
        reopened_store = TableStore(spark, store.root)
        streams.follow("user_versions", reopened_store, source).awaitTermination()

    users = [{"id": 1, "region_code": "N"}, {"id": 2, "role": "lender"}]
    existing_loan = {"id": 100, "updated_at": "2026-02-01"}
    accept_request = {"id": 1, "action": "accept_requested", "record_id": 1}
    static_tables = {
        "ref_entry": [
            {"ref_id": 1, "ref_type": "region", "code": "N", "name": "North"}
        ],
        "loan_application": [{"id": 1}],
        "loan_offer": [{"offer_id": 1, "principal_amount": 600}],
    }
    initial_payments = [
        make_payment(1, 650),
        make_payment(2, 1, from_account_id=2, to_account_id=1),
    ]
    run_daily_jobs(
        date(2026, 2, 15),
        **static_tables,
        app_user=[*users, {"id": 3, "email": ""}],
        wallet_account=[{"id": 1, "balance": 100}, {"id": 2, "user_id": 2}],
        loan=[existing_loan],
        payment=initial_payments,
        audit_log=[accept_request],
    )
    ((new_loan_id,),) = collect_tuples(stored(books.NEW_LOANS_TABLE), "id")
    audit_rows = collect_tuples(stored(trail.AUDIT_LOG_TABLE).drop("user_id"))
    error_rows = collect_tuples(stored(ERROR_LOG))

    # The second extract has newer timestamps and a source-created loan, but none of our postings.
    run_daily_jobs(
        date(2026, 2, 16),
        **static_tables,
        app_user=users,
        wallet_account=[
            {"id": 1, "balance": 100} | LATER_UPDATE,
            {"id": 2, "user_id": 2} | LATER_UPDATE,
        ],
        loan=[existing_loan, {"id": 101, "borrower_id": 3} | LATER_UPDATE],
        payment=[
            *initial_payments,
            make_payment(3, 100),
            make_payment(4, 20, loan_id=new_loan_id),
        ],
        audit_log=[
            accept_request,
            {"id": 2, "action": "delete_requested", "record_id": 2},
        ],
    )
    assert collect_dict(stored(books.CHANGED_WALLETS_TABLE), "id", "balance") == {
        1: 100 + 600 - 650 - 20,
        2: 650,
    }
    assert collect_dict(
        stored(books.CHANGED_LOANS_TABLE), "id", "outstanding_balance"
    ) == {new_loan_id: 580}
    assert set(audit_rows) < set(
        collect_tuples(stored(trail.AUDIT_LOG_TABLE).drop("user_id"))
    )
    assert set(collect_tuples(stored(trail.AUDIT_LOG_TABLE), "user_id")) == {
        (None,),
        (1,),
    }
    assert len(error_rows) == 2 and collect_tuples(stored(ERROR_LOG)) == error_rows
    assert collect_tuples(stored(star.FACTS), "loan_id") == [(100,), (101,)]
    regions = collect_dict(stored(user_history.DIM_USER), "user_id", "region_name")
    assert regions == {None: None, 1: "North", 2: None}


def test_postings_reflected_in_source_are_not_double_counted(spark, extracts, store):
    def write_extract(balances, status, **tables) -> str:
        wallets = [
            {"id": n, "balance": balance} for n, balance in enumerate(balances, start=1)
        ]
        payments = [make_payment(1, 30, status), make_payment(2, 5, loan_id=7)]
        return extracts(wallet_account=wallets, payment=payments, **tables)

    initial_extract_dir = write_extract(
        [100, 0],
        "pending",
        loan=[{"id": 7}],
        loan_application=[{"id": 1}],
        loan_offer=[{"offer_id": 1}],
        audit_log=[{"id": 1, "action": "accept_requested", "record_id": 1}],
    )
    for job in (loan_origination, transfer_posting, repayment_posting):
        job(spark, initial_extract_dir, store_dir=store.root)
    source_loans = [
        {"id": 7} | LATER_UPDATE,
        {"id": 8, "offer_id": 1, "outstanding_balance": 600},
    ]
    current_books = Books.open(
        spark, write_extract([670, 30], "posted", loan=source_loans), store.root
    )
    assert collect_dict(current_books.wallets(), "id", "balance") == {1: 665, 2: 30}
    assert collect_dict(current_books.loans(), "id", "outstanding_balance") == {
        7: 995,
        8: 600,
    }
    assert current_books.instalments().isEmpty()
