from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from loanloom.plans import jobs
from loanloom.plans.run_log import RUN_LOG, STEP_LOG
from loanloom.plans.warehouse_load import load_warehouse
from loanloom.quality.error_log import ERROR_LOG
from loanloom.reports.jobs import analytics_summary, loans_by_status, monthly_volume
from loanloom.sources.extracts import Extracts, SourceError
from loanloom.sources.landing import WATERMARKS, read_watermarks
from loanloom.sources.store import TableStore
from loanloom.warehouse import dimensions, snapshots, star, user_history
from tests.helpers import (
    make_arrow_table,
    get_executed_plan,
    collect_dict,
    collect_tuples,
)

USERS = [
    {"id": 1, "updated_at": "2025-01-01"},
    {"id": 2, "updated_at": "2025-01-01", "role": "guest"},
    {"id": 3, "updated_at": "2025-01-02", "credit_score": 600},
    {"id": 3, "updated_at": "2025-02-02", "credit_score": 800},
]
LOANS = [
    {"id": 10, "updated_at": "2025-01-05", "currency_code": "EUR"},
    {"id": 11, "updated_at": "2025-01-06", "interest_rate": 150},
    {"id": 12, "updated_at": "2025-01-07", "borrower_id": 2, "currency_code": "XXX"},
    {
        "id": 10,
        "updated_at": "2025-02-05",
        "currency_code": "EUR",
        "status": "PAID_OFF",
    },
    {"id": 11, "updated_at": "2025-02-06"},
]
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


@pytest.fixture
def source(spark, extracts) -> Extracts:
    extract_dir = extracts(
        app_user=USERS,
        loan=LOANS,
        ref_entry=[{"ref_id": 1, "ref_type": "currency", "code": "EUR"}],
        market_rate=[{"rate_id": 1, "code": "EUR", "rate": 0.8}],
    )
    return Extracts(spark, extract_dir)


def test_incremental_runs_load_only_new_records(spark, source, store):
    first_run = load_warehouse(source, store, "incremental", FEBRUARY)
    initial_keys = collect_dict(store.read(star.FACTS), "loan_id", "transaction_key")
    assert first_run.status == "partial" and initial_keys.keys() == {10, 12}
    assert read_watermarks(store)["loan"] == datetime(2025, 1, 7)

    second_run = load_warehouse(source, store, "incremental", MARCH)
    facts = star.read_facts_with_natural_keys(store)
    assert second_run.status == "success"
    assert (
        collect_dict(facts, "loan_id", "transaction_key").items()
        >= initial_keys.items()
    )
    assert collect_tuples(
        facts, "loan_id", "user_id", "currency_code", "status", "amount_usd"
    ) == [
        (10, 1, "EUR", "active", 1250),
        (11, 1, "UNKNOWN", "active", 1000),
        (12, -1, "UNKNOWN", "active", 1000),
    ]
    assert collect_tuples(
        store.read(ERROR_LOG), "run_id", "record_id", "severity", "error_code"
    ) == [
        (1, 2, "ERROR", "INVALID_ROLE"),
        (1, 11, "ERROR", "INVALID_RATE"),
        (1, 12, "WARNING", "MISSING_FX_RATE"),
    ]
    daily_snapshots = collect_tuples(
        store.read(snapshots.SNAPSHOTS), "date_key", "total_loans", "loans_paid_off"
    )
    assert daily_snapshots == [(20250201, 3, 0), (20250301, 3, 1)]
    history = user_history.read_versions(store).filter("user_id = 3")
    assert collect_tuples(history, "credit_tier", "is_current") == [
        ("Excellent", True),
        ("Fair", False),
    ]
    assert collect_tuples(store.read(RUN_LOG), "run_id", "rows_extracted") == [
        (1, 8),
        (2, 5),
    ]

    status_report = loans_by_status(spark, source.folder, warehouse_dir=store.root)
    assert collect_tuples(status_report) == [("Active", 3, 3000, 12)]
    monthly_report = monthly_volume(
        spark, source.folder, warehouse_dir=store.root, year=2025
    )
    assert "p2025q4" in get_executed_plan(
        monthly_report
    ) and "p2024" not in get_executed_plan(monthly_report)


def test_load_ignores_future_fx_rates_and_preserves_earlier_snapshots(
    spark, extracts, store
):
    quotes = [(1, "2025-01-01", 0.8), (2, "2026-02-01", 0.5)]
    rates = [
        {"rate_id": n, "code": "EUR", "rate_date": day, "rate": rate}
        for n, day, rate in quotes
    ]
    loans = [{"id": 1, "currency_code": "EUR"}, {"id": 2, "updated_at": "2025-02-10"}]
    source = Extracts(
        spark, extracts(app_user=[{"id": 1}], loan=loans, market_rate=rates)
    )
    for run_date in (FEBRUARY, MARCH, FEBRUARY):
        load_warehouse(source, store, "incremental", run_date)
    assert collect_dict(store.read(star.FACTS), "loan_id", "amount_usd") == {
        1: 1250,
        2: 1000,
    }
    loan_counts_by_date = collect_dict(
        store.read(snapshots.SNAPSHOTS), "date_key", "total_loans"
    )
    assert loan_counts_by_date == {20250201: 1, 20250301: 2}


def test_date_dimension_and_partitions_extend_to_new_years(spark, extracts, store):
    loan = {"id": 1, "created_at": "2027-05-05", "updated_at": "2027-05-05"}
    source = Extracts(spark, extracts(app_user=[{"id": 1}], loan=[loan]))
    store.commit(*dimensions.load_static_dimensions(store, source.read("ref_entry")))
    load_warehouse(source, store, "full", MARCH, quarters_until=2027)
    assert dimensions.read_calendar_range(store) == (
        date(2024, 1, 1),
        date(2027, 12, 31),
    )
    assert collect_tuples(store.read(star.FACTS), "partition_name") == [("p2027q2",)]
    for warehouse_dir in (None, store.root):
        report = monthly_volume(
            spark, source.folder, warehouse_dir=warehouse_dir, year=2027
        )
        assert collect_tuples(report) == [(2027, 5, "May", 1, 1000, 1)]


def test_failed_load_is_logged_and_rerun_recovers(spark, source, store, monkeypatch):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(snapshots, "replace_day", simulate_outage)
        load_warehouse(source, store, "full", MARCH)
    store = TableStore(spark, store.root)
    failures = store.read(STEP_LOG).filter("status = 'failed'")
    assert collect_dict(failures, "step_name", "error_message") == {
        "load_facts": "OSError: made-up outage"
    }
    assert not {star.FACTS, snapshots.SNAPSHOTS, WATERMARKS} & set(store.tables())

    load_warehouse(source, store, "full", MARCH)
    assert collect_dict(store.read(RUN_LOG), "run_id", "status") == {
        1: "failed",
        2: "partial",
    }
    assert collect_tuples(store.read(star.FACTS), "loan_id") == [(10,), (11,), (12,)]
    for table in ("landed_loan", "staging_loan", "staging_user", ERROR_LOG):
        assert set(collect_tuples(store.read(table), "run_id")) == {(2,)}


def test_dry_run_writes_logs_but_loads_nothing(spark, source, store):
    report = jobs.etl_dry_run(spark, source.folder, store_dir=store.root)
    assert collect_tuples(report.filter("target_table = 'dim_user'")) == [
        ("dim_user", 4, 2, 1, Decimal("33.33"))
    ]
    tables = TableStore(spark, store.root).tables()
    assert {RUN_LOG, STEP_LOG, ERROR_LOG} <= set(tables)
    assert not [
        name for name in tables if name.startswith(("dim_", "fact_", WATERMARKS))
    ]


def test_extract_advances_watermarks_and_excludes_sensitive_columns(
    spark, source, store, stored
):
    options = {
        "store_dir": store.root,
        "modes": ["incremental"],
        "since": datetime(2025, 1, 7),
    }
    initial_counts = collect_dict(
        jobs.source_extract(spark, source.folder, **options), "table_name", "row_count"
    )
    rerun_counts = collect_dict(
        jobs.source_extract(spark, source.folder, **options), "table_name", "row_count"
    )
    assert (
        initial_counts["loan"],
        rerun_counts["loan"],
        rerun_counts["ref_entry"],
    ) == (2, 0, 1)
    assert not {"password_hash", "kyc"} & set(stored("extracted_app_user").columns)


def test_extract_fails_on_missing_column_or_table(spark, source, store, tmp_path):
    loans_without_rate = make_arrow_table("loan", LOANS).drop_columns("interest_rate")
    pq.write_table(loans_without_rate, f"{source.folder}/loan.parquet")
    with pytest.raises(SourceError, match="interest_rate"):
        load_warehouse(source, store, "full", MARCH)
    assert collect_tuples(store.read(RUN_LOG), "status") == [("failed",)]
    with pytest.raises(SourceError, match="interest_rate"):
        analytics_summary(spark, source.folder)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.source_extract(spark, str(tmp_path))
