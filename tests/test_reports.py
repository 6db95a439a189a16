import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from loanloom.reports import activity, jobs
from loanloom.sources.extracts import Extracts
from loanloom.telemetry import cache
from loanloom.telemetry.jobs import (
    cache_current_stats,
    cache_latency_percentiles,
    etl_log_scan,
)
from tests.helpers import collect_dict, collect_tuples


def test_dashboard_ratios_depend_on_user_role(spark, extracts):
    loan = {
        "id": 1,
        "lender_id": 2,
        "principal_amount": 10_000,
        "outstanding_balance": 9200,
    }
    data_dir = extracts(
        app_user=[{"id": 1}, {"id": 2, "role": "LENDER"}],
        wallet_account=[{"id": 1, "balance": 1200}, {"id": 2, "balance": 0}],
        loan=[loan],
    )
    columns = "user_id", "wallet_id", "portfolio_at_risk_pct", "debt_to_wallet_ratio"
    assert collect_tuples(jobs.portfolio_dashboard(spark, data_dir), *columns) == [
        (1, 1, None, Decimal("766.67")),
        (1, 2, None, None),
        (2, None, 92, None),
    ]


@pytest.mark.parametrize("top_k_loans", [0, 100])
def test_pagination_returns_requested_and_next_page(
    spark, extracts, monkeypatch, top_k_loans
):
    monkeypatch.setattr("loanloom.reports.listings._TOP_K_LOANS", top_k_loans)
    loans = [
        {"id": n, "status": "defaulted", "borrower_id": 1 if n else 2} for n in range(8)
    ]
    data_dir = extracts(app_user=[{"id": 1}, {"id": 2}], loan=loans)
    options = {"status": "DEFAULTED", "borrower_id": 1, "page_size": 2, "page": 3}
    pages_df = jobs.loan_listing_pages(spark, data_dir, **options)
    assert collect_tuples(
        pages_df, "page", "page_position", "loan_id", "total_count", "has_next"
    ) == [
        (3, 1, 3, 7, True),
        (3, 2, 2, 7, True),
        (4, 1, 1, 7, False),
    ]


def test_listings_can_be_filtered_by_user_or_loan(spark, extracts):
    data_dir = extracts(
        loan=[{"id": 1, "lender_id": 2}, {"id": 2, "borrower_id": 2}],
        payment=[{"pay_id": n, "loan_id": 1 + n % 2} for n in range(4)],
    )
    assert collect_tuples(
        jobs.user_loans(spark, data_dir, user_id=2, side="lender"), "loan_id"
    ) == [(1,)]
    history_df = jobs.payment_history(spark, data_dir, loan_id=2)
    assert collect_dict(history_df, "pay_id", "paid_to_date") == {1: 10, 3: 20}


def test_monthly_volume_filters_to_latest_months_of_year(spark, extracts):
    days = ["2024-10-31", "2024-11-30", "2024-12-31", "2025-01-01"]
    loans = [{"id": n, "created_at": day} for n, day in enumerate(days)]
    data_dir = extracts(app_user=[{"id": 1}], loan=loans)
    volume_df = jobs.monthly_volume(spark, data_dir, year=2024, newest=2)
    assert collect_dict(volume_df, "recency", "month_name") == {
        1: "December",
        2: "November",
    }


def test_reporting_periods_start_on_calendar_boundaries():
    start_dates = activity.reporting_periods(date(2025, 9, 3))
    assert (start_dates["weekly"], start_dates["quarterly"]) == (
        date(2025, 9, 1),
        date(2025, 7, 1),
    )


def test_latency_percentiles_are_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    latencies = defaultdict(list)
    for call in (
        Extracts(spark, data_dir)
        .records("ops_event")
        .filter("latency_ms > 0")
        .collect()
    ):
        latencies[call.ts.date(), call.operation or "general", call.outcome].append(
            call.latency_ms
        )
    for row in cache_latency_percentiles(spark, data_dir).collect():
        sorted_latencies = sorted(latencies[row[:3]])
        for column, quantile in cache.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_latencies)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(sorted_latencies))
            assert row[column] in sorted_latencies[min_rank - 1 : max_rank]


def test_mean_latency_uses_only_latest_calls(spark, extracts):
    calls = [
        {
            "event_id": n,
            "outcome": outcome,
            "latency_ms": latency,
            "ts": "2026-02-14 23:59:30",
        }
        for n, (outcome, latency) in enumerate(
            [("hit", 90), ("hit", 1), ("hit", 2), ("miss", 30)]
        )
    ]
    stats_df = cache_current_stats(spark, extracts(ops_event=calls), latency_calls=2)
    assert collect_tuples(
        stats_df, "minute_hit_ratio", "avg_cache_ms", "speedup_factor"
    ) == [(75, 1.5, 20)]


def test_malformed_log_lines_are_quarantined_verbatim(spark, extracts, store, stored):
    # The second line is intentionally truncated.
    lines = ['{"level": "info"}', '{"level": "in']
    data_dir = extracts(
        ops_event=[{"event_id": n, "kind": "log", "line": lines[n]} for n in (0, 1)]
    )
    logs_df = etl_log_scan(spark, data_dir, store_dir=store.root)
    assert collect_dict(logs_df, "is_parsed", "severity") == {True: "INFO", False: None}
    assert collect_tuples(stored("unparsed_log_lines"), "raw_line") == [(lines[1],)]
