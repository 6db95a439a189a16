"""Sample input rows and manually calculated results for each job. Names and addresses are synthetic.

Each expected result is a list of sorted rows, with space-separated values and a dash for null.
"""

from datetime import date
from typing import NamedTuple


class Example(NamedTuple):
    """A job's input tables and expected result, filtered by `where` and projected to `columns`."""

    job: str
    tables: dict[str, list[dict]]
    result: list[str]
    columns: str = "*"
    where: str = "true"
    options: dict | None = None


def rows(column_names: str, *values) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


REF_ENTRIES = rows(
    "ref_id ref_type code name category is_active",
    (1, "product", "P", "Car loan", "auto", True),
    (2, "currency", "EUR", "Euro", None, None),
    (3, "region", "N", "North", "state", True),
    (4, "tier", "T", "Top", None, False),
)
USER_VERSIONS = rows(
    "id credit_score updated_at",
    (1, 549, "2025-01-01"),
    (1, 549, "2025-01-01"),
    (1, 750, "2025-07-01 23:00"),
    (2, None, "2025-03-01"),
    (2, 851, "2025-08-01"),
    (3, 650, "2025-09-01"),
)

# Interest is 12% and the fee 0.5% of each payment; payments 1 and 7 are outside the one-year window.
REVENUE_TABLES = {
    "app_user": [{"id": 1, "region_code": "N"}],
    "ref_entry": REF_ENTRIES,
    "loan": rows(
        "id offer_id lender_id product_code status disbursed_at",
        (1, 1, 2, "P", "Active", "2026-02-09"),
        (2, None, 2, None, "defaulted", "2026-01-15"),
    ),
    "loan_offer": [{"offer_id": 1, "fees_percent": 0.5}],
    "loan_application": rows("id status", (1, "Pending"), (2, "submitted")),
    "payment": rows(
        "pay_id loan_id amount created_at",
        (1, 1, 1000, "2025-02-14 23:59:59"),
        (2, 1, 0.7, "2025-02-15"),
        (3, 1, 0.7, "2025-03-16 23:59:59"),
        (4, 2, 100, "2025-03-17"),
        (4, 2, 100, "2025-03-17"),
        (5, 9, 100, "2025-03-17"),
        (6, 1, 200, "2026-02-15"),
        (7, 1, 50, "2026-02-15 00:00:01"),
    ),
}
DATED_LOAN_TABLES = {
    "app_user": USER_VERSIONS,
    "ref_entry": REF_ENTRIES,
    "loan": rows(
        "id borrower_id product_code currency_code created_at updated_at",
        (1, 1, "P", "EUR", "2025-06-30 23:59", "2025-09-30"),
        (2, 1, "p", None, "2025-07-01", "2025-10-01"),
        (3, 2, None, "CHF", None, "2025-01-01"),
        (4, 9, "P", "USD", "2026-01-01", "2026-01-01"),
    ),
    "market_rate": rows(
        "rate_id series code qualifier rate rate_date",
        (1, "fx", "EUR", "USD", 0.5, "2025-06-29"),
        (2, "fx", "CHF", "USD", 0.9, "2025-06-28"),
        (3, "fx", "EUR", "USD", 0.3, "2026-02-15"),
        (4, "spread", "EXCELLENT", "auto", 150, "2026-02-01"),
        (5, "benchmark", "PRIME", "1", 8.5, "2026-02-01"),
    ),
}
DATA_QUALITY_TABLES = {
    "app_user": rows(
        "id email role", (1, " A@x.test", "Admin"), (2, "a@x.test", "admin ")
    )
    + [{"id": 3, "email": None, "phone": "call me"}],
    "wallet_account": rows(
        "id user_id balance currency created_at",
        (1, 1, -0.01, "eur", None),
        (2, 1, 1000, "EUR", "2025-01-02"),
        (3, 9, None, None, "2025-01-01"),
        (4, 2, 5000, "XXX", "2025-01-01"),
        (5, 2, 7000, "xxx", "2025-01-01"),
    ),
    "ref_entry": REF_ENTRIES,
    "loan": rows(
        "id borrower_id principal_amount interest_rate",
        (1, None, None, 100),
        (2, 9, 0, 100.01),
        (3, 1, 0.01, None),
    ),
    "transaction_ledger": [{"id": 1, "reference_number": "R"}] * 2,
    "loan_application": rows("id term_months", (1, 360), (2, 361)),
    "loan_offer": rows("offer_id principal_amount", (1, 25), (2, 24.99)),
}
USER_TABLES = {
    "app_user": rows(
        "id role granted_roles is_active address credit_score created_at",
        (
            1,
            "LENDER",
            ["Admin", None, "admin"],
            True,
            "1234567890 Long Street",
            None,
            None,
        ),
        (2, "lender", ["lender "], None, None, 550, "2025-02-01"),
        (3, None, None, False, "😀", 900, "2025-02-01"),
    )
}
AUDIT_TABLES = {
    "audit_log": rows(
        "id user_id action table_name record_id new_values created_at",
        (1, 1, "Update", "loan", 5, "{broken", "2026-01-15 23:59:59"),
        (
            2,
            1,
            "update",
            "loan",
            5,
            '{"outstanding_balance": 7, "x": 1, "x": 2}',
            "2026-01-16",
        ),
        (3, None, "view_loan", "loan", 5, None, "2026-01-16"),
        (
            4,
            2,
            "rating_submitted",
            None,
            None,
            '{"rating":4,"x":{"y":1,"y":1}}',
            "2025-01-01",
        ),
    )
    * 2
}
DUPLICATE_KEY_JSON = '{"logger": "etl.run_1", "message": "[X] a", "x": 1, "x": 2}'
OPS_TABLES = {
    "ops_event": rows(
        "event_id kind run_id operation step_type outcome rows_processed rows_rejected"
        " duration_seconds",
        (1, "step", 1, "check", "Transform", "SUCCESS", 2, 1, 0.5),
        (2, "step", 1, "write", "load", "skipped", 1, 9, 3.5),
        (3, "step", 2, "check", "extract", None, 7, None, 0),
    )
    + rows(
        "event_id kind line",
        (4, "log", DUPLICATE_KEY_JSON),
        (5, "log", DUPLICATE_KEY_JSON),
        (6, "log", '{"logger": "etl.run_1", "message": "[X] b"}'),
        (7, "log", '{"logger": "etl.run_1", "message": "[x] c"}'),
    )
    + rows(
        "event_id outcome ts",
        (8, "HIT", "2026-02-14 00:00"),
        (9, "miss", "2026-02-14 00:59:59"),
        (10, "miss", "2026-02-14 00:30"),
        (11, "error", "2026-02-14 00:30"),
        (12, "error", "2026-02-14 01:00"),
        (13, "hit", "2026-02-15 00:00"),
    )
}
BORROWER_TABLES = {
    "app_user": rows(
        "id full_name credit_score region_code",
        (1, "Ann", 700, "LEAF"),
        (2, "Bo", None, "TOP"),
        (3, "Cy", 799, "LOOP"),
    ),
    "loan": rows(
        "id borrower_id lender_id offer_id outstanding_balance created_at",
        (1, 1, 2, 1, 0.1, "2025-03-01"),
        (2, 1, 9, 2, None, "2025-03-01"),
        (3, 1, None, 9, 0.2, "2025-02-01"),
        (4, 1, None, None, 0.2, None),
        (5, 9, 1, None, 7, "2025-04-01"),
    ),
    "loan_application": rows("id applicant_id", (1, 1), (2, 9)),
    "loan_offer": rows(
        "offer_id principal_amount interest_rate_apr term_months status",
        (1, 1000, 12, 12, "pending"),
        (2, 1000, 12, 25, "Pending"),
        (3, 1000, -1, 12, "pending"),
        (4, 1000, 1, 12, "expired"),
    ),
    "ref_entry": rows(
        "ref_id ref_type code name parent_code",
        (1, "region", "TOP", "Top", "GONE"),
        (2, "region", "LEAF", "Leaf", "TOP"),
        (3, "region", "LOOP", "Loop", "LOOP"),
    )
    + rows(
        "ref_id ref_type code min_score max_score risk_weight default_probability",
        (4, "tier", "GOOD", 700, 799, 0.25, None),
        (5, "tier", "WIDE", 300, 850, 1, 1),
    ),
}

EXAMPLES = [
    Example(
        "revenue_report",
        REVENUE_TABLES,
        ["0 2025-02-15 36.17 1.01 37.18", "1 2025-02-15 0.17 0.01 0.18"]
        + ["2 2025-03-17 12.00 0.00 12.00", "12 2026-01-11 0.00 0.00 0.00"],
        where="bucket_no NOT BETWEEN 3 AND 11",
    ),
    Example(
        "revenue_breakdown",
        REVENUE_TABLES,
        [
            "geography N 37.18",
            "month 2025-02 0.08",
            "month 2025-03 12.08",
            "month 2026-02 25.00",
        ]
        + ["product_type auto 25.18", "product_type unknown 12.00"]
        + [
            "quarter 2025-Q1 12.18",
            "quarter 2026-Q1 25.00",
            "year 2025 12.18",
            "year 2026 25.00",
        ],
        "breakdown_by label total_revenue",
    ),
    Example(
        "lender_portfolio", REVENUE_TABLES, ["2 2000.00 1 1000.00 162.17 0.5 8.1085"]
    ),
    Example("admin_dashboard", REVENUE_TABLES, ["1 1 1 2000.00 30.00 0.5"]),
    Example(
        "admin_dashboard",
        REVENUE_TABLES,
        ["0.08"],
        "revenue_this_month",
        options={"as_of": date(2025, 3, 16)},
    ),
    Example(
        "platform_metrics",
        REVENUE_TABLES,
        [
            "daily 0 0.00 0.0 0.5 24.00 1 0",
            "last_30_days 1 1000.00 1000.0 0.5 24.00 1 0",
        ]
        + [
            "weekly 1 1000.00 1000.0 0.5 24.00 1 0",
            "yearly 2 2000.00 1000.0 0.5 24.00 1 0",
        ],
        where="period NOT IN ('monthly', 'quarterly')",
    ),
    Example(
        "daily_summary",
        REVENUE_TABLES,
        ["2025-01-01 1 2 2 2000.00 0 0.00", "2025-03-17 0 0 0 0.00 2 200.00"]
        + ["2026-02-14 0 0 0 0.00 0 0.00"],
        where="activity_date IN ('2025-01-01', '2025-03-17') OR activity_date > '2026-02-13'",
    ),
    Example(
        "user_loan_totals",
        REVENUE_TABLES,
        ["1 0 0.00 0 0.00 2 2000.00 1 1000.00", "2 2 2000.00 1 1000.00 0 0.00 0 0.00"],
    ),
    Example(
        "monthly_payment",
        REVENUE_TABLES,
        ["1 medium 88.8488 120.00"],
        "loan_id term_category round(monthly_payment,4) simple_interest",
    ),
    Example(
        "etl_full_run",
        DATED_LOAN_TABLES,
        ["1 20250630 1 P EUR 1120.00", "2 20250701 1 UNKNOWN UNKNOWN 1120.00"]
        + ["3 19700101 -1 UNKNOWN UNKNOWN 1120.00"],
        "loan_id date_key user_id product_code currency_code total_amount",
    ),
    Example(
        "fact_partition_append",
        DATED_LOAN_TABLES,
        ["p2024 1 0 1000.00", "p2025q2 1 0 1000.00", "p2025q3 1 1 1000.00"],
    ),
    Example(
        "fact_loan_enrich",
        DATED_LOAN_TABLES,
        [
            "1 auto EXCELLENT 0.300000 False 3333.33 150.000000 13.5 8.500000",
            "2 personal EXCELLENT 1.000000 False 1000.00 0.000000 12.0 8.500000",
            "3 personal EXCELLENT 1.000000 True 1000.00 0.000000 12.0 8.500000",
        ],
    ),
    Example(
        "fact_user_asof",
        DATED_LOAN_TABLES,
        [
            "1 1 2025-06-30 549 Poor 750 Excellent",
            "2 1 2025-07-01 750 Excellent 750 Excellent",
        ]
        + ["3 2 - - UNKNOWN - NO_SCORE", "4 9 2026-01-01 - UNKNOWN - UNKNOWN"],
    ),
    Example(
        "volume_by_category_tier",
        DATED_LOAN_TABLES,
        ["1970-Q1 unknown Excellent 1 1000.00", "2025-Q2 auto Excellent 1 1000.00"]
        + ["2025-Q3 unknown Excellent 1 1000.00"],
    ),
    Example(
        "dim_user_scd1",
        DATED_LOAN_TABLES,
        ["1 Excellent 2025-07-01 updated", "2 NO_SCORE 2025-07-01 untouched"]
        + ["3 Good 2026-02-15 inserted"],
        "user_id credit_tier effective_date last_action",
    ),
    Example(
        "dedupe_users",
        DATED_LOAN_TABLES,
        ["1 750 2 1", "2 851 2 0", "3 650 1 0"],
        "id credit_score versions repeats_dropped",
    ),
    Example(
        "market_latest_rates",
        DATED_LOAN_TABLES,
        ["2025-06-29 CHF 0.900000 False", "2025-06-29 EUR 0.500000 True"]
        + ["2026-02-15 CHF 0.900000 False", "2026-02-15 EUR 0.300000 True"],
        "as_of code rate in_snapshot",
        where="series = 'fx'",
    ),
    Example(
        "reference_lists",
        DATED_LOAN_TABLES,
        ["credit_tiers T Top -", "loan_statuses paid_off Paid Off -"]
        + ["loan_types P Car loan auto", "regions N North state"],
        where="list_type != 'loan_statuses' OR code = 'paid_off'",
    ),
    Example(
        "table_counts",
        DATED_LOAN_TABLES,
        ["app_user 6 3"],
        where="row_count != record_count",
    ),
    Example(
        "quality_report",
        DATA_QUALITY_TABLES,
        ["loan_borrower_null 3 1", "loan_orphan 3 2", "loan_principal_not_positive 3 1"]
        + [
            "loan_principal_null 3 1",
            "loan_rate_over_100 3 1",
            "loan_term_not_positive 3 0",
        ]
        + ["user_email_null 3 1"],
    ),
    Example(
        "constraint_violations",
        DATA_QUALITY_TABLES,
        ["app_user 2 role", "loan 2 interest_rate", "loan 2 principal_amount"]
        + ["wallet_account 1 balance"],
    ),
    Example("unique_key_conflicts", DATA_QUALITY_TABLES, ["email a@x.test 2 1 2"]),
    Example(
        "wallet_currency_check",
        DATA_QUALITY_TABLES,
        ["1 duplicate_currency 1 eur 2", "3 missing_currency 9 - -"]
        + ["4 unsupported_currency 2 XXX -", "5 duplicate_currency 2 xxx 4"]
        + ["5 unsupported_currency 2 xxx -"],
    ),
    Example("orphan_loans", DATA_QUALITY_TABLES, ["1 -", "2 9"], "loan_id borrower_id"),
    Example("wallets_with_users", DATA_QUALITY_TABLES, ["5 4"]),
    Example(
        "contact_problems",
        DATA_QUALITY_TABLES,
        ["1 False -", "3 - False"],
        "user_id email_valid phone_valid",
    ),
    Example(
        "application_rules",
        DATA_QUALITY_TABLES,
        ["loan_application 2 term_months 361", "loan_offer 2 principal_amount 24.99"],
        "table_name record_id field value",
    ),
    Example(
        "wallet_balance_bands",
        DATA_QUALITY_TABLES,
        ["EUR medium 1000.00", "USD unknown 0.00", "XXX high 5000.00", "eur low -0.01"]
        + ["xxx high 7000.00"],
        "currency band total_balance",
    ),
    Example(
        "wallet_totals",
        {"wallet_account": [{"id": 1, "balance": None, "hold_balance": 2.5}]},
        ["1 1 USD - unknown 0.00 2.50 2.50"],
    ),
    Example(
        "wallet_recent_transactions",
        {
            "transaction_ledger": [
                {"id": 1, "created_at": "2025-02-01"},
                {"id": 2},
                {"id": 3},
            ]
            * 2
        },
        ["1 1 3", "2 3 3"],
        "recency entry_id total_count",
        options={"count": 2},
    ),
    Example(
        "user_profile_safe",
        USER_TABLES,
        ["1 lender 1234567890 Long Stre Poor", "2 lender - Fair", "3 - 😀 Excellent"],
        "user_id role address_preview credit_rating",
    ),
    Example("recent_users", USER_TABLES, ["3"], "user_id", options={"count": 1}),
    Example(
        "user_roles",
        USER_TABLES,
        ["1 True False", "2 False False", "3 False False"],
        "user_id has_admin has_lender",
    ),
    Example(
        "user_role_summary",
        USER_TABLES,
        ["lender False False False 1 0 2", "lender True False False 1 1 2"]
        + ["unknown False False False 1 0 1"],
    ),
    Example(
        "credit_distribution",
        USER_TABLES,
        ["Excellent 900 1 0", "Fair 550 1 0", "NO_SCORE - 1 0"],
    ),
    Example(
        "audit_record_history",
        AUDIT_TABLES,
        ["loan 5 3 1 2026-01-15 23:59:59 2026-01-16 00:00:00 - view_loan - -"],
    ),
    Example(
        "audit_by_action",
        AUDIT_TABLES,
        ["rating_submitted none 1 0 1", "update loan 2 1 1", "view_loan loan 1 1 0"],
        "action table_name entries recent_entries actors",
    ),
    Example("audit_balance_changes", AUDIT_TABLES, ["2 7.00"], "audit_id new_balance"),
    Example("ratings_list", AUDIT_TABLES, ["4 4"], "rating_id rating"),
    Example("audit_search", AUDIT_TABLES, ["1", "2"], "audit_id", options={"actor": 1}),
    Example("etl_log_scan", OPS_TABLES, ["True"] * 4, "is_parsed"),
    Example(
        "etl_errors_by_code",
        OPS_TABLES,
        ["1 X 3 2"],
        "run_id error_code occurrences distinct_messages",
    ),
    Example(
        "etl_run_summary",
        OPS_TABLES,
        ["1 success 0 2 1 1 4.00 33.33 0.3", "2 partial 7 0 0 0 0.00 0.00 -"],
    ),
    Example(
        "etl_step_throughput",
        OPS_TABLES,
        ["1 check 2 0.50 4.0", "1 write 1 3.50 0.3", "2 check 7 0.00 -"],
    ),
    Example(
        "etl_slowest_steps",
        OPS_TABLES,
        ["check 2 0.2500 0.2500 2", "write 1 3.5000 3.5000 1"],
    ),
    Example(
        "cache_hourly_stats",
        OPS_TABLES,
        [
            "2026-02-14 00:00:00 1 2 1 3 33.33 33.3333",
            "2026-02-14 01:00:00 0 0 1 0 0.00 0.0000",
        ],
        where="hits + errors > 0",
    ),
    Example("active_loan_cap", BORROWER_TABLES, ["2 1 4 4 -"]),
    Example(
        "credit_tier_exposure",
        BORROWER_TABLES,
        ["GOOD 2 749.5 4 0.50 0.13 -", "UNRATED 1 - 0 0.00 - -"],
    ),
    Example(
        "region_rollup",
        BORROWER_TABLES,
        [
            "LEAF Top TOP 1 1 4 4000.00",
            "LOOP Loop - - 1 0 0.00",
            "TOP - TOP 0 2 4 4000.00",
        ],
    ),
    Example(
        "active_loans_view",
        BORROWER_TABLES,
        ["1 Ann Bo", "2 Ann -", "3 Ann -", "4 Ann -"],
        "loan_id borrower_name lender_name",
    ),
    Example("recent_loans", BORROWER_TABLES, ["2"], "loan_id", options={"count": 1}),
    Example(
        "loan_terms",
        BORROWER_TABLES,
        [
            "1 True medium AMORTIZING False",
            "2 True long AMORTIZING True",
            "3 False medium - False",
        ],
        "loan_id has_offer term_category repayment_type terms_differ",
        where="loan_id <= 3",
    ),
    Example(
        "application_review_sheet",
        BORROWER_TABLES,
        ["1 700 none 4 3 1 12.000", "2 - none 0 0 - -"],
        "application_id credit_score kyc_status offer_count pending_offers best_offer_id best_apr",
    ),
    Example(
        "application_list",
        BORROWER_TABLES,
        ["2"],
        "application_id",
        options={"applicant_id": 9},
    ),
    Example(
        "delinquency_roll_rates",
        {
            "loan": [{"id": n} for n in (1, 2, 3, 4)]
            + [{"id": 3, "status": "defaulted", "updated_at": "2025-04-30 23:59"}]
            + [{"id": 4, "status": None, "updated_at": "2025-04-01"}],
            "repayment_schedule": rows(
                "id loan_id due_date status paid_at",
                (1, 1, "2025-03-01", "pending", None),
                (2, 2, "2025-03-01", "paid", "2025-04-30 10:00"),
                (3, 3, "2025-03-02", "pending", None),
            ),
        },
        ["CURRENT CLOSED 1 0.5", "CURRENT DEFAULT 1 0.5"]
        + ["DPD_30 CURRENT 1 0.5", "DPD_30 DPD_60 1 0.5"],
        "from_bucket to_bucket loan_count roll_rate",
        where="from_date = '2025-03-31'",
    ),
]
