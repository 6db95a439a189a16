"""Explicit schemas for all source tables. Schemas are never inferred from the files."""

SCHEMAS = {
    "app_user": """
        id bigint, email string, password_hash string, full_name string, role string,
        granted_roles array<string>, phone string, address string, region_code string,
        credit_score int, is_active boolean,
        kyc struct<document_type: string, document_number: string, status: string>,
        auto_lending struct<enabled: boolean, max_per_loan: decimal(15,2),
                            max_total: decimal(15,2), min_grade: string>,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "wallet_account": """
        id bigint, user_id bigint, balance decimal(15,2), hold_balance decimal(15,2),
        currency string, account_number string, status string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "loan_application": """
        id bigint, applicant_id bigint, product_code string, amount decimal(15,2),
        currency_code string, purpose string, term_months int, interest_rate decimal(5,2),
        monthly_income decimal(15,2), existing_debt decimal(15,2), collateral_flag boolean,
        risk_band string, status string, reviewed_by bigint, reviewed_at timestamp_ntz,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "loan_offer": """
        offer_id bigint, app_id bigint, lender_id bigint, principal_amount decimal(15,2),
        currency_code string, interest_rate_apr decimal(6,3), repayment_type string,
        term_months int, fees_flat decimal(15,2), fees_percent decimal(5,3),
        conditions_text string, status string, created_at timestamp_ntz""",
    "loan": """
        id bigint, application_id bigint, offer_id bigint, borrower_id bigint, lender_id bigint,
        product_code string, currency_code string, principal_amount decimal(15,2),
        interest_rate decimal(5,2), term_months int, outstanding_balance decimal(15,2),
        status string, disbursed_at timestamp_ntz, maturity_date date,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "repayment_schedule": """
        id bigint, loan_id bigint, installment_number int, due_date date,
        principal_amount decimal(15,2), interest_amount decimal(15,2), total_amount decimal(15,2),
        paid_amount decimal(15,2), paid_at timestamp_ntz, status string,
        created_at timestamp_ntz""",
    "payment": """
        pay_id bigint, loan_id bigint, from_account_id bigint, to_account_id bigint,
        amount decimal(15,2), currency_code string, memo string, status string,
        created_at timestamp_ntz""",
    "transaction_ledger": """
        id bigint, wallet_id bigint, loan_id bigint, pay_id bigint, transaction_type string,
        amount decimal(15,2), balance_before decimal(15,2), balance_after decimal(15,2),
        description string, reference_number string, created_at timestamp_ntz""",
    "audit_log": """
        id bigint, user_id bigint, action string, table_name string, record_id bigint,
        old_values string, new_values string, ip_address string, user_agent string,
        created_at timestamp_ntz""",
    "ops_event": """
        event_id bigint, ts timestamp_ntz, kind string, operation string, outcome string,
        latency_ms decimal(10,2), keys_invalidated int, run_id bigint, step_type string,
        rows_processed bigint, rows_rejected bigint, duration_seconds decimal(10,2),
        line string""",
    "ref_entry": """
        ref_id bigint, ref_type string, code string, name string, category string,
        parent_code string, min_amount decimal(15,2), max_amount decimal(15,2),
        min_term_months int, max_term_months int, base_interest_rate decimal(5,2),
        min_score int, max_score int, risk_weight decimal(5,4),
        default_probability decimal(5,4), is_active boolean""",
    "market_rate": """
        rate_id bigint, series string, code string, qualifier string, rate decimal(15,6),
        rate_date date, source string""",
    "gateway_entry": """
        id bigint, wallet_id bigint, transaction_type string, amount decimal(15,2),
        counterparty string, created_at timestamp_ntz""",
    "fraud_case": """
        case_id bigint, wallet_id bigint, status string, opened_at timestamp_ntz,
        closed_at timestamp_ntz""",
}

# Tables with one row per record version, and feeds that may deliver duplicate rows.
VERSIONED_TABLES = ("app_user", "loan")
FEEDS_WITH_DUPLICATES = (
    "payment",
    "transaction_ledger",
    "audit_log",
    "ops_event",
    "gateway_entry",
)

# Code columns that the source systems write in mixed case.
MIXED_CASE_COLUMNS = (
    "role",
    "status",
    "transaction_type",
    "action",
    "outcome",
    "step_type",
)
