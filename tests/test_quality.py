import json

from loanloom.quality import integrity, jobs, validation
from loanloom.quality.error_log import ERROR_LOG
from loanloom.sources.jobs import COMPACT_LOANS, loan_extract_dedupe, payment_fx_asof
from loanloom.sources.lookups import product_categories
from loanloom.sources.store import TableStore
from tests.helpers import make_source_df, collect_dict, collect_tuples


def test_validation_reports_all_violations_and_preserves_all_rows(
    spark, extracts, store, stored
):
    users = [{"id": 1}, {"id": 1}, {"id": 2, "email": None, "credit_score": 1000}]
    loans = [{"id": 7}, {"id": 8, "borrower_id": 999, "status": "lost"}]
    data_dir = extracts(app_user=users, loan=loans)
    errors_df = jobs.validation_errors(spark, data_dir, store_dir=store.root)
    assert collect_tuples(errors_df, "record_id", "field", "error_type") == [
        (1, "id", "DUPLICATE"),
        (2, "credit_score", "OUT_OF_RANGE"),
        (2, "email", "NULL_VALUE"),
        (8, "borrower_id", "INVALID_FK"),
        (8, "status", "INVALID_ENUM"),
    ]
    assert [
        collect_tuples(
            validation.read_checked_rows(
                TableStore(spark, store.root), entity, 1, is_valid
            ),
            "id",
        )
        for entity in (validation.USER, validation.LOAN)
        for is_valid in (True, False)
    ] == [[(1,), (1,)], [(2,)], [(7,)], [(8,)]]
    assert stored("error_counts").count() == 5
    logged_errors = collect_dict(
        stored(ERROR_LOG), "error_code", "struct(severity, error_data)"
    )
    assert logged_errors["DUPLICATE"].severity == "WARNING"
    assert json.loads(logged_errors["OUT_OF_RANGE"].error_data)["value"] == "1000"


def test_loan_validation_reports_first_error(spark, extracts):
    loans = [
        {"id": 1},
        {"id": 2, "interest_rate": None, "term_months": 0},
        {"id": None},
    ]
    results_df = jobs.validate_loan_codes(
        spark, extracts(app_user=[{"id": 1}], loan=loans)
    )
    assert collect_tuples(results_df) == [
        (None, False, "NULL_LOAN_ID", "id is required"),
        (1, True, None, None),
        (2, False, "INVALID_RATE", "interest_rate must be from 0 to 100"),
    ]


def test_orphan_records_are_persisted(spark, extracts, store, stored):
    wallets = [{"id": 1}, {"id": 2, "user_id": 9}]
    data_dir = extracts(app_user=[{"id": 1}], wallet_account=wallets)
    jobs.referential_integrity(spark, data_dir, store_dir=store.root)
    assert collect_tuples(stored(integrity.ORPHANS)) == [
        ("wallet_account.user_id", 2, 9)
    ]


def test_deduplication_can_keep_earliest_version(spark, extracts, store, stored):
    versions = [
        {"id": 1, "updated_at": "2025-02-01", "term_months": 3},
        {"id": 1},
        {"id": 1},
    ]
    loan_extract_dedupe(
        spark, extracts(loan=versions), store_dir=store.root, keep_first=True
    )
    deduplicated_rows = collect_tuples(
        stored(COMPACT_LOANS), "term_months", "versions", "repeats_dropped"
    )
    assert deduplicated_rows == [(12, 2, 1)]


def test_duplicate_lookup_keys_do_not_cause_join_fan_out(spark, extracts):
    product = {"ref_type": "product", "code": "P"}
    entries = [product | {"ref_id": n, "category": str(n)} for n in (2, 1)]
    assert collect_tuples(
        product_categories(make_source_df(spark, "ref_entry", entries))
    ) == [("P", "1")]
    data_dir = extracts(
        payment=[{"pay_id": 1, "currency_code": "EUR"}],
        market_rate=[{"rate_id": n, "code": "EUR", "rate": n} for n in (2, 1)],
    )
    assert collect_tuples(payment_fx_asof(spark, data_dir), "amount_usd") == [(5,)]
