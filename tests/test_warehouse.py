import itertools
from datetime import date
from decimal import Decimal

from loanloom.quality.error_log import ERROR_LOG
from loanloom.sources.store import TableStore
from loanloom.warehouse import (
    csv_import,
    dimensions,
    jobs,
    snapshots,
    staging,
    user_history,
)
from tests.helpers import make_source_df, collect_dict, texts, collect_tuples


def test_csv_staging_round_trips_edge_case_strings(spark, extracts, store, stored):
    # Build synthetic names from every sequence of up to three characters that can break CSV parsing.
    chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "a", "😀"]
    names = [
        "".join(sequence)
        for length in range(4)
        for sequence in itertools.product(chars, repeat=length)
    ]
    names += [None, "\\N", "null", "x" * 100_000]
    extract_dir = extracts(
        app_user=[{"id": n, "full_name": name} for n, name in enumerate(names)]
    )
    for run_id in (1, 2, 2):
        staged_users = jobs.stage_users_csv(
            spark, extract_dir, store_dir=store.root, run_id=run_id
        )
    assert collect_dict(staged_users, "user_id", "full_name") == dict(enumerate(names))
    assert stored(staging.BULK_USERS).count() == 2 * len(names)


def test_csv_import_rejects_rows_with_unparseable_values(spark, tmp_path, store):
    def make_csv_line(loan_id, principal="1.5", rate="2", term="3", balance="4"):
        return f"{loan_id},,,,,,,{principal},{rate},{term},{balance},active,,,,2025-01-01 00:00:00\n"

    # Deliberately corrupted numbers and rows.
    lines = [
        make_csv_line(1, principal="", rate='""', term="12.0", balance="n/a"),
        *[make_csv_line(2, principal='"1200,50"', rate="n/a")] * 2,
        make_csv_line(3, principal="0.005"),
        make_csv_line(4, rate="1000"),
        make_csv_line(5, term="1e2"),
        make_csv_line(6, term="99999999999"),
        "7,too short\n",
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "loans.csv").write_text("".join(lines))
    for run_id in (1, 2, 2):
        parsed_loans = csv_import.import_loans(store, str(tmp_path / "files"), run_id)
    columns = "id", "term_months", "outstanding_balance", "error_field", "error_value"
    assert texts(parsed_loans, *columns) == [
        "1 12 0.00 - -",
        *["2 3 4.00 principal_amount 1200,50"] * 2,
        "3 3 4.00 principal_amount 0.005",
        "4 3 4.00 interest_rate 1000",
        "5 - 4.00 term_months 1e2",
        "6 - 4.00 term_months 99999999999",
        "7 - 0.00 malformed_row 7,too short",
    ]
    assert collect_tuples(store.read(csv_import.STAGING_TABLE), "run_id", "id") == [
        (1, 1),
        (2, 1),
    ]
    logged_errors = store.read(ERROR_LOG).filter("run_id = 2 AND record_id = 2")
    assert texts(
        logged_errors, "error_code", "get_json_object(error_data, '$.value')"
    ) == [
        "INVALID_TYPE 1200,50",
        "INVALID_TYPE n/a",
    ]


def test_staging_rerun_does_not_duplicate_logged_errors(spark, extracts, store, stored):
    extract_dir = extracts(app_user=[{"id": 1, "email": " "}], loan=[{"id": 5}])
    for run_id in (1, 1, 2):
        jobs.stage_and_validate(spark, extract_dir, store_dir=store.root, run_id=run_id)
    assert collect_dict(stored(ERROR_LOG), "run_id", "error_code") == {
        1: "NULL_EMAIL",
        2: "NULL_EMAIL",
    }
    counts = collect_tuples(stored(staging.STAGING_COUNTS).filter("run_id = 1"))
    assert counts == [(1, "Loan", 1, 0), (1, "User", 0, 1)]


def test_late_row_corrects_user_history_and_preserves_surrogate_keys(spark, store):
    def merge_scores(*scores_by_day):
        rows = [
            {"id": -1, "updated_at": date(2025, 1, day), "credit_score": score}
            for day, score in scores_by_day
        ]
        users = make_source_df(spark, "app_user", rows)
        regions = make_source_df(spark, "ref_entry", [])
        store.commit(*user_history.merge(store, users, regions))
        columns = "day(effective_date)", "day(expiry_date)", "credit_score", "user_key"
        return collect_tuples(user_history.read_versions(store), *columns)

    (initial_version,) = merge_scores((1, 700), (5, 700))
    corrected_history = merge_scores((3, None))
    assert [row[:3] for row in corrected_history] == [
        (1, 3, 700),
        (3, 5, None),
        (5, 31, 700),
    ]
    assert (
        corrected_history[0][3] == initial_version[3]
        and len({row[3] for row in corrected_history}) == 3
    )
    assert merge_scores((1, 700), (5, 700)) == corrected_history
    assert store.read(user_history.DIM_USER).filter("user_key = -1").count() == 1


def test_user_upsert_records_row_counts_by_outcome(spark, store):
    def upsert_users(day, *rows):
        users = make_source_df(spark, "app_user", list(rows))
        store.commit(
            *dimensions.upsert_current_user_dimension(store, users, date(2025, 1, day))
        )

    upsert_users(1, {"id": 1, "full_name": "Ann"}, {"id": 2, "full_name": "Bo"})
    for _ in range(2):
        upsert_users(
            2, {"id": 1}, {"id": 2, "role": None}, {"id": 3, "full_name": "Cy"}
        )
    names = collect_dict(
        store.read(dimensions.DIM_CURRENT_USER), "user_id", "full_name"
    )
    assert names == {1: None, 2: "Bo", 3: "Cy"}
    assert collect_tuples(store.read(dimensions.LOAD_COUNTS))[1][2:] == (1, 1, 1)


def test_product_upsert_preserves_surrogate_key_and_effective_date(
    spark, extracts, store
):
    def upsert_products(day, **names_by_code):
        rows = [
            {"ref_id": n, "ref_type": "product", "code": code, "name": name}
            for n, (code, name) in enumerate(names_by_code.items())
        ]
        products = jobs.dim_product_upsert(
            spark,
            extracts(ref_entry=rows),
            store_dir=store.root,
            load_dates=[date(2025, 1, day)],
        )
        columns = "product_code", "product_name", "day(effective_date)", "product_key"
        return collect_tuples(products, *columns)

    before = upsert_products(1, B="old", C="dropped")
    after = upsert_products(2, A="added", B="new")
    assert [row[:3] for row in after] == [
        ("A", "added", 2),
        ("B", "new", 1),
        ("C", "dropped", 1),
    ]
    assert after[1][3] == before[0][3] and len({row[3] for row in after}) == 3


def test_star_schema_setup_is_idempotent(spark, sample_dir, store, stored):
    tables = dimensions.DIM_CURRENCY, dimensions.DIM_STATUS, dimensions.DIM_DATE
    contents = []
    for _ in range(2):
        jobs.star_schema_setup(spark, sample_dir, store_dir=store.root)
        contents.append([collect_tuples(stored(table)) for table in tables])
    assert contents[0] == contents[1]
    assert collect_tuples(
        stored(dimensions.DIM_CURRENCY).filter("is_base"), "currency_code"
    ) == [("USD",)]


def test_rerun_does_not_duplicate_loan_events(spark, extracts, store):
    extract_dir = extracts(loan=[{"id": 1}], payment=[{"pay_id": 1, "loan_id": 1}])
    for _ in range(2):
        events = jobs.fact_loan_events(spark, extract_dir, store_dir=store.root)
    assert collect_tuples(events, "transaction_type") == [
        ("origination",),
        ("payment",),
    ]


def test_snapshot_refresh_overwrites_only_target_date(spark, extracts, store, stored):
    loan_terms = [(5000, 8.5, 4500), (10_000, 7.2, 9200)]
    loans = [
        {
            "id": n,
            "principal_amount": principal,
            "interest_rate": rate,
            "outstanding_balance": balance,
        }
        for n, (principal, rate, balance) in enumerate(loan_terms)
    ]
    for day, loan_count in ((1, 1), (2, 1), (2, 2)):
        extract_dir = extracts(loan=loans[:loan_count])
        jobs.portfolio_snapshot_refresh(
            spark, extract_dir, store_dir=store.root, day=date(2025, 1, day)
        )
    measures = "date_key", "total_repaid", "avg_loan_size", "avg_interest_rate"
    assert collect_tuples(stored(snapshots.SNAPSHOTS), *measures) == [
        (20250101, 500, 5000, Decimal("8.50")),
        (20250102, 1300, 7500, Decimal("7.85")),
    ]


def test_snapshot_backfill_overwrites_only_requested_date_range(spark, extracts, store):
    for loan_count, start_day, end_day in ((1, 1, 4), (2, 2, 3)):
        extract_dir = extracts(loan=[{"id": n} for n in range(loan_count)])
        date_range = {"first": date(2025, 1, start_day), "last": date(2025, 1, end_day)}
        jobs.portfolio_snapshot_backfill(
            spark, extract_dir, store_dir=store.root, **date_range
        )
    latest_snapshots = snapshots.read_history(
        TableStore(spark, store.root), date(2025, 1, 1), newest=3
    )
    assert collect_dict(latest_snapshots, "date_key % 100", "total_loans") == {
        2: 2,
        3: 2,
        4: 1,
    }
