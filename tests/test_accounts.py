import json

from loanloom.accounts import closure, jobs, onboarding
from loanloom.audit import trail
from loanloom.audit.jobs import (
    audit_balance_changes,
    audit_from_changes,
    audit_search,
    ratings_list,
)
from tests.helpers import collect_dict, collect_tuples


def test_rejects_late_arriving_signup_with_duplicate_email(
    spark, extracts, store, stored
):
    first_user = {"id": 5, "email": " Ann@Example.test", "updated_at": "2025-03-01"}
    late_arrival = {"id": 4, "email": "ann@example.test", "updated_at": "2025-02-01"}
    for users in ([first_user], [first_user, late_arrival]):
        outcomes_df = jobs.user_onboarding(
            spark, extracts(app_user=users), store_dir=store.root
        )
    assert collect_dict(outcomes_df, "user_id", "outcome") == {
        5: "accepted",
        4: "duplicate_email",
    }
    assert collect_tuples(stored(onboarding.REJECTED_SIGNUPS_TABLE), "id") == [(4,)]
    assert collect_tuples(stored(trail.AUDIT_LOG_TABLE), "action", "record_id") == [
        ("INSERT", 5)
    ]


def test_kyc_record_is_never_overwritten_or_stored_in_plaintext(spark, extracts, store):
    # Both document numbers are synthetic.
    results = []
    for document_number in ("FAKE-1", "FAKE-2"):
        data_dir = extracts(
            app_user=[{"id": 1, "kyc": {"document_number": document_number}}]
        )
        results.append(
            collect_tuples(jobs.kyc_ingest(spark, data_dir, store_dir=store.root))
        )
    assert results[0] == results[1] and "FAKE" not in str(results)


def test_reports_unmatched_delete_requests(spark, extracts, store, stored):
    requests = [
        {"id": n, "action": "DELETE_REQUESTED", "record_id": n or None}
        for n in (0, 1, 9)
    ]
    data_dir = extracts(app_user=[{"id": 1}, {"id": 2}], audit_log=requests)
    users_df = jobs.user_soft_delete(spark, data_dir, store_dir=store.root)
    assert collect_dict(users_df, "user_id", "status") == {1: "closed", 2: "active"}
    assert collect_tuples(stored(closure.UNMATCHED_REQUESTS_TABLE), "request_id") == [
        (0,),
        (9,),
    ]


def test_purge_deletes_all_versions_and_retains_borrowers(
    spark, extracts, store, stored
):
    data_dir = extracts(
        app_user=[
            {"id": 1, "role": "BORROWER"},
            {"id": 2},
            {"id": 2, "updated_at": "2025-05-05"},
        ],
        wallet_account=[{"id": 10, "user_id": 1}, {"id": 20, "user_id": 2}],
        transaction_ledger=[
            {"id": 1, "wallet_id": 10},
            *[{"id": 2, "wallet_id": 20}] * 2,
        ],
        loan=[
            {"id": 1, "lender_id": 2},
            {"id": 1, "lender_id": 1, "updated_at": "2025-05-05"},
        ],
        loan_application=[{"id": 1, "reviewed_by": 2}],
        audit_log=[
            {"id": n, "user_id": n, "action": "delete_requested", "record_id": n}
            for n in (1, 2)
        ],
    )
    jobs.user_purge_cascade(spark, data_dir, store_dir=store.root)
    assert collect_tuples(stored("purged_app_user"), "id", "role") == [(1, "BORROWER")]
    assert collect_tuples(stored(closure.RESTRICTED_USERS_TABLE)) == [(1,)]
    assert collect_tuples(stored("purged_wallet_account"), "id") == [(10,)]
    assert collect_tuples(stored("purged_transaction_ledger"), "id") == [(1,)]
    assert collect_tuples(stored("purged_loan"), "lender_id") == [(None,), (1,)]
    assert collect_tuples(stored("purged_loan_application"), "reviewed_by") == [(None,)]
    assert collect_tuples(stored("purged_audit_log"), "user_id") == [(None,), (1,)]


def test_audit_from_changes_preserves_null_fields_and_is_idempotent(
    spark, extracts, store
):
    updated_loan = {"id": 1, "updated_at": "2025-05-05", "outstanding_balance": None}
    data_dir = extracts(app_user=[{"id": 1}], loan=[{"id": 1}, updated_loan])
    for _ in range(2):
        entries_df = audit_from_changes(spark, data_dir, store_dir=store.root)
    new_values = collect_dict(entries_df, "action", "new_values")
    assert json.loads(new_values["UPDATE"]) == {
        "status": "active",
        "outstanding_balance": None,
    }
    assert json.loads(new_values["INSERT"])["full_name"] is None


def test_audit_filters_are_optional(spark, extracts):
    audit_rows = [
        {"id": 1, "action": "UPDATE", "table_name": "loan"},
        {"id": 2, "action": "update", "table_name": "wallet_account", "user_id": 2},
        {
            "id": 3,
            "action": "rating_submitted",
            "new_values": '{"rating": 5}',
            "user_id": 2,
        },
    ]
    data_dir = extracts(audit_log=audit_rows)

    def get_audit_ids(**filters):
        return [
            row.audit_id
            for row in audit_balance_changes(spark, data_dir, **filters).collect()
        ]

    assert get_audit_ids() == []
    assert get_audit_ids(since=None, actor=2) == [2] and get_audit_ids(
        since=None, table="loan"
    ) == [1]
    assert collect_tuples(
        audit_search(spark, data_dir, since=None, newest=2), "audit_id"
    ) == [(2,), (3,)]
    assert [
        ratings_list(spark, data_dir, user_id=user_id).count() for user_id in (1, 2)
    ] == [0, 1]
