import itertools
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.sources.extracts import Extracts
from loanloom.sources.merging import IDS_PER_RANGE
from loanloom.sources.store import TableStore
from loanloom.streaming import activity, cache_metrics, money, records, streams
from loanloom.warehouse import facts, user_history
from tests.helpers import (
    make_arrow_table,
    get_executed_plan,
    collect_dict,
    collect_tuples,
)


class CrashBeforeCommit(TableStore):
    def publish(self, changes):
        raise OSError("made-up crash")


class CrashAfterCommit(TableStore):
    """Fail after committing the tables but before checkpointing, so the batch is replayed."""

    def publish(self, changes):
        super().publish(changes)
        raise OSError("made-up crash")


@pytest.fixture
def feed(spark, store, extracts):
    """Write one file per table to the inbox, then run the stream as a new process would."""
    file_ids = itertools.count()
    static_source = Extracts(spark, extracts(app_user=[{"id": 1}]))

    def run_stream(stream_name: str, store_cls=TableStore, **tables):
        for table, rows in tables.items():
            folder = Path(streams.get_inbox(store).folder, table)
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows), folder / f"{next(file_ids)}.parquet"
            )
        query = streams.follow(stream_name, store_cls(spark, store.root), static_source)
        query.awaitTermination()
        return query

    return run_stream


@pytest.mark.parametrize("crash", [CrashBeforeCommit, CrashAfterCommit])
def test_crash_recovery_does_not_lose_or_duplicate_rows(feed, stored, crash):
    old_entry = {"id": 1, "amount": 10, "created_at": "2024-01-01"}
    feed("ledger_flows", transaction_ledger=[old_entry, {"id": 2, "amount": 5}])
    with pytest.raises(StreamingQueryException):
        feed(
            "ledger_flows",
            crash,
            transaction_ledger=[old_entry, {"id": 3, "amount": -2}],
        )
    feed("ledger_flows")
    assert collect_tuples(stored(money.LANDED_LEDGER), "id") == [(1,), (2,), (3,)]
    flows = stored(money.DAILY_FLOWS)
    columns = "year(entry_date)", "entries", "money_in", "money_out"
    assert collect_tuples(flows, *columns) == [(2024, 1, 10, 0), (2025, 2, 5, 2)]


def test_late_loan_row_does_not_overwrite_newer_version(feed, stored):
    newer_loan = {"id": 1, "status": "paid_off", "updated_at": "2025-03-01"}
    invalid_loan = {"id": 1, "term_months": 0, "updated_at": "2025-04-01"}
    with pytest.raises(StreamingQueryException):
        feed("loan_ingest", CrashAfterCommit, loan=[newer_loan, invalid_loan])
    feed("loan_ingest", loan=[{"id": 1, "updated_at": "2025-02-01"}, invalid_loan])
    current_loans = collect_tuples(
        stored(records.CURRENT_LOANS), "status", "month(first_updated_at)"
    )
    assert current_loans == [("paid_off", 2)]
    assert collect_tuples(stored(records.QUARANTINED_LOANS), "error_code") == [
        ("INVALID_TERM",)
    ]
    assert collect_tuples(stored(facts.ORIGINATIONS), "loan_id") == [(1,)]


@pytest.mark.parametrize(
    ("stream", "table", "row"),
    [
        ("ledger_flows", "transaction_ledger", {}),
        ("payment_matches", "transaction_ledger", {"pay_id": 1, "amount": -1}),
        ("activity_windows", "audit_log", {}),
        ("user_sessions", "audit_log", {}),
    ],
)
def test_batch_with_late_row_reads_only_affected_date_partitions(
    feed, stream, table, row
):
    class ReadTrackingStore(TableStore):
        def read(self, *args):
            read_dfs.append(super().read(*args))
            return read_dfs[-1]

    def make_noon_rows(*days):
        return [row | {"id": next(ids), "created_at": f"{day} 12:00"} for day in days]

    read_dfs, ids = [], itertools.count()
    feed(
        stream,
        **{
            table: make_noon_rows(
                "2024-01-05", "2024-06-01", "2024-12-24", "2025-01-05"
            )
        },
    )
    feed(
        stream, ReadTrackingStore, **{table: make_noon_rows("2024-01-05", "2025-01-05")}
    )
    input_paths = " ".join(file for df in read_dfs for file in df.inputFiles())
    assert set(re.findall(r"=(\d{4}-\d\d-\d\d)/", input_paths)) == {
        "2024-01-05",
        "2025-01-05",
    }
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-01-05", get_executed_plan(read_dfs[0])
    )


def test_loan_batch_rewrites_only_affected_id_ranges(feed, stored):
    other_range_id = 3 * IDS_PER_RANGE
    feed("loan_ingest", loan=[{"id": 1}, {"id": 2}, {"id": other_range_id}])
    files_before = set(stored(records.CURRENT_LOANS).inputFiles())
    updated_loan = {"id": 1, "status": "paid_off", "updated_at": "2025-03-01"}
    feed("loan_ingest", loan=[updated_loan, {"id": 3}])
    loans = stored(records.CURRENT_LOANS)
    assert collect_dict(loans, "id", "status") == {1: "paid_off"} | dict.fromkeys(
        [2, 3, other_range_id], "active"
    )
    assert len(files_before & set(loans.inputFiles())) == 1
    assert (
        len(collect_dict(stored(facts.ORIGINATIONS), "transaction_key", "loan_id")) == 4
    )


def test_state_uses_configured_shuffle_partitions_not_initial_core_count(
    spark, feed, configure
):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    configure("spark.sql.shuffle.partitions", num_partitions)
    progress = feed(
        "cache_hours", ops_event=[{"event_id": 1, "outcome": "hit"}]
    ).lastProgress
    assert {operator.numShufflePartitions for operator in progress.stateOperators} == {
        num_partitions
    }


def test_late_user_row_can_retract_scd2_version(spark, feed, store, stored):
    updated_user = {"id": 1, "credit_score": 500, "updated_at": "2025-01-02 09:00"}
    feed("user_versions", app_user=[{"id": 1}, updated_user, {"id": 2, "email": ""}])
    feed("user_versions", app_user=[{"id": 1, "updated_at": "2025-01-02 17:00"}])
    versions = user_history.read_versions(TableStore(spark, store.root))
    assert collect_tuples(versions, "credit_score", "is_current") == [(700, True)]
    assert collect_tuples(stored(records.QUARANTINED_USERS), "id") == [(2,)]


def test_matching_handles_payment_and_debit_in_either_arrival_order(feed, stored):
    def make_debit(entry_id, pay_id, amount, created_at="2025-01-01 01:00"):
        return {
            "id": entry_id,
            "pay_id": pay_id,
            "amount": -amount,
            "created_at": created_at,
        }

    feed(
        "payment_matches",
        payment=[{"pay_id": 1}],
        transaction_ledger=[make_debit(1, 2, 4)],
    )
    assert collect_dict(stored(money.MATCHES), "pay_id", "result") == {1: "unbooked"}
    out_of_window_debit = make_debit(3, 1, 10, created_at="2025-01-01 01:00:00.000001")
    feed(
        "payment_matches",
        transaction_ledger=[
            make_debit(2, 1, 10),
            out_of_window_debit,
            make_debit(1, 2, 4),
        ],
    )
    feed("payment_matches", payment=[{"pay_id": 2}, {"pay_id": 1}])
    results = collect_tuples(stored(money.MATCHES), "pay_id", "bookings", "result")
    assert results == [(1, 1, "matched"), (2, 1, "amount_differs")]


def test_match_across_midnight_is_preserved_when_previous_day_is_reprocessed(
    feed, stored
):
    debit = {"id": 1, "pay_id": 1, "amount": -10, "created_at": "2025-01-02 00:10"}
    previous_day_payment = {"pay_id": 1, "created_at": "2025-01-01 23:50"}
    feed("payment_matches", payment=[previous_day_payment], transaction_ledger=[debit])
    feed("payment_matches", payment=[{"pay_id": 2, "created_at": "2025-01-01 12:00"}])
    assert collect_dict(stored(money.MATCHES), "pay_id", "result") == {
        1: "matched",
        2: "unbooked",
    }


def test_matching_reads_each_input_row_once(feed):
    payments = [{"pay_id": 1}, {"pay_id": 2}]
    debits = [{"id": n, "pay_id": n, "amount": -10} for n in range(3)]
    query = feed("payment_matches", payment=payments, transaction_ledger=debits)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5


def test_matching_keeps_payments_with_null_keys_or_a_reused_id(feed, stored):
    payments = [
        {"pay_id": None},
        {"pay_id": 1, "from_account_id": None},
        {"pay_id": 2},
        {"pay_id": 2, "amount": 20},
        {"pay_id": 3, "status": None},
    ]
    debits = [
        {"id": 1, "pay_id": None, "amount": -10},
        {"id": 2, "pay_id": 1, "amount": -10, "wallet_id": None},
        {"id": 3, "pay_id": 2, "amount": -10},
    ]
    feed("payment_matches", payment=payments * 2, transaction_ledger=debits * 2)
    feed("payment_matches", payment=[], transaction_ledger=[])
    assert collect_tuples(
        stored(money.MATCHES), "pay_id", "amount", "bookings", "result"
    ) == [
        (None, 10, 0, "unbooked"),
        (1, 10, 0, "unbooked"),
        (2, 10, 2, "amount_differs"),
        (2, 20, 2, "matched"),
    ]


def test_session_can_span_midnight(spark, feed, store):
    for event_id, event_time in enumerate(["02 00:15", "01 23:45", "02 00:46"]):
        feed(
            "user_sessions",
            audit_log=[{"id": event_id, "created_at": f"2025-01-{event_time}"}],
        )
    sessions = activity.read_sessions(TableStore(spark, store.root))
    assert collect_tuples(sessions, "minute(session_start)", "actions") == [
        (45, 2),
        (46, 1),
    ]


def _make_actions(action: str, *minutes: int) -> list[dict]:
    return [
        {
            "id": n,
            "action": action,
            "created_at": f"2025-01-01 {n // 60:02}:{n % 60:02}",
        }
        | {"ip_address": "192.0.2.1"}
        for n in minutes
    ]


def test_late_action_merges_two_sessions(spark, feed, store):
    def ingest_and_get_sessions(*minutes):
        feed("user_sessions", audit_log=_make_actions("login", *minutes))
        sessions = activity.read_sessions(TableStore(spark, store.root))
        return collect_tuples(sessions, "minute(session_start)", "actions")

    assert ingest_and_get_sessions(10, 70, 131) == [(10, 1), (10, 1), (11, 1)]
    assert ingest_and_get_sessions(40, 70) == [(10, 3), (11, 1)]
    assert ingest_and_get_sessions(0, 100) == [(0, 5), (11, 1)]


def test_alert_is_raised_on_third_application_and_escalates(feed, stored):
    def ingest_and_get_alerts(*minutes):
        feed(
            "application_floods",
            audit_log=_make_actions("application_submitted", *minutes),
        )
        return collect_tuples(
            stored(activity.ALERTS), "applications", "minute(raised_at)", "severity"
        )

    assert ingest_and_get_alerts(20, 30, 60) == []
    assert ingest_and_get_alerts(59, 30) == [(3, 59, "low")]
    assert ingest_and_get_alerts(0, 1) == [(5, 20, "medium")]


def test_burst_is_detected_across_batches(spark, feed, store):
    feed("activity_windows", audit_log=_make_actions("login_failed", *range(5, 14)))
    feed("activity_windows", audit_log=_make_actions("login", 14, 15))
    bursts = activity.read_bursts(TableStore(spark, store.root))
    assert collect_tuples(
        bursts, "minute(window_start)", "actions", "failed_logins"
    ) == [(5, 10, 9)]


def test_expired_windows_are_evicted_from_state_and_ignore_late_events(feed, stored):
    event_ids = defaultdict(itertools.count().__next__)

    def ingest_hits(*timestamps):
        events = [
            {"event_id": event_ids[ts], "ts": f"2025-01-{ts}", "outcome": "hit"}
            for ts in timestamps
        ]
        progress = feed("cache_hours", ops_event=events).lastProgress
        hourly_metrics = stored(cache_metrics.LIVE_HOURS)
        active_windows = collect_tuples(
            hourly_metrics, "day(hour_start)", "hour(hour_start)", "hits"
        )
        return active_windows, sorted(
            operator.numRowsTotal for operator in progress.stateOperators
        )

    assert ingest_hits("01 09:10", "01 10:10") == ([(1, 9, 1), (1, 10, 1)], [2, 2])
    assert ingest_hits("02 10:59") == ([(1, 10, 1), (2, 10, 1)], [2, 2])
    assert ingest_hits("01 09:59", "01 10:00", "01 10:10") == (
        [(1, 10, 2), (2, 10, 1)],
        [2, 3],
    )
