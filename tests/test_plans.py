"""Tests for the query plan properties that the jobs need in order to scale."""

import re

import pytest

from loanloom import catalog
from loanloom.operators.joins import materialize_distinct_ids
from loanloom.sources.merging import AffectedRecords, upsert_by_id
from tests.helpers import get_executed_plan

JOBS = catalog.jobs()
REPORTS = [
    name for name, job in JOBS.items() if job.__module__ == "loanloom.reports.jobs"
]


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    return lambda job_name: get_executed_plan(JOBS[job_name](spark, sample_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_require_no_broadcasts_cross_joins_or_python_udfs(
    plan_of, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", plan)
    assert all(
        "_slice" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )


def test_search_filters_are_pushed_down_to_parquet_scan(plan_of):
    lines = plan_of("mid_size_deposits").splitlines()
    (scan,) = [line for line in lines if "ledger.parquet" in line]
    assert "GreaterThanOrEqual(amount,100.00)" in scan
    assert "GreaterThanOrEqual(created_at,2025-01-01T00:00)" in scan


def test_latest_version_selection_prunes_unused_columns(plan_of):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of("credit_distribution"))
    assert schemas == [
        "id:bigint,role:string,credit_score:int,updated_at:timestamp_ntz"
    ]


def test_recent_transactions_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 50, Partial", plan_of("wallet_recent_transactions")
    )


def test_small_affected_id_set_is_broadcast_without_shuffle(spark, store, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    store.commit(upsert_by_id(store, "numbers", spark.range(100)))
    plan = get_executed_plan(AffectedRecords(store, spark.range(3)).stored("numbers"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_id_set_is_not_broadcast(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("loanloom.operators.joins.MAX_BROADCAST_IDS", 2)
    joined_df = spark.range(100).join(
        materialize_distinct_ids(spark.range(3)), "id", "left_semi"
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
