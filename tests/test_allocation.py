"""Tests for allocating payments to installments: shuffle behavior and edge cases."""

import pytest

from loanloom.lending import allocation
from loanloom.operators import running
from tests.helpers import get_executed_plan, make_source_df, collect_tuples

ALLOCATION_COLUMNS = "pay_id", "schedule_id", "to_interest", "to_principal"


def shares(spark, payments: list[dict], schedule: list[dict]) -> list[tuple]:
    source_dfs = make_source_df(spark, "payment", payments), make_source_df(
        spark, "repayment_schedule", schedule
    )
    return collect_tuples(
        allocation.allocate_repayments(*source_dfs), *ALLOCATION_COLUMNS
    )


@pytest.fixture
def walks(monkeypatch):
    """Record the input DataFrame and executed plan of each `running.measure` call."""
    calls, original_measure = [], running.measure

    def measure_spy(df, *args, **measures):
        result_df = original_measure(df, *args, **measures)
        calls.append((df, get_executed_plan(result_df)))
        return result_df

    monkeypatch.setattr(running, "measure", measure_spy)
    return calls


def test_running_aggregation_adds_no_shuffle_and_input_is_unpersisted(spark, walks):
    assert shares(spark, [{"pay_id": 7, "loan_id": 1}], [{"id": 1}]) == [(7, 1, 10, 0)]
    input_df, plan = walks[-1]
    assert "Exchange" not in plan.partition("InMemoryRelation")[0]
    assert not input_df.storageLevel.useDisk


def test_running_aggregation_skips_unpaid_installments(spark, walks, either_way):
    schedule = [{"id": n, "installment_number": n} for n in range(1, 30)]
    unpaid_loan = [{"id": 30, "loan_id": 2}]
    payments = [{"pay_id": 7, "loan_id": 1, "amount": 220}]
    assert shares(spark, payments, schedule + unpaid_loan) == [
        (7, 1, 10, 100),
        (7, 2, 10, 100),
    ]
    input_df, _ = walks[-1]
    assert collect_tuples(input_df, "is_payment", "id") == [
        (False, 1),
        (False, 2),
        (True, 7),
    ]


def test_orders_nulls_first_and_skips_duplicates_and_zero_amount_installments(
    spark, either_way
):
    schedule = [
        {"id": 1},
        {"id": 2, "interest_amount": 50},
        {"id": 3, "installment_number": None, "interest_amount": None},
        {
            "id": 4,
            "installment_number": 2**31 - 1,
            "due_date": None,
            "principal_amount": -5,
        },
        {
            "id": 5,
            "installment_number": -(2**31),
            "interest_amount": 0,
            "principal_amount": 0,
        },
        {"id": 6, "loan_id": None},
    ]
    payments = [
        {"pay_id": 1, "loan_id": 1, "amount": 500},
        {"pay_id": 2, "loan_id": 1, "amount": 4, "created_at": None},
        {"pay_id": None, "loan_id": 1, "amount": 16},
        {"pay_id": 3, "loan_id": 1, "amount": None},
        {"pay_id": 4, "loan_id": None},
        {"pay_id": 5, "loan_id": 2},
    ]
    assert shares(spark, payments * 2, schedule * 2) == [
        (None, 3, 0, 10),
        (None, 4, 6, 0),
        (1, 1, 10, 100),
        (1, 3, 0, 90),
        (2, 4, 4, 0),
    ]


def test_allocates_nothing_when_either_input_is_empty(spark):
    assert shares(spark, [], [{"id": 1}]) == []
    assert shares(spark, [{"pay_id": 1, "loan_id": 1}], []) == []
