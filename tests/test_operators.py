import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanloom.operators import graphs, running
from loanloom.operators.asof import join_as_of
from loanloom.operators.folds import fold_balance
from loanloom.operators.joins import add_exists_flag, join_lookup, merge_aggregates
from loanloom.operators.keys import reuse_or_assign_keys, assign_surrogate_keys
from loanloom.operators.slices import SLICE, WHOLE_GROUP_SETTING, slice_groups
from loanloom.operators.versions import earliest, latest
from loanloom.session import create_local_df
from tests.helpers import get_executed_plan, collect_dict, collect_tuples


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: one key in half the rows, timestamp ties, and nulls in all but `id`."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, 1, 2, None, rng.randrange(3, 40)]),
            rng.choice([None, 5, 5, rng.randrange(20)]),
            row_id,
            rng.choice([None, None, rng.randrange(-50, 50)]),
        )
        for row_id in range(600)
    ]
    return create_local_df(spark, rows, "key bigint, at int, id bigint, value int")


def test_latest_and_earliest_preserve_nulls_in_selected_row(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")]
    versions_df = create_local_df(spark, rows, "id int, updated_at int, note string")
    assert collect_tuples(latest(versions_df, seen=F.count("*"))) == [
        (1, 2, None, 3),
        (2, 1, "only", 1),
    ]
    assert collect_tuples(earliest(versions_df)) == [(1, 1, "old"), (2, 1, "only")]


def test_lookup_never_matches_null_keys(spark):
    df = create_local_df(spark, [(1,), (2,), (None,)], "key int")
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "nothing")], "key int, name string"
    )
    assert collect_tuples(join_lookup(df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    flagged_df = add_exists_flag(df, "key", lookup_df.select("key"), "known")
    assert collect_tuples(flagged_df) == [(None, False), (1, True), (2, False)]


def test_lookup_on_aggregated_table_uses_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(100_000).selectExpr(
        "if(id < 90000, 7, id % 500) AS id", "id AS entry"
    )
    lookup_df = latest(
        spark.range(1000).selectExpr("id % 500 AS id", "id AS updated_at")
    )
    totals_df = join_lookup(df, lookup_df, "id").selectExpr("sum(entry + updated_at)")
    assert "skew=true" in get_executed_plan(totals_df)


def test_merge_aggregates_preserves_nulls(spark):
    left_df = spark.range(3).selectExpr("count(*) AS n")
    right_df = spark.range(0).selectExpr("max(id) m")
    assert collect_tuples(merge_aggregates(left_df, right_df)) == [(3, None)]


def test_skewed_group_with_tied_timestamps_is_sliced_evenly(spark, configure):
    configure(WHOLE_GROUP_SETTING, 2000)
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS at", "id"
    )
    sliced = slice_groups(df, ["key"], ["at", "id"], per_partition=2)
    slice_counts = sliced.cut_rows.groupBy("key", SLICE).count().collect()
    assert {row.key for row in slice_counts} == {-1}
    assert sum(row["count"] for row in slice_counts) == 30_000
    assert max(row["count"] for row in slice_counts) < 90_000 / 8


def test_balanced_groups_are_not_sliced(spark, tiny_slices):
    df = spark.range(1000).selectExpr("id % 100 AS key", "id")
    assert slice_groups(df, ["key"], ["id"], per_partition=2).cut_rows is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_native_window_functions(lopsided, either_way, keys):
    actual_df = running.measure(
        lopsided,
        keys,
        ["at", "id"],
        place=running.row_number(),
        so_far=running.total("value"),
        size=running.group_size(),
        opening=running.first_row("id", "value"),
        before=running.previous_row("id", "value"),
        known=running.last_non_null("value"),
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = lopsided.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.count("*").over(Window.partitionBy(*keys)),
        F.first(F.struct("id", "value")).over(window),
        F.lag(F.struct("id", "value")).over(window),
        F.last("value", True).over(window),
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_running_measures_handle_empty_input(lopsided):
    empty_df = lopsided.filter("id < 0")
    assert running.measure(empty_df, [], ["id"], place=running.row_number()).isEmpty()


def test_as_of_join_matches_brute_force_search(spark, lopsided, either_way):
    changes = [
        (key, valid_from, f"{key}@{valid_from}")
        for key in (1, 2, 5)
        for valid_from in (2, 5, 6, 11, 30)
    ]
    versions_df = create_local_df(spark, changes, "key bigint, at int, label string")
    joined_df = join_as_of(lopsided, versions_df, "key", "at", "id", into="version")
    expected = {}
    for event in lopsided.collect():
        event_time = event.at or 0
        candidates = [
            label
            for key, valid_from, label in changes
            if key == event.key and valid_from <= event_time
        ]
        expected[event.id] = candidates[-1] if candidates else None
    assert collect_dict(joined_df, "id", "version.label") == expected


def test_get_latest_rows_slices_groups_above_window_limit_threshold(
    spark, tiny_slices, configure
):
    df = spark.range(200).selectExpr("id", "int(id > 2) AS key")
    expected = collect_tuples(running.get_latest_rows(df, ["key"], ["id"], 5))
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 4)
    sliced_df = running.get_latest_rows(df, ["key"], ["id"], 5)
    assert collect_tuples(sliced_df) == expected and expected[2:4] == [
        (2, 0, 1),
        (195, 1, 5),
    ]
    assert SLICE in get_executed_plan(sliced_df)


def test_fold_balance_matches_sequential_loop_with_rejected_debits(
    spark, either_way, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 220)
    rng = random.Random(2)
    debits = [
        (
            rng.choice([1, 1, rng.randrange(2, 20)]),
            n,
            Decimal(rng.choice([1, 2, 70, 900])) / 4,
        )
        for n in range(400)
    ]
    debits_df = create_local_df(
        spark, debits, "wallet bigint, n bigint, amount decimal(15,2)"
    )

    def apply_debit(funds, amount):
        return funds - amount * (amount <= funds)

    balances = defaultdict(lambda: Decimal(2000))
    expected = []
    for wallet_id, n, amount in debits:
        expected.append(
            (n, balances[wallet_id], apply_debit(balances[wallet_id], amount))
        )
        balances[wallet_id] = expected[-1][-1]
    input_df = debits_df.withColumn("funds", F.lit(Decimal("2000.00")))
    actual_df = fold_balance(
        input_df, "wallet", ["n"], "funds", ["amount"], apply_debit
    )
    assert collect_tuples(actual_df, "n", "balance_before", "balance_after") == expected


def test_surrogate_keys_are_unique_and_stable(spark):
    initial_df = assign_surrogate_keys(spark.range(100), "key", ["id"])
    keys_before = collect_dict(initial_df, "id", "key")
    keys_after = collect_dict(
        reuse_or_assign_keys(spark.range(50, 200), "key", ["id"], initial_df),
        "id",
        "key",
    )
    assert all(keys_after[n] == keys_before[n] for n in range(50, 100))
    assert len(set((keys_before | keys_after).values())) == 200
    assert min(keys_before.values()) > 0


@pytest.mark.parametrize("coalesced", [True, False])
def test_connected_components_of_chain_star_and_cycle(spark, configure, coalesced):
    configure("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 700)]]
    edges += [(-3, -2), (-2, -1), (-1, -3), (-2, -3), (2000, 2000)]
    components_df = graphs.connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert Counter(collect_dict(components_df, "node", "component").values()) == {
        0: 300,
        500: 201,
        -3: 3,
    }


def test_connected_components_converges_on_long_chain(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    edges_df = spark.range(30_000).selectExpr("xxhash64(id)", "xxhash64(id + 1)")
    components_df = graphs.connected_components(edges_df)
    assert collect_tuples(components_df, "count(*)", "count(DISTINCT component)") == [
        (30_001, 1)
    ]


def test_find_ancestors_handles_deep_chains_and_cycles(spark):
    parents = [(n, n - 1 or None) for n in range(1, 12)] + [
        (20, 21),
        (21, 20),
        (22, 20),
        (30, 30),
    ]
    actual = collect_tuples(
        graphs.find_ancestors(create_local_df(spark, parents, "node int, parent int"))
    )
    chain = [
        (n, ancestor, n - ancestor)
        for n in range(1, 12)
        for ancestor in range(1, n + 1)
    ]
    cycle = [
        (20, 20, 0),
        (20, 21, 1),
        (21, 20, 1),
        (21, 21, 0),
        (22, 20, 1),
        (22, 21, 2),
    ]
    assert actual == [*chain, *cycle, (22, 22, 0), (30, 30, 0)]
