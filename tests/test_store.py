from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from loanloom.session import passing_folder, get_shared_folder, create_local_df
from loanloom.sources.merging import (
    IDS_PER_RANGE,
    read_max_surrogate_key,
    upsert,
    upsert_by_id,
    with_max_key_write,
)
from loanloom.sources.store import TableStore, append, replace, replace_partitions
from tests.helpers import get_executed_plan, collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "id int, note string")


def test_append_and_replace_persist_after_reopening(spark, store, pairs):
    store.commit(append("a", pairs((1, "x"))), replace("b", pairs((1, "x"))))
    counts = store.commit(append("a", pairs((2, "y"), (3, "z"))), replace("b", pairs()))
    reopened_store = TableStore(spark, store.root)
    assert counts == {"a": 2, "b": 0}
    assert collect_tuples(reopened_store.read("a"), "id") == [(1,), (2,), (3,)]
    assert (
        reopened_store.read("b").columns == ["id", "note"]
        and reopened_store.read("b").isEmpty()
    )
    assert reopened_store.find("c") is None


def test_upsert_replaces_all_rows_with_matching_key(store, pairs):
    store.commit(upsert(store, "t", pairs((1, "a"), (1, "b"), (2, "c")), ["id"]))
    store.commit(upsert(store, "t", pairs((1, "d"), (3, "e"), (3, "f")), ["id"]))
    assert collect_tuples(store.read("t")) == [(1, "d"), (2, "c"), (3, "e"), (3, "f")]


def test_replace_partitions_overwrites_only_specified_dates(spark, store):
    def make_daily_df(note, *days):
        return create_local_df(
            spark, [(date(2025, 1, n), note) for n in days], "day date, v string"
        )

    def overwrite_days(df, *days):
        partition_dates = [date(2025, 1, n) for n in days]
        store.commit(replace_partitions("t", df, "day", partition_dates))

    overwrite_days(make_daily_df("old", 1, 2, 3), 1, 2, 3)
    overwrite_days(make_daily_df("new", 2), 2, 3)
    assert collect_tuples(store.read("t"), "day(day)", "v") == [(1, "old"), (2, "new")]
    overwrite_days(make_daily_df("newer", 1), 1)
    assert collect_tuples(store.read("t"), "day(day)", "v") == [
        (1, "newer"),
        (2, "new"),
    ]


def test_commit_is_atomic_when_a_write_fails(spark, store, pairs):
    store.commit(append("a", pairs((1, "x"))))
    failing_df = spark.range(1).selectExpr(
        "cast(raise_error('made to fail') AS int) AS id"
    )
    with pytest.raises(PySparkException):
        store.commit(append("a", pairs((2, "y"))), append("b", failing_df))
    reopened_store = TableStore(spark, store.root)
    assert reopened_store.tables() == ["a"] and collect_tuples(
        reopened_store.read("a")
    ) == [(1, "x")]
    assert any("/a/" in folder for folder in reopened_store.unused_folders())


def test_staged_writes_are_not_visible_until_commit(spark, store, pairs):
    (staged_write,) = store.write_ahead(append("a", pairs((1, "x"))))
    assert (
        collect_tuples(staged_write.rows) == [(1, "x")]
        and TableStore(spark, store.root).tables() == []
    )
    assert store.commit(staged_write, append("b", staged_write.rows)) == {
        "a": 1,
        "b": 1,
    }
    assert store.unused_folders() == []


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(store, pairs):
    store.commit(append("a", pairs((1, "x")).select("id")))
    store.commit(append("a", pairs((2, "y"))))
    with pytest.raises(TypeError, match="id"):
        store.commit(append("a", pairs((3, "z")).selectExpr("note AS id")))
    assert collect_tuples(store.read("a")) == [(1, None), (2, "y")]


def test_commit_from_stale_writer_is_rejected(spark, store, pairs):
    stale_store = TableStore(spark, store.root)
    store.commit(append("a", pairs((1, "x"))))
    with pytest.raises(FileExistsError):
        stale_store.commit(append("a", pairs((2, "y"))))
    assert collect_tuples(TableStore(spark, store.root).read("a")) == [(1, "x")]


def test_upsert_by_id_rewrites_only_affected_id_ranges(store, pairs):
    other_range_id = 5 * IDS_PER_RANGE
    store.commit(
        upsert_by_id(
            store,
            "t",
            pairs((1, "a"), (2, "b"), (other_range_id, "c"), (-other_range_id, "d")),
        )
    )
    files_before = set(store.read("t").inputFiles())
    assert store.commit(upsert_by_id(store, "t", pairs((2, "e"), (3, "f")))) == {"t": 3}
    assert collect_tuples(store.read("t")) == [
        (-other_range_id, "d"),
        (1, "a"),
        (2, "e"),
        (3, "f"),
        (other_range_id, "c"),
    ]
    assert (
        len(files_before & set(store.read("t").inputFiles())) == 2
        and len(store.unused_folders()) == 1
    )


def test_appends_do_not_grow_manifest_or_expose_uncommitted_writes(spark, store, pairs):
    for row_id in range(4):
        store.commit(append("t", pairs((row_id, "a")), partition_by="note"))
    assert (
        len({file.stat().st_size for file in Path(store.root).glob("_commits/*.json")})
        == 1
    )
    store.write_ahead(append("t", pairs((-1, "a")), partition_by="note"))
    store.commit(append("t", pairs((4, "a")), partition_by="note"))
    assert collect_tuples(TableStore(spark, store.root).read("t"), "id") == [
        (n,) for n in range(5)
    ]


def test_write_rejects_mismatched_partitioning_and_null_partition_values(store, pairs):
    store.commit(append("t", pairs((1, "a")), partition_by="id % 2"))
    with pytest.raises(ValueError, match="partitioned by id % 2"):
        store.commit(append("t", pairs((2, "b")), partition_by="id % 3"))
    with pytest.raises(ValueError, match="null"):
        store.commit(append("t", pairs((None, "c")), partition_by="id % 2"))
    assert collect_tuples(store.read("t")) == [(1, "a")]


def test_max_surrogate_key_never_decreases(store, pairs):
    for df in (pairs((7, "a")), pairs((3, "b")), pairs()):
        store.commit(*with_max_key_write(store, replace("t", df), "id"))
    assert collect_tuples(read_max_surrogate_key(store, "t")) == [(7,)]


def test_partition_filters_are_pushed_down_to_scan(store, pairs):
    store.commit(append("t", pairs((1, "a"), (2, "b")), partition_by="note"))
    plan = get_executed_plan(store.read("t").filter("note = 'a'"))
    assert "PartitionFilters: [isnotnull(note" in plan


def test_temporary_folder_is_deleted_on_context_exit(spark, pairs):
    with passing_folder(spark, "test") as folder:
        pairs((1, "a")).write.parquet(f"{folder}/rows")
        assert Path(folder.removeprefix("file:")).is_dir()
    assert not Path(folder.removeprefix("file:")).exists()


def test_shared_folder_must_be_configured_on_a_cluster():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)
    cluster_spark.conf.get.return_value = "hdfs:///scratch/"
    assert get_shared_folder(cluster_spark) == "hdfs:///scratch"


def test_default_store_root_is_under_shared_folder(spark):
    assert TableStore(spark).root.startswith(get_shared_folder(spark))
