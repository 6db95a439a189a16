"""Upserts into stored tables, using an anti join and a union over only the affected partitions."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import broadcast_if_small, union_by_name, anti_join
from loanloom.session import materialize_with_metric
from loanloom.sources.store import TableStore, Write, replace, replace_partitions

# IDs are assigned in ascending order, so records that change together cluster in a few ranges.
IDS_PER_RANGE = 1 << 20
MAX_RANGES = 4096


def id_range_partition_expr(id_col: str) -> str:
    """Return a SQL expression for ID range partitions, wrapping around to cap their number."""
    return f"pmod(nvl({id_col}, 0) DIV {IDS_PER_RANGE}, {MAX_RANGES})"


def upsert(
    store: TableStore, table: str, df: DataFrame, key_cols: Sequence[str]
) -> Write:
    """Build an upsert on `key_cols` that rewrites the whole table. Intended for small tables."""
    stored_df = store.find(table)
    return replace(
        table,
        (
            df
            if stored_df is None
            else union_by_name(df, anti_join(stored_df, df, *key_cols))
        ),
    )


def upsert_by_id(
    store: TableStore, table: str, df: DataFrame, id_col: str = "id"
) -> Write:
    """Build an upsert on `id_col` that rewrites only the affected ID range partitions."""
    return AffectedRecords(store, df.select(id_col)).supersede(table, df)


class AffectedRecords:
    """The records changed by a load, in tables partitioned by `id_range_partition_expr`.

    `ids` has one column, named after the tables' ID column. It is materialized once, on first use.
    """

    def __init__(self, store: TableStore, ids: DataFrame):
        self._store, self._given = store, ids
        (self._column,) = ids.columns

    def stored(self, table: str) -> DataFrame | None:
        """Return the stored rows for the affected IDs, or None if the table does not exist yet."""
        return self._in_touched_ranges(table, "left_semi")

    def supersede(self, table: str, df: DataFrame) -> Write:
        """Build a write that replaces all stored rows for the affected IDs with `df`."""
        unchanged_df = self._in_touched_ranges(table, "left_anti")
        partition_by = id_range_partition_expr(self._column)
        if unchanged_df is None:
            return replace(table, rebalance_for_write(df, partition_by), partition_by)
        merged_df = rebalance_for_write(union_by_name(df, unchanged_df), partition_by)
        return replace_partitions(table, merged_df, partition_by, self._found[1])

    @cached_property
    def _found(self) -> tuple[DataFrame, list[int]]:
        metrics = F.expr(
            f"array_prepend(collect_set({id_range_partition_expr(self._column)}), count(*))"
        )
        ids, (count, *partitions) = materialize_with_metric(
            self._given.distinct(), metrics
        )
        return broadcast_if_small(ids, count), partitions

    def _in_touched_ranges(self, table: str, how: str) -> DataFrame | None:
        if table not in self._store.tables():
            return None
        ids, partitions = self._found
        df = self._store.read(table, partitions)
        return df.join(ids, self._column, how).select(df.columns)


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance rows by partition value before writing, splitting large partitions across tasks."""
    keyed_df = df.withColumn("_partition", F.expr(partition_by))
    return keyed_df.hint("rebalance", "_partition").drop("_partition")


def read_max_surrogate_key(store: TableStore, table: str) -> DataFrame | None:
    """Return one row with the table's highest surrogate key, or None if none is recorded yet."""
    return store.find(f"{table}_last_key")


def with_max_key_write(store: TableStore, write: Write, key_col: str) -> list[Write]:
    """Stage `write` and add a write recording the max `key_col`, so loads need not scan for it."""
    (staged_write,) = store.write_ahead(write)
    keys_df = union_by_name(
        staged_write.rows.select(key_col), read_max_surrogate_key(store, write.table)
    )
    return [
        staged_write,
        replace(f"{write.table}_last_key", keys_df.agg(F.max(key_col).alias(key_col))),
    ]
