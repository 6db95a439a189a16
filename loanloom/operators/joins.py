"""Join and filter helpers shared across jobs."""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.session import materialize_with_metric

# Broadcasting this many ids uses a few tens of megabytes per executor.
MAX_BROADCAST_IDS = 1_000_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, AQE skew join handling
    splits a hot key across tasks, but only if both sides come directly from a shuffle, and a table
    just grouped by the join key would not be reshuffled. A null-safe condition hashes differently
    from that grouping, which enables the split at the cost of an extra shuffle of the smaller side.
    Null keys still never match.
    """
    non_null_df = lookup_df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in join_keys)
    )
    return join_null_safe(df, non_null_df, *join_keys, how=how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join on `join_keys` with null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_matched_{name}" for name in join_keys}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def add_exists_flag(
    df: DataFrame, column: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking the `column` values found in single-column `lookup_df`."""
    values_df = lookup_df.toDF(column).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(df, values_df, column).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def materialize_distinct_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Materialize the distinct ids in `column`, with a broadcast hint if the set is small.

    This avoids shuffling a large table to filter it by a small id set, which Spark could not
    determine from its size estimates. Large sets use a regular shuffle join.
    """
    return broadcast_if_small(
        *materialize_with_metric(df.select(column).distinct(), F.count("*"))
    )


def broadcast_if_small(ids_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `MAX_BROADCAST_IDS`."""
    return F.broadcast(ids_df) if row_count <= MAX_BROADCAST_IDS else ids_df


def anti_join(
    df: DataFrame, existing_df: DataFrame | None, *join_keys: str
) -> DataFrame:
    """Return the rows with no key match in `existing_df`, or all rows if it is None."""
    return (
        df
        if existing_df is None
        else df.join(existing_df.select(*join_keys), list(join_keys), "left_anti")
    )


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping None and filling missing columns with null."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def merge_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, computed in one job."""
    union_df = union_by_name(*aggregate_dfs)
    return union_df.selectExpr(
        *[f"first(`{name}`, true) AS `{name}`" for name in union_df.columns]
    )


def filter_by_values(df: DataFrame, **filters: Any) -> DataFrame:
    """Apply an equality filter for each `column=value` argument, ignoring None values."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def filter_by_range(
    df: DataFrame, column: str, low: Any = None, high: Any = None
) -> DataFrame:
    """Keep rows where `column` is between `low` and `high` inclusive. Either bound may be None."""
    data_type = df.schema[column].dataType
    if low is not None:
        df = df.filter(F.col(column) >= F.lit(str(low)).cast(data_type))
    if high is not None:
        df = df.filter(F.col(column) <= F.lit(str(high)).cast(data_type))
    return df
