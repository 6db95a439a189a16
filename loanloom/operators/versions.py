"""Deduplicate versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, which must include the id, and drop redelivered duplicates.

    Duplicates are exact copies, so this is equivalent to deduplicating by id. However, it runs as a
    plain hash aggregation, and Spark can push any downstream filter below its shuffle.
    """
    return df.selectExpr(*columns).distinct()


def latest(
    rows: DataFrame,
    key: Sequence[str] = ("id",),
    by: str = "updated_at",
    **extra: Column,
) -> DataFrame:
    """Return the row with the maximum `by` per key, plus `extra` aggregates over the key's rows.

    This uses an aggregation, so rows are partially aggregated before the shuffle and columns that
    the caller does not use are pruned from the scan.
    """
    return _pick_row_per_key("max_by", rows, key, by, extra)


def earliest(
    rows: DataFrame,
    key: Sequence[str] = ("id",),
    by: str = "updated_at",
    **extra: Column,
) -> DataFrame:
    """Return the row with the minimum `by` per key, plus `extra` aggregates over the key's rows."""
    return _pick_row_per_key("min_by", rows, key, by, extra)


def compact_versions(
    versions: DataFrame, keep_first: bool = False, **extra: Column
) -> DataFrame:
    """Return one row per `id`, with its first update time and its version and duplicate counts."""
    distinct_versions = F.count_distinct("updated_at")
    return (earliest if keep_first else latest)(
        versions,
        first_updated_at=F.min("updated_at"),
        versions=distinct_versions,
        repeats_dropped=F.count("*") - distinct_versions,
        **extra,
    )


def _pick_row_per_key(
    agg_func: str,
    rows: DataFrame,
    key: Sequence[str],
    by: str,
    extra: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    value_aggs = [
        F.expr(f"{agg_func}(`{name}`, {by}) AS `{name}`") for name in value_cols
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in extra.items()]
    return rows.groupBy(*key).agg(*value_aggs, *extra_aggs)
