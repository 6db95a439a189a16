"""Streaming cache counters: per minute (retained indefinitely) and per hour (retained for a day)."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import EPOCH, time_literal
from loanloom.operators.joins import union_by_name, anti_join
from loanloom.session import materialize_with_metric
from loanloom.sources.store import Write, replace
from loanloom.streaming.batches import Stream, StreamSink
from loanloom.telemetry import cache

CALL_DEDUP_STATE = "seen_cache_calls"
MINUTE_COUNTERS = "cache_minute_counters"
LIVE_HOURS = "cache_live_hours"

RETENTION_HOURS = 24


def minute_counters(event_feed: DataFrame) -> Stream:
    """Count hits, misses, errors and invalidated keys per clock minute and operation."""
    calls = cache.calls(event_feed, *cache.COUNTERS, "invalidation").selectExpr(
        "event_id",
        "ts",
        "operation",
        "outcome",
        "if(outcome = 'invalidation', coalesce(keys_invalidated, 1), 0) AS keys",
    )
    return Stream("cache_minutes", calls, _merge_minute_counters)


def live_hours(event_feed: DataFrame) -> Stream:
    """Count calls per clock hour and operation, expiring each hour one day after it ends.

    Because expiry is intended, event IDs and counters are kept in Spark state under a watermark.
    The watermark is on the hour rather than the call timestamp, so a late call is counted as long
    as its hour has not expired.
    """
    epoch_hour = F.timestamp_diff("HOUR", time_literal(EPOCH), F.col("ts"))
    counts = (
        cache.calls(event_feed, *cache.COUNTERS)
        .withColumn("hour", F.timestamp_seconds(epoch_hour * 3600))
        .withWatermark("hour", f"{RETENTION_HOURS + 1} hours")
        .dropDuplicates(["hour", "event_id"])
        .groupBy("hour", "operation")
        .agg(*cache.build_counter_aggs())
    )
    hour_start = F.timestamp_add("SECOND", F.unix_seconds("hour"), time_literal(EPOCH))
    hourly_counts = counts.select(hour_start.alias("hour_start"), *counts.columns[1:])
    return Stream(
        "cache_hours", hourly_counts, _merge_hourly_counters, output_mode="update"
    )


def _merge_minute_counters(target: StreamSink, batch: DataFrame) -> list[Write]:
    span = target.span_of(batch, "ts")
    calls_write = span.append_unseen(CALL_DEDUP_STATE, batch, "event_id", "ts")
    key_cols = ["minute_start", "operation"]
    counts = (
        calls_write.rows.withColumn("minute_start", F.window("ts", "1 minute").start)
        .groupBy(*key_cols)
        .agg(*cache.build_counter_aggs(), F.sum("keys").alias("invalidated_keys"))
    )
    return [calls_write, span.add_to_counters(MINUTE_COUNTERS, counts, key_cols)]


def _merge_hourly_counters(target: StreamSink, batch: DataFrame) -> list[Write]:
    updates, row_count = materialize_with_metric(batch, F.count("*"))
    if not row_count and LIVE_HOURS in target.store.tables():
        return []
    hourly_counts = updates
    if (existing := target.store.find(LIVE_HOURS)) is not None:
        hourly_counts = union_by_name(
            updates, anti_join(existing, updates, "hour_start", "operation")
        )
    retention_cutoff = hourly_counts.agg(
        F.max("hour_start") - timedelta(hours=RETENTION_HOURS)
    ).scalar()
    return [
        replace(
            LIVE_HOURS, hourly_counts.filter(F.col("hour_start") >= retention_cutoff)
        )
    ]
