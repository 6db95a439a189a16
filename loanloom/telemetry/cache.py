"""Hit ratios and latencies of the cache in front of the reporting database."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import parse_date, time_literal
from loanloom.functions.money import ratio_or_zero, rounded_mean
from loanloom.operators import running
from loanloom.operators.joins import merge_aggregates, union_by_name

# Maps each cache lookup outcome to its counter column.
COUNTERS = {"hit": "hits", "miss": "misses", "error": "errors"}
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def calls(events: DataFrame, *outcomes: str) -> DataFrame:
    """Filter cache calls by outcome, keeping duplicates. Null operations default to `general`."""
    cache_calls = events.filter(
        (F.col("kind") == "cache") & F.col("outcome").isin(*outcomes)
    )
    return cache_calls.fillna("general", ["operation"])


def build_counter_aggs(prefix: str = "", where: str = "true") -> list[Column]:
    """Build aggregates that count hits, misses and errors among the rows matching `where`."""
    return [
        F.expr(f"count_if(outcome = '{outcome}' AND {where}) AS {prefix}{name}")
        for outcome, name in COUNTERS.items()
    ]


def compute_hourly_stats(
    events: DataFrame, first_hour: datetime, hours: int
) -> DataFrame:
    """Compute counters and ratios for each of `hours` clock hours, zero-filling empty hours."""
    in_window = _in_time_window(first_hour, timedelta(hours=hours))
    lookups = calls(events, *COUNTERS).filter(in_window).dropDuplicates(["event_id"])
    start = time_literal(first_hour)
    hour_offset = F.timestamp_diff("HOUR", start, F.col("ts")).alias("id")
    hour_spine = events.sparkSession.range(hours, numPartitions=1)
    requests = F.col("hits") + F.col("misses")
    return (
        union_by_name(lookups.select(hour_offset, "outcome"), hour_spine)
        .groupBy("id")
        .agg(*build_counter_aggs())
        .select(
            F.timestamp_add("HOUR", F.col("id"), start).alias("hour_start"),
            *COUNTERS.values(),
            requests.alias("requests"),
            _hit_ratio().alias("hit_ratio"),
            ratio_or_zero(F.col("errors") * 100, requests, 25, 4).alias("error_rate"),
        )
    )


def compute_current_stats(
    events: DataFrame, minute_start: datetime, latency_calls: int
) -> DataFrame:
    """Compute one-minute and all-time counters, plus mean latencies of that minute's latest calls."""
    lookups = calls(events, *COUNTERS).withColumn(
        "is_now", _in_time_window(minute_start, timedelta(minutes=1))
    )
    counts = lookups.dropDuplicates(["event_id"]).agg(
        *build_counter_aggs("minute_", where="is_now"), *build_counter_aggs("total_")
    )
    timed_calls = lookups.filter("is_now AND latency_ms > 0").dropDuplicates(
        ["event_id"]
    )
    latencies = running.get_latest_rows(
        timed_calls, ["outcome"], ["ts", "event_id"], latency_calls
    ).agg(
        _mean_latency("hit").alias("avg_cache_ms"),
        _mean_latency("miss").alias("avg_db_ms"),
    )
    columns = []
    for prefix in ("minute_", "total_"):
        columns += [prefix + name for name in COUNTERS.values()]
        columns.append(_hit_ratio(prefix).alias(f"{prefix}hit_ratio"))
    speedup = ratio_or_zero("avg_db_ms", "avg_cache_ms", 15, 2).alias("speedup_factor")
    return merge_aggregates(counts, latencies).select(
        *columns, *latencies.columns, speedup
    )


def compute_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate median and tail latency per day, operation and outcome, within 0.05% rank error."""
    timed_calls = (
        calls(events, "hit", "miss")
        .filter("latency_ms > 0")
        .dropDuplicates(["event_id"])
    )
    percentiles = F.percentile_approx(
        "latency_ms", list(QUANTILES.values()), accuracy=2000
    )
    return timed_calls.groupBy(
        parse_date("ts").alias("event_date"), "operation", "outcome"
    ).agg(
        F.count("*").alias("calls"),
        *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def _in_time_window(start: date | datetime, duration: timedelta) -> Column:
    return (F.col("ts") >= time_literal(start)) & (
        F.col("ts") < time_literal(start + duration)
    )


def _hit_ratio(prefix: str = "") -> Column:
    hits = F.col(f"{prefix}hits")
    return ratio_or_zero(hits * 100, hits + F.col(f"{prefix}misses"), 5, 2)


def _mean_latency(outcome: str) -> Column:
    return rounded_mean(F.when(F.col("outcome") == outcome, F.col("latency_ms")), 10, 2)
