"""Reporting jobs that read the operations feed from an extracts directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanloom.domain import BUSINESS_DATE
from loanloom.functions.dates import midnight
from loanloom.session import materialize
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore, replace
from loanloom.telemetry import cache, logs, runs

UNPARSED_LINES = "unparsed_log_lines"
NOW = midnight(BUSINESS_DATE)


def etl_log_scan(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON log lines into a typed table and quarantine malformed lines."""
    lines = materialize(logs.parse_lines(_read_events(spark, data_dir)))
    malformed_lines = lines.filter("NOT is_parsed").select("event_id", "ts", "raw_line")
    TableStore(spark, store_dir).commit(replace(UNPARSED_LINES, malformed_lines))
    return lines.drop("ts", "raw_line")


def etl_errors_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged errors of each ETL run by error code."""
    return logs.summarise_errors_by_code(
        logs.parse_lines(_read_events(spark, data_dir))
    )


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step logs into each ETL run's status, row totals, error rate and throughput."""
    return runs.summarise_runs(_read_events(spark, data_dir))


def etl_step_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput in rows per second for each step of each ETL run."""
    return runs.compute_step_throughput(_read_events(spark, data_dir))


def etl_slowest_steps(
    spark: SparkSession, data_dir: str, *, recent_runs: int = 10
) -> DataFrame:
    """Rank ETL steps by mean duration over the latest runs, and include their all-time mean."""
    return runs.get_slowest_steps(_read_events(spark, data_dir), recent_runs)


def cache_hourly_stats(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW, hours: int = 24
) -> DataFrame:
    """Report cache hits, misses and errors for each of the last full hours before `now`."""
    window_end = now.replace(minute=0, second=0, microsecond=0)
    return cache.compute_hourly_stats(
        _read_events(spark, data_dir), window_end - timedelta(hours=hours), hours
    )


def cache_current_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    latency_calls: int = 1000
) -> DataFrame:
    """Report hit ratios for the last full minute and for all time, plus the cache speedup."""
    minute_start = now.replace(second=0, microsecond=0) - timedelta(minutes=1)
    return cache.compute_current_stats(
        _read_events(spark, data_dir), minute_start, latency_calls
    )


def cache_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency of hits and misses per operation."""
    return cache.compute_latency_percentiles(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read("ops_event")
