"""Status and performance metrics for past ETL runs, derived from their step events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.money import (
    TOTAL,
    zero_if_null,
    ratio,
    ratio_or_zero,
    rounded_mean,
)

# The worst step outcome determines the run status. Null or unknown outcomes are not successes.
_RUN_STATUS = """CASE WHEN any(outcome = 'failed') THEN 'failed'
                      WHEN any(outcome = 'running') THEN 'running'
                      WHEN every((outcome IN ('success', 'skipped')) IS TRUE) THEN 'success'
                      ELSE 'partial' END"""


def steps(events: DataFrame) -> DataFrame:
    """Return the deduplicated step events that have a run ID."""
    return events.filter("kind = 'step' AND run_id IS NOT NULL").dropDuplicates(
        ["event_id"]
    )


def summarise_runs(events: DataFrame) -> DataFrame:
    """Compute each run's status, row totals, error rate and load throughput."""

    def sum_for_step_type(column: str, step_type: str) -> Column:
        return F.expr(
            f"coalesce(sum({column}) FILTER (WHERE step_type = '{step_type}'), 0)"
        )

    rows_transformed = sum_for_step_type("rows_processed", "transform")
    rows_rejected = sum_for_step_type("rows_rejected", "transform")
    rows_loaded = sum_for_step_type("rows_processed", "load")
    total_seconds = zero_if_null(F.sum("duration_seconds"))
    rejected_total = rows_rejected.cast(TOTAL)
    transformed_total = rows_transformed.cast(TOTAL)
    return (
        steps(events)
        .groupBy("run_id")
        .agg(
            F.expr(_RUN_STATUS).alias("run_status"),
            sum_for_step_type("rows_processed", "extract").alias("rows_extracted"),
            rows_transformed.alias("rows_transformed"),
            rows_loaded.alias("rows_loaded"),
            rows_rejected.alias("rows_rejected"),
            total_seconds.cast(TOTAL).alias("duration_seconds"),
            ratio_or_zero(
                rejected_total * 100, transformed_total + rejected_total, 25, 2
            ).alias("error_rate_pct"),
            ratio(rows_loaded, total_seconds, 25, 1).alias("rows_per_sec"),
        )
    )


def compute_step_throughput(events: DataFrame) -> DataFrame:
    """Compute rows per second by run and step name; null if no duration was recorded."""
    total_rows = zero_if_null(F.sum("rows_processed"))
    total_seconds = zero_if_null(F.sum("duration_seconds"))
    return (
        steps(events)
        .groupBy("run_id", F.col("operation").alias("step_name"))
        .agg(
            total_rows.alias("rows_processed"),
            total_seconds.cast(TOTAL).alias("duration_seconds"),
            ratio(total_rows, total_seconds, 25, 1).alias("rows_per_sec"),
        )
    )


def get_slowest_steps(events: DataFrame, recent_runs: int) -> DataFrame:
    """Rank steps by mean duration over the latest runs, and include their mean over all runs."""
    timed_steps = steps(
        events.filter("operation IS NOT NULL AND duration_seconds IS NOT NULL")
    )
    recent_run_ids = (
        timed_steps.select("run_id")
        .distinct()
        .orderBy(F.desc("run_id"))
        .limit(recent_runs)
    )
    is_recent = F.col("run_id") >= recent_run_ids.agg(F.min("run_id")).scalar()
    avg_durations = (
        timed_steps.withColumn(
            "recent_seconds", F.when(is_recent, F.col("duration_seconds"))
        )
        .groupBy(F.col("operation").alias("step_name"))
        .agg(
            F.count("recent_seconds").alias("executions"),
            rounded_mean("recent_seconds", 12, 4).alias("avg_duration"),
            rounded_mean("duration_seconds", 12, 4).alias("overall_avg_duration"),
        )
        .filter("executions > 0")
    )
    # An unpartitioned window is safe: only one row per step name in the recent runs remains.
    rank_window = Window.orderBy(F.desc("avg_duration"), "step_name")
    return avg_durations.withColumn("slowness_rank", F.row_number().over(rank_window))
