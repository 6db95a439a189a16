"""Streams over the audit feed for application flood alerts, burst detection and sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import parse_date
from loanloom.operators.joins import union_by_name
from loanloom.sources.store import TableStore, Write
from loanloom.streaming.batches import Stream, StreamSink

SUBMISSIONS = "application_submissions"
ALERTS = "fraud_alerts"
BURST_DEDUP_STATE = "seen_burst_actions"
WINDOW_COUNTERS = "activity_windows"
SESSION_DEDUP_STATE = "seen_session_actions"
SESSIONS = "activity_sessions"

# Minimum applications from one IP address within a clock hour for each alert severity.
ALERT_LEVELS = {"high": 10, "medium": 5, "low": 3}
MIN_BURST_ACTIONS = 10
BURST_WINDOW = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)


def application_floods(audit_feed: DataFrame) -> Stream:
    """Maintain one alert per IP address and clock hour that reaches the application threshold."""
    submissions = audit_feed.filter(
        "action = 'application_submitted' AND ip_address != ''"
    )
    events = submissions.select("id", "created_at", "ip_address", "user_id")
    return Stream("application_floods", events, _merge_alerts)


def activity_windows(audit_feed: DataFrame) -> Stream:
    """Count each user's actions in ten-minute windows that slide every five minutes."""
    events = audit_feed.filter("user_id IS NOT NULL").selectExpr(
        "id", "created_at", "user_id", "action = 'login_failed' AS is_failure"
    )
    return Stream("activity_windows", events, _merge_windows)


def user_sessions(audit_feed: DataFrame) -> Stream:
    """Sessionize each user's actions, excluding database-generated updates."""
    events = audit_feed.filter("user_id IS NOT NULL AND action != 'update'").selectExpr(
        "id",
        "created_at",
        "user_id",
        "action = 'application_submitted' AS is_application",
    )
    return Stream("user_sessions", events, _merge_sessions)


def read_bursts(store: TableStore) -> DataFrame:
    """Return windows that meet the burst threshold. The rest stay stored to allow for late data."""
    return store.read(WINDOW_COUNTERS).filter(F.col("actions") >= MIN_BURST_ACTIONS)


def read_sessions(store: TableStore) -> DataFrame:
    """Return all sessions, including open ones, merging those split at midnight in storage."""
    return _sessionize(store.read(SESSIONS), F.col("user_id"))


def _merge_alerts(target: StreamSink, batch: DataFrame) -> list[Write]:
    span = target.span_of(batch, "created_at")
    dedup_write = span.append_unseen(SUBMISSIONS, batch, "id", "created_at")
    key_cols = ["ip_address", "window_start"]
    submissions = union_by_name(dedup_write.rows, span.stored(SUBMISSIONS)).withColumn(
        "window_start", F.window("created_at", "1 hour").start
    )
    window_spec = Window.partitionBy(key_cols).orderBy("created_at")
    alert_times = (
        submissions.withColumn("n", F.row_number().over(window_spec))
        .filter(F.col("n") == min(ALERT_LEVELS.values()))
        .selectExpr(*key_cols, "created_at AS raised_at")
    )
    counts = submissions.groupBy(*key_cols).agg(
        F.count("*").alias("applications"),
        F.count_distinct("user_id").alias("applicants"),
    )
    levels = [
        F.when(F.col("applications") >= threshold, name)
        for name, threshold in ALERT_LEVELS.items()
    ]
    alerts = counts.join(alert_times, key_cols).withColumn(
        "severity", F.coalesce(*levels)
    )
    return [dedup_write, span.rewrite(ALERTS, alerts, "window_start")]


def _merge_windows(target: StreamSink, batch: DataFrame) -> list[Write]:
    span = target.span_of(batch, "created_at", reach=BURST_WINDOW)
    dedup_write = span.append_unseen(BURST_DEDUP_STATE, batch, "id", "created_at")
    window = F.window(
        "created_at", _format_interval(BURST_WINDOW), _format_interval(BURST_WINDOW / 2)
    )
    counts = dedup_write.rows.withColumn("window_start", window.start).selectExpr(
        "user_id",
        "window_start",
        "1L AS actions",
        "bigint(is_failure) AS failed_logins",
    )
    return [
        dedup_write,
        span.add_to_counters(WINDOW_COUNTERS, counts, ["window_start", "user_id"]),
    ]


def _merge_sessions(target: StreamSink, batch: DataFrame) -> list[Write]:
    """Merge the batch into the stored sessions for its dates, the only ones it can affect.

    Actions in the same tumbling window of length `SESSION_GAP` always share a session, so they are
    pre-aggregated into one interval. This caps each user at two rows per hour at any volume.
    """
    span = target.span_of(batch, "created_at")
    dedup_write = span.append_unseen(SESSION_DEDUP_STATE, batch, "id", "created_at")
    intervals = dedup_write.rows.groupBy(
        "user_id", F.window("created_at", _format_interval(SESSION_GAP))
    ).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("actions"),
        F.count_if("is_application").alias("applications"),
    )
    intervals = union_by_name(intervals, span.stored(SESSIONS))
    sessions = _sessionize(intervals, F.col("user_id"), parse_date("session_start"))
    return [dedup_write, span.rewrite(SESSIONS, sessions, "session_start")]


def _sessionize(intervals: DataFrame, *partition_cols: Column) -> DataFrame:
    """Merge activity intervals that are at most `SESSION_GAP` apart into sessions."""
    window_spec = Window.partitionBy(*partition_cols).orderBy(
        "session_start", "session_end"
    )
    previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        F.col("session_start") > previous_end + SESSION_GAP
    )
    return (
        intervals.withColumn("opens", is_new_session)
        .withColumn(
            "session_start",
            F.expr("max(if(opens, session_start, NULL))").over(window_spec),
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("actions").alias("actions"),
            F.sum("applications").alias("applications"),
        )
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"
