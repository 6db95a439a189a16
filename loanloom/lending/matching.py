"""Match open applications to auto-lending investors without a cross join.

Each lender is matched to applications within their grade and per-loan cap, oldest first, stopping
at the first one that would exceed their budget. Lenders with the same grade and cap share one
queue, truncated at the largest budget in the group.

Since every lender could have a distinct cap, queues are built by iterative refinement. A band of
adjacent caps shares a queue, truncated where the applications within its lowest cap exhaust its
largest budget. Each iteration copies that queue to a few narrower bands and truncates it further.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.domain import RISK_GRADES
from loanloom.functions.credit import grade_rank
from loanloom.functions.dates import parse_date
from loanloom.functions.money import MONEY, zero_if_null
from loanloom.lending.intake import filter_open_applications
from loanloom.operators import running
from loanloom.operators.joins import join_lookup
from loanloom.session import (
    materialize,
    materialize_as_parquet,
    materialize_with_metric,
)

# Defaults for settings that a lender has not configured.
DEFAULT_MAX_PER_LOAN = 1000
DEFAULT_MAX_TOTAL = 10_000
DEFAULT_MIN_GRADE = "B"

_FAN_OUT = 8
_QUEUE_KEYS = ("grade", "band")
_QUEUE_ORDER = ("created_at", "application_id")


def propose_matches(users: DataFrame, applications: DataFrame) -> DataFrame:
    """Return each lender's matched applications with a running total of their amounts."""
    open_applications = filter_open_applications(applications).select(
        F.col("id").alias("application_id"),
        "applicant_id",
        "amount",
        "created_at",
        grade_rank("risk_band").alias("risk"),
    )
    open_applications = open_applications.filter("amount > 0 AND risk IS NOT NULL")
    lenders, max_cap_rank = materialize_with_metric(
        _get_lender_limits(users, open_applications), F.max("cap_no")
    )

    band_size = _FAN_OUT
    while band_size <= (max_cap_rank or 0):
        band_size *= _FAN_OUT
    grades_expr = f"explode(sequence(risk, {len(RISK_GRADES)})) AS grade"
    queues = open_applications.selectExpr("* EXCEPT (risk)", grades_expr, "0L AS band")
    while band_size > 1:
        band_size //= _FAN_OUT
        queues = materialize_as_parquet(
            _split_queues_by_band(queues, lenders, band_size)
        )

    candidates = _join_candidate_applications(lenders, queues)
    totals = running.measure(
        candidates, ["lender_id"], _QUEUE_ORDER, total=running.total("amount")
    )
    return totals.filter("total <= budget").selectExpr(
        "lender_id",
        "application_id",
        "amount",
        f"cast(total AS {MONEY}) AS running_total",
    )


def _get_lender_limits(users: DataFrame, applications: DataFrame) -> DataFrame:
    """Return each lender's limits, cap rank and `reach` (cumulative cutoff in a shared queue).

    Lenders skip their own applications, so `reach` is their budget plus the amount skipped.
    """
    min_grade = F.coalesce("auto_lending.min_grade", F.lit(DEFAULT_MIN_GRADE))
    settings = users.filter("auto_lending.enabled").select(
        F.col("id").alias("lender_id"),
        F.coalesce("auto_lending.max_per_loan", F.lit(DEFAULT_MAX_PER_LOAN)).alias(
            "cap"
        ),
        F.coalesce("auto_lending.max_total", F.lit(DEFAULT_MAX_TOTAL)).alias("budget"),
        grade_rank(min_grade).alias("grade"),
    )
    lenders = materialize(
        settings.filter("cap > 0 AND budget > 0 AND grade IS NOT NULL")
    )
    skipped_totals = (
        join_lookup(
            applications.withColumnRenamed("applicant_id", "lender_id"),
            lenders,
            "lender_id",
        )
        .filter("amount <= cap AND risk <= grade")
        .groupBy("lender_id")
        .agg(F.sum("amount").alias("skipped"))
    )
    distinct_caps = lenders.select("grade", "cap").distinct()
    cap_ranks = running.measure(
        distinct_caps, ["grade"], ["cap"], no=running.row_number()
    )
    return join_lookup(
        lenders.join(skipped_totals, "lender_id", "left"), cap_ranks, "grade", "cap"
    ).select(
        *lenders.columns,
        (F.col("no") - 1).alias("cap_no"),
        (F.col("budget") + zero_if_null("skipped")).alias("reach"),
    )


def _split_queues_by_band(
    queues: DataFrame, lenders: DataFrame, band_size: int
) -> DataFrame:
    """Copy each queue to its sub-bands of `band_size` caps, truncating each at its `reach`.

    `spent_before` sums the earlier applications that fit every cap in the sub-band.
    """
    bands = (
        lenders.groupBy("grade", F.expr(f"cap_no DIV {band_size} AS inner_band"))
        .agg(
            F.min("cap").alias("low"),
            F.max("cap").alias("high"),
            F.max("reach").alias("reach"),
        )
        .withColumn("band", F.expr(f"inner_band DIV {_FAN_OUT}"))
    )
    candidates = (
        join_lookup(queues, bands, *_QUEUE_KEYS, how="inner")
        .filter("amount <= high")
        .withColumns(
            {
                "band": F.col("inner_band"),
                "sure": F.expr("if(amount <= low, amount, 0)"),
            }
        )
    )
    pruned = _prune_days_beyond_budget(candidates)
    totals = running.measure(
        pruned, _QUEUE_KEYS, _QUEUE_ORDER, spent=running.total("sure")
    )
    return totals.filter("spent - sure < reach").selectExpr(
        *_QUEUE_KEYS,
        *_QUEUE_ORDER,
        "applicant_id",
        "amount",
        "spent - sure AS spent_before",
    )


def _prune_days_beyond_budget(candidates: DataFrame) -> DataFrame:
    """Drop applications created after the day on which a band's `reach` is exhausted.

    Budgets cover only a small fraction of open applications, and daily aggregates find the cutoff
    without sorting the individual rows.
    """
    with_day = candidates.withColumn("day", parse_date("created_at"))
    daily_totals = with_day.groupBy(*_QUEUE_KEYS, "reach", "day").agg(
        F.sum("sure").alias("sure")
    )
    cumulative_spend = F.sum("sure").over(
        Window.partitionBy(*_QUEUE_KEYS).orderBy("day")
    )
    cutoff_days = (
        daily_totals.withColumn("spent", cumulative_spend)
        .filter("spent - sure < reach")
        .groupBy(*_QUEUE_KEYS)
        .agg(F.max("day").alias("last_day"))
    )
    return join_lookup(
        with_day, materialize_as_parquet(cutoff_days), *_QUEUE_KEYS
    ).filter("day <= last_day")


def _join_candidate_applications(lenders: DataFrame, queues: DataFrame) -> DataFrame:
    """Join each lender to the applications in their group's queue, up to the lender's `reach`.

    The join key includes a log2 bucket of the cumulative amount, so a lender with a small budget
    is not compared against the entire queue retained for a larger budget in the same group.
    """
    lender_buckets = lenders.select(
        "lender_id",
        "grade",
        F.col("cap_no").alias("band"),
        "budget",
        "reach",
        F.explode(F.sequence(F.lit(0), _log2_bucket("reach"))).alias("stretch"),
    )
    return (
        lender_buckets.join(
            queues.withColumn("stretch", _log2_bucket("spent_before")),
            [*_QUEUE_KEYS, "stretch"],
        )
        .filter("spent_before < reach AND applicant_id != lender_id")
        .select("lender_id", "budget", *_QUEUE_ORDER, "amount")
    )


def _log2_bucket(amount_column: str) -> Column:
    return F.floor(F.log2(F.col(amount_column) + 1))
