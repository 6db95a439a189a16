"""Vintage analysis: defaults and losses by months on book, to compare cohorts at the same age."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import date_literal, time_literal
from loanloom.functions.money import TOTAL, zero_if_null, share
from loanloom.operators.joins import union_by_name
from loanloom.operators.versions import latest


def vintage_losses(loan_versions: DataFrame, as_of: date) -> DataFrame:
    """Compute cumulative defaults and losses per monthly cohort for each full month before `as_of`.

    A loan's first defaulted version determines its default month and loss (outstanding balance).
    Loans are pre-aggregated by cohort and default month, so only totals are expanded across months.
    """
    cutoff = as_of.replace(day=1)
    is_defaulted = F.col("status") == "defaulted"
    defaulted_at = F.when(is_defaulted, F.col("updated_at"))
    loans = latest(
        loan_versions,
        default_month=F.trunc(F.min(defaulted_at).cast("date"), "month"),
        loss=F.greatest(F.min_by("outstanding_balance", defaulted_at), F.lit(0)),
    )
    cohort = F.trunc(F.col("disbursed_at").cast("date"), "month")
    totals = (
        loans.filter(
            (F.col("principal_amount") > 0)
            & (F.col("disbursed_at") < time_literal(cutoff))
        )
        .groupBy(
            cohort.alias("cohort_month"),
            F.greatest("default_month", cohort).alias("month"),
        )
        .agg(
            F.count("*").alias("loans"),
            F.sum("principal_amount").alias("principal"),
            F.count("default_month").alias("defaults"),
            F.sum("loss").alias("losses"),
        )
    )
    month_spine = F.sequence(
        "cohort_month", date_literal(cutoff), F.expr("INTERVAL 1 MONTH")
    )
    cohorts = totals.select("cohort_month").distinct()
    cohort_window = Window.partitionBy("cohort_month")
    cumulative_window = cohort_window.orderBy("month")
    return (
        union_by_name(totals, cohorts.withColumn("month", F.explode(month_spine)))
        .groupBy("cohort_month", "month")
        .agg(
            F.months_between("month", "cohort_month")
            .cast("int")
            .alias("months_on_book"),
            F.sum(F.sum("loans")).over(cohort_window).alias("loans"),
            F.sum(F.sum("principal"))
            .over(cohort_window)
            .cast(TOTAL)
            .alias("principal"),
            zero_if_null(F.sum(F.sum("defaults")).over(cumulative_window)).alias(
                "defaulted_loans"
            ),
            zero_if_null(F.sum(F.sum("losses")).over(cumulative_window))
            .cast(TOTAL)
            .alias("total_losses"),
        )
        .filter(F.col("month") < date_literal(cutoff))
        .withColumn("default_rate", share("defaulted_loans", "loans"))
        .withColumn("loss_rate", share("total_losses", "principal"))
        .drop("month")
    )
