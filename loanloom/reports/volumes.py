"""Origination volumes by status, month, product, tier and region.

`facts` holds origination facts with natural keys, built by `facts.originations` or read from a
warehouse by `star.read_facts_with_natural_keys`. Facts are aggregated before labels are joined.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.credit import credit_tier
from loanloom.functions.dates import quarter_label
from loanloom.functions.money import money_sum, zero_if_null, rounded_mean
from loanloom.operators.graphs import find_ancestors
from loanloom.operators.joins import join_lookup, filter_by_range
from loanloom.session import materialize
from loanloom.sources import lookups
from loanloom.warehouse.dimensions import build_date_members
from loanloom.warehouse.facts import filter_by_date_range


def volume_by_status(facts: DataFrame) -> DataFrame:
    """Return the loan count, principal and mean rate per status, labelled with its display name."""
    totals = facts.groupBy(F.col("status").alias("status_code")).agg(
        F.count("*").alias("loan_count"),
        money_sum("principal_amount").alias("total_principal"),
        rounded_mean("interest_rate", 5, 2).alias("avg_rate"),
    )
    with_status_name = totals.join(
        lookups.loan_statuses(facts.sparkSession), "status_code"
    )
    return with_status_name.select("status_name", *totals.columns[1:])


def volume_by_month(
    facts: DataFrame, start_date: date, end_date: date, max_months: int | None = None
) -> DataFrame:
    """Return monthly originations in a date range, optionally only the latest `max_months`."""
    facts = filter_by_date_range(facts, start_date, end_date)
    daily_totals = facts.groupBy("date_key").agg(
        F.count("*").alias("loans"), F.sum("principal_amount").alias("principal")
    )
    monthly_totals = (
        daily_totals.join(
            build_date_members(facts.sparkSession, start_date, end_date), "date_key"
        )
        .groupBy("year", "month", "month_name")
        .agg(
            F.sum("loans").alias("originations"), money_sum("principal").alias("volume")
        )
    )
    # An unpartitioned window is safe here: there is at most one row per calendar month.
    recency = F.row_number().over(Window.orderBy(F.desc("year"), F.desc("month")))
    return filter_by_range(
        monthly_totals.withColumn("recency", recency), "recency", high=max_months
    )


def volume_by_category_and_tier(
    facts: DataFrame, users: DataFrame, ref_entries: DataFrame
) -> DataFrame:
    """Aggregate loans by quarter, product category and the borrower's current credit tier."""
    credit_scores = users.select(F.col("id").alias("borrower_id"), "credit_score")
    enriched_facts = join_lookup(
        join_lookup(facts, credit_scores, "borrower_id"),
        lookups.product_categories(ref_entries),
        "product_code",
    )
    month = F.expr("make_date(date_key DIV 10000, date_key DIV 100 % 100, 1)")
    return enriched_facts.groupBy(
        quarter_label(month).alias("quarter"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        credit_tier("credit_score").alias("credit_tier"),
    ).agg(
        F.count("*").alias("loan_count"), money_sum("principal_amount").alias("volume")
    )


def volume_by_region(
    ref_entries: DataFrame, users: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return each region's parent, root and depth, with user and loan totals including descendants.

    Root and depth are null for a region whose ancestor chain contains a cycle.
    """
    region_entries = lookups.entries(ref_entries, "region")
    parents = region_entries.selectExpr(
        "code AS parent_code", "code AS parent", "name AS parent_name"
    )
    with_parent = join_lookup(region_entries, parents, "parent_code")
    regions = materialize(with_parent.select("code", "parent", "parent_name"))
    paths = find_ancestors(regions.select("code", "parent"))
    roots = paths.join(
        regions.filter("parent IS NULL").selectExpr("code AS ancestor"), "ancestor"
    )

    borrower_totals = loans.groupBy(F.col("borrower_id").alias("id")).agg(
        F.count("*").alias("loans"), F.sum("principal_amount").alias("principal")
    )
    region_totals = (
        users.join(borrower_totals, "id", "left")
        .groupBy(F.col("region_code").alias("node"))
        .agg(
            F.count("*").alias("users"),
            F.sum("loans").alias("loans"),
            money_sum("principal").alias("principal"),
        )
    )
    rolled_up = (
        paths.join(region_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("region_code"))
        .agg(
            zero_if_null(F.sum("users")).alias("user_count"),
            zero_if_null(F.sum("loans")).alias("loan_count"),
            money_sum("principal").alias("total_principal"),
        )
    )
    hierarchy = roots.selectExpr(
        "node AS region_code", "ancestor AS root_code", "steps AS depth"
    )
    return (
        regions.selectExpr("code AS region_code", "parent_name")
        .join(hierarchy, "region_code", "left")
        .join(rolled_up, "region_code")
    )
