"""Interest and fee revenue: the loan's rate and offer's fee applied to each posted repayment."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import date_literal, parse_date, quarter_label
from loanloom.functions.money import TOTAL, money_sum
from loanloom.operators.joins import join_lookup, union_by_name, filter_by_range
from loanloom.sources import lookups
from loanloom.sources.payments import posted_repayments

YEAR = timedelta(days=365)
BUCKET_DAYS = 30
BUCKETS = 12


def get_revenue_payments(
    payments: DataFrame, loans: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Return posted repayments between `start` and `end`, inner-joined to their loans.

    Both bounds are inclusive and refer to midnight at the start of the day.
    """
    repayments = posted_repayments(filter_by_range(payments, "created_at", start, end))
    loan_terms = loans.withColumnRenamed("id", "loan_id").drop("created_at")
    return join_lookup(
        repayments.select("loan_id", "amount", "created_at"),
        loan_terms,
        "loan_id",
        how="inner",
    )


def revenue_by_30_day_bucket(
    payments: DataFrame, loans: DataFrame, offers: DataFrame, end: date
) -> DataFrame:
    """Aggregate revenue for the 365 days up to `end` into 30-day buckets.

    Bucket 0 is the total for the whole period; buckets 1 to 12 cover only its first 360 days.
    """
    start = date_literal(end - YEAR)
    revenue_payments = get_revenue_payments(
        payments, _with_fees(loans, offers), end - YEAR, end
    )
    bucket = F.floor(F.datediff(parse_date("created_at"), start) / BUCKET_DAYS) + 1
    all_buckets = payments.sparkSession.range(1, BUCKETS + 1, numPartitions=1).toDF(
        "bucket"
    )
    subtotals = union_by_name(
        _sum_unrounded_revenue(revenue_payments, bucket.alias("bucket")), all_buckets
    ).withColumn("bucket_no", F.expr("explode(array(0, int(bucket)))"))
    period_start = F.date_add(
        start, F.expr(f"greatest(bucket_no - 1, 0) * {BUCKET_DAYS}")
    )
    report_buckets = subtotals.filter(F.col("bucket_no") <= BUCKETS)
    return _sum_and_round_revenue(
        report_buckets, "bucket_no", period_start.alias("period_start")
    )


def breakdown(
    payments: DataFrame,
    loans: DataFrame,
    offers: DataFrame,
    users: DataFrame,
    ref_entries: DataFrame,
    end: date,
) -> DataFrame:
    """Aggregate 365 days of revenue up to `end` by month, quarter, year, product and geography.

    Payments are pre-aggregated by month, product and region, then rolled up for each breakdown.
    """
    borrower_regions = users.selectExpr("id AS borrower_id", "region_code")
    enriched_loans = join_lookup(
        _with_fees(loans, offers), borrower_regions, "borrower_id"
    )
    month = F.trunc(parse_date("created_at"), "month").alias("first_day")
    revenue_payments = get_revenue_payments(payments, enriched_loans, end - YEAR, end)
    subtotals = _sum_unrounded_revenue(
        revenue_payments, month, "product_code", "region_code"
    )
    subtotals = join_lookup(
        subtotals, lookups.product_categories(ref_entries), "product_code"
    )
    subtotals = join_lookup(subtotals, lookups.region_names(ref_entries), "region_code")
    labels = {
        "month": F.date_format("first_day", "yyyy-MM"),
        "quarter": quarter_label("first_day"),
        "year": F.date_format("first_day", "yyyy"),
        "product_type": F.expr("coalesce(category, 'unknown')"),
        "geography": F.expr("if(region_name IS NULL, 'unknown', region_code)"),
    }
    unpivoted = subtotals.withColumns(labels).unpivot(
        ["interest", "fees"], list(labels), "breakdown_by", "label"
    )
    return _sum_and_round_revenue(unpivoted, "breakdown_by", "label")


def _with_fees(loans: DataFrame, offers: DataFrame) -> DataFrame:
    return join_lookup(loans, offers.select("offer_id", "fees_percent"), "offer_id")


def _sum_unrounded_revenue(
    revenue_payments: DataFrame, *group_keys: Column | str
) -> DataFrame:
    return revenue_payments.groupBy(*group_keys).agg(
        F.expr("sum(amount * interest_rate) * 0.01 AS interest"),
        F.expr("sum(amount * fees_percent) * 0.01 AS fees"),
    )


def _sum_and_round_revenue(
    subtotals: DataFrame, *group_keys: Column | str
) -> DataFrame:
    interest = money_sum("interest")
    fees = money_sum("fees")
    return subtotals.groupBy(*group_keys).agg(
        interest.alias("interest_revenue"),
        fees.alias("fee_revenue"),
        (interest + fees).cast(TOTAL).alias("total_revenue"),
    )
