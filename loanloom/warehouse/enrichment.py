"""Loan enrichment with USD amounts and market pricing from the latest quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.domain import BASE_CURRENCY
from loanloom.functions.credit import credit_tier
from loanloom.functions.documents import json_object
from loanloom.functions.money import zero_if_null, to_usd
from loanloom.operators.joins import join_lookup
from loanloom.quality.error_log import log_errors
from loanloom.sources import lookups, market
from loanloom.sources.store import Write

DEFAULT_CATEGORY = "personal"
_IS_BENCHMARK = "series = 'benchmark' AND code = 'PRIME' AND qualifier = '1'"


def with_usd_amount(loans: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `fx_rate`, `fx_missing` and `amount_usd`; the rate defaults to 1 if there is no quote."""
    rates = quotes.filter(
        f"{market.IS_USD_QUOTE} AND rate != 0 AND code != '{BASE_CURRENCY}'"
    )
    loans_with_rates = join_lookup(
        loans, rates.selectExpr("code AS currency_code", "rate"), "currency_code"
    )
    is_foreign_currency = (
        F.coalesce("currency_code", F.lit(BASE_CURRENCY)) != BASE_CURRENCY
    )
    fx_rate = F.coalesce("rate", F.lit(1)).cast(market.RATE_TYPE)
    return loans_with_rates.select(
        *loans.columns,
        fx_rate.alias("fx_rate"),
        (is_foreign_currency & F.isnull("rate")).alias("fx_missing"),
        to_usd("principal_amount", fx_rate).alias("amount_usd"),
    )


def with_market_pricing(
    loans: DataFrame, users: DataFrame, ref_entries: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Add the product category, credit tier, credit spread, effective rate and prime benchmark."""
    credit_scores = users.selectExpr("id AS borrower_id", "credit_score")
    loans_with_scores = join_lookup(loans, credit_scores, "borrower_id")
    classified_loans = join_lookup(
        loans_with_scores, lookups.product_categories(ref_entries), "product_code"
    ).withColumns(
        {
            "product_category": F.coalesce("category", F.lit(DEFAULT_CATEGORY)),
            "credit_tier": F.upper(credit_tier("credit_score")),
        }
    )
    spreads = quotes.filter("series = 'spread'").selectExpr(
        "code AS credit_tier", "qualifier AS product_category", "rate"
    )
    spread_bps = zero_if_null("rate").cast(market.RATE_TYPE)
    benchmark = quotes.filter(_IS_BENCHMARK).select("rate").scalar()
    return join_lookup(
        classified_loans, spreads, "credit_tier", "product_category"
    ).select(
        *loans.columns,
        "product_category",
        "credit_tier",
        spread_bps.alias("credit_spread_bps"),
        (F.col("interest_rate") + spread_bps / 100)
        .cast("double")
        .alias("effective_rate"),
        zero_if_null(benchmark).cast(market.RATE_TYPE).alias("benchmark_rate"),
    )


def log_missing_fx_rates(converted_loans: DataFrame, run_id: int) -> Write:
    """Log a warning for each loan where `with_usd_amount` fell back to an FX rate of 1."""
    warnings = converted_loans.filter("fx_missing").select(
        F.lit("loan").alias("source_table"),
        F.col("id").alias("record_id"),
        F.lit("MISSING_FX_RATE").alias("error_code"),
        F.format_string("no quote for %s; converted at 1", "currency_code").alias(
            "error_message"
        ),
        json_object(currency_code="currency_code").alias("error_data"),
    )
    return log_errors(warnings, "enrichment", run_id, severity="WARNING")
