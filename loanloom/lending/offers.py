"""Validate loan offer terms, and compare offers by rate and total cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import level_payment, zero_if_null
from loanloom.lending import intake
from loanloom.operators import rules, running
from loanloom.operators.joins import join_lookup

REPAYMENT_TYPES = ("AMORTIZING", "INTEREST_ONLY", "BULLET")

_SCHEDULE_RULES = (*intake.OFFER_RULES, rules.one_of("repayment_type", REPAYMENT_TYPES))


def validate_terms(offers: DataFrame) -> DataFrame:
    """Uppercase `repayment_type` and add the first validation error as `reason` (null if valid)."""
    coded_rules = [rule.coded(rule.message) for rule in _SCHEDULE_RULES]
    normalized = offers.withColumn("repayment_type", F.upper("repayment_type"))
    return normalized.withColumn("reason", rules.first_error_code(coded_rules))


def compare_offers(offers: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the applications' offers with their total cost, ranking pending offers by APR."""
    is_ranked = F.expr("status = 'pending' AND interest_rate_apr BETWEEN 0 AND 100")
    ranked_offers = running.measure(
        validate_terms(offers).withColumn("is_ranked", is_ranked),
        ["app_id", "is_ranked"],
        ["interest_rate_apr", "offer_id"],
        place=running.row_number(),
    )
    applicants = applications.selectExpr("id AS app_id", "applicant_id")
    return join_lookup(ranked_offers, applicants, "app_id", how="inner").select(
        "offer_id",
        F.col("app_id").alias("application_id"),
        "applicant_id",
        "lender_id",
        "principal_amount",
        "currency_code",
        "interest_rate_apr",
        "term_months",
        "repayment_type",
        "status",
        "created_at",
        F.when(F.col("is_ranked"), F.col("place")).alias("offer_rank"),
        F.when(F.isnull("reason"), _total_payable()).alias("total_payable"),
    )


def _total_payable() -> Column:
    """Return the unrounded total of all repayments and fees."""
    term_columns = "principal_amount", "interest_rate_apr", "term_months"
    principal, rate, months = (F.col(name).cast("double") for name in term_columns)
    repayment_total = F.when(
        F.col("repayment_type") == "AMORTIZING", months * level_payment(*term_columns)
    ).otherwise(principal * (1 + rate / 1200 * months))
    return repayment_total * (1 + zero_if_null("fees_percent") / 100) + zero_if_null(
        "fees_flat"
    )
