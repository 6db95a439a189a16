"""Validate new applications and offers against intake limits, and price applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.domain import OPEN_APPLICATION_STATUSES
from loanloom.functions.credit import quoted_rate
from loanloom.functions.money import level_payment
from loanloom.operators import rules
from loanloom.operators.joins import join_lookup, union_by_name
from loanloom.sources.store import Write, replace

PRICED_APPLICATIONS_TABLE = "priced_applications"
REJECTED_APPLICATIONS_TABLE = "refused_applications"

TERM_RULE = rules.in_range("term_months", 1, 360)
_AMOUNT_RULE = rules.positive("amount")
_CURRENCY_RULE = rules.max_length("currency_code", 3)

OFFER_RULES = (
    rules.at_least("principal_amount", 25),
    rules.in_range("interest_rate_apr", 0, 100),
    TERM_RULE,
)
PRICING_RULES = (
    rules.refers_to("applicant_id", "app_user", "applicant_known").coded(
        "unknown_applicant"
    ),
    _AMOUNT_RULE.coded("invalid_amount"),
    TERM_RULE.coded("invalid_term"),
    _CURRENCY_RULE.coded("invalid_currency"),
)


def filter_open_applications(applications: DataFrame) -> DataFrame:
    """Return the applications that are awaiting a decision."""
    return applications.filter(F.col("status").isin(*OPEN_APPLICATION_STATUSES))


def find_limit_breaches(applications: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each intake rule violation in applications and offers, with the invalid value."""
    checks = {
        "loan_application": (
            applications,
            "id",
            (_AMOUNT_RULE, TERM_RULE, _CURRENCY_RULE),
        ),
        "loan_offer": (offers, "offer_id", (*OFFER_RULES, _CURRENCY_RULE)),
    }
    return union_by_name(
        *[
            rules.explode_violations(
                df,
                table_rules,
                F.lit(table).alias("table_name"),
                F.col(key).alias("record_id"),
            )
            for table, (df, key, table_rules) in checks.items()
        ]
    )


def price_applications(applications: DataFrame, users: DataFrame) -> DataFrame:
    """Return open applications with an `outcome` and, if priced, a rate and monthly payment."""
    scores = users.selectExpr(
        "id AS applicant_id", "credit_score", "true AS applicant_known"
    )
    scored = join_lookup(filter_open_applications(applications), scores, "applicant_id")
    outcome = F.coalesce(rules.first_error_code(PRICING_RULES), F.lit("priced"))
    is_priced = F.col("outcome") == "priced"
    rate = quoted_rate("credit_score")
    return (
        scored.fillna(False, ["applicant_known"])
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "interest_rate": F.when(is_priced, rate),
                "monthly_payment": F.when(
                    is_priced, level_payment("amount", rate, "term_months")
                ),
            }
        )
        .drop("credit_score", "applicant_known")
    )


def build_quote_writes(quotes: DataFrame) -> list[Write]:
    """Build separate table overwrites for priced (set to pending) and rejected applications."""
    return [
        replace(
            PRICED_APPLICATIONS_TABLE,
            quotes.filter("outcome = 'priced'").withColumn("status", F.lit("pending")),
        ),
        replace(REJECTED_APPLICATIONS_TABLE, quotes.filter("outcome != 'priced'")),
    ]
