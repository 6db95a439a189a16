"""Borrower exposure: application risk scores, credit tier totals and active loan cap checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.credit import map_score_band
from loanloom.functions.money import TOTAL, money_sum, zero_if_null
from loanloom.operators import running
from loanloom.operators.joins import join_lookup

# Risk points for each credit score band, best first.
SCORE_POINTS = (10, 20, 30, 40)
MAX_ACTIVE_LOANS = 3


def score_applications(
    applications: DataFrame, users: DataFrame, loans: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each application's risk score and category, with the applicant's loan metrics."""
    paid_counts = (
        schedule.filter("status = 'paid'").groupBy(F.col("loan_id").alias("id")).count()
    )
    enriched_loans = loans.join(paid_counts, "id", "left")
    return add_risk_score(
        applications, users, enriched_loans, paid_installments=F.sum("count")
    ).selectExpr(
        "id AS application_id",
        "active_loans",
        "total_borrowed",
        "paid_installments",
        "risk_score",
        """CASE WHEN risk_score <= 30 THEN 'Low Risk'
                WHEN risk_score <= 60 THEN 'Medium Risk'
                ELSE 'High Risk' END AS risk_category""",
    )


def add_risk_score(
    applications: DataFrame, users: DataFrame, loans: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add `risk_score`, from 20 (safest) to 100, based on credit score, active loans and debt.

    Also adds those inputs as columns, along with any `extra_aggs` over the applicant's loans.
    """
    is_active = F.col("status") == "active"
    loan_metrics = loans.groupBy(F.col("borrower_id").alias("applicant_id")).agg(
        F.count_if(is_active).alias("active_loans"),
        money_sum("outstanding_balance", is_active).alias("total_borrowed"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    credit_scores = users.selectExpr("id AS applicant_id", "credit_score")
    applicants = loan_metrics.join(credit_scores, "applicant_id", "full")
    zero_filled_metrics = {
        name: zero_if_null(name) for name in loan_metrics.columns[1:]
    }
    loan_points = (
        "CASE WHEN active_loans = 0 THEN 5 WHEN active_loans <= 2 THEN 15 ELSE 30 END"
    )
    # Check debt / amount < 2 without dividing, to avoid rounding errors.
    debt_points = """CASE WHEN total_borrowed = 0 THEN 5
                          WHEN sign(2 * amount - total_borrowed) * sign(amount) > 0 THEN 15
                          ELSE 30 END"""
    risk_score = map_score_band("credit_score", SCORE_POINTS) + F.expr(
        f"{loan_points} + {debt_points}"
    )
    return (
        join_lookup(applications, applicants, "applicant_id")
        .withColumns(zero_filled_metrics)
        .withColumn("risk_score", risk_score)
    )


def loans_over_cap(loans: DataFrame, cap: int) -> DataFrame:
    """Return each borrower's active loans beyond the first `cap`, ordered by creation time."""
    ranked_loans = running.measure(
        loans.filter("status = 'active' AND borrower_id IS NOT NULL"),
        ["borrower_id"],
        ["created_at", "id"],
        loan_no=running.row_number(),
        active_loans=running.group_size(),
    )
    return ranked_loans.filter(F.col("loan_no") > cap).selectExpr(
        "id AS loan_id", "borrower_id", "loan_no", "active_loans", "outstanding_balance"
    )


def exposure_by_tier(
    users: DataFrame, loans: DataFrame, ref_entries: DataFrame
) -> DataFrame:
    """Aggregate users, debt, risk-weighted exposure and expected loss by reference credit tier.

    Users are pre-aggregated by credit score, so the tier lookup runs on only a few hundred rows.
    """
    borrower_debt = (
        loans.filter("status = 'active'")
        .groupBy(F.col("borrower_id").alias("id"))
        .agg(F.count("*").alias("loans"), F.sum("outstanding_balance").alias("owed"))
    )
    totals_by_score = (
        users.join(borrower_debt, "id", "left")
        .groupBy("credit_score")
        .agg(
            F.count("*").alias("users"),
            *[F.sum(name).alias(name) for name in ("loans", "owed")],
        )
    )
    tier = F.expr(
        "struct(ref_id, code, min_score, max_score, risk_weight, default_probability)"
    )
    tiers = (
        ref_entries.filter("ref_type = 'tier'")
        .agg(F.sort_array(F.collect_list(tier)))
        .scalar()
    )
    is_in_tier = "coalesce(credit_score, 0) BETWEEN tier.min_score AND tier.max_score"
    exposure = money_sum("owed")
    return (
        totals_by_score.withColumn("tiers", tiers)
        .withColumn("tier", F.expr(f"get(filter(tiers, tier -> {is_in_tier}), 0)"))
        .groupBy(F.coalesce("tier.code", F.lit("UNRATED")).alias("tier_code"))
        .agg(
            F.sum("users").alias("user_count"),
            F.expr(
                "sum(users * credit_score) / sum(nvl2(credit_score, users, NULL))"
            ).alias("avg_credit_score"),
            zero_if_null(F.sum("loans")).alias("active_loans"),
            exposure.alias("exposure"),
            (exposure * F.min("tier").risk_weight)
            .cast(TOTAL)
            .alias("risk_weighted_exposure"),
            (exposure * F.min("tier").default_probability)
            .cast(TOTAL)
            .alias("expected_loss"),
        )
    )
