"""Loan portfolio aggregates at platform and user level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import money_sum, zero_if_null, percent_sum, ratio, share
from loanloom.operators.joins import join_lookup, union_by_name
from loanloom.sources.payments import posted_repayments

# Output columns per side, in order: loan count, total principal, active count, active balance.
LENDING_COLUMNS = (
    "loans_funded",
    "total_amount_lent",
    "active_investments",
    "outstanding_receivables",
)
BORROWING_COLUMNS = (
    "loans_taken",
    "total_amount_borrowed",
    "active_loans",
    "total_amount_owed",
)


def default_rate() -> Column:
    """Return the fraction of loans that have defaulted, from 0 to 1."""
    return share(F.expr("count_if(status = 'defaulted')"), F.count("*")).alias(
        "default_rate"
    )


def summarize_portfolio(loans: DataFrame) -> DataFrame:
    """Aggregate the loan portfolio into a single row of summary metrics."""
    return loans.agg(
        F.count("*").alias("total_loans"),
        money_sum("principal_amount").alias("total_principal"),
        F.expr("count_if(status = 'active') AS active_loans"),
        F.expr("count_if(status = 'defaulted') AS defaulted_loans"),
        share(F.sum("interest_rate"), F.count("interest_rate")).alias(
            "avg_interest_rate"
        ),
        F.count_distinct("borrower_id").alias("total_borrowers"),
    )


def user_totals(loans: DataFrame) -> DataFrame:
    """Compute each user's lending and borrowing totals in a single pass over the loans."""
    participant_loans = loans.selectExpr(
        "stack(2, true, lender_id, false, borrower_id) AS (is_lender, user_id)",
        "status = 'active' AS is_active",
        "principal_amount",
        "outstanding_balance",
    )
    measures = []
    for side_filter, names in (
        (F.col("is_lender"), LENDING_COLUMNS),
        (~F.col("is_lender"), BORROWING_COLUMNS),
    ):
        active_filter = side_filter & F.col("is_active")
        agg_exprs = (
            F.count_if(side_filter),
            money_sum("principal_amount", side_filter),
            F.count_if(active_filter),
            money_sum("outstanding_balance", active_filter),
        )
        measures += [expr.alias(name) for expr, name in zip(agg_exprs, names)]
    return (
        participant_loans.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*measures)
    )


def build_dashboard(
    users: DataFrame, wallets: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return one row per user and wallet, repeating the user's totals on each wallet row."""
    users_with_totals = (
        users.selectExpr("id AS user_id", "role")
        .join(user_totals(loans), "user_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in (*LENDING_COLUMNS, *BORROWING_COLUMNS)
            }
        )
    )
    user_wallets = wallets.selectExpr(
        "user_id", "id AS wallet_id", "balance AS wallet_balance"
    )
    # Keep wallets on the left so the join can be split when a user with many wallets causes skew.
    users_without_wallets = users.selectExpr("id AS user_id").subtract(
        user_wallets.select("user_id").distinct()
    )
    at_risk_pct = ratio(
        F.col("outstanding_receivables") * 100, "total_amount_lent", 25, 2
    )
    debt_to_wallet_pct = ratio(
        F.col("total_amount_owed") * 100, "wallet_balance", 25, 2
    )
    return join_lookup(
        union_by_name(user_wallets, users_without_wallets),
        users_with_totals,
        "user_id",
        how="inner",
    ).select(
        "user_id",
        "wallet_id",
        "role",
        "wallet_balance",
        *LENDING_COLUMNS,
        *BORROWING_COLUMNS,
        F.when(F.col("role") == "lender", at_risk_pct).alias("portfolio_at_risk_pct"),
        F.when(F.col("role") == "borrower", debt_to_wallet_pct).alias(
            "debt_to_wallet_ratio"
        ),
    )


def lender_performance(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each lender's investments, default rate and earnings (rate times amount repaid)."""
    repayment_totals = (
        posted_repayments(payments)
        .groupBy(F.col("loan_id").alias("id"))
        .agg(F.sum("amount").alias("repaid"))
    )
    is_active = F.col("status") == "active"
    lender_totals = (
        loans.filter("lender_id IS NOT NULL")
        .join(repayment_totals, "id", "left")
        .groupBy("lender_id")
        .agg(
            money_sum("principal_amount").alias("total_invested"),
            F.count_if(is_active).alias("active_loans"),
            money_sum("principal_amount", is_active).alias("pending_payments"),
            percent_sum("repaid", "interest_rate").alias("total_earned"),
            default_rate(),
        )
    )
    invested = F.greatest("total_invested", F.lit(0))
    return lender_totals.withColumn(
        "average_return", share(F.col("total_earned") * 100, invested)
    )
