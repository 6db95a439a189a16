"""Anomaly detection that ranks wallets by how far their ledger features exceed peer baselines.

Each feature's baseline is a median and a spread, both robust to outliers. Each score includes its
top contributing feature, so an analyst knows what to investigate. Amounts are normalised by their
currency's typical entry size, so they are comparable across currencies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.domain import BASE_CURRENCY
from loanloom.operators import running
from loanloom.operators.joins import join_lookup
from loanloom.operators.versions import deduplicate
from loanloom.session import materialize

ALERT_THRESHOLD = 4.0
# Wallet count at which a currency's baseline and the global baseline have equal weight.
PRIOR_PEERS = 30

# Features derived from wallet totals; higher values are more suspicious. Ratio denominators are
# smoothed so that a wallet with very few entries does not look extreme.
FEATURES = {
    "turnover": "log1p(turnover / unit)",
    "largest_entry": "log1p(largest / unit)",
    "burst": "ln(busiest_day * active_days / entry_count)",
    "pass_through": "in_and_out / (money_in + 5 * largest + unit)",
    "cash_out": "cash_outs / (entry_count + 5)",
    "night_activity": "at_night / (entry_count + 5)",
    "unbalanced_entries": "unbalanced / (entry_count + 5)",
}

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_P90_Z_SCORE = 1.2816
# Floor on the spread; prevents unbounded z-scores for features that are zero for nearly all wallets.
_MIN_SPREAD = 0.05


def build_wallet_features(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Build one row per wallet in `wallets` or `ledger`; features are null if it has no entries."""
    entries = deduplicate(
        ledger,
        "id",
        "wallet_id",
        "to_date(created_at) AS day",
        "double(amount) AS amount",
        "transaction_type IN ('withdrawal', 'transfer') AS is_cash",
        "hour(created_at) < 5 AS is_at_night",
        "balance_before + amount != balance_after AS is_unbalanced",
    )
    daily_totals = entries.groupBy("wallet_id", "day").agg(
        F.expr("count(*) AS entries"),
        F.expr("sum(greatest(amount, 0)) AS money_in"),
        F.expr("sum(greatest(-amount, 0)) AS money_out"),
        F.expr("max(abs(amount)) AS largest"),
        F.expr("count_if(is_cash AND amount < 0) AS cash_outs"),
        F.expr("count_if(is_at_night) AS at_night"),
        F.expr("count_if(is_unbalanced) AS unbalanced"),
    )
    totals = daily_totals.groupBy("wallet_id").agg(
        F.expr("sum(entries) AS entry_count"),
        F.expr("max(entries) AS busiest_day"),
        F.expr("count(*) AS active_days"),
        F.expr("sum(money_in + money_out) AS turnover"),
        F.expr("sum(least(money_in, money_out)) AS in_and_out"),
        F.expr("max(largest) AS largest"),
        *[
            F.sum(name).alias(name)
            for name in ("money_in", "cash_outs", "at_night", "unbalanced")
        ],
    )
    details = wallets.selectExpr(
        "id AS wallet_id",
        "user_id",
        "status AS wallet_status",
        "upper(currency) AS currency",
    )
    wallet_stats = totals.join(details, "wallet_id", "full").fillna(
        BASE_CURRENCY, ["currency"]
    )
    wallet_stats = materialize(wallet_stats)
    typical_entry_size = F.percentile_approx(
        F.expr("nullif(turnover, 0) / entry_count"), 0.5
    )
    currency_scales = wallet_stats.groupBy("currency").agg(
        typical_entry_size.alias("unit")
    )
    return join_lookup(wallet_stats, currency_scales, "currency").selectExpr(
        *details.columns,
        "nvl(entry_count, 0) AS entry_count",
        *[f"double({formula}) AS {name}" for name, formula in FEATURES.items()],
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Estimate each feature's median and 90th percentile per currency.

    Estimates are shrunk towards the global baseline, more so for currencies with fewer wallets.
    """
    quantiles = F.struct(
        *[F.percentile_approx(name, [0.5, 0.9]).alias(name) for name in FEATURES]
    )
    weight = F.col("peers") / (F.col("peers") + PRIOR_PEERS)

    def apply_shrinkage(currency_quantile: Column, global_quantile: Column) -> Column:
        return weight * currency_quantile + (1 - weight) * global_quantile

    baseline_cols = [
        F.zip_with(f"own.{name}", f"overall.{name}", apply_shrinkage).alias(name)
        for name in FEATURES
    ]
    return (
        features.groupBy("currency")
        .agg(F.expr("count_if(entry_count > 0) AS peers"), quantiles.alias("own"))
        .withColumn("overall", features.agg(quantiles).scalar())
        .select("currency", "peers", F.struct(*baseline_cols).alias("norm"))
    )


def rank_wallets(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each wallet by the L2 norm of its positive z-scores and rank by descending score."""
    z_scores = join_lookup(features, baselines, "currency").withColumns(
        {name: _positive_z_score(name) for name in FEATURES}
    )
    z_score_structs = ", ".join(
        f"struct({name} AS excess, '{name}' AS trait)" for name in FEATURES
    )
    scored = z_scores.selectExpr(
        "wallet_id",
        "user_id",
        "wallet_status",
        "entry_count",
        f"round(sqrt({' + '.join(f'pow({name}, 2)' for name in FEATURES)}), 6) AS anomaly_score",
        f"if(anomaly_score > 0, greatest({z_score_structs}).trait, NULL) AS main_reason",
        f"anomaly_score >= {ALERT_THRESHOLD} AS is_alert",
    )
    with_sort_key = materialize(scored.withColumn("normality", -F.col("anomaly_score")))
    order_by = ["normality", "wallet_id"]
    return running.measure(
        with_sort_key, [], order_by, risk_rank=running.row_number()
    ).drop("normality")


def _positive_z_score(feature: str) -> Column:
    """Return the feature's robust z-score, or 0 if the value does not exceed the baseline median."""
    median = f"norm.{feature}[0]"
    p90 = f"norm.{feature}[1]"
    spread = f"greatest(({p90} - {median}) / {_P90_Z_SCORE}, {_MIN_SPREAD})"
    return F.expr(f"greatest(({feature} - {median}) / {spread}, 0)")
