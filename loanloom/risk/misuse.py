"""Wallet misuse detection on payment gateway entries, trained on past fraud cases.

Misuse lasts hours or days and is diluted in a wallet's overall totals, so each feature is the
maximum over three-day sliding windows. Features use counts and ratios, making them
currency-independent. Feature weights are learned: wallets with a confirmed case are labelled
positive and all others negative, since most uninvestigated wallets are legitimate.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.versions import deduplicate
from loanloom.session import materialize

EPISODE_DAYS = 3
HELD_OUT_ONE_IN = 4

# Evaluated on each sliding window's aggregates. In column names, a "stranger" is a counterparty
# (card or account) that the wallet transacts with for the first time that day.
FEATURES = {
    "card_testing": "ln(greatest(hourly_strangers, 1))",
    "collecting_for_stranger": "ln(greatest(strangers, 1)) * passed_on",
    "structuring": "ln(greatest(deposits, 1)) * exp(-10 * unevenness)",
    "draining": "ln(greatest(withdrawals_to_one_stranger, 1))",
}


def build_misuse_features(entries: DataFrame) -> DataFrame:
    """Return each feature's maximum across sliding windows for every wallet with entries."""
    deduplicated_df = deduplicate(
        entries, "id", "wallet_id", "counterparty", "created_at", "double(amount)"
    )
    counterparty_window = Window.partitionBy("wallet_id", "counterparty")
    is_new_counterparty = (F.col("counterparty") != "") & (
        F.col("day") == F.min("day").over(counterparty_window)
    )
    hourly_metrics = (
        deduplicated_df.groupBy(
            "wallet_id", "counterparty", F.to_date("created_at").alias("day")
        )
        .agg(
            F.expr("min(hour(created_at)) AS hour"),
            F.expr("count_if(amount > 0) AS deposits"),
            F.expr("count_if(amount < 0) AS withdrawals"),
            F.expr("sum(greatest(amount, 0)) AS money_in"),
            F.expr("sum(pow(greatest(amount, 0), 2)) AS squares"),
            F.expr("sum(greatest(-amount, 0)) AS money_out"),
        )
        .withColumn("is_stranger", is_new_counterparty)
        .groupBy("wallet_id", "day", "hour")
        .agg(
            *[F.sum(name).alias(name) for name in ("deposits", "money_in", "squares")],
            F.expr("count_if(is_stranger AND deposits > 0) AS strangers"),
            F.expr("sum(if(is_stranger, money_out, 0)) AS to_strangers"),
            F.expr("max(if(is_stranger, withdrawals, 0)) AS withdrawals"),
        )
    )
    window_metrics = (
        hourly_metrics.selectExpr(
            "*", f"explode(sequence(day, day + {EPISODE_DAYS - 1})) AS last_day"
        )
        .groupBy("wallet_id", "last_day")
        .agg(
            F.expr("sum(deposits) AS deposits"),
            F.expr("sum(strangers) AS strangers"),
            F.expr("max(strangers) AS hourly_strangers"),
            F.expr("max(withdrawals) AS withdrawals_to_one_stranger"),
            F.expr(
                "least(nvl(try_divide(sum(to_strangers), sum(money_in)), 0), 1) AS passed_on"
            ),
            F.expr(
                "try_divide(sum(deposits) * sum(squares), pow(sum(money_in), 2)) AS spread"
            ),
        )
        .withColumn("unevenness", F.expr("sqrt(greatest(spread - 1, 0))"))
    )
    max_exprs = [F.expr(f"max({expr}) AS {name}") for name, expr in FEATURES.items()]
    return window_metrics.groupBy("wallet_id").agg(*max_exprs)


def score_wallets(features: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each wallet's `misuse_score` (probability of a confirmed case) and top feature.

    Wallets marked `held_out` are excluded from training so they can be used to evaluate the
    ranking. If the training data lacks either class, all features are weighted equally.
    """
    findings = cases.groupBy("wallet_id").agg(
        F.expr("""CASE WHEN bool_or(status = 'confirmed') THEN 'confirmed'
                    WHEN bool_or(status = 'false_positive') THEN 'cleared'
                    ELSE 'undecided' END AS finding""")
    )
    wallets = materialize(
        features.join(findings, "wallet_id", "left")
        .fillna("not_investigated", ["finding"])
        .withColumn(
            "held_out", F.pmod(F.xxhash64("wallet_id"), F.lit(HELD_OUT_ONE_IN)) == 0
        )
    )
    bias, weights = _fit_weights(wallets.filter("NOT held_out"))
    contributions = {
        name: F.col(name) * weight for name, weight in zip(FEATURES, weights)
    }
    reasons = [
        F.struct(col.alias("part"), F.lit(name).alias("name"))
        for name, col in contributions.items()
    ]
    top_reason = F.greatest(*reasons)
    return wallets.select(
        "wallet_id",
        (1 / (1 + F.exp(-bias - sum(contributions.values())))).alias("misuse_score"),
        F.when(top_reason["part"] > 0, top_reason["name"]).alias("main_reason"),
        "finding",
        "held_out",
    )


def _fit_weights(wallets: DataFrame) -> tuple[float, list[float]]:
    examples = wallets.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr("int(finding = 'confirmed') AS label"),
    )
    if examples.select("label").distinct().count() < 2:
        return -4.0, [2.0] * len(FEATURES)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    return model.intercept, model.coefficients.toArray().tolist()
