import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from loanloom.risk import assessments, default_model, jobs, yields
from loanloom.sources.extracts import Extracts
from tests.helpers import collect_dict, texts, collect_tuples


def _growth_by_bisection(
    principal: float, cash_flows: list[tuple[int, float]]
) -> float:
    days, amounts = np.array(cash_flows).T
    low, high = -2000.0, 2000.0
    for _ in range(200):
        mid = (low + high) / 2
        if np.logaddexp.reduce(np.log(amounts) - mid * days / 30) > math.log(principal):
            low = mid
        else:
            high = mid
    return math.exp(low) if low < 709 else math.inf


def test_realized_yields_match_bisection(spark, any_dir):
    source = Extracts(spark, any_dir)
    payments_by_loan = defaultdict(list)
    for payment in (
        source.records("payment").filter("status = 'posted' AND amount > 0").collect()
    ):
        payments_by_loan[payment.loan_id].append(payment)
    closed_loans_df = source.loans().filter(
        "status IN ('paid_off', 'defaulted') AND principal_amount > 0 AND disbursed_at IS NOT NULL"
    )
    expected_totals, expected_factors = {}, {}
    for loan in closed_loans_df.collect():
        start = loan.disbursed_at.date()
        payments = [
            payment
            for payment in payments_by_loan[loan.id]
            if payment.created_at.date() > start
        ]
        cash_flows = [
            ((p.created_at.date() - start).days, float(p.amount)) for p in payments
        ]
        expected_totals[loan.id] = sum(payment.amount for payment in payments)
        expected_factors[loan.id] = (
            _growth_by_bisection(loan.principal_amount, cash_flows) if payments else 0
        )
    yields_df = jobs.loan_realized_yield(spark, any_dir)
    assert collect_dict(yields_df, "loan_id", "total_received") == expected_totals
    assert collect_dict(yields_df, "loan_id", "growth_factor") == pytest.approx(
        expected_factors, rel=1e-9, abs=0
    )


def _area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def test_default_model_outperforms_grade_baseline_on_test_split(
    spark, data_root, store, stored
):
    data_dir = str(data_root / "sf0.1")
    predictions = jobs.default_probability_model(
        spark, data_dir, store_dir=store.root
    ).collect()
    assert all(0 <= row.probability_of_default <= 1 for row in predictions)
    bands = collect_dict(
        Extracts(spark, data_dir).raw("loan_application"), "id", "risk_band"
    )
    ranks = {band: rank for rank, band in enumerate("ABCDE")}
    labels, model_scores, baseline_scores = np.array(
        [
            (
                row.label,
                row.probability_of_default,
                ranks.get(bands[row.application_id], 2),
            )
            for row in predictions
            if row.split == "test"
        ]
    ).T
    aucs = _area_under_roc(labels, model_scores), _area_under_roc(
        labels, baseline_scores
    )
    assert aucs[0] > aucs[1] + 0.03
    (model_record,) = stored(default_model.MODELS).collect()
    assert model_record.version == 1 and model_record.path.startswith(store.root)
    assert (model_record.test_auc, model_record.grade_only_auc) == pytest.approx(
        aucs, abs=0.005
    )


def test_default_model_has_no_leakage_from_future_scores_or_test_labels(
    spark, extracts
):
    def predict_probabilities(holdout_status: str, future_score: int):
        base_user = {"updated_at": "2024-01-01"}
        users = [base_user | {"id": n, "credit_score": 400 + 50 * n} for n in range(6)]
        data_dir = extracts(
            app_user=[
                *users,
                {"id": 0, "credit_score": future_score, "updated_at": "2024-07-01"},
            ],
            loan_application=[
                {
                    "id": n,
                    "applicant_id": n,
                    "created_at": "2024-06-01" if n < 5 else "2025-06-01",
                }
                for n in range(6)
            ],
            loan=[
                {"id": n, "application_id": n, "status": status}
                for n, status in enumerate(
                    ["defaulted"] * 2 + ["paid_off"] * 3 + [holdout_status]
                )
            ],
        )
        predictions_df = jobs.default_probability_model(spark, data_dir)
        return collect_dict(predictions_df, "application_id", "probability_of_default")

    probabilities = predict_probabilities("defaulted", 850)
    assert probabilities == pytest.approx(predict_probabilities("paid_off", 300))
    assert probabilities[0] > 0.5 > probabilities[4]


def test_default_model_falls_back_to_prior_without_labels(spark, extracts):
    predictions_df = jobs.default_probability_model(
        spark, extracts(loan_application=[{"id": 1}])
    )
    assert collect_tuples(predictions_df) == [
        (1, "unlabelled", None, default_model.PRIOR)
    ]


def test_money_mule_ranks_first_in_alert_queue(spark, extracts):
    rng = random.Random(4)
    normal_entries = [
        {
            "wallet_id": rng.randrange(80),
            "amount": rng.randint(20, 200),
            "created_at": f"2025-03-{rng.randint(10, 28)} {rng.randint(10, 20)}:00",
        }
        for _ in range(1200)
    ]
    # Synthetic money mule activity: large deposits withdrawn immediately, all in one night.
    mule_entries = [
        {
            "wallet_id": 999,
            "amount": amount,
            "transaction_type": txn_type,
            "created_at": "2025-03-09",
        }
        for txn_type, amount in [("deposit", 9000), ("withdrawal", -9000)] * 15
    ]
    data_dir = extracts(
        transaction_ledger=[
            row | {"id": n} for n, row in enumerate(normal_entries + mule_entries)
        ]
    )
    ranked = (
        jobs.suspicious_wallet_scores(spark, data_dir).orderBy("risk_rank").collect()
    )
    assert [row.risk_rank for row in ranked] == list(range(1, 82))
    assert ranked[0].wallet_id == 999 and ranked[0].is_alert and ranked[0].main_reason
    assert ranked[0].anomaly_score > 5 * ranked[1].anomaly_score
    assert sum(row.is_alert for row in ranked) <= 3


@pytest.mark.parametrize("yen_wallets", [1, 29, 30])
def test_rare_currency_with_large_nominal_amounts_causes_no_false_alerts(
    spark, extracts, yen_wallets
):
    rng, entries = random.Random(8), []
    currencies = dict(enumerate(["USD"] * 200 + ["JPY"] * yen_wallets))
    for wallet_id, currency in currencies.items():
        for day in range(10, 25):
            amount = rng.randint(20, 200) * (150 if currency == "JPY" else 1)
            created_at = f"2025-03-{day} 12:00"
            entries.append(
                {"wallet_id": wallet_id, "amount": amount, "created_at": created_at}
            )
    # Synthetic money mule activity: large deposits withdrawn immediately, all in one night.
    entries += [
        {
            "wallet_id": 999,
            "amount": amount,
            "transaction_type": txn_type,
            "created_at": "2025-03-09",
        }
        for txn_type, amount in [("deposit", 1_350_000), ("withdrawal", -1_350_000)]
        * 15
    ]
    currencies |= {998: "JPY", 999: "JPY"}
    data_dir = extracts(
        transaction_ledger=[row | {"id": n} for n, row in enumerate(entries)],
        wallet_account=[
            {"id": n, "currency": currency} for n, currency in currencies.items()
        ],
    )
    scores_df = jobs.suspicious_wallet_scores(spark, data_dir)
    assert collect_tuples(scores_df.filter("is_alert"), "wallet_id") == [(999,)]
    assert collect_tuples(
        scores_df.filter("wallet_id = 998"), "entry_count", "anomaly_score"
    ) == [(0, 0)]


def test_confirmed_misuse_ranks_highest_among_held_out_wallets(spark, data_root):
    scores_df = jobs.gateway_misuse_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    findings = [
        finding for _, finding in collect_tuples(scores_df, "-misuse_score", "finding")
    ]
    top_findings = findings[: len(findings) // 20]
    assert top_findings.count("confirmed") >= 0.7 * findings.count("confirmed") > 10
    assert top_findings.count("cleared") <= 0.25 * findings.count("cleared")


def test_misuse_reason_is_assigned_without_labelled_cases(spark, extracts):
    # Synthetic scenarios: expected reason -> (amounts, whether counterparties are distinct).
    scenarios = {
        "card_testing": ([1, 3] * 6, True),
        "structuring": ([290, 291] * 4, False),
        "draining": ([-200] * 5, False),
        None: ([50], False),
    }
    entries = [
        {"id": 100 * wallet_id + n, "wallet_id": wallet_id, "amount": amount}
        | {"counterparty": f"card-{n * has_distinct_counterparties}"}
        for wallet_id, (amounts, has_distinct_counterparties) in enumerate(
            scenarios.values()
        )
        for n, amount in enumerate(amounts)
    ]
    scores_df = jobs.gateway_misuse_scores(spark, extracts(gateway_entry=entries * 2))
    assert collect_dict(scores_df, "wallet_id", "main_reason") == dict(
        enumerate(scenarios)
    )


def test_assessment_has_stable_id_and_records_model_version(
    spark, extracts, store, stored
):
    debt_income_pairs = [(1, 2000), (1, 0), (None, 5)]
    applications = [
        {"id": n, "existing_debt": debt, "monthly_income": income}
        for n, (debt, income) in enumerate(debt_income_pairs)
    ]
    ids_by_run = []
    for application_count, review_threshold in ((2, 0.1), (3, 0.05)):
        data_dir = extracts(
            app_user=[{"id": 1}], loan_application=applications[:application_count]
        )
        assessments_df = jobs.application_risk_assessment(
            spark, data_dir, store_dir=store.root, review_from=review_threshold
        )
        ids_by_run.append(
            collect_dict(
                stored(assessments.ASSESSMENTS), "assessment_id", "application_id"
            )
        )
    assert texts(assessments_df) == [
        f"{n} 1 30 A {ratio} 0.05 default-v1 REVIEW"
        for n, ratio in enumerate(["0.001", "-", "-"])
    ]
    assert ids_by_run[0].items() < ids_by_run[1].items()


def test_vintage_losses_accumulate_first_default_per_loan(spark, extracts):
    def make_loan_version(
        loan_id, month, status="active", balance=1000, disbursed_at="2025-11-30"
    ):
        timestamps = {"disbursed_at": disbursed_at, "updated_at": f"{month}-01"}
        return {
            "id": loan_id,
            "status": status,
            "outstanding_balance": balance,
        } | timestamps

    loans = [
        make_loan_version(1, "2025-12", "Defaulted", 400),
        make_loan_version(1, "2026-01", "defaulted", 300),
        make_loan_version(1, "2026-02", "paid_off", 0),
        make_loan_version(2, "2026-02", "defaulted"),
        make_loan_version(
            3, "2025-06", "defaulted", -5, disbursed_at="2026-01-31 23:59"
        ),
        make_loan_version(4, "2026-02", disbursed_at="2026-02-01"),
    ]
    assert texts(jobs.loan_vintage_losses(spark, extracts(loan=loans * 2))) == [
        "2025-11-01 0 2 2000.00 0 0.00 0.0 0.0",
        "2025-11-01 1 2 2000.00 1 400.00 0.5 0.2",
        "2025-11-01 2 2 2000.00 1 400.00 0.5 0.2",
        "2026-01-01 0 1 1000.00 1 0.00 1.0 0.0",
    ]


def test_yield_solver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(yields, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        yields._solve_growth_factors(
            pa.array([[{"time": time, "share": 0.7} for time in (1.0, 9.0)]])
        )


def test_fraud_rings_ignore_identifiers_shared_by_more_than_twenty_users(
    spark, extracts
):
    users = [{"id": n, "phone": "100" if n < 20 else "200"} for n in range(41)]
    rings_df = jobs.fraud_rings(spark, extracts(app_user=users))
    assert collect_tuples(rings_df) == [(n, 0, 20) for n in range(20)]


def test_risk_score_sums_component_points(spark, extracts):
    data_dir = extracts(
        app_user=[{"id": 1, "credit_score": 720}, {"id": 3, "credit_score": 650}],
        loan=[{"id": 1, "outstanding_balance": 4500}],
        loan_application=[
            {"id": n, "applicant_id": n, "amount": 5000} for n in (1, 3, 4)
        ],
    )
    scores_df = jobs.application_risk_score(spark, data_dir)
    assert collect_tuples(
        scores_df, "application_id", "risk_score", "risk_category"
    ) == [
        (1, 50, "Medium Risk"),
        (3, 30, "Low Risk"),
        (4, 50, "Medium Risk"),
    ]


def test_delinquency_filters_by_min_days_and_overwrites_snapshots_by_date(
    spark, extracts, store
):
    overdue_dir = extracts(loan=[{"id": 1}], repayment_schedule=[{"id": 1}])
    as_of = date(2025, 4, 2)
    reports = [
        jobs.delinquency_report(spark, overdue_dir, as_of=as_of, min_days=n)
        for n in (60, 61)
    ]
    assert [report_df.count() for report_df in reports] == [1, 0]
    options = {"store_dir": store.root, "as_of": as_of}
    jobs.delinquency_buckets(spark, overdue_dir, months=2, **options)
    history_df = jobs.delinquency_buckets(
        spark, extracts(loan=[{"id": 1}]), months=1, **options
    )
    assert collect_dict(history_df, "month(snapshot_date)", "days_past_due") == {
        2: 27,
        3: 0,
    }
