"""Fuzzed source tables with as many edge cases as their schemas allow.

Only key and non-null constraints are respected. Values sit on the thresholds that jobs check,
timestamps tie and fall on period boundaries, a third of all foreign keys are skewed to record 1,
some others are orphaned, and rows are duplicated and shuffled.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.helpers import write_extracts

USERS = 90
WALLETS = 40
APPLICATIONS = 240
OFFERS = 200
LOANS = 150

_DAYS = [
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
    ),
    *(
        "2025-01-31",
        "2025-02-01",
        "2025-02-15",
        "2025-03-09",
        "2025-03-17",
        "2025-06-30",
    ),
    *(
        "2025-07-01",
        "2025-10-01",
        "2025-11-02",
        "2025-11-17",
        "2025-12-31",
        "2026-01-01",
    ),
    *(
        "2026-01-16",
        "2026-02-01",
        "2026-02-09",
        "2026-02-10",
        "2026-02-14",
        "2026-02-15",
    ),
    "2027-01-01",
]
_SECONDS = [0, 0, 0, -1e-6, 1e-6, 300, 1800, 1800.000001, 3600, 9000, 86399]
_AMOUNTS = [
    0,
    -5,
    0.01,
    24.99,
    25,
    100,
    100.5,
    333.33,
    999.99,
    1000,
    5000,
    10000,
    10000.01,
]
_RATES = [0, 0.01, 5, 7.35, 12, 12, 19.99, 100, 100.01, -0.01]
_TERMS = [1, 2, 6, 7, 12, 12, 24, 25, 360, 361, 0, -3]
_SCORES = [0, -7, 299, 300, 549, 550, 649, 650, 700, 700, 700, 749, 750, 850, 851]
_TEXTS = [
    "",
    " ",
    "Ann",
    ' "Bo", \\ Jr ',
    "line\r\nbreak\n",
    "Zoë 😀" * 9,
    "\\N",
    "null",
    "#1",
]
_CURRENCIES = ["USD", "USD", "usd", "EUR", "CHF", "PEN", "EURO", "UNKNOWN", "€€€"]
_PRODUCTS = ["P1", "P2", "P3", "p1", "UNKNOWN"]
_GRADES = ["A", "A", "B", "B", "C", "D", "E", "a", "F"]
_OUTCOMES = ["hit", "miss", "error", "invalidation", "success", "failed", "running"]
_REGION_PARENTS = {
    "TOP": None,
    **{f"R{n}": f"R{n - 1}" for n in range(1, 7)},
    "R0": "TOP",
    "LOST": "NOWHERE",
    "PING": "PONG",
    "PONG": "PING",
    "BALL": "PING",
    "SELF": "SELF",
}
_BROKEN_JSON = [
    "",
    "[]",
    "null",
    '{"rating": 4, "balance": 1',
    '{"rating": 4, "balance": 1} x',
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        """Return a random element of `values`, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(list(values))

    def code(self, *codes):
        """Return a random code in varying case, or occasionally a padded, unknown or null one."""
        value = self.choice(codes)
        return self.maybe(
            [value] * 12 + [value.upper(), value.title(), f"{value} ", "other"]
        )

    def pointer(self, max_id: int) -> int:
        return self.choice([1, self.randint(-1, max_id + 3), self.randint(1, max_id)])

    def time(self, days=_DAYS) -> datetime:
        return datetime.fromisoformat(self.choice(days)) + timedelta(
            seconds=self.choice(_SECONDS)
        )

    def amount(self) -> float:
        return self.choice([self.choice(_AMOUNTS), self.randint(1, 90_000) / 100])

    def document(self, **fields) -> str | None:
        payload = {
            name: self.maybe(values)
            for name, values in fields.items()
            if self.random() < 0.9
        }
        return self.maybe([json.dumps(payload)] * 20 + _BROKEN_JSON)


def _make_versions(dice: _RandomDataGenerator, count: int, make_row) -> list[dict]:
    """Generate record versions that each update a few columns, heavily skewed to record 1."""
    rows = []
    for record_id in range(-1, count + 1):
        row = make_row(dice)
        timestamps = {
            dice.time() for _ in range(count if record_id == 1 else dice.randint(1, 4))
        }
        for updated_at in sorted(timestamps):
            row = row | dict(dice.sample(sorted(make_row(dice).items()), 3))
            rows.append(row | {"id": record_id, "updated_at": updated_at})
    return rows


def _make_user(dice: _RandomDataGenerator) -> dict:
    email = f"u{dice.pointer(USERS)}@example.test"
    return {
        "email": dice.maybe(
            [email] * 9 + [f" {email.upper()} ", "", " ", "\t", "a@b.cd"]
        ),
        "full_name": dice.maybe(_TEXTS),
        "role": dice.code("borrower", "lender", "admin"),
        "granted_roles": dice.maybe(
            [[], [None], ["ADMIN", None], ["lender", "borrower", "x"]]
        ),
        "phone": dice.maybe(
            [f"+1 (555) {dice.pointer(2 * USERS)}"] * 9 + ["", "call me"]
        ),
        "address": dice.maybe(_TEXTS),
        "region_code": dice.maybe([*_REGION_PARENTS, "NOWHERE"]),
        "credit_score": dice.maybe(_SCORES),
        "is_active": dice.maybe([True, True, False]),
        "kyc": dice.maybe(
            [
                {
                    "document_type": dice.maybe(["passport"]),
                    "document_number": dice.maybe(
                        [f"№ {dice.pointer(2 * USERS)} "] * 9 + [""]
                    ),
                    "status": dice.code("pending", "approved"),
                }
            ]
        ),
        "auto_lending": dice.maybe(
            [
                {
                    "enabled": dice.maybe([True, True, False]),
                    "max_per_loan": dice.maybe([dice.amount()]),
                    "max_total": dice.maybe([dice.amount(), 3000]),
                    "min_grade": dice.maybe(_GRADES),
                }
            ]
        ),
        "created_at": dice.maybe([dice.time()]),
    }


def _make_wallet(dice: _RandomDataGenerator) -> dict:
    return {
        "user_id": dice.pointer(USERS),
        "balance": dice.maybe([dice.amount(), 4000]),
        "hold_balance": dice.amount(),
        "currency": dice.maybe(_CURRENCIES),
        "account_number": dice.maybe([f"ac-{dice.pointer(WALLETS)}", " AC-1", " "]),
        "status": dice.code("active", "frozen"),
        "updated_at": dice.maybe([dice.time()]),
    }


def _make_application(dice: _RandomDataGenerator) -> dict:
    return {
        "applicant_id": dice.pointer(USERS // 2),
        "amount": dice.amount(),
        "currency_code": dice.choice(_CURRENCIES),
        "purpose": dice.maybe([*_TEXTS, "long " * 900]),
        "term_months": dice.choice(_TERMS),
        "interest_rate": dice.maybe(_RATES),
        "monthly_income": dice.maybe(_AMOUNTS),
        "existing_debt": dice.maybe(_AMOUNTS),
        "risk_band": dice.maybe(_GRADES),
        "status": dice.code("pending", "submitted", "under_review", "approved"),
        "reviewed_by": dice.maybe([dice.pointer(USERS)]),
        "created_at": dice.time(),
        "updated_at": dice.time(),
    }


def _make_offer(dice: _RandomDataGenerator) -> dict:
    return {
        "app_id": dice.choice([dice.pointer(APPLICATIONS), APPLICATIONS]),
        "lender_id": dice.pointer(USERS),
        "principal_amount": dice.amount(),
        "currency_code": dice.choice(_CURRENCIES),
        "interest_rate_apr": dice.choice([*_RATES, 7.355]),
        "term_months": dice.choice(_TERMS),
        "fees_flat": dice.maybe(_AMOUNTS),
        "fees_percent": dice.maybe([0, 0.005, 1.5, -1, 99.999]),
        "status": dice.code("pending", "pending", "accepted") or "expired",
    }


def _make_loan(dice: _RandomDataGenerator) -> dict:
    return {
        "application_id": dice.maybe([dice.pointer(APPLICATIONS // 2)]),
        "offer_id": dice.maybe([dice.pointer(OFFERS)]),
        "borrower_id": dice.maybe([dice.pointer(USERS // 2)] * 9 + [USERS + 1]),
        "lender_id": dice.maybe([dice.pointer(USERS)]),
        "product_code": dice.maybe(_PRODUCTS),
        "currency_code": dice.maybe(_CURRENCIES),
        "principal_amount": dice.maybe([dice.amount()] * 9 + ["9999999999999.99"]),
        "interest_rate": dice.maybe(_RATES),
        "term_months": dice.maybe([*_TERMS, 2**31 - 1]),
        "outstanding_balance": dice.maybe([dice.amount()] * 9 + ["-9999999999999.99"]),
        "status": dice.code(
            "active", "active", "active", "paid_off", "defaulted", "pending"
        ),
        "disbursed_at": dice.maybe([dice.time()]),
        "created_at": dice.maybe([dice.time(), dice.time(), None]),
    }


def _make_instalment(dice: _RandomDataGenerator) -> dict:
    return {
        "loan_id": dice.pointer(LOANS),
        "installment_number": dice.choice([1, 2, dice.randint(-1, 400)]),
        "due_date": dice.choice(_DAYS),
        "principal_amount": dice.amount(),
        "interest_amount": dice.choice([0, -1, 12.5, dice.amount()]),
        "total_amount": dice.amount(),
        "paid_amount": dice.maybe(_AMOUNTS),
        "paid_at": dice.maybe([dice.time()]),
        "status": dice.code("pending", "paid", "paid", "partial", "overdue", "waived"),
        "created_at": dice.time(),
    }


def _make_payment(dice: _RandomDataGenerator) -> dict:
    return {
        "loan_id": dice.choice([None, dice.pointer(LOANS), dice.pointer(LOANS)]),
        "from_account_id": dice.pointer(WALLETS),
        "to_account_id": dice.pointer(WALLETS),
        "amount": dice.choice([dice.amount()] * 60 + ["9999999999999.99"]),
        "currency_code": dice.choice(_CURRENCIES),
        "status": dice.code("posted", "pending"),
        "created_at": dice.time(),
    }


def _make_ledger_entry(dice: _RandomDataGenerator, payments: list[dict]) -> dict:
    payment = dice.choice([payments[0], dice.choice(payments), dice.choice(payments)])
    return {
        "wallet_id": dice.choice(
            [payment["from_account_id"]] * 3 + [dice.pointer(WALLETS)]
        ),
        "loan_id": payment["loan_id"],
        "pay_id": dice.maybe([payment["pay_id"]]),
        "transaction_type": dice.code("deposit", "loan_repayment", "withdrawal")
        or "fee",
        "amount": dice.choice([dice.amount(), -float(payment["amount"])]),
        "balance_before": dice.maybe(_AMOUNTS[:4]),
        "balance_after": dice.maybe(_AMOUNTS[:4]),
        "description": dice.maybe(_TEXTS),
        "reference_number": dice.maybe([f"é{dice.pointer(900)}", "É1 ", ""]),
        "created_at": payment["created_at"] + timedelta(seconds=dice.choice(_SECONDS)),
    }


def _make_audit_entry(dice: _RandomDataGenerator) -> dict:
    request_actions = [
        f"{verb}_requested" for verb in ("approve", "reject", "accept", "delete")
    ]
    other_actions = [
        "application_submitted",
        "login_failed",
        "update",
        "rating_submitted",
    ]
    balances = [1.005, -2.675, "12.5", 7, 1e13, "many", True, [1]]

    def make_values_json() -> str | None:
        return dice.document(
            balance=balances,
            outstanding_balance=balances,
            rating=[1, 3, 5, "4", 0, 6, 4.0, True],
            comment=[*_TEXTS, "😀" * 1000, "x" * 1001],
        )

    return {
        "user_id": dice.maybe([dice.pointer(USERS)]),
        "action": dice.code(*request_actions, *other_actions) or "login",
        "table_name": dice.maybe(["loan", "wallet_account", "Loan", "none"]),
        "record_id": dice.maybe([dice.pointer(OFFERS)]),
        "old_values": make_values_json(),
        "new_values": make_values_json(),
        "ip_address": dice.maybe([f"192.0.2.{dice.pointer(250)}"] * 9 + [""]),
        "created_at": dice.time(["2025-03-09", "2026-01-16", "2026-02-14"]),
    }


def _make_ops_event(dice: _RandomDataGenerator) -> dict:
    return {
        "ts": dice.time(["2025-03-09", "2026-02-13", "2026-02-14", "2026-02-15"]),
        "kind": dice.choice(["cache", "cache", "step", "log", "other"]),
        "operation": dice.maybe(["read", "Read", "general", "é", "😀", "～"]),
        "outcome": dice.code(*_OUTCOMES),
        "latency_ms": dice.maybe([dice.amount()]),
        "keys_invalidated": dice.maybe([0, 3, 2**31 - 1]),
        "run_id": dice.maybe([dice.pointer(60)]),
        "step_type": dice.code("extract", "transform", "load"),
        "rows_processed": dice.maybe([0, 1, 7, -7, 10**12]),
        "rows_rejected": dice.maybe([0, 1, 7]),
        "duration_seconds": dice.maybe(_AMOUNTS),
        "line": dice.document(
            timestamp=[
                "2025-03-09T02:30:00.123456Z",
                "2025-03-09T02:30:00+05:30",
                "soon",
            ],
            level=["info", "WARNING", "debug", "Critical"],
            correlation_id=_TEXTS,
            logger=[
                "etl.run_7",
                "etl.run_007",
                "etl.run_7\n",
                "etl.run_" + "9" * 20,
                "etl",
            ],
            message=[
                "[NULL_VALUE] a",
                "[NULL_VALUE] b",
                "[FK]",
                "[fk] c",
                " [FK]",
                "[]",
            ],
            Step=["wrong case"],
            metrics=[{"rows_processed": 5}, {"rows_processed": 1.5}, {}, 3],
        ),
    }


def _make_ref_entries(dice: _RandomDataGenerator) -> list[dict]:
    tiers = [
        ("A", 750, 850),
        ("WIDE", 600, 800),
        ("D", 300, 549),
        ("NONE", 0, 0),
        ("X", 1, None),
    ]
    rows = [
        {"ref_type": "currency", "code": code}
        for code in ("USD", "EUR", "PEN", "UNKNOWN")
    ]
    rows += [{"ref_type": "Product", "code": "P3"}]
    rows += [
        {
            "ref_type": "product",
            "code": code,
            "category": category,
            "max_term_months": months,
        }
        for code, category, months in [
            ("P1", "farm", 6),
            ("P2", None, None),
            ("UNKNOWN", "x", 25),
        ]
    ]
    rows += [
        {"ref_type": "region", "code": code, "parent_code": parent}
        for code, parent in _REGION_PARENTS.items()
    ]
    rows += [
        {
            "ref_type": "tier",
            "code": code,
            "min_score": min_score,
            "max_score": max_score,
        }
        | {
            "risk_weight": dice.maybe([0.3335, 1.5]),
            "default_probability": dice.maybe([0.0005]),
        }
        for code, min_score, max_score in tiers
    ]
    return [
        row
        | {
            "ref_id": n,
            "name": f"Entry {n}",
            "is_active": dice.maybe([True, True, False]),
        }
        for n, row in enumerate(rows)
    ]


def _make_rates(dice: _RandomDataGenerator) -> list[dict]:
    quotes = [("fx", code, "USD") for code in ("EUR", "CHF", "USD")] + [
        ("fx", "PEN", "EUR")
    ]
    quotes += [("spread", "GOOD", "farm"), ("spread", "POOR", "personal")]
    quotes += [("benchmark", "PRIME", "1")]
    rows = [
        {"series": series, "code": code, "qualifier": qualifier, "rate_date": day}
        | {
            "rate": dice.choice(
                [0, -2, "0.000001", 0.8, 1.234567, 3, "999999999.999999"]
            )
        }
        for series, code, qualifier in quotes
        for day in dice.sample(_DAYS[3:], 16)
    ]
    return [row | {"rate_id": n} for n, row in enumerate(rows)]


def _make_gateway_entry(dice: _RandomDataGenerator) -> dict:
    return {
        "wallet_id": dice.pointer(WALLETS),
        "amount": dice.choice(_AMOUNTS) * dice.choice([1, -1]),
        "counterparty": dice.maybe(_TEXTS),
        "created_at": dice.time(),
    }


def _make_fraud_case(dice: _RandomDataGenerator) -> dict:
    return {
        "wallet_id": dice.pointer(WALLETS),
        "status": dice.code("confirmed", "false_positive"),
    }


def write_fuzzed_extracts(output_dir: Path, seed: int) -> str:
    """Generate all source tables and write them to `output_dir`."""
    dice = _RandomDataGenerator(seed)

    def make_rows_with_ids(id_column: str, count: int, make_row) -> list[dict]:
        return [make_row(dice) | {id_column: n} for n in range(1, count + 1)]

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + dice.choices(rows, k=len(rows) // 8) + [dice.choice(rows)] * 40
        return dice.sample(rows, len(rows))

    payments = make_rows_with_ids("pay_id", 900, _make_payment)
    wallets = make_rows_with_ids("id", WALLETS, _make_wallet)
    wallets[0] |= {"user_id": 1, "balance": 4000}
    return write_extracts(
        output_dir,
        app_user=duplicate_and_shuffle(_make_versions(dice, USERS, _make_user)),
        wallet_account=wallets,
        loan_application=make_rows_with_ids("id", APPLICATIONS, _make_application),
        loan_offer=make_rows_with_ids("offer_id", OFFERS, _make_offer),
        loan=duplicate_and_shuffle(_make_versions(dice, LOANS, _make_loan)),
        repayment_schedule=make_rows_with_ids("id", 600, _make_instalment),
        payment=duplicate_and_shuffle(payments),
        transaction_ledger=duplicate_and_shuffle(
            make_rows_with_ids(
                "id", 900, lambda dice: _make_ledger_entry(dice, payments)
            )
        ),
        audit_log=duplicate_and_shuffle(
            make_rows_with_ids("id", 900, _make_audit_entry)
        ),
        ops_event=duplicate_and_shuffle(
            make_rows_with_ids("event_id", 900, _make_ops_event)
        ),
        ref_entry=_make_ref_entries(dice),
        market_rate=_make_rates(dice),
        gateway_entry=duplicate_and_shuffle(
            make_rows_with_ids("id", 300, _make_gateway_entry)
        ),
        fraud_case=make_rows_with_ids("case_id", 20, _make_fraud_case),
    )
