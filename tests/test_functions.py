from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanloom.functions import credit, dates, documents, money, text
from loanloom.session import create_local_df


@pytest.fixture
def check(spark):
    """Assert that an expression over `x` maps each key of `cases` to its value."""

    def assert_cases(data_type, expression, cases):
        df = create_local_df(spark, [(value,) for value in cases], f"x {data_type}")
        assert dict(df.select("x", expression).collect()) == cases

    return assert_cases


def test_ratio_avoids_double_rounding(spark):
    just_under_half = Decimal("499999999999.99"), Decimal("100000000000000")
    rows = [
        just_under_half,
        *[(Decimal(a), Decimal(b)) for a, b in [(1, 8), (-1, 8), (1, 0)]],
    ]
    operands_df = create_local_df(spark, rows, "a decimal(25,2), b decimal(25,2)")
    actual = [
        row[0] for row in operands_df.select(money.ratio("a", "b", 25, 2)).collect()
    ]
    assert actual == [Decimal("0.00"), Decimal("0.13"), Decimal("-0.13"), None]


def test_simple_interest_rounds_half_up(check):
    interest = money.simple_interest("x", F.lit(Decimal("8.50")), F.lit(12))
    check(
        "decimal(15,2)",
        interest,
        {Decimal(5000): Decimal(425), Decimal(1): Decimal("0.09")},
    )


def test_level_payment_with_and_without_interest(check):
    payment = F.round(money.level_payment(F.lit(1200), "x", F.lit(12)), 4)
    check("int", payment, {0: 100.0, 12: 106.6185, None: None})


def test_credit_score_bands(check):
    tiers = {
        750: "Excellent",
        749: "Good",
        650: "Good",
        550: "Fair",
        549: "Poor",
        None: "NO_SCORE",
    }
    check("int", credit.credit_tier("x"), tiers)
    check("int", credit.credit_rating("x"), tiers | {None: "Poor"})
    check("int", credit.quoted_rate("x"), {780: 5, 720: 8, 600: 12, 500: 15, None: 15})


def test_term_category_and_grade_rank(check):
    terms = {
        -1: "short",
        6: "short",
        7: "medium",
        24: "medium",
        25: "long",
        None: "unknown",
    }
    check("int", credit.term_category("x"), terms)
    check(
        "string",
        credit.grade_rank("x"),
        {"A": 1, "E": 5, "a": None, "AB": None, None: None},
    )


def test_date_key_falls_back_to_epoch(check):
    cases = {"2025-03-09T02:30:00Z": 20250309, "soon": 19700101, None: 19700101}
    check("string", dates.date_key("x"), cases)


def test_weeks_start_on_sunday(check):
    cases = {
        date(2024, 1, 6): 0,
        date(2024, 1, 7): 1,
        date(2024, 12, 31): 52,
        date(2023, 1, 1): 1,
    }
    check("date", dates.sunday_week_number("x"), cases)


def test_month_ends_exclude_current_month():
    assert dates.month_ends_before(date(2024, 3, 31), 2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_contact_validation_and_text_truncation(check):
    emails = {
        "a@bc.de": True,
        "a@b.cd": False,
        "a\n@b c.de": True,
        "@bc.de": False,
        None: None,
    }
    check("string", text.is_storable_email("x"), emails)
    check(
        "string",
        text.is_form_email("x"),
        emails | {"a@b.cd": True, "a\n@b c.de": False},
    )
    phones = {
        "+1 (555) 010-00": True,
        "+": False,
        "12x\n": False,
        "١٢": False,
        None: None,
    }
    check("string", text.is_phone("x"), phones)
    check("string", text.abbreviate("x", 3), {"abc": "abc", "abcd": "abc...", None: ""})


def test_parse_object_requires_single_complete_json_object(spark, check):
    # The malformed JSON strings are synthetic test inputs.
    valid = ['{"a": 1}', " {}\n", '{"a": {"b": [1, "}"]}}', '{"a": 1, "a": 2}']
    trailing_data = ['{"a": 1} x', '{"a": 1}{}', '{"a": 1},2', '{"a": 1}]']
    invalid = ['{"a": 1', "{'a': 1}", '{"a": NaN}', '[{"a": 1}]', "null", "7", "", None]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(trailing_data + invalid, False)
    check("string", documents.parse_object(spark, "x").isNotNull(), cases)


@pytest.fixture
def with_member(spark):
    return documents.parse_object(spark, F.concat(F.lit('{"m": '), "x", F.lit("}")))


def test_extracts_integer_fields(check, with_member):
    rejected = dict.fromkeys(["5.0", "5e0", "true", "null", '"5 "', "[5]", "9" * 20])
    cases = {"5": 5, '"5"': 5, "-7": -7} | rejected
    check("string", documents.integer_member(with_member, "$.m"), cases)


def test_extracts_decimal_fields(check, with_member):
    rejected = dict.fromkeys(
        ["9999999999999.995", "1e400", '"1,000"', '"NaN"', "true", "{}"]
    )
    rejected['"1e999999999"'] = None
    cases = {
        "1.005": Decimal("1.01"),
        '"-2.5"': Decimal("-2.5"),
        "1e2": Decimal(100),
    } | rejected
    cases |= {'"1e-999999999"': Decimal(0), '"5e00001"': Decimal(50)}
    check("string", documents.decimal_member(with_member, "$.m", money.MONEY), cases)


def test_timestamp_fields_are_utc_regardless_of_session_time_zone(
    check, configure, with_member
):
    configure("spark.sql.session.timeZone", "America/New_York")
    expected = datetime(2025, 3, 9, 2, 30)
    equivalent_inputs = [
        '"2025-03-09T02:30:00.000Z"',
        '"2025-03-09T04:30+02:00"',
        '"2025-03-09T02:30:00"',
    ]
    cases = dict.fromkeys(equivalent_inputs, expected) | dict.fromkeys(
        ['"2025-13-01T00:00:00Z"', '"now"', "2025"]
    )
    check("string", documents.utc_member(with_member, "$.m"), cases)
