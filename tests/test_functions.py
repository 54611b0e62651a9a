import random
from fractions import Fraction

import pytest

from tallyhouse.functions import exact, instruments, jalali, text
from tallyhouse.functions.documents import parse_json_document
from tallyhouse.functions.tax_id import check_digit
from tests.by_hand.basics import jalali_days
from tests.support import tuples


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values):
        return [
            row[0]
            for row in spark.createDataFrame([(v,) for v in values], "x string")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_jalali_conversion_round_trips_over_150_years(spark):
    expected = [
        (day, y * 10_000 + m * 100 + d, f"{y}-{m:02}-{d:02}", day)
        for (y, m, d), day in jalali_days().items()
    ]
    dates_df = spark.createDataFrame(
        [(row[0], row[2]) for row in expected], "day date, text string"
    )
    converted_df = dates_df.select(
        "day",
        jalali.to_number("day"),
        jalali.to_text("day", "-"),
        jalali.parse("text", "-"),
    )
    assert tuples(converted_df) == expected


def test_invalid_jalali_dates_parse_to_null(evaluate):
    invalid_dates = [
        "14021230",
        "14020731",
        "14021301",
        "14020100",
        "00000101",
        "99990101",
    ]
    invalid_dates += ["1402011", "14020101\n", "abcdefgh", "", None]
    assert evaluate(jalali.parse("x"), invalid_dates) == [None] * len(invalid_dates)


def test_ratios_round_and_truncate_exactly(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randint(-3000, 3000), rng.choice([-800, -3, 7, 8, 200, 400, 1000]))
        for _ in range(2000)
    ]
    pairs += [(10**17 * 5 + offset, 4 * 10**18) for offset in (-1, 0, 1)]
    ratios_df = spark.createDataFrame([*pairs, (1, 0)], "n bigint, d bigint").select(
        "n", "d", exact.rounded_ratio("n", "d", 2), exact.truncated_ratio("n", "d", 2)
    )
    expected = [
        (n, d, float(round(Fraction(n, d), 2)), int(Fraction(n * 100, d)) / 100)
        for n, d in pairs
    ]
    assert tuples(ratios_df) == tuples([*expected, (1, 0, None, None)])


CASES = {
    "integers": (
        text.parse_integer,
        {"-007": -7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys([str(2**63), "+1", " 1", "1\n", "1.0", "۱", ""]),
    ),
    "percentages": (
        text.parse_percent,
        {"23/5%": 23.5, "-1.25": -1.25, "0": 0.0}
        | dict.fromkeys(["-", "NaN", "1e3", "1/2/3"]),
    ),
    "padding": (
        text.padded_id,
        {"123": "0000000123", "12345678901": "12345678901", None: None},
    ),
    "base symbols": (text.base_symbol, {"كي‌ى ۱2": "کیی"}),
    "tidying": (text.tidy, {"  a   b‌c ": "a b‌c"}),
    "phones": (
        text.mask_phone,
        {"0001234": "000xxxxx234", "000123": "xxxxx", None: None},
    ),
    "check digits": (
        check_digit,
        {"236": "3", "12345": "1", "142857": "0", "123456789012": "0"},
    ),
    "holdings": (
        instruments.holding_class,
        {
            "فولاد1": "stock",
            "اخزا1": "stock",
            "اخزا۰۱1": "government",
            "صکو021": "corporate",
        },
    ),
    "fund types": (
        instruments.fund_type,
        {
            "بخشی طلا-د": "equity",
            "طلا-د": "fixed_income",
            "طلا-د ": "commodity",
            "x": "not_fund",
        },
    ),
    "documents": (
        lambda x: parse_json_document(x, "struct<a: bigint, b: array<int>>")["a"],
        {'{"a": 1, "b": "x"}': 1}
        | dict.fromkeys(
            ['{"a": 1', '{"a": 1} x', '{"a": 1},', "{'a': 1}", "[1]", "", None]
        ),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_functions(evaluate, name):
    function, expected = CASES[name]
    assert evaluate(function("x"), expected) == list(expected.values())


def test_fill_template_rejects_unknown_fields(spark):
    with pytest.raises(ValueError, match="other"):
        text.fill_template("{other}", name="x")
