from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake.functions import money, parsing, ratios, text, times
from paylake.functions.draws import KeyedRandom
from tests.compare import collect_by_key, collect_tuples
from tests.rows import create_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
whole_cents = st.integers(1, 10**12).map(lambda cents: cents / 100)


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df, function(F.col("value")))]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.normalize_code, {" é b ": "É B", "a\t": "A\t", "  ": "", None: None}),
        (text.normalize_name, {"\ta \n\x0b b\xa0c ": "A B\xa0C"}),
        (
            text.normalize_currency,
            {"USD": "USD", "U.S.D": "USD", "usd": "", "Usd": "U"},
        ),
        (
            text.normalize_token,
            {"APPLE - PAY": "APPLE_PAY", " PAYPAL": "_PAYPAL", "paypal": "_"},
        ),
        (text.fill_blank, {"": "NONE", None: "NONE", "x": "x"}),
        (
            text.country_name,
            {"GB": "United Kingdom", "UK": "United Kingdom", "NZ": "NZ", "": ""},
        ),
        (parsing.try_flag, {"On": True, "0": False, "maybe": None, "y\n": None}),
        (
            parsing.try_integer,
            {"-7": -7, str(2**63 - 1): 2**63 - 1, str(2**63): None, " 7": None},
        ),
        (
            parsing.try_amount,
            {"-1.50": -1.5, "1e3": None, "1.": None, "NaN": None, "1d": None},
        ),
        (
            parsing.try_rounded_number,
            {
                "17.5": 18,
                "-17.5": -18,
                "17." + "4" + "9" * 60: 17,
                "+41": 41,
                "1" * 19: None,
            },
        ),
        (
            parsing.try_date,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2023": None},
        ),
        (
            parsing.try_timestamp,
            {
                "2024-10-06 02:30:00.5": datetime(2024, 10, 6, 2, 30, 0, 500_000),
                "2024-10-06 24:00:00": None,
                "2024-10-06 23:59:60": None,
                "2024-10-06T02:30:00": None,
                "2024-10-06 02:30:00.1234567": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_long_ids_are_not_truncated(spark):
    ids = evaluate(
        spark, lambda number: text.format_id("MER", number, 3), [7, 12345], "bigint"
    )
    assert ids == ["MER-007", "MER-12345"]


@few_examples
@given(
    amounts=st.lists(st.floats(1e-4, 1e15) | whole_cents, min_size=100, max_size=100),
    rate=st.decimals("0.000001", "999999", places=6),
)
@example(
    amounts=[0.1, 0.3, 0.29999999999999993, 99999.99999999999, 1e5],
    rate=Decimal("1.65"),
)
@example(amounts=[cents / 100 for cents in range(-50, 20_000)], rate=Decimal("1.53"))
@example(amounts=[1.005, 0.004999999999999999, 5e-324], rate=Decimal(1))
def test_convert_currency_matches_decimal_product_rounded_half_up(spark, amounts, rate):
    with localcontext() as context:
        context.prec = 60
        expected = [
            (Decimal(repr(x)) * rate).quantize(Decimal(".01"), ROUND_HALF_UP)
            for x in amounts
        ]
    converted = evaluate(
        spark, lambda x: money.convert_currency(x, F.lit(rate)), amounts, "double"
    )
    assert converted == list(map(float, expected))


def test_convert_currency_handles_decimal_overflow(spark):
    assert evaluate(
        spark, lambda x: money.convert_currency(x, F.lit(2)), [1e300], "double"
    ) == [2e300]


@few_examples
@given(
    numbers=st.lists(
        st.tuples(st.integers(1, 10**15 - 1), st.integers(21, 290)), min_size=50
    ),
    rate=st.sampled_from(["1.53", "1.65", "1.90", "0.013", "1.12"]).map(Decimal),
)
@example(numbers=[(2, 23), (1, 21), (15, 307)], rate=Decimal("1.90"))
def test_convert_currency_matches_decimal_product_for_large_amounts(
    spark, numbers, rate
):
    amounts = [
        Decimal(significand).scaleb(exponent) for significand, exponent in numbers
    ]
    doubles = list(map(float, amounts))
    converted = evaluate(
        spark, lambda x: money.convert_currency(x, F.lit(rate)), doubles, "double"
    )
    assert converted == [float(amount * rate) for amount in amounts]


def test_totals_are_exact_to_the_cent(spark):
    amounts_df = spark.range(1_000_003).select(F.lit(0.1).alias("amount"))
    assert collect_tuples(
        amounts_df, money.from_cents(F.sum(money.to_cents("amount")))
    ) == [(100_000.3,)]


@few_examples
@given(st.lists(st.tuples(st.integers(0, 10**11), st.integers(0, 10**11)), min_size=50))
@example([(1, 32), (1, 0), (29, 20_000), (10**11 // 32 - 1, 10**11)])
def test_percent_rounds_exact_quotient_half_up(spark, pairs):
    expected = [
        (
            (
                floor(Fraction(10_000 * part, whole) + Fraction(1, 2)) / 100
                if whole
                else None
            ),
        )
        for part, whole in pairs
    ]
    df = create_df(spark, "part bigint, whole bigint", pairs)
    assert collect_tuples(df, ratios.percent("part", "whole")) == expected


def test_percent_keeps_two_decimals_for_large_values(spark):
    cents = [(987_000_044_215.0, 2_615_262_438_301.0), (987e9, 987_000_000_017.0)]
    df = create_df(spark, "part double, whole double", cents)
    assert collect_tuples(df, ratios.percent("part", "whole")) == [(37.74,), (100.0,)]


def test_floor_time_ignores_session_time_zone(spark):
    cases = {
        datetime(2024, 10, 6, 2, 30): datetime(2024, 10, 6, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
        None: None,
    }
    hour = timedelta(hours=1)
    floored = evaluate(
        spark, lambda ts: times.floor_time(ts, hour), cases, "timestamp_ntz"
    )
    assert floored == list(cases.values())


def test_lookback_bounds_are_inclusive(spark):
    as_of = date(2025, 6, 30)
    days = [as_of - timedelta(days_ago) for days_ago in (31, 30, 0, -1)]
    in_window = evaluate(
        spark, lambda day: times.in_lookback(day, as_of, 30), days, "date"
    )
    assert in_window == [False, True, True, False]


def test_random_integers_are_uniform_independent_and_include_both_bounds(spark):
    rng = KeyedRandom("id")
    pair = (rng.integer("first", 1, 3) * 10 + rng.integer("second", 1, 3)).alias("pair")
    counts = collect_by_key(spark.range(90_000).groupBy(pair).count(), "pair", "count")
    assert set(counts) == {11, 12, 13, 21, 22, 23, 31, 32, 33}
    assert all(count == pytest.approx(10_000, abs=500) for count in counts.values())
