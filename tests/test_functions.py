"""Tests for the column expression helpers."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from crosstide.functions.categories import category_code, category_label
from crosstide.functions.numbers import all_finite, finite_or_null, floor_div
from crosstide.functions.text import (
    format_dollars,
    sanitize_columns,
    sanitize_name,
    sanitize_name_expr,
    whole_dollars,
)
from crosstide.functions.times import (
    as_date,
    as_timestamp,
    format_date,
    from_epoch_ms,
    to_epoch_ms,
)
from tests.builders import INF, NAN, table
from tests.compare import collect_sorted_rows


def evaluate_expression(spark, expression, values, data_type):
    df = table(spark, list(enumerate(values)), f"n int, value {data_type}")
    return [
        result for _, result in sorted(collect_sorted_rows(df.select("n", expression)))
    ]


def test_finite_checks_reject_null_nan_infinite_and_non_numeric_values(spark):
    values = [1.5, 0.0, None, NAN, INF, -INF]
    assert evaluate_expression(spark, finite_or_null("value"), values, "double") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, all_finite(["n", "value"]), values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_expression(
        spark, finite_or_null("value"), ["2", "two"], "string"
    ) == [2.0, None]


def test_floor_div_rounds_toward_negative_infinity(spark):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 1]
    assert evaluate_expression(
        spark, floor_div(col("value"), 1000), values, "bigint"
    ) == [value // 1000 for value in values]


def test_datetime_conversions_use_utc_regardless_of_session_time_zone(spark):
    timestamps_ms = [1704067200000, 1704067199999, -1]
    assert evaluate_expression(
        spark, as_date(from_epoch_ms(col("value"))), timestamps_ms, "bigint"
    ) == [
        date(2024, 1, 1),
        date(2023, 12, 31),
        date(1969, 12, 31),
    ]
    assert evaluate_expression(
        spark, as_timestamp(col("value")), [date(2024, 3, 5)], "date"
    ) == [datetime(2024, 3, 5)]
    assert evaluate_expression(
        spark, format_date("value"), [date(2024, 3, 5)], "date"
    ) == ["2024-03-05"]


def test_to_epoch_ms_parses_only_valid_iso_timestamps_with_offset(spark):
    cases = {
        "2024-01-01T00:00:00Z": 1704067200000,
        "2024-01-01T05:30:00.123999+05:30": 1704067200123,
        "1969-12-31T23:59:59.9999Z": -1,
        "2024-01-01T00:00:00": None,
        "2024-01-01": None,
        " 2024-01-01T00:00:00Z": None,
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T23:59:60Z": None,
    }
    assert evaluate_expression(
        spark, to_epoch_ms(col("value")), cases, "string"
    ) == list(cases.values())


def test_category_codes_and_labels_round_trip(spark):
    labels = [
        "BULLISH CROSS (20/50)",
        "BEARISH CROSS (20/50)",
        "GOLDEN CROSS (50/200)",
        "DEATH CROSS (50/200)",
    ]
    assert evaluate_expression(
        spark, category_code(col("value")), [*labels, "other"], "string"
    ) == [1, 2, 3, 4, None]
    assert evaluate_expression(
        spark, category_label(col("value")), [1, 2, 3, 4, 5], "int"
    ) == [*labels, None]


def test_dollar_formatting_matches_python(spark):
    rng = random.Random(3)
    prices = [
        43210.99,
        1234.125,
        0.5,
        -0.5,
        0.005,
        0.015,
        0.0005,
        -0.001,
        999.995,
        -1234.5,
        1e15 + 0.125,
        1e22,
    ]
    prices += [rng.randrange(10 ** rng.randrange(1, 12)) / 1000 for _ in range(3000)]
    assert evaluate_expression(
        spark, format_dollars(col("value")), prices, "double"
    ) == [f"${price:,.2f}" for price in prices]
    assert evaluate_expression(
        spark, whole_dollars(col("value")), prices, "double"
    ) == [f"${int(price):,}" for price in prices]


def test_name_sanitization_matches_between_python_and_spark(spark):
    cases = {
        "BULLISH CROSS (20/50)": "BULLISH_CROSS_20_50",
        "_a - b_": "A_B",
        "a_(_)_b": "A_B",
        "(-)": "",
        "straße é.i": "STRASSE_É.I",
        "a_\r": "A_\r",
    }
    assert [sanitize_name(name) for name in cases] == list(cases.values())
    raw_and_sanitized = [*cases, *cases.values()]
    assert evaluate_expression(
        spark, sanitize_name_expr(col("value")), raw_and_sanitized, "string"
    ) == 2 * list(cases.values())


def test_sanitize_columns_rejects_duplicate_and_empty_names(spark):
    df = spark.range(1).select("id", "id")
    assert sanitize_columns(df.toDF("Volume (USD)", "close")).columns == [
        "VOLUME_USD",
        "CLOSE",
    ]
    for names in (["Volume (USD)", "volume-usd"], ["close", "(-)"]):
        with pytest.raises(ValueError, match="empty or a shared name"):
            sanitize_columns(df.toDF(*names))
