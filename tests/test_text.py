"""Scalar text functions on hand-traced cases."""

from decimal import Decimal

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import text

NBSP = "\u00a0"


def one(spark, fn, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [("Ёĸ", "ек"), ("  ДАТА ", "дата"), (NBSP + "Сумма" + NBSP, "сумма"),
                                            (None, "")])
def test_normalize_tokens(spark, value, expected):
    assert one(spark, text.normalize_tokens, value) == expected


def test_normalize_is_idempotent(spark):
    once = one(spark, text.normalize_tokens, " ЁлКа ĸ ")
    assert one(spark, text.normalize_tokens, once) == once


@pytest.mark.parametrize(
    "value,expected",
    [("Кофе- хаус", "Кофе-хаус"), ("a - b", "a -b"), ("a" + NBSP + " b , c", "a b, c"), ("1" + NBSP + "200,50", "1 200,50")],
)
def test_clean_text(spark, value, expected):
    assert one(spark, text.clean_text, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("1 200,50 ₽", Decimal("1200.50")),
        ("-300 ₽", Decimal("300.00")),
        ("100 ₽ 250 ₽", Decimal("100.00")),
        ("₽ 75", Decimal("75.00")),
        ("1.234,56 ₽ 7 ₽", Decimal("7.00")),
        ("1,234", Decimal("1.23")),
        ("100 руб.", Decimal("100.00")),
        ("1.234,56 ₽", None),
        ("1,50 руб.", None),
        (".", None),
        ("", None),
        ("1" + NBSP + "5 ₽", None),
        ("9" * 40, None),
    ],
)
def test_parse_amounts(spark, value, expected):
    assert one(spark, text.parse_amounts, value) == expected


@pytest.mark.parametrize(
    "value,is_date,expected",
    [
        ("29.02.2024", True, dt.date(2024, 2, 29)),
        ("31.02.2024", True, None),
        ("01.02.2024 12:30", False, None),
        (" 01.02.2024", False, None),
        ("01.01.0000", True, None),
    ],
)
def test_parse_dates(spark, value, is_date, expected):
    assert one(spark, text.is_date, value) is is_date
    assert one(spark, text.parse_dates, value) == expected


@pytest.mark.parametrize("value,expected", [("a, b", "a"), ("a,b", "a,b"), ("", ""), (None, None)])
def test_primary_category(spark, value, expected):
    assert one(spark, text.primary_category, value) == expected


def test_trailing_newline_is_neither_date_nor_amount(spark):
    row = spark.createDataFrame([("01.01.2024\n", "12\n")], "d string, a string").select(
        text.parse_dates("d").alias("d"), text.parse_amounts("a").alias("a")).first()
    assert row["a"] is None
    assert row["d"] is None
