"""Lenient typing of feed text: numbers, decimals and M/d/yyyy dates."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.casting import to_decimal, to_int
from starmart.functions.dates import parse_mdy
from starmart.functions.keys import content_key


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integers(spark):
    values = ["12", " 7", "12.0", "12.7", "-3.9", "two", "1e2", "N/A", "3000000000", "", None, "+4", ".",
              "-.5", "\t8.\n", "-"]
    assert _apply(spark, values, to_int) == [12, 7, 12, 12, -3, None, None, None, None, None, None, 4, None,
                                          0, 8, None]


def test_decimals(spark):
    values = ["12.50", "$12.50", "12,50", "NaN", "1e2", "1.005", " 3 ", "10.0", "99999999999"]
    got = _apply(spark, values, lambda c: to_decimal(c, 10, 2))
    assert got == [Decimal("12.50"), None, None, None, Decimal("100.00"), Decimal("1.01"), Decimal("3.00"),
                   Decimal("10.00"), None]
    assert _apply(spark, ["10.0", "4.5"], lambda c: to_decimal(c, 3, 2)) == [None, Decimal("4.50")]


def test_dates(spark):
    values = ["1/2/2024", "01/02/2024", " 1/2/2024", "1/2/2024 10:00", "2/30/2024", "13/1/2024",
              "2024-01-02", "1/2/24", None]
    got = _apply(spark, values, parse_mdy)
    d = datetime.date
    assert got == [d(2024, 1, 2), d(2024, 1, 2), d(2024, 1, 2), d(2024, 1, 2), None, None, None,
                   d(24, 1, 2), None]


def test_text_after_a_date_and_short_years(spark):
    values = ["1/2/2024\n2025-01-01", "1/2/2024/5", "1/2/20245", "1/2/202", "12/31/99", "2/29/2023", "1/0/2024", "x1/2/2024"]
    d = datetime.date
    assert _apply(spark, values, parse_mdy) == [d(2024, 1, 2), d(2024, 1, 2), None, None, d(99, 12, 31), None, None, None]


def test_content_key_encoding(spark):
    df = spark.createDataFrame([(" a ", None, Decimal("5.00"))], "x string, y string, z decimal(10,2)")
    got = df.select(content_key(["x", "y", "z"])).first()[0]
    expected = df.select(F.sha2(F.lit("a||<NULL>||5.00"), 256)).first()[0]
    assert got == expected
    # The encoding cannot tell a pipe inside a value from the separator.
    ambiguous = spark.createDataFrame([("a||b", "c"), ("a", "b||c")], "x string, y string")
    keys = [r[0] for r in ambiguous.select(content_key(["x", "y"])).collect()]
    assert keys[0] == keys[1]
