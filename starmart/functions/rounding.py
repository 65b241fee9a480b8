"""Quotients rounded from their exact value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``; NULL where the denominator is 0.

    Both are numbers without a fraction.  Dividing decimals would round to six or more
    places first and then again, which can tip a value over a half; this divides whole
    numbers once.
    """
    whole = "decimal(38,0)"
    top, bottom = F.abs(numerator.cast(whole)) * F.lit(10 ** places).cast("decimal(6,0)"), F.abs(denominator.cast(whole))
    halves = F.call_function("div", top * F.lit(2) + bottom, F.nullif(bottom * F.lit(2), F.lit(0)))
    signed = F.when((numerator < 0) != (denominator < 0), -halves).otherwise(halves)
    return (signed.cast("decimal(20,0)") * F.lit(f"{10 ** -places:.{places}f}").cast(f"decimal({places + 1},{places})"))


def cents(amount: Column) -> Column:
    """An amount with two decimal places as a whole number of hundredths."""
    return (amount * F.lit(100)).cast("decimal(38,0)")
