"""Lenient conversion of feed text to numbers: bad values become NULL, never errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, then an optional fraction that integer typing drops; outer white space is allowed.
_INTEGER_TEXT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# A fraction without whole digits, which integer typing takes as 0.
_FRACTION_TEXT = r"^\s*[+-]?\.\d+\s*$"
# Plain or exponent notation accepted for decimals; outer white space is allowed.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_OUTER_SPACE = r"^\s+|\s+$"


def blank_to_null(column: Column) -> Column:
    """Empty text becomes NULL; any other text is kept exactly."""
    return F.when(column != F.lit(""), column)


def strip_outer_space(column: Column) -> Column:
    return F.regexp_replace(column, _OUTER_SPACE, "")


def to_int(column: Column) -> Column:
    """Text to a 32-bit integer.

    Outer white space is ignored and a plain fraction is dropped toward zero
    (``'12.7'`` gives 12, ``'-3.9'`` gives -3).  Anything else, or a value
    outside the 32-bit range, gives NULL.
    """
    # Text without whole digits extracts as '', which casts to NULL; only then is the second pattern tried.
    whole = F.regexp_extract(column, _INTEGER_TEXT, 1).try_cast("int")
    return F.coalesce(whole, F.when(column.rlike(_FRACTION_TEXT), F.lit(0)))


def to_decimal(column: Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half-up.

    Plain and exponent notation are accepted (``'1e2'`` gives 100.00); other
    text, or a value too large for the type, gives NULL.
    """
    return F.when(column.rlike(_DECIMAL_TEXT), column.try_cast(f"decimal({precision},{scale})"))
