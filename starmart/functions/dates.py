"""Parsing of the feed's ``M/d/yyyy`` dates and calendar attributes of dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space, then month/day/year (1-2, 1-2, and 4 or 2 digits),
# then the end or a non-digit; whatever follows is ignored.
_MDY = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)"
# The same text up to its very end, so that replacing it leaves nothing behind.
_WHOLE_MDY = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?:\D[\s\S]*)?$"


def parse_mdy(column: Column) -> Column:
    """Parse ``M/d/yyyy`` text into a date; anything else gives NULL.

    A two-digit year is taken literally (``'1/2/24'`` is 0024-01-02).  Impossible
    dates such as ``'2/30/2024'`` give NULL.
    """
    # A date needs a year of four digits or more; leading zeros do not change it.
    iso = F.regexp_replace(column, _WHOLE_MDY, "00$3-$1-$2")
    return F.when(column.rlike(_MDY), iso.try_cast("date"))


def date_id(column: Column) -> Column:
    """The date as the integer ``yyyyMMdd``."""
    return (F.year(column) * 10000 + F.month(column) * 100 + F.dayofmonth(column)).cast("int")


def year_month(column: Column) -> Column:
    """The date's month as ``yyyy-MM`` text."""
    return F.date_format(column, "yyyy-MM")


def month_name(column: Column) -> Column:
    """English month name with a capital first letter ('January')."""
    return F.date_format(column, "MMMM")
