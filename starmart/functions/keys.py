"""Content keys: SHA-256 fingerprints of typed attribute values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "<NULL>"
SEPARATOR = "||"


def content_key(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of the values written as text and joined by ``||``.

    Each value is cast to text (decimals keep their scale, dates are
    ``yyyy-MM-dd``), stripped of outer spaces (tabs stay), and NULL is written
    as ``<NULL>``.  The key itself is never NULL.
    """
    parts = [
        F.coalesce(F.trim(F.col(c).cast("string") if isinstance(c, str) else c.cast("string")), F.lit(NULL_TEXT))
        for c in columns
    ]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def raw_row_key(columns: Sequence[str]) -> Column:
    """SHA-256 of raw text values joined by ``||``, NULL and empty text as ``<NULL>``, no trimming."""
    parts = [F.coalesce(F.when(F.col(c) != "", F.col(c)), F.lit(NULL_TEXT)) for c in columns]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)
