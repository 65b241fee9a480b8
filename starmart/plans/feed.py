"""Typing, date parsing, content keys and staging of the raw sales feed.

The raw feed is ``source_file`` plus the 50 text columns of
:data:`starmart.model.FEED_COLUMNS`, as read from the delivered CSV files or
kept as a table.  Every function here is one projection over it, so Spark
fuses them into the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casting import blank_to_null, to_decimal, to_int
from starmart.functions.dates import parse_mdy
from starmart.functions.keys import content_key
from starmart.model import (
    DATE_COLUMNS, DECIMAL_COLUMNS, FEED_COLUMNS, INTEGER_COLUMNS, PET_KEY_COLUMNS,
    PRODUCT_KEY_COLUMNS,
)
from starmart.operators.ranking import SortKey, ordered_row_number


def typed_column(name: str, raw=None):
    """Typed value of feed column ``name`` from its raw text (default: the column itself)."""
    text = blank_to_null(F.col(name) if raw is None else raw)
    if name in INTEGER_COLUMNS:
        return to_int(text)
    if name in DECIMAL_COLUMNS:
        precision, scale = DECIMAL_COLUMNS[name]
        return to_decimal(text, precision, scale)
    return text


def type_feed(raw: DataFrame) -> DataFrame:
    """``source_file`` and the 50 feed columns typed; dates stay text.

    Empty text becomes NULL in every column; other text is kept exactly.
    Numbers that do not convert become NULL.
    """
    return raw.select("source_file", *[typed_column(c).alias(c) for c in FEED_COLUMNS])


def parsed_dates(df: DataFrame) -> list:
    """The three parsed date columns (``sale_dt`` ...) of a feed with date text."""
    return [parse_mdy(F.col(text)).alias(parsed) for text, parsed in DATE_COLUMNS.items()]


def parse_feed_dates(raw: DataFrame) -> DataFrame:
    """Raw date text beside its parsed date, per feed row."""
    return raw.select(
        "source_file", blank_to_null(F.col("id")).alias("id"),
        *[blank_to_null(F.col(c)).alias(c) for c in DATE_COLUMNS],
        *[parse_mdy(blank_to_null(F.col(c))).alias(p) for c, p in DATE_COLUMNS.items()],
    )


def with_content_keys(typed: DataFrame) -> DataFrame:
    """Add ``product_key`` and ``pet_key`` to a typed feed that has parsed dates."""
    return typed.withColumns({
        "product_key": content_key(PRODUCT_KEY_COLUMNS),
        "pet_key": content_key(PET_KEY_COLUMNS),
    })


def prepare(typed: DataFrame) -> DataFrame:
    """A typed (or staged) feed plus parsed dates and content keys: the input of the star."""
    dated = typed.select("*", *parsed_dates(typed))
    return with_content_keys(dated)


def feed_content_keys(raw: DataFrame) -> DataFrame:
    """``source_file``, raw ``id`` and the two content keys of every feed row."""
    typed = raw.select(
        "source_file", blank_to_null(F.col("id")).alias("raw_id"),
        *[typed_column(c).alias(c) for c in FEED_COLUMNS],
    )
    keyed = prepare(typed)
    return keyed.select("source_file", F.col("raw_id").alias("id"), "product_key", "pet_key")


def _delivered_column(name: str) -> str:
    """Column of a numbered feed that holds feed column ``name`` as delivered text."""
    if name == "id":
        return "raw_id"
    return f"_text_{name}" if name in INTEGER_COLUMNS or name in DECIMAL_COLUMNS else name


def stage_order() -> list[SortKey]:
    """Order that numbers staged rows: file, typed id, then every other column as raw text."""
    names = ["source_file", "_typed_id", *[c for c in FEED_COLUMNS if c != "id"]]
    return [SortKey(name, nulls_first=True) for name in names]


# Feed rows are wide: a range of this many is some 70 MB to sort, however large the feed is.
ROWS_PER_RANGE = 100_000
# Ranges are cut on file, id and the customer's name, age and email, so rows without an id are split too.
_RANGE_KEYS = 6


def _number(raw: DataFrame, text_columns: Sequence[str], rows_per_range: int) -> DataFrame:
    """The raw feed typed and numbered (see :func:`stage`), with the delivered text of ``text_columns``."""
    text = raw.select(
        "source_file", typed_column("id").alias("_typed_id"),
        *[blank_to_null(F.col(c)).alias(c) for c in FEED_COLUMNS],
    )
    typed = ["source_file", *[(F.col("_typed_id") if c == "id" else typed_column(c)).alias(c) for c in FEED_COLUMNS]]
    delivered = [F.col(c).alias(_delivered_column(c)) for c in text_columns]
    numbered = ordered_row_number(
        text, stage_order(), "stage_id", bucket_keys=_RANGE_KEYS, rows_per_range=rows_per_range, columns=[*typed, *delivered],
    )
    return numbered.select("stage_id", "source_file", *FEED_COLUMNS, *[_delivered_column(c) for c in text_columns])


def number_feed(
    raw: DataFrame, *, rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """The raw feed typed and numbered with ``stage_id``, keeping the raw text of converted columns.

    Besides ``stage_id``, ``source_file`` and the 50 typed columns, the result
    holds the delivered text (empty as NULL) of every number column, which
    :func:`raw_text` finds.  The raw text is sorted and typed, and the result written
    once: it can be read again and again without repeating either.
    See :func:`stage` for the numbering.
    """
    return _number(raw, [c for c in FEED_COLUMNS if _delivered_column(c) != c], rows_per_range)


def raw_text(name: str):
    """In a numbered feed, the delivered text of feed column ``name`` (empty as NULL)."""
    return F.col(_delivered_column(name))


def stage(
    raw: DataFrame, *, keep_raw_id: bool = False, rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Type the feed and number its rows: ``stage_id``, ``source_file``, 50 typed columns.

    ``stage_id`` runs 1..N in order of file name, typed id, then the other 49
    columns as raw text (NULL first, code-point order).  Identical rows are
    interchangeable, so a rerun gives the same ids.  Ranges are cut on the leading
    columns, so no task holds more than a range of the feed.  ``keep_raw_id`` adds
    ``raw_id``, the id as delivered, for reports on staged rows.
    """
    return _number(raw, ["id"] if keep_raw_id else [], rows_per_range)
