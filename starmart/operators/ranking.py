"""Global ranks and row numbers without gathering all rows in one partition.

A window ordered over a whole table (``dense_rank() over (order by m)``) makes
Spark move every row into a single partition.  These operators number rows in
parallel instead:

1. Rank the distinct sort-key tuples, not the rows: a value shared by many rows
   is ranked once, so a hot key cannot overload a task.
2. Range-partition the tuples on the sort order (``repartitionByRange``, whose
   boundaries Spark samples), sort each partition, and tag every row with
   ``monotonically_increasing_id``: the partition index in the high bits and
   the row's position in its sorted partition in the low bits.  The result is
   written once to the shared checkpoint folder, so every later read sees the
   same partitions and positions.
3. Count the rows of each partition (one row per partition), turn the counts
   into running offsets, and add each row's offset to its position.
4. Join the numbers back to the rows on the sort key, NULL-safe.

The number of partitions grows with the data (``rows_per_range`` rows each),
so no task holds more than a range of the table; a table too small to fill
one range per core is still cut into one range per core, down to
``_MIN_ROWS_PER_RANGE`` rows, so every core sorts and every later scan of the
written result is parallel.  The result equals the single-partition window
exactly, whatever the number of ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

_POSITION = "_range_position"
_PART = "_range_part"
_OFFSET = "_range_offset"
# monotonically_increasing_id keeps the row's position within its partition in the low 33 bits.
_POSITION_BITS = 33
# Fewest rows worth a range of their own when ranges are added to use every core.
_MIN_ROWS_PER_RANGE = 5_000


@dataclass(frozen=True)
class SortKey:
    """One key of a sort order: column, direction and the place of NULLs."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def order(self, name: str | None = None) -> Column:
        c = F.col(name or self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def desc(column: str) -> SortKey:
    """Descending with NULLs last."""
    return SortKey(column, descending=True)


def asc(column: str) -> SortKey:
    """Ascending with NULLs last."""
    return SortKey(column)


def _number_in_order(
    df: DataFrame, keys: list[SortKey], range_keys: int, number_col: str, rows_per_range: int,
    columns: Sequence[str | Column] = ("*",),
) -> DataFrame:
    """``columns`` and ``number_col``: 1..N over the rows of ``df`` in ``keys`` order (ties in an open order)."""
    source = df
    count = source.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    ranges = max(1, math.ceil(count / max(1, rows_per_range)),
                 min(cores, math.ceil(count / _MIN_ROWS_PER_RANGE)))
    order = [k.order() for k in keys]
    ranged = source.repartitionByRange(ranges, *[k.order() for k in keys[:range_keys]]).sortWithinPartitions(*order)
    return row_number_as_read(ranged.select(*columns), number_col)


def row_number_as_read(df: DataFrame, number_col: str) -> DataFrame:
    """Add ``number_col``: 1..N over the rows of ``df`` by partition and place in it, without moving any row."""
    ranged = materialize(df.withColumn(_POSITION, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_POSITION), _POSITION_BITS)
    sizes = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a table that grows with the data only by rows_per_range.  Written, as the rows may be read often.
    offsets = materialize(sizes.select(
        _PART, (F.sum("_size").over(Window.orderBy(_PART)) - F.col("_size")).alias(_OFFSET),
    ))
    local = F.col(_POSITION).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        ranged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART)
        .withColumn(number_col, (F.col(_OFFSET) + local + F.lit(1)).cast("long"))
        .drop(_POSITION, _PART, _OFFSET)
    )


def global_dense_rank(
    df: DataFrame, keys: list[SortKey], rank_col: str, *, rows_per_range: int = 1_000_000,
) -> DataFrame:
    """Add ``rank_col``: the dense rank of each row's key tuple over the whole of ``df``.

    Equal key tuples share a rank and the next distinct tuple takes the next
    integer, as ``dense_rank() over (order by keys)`` would.
    """
    names = [k.column for k in keys]
    tuples = df.select(*names).distinct()
    # The tuples are distinct, so numbering them in order gives the dense rank.
    ranked = _number_in_order(tuples, keys, len(keys), rank_col, rows_per_range)
    renamed = ranked.select(*[F.col(n).alias(f"_rk{i}") for i, n in enumerate(names)], rank_col)
    condition = [df[n].eqNullSafe(renamed[f"_rk{i}"]) for i, n in enumerate(names)]
    return df.join(renamed, condition, "inner").drop(*[f"_rk{i}" for i in range(len(names))])


def ordered_row_number(
    df: DataFrame, keys: list[SortKey], id_col: str, *, bucket_keys: int | None = None,
    rows_per_range: int = 1_000_000, columns: Sequence[str | Column] = ("*",),
) -> DataFrame:
    """``columns`` (default all) and ``id_col``, which numbers the rows of ``df`` 1..N in ``keys`` order.

    Rows equal in every key get distinct consecutive numbers in an open order.
    Ranges are cut on the first ``bucket_keys`` keys (default all), so the
    leading keys should separate rows well.  ``columns`` are computed from the sorted
    rows and written once with them, so later reads do not compute them again.
    """
    lead = len(keys) if bucket_keys is None else bucket_keys
    return _number_in_order(df, keys, lead, id_col, rows_per_range, columns)


def rows_below(df: DataFrame, column: str, count_col: str, *, rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``count_col``: the rows of ``df`` whose non-NULL ``column`` is strictly lower than the row's own.

    Rows are counted per value first, so a value that a third of all rows share is
    one row from then on.  The counts are added up in ranges of ``rows_per_range``
    values, and the ranges' totals, one row each, give every range its start.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    numbered = ordered_row_number(counts, [SortKey(column)], "_nth", rows_per_range=rows_per_range)
    ranged = materialize(numbered.withColumn("_range", F.floor((F.col("_nth") - 1) / rows_per_range)))
    in_range = F.sum("_rows").over(Window.partitionBy("_range").orderBy("_nth")) - F.col("_rows")
    totals = ranged.groupBy("_range").agg(F.sum("_rows").alias("_total"))
    starts = totals.select("_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_start"))
    below = ranged.withColumn("_below", in_range).join(F.broadcast(starts), "_range").select(
        F.col(column).alias("_value"), (F.col("_start") + F.col("_below")).cast("long").alias(count_col))
    return df.join(below, df[column] == below["_value"], "left").drop("_value")
