"""First row per key, chosen by an order column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def first_by_key(
    df: DataFrame, key: str, order: str, columns: Sequence[tuple[str, str | Column]],
) -> DataFrame:
    """One row per non-NULL ``key``: ``columns`` taken together from the row with the lowest ``order``.

    ``columns`` pairs output names with source columns.  ``min_by`` over a
    struct keeps the attributes of one row together; it aggregates partially
    before the shuffle, so a key held by a third of all rows costs one row per
    task, not a third of the data in one task.
    """
    values = F.struct(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(values, F.col(order)).alias("_first"))
        .select(*[F.col(f"_first.{out}").alias(out) for out, _ in columns])
    )


def first_by_few_keys(
    df: DataFrame, key: str, order: str, columns: Sequence[tuple[str, str | Column]],
) -> DataFrame:
    """:func:`first_by_key` for a ``key`` with few values; ``order`` must have no value twice.

    The lowest ``order`` of each key is a hash aggregation of two narrow columns.
    Its written result is small, so Spark can broadcast it to fetch the rows, and
    the attributes are neither sorted nor shuffled.
    """
    lowest = materialize(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias(order)).select(order))
    return df.join(lowest, order, "left_semi").select(
        *[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns])
