"""Building the star schema from the staged feed.

Dimensions keep one member per natural key, with the attributes of the first
staged row holding it, and number the members 1..N in natural-key order.  The
fact looks each staged row up in the dimensions by natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_id, month_name
from starmart.model import (
    DATE_COLUMNS, DIM_CUSTOMER, DIM_PET, DIM_PRODUCT, DIM_SELLER, DIM_STORE, DIM_SUPPLIER,
    FACT_COLUMNS, FACT_KEY_COLUMNS, KEYED_DIMENSIONS, Dimension,
)
from starmart.operators.dedup import first_by_few_keys, first_by_key
from starmart.operators.ranking import SortKey, ordered_row_number
from starmart.session import materialize


def dimension_members(prepared: DataFrame, dim: Dimension) -> DataFrame:
    """One row per natural key of ``dim``, from the lowest ``stage_id``, without ids."""
    first = first_by_few_keys if dim.few else first_by_key
    return first(prepared, dim.source_key, "stage_id", dim.columns)


def number_members(members: DataFrame, dim: Dimension, *, first_id: int = 1, **range_options) -> DataFrame:
    """Give members ids ``first_id``, ``first_id + 1``, ... in code-point order of the natural key."""
    numbered = ordered_row_number(materialize(members), [SortKey(dim.natural_key)], dim.id_column, **range_options)
    if first_id != 1:
        numbered = numbered.withColumn(dim.id_column, F.col(dim.id_column) + F.lit(first_id - 1))
    return numbered.select(*dim.output_columns)


def build_dimension(prepared: DataFrame, dim: Dimension, **range_options) -> DataFrame:
    """Dimension table ``dim`` from the prepared staged feed."""
    return number_members(dimension_members(prepared, dim), dim, **range_options)


def dimension_growth(prepared: DataFrame) -> DataFrame:
    """New members per keyed dimension and feed file, with zero rows for files that bring none.

    A member is new in the file of the lowest ``stage_id`` holding its natural
    key: the row its dimension takes the attributes from, so a dimension's
    counts add up to its size.  All six dimensions come from one scan: each
    staged row becomes six (table, key) pairs, and the first row of each pair
    is a partial ``min`` aggregation, so a key held by a third of all rows
    costs one row per task.  The first rows then look up their files.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(dim.table).alias("table_name"), F.col(dim.source_key).alias("natural_key"))
        for dim in KEYED_DIMENSIONS
    ])).alias("_member")
    first_rows = (
        prepared.select("stage_id", pairs)
        .select("stage_id", "_member.table_name", "_member.natural_key")
        .where(F.col("natural_key").isNotNull())
        .groupBy("table_name", "natural_key")
        .agg(F.min("stage_id").alias("stage_id"))
    )
    first_files = first_rows.join(prepared.select("stage_id", "source_file"), "stage_id")
    counts = first_files.groupBy("table_name", "source_file").agg(F.count(F.lit(1)).alias("new_members"))
    tables = F.explode(F.array(*[F.lit(dim.table) for dim in KEYED_DIMENSIONS])).alias("table_name")
    files = prepared.select("source_file").distinct().select("source_file", tables)
    matched = (files["table_name"] == counts["table_name"]) & files["source_file"].eqNullSafe(counts["source_file"])
    return files.join(counts, matched, "left").select(
        files["table_name"], files["source_file"],
        F.coalesce(counts["new_members"], F.lit(0)).cast("bigint").alias("new_members"),
    )


def observed_dates(prepared: DataFrame) -> DataFrame:
    """Distinct non-NULL sale, release and expiry dates, as ``full_date``."""
    dates = F.explode(F.array(*[F.col(c) for c in DATE_COLUMNS.values()]))
    return prepared.select(dates.alias("full_date")).where(F.col("full_date").isNotNull()).distinct()


def calendar(dates: DataFrame) -> DataFrame:
    """Date dimension rows for a column ``full_date`` of distinct dates."""
    d = F.col("full_date")
    return dates.select(
        date_id(d).alias("date_id"), d.alias("full_date"), F.dayofmonth(d).alias("day_number"),
        F.month(d).alias("month_number"), month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter_number"), F.year(d).alias("year_number"),
    )


def build_dim_date(prepared: DataFrame) -> DataFrame:
    """Date dimension: every observed date with its calendar parts; no gaps are filled."""
    return calendar(observed_dates(prepared))


def build_dimensions(prepared: DataFrame, **range_options) -> dict[str, DataFrame]:
    """The seven dimensions, by table name, in load order."""
    dims = {
        dim.table: build_dimension(prepared, dim, **range_options)
        for dim in (DIM_CUSTOMER, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIM_PET, DIM_PRODUCT)
    }
    dims["dim_date"] = build_dim_date(prepared)
    return dims


def _lookup(dim_table: DataFrame, dim: Dimension) -> DataFrame:
    return dim_table.select(
        F.col(dim.natural_key).alias(dim.source_key), F.col(dim.id_column),
    )


def build_fact(prepared: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales fact: one row per staged row that finds all seven dimensions.

    Emails and content keys are matched exactly with inner equi-joins; Spark
    broadcasts a dimension only when its measured size allows and otherwise
    sort-merges, splitting skewed keys at run time.  The date key is
    ``yyyyMMdd`` of ``sale_dt``, so the date dimension needs no join: it holds
    every observed sale date by construction.
    """
    rows = prepared.where(
        F.col("sale_dt").isNotNull()
        & F.col("customer_email").isNotNull() & F.col("seller_email").isNotNull()
        & F.col("store_email").isNotNull() & F.col("supplier_email").isNotNull()
    )
    fact = rows.select(
        F.col("stage_id"), F.col("id").alias("source_sale_id"),
        date_id(F.col("sale_dt")).alias("sale_date_id"),
        "customer_email", "seller_email", "store_email", "supplier_email", "product_key",
        "pet_key", "sale_quantity", "sale_total_price",
    )
    for dim in (DIM_CUSTOMER, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIM_PRODUCT, DIM_PET):
        fact = fact.join(_lookup(dims[dim.table], dim), dim.source_key, "inner")
    return fact.select(
        F.col("stage_id").alias("sale_id"), F.col("stage_id").alias("source_stage_id"),
        *[c for c in FACT_COLUMNS if c not in ("sale_id", "source_stage_id")],
    )


def fact_reason() -> F.Column:
    """First reason a staged row cannot reach the fact (NULL when it can)."""
    checks = [(F.col(c).isNull(), c) for c in FACT_KEY_COLUMNS if c != "sale_date"]
    checks.append((F.col("sale_dt").isNull(), "sale_date"))
    reason = F.lit(None).cast("string")
    for condition, name in reversed(checks):
        reason = F.when(condition, F.lit(name)).otherwise(reason)
    return reason


def missing_facts(prepared: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows whose ``stage_id`` no fact row holds, with the first reason."""
    lost = prepared.join(
        fact.select(F.col("source_stage_id").alias("stage_id")), "stage_id", "left_anti",
    )
    raw_id = F.col("raw_id") if "raw_id" in prepared.columns else F.col("id").cast("string")
    return lost.select(
        "stage_id", "source_file", raw_id.alias("id"),
        fact_reason().alias("reason"),
    )
