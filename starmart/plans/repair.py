"""Repair an existing warehouse: copies of rows, and sales that point at nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import FACT_REFERENCES, STAR_TABLES, UNIQUE_KEYS
from starmart.operators.audits import foreign_key_audit
from starmart.session import materialize
from starmart.sources.tables import new_version_folder, publish_version, read_star, read_table, write_table

#: Sales that the repair took out, with everything they held.
ORPHANED_SALES = "orphaned_sales"


def _marked_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """The sales with column ``orphan``: whether a dimension lacks one of their ids."""
    missing = materialize(foreign_key_audit(tables))
    sales, orphan = tables["fact_sale"], F.lit(False)
    for column in FACT_REFERENCES:
        # Only ids that no dimension row has, so a frequent store or customer joins nothing.
        lost = missing.where(F.col("fk_column") == column).select(F.col("fk_value").alias(f"_lost_{column}"))
        sales = sales.join(lost, F.col(column).cast("bigint") == F.col(f"_lost_{column}"), "left")
        orphan = orphan | F.col(f"_lost_{column}").isNotNull()
    return sales.select(*tables["fact_sale"].columns, orphan.alias("orphan"))


def repair_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Keep one of each row stored twice, and set sales aside whose dimension rows are missing.

    Rows are copies when all columns are equal, NULL equal to NULL.  Sales with an id
    that its dimension lacks move to table ``orphaned_sales``, which keeps those of
    earlier repairs.  Rows that share an id but differ stay, since nothing tells which
    is right.  All tables become current in one step.

    Returns per table ``table_name``, ``rows_before``, ``copies_removed``,
    ``orphans_removed``, ``conflicting_rows`` (remaining rows whose id another one has)
    and ``rows_after``.  A second run removes nothing.
    """
    before, build = read_star(spark, warehouse), new_version_folder(warehouse)
    tables = {}
    for name in STAR_TABLES:
        write_table(before[name].distinct(), build, f"{name}_distinct" if name == "fact_sale" else name)
        tables[name] = read_table(spark, build, f"{name}_distinct" if name == "fact_sale" else name)
    marked = materialize(_marked_orphans(tables))
    write_table(marked.where("orphan").drop("orphan"), build, ORPHANED_SALES)
    write_table(marked.where("not orphan").drop("orphan"), build, "fact_sale")
    orphans = read_table(spark, build, ORPHANED_SALES).count()
    tables["fact_sale"] = read_table(spark, build, "fact_sale")
    publish_version(spark, warehouse, build, STAR_TABLES, extended=(ORPHANED_SALES,))

    rows = []
    for name in STAR_TABLES:
        key = UNIQUE_KEYS[name][0]
        shared = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        conflicting = shared.where(F.col(key).isNotNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        old, new, lost = before[name].count(), tables[name].count(), orphans if name == "fact_sale" else 0
        rows.append((name, old, old - new - lost, lost, conflicting, new))
    return spark.createDataFrame(rows, "table_name string, rows_before long, copies_removed long, orphans_removed long, "
                                       "conflicting_rows long, rows_after long")
