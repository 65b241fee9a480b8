"""Whole loads: feed to staging to star, with reconciliation and audits as gates.

A load builds every table in a new folder, reads the staging table back as the
single input of dimensions and fact, checks the result, and only then replaces
the published tables.  A failed check leaves the previous warehouse untouched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import KEYED_DIMENSIONS, STAR_TABLES
from starmart.operators import audits
from starmart.plans import feed, star
from starmart.sources.tables import read_table, write_table


def stage_to(raw: DataFrame, folder: str, **range_options) -> DataFrame:
    """Write the staged feed as table ``staging`` in ``folder`` and read it back."""
    write_table(feed.stage(raw, **range_options), folder, "staging")
    return read_table(raw.sparkSession, folder, "staging")


def build_star_tables(staged: DataFrame, folder: str, **range_options) -> dict[str, DataFrame]:
    """Build, write and read back the seven dimensions and the fact from ``staged``.

    Dimensions are written first and the fact is built from the written
    dimensions, so every id lookup reads stored tables, not a recomputation.
    """
    spark = staged.sparkSession
    prepared = feed.prepare(staged)
    tables: dict[str, DataFrame] = {}
    for dim in KEYED_DIMENSIONS:
        write_table(star.build_dimension(prepared, dim, **range_options), folder, dim.table)
        tables[dim.table] = read_table(spark, folder, dim.table)
    write_table(star.build_dim_date(prepared), folder, "dim_date")
    tables["dim_date"] = read_table(spark, folder, "dim_date")
    write_table(star.build_fact(prepared, tables), folder, "fact_sale")
    tables["fact_sale"] = read_table(spark, folder, "fact_sale")
    return tables


def load_reconciliation(staged: DataFrame, fact: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """One row: staged rows, fact rows, staged rows missing from the fact, and whether all agree."""
    fact_rows = fact.agg(F.count(F.lit(1))).scalar()
    missing = staged.select("stage_id").join(
        fact.select(F.col("source_stage_id").alias("stage_id")), "stage_id", "left_anti",
    ).agg(F.count(F.lit(1))).scalar()
    row = staged.agg(F.count(F.lit(1)).alias("stage_rows")).select(
        "stage_rows", fact_rows.alias("fact_rows"), missing.alias("missing_fact_rows"),
    )
    expected = F.col("stage_rows") if expected_rows is None else F.lit(expected_rows)
    row = row.withColumn("expected_rows", expected.cast("bigint"))
    return row.select(
        F.col("stage_rows").cast("bigint"), F.col("fact_rows").cast("bigint"),
        F.col("missing_fact_rows").cast("bigint"), "expected_rows",
        ((F.col("stage_rows") == F.col("expected_rows")) & (F.col("fact_rows") == F.col("expected_rows"))
         & (F.col("missing_fact_rows") == 0)).alias("passed"),
    )


def star_checks(
    staged: DataFrame, tables: Mapping[str, DataFrame], expected_rows: int | None,
) -> dict[str, DataFrame]:
    """The four load checks over freshly built tables, by name."""
    return {
        "load_reconciliation": load_reconciliation(staged, tables["fact_sale"], expected_rows),
        "not_null_audit": audits.not_null_audit(tables),
        "unique_key_audit": audits.unique_key_audit(tables),
        "foreign_key_audit": audits.foreign_key_audit(tables),
    }


def failed_checks(checks: Mapping[str, DataFrame]) -> list[str]:
    """Names of the checks that fail."""
    failed = []
    for name, result in checks.items():
        if "passed" in result.columns:
            bad = result.where(~F.col("passed")).limit(1).count() > 0
        else:
            bad = result.limit(1).count() > 0
        if bad:
            failed.append(name)
    return failed


def table_sizes(tables: Mapping[str, DataFrame], names) -> DataFrame:
    """One row per table name with its row count, in the given order."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), F.col("row_count").cast("bigint")) for n in names]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


__all__ = [
    "stage_to", "build_star_tables", "load_reconciliation", "star_checks", "failed_checks",
    "table_sizes", "STAR_TABLES",
]
