"""End-to-end jobs: feed files to a checked star, star to published reports, incremental loads.

Every load writes to a new version folder inside the warehouse and makes its tables
current in one step at the end: a full load after it passed all checks, an
incremental one by adding its rows to the tables there are.  A failed check, or a
stop at any point, leaves the previous warehouse as it was; the run can simply be
repeated.  Earlier versions stay until somebody removes them.

Table ``loaded_files`` names the files whose sales the warehouse holds.  It changes in
the same step as they do, whichever job loads them, so no later load takes a file
twice or skips one whose sales are gone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.paths import delivered_name
from starmart.model import (
    DIM_CUSTOMER, KEYED_DIMENSIONS, REPORT_NAMES, STAR_TABLES, WAREHOUSE_TABLES, Dimension,
)
from starmart.operators import audits
from starmart.plans import feed, loads, profiling, reports, star
from starmart.plans.publish import Target, publish_tables, published_summary
from starmart.session import materialize
from starmart.sources.csv import csv_shape, read_feed_csv, shape_failures
from starmart.sources.tables import (
    is_published, new_version_folder, publish_version, read_star, read_table, write_table,
)


class LoadFailed(RuntimeError):
    """A load's checks failed; nothing was replaced."""

    def __init__(self, failed: Sequence[str]) -> None:
        super().__init__("load checks failed: " + ", ".join(failed))
        self.failed = list(failed)


LOADED_FILES = "loaded_files"
QUARANTINE_TABLES: tuple[str, ...] = WAREHOUSE_TABLES + ("quarantine", "violations")


def check_feed_files(spark: SparkSession, paths) -> None:
    """Stop before staging when any delivered file has a wrong header or field count."""
    if shape_failures(csv_shape(spark, paths)).limit(1).count() > 0:
        raise LoadFailed(["csv_shape_check"])


def _file_name(column: str = "source_file") -> Column:
    """A feed row's file as delivered; the CSV scan percent-encodes names, feed tables hold them plain."""
    return F.coalesce(delivered_name(F.col(column)), F.col(column))


def _record_files(raw: DataFrame, build: str) -> None:
    """Write the record of the files that ``raw`` holds, to be published with their sales."""
    write_table(raw.select(_file_name().alias("file_name")).distinct(), build, LOADED_FILES)


def _build(raw: DataFrame, warehouse: str, **range_options) -> tuple[str, DataFrame, dict[str, DataFrame]]:
    """Stage ``raw`` and build the star in a new version folder; return it, staging and the tables."""
    build = new_version_folder(warehouse)
    staged = loads.stage_to(raw, build, **range_options)
    tables = loads.build_star_tables(staged, build, **range_options)
    tables["staging"] = staged
    _record_files(staged, build)
    return build, staged, tables


def _sizes(spark: SparkSession, warehouse: str, names: Sequence[str]) -> DataFrame:
    return loads.table_sizes(read_star(spark, warehouse, names), names)


def _load_feed(
    spark: SparkSession, paths, check_files: bool, declared: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Check the delivered files, then land them once as Parquet and count the records.

    Staging, profiling and reconciliation each read the feed again; landing it
    parses the CSV text once, and every later pass reads only the columns it
    needs.  The count comes from the Parquet footers.  With ``declared``
    (``file_name``, ``declared_rows``) the load stops here unless every file and
    the whole feed have the declared number of rows.
    """
    if check_files:
        check_feed_files(spark, paths)
    raw = materialize(read_feed_csv(spark, paths))
    if declared is not None:
        delivered = raw.select(delivered_name(F.col("source_file")).alias("source_file"))
        if profiling.row_count_check(delivered, declared).where("not matches").limit(1).count() > 0:
            raise LoadFailed(["row_count_check"])
    return raw, raw.count()


def star_load(
    spark: SparkSession, paths, warehouse: str, *, expected_rows: int | None = None,
    declared: DataFrame | None = None, check_files: bool = True, **range_options,
) -> DataFrame:
    """Load the feed files into a checked star and publish its nine tables in ``warehouse``.

    The reconciliation (against ``expected_rows``, by default the records
    read) and the NOT NULL, unique-key and foreign-key audits must all pass;
    otherwise :class:`LoadFailed` names the failed checks and the published
    tables stay as they were.  Returns one row per table with its row count.
    """
    raw, records = _load_feed(spark, paths, check_files, declared)
    build, staged, tables = _build(raw, warehouse, **range_options)
    checks = loads.star_checks(staged, tables, records if expected_rows is None else expected_rows)
    failed = loads.failed_checks(checks)
    if failed:
        raise LoadFailed(failed)
    publish_version(spark, warehouse, build, (*WAREHOUSE_TABLES, LOADED_FILES))
    return _sizes(spark, warehouse, WAREHOUSE_TABLES)


def full_refresh(
    spark: SparkSession, paths, warehouse: str, *, expected_rows: int | None = None,
    declared: DataFrame | None = None, check_files: bool = True, **range_options,
) -> DataFrame:
    """Rebuild the whole warehouse beside the published one; replace all nine tables only if it passes.

    Returns, per table, its row count after the run (0 for a table that never
    existed) and whether it was replaced: true for all tables or for none.
    Two runs over the same files give identical tables, ids included.
    """
    raw, records = _load_feed(spark, paths, check_files, declared)
    build, staged, tables = _build(raw, warehouse, **range_options)
    checks = loads.star_checks(staged, tables, records if expected_rows is None else expected_rows)
    replaced = not loads.failed_checks(checks)
    if replaced:
        publish_version(spark, warehouse, build, (*WAREHOUSE_TABLES, LOADED_FILES))
    existing = [name for name in WAREHOUSE_TABLES if is_published(spark, warehouse, name)]
    parts = []
    for name in WAREHOUSE_TABLES:
        if name in existing:
            count = read_star(spark, warehouse, [name])[name].agg(F.count(F.lit(1)).alias("row_count"))
        else:
            count = spark.range(1).select(F.lit(0).alias("row_count"))
        parts.append(count.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
                                  F.lit(replaced).alias("replaced")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def star_load_quarantine(
    spark: SparkSession, paths, warehouse: str, *, declared: DataFrame | None = None, check_files: bool = True,
    **range_options,
) -> DataFrame:
    """Load the star, setting rows that cannot reach the fact aside instead of failing.

    Rows that :func:`starmart.plans.star.missing_facts` lists go to table
    ``quarantine`` with their reason, and every value that keeps a row out of
    a clean load is listed in ``violations``.  The load passes when staged
    rows equal fact rows plus quarantined rows and the unique-key and
    foreign-key audits pass; then all eleven tables are published.
    """
    raw, _ = _load_feed(spark, paths, check_files, declared)
    build = new_version_folder(warehouse)
    # Numbered once, with the delivered text: staging, quarantine and violations all come from these rows.
    numbered = feed.number_feed(raw, **range_options)
    write_table(numbered.select("stage_id", "source_file", *feed.FEED_COLUMNS), build, "staging")
    staged = read_table(spark, build, "staging")
    tables = loads.build_star_tables(staged, build, **range_options)
    tables["staging"] = staged
    lost = star.missing_facts(feed.prepare(staged), tables["fact_sale"]).select("stage_id", "reason")
    quarantine = numbered.join(lost, "stage_id").select("stage_id", "source_file", *feed.FEED_COLUMNS,
                                                        "raw_id", "reason")
    write_table(quarantine, build, "quarantine")
    write_table(profiling.numbered_violations(numbered), build, "violations")
    fact_rows = tables["fact_sale"].agg(F.count(F.lit(1))).scalar()
    quarantined = read_table(spark, build, "quarantine").agg(F.count(F.lit(1))).scalar()
    checks = {
        "quarantine_reconciliation": staged.agg(
            (F.count(F.lit(1)) == fact_rows + quarantined).alias("passed")),
        "unique_key_audit": audits.unique_key_audit(tables),
        "foreign_key_audit": audits.foreign_key_audit(tables),
    }
    failed = loads.failed_checks(checks)
    if failed:
        raise LoadFailed(failed)
    _record_files(staged, build)
    publish_version(spark, warehouse, build, (*QUARANTINE_TABLES, LOADED_FILES))
    return _sizes(spark, warehouse, QUARANTINE_TABLES)


def publish_reports(
    star_tables: Mapping[str, DataFrame], target: Target, *, declared_references: bool = False,
) -> DataFrame:
    """Compute the six reports from one flattened star and replace each in ``target``.

    With ``declared_references`` nothing is published while a pet's owner or a
    product's supplier is missing from its dimension.
    Returns, per report read back from the target, its row count and the sum
    of its revenue column.
    """
    if declared_references and audits.undeclared_reference_audit(star_tables).limit(1).count() > 0:
        raise LoadFailed(["undeclared_reference_audit"])
    built = reports.report_set(star_tables)
    publish_tables(built, target)
    measures = {name: reports.REPORT_MEASURES[name][0] for name in REPORT_NAMES}
    return published_summary(star_tables["fact_sale"].sparkSession, target, measures)


def sales_reports_end_to_end(
    spark: SparkSession, paths, warehouse: str, target: Target, *, on_bad_rows: str = "fail",
    **range_options,
) -> DataFrame:
    """Feed files to published reports: load the star, then compute and publish the six reports.

    ``on_bad_rows`` is ``'fail'`` (any failed check stops the run before a
    report is touched) or ``'quarantine'`` (rows that cannot reach the fact are
    set aside).  Returns one row per published report with its row count.
    """
    if on_bad_rows == "fail":
        star_load(spark, paths, warehouse, **range_options)
    elif on_bad_rows == "quarantine":
        star_load_quarantine(spark, paths, warehouse, **range_options)
    else:
        raise ValueError("on_bad_rows must be 'fail' or 'quarantine'")
    star_tables = read_star(spark, warehouse, STAR_TABLES)
    summary = publish_reports(star_tables, target)
    return summary.select("report_name", "row_count")


# ---------------------------------------------------------------- incremental loads

def _max_id(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def new_members(existing: DataFrame, prepared: DataFrame, dim: Dimension, **range_options) -> DataFrame:
    """Members of ``dim`` in ``prepared`` whose natural key ``existing`` lacks, with ids after its largest.

    Keys compare exactly.  New ids continue in natural-key order; existing
    rows are not touched.
    """
    members = star.dimension_members(prepared, dim)
    known = existing.select(F.col(dim.natural_key)).where(F.col(dim.natural_key).isNotNull()).distinct()
    fresh = members.join(known, dim.natural_key, "left_anti")
    first_id = _max_id(existing, dim.id_column) + 1
    return star.number_members(fresh, dim, first_id=first_id, **range_options)


def upsert_dimension(existing: DataFrame, staged: DataFrame, dim: Dimension = DIM_CUSTOMER, **range_options) -> DataFrame:
    """The existing dimension, unchanged and with its repeats, plus the staged feed's new members."""
    added = new_members(existing, feed.prepare(staged), dim, **range_options)
    return existing.select(*dim.output_columns).unionByName(added)


def upsert_dimension_table(
    spark: SparkSession, warehouse: str, staged: DataFrame, dim: Dimension = DIM_CUSTOMER, **range_options,
) -> DataFrame:
    """Merge the staged feed's new members into table ``dim`` of ``warehouse``, as its next version."""
    existing, version = read_star(spark, warehouse, [dim.table])[dim.table], new_version_folder(warehouse)
    write_table(upsert_dimension(existing, staged, dim, **range_options), version, dim.table)
    publish_version(spark, warehouse, version, [dim.table])
    return read_table(spark, version, dim.table)


def _lookup(table: DataFrame, dim: Dimension) -> DataFrame:
    """One id per natural key of a dimension that may hold repeated rows (the smallest id)."""
    return table.where(F.col(dim.natural_key).isNotNull()).groupBy(dim.natural_key) \
        .agg(F.min(dim.id_column).alias(dim.id_column))


INCREMENT_TABLES = tuple(name for name in WAREHOUSE_TABLES if name != "staging")


def _new_rows(spark: SparkSession, raw: DataFrame, warehouse: str) -> DataFrame:
    """The feed rows of files that the warehouse has not loaded."""
    if not is_published(spark, warehouse, LOADED_FILES):
        return raw
    loaded = read_star(spark, warehouse, [LOADED_FILES])[LOADED_FILES].select(F.col("file_name").alias("_loaded"))
    return raw.join(loaded, _file_name() == F.col("_loaded"), "left_anti")


def build_increment(
    spark: SparkSession, raw: DataFrame, warehouse: str, build: str, **range_options,
) -> dict[str, DataFrame]:
    """Write to ``build`` what the warehouse lacks of the feed rows ``raw``; return the extended tables.

    New dimension members get ids after each table's largest id; known members
    keep theirs.  Fact rows get ``sale_id`` and ``source_stage_id`` after the fact's
    largest values.  Nothing is published.
    """
    existing = read_star(spark, warehouse, INCREMENT_TABLES)
    # The numbered rows are already written; a staging table of their own would write them once more.
    prepared = feed.prepare(feed.stage(raw, **range_options))
    grown = dict(existing)

    def add(rows: DataFrame, name: str) -> None:
        write_table(rows.select(*(F.col(field.name).cast(field.dataType) for field in existing[name].schema)), build, name)
        grown[name] = existing[name].unionByName(read_table(spark, build, name))

    for dim in KEYED_DIMENSIONS:
        add(new_members(existing[dim.table], prepared, dim, **range_options), dim.table)
    fresh_dates = star.observed_dates(prepared).join(existing["dim_date"].select("full_date"), "full_date", "left_anti")
    add(star.calendar(fresh_dates), "dim_date")
    # Every sale date of the increment is now in dim_date, so the date key needs no lookup.
    sales = star.build_fact(prepared, {dim.table: _lookup(grown[dim.table], dim) for dim in KEYED_DIMENSIONS})
    add(sales.withColumns({name: F.col(name) + F.lit(_max_id(existing["fact_sale"], name))
                           for name in ("sale_id", "source_stage_id")}), "fact_sale")
    _record_files(prepared, build)
    return grown


def incremental_star_load(
    spark: SparkSession, raw: DataFrame, warehouse: str, **range_options,
) -> DataFrame:
    """Extend the warehouse with the feed rows of files not loaded before.

    The new rows of all tables and the record of their files become current in one
    step, beside the rows there are.  A run that was stopped has changed nothing.
    Returns ``table_name``, ``rows_before`` and ``rows_added`` per table.
    """
    before = {name: table.count() for name, table in read_star(spark, warehouse, INCREMENT_TABLES).items()}
    new = _new_rows(spark, raw, warehouse)
    if not new.isEmpty():
        build = new_version_folder(warehouse)
        build_increment(spark, new, warehouse, build, **range_options)
        publish_version(spark, warehouse, build, (), extended=(*INCREMENT_TABLES, LOADED_FILES))
    sizes = _sizes(spark, warehouse, INCREMENT_TABLES)
    known = F.create_map(*[F.lit(part) for pair in before.items() for part in pair])[F.col("table_name")].cast("bigint")
    return sizes.select("table_name", known.alias("rows_before"), (F.col("row_count") - known).alias("rows_added"))


TIME_REPORT, CHANGED_MONTHS = "time_sales_report", "changed_months"


def changed_months(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Months whose revenue or number of orders differs between two monthly reports.

    ``before`` is the earlier report, or None if there was none.  Both have one row
    per month.  A month that the earlier report lacks is ``new``, any other ``restated``.
    """
    kept = ["year_month", "total_revenue", "orders_count"]
    earlier = (after.limit(0) if before is None else before).select(
        F.col("year_month").alias("_month"), F.col("total_revenue").alias("revenue_before"),
        F.col("orders_count").alias("orders_before"))
    both = after.select(*kept).join(earlier, F.col("year_month") == F.col("_month"), "full_outer")
    same = F.col("total_revenue").eqNullSafe(F.col("revenue_before")) & F.col("orders_count").eqNullSafe(F.col("orders_before"))
    return both.where(~same).select(
        F.coalesce("year_month", "_month").alias("year_month"),
        F.when(F.col("_month").isNull(), "new").otherwise("restated").alias("status"), "revenue_before",
        F.col("total_revenue").alias("revenue_after"), "orders_before", F.col("orders_count").alias("orders_after"))


def publish_warehouse_reports(spark: SparkSession, warehouse: str) -> None:
    """Compute the six reports from the warehouse and publish them inside it, all in one step."""
    build = new_version_folder(warehouse)
    for name, report in reports.report_set(read_star(spark, warehouse)).items():
        write_table(report, build, name)
    publish_version(spark, warehouse, build, REPORT_NAMES)


def update_warehouse_and_reports(spark: SparkSession, raw: DataFrame, warehouse: str, **range_options) -> DataFrame:
    """The regular run: load newly delivered files, republish the six reports, and say which months changed.

    Files that were loaded before are skipped.  The new rows, the reports over the
    extended warehouse and the list of changed months (table ``changed_months``)
    become current in one step, so readers never see reports of another state than
    the sales, and a run that was stopped at any point can simply be repeated.
    Returns :func:`changed_months`; a run without new files returns no rows.
    """
    new = _new_rows(spark, raw, warehouse)
    build, tables, extended = new_version_folder(warehouse), read_star(spark, warehouse), ()
    if not new.isEmpty():
        tables = build_increment(spark, new, warehouse, build, **range_options)
        extended = (*INCREMENT_TABLES, LOADED_FILES)
    for name, report in reports.report_set(tables).items():
        write_table(report, build, name)
    known = is_published(spark, warehouse, TIME_REPORT)
    before = read_star(spark, warehouse, [TIME_REPORT])[TIME_REPORT] if known else None
    write_table(changed_months(before, read_table(spark, build, TIME_REPORT)), build, CHANGED_MONTHS)
    publish_version(spark, warehouse, build, (*REPORT_NAMES, CHANGED_MONTHS), extended)
    return read_table(spark, build, CHANGED_MONTHS)


__all__ = [
    "LoadFailed", "check_feed_files", "star_load", "full_refresh", "star_load_quarantine",
    "publish_reports", "sales_reports_end_to_end", "new_members", "upsert_dimension",
    "upsert_dimension_table", "incremental_star_load", "build_increment", "changed_months",
    "publish_warehouse_reports", "update_warehouse_and_reports",
]
