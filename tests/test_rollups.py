"""Roll-up consistency: finer-grained jobs add up to the coarser tables they explain."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart import jobs
from starmart.model import KEYED_DIMENSIONS, STAR_TABLES
from starmart.plans import feed, loads, reports, star
from starmart.sources.tables import read_star, read_table


def test_dimension_growth_adds_up_to_dimension_sizes(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    staged = loads.stage_to(read_table(spark, folder, "sale_feed"), scratch)
    prepared = feed.prepare(staged)
    growth = {r["table_name"]: r["members"] for r in star.dimension_growth(prepared).groupBy("table_name")
              .agg(F.sum("new_members").alias("members")).collect()}
    sizes = {dim.table: star.build_dimension(prepared, dim).count() for dim in KEYED_DIMENSIONS}
    assert growth == sizes
    files = staged.select("source_file").distinct().count()
    assert star.dimension_growth(prepared).count() == files * len(KEYED_DIMENSIONS)


def test_store_months_add_up_to_store_and_month_revenue(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sales = reports.sales_enriched(read_star(spark, folder, STAR_TABLES))
    months = jobs.store_revenue_by_month(spark, folder)
    by_store = {r["store_id"]: r["revenue"] for r in months.groupBy("store_id")
                .agg(F.sum("total_revenue").alias("revenue")).collect()}
    stores = {r["store_id"]: r["total_revenue"] for r in reports.store_sales_report(sales).collect()}
    assert by_store == stores
    month_totals = months.select("year_month", "month_total_revenue").distinct()
    assert month_totals.count() == months.select("year_month").distinct().count()
    per_month = {r["year_month"]: r["month_total_revenue"] for r in month_totals.collect()}
    trend = {r["year_month"]: r["total_revenue"] for r in reports.time_sales_report(sales).collect()}
    assert per_month == trend
