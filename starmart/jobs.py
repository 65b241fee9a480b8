"""Runnable jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  They are
the library's entry points: a scheduler or notebook calls them with the path
of the current data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import (
    DIM_CUSTOMER, DIM_PET, DIM_PRODUCT, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, STAR_TABLES, Dimension,
)
from starmart.operators import audits
from starmart.plans import baskets, buyers, customers, etl, feed, forecast, loads, products, profiling, reports, star
from starmart.plans.publish import FolderTarget
from starmart.session import materialize, scratch_path
from starmart.sources.tables import read_star, read_table, write_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_enriched(read_star(spark, folder, STAR_TABLES))


def _delivered(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Publish a report as a table of its own and return what the table holds, in the report's order."""
    target = FolderTarget(scratch_path(spark, "reports"))
    target.replace(report, name)
    return reports.in_order(target.read(spark, name), name)


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened star: one row per sale with the 30 report columns."""
    return _sales(spark, folder)


def product_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product with category totals and a top-10 flag."""
    return _delivered(spark, reports.product_sales_report(_sales(spark, folder)), "product_sales_report")


def customer_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per customer with country totals and a top-10 flag."""
    return _delivered(spark, reports.customer_sales_report(_sales(spark, folder)), "customer_sales_report")


def time_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales trend with change against the previous month with sales."""
    return _delivered(spark, reports.time_sales_report(_sales(spark, folder)), "time_sales_report")


def store_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store with city and country totals and a top-5 flag."""
    return _delivered(spark, reports.store_sales_report(_sales(spark, folder)), "store_sales_report")


def supplier_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and price range per supplier with country totals and a top-5 flag."""
    return _delivered(spark, reports.supplier_sales_report(_sales(spark, folder)), "supplier_sales_report")


def product_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst rated products with sales and rating correlations."""
    # Written once: the groups and the correlations both read it.
    sales = materialize(_sales(spark, folder).select(
        "product_id", "product_name", "product_category", "product_rating", "product_reviews", "sale_quantity",
        "sale_total_price"))
    return _delivered(spark, reports.product_quality_report(sales), "product_quality_report")


def rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of rating with quantity and revenue over all sale rows."""
    return reports.rating_correlation(_sales(spark, folder))


def report_set(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six reports, all computed from one flattened star, and return the sizes of the tables."""
    target = FolderTarget(scratch_path(spark, "reports"))
    return etl.publish_reports(read_star(spark, folder, STAR_TABLES), target).select("report_name", "row_count")


def report_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and order totals of each report against the star's."""
    shared = materialize(_sales(spark, folder))
    return reports.report_sales_reconciliation(shared, reports.build_reports(shared))


def store_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and sale rows per store and month, with each month's total."""
    return reports.store_revenue_by_month(_sales(spark, folder))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles 1..99 of revenue per product."""
    return reports.approx_revenue_quantiles(_sales(spark, folder))


def sale_amount_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its global dense rank by amount and a top-100 flag."""
    return reports.sale_amount_dense_rank(read_star(spark, folder, ["fact_sale"])["fact_sale"])


# ---------------------------------------------------------------- warehouse audits

def not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every required column of the eight warehouse tables."""
    return audits.not_null_audit(read_star(spark, folder, STAR_TABLES))


def unique_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and natural key values held by two or more rows."""
    return audits.unique_key_audit(read_star(spark, folder, STAR_TABLES))


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values that point at no dimension row."""
    return audits.foreign_key_audit(read_star(spark, folder, STAR_TABLES))


def undeclared_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Pet owner and product supplier emails that name no customer or supplier."""
    names = ("dim_pet", "dim_product", "dim_customer", "dim_supplier")
    return audits.undeclared_reference_audit(read_star(spark, folder, names))


# ---------------------------------------------------------------- feed profiling

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_feed")


def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with number columns converted; unconvertible values become NULL."""
    return feed.type_feed(_feed(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The three feed dates parsed beside their text."""
    return feed.parse_feed_dates(_feed(spark, folder))


def content_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product and pet content keys of every feed row."""
    return feed.feed_content_keys(_feed(spark, folder))


def cast_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per converted column, filled values, failures and failing examples."""
    return profiling.cast_failure_profile(_feed(spark, folder))


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows delivered more than once, ignoring the file name."""
    return profiling.duplicate_feed_rows(_feed(spark, folder))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of files delivered twice under different names."""
    return profiling.resent_files(_feed(spark, folder))


def late_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dated before their file's period, per file and sale month."""
    return profiling.late_sale_rows(_feed(spark, folder), read_table(spark, folder, "feed_files"))


def product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product names from one supplier that split into several products."""
    return profiling.product_variants(_feed(spark, folder))


def email_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Emails that differ only in case or outer white space."""
    return profiling.email_variants(_feed(spark, folder))


def approx_unique_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per sale month."""
    return profiling.approx_unique_customers_by_month(_feed(spark, folder))


def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against delivered row counts, per file and in total."""
    return profiling.row_count_check(_feed(spark, folder), read_table(spark, folder, "feed_files"))


# ---------------------------------------------------------------- staging and star

def _staged(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Stage the feed of ``folder`` into a new scratch warehouse; return staging and its folder."""
    target = scratch_path(spark, "warehouse")
    return loads.stage_to(_feed(spark, folder), target), target


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table: the typed feed with repeatable stage ids, written and read back."""
    staged, _ = _staged(spark, folder)
    return staged


def feed_quality_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values that keep rows out of a clean load, written beside staging."""
    numbered, target = feed.number_feed(_feed(spark, folder)), scratch_path(spark, "staging")
    write_table(numbered.select("stage_id", "source_file", *feed.FEED_COLUMNS), target, "staging")
    write_table(profiling.numbered_violations(numbered), target, "violations")
    return read_table(spark, target, "violations")


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Emails whose staged rows disagree on attributes."""
    staged, _ = _staged(spark, folder)
    return profiling.dimension_conflicts(staged)


def _built_dimension(spark: SparkSession, folder: str, dim: Dimension) -> DataFrame:
    staged, target = _staged(spark, folder)
    write_table(star.build_dimension(feed.prepare(staged), dim), target, dim.table)
    return read_table(spark, target, dim.table)


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension from the staged feed."""
    return _built_dimension(spark, folder, DIM_CUSTOMER)


def build_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension from the staged feed."""
    return _built_dimension(spark, folder, DIM_SELLER)


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension from the staged feed."""
    return _built_dimension(spark, folder, DIM_STORE)


def build_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension from the staged feed."""
    return _built_dimension(spark, folder, DIM_SUPPLIER)


def build_dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    """Pet dimension from the staged feed."""
    return _built_dimension(spark, folder, DIM_PET)


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension from the staged feed."""
    return _built_dimension(spark, folder, DIM_PRODUCT)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of every date the staged feed observes."""
    staged, target = _staged(spark, folder)
    write_table(star.build_dim_date(feed.prepare(staged)), target, "dim_date")
    return read_table(spark, target, "dim_date")


def dimension_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New dimension members per feed file: which deliveries bring new customers, products, stores."""
    staged, _ = _staged(spark, folder)
    return star.dimension_growth(feed.prepare(staged))


def build_fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact built from staging and the seven dimensions."""
    staged, target = _staged(spark, folder)
    return loads.build_star_tables(staged, target)["fact_sale"]


def missing_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that the fact lacks, with the first reason."""
    target = scratch_path(spark, "warehouse")
    write_table(feed.stage(_feed(spark, folder), keep_raw_id=True), target, "staging")
    staged = read_table(spark, target, "staging")
    tables = loads.build_star_tables(staged.drop("raw_id"), target)
    return star.missing_facts(feed.prepare(staged), tables["fact_sale"])


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged, fact and missing row counts of a fresh load against the feed's row count."""
    raw = _feed(spark, folder)
    staged, target = _staged(spark, folder)
    tables = loads.build_star_tables(staged, target)
    expected = raw.count()
    return loads.load_reconciliation(staged, tables["fact_sale"], expected)


def load_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each customer's attributes, with its time, as table ``customer_history``."""
    staged, target = _staged(spark, folder)
    history = customers.customer_history(read_table(spark, folder, "dim_customer"), staged, read_table(spark, folder, "feed_files"))
    write_table(history, target, "customer_history")
    return read_table(spark, target, "customer_history")


def merge_split_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star from the feed and merge customers whose emails differ only in case or outer white space."""
    staged, target = _staged(spark, folder)
    loads.build_star_tables(staged, target)
    return customers.merge_split_customers(spark, target)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others that most of its buyers also bought."""
    return baskets.products_bought_together(_sales(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's scores by how recently, how often and for how much they bought."""
    return buyers.customer_rfm_scores(_sales(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting month keep buying, and what they have brought in by then."""
    return buyers.customer_cohort_retention(_sales(spark, folder))


def product_master_map(spark: SparkSession, folder: str) -> DataFrame:
    """Write table ``product_master_map``, which leads from each product variant to its article."""
    star_tables, target = read_star(spark, folder, ["dim_product", "fact_sale"]), scratch_path(spark, "products")
    write_table(products.product_master_map(star_tables["dim_product"], star_tables["fact_sale"]), target, "product_master_map")
    return read_table(spark, target, "product_master_map")


def seller_discount_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return what each seller charged against list prices."""
    target = FolderTarget(scratch_path(spark, "reports"))
    target.replace(products.seller_discount_report(_sales(spark, folder)), "seller_discount_report")
    return target.read(spark, "seller_discount_report")


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's revenue in the next six months, with a test on the last six."""
    return forecast.store_revenue_forecast(_sales(spark, folder))
