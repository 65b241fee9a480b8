"""Customers over time and under several emails: attribute history and merged duplicates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.casting import strip_outer_space
from starmart.model import DIM_CUSTOMER
from starmart.session import materialize
from starmart.sources.tables import new_version_folder, publish_version, read_star, write_table

#: What a customer's history follows: every attribute but the email.
ATTRIBUTES: tuple[tuple[str, str], ...] = tuple(pair for pair in DIM_CUSTOMER.columns if pair[0] != "email")


def customer_history(customers: DataFrame, staged: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each customer's attributes, with the time from which and until which it held.

    An email starts with its row in ``customers`` (the lowest id, then the smallest
    attributes), which holds from no known time.  Each file in ``files`` then states
    one set of attributes per email: that of the highest stage id.  In order of
    ``received_at``, then file name, a set that differs from the one before opens a
    new version; going back to old values is one too.  Unlisted files are left out.

    An email costs one row per file from the first aggregation on, so a customer who
    holds a third of all sales is no larger than the number of deliveries.
    """
    names = [name for name, _ in ATTRIBUTES]
    first = customers.groupBy("email").agg(F.min(F.struct("customer_id", *names)).alias("_row")).select(
        "email", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("string").alias("_file"),
        F.struct(*(F.col(f"_row.{name}").alias(name) for name in names)).alias("_state"))
    stated = (
        staged.where(F.col("customer_email").isNotNull()).groupBy("source_file", F.col("customer_email").alias("email"))
        .agg(F.max_by(F.struct(*(F.col(source).alias(name) for name, source in ATTRIBUTES)), "stage_id").alias("_state"))
        .join(files.select(F.col("file_name").alias("source_file"), F.col("received_at").alias("valid_from")), "source_file")
        .select("email", "valid_from", F.col("source_file").alias("_file"), "_state"))
    in_time = Window.partitionBy("email").orderBy(F.col("valid_from").asc_nulls_first(), F.col("_file").asc_nulls_first())
    opened = first.unionByName(stated).withColumns({
        "_nth": F.row_number().over(in_time), "_before": F.lag("_state").over(in_time),
    }).where((F.col("_nth") == 1) | ~F.col("_state").eqNullSafe(F.col("_before")))
    return opened.select(
        "email", F.row_number().over(in_time).alias("version"), *(F.col(f"_state.{name}").alias(name) for name in names),
        "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
        F.lead("_nth").over(in_time).isNull().alias("is_current"))


def merge_plan(customers: DataFrame) -> DataFrame:
    """Per customer: ``customer_id``, ``email``, the email's normal form, and the id that survives.

    Customers are one when their emails have one normal form: without outer white
    space and in lower case.  The one whose email is the normal form survives, else the
    lowest id.  Emails of white space only are left alone; their ``normal`` is NULL.
    """
    form = F.lower(strip_outer_space(F.col("email")))
    known = customers.select("customer_id", "email", F.when(form != "", form).alias("normal")).distinct()
    survivors = known.where(F.col("normal").isNotNull()).groupBy("normal").agg(F.coalesce(
        F.min(F.when(F.col("email") == F.col("normal"), F.col("customer_id"))), F.min("customer_id")).alias("_survivor"))
    return known.join(survivors, "normal", "left").select(
        "customer_id", "email", "normal", F.coalesce("_survivor", "customer_id").alias("surviving_id"))


def merged_customers(tables: Mapping[str, DataFrame], plan: DataFrame) -> dict[str, DataFrame]:
    """The customer, pet and sales tables with every group of ``plan`` as one customer.

    The survivor keeps its id and attributes and takes the normal email.  Sales move to
    its id, pets to its email; nothing else about them changes.
    """
    moved = plan.select("customer_id", "surviving_id").where("customer_id <> surviving_id").distinct()
    renamed = plan.where("email <> normal").select(F.col("email").alias("_old"), "normal").distinct()
    customers, pets, sales = tables["dim_customer"], tables["dim_pet"], tables["fact_sale"]
    return {
        "dim_customer": customers.join(moved, "customer_id", "left_anti").join(renamed, F.col("email") == F.col("_old"), "left")
        .withColumn("email", F.coalesce("normal", "email")).select(*customers.columns),
        "dim_pet": pets.join(renamed, F.col("customer_email") == F.col("_old"), "left")
        .withColumn("customer_email", F.coalesce("normal", "customer_email")).select(*pets.columns),
        "fact_sale": sales.join(moved, "customer_id", "left")
        .withColumn("customer_id", F.coalesce("surviving_id", "customer_id")).select(*sales.columns),
    }


def merge_split_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge customers whose emails differ only in letter case or outer white space, all tables in one step.

    Returns, per customer as it was, ``customer_id``, ``email``, ``surviving_id`` and
    ``sale_rows``, its sales before the merge.  A second run changes nothing.
    """
    tables, build = read_star(spark, warehouse, ("dim_customer", "dim_pet", "fact_sale")), new_version_folder(warehouse)
    plan = materialize(merge_plan(tables["dim_customer"]))
    for name, table in merged_customers(tables, plan).items():
        write_table(table, build, name)
    publish_version(spark, warehouse, build, tables)
    sold = tables["fact_sale"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("sale_rows"))
    return plan.join(sold, "customer_id", "left").select(
        "customer_id", "email", "surviving_id", F.coalesce("sale_rows", F.lit(0)).cast("bigint").alias("sale_rows"))
