"""Erase the personal data of customers who stopped buying long ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import content_key
from starmart.model import DIM_PET, PET_KEY_COLUMNS
from starmart.session import materialize
from starmart.sources.tables import new_version_folder, publish_version, read_star, read_table, write_table

ERASED = "erased"


def inactive_customers(customers: DataFrame, sales: DataFrame, dates: DataFrame, months: int) -> DataFrame:
    """``email`` and ``new_email`` of customers without a sale in the last ``months`` months of sales.

    A customer is one exact email with all its ids.  Without any dated sale nobody is inactive.
    """
    dated = sales.join(dates.select(F.col("date_id").alias("sale_date_id"), "full_date").distinct(), "sale_date_id")
    last = materialize(dated.groupBy("customer_id").agg(F.max("full_date").alias("last_sale")))
    cutoff = F.add_months(last.agg(F.max("last_sale")).scalar(), -months)
    owned = customers.select("email", "customer_id").distinct().join(last, "customer_id", "left")
    return owned.groupBy("email").agg(F.max("last_sale").alias("last_sale"), F.min("customer_id").alias("first_id")).where(
        cutoff.isNotNull() & (F.col("last_sale").isNull() | (F.col("last_sale") < cutoff))).select(
        "email", F.concat(F.lit(f"{ERASED}-"), F.col("first_id").cast("string")).alias("new_email"))


def erase_inactive_customers(spark: SparkSession, warehouse: str, months: int = 24) -> DataFrame:
    """Take names, postal codes, emails and pet names of inactive customers out of the warehouse.

    Ids, ages, countries and all sales stay, so every total by customer or country stays
    too.  Customers and pets are replaced in one step.  Erasing again changes nothing.
    Earlier versions of the tables still hold the data until somebody removes them.
    Returns the customer dimension as rewritten.
    """
    tables, build = read_star(spark, warehouse), new_version_folder(warehouse)
    customers, pets = tables["dim_customer"], tables["dim_pet"]
    gone = materialize(inactive_customers(customers, tables["fact_sale"], tables["dim_date"], months))
    erased = F.col("new_email").isNotNull()
    rewritten = customers.join(gone, "email", "left").withColumns({
        "first_name": F.when(erased, ERASED).otherwise(F.col("first_name")),
        "last_name": F.when(erased, ERASED).otherwise(F.col("last_name")),
        "postal_code": F.when(~erased, F.col("postal_code")),
        "email": F.coalesce("new_email", "email")}).select(*customers.columns)
    write_table(rewritten, build, "dim_customer")

    sources = dict(DIM_PET.columns)
    renamed = pets.join(gone.withColumnRenamed("email", "customer_email"), "customer_email", "left").withColumns({
        "pet_name": F.when(erased, F.concat(F.lit(f"{ERASED}-"), F.col("pet_id").cast("string"))).otherwise(F.col("pet_name")),
        "customer_email": F.coalesce("new_email", "customer_email")})
    keyed = renamed.select("*", *(F.col(name).alias(source) for name, source in sources.items()
                                  if source in PET_KEY_COLUMNS and source != name))
    write_table(keyed.withColumn("pet_key", F.when(erased, content_key(PET_KEY_COLUMNS)).otherwise(F.col("pet_key")))
                .select(*pets.columns), build, "dim_pet")
    publish_version(spark, warehouse, build, ("dim_customer", "dim_pet"))
    return read_table(spark, build, "dim_customer")
