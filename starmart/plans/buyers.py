"""How customers buy: scores of recency, frequency and spending, and how starting months hold on to theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import year_month
from starmart.functions.rounding import cents, rounded_quotient
from starmart.operators.ranking import rows_below
from starmart.session import materialize

#: Score column and the measure that it rates.
SCORES = {"recency_score": "last_sale_date", "frequency_score": "orders_count", "monetary_score": "total_spent"}


def customer_rfm_scores(sales: DataFrame, levels: int = 5, **range_options) -> DataFrame:
    """Score each customer from 1 (worst) to ``levels`` by last sale, number of orders and money spent.

    A score follows the share of customers who are strictly worse, so customers who tie
    share it, and a score may stay unused.  Missing amounts count as 0.
    """
    scored = materialize(sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"), F.count(F.lit(1)).alias("orders_count"),
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(22,2)").alias("total_spent")))
    customers = scored.count()
    for score, measure in SCORES.items():
        scored = rows_below(scored, measure, score, **range_options)
    return scored.select("customer_id", *SCORES.values(), *(
        (F.call_function("div", F.col(score) * levels, F.lit(max(customers, 1))) + 1).cast("int").alias(score) for score in SCORES))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """For each month's new customers, how many buy in later months and what a customer has brought in by then.

    Sales are reduced to one row per customer and month first.  A cohort has a row for
    every month in which one of its customers bought; ``revenue_per_customer`` adds up
    from the first month on.  Missing amounts count as 0.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date")
    monthly = sales.groupBy("customer_id", month.alias("month")).agg(
        F.min("sale_date").alias("first_date"), F.coalesce(F.sum("sale_total_price"), F.lit(0)).alias("revenue"))
    own = Window.partitionBy("customer_id")
    since = monthly.select("revenue", F.min("first_date").over(own).alias("start"), (F.col("month") - F.min("month").over(own)).alias("months_since"))
    cohorts = since.groupBy(year_month(F.col("start")).alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    # Everyone buys in their first month.
    sized = cohorts.withColumns({"cohort_size": F.first("active_customers").over(so_far), "_so_far": F.sum("revenue").over(so_far)})
    return sized.select(
        "cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_customers",
        rounded_quotient(F.col("active_customers") * 100, F.col("cohort_size")).cast("decimal(5,2)").alias("retention_percent"),
        "revenue", rounded_quotient(cents(F.col("_so_far")), F.col("cohort_size") * 100).cast("decimal(22,2)").alias("revenue_per_customer"))
