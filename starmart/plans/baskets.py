"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Products of one buyer that a task pairs with all of the buyer's others at a time.
PRODUCTS_A_SHARE = 500


def products_bought_together(sales: DataFrame, best: int = 5, least_common: int = 2,
                             products_a_share: int = PRODUCTS_A_SHARE) -> DataFrame:
    """For each product, the ``best`` others that most of its buyers also bought.

    Every customer counts, however many products they bought: those of a heavy
    buyer are dealt out in shares, and each share is paired with all of them in a task
    of its own.  Pairs are counted within tasks before they are shuffled.  Products
    with too few buyers to have a companion are left out first, which loses no pair.
    Sales without a customer or product id take no part.
    """
    bought = materialize(sales.select("customer_id", "product_id").where("customer_id is not null and product_id is not null").distinct())
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    buyers = materialize(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")))
    shared = bought.join(buyers.where(F.col("buyers") >= least_common), "product_id", "left_semi")
    shares = shared.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / products_a_share).cast("int").alias("shares"))
    dealt = shared.join(shares, "customer_id")
    one = dealt.select("customer_id", F.pmod(F.xxhash64("product_id"), "shares").cast("int").alias("share"), F.col("product_id").alias("a"))
    other = dealt.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("product_id").alias("b"))
    pairs = (one.join(other, ["customer_id", "share"]).where("a < b").groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("common_customers")).where(F.col("common_customers") >= least_common))
    both_ways = pairs.select("common_customers", F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))).alias("_pair")).select("common_customers", "_pair.*")
    rated = both_ways.join(buyers.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("_others")), "companion_id")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("common_customers"), "_others", "companion_id"))
    top = rated.withColumn("companion_rank", rank).where(F.col("companion_rank") <= best).join(buyers, "product_id")
    share = F.col("common_customers") / F.col("buyers")
    return top.select("product_id", "companion_rank", "companion_id", "common_customers", share.alias("buyer_share"),
                      (share / (F.col("_others") / everyone)).alias("lift"))
