"""Articles behind the product variants, and what sellers charge for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rounding import cents, rounded_quotient
from starmart.model import DIM_PRODUCT

#: Columns in which variants of one article may differ.
VARIABLE = ("product_id", "product_key", "product_price", "stock_quantity", "product_rating", "product_reviews")


def product_master_map(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Map each product to its article's lowest id, and mark the variant that was sold last.

    Variants agree in every column but those that change over time; NULL equals NULL.
    Among variants sold on the same last date, or never, the highest id is current.
    """
    fixed = [name for name in DIM_PRODUCT.output_columns if name not in VARIABLE]
    # Grouping by a digest keeps long descriptions out of the shuffle; JSON leaves NULLs out, so they differ from empty text.
    article = F.sha2(F.to_json(F.struct(*fixed)), 256)
    sold = fact.groupBy("product_id").agg(F.max("sale_date_id").alias("last_sold"))
    variants = products.select("product_id", article.alias("article")).distinct().join(sold, "product_id", "left")
    articles = variants.groupBy("article").agg(
        F.min("product_id").alias("master_id"), F.count(F.lit(1)).alias("variants"),
        F.max(F.struct("last_sold", "product_id"))["product_id"].alias("current"))
    return variants.join(articles, "article").select(
        "product_id", "master_id", "variants", (F.col("product_id") == F.col("current")).alias("is_current"))


def seller_discount_report(sales: DataFrame) -> DataFrame:
    """What each seller charged against the list price of the goods: discounts, and sales above list price.

    Rows without quantity, amount or price are left out.  Amounts are taken as given.
    """
    listed = (F.col("product_price") * F.col("sale_quantity")).cast("decimal(21,2)")
    priced = sales.where("sale_quantity is not null and sale_total_price is not null and product_price is not null").select(
        "seller_id", "seller_email", listed.alias("listed"), F.col("sale_total_price").alias("paid"))
    above = F.col("paid") > F.col("listed")
    sums = priced.groupBy("seller_id", "seller_email").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("listed").cast("decimal(31,2)").alias("list_value"),
        F.sum("paid").cast("decimal(22,2)").alias("charged"), F.count_if(above).alias("overcharged_orders"),
        F.coalesce(F.sum(F.when(above, F.col("paid") - F.col("listed"))), F.lit(0)).cast("decimal(31,2)").alias("overcharged_amount"))
    discount = rounded_quotient(cents(F.col("list_value") - F.col("charged")) * F.lit(100), cents(F.col("list_value")))
    return sums.select("seller_id", "seller_email", "orders_count", "list_value", "charged",
                       discount.cast("decimal(31,2)").alias("discount_percent"), "overcharged_orders", "overcharged_amount")
