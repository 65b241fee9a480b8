"""The six sales reports over the flattened star.

Every report groups the enriched sales, adds group totals and a global dense
rank, and sorts.  Group totals (per category, country or city) are computed
with a partial aggregation and joined back, instead of a window partitioned by
the group, so one country holding a third of all rows never lands in one task.
Ranks use :func:`starmart.operators.ranking.global_dense_rank`, which never
gathers the report in one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import year_month
from starmart.model import REPORT_NAMES
from starmart.operators.ranking import SortKey, asc, desc, global_dense_rank
from starmart.session import materialize

SALES_COLUMNS: tuple[str, ...] = (
    "sale_id", "sale_date", "sale_year", "sale_month", "sale_month_name", "sale_quantity",
    "sale_total_price", "customer_id", "customer_first_name", "customer_last_name",
    "customer_email", "customer_country", "seller_id", "seller_email", "store_id", "store_name",
    "store_city", "store_country", "supplier_id", "supplier_name", "supplier_country",
    "product_id", "product_name", "product_category", "pet_category", "product_price",
    "product_rating", "product_reviews", "pet_type", "pet_breed",
)


def sales_enriched(star: Mapping[str, DataFrame]) -> DataFrame:
    """One row per sale with the 30 columns the reports read.

    The fact is inner-joined to all seven dimensions on their ids, so a sale
    with an unknown id is dropped and a dimension id stored twice repeats its
    sales.  Spark chooses broadcast or sort-merge per join from measured sizes.
    """
    fact = star["fact_sale"]
    date = star["dim_date"].select(
        F.col("date_id").alias("sale_date_id"), F.col("full_date").alias("sale_date"),
        F.col("year_number").alias("sale_year"), F.col("month_number").alias("sale_month"),
        F.col("month_name").alias("sale_month_name"),
    )
    customer = star["dim_customer"].select(
        "customer_id", F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"), F.col("email").alias("customer_email"),
        F.col("country").alias("customer_country"),
    )
    seller = star["dim_seller"].select("seller_id", F.col("email").alias("seller_email"))
    store = star["dim_store"].select(
        "store_id", "store_name", F.col("city").alias("store_city"),
        F.col("country").alias("store_country"),
    )
    supplier = star["dim_supplier"].select(
        "supplier_id", "supplier_name", F.col("country").alias("supplier_country"),
    )
    product = star["dim_product"].select(
        "product_id", "product_name", "product_category", "pet_category", "product_price",
        "product_rating", "product_reviews",
    )
    pet = star["dim_pet"].select("pet_id", "pet_type", "pet_breed")
    sales = fact.select(
        "sale_id", "sale_date_id", "sale_quantity", "sale_total_price", "customer_id",
        "seller_id", "store_id", "supplier_id", "product_id", "pet_id",
    )
    for dim, key in ((date, "sale_date_id"), (customer, "customer_id"), (seller, "seller_id"),
                     (store, "store_id"), (supplier, "supplier_id"), (product, "product_id"),
                     (pet, "pet_id")):
        sales = sales.join(dim, key, "inner")
    return sales.select(*SALES_COLUMNS)


def _money(column: Column) -> Column:
    return F.round(column, 2)


def _mean(column: str) -> Column:
    """Decimal mean: Spark keeps 6 places (half-up), then rounds half-up to 2."""
    return F.round(F.avg(column), 2)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column],
) -> DataFrame:
    """Add per-group totals of the report rows; NULL keys form one group.

    ``totals`` maps output names to aggregate expressions.  The groups are
    aggregated partially and joined back NULL-safely; the totals table has one
    row per group, so Spark broadcasts it whenever its measured size allows.
    """
    aliases = {k: f"_grp_{k}" for k in keys}
    grouped = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in totals.items()])
    grouped = grouped.select(*[F.col(k).alias(a) for k, a in aliases.items()], *totals)
    condition = [df[k].eqNullSafe(grouped[a]) for k, a in aliases.items()]
    return df.join(grouped, condition, "left").drop(*aliases.values())


# Sort columns of each report, and whether they ascend (NULL first) or descend (NULL last).
REPORT_ORDER: dict[str, dict[str, bool]] = {
    "product_sales_report": {"sales_rank": True, "product_name": True, "product_id": True},
    "customer_sales_report": {"customer_rank": True, "customer_email": True, "customer_id": True},
    "time_sales_report": {"year_month": True},
    "store_revenue_by_month": {"year_month": True, "store_id": True},
    "store_sales_report": {"store_rank": True, "store_name": True, "store_id": True},
    "supplier_sales_report": {"supplier_rank": True, "supplier_name": True, "supplier_id": True},
    "product_quality_report": {"product_reviews": False, "product_rating": False, "product_id": True},
}


def in_order(report: DataFrame, name: str) -> DataFrame:
    """The rows of report ``name`` in the order in which it is read."""
    order = REPORT_ORDER[name]
    return report.orderBy(*order, ascending=list(order.values()))


def _finish(df: DataFrame, columns: Sequence[tuple[str, str]], report: str) -> DataFrame:
    return in_order(df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns]), report)


def _ranked(report: DataFrame, keys: list[SortKey], rank_col: str, **range_options) -> DataFrame:
    return global_dense_rank(report, keys, rank_col, **range_options)


def product_sales_report(sales: DataFrame, **range_options) -> DataFrame:
    """Sales per product, category revenue totals, and a top-10 flag by quantity sold."""
    report = materialize(
        sales.groupBy("product_id", "product_name", "product_category").agg(
            F.sum("sale_quantity").alias("total_quantity_sold"),
            _money(F.sum("sale_total_price")).alias("total_revenue"),
            F.count(F.lit(1)).alias("orders_count"),
            _mean("sale_total_price").alias("avg_order_value"),
            _mean("product_rating").alias("avg_rating"),
            F.max("product_reviews").alias("reviews_count"),
        )
    )
    report = with_group_totals(
        report, ["product_category"], {"category_total_revenue": F.sum("total_revenue")},
    )
    report = _ranked(report, [desc("total_quantity_sold"), desc("total_revenue")], "sales_rank", **range_options)
    report = report.withColumn("is_top_10_product", F.col("sales_rank") <= 10)
    return _finish(report, [
        ("product_id", "bigint"), ("product_name", "string"), ("product_category", "string"),
        ("total_quantity_sold", "bigint"), ("total_revenue", "decimal(23,2)"),
        ("orders_count", "bigint"), ("avg_order_value", "decimal(13,2)"),
        ("avg_rating", "decimal(4,2)"), ("reviews_count", "int"),
        ("category_total_revenue", "decimal(33,2)"), ("sales_rank", "int"),
        ("is_top_10_product", "boolean"),
    ], "product_sales_report")


def customer_sales_report(sales: DataFrame, **range_options) -> DataFrame:
    """Spending per customer, country customer counts and revenue, and a top-10 flag."""
    name = F.concat_ws(" ", F.col("customer_first_name"), F.col("customer_last_name"))
    report = materialize(
        sales.groupBy("customer_id", name.alias("customer_name"), "customer_email", "customer_country").agg(
            _money(F.sum("sale_total_price")).alias("total_spent"),
            F.count(F.lit(1)).alias("orders_count"),
            _mean("sale_total_price").alias("avg_check"),
            F.sum("sale_quantity").alias("items_bought"),
        )
    )
    report = with_group_totals(report, ["customer_country"], {
        "country_customers_count": F.count(F.lit(1)),
        "country_total_revenue": F.sum("total_spent"),
    })
    report = _ranked(report, [desc("total_spent")], "customer_rank", **range_options)
    report = report.withColumn("is_top_10_customer", F.col("customer_rank") <= 10)
    return _finish(report, [
        ("customer_id", "bigint"), ("customer_name", "string"), ("customer_email", "string"),
        ("customer_country", "string"), ("total_spent", "decimal(23,2)"),
        ("orders_count", "bigint"), ("avg_check", "decimal(13,2)"), ("items_bought", "bigint"),
        ("country_customers_count", "bigint"), ("country_total_revenue", "decimal(33,2)"),
        ("customer_rank", "int"), ("is_top_10_customer", "boolean"),
    ], "customer_sales_report")


def time_sales_report(sales: DataFrame) -> DataFrame:
    """Monthly trend with the revenue change against the previous month that had sales.

    The report has one row per month with sales, a few hundred rows at most,
    so the previous-month lookup is a plain window over the aggregated months.
    """
    report = sales.groupBy(
        "sale_year", "sale_month", "sale_month_name", year_month(F.col("sale_date")).alias("year_month"),
    ).agg(
        _money(F.sum("sale_total_price")).alias("total_revenue"),
        F.sum("sale_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("orders_count"),
        _mean("sale_total_price").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    previous = F.lag("total_revenue").over(Window.orderBy(F.col("year_month").asc_nulls_first()))
    report = report.withColumn("previous_month_revenue", previous)
    prev, total = F.col("previous_month_revenue"), F.col("total_revenue")
    report = report.withColumns({
        "revenue_delta": _money(total - F.coalesce(prev, F.lit(0))),
        "revenue_growth_percent": F.when(prev.isNull() | (prev == 0), F.lit(0)).otherwise(
            _money((total - prev) / prev * 100)
        ),
    })
    return _finish(report, [
        ("sale_year", "int"), ("sale_month", "int"), ("sale_month_name", "string"),
        ("year_month", "string"), ("total_revenue", "decimal(23,2)"), ("total_quantity", "bigint"),
        ("orders_count", "bigint"), ("avg_order_value", "decimal(13,2)"),
        ("unique_customers", "bigint"), ("previous_month_revenue", "decimal(23,2)"),
        ("revenue_delta", "decimal(25,2)"), ("revenue_growth_percent", "decimal(31,2)"),
    ], "time_sales_report")


def store_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue, quantity and sale rows per store and calendar month, with the month's total.

    This is the grain the store and time reports both roll up from: a store's
    months add up to its store-report revenue, and a month's stores add up to
    the month's trend revenue.  The store-month groups aggregate partially
    before the shuffle, so a store holding a third of all sales costs one row
    per task; the month totals have one row per month and join back.
    """
    report = materialize(
        sales.groupBy(
            "store_id", "store_name", "sale_year", "sale_month",
            year_month(F.col("sale_date")).alias("year_month"),
        ).agg(
            _money(F.sum("sale_total_price")).alias("total_revenue"),
            F.sum("sale_quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("orders_count"),
        )
    )
    report = with_group_totals(report, ["year_month"], {
        "month_total_revenue": F.sum("total_revenue"),
    })
    return _finish(report, [
        ("store_id", "bigint"), ("store_name", "string"), ("sale_year", "int"), ("sale_month", "int"),
        ("year_month", "string"), ("total_revenue", "decimal(23,2)"), ("total_quantity", "bigint"),
        ("orders_count", "bigint"), ("month_total_revenue", "decimal(33,2)"),
    ], "store_revenue_by_month")


def store_sales_report(sales: DataFrame, **range_options) -> DataFrame:
    """Sales per store, city and country revenue totals, and a top-5 flag."""
    report = materialize(
        sales.groupBy("store_id", "store_name", "store_city", "store_country").agg(
            _money(F.sum("sale_total_price")).alias("total_revenue"),
            F.sum("sale_quantity").alias("items_sold"),
            F.count(F.lit(1)).alias("orders_count"),
            _mean("sale_total_price").alias("avg_check"),
        )
    )
    report = with_group_totals(report, ["store_city", "store_country"], {
        "city_total_revenue": F.sum("total_revenue"),
    })
    report = with_group_totals(report, ["store_country"], {
        "country_total_revenue": F.sum("total_revenue"),
    })
    report = _ranked(report, [desc("total_revenue")], "store_rank", **range_options)
    report = report.withColumn("is_top_5_store", F.col("store_rank") <= 5)
    return _finish(report, [
        ("store_id", "bigint"), ("store_name", "string"), ("store_city", "string"),
        ("store_country", "string"), ("total_revenue", "decimal(23,2)"), ("items_sold", "bigint"),
        ("orders_count", "bigint"), ("avg_check", "decimal(13,2)"),
        ("city_total_revenue", "decimal(33,2)"), ("country_total_revenue", "decimal(33,2)"),
        ("store_rank", "int"), ("is_top_5_store", "boolean"),
    ], "store_sales_report")


def supplier_sales_report(sales: DataFrame, **range_options) -> DataFrame:
    """Sales and price range per supplier, country revenue totals, and a top-5 flag."""
    report = materialize(
        sales.groupBy("supplier_id", "supplier_name", "supplier_country").agg(
            _money(F.sum("sale_total_price")).alias("total_revenue"),
            F.sum("sale_quantity").alias("items_sold"),
            F.count(F.lit(1)).alias("orders_count"),
            F.count_distinct("product_id").alias("products_count"),
            _mean("product_price").alias("avg_product_price"),
            F.min("product_price").alias("min_product_price"),
            F.max("product_price").alias("max_product_price"),
        )
    )
    report = with_group_totals(report, ["supplier_country"], {
        "country_total_revenue": F.sum("total_revenue"),
    })
    report = _ranked(report, [desc("total_revenue")], "supplier_rank", **range_options)
    report = report.withColumn("is_top_5_supplier", F.col("supplier_rank") <= 5)
    return _finish(report, [
        ("supplier_id", "bigint"), ("supplier_name", "string"), ("supplier_country", "string"),
        ("total_revenue", "decimal(23,2)"), ("items_sold", "bigint"), ("orders_count", "bigint"),
        ("products_count", "bigint"), ("avg_product_price", "decimal(11,2)"),
        ("min_product_price", "decimal(10,2)"), ("max_product_price", "decimal(10,2)"),
        ("country_total_revenue", "decimal(33,2)"), ("supplier_rank", "int"),
        ("is_top_5_supplier", "boolean"),
    ], "supplier_sales_report")


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL, never an error,
    for fewer than two rows or a constant column."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.round(F.try_divide(sxy, F.sqrt(sxx * syy)), 6)


def rating_correlation(sales: DataFrame) -> DataFrame:
    """Correlation of product rating with quantity and with revenue over all sale rows: one row."""
    return sales.agg(
        _correlation("product_rating", "sale_quantity").alias("rating_quantity_correlation"),
        _correlation("product_rating", "sale_total_price").alias("rating_revenue_correlation"),
        F.count(F.lit(1)).alias("sale_rows"),
    ).select(
        F.col("rating_quantity_correlation").cast("double"),
        F.col("rating_revenue_correlation").cast("double"),
        F.col("sale_rows").cast("bigint"),
    )


def product_quality_report(sales: DataFrame, **range_options) -> DataFrame:
    """Best and worst rated products with their sales and the rating correlations."""
    report = materialize(
        sales.groupBy("product_id", "product_name", "product_category").agg(
            F.max("product_rating").alias("product_rating"),
            F.max("product_reviews").alias("product_reviews"),
            F.sum("sale_quantity").alias("quantity_sold"),
            _money(F.sum("sale_total_price")).alias("total_revenue"),
            F.count(F.lit(1)).alias("orders_count"),
        )
    )
    report = _ranked(report, [desc("product_rating"), desc("product_reviews")], "best_rating_rank", **range_options)
    report = _ranked(report, [asc("product_rating"), desc("product_reviews")], "worst_rating_rank", **range_options)
    report = report.withColumns({
        "is_highest_rated_top_10": F.col("best_rating_rank") <= 10,
        "is_lowest_rated_top_10": F.col("worst_rating_rank") <= 10,
    })
    # Each correlation is a scalar subquery: computed once over all sales, then a constant per row.
    names = ("rating_quantity_correlation", "rating_revenue_correlation")
    correlations = rating_correlation(sales).select(F.struct(*names)).scalar()
    report = report.withColumns({name: correlations[name] for name in names})
    return _finish(report, [
        ("product_id", "bigint"), ("product_name", "string"), ("product_category", "string"),
        ("product_rating", "decimal(3,2)"), ("product_reviews", "int"), ("quantity_sold", "bigint"),
        ("total_revenue", "decimal(23,2)"), ("orders_count", "bigint"),
        ("best_rating_rank", "int"), ("worst_rating_rank", "int"),
        ("is_highest_rated_top_10", "boolean"), ("is_lowest_rated_top_10", "boolean"),
        ("rating_quantity_correlation", "double"), ("rating_revenue_correlation", "double"),
    ], "product_quality_report")


REPORT_BUILDERS = {
    "product_sales_report": product_sales_report,
    "customer_sales_report": customer_sales_report,
    "time_sales_report": time_sales_report,
    "store_sales_report": store_sales_report,
    "supplier_sales_report": supplier_sales_report,
    "product_quality_report": product_quality_report,
}

# Revenue, quantity and row-count columns of each report, for reconciliation.
REPORT_MEASURES: dict[str, tuple[str, str, str]] = {
    "product_sales_report": ("total_revenue", "total_quantity_sold", "orders_count"),
    "customer_sales_report": ("total_spent", "items_bought", "orders_count"),
    "time_sales_report": ("total_revenue", "total_quantity", "orders_count"),
    "store_sales_report": ("total_revenue", "items_sold", "orders_count"),
    "supplier_sales_report": ("total_revenue", "items_sold", "orders_count"),
    "product_quality_report": ("total_revenue", "quantity_sold", "orders_count"),
}


def build_reports(sales: DataFrame) -> dict[str, DataFrame]:
    """The six reports over one enriched-sales DataFrame, in publishing order."""
    return {name: REPORT_BUILDERS[name](sales) for name in REPORT_NAMES}


def report_set(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six reports by name, in publishing order, from one flattened star.

    The star is joined once and the 30-column result is checkpointed, so all
    six reports read the same stored rows instead of repeating the seven joins.
    """
    return build_reports(materialize(sales_enriched(star)))


def report_sales_reconciliation(sales: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Per report: its revenue, quantity and order totals, and whether they equal the star's.

    NULL sums count as 0 on both sides.  Each report is reduced to one row by a
    partial aggregation; the star's totals are one more row.
    """
    star_totals = sales.agg(
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(38,2)").alias("_rev"),
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("bigint").alias("_qty"),
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
    )
    parts = []
    for name, df in reports.items():
        revenue, quantity, orders = REPORT_MEASURES[name]
        parts.append(df.agg(
            F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(38,2)").alias("revenue_total"),
            F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint").alias("quantity_total"),
            F.coalesce(F.sum(orders), F.lit(0)).cast("bigint").alias("orders_total"),
        ).select(F.lit(name).alias("report_name"), "*"))
    totals = parts[0]
    for part in parts[1:]:
        totals = totals.unionByName(part)
    star = star_totals.select(F.struct("*")).scalar()
    return totals.select(
        "report_name", "revenue_total", "quantity_total", "orders_total",
        ((F.col("revenue_total") == star["_rev"]) & (F.col("quantity_total") == star["_qty"])
         & (F.col("orders_total") == star["_rows"])).alias("matches"),
    )


def approx_revenue_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles 1..99 of revenue per product, with rank error at most 1/``accuracy`` of the products.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    the summaries, so memory does not grow with the number of products.  The
    result makes range boundaries for bucketed global ranks.
    """
    revenue = sales.groupBy("product_id").agg(F.sum("sale_total_price").alias("revenue")) \
        .where(F.col("revenue").isNotNull())
    levels = F.array(*[F.lit(p / 100.0) for p in range(1, 100)])
    found = revenue.agg(F.percentile_approx("revenue", levels, accuracy).alias("q"))
    return found.select(F.posexplode("q").alias("i", "revenue_at")).select(
        (F.col("i") + 1).cast("int").alias("percentile"), F.col("revenue_at").cast("decimal(22,2)"),
    )


def sale_amount_dense_rank(fact: DataFrame, top: int = 100, **range_options) -> DataFrame:
    """Every fact row with its dense rank by amount (descending, NULL last), then date id, and a top flag."""
    rows = fact.select("sale_id", "sale_total_price", "sale_date_id")
    ranked = global_dense_rank(
        rows, [desc("sale_total_price"), asc("sale_date_id")], "amount_rank", **range_options,
    )
    return ranked.select(
        F.col("sale_id").cast("bigint"), F.col("sale_total_price").cast("decimal(12,2)"),
        F.col("sale_date_id").cast("int"), F.col("amount_rank").cast("int"),
        (F.col("amount_rank") <= top).alias("is_top_100"),
    )
