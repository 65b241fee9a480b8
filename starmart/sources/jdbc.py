"""Relational databases over JDBC: parallel table scans, pushed-down queries and appends.

A plain JDBC read is one task over one connection.  :func:`read_jdbc_table`
splits the scan into ``num_partitions`` ranges of a numeric column, each read
by its own task and connection; the bounds only shape the ranges, no row is
filtered out.  :func:`read_jdbc_query` runs a query inside the database and
reads only its result, so an aggregate over a large table moves a few rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
    properties: Mapping[str, str] | None = None, fetch_size: int = 10_000,
) -> DataFrame:
    """The whole of ``table``, read in ``num_partitions`` parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size)).options(**dict(properties or {}))
    if partition_column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound)) \
            .option("numPartitions", str(num_partitions))
    return reader.load()


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The result of ``query`` run by the database."""
    return spark.read.format("jdbc").option("url", url).option("query", query) \
        .options(**dict(properties or {})).load()


def append_jdbc(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, *,
    batch_size: int = 10_000, num_partitions: int | None = None,
) -> None:
    """Append the rows of ``df`` to ``table``, which Spark creates when absent."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size)).options(**dict(properties or {}))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


# Sales count and revenue per store, computed inside the database.
STORE_SALES_QUERY = (
    "SELECT store_id, COUNT(*) AS sales, SUM(sale_total_price) AS revenue "
    "FROM fact_sale GROUP BY store_id"
)
