"""Tiny made-up feed rows for tests: every value invented, no real person or shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import FEED_COLUMNS, RAW_FEED_SCHEMA
from pyspark.sql import types as T


def feed_row(**values) -> dict:
    """A clean feed row (all text) with defaults for every column, overridden by ``values``."""
    row = {c: f"{c}-x" for c in FEED_COLUMNS}
    row.update({
        "id": "1", "customer_age": "30", "customer_email": "ann@shop.test",
        "customer_postal_code": "1000", "seller_email": "sam@shop.test", "seller_postal_code": "2000",
        "product_price": "9.99", "product_quantity": "5", "sale_date": "1/15/2024",
        "sale_customer_id": "1", "sale_seller_id": "1", "sale_product_id": "1", "sale_quantity": "2",
        "sale_total_price": "19.98", "store_email": "shop@shop.test", "store_state": "ST",
        "product_weight": "1.50", "product_rating": "4.5", "product_reviews": "10",
        "product_release_date": "1/1/2023", "product_expiry_date": "12/31/2025",
        "supplier_email": "sup@shop.test",
    })
    row.update(values)
    return row


def feed_frame(spark: SparkSession, rows: list[tuple[str, dict]]) -> DataFrame:
    """A raw feed DataFrame from (source_file, row) pairs."""
    schema = T.StructType([T.StructField("source_file", T.StringType(), False)] + RAW_FEED_SCHEMA.fields)
    data = [tuple([name] + [row.get(c) for c in FEED_COLUMNS]) for name, row in rows]
    return spark.createDataFrame(data, schema)


def csv_text(rows: list[dict], header: list[str] | None = None) -> str:
    """A feed CSV file: header line, then one record per row, quoted where needed."""

    def field(v):
        if v is None:
            return ""
        if any(ch in v for ch in ',"\n\r'):
            return '"' + v.replace('"', '""') + '"'
        return v

    lines = [",".join(header or list(FEED_COLUMNS))]
    lines += [",".join(field(r.get(c)) for c in FEED_COLUMNS) for r in rows]
    return "\n".join(lines) + "\n"
