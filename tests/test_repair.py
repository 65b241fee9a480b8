"""A damaged warehouse is repaired once, in one step."""

from __future__ import annotations

from starmart.model import STAR_TABLES, UNIQUE_KEYS
from starmart.plans.repair import ORPHANED_SALES, repair_warehouse
from starmart.sources.tables import read_star, write_tables

IDS = ["sale_date_id", "customer_id", "seller_id", "store_id", "supplier_id", "product_id", "pet_id"]


def test_copies_and_orphans_leave_and_conflicts_stay(spark, scratch):
    tables = {name: spark.createDataFrame([(1, "a"), (2, None), (2, None)], f"{UNIQUE_KEYS[name][0]} long, name string")
              for name in STAR_TABLES if name != "fact_sale"}
    tables["dim_store"] = spark.createDataFrame([(1, "a"), (1, "A"), (1, "a")], "store_id long, name string")
    sales = [(1, *[1] * 7), (1, *[1] * 7), (2, *[1] * 6, 9), (2, *[1] * 6, 9), (3, *[1] * 3, None, *[1] * 3), (4, *[1] * 7),
             (4, 2, *[1] * 6), (5, 7, 8, *[1] * 5)]
    tables["fact_sale"] = spark.createDataFrame(sales, "sale_id long, " + ", ".join(f"{name} long" for name in IDS))
    write_tables(tables, scratch)
    found = {row["table_name"]: tuple(row)[1:] for row in repair_warehouse(spark, scratch).collect()}
    usual = dict.fromkeys(STAR_TABLES, (3, 1, 0, 0, 2))
    assert found == usual | {"dim_store": (3, 1, 0, 2, 2), "fact_sale": (8, 2, 2, 2, 4)}
    again = {row["table_name"]: tuple(row)[1:4] for row in repair_warehouse(spark, scratch).collect()}
    assert again == {name: (row[4], 0, 0) for name, row in found.items()}
    kept = read_star(spark, scratch, ["fact_sale", ORPHANED_SALES])
    assert sorted(row["sale_id"] for row in kept["fact_sale"].collect()) == [1, 3, 4, 4]
    assert sorted(row["sale_id"] for row in kept[ORPHANED_SALES].collect()) == [2, 5]
