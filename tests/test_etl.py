"""Loads end to end: checked publishing, reruns, quarantine, incremental loads and upserts."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


from starmart.model import FEED_COLUMNS, WAREHOUSE_TABLES
from starmart.plans import etl, loads
from starmart.session import checkpoint_root
from starmart.sources import tables
from starmart.sources.tables import read_star

from feed_rows import csv_text, feed_frame, feed_row


def _clean_rows(offset: int = 0):
    rows = []
    for i in range(3):
        n = i + offset
        rows.append(feed_row(
            id=str(i + 1), customer_email=f"c{n}@shop.test", customer_pet_name=f"pet{n}",
            product_name=f"toy{n % 2}", sale_date=f"{1 + n % 12}/1{n % 9}/2024",
            sale_total_price=f"{10 + n}.50", sale_quantity=str(1 + n),
        ))
    return rows


def _files(folder, batches):
    os.makedirs(folder, exist_ok=True)
    for name, rows in batches:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(csv_text(rows))
    return folder


def _table(spark, warehouse, name):
    return read_star(spark, warehouse, [name])[name]


def _tables(spark, warehouse):
    return {n: sorted(tuple(r) for r in t.collect()) for n, t in read_star(spark, warehouse, WAREHOUSE_TABLES).items()}


def test_star_load_publishes_and_reruns_identically(spark, scratch):
    feed = _files(f"{scratch}/in", [("a.csv", _clean_rows(0)), ("b.csv", _clean_rows(3))])
    warehouse = f"{scratch}/wh"
    sizes = {r["table_name"]: r["row_count"] for r in etl.star_load(spark, feed, warehouse).collect()}
    assert sizes["staging"] == 6 and sizes["fact_sale"] == 6 and sizes["dim_customer"] == 6
    first = _tables(spark, warehouse)
    etl.star_load(spark, feed, warehouse)
    assert _tables(spark, warehouse) == first


def test_failed_load_keeps_previous_warehouse(spark, scratch):
    warehouse = f"{scratch}/wh"
    etl.star_load(spark, _files(f"{scratch}/good", [("a.csv", _clean_rows(0))]), warehouse)
    before = _tables(spark, warehouse)
    bad = _clean_rows(5)
    bad[0]["seller_email"] = None
    bad_feed = _files(f"{scratch}/bad", [("a.csv", bad)])
    with pytest.raises(etl.LoadFailed) as failure:
        etl.star_load(spark, bad_feed, warehouse)
    assert "load_reconciliation" in failure.value.failed
    assert _tables(spark, warehouse) == before
    refresh = etl.full_refresh(spark, bad_feed, warehouse).collect()
    assert {r["replaced"] for r in refresh} == {False}
    assert {r["table_name"]: r["row_count"] for r in refresh}["fact_sale"] == 3
    assert _tables(spark, warehouse) == before


def test_quarantine_sets_lost_rows_aside(spark, scratch):
    rows = _clean_rows(0)
    rows[1]["store_email"] = ""
    rows[2]["sale_date"] = "2/30/2024"
    feed = _files(f"{scratch}/in", [("a.csv", rows)])
    warehouse = f"{scratch}/wh"
    sizes = {r["table_name"]: r["row_count"] for r in etl.star_load_quarantine(spark, feed, warehouse).collect()}
    assert (sizes["staging"], sizes["fact_sale"], sizes["quarantine"]) == (3, 1, 2)
    reasons = sorted(r["reason"] for r in _table(spark, warehouse, "quarantine").collect())
    assert reasons == ["sale_date", "store_email"]


def test_quarantine_load_writes_only_tables_of_the_warehouse(spark, scratch):
    feed = _files(f"{scratch}/in", [("a.csv", _clean_rows(0))])
    etl.star_load_quarantine(spark, feed, f"{scratch}/wh")
    version, = (name for name in os.listdir(f"{scratch}/wh") if name.startswith("version-"))
    assert sorted(os.listdir(f"{scratch}/wh/{version}")) == sorted(
        f"{name}.parquet" for name in (*etl.QUARANTINE_TABLES, etl.LOADED_FILES))


def test_incremental_load_appends_once(spark, scratch):
    warehouse = f"{scratch}/wh"
    etl.star_load(spark, _files(f"{scratch}/in", [("a.csv", _clean_rows(0))]), warehouse)
    before = {n: _table(spark, warehouse, n).collect() for n in ("dim_customer", "fact_sale")}
    raw = feed_frame(spark, [("b.csv", r) for r in _clean_rows(2)])
    added = {r["table_name"]: r["rows_added"] for r in etl.incremental_star_load(spark, raw, warehouse).collect()}
    assert added["fact_sale"] == 3 and added["dim_customer"] == 2
    customers = _table(spark, warehouse, "dim_customer")
    assert set(before["dim_customer"]) <= set(customers.collect())
    assert sorted(r["customer_id"] for r in customers.collect()) == [1, 2, 3, 4, 5]
    fact_ids = sorted(r["sale_id"] for r in _table(spark, warehouse, "fact_sale").collect())
    assert fact_ids == [1, 2, 3, 4, 5, 6]
    again = etl.incremental_star_load(spark, raw, warehouse).collect()
    assert {r["rows_added"] for r in again} == {0}


def test_customer_upsert_keeps_known_rows(spark, scratch):
    existing = spark.createDataFrame(
        [(7, "A", "B", 30, "c0@shop.test", "X", None), (7, "A", "B", 30, "c0@shop.test", "X", None)],
        "customer_id long, first_name string, last_name string, age int, email string, country string, postal_code string")
    staged = loads.stage_to(feed_frame(spark, [("a.csv", r) for r in _clean_rows(0)]), f"{scratch}/st")
    merged = etl.upsert_dimension(existing, staged).collect()
    assert len(merged) == 4
    assert sorted(r["customer_id"] for r in merged) == [7, 7, 8, 9]
    assert [r["email"] for r in sorted(merged, key=lambda r: r["customer_id"])][2:] == ["c1@shop.test", "c2@shop.test"]
    merged_df = spark.createDataFrame(merged, existing.schema)
    assert etl.upsert_dimension(merged_df, staged).count() == 4


def test_incremental_load_writes_new_feed_rows_once(spark, scratch):
    warehouse, shared = f"{scratch}/wh", Path(checkpoint_root(spark).removeprefix("file:"))
    etl.star_load(spark, _files(f"{scratch}/in", [("a.csv", _clean_rows(0))]), warehouse)
    before = set(shared.iterdir())
    etl.incremental_star_load(spark, feed_frame(spark, [("b.csv", r) for r in _clean_rows(2)]), warehouse).collect()
    files = [file for folder in set(shared.iterdir()) - before for file in folder.rglob("*.parquet") if file.is_file()]
    whole = [file for file in files if set(FEED_COLUMNS) <= set(pq.read_schema(file).names)]
    assert sum(pq.read_metadata(file).num_rows for file in whole) == 3


def _amounts(spark, warehouse):
    return sorted(str(row["sale_total_price"]) for row in _table(spark, warehouse, "fact_sale").collect())


def test_full_and_incremental_loads_share_one_record_of_files(spark, scratch):
    batches = [("a b.csv", _clean_rows(0)), ("c.csv", _clean_rows(3))]
    both = feed_frame(spark, [(name, row) for name, rows in batches for row in rows])
    one, warehouse = _files(f"{scratch}/one", batches[:1]), f"{scratch}/wh"
    every = [f"{10 + n}.50" for n in range(6)]
    etl.star_load(spark, one, warehouse)
    etl.incremental_star_load(spark, both, warehouse)
    assert _amounts(spark, warehouse) == every
    # The refresh removes the sales of c.csv, so the next load has to bring them again.
    etl.full_refresh(spark, one, warehouse)
    assert _amounts(spark, warehouse) == every[:3]
    etl.incremental_star_load(spark, both, warehouse)
    assert _amounts(spark, warehouse) == every


def test_stopped_incremental_load_changes_nothing(spark, scratch, monkeypatch):
    warehouse = f"{scratch}/wh"
    etl.star_load(spark, _files(f"{scratch}/in", [("a.csv", _clean_rows(0))]), warehouse)
    first = [("b.csv", row) for row in _clean_rows(3)]

    def stop(*args, **options):
        raise KeyboardInterrupt

    monkeypatch.setattr(etl, "publish_version", stop)
    with pytest.raises(KeyboardInterrupt):
        etl.incremental_star_load(spark, feed_frame(spark, first), warehouse)
    monkeypatch.undo()
    assert len(_amounts(spark, warehouse)) == 3
    # Other files may come first; those of the stopped load are taken whenever they are delivered again.
    second = [("c.csv", row) for row in _clean_rows(6)[:2]]
    etl.incremental_star_load(spark, feed_frame(spark, second), warehouse)
    etl.incremental_star_load(spark, feed_frame(spark, first + second), warehouse)
    fact = _table(spark, warehouse, "fact_sale").collect()
    assert sorted(str(row["sale_total_price"]) for row in fact) == [f"{10 + n}.50" for n in range(8)]
    assert len({row["sale_id"] for row in fact}) == 8


def test_warehouse_switches_to_all_new_tables_or_none(spark, scratch, monkeypatch):
    warehouse = f"{scratch}/wh"
    etl.star_load(spark, _files(f"{scratch}/one", [("a.csv", _clean_rows(0))]), warehouse)
    before, write, written = _tables(spark, warehouse), tables.write_table, []

    def fail_at_the_fifth(df, folder, name, mode="overwrite"):
        written.append(name)
        if len(written) == 5:
            raise OSError("disk full")
        return write(df, folder, name, mode)

    monkeypatch.setattr(loads, "write_table", fail_at_the_fifth)
    with pytest.raises(OSError):
        etl.star_load(spark, _files(f"{scratch}/two", [("b.csv", _clean_rows(4))]), warehouse)
    monkeypatch.undo()
    assert _tables(spark, warehouse) == before


def test_wrong_declared_count_stops_before_staging(spark, scratch):
    feed, warehouse = _files(f"{scratch}/in", [("a b.csv", _clean_rows(0))]), f"{scratch}/wh"
    wrong = spark.createDataFrame([("a b.csv", 4)], "file_name string, declared_rows int")
    with pytest.raises(etl.LoadFailed, match="row_count_check"):
        etl.star_load(spark, feed, warehouse, declared=wrong)
    assert not os.path.exists(warehouse)
    right = spark.createDataFrame([("a b.csv", 3)], "file_name string, declared_rows int")
    assert etl.star_load(spark, feed, warehouse, declared=right).count() == 9
