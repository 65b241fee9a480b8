"""The regular run: new files in, reports republished with them, changed months listed."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pytest

from starmart.model import REPORT_NAMES
from starmart.plans import etl
from starmart.sources import tables
from starmart.sources.tables import read_star

from feed_rows import csv_text, feed_frame, feed_row

# Made-up sales: file, number of the row in it, sale date, amount.
JANUARY = [("jan.csv", "1", "1/5/2024", "10.00"), ("jan.csv", "2", "1/9/2024", "5.50")]
FEBRUARY = [("feb.csv", "1", "2/1/2024", "7.25"), ("feb.csv", "2", "1/31/2024", "1.00")]


def _feed(spark, sales):
    return feed_frame(spark, [(name, feed_row(id=number, sale_date=day, sale_total_price=amount, customer_email=f"c{number}@shop.test"))
                              for name, number, day, amount in sales])


@pytest.fixture(scope="module")
def january(spark, tmp_path_factory):
    """A warehouse holding the January file, with its reports."""
    folder = tmp_path_factory.mktemp("january")
    (folder / "in").mkdir()
    (folder / "in" / "jan.csv").write_text(csv_text([
        feed_row(id=number, sale_date=day, sale_total_price=amount, customer_email=f"c{number}@shop.test")
        for _, number, day, amount in JANUARY]), encoding="utf-8")
    etl.star_load(spark, str(folder / "in"), str(folder / "wh"))
    etl.publish_warehouse_reports(spark, str(folder / "wh"))
    return folder / "wh"


@pytest.fixture
def warehouse(january, tmp_path):
    """A copy of the January warehouse that a test may change."""
    return str(shutil.copytree(january, tmp_path / "wh"))


def _reports(spark, warehouse):
    return {name: [tuple(row) for row in report.collect()] for name, report in read_star(spark, warehouse, REPORT_NAMES).items()}


CHANGES = {
    ("2024-01", "restated", Decimal("15.50"), Decimal("16.50"), 2, 3),
    ("2024-02", "new", None, Decimal("7.25"), None, 1),
}


def test_new_and_late_sales_change_their_months(spark, warehouse):
    changes = etl.update_warehouse_and_reports(spark, _feed(spark, JANUARY + FEBRUARY), warehouse)
    assert changes.columns == ["year_month", "status", "revenue_before", "revenue_after", "orders_before", "orders_after"]
    assert set(map(tuple, changes.collect())) == CHANGES
    after = _reports(spark, warehouse)
    assert [row[3:7] for row in sorted(after["time_sales_report"])] == [
        ("2024-01", Decimal("16.50"), 6, 3), ("2024-02", Decimal("7.25"), 2, 1)]
    assert etl.update_warehouse_and_reports(spark, _feed(spark, JANUARY + FEBRUARY), warehouse).count() == 0
    assert _reports(spark, warehouse) == after


@pytest.mark.parametrize("step", ["fact_sale", "store_sales_report", "published"])
def test_a_stopped_run_is_repeated_whole(spark, warehouse, monkeypatch, step):
    before, write = _reports(spark, warehouse), tables.write_table

    def stop(df, folder, name, mode="overwrite"):
        if name == step:
            raise KeyboardInterrupt
        return write(df, folder, name, mode)

    monkeypatch.setattr(etl, "write_table", stop)
    monkeypatch.setattr(tables, "write_table", stop)
    with pytest.raises(KeyboardInterrupt):
        etl.update_warehouse_and_reports(spark, _feed(spark, FEBRUARY), warehouse)
    monkeypatch.undo()
    assert _reports(spark, warehouse) == before
    assert read_star(spark, warehouse, ["fact_sale"])["fact_sale"].count() == 2
    assert set(map(tuple, etl.update_warehouse_and_reports(spark, _feed(spark, FEBRUARY), warehouse).collect())) == CHANGES
