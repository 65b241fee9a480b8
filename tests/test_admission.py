"""Delivered files are admitted or set aside whole."""

from __future__ import annotations

import os
from datetime import datetime

from starmart.plans.admission import DECISIONS, REJECTED, STAGING, admit_feed_files
from starmart.sources.tables import read_star

from feed_rows import csv_text, feed_row


def test_each_file_gets_the_first_reason_that_applies(spark, scratch):
    rows = [feed_row(id="1", product_name='say "hi", twice\nplease'), feed_row(id="2"), feed_row(id="2")]
    good = csv_text(rows)
    delivered = {
        "first (1).csv": good, "again.csv": csv_text(rows[::-1]), "more.csv": csv_text([*rows, rows[0]]),
        "fewer.csv": csv_text([rows[0], rows[1]]), "early.csv": good, "stranger.csv": good, "open.csv": good,
        "header.csv": good.replace("customer_age", "age", 1), "short.csv": good.replace(",sup@shop.test", "", 1),
    }
    os.makedirs(f"{scratch}/in")
    for name, text in delivered.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    declared = {"first (1).csv": 3, "again.csv": 3, "more.csv": 4, "fewer.csv": 2, "early.csv": 9, "open.csv": None, "header.csv": 3,
                "short.csv": 3, "absent.csv": 3}
    # early.csv came first, but it is not as declared, so it doesn't make later copies resent ones.
    received = {"early.csv": 1, "first (1).csv": 2}
    files = spark.createDataFrame([(name, datetime(2024, 1, received.get(name, 5)), count) for name, count in declared.items()],
                                  "file_name string, received_at timestamp, declared_rows int")
    found = {row["file_name"]: tuple(row)[1:] for row in admit_feed_files(spark, f"{scratch}/in", files, f"{scratch}/out").collect()}
    assert found == {
        "first (1).csv": (3, "admitted", 3), "again.csv": (3, "resent", 0), "more.csv": (4, "admitted", 4),
        "fewer.csv": (2, "admitted", 2), "early.csv": (3, "wrong_count", 0), "stranger.csv": (3, "unlisted", 0),
        "open.csv": (3, "undeclared", 0), "header.csv": (3, "bad_shape", 0), "short.csv": (3, "bad_shape", 0),
        "absent.csv": (0, "missing", 0)}
    tables = read_star(spark, f"{scratch}/out", [STAGING, REJECTED, DECISIONS])
    assert sorted(row["stage_id"] for row in tables[STAGING].collect()) == list(range(1, 10))
    assert {row["source_file"] for row in tables[STAGING].collect()} == {"first (1).csv", "more.csv", "fewer.csv"}
    assert tables[REJECTED].count() == 18 and tables[DECISIONS].count() == 10
