"""Bucketed global ranks equal the single-partition window, with ties, NULLs and empty input."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.model import FEED_COLUMNS
from starmart.operators.ranking import SortKey, asc, desc, global_dense_rank, ordered_row_number


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        a = None if rnd.random() < 0.1 else rnd.randint(0, 20)
        b = None if rnd.random() < 0.1 else rnd.choice(["x", "y", "z", "é", "Ω"])
        out.append((i, a, b))
    return out


def _plain(df, keys):
    return df.withColumn("expected", F.dense_rank().over(Window.orderBy(*[k.order() for k in keys])))


def test_dense_rank_matches_window_over_many_ranges(spark):
    df = spark.createDataFrame(_rows(400, 1), "i int, a int, b string")
    for keys in ([desc("a"), asc("b")], [asc("a"), desc("b")],
                 [SortKey("a", descending=True, nulls_first=True), SortKey("b", nulls_first=True)]):
        ranked = global_dense_rank(df, keys, "r", rows_per_range=7)
        got = {row["i"]: row["r"] for row in ranked.collect()}
        expected = {row["i"]: row["expected"] for row in _plain(df, keys).collect()}
        assert got == expected


def test_dense_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "i int, a int")
    assert global_dense_rank(df, [desc("a")], "r", rows_per_range=1).count() == 0


def test_dense_rank_keeps_every_row_of_a_hot_key(spark):
    rows = [(i, 5 if i % 3 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "i int, a int")
    ranked = global_dense_rank(df, [desc("a")], "r", rows_per_range=5)
    assert ranked.count() == 300
    expected = {r["i"]: r["expected"] for r in _plain(df, [desc("a")]).collect()}
    assert {r["i"]: r["r"] for r in ranked.collect()} == expected


def test_row_number_is_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(250, 2), "i int, a int, b string")
    numbered = ordered_row_number(df, [asc("a"), asc("i")], "n", rows_per_range=9)
    rows = numbered.collect()
    assert sorted(r["n"] for r in rows) == list(range(1, 251))
    by_number = [r for r in sorted(rows, key=lambda r: r["n"])]
    keys = [((r["a"] is None), r["a"] or 0, r["i"]) for r in by_number]
    assert keys == sorted(keys)
