"""Hard negatives against scoring every row, on vectors with ties, copies and odd components."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import hard_negatives
from starmart.llm.hard_negatives import mine_hard_negatives

# Columns beside the three that count carry names that the search uses inside.
SCHEMA = "vec_id long, embedding array<double>, label int, row string, part string, score double"


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 0.5) for row in rows], SCHEMA)


def _by_scoring_all(rows, every=5):
    usable = {(vec_id, tuple(vector), label) for vec_id, vector, label in rows
              if None not in (vec_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector)}
    whole = [(vec_id, [int(np.clip(np.floor(256 * x), -2**31, 2**31 - 1)) for x in vector], label) for vec_id, vector, label in usable]
    found = []
    for anchor in (row for row in whole if row[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(anchor[1], row[1])), row[0], row[2]) for row in whole if row is not anchor)
        for score, positive, _ in [row for row in scored if row[2] == anchor[2]][:5]:
            near = [row for row in scored if row[2] != anchor[2] and 50 * -score <= 100 * -row[0] <= 95 * -score][:3]
            found += [(anchor[0], positive, place, row[1], -score, -row[0]) for place, row in enumerate(near, 1)]
    return sorted(found)


def _mined(spark, rows, every=5):
    return sorted(map(tuple, mine_hard_negatives(_frame(spark, rows), F.col("vec_id") % every == 0).collect()))


def test_equals_scoring_every_row(spark, monkeypatch):
    # Small windows and blocks, so that rows and anchors are spread over many of them.
    for name, size in {"WINDOW_ROWS": 8, "TASK_ROWS": 90, "TASK_ANCHORS": 20}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2])) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(60)] + rows[:9]
    # The last rows have scores that a double can't hold exactly.
    rows += [(400, [0.0] * 6, 1)] + [(405 + i, [5e5 + rng.random() * 2e5, *rows[i][1][1:]], i % 2) for i in range(9)]
    expected = _by_scoring_all(rows)
    assert len(expected) > 100 and max(row[4] for row in expected) > 1 << 53
    assert _mined(spark, rows) == expected


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.8, 0.0], 2), (3, None, 2), (4, [0.8, None], 2), (5, [0.8, float("nan")], 2),
            (6, [0.8, float("inf")], 2), (7, [0.8, 0.0], None), (None, [0.8, 0.0], 2), (8, [0.7], 2)]
    # A vector that is too short counts as ending in zeros: 179 * 256 for the last row.
    assert _mined(spark, rows) == [(0, 1, 1, 2, 230 * 256, 204 * 256), (0, 1, 2, 8, 230 * 256, 179 * 256)]


def test_empty_table_and_no_anchors(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(1, [1.0], 1), (2, [1.0], 1)]) == []


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    rows = np.floor(256 * rng.normal(0, 1, (400, 4)))
    references = hard_negatives.choose_references(rows[:50], 5)
    norms, angles = hard_negatives._angles(rows, references)
    ranges = np.stack([np.concatenate([[n.min(), n.max()], a.min(0), a.max(0)])
                       for n, a in zip(np.split(norms, 40), np.split(angles, 40), strict=True)])
    lower, upper = hard_negatives._score_bounds(norms, angles, ranges)
    scores = (rows @ rows.T).reshape(400, 40, 10)
    assert (scores.max(2) <= upper).all() and (scores.min(2) >= lower).all()
