"""Mine hard negatives for contrastive training by exact search with angular bounds.

For an anchor vector, the rows of its own label that score highest are its positives.
A hard negative of a positive has another label and scores a little lower than it.
Scores are inner products of vectors rounded to whole numbers, so results are exact.

Most rows need no score.  Every vector's angles to a few reference directions are
known, and rows that lie close together share a window, which stores the range of
these angles and of the norms.  By the triangle inequality the angle between an
anchor and anything in a window is at least the difference of their angles to a
reference, and at most the sum.  Times the norms, that bounds the score; only windows
whose bounds overlap what an anchor still looks for are scored.

Anchors are a stated set of queries.  They meet the windows in blocks of bounded size,
so neither a frequent label nor a vector with many copies gathers in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Components times this, rounded down, are the whole numbers that scores are made of.
SCALE = 256
#: Reference directions, chosen from at most this many rows.  Neither changes a result.
REFERENCES, REFERENCE_SAMPLE = 12, 2_000
#: Rows of a window, and the most rows and anchors that a task holds at once.
WINDOW_ROWS, TASK_ROWS, TASK_ANCHORS = 256, 65_536, 8_192

# Anchors that look at a window together.
_TOGETHER = 256
# Fewest rows worth a task of their own.
_LEAST_ROWS = 4_096
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
# Computed angles are off by less than this, even close to 0 and to half a turn.
_ANGLE_SLACK = 1e-7
_EXACT_FLOAT = float(1 << 53)


def _rounded(vectors: np.ndarray) -> np.ndarray:
    """Scaled components rounded down; those beyond 32 bits are held at that limit."""
    return np.clip(np.floor(SCALE * vectors.astype(np.float64)), -(1 << 31), (1 << 31) - 1)


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's norm, and its angle to every reference."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ references.T / np.maximum(norms, 1e-300)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def choose_references(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors far from each other: each next one is the sample vector furthest from those before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.zeros((1, sample.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _matrix(cells: pa.Array | pd.Series, kind: type) -> np.ndarray:
    """One row per cell of a column of packed numbers."""
    values = cells.to_pylist() if isinstance(cells, pa.Array) else list(cells)
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _placer(references: np.ndarray):
    """Round vectors, and place each by its nearest reference and the angle to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _rounded(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
            _, angles = _angles(vectors, references)
            places = angles.argmin(axis=1) * 4 + angles.min(axis=1)
            packed = pa.array([row.tobytes() for row in vectors.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in ("id", "row", "label", "anchor")), pa.array(places), packed],
                                             names=["id", "row", "label", "anchor", "place", "vector"])

    return place


def _window_maker(references: np.ndarray):
    """Pack sorted rows into windows, each with the range of its norms and angles; copies of a row count once."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = batch["row"].to_numpy()
            new = np.append(rows[:1] != last, rows[1:] != rows[:-1])
            fresh, last = np.flatnonzero(new[:len(rows)]), rows[-1] if len(rows) else last
            for start in range(0, len(fresh), WINDOW_ROWS):
                window = batch.take(pa.array(fresh[start:start + WINDOW_ROWS]))
                norms, angles = _angles(_matrix(window["vector"], np.int32).astype(np.float64), references)
                ranges = np.concatenate([[norms.min(), norms.max()], angles.min(axis=0), angles.max(axis=0)])
                numbers = np.stack([window[name].to_numpy() for name in ("id", "row", "label")])
                yield pa.RecordBatch.from_pydict({
                    "part": window["part"].slice(0, 1), "rows": [numbers.tobytes()], "ranges": [ranges.tobytes()],
                    "vectors": [b"".join(window["vector"].to_pylist())]})

    return pack


def _score_bounds(norms: np.ndarray, angles: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any row of each window."""
    least, most = ranges[:, 0], ranges[:, 1]
    lows, highs = np.split(ranges[:, 2:], 2, axis=1)
    near, far = np.zeros((len(norms), len(ranges))), np.full((len(norms), len(ranges)), np.pi)
    for own, low, high in zip(angles.T, lows.T, highs.T, strict=True):
        own = own[:, None]
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    top, bottom = np.cos(np.maximum(near - _ANGLE_SLACK, 0)), np.cos(np.minimum(far + _ANGLE_SLACK, np.pi))
    upper = norms[:, None] * np.where(top > 0, most, least) * top
    lower = norms[:, None] * np.where(bottom > 0, least, most) * bottom
    slack = 1 + 1e-9 * norms[:, None] * most
    return lower - slack, upper + slack


def _scores(anchors: np.ndarray, vectors: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 62 bits are held at that limit."""
    if largest < _EXACT_FLOAT:
        return anchors @ vectors.T
    exact = anchors.astype(np.int64).astype(object) @ vectors.T.astype(np.int64).astype(object)
    return np.clip(exact, _LOWEST + 1, _HIGHEST - 1).astype(np.int64)


def _searcher(references: np.ndarray, count: int, same_label: bool):
    """For each request, the ``count`` best rows of one part whose score lies between ``low`` and ``high``."""
    def search(windows: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        columns = ["request", "other_id", "score"]
        if windows.empty or requests.empty:
            return pd.DataFrame({name: np.zeros(0, np.int64) for name in columns})
        ranges = _matrix(windows["ranges"], np.float64)
        asked = _matrix(requests["vector"], np.int32).astype(np.float64)
        norms, angles = _angles(asked, references)
        best_score = np.full((len(requests), count), _LOWEST)
        best_id = np.full((len(requests), count), np.iinfo(np.int64).max)
        low, high, own_row, own_label = (requests[name].to_numpy() for name in ("low", "high", "row", "label"))
        near_first = np.lexsort(angles.T[:1])
        for start in range(0, len(requests), _TOGETHER):
            group = near_first[start:start + _TOGETHER]
            lower, upper = _score_bounds(norms[group], angles[group], ranges)
            for w in np.argsort(-upper.max(axis=0)):
                floor = np.maximum(low[group], best_score[group, -1])
                open_here = (upper[:, w] >= floor) & (lower[:, w] <= high[group])
                if not open_here.any():
                    continue
                who, floor = group[open_here], floor[open_here]
                vectors = np.frombuffer(windows["vectors"].iat[w], np.int32).reshape(-1, asked.shape[1]).astype(np.float64)
                ids, rows, labels = np.frombuffer(windows["rows"].iat[w], np.int64).reshape(3, -1)
                scores = _scores(asked[who], vectors, norms[who].max() * ranges[w, 1])
                fits = (scores >= floor[:, None]) & (scores <= high[who, None])
                fits &= ((labels == own_label[who, None]) == same_label) & (rows != own_row[who, None])
                at, column = np.nonzero(fits)
                if len(at):
                    _keep_best(best_score, best_id, who[at], scores[at, column].astype(np.int64), ids[column])
        request, place = np.nonzero(best_score > _LOWEST)
        return pd.DataFrame({"request": requests["request"].to_numpy()[request], "other_id": best_id[request, place],
                             "score": best_score[request, place]})[columns]

    return search


def _keep_best(best_score: np.ndarray, best_id: np.ndarray, who: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
    """Merge new candidates into the best ones: higher scores first, then smaller ids."""
    count, touched = best_score.shape[1], np.unique(who)
    owner = np.concatenate([who, np.repeat(touched, count)])
    score, ids = np.concatenate([score, best_score[touched].ravel()]), np.concatenate([ids, best_id[touched].ravel()])
    order = np.lexsort((ids, -score, owner))
    first = np.searchsorted(owner[order], touched)
    chosen = order[first[:, None] + np.arange(count)]
    best_score[touched], best_id[touched] = score[chosen], ids[chosen]


def _best(windows: DataFrame, requests: DataFrame, parts: int, blocks: int, references: np.ndarray, count: int,
          same_label: bool) -> DataFrame:
    """``request``, ``place`` from 1, ``other_id`` and ``score`` of the best rows of all parts."""
    def each(number: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    asked = requests.select("*", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), each(parts, "part"))
    found = (windows.select("*", each(blocks, "block")).groupBy("part", "block")
             .cogroup(asked.groupBy("part", "block"))
             .applyInPandas(_searcher(references, count, same_label), "request long, other_id long, score long"))
    place = F.row_number().over(Window.partitionBy("request").orderBy(F.desc("score"), "other_id"))
    return found.select("*", place.alias("place")).where(F.col("place") <= count)


def _share(score: Column, percent: int, up: bool) -> Column:
    """``percent`` hundredths of a whole number, rounded up or down, without leaving 64 bits."""
    rest = F.pmod(score, F.lit(100))
    hundreds = F.call_function("div", score - rest, F.lit(100))
    return hundreds * percent + F.call_function("div", rest * percent + (99 if up else 0), F.lit(100))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        lowest_percent: int = 50, highest_percent: int = 95, vec_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """The hard negatives of each anchor's positives.

    ``anchors`` tells which rows are anchors.  An anchor's positives are the first
    ``positives`` other rows of its label, higher scores first, then smaller ids.  For
    each, the first ``negatives`` rows of other labels are returned whose score is
    between the two percentages of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, and those with a component that is NULL or not
    finite, take no part.  Shorter vectors count as ending in zeros.  Copies of a row
    count once; rows that share an id but differ are rows of their own.
    """
    cells, plain = F.col(vector), F.col(vec_id).isNotNull() & F.col(label).isNotNull()
    finite = ~F.exists(cells, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    taking_part = vectors.where(plain & cells.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("id"), F.xxhash64(vec_id, label, vector).alias("row"), F.xxhash64(label).alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), cells.cast("array<double>").alias("vector"))
    rows, asking, width = taking_part.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)
    padded = taking_part.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    sample = [row[0] for row in padded.orderBy(F.xxhash64("row"), "row").limit(REFERENCE_SAMPLE).select("vector").collect()]
    references = choose_references(_rounded(np.array(sample).reshape(-1, width)))

    placed = padded.mapInArrow(_placer(references), "id long, row long, label long, anchor boolean, place double, vector binary")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(rows / TASK_ROWS), min(cores, math.ceil(rows / _LEAST_ROWS)))
    order = ["place", "id", "row"]
    windows = materialize(
        placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .select("id", "row", "label", "vector", F.spark_partition_id().alias("part"))
        .mapInArrow(_window_maker(references), "part int, rows binary, ranges binary, vectors binary"))
    parts = (windows.agg(F.max("part")).first()[0] or 0) + 1
    blocks = max(1, math.ceil(asking / TASK_ANCHORS))

    asked = materialize(placed.where("anchor").select("id", "row", "label", "vector").dropDuplicates(["row"]))
    first = asked.select(F.col("row").alias("request"), "row", "label", "vector", F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high"))
    paired = materialize(_best(windows, first, parts, blocks, references, positives, True).select(
        F.col("request").alias("row"), F.col("place").alias("positive"), F.col("other_id").alias("positive_id"),
        F.col("score").alias("positive_score"), F.xxhash64("request", "place").alias("request")))
    second = paired.join(asked, "row").select(
        "request", "row", "label", "vector", _share(F.col("positive_score"), lowest_percent, True).alias("low"),
        _share(F.col("positive_score"), highest_percent, False).alias("high")).where("low <= high")
    found = _best(windows, second, parts, blocks, references, negatives, False)
    return found.join(paired, "request").join(asked.select("row", F.col("id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
