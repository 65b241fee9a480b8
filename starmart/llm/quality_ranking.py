"""Document quality by Bradley-Terry ranking of preference pairs.

Each labelled good document is preferred to each labelled poor one.  The chance
that one document beats another is the logistic function of the difference of
their scores, and a score is a weighted sum of steps of a few plain text
measures.  The weights minimise the logistic loss over pairs.  The line between
good and poor is the quantile of the training scores at the share of poor labels.

All labelled documents are learned from.  They are shuffled once and dealt into groups of
``GROUP``, and within a group every good document meets every poor one, so the pairs grow
with the documents and not with their square.  Each step of the fit adds up the groups
in Spark's tasks; only sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists
from starmart.session import materialize

#: The score that documents on the line between good and poor get.
LINE = 0.3
GROUP = 2048
STEPS = 12


def _byte_kinds() -> np.ndarray:
    """Lower case, upper case, digit, white space, sentence mark, other sign, beyond ASCII."""
    kinds = np.full(256, 5)
    kinds[128:] = 6
    for kind, signs in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t\n\r\x0b\x0c", b".,;:?'\"()-")):
        kinds[list(signs)] = kind
    return kinds


_KINDS = _byte_kinds()


def measures(text: str) -> list[float]:
    """Length, repetition, word shape and sign shares of a whole text."""
    words = text.split()
    lines = text.split("\n")
    count = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    kinds = np.bincount(_KINDS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)], minlength=7)
    letters = max(kinds[0] + kinds[1] + kinds[6], 1)
    return [
        np.log1p(len(words)), len(set(words)) / count, sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines), lengths.sum() / count, (lengths <= 3).sum() / count,
        (lengths == 1).sum() / count, kinds[1] / letters, kinds[2] / letters, kinds[4] / count, kinds[5] / count,
    ]


def _measured(texts: pa.Array) -> pa.Array:
    return pa.array([measures(text) for part in text_lists(texts) for text in part], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Step edges of each measure, the weight of each step, and the score of the line."""

    edges: np.ndarray
    weights: np.ndarray
    line: float

    def steps(self, measured: np.ndarray) -> np.ndarray:
        """1 for each edge that a measure exceeds."""
        return (measured[:, :, None] > self.edges).reshape(len(measured), self.edges.size).astype(float)

    def raw(self, measured: np.ndarray) -> np.ndarray:
        """Weighted sums of steps."""
        return self.steps(measured) @ self.weights

    def scores(self, measured: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1, ``LINE`` on the line."""
        raw = self.raw(measured) - self.line + np.log(LINE / (1 - LINE))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(measures("")))


def pair_sums(measured: np.ndarray, good: np.ndarray, model: QualityModel) -> np.ndarray:
    """Number of pairs of a good and a poor document, then slope and bend of their logistic loss, in one row."""
    better, worse = model.steps(measured[good]), model.steps(measured[~good])
    lose = 1 / (1 + np.exp(np.clip((better @ model.weights)[:, None] - worse @ model.weights, -30, 30)))
    bends = lose * (1 - lose)
    slope = lose.sum(axis=1) @ better - lose.sum(axis=0) @ worse
    across = better.T @ bends @ worse
    bend = (better.T * bends.sum(axis=1)) @ better + (worse.T * bends.sum(axis=0)) @ worse - across - across.T
    return np.concatenate([[lose.size], slope, bend.ravel()])


def _all_pair_sums(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """The sums of all groups; each task returns one row."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + model.weights.size + model.weights.size ** 2)
        for batch in batches:
            measured, good = _matrix(batch["features"]), batch["label"].to_numpy() == 1
            for start in range(0, len(good), GROUP):
                total += pair_sums(measured[start:start + GROUP], good[start:start + GROUP], model)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    return sum((np.array(row["sums"]) for row in rows.mapInArrow(add, "sums array<double>").toLocalIterator()),
               np.zeros(1 + model.weights.size + model.weights.size ** 2))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", ridge: float = 1e-3) -> QualityModel:
    """Learn from all labelled documents; the labels given are all that it may learn from.

    Without labels of both kinds there is no pair: all weights are 0 and every
    document counts as good.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    # Measured before the join, so that no text is shuffled.  The hash mixes documents that stand together in the table.
    measured = docs.select("doc_id", F.arrow_udf(_measured, "array<double>")("text").alias("features")).join(known, "doc_id")
    mixed = F.xxhash64("doc_id")
    rows = materialize(measured.repartition(mixed).sortWithinPartitions(mixed, "doc_id").select("label", "features"))
    width, places = len(measures("")), np.linspace(0.02, 0.98, STEPS).tolist()
    found = rows.agg(F.count("*").alias("all"), F.count_if(F.col("label") != 1).alias("poor"),
                     *(F.percentile_approx(F.get("features", F.lit(i)), places, 10_000).alias(f"edges{i}") for i in range(width))).first()
    if found["poor"] in (0, found["all"]):
        return QualityModel(np.zeros((width, STEPS)), np.zeros(width * STEPS), -1.0)
    model = QualityModel(np.array([found[f"edges{i}"] for i in range(width)]), np.zeros(width * STEPS), 0.0)
    for _ in range(12):  # Newton's method
        pairs, *sums = _all_pair_sums(rows, model)
        slope, bend = np.array(sums[:width * STEPS]), np.array(sums[width * STEPS:]).reshape(width * STEPS, -1)
        change = np.linalg.solve(bend / max(pairs, 1) + ridge * np.eye(width * STEPS), slope / max(pairs, 1) - ridge * model.weights)
        model = replace(model, weights=model.weights + change)
        if np.abs(change).max() < 1e-4:
            break
    raw = materialize(rows.select(F.arrow_udf(lambda features: pa.array(model.raw(_matrix(features))), "double")("features").alias("raw")))
    below = raw.agg(F.percentile_approx("raw", found["poor"] / found["all"], 100_000)).first()[0]
    above = raw.where(F.col("raw") > below).agg(F.min("raw")).first()[0]
    return replace(model, line=float(below if above is None else (below + above) / 2))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a column of whole texts; NULL is scored as the empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(np.array([measures(text) for text in part])) for part in text_lists(texts)]
        return pa.array(np.concatenate([*parts, []]), pa.float64())

    return score.asNondeterministic()(text)


def score_quality(docs: DataFrame, model: QualityModel, *kept: Column) -> DataFrame:
    """One row per document: its id, the columns ``kept``, ``score``, and ``predicted`` (1 from ``LINE`` up)."""
    return (docs.select("doc_id", *kept, quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LINE).cast("int")))
