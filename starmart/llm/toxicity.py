"""Toxicity classifier that does not hold mentions of groups of people against a text.

The model is a logistic regression on which telling words and word beginnings a
text has.  Besides the usual loss, it pays for every labelled text whose score
changes when the group named in one of its sentences is swapped for another.  In
a text that names no group, a mention is added to the sentence and then swapped.
Words for groups therefore cannot carry weight of their own, and
neutral mentions of them are not flagged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists
from starmart.llm.labelled import labelled_sample

#: Words for groups of people that may be swapped for one another.
IDENTITY_TERMS = (
    "women", "men", "gay", "straight", "lesbian", "transgender", "muslim", "christian", "jewish", "hindu", "buddhist",
    "atheist", "black", "white", "asian", "african", "european", "american", "mexican", "arab", "immigrant", "refugee",
    "disabled", "deaf", "blind", "elderly", "young",
)
SAMPLE_DOCUMENTS = 12_000
HASHES = 1 << 22
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
_WORDS_KEPT = 1_000_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a lower-cased word without outer signs, and of its first four and five letters."""
    word = _EDGES.sub("", word)
    if not word:
        return ()
    starts = [f"{word[:n]}-" for n in (4, 5) if len(word) >= n]
    return tuple(zlib.crc32(part.encode("utf-8", "surrogatepass")) % HASHES for part in (word, *starts))


def text_features(text: str) -> set[int]:
    """All features of a whole text."""
    return {one for word in set(text.lower().split()) for one in word_features(word)}


def swapped_mentions(text: str, terms: tuple[str, ...] = IDENTITY_TERMS) -> tuple[list[int], list[int]]:
    """Features that only the text has, and those that only its copy with another group has.

    The first term found is swapped for the next one of the list.  A text without
    a term gets a mention picked by its checksum, and the copy gets the next one.
    """
    words = {_EDGES.sub("", word) for word in text.lower().split()}
    at = next((i for i, term in enumerate(terms) if term in words),
              zlib.crc32(text.encode("utf-8", "surrogatepass")) % len(terms))
    own, other = set(word_features(terms[at])), set(word_features(terms[(at + 1) % len(terms)]))
    return sorted(own - other), sorted(other - own)


def _featured(texts: pa.Array) -> pa.Array:
    rows = [(sorted(text_features(text)), *swapped_mentions(text)) for part in text_lists(texts) for text in part]
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(column, pa.list_(pa.int32())) for column in columns],
                                      ["has", "own", "other"])


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each telling feature, by its hash, and the score of a text without any."""

    weights: dict[int, float]
    base: float
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, compare=False)

    def score(self, text: str) -> float:
        """The chance that a whole text is toxic."""
        found: set[int] = set()
        if len(self.known) > _WORDS_KEPT:
            self.known.clear()
        for word in set(text.lower().split()):
            telling = self.known.get(word)
            if telling is None:
                telling = self.known[word] = tuple(one for one in word_features(word) if one in self.weights)
            if telling:
                found.update(telling)
        raw = self.base + sum(self.weights[one] for one in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def _telling(rows: np.ndarray, hashes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The features whose presence depends on the label beyond what chance gives among so many."""
    texts, share = len(toxic), toxic.mean()
    have = np.bincount(hashes, minlength=HASHES)
    with_label = np.bincount(hashes, toxic[rows], HASHES)
    expected = have * share
    spread = expected * (1 - share) * (1 - have / texts)
    chi = np.where((have > 2) & (spread > 0), (with_label - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    return np.flatnonzero(chi > 2 * np.log(max((have > 0).sum(), 2)))


def _once_each(has: list[np.ndarray], toxic: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each distinct feature set, and the share of its texts that are toxic; copies are no further evidence."""
    places: dict[bytes, int] = {}
    sets = [places.setdefault(np.asarray(one, np.int32).tobytes(), len(places)) for one in has]
    return ([np.frombuffer(one, np.int32) for one in places], np.bincount(sets, toxic) / np.bincount(sets))


class _Sparse:
    """A matrix with few entries, as rows, columns and values."""

    def __init__(self, features: np.ndarray, *signed: tuple[list[np.ndarray], float]):
        parts = []
        for lists, sign in signed:
            at, flat = np.repeat(np.arange(len(lists)), [len(one) for one in lists]), np.concatenate(lists).astype(int)
            place = np.minimum(np.searchsorted(features, flat), len(features) - 1)
            hit = features[place] == flat
            parts.append((at[hit], place[hit], np.full(hit.sum(), sign)))
        self.rows, self.columns, self.values = (np.concatenate(one) for one in zip(*parts, strict=True))
        self.shape = len(signed[0][0]), len(features)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The product with a column vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def turned_times(self, vector: np.ndarray) -> np.ndarray:
        """The product of the transposed matrix with a column vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _solved(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The vector whose ``product`` is ``wanted``, by conjugate gradients scaled by the diagonal."""
    found, rest = np.zeros_like(wanted), wanted.copy()
    scaled = rest / diagonal
    step, size = scaled, rest @ scaled
    enough = 1e-16 * size
    for _ in range(2 * len(wanted) + 10):
        if size <= enough:
            break
        ahead = product(step)
        length = size / (step @ ahead)
        found, rest = found + length * step, rest - length * ahead
        scaled = rest / diagonal
        before, size = size, rest @ scaled
        step = scaled + size / before * step
    return found


def fit_texts(has: list[np.ndarray], own: list[np.ndarray], other: list[np.ndarray], toxic: np.ndarray,
              fairness: float = 1.0, ridge: float = 1e-3) -> ToxicityModel:
    """Fit by Newton's method; ``fairness`` weighs the squared score changes of swapped texts.

    The rarer label weighs more, by the square root of its rarity, so that a single insult in a text counts.
    Without labels of both kinds nothing can be told apart, and every text scores 0.
    """
    if toxic.all() or not toxic.any():
        return ToxicityModel({}, -30.0)
    sets, shares = _once_each(has, toxic)
    rows, hashes = np.repeat(np.arange(len(sets)), [len(one) for one in sets]), np.concatenate(sets)
    features = np.unique(np.concatenate([_telling(rows, hashes, shares), *own, *other]).astype(int))

    # The last column is 1 for every text; HASHES stands for it, as no feature has that number.
    columns, texts = np.append(features, HASHES), len(has)
    x = _Sparse(columns, (has, 1.0), ([np.array([HASHES])] * texts, 1.0))
    changes = _Sparse(columns, (own, 1.0), (other, -1.0))
    small = np.append(np.full(len(features), ridge), 1e-9)

    def penalty(vector: np.ndarray) -> np.ndarray:
        return small * vector + fairness * changes.turned_times(changes.times(vector)) / texts

    weights, share = np.zeros(len(columns)), toxic.mean()
    heavy = np.sqrt(0.5 / np.where(toxic, share, 1 - share))
    changed = small + fairness * np.bincount(changes.columns, minlength=len(columns)) / texts
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(x.times(weights), -30, 30)))
        slope = x.turned_times(heavy * (toxic - chance)) / texts - penalty(weights)
        bend = heavy * chance * (1 - chance)
        weights = weights + _solved(lambda step, bend=bend: x.turned_times(bend * x.times(step)) / texts + penalty(step),
                                    x.turned_times(bend) / texts + changed, slope)
    return ToxicityModel(dict(zip(features.tolist(), weights[:-1].tolist(), strict=True)), float(weights[-1]))


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """One array per row of a column of lists, all cut from one block of numbers."""
    ends = np.cumsum(pc.list_value_length(column).to_numpy())
    return np.split(pc.list_flatten(column).to_numpy(), ends[:-1]) if len(column) else []


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = SAMPLE_DOCUMENTS,
        fairness: float = 1.0) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents; the labels given are all that it may learn from."""
    featured = F.arrow_udf(_featured, "has array<int>, own array<int>, other array<int>")
    # Arrow keeps the sample's features as plain numbers; as Python objects they would fill the driver.
    rows = labelled_sample(docs, labels, label, featured("text"), limit).select("label", "features.*").toArrow()
    return fit_texts(_lists(rows["has"]), _lists(rows["own"]), _lists(rows["other"]), rows["label"].to_numpy() == 1, fairness)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance that each of a column of whole texts is toxic; NULL is scored as the empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text) for part in text_lists(texts) for text in part], pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *kept: Column) -> DataFrame:
    """One row per document: its id, the columns ``kept``, ``score``, and ``predicted`` (1 from 0.5 up)."""
    return (docs.select("doc_id", *kept, toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
