"""Language identification with hyperdimensional profiles of letter trigrams.

Every letter class owns a random vector of +1 and -1.  A trigram's vector is the
element-wise product of its three letter vectors, the first rotated twice and
the second once, so that order matters.  A text's vector is the sum of its
trigram vectors, and a language's prototype is the sum over its teaching texts.

Sums and dot products are linear.  The dot product of a text with a prototype is
therefore the sum, over the text's trigrams, of each trigram vector's dot
product with that prototype.  Those are tabulated once per model, so a text costs
one table lookup per letter and its long vector is never built.  Trigram vectors
are almost orthogonal, which gives the text's norm from its trigram counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists

#: Class 0 is any gap between words, 1 to 26 are a to z, the rest are shared by all other letters.
CLASSES = 40
TRIGRAMS = CLASSES ** 3
DIMENSIONS = 1024
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The class of each code point."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    points = np.arange(0x110000)
    classes = np.where(letters, 27 + points % (CLASSES - 27), 0).astype(np.int64)
    classes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return classes


def trigram_codes(text: str) -> np.ndarray:
    """The trigrams of a text's letters, lower-cased, with each gap between words as one sign."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    signs = np.concatenate([[0], _letter_classes()[points], [0]])
    signs = signs[(signs != 0) | (np.concatenate([[1], signs[:-1]]) != 0)]
    return (signs[:-2] * CLASSES + signs[1:-1]) * CLASSES + signs[2:]


def _letter_vectors(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter vectors for the first, second and third place of a trigram."""
    base = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (CLASSES, DIMENSIONS))
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, per trigram, its vector's cosine share with each language's prototype."""

    languages: tuple[str, ...]
    table: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The closest language of each text, and its cosine cut to 0..1."""
        names, scores = [], []
        for text in texts:
            codes = trigram_codes(text)
            if not len(codes) or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            dots = self.table[codes].sum(axis=0, dtype=np.float64)
            squares = np.bincount(codes)[codes].sum()
            best = int(dots.argmax())
            names.append(self.languages[best])
            scores.append(float(np.clip(dots[best] / np.sqrt(squares), 0, 1)))
        return names, scores


def fit(taught: DataFrame, text: str = "text", lang: str = "lang", seed: int = 7) -> LanguageModel:
    """Learn one prototype per language from every row of ``taught``.

    Rows without a language teach nothing.  Only trigram counts per language
    reach the driver: at most ``TRIGRAMS`` numbers for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(TRIGRAMS, np.int64))
        for batch in batches:
            names = iter(batch.column(1).to_pylist())
            for texts in text_lists(batch.column(0)):
                for one in texts:
                    codes = trigram_codes(one)
                    np.add.at(totals[next(names)], codes, 1)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"name": [name] * len(seen), "code": seen, "n": total[seen]})

    rows = (taught.where(F.col(lang).isNotNull()).select(text, lang)
            .mapInArrow(count, "name string, code long, n long")
            .groupBy("name", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(rows["name"].unique()))
    counts = np.zeros((len(languages), TRIGRAMS), np.float32)
    counts[np.searchsorted(languages, rows["name"].to_numpy(str)) if languages else [],
           rows["code"].to_numpy(int)] = rows["n"]
    return LanguageModel(languages, _cosine_table(counts, seed))


def _cosine_table(counts: np.ndarray, seed: int) -> np.ndarray:
    """Dot product of every trigram's unit vector with every unit prototype, one first letter at a time."""
    first, second, third = _letter_vectors(seed)
    pairs = (second[:, None, :] * third[None, :, :]).reshape(-1, DIMENSIONS)
    parts = counts.reshape(len(counts), CLASSES, CLASSES ** 2)
    prototypes = sum((parts[:, a] @ pairs) * first[a] for a in range(CLASSES))
    prototypes = prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    table = np.concatenate([pairs @ (prototypes * first[a]).T for a in range(CLASSES)])
    return (table / np.sqrt(DIMENSIONS)).astype(np.float32)


def detected(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a column of whole texts.

    NULL, empty and letterless texts get ``und`` and score 0; so does every text
    if the model was taught nothing.  Ties go to the first language by name.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names: list[str] = []
        scores: list[float] = []
        for part in text_lists(texts):
            found, how = model.predict(part)
            names += found
            scores += how
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return predict.asNondeterministic()(text)


def identify(docs: DataFrame, model: LanguageModel, *kept: Column) -> DataFrame:
    """One row per document: its id, the columns ``kept``, ``lang_pred`` and ``score``."""
    return (docs.select("doc_id", *kept, detected(F.col("text"), model).alias("_found"))
            .select("*", "_found.*").drop("_found"))
