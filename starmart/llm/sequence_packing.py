"""Pack tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared piece lengths, as each token attends within its own document).  Pieces are
placed from the longest down, each into the open sequence where it leaves the
smallest weighted residual, or where its demand points most nearly along what is
left; every capacity holds at all times.

Only a row of a few numbers per piece is shuffled.  Pieces are dealt at random
to shards of about ``SHARD_PIECES``, each packed by one task.  A shard wastes at
most its last few sequences, which is a small share at any table size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists
from starmart.llm.text_encoder import text_encoder
from starmart.session import materialize

SHARD_PIECES = 16_384
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each residual weighs in the choice of a sequence."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 ** 2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    choice: str = "norm"


def cut(docs: DataFrame, tokenizer_file: str, end: int, longest: int, doc_id: str = "doc_id",
        text: str = "text") -> DataFrame:
    """Tokenize whole texts, add ``end`` to each, and cut those over ``longest`` tokens.

    All pieces of a document but the first have ``longest`` tokens.  A NULL or empty
    text is one piece that holds only ``end``.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            docs_left = iter(batch.column(0).to_pylist())
            for texts in text_lists(batch.column(1)):
                rows: list[tuple] = []
                for ids in encoder.encode(texts, end):
                    doc, raw = next(docs_left), ids.astype("<u4").tobytes()
                    bounds = [0, *range((len(ids) - 1) % longest + 1, len(ids) + 1, longest)]
                    rows += [(doc, i, a, b - a, zlib.crc32(raw[4 * a:4 * b]))
                             for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pieces, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    demands = np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=1) / limits
    if len(demands) and demands.max() > 1:
        raise ValueError("a piece alone exceeds a capacity")
    weights = np.array(capacity.weights)
    rest = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), np.int64)
    used = np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = opened = 0  # the first `count` rows of rest and names are the open sequences
    smallest = demands.min(axis=0) if len(demands) else limits
    for i in np.argsort(-lengths, kind="stable"):
        need = demands[i]
        left = rest[:count] - need
        fits = (left >= -1e-12).all(axis=1)
        if fits.any():
            if capacity.choice == "norm":
                cost = (left * left) @ weights
            else:
                cost = -(rest[:count] @ (weights * need))
            at = int(np.where(fits, cost, np.inf).argmin())
        else:
            at = count
            rest[at], names[at] = 1.0, opened
            count += 1
            opened += 1
        sequence[i], offset[i] = names[at], used[names[at]]
        used[names[at]] += lengths[i]
        rest[at] -= need
        if (rest[at] < smallest - 1e-12).any():  # nothing fits any more: the last open one takes its place
            count -= 1
            rest[at], names[at] = rest[count], names[count]
    return sequence, offset


def pack(pieces: DataFrame, shards: int, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``cut``; offsets leave no gap within a sequence.

    Repeated rows are packed once each.  An empty table gives an empty result.
    """
    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["shard"].to_numpy() * (1 << 32) + sequence, offset=offset).drop(
            columns="shard")

    # Pieces without an id would all go to a few shards by it.
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", unnamed), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, end: int, capacity: Capacity = Capacity(),
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece."""
    pieces = materialize(cut(docs, tokenizer_file, end, capacity.tokens, doc_id, text))
    return pack(pieces, max(1, -(-pieces.count() // SHARD_PIECES)), capacity)
