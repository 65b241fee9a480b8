"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of hashed passages.

A text is cut into paragraphs, and those into passages of about four words, at
words chosen by their hash, so that an edit changes only the passages it touches.
Each passage digest is added to one cell in each third of a small table; a cell
holds the number, the sum and the checksum of its digests.  Subtracting
two tables leaves only what differs.  Cells with a single digest give it away, and
removing it from its other cells opens more of them.  If this stops early, the
texts differ in more passages than the table can hold, and both are sketched again
four times as large.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shingles import mix, word_hashes

#: Cells of a published fingerprint, a third of them for each hash function.
CELLS = 15
_RANGE_ROWS, _MOST_RANGES = 1024, 100_000
_BATCH_CHARS = 1 << 20
_SALTS = np.array([0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47, 0xD1B54A32D192ED03], np.uint64)


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all passages and the number of each one's text; a repeated passage has a new digest each time."""
    words, owner, breaks = word_hashes([text.encode("utf-8", "surrogatepass") for text in texts])
    if not len(words):
        return words, owner
    ends = breaks | (words % np.uint64(4) == 0) | np.append(owner[1:] != owner[:-1], True)
    starts = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
    place = (np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))).astype(np.uint64)
    digests, owner = np.add.reduceat(mix(words + place), starts), owner[starts]
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))
    seen = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return mix(digests + seen.astype(np.uint64) * _SALTS[0]), owner


class Sketches:
    """One table for each of many texts, all in the same flat arrays."""

    def __init__(self, digests: np.ndarray, owner: np.ndarray, cells: np.ndarray):
        self.cells = cells
        self.starts = np.cumsum(np.append(0, cells))[:-1]
        self.count = np.zeros(cells.sum(), np.int64)
        self.key, self.check = np.zeros((2, len(self.count)), np.uint64)
        self.add(digests, owner, np.ones(len(digests), np.int64))

    def add(self, digests: np.ndarray, owner: np.ndarray, times: np.ndarray) -> None:
        """Add each digest to its three cells, or remove it where ``times`` is -1."""
        third = (self.cells[owner] // 3).astype(np.uint64)
        signed = times.astype(np.uint64)
        for i, salt in enumerate(_SALTS):
            at = self.starts[owner] + (mix(digests ^ salt) % third + third * np.uint64(i)).astype(np.int64)
            np.add.at(self.count, at, times)
            np.add.at(self.key, at, digests * signed)
            np.add.at(self.check, at, (mix(digests) >> np.uint64(32)) * signed)

    def minus(self, other: Sketches) -> Sketches:
        """Subtract, cell by cell, the tables of another set of texts."""
        self.count -= other.count
        self.key -= other.key
        self.check -= other.check
        return self

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recover what is left: digests, their text numbers, and for each text whether its table was emptied."""
        table = np.repeat(np.arange(len(self.cells)), self.cells)
        digests, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at].astype(np.uint64)
            keys = self.key[at] * sign
            single = self.check[at] * sign == mix(keys) >> np.uint64(32)
            at, keys = at[single], keys[single]
            _, first = np.unique(mix(keys) + table[at].astype(np.uint64), return_index=True)
            at, keys = at[first], keys[first]
            if not len(at):
                break
            digests.append(keys)
            owners.append(table[at])
            self.add(keys, table[at], -self.count[at])
        return np.concatenate(digests), np.concatenate(owners), np.logical_and.reduceat(
            (self.count == 0) & (self.key == 0), self.starts)

    def written(self) -> list[str]:
        """Each table as text."""
        rows = np.rec.fromarrays([self.count.astype("<i4"), self.key.astype("<u8"), self.check.astype("<u4")])
        return [base64.b64encode(rows[start:start + cells].tobytes()).decode()
                for start, cells in zip(self.starts, self.cells, strict=True)]


def differences(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray],
                texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests that only one text of each pair has, and their pair numbers; larger tables until all are recovered."""
    left, cells = np.arange(texts), CELLS
    digests, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while len(left):
        sides = []
        for keys, owner in (one, other):
            place = np.full(texts, -1)
            place[left] = np.arange(len(left))
            here = place[owner] >= 0
            sides.append(Sketches(keys[here], place[owner[here]], np.full(len(left), cells)))
        found, owner, done = sides[0].minus(sides[1]).peel()
        whole = done[owner]
        digests.append(found[whole])
        owners.append(left[owner[whole]])
        left, cells = left[~done], cells * 4
    return np.concatenate(digests), np.concatenate(owners)


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """The share of the passages of both texts of each pair that are in both; 1 for two texts without any."""
    sizes = np.bincount(one[1], minlength=texts) + np.bincount(other[1], minlength=texts)
    apart = np.bincount(differences(one, other, texts)[1], minlength=texts)
    return 1 - apart / np.maximum(sizes, 1)


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of the following one, or all of it."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compared(rows: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    """Result rows for (id, text, following text)."""
    ids, texts, following = map(list, zip(*rows, strict=True))
    changed = [edited(text, other) for text, other in zip(texts, following, strict=True)]
    own, new, after = passages(texts), passages(changed), passages(following)
    fixed = np.full(len(rows), CELLS)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
        pa.array([hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in changed]),
        pa.array(Sketches(*own, fixed).written()), pa.array(Sketches(*new, fixed).written()),
        pa.array(likeness(own, new, len(rows))), pa.array(likeness(own, after, len(rows))),
    ], [part.split()[0] for part in _RESULT.split(", ")])


def _with_following(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of ``id``, each ended by a copy of the first document after it.

    Only the first id of each range, at most ``_MOST_RANGES`` numbers, reaches the driver.
    """
    ids = docs.select("id")
    count = ids.count()
    ranges = -(-count // max(_RANGE_ROWS, count // _MOST_RANGES)) or 1

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch.column(0).to_numpy().min() for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_pydict({"id": [min(found)]})

    firsts = np.array(sorted(row[0] for row in ids.repartitionByRange(ranges, "id").mapInArrow(lowest, "id long")
                             .collect()), np.int64)

    def places(column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False)
        own = np.searchsorted(firsts, values, "right") - 1
        first = firsts[own] == values
        rows = [[{"range": r, "copy": False}, {"range": (r - 1) % len(firsts), "copy": True}][:1 + f]
                for r, f in zip(own.tolist(), first.tolist(), strict=True)]
        return pa.array(rows, pa.list_(pa.struct([("range", pa.int32()), ("copy", pa.bool_())])))

    placed = docs.withColumn("place", F.explode(F.arrow_udf(places, "array<struct<range int, copy boolean>>")("id")))
    return (placed.select("place.range", "place.copy", "id", "text").repartitionById(ranges, "range")
            .sortWithinPartitions("range", "copy", "id", "text"))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, an edited version of it, and tell how alike they are.

    The edited version ends with the start of the next document in order of
    ``doc_id``; the first one follows the last.  ``near_edited`` and ``near_next``
    are the likeness to that version and to the next document.  A NULL text is
    an empty one.  Rows with equal ids follow each other in the order of their
    texts, and rows without an id come first.
    """
    lowest = -(1 << 63)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ready, size = None, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if before and not before[1] and before[0] == row[0]:
                    ready.append((None if before[2] == lowest else before[2], before[3], row[3]))
                    size += len(before[3]) + len(row[3])
                before = row
                if size > _BATCH_CHARS:
                    yield _compared(ready)
                    ready, size = [], 0
        if ready:
            yield _compared(ready)

    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(lowest)).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return _with_following(docs).mapInArrow(rows, _RESULT)
