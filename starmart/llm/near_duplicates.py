"""Near-duplicate documents by b-bit MinHash, with every link confirmed on whole shingle sets.

1. Each document becomes 128 minima of its hashed shingle set, one per hash
   function.  Groups of four minima are band keys.  Two bits of a hash of
   every minimum are packed into a signature of 256 bits.
2. Documents with equal sets are one class from here on, named by its smallest id.
3. Classes that share a band key are candidates.  Two sets with a similarity of
   0.8 share none of the 32 keys once in 20 million pairs.
4. The share of equal low-bit pairs, corrected for those that are equal by chance,
   estimates the similarity.  Only pairs far below the wanted one are left out.
5. The others are compared on the whole sets of their texts.

Within a band key, all members are compared with one of them first.  Most end up
in its component, and no pair inside a component can change the result.
Only members outside it are then compared with that component, in blocks of bounded
size, and in the same way with each other.  Those that cannot have a link at all are spared: the
shingles that no other document in question has are counted, and two sets
cannot have more in common than the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists
from starmart.llm.components import connected_components
from starmart.llm.shingles import mix, shingle_sets
from starmart.session import materialize

HASHES, ROWS = 128, 4
BANDS = HASHES // ROWS
#: Standard deviations of the low-bit estimate by which a pair may fall short and still be compared.
SLACK = 6
#: Ids that may be broadcast, about 64 MB as a hash table.
BROADCAST_IDS = 2_000_000
_BATCH = 1 << 20
_BLOCK = 512
_PLANES = [f"plane{i}" for i in range(HASHES // 32)]
_SKETCH = ("id long, n_shingles long, set_a long, set_b long, keys array<long>, "
           + ", ".join(f"{plane} long" for plane in _PLANES))


def _minima(sets: list[np.ndarray], seed: int = 3) -> np.ndarray:
    """The minimum of each set under each hash function; all sets have members."""
    random = np.random.default_rng(seed)
    times = random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
    plus = random.integers(0, 1 << 32, HASHES, np.uint32)
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    return np.stack([np.minimum.reduceat(flat * a + b, starts) for a, b in zip(times, plus, strict=True)], axis=1)


def _sketched(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Two order-free sums that name a set, its band keys, and its low bits as 64-bit planes."""
    minima = _minima(sets)
    starts, flat = np.cumsum([0, *map(len, sets)])[:-1], np.concatenate(sets)
    names = [np.add.reduceat(mix(flat + np.uint64(salt)), starts) for salt in (1, 2)]
    wide = minima.astype(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), wide.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, :, i])
    # The hash functions have odd factors, so the raw low bits of two shingles would agree under all of them or none.
    mixed = mix(minima.astype(np.uint64))
    bits = np.concatenate([mixed & np.uint64(1), mixed >> np.uint64(1) & np.uint64(1)], axis=1).astype(np.uint8)
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.int64)
    return [*(name.view(np.int64) for name in names), keys.view(np.int64), *planes.T]


def _as_bytes(texts: list[str]) -> list[bytes]:
    """Texts with A to Z in lower case."""
    return [text.encode("utf-8", "surrogatepass").lower() for text in texts]


def sketch(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: set size, set name, band keys and packed low bits (NULL without shingles)."""
    names = [part.split()[0] for part in _SKETCH.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_lists(batch.column(1), _BATCH):
                sets = shingle_sets(_as_bytes(texts), width)
                sizes = np.array([len(one) for one in sets])
                ids, start = batch.column(0).slice(start, len(texts)), start + len(texts)
                full = sizes > 0
                where = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
                found = _sketched([one for one in sets if len(one)]) if full.any() else None
                if found is None:
                    columns = [pa.nulls(len(texts), pa.list_(pa.int64()) if n == "keys" else pa.int64()) for n in names[2:]]
                else:
                    columns = [(pa.FixedSizeListArray.from_arrays(pa.array(one.ravel()), BANDS).cast(pa.list_(pa.int64()))
                                if one.ndim == 2 else pa.array(np.ascontiguousarray(one))).take(where) for one in found]
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), *columns], names)

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(rows, _SKETCH)


def _estimate(a: str, b: str) -> Column:
    """Similarity from the share of equal two-bit values, less those equal by chance (one in four)."""
    half = len(_PLANES) // 2
    differ = sum((F.bit_count(F.col(f"{a}.{low}").bitwiseXOR(F.col(f"{b}.{low}"))
                              .bitwiseOR(F.col(f"{a}.{high}").bitwiseXOR(F.col(f"{b}.{high}"))))
                  for low, high in zip(_PLANES[:half], _PLANES[half:], strict=True)), F.lit(0))
    return (1 - differ / HASHES - 0.25) / 0.75


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The id and text of the documents with the given ids, written out.

    The ids are broadcast if they are few enough, which spares a shuffle of all texts; otherwise both sides are shuffled.
    """
    ids = materialize(ids.toDF("id").distinct())
    return materialize(docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi"))


def _own_shingles(texts: DataFrame, width: int) -> DataFrame:
    """How many shingles of each text are in no other of the texts (documents without any are left out)."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_lists(batch["text"], _BATCH):
                sets = shingle_sets(_as_bytes(part), width)
                ids, start = batch["id"].slice(start, len(part)), start + len(part)
                owner = np.repeat(np.arange(len(part)), [len(one) for one in sets])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(np.concatenate(sets).view(np.int64))],
                                                 ["id", "shingle"])

    return (texts.select("id", "text").mapInArrow(shingles, "id long, shingle long")
            .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
            .groupBy("id").agg(F.count("*").alias("own")))


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of class ids whose whole sets have at least ``percent`` hundredths in common."""
    wanted = percent / 100
    equal = 0.25 + 0.75 * wanted
    least = wanted - SLACK * (equal * (1 - equal) / HASHES) ** 0.5 / 0.75
    signed = classes.select("id", "n_shingles", F.struct(*_PLANES).alias("bits"))
    close = (pairs.join(signed.toDF("a", "size_a", "bits_a"), "a").join(signed.toDF("b", "size_b", "bits_b"), "b")
             .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
             .where(_estimate("bits_a", "bits_b") >= least).select("a", "b"))
    close = materialize(close)
    texts = _texts_of(docs, close.select("a").union(close.select("b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for left in text_lists(batch["text_a"], _BATCH):
                part = batch.slice(start, len(left))
                start += len(left)
                keep = []
                for one, other in zip(left, part["text_b"].to_pylist(), strict=True):
                    x, y = shingle_sets(_as_bytes([one, other]), width)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep))

    return (close.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def _links_left(postings: DataFrame, links: DataFrame, classes: DataFrame, docs: DataFrame, width: int,
                percent: int) -> DataFrame:
    """Links between classes that share a key but are not connected by ``links``.

    ``postings`` has a row for each class (``id``) and shared key, with the
    smallest id (``first``) of the key, which was compared with all others of the key.
    """
    found = materialize(connected_components(links))
    sizes = found.groupBy("component").agg(F.count("*").alias("nodes"))
    placed = (postings.join(found.join(sizes, "component").withColumnRenamed("node", "id"), "id", "left")
              .select("key", "id", F.coalesce("component", "id").alias("own"), F.coalesce("nodes", F.lit(1)).alias("nodes")))
    # The largest component of a key is its main one; among single documents it is the one already compared with all.
    largest = placed.groupBy("key").agg((-F.max(F.struct("nodes", -F.col("own")))["col2"]).alias("main"))
    placed = placed.join(largest, "key").drop("nodes")
    outside = materialize(placed.where("own != main"))
    mains = outside.select(F.col("main").alias("component")).distinct()
    inside = found.join(mains, "component", "left_semi").select("component", F.col("node").alias("id"))
    texts = _texts_of(docs, outside.select("id").union(inside.select("id")))
    room = (texts.join(classes.select("id", "n_shingles"), "id")
            .join(materialize(_own_shingles(texts, width)), "id", "left")
            .where((F.col("n_shingles") - F.coalesce("own", F.lit(0))) * 100 >= F.col("n_shingles") * percent))
    able = materialize(room.select("id", "text"))
    outside = materialize(outside.select(F.col("main").alias("component"), "id", "own").distinct().join(able, "id"))
    inside = inside.select("component", "id", F.col("component").alias("own")).join(able, "id")
    return _links_into(outside, inside.unionByName(outside), width, percent)


def _links_into(outside: DataFrame, inside: DataFrame, width: int, percent: int) -> DataFrame:
    """Links from documents of ``outside`` to those of ``inside`` with the same ``component`` beside them.

    Both sides are dealt into blocks of about ``_BLOCK`` documents, and one task
    compares one block with one other.  Of the links of a document into a block,
    one for each component (``own``) it leads to is returned, so no pairs are written out.
    """
    blocks = [side.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).alias(name))
              for side, name in ((outside, "n_out"), (inside, "n_in"))]
    sizes = materialize(blocks[0].join(blocks[1], "component"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(sizes, "component").withColumn(own, F.pmod(F.xxhash64("id"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty or len(right) < 2 and left["id"].isin(right["id"]).all():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sets = shingle_sets(_as_bytes(right["text"].tolist()), width)
        sizes, flat = np.array([len(one) for one in sets]), np.concatenate(sets)
        starts, links = np.cumsum([0, *sizes])[:-1], []
        ids, owners = right["id"].to_numpy(), right["own"].to_numpy()
        for doc, own, one in zip(left["id"], left["own"], shingle_sets(_as_bytes(left["text"].tolist()), width), strict=True):
            place = np.minimum(np.searchsorted(one, flat), len(one) - 1)
            common = np.add.reduceat((one[place] == flat).astype(np.int64), starts)
            linked = np.flatnonzero((100 * common >= percent * (len(one) + sizes - common)) & (owners != own))
            links += [(doc, ids[i]) for i in linked[np.unique(owners[linked], return_index=True)[1]]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    keys = ["component", "n_out", "n_in"]
    return (dealt(outside, "n_out", "n_in").groupBy(*keys)
            .cogroup(dealt(inside, "n_in", "n_out").groupBy(*keys)).applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if at least ``percent`` hundredths of their shingles of
    ``width`` words are common to both.  ``component_id`` is the smallest id that
    can be reached over links.  ``kept`` marks the document with that id.
    NULL, empty and blank texts have no shingles and are linked with nothing.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(sketch(docs, width, "id", "text"))
    members = sketches.where("n_shingles > 0").select("id", "set_a", "set_b")
    names = materialize(members.groupBy("set_a", "set_b").agg(F.min("id").alias("class")))
    classes = sketches.join(names.select(F.col("class").alias("id")), "id", "left_semi")
    postings = classes.select("id", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    postings = materialize(postings.join(shared, "key"))
    pairs = postings.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(_confirmed(pairs, classes, docs, width, percent))
    more = materialize(_links_left(postings, links, classes, docs, width, percent))
    found = materialize(connected_components(links.union(more)))
    by_class = names.join(found, names["class"] == found["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "class").alias("component_id"))
    return (sketches.select("id", "n_shingles", "set_a", "set_b").join(by_class, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(doc_id) == F.col("component_id")))
