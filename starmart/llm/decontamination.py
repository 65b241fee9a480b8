"""Find benchmark items inside documents of any length, with DataFrame functions only.

Test items are short and documents may be very long, so their similarity is tiny
even where an item is copied whole; what counts is the share of the item's word
shingles that the document contains.

Items are partitioned by the size of their shingle sets.  Each is represented by
its smallest hashed shingles (a bottom-k MinHash), with k set by the size: one
more than an item of that size may miss.  A document that contains enough of an
item must therefore contain one of them, and no match can be lost.  Documents
that contain one are checked against the item's whole shingle set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

#: Sketch rows that may be broadcast: about 100 MB with the items' shingles beside them.
BROADCAST_SHINGLES = 4_000_000


def with_shingles(table: DataFrame, row_id: str, text: str, width: int, name: str) -> DataFrame:
    """The id of each row and, as ``name``, the distinct hashes of its text's shingles of ``width`` words.

    Words are runs of letters and digits in lower case, so changes of case,
    punctuation and spacing hide nothing.  A text with fewer words has one
    shingle, its whole word sequence; a text without words, or NULL, has none.
    """
    # Each step is a column of its own, so that no step is worked out again for every shingle.
    words = table.select(F.col(row_id).alias("row_id"), F.split(F.lower(text), r"[^\p{L}\p{N}]+").alias("words"))
    hashed = words.select("row_id", F.transform(F.filter("words", lambda word: word != ""),
                                                lambda word: F.xxhash64(word)).alias("words"))
    rolled = F.transform(F.sequence(F.lit(0), F.size("words") - width),
                         lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(width))))
    return hashed.select("row_id", F.when(F.size("words") >= width, F.array_distinct(rolled)).when(
        F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<bigint>")).alias(name))


def item_sketches(items: DataFrame, width: int, percent: int, item_id: str = "item_id",
                  text: str = "text") -> DataFrame:
    """The smallest shingle hashes of each item that suffice to find it, beside its whole shingle set."""
    sized = (with_shingles(items, item_id, text, width, "item").withColumnRenamed("row_id", "item_id")
             .withColumn("size", F.size("item")).where("size > 0"))
    least = F.ceil(F.col("size") * percent / 100)
    smallest = F.slice(F.array_sort("item"), F.lit(1), (F.col("size") - least + 1).cast("int"))
    return sized.select("item_id", "item", F.explode(smallest).alias("shingle"))


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document and item of which it has at least ``percent`` hundredths of the shingles.

    Returns ``doc_id``, ``item_id`` and ``containment``.  Items with fewer than
    ``width`` words are found only in documents that hold nothing else.  Repeated
    rows of either table give one row; items and documents without words give none.
    """
    sketches = materialize(item_sketches(items, width, percent))
    rows = sketches.agg(F.coalesce(F.sum(F.size("item")), F.lit(0))).first()[0]
    found = with_shingles(docs, doc_id, text, width, "doc").withColumnRenamed("row_id", "doc_id")
    # explode() would have Spark test "doc" further down, where it works out every earlier step again for each shingle.
    if rows <= BROADCAST_SHINGLES:
        hits = found.select("doc_id", "doc", F.explode_outer("doc").alias("shingle")).join(F.broadcast(sketches), "shingle")
    else:
        # Single hashes are shuffled first; whole sets follow only for documents and items that share one.
        # Both are found again by hashes, which rows without an id have too.
        found = found.withColumn("key", F.xxhash64("doc_id", "doc"))
        keyed = sketches.withColumn("item_key", F.xxhash64("item_id", "item"))
        pairs = (found.select("key", F.explode_outer("doc").alias("shingle"))
                 .join(keyed.select("item_key", "shingle"), "shingle").select("key", "item_key").distinct())
        whole = keyed.select("item_key", "item_id", "item").dropDuplicates()
        hits = pairs.join(found, "key").join(whole, "item_key")
    return (hits.select("doc_id", "item_id", (F.size(F.array_intersect("doc", "item")) / F.size("item")).alias("containment"))
            .where(F.col("containment") * 100 >= percent)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
