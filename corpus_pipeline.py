"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order.  Each stage reads what the one before it
kept, written as Parquet in the shared scratch folder, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, language_id, near_duplicates, quality_ranking, sequence_packing
from starmart.llm.jobs import END_OF_DOCUMENT, tokenizer_file
from starmart.session import materialize
from starmart.sources.tables import read_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_key``, written out so that it stays; ids may be missing or repeated."""
    return materialize(docs.withColumn("row_key", F.monotonically_increasing_id()))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without letters go.

    If no document names its language, none can be told, and all texts with letters stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.detected(F.col("text"), model)
    return docs.where(found["lang_pred"] != language_id.UNDETERMINED)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are ranked above the line between good and poor."""
    model = quality_ranking.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_ranking.quality_score(F.col("text"), model) >= quality_ranking.LINE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id; those without an id come last."""
    docs = with_row_keys(docs)
    groups = near_duplicates.near_duplicates(docs, doc_id="row_key").select("row_key", "component_id")
    members = materialize(groups.join(docs.select("row_key", "doc_id"), "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = members.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = materialize(members.join(kept, "component_id").where("row_key != kept").select("row_key"))
    # Most documents stay, so the keys of the others are few; broadcast, they spare a shuffle of all texts.
    few = copies.count() <= near_duplicates.BROADCAST_IDS
    return docs.join(F.broadcast(copies) if few else copies, "row_key", "left_anti").drop("row_key")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    docs = with_row_keys(docs)
    leaks = decontamination.contained_items(docs, read_table(spark, sf_dir, "benchmark"), doc_id="row_key")
    leaks = materialize(leaks.select(F.col("doc_id").alias("row_key")).distinct())
    return docs.join(leaks, "row_key", "left_anti").drop("row_key")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024; one row per piece."""
    return sequence_packing.pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
