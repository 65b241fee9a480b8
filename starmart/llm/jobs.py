"""Each operator applied to a folder of tables, as functions of ``(spark, folder)``.

The folder holds ``documents``, ``labels``, ``pages`` and ``benchmark``.  The
tokenizer file ``byte_bpe_50k.json`` is looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    page_text,
    quality_ranking,
    revision_sketch,
    sequence_packing,
    token_counts,
    token_records,
    toxicity,
)
from starmart.session import scratch_path
from starmart.sources.tables import read_table

#: The id that ends every document in token files and packed sequences.
END_OF_DOCUMENT = 2


def tokenizer_file() -> str:
    """The byte-level tokenizer that all token operators use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from teaching; those without an id always are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def revision_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    return revision_sketch.compare_with_edits(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return page_text.extract_text(pages, page_text.fit(pages))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=4)


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to record files, and describe each document from what the files hold."""
    files = token_records.write_records(read_table(spark, folder, "documents"), scratch_path(spark, "token-records"),
                                        tokenizer_file(), END_OF_DOCUMENT)
    return token_records.read_records(files, tokenizer_file())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return sequence_packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), END_OF_DOCUMENT)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels."""
    docs, held = read_table(spark, folder, "documents"), held_out(5, 0)
    model = quality_ranking.fit(docs, read_table(spark, folder, "labels").where(~held))
    return quality_ranking.score_quality(docs, model, held.alias("held_out"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    docs, held = read_table(spark, folder, "documents"), held_out(5, 0)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held))
    return toxicity.score_toxicity(docs, model, held.alias("held_out"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs, held = read_table(spark, folder, "documents"), held_out(4, 2)
    return language_id.identify(docs, language_id.fit(docs.where(~held)), held.alias("held_out"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed one sequence of 1024."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file())


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))
