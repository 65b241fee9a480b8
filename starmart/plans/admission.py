"""Admission of delivered files: each file is taken whole or set aside whole, with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.casting import blank_to_null
from starmart.functions.paths import delivered_name
from starmart.model import FEED_COLUMNS
from starmart.plans import loads
from starmart.session import materialize
from starmart.sources.csv import csv_shape, read_feed_csv
from starmart.sources.tables import new_version_folder, publish_version, read_table, write_table

#: Published together: staged rows of admitted files, rows of the others, and the decision on each file.
STAGING, REJECTED, DECISIONS = "staging", "rejected_rows", "file_decisions"


def content_digests(feed: DataFrame) -> DataFrame:
    """Per ``source_file``, a digest of its rows that does not depend on their order.

    Rows are compared as text, empty equal to NULL, and repeats count.  Each row's
    SHA-256 is cut into numbers of 60 bits, which are summed: files with equal digests
    hold the same rows, as surely as equal checksums of one file mean equal files.
    One row per file and task is shuffled.
    """
    row = F.sha2(F.to_json(F.struct(*(blank_to_null(F.col(name)).alias(name) for name in FEED_COLUMNS))), 256)

    def part(i: int) -> Column:
        return F.sum(F.conv(F.substring("_sha", 15 * i + 1, 15), 16, 10).cast("decimal(38,0)")).cast("string")

    return feed.select("source_file", row.alias("_sha")).groupBy("source_file").agg(
        F.concat_ws("/", F.count(F.lit(1)).cast("string"), *(part(i) for i in range(4))).alias("content"))


def decide_files(shape: DataFrame, digests: DataFrame, files: DataFrame) -> DataFrame:
    """One decision per file that was listed or delivered: ``file_name``, ``actual_rows``, ``decision``.

    The first reason that applies counts: ``missing``, ``unlisted``, ``bad_shape``,
    ``undeclared``, ``wrong_count`` or ``resent``; all other files are ``admitted``.
    Of files with equal rows that pass the other tests, the first received is admitted.
    """
    found = shape.join(digests, "source_file", "left").withColumnRenamed("source_file", "file_name")
    known = files.select("file_name", "received_at", F.col("declared_rows").cast("bigint"), F.lit(True).alias("_listed"))
    both = found.join(known, "file_name", "full_outer")
    reason = (F.when(F.col("records").isNull(), "missing").when(F.col("_listed").isNull(), "unlisted")
              .when(~F.col("header_ok") | (F.col("bad_records") > 0), "bad_shape")
              .when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") != F.col("records"), "wrong_count"))
    tested = both.select("file_name", "content", "received_at", F.coalesce("records", F.lit(0)).cast("bigint").alias("actual_rows"),
                         reason.alias("_reason"))
    # Empty files are no copies of each other; rejected ones are left out, so that they can't hide a good copy.
    same = F.when(F.col("_reason").isNull() & (F.col("actual_rows") > 0), F.col("content")).otherwise(F.col("file_name"))
    nth = F.row_number().over(Window.partitionBy(F.col("_reason").isNull(), same).orderBy("received_at", "file_name"))
    return tested.withColumn("_nth", nth).select(
        "file_name", "actual_rows",
        F.coalesce("_reason", F.when(F.col("_nth") > 1, "resent").otherwise("admitted")).alias("decision"))


def admit_feed_files(spark: SparkSession, paths, files: DataFrame, folder: str, **range_options) -> DataFrame:
    """Decide on every delivered CSV file, then stage the rows of the admitted ones alone.

    ``files`` lists the expected files (``file_name``, ``received_at``,
    ``declared_rows``).  Staging, the raw rows of all other files with the
    decision on them, and the decisions are published in ``folder`` in one step.
    Returns ``file_name``, ``actual_rows``, ``decision`` and ``staged_rows``.
    """
    feed = materialize(read_feed_csv(spark, paths).withColumn("source_file", delivered_name(F.col("source_file"))))
    decisions = materialize(decide_files(csv_shape(spark, paths), content_digests(feed), files))
    build = new_version_folder(folder)
    judged = decisions.select(F.col("file_name").alias("source_file"), "decision")
    admitted = judged.where("decision = 'admitted'").select("source_file")
    staged = loads.stage_to(feed.join(admitted, "source_file", "left_semi").select(*feed.columns), build, **range_options)
    write_table(feed.join(judged.where("decision <> 'admitted'"), "source_file"), build, REJECTED)
    counts = staged.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("staged_rows"))
    write_table(decisions.join(counts, "file_name", "left").select(
        "file_name", "actual_rows", "decision", F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows")),
        build, DECISIONS)
    publish_version(spark, folder, build, (STAGING, REJECTED, DECISIONS))
    return read_table(spark, build, DECISIONS)
