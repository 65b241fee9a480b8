"""Parquet table folders: one ``<name>.parquet`` folder or file per table.

A warehouse that changes as a whole holds its tables in version folders.  Table
``published`` lists the folders that make up each table's current version: one after
a full build, and one more for each load that extended it.  A change adds all its
rows to that list in one file, so readers see all of its tables or none, and files
that readers have open are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import STAR_TABLES

PUBLISHED = "published"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str, names: Iterable[str] = STAR_TABLES) -> dict[str, DataFrame]:
    """Read the current version of warehouse tables from ``folder`` by name."""
    paths = _published_paths(spark, folder)
    return {name: spark.read.parquet(*paths.get(name, [table_path(folder, name)])) for name in names}


def _published_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    if not table_exists(spark, folder, PUBLISHED):
        return {}
    # Two changes that publish at once may take one number; the id then decides, for all tables alike.
    listed = read_table(spark, folder, PUBLISHED).withColumn("_change", F.struct("version", "change_id"))
    latest = listed.groupBy("name").agg(F.max("_change").alias("_change"))
    found: dict[str, list[str]] = {}
    for row in listed.join(latest, ["name", "_change"]).select("name", "path").orderBy("path").collect():
        found.setdefault(row["name"], []).append(f"{folder.rstrip('/')}/{row['path']}")
    return found


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the warehouse has a table ``name``, in a version folder or as a plain table."""
    return name in _published_paths(spark, folder) or table_exists(spark, folder, name)


def new_version_folder(folder: str) -> str:
    """A new folder inside the warehouse ``folder`` for the tables of one change."""
    return f"{folder.rstrip('/')}/version-{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, folder: str, version_folder: str, names: Iterable[str],
                    extended: Iterable[str] = ()) -> None:
    """Make tables of ``version_folder``, a folder inside ``folder``, current, all in one step.

    Those in ``names`` replace the current ones; those in ``extended`` are added to them.
    """
    version, current, root = 1, _published_paths(spark, folder), f"{folder.rstrip('/')}/"
    if table_exists(spark, folder, PUBLISHED):
        version += read_table(spark, folder, PUBLISHED).agg(F.max("version")).first()[0]
    inside, change = version_folder.removeprefix(root), uuid.uuid4().hex
    paths = [(name, table_path(inside, name)) for name in [*names, *extended]]
    for name in extended:
        if is_published(spark, folder, name):
            paths += [(name, path.removeprefix(root)) for path in current.get(name, [table_path(folder, name)])]
    rows = [(version, change, name, path) for name, path in paths]
    write_table(spark.createDataFrame(rows, "version long, change_id string, name string, path string").coalesce(1), folder,
                PUBLISHED, mode="append")


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as table ``name`` in ``folder`` and return its path."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether table ``name`` has been written to ``folder``."""
    try:
        read_table(spark, folder, name).schema
    except AnalysisException:
        return False
    return True


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write several tables to ``folder`` in the mapping's order."""
    return {name: write_table(df, folder, name) for name, df in tables.items()}
