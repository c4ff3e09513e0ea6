"""Several table snapshots published as one unit.

A version is written whole into a folder of its own; only then does a commit record name
it.  Readers take the version of the newest record, so they see all tables of a run or
none of them, and a run that stops half-way or is repeated changes nothing for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.sources.exports import path_exists

COMMITS = "number long, version string"


def newest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and name of the version to read; 0 and None before the first."""
    if not path_exists(spark, f"{folder}/commits"):
        return 0, None
    found = spark.read.schema(COMMITS).parquet(f"{folder}/commits").agg(F.max(F.struct("number", "version"))).first()[0]
    return (found["number"], found["version"]) if found else (0, None)


def publish(tables: Mapping[str, DataFrame], folder: str, divided_by: Mapping[str, Sequence[str]] | None = None) -> str:
    """Write ``tables`` by name as the new version under ``folder`` and return the version's path.

    ``divided_by`` names the columns that divide a table's files into folders.
    """
    spark = next(iter(tables.values())).sparkSession
    folder, version = folder.rstrip("/"), uuid.uuid4().hex
    for name, table in tables.items():
        table.write.partitionBy(*(divided_by or {}).get(name, ())).parquet(f"{folder}/versions/{version}/{name}.parquet")
    number = newest(spark, folder)[0] + 1
    # One row makes one file, which appears complete or not at all.
    spark.createDataFrame([(number, version)], COMMITS).coalesce(1).write.mode("append").parquet(f"{folder}/commits")
    return f"{folder}/versions/{version}"


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the newest version."""
    version = newest(spark, folder.rstrip("/"))[1]
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return spark.read.parquet(f"{folder.rstrip('/')}/versions/{version}/{name}.parquet")
