"""Reading corpus tables and drawing bounded training samples."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.session import checkpointed


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept for testing: CRC-32 of its id as text leaves remainder 0 by 5."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, or all of a smaller class.

    A row is taken by a hash of its key, so a rerun takes the same rows.
    """
    sizes = rows.groupBy(label).agg(F.count("*").alias("_size"))
    share = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(sizes, label).where(share < per_class / F.col("_size")).drop("_size")


def sent_if_small(table: DataFrame, rows: int = 1 << 18) -> DataFrame:
    """``table`` computed once, and marked for broadcast if it is counted to have at most ``rows`` (narrow) rows."""
    table = checkpointed(table)
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def with_own_ids(documents: DataFrame, out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with an integer ``out`` that rows share only if id and text are equal.

    It is the id itself, unless that is null or stands for several texts: then it is
    made from id and text, and larger than ids below 2^62.
    """
    mark = F.xxhash64(key, text)
    made = mark.bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    shared = checkpointed(documents.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_shared"))
                          .agg(F.min(mark).alias("a"), F.max(mark).alias("b")).where("a <> b").select("_shared"))
    own = F.col(key).cast("long")
    if shared.isEmpty():
        return documents.withColumn(out, F.coalesce(own, made))
    return documents.join(shared, F.col(key) == F.col("_shared"), "left") \
        .withColumn(out, F.when(F.col("_shared").isNull(), F.coalesce(own, made)).otherwise(made)).drop("_shared")
