"""Exact duplicates by a 128-bit content hash, confirmed byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm import buffers
from lendwise.llm.corpus import read
from lendwise.session import checkpointed


def identity(key: str, text: str) -> Column:
    """128 bits from a row's id and text: a handle on rows whose id is null or not their own."""
    return F.struct(F.xxhash64(key, text).alias("a"), F.xxhash64(F.lit(1), key, text).alias("b"))


def fingerprints(documents: DataFrame, key: str, text: str, hash_bytes: int) -> DataFrame:
    """Per row: a content hash and the SHA-256 of the text without white space, its code points and its identity."""
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), identity(key, text).alias("same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches):
            data, offsets = buffers.texts(batch)
            kept = [(part := data[a:b])[~buffers.SPACE[part]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([hashlib.blake2b(x, digest_size=hash_bytes).digest() for x in kept], pa.binary()),
                pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64()), batch.column(2)], names=["doc_id", "hash", "text_sha256", "points", "same"])

    return rows.mapInArrow(run, T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), T.StructField("hash", T.BinaryType()),
                                              T.StructField("text_sha256", T.StringType()), T.StructField("points", T.LongType()), rows.schema["same"]]))


def grouped(documents: DataFrame, key: str, text: str, hash_bytes: int = 16) -> DataFrame:
    """The rows of :func:`classes` with ``doc_id`` for the key, and the identity of each as ``same``."""
    numbered = F.monotonically_increasing_id()           # checkpointed at once, so that it stays
    prints = checkpointed(fingerprints(documents, key, text, hash_bytes).withColumn("row", numbered))
    order = F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    summed = [F.min(order).alias("first"), F.count("*").alias("group_size")]

    def told(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
        return rows.join(groups, on).select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                                            (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "same")

    groups = prints.groupBy("hash").agg(*summed)
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    several = prints.join(groups.where("group_size > 1").select("hash"), "hash").select("same", "hash", "points", "text_sha256").dropDuplicates(["same"])
    copies = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), identity(key, text).alias("same")).join(several, "same").withColumn("plain", plain)
    clashing = checkpointed(copies.groupBy("hash").agg(F.min("plain").alias("a"), F.max("plain").alias("b")).where("a <> b").select("hash"))
    if clashing.isEmpty():
        return told(prints, groups, ["hash"])
    apart = checkpointed(copies.join(clashing, "hash").drop("text").withColumn("row", numbered))
    return told(prints.join(clashing, "hash", "left_anti"), groups, ["hash"]) \
        .unionByName(told(apart, apart.groupBy("hash", "plain").agg(*summed), ["hash", "plain"]))


def classes(documents: DataFrame, key: str = "doc_id", text: str = "text", hash_bytes: int = 16) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are so without white space; null counts as empty.  Of equal
    texts the longest original stays, then the smallest id; a null id comes after all
    others.  One row of each group is ``kept``, also if ids are null or repeated.
    Groups are formed by hash with partial sums, so a text with very many copies costs
    no task more than others.  Within each group the smallest and largest text are then
    compared: if they differ, two texts share a hash, and the rows of that group are
    grouped by text instead.
    """
    return grouped(documents, key, text, hash_bytes).select(F.col("doc_id").alias(key), "keep_id", "group_size", "kept", "text_sha256")


def without_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that :func:`classes` keeps: one for each text."""
    kept = grouped(documents, key, text).where("kept").select(F.col("same").alias("_same"))
    return documents.withColumn("_same", identity(key, text)).dropDuplicates(["_same"]).join(kept, "_same", "left_semi").select(documents.columns)


def exact_duplicates(spark, folder: str) -> DataFrame:
    """For every document, the one that stands for all documents with the same text."""
    return classes(read(spark, folder, "documents"))
