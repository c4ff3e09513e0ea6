"""From raw documents to packed training sequences.

Low-quality documents go, then exact copies, then near copies; secrets are masked, and
what is left is tokenised and packed.  Every stage takes (spark, documents, folder of
the other tables) and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import exact_dedup, near_dedup, packing, quality, secrets
from lendwise.llm.corpus import read, sent_if_small, tokenizer_file, with_own_ids
from lendwise.session import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = quality.fit(quality.training_rows(docs, read(spark, sf_dir, "labels")))
    return quality.score(docs, weights, out="_score").where("_score >= 0.3").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.without_copies(docs)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 per cent alike."""
    own = with_own_ids(docs, "_own")
    copies = near_dedup.linked_documents(own, words=5, percent=80, key="_own").where("_own <> component_id")
    return own.join(sent_if_small(copies.select("_own")), "_own", "left_anti").select(docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    masked = secrets.redact(docs, secrets.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", different_documents),
    ("secrets", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
