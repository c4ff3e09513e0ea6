"""Document quality: logistic regression over hashed word n-grams.

A word counts by itself and by its form: how it begins and ends, how long it is and
whether it repeats the word before.  Forms make the n-grams meaningful for words that
the training sample never held.  Weights are learned by follow-the-regularised-leader
updates, which leave rare n-grams at zero; a score is the sparse dot product of a
document's n-gram shares and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm import buffers
from lendwise.llm.corpus import held_out, read, sample_by_class

#: Weights of a model; with 4 bytes each this bounds what is sent to executors.
SLOTS = 1 << 18
#: Kinds of bytes: other, a-z, A-Z, digit, beyond ASCII.
KIND = np.select([(np.arange(256) >= 97) & (np.arange(256) <= 122), (np.arange(256) >= 65) & (np.arange(256) <= 90),
                  (np.arange(256) >= 48) & (np.arange(256) <= 57), np.arange(256) >= 128], [1, 2, 3, 4], 0).astype(np.uint64)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams, four to a word, and the index of each text's first one."""
    starts, ends = buffers.word_bounds(data, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), first * 4
    word = buffers.span_hashes(data, starts, ends)
    opens = np.zeros(len(starts), bool)
    opens[first[:-1][first[:-1] < len(starts)]] = True
    again = np.r_[False, word[1:] == word[:-1]] & ~opens
    second = np.minimum(starts + 1, ends - 1)
    tail = np.where(KIND[data[ends - 1]] == 0, data[ends - 1], 0).astype(np.uint64)
    size = np.minimum(ends - starts, 24).astype(np.uint64) // np.uint64(4)
    form = ((KIND[data[starts]] * np.uint64(5) + KIND[data[second]]) * np.uint64(256) + tail) * np.uint64(16) + size * np.uint64(2) + again
    form = buffers.mix(form + np.uint64(1))
    edge = np.uint64(7)
    one = np.where(opens, edge, np.r_[edge, form[:-1]])
    two = np.where(opens, edge, np.r_[edge, one[:-1]])
    pair = buffers.mix(form * np.uint64(3) + one)
    slots = np.stack([word, form, pair, buffers.mix(pair * np.uint64(5) + two)], axis=1)
    return (slots.ravel() & np.uint64(SLOTS - 1)).astype(np.int64), first * 4


def train(rows: list[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights from (slots, label) rows; the last one is the intercept."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)).tolist():
            slots, label = rows[i]
            at, counts = np.unique(slots, return_counts=True)
            at, x = np.r_[at, SLOTS], np.r_[scaled(counts, len(slots)), 1.0]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(SLOTS + 1)).astype(np.float32)


def scaled(counts: np.ndarray, total: int) -> np.ndarray:
    """Shares of n-grams in a document, scaled so that one word form in ten weighs 1."""
    return counts * (40.0 / max(1, total))


def fit(labelled: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", per_class: int = 3000) -> np.ndarray:
    """Learn from about ``per_class`` rows for each label; rows without a label are skipped.

    The sample is bounded by that parameter, whatever the size of the table.
    """
    sample = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in buffers.slices(batches):
            slots, first = ngrams(*buffers.texts(batch))
            rows += [(batch.column(1)[i].as_py() or 0, slots[first[i]:first[i + 1]].astype(np.int32), batch.column(0)[i].as_py()) for i in range(batch.num_rows)]
        rows.sort(key=lambda r: (r[0], len(r[1])))
        yield pa.RecordBatch.from_arrays([pa.array([train([r[1:] for r in rows]).tobytes()])], names=["weights"])

    found = sample.select("label", F.xxhash64("key").alias("key"), "text").repartition(1).mapInArrow(run, "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros(SLOTS + 1, np.float32)


def score(documents: DataFrame, weights: np.ndarray, text: str = "text", out: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1; a null or empty text scores by the intercept alone."""
    kept = documents.drop(out)
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in buffers.slices(batches, text):
            slots, first = ngrams(*buffers.texts(batch, text))
            sums = np.r_[0.0, np.cumsum(w[slots], dtype=np.float64)]
            counts = np.diff(first)
            dot = (sums[first[1:]] - sums[first[:-1]]) * 40.0 / np.maximum(counts, 1) + w[SLOTS]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(dot, -30, 30))))], names=[*batch.schema.names, out])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(out, T.DoubleType())]))


def training_rows(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """Texts of a bounded sample of the labelled documents that are not held out."""
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = sample_by_class(known, "quality", "doc_id", per_class)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document and whether it passes ``threshold``."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    weights = fit(training_rows(documents, read(spark, folder, "labels")))
    return score(documents, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
