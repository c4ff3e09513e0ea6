"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit, over hashed
byte trigrams, predicts that bit; a document gets the language whose codeword costs
the least logistic loss.  Several bits must fail before the nearest codeword changes,
and a document with two codewords about equally near is marked as ambiguous.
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

SLOTS = 4096


def shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, a row for each text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, SLOTS), np.float32)
    low = buffers.LOWER[data].astype(np.uint32)
    slot = ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(offsets))
    inside = row[:-2] == row[2:]
    counts = np.bincount(row[:-2][inside] * SLOTS + slot[inside], minlength=n * SLOTS).reshape(n, SLOTS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language: the most distant of 200 drawn codes."""
    if languages < 3:
        return np.array([[1.0], [-1.0]])[:languages]
    bits, draw, best, apart = max(7, int(np.ceil(8 * np.log2(languages)))), np.random.default_rng(5), None, -1
    for _ in range(200):
        code = draw.permuted(np.tile(np.where(np.arange(languages) < languages // 2, 1.0, -1.0)[:, None], bits), axis=0)
        least = ((bits - code @ code.T) / 2 + bits * np.eye(languages)).min()
        if least > apart:
            best, apart = code, least
    return best


def learn(x: np.ndarray, bits: np.ndarray, steps: int = 150, rate: float = 20.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of one logistic classifier per bit, by gradient descent; the last row is the intercept."""
    w = np.zeros((SLOTS + 1, bits.shape[1]), np.float32)
    for _ in range(steps):
        pull = (bits / (1 + np.exp(np.clip(bits * (x @ w[:-1] + w[-1]), -30, 30)))).astype(np.float32) / len(x)
        w[:-1] += rate * (x.T @ pull - decay * w[:-1])
        w[-1] += pull.sum(axis=0)
    return w


def fit(labelled: DataFrame, label: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages in order and the weights of their bits, learned in one task from a bounded sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, names = [np.zeros((0, SLOTS), np.float32)], []
        for batch in buffers.slices(batches):
            rows.append(shares(*buffers.texts(batch)))
            names += batch.column(0).to_pylist()
        languages = sorted(set(names))
        if languages:
            code = codewords(len(languages))
            w = learn(np.concatenate(rows), code[np.searchsorted(languages, names)])
            yield pa.RecordBatch.from_arrays([pa.array([languages]), pa.array([w.tobytes()])], names=["languages", "weights"])

    # Sorted, so that sums are added in the same order each time.
    sample = labelled.select(F.col(label).alias("lang"), F.col(text).alias("text")).repartition(1).sortWithinPartitions("lang", "text")
    found = sample.mapInArrow(run, "languages array<string>, weights binary").first()
    if not found:
        return [], np.zeros((SLOTS + 1, 0), np.float32)
    return list(found[0]), np.frombuffer(found[1], np.float32).reshape(SLOTS + 1, -1)


def predict(documents: DataFrame, languages: list[str], weights: np.ndarray, text: str = "text", margin: float = 0.2) -> DataFrame:
    """``documents`` with ``lang_pred``, its ``score`` from 0 to 1 and ``ambiguous``.

    A text that is null or has no letter gets ``und`` with score 0, as does every text
    if no language was learned.  ``ambiguous`` tells that the two best languages are
    less than ``margin`` apart.
    """
    names = ["lang_pred", "score", "ambiguous"]
    kept = documents.drop(*names)
    shared = documents.sparkSession.sparkContext.broadcast((languages, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, w = shared.value
        code = codewords(len(languages)) if languages else np.zeros((1, 0))
        for batch in buffers.slices(batches, text):
            bits = shares(*buffers.texts(batch, text)) @ w[:-1] + w[-1]
            loss = np.log1p(np.exp(-np.clip(bits[:, None, :] * code[None], -30, 30))).sum(axis=2)
            chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
            chance /= chance.sum(axis=1, keepdims=True)
            two = np.sort(chance, axis=1)[:, -2:]
            best = [languages[i] if languages else "und" for i in loss.argmin(axis=1).tolist()]
            near = two[:, -1] - two[:, 0] < margin if two.shape[1] > 1 else np.zeros(len(best), bool)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(chance.max(axis=1).astype(float)), pa.array(near)], names=[*batch.schema.names, *names])

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]
    found = kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))
    told = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    return found.withColumns({"lang_pred": F.when(told, F.col("lang_pred")).otherwise("und"), "score": F.when(told, F.col("score")).otherwise(0.0),
                              "ambiguous": told & F.col("ambiguous")})


def document_languages(spark, folder: str, per_language: int = 600) -> DataFrame:
    """Predicted language of every document, learned from about ``per_language`` documents of each."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    known = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    chosen = F.broadcast(sample_by_class(known, "lang", "doc_id", per_language))
    languages, weights = fit(documents.select("doc_id", "text").join(chosen, "doc_id"))
    return predict(documents.select("doc_id", "text"), languages, weights).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
