"""Ranked word search through an index in strata of equal document length.

A document's length normaliser ``m`` is a whole number, so many documents share one.
The index lists, for every term, its documents grouped by ``m`` and then by how often
they hold the term.  All documents of such a group gain the same from the term, so that
gain is worked out once a group.  For a query, each stratum (all documents of one ``m``)
has a highest possible score; strata are visited from the highest on until no later one
can still reach the best ``k``.

The index is cut by documents, not by terms: each row indexes the documents of about
``SHARD`` bytes of text, so a word that is in every document is spread like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm import buffers
from lendwise.llm.corpus import read
from lendwise.session import checkpointed

#: Bytes of text indexed by one row, and bytes of query text searched in one pass.
SHARD, QUERIES = 1 << 22, 1 << 22
#: Postings of the first visit to a query's strata; every further visit takes twice as many.
VISIT = 1 << 13
#: Stands for a null id inside the index.
NO_ID = np.iinfo(np.int64).max

_byte = np.arange(256)
#: Bytes of terms with A-Z in lower case; all others become spaces.
FOLDED = np.where((_byte >= 0x80) | ((_byte >= 0x30) & (_byte <= 0x39)) | ((buffers.LOWER >= 0x61) & (buffers.LOWER <= 0x7A)),
                  buffers.LOWER, 0x20).astype(np.uint8)

INDEX = ("docs long, ids binary, terms binary, found binary, starts binary, m binary, tf binary, ends binary, members binary")


def term_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a batch, and the place of each text's first one, with the end last."""
    data, offsets = buffers.texts(batch)
    return buffers.word_hashes(FOLDED[data], offsets)


def counted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and number of occurrences of every different term of each text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][:len(row)])
    return row[new], hashes[new], np.diff(np.r_[new, len(row)])


def totals(documents: DataFrame) -> tuple[int, int]:
    """How many documents hold a term, and how many terms they hold together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches):
            lengths = np.diff(term_hashes(batch)[1])
            yield pa.RecordBatch.from_arrays([pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])], names=["docs", "terms"])

    found = documents.select("text").mapInArrow(run, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def shard_row(parts: list[tuple]) -> pa.RecordBatch:
    """One index row from ``(ids, m, text number, hash, count)`` of several slices."""
    ids, m = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    shift = np.cumsum([0] + [len(p[0]) for p in parts])
    doc = np.concatenate([p[2] + s for p, s in zip(parts, shift[:-1], strict=True)])
    term, tf = (np.concatenate([p[i] for p in parts]) for i in (3, 4))
    order = np.lexsort((tf, m[doc], term))
    doc, term, tf = doc[order], term[order], tf[order]
    of = m[doc]
    new_term = np.r_[True, term[1:] != term[:-1]][:len(term)]
    group = np.flatnonzero(new_term | np.r_[True, (of[1:] != of[:-1]) | (tf[1:] != tf[:-1])][:len(term)])
    terms = np.flatnonzero(new_term)
    starts = np.r_[np.searchsorted(group, terms), len(group)]
    columns = [term[terms], np.diff(np.r_[terms, len(term)]).astype(np.int32), starts.astype(np.int32), of[group], tf[group].astype(np.int32),
               np.r_[group, len(term)].astype(np.int32), doc.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array([int(len(np.unique(doc)))]), pa.array([ids.tobytes()], pa.binary()),
                                       *[pa.array([c.tobytes()], pa.binary()) for c in columns]], names=[c.split()[0] for c in INDEX.split(", ")])


def index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The search index of all documents, kept in the session's checkpoint folder.

    Terms are runs of letters, digits and characters outside ASCII; only A-Z are lower-cased.
    Null and empty texts hold none.  Rows with equal or null ids are documents of their own.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    docs, terms = totals(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in buffers.slices(batches):
            hashes, first = term_hashes(batch)
            if not len(hashes):
                continue
            m = 75 + 25 * np.diff(first).astype(np.int64) * docs // terms
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            parts.append((ids, m, *counted(hashes, first)))
            held += batch.column(1).nbytes
            if held >= SHARD:
                yield shard_row(parts)
                parts, held = [], 0
        if parts:
            yield shard_row(parts)

    return checkpointed(rows.mapInArrow(run, INDEX))


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges ``starts`` to ``ends``, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Shard:
    """An index row opened for searching."""

    def __init__(self, row: dict[str, bytes]):
        kinds = {"ids": np.int64, "terms": np.uint64, "m": np.int64}
        for name in ("ids", "terms", "starts", "m", "tf", "ends", "members"):
            setattr(self, name, np.frombuffer(row[name], kinds.get(name, np.int32)))
        tf = self.tf.astype(np.int64)
        self.gain = 1_000_000_000 * tf // (1000 * tf + 12 * self.m)
        self.strata, self.stratum = np.unique(self.m, return_inverse=True)
        self.score = np.zeros(len(self.ids), np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for weighted terms, in any order."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        a, b = self.starts[at].astype(np.int64), self.starts[at + 1].astype(np.int64)
        groups = spans(a, b)
        gain, stratum = np.repeat(weights, b - a) * self.gain[groups], self.stratum[groups]
        sizes = self.ends[groups + 1] - self.ends[groups]
        # A term's last group in a stratum has the most occurrences, so it bounds what the term adds there.
        last = np.r_[stratum[1:] != stratum[:-1], True][:len(groups)]
        last[np.cumsum(b - a) - 1] = True
        bound, postings = np.zeros(len(self.strata), np.int64), np.zeros(len(self.strata), np.int64)
        np.add.at(bound, stratum[last], gain[last])
        np.add.at(postings, stratum, sizes)
        order = np.argsort(-bound, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        place, bound, upto = place[stratum], bound[order], np.cumsum(postings[order])
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        visited, visit = 0, VISIT
        while visited < len(order) and bound[visited] > 0 and (len(ids) < k or bound[visited] >= scores.min()):
            to = max(visited + 1, int(np.searchsorted(upto, (upto[visited - 1] if visited else 0) + visit, "right")))
            now = np.flatnonzero((place >= visited) & (place < to))
            start = self.ends[groups[now]].astype(np.int64)
            members = self.members[spans(start, start + sizes[now])]
            np.add.at(self.score, members, np.repeat(gain[now], sizes[now]))
            found = np.flatnonzero(self.score)
            ids, scores = np.r_[ids, self.ids[found]], np.r_[scores, self.score[found]]
            self.score[found] = 0
            keep = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[keep], scores[keep]
            visited, visit = to, 2 * visit
        return ids, scores


def hashed_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per query its different terms and how often it holds each."""
    for batch in buffers.slices(batches):
        row, terms, n = counted(*term_hashes(batch))
        cut = np.searchsorted(row, np.arange(batch.num_rows + 1)).tolist()
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()) for x in (terms, n)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *packed], names=["item_id", "terms", "n"])


def found_documents(indexed: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many documents each of the terms occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["terms"], np.uint64)
                here = np.isin(own, terms)
                yield pa.RecordBatch.from_arrays([pa.array(own[here].view(np.int64)), pa.array(np.frombuffer(row["found"], np.int32)[here], pa.int64())], names=["term", "n"])

    counts = indexed.select("terms", "found").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"] & (1 << 64) - 1: r["n"] for r in counts.collect()}


def search(indexed: DataFrame, queries: DataFrame, k: int = 20, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every query: ``item_id, rank, doc_id, score``.

    A query's terms count as often as they occur.  Equal scores go by ascending id, null
    last.  Queries without terms, or whose terms no document holds, have no rows; equal
    query rows count once.  Queries go to the index in blocks of about ``QUERIES`` bytes.
    """
    asked = queries.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("item_id"), F.col(text).alias("text")).distinct()
    size, docs = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0, indexed.agg(F.sum("docs")).first()[0] or 0
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    out = queries.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    blocks = -(-size // QUERIES)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.mapInArrow(hashed_queries, "item_id long, terms binary, n binary").collect()
        items = [r["item_id"] for r in rows]
        terms = [np.frombuffer(r["terms"], np.uint64) for r in rows]
        held = found_documents(indexed, np.unique(np.concatenate([np.zeros(0, np.uint64), *terms])))
        rarity = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in held.items()}
        weights = [np.array([rarity.get(t, 0) for t in own.tolist()], np.int64) * np.frombuffer(r["n"], np.int64) for own, r in zip(terms, rows, strict=True)]

        def run(batches: Iterator[pa.RecordBatch], items=items, terms=terms, weights=weights) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = Shard({name: batch.column(j)[i].as_py() for j, name in enumerate(batch.schema.names)})
                    for query, (item, own, weight) in enumerate(zip(items, terms, weights, strict=True)):
                        ids, scores = shard.best(own, weight, k)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([query] * len(ids), pa.int32()), pa.array([item] * len(ids), pa.int64()),
                            pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["query", "item_id", "doc_id", "score"])

        found = indexed.drop("docs", "found").mapInArrow(run, "query int, item_id long, doc_id long, score long")
        out = out.unionByName(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_sources(spark, folder: str) -> DataFrame:
    """The twenty documents that rank highest for the text of each benchmark item."""
    return search(index(read(spark, folder, "documents")), read(spark, folder, "benchmark"))
