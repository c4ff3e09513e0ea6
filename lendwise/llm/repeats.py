"""Removal of long passages that occur more than once in a corpus.

Every window of ``length`` bytes is represented by the least hash among the half as
long strings inside it, its anchor.  Equal windows have equal anchors, so only anchors
that occur twice can lie in repeated windows.  Most of them lie in copies of the same
surroundings and are settled by a hash of these.  Where a passage begins, ends or was
edited, surroundings differ; these short spans go to run-length indexes, one for each
bucket of anchors.  An index sorts the suffixes of its spans, keeps match lengths at the
run ends of the Burrows-Wheeler transform only, and streams them through the spans to
find every window that starts elsewhere too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm import buffers
from lendwise.llm.corpus import read
from lendwise.session import checkpointed

#: Spans in an index, and most spans of one anchor; an anchor with more is settled window by window.
SPANS, CROWD = 2000, 20_000
_PLACE = np.uint64((1 << 24) - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width + width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of the windows of each anchor, its hash, and a hash of all that they cover."""
    half = length // 2
    step = (1 << 23) - length
    parts = []
    for begin in range(0, len(data) - length + 1, step):
        part = data[begin:begin + step + length - 1]
        at = np.arange(len(part) - half + 1)
        hashed = buffers.span_hashes(part, at, at + half)
        least = sliding_least(hashed & ~_PLACE | at.astype(np.uint64), length - half + 1)
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        around = buffers.mix(buffers.span_hashes(part, first, last + length) + (place[first] - first).astype(np.uint64))
        parts.append((first + begin, last + begin, hashed[place[first]].view(np.int64), around.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 4


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position of ``text`` also start at another one.

    ``text`` consists of spans that each end with byte 255, which UTF-8 never holds.
    """
    n = len(text)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(7, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = key << 9 | padded[i:i + n]
    levels, depth = [], 7
    while True:
        order = np.argsort(key, kind="stable")
        sorted_ = key[order]
        new = np.r_[True, sorted_[1:] != sorted_[:-1]]
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.cumsum(new)
        levels.append((depth, rank))
        if new.all():
            break
        key = rank[:n] * (n + 1) + rank[np.minimum(np.arange(n) + depth, n)]
        depth *= 2
    before = np.where(order > 0, text[order - 1].astype(np.int64), -1)
    heads = np.flatnonzero(before[1:] != before[:-1]) + 1
    # Match length of each run's first suffix with the one sorted before it.
    a, b = order[heads].copy(), order[heads - 1].copy()
    match = np.zeros(len(heads), np.int64)
    for depth, rank in reversed(levels):
        same = rank[np.minimum(a, n)] == rank[np.minimum(b, n)]
        same &= (a < n) & (b < n)
        match += same * depth
        a, b = a + same * depth, b + same * depth
    open_ = np.ones(len(heads), bool)
    for i in range(7):
        open_ &= padded[np.minimum(a + i, n)] == padded[np.minimum(b + i, n)]
        match += open_
    # Inside a run a match is one shorter than that of the position before it.
    reach = np.zeros(n, np.int64)
    reach[order[heads]] = match + order[heads]
    back = np.maximum.accumulate(reach) - np.arange(n) >= length
    either = back.copy()
    either[order[:-1]] |= back[order[1:]]
    return either


def covered(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merged stretches covered by windows that begin at the sorted ``starts``."""
    if not len(starts):
        return starts, starts
    new = np.r_[True, np.diff(starts) > length]
    return starts[new], starts[np.r_[np.flatnonzero(new)[1:], len(starts)] - 1] + length


def find_anchors(documents: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches):
            data, offsets = buffers.texts(batch)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [anchors(data[a:b], length) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            columns = [np.concatenate(x) for x in zip(*found, strict=True)]
            owner = np.repeat(ids, [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (owner, *columns)], names=["doc_id", "low", "high", "anchor", "around"])

    return documents.mapInArrow(run, "doc_id long, low long, high long, anchor long, around long")


def spans_of(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted spans; ``wanted`` has one row per span."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "anchor", "alone", "crowded")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches):
            data, offsets = buffers.texts(batch)
            rows = [(i, s["low"], s["anchor"], s["alone"], s["crowded"], data[o + s["low"]:o + s["high"] + length].tobytes())
                    for i, o, spans in zip(batch.column(0).to_pylist(), offsets.tolist(), batch.column(2).to_pylist(), strict=False) for s in spans]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["doc_id", "low", "anchor", "alone", "crowded", "span"])

    return documents.join(lists, "doc_id").select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, low long, anchor long, alone boolean, crowded boolean, span binary")


def indexed(spans: DataFrame, length: int, buckets: int) -> DataFrame:
    """Stretches of the spans covered by windows that also lie in another span."""
    def run(table: pa.Table) -> pa.Table:
        spans = table["span"].to_pylist()
        found = repeated_windows(np.frombuffer(b"".join(s + b"\xff" for s in spans), np.uint8), length)
        rows, at = [], 0
        for doc_id, low, alone, span in zip(table["doc_id"].to_pylist(), table["low"].to_pylist(), table["alone"].to_pylist(), spans, strict=True):
            if alone:
                begin, end = covered(np.flatnonzero(found[at:at + len(span) - length + 1]), length)
                rows += [(doc_id, low + a, low + b) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            at += len(span) + 1
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("doc_id", "begin", "end"), columns, strict=True)})

    keyed = spans.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
    return keyed.groupBy("bucket").applyInArrow(run, "doc_id long, begin long, end long")


def counted(spans: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different surroundings: windows are counted by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, low, alone, span in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "low", "alone", "span")), strict=True):
                at = np.arange(len(span) - length + 1)
                hashed = buffers.span_hashes(np.frombuffer(span, np.uint8), at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc_id)), pa.array(at + low), pa.array(np.full(len(at), alone)), pa.array(hashed)], names=["doc_id", "begin", "alone", "window"])

    windows = spans.mapInArrow(run, "doc_id long, begin long, alone boolean, window long")
    several = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.where("alone").join(several, "window").select("doc_id", "begin", (F.col("begin") + length).alias("end"))


def without_repeats(documents: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every document.

    ``kept`` holds the bytes outside every ``length``-byte string that starts anywhere
    else too, in this document or another; ``n_spans`` counts the stretches removed.
    A null text is empty.  ``key`` must be a unique integer.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = checkpointed(find_anchors(rows, length))
    places = found.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "low", "high")).alias("first"))
    several = places.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n"), F.min("copies").alias("least")).where("n > 1")
    known = checkpointed(places.join(several, "anchor"))
    whole = found.join(known.where("copies > 1").select("anchor", "around"), ["anchor", "around"]) \
        .select("doc_id", F.col("low").alias("begin"), (F.col("high") + length).alias("end"))
    open_ = known.where("kinds > 1 and least = 1").select("first.*", "anchor", (F.col("copies") == 1).alias("alone"), (F.col("kinds") > CROWD).alias("crowded"))
    spans = checkpointed(spans_of(rows, open_, length))
    total = spans.where("not crowded").count()
    repeats = whole.unionByName(indexed(spans.where("not crowded"), length, max(1, -(-total // SPANS)))).unionByName(counted(spans.where("crowded"), length))
    removed = repeats.groupBy("doc_id").agg(F.collect_list("begin").alias("begin"), F.collect_list("end").alias("end"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches):
            data, offsets = buffers.texts(batch)
            out = []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                edge = np.zeros(b - a + 1, np.int64)
                if batch.column(2)[i].is_valid:
                    np.add.at(edge, batch.column(2)[i].values.to_numpy(), 1)
                    np.add.at(edge, batch.column(3)[i].values.to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                out.append((data[a:b][~gone].tobytes(), b - a, int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in columns)], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.join(removed, "doc_id", "left").select("doc_id", "text", "begin", "end") \
        .mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark, folder: str) -> DataFrame:
    """How much of every document repeats 400 bytes found elsewhere, and a digest of the rest."""
    found = without_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
