"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Sets are compared only with sets of similar size.  For each size band the shingle
domain is cut into groups of three partitions, so many that two linked sets have a
group in which at most one shingle differs; one of the group's three pairs of
partitions then holds the same shingles in both.  The pairs are a set's signatures.
Pairs that hold frequent shingles alone say little, and sets with enough others leave
them out.  Sets that share signatures form families; within a family all sets are
compared exactly, in blocks of bounded size that give out a spanning forest of the
links instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm import buffers
from lendwise.llm.components import components
from lendwise.llm.corpus import read, sent_if_small
from lendwise.session import checkpointed

#: Largest number of sets and of shingles in a block of a family.
SETS, SHINGLES = 2000, 1_000_000
#: Signatures that a task gathers before it passes them on; 16 bytes each.
HELD = 1 << 22
#: Counters in which all shingles of a corpus are counted, and parts that they travel in.
COUNTERS, PARTS = 1 << 22, 64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; with fewer words, all of them are one shingle."""
    hashed, first = buffers.word_hashes(buffers.LOWER[data], offsets)
    joined = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for i in range(words):
        joined = buffers.mix(joined + hashed[i:i + len(joined)])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(joined[a:b - words + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for h in hashed[a:b]:
                whole = buffers.mix(whole + h)
            out.append(whole)
    return out


def size_bands(most: int, percent: int) -> np.ndarray:
    """The largest size of each band; linked sets lie in one band or in neighbouring ones."""
    ends, start = [0], 1
    while start <= most:
        ends.append(start * 100 // percent)
        start = ends[-1] + 1
    ends.append(start * 100 // percent)
    return np.array(ends)


def frequent_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """For each counter, as bits, whether its shingles are frequent: more than twice the mean count, and ten.

    All documents are counted, in as many counters for any corpus.  Shingles that share a
    counter share the answer, which changes how many signatures are sent but no result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in buffers.slices(batches):
            found = np.concatenate(shingle_sets(*buffers.texts(batch), words))
            counts += np.bincount((found % np.uint64(COUNTERS)).view(np.int64), minlength=COUNTERS).astype(np.uint32)
        if counts.any():
            parts = [part.tobytes() for part in np.minimum(counts, 65535).astype(np.uint16).reshape(PARTS, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // PARTS, np.int64)
        for batch in batches:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.uint16)
        bits = np.packbits(total > 2 * total.mean() + 10).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([keys[0].as_py()], pa.int32()), pa.array([bits], pa.binary())], names=["part", "bits"])

    told = documents.mapInArrow(run, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, bits binary").collect()
    return np.frombuffer(b"".join(row["bits"] for row in sorted(told)) or bytes(COUNTERS // 8), np.uint8)


def up_to(held: np.ndarray, needed: int) -> tuple[np.ndarray, bool]:
    """Pairs of partitions with something held, up to the group that makes ``needed`` full ones; and whether there are so many.

    A group is full if none of its pairs is without.
    """
    pairs = held.sum(axis=1, keepdims=True) > held
    full = np.cumsum(pairs.all(axis=1))
    return pairs & (full - pairs.all(axis=1) < needed)[:, None], bool(full[-1] >= needed)


def signatures(shingles: np.ndarray, ends: np.ndarray, percent: int, frequent: np.ndarray | None = None) -> np.ndarray:
    """Signatures of one set for its own band and the next.

    ``needed`` groups are enough for one with at most one difference to any linked set of
    the band.  A set gives the pairs with a rare shingle up to its ``needed``-th group
    where every pair has one.  Of two linked sets, the one that stops at an earlier group
    has an equal pair up to there, and the other one gives that pair too.  A set with too
    few such groups gives all pairs with a rare shingle, and pairs with any shingle up to
    its ``needed``-th group where every pair has one; if these are too few, all pairs.
    """
    if not len(shingles):
        return np.zeros(0, np.uint64)
    band, out = int(np.searchsorted(ends, len(shingles))), []
    spread = buffers.mix(shingles + np.uint64(1))
    rare = np.ones(len(shingles), bool) if frequent is None else ~frequent[(shingles % np.uint64(COUNTERS)).view(np.int64)]
    for own in (band, band + 1):
        apart = int((100 - percent) * 2 * ends[own] // (100 + percent))
        if apart == 0:
            out.append(buffers.mix(spread.sum(keepdims=True) + np.uint64(own)))
            continue
        partner = min(int(ends[own]), len(shingles) * 100 // percent)
        needed = (100 - percent) * (len(shingles) + partner) // (100 + percent) // 2 + 1
        groups = apart // 2 + apart // 16 + 2
        part = ((spread >> np.uint64(32)) % np.uint64(groups) * np.uint64(3) + (spread & np.uint64(0xFFFF)) % np.uint64(3)).view(np.int64)
        order = np.argsort(part, kind="stable")
        ordered = part[order]
        start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        sums = np.zeros(3 * groups, np.uint64)
        sums[ordered[start]] = np.add.reduceat(spread[order], start)
        sums = sums.reshape(-1, 3)
        given, enough = up_to(np.bincount(part[rare], minlength=3 * groups).reshape(-1, 3) > 0, needed)
        if not enough:
            filled, enough = up_to(np.bincount(part, minlength=3 * groups).reshape(-1, 3) > 0, needed)
            given = given | filled if enough else np.ones_like(given)
        place = np.flatnonzero(given).view(np.uint64)
        out.append(buffers.mix((sums.sum(axis=1, keepdims=True) - sums)[given] + buffers.mix(place * np.uint64(1 << 20) + np.uint64(own + 1))))
    return np.concatenate(out)


def described(documents: DataFrame, words: int) -> DataFrame:
    """Per document the size and a hash of its shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches):
            sets = shingle_sets(*buffers.texts(batch), words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(buffers.mix(s).sum().astype(np.int64)) for s in sets], pa.int64())], names=["doc_id", "n_shingles", "set"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, set long")


def planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, then all second ones and so on: what they have in common compresses away."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for p in packed])


def with_first(signs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each signature once with one document that has it, and links ``u, v`` from its other documents to that one."""
    order = np.argsort(signs, kind="stable")
    signs, ids = signs[order], ids[order]
    new = np.r_[True, signs[1:] != signs[:-1]]
    first = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    u, v = ids[ids != first], first[ids != first]
    order = np.lexsort((v, u))
    u, v = u[order], v[order]
    fresh = np.r_[True, (u[1:] != u[:-1]) | (v[1:] != v[:-1])][:len(u)]
    return signs[new], ids[new], u[fresh], v[fresh]


def candidates(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``u, v`` that connect all documents with a common signature.

    A task joins the documents that it reads itself, so of each signature it passes on a
    single one however many documents have it.  Signatures travel in packed rows, one
    for each bucket of the signature's value.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = frequent_shingles(documents, words)
    buckets = max(512, size >> 26)

    def rows(a: np.ndarray, b: np.ndarray, bucket: np.ndarray, linked: bool) -> pa.RecordBatch:
        order = np.argsort(bucket, kind="stable")
        a, b, bucket = a[order], b[order], bucket[order]
        cut = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
        ends = np.r_[cut[1:], len(bucket)]
        return pa.RecordBatch.from_arrays([
            pa.array(bucket[cut].astype(np.int64)), pa.array([linked] * len(cut), pa.bool_()),
            pa.array([planes(a[i:j]) for i, j in zip(cut, ends)], pa.binary()),
            pa.array([planes(b[i:j]) for i, j in zip(cut, ends)], pa.binary())], names=["bucket", "linked", "a", "b"])

    def packed(signs: list[np.ndarray], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sign, first, u, v = with_first(np.concatenate(signs), np.concatenate(ids))
        # The bucket tells the value's remainder; 48 more bits tell signatures in it apart.
        yield rows((sign >> np.uint64(16)).view(np.int64), first, sign % np.uint64(buckets), False)
        yield rows(u, v, buffers.mix(u.view(np.uint64)) % np.uint64(buckets), True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, signs, ids, held = size_bands(1 << 20, percent), [], [], 0
        frequent = np.unpackbits(bits).astype(bool)
        for batch in buffers.slices(batches):
            sets = shingle_sets(*buffers.texts(batch), words)
            if (most := max(map(len, sets))) > ends[-2]:
                ends = size_bands(2 * most, percent)
            found = [signatures(s, ends, percent, frequent) for s in sets]
            signs += found
            ids.append(np.repeat(batch.column(0).to_numpy(), [len(s) for s in found]))
            held += len(ids[-1])
            if held >= HELD:
                yield from packed(signs, ids)
                signs, ids, held = [], [], 0
        if held:
            yield from packed(signs, ids)

    def links(table: pa.Table) -> pa.Table:
        u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for linked in (True, False):
            part = table.filter(pc.equal(table["linked"], linked))
            if part.num_rows:
                a, b = from_planes(part["a"].to_pylist()), from_planes(part["b"].to_pylist())
                if not linked:
                    _, _, a, b = with_first(a, b)
                u.append(a)
                v.append(b)
        return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})

    return documents.mapInArrow(run, "bucket long, linked boolean, a binary, b binary").groupBy("bucket").applyInArrow(links, "u long, v long")


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches through links, by exact intersection sizes."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(n), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, row = flat[order], row[order]
    new = np.r_[True, flat[1:] != flat[:-1]]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    # A set whose share of shingles found elsewhere is too small has no link here.
    live = np.flatnonzero(100 * np.bincount(row[common], minlength=n) >= percent * sizes)
    place = np.full(n, -1)
    place[live] = np.arange(len(live))
    keep = common & (place[row] >= 0)
    row, column = place[row[keep]], column[keep]
    label = np.arange(n)
    if len(live) < 2:
        return label
    shared = np.zeros((len(live), len(live)), np.float32)
    column = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1
    width = max(64, (1 << 23) // len(live))
    for start in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(live), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    size, own = sizes[live], np.arange(len(live))
    parts = [slice(i, i + 256) for i in range(0, len(live), 256)]          # bounds the memory of what is worked out from the counts
    linked = np.concatenate([(100 + percent) * shared[p].astype(np.int64) >= percent * (size[p, None] + size[None, :]) for p in parts])
    while True:
        least = np.concatenate([np.where(linked[p], own[None, :], len(live)).min(axis=1) for p in parts])
        least = np.minimum(least, own)[np.minimum(least, own)]
        if (least == own).all():
            break
        own = least
    label[live] = live[own]
    return label


def block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """``doc_id, family, pair``: the pairs of blocks that each set of a family (``family, doc_id, n``) is compared in.

    A family of up to a block's size is one block.  A larger one is cut by the size of its
    sets, so that linked ones lie in one band or in neighbouring ones, and then by hash.
    """
    def blocks() -> Column:
        return F.greatest(F.ceil(F.count("*") / SETS), F.ceil(F.sum("n") / SHINGLES)).cast("int")

    families = members.groupBy("family").agg(blocks().alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    step = math.log(100 / percent) * 1.000001
    banded = members.join(families.select("family", (F.col("blocks") > 1).alias("cut")), "family") \
        .withColumn("band", F.when(F.col("cut"), F.floor(F.log("n") / step).cast("int")).otherwise(0))
    bands = banded.groupBy("family", "band").agg(blocks().alias("own"))
    around = bands.select("family", F.inline(F.array(*[F.struct((F.col("band") + d).alias("band"), F.lit(-d).alias("side"), F.col("own").alias("blocks")) for d in (-1, 0, 1)])))
    return banded.join(bands, ["family", "band"]).withColumn("own", F.pmod(F.xxhash64("doc_id"), "own").cast("int")) \
        .join(around, ["family", "band"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", "family", F.sort_array(F.array(F.struct("band", F.col("own").alias("block")), F.struct((F.col("band") + F.col("side")).alias("band"), F.col("other").alias("block")))).alias("pair"))


def linked_documents(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` per cent; A-Z count as lower case.  ``component_id`` is the
    smallest id reachable through links.  Null and empty texts have no shingles and link
    with nothing.  ``key`` is a unique integer; a document without one has the component
    of documents with the same shingles, or null if there are none.  Documents with equal
    sets are one set throughout, so any number of copies adds no work.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = checkpointed(described(rows, words))
    firsts = sets.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    families = components(candidates(rows.where("doc_id is not null"), words, percent))
    members = checkpointed(families.join(sets, F.col("node") == F.col("doc_id")).groupBy("set")
                           .agg(F.min("root").alias("family")).join(firsts, "set"))
    placed = sent_if_small(block_pairs(members, percent))

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        ids = table["doc_id"].to_numpy()
        found = [s for part in buffers.slices(table.to_batches()) for s in shingle_sets(*buffers.texts(part), words)]
        return pa.table({"u": ids, "v": ids[forest(found, percent)]})

    compared = rows.join(placed, "doc_id").groupBy("family", "pair").applyInArrow(links, "u long, v long")
    roots = components(compared.where("u <> v"))
    named = firsts.join(roots, F.col("doc_id") == F.col("node")).select("set", "root")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    first = firsts.select("set", F.col("doc_id").alias("first"))
    return sets.join(first, "set", "left").join(named, "set", "left") \
        .select(F.col("doc_id").alias(key), "n_shingles", F.coalesce(own, "root", "first").alias("component_id"))


def near_duplicates(spark, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 per cent alike."""
    return linked_documents(read(spark, folder, "documents"), words=3, percent=90)
