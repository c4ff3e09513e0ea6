"""Exact top-k search by inner product, through global score histograms.

Vectors are turned into integers, so scores are exact.  Queries and candidates meet in
blocks.  Each pass scores all blocks and adds up, for every query, a histogram of the
scores that can still be among its k best; the bin that holds the k-th best is split
further by the next pass until it is one score wide.  A last pass takes the rows above
that score, and of those equal to it the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read
from lendwise.session import checkpointed

QUERIES, CANDIDATES = 4096, 4096
#: Queries of a block that are scored at a time.
SLICE = 512
#: Bits by which a pass narrows the score of the k-th best.
BITS = 11


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Rows whose components are all finite, each as floor(scale * component)."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def packed(rows: DataFrame, size: int, count: int, block: str, extra: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Vectors of equal length in blocks of about ``size``, each block a row of arrays."""
    blocks = max(1, -(-count // size))
    fields = ["vec_id", "v", *extra]
    grouped = rows.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(block))
    return grouped.agg(*[F.collect_list(F.struct(*fields)).alias("rows")]).select("dim", block, *[F.col("rows")[f].alias(f"{block}_{f}") for f in fields]), blocks


def scored(grid: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Run ``use(query ids, candidate ids, scores, state)`` on every block of scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(j)[i] for j, n in enumerate(batch.schema.names)}
                dim = row["dim"].as_py()
                q, c = (row[x].values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim) if dim else np.zeros((len(row[x].values), 0), np.int64) for x in ("q_v", "c_v"))
                bound = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * dim
                small = bound < 2.0 ** 53
                q, c = (q.astype(float), c.astype(float)) if small else (q, c)
                q_id, c_id = (row[x].values.to_numpy(zero_copy_only=False) for x in ("q_vec_id", "c_vec_id"))
                state = {n[2:]: row[n].values.to_numpy(zero_copy_only=False) for n in ("q_low",) if n in row}
                for start in range(0, len(q), SLICE):
                    own = slice(start, start + SLICE)
                    s = (q[own] @ c.T).astype(np.int64)
                    columns = use(q_id[own], c_id, s, c_id[None, :] != q_id[own, None], **{n: x[own] for n, x in state.items()})
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[x.split()[0] for x in schema.split(", ")])

    return grid.mapInArrow(run, schema)


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Every usable row but the query's own is a candidate; ties go to smaller ids, and a
    query with fewer candidates gets them all.  Only vectors of equal length are compared.
    Each block passes on at most ``k`` scores a query, since lower ones cannot count.
    """
    rows = checkpointed(whole_numbers(vectors).withColumn("query", F.coalesce(is_query, F.lit(False))))
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    total, queries, q_most, c_most = rows.agg(F.count("*"), F.count_if("query"), F.max(F.when(F.col("query"), size)), F.max(size)).first()
    bound = int((q_most or 0.0) * (c_most or 0.0) * 1.000001) + 1
    candidates, c_blocks = packed(rows.drop("query"), CANDIDATES, total, "c")
    state = rows.where("query").select("vec_id", "v", F.lit(-bound).cast("long").alias("low"))

    def grid() -> DataFrame:
        own, q_blocks = packed(state, QUERIES, queries, "q", ("low",))
        spread = own.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
        met = candidates.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
        # Merged, not broadcast: the copies of all blocks together outgrow one machine.
        return spread.join(met.hint("merge"), ["dim", "q", "c"])

    width = (2 * bound + 1).bit_length()
    while width > 0:
        width = max(0, width - BITS)

        def bins(q_id, c_id, s, other, low, width=width):
            s = np.where(other & (s >= low[:, None]), s, np.iinfo(np.int64).min)
            if s.shape[1] > k:
                s = np.partition(s, s.shape[1] - k, axis=1)[:, -k:]
            row, column = np.nonzero(s > np.iinfo(np.int64).min)
            found, n = np.unique(np.stack([row, (s[row, column] - low[row]) >> width], axis=1), axis=0, return_counts=True)
            return q_id[found[:, 0]], found[:, 1], n

        counts = scored(grid(), bins, "vec_id long, bin long, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        above = counts.withColumn("upto", F.sum("n").over(down)).where(F.col("upto") - F.col("n") < k)
        # The bin of the k-th best, or the lowest one if a query has fewer candidates.
        place = above.groupBy("vec_id").agg(F.min("bin").alias("bin"))
        state = checkpointed(state.join(place, "vec_id").select("vec_id", "v", (F.col("low") + F.col("bin") * (1 << width)).alias("low")))

    def best(q_id, c_id, s, other, low):
        row, column = np.nonzero(other & (s >= low[:, None]))
        value, ids = s[row, column], c_id[column]
        order = np.lexsort((ids, -value, row))
        row, value, ids = row[order], value[order], ids[order]
        near = np.arange(len(row)) - np.searchsorted(row, row) < k
        return q_id[row[near]], ids[near], value[near]

    found = scored(grid(), best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return search(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
