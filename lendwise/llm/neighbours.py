"""Approximate nearest vectors by inner product, through neighbour graphs.

Vectors are dealt into cells of bounded size, and every cell has a graph in which each
vector points to vectors near it.  NN-descent builds it: starting from rough neighbours,
each round joins the vectors with their links and introduces all neighbours of a vector
to each other, since a neighbour's neighbour is often a neighbour too.  Rounds go on until
few links change.  A query walks greedily through the graph of each cell: it looks at the
neighbours of the best vectors seen so far until none of these is new.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read
from lendwise.session import checkpointed

#: Vectors in a cell, and queries that meet a cell in one task.
CELL, QUERIES = 1 << 14, 1 << 13
#: Vectors compared with each other for the first links, and how often this is repeated.
START, STARTS = 1000, 3
#: Links of a vector, and how many of the best vectors a query keeps looking around.
LINKS, BEAM = 20, 200
#: Rounds end when fewer than this share of the links changed, or after so many rounds.
SETTLED, ROUNDS = 0.02, 10


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of rows with an id and a finite vector that is not zero; equal ids count once."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    zero = F.forall("embedding", lambda x: x == 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & ~zero) \
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("v"))


def nodes(rows: DataFrame, k: int) -> DataFrame:
    """``dim, cell, v, ids``: every different vector once, with the ``k + 1`` smallest ids that have it.

    More are never needed, so a vector with very many copies is one node like any other.
    """
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).where(F.col("copy") <= k + 1)
    each = checkpointed(copies.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("dim", F.size("v")))
    cells = each.groupBy("dim").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    return checkpointed(each.join(cells, "dim").select("dim", F.pmod(F.xxhash64(F.col("ids")[0]), "cells").cast("int").alias("cell"), "cells", "v", "ids"))


def matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def opened(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First ids and vectors of a cell's nodes, which must be in the order of these ids."""
    first = np.array([ids[0] for ids in table["ids"].to_pylist()], np.int64)
    return first, matrix(table["v"], table["dim"][0].as_py())


def in_order(table: pa.Table) -> pa.Table:
    return table.take(pa.array(np.argsort([ids[0] for ids in table["ids"].to_pylist()], kind="stable")))


def kept(links: np.ndarray, a: np.ndarray, b: np.ndarray, score: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``links`` with candidates ``a`` to ``b`` added and only the best ``LINKS`` of each node left; -1 fills gaps."""
    own, at = np.nonzero(links >= 0)
    near = links[own, at]
    a, b = np.r_[own, a], np.r_[near, b]
    score = np.r_[np.einsum("ij,ij->i", x[own], x[near]), score]
    _, new = np.unique(a * len(x) + b, return_index=True)
    a, b, score = a[new], b[new], score[new]
    order = np.lexsort((-score, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((len(x), LINKS), -1)
    out[a[rank < LINKS], rank[rank < LINKS]] = b[rank < LINKS]
    return out


def first_links(x: np.ndarray) -> np.ndarray:
    """Rough links: the best partners among vectors that lie nearest to the same random one."""
    draw, links = np.random.default_rng(len(x)), np.full((len(x), LINKS), -1)
    for _ in range(STARTS):
        centres = x[draw.choice(len(x), -(-len(x) // START), replace=False)]
        home = np.argmax(x @ centres.T, axis=1)
        a, b, score = [], [], []
        for group in (np.flatnonzero(home == c) for c in range(len(centres))):
            for part in np.array_split(group, -(-len(group) // (2 * START)) or 1):
                if len(part) > 1:
                    s = x[part] @ x[part].T
                    np.fill_diagonal(s, -np.inf)
                    best = np.argpartition(-s, min(LINKS, len(part) - 1) - 1, axis=1)[:, :min(LINKS, len(part) - 1)]
                    a.append(np.repeat(part, best.shape[1]))
                    b.append(part[best].ravel())
                    score.append(np.take_along_axis(s, best, 1).ravel())
        if a:
            links = kept(links, *map(np.concatenate, (a, b, score)), x)
    return links


def both_ways(links: np.ndarray, seed: int) -> np.ndarray:
    """Links of each node and, beside them, up to as many drawn from the nodes that link to it."""
    own, at = np.nonzero(links >= 0)
    near = links[own, at]
    order = np.lexsort((np.random.default_rng(seed).random(len(near)), near))
    near, own = near[order], own[order]
    rank = np.arange(len(near)) - np.searchsorted(near, near)
    back = np.full_like(links, -1)
    back[near[rank < LINKS], rank[rank < LINKS]] = own[rank < LINKS]
    return np.concatenate([links, back], axis=1)


def introduced(x: np.ndarray, links: np.ndarray, seed: int) -> np.ndarray:
    """``links`` after one round in which all neighbours of every node meet."""
    around = both_ways(links, seed)
    around = np.where(around < 0, np.arange(len(x))[:, None], around)
    full = links[:, -1] >= 0
    floor = np.where(full, np.einsum("ij,ij->i", x, x[links[:, -1]]), -np.inf)
    a, b, score = [], [], []
    for start in range(0, len(x), 512):
        group = around[start:start + 512]
        s = x[group] @ x[group].transpose(0, 2, 1)
        hub, i, j = np.nonzero(s > floor[group][:, :, None])
        one, two = group[hub, i], group[hub, j]
        other = one != two
        _, new = np.unique(one[other] * len(x) + two[other], return_index=True)
        a.append(one[other][new])
        b.append(two[other][new])
        score.append(s[hub, i, j][other][new])
    return kept(links, *map(np.concatenate, (a, b, score)), x)


def neighbour_graph(points: DataFrame) -> DataFrame:
    """``dim, cell, node, near, changed`` for every node: the first ids of the nodes near it, best first."""
    schema = "dim int, cell int, node long, near array<long>, changed int"

    def rows(table: pa.Table, first: np.ndarray, links: np.ndarray, before: np.ndarray) -> pa.Table:
        changed = (np.sort(links, 1) != np.sort(before, 1)).sum(1)
        near = pa.ListArray.from_arrays(np.r_[0, np.cumsum((links >= 0).sum(1))].astype(np.int32), pa.array(first[links[links >= 0]]))
        return pa.table({"dim": table["dim"], "cell": table["cell"], "node": first, "near": near, "changed": pa.array(changed, pa.int32())})

    def begin(table: pa.Table) -> pa.Table:
        table = in_order(table)
        first, x = opened(table)
        return rows(table, first, first_links(x.astype(np.float32)), np.full((len(x), LINKS), -1))

    def meet(seed: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(table: pa.Table, linked: pa.Table) -> pa.Table:
            table = in_order(table)
            first, x = opened(table)
            links = link_matrix(first, linked)
            return rows(table, first, introduced(x.astype(np.float32), links, seed), links)

        return run

    points = points.select("dim", "cell", "v", "ids")
    graph = checkpointed(points.groupBy("dim", "cell").applyInArrow(begin, schema))
    for step in range(ROUNDS):
        joined = points.groupBy("dim", "cell").cogroup(graph.groupBy("dim", "cell"))
        graph = checkpointed(joined.applyInArrow(meet(step), schema))
        changed, links = graph.agg(F.sum("changed"), F.sum(F.size("near"))).first()
        if not links or changed < SETTLED * links:
            break
    return graph


def link_matrix(first: np.ndarray, linked: pa.Table) -> np.ndarray:
    """Links as places in ``first``, in its order."""
    linked = linked.sort_by("node").combine_chunks()
    near = linked["near"].combine_chunks()
    sizes = np.diff(near.offsets.to_numpy())
    out = np.full((len(first), LINKS), -1)
    out[np.arange(LINKS)[None, :] < sizes[:, None]] = np.searchsorted(first, near.flatten().to_numpy())
    return out


def walked(x: np.ndarray, around: np.ndarray, query: np.ndarray, start: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The best ``BEAM`` nodes that a greedy walk from ``start`` finds for one query."""
    seen[:] = False
    seen[start] = True
    pool, score, new = start, x[start] @ query, np.ones(len(start), bool)
    while new.any():
        step = np.unique(around[pool[new]])
        step = step[(step >= 0) & ~seen[step]]
        seen[step] = True
        pool, score, new = np.r_[pool, step], np.r_[score, x[step] @ query], np.r_[np.zeros(len(pool), bool), np.ones(len(step), bool)]
        if len(pool) > BEAM:
            best = np.argpartition(-score, BEAM)[:BEAM]
            pool, score, new = pool[best], score[best], new[best]
    return pool


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product in double precision; ties go to smaller ids.  Every row
    but the query's own is a candidate.  Rows without an id, and vectors that are null, zero
    or hold null or non-finite components, take no part; of rows with one id, one counts.
    Only vectors of equal length meet.
    """
    asked = usable(vectors.where(is_query)).select("vec_id", "v", F.size("v").alias("dim"))
    points = nodes(usable(vectors), k)
    graph = neighbour_graph(points)
    blocks = max(1, -(-asked.count() // QUERIES))
    cells = points.select("dim", "cells").distinct()
    queries = asked.join(cells, "dim").select(
        "dim", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "v")
    met = points.join(graph.select("dim", "cell", F.col("node"), "near"), (points["ids"][0] == graph["node"]) & (points["dim"] == graph["dim"])) \
        .select(points["dim"], points["cell"], F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "v", "ids", "node", "near")

    def find(own: pa.Table, table: pa.Table) -> pa.Table:
        if not own.num_rows or not table.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        table = in_order(table)
        first, x = opened(table)
        around, ids = both_ways(link_matrix(first, table), 0), table["ids"].to_pylist()
        small, exact = x.astype(np.float32), x.astype(float)
        start, seen = np.random.default_rng(0).permutation(len(x))[:BEAM], np.zeros(len(x), bool)
        found = []
        for query, v in zip(own["vec_id"].to_pylist(), matrix(own["v"], x.shape[1]), strict=True):
            pool = walked(small, around, v.astype(np.float32), start, seen)
            score = exact[pool] @ v.astype(float)
            best = np.lexsort((first[pool], -score))[:k + 1]
            rows = [(-s, i) for s, p in zip(score[best].tolist(), pool[best].tolist(), strict=True) for i in ids[p] if i != query]
            found += [(query, i, -s) for s, i in sorted(rows)[:k]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, zip(*found, strict=True)), strict=True))) if found else find(own.slice(0, 0), table)

    pairs = queries.groupBy("dim", "cell", "block").cogroup(met.groupBy("dim", "cell", "block")).applyInArrow(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_vectors(spark, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return search(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
