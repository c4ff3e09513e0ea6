"""Items that share most groups with each other: books by their readers, members by their friends.

Counting common groups needs every pair of items of a group, which for a group of ``n``
items is ``n * n / 2``.  Groups of up to ``small`` items are paired whole, and what they give
already bounds what the best partners of an item must reach.  The few larger groups are then
paired in parts of bounded size, each pair of parts by itself, and only for items that could
still be among each other's best.  The bound never drops a partner that belongs in the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from lendwise.operators.ranking import top_k_per_key
from lendwise.session import checkpointed

SMALL_GROUP = 100
PART = 1000


def _others(rows: DataFrame) -> DataFrame:
    """The same rows as the other side of a pair: every column but ``group`` renamed."""
    return rows.select("group", *[F.col(c).alias("other" if c == "item" else f"other_{c}") for c in rows.columns if c != "group"])


def _counted(pairs: DataFrame) -> DataFrame:
    """Groups that each pair of items has in common; pairs are added up before they are shuffled."""
    return pairs.groupBy("item", "other", "size", "other_size").agg(F.count(F.lit(1)).alias("shared"))


def _best(pairs: DataFrame, score: Callable[[Column, Column, Column], Column], k: int, at_least: int,
          eligible: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``k`` best partners of each item, from pairs that are listed once."""
    def side(*names: str) -> Column:
        return F.struct(*[F.col(c).alias(name) for c, name in zip(names, ("item", "other", "size", "other_size"), strict=True)])

    both = F.array(side("item", "other", "size", "other_size"), side("other", "item", "other_size", "size"))
    each = pairs.filter(F.col("shared") >= at_least).select("shared", F.inline(both))
    scored = eligible(each).withColumn("score", score(F.col("shared"), F.col("size"), F.col("other_size")))
    return top_k_per_key(scored, ["item"], [F.desc("score"), F.asc("other")], k)


def top_partners(members: DataFrame, group: str, item: str, score: Callable[[Column, Column, Column], Column], k: int = 10,
                 at_least: int = 1, eligible: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
                 small: int = SMALL_GROUP, part: int = PART) -> DataFrame:
    """``item, rank, other, shared, score``: the ``k`` best partners of every item.

    ``members`` holds ``group`` and ``item``; repeated rows count once.  ``score`` of (shared
    groups, groups of the item, groups of the other) must not fall when ``shared`` grows.
    Pairs with fewer than ``at_least`` shared groups are left out.  ``eligible`` filters rows
    of ``item, other``.  Equal scores go by the smaller ``other``.
    """
    rows = members.select(F.col(group).alias("group"), F.col(item).alias("item")).distinct()
    sizes = rows.groupBy("item").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= at_least)
    useful = checkpointed(rows.join(sizes, "item"))
    held = checkpointed(useful.join(useful.groupBy("group").agg(F.count(F.lit(1)).alias("items")), "group"))

    few = held.filter(F.col("items").between(2, small)).select("group", "item", "size")
    counts = checkpointed(_counted(few.join(_others(few), "group").filter("item < other")))
    floors = (_best(counts, score, k, at_least, eligible).groupBy("item").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") == k).drop("n"))

    many = (held.filter(F.col("items") > small).join(floors, "item", "left")
            .withColumn("parts", F.ceil(F.col("items") / part).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
            .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    most = score(F.least("size", "other_size"), F.col("size"), F.col("other_size"))
    hopeful = F.col("floor").isNull() | F.col("other_floor").isNull() | (most >= F.least("floor", "other_floor"))
    others = _others(many).withColumnsRenamed({"other_own": "met", "other_met": "own"})
    large = many.join(others, ["group", "own", "met"]).filter((F.col("item") < F.col("other")) & hopeful)
    total = counts.unionByName(_counted(large)).groupBy("item", "other", "size", "other_size").agg(F.sum("shared").alias("shared"))
    return _best(total, score, k, at_least, eligible).select("item", F.col("rank").cast("int").alias("rank"), "other", "shared", "score")
