"""Placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own; shards
take turns claiming the next free slot they prefer.  Slots are shared out evenly, and
when a shard comes or goes few other slots change hands.  The table is small and fixed
in size, so placing a row is one lookup.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.corpus import read

#: Slots of the table; a prime much larger than any number of shards used with it.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.  ``slots`` must be prime and exceed the shards."""
    if not 0 < len(shards) < slots:
        raise ValueError("there must be at least one shard and fewer shards than slots")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    at = [zlib.crc32(f"offset {name}".encode()) % slots for name in shards]
    skip = [zlib.crc32(f"skip {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def place(rows: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``; columns of these names are replaced.

    Null keys hash like any value.  The lookup table travels with the plan as one constant.
    """
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",").cast("array<int>")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return rows.withColumn("slot", slot_of(*keys, slots=slots)).withColumn("shard", F.get(names, F.get(owners, F.col("slot"))))


def document_shards(spark, folder: str, shards: int = 64) -> DataFrame:
    """All documents, each with its slot and shard."""
    return place(read(spark, folder, "documents"), ["doc_id"], [f"shard-{i:04d}" for i in range(shards)])
