"""Chat discussions put together from the messages that answer one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.session import checkpointed
from lendwise.sources.tables import Tables


def reply_threads_df(events: DataFrame) -> DataFrame:
    """Every message of a thread with the message that began it.

    Each message points at the one it answers.  In every round the pointers that have not
    reached a first message jump to where their target points, which doubles their reach:
    a thread a million replies deep takes twenty rounds.  Pointers that have arrived are
    looked up but no longer moved.
    """
    sends = events.filter(F.col("kind") == "send").select("event_id", "channel_id", "reply_to_id").dropDuplicates(["event_id"])
    messages = checkpointed(sends.select(F.col("event_id").alias("message_id"), "channel_id", "reply_to_id"))
    answers = messages.filter(F.col("reply_to_id") < F.col("message_id")).select("message_id", F.col("reply_to_id").alias("root_id"))
    links = answers.join(messages.select(F.col("message_id").alias("root_id")), "root_id", "left_semi")
    links = checkpointed(links.select("message_id", "root_id", F.lit(1).alias("depth"), F.lit(False).alias("arrived")))
    while not links.filter(~F.col("arrived")).isEmpty():
        target = links.select(F.col("message_id").alias("root_id"), F.col("root_id").alias("_next"), F.col("depth").alias("_more"), F.col("arrived").alias("_last"))
        moved = (links.filter(~F.col("arrived")).join(target, "root_id", "left")
                 .select("message_id", F.coalesce("_next", "root_id").alias("root_id"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
                         F.coalesce("_last", F.lit(True)).alias("arrived")))
        links = checkpointed(links.filter("arrived").unionByName(moved))
    sizes = links.groupBy("root_id").agg(F.count(F.lit(1)).alias("replies"))
    placed = links.select("message_id", "root_id", "depth").unionByName(sizes.select(F.col("root_id").alias("message_id"), "root_id", F.lit(0).alias("depth")))
    return (placed.join(sizes, "root_id").join(messages.select("message_id", "channel_id"), "message_id")
            .select("message_id", "channel_id", "root_id", "depth", "replies"))


def reply_threads(spark: SparkSession, base: str) -> DataFrame:
    """For every reply, the message that began its thread, so that a discussion can be read in one piece."""
    return reply_threads_df(Tables(spark, base).chat_events)


REPLY_THREADS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT event_id, channel_id, reply_to_id FROM chat_events WHERE kind = 'send'),
a AS (SELECT s.event_id, s.channel_id, p.event_id AS up FROM s LEFT JOIN s p ON p.event_id = s.reply_to_id AND p.event_id < s.event_id),
t AS (SELECT event_id, channel_id, event_id AS root_id, 0 AS depth FROM a WHERE up IS NULL
      UNION ALL SELECT a.event_id, a.channel_id, t.root_id, t.depth + 1 FROM t JOIN a ON a.up = t.event_id)
SELECT * FROM (SELECT event_id AS message_id, channel_id, root_id, depth, COUNT(*) OVER (PARTITION BY root_id) - 1 AS replies FROM t) WHERE replies > 0
"""
