"""Runs that move or drop many records at once: author merges, the chat archive and clean slates.

Each writes new snapshots through :mod:`lendwise.sources.snapshots` and never touches the
tables that it reads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.functions.policy import DEFAULT_AS_OF, as_date, utc_date
from lendwise.functions.text import norm_key
from lendwise.session import checkpointed, scratch_dir
from lendwise.sources.snapshots import publish, published
from lendwise.sources.tables import Tables
from lendwise.streaming.chat import message_state_df

# ---------------------------------------------------------------- duplicate authors


def merge_duplicate_authors_df(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Every author with the record that stays for all records of the same name."""
    name = F.regexp_replace(norm_key("name"), r"(?U)\s+", " ")
    # A blank name matches nobody, so the id keeps its group apart.
    keyed = authors.withColumn("_name", name).withColumn("_alone", F.when(F.coalesce(F.length("_name"), F.lit(0)) == 0, F.col("author_id")))

    def first(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct("author_id", column)))[column].alias(column)

    groups = keyed.groupBy("_name", "_alone").agg(F.min("author_id").alias("kept_author_id"), first("bio"), first("nationality"))
    owned = books.filter(F.col("author_id").isNotNull()).groupBy("author_id").agg(F.count(F.lit(1)).alias("_books"))
    same = keyed["_name"].eqNullSafe(groups["_name"]) & keyed["_alone"].eqNullSafe(groups["_alone"])
    rows = checkpointed(keyed.join(groups, same).select(keyed["author_id"], "kept_author_id", groups["bio"], groups["nationality"]).join(owned, "author_id", "left"))
    totals = rows.groupBy("kept_author_id").agg(F.coalesce(F.sum("_books"), F.lit(0)).alias("books"))
    return rows.join(totals, "kept_author_id").select(
        "author_id", "kept_author_id", (F.col("author_id") != F.col("kept_author_id")).alias("merged"), "bio", "nationality", "books")


def with_merged_authors(merges: DataFrame, authors: DataFrame, books: DataFrame, provider_records: DataFrame) -> dict[str, DataFrame]:
    """New snapshots: the records that stay, and the tables that name authors moved to them."""
    filled = merges.filter(~F.col("merged")).select("author_id", F.col("bio").alias("_bio"), F.col("nationality").alias("_nationality"))
    kept = (authors.join(filled, "author_id").withColumn("bio", F.col("_bio")).withColumn("nationality", F.col("_nationality")).select(authors.columns))
    moved = merges.filter("merged").select("author_id", "kept_author_id")

    def move(table: DataFrame) -> DataFrame:
        return table.join(moved, "author_id", "left").withColumn("author_id", F.coalesce("kept_author_id", "author_id")).select(table.columns)

    return {"authors": kept, "books": move(books), "provider_records": move(provider_records)}


def merge_duplicate_authors(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge authors entered more than once, so that an author page shows every book."""
    t = Tables(spark, base)
    merges = checkpointed(merge_duplicate_authors_df(t.authors, t.books))
    publish(with_merged_authors(merges, t.authors, t.books, t.provider_records), out or scratch_dir(spark, "merged-authors"))
    return merges


MERGE_DUPLICATE_AUTHORS_SQL = """
WITH a AS (SELECT *, lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS k FROM authors),
g AS (SELECT *, CASE WHEN k = '' THEN '#' || author_id ELSE k END AS grp FROM a),
k AS (SELECT grp, min(author_id) AS kept_author_id, arg_min(bio, author_id) FILTER (WHERE bio IS NOT NULL) AS bio,
        arg_min(nationality, author_id) FILTER (WHERE nationality IS NOT NULL) AS nationality FROM g GROUP BY grp),
n AS (SELECT g.grp, COUNT(b.book_id) AS books FROM g LEFT JOIN books b ON b.author_id = g.author_id GROUP BY g.grp)
SELECT g.author_id, k.kept_author_id, g.author_id <> k.kept_author_id AS merged, k.bio, k.nationality, n.books
FROM g JOIN k ON k.grp = g.grp JOIN n ON n.grp = g.grp
"""

# ---------------------------------------------------------------- chat archive


def split_messages(messages: DataFrame, as_of: date = DEFAULT_AS_OF, keep_months: int = 12) -> DataFrame:
    """Messages with their ``month`` and whether it is ``archived``: all of it lies before the time kept."""
    month = F.trunc(utc_date(F.col("sent_at")), "month")
    last_day = F.date_sub(F.add_months(month, 1), 1)
    return messages.withColumn("month", month).withColumn("archived", last_day < F.add_months(F.lit(as_date(as_of)), -keep_months))


def archive_messages_df(messages: DataFrame) -> DataFrame:
    return messages.groupBy("month", "archived").agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_deleted").alias("deleted"),
                                                     F.countDistinct("channel_id").alias("channels"))


def archive_messages(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF, keep_months: int = 12, out: str | None = None) -> DataFrame:
    """Move messages older than a year to an archive by month and keep the rest in the live table.

    Both are published together, so a message is in one of them, once, also after a rerun.
    """
    folder = out or scratch_dir(spark, "messages")
    messages = checkpointed(split_messages(message_state_df(Tables(spark, base).chat_events), as_of, keep_months))
    old, new = messages.filter("archived").drop("archived"), messages.filter("not archived").drop("archived", "month")
    publish({"archive": old.repartition("month", F.pmod("message_id", F.lit(16))), "live": new}, folder, {"archive": ["month"]})
    return archive_messages_df(messages)


ARCHIVE_MESSAGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM chat_events),
s AS (SELECT event_id, user_id, channel_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM e WHERE kind = 'send'),
d AS (SELECT DISTINCT s.event_id FROM s JOIN e ON e.message_id = s.event_id AND e.kind = 'delete' AND e.user_id = s.user_id)
SELECT s.month, s.month < DATE '2024-07-01' AS archived, COUNT(*) AS messages, COUNT(d.event_id) AS deleted, COUNT(DISTINCT s.channel_id) AS channels
FROM s LEFT JOIN d ON d.event_id = s.event_id GROUP BY 1, 2
"""

# ---------------------------------------------------------------- clean slates

#: Tables that each clean slate cuts down.
PURGES = {
    "members": ["users", "issues", "book_requests", "reservations", "reviews", "friend_requests"],
    "chats": ["channels", "dm_participants", "chat_events"],
}


def purged(mode: str, tables: dict[str, DataFrame], channel: int = 1) -> dict[str, DataFrame]:
    """What a clean slate leaves of its tables.

    ``members`` keeps administrators and their records, or everything if there is none;
    ``chats`` keeps one channel.
    """
    if mode == "chats":
        return {name: tables[name].filter(F.col("channel_id") == channel) for name in PURGES[mode]}
    admins = tables["users"].filter(F.col("role") == "admin").select("user_id")
    if admins.isEmpty():
        return {name: tables[name] for name in PURGES[mode]}
    out = {name: tables[name].join(admins, "user_id", "left_semi") for name in PURGES[mode] if name != "friend_requests"}
    requests = tables["friend_requests"]
    for side in ("sender_id", "receiver_id"):
        requests = requests.join(admins.withColumnRenamed("user_id", side), side, "left_semi")
    return {name: df.select(tables[name].columns) for name, df in (out | {"friend_requests": requests}).items()}


def purge_snapshots(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep only administrators and their records, or only the all-members channel, and count what goes."""
    tables, folder, counts = Tables(spark, base), out or scratch_dir(spark, "purged"), None
    for mode, names in PURGES.items():
        before = {name: getattr(tables, name) for name in names}
        publish(purged(mode, before), f"{folder}/{mode}")
        for name in names:
            sizes = (published(spark, f"{folder}/{mode}", name).select(F.lit(1).alias("left"))
                     .unionByName(before[name].select(F.lit(0).alias("left"))).agg(F.coalesce(F.sum("left"), F.lit(0)).alias("kept"), F.count_if(F.col("left") == 0).alias("_all")))
            row = sizes.select(F.lit(mode).alias("mode"), F.lit(name).alias("table_name"), "kept", (F.col("_all") - F.col("kept")).alias("removed"))
            counts = row if counts is None else counts.unionByName(row)
    return counts


_ADMIN = "EXISTS (SELECT 1 FROM users WHERE role = 'admin')"
_KEPT = {name: f"NOT {_ADMIN} OR user_id IN (SELECT user_id FROM users WHERE role = 'admin')" for name in PURGES["members"]} | {
    "friend_requests": f"NOT {_ADMIN} OR (sender_id IN (SELECT user_id FROM users WHERE role = 'admin') AND receiver_id IN (SELECT user_id FROM users WHERE role = 'admin'))",
    **dict.fromkeys(PURGES["chats"], "channel_id = 1")}
PURGE_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT '{mode}' AS mode, '{name}' AS table_name, COUNT(*) FILTER (WHERE {_KEPT[name]}) AS kept, COUNT(*) - COUNT(*) FILTER (WHERE {_KEPT[name]}) AS removed FROM {name}"
    for mode, names in PURGES.items() for name in names)
