"""Data quality and table maintenance: the constraint audit, dimension id
resolution, keyed merges of change batches, stock adjustment, purchases received,
cascading deletes, layout conforming and legacy room migration.

Writes are expressed as batch transforms ``(snapshot, changes) -> (new snapshot,
rejects)``; callers write the new snapshot to a new path.  Existing ids never
change: new rows are numbered above the current largest id in natural-key order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions.policy import DEFAULT_AS_OF, as_date
from lendwise.functions.text import norm_key, strip
from lendwise.operators.loans import distinct_loans
from lendwise.operators.ranking import prefix_bucket, rank_within, top_k_per_key
from lendwise.operators.reasons import first_failure
from lendwise.sources.exports import path_exists
from lendwise.sources.tables import Tables

EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"
TIERS = ["Silver", "Gold", "Platinum"]
ROLES = ["admin", "member"]
GLOBAL_CHANNEL = 1


def _violation(df: DataFrame, table: str, key: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                     F.lit(rule).alias("rule"))

# ---------------------------------------------------------------- audit


def audit_constraints_df(users: DataFrame, books: DataFrame, issues: DataFrame, reviews: DataFrame,
                         friend_requests: DataFrame) -> DataFrame:
    """One row per (table, row key, broken rule); repeated identical rows report once."""
    email_key = F.lower(strip("email"))
    shared = (users.select("user_id", email_key.alias("_e")).groupBy("_e")
              .agg(F.countDistinct("user_id").alias("_n")).filter(F.col("_n") > 1))
    out = [
        _violation(users.filter(~F.coalesce(strip("email").rlike(EMAIL_PATTERN), F.lit(False))),
                   "users", "user_id", "bad_email"),
        _violation(users.withColumn("_e", email_key).join(shared, "_e", "left_semi"), "users", "user_id",
                   "duplicate_email"),
        _violation(users.filter(F.col("tier").isNotNull() & ~F.col("tier").isin(TIERS)), "users", "user_id", "bad_tier"),
        _violation(users.filter(~F.coalesce(F.col("role").isin(ROLES), F.lit(False))), "users", "user_id", "bad_role"),
        _violation(books.filter((F.col("total_copies") < 0) | (F.col("available_copies") < 0)
                                | (F.col("available_copies") > F.col("total_copies"))), "books", "book_id", "bad_copies"),
    ]
    loans = issues.select("issue_id", "user_id", "book_id", "issue_date", "return_date")
    out += [
        _violation(loans.join(users.select("user_id"), "user_id", "left_anti"), "issues", "issue_id", "orphan_user"),
        _violation(loans.join(books.select("book_id"), "book_id", "left_anti"), "issues", "issue_id", "orphan_book"),
        _violation(loans.filter(F.col("return_date") < F.col("issue_date")), "issues", "issue_id", "return_before_issue"),
        _violation(loans.groupBy("issue_id").count().filter(F.col("count") > 1), "issues", "issue_id", "duplicate_key"),
    ]
    open_loans = distinct_loans(loans).filter(F.col("return_date").isNull()).select("issue_id", "user_id", "book_id")
    first_open = open_loans.groupBy("user_id", "book_id").agg(F.min("issue_id").alias("_first"))
    out.append(_violation(open_loans.join(first_open, ["user_id", "book_id"])
                          .filter(F.col("issue_id") > F.col("_first")), "issues", "issue_id", "second_open_loan"))
    first_review = reviews.groupBy("book_id", "user_id").agg(F.min("review_id").alias("_first"))
    out += [
        _violation(reviews.filter(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)),
                   "reviews", "review_id", "bad_rating"),
        _violation(reviews.join(first_review, ["book_id", "user_id"]).filter(F.col("review_id") > F.col("_first")),
                   "reviews", "review_id", "duplicate_review"),
        _violation(friend_requests.filter(F.col("sender_id") == F.col("receiver_id")), "friend_requests", "id",
                   "self_request"),
    ]
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.distinct()


def audit_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Nightly data-quality audit: one row per broken rule across the core tables."""
    t = Tables(spark, base)
    return audit_constraints_df(t.users, t.books, t.issues, t.reviews, t.friend_requests)


def write_audit(violations: DataFrame, folder: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Append the violations as the audit of ``as_of``, a dated partition; a rerun adds only new ones."""
    rows = violations.withColumn("audit_date", F.lit(as_date(as_of)))
    if path_exists(rows.sparkSession, folder):
        known = rows.sparkSession.read.parquet(folder).select("table_name", "row_key", "rule", "audit_date")
        rows = rows.join(known, ["table_name", "row_key", "rule", "audit_date"], "left_anti")
    rows.write.mode("append").partitionBy("audit_date").parquet(folder)


AUDIT_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'users' AS table_name, user_id AS row_key, 'bad_email' AS rule FROM users
    WHERE NOT COALESCE(regexp_full_match(regexp_replace(email, '^\\s+|\\s+$', '', 'g'), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false)
  UNION ALL SELECT 'users', u.user_id, 'duplicate_email' FROM users u
    WHERE (SELECT COUNT(DISTINCT x.user_id) FROM users x WHERE lower(regexp_replace(x.email, '^\\s+|\\s+$', '', 'g'))
           = lower(regexp_replace(u.email, '^\\s+|\\s+$', '', 'g'))) > 1
  UNION ALL SELECT 'users', user_id, 'bad_tier' FROM users WHERE tier IS NOT NULL AND tier NOT IN ('Silver', 'Gold', 'Platinum')
  UNION ALL SELECT 'users', user_id, 'bad_role' FROM users WHERE role NOT IN ('admin', 'member')
  UNION ALL SELECT 'books', book_id, 'bad_copies' FROM books WHERE total_copies < 0 OR available_copies < 0 OR available_copies > total_copies
  UNION ALL SELECT 'issues', issue_id, 'orphan_user' FROM issues WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'issues', issue_id, 'orphan_book' FROM issues WHERE book_id NOT IN (SELECT book_id FROM books)
  UNION ALL SELECT 'issues', issue_id, 'return_before_issue' FROM issues WHERE return_date < issue_date
  UNION ALL SELECT 'issues', issue_id, 'duplicate_key' FROM issues GROUP BY issue_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'issues', i.issue_id, 'second_open_loan' FROM (SELECT DISTINCT issue_id, user_id, book_id FROM issues WHERE return_date IS NULL) i
    WHERE i.issue_id > (SELECT min(j.issue_id) FROM issues j WHERE j.return_date IS NULL AND j.user_id = i.user_id AND j.book_id = i.book_id)
  UNION ALL SELECT 'reviews', review_id, 'bad_rating' FROM reviews WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
  UNION ALL SELECT 'reviews', r.review_id, 'duplicate_review' FROM reviews r
    WHERE r.review_id > (SELECT min(x.review_id) FROM reviews x WHERE x.book_id = r.book_id AND x.user_id = r.user_id)
  UNION ALL SELECT 'friend_requests', id, 'self_request' FROM friend_requests WHERE sender_id = receiver_id)
SELECT DISTINCT table_name, CAST(row_key AS BIGINT) AS row_key, rule FROM v
"""

# ---------------------------------------------------------------- dimension ids


def resolve_authors_df(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Author id of every book with legacy author text; unknown names get new ids."""
    named = books.select("book_id", strip("author").alias("_text")).filter(F.length("_text") > 0) \
        .withColumn("_k", F.lower("_text"))
    known = authors.groupBy(norm_key("name").alias("_k")).agg(F.min("author_id").alias("_known"))
    j = named.join(known, "_k", "left")
    fresh = j.filter(F.col("_known").isNull()).select("_k").distinct()
    top = authors.agg(F.coalesce(F.max("author_id"), F.lit(0)).alias("_max")).scalar()
    numbered = rank_within(fresh, [], [F.asc("_k")], "_n", bucket=prefix_bucket(F.col("_k"), 2))
    ids = (numbered.withColumn("_max", top)
           .select("_k", (F.col("_max") + F.col("_n")).alias("_new")))
    out = j.join(ids, "_k", "left")
    return out.select("book_id", F.coalesce("_known", "_new").alias("author_id"), F.col("_known").isNull().alias("is_new"))


def resolve_authors(spark: SparkSession, base: str) -> DataFrame:
    """Give every legacy author name an author id, creating ids for unknown names."""
    t = Tables(spark, base)
    return resolve_authors_df(t.books, t.authors)


def resolved_tables(books: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New author rows (named by the trimmed text of the lowest book id per name) and books with author_id filled."""
    new = resolved.filter("is_new").join(books.select("book_id", strip("author").alias("name")), "book_id")
    new_authors = new.groupBy("author_id").agg(F.min_by("name", "book_id").alias("name"))
    filled = (books.join(resolved.select("book_id", F.col("author_id").alias("_aid")), "book_id", "left")
              .withColumn("author_id", F.coalesce("author_id", "_aid")).drop("_aid"))
    return new_authors, filled


RESOLVE_AUTHORS_SQL = """
WITH b AS (SELECT book_id, lower(regexp_replace(author, '^\\s+|\\s+$', '', 'g')) AS k FROM books
           WHERE length(regexp_replace(author, '^\\s+|\\s+$', '', 'g')) > 0),
a AS (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS k, min(author_id) AS aid FROM authors GROUP BY 1),
f AS (SELECT DISTINCT b.k FROM b LEFT JOIN a ON a.k = b.k WHERE a.aid IS NULL),
n AS (SELECT k, (SELECT COALESCE(max(author_id), 0) FROM authors) + row_number() OVER (ORDER BY k) AS nid FROM f)
SELECT b.book_id, COALESCE(a.aid, n.nid) AS author_id, a.aid IS NULL AS is_new
FROM b LEFT JOIN a ON a.k = b.k LEFT JOIN n ON n.k = b.k
"""

# ---------------------------------------------------------------- keyed merges


def merge_changes_df(snapshot: DataFrame, changes: DataFrame, key: list[str], mode: str,
                     order: str = "change_seq") -> DataFrame:
    """Apply a keyed change batch to a snapshot and return the new snapshot.

    ``mode``: ``insert`` adds rows whose key is absent (the first change per key
    wins), ``upsert`` replaces or adds (the last change wins), ``update`` replaces
    existing rows only (the last change wins), ``delete`` removes the keys named.
    ``order`` is the column that orders changes of one key.
    """
    cols = snapshot.columns
    if mode == "delete":
        return snapshot.join(changes.select(*key).distinct(), key, "left_anti")
    pick = F.asc(order) if mode == "insert" else F.desc(order)
    one = top_k_per_key(changes, key, [pick], 1, "_pick").select(*cols)
    if mode == "insert":
        return snapshot.unionByName(one.join(snapshot.select(*key), key, "left_anti"))
    if mode == "upsert":
        return snapshot.join(one.select(*key), key, "left_anti").unionByName(one)
    if mode == "update":
        hit = one.join(snapshot.select(*key), key, "left_semi")
        return snapshot.join(hit.select(*key), key, "left_anti").unionByName(hit)
    raise ValueError(f"unknown merge mode {mode!r}")

# ---------------------------------------------------------------- stock


def adjust_stock_df(books: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``(change_id, book_id, new_total)``: available moves by the same difference.

    Changes apply in ``change_id`` order per book.  Rejected (unknown book, or a
    negative available count) changes are returned with a reason and leave the book
    as it was; the last accepted total wins and earlier ones are superseded.  Copies on
    loan are total minus available, which no change alters, so each is judged alone.
    """
    j = changes.select("change_id", "book_id", "new_total").join(books.select("book_id", "total_copies", "available_copies", F.lit(True).alias("_known")),
                  "book_id", "left")
    new_available = F.col("available_copies") + F.col("new_total") - F.col("total_copies")
    reason = first_failure([(F.col("_known").isNull(), "unknown_book"),
                            ((new_available < 0) | (F.col("new_total") < 0), "negative")])
    judged = j.withColumn("reason", reason).withColumn("new_available", new_available.cast("int"))
    accepted = judged.filter(F.col("reason").isNull())
    ok = (accepted.groupBy("book_id").agg(F.max_by(F.struct("change_id", "new_total", "new_available"), "change_id").alias("_c"))
          .select("book_id", F.col("_c.change_id").alias("_last"), F.col("_c.new_total").cast("int").alias("_t"),
                  F.col("_c.new_available").alias("_a")))
    snapshot = (books.join(ok, "book_id", "left")
                .withColumn("total_copies", F.coalesce("_t", "total_copies"))
                .withColumn("available_copies", F.coalesce("_a", "available_copies")).select(*books.columns))
    earlier = accepted.join(ok, "book_id").filter(F.col("change_id") < F.col("_last")).select(
        "change_id", "book_id", "new_total", F.lit("superseded").alias("reason"))
    rejects = judged.filter(F.col("reason").isNotNull()).select("change_id", "book_id", "new_total", "reason")
    return snapshot, rejects.unionByName(earlier)

# ---------------------------------------------------------------- purchases


def receive_purchases_df(suggestions: DataFrame, books: DataFrame, authors: DataFrame):
    """Approved suggestions become one-copy books (category General) under a resolved author.

    Returns (new books, new authors, suggestions with the received ones ``completed``).
    """
    bought = suggestions.filter(norm_key("status") == "approved")
    known = authors.groupBy(norm_key("name").alias("_k")).agg(F.min("author_id").alias("_aid"))
    j = bought.withColumn("_k", norm_key("author")).join(known, "_k", "left")
    fresh = j.filter(F.col("_aid").isNull()).groupBy("_k").agg(F.min_by(strip("author"), "suggestion_id").alias("name"))
    top_a = authors.agg(F.coalesce(F.max("author_id"), F.lit(0)).alias("_max")).scalar()
    new_authors = (rank_within(fresh, [], [F.asc("_k")], "_n", bucket=prefix_bucket(F.col("_k"), 2))
                   .withColumn("_max", top_a)
                   .select((F.col("_max") + F.col("_n")).alias("author_id"), "name", "_k"))
    top_b = books.agg(F.coalesce(F.max("book_id"), F.lit(0)).alias("_bmax")).scalar()
    rows = rank_within(j, [], [F.asc("suggestion_id")], "_n", bucket=F.floor(F.col("suggestion_id") / 100000))
    new_books = (rows.withColumn("_bmax", top_b)
                 .join(new_authors.select("_k", F.col("author_id").alias("_new")), "_k", "left")
                 .select((F.col("_bmax") + F.col("_n")).alias("book_id"), "title", strip("author").alias("author"),
                         F.coalesce(F.col("category") if "category" in suggestions.columns else F.lit(None),
                                    F.lit("General")).alias("category"),
                         F.lit(1).alias("total_copies"), F.lit(1).alias("available_copies"),
                         F.coalesce("_aid", "_new").alias("author_id"), "suggestion_id"))
    done = bought.select("suggestion_id", F.lit("completed").alias("_s"))
    updated = (suggestions.join(done, "suggestion_id", "left")
               .withColumn("status", F.coalesce("_s", "status")).drop("_s"))
    return new_books, new_authors.drop("_k"), updated

# ---------------------------------------------------------------- cascading deletes


def cascade_delete_df(tables: dict[str, DataFrame], users: DataFrame | None = None, books: DataFrame | None = None,
                      series: DataFrame | None = None, channels: DataFrame | None = None) -> dict[str, DataFrame]:
    """Delete members, books, series or channels with all dependent rows.

    Each argument is a one-column table of keys to delete.  Deleting a user removes
    their loans, reviews, requests, friend requests, participations and chat events;
    deleting a book removes its loans, reviews and requests; deleting a series
    unlinks its books (series fields set NULL); deleting a channel removes its
    participants and events, and the global channel is never deleted.  Stock is
    not restored.  Returns the new snapshot of every table given.
    """
    out = dict(tables)

    def drop(name: str, keys: DataFrame, cols: list[tuple[str, str]]) -> None:
        if name not in out:
            return
        df = out[name]
        for col, key in cols:
            df = df.join(keys.select(F.col(key).alias(col)), col, "left_anti")
        out[name] = df

    if channels is not None:
        channels = channels.filter(F.col("channel_id") != GLOBAL_CHANNEL)
        drop("channels", channels, [("channel_id", "channel_id")])
        drop("dm_participants", channels, [("channel_id", "channel_id")])
        drop("chat_events", channels, [("channel_id", "channel_id")])
    if users is not None:
        drop("users", users, [("user_id", "user_id")])
        for name in ("issues", "reviews", "book_requests", "dm_participants", "chat_events"):
            drop(name, users, [("user_id", "user_id")])
        drop("friend_requests", users, [("sender_id", "user_id"), ("receiver_id", "user_id")])
    if books is not None:
        drop("books", books, [("book_id", "book_id")])
        for name in ("issues", "reviews", "book_requests"):
            drop(name, books, [("book_id", "book_id")])
    if series is not None and "books" in out:
        gone = series.select(F.col("series_id").alias("_sid"), F.lit(True).alias("_gone"))
        b = out["books"].join(gone, out["books"].series_id == gone._sid, "left")
        out["books"] = (b.withColumn("series_order", F.when(F.col("_gone"), F.lit(None).cast("int"))
                                     .otherwise(F.col("series_order")))
                        .withColumn("series_id", F.when(F.col("_gone"), F.lit(None).cast("long"))
                                    .otherwise(F.col("series_id")))
                        .drop("_sid", "_gone"))
    return out

# ---------------------------------------------------------------- layouts


# Column names of older layouts and the canonical name each maps to.
LAYOUT_RENAMES = {
    "books": {"quantity": "total_copies", "available_quantity": "available_copies", "copies": "total_copies",
              "cover_image_url": "cover_url"},
    "series": {"title": "name"},
    "reading_goals": {"target_count": "goal_books", "current_count": "current_books"},
    "book_suggestions": {"reason": "notes", "suggestion_date": "created_at"},
    "audit_logs": {"admin_id": "user_id", "action": "action_type", "timestamp": "created_at"},
    "chat_messages": {"room_id": "channel_id", "content": "message_text", "created_at": "sent_at"},
}
LAYOUT_DEFAULTS = {
    "books": {"available_copies": None},
    "reading_goals": {"goal_books": 12, "current_books": 0},
    "book_suggestions": {"status": "pending"},
    "chat_messages": {"is_edited": False, "is_deleted": False},
}


def conform_df(df: DataFrame, table: str) -> DataFrame:
    """Rename a drifted layout's columns to the canonical names and fill defaults.

    A missing ``available_copies`` of books defaults to the total, as a new book
    starts with every copy on the shelf.
    """
    renames = {old: new for old, new in LAYOUT_RENAMES.get(table, {}).items()
               if old in df.columns and new not in df.columns}
    out = df.withColumnsRenamed(renames) if renames else df
    for col, value in LAYOUT_DEFAULTS.get(table, {}).items():
        if col in out.columns:
            continue
        if table == "books" and col == "available_copies" and "total_copies" in out.columns:
            out = out.withColumn(col, F.col("total_copies"))
        elif value is not None:
            out = out.withColumn(col, F.lit(value))
    return out


def conform_union(frames: list[DataFrame], table: str) -> DataFrame:
    """Conform several layouts of one table and union them by column name."""
    conformed = [conform_df(f, table) for f in frames]
    result = conformed[0]
    for f in conformed[1:]:
        result = result.unionByName(f, allowMissingColumns=True)
    return result

# ---------------------------------------------------------------- legacy rooms


def migrate_rooms_df(rooms: DataFrame, room_members: DataFrame, messages: DataFrame, channels: DataFrame):
    """Move legacy rooms into channels.

    Every room becomes a channel (private rooms outside any guild) with an id above
    the largest channel id, in room order; members join their room's channel as
    participants; messages are re-keyed to their room's channel.
    Returns (new channels, new participants, re-keyed messages).
    """
    top = channels.agg(F.coalesce(F.max("channel_id"), F.lit(0)).alias("_max")).scalar()
    numbered = rank_within(rooms, [], [F.asc("room_id")], "_n", bucket=F.floor(F.col("room_id") / 100000))
    new_channels = (numbered.withColumn("_max", top).select(
        (F.col("_max") + F.col("_n")).alias("channel_id"), "room_id",
        F.lit(None).cast("long").alias("guild_id"), F.col("room_name").alias("name"), F.lit("text").alias("type"),
        (F.col("room_type") == "private").alias("is_private"), "created_by", "created_at"))
    participants = (room_members.join(new_channels.select("room_id", "channel_id"), "room_id")
                    .select("channel_id", "user_id", "role").distinct())
    rekeyed = (messages.join(new_channels.select("room_id", "channel_id"), "room_id")
               .drop("room_id"))
    return new_channels.drop("room_id"), participants, rekeyed
