"""Front-desk feeds: member activity, unread notices, the audit trail, support
tickets, sign-up screening, the purchase list and wishlists.

Activity rows come straight from the loan table (every borrow and return is an
activity); the other feeds take their log tables as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions.text import norm_key, strip
from lendwise.operators.loans import distinct_loans
from lendwise.operators.ranking import month_bucket, rank_within, top_k, top_k_per_key
from lendwise.operators.reasons import first_failure
from lendwise.sources.tables import Tables

EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"
SIGNUP_ORDER = ["pending", "approved", "rejected"]

# ---------------------------------------------------------------- activity


def loan_activities(issues: DataFrame, books: DataFrame | None = None) -> DataFrame:
    """Activity rows of every borrow and return: user_id, activity_type, description, created_at."""
    loans = distinct_loans(issues.select("issue_id", "user_id", "book_id", "issue_date", "return_date"))
    if books is not None:
        loans = loans.join(books.select("book_id", "title"), "book_id", "left")
    else:
        loans = loans.withColumn("title", F.lit(None).cast("string"))
    name = F.coalesce(F.col("title"), F.format_string("book %d", F.col("book_id")))
    borrow = loans.select("user_id", F.lit("borrow").alias("activity_type"), "issue_id",
                          F.format_string("Borrowed %s", name).alias("description"),
                          F.col("issue_date").cast("timestamp").alias("created_at"))
    ret = loans.filter(F.col("return_date").isNotNull()).select(
        "user_id", F.lit("return").alias("activity_type"), "issue_id",
        F.format_string("Returned %s", name).alias("description"),
        F.col("return_date").cast("timestamp").alias("created_at"))
    return borrow.unionByName(ret)


def activity_feed_df(issues: DataFrame, books: DataFrame | None = None, k: int = 10) -> DataFrame:
    acts = loan_activities(issues, books).withColumn("_kind", (F.col("activity_type") == "return").cast("int"))
    top = top_k_per_key(acts, ["user_id"], [F.desc("created_at"), F.desc("issue_id"), F.desc("_kind")], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "activity_type", "issue_id",
                      "description", "created_at")


def activity_feed(spark: SparkSession, base: str) -> DataFrame:
    """The ten latest activities of every user for the profile feed."""
    t = Tables(spark, base)
    return activity_feed_df(t.issues, t.books)

# ---------------------------------------------------------------- notices


def unread_notifications_df(notifications: DataFrame) -> DataFrame:
    """Unread notices (notification_id, user_id, message, is_read, created_at) per user,
    newest first, with the user's unread count."""
    unread = notifications.filter(~F.coalesce(F.col("is_read"), F.lit(False)))
    counts = unread.groupBy("user_id").agg(F.count(F.lit(1)).alias("unread"))
    ranked = rank_within(unread, ["user_id"], [F.desc("created_at"), F.desc("notification_id")],
                         bucket=month_bucket("created_at"), bucket_desc=True)
    return ranked.join(counts, "user_id").select("user_id", "rank", "notification_id", "message", "created_at",
                                                 "unread")

# ---------------------------------------------------------------- audit trail


def audit_trail_df(logs: DataFrame, users: DataFrame, channels: DataFrame, overall: int = 50,
                   per_channel: int = 50, errors: int = 10) -> DataFrame:
    """Latest audit entries (log_id, user_id, channel_id, action_type, details, created_at):
    ``overall`` newest, ``per_channel`` newest per channel and ``errors`` newest whose
    action contains ERROR, each with actor and channel names (Unknown, General)."""
    named = (logs.join(users.select("user_id", F.col("name").alias("_actor")), "user_id", "left")
             .join(channels.select("channel_id", F.col("name").alias("_channel")), "channel_id", "left")
             .withColumn("actor", F.coalesce("_actor", F.lit("Unknown")))
             .withColumn("channel", F.coalesce("_channel", F.lit("General"))).drop("_actor", "_channel"))
    order = [F.desc("created_at"), F.desc("log_id")]
    cols = ["view", "view_key", "rank", "log_id", "user_id", "actor", "channel_id", "channel", "action_type",
            "details", "created_at"]
    latest = top_k(named, order, overall).withColumn("view", F.lit("latest")).withColumn(
        "view_key", F.lit(None).cast("long"))
    by_channel = (top_k_per_key(named.filter(F.col("channel_id").isNotNull()), ["channel_id"], order, per_channel)
                  .withColumn("view", F.lit("channel")).withColumn("view_key", F.col("channel_id")))
    errs = (top_k(named.filter(F.col("action_type").contains("ERROR")), order, errors)
            .withColumn("view", F.lit("errors")).withColumn("view_key", F.lit(None).cast("long")))
    return (latest.select(*cols).unionByName(by_channel.select(*cols)).unionByName(errs.select(*cols))
            .withColumn("rank", F.col("rank").cast("int")))

# ---------------------------------------------------------------- tickets


def ticket_threads_df(tickets: DataFrame, replies: DataFrame, users: DataFrame) -> DataFrame:
    """Tickets (ticket_id, user_id, subject, status, created_at) with owner, newest first,
    each followed by its replies (reply_id, ticket_id, sender_id, message, created_at)
    oldest first with sender name and role; one flat row per ticket and reply."""
    owners = users.select("user_id", F.col("name").alias("owner_name"))
    t = rank_within(tickets.join(owners, "user_id", "left"), [], [F.desc("created_at"), F.desc("ticket_id")],
                    "ticket_rank", bucket=month_bucket("created_at"), bucket_desc=True)
    senders = users.select(F.col("user_id").alias("sender_id"), F.col("name").alias("sender_name"),
                           F.col("role").alias("sender_role"))
    r = rank_within(replies.join(senders, "sender_id", "left"), ["ticket_id"],
                    [F.asc("created_at"), F.asc("reply_id")], "reply_rank", bucket=month_bucket("created_at"))
    return (t.join(r.select("ticket_id", "reply_rank", "reply_id", "sender_id", "sender_name", "sender_role",
                            F.col("message").alias("reply"), F.col("created_at").alias("replied_at")),
                   "ticket_id", "left")
            .select("ticket_rank", "ticket_id", "user_id", "owner_name", "subject", "status", "created_at",
                    "reply_rank", "reply_id", "sender_id", "sender_name", "sender_role", "reply", "replied_at"))

# ---------------------------------------------------------------- sign-ups


def screen_signups_df(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Screen account requests (request_id, name, email, status, created_at).

    Emails are trimmed and lower-cased; new requests are rejected when blank,
    malformed, already registered, or already pending in an earlier request.  The
    staff queue orders pending, approved, rejected, then newest first.
    """
    email = F.lower(strip("email"))
    reqs = requests.withColumn("email_key", email)
    registered = users.select(F.lower(strip("email")).alias("email_key")).distinct().withColumn("_reg", F.lit(True))
    pend = reqs.filter(norm_key("status") == "pending")
    first_pending = pend.groupBy("email_key").agg(F.min(F.struct("created_at", "request_id")).alias("_first"))
    j = reqs.join(registered, "email_key", "left").join(first_pending, "email_key", "left")
    earlier_pending = F.col("_first").isNotNull() & (F.struct("created_at", "request_id") > F.col("_first"))
    reason = first_failure([
        (F.coalesce(F.length("email_key") == 0, F.lit(True)), "blank"),
        (~F.col("email_key").rlike(EMAIL_PATTERN), "malformed"),
        (F.col("_reg").isNotNull(), "registered"),
        (earlier_pending, "already_pending"),
    ])
    status = norm_key("status")
    order = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SIGNUP_ORDER]), status), F.lit(len(SIGNUP_ORDER) + 1))
    out = j.withColumn("reason", reason).withColumn("_order", order)
    months = F.year("created_at") * 12 + F.month("created_at")
    ranked = rank_within(out, [], [F.asc("_order"), F.desc("created_at"), F.desc("request_id")], "queue_position",
                         bucket=F.col("_order") * 1_000_000 - months)
    return ranked.select("queue_position", "request_id", "name", "email_key", "status",
                         F.col("reason").isNull().alias("valid"), "reason", "created_at")

# ---------------------------------------------------------------- purchases and wishlists


def purchase_list_df(suggestions: DataFrame, users: DataFrame) -> DataFrame:
    """Suggestions (suggestion_id, user_id?, title, author, status, created_at) with requester,
    newest first; ``to_buy`` marks the approved ones, a missing requester shows as Admin."""
    j = suggestions.join(users.select("user_id", F.col("name").alias("_name")), "user_id", "left")
    ranked = rank_within(j, [], [F.desc("created_at"), F.desc("suggestion_id")], bucket=month_bucket("created_at"),
                         bucket_desc=True)
    return ranked.select("rank", "suggestion_id", "title", "author", "status",
                         F.coalesce("_name", F.lit("Admin")).alias("requester"), "created_at",
                         (norm_key("status") == "approved").alias("to_buy"))


def wishlists_df(wishlist: DataFrame, books: DataFrame) -> DataFrame:
    """Each member's wished-for books (wishlist_id, user_id, book_id, added_at), newest first."""
    j = wishlist.join(books.select("book_id", "title", "author", "available_copies"), "book_id")
    ranked = rank_within(j, ["user_id"], [F.desc("added_at"), F.desc("wishlist_id")], bucket=month_bucket("added_at"),
                         bucket_desc=True)
    return ranked.select("user_id", "rank", "wishlist_id", "book_id", "title", "author", "available_copies", "added_at")
