"""The waitlist: how long members wait for a book, and whom to tell when a copy is back.

A reservation names no end.  It ends with the same member's next loan of the book, so that
loan's day is looked up for every reservation; one still ``active`` without such a loan
waits on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions.policy import utc_date
from lendwise.functions.text import norm_key
from lendwise.operators.histogram import median, value_counts
from lendwise.operators.loans import distinct_loans
from lendwise.operators.timeline import least_from
from lendwise.session import checkpointed
from lendwise.sources.exports import path_exists
from lendwise.sources.tables import Tables

#: Stands for the end of a wait that goes on.
NO_END = date(9999, 12, 31)


def reservation_waits(reservations: DataFrame, issues: DataFrame) -> DataFrame:
    """Reservations that were not cancelled, with ``day`` (when made), ``lent_on`` and ``is_active``."""
    status = F.coalesce(norm_key("status"), F.lit(""))
    made = (reservations.filter(status != "cancelled")
            .select("reservation_id", "user_id", "book_id", "reserved_at", utc_date(F.col("reserved_at")).alias("day"), (status == "active").alias("is_active")))
    loans = issues.select("user_id", "book_id", F.col("issue_date").alias("day"), F.col("issue_date").alias("lent_on"))
    return least_from(made, loans, ["user_id", "book_id"], "day", "lent_on")

# ---------------------------------------------------------------- notices


def waitlist_notices_df(issues: DataFrame, reservations: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Whom to tell about each return: the earliest reservation of the book that waits that day.

    Of the waits that end on one day only the earliest made can be first in line.  The
    earliest of all that end on or after a return is the one to tell, unless it was made
    later: then nobody waits.
    """
    waits = reservation_waits(reservations, issues).filter(F.col("is_active") | F.col("lent_on").isNotNull())
    ends = waits.select("book_id", F.coalesce("lent_on", F.lit(NO_END)).alias("return_date"),
                        F.struct("reserved_at", "reservation_id", "user_id", "day").alias("first"))
    returns = distinct_loans(issues.filter(F.col("return_date").isNotNull()).select("issue_id", "book_id", "return_date"))
    told = (least_from(returns, ends, ["book_id"], "return_date", "first").filter(F.col("first.day") <= F.col("return_date"))
            .select("issue_id", "book_id", "return_date", "first.reservation_id", "first.user_id"))
    return (told.join(users.select("user_id"), "user_id", "left_semi").join(books.select("book_id", "title"), "book_id", "left")
            .select("issue_id", "book_id", "title", "return_date", "reservation_id", "user_id"))


def waitlist_notices(spark: SparkSession, base: str) -> DataFrame:
    """For every returned copy, the member who was first on the book's waitlist that day."""
    t = Tables(spark, base)
    return waitlist_notices_df(t.issues, t.reservations, t.users, t.books)


WAITLIST_NOTICES_SQL = """
WITH l AS (SELECT DISTINCT * FROM issues),
r AS (SELECT *, CAST(reserved_at AS DATE) AS day, lower(trim(status)) AS state FROM reservations WHERE lower(trim(status)) <> 'cancelled'),
w AS (SELECT r.*, (SELECT min(issue_date) FROM l WHERE l.user_id = r.user_id AND l.book_id = r.book_id AND l.issue_date >= r.day) AS lent_on FROM r),
m AS (SELECT l.issue_id, l.book_id, l.return_date, w.reservation_id, w.user_id,
        row_number() OVER (PARTITION BY l.issue_id ORDER BY w.reserved_at, w.reservation_id) AS place
      FROM l JOIN w ON w.book_id = l.book_id AND w.day <= l.return_date
        AND (w.lent_on >= l.return_date OR (w.lent_on IS NULL AND w.state = 'active')))
SELECT m.issue_id, m.book_id, b.title, m.return_date, m.reservation_id, m.user_id
FROM m JOIN users u ON u.user_id = m.user_id LEFT JOIN books b ON b.book_id = m.book_id WHERE m.place = 1
"""


def write_waitlist_outbox(notices: DataFrame, outbox_path: str) -> DataFrame:
    """Append a notice for every return to the outbox and give back the rows appended.

    Notices are keyed by ``issue_id``: returns that the outbox knows are skipped, so a rerun
    adds nothing.
    """
    spark = notices.sparkSession
    rows = notices.withColumn("message", F.format_string("'%s' is back on the shelf.", F.coalesce("title", F.lit("A book"))))
    if path_exists(spark, outbox_path):
        rows = rows.join(spark.read.parquet(outbox_path).select("issue_id"), "issue_id", "left_anti")
    fresh = checkpointed(rows)
    fresh.write.mode("append").parquet(outbox_path)
    return fresh

# ---------------------------------------------------------------- waiting times


def waitlist_wait_times_df(reservations: DataFrame, issues: DataFrame, books: DataFrame) -> DataFrame:
    waits = reservation_waits(reservations, issues).withColumn("wait", F.datediff("lent_on", "day"))
    # One row per book and number of days, NULL for reservations not fulfilled.
    days = value_counts(waits.filter(F.col("wait").isNotNull()), ["book_id"], "wait")
    spread = days.groupBy("book_id").agg(
        F.sum("n").alias("fulfilled"), (F.sum(F.col("wait") * F.col("n")) / F.sum("n")).alias("mean_wait_days"),
        median("wait").alias("median_wait_days"), F.max("wait").alias("max_wait_days"))
    counts = waits.groupBy("book_id").agg(F.count(F.lit(1)).alias("reservations"), F.count_if(F.col("is_active") & F.col("wait").isNull()).alias("waiting"))
    return (counts.join(spread, "book_id", "left").join(books.select("book_id", "title", "total_copies"), "book_id", "left")
            .select("book_id", "title", "total_copies", "reservations", F.coalesce("fulfilled", F.lit(0)).alias("fulfilled"), "waiting",
                    "mean_wait_days", "median_wait_days", "max_wait_days"))


def waitlist_wait_times(spark: SparkSession, base: str) -> DataFrame:
    """Days that members waited for each reserved book, to decide which books to buy more of."""
    t = Tables(spark, base)
    return waitlist_wait_times_df(t.reservations, t.issues, t.books)


WAITLIST_WAIT_TIMES_SQL = """
WITH r AS (SELECT *, CAST(reserved_at AS DATE) AS day, lower(trim(status)) AS state FROM reservations WHERE lower(trim(status)) <> 'cancelled'),
w AS (SELECT r.*, (SELECT min(issue_date) FROM issues l WHERE l.user_id = r.user_id AND l.book_id = r.book_id AND l.issue_date >= r.day) - day AS wait FROM r)
SELECT w.book_id, any_value(b.title) AS title, any_value(b.total_copies) AS total_copies, COUNT(*) AS reservations, COUNT(wait) AS fulfilled,
  COUNT(*) FILTER (WHERE wait IS NULL AND state = 'active') AS waiting,
  avg(wait) AS mean_wait_days, median(wait) AS median_wait_days, CAST(max(wait) AS INTEGER) AS max_wait_days
FROM w LEFT JOIN books b ON b.book_id = w.book_id GROUP BY w.book_id
"""
