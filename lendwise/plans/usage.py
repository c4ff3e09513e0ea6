"""How the library is used: time on loan by category and tier, how fully copies are out, and whether members stay."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lendwise.functions.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy, as_date, loan_days, policy_tier
from lendwise.functions.text import norm_key
from lendwise.operators.histogram import percentile, value_counts
from lendwise.operators.loans import distinct_loans
from lendwise.session import checkpointed, scratch_dir
from lendwise.sources.snapshots import publish
from lendwise.sources.tables import Tables

# ---------------------------------------------------------------- loan durations


def loan_durations_df(issues: DataFrame, users: DataFrame, books: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    finished = distinct_loans(issues.filter(F.col("return_date") >= F.col("issue_date")).select("issue_id", "user_id", "book_id", "issue_date", "return_date"))
    rows = (finished.join(users.select("user_id", policy_tier(F.col("tier"), policy).alias("tier"), loan_days(F.col("tier"), policy).alias("loan_days")), "user_id")
            .join(books.select("book_id", norm_key("category").alias("category")), "book_id")
            .withColumn("days", F.datediff("return_date", "issue_date")))
    counts = value_counts(rows, ["category", "tier", "loan_days"], "days")
    late = F.sum(F.when(F.col("days") > F.col("loan_days"), F.col("n")).otherwise(0))
    return counts.groupBy("category", "tier", "loan_days").agg(
        F.sum("n").alias("loans"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        *[percentile("days", p).alias(f"p{p}") for p in (25, 50, 75, 90, 95)],
        F.max("days").alias("max_days"), (late / F.sum("n")).alias("late_share"))


def loan_durations(spark: SparkSession, base: str) -> DataFrame:
    """How long members of each tier keep books of each category, and how often past their loan period."""
    t = Tables(spark, base)
    return loan_durations_df(t.issues, t.users, t.books)


LOAN_DURATIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM issues WHERE return_date >= issue_date),
r AS (SELECT lower(regexp_replace(b.category, '^\\s+|\\s+$', '', 'g')) AS category, lower(trim(u.tier)) AS t, l.return_date - l.issue_date AS days
      FROM l JOIN users u ON u.user_id = l.user_id JOIN books b ON b.book_id = l.book_id),
k AS (SELECT category, CASE t WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' ELSE 'Silver' END AS tier,
      CASE t WHEN 'gold' THEN 21 WHEN 'platinum' THEN 30 ELSE 7 END AS loan_days, days FROM r)
SELECT category, tier, loan_days, COUNT(*) AS loans, avg(days) AS mean_days,
  quantile_disc(days, 0.25)::INTEGER AS p25, quantile_disc(days, 0.5)::INTEGER AS p50, quantile_disc(days, 0.75)::INTEGER AS p75,
  quantile_disc(days, 0.9)::INTEGER AS p90, quantile_disc(days, 0.95)::INTEGER AS p95, max(days)::INTEGER AS max_days,
  avg(CASE WHEN days > loan_days THEN 1.0 ELSE 0.0 END) AS late_share
FROM k GROUP BY ALL
"""

# ---------------------------------------------------------------- copies in use


def copy_utilisation_df(issues: DataFrame, books: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Loans become steps of the number of copies out, added up per book and day.

    A book so has at most one row for each day of the period, however often it was lent.
    """
    end = as_date(as_of)
    start = F.lit(end - timedelta(days=days))
    loans = (distinct_loans(issues.select("issue_id", "book_id", "issue_date", "return_date"))
             .select("book_id", F.greatest("issue_date", start).alias("out"), F.least(F.coalesce("return_date", F.lit(end)), F.lit(end)).alias("back"))
             .filter(F.col("out") < F.col("back")))
    steps = loans.select("book_id", F.datediff("back", "out").alias("held"), F.inline(F.array(
        F.struct(F.col("out").alias("day"), F.lit(1).alias("step")), F.struct(F.col("back").alias("day"), F.lit(-1).alias("step")))))
    starts = F.col("step") == 1
    daily = steps.groupBy("book_id", "day").agg(F.sum("step").alias("step"), F.count_if(starts).alias("loans"),
                                                F.sum(F.when(starts, F.col("held")).otherwise(0)).alias("loan_days"))
    by_day = Window.partitionBy("book_id").orderBy("day")
    copies = books.select("book_id", "total_copies")
    levels = (daily.join(copies, "book_id")
              .withColumn("copies_out", F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("lasts", F.datediff(F.coalesce(F.lead("day").over(by_day), F.lit(end)), F.col("day"))))
    used = levels.groupBy("book_id").agg(
        F.sum("loans").alias("loans"), F.sum("loan_days").alias("loan_days"), F.max("copies_out").cast("int").alias("peak_out"),
        F.sum(F.when(F.col("copies_out") >= F.col("total_copies"), F.col("lasts")).otherwise(0)).cast("int").alias("days_all_out"))
    owned = F.col("total_copies") > 0
    known = copies.join(used, "book_id", "left").fillna(0, ["loans", "loan_days", "peak_out", "days_all_out"])
    return known.select("book_id", "total_copies", "loans", "loan_days", "peak_out", F.when(owned, F.col("days_all_out")).alias("days_all_out"),
                        F.when(owned, F.col("loan_days") / (F.lit(days) * F.col("total_copies"))).alias("utilisation"))


def copy_utilisation(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How fully each book's copies were used over the last year, and on how many days all were out."""
    t = Tables(spark, base)
    return copy_utilisation_df(t.issues, t.books, as_of)


COPY_UTILISATION_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2025-07-01' - INTERVAL 365 DAY, DATE '2025-06-30', INTERVAL 1 DAY) g(x)),
l AS (SELECT DISTINCT * FROM issues),
o AS (SELECT l.book_id, d.day, COUNT(*) AS n FROM l JOIN d ON d.day >= l.issue_date AND (l.return_date IS NULL OR d.day < l.return_date) GROUP BY 1, 2),
c AS (SELECT l.book_id, COUNT(DISTINCT l.issue_id) AS loans FROM l JOIN d ON d.day >= l.issue_date AND (l.return_date IS NULL OR d.day < l.return_date) GROUP BY 1)
SELECT b.book_id, b.total_copies, COALESCE(any_value(c.loans), 0) AS loans, CAST(COALESCE(SUM(o.n), 0) AS BIGINT) AS loan_days,
  CAST(COALESCE(MAX(o.n), 0) AS INTEGER) AS peak_out,
  CASE WHEN b.total_copies > 0 THEN CAST(COUNT(*) FILTER (WHERE o.n >= b.total_copies) AS INTEGER) END AS days_all_out,
  CASE WHEN b.total_copies > 0 THEN COALESCE(SUM(o.n), 0) / (365.0 * b.total_copies) END AS utilisation
FROM books b LEFT JOIN o ON o.book_id = b.book_id LEFT JOIN c ON c.book_id = b.book_id GROUP BY b.book_id, b.total_copies
"""

# ---------------------------------------------------------------- members who stay


def cohort_retention_df(issues: DataFrame, users: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Loans shrink to one row per member and month with any, so busy members weigh no more than others."""
    end = as_date(as_of).replace(day=1)
    months = (issues.filter(F.col("issue_date") < F.lit(end)).select("user_id", F.trunc("issue_date", "month").alias("month")).distinct()
              .join(users.select("user_id"), "user_id", "left_semi"))
    first = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    active = months.join(first, "user_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    cohorts = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    every = cohorts.withColumn("month", F.explode(F.sequence("cohort", F.add_months(F.lit(end), -1), F.expr("INTERVAL 1 MONTH"))))
    return (every.join(active, ["cohort", "month"], "left").fillna(0, ["active"])
            .select("cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "members", "active",
                    (F.col("active") / F.col("members")).alias("share")))


def cohort_retention(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Of the members who first borrowed in each month, how many still borrow in every later month."""
    t = Tables(spark, base)
    return cohort_retention_df(t.issues, t.users, as_of)


COHORT_RETENTION_SQL = """
WITH l AS (SELECT user_id, CAST(date_trunc('month', issue_date) AS DATE) AS month FROM issues
           WHERE issue_date < DATE '2025-07-01' AND user_id IN (SELECT user_id FROM users)),
c AS (SELECT user_id, min(month) AS cohort FROM l GROUP BY user_id),
n AS (SELECT cohort, COUNT(*) AS members FROM c GROUP BY cohort),
m AS (SELECT CAST(x AS DATE) AS month FROM generate_series((SELECT min(cohort) FROM c), DATE '2025-06-01', INTERVAL 1 MONTH) g(x))
SELECT n.cohort, m.month, CAST(date_diff('month', n.cohort, m.month) AS INTEGER) AS months_since, n.members,
  COUNT(DISTINCT l.user_id) AS active, COUNT(DISTINCT l.user_id) / n.members AS share
FROM n JOIN m ON m.month >= n.cohort JOIN c ON c.cohort = n.cohort LEFT JOIN l ON l.user_id = c.user_id AND l.month = m.month
GROUP BY n.cohort, m.month, n.members
"""

# ---------------------------------------------------------------- stock that disagrees with the loans


def recount_stock_df(issues: DataFrame, books: DataFrame) -> DataFrame:
    lent = (distinct_loans(issues.filter(F.col("return_date").isNull()).select("issue_id", "book_id"))
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("copies_out")))
    counted = (books.select("book_id", "total_copies", "available_copies").join(lent, "book_id", "left").fillna(0, ["copies_out"])
               .withColumn("right_copies", F.greatest(F.col("total_copies") - F.col("copies_out"), F.lit(0)))
               .withColumn("overlent", F.col("copies_out") > F.col("total_copies")))
    return counted.filter((F.col("available_copies") != F.col("right_copies")) | F.col("overlent"))


def with_right_stock(books: DataFrame, recount: DataFrame) -> DataFrame:
    """The books with their available copies as recounted."""
    right = recount.select("book_id", F.col("right_copies").alias("_right"))
    stored = books.schema["available_copies"].dataType
    return (books.join(right, "book_id", "left")
            .withColumn("available_copies", F.coalesce(F.col("_right").cast(stored), "available_copies")).select(books.columns))


def recount_stock(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Books whose available copies disagree with the loans still out; publishes the books with the right number."""
    t = Tables(spark, base)
    recount = checkpointed(recount_stock_df(t.issues, t.books))
    publish({"books": with_right_stock(t.books, recount)}, out or scratch_dir(spark, "recounted-books"))
    return recount


RECOUNT_STOCK_SQL = """
WITH o AS (SELECT book_id, COUNT(DISTINCT issue_id) AS n FROM issues WHERE return_date IS NULL GROUP BY book_id),
r AS (SELECT b.book_id, b.total_copies, b.available_copies, COALESCE(o.n, 0) AS copies_out FROM books b LEFT JOIN o ON o.book_id = b.book_id)
SELECT *, greatest(total_copies - copies_out, 0) AS right_copies, copies_out > total_copies AS overlent FROM r
WHERE available_copies <> greatest(total_copies - copies_out, 0) OR copies_out > total_copies
"""
