"""Reports: dashboard figures, most borrowed books and most active members, loan
time series, category statistics, the weekly digest and the CSV exports.

Aggregations run before joins, so the joins see one row per book, member or
category instead of one per loan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lendwise.functions.policy import DEFAULT_AS_OF, as_date, utc_micros
from lendwise.functions.text import norm_key, strip
from lendwise.operators.loans import distinct_loans
from lendwise.operators.ranking import top_k
from lendwise.plans.circulation import _FINES_CTE, assess_fines_df
from lendwise.session import scratch_dir
from lendwise.sources.exports import path_exists, write_large_csv, write_small_csv
from lendwise.sources.tables import Tables

_TRIM_LOWER = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


# ---------------------------------------------------------------- dashboard


def library_kpis_df(books: DataFrame, users: DataFrame, issues: DataFrame,
                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    start, end = utc_micros(as_of - timedelta(days=30)), utc_micros(as_of)
    created = F.unix_micros("created_at")
    titles = books.agg(F.count(F.lit(1))).scalar()
    added = books.agg(F.count(F.when((created >= start) & (created < end), 1))).scalar()
    users_n = users.agg(F.count(F.lit(1))).scalar()
    members = users.agg(F.count(F.when(F.col("role") == "member", 1))).scalar()
    loans = distinct_loans(issues)
    is_open = F.col("return_date").isNull()
    fine = F.col("fine").cast("long")
    loan_figures = {
        "loans": F.count(F.lit(1)),
        "open_loans": F.count(F.when(is_open, 1)),
        "returned_loans": F.count(F.when(~is_open, 1)),
        "total_fines": F.coalesce(F.sum(fine), F.lit(0)),
        "overdue_count": F.count(F.when(is_open & (F.col("fine") > 0), 1)),
        "pending_fines": F.coalesce(F.sum(F.when(is_open & (F.col("fine") > 0), fine)), F.lit(0)),
        "unpaid_fines": F.coalesce(F.sum(F.when(~F.col("fine_paid"), fine)), F.lit(0)),
    }
    accrued = (assess_fines_df(issues, users, books, as_of).filter("is_open")
               .agg(F.coalesce(F.sum("fine"), F.lit(0)))).scalar()
    # one row of scalar subqueries; Spark merges those over the same table into one scan
    figures = {"titles": titles, "users": users_n, "members": members,
               **{k: loans.agg(v).scalar() for k, v in loan_figures.items()},
               "books_added_30d": added, "accrued_fines": accrued}
    cols = ["titles", "users", "members", "loans", "open_loans", "returned_loans", "books_added_30d",
            "total_fines", "overdue_count", "pending_fines", "unpaid_fines", "accrued_fines"]
    return books.sparkSession.range(1).select(*[figures[c].cast("long").alias(c) for c in cols])


def library_kpis(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row of dashboard figures: titles, users, members, loans, new books, fines."""
    t = Tables(spark, base)
    return library_kpis_df(t.books, t.users, t.issues, as_of)


LIBRARY_KPIS_SQL = _FINES_CTE + """
, l AS (SELECT DISTINCT * FROM issues)
SELECT
  (SELECT COUNT(*) FROM books) AS titles,
  (SELECT COUNT(*) FROM users) AS users,
  (SELECT COUNT(*) FROM users WHERE role = 'member') AS members,
  (SELECT COUNT(*) FROM l) AS loans,
  (SELECT COUNT(*) FROM l WHERE return_date IS NULL) AS open_loans,
  (SELECT COUNT(*) FROM l WHERE return_date IS NOT NULL) AS returned_loans,
  (SELECT COUNT(*) FROM books WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS books_added_30d,
  CAST((SELECT COALESCE(SUM(fine), 0) FROM l) AS BIGINT) AS total_fines,
  (SELECT COUNT(*) FROM l WHERE return_date IS NULL AND fine > 0) AS overdue_count,
  CAST((SELECT COALESCE(SUM(fine), 0) FROM l WHERE return_date IS NULL AND fine > 0) AS BIGINT) AS pending_fines,
  CAST((SELECT COALESCE(SUM(fine), 0) FROM l WHERE NOT fine_paid) AS BIGINT) AS unpaid_fines,
  CAST((SELECT COALESCE(SUM(fine), 0) FROM fines WHERE is_open) AS BIGINT) AS accrued_fines
"""

# ---------------------------------------------------------------- top lists


def loans_per_book(issues: DataFrame, since: date | None = None) -> DataFrame:
    if since is not None:
        issues = issues.filter(F.col("issue_date") >= F.lit(as_date(since)))
    loans = distinct_loans(issues.select("issue_id", "book_id", "issue_date"))
    return loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("issue_count"))


def most_issued_books_df(issues: DataFrame, books: DataFrame, k: int = 10, since: date | None = None) -> DataFrame:
    counted = loans_per_book(issues, since).join(books.select("book_id", "title"), "book_id")
    return top_k(counted, [F.desc("issue_count"), F.asc("book_id")], k).select(
        "rank", "book_id", "title", "issue_count")


def most_issued_books(spark: SparkSession, base: str) -> DataFrame:
    """The ten most borrowed books of all time, counted per book id."""
    t = Tables(spark, base)
    return most_issued_books_df(t.issues, t.books)


MOST_ISSUED_BOOKS_SQL = """
WITH l AS (SELECT DISTINCT issue_id, book_id FROM issues),
c AS (SELECT book_id, COUNT(*) AS issue_count FROM l GROUP BY book_id)
SELECT CAST(row_number() OVER (ORDER BY c.issue_count DESC, c.book_id) AS INTEGER) AS rank, c.book_id, b.title, c.issue_count
FROM c JOIN books b ON b.book_id = c.book_id ORDER BY c.issue_count DESC, c.book_id LIMIT 10
"""


def most_active_users_df(issues: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    loans = distinct_loans(issues.select("issue_id", "user_id"))
    counted = loans.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_issues"))
    members = users.filter(F.col("role") == "member").select("user_id", "name")
    return top_k(counted.join(members, "user_id"), [F.desc("total_issues"), F.asc("user_id")], k).select(
        "rank", "user_id", "name", "total_issues")


def most_active_users(spark: SparkSession, base: str) -> DataFrame:
    """The ten members with the most loans of all time."""
    t = Tables(spark, base)
    return most_active_users_df(t.issues, t.users)


MOST_ACTIVE_USERS_SQL = """
WITH l AS (SELECT DISTINCT issue_id, user_id FROM issues),
c AS (SELECT user_id, COUNT(*) AS total_issues FROM l GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY c.total_issues DESC, c.user_id) AS INTEGER) AS rank, c.user_id, u.name, c.total_issues
FROM c JOIN users u ON u.user_id = c.user_id AND u.role = 'member' ORDER BY c.total_issues DESC, c.user_id LIMIT 10
"""

# ---------------------------------------------------------------- time series


def monthly_issues_df(issues: DataFrame, k: int = 12) -> DataFrame:
    loans = distinct_loans(issues.select("issue_id", "issue_date"))
    months = loans.groupBy(F.trunc("issue_date", "month").alias("_m")).agg(F.count(F.lit(1)).alias("issue_count"))
    return top_k(months, [F.desc("_m")], k).select(
        "rank", F.date_format("_m", "yyyy-MM").alias("month"), "issue_count")


def monthly_issues(spark: SparkSession, base: str) -> DataFrame:
    """Loan counts of the latest twelve months that have loans, newest first."""
    return monthly_issues_df(Tables(spark, base).issues)


MONTHLY_ISSUES_SQL = """
WITH l AS (SELECT DISTINCT issue_id, issue_date FROM issues),
m AS (SELECT date_trunc('month', issue_date) AS m, COUNT(*) AS issue_count FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY m DESC) AS INTEGER) AS rank, strftime(m, '%Y-%m') AS month, issue_count
FROM m ORDER BY m DESC LIMIT 12
"""


def recent_borrowing_df(issues: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    start = F.add_months(F.lit(as_date(as_of)), -months)
    loans = distinct_loans(issues.filter(F.col("issue_date").between(start, F.lit(as_date(as_of))))
                           .select("issue_id", "issue_date"))
    per_month = loans.groupBy(F.trunc("issue_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("loans"))
    # at most months + 1 rows are left to rank
    return per_month.withColumn("rank", F.row_number().over(Window.orderBy("month_start"))).select(
        "rank", "month_start", F.date_format("month_start", "MMM yyyy").alias("label"), "loans")


def recent_borrowing(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Loans per calendar month over the six months before the as-of date."""
    return recent_borrowing_df(Tables(spark, base).issues, as_of)


RECENT_BORROWING_SQL = """
WITH l AS (SELECT DISTINCT issue_id, issue_date FROM issues WHERE issue_date >= DATE '2025-07-01' - INTERVAL 6 MONTH),
m AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month_start, COUNT(*) AS loans FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY month_start) AS INTEGER) AS rank, month_start,
       strftime(month_start, '%b %Y') AS label, loans
FROM m
"""


def daily_trend_df(issues: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    spark = issues.sparkSession
    end = as_date(as_of)
    first = end - timedelta(days=days - 1)
    loans = distinct_loans(issues.filter((F.col("issue_date") >= F.lit(first)) & (F.col("issue_date") <= F.lit(end)))
                           .select("issue_id", "issue_date"))
    counts = loans.groupBy(F.col("issue_date").alias("day")).agg(F.count(F.lit(1)).alias("loans"))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(end))).alias("day"))
    return (spine.join(counts, "day", "left")
            .select("day", F.coalesce("loans", F.lit(0)).cast("long").alias("loans")))


def daily_trend(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Loans per day for the thirty days ending on the as-of date, zero-filled."""
    return daily_trend_df(Tables(spark, base).issues, as_of)


DAILY_TREND_SQL = """
WITH l AS (SELECT DISTINCT issue_id, issue_date FROM issues),
d AS (SELECT CAST(generate_series AS DATE) AS day FROM generate_series(DATE '2025-06-02', DATE '2025-07-01', INTERVAL 1 DAY))
SELECT d.day, CAST(COUNT(l.issue_id) AS BIGINT) AS loans FROM d LEFT JOIN l ON l.issue_date = d.day GROUP BY d.day
"""

# ---------------------------------------------------------------- categories


def _category_of_books(books: DataFrame) -> DataFrame:
    return books.select("book_id", norm_key("category").alias("category"))


def category_stats_df(books: DataFrame, issues: DataFrame, k: int = 10) -> DataFrame:
    per_book = loans_per_book(issues)
    j = _category_of_books(books).join(per_book, "book_id", "left")
    per_cat = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("books"), F.coalesce(F.sum("issue_count"), F.lit(0)).cast("long").alias("loans"))
    return top_k(per_cat, [F.desc("loans"), F.asc_nulls_last("category")], k).select(
        "rank", "category", "books", "loans")


def category_stats(spark: SparkSession, base: str) -> DataFrame:
    """Books and loans per category, unborrowed books included; the ten with most loans."""
    t = Tables(spark, base)
    return category_stats_df(t.books, t.issues)


CATEGORY_STATS_SQL = """
WITH l AS (SELECT DISTINCT issue_id, book_id FROM issues),
pb AS (SELECT book_id, COUNT(*) AS n FROM l GROUP BY book_id),
c AS (SELECT """ + _TRIM_LOWER.format(c="b.category") + """ AS category, COUNT(*) AS books,
             CAST(COALESCE(SUM(pb.n), 0) AS BIGINT) AS loans
      FROM books b LEFT JOIN pb ON pb.book_id = b.book_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, category ASC NULLS LAST) AS INTEGER) AS rank, category, books, loans
FROM c ORDER BY loans DESC, category ASC NULLS LAST LIMIT 10
"""


def category_popularity_df(books: DataFrame, issues: DataFrame) -> DataFrame:
    per_cat = (loans_per_book(issues).join(_category_of_books(books), "book_id")
               .groupBy("category").agg(F.sum("issue_count").cast("long").alias("loans")))
    # one row per category: a small table, numbered in one window
    ranked = per_cat.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("loans"), F.asc_nulls_last("category"))))
    return ranked.select("rank", "category", "loans")


def category_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Loans per book category, most borrowed first; categories without loans are absent."""
    t = Tables(spark, base)
    return category_popularity_df(t.books, t.issues)


CATEGORY_POPULARITY_SQL = """
WITH l AS (SELECT DISTINCT issue_id, book_id FROM issues),
c AS (SELECT """ + _TRIM_LOWER.format(c="b.category") + """ AS category, COUNT(*) AS loans
      FROM l JOIN books b ON b.book_id = l.book_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, category ASC NULLS LAST) AS INTEGER) AS rank, category, loans FROM c
"""


def distributions_df(books: DataFrame, users: DataFrame) -> DataFrame:
    cats = books.groupBy(norm_key("category").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    roles = users.groupBy(F.col("role").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return (cats.select(F.lit("category").alias("facet"), "value", "count")
            .unionByName(roles.select(F.lit("role").alias("facet"), "value", "count")))


def distributions(spark: SparkSession, base: str) -> DataFrame:
    """Titles per book category and users per role, for charts."""
    t = Tables(spark, base)
    return distributions_df(t.books, t.users)


DISTRIBUTIONS_SQL = """
SELECT 'category' AS facet, """ + _TRIM_LOWER.format(c="category") + """ AS value, COUNT(*) AS count FROM books GROUP BY 2
UNION ALL
SELECT 'role', role, COUNT(*) FROM users GROUP BY role
"""

# ---------------------------------------------------------------- weekly digest

TOP_BOOK = "struct<rank:int,book_id:bigint,title:string,issue_count:bigint>"


def weekly_digest_df(users: DataFrame, books: DataFrame, issues: DataFrame,
                     since: date | None = None, k: int = 5) -> DataFrame:
    top = most_issued_books_df(issues, books, k, since)
    top_list = top.agg(F.sort_array(F.collect_list(F.struct(
        F.col("rank").cast("int").alias("rank"), "book_id", "title", "issue_count"))))
    titles = books.agg(F.count(F.lit(1))).scalar()
    members = users.agg(F.count(F.when(F.col("role") == "member", 1))).scalar()
    open_loans = (distinct_loans(issues.filter(F.col("return_date").isNull()).select("issue_id"))
                  .agg(F.count(F.lit(1)))).scalar()
    admins = users.filter(F.col("role") == "admin").select("user_id", F.lower(strip("email")).alias("email"))
    out = admins.select("user_id", "email", titles.alias("titles"), members.alias("members"),
                        open_loans.alias("open_loans"), top_list.scalar().alias("top_books"))
    return out.select("user_id", "email", F.col("titles").cast("long").alias("titles"),
                      F.col("members").cast("long").alias("members"),
                      F.col("open_loans").cast("long").alias("open_loans"),
                      F.coalesce("top_books", F.array().cast(f"array<{TOP_BOOK}>")).alias("top_books"))


def weekly_digest(spark: SparkSession, base: str, since: date | None = None) -> DataFrame:
    """Weekly report per admin: titles, members, open loans and the five most borrowed books."""
    t = Tables(spark, base)
    return weekly_digest_df(t.users, t.books, t.issues, since)


WEEKLY_DIGEST_SQL = """
WITH l AS (SELECT DISTINCT issue_id, book_id, return_date FROM issues),
c AS (SELECT book_id, COUNT(*) AS issue_count FROM l GROUP BY book_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY c.issue_count DESC, c.book_id) AS INTEGER) AS rank, c.book_id, b.title, c.issue_count
      FROM c JOIN books b ON b.book_id = c.book_id ORDER BY c.issue_count DESC, c.book_id LIMIT 5),
tl AS (SELECT list({'rank': rank, 'book_id': book_id, 'title': title, 'issue_count': issue_count} ORDER BY rank) AS top_books FROM t)
SELECT u.user_id, lower(regexp_replace(u.email, '^\\s+|\\s+$', '', 'g')) AS email,
  (SELECT COUNT(*) FROM books) AS titles,
  (SELECT COUNT(*) FROM users WHERE role = 'member') AS members,
  (SELECT COUNT(*) FROM l WHERE return_date IS NULL) AS open_loans,
  (SELECT top_books FROM tl) AS top_books
FROM users u WHERE u.role = 'admin'
"""


def write_digest_outbox(digest: DataFrame, outbox_path: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Append one digest notice per admin, keyed by (user_id, as_of); a rerun adds nothing."""
    spark = digest.sparkSession
    rows = digest.withColumn("as_of", F.lit(as_date(as_of)))
    if path_exists(spark, outbox_path):
        rows = rows.join(spark.read.parquet(outbox_path).select("user_id", "as_of"), ["user_id", "as_of"], "left_anti")
    rows.write.mode("append").partitionBy("as_of").parquet(outbox_path)
    return rows

# ---------------------------------------------------------------- exports


def export_reports_df(issues: DataFrame, books: DataFrame, users: DataFrame, export_dir: str,
                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write the three standard reports as dated CSV files; empty reports write nothing."""
    spark = issues.sparkSession
    stamp = as_date(as_of).strftime("%Y%m%d")
    reports = [
        ("most_issued_books", f"most_issued_books_{stamp}.csv",
         most_issued_books_df(issues, books).orderBy("rank").select("title", "issue_count")),
        ("most_active_users", f"active_users_{stamp}.csv",
         most_active_users_df(issues, users).orderBy("rank").select("name", "total_issues")),
        ("monthly_issues", f"monthly_issues_{stamp}.csv",
         monthly_issues_df(issues).orderBy("rank").select("month", "issue_count")),
    ]
    written = []
    for report, file_name, df in reports:
        df = df.cache()
        n = df.count()
        if n > 0:
            write_small_csv(df, export_dir, file_name)
            written.append((report, file_name, n))
        df.unpersist()
    schema = StructType([StructField("report", StringType(), False), StructField("file_name", StringType(), False),
                         StructField("row_count", LongType(), False)])
    return spark.createDataFrame(written, schema)


def export_reports(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF,
                   export_dir: str | None = None) -> DataFrame:
    """Write the most-borrowed, most-active and monthly reports as dated CSV files."""
    t = Tables(spark, base)
    return export_reports_df(t.issues, t.books, t.users, export_dir or scratch_dir(spark, "exports"), as_of)


def export_catalog_df(books: DataFrame) -> DataFrame:
    return books.select("book_id", "title", "author", "category", "total_copies")


def write_catalog_csv(books: DataFrame, folder: str) -> str:
    """Write the catalog as ``catalog.csv``, headed Title, Author, Category, Total Copies, and return its path."""
    out = books.select(F.col("title").alias("Title"), F.col("author").alias("Author"),
                       F.col("category").alias("Category"), F.col("total_copies").alias("Total Copies"))
    return write_large_csv(out, folder, "catalog.csv")


def export_catalog(spark: SparkSession, base: str, export_dir: str | None = None) -> DataFrame:
    """Export the whole catalog as one CSV file headed Title, Author, Category, Total Copies."""
    books = Tables(spark, base).books
    write_catalog_csv(books, export_dir or scratch_dir(spark, "catalog-export"))
    return export_catalog_df(books)


EXPORT_CATALOG_SQL = "SELECT book_id, title, author, category, total_copies FROM books"
