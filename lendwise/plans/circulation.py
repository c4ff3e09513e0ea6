"""Circulation: lending policy, fines, the loan ledger, balances, overdue runs and
the screening and allocation of borrow requests.

All jobs take a ``Tables`` folder path plus parameters and return a DataFrame; the
``*_df`` functions hold the logic and work on any DataFrames of the same shape.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions.policy import (
    DEFAULT_AS_OF, DEFAULT_POLICY, Policy, as_date, daily_rate, loan_days, max_books, policy_tier,
)
from lendwise.functions.text import norm_key, strip
from lendwise.operators.loans import distinct_loans
from lendwise.operators.ranking import month_bucket, rank_within, top_k, top_k_per_key
from lendwise.operators.reasons import first_failure
from lendwise.session import scratch_dir
from lendwise.sources.exports import path_exists
from lendwise.sources.tables import Tables

# ---------------------------------------------------------------- policy and fines


def member_policy_df(users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return users.select(
        "user_id",
        policy_tier(F.col("tier"), policy).alias("policy_tier"),
        max_books(F.col("tier"), policy).alias("max_books"),
        loan_days(F.col("tier"), policy).alias("loan_days"),
    )


def member_policy(spark: SparkSession, base: str) -> DataFrame:
    """Loan limit and loan period of every user, from the membership tier."""
    return member_policy_df(Tables(spark, base).users)


MEMBER_POLICY_SQL = """
SELECT user_id,
  CASE lower(regexp_replace(tier, '^\\s+|\\s+$', '', 'g')) WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' ELSE 'Silver' END AS policy_tier,
  CAST(CASE lower(regexp_replace(tier, '^\\s+|\\s+$', '', 'g')) WHEN 'gold' THEN 6 WHEN 'platinum' THEN 10 ELSE 3 END AS INTEGER) AS max_books,
  CAST(CASE lower(regexp_replace(tier, '^\\s+|\\s+$', '', 'g')) WHEN 'gold' THEN 21 WHEN 'platinum' THEN 30 ELSE 7 END AS INTEGER) AS loan_days
FROM users
"""


def assess_fines_df(issues: DataFrame, users: DataFrame, books: DataFrame,
                    as_of: date = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fine of every loan under the member's current tier and the book's category rate.

    Open loans accrue up to ``as_of``; the stored fine column is not used.
    """
    loans = distinct_loans(issues.select("issue_id", "user_id", "book_id", "issue_date", "return_date"))
    tiers = users.select("user_id", loan_days(F.col("tier"), policy).alias("loan_days"))
    rates = books.select("book_id", daily_rate(F.col("category"), policy).alias("daily_rate"))
    end = F.coalesce(F.col("return_date"), F.lit(as_date(as_of)))
    out = (loans.join(tiers, "user_id", "left").join(rates, "book_id", "left")
           .withColumn("loan_days", F.coalesce("loan_days", F.lit(policy.default_tier[2])).cast("int"))
           .withColumn("daily_rate", F.coalesce("daily_rate", F.lit(policy.default_rate)).cast("int"))
           .withColumn("days_kept", F.datediff(end, F.col("issue_date")).cast("int"))
           .withColumn("overdue_days", F.greatest(F.lit(0), F.col("days_kept") - F.col("loan_days")).cast("int")))
    return out.select(
        "issue_id", "user_id", "book_id", F.col("return_date").isNull().alias("is_open"),
        "days_kept", "loan_days", "daily_rate", "overdue_days",
        (F.col("overdue_days").cast("long") * F.col("daily_rate")).alias("fine"))


def assess_fines(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fine of every loan; open loans accrue up to the as-of date."""
    t = Tables(spark, base)
    return assess_fines_df(t.issues, t.users, t.books, as_of)


_FINES_CTE = """
WITH loans AS (SELECT DISTINCT issue_id, user_id, book_id, issue_date, return_date FROM issues),
f AS (
  SELECT l.issue_id, l.user_id, l.book_id, l.return_date IS NULL AS is_open,
    CAST(COALESCE(l.return_date, DATE '2025-07-01') - l.issue_date AS INTEGER) AS days_kept,
    CAST(CASE lower(regexp_replace(u.tier, '^\\s+|\\s+$', '', 'g')) WHEN 'gold' THEN 21 WHEN 'platinum' THEN 30 ELSE 7 END AS INTEGER) AS loan_days,
    CAST(CASE lower(regexp_replace(b.category, '^\\s+|\\s+$', '', 'g')) WHEN 'general' THEN 5 WHEN 'fiction' THEN 7
         WHEN 'history' THEN 8 WHEN 'science' THEN 10 WHEN 'reference' THEN 20 ELSE 5 END AS INTEGER) AS daily_rate
  FROM loans l LEFT JOIN users u ON u.user_id = l.user_id LEFT JOIN books b ON b.book_id = l.book_id
),
fines AS (
  SELECT *, CAST(greatest(0, days_kept - loan_days) AS INTEGER) AS overdue_days,
         CAST(greatest(0, days_kept - loan_days) AS BIGINT) * daily_rate AS fine
  FROM f
)
"""

ASSESS_FINES_SQL = _FINES_CTE + """
SELECT issue_id, user_id, book_id, is_open, days_kept, loan_days, daily_rate, overdue_days, fine FROM fines
"""


def top_fined_members_df(issues: DataFrame, users: DataFrame, books: DataFrame,
                         as_of: date = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    fines = assess_fines_df(issues, users, books, as_of)
    per_user = fines.groupBy("user_id").agg(F.sum("fine").alias("total_fine"), F.count(F.lit(1)).alias("loans"))
    members = users.filter(F.col("role") == "member").select("user_id", "name")
    ranked = top_k(per_user.join(members, "user_id"), [F.desc("total_fine"), F.asc("user_id")], k)
    return ranked.select("rank", "user_id", "name", "total_fine", "loans")


def top_fined_members(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The ten members with the largest fines, open loans accrued to the as-of date."""
    t = Tables(spark, base)
    return top_fined_members_df(t.issues, t.users, t.books, as_of)


TOP_FINED_MEMBERS_SQL = _FINES_CTE + """
, per_user AS (SELECT user_id, SUM(fine) AS total_fine, COUNT(*) AS loans FROM fines GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY p.total_fine DESC, p.user_id) AS INTEGER) AS rank,
       p.user_id, u.name, CAST(p.total_fine AS BIGINT) AS total_fine, p.loans
FROM per_user p JOIN users u ON u.user_id = p.user_id AND u.role = 'member'
ORDER BY p.total_fine DESC, p.user_id LIMIT 10
"""

# ---------------------------------------------------------------- ledger and balances


def loan_ledger_df(issues: DataFrame, users: DataFrame, books: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    loans = distinct_loans(issues)
    members = users.select("user_id", "name", loan_days(F.col("tier"), policy).alias("loan_days"))
    titles = books.select("book_id", "title")
    rows = (loans.join(members, "user_id").join(titles, "book_id")
            .withColumn("due_date", F.date_add(F.col("issue_date"), F.col("loan_days")))
            .withColumn("status", F.when(F.col("return_date").isNull(), "open").otherwise("returned")))
    ranked = rank_within(rows, ["user_id"], [F.desc("issue_date"), F.desc("issue_id")],
                         bucket=month_bucket("issue_date"), bucket_desc=True)
    return ranked.select("issue_id", "user_id", "name", "book_id", "title", "issue_date", "due_date",
                         "return_date", "status", "fine", "fine_paid", "rank")


def loan_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every loan with member, title, due date and state, numbered newest first per member."""
    t = Tables(spark, base)
    return loan_ledger_df(t.issues, t.users, t.books)


LOAN_LEDGER_SQL = """
WITH loans AS (SELECT DISTINCT * FROM issues)
SELECT l.issue_id, l.user_id, u.name, l.book_id, b.title, l.issue_date,
  CAST(l.issue_date + CAST(CASE lower(regexp_replace(u.tier, '^\\s+|\\s+$', '', 'g')) WHEN 'gold' THEN 21 WHEN 'platinum' THEN 30 ELSE 7 END AS INTEGER) AS DATE) AS due_date,
  l.return_date, CASE WHEN l.return_date IS NULL THEN 'open' ELSE 'returned' END AS status,
  l.fine, l.fine_paid,
  CAST(row_number() OVER (PARTITION BY l.user_id ORDER BY l.issue_date DESC, l.issue_id DESC) AS INTEGER) AS rank
FROM loans l JOIN users u ON u.user_id = l.user_id JOIN books b ON b.book_id = l.book_id
"""


def loan_totals_per_user(issues: DataFrame) -> DataFrame:
    """Per user: open loans, stored fines and unpaid stored fines (pre-aggregated before any join)."""
    loans = distinct_loans(issues.select("issue_id", "user_id", "return_date", "fine", "fine_paid"))
    return loans.groupBy("user_id").agg(
        F.count(F.when(F.col("return_date").isNull(), 1)).alias("books_held"),
        F.sum(F.col("fine").cast("long")).alias("total_fine"),
        F.sum(F.when(~F.col("fine_paid"), F.col("fine").cast("long")).otherwise(0)).alias("unpaid_fine"))


def member_balances_df(users: DataFrame, issues: DataFrame) -> DataFrame:
    totals = loan_totals_per_user(issues)
    return (users.select("user_id", "name").join(totals, "user_id", "left")
            .select("user_id", "name",
                    F.coalesce("books_held", F.lit(0)).cast("long").alias("books_held"),
                    F.coalesce("total_fine", F.lit(0)).cast("long").alias("total_fine"),
                    F.coalesce("unpaid_fine", F.lit(0)).cast("long").alias("unpaid_fine")))


def member_balances(spark: SparkSession, base: str) -> DataFrame:
    """Per user: books currently held and stored fines, zeros for users without loans."""
    t = Tables(spark, base)
    return member_balances_df(t.users, t.issues)


MEMBER_BALANCES_SQL = """
WITH loans AS (SELECT DISTINCT * FROM issues),
t AS (SELECT user_id, COUNT(*) FILTER (WHERE return_date IS NULL) AS books_held,
             SUM(fine) AS total_fine, SUM(CASE WHEN NOT fine_paid THEN fine ELSE 0 END) AS unpaid_fine
      FROM loans GROUP BY user_id)
SELECT u.user_id, u.name, CAST(COALESCE(t.books_held, 0) AS BIGINT) AS books_held,
       CAST(COALESCE(t.total_fine, 0) AS BIGINT) AS total_fine, CAST(COALESCE(t.unpaid_fine, 0) AS BIGINT) AS unpaid_fine
FROM users u LEFT JOIN t ON t.user_id = u.user_id
"""

# ---------------------------------------------------------------- overdue runs


def overdue_loans_df(issues: DataFrame, users: DataFrame, books: DataFrame,
                     as_of: date = DEFAULT_AS_OF, threshold: int = 14) -> DataFrame:
    # repeated loan rows are identical, so filtering before de-duplication is exact and reaches the scan
    loans = distinct_loans(issues.filter(F.col("return_date").isNull())
                           .select("issue_id", "user_id", "book_id", "issue_date", "return_date"))
    open_long = (loans
                 .withColumn("days_held", F.datediff(F.lit(as_date(as_of)), F.col("issue_date")).cast("int"))
                 .filter(F.col("days_held") > threshold))
    rows = (open_long.join(users.select("user_id", "name"), "user_id")
            .join(books.select("book_id", "title"), "book_id"))
    ranked = rank_within(rows, [], [F.desc("days_held"), F.asc("issue_id")],
                         bucket=F.floor(F.col("days_held") / 30), bucket_desc=True)
    return ranked.select("issue_id", "user_id", "name", "book_id", "title", "issue_date", "days_held", "rank")


def overdue_loans(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF, threshold: int = 14) -> DataFrame:
    """Open loans held longer than the threshold (14 days), longest first."""
    t = Tables(spark, base)
    return overdue_loans_df(t.issues, t.users, t.books, as_of, threshold)


OVERDUE_LOANS_SQL = """
WITH loans AS (SELECT DISTINCT * FROM issues),
o AS (SELECT *, CAST(DATE '2025-07-01' - issue_date AS INTEGER) AS days_held FROM loans
      WHERE return_date IS NULL AND DATE '2025-07-01' - issue_date > 14)
SELECT o.issue_id, o.user_id, u.name, o.book_id, b.title, o.issue_date, o.days_held,
       CAST(row_number() OVER (ORDER BY o.days_held DESC, o.issue_id) AS INTEGER) AS rank
FROM o JOIN users u ON u.user_id = o.user_id JOIN books b ON b.book_id = o.book_id
"""


def overdue_reminders_df(issues: DataFrame, users: DataFrame, books: DataFrame,
                         as_of: date = DEFAULT_AS_OF, grace_days: int = 7, flat_rate: int = 5) -> DataFrame:
    held = F.datediff(F.lit(as_date(as_of)), F.col("issue_date"))
    loans = distinct_loans(issues.filter(F.col("return_date").isNull() & (held > grace_days))
                           .select("issue_id", "user_id", "book_id", "issue_date", "return_date"))
    due = loans.withColumn(
        "days_overdue", (held - grace_days).cast("int"))
    rows = (due.join(users.select("user_id", F.lower(strip("email")).alias("email")), "user_id")
            .join(books.select("book_id", "title"), "book_id", "left"))
    return rows.select("issue_id", "user_id", "email", "title", "days_overdue",
                       (F.col("days_overdue").cast("long") * flat_rate).alias("amount_due"))


def overdue_reminders(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily reminder run: every open loan held over seven days, five a day owed."""
    t = Tables(spark, base)
    return overdue_reminders_df(t.issues, t.users, t.books, as_of)


OVERDUE_REMINDERS_SQL = """
WITH loans AS (SELECT DISTINCT * FROM issues)
SELECT l.issue_id, l.user_id, lower(regexp_replace(u.email, '^\\s+|\\s+$', '', 'g')) AS email, b.title,
       CAST(DATE '2025-07-01' - l.issue_date - 7 AS INTEGER) AS days_overdue,
       CAST(5 * (DATE '2025-07-01' - l.issue_date - 7) AS BIGINT) AS amount_due
FROM loans l JOIN users u ON u.user_id = l.user_id LEFT JOIN books b ON b.book_id = l.book_id
WHERE l.return_date IS NULL AND DATE '2025-07-01' - l.issue_date > 7
"""


def write_reminder_outbox(reminders: DataFrame, outbox_path: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Append one notice per reminder to the outbox, keyed by (issue_id, as_of).

    Keys already in the outbox are skipped, so running the same day twice adds nothing.
    Returns the rows appended.
    """
    spark = reminders.sparkSession
    notices = reminders.select(
        "issue_id", "user_id", "email", F.lit(as_date(as_of)).alias("as_of"),
        F.format_string("Reminder: '%s' is %d days overdue; %d owed.", F.coalesce("title", F.lit("a book")),
                        "days_overdue", "amount_due").alias("message"))
    if path_exists(spark, outbox_path):
        existing = spark.read.parquet(outbox_path).select("issue_id", "as_of")
        notices = notices.join(existing, ["issue_id", "as_of"], "left_anti")
    notices.write.mode("append").partitionBy("as_of").parquet(outbox_path)
    return notices

# ---------------------------------------------------------------- requests


def _pending(requests: DataFrame) -> DataFrame:
    return requests.filter(norm_key("status") == "pending")


def open_loans_per_user(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("return_date").isNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("open_loans"))


def open_pairs(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("return_date").isNull()).select("user_id", "book_id").distinct()


def screen_loans_df(requests: DataFrame, users: DataFrame, books: DataFrame, issues: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge every pending request alone against the snapshot; first failed check wins."""
    loans = distinct_loans(issues.filter(F.col("return_date").isNull())
                           .select("issue_id", "user_id", "book_id", "return_date"))
    cand = _pending(requests).select("request_id", "user_id", "book_id")
    u = users.select("user_id", "role", max_books(F.col("tier"), policy).alias("max_books"),
                     F.lit(True).alias("_known"))
    b = books.select("book_id", "available_copies", F.lit(True).alias("_book"))
    pairs = open_pairs(loans).withColumn("_open_pair", F.lit(True))
    j = (cand.join(u, "user_id", "left").join(open_loans_per_user(loans), "user_id", "left")
         .join(b, "book_id", "left").join(pairs, ["user_id", "book_id"], "left"))
    reason = first_failure([
        (F.col("_known").isNull(), "unknown_user"),
        (F.col("role") == "admin", "admin"),
        (F.coalesce("open_loans", F.lit(0)) >= F.col("max_books"), "limit"),
        (F.col("_book").isNull() | (F.col("available_copies") <= 0), "unavailable"),
        (F.col("_open_pair").isNotNull(), "already_open"),
    ])
    return j.select("request_id", "user_id", "book_id", reason.isNull().alias("eligible"), reason.alias("reason"))


def screen_loans(spark: SparkSession, base: str) -> DataFrame:
    """Judge every pending borrow request against the current snapshot."""
    t = Tables(spark, base)
    return screen_loans_df(t.book_requests, t.users, t.books, t.issues)


SCREEN_LOANS_SQL = """
WITH loans AS (SELECT DISTINCT issue_id, user_id, book_id, return_date FROM issues),
openu AS (SELECT user_id, COUNT(*) AS n FROM loans WHERE return_date IS NULL GROUP BY user_id),
openp AS (SELECT DISTINCT user_id, book_id FROM loans WHERE return_date IS NULL),
c AS (SELECT r.request_id, r.user_id, r.book_id,
  CASE WHEN u.user_id IS NULL THEN 'unknown_user'
       WHEN u.role = 'admin' THEN 'admin'
       WHEN COALESCE(o.n, 0) >= CASE lower(regexp_replace(u.tier, '^\\s+|\\s+$', '', 'g')) WHEN 'gold' THEN 6 WHEN 'platinum' THEN 10 ELSE 3 END THEN 'limit'
       WHEN b.book_id IS NULL OR b.available_copies <= 0 THEN 'unavailable'
       WHEN p.user_id IS NOT NULL THEN 'already_open' END AS reason
  FROM book_requests r LEFT JOIN users u ON u.user_id = r.user_id LEFT JOIN openu o ON o.user_id = r.user_id
  LEFT JOIN books b ON b.book_id = r.book_id LEFT JOIN openp p ON p.user_id = r.user_id AND p.book_id = r.book_id
  WHERE lower(regexp_replace(r.status, '^\\s+|\\s+$', '', 'g')) = 'pending')
SELECT request_id, user_id, book_id, reason IS NULL AS eligible, reason FROM c
"""


def request_queue_df(requests: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    first = top_k_per_key(_pending(requests), ["user_id", "book_id"],
                          [F.asc("request_date"), F.asc("request_id")], 1, "_first").drop("_first")
    rows = (first.join(users.select("user_id", "name"), "user_id")
            .join(books.select("book_id", "title"), "book_id"))
    ranked = rank_within(rows, [], [F.asc("request_date"), F.asc("request_id")],
                         bucket=month_bucket("request_date"))
    return ranked.select("request_id", "user_id", "name", "book_id", "title", "request_date", "rank")


def request_queue(spark: SparkSession, base: str) -> DataFrame:
    """Staff queue of pending borrow requests, oldest first, one per member and book."""
    t = Tables(spark, base)
    return request_queue_df(t.book_requests, t.users, t.books)


REQUEST_QUEUE_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id, book_id ORDER BY request_date, request_id) AS rn
           FROM book_requests WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'pending')
SELECT p.request_id, p.user_id, u.name, p.book_id, b.title, p.request_date,
       CAST(row_number() OVER (ORDER BY p.request_date, p.request_id) AS INTEGER) AS rank
FROM p JOIN users u ON u.user_id = p.user_id JOIN books b ON b.book_id = p.book_id WHERE p.rn = 1
"""

# ---------------------------------------------------------------- allocation of the queue

UNDECIDED, GRANTED, REFUSED = 0, 1, 2


def _prior_counts(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
    """Per request: grants before it and undecided requests up to it, within ``keys``."""
    ranked = rank_within(df, keys, [F.asc("request_date"), F.asc("request_id")], f"_r{tag}",
                         bucket=month_bucket("request_date"),
                         running={f"_g{tag}": "_is_g", f"_u{tag}": "_is_u"})
    return ranked.withColumn(f"_g{tag}", F.col(f"_g{tag}") - F.col("_is_g")).drop(f"_r{tag}")


def _with_priors(df: DataFrame) -> DataFrame:
    df = (df.withColumn("_is_g", (F.col("status") == GRANTED).cast("long"))
          .withColumn("_is_u", (F.col("status") == UNDECIDED).cast("long")))
    df = _prior_counts(df, ["user_id"], "u")
    df = _prior_counts(df, ["book_id"], "b")
    return _prior_counts(df, ["user_id", "book_id"], "p")


def allocate_requests_df(requests: DataFrame, users: DataFrame, books: DataFrame, issues: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decide every pending request as staff approving the queue oldest first would.

    Each request is judged against the snapshot changed by earlier grants: a grant
    takes a member slot and a book copy and opens the (member, book) pair.  The
    decisions come from rounds instead of one sequential pass.  In a round an
    undecided request is refused when the grants already known *before it* leave
    its member no slot, its book no copy or its pair open (more earlier grants can
    only make that worse), and granted when even granting every undecided request
    before it would leave a slot and a copy and none of them is for the same pair.
    The oldest undecided request always falls in one of the two cases, so every
    round decides at least one request.  Reasons are derived at the end from the
    grants that precede each refused request.
    """
    # rounds are checkpointed to the session's checkpoint folder to cut lineage
    scratch_dir(requests.sparkSession, "allocation")
    loans = distinct_loans(issues.filter(F.col("return_date").isNull())
                           .select("issue_id", "user_id", "book_id", "return_date"))
    pend = _pending(requests).select("request_id", "user_id", "book_id", "request_date")
    u = users.select("user_id", "role", max_books(F.col("tier"), policy).alias("max_books"),
                     F.lit(True).alias("_known"))
    b = books.select("book_id", "available_copies", F.lit(True).alias("_book"))
    pairs = open_pairs(loans).withColumn("_open_pair", F.lit(True))
    base = (pend.join(u, "user_id", "left").join(open_loans_per_user(loans), "user_id", "left")
            .join(b, "book_id", "left").join(pairs, ["user_id", "book_id"], "left")
            .select("request_id", "user_id", "book_id", "request_date",
                    F.col("_known").isNull().alias("_unknown"), F.coalesce(F.col("role") == "admin", F.lit(False))
                    .alias("_admin"), F.col("_book").isNull().alias("_missing"),
                    (F.col("max_books") - F.coalesce("open_loans", F.lit(0))).alias("_cap_u"),
                    F.col("available_copies").alias("_cap_b"),
                    F.col("_open_pair").isNotNull().alias("_open0")))
    never = F.col("_unknown") | F.col("_admin") | F.col("_missing")
    state = base.withColumn("status", F.when(never, F.lit(REFUSED)).otherwise(F.lit(UNDECIDED))).checkpoint()
    while state.filter(F.col("status") == UNDECIDED).limit(1).count() > 0:
        p = _with_priors(state)
        left_u = F.col("_cap_u") - F.col("_gu")
        left_b = F.col("_cap_b") - F.col("_gb")
        refuse = (left_u <= 0) | (left_b <= 0) | F.col("_open0") | (F.col("_gp") > 0)
        grant = (F.col("_uu") <= left_u) & (F.col("_ub") <= left_b) & (F.col("_up") == 1)
        status = (F.when(F.col("status") != UNDECIDED, F.col("status"))
                  .when(refuse, F.lit(REFUSED)).when(grant, F.lit(GRANTED)).otherwise(F.lit(UNDECIDED)))
        state = p.select(*base.columns, status.alias("status")).checkpoint()
    final = _with_priors(state.withColumn("status", F.col("status")))
    reason = first_failure([
        (F.col("_unknown"), "unknown_user"),
        (F.col("_admin"), "admin"),
        (F.col("_cap_u") - F.col("_gu") <= 0, "limit"),
        (F.col("_missing") | (F.col("_cap_b") - F.col("_gb") <= 0), "unavailable"),
        (F.col("_open0") | (F.col("_gp") > 0), "already_open"),
    ])
    granted = F.col("status") == GRANTED
    return final.select("request_id", "user_id", "book_id", granted.alias("granted"),
                        F.when(granted, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
                        "request_date")


def allocate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Grant pending borrow requests oldest first, each grant using a member slot and a book copy."""
    t = Tables(spark, base)
    return allocate_requests_df(t.book_requests, t.users, t.books, t.issues).drop("request_date")


def apply_allocation(decisions: DataFrame, requests: DataFrame, books: DataFrame, issues: DataFrame,
                     as_of: date = DEFAULT_AS_OF):
    """The writes of an allocation run: new loans, request statuses and available copies.

    New loans are issued on ``as_of`` with ids above the largest issue id, numbered
    in queue order; granted requests become ``Approved``, refused ones stay pending
    and decided requests are left unchanged.
    """
    grants = decisions.filter("granted")
    top = issues.agg(F.coalesce(F.max("issue_id"), F.lit(0)).alias("_max")).scalar()
    numbered = rank_within(grants, [], [F.asc("request_date"), F.asc("request_id")], "_n",
                           bucket=month_bucket("request_date"))
    new_loans = (numbered.withColumn("_max", top)
                 .select((F.col("_max") + F.col("_n")).alias("issue_id"), "user_id", "book_id",
                         F.lit(as_date(as_of)).alias("issue_date"), F.lit(None).cast("date").alias("return_date"),
                         F.lit(0).alias("fine"), F.lit(False).alias("fine_paid")))
    approved = grants.select("request_id", F.lit("Approved").alias("_s"))
    new_requests = (requests.join(approved, "request_id", "left")
                    .withColumn("status", F.coalesce("_s", "status")).drop("_s"))
    taken = grants.groupBy("book_id").agg(F.count(F.lit(1)).alias("_taken"))
    new_books = (books.join(taken, "book_id", "left")
                 .withColumn("available_copies", (F.col("available_copies") - F.coalesce("_taken", F.lit(0))).cast("int"))
                 .drop("_taken"))
    return new_loans, new_requests, new_books
