"""Engagement: experience points, threshold badges, levels, special badges, the
badge matrix, leaderboards, reading goals and the member dashboard.

XP comes from loans (20 per borrow; 50 per return without a fine, 10 with one)
plus the rewards of threshold badges.  Everything is derived from the loan,
review and member tables, so it is computed for all members in one plan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lendwise.functions.policy import DEFAULT_AS_OF, as_date, utc_date
from lendwise.functions.text import norm_key
from lendwise.operators.loans import distinct_loans
from lendwise.operators.ranking import month_bucket, rank_within, top_k
from lendwise.plans.circulation import loan_totals_per_user
from lendwise.session import checkpointed
from lendwise.sources.tables import Tables

BORROW_XP, RETURN_XP, RETURN_FINED_XP = 20, 50, 10

# Threshold badges: what is counted, the thresholds, and the xp reward of each.
THRESHOLDS = {
    "total_reads": {n: 10 * n for n in (1, 5, 10, 25, 50, 100, 250, 500, 1000)},
    "total_reviews": {n: 15 * n for n in (1, 5, 10, 25, 50, 100)},
    "unique_genres": {n: 50 * n for n in (3, 5, 10, 15)},
    "days_member": {30: 100, 90: 200, 180: 300, 365: 400, 730: 500},
}
BADGE_RULES = [(kind, n, reward) for kind, rewards in THRESHOLDS.items() for n, reward in rewards.items()]
# How a threshold badge is shown: by what it was earned for.
BADGE_LABELS = {"total_reads": "loans", "total_reviews": "reviews", "unique_genres": "categories", "days_member": "days as a member"}
SPECIAL_BADGES = ["Socialite", "Quick Reader", "Library Legend"]
# Rank titles by level: below 5, below 10, below 20, and from 20 on.
RANK_TITLES = [(5, "Novice Page-Turner"), (10, "Apprentice Scholar"), (20, "Library Guardian")]
TOP_RANK_TITLE = "Grand Archivist"
DEFAULT_GOAL_BOOKS, PAGES_PER_BOOK = 12, 320


def badge_rules(spark: SparkSession) -> DataFrame:
    schema = StructType([StructField("rule_type", StringType(), False), StructField("rule_value", IntegerType(), False),
                         StructField("xp_reward", IntegerType(), False)])
    return spark.createDataFrame(BADGE_RULES, schema)


# ---------------------------------------------------------------- XP ledger


def xp_events(issues: DataFrame, users: DataFrame) -> DataFrame:
    loans = distinct_loans(issues.select("issue_id", "user_id", "issue_date", "return_date", "fine"))
    loans = loans.join(users.select("user_id"), "user_id", "left_semi")
    borrow = loans.select("user_id", F.col("issue_date").alias("event_date"), "issue_id",
                          F.lit("borrow").alias("kind"), F.lit(BORROW_XP).alias("xp"), F.lit(0).alias("_k"))
    ret = loans.filter(F.col("return_date").isNotNull()).select(
        "user_id", F.col("return_date").alias("event_date"), "issue_id", F.lit("return").alias("kind"),
        F.when(F.col("fine") == 0, RETURN_XP).otherwise(RETURN_FINED_XP).alias("xp"), F.lit(1).alias("_k"))
    return borrow.unionByName(ret)


def xp_ledger_df(issues: DataFrame, users: DataFrame) -> DataFrame:
    events = xp_events(issues, users)
    ranked = rank_within(events, ["user_id"], [F.asc("event_date"), F.asc("issue_id"), F.asc("_k")], "seq",
                         bucket=month_bucket("event_date"), running={"running_xp": "xp"})
    return ranked.select("user_id", "seq", "event_date", "issue_id", "kind", F.col("xp").cast("int").alias("xp"),
                         F.col("running_xp").cast("long").alias("running_xp"))


def xp_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every experience-point event from loans, with each member's running total."""
    t = Tables(spark, base)
    return xp_ledger_df(t.issues, t.users)


_XP_EVENTS_CTE = """
WITH l AS (SELECT DISTINCT issue_id, user_id, issue_date, return_date, fine FROM issues WHERE user_id IN (SELECT user_id FROM users)),
e AS (SELECT user_id, issue_date AS event_date, issue_id, 'borrow' AS kind, 20 AS xp, 0 AS k FROM l
      UNION ALL
      SELECT user_id, return_date, issue_id, 'return', CASE WHEN fine = 0 THEN 50 ELSE 10 END, 1 FROM l WHERE return_date IS NOT NULL)
"""

XP_LEDGER_SQL = _XP_EVENTS_CTE + """
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS seq, event_date, issue_id, kind, CAST(xp AS INTEGER) AS xp,
       CAST(SUM(xp) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_xp
FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_date, issue_id, k)
"""

# ---------------------------------------------------------------- threshold badges


def member_metrics(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                   as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per user: total_reads, total_reviews, unique_genres and days_member."""
    loans = distinct_loans(issues.select("issue_id", "user_id", "book_id"))
    reads = loans.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_reads"))
    revs = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_reviews"))
    genres = (loans.join(books.select("book_id", norm_key("category").alias("genre")), "book_id")
              .filter(F.col("genre").isNotNull()).select("user_id", "genre").distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("unique_genres")))
    base = users.select("user_id", F.datediff(F.lit(as_date(as_of)), utc_date(F.col("created_at")))
                        .cast("long").alias("days_member"))
    j = base.join(reads, "user_id", "left").join(revs, "user_id", "left").join(genres, "user_id", "left")
    return j.select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ["total_reads", "total_reviews", "unique_genres", "days_member"]])


def award_rule_badges_df(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                         as_of: date = DEFAULT_AS_OF) -> DataFrame:
    metrics = member_metrics(users, issues, reviews, books, as_of)
    long = metrics.unpivot("user_id", ["total_reads", "total_reviews", "unique_genres", "days_member"],
                           "rule_type", "metric")
    rules = F.broadcast(badge_rules(users.sparkSession))
    j = long.join(rules, (long.rule_type == rules.rule_type) & (long.metric >= rules.rule_value))
    return j.select("user_id", rules.rule_type, "rule_value", "metric", "xp_reward")


def award_rule_badges(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Threshold badges every member has reached on reads, reviews, genres and membership days."""
    t = Tables(spark, base)
    return award_rule_badges_df(t.users, t.issues, t.reviews, t.books, as_of)


def _rules_values_sql() -> str:
    return ", ".join(f"('{t}', {v}, {x})" for t, v, x in BADGE_RULES)


_METRICS_CTE = """
ml AS (SELECT DISTINCT issue_id, user_id, book_id FROM issues),
m AS (
  SELECT u.user_id,
    CAST((SELECT COUNT(*) FROM ml WHERE ml.user_id = u.user_id) AS BIGINT) AS total_reads,
    CAST((SELECT COUNT(*) FROM reviews r WHERE r.user_id = u.user_id) AS BIGINT) AS total_reviews,
    CAST((SELECT COUNT(DISTINCT lower(regexp_replace(b.category, '^\\s+|\\s+$', '', 'g'))) FROM ml JOIN books b ON b.book_id = ml.book_id
          WHERE ml.user_id = u.user_id) AS BIGINT) AS unique_genres,
    CAST(DATE '2025-07-01' - CAST(u.created_at AS DATE) AS BIGINT) AS days_member
  FROM users u),
rules(rule_type, rule_value, xp_reward) AS (VALUES """ + _rules_values_sql() + """),
badges AS (
  SELECT m.user_id, r.rule_type, CAST(r.rule_value AS INTEGER) AS rule_value,
    CASE r.rule_type WHEN 'total_reads' THEN m.total_reads WHEN 'total_reviews' THEN m.total_reviews
         WHEN 'unique_genres' THEN m.unique_genres ELSE m.days_member END AS metric,
    CAST(r.xp_reward AS INTEGER) AS xp_reward
  FROM m JOIN rules r ON CASE r.rule_type WHEN 'total_reads' THEN m.total_reads WHEN 'total_reviews' THEN m.total_reviews
         WHEN 'unique_genres' THEN m.unique_genres ELSE m.days_member END >= r.rule_value)
"""

AWARD_RULE_BADGES_SQL = "WITH " + _METRICS_CTE + """
SELECT user_id, rule_type, rule_value, metric, xp_reward FROM badges
"""

# ---------------------------------------------------------------- levels


def level_of(xp: Column) -> Column:
    """The level L >= 1 with 50*(L-1)*L <= xp < 50*L*(L+1)."""
    guess = F.floor((F.lit(1.0) + F.sqrt(F.lit(1.0) + F.lit(8.0) * F.floor(xp / 100))) / 2).cast("long")
    guess = F.greatest(F.lit(1).cast("long"), guess)
    fixed = (F.when(F.lit(50) * guess * (guess + 1) <= xp, guess + 1)
             .when(F.lit(50) * (guess - 1) * guess > xp, guess - 1).otherwise(guess))
    return F.greatest(F.lit(1), fixed).cast("int")


def rank_title(level: Column) -> Column:
    expr = None
    for limit, title in RANK_TITLES:
        expr = F.when(level < limit, title) if expr is None else expr.when(level < limit, title)
    return expr.otherwise(TOP_RANK_TITLE)


def member_levels_df(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                     as_of: date = DEFAULT_AS_OF) -> DataFrame:
    loan_xp = xp_events(issues, users).groupBy("user_id").agg(F.sum("xp").cast("long").alias("loan_xp"))
    badge_xp = (award_rule_badges_df(users, issues, reviews, books, as_of)
                .groupBy("user_id").agg(F.sum("xp_reward").cast("long").alias("badge_xp")))
    j = (users.select("user_id").join(loan_xp, "user_id", "left").join(badge_xp, "user_id", "left")
         .select("user_id", F.coalesce("loan_xp", F.lit(0)).cast("long").alias("loan_xp"),
                 F.coalesce("badge_xp", F.lit(0)).cast("long").alias("badge_xp")))
    j = j.withColumn("xp", F.col("loan_xp") + F.col("badge_xp")).withColumn("level", level_of(F.col("xp")))
    return j.select("user_id", "loan_xp", "badge_xp", "xp", "level",
                    (F.col("level") * 100).cast("int").alias("xp_to_next"), rank_title(F.col("level")).alias("rank_title"))


def member_levels(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each member's XP, level, points to next level and rank title."""
    t = Tables(spark, base)
    return member_levels_df(t.users, t.issues, t.reviews, t.books, as_of)


_LEVELS_CTE = _XP_EVENTS_CTE + ", " + _METRICS_CTE + """,
lx AS (SELECT user_id, SUM(xp) AS loan_xp FROM e GROUP BY user_id),
bx AS (SELECT user_id, SUM(xp_reward) AS badge_xp FROM badges GROUP BY user_id),
x AS (SELECT u.user_id, CAST(COALESCE(lx.loan_xp, 0) AS BIGINT) AS loan_xp, CAST(COALESCE(bx.badge_xp, 0) AS BIGINT) AS badge_xp
      FROM users u LEFT JOIN lx ON lx.user_id = u.user_id LEFT JOIN bx ON bx.user_id = u.user_id),
lv AS (SELECT *, loan_xp + badge_xp AS xp,
         CAST((SELECT max(g) FROM range(1, 2000) t(g) WHERE 50 * (g - 1) * g <= loan_xp + badge_xp) AS INTEGER) AS level
       FROM x)
"""

MEMBER_LEVELS_SQL = _LEVELS_CTE + """
SELECT user_id, loan_xp, badge_xp, xp, level, CAST(100 * level AS INTEGER) AS xp_to_next,
  CASE WHEN level < 5 THEN 'Novice Page-Turner' WHEN level < 10 THEN 'Apprentice Scholar'
       WHEN level < 20 THEN 'Library Guardian' ELSE 'Grand Archivist' END AS rank_title
FROM lv
"""


def award_special_badges_df(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                            as_of: date = DEFAULT_AS_OF, legend_level: int = 10, quick_days: int = 3) -> DataFrame:
    socialite = users.filter(F.col("is_public")).select("user_id", F.lit("Socialite").alias("badge"))
    loans = distinct_loans(issues.select("issue_id", "user_id", "issue_date", "return_date"))
    kept = F.datediff("return_date", "issue_date")
    quick = (loans.filter(F.col("return_date").isNotNull() & (kept >= 0) & (kept <= quick_days))
             .select("user_id").distinct().join(users.select("user_id"), "user_id", "left_semi")
             .select("user_id", F.lit("Quick Reader").alias("badge")))
    legend = (member_levels_df(users, issues, reviews, books, as_of).filter(F.col("level") >= legend_level)
              .select("user_id", F.lit("Library Legend").alias("badge")))
    return socialite.unionByName(quick).unionByName(legend)


def award_special_badges(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Socialite, Quick Reader and Library Legend badges."""
    t = Tables(spark, base)
    return award_special_badges_df(t.users, t.issues, t.reviews, t.books, as_of)


AWARD_SPECIAL_BADGES_SQL = _LEVELS_CTE + """
SELECT user_id, 'Socialite' AS badge FROM users WHERE is_public
UNION ALL
SELECT DISTINCT l.user_id, 'Quick Reader' FROM (SELECT DISTINCT * FROM issues) l JOIN users u ON u.user_id = l.user_id
WHERE l.return_date IS NOT NULL AND l.return_date - l.issue_date BETWEEN 0 AND 3
UNION ALL
SELECT user_id, 'Library Legend' FROM lv WHERE level >= 10
"""


def rule_badge_grid(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every threshold badge for every user, with the date the threshold was reached.

    A reads badge is earned on the issue date of the n-th loan, a reviews badge on
    the n-th review, a genre badge on the first loan of the n-th distinct genre, a
    membership badge n days after joining.
    """
    loans = distinct_loans(issues.select("issue_id", "user_id", "book_id", "issue_date", "return_date"))
    thresholds = sorted({v for _, v, _ in BADGE_RULES})
    nth_read = (rank_within(loans.select("user_id", "issue_id", "issue_date"), ["user_id"],
                            [F.asc("issue_date"), F.asc("issue_id")], "_n", bucket=month_bucket("issue_date"))
                .filter(F.col("_n").isin(thresholds))
                .select("user_id", F.lit("total_reads").alias("rule_type"), F.col("_n").alias("rule_value"),
                        F.col("issue_date").cast("timestamp").alias("earned_at")))
    nth_review = (rank_within(reviews.select("user_id", "review_id", "created_at"), ["user_id"],
                              [F.asc("created_at"), F.asc("review_id")], "_n", bucket=month_bucket("created_at"))
                  .filter(F.col("_n").isin(thresholds))
                  .select("user_id", F.lit("total_reviews").alias("rule_type"), F.col("_n").alias("rule_value"),
                          F.col("created_at").alias("earned_at")))
    first_genre = (loans.join(books.select("book_id", norm_key("category").alias("genre")), "book_id")
                   .filter(F.col("genre").isNotNull())
                   .groupBy("user_id", "genre").agg(F.min("issue_date").alias("first_day")))
    nth_genre = (rank_within(first_genre, ["user_id"], [F.asc("first_day"), F.asc("genre")], "_n")
                 .filter(F.col("_n").isin(thresholds))
                 .select("user_id", F.lit("unique_genres").alias("rule_type"), F.col("_n").alias("rule_value"),
                         F.col("first_day").cast("timestamp").alias("earned_at")))
    reached = nth_read.unionByName(nth_review).unionByName(nth_genre)
    earned = award_rule_badges_df(users, issues, reviews, books, as_of).select(
        "user_id", "rule_type", "rule_value", F.lit(True).alias("is_unlocked"))
    # every (user, badge) cell: each user row expands into the fixed badge list
    rule_structs = F.array(*[F.struct(F.lit(t).alias("rule_type"), F.lit(v).alias("rule_value"),
                                      F.lit(f"{v} {BADGE_LABELS[t]}").alias("badge"), F.lit(x).alias("xp_reward")) for t, v, x in BADGE_RULES])
    grid = users.select("user_id", "created_at", F.explode(rule_structs).alias("_r")).select(
        "user_id", "created_at", "_r.*")
    member_day = F.date_add(utc_date(F.col("created_at")), F.col("rule_value")).cast("timestamp")
    return (grid.join(earned, ["user_id", "rule_type", "rule_value"], "left")
            .join(reached, ["user_id", "rule_type", "rule_value"], "left")
            .select("user_id", "badge", "rule_type", "rule_value", "xp_reward",
                    F.coalesce("is_unlocked", F.lit(False)).alias("is_unlocked"),
                    F.when(F.col("is_unlocked"), F.when(F.col("rule_type") == "days_member", member_day)
                           .otherwise(F.col("earned_at"))).alias("earned_at")))


def points_by_day(users: DataFrame, issues: DataFrame, grid: DataFrame) -> DataFrame:
    """``user_id, day, level_before, level`` from all points: loans and threshold badges (``grid``).

    Points are added up per member and day first, so a member has at most one row a day.
    """
    badges = grid.filter("is_unlocked").select("user_id", utc_date(F.col("earned_at")).alias("day"), F.col("xp_reward").alias("xp"))
    daily = (xp_events(issues, users).select("user_id", F.col("event_date").alias("day"), "xp").unionByName(badges)
             .groupBy("user_id", "day").agg(F.sum("xp").alias("xp")))
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = daily.withColumn("total", F.sum("xp").over(upto))
    return total.select("user_id", "day", level_of(F.col("total") - F.col("xp")).alias("level_before"), level_of(F.col("total")).alias("level"))


def badge_matrix_df(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                    as_of: date = DEFAULT_AS_OF, legend_level: int = 10) -> DataFrame:
    """Every badge for every user, unlocked or not, with the date it was earned.

    Of the special badges, Quick Reader is earned by the first quick return and Library
    Legend on the day all points reach its level; Socialite goes with the profile and has
    no date.
    """
    grid = checkpointed(rule_badge_grid(users, issues, reviews, books, as_of))
    loans = distinct_loans(issues.select("issue_id", "user_id", "issue_date", "return_date"))
    special = award_special_badges_df(users, issues, reviews, books, as_of).withColumn("is_unlocked", F.lit(True))
    quick_day = (loans.filter(F.col("return_date").isNotNull()
                              & F.datediff("return_date", "issue_date").between(0, 3))
                 .groupBy("user_id").agg(F.min("return_date").cast("timestamp").alias("quick_at")))
    special_grid = users.select("user_id", F.explode(F.array(*[F.lit(b) for b in SPECIAL_BADGES])).alias("badge"))
    legend_day = (points_by_day(users, issues, grid).filter(F.col("level") >= legend_level)
                  .groupBy("user_id").agg(F.min("day").cast("timestamp").alias("legend_at")))
    earned_at = F.when(F.col("badge") == "Quick Reader", F.col("quick_at")).when(F.col("badge") == "Library Legend", F.col("legend_at"))
    special_rows = (special_grid.join(special, ["user_id", "badge"], "left").join(quick_day, "user_id", "left").join(legend_day, "user_id", "left")
                    .select("user_id", "badge", F.lit("special").alias("rule_type"),
                            F.lit(None).cast("int").alias("rule_value"),
                            F.coalesce("is_unlocked", F.lit(False)).alias("is_unlocked"),
                            F.when(F.col("is_unlocked"), earned_at).alias("earned_at")))
    return grid.drop("xp_reward").unionByName(special_rows)


def badge_matrix(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every badge for every member, unlocked or not, with when it was earned."""
    t = Tables(spark, base)
    return badge_matrix_df(t.users, t.issues, t.reviews, t.books, as_of)


def xp_leaderboard_df(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                      as_of: date = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    levels = member_levels_df(users, issues, reviews, books, as_of).join(users.select("user_id", "name"), "user_id")
    return top_k(levels, [F.desc("level"), F.desc("xp"), F.asc("user_id")], k).select(
        "rank", "user_id", "name", "level", "xp")


def xp_leaderboard(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The ten members with the highest level, then XP; private profiles included."""
    t = Tables(spark, base)
    return xp_leaderboard_df(t.users, t.issues, t.reviews, t.books, as_of)


XP_LEADERBOARD_SQL = _LEVELS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY lv.level DESC, lv.xp DESC, lv.user_id) AS INTEGER) AS rank, lv.user_id, u.name, lv.level, lv.xp
FROM lv JOIN users u ON u.user_id = lv.user_id ORDER BY lv.level DESC, lv.xp DESC, lv.user_id LIMIT 10
"""

# ---------------------------------------------------------------- goals


def goal_progress_df(users: DataFrame, issues: DataFrame, goal_books: int = DEFAULT_GOAL_BOOKS) -> DataFrame:
    loans = distinct_loans(issues.select("issue_id", "user_id", "issue_date"))
    per_year = (loans.join(users.select("user_id"), "user_id", "left_semi")
                .groupBy("user_id", F.year("issue_date").alias("year")).agg(F.count(F.lit(1)).alias("books")))
    pct = F.least(F.lit(100), F.floor(F.col("books") * 100 / goal_books)) if goal_books else F.lit(0)
    return per_year.select("user_id", F.col("year").cast("int").alias("year"), "books",
                           F.lit(goal_books).cast("int").alias("goal_books"), pct.cast("int").alias("percent"),
                           (F.col("books") * PAGES_PER_BOOK).cast("long").alias("pages"))


def goal_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per member and year: books borrowed against the yearly goal, percent and pages."""
    t = Tables(spark, base)
    return goal_progress_df(t.users, t.issues)


GOAL_PROGRESS_SQL = """
WITH l AS (SELECT DISTINCT issue_id, user_id, issue_date FROM issues WHERE user_id IN (SELECT user_id FROM users)),
y AS (SELECT user_id, CAST(year(issue_date) AS INTEGER) AS year, COUNT(*) AS books FROM l GROUP BY 1, 2)
SELECT user_id, year, books, CAST(12 AS INTEGER) AS goal_books, CAST(least(100, floor(100 * books / 12)) AS INTEGER) AS percent,
       CAST(books * 320 AS BIGINT) AS pages
FROM y
"""


def monthly_reading_df(users: DataFrame, issues: DataFrame, year: int = 2025) -> DataFrame:
    in_year = (F.col("return_date") >= F.lit(date(year, 1, 1))) & (F.col("return_date") < F.lit(date(year + 1, 1, 1)))
    loans = distinct_loans(issues.filter(in_year).select("issue_id", "user_id", "return_date"))
    returned = loans.withColumn("_m", F.month("return_date"))
    counts = returned.groupBy("user_id").agg(
        *[F.count(F.when(F.col("_m") == m, 1)).alias(f"m{m}") for m in range(1, 13)])
    j = users.select("user_id").join(counts, "user_id", "left")
    months = [F.coalesce(F.col(f"m{m}"), F.lit(0)).cast("int") for m in range(1, 13)]
    arr = F.array(*months)
    return j.select("user_id", F.lit(year).cast("int").alias("year"), arr.alias("returns_by_month"),
                    F.size(F.filter(arr, lambda c: c > 0)).cast("int").alias("streak"))


def monthly_reading(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """Books returned in each month of a year per member, and the count of active months."""
    t = Tables(spark, base)
    return monthly_reading_df(t.users, t.issues, year)


MONTHLY_READING_SQL = """
WITH l AS (SELECT DISTINCT issue_id, user_id, return_date FROM issues WHERE year(return_date) = 2025),
c AS (SELECT u.user_id, m.m, (SELECT COUNT(*) FROM l WHERE l.user_id = u.user_id AND month(l.return_date) = m.m) AS n
      FROM users u, range(1, 13) m(m))
SELECT user_id, CAST(2025 AS INTEGER) AS year, list(CAST(n AS INTEGER) ORDER BY m) AS returns_by_month,
       CAST(COUNT(*) FILTER (WHERE n > 0) AS INTEGER) AS streak
FROM c GROUP BY user_id
"""


def reader_leaderboard_df(users: DataFrame, issues: DataFrame, year: int = 2025, k: int = 50,
                          goal_books: int = DEFAULT_GOAL_BOOKS) -> DataFrame:
    in_year = (F.col("issue_date") >= F.lit(date(year, 1, 1))) & (F.col("issue_date") < F.lit(date(year + 1, 1, 1)))
    loans = distinct_loans(issues.filter(in_year).select("issue_id", "user_id", "issue_date"))
    per_user = loans.groupBy("user_id").agg(F.count(F.lit(1)).alias("books_read"))
    cands = (users.filter(F.col("is_public")).select("user_id", "name").join(per_user, "user_id", "left")
             .select("user_id", "name", F.coalesce("books_read", F.lit(0)).cast("long").alias("books_read"),
                     F.lit(goal_books).cast("int").alias("goal_books")))
    return top_k(cands, [F.desc("books_read"), F.desc("goal_books"), F.asc("user_id")], k).select(
        "rank", "user_id", "name", "books_read", "goal_books")


def reader_leaderboard(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """The fifty public members who borrowed most books this year."""
    t = Tables(spark, base)
    return reader_leaderboard_df(t.users, t.issues, year)


READER_LEADERBOARD_SQL = """
WITH l AS (SELECT DISTINCT issue_id, user_id FROM issues WHERE year(issue_date) = 2025),
c AS (SELECT user_id, COUNT(*) AS n FROM l GROUP BY user_id),
p AS (SELECT u.user_id, u.name, CAST(COALESCE(c.n, 0) AS BIGINT) AS books_read, CAST(12 AS INTEGER) AS goal_books
      FROM users u LEFT JOIN c ON c.user_id = u.user_id WHERE u.is_public)
SELECT CAST(row_number() OVER (ORDER BY books_read DESC, goal_books DESC, user_id) AS INTEGER) AS rank, user_id, name, books_read, goal_books
FROM p ORDER BY books_read DESC, goal_books DESC, user_id LIMIT 50
"""


def member_dashboard_df(users: DataFrame, issues: DataFrame, reviews: DataFrame, books: DataFrame,
                        as_of: date = DEFAULT_AS_OF, goal_books: int = DEFAULT_GOAL_BOOKS) -> DataFrame:
    as_of = as_date(as_of)
    totals = loan_totals_per_user(issues)
    levels = member_levels_df(users, issues, reviews, books, as_of).select("user_id", "xp", "level")
    in_year = ((F.col("issue_date") >= F.lit(date(as_of.year, 1, 1)))
               & (F.col("issue_date") < F.lit(date(as_of.year + 1, 1, 1))))
    this_year = (distinct_loans(issues.filter(in_year).select("issue_id", "user_id", "issue_date"))
                 .groupBy("user_id").agg(F.count(F.lit(1)).alias("books_this_year")))
    j = (users.select("user_id").join(totals, "user_id", "left").join(levels, "user_id", "left")
         .join(this_year, "user_id", "left"))
    books_year = F.coalesce("books_this_year", F.lit(0)).cast("long")
    return j.select(
        "user_id", F.coalesce("books_held", F.lit(0)).cast("long").alias("books_held"),
        F.coalesce("total_fine", F.lit(0)).cast("long").alias("total_fine"),
        F.coalesce("unpaid_fine", F.lit(0)).cast("long").alias("unpaid_fine"),
        "xp", "level", books_year.alias("books_this_year"),
        F.least(F.lit(100), F.floor(books_year * 100 / goal_books)).cast("int").alias("goal_percent"))


def member_dashboard(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One dashboard row per member: books held, fines, level and this year's goal progress."""
    t = Tables(spark, base)
    return member_dashboard_df(t.users, t.issues, t.reviews, t.books, as_of)


MEMBER_DASHBOARD_SQL = _LEVELS_CTE + """,
ld AS (SELECT DISTINCT * FROM issues),
t AS (SELECT user_id, COUNT(*) FILTER (WHERE return_date IS NULL) AS held, SUM(fine) AS tf,
             SUM(CASE WHEN NOT fine_paid THEN fine ELSE 0 END) AS uf,
             COUNT(*) FILTER (WHERE year(issue_date) = 2025) AS yr FROM ld GROUP BY user_id)
SELECT u.user_id, CAST(COALESCE(t.held, 0) AS BIGINT) AS books_held, CAST(COALESCE(t.tf, 0) AS BIGINT) AS total_fine,
  CAST(COALESCE(t.uf, 0) AS BIGINT) AS unpaid_fine, lv.xp, lv.level, CAST(COALESCE(t.yr, 0) AS BIGINT) AS books_this_year,
  CAST(least(100, floor(100 * COALESCE(t.yr, 0) / 12)) AS INTEGER) AS goal_percent
FROM users u LEFT JOIN t ON t.user_id = u.user_id LEFT JOIN lv ON lv.user_id = u.user_id
"""
