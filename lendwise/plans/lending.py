"""Lending write paths as batch transforms: circulation actions, fine payments, the
waitlist, membership plans and the nightly return run.

Each takes the current snapshots and a batch of actions and returns the decisions
(with a reason for every rejected action) and the new snapshots; callers write the
snapshots to new paths.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lendwise.functions.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy, as_date, daily_rate, loan_days
from lendwise.functions.text import norm_key
from lendwise.operators.loans import distinct_loans
from lendwise.operators.ranking import month_bucket, rank_within, top_k_per_key
from lendwise.operators.reasons import first_failure
from lendwise.plans.engagement import RETURN_FINED_XP, RETURN_XP, award_rule_badges_df
from lendwise.plans.waitlist import reservation_waits
from lendwise.sources.tables import Tables

# ---------------------------------------------------------------- circulation actions


def apply_circulation_df(issues: DataFrame, books: DataFrame, users: DataFrame, actions: DataFrame,
                         as_of: date = DEFAULT_AS_OF, reservations: DataFrame | None = None,
                         policy: Policy = DEFAULT_POLICY):
    """Apply ``actions`` (action_id, kind 'issue'|'return', user_id, book_id) on ``as_of``.

    Actions count in the order of their ids.  An issue needs a copy on the shelf, adds an
    open loan (ids above the largest issue id), takes the copy and removes the member's
    active reservation of the book; a return needs an open loan of the pair (the oldest
    one not yet returned is closed), sets the return date and the fine
    under the member's tier and the book's category rate, and restores a copy.
    Returns (decisions, new issues, new books, new reservations or None).
    """
    day = F.lit(as_date(as_of))
    loans = distinct_loans(issues)
    open_loans = loans.filter(F.col("return_date").isNull())
    pair = Window.partitionBy("user_id", "book_id")
    nth_open = open_loans.select("user_id", "book_id", "issue_id", "issue_date",
                                 F.row_number().over(pair.orderBy("issue_date", "issue_id")).alias("_nth"))
    rets = actions.filter(F.col("kind") == "return").withColumn("_nth", F.row_number().over(pair.orderBy("action_id")))
    rets = rets.join(nth_open, ["user_id", "book_id", "_nth"], "left")
    ret_reason = first_failure([(F.col("issue_id").isNull() & (F.col("_nth") == 1), "no_open_loan"),
                                (F.col("issue_id").isNull(), "repeated_return")])
    rets = rets.withColumn("reason", ret_reason)
    ok_rets = rets.filter(F.col("reason").isNull())
    tiers = users.select("user_id", loan_days(F.col("tier"), policy).alias("_days"))
    rates = books.select("book_id", daily_rate(F.col("category"), policy).alias("_rate"))
    priced = (ok_rets.join(tiers, "user_id", "left").join(rates, "book_id", "left")
              .withColumn("_kept", F.datediff(day, F.col("issue_date")))
              .withColumn("fine", (F.greatest(F.lit(0), F.col("_kept") - F.coalesce("_days", F.lit(policy.default_tier[2])))
                                   * F.coalesce("_rate", F.lit(policy.default_rate))).cast("int")))
    # Stock after every action if none were refused; an issue finds no copy when this falls to a new low below zero,
    # as each such low before it was an issue that took nothing.
    steps = (actions.filter(F.col("kind") == "issue").select("action_id", "kind", "user_id", "book_id", F.lit(-1).alias("_step"))
             .unionByName(ok_rets.select("action_id", "kind", "user_id", "book_id", F.lit(1).alias("_step")))
             .join(books.select("book_id", F.greatest("available_copies", F.lit(0)).alias("_copies")), "book_id", "left"))
    by_book = Window.partitionBy("book_id").orderBy("action_id")
    stocked = (steps.withColumn("_left", F.coalesce("_copies", F.lit(0)) + F.sum("_step").over(by_book))
               .withColumn("_low", F.least(F.lit(0), F.min("_left").over(by_book.rowsBetween(Window.unboundedPreceding, -1))))
               .filter(F.col("kind") == "issue").withColumn("_refused", F.col("_left") < F.col("_low")))
    issues_out = stocked.filter(~F.col("_refused")).select("action_id", "user_id", "book_id")
    refused = stocked.filter("_refused").select(
        "action_id", "kind", "user_id", "book_id", F.lit(None).cast("long").alias("issue_id"), F.lit(False).alias("applied"),
        F.lit("no_copies").alias("reason"), F.lit(None).cast("int").alias("fine"))
    top = issues.agg(F.coalesce(F.max("issue_id"), F.lit(0)).alias("_max")).scalar()
    numbered = rank_within(issues_out, [], [F.asc("action_id")], "_n", bucket=F.floor(F.col("action_id") / 100000))
    new_loans = (numbered.withColumn("_max", top)
                 .select((F.col("_max") + F.col("_n")).alias("issue_id"), "user_id", "book_id", day.alias("issue_date"),
                         F.lit(None).cast("date").alias("return_date"), F.lit(0).alias("fine"),
                         F.lit(False).alias("fine_paid"), "action_id"))
    closed = priced.select("issue_id", F.col("fine").alias("_fine"), F.lit(True).alias("_closed"))
    kept = (loans.join(closed, "issue_id", "left")
            .withColumn("return_date", F.when(F.col("_closed"), day).otherwise(F.col("return_date")))
            .withColumn("fine", F.when(F.col("_closed"), F.col("_fine")).otherwise(F.col("fine")))
            .select(*issues.columns))
    new_issues = kept.unionByName(new_loans.select(*issues.columns))
    delta = (new_loans.select("book_id", F.lit(-1).alias("_d"))
             .unionByName(priced.select("book_id", F.lit(1).alias("_d")))
             .groupBy("book_id").agg(F.sum("_d").alias("_delta")))
    new_books = (books.join(delta, "book_id", "left")
                 .withColumn("available_copies", (F.col("available_copies") + F.coalesce("_delta", F.lit(0))).cast("int"))
                 .drop("_delta"))
    new_res = None
    if reservations is not None:
        taken = new_loans.select("user_id", "book_id").distinct()
        new_res = reservations.join(taken.withColumn("_taken", F.lit(True)), ["user_id", "book_id"], "left") \
            .withColumn("status", F.when(F.col("_taken") & (norm_key("status") == "active"), F.lit("fulfilled"))
                        .otherwise(F.col("status"))).drop("_taken")
    decisions = (new_loans.select("action_id", F.lit("issue").alias("kind"), "user_id", "book_id", "issue_id",
                                  F.lit(True).alias("applied"), F.lit(None).cast("string").alias("reason"),
                                  F.lit(None).cast("int").alias("fine"))
                 .unionByName(rets.select("action_id", F.lit("return").alias("kind"), "user_id", "book_id",
                                          F.when(F.col("reason").isNull(), F.col("issue_id")).alias("issue_id"),
                                          F.col("reason").isNull().alias("applied"), "reason",
                                          F.lit(None).cast("int").alias("fine")).join(
                     priced.select("action_id", F.col("fine").alias("_f")), "action_id", "left")
                     .withColumn("fine", F.col("_f")).drop("_f"))
                 .unionByName(refused))
    return decisions, new_issues, new_books, new_res

# ---------------------------------------------------------------- fine payments


def settle_fines_df(issues: DataFrame, payments: DataFrame):
    """Apply ``payments`` (payment_id, issue_id): reject unknown loans, loans without a
    fine and fines already paid; a second payment of one loan in the batch finds it paid.
    Returns (decisions, new issues)."""
    loans = distinct_loans(issues)
    first = top_k_per_key(payments, ["issue_id"], [F.asc("payment_id")], 1, "_p").select(
        "payment_id", F.lit(True).alias("_first"))
    j = (payments.join(first, "payment_id", "left")
         .join(loans.select("issue_id", "fine", "fine_paid", F.lit(True).alias("_known")), "issue_id", "left"))
    reason = first_failure([(F.col("_known").isNull(), "unknown_loan"),
                            (F.col("fine") <= 0, "no_fine"),
                            (F.col("fine_paid") | F.col("_first").isNull(), "already_paid")])
    decisions = j.select("payment_id", "issue_id", reason.isNull().alias("settled"), reason.alias("reason"),
                         F.when(reason.isNull(), F.col("fine")).alias("amount"))
    paid = decisions.filter("settled").select("issue_id", F.lit(True).alias("_paid"))
    new_issues = (issues.join(paid, "issue_id", "left")
                  .withColumn("fine_paid", F.col("fine_paid") | F.coalesce("_paid", F.lit(False))).drop("_paid"))
    return decisions, new_issues

# ---------------------------------------------------------------- waitlist


def join_waitlist_df(books: DataFrame, attempts: DataFrame, reservations: DataFrame):
    """Admit ``attempts`` (attempt_id, user_id, book_id, requested_at) to the waitlist.

    Only for a book that exists and has no copy on the shelf, and once per (member,
    book) whatever the status of an earlier reservation.  Returns (decisions, new
    reservations) with reservation ids above the largest existing one.
    """
    listed = reservations.select("user_id", "book_id").distinct().withColumn("_listed", F.lit(True))
    first = top_k_per_key(attempts, ["user_id", "book_id"], [F.asc("requested_at"), F.asc("attempt_id")], 1, "_a") \
        .select("attempt_id", F.lit(True).alias("_first"))
    j = (attempts.join(first, "attempt_id", "left").join(listed, ["user_id", "book_id"], "left")
         .join(books.select("book_id", "available_copies", F.lit(True).alias("_book")), "book_id", "left"))
    reason = first_failure([(F.col("_book").isNull(), "unknown_book"),
                            (F.col("available_copies") > 0, "in_stock"),
                            (F.col("_listed").isNotNull() | F.col("_first").isNull(), "already_listed")])
    decisions = j.select("attempt_id", "user_id", "book_id", "requested_at", reason.isNull().alias("admitted"),
                         reason.alias("reason"))
    top = reservations.agg(F.coalesce(F.max("reservation_id"), F.lit(0)).alias("_max")).scalar()
    admitted = rank_within(decisions.filter("admitted"), [], [F.asc("requested_at"), F.asc("attempt_id")], "_n",
                           bucket=month_bucket("requested_at"))
    new = (admitted.withColumn("_max", top)
           .select((F.col("_max") + F.col("_n")).alias("reservation_id"), "user_id", "book_id",
                   F.col("requested_at").alias("reserved_at"), F.lit("active").alias("status")))
    return decisions, reservations.unionByName(new)


def next_in_line_df(reservations: DataFrame, issues: DataFrame, users: DataFrame) -> DataFrame:
    """The earliest reservation of every book that still waits: whom to tell when a copy comes back.

    An active reservation whose member has borrowed the book since no longer waits.  Being
    told does not end the wait.
    """
    waiting = reservation_waits(reservations, issues).filter(F.col("is_active") & F.col("lent_on").isNull())
    queue = waiting.groupBy("book_id").agg(F.min(F.struct("reserved_at", "reservation_id", "user_id")).alias("first"),
                                           F.count(F.lit(1)).alias("waiting"))
    return (queue.select("book_id", "first.reservation_id", "first.user_id", "first.reserved_at", "waiting")
            .join(users.select("user_id", "name", "email"), "user_id", "left")
            .select("book_id", "reservation_id", "user_id", "reserved_at", "waiting", "name", "email"))


def next_in_line(spark: SparkSession, base: str) -> DataFrame:
    """The member to notify for every reserved book when a copy comes back."""
    t = Tables(spark, base)
    return next_in_line_df(t.reservations, t.issues, t.users)


NEXT_IN_LINE_SQL = """
WITH w AS (SELECT * FROM reservations r WHERE lower(trim(status)) = 'active' AND NOT EXISTS (
  SELECT 1 FROM issues l WHERE l.user_id = r.user_id AND l.book_id = r.book_id AND l.issue_date >= CAST(r.reserved_at AS DATE))),
p AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY reserved_at, reservation_id) AS place, COUNT(*) OVER (PARTITION BY book_id) AS waiting FROM w)
SELECT p.book_id, p.reservation_id, p.user_id, p.reserved_at, p.waiting, u.name, u.email FROM p LEFT JOIN users u ON u.user_id = p.user_id WHERE place = 1
"""

# ---------------------------------------------------------------- membership plans

# Price of moving to each plan.
PLAN_PRICES = {"silver": ("Silver", 0), "gold": ("Gold", 199), "platinum": ("Platinum", 499)}


def plan_ledger_df(users: DataFrame, changes: DataFrame, keep_payments: int = 20):
    """Price plan ``changes`` (change_id, user_id, tier, requested_at).

    Unknown tiers are rejected; every accepted change is a completed payment at the
    plan's price; the member's last accepted change sets the tier.  Returns
    (decisions, new users, the latest ``keep_payments`` payments per member).
    """
    key = norm_key("tier")
    name = F.lit(None).cast("string")
    price = F.lit(None).cast("int")
    for k, (label, amount) in PLAN_PRICES.items():
        name = F.when(key == k, F.lit(label)).otherwise(name)
        price = F.when(key == k, F.lit(amount)).otherwise(price)
    j = changes.join(users.select("user_id", F.lit(True).alias("_known")), "user_id", "left")
    reason = first_failure([(F.col("_known").isNull(), "unknown_user"), (name.isNull(), "unknown_tier")])
    decisions = j.select("change_id", "user_id", "requested_at", name.alias("plan"),
                         price.cast("decimal(10,2)").alias("amount"), reason.isNull().alias("accepted"),
                         reason.alias("reason"))
    ok = decisions.filter("accepted")
    last = ok.groupBy("user_id").agg(F.max_by("plan", F.struct("requested_at", "change_id")).alias("_plan"))
    new_users = (users.join(last, "user_id", "left").withColumn("tier", F.coalesce("_plan", "tier")).drop("_plan"))
    payments = top_k_per_key(ok.select(F.col("change_id").alias("payment_id"), "user_id", F.col("plan").alias("tier"),
                                       "amount", F.lit("Completed").alias("status"),
                                       F.col("requested_at").alias("payment_date")),
                             ["user_id"], [F.desc("payment_date"), F.desc("payment_id")], keep_payments)
    return decisions, new_users, payments

# ---------------------------------------------------------------- nightly returns


def process_returns_df(issues: DataFrame, users: DataFrame, books: DataFrame, reviews: DataFrame,
                       returns: DataFrame, reservations: DataFrame, as_of: date = DEFAULT_AS_OF,
                       held: DataFrame | None = None):
    """Nightly return run over ``returns`` (action_id, user_id, book_id) on ``as_of``.

    Prices and closes each returned loan, restores stock, awards return XP (50, or
    10 with a fine), lists the threshold badges reached that the member does not hold yet
    (``held``: user_id, rule_type, rule_value), and queues notices:
    one to the member per return and one to the head of the book's waitlist.
    Returns (per-return report, notices, new issues, new books).
    """
    actions = returns.withColumn("kind", F.lit("return"))
    decisions, new_issues, new_books, _ = apply_circulation_df(issues, books, users, actions, as_of)
    done = decisions.filter("applied")
    reached = award_rule_badges_df(users, new_issues, reviews, books, as_of)
    if held is not None:
        reached = reached.join(held, ["user_id", "rule_type", "rule_value"], "left_anti")
    fresh = (reached.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rule_type", "rule_value"))).alias("new_badges")))
    report = (done.select("action_id", "issue_id", "user_id", "book_id", "fine",
                          F.when(F.col("fine") == 0, RETURN_XP).otherwise(RETURN_FINED_XP).alias("xp"))
              .join(fresh, "user_id", "left"))
    told = next_in_line_df(reservations, issues, users).select("book_id", F.col("user_id").alias("next_user_id"))
    report = report.join(told, "book_id", "left").select("action_id", "issue_id", "user_id", "book_id", "fine", "xp", "new_badges", "next_user_id")
    titled = report.join(books.select("book_id", "title"), "book_id", "left")
    member_notice = titled.select("user_id", F.lit("return").alias("kind"), "issue_id",
                                  F.format_string("Returned '%s'; fine %d.", F.coalesce("title", F.lit("a book")), "fine").alias("message"))
    wait_notice = titled.filter(F.col("next_user_id").isNotNull()).select(
        F.col("next_user_id").alias("user_id"), F.lit("waitlist").alias("kind"), "issue_id",
        F.format_string("'%s' is back on the shelf.", F.coalesce("title", F.lit("A book"))).alias("message"))
    return report, member_notice.unionByName(wait_notice), new_issues, new_books
