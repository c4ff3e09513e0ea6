"""Waitlist, partner ranking, timeline and late-return jobs on small invented rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lendwise.operators.overlap import top_partners
from lendwise.plans import lending, risk, waitlist
from lendwise.sources.tables import SCHEMAS, Tables


@pytest.mark.parametrize(("small", "part"), [(100, 1000), (6, 4), (1, 2)])
def test_best_partners_match_a_full_count(spark, small, part):
    draw = random.Random(small)
    groups = {g: {draw.randrange(40) for _ in range(draw.choice((2, 3, 4, 30)))} for g in range(60)} | {60: set(range(40))}
    rows = [(g, i) for g, items in groups.items() for i in items for _ in range(draw.choice((1, 2)))]
    size = Counter(i for items in groups.values() for i in items)
    want = []
    for a in range(40):
        scored = []
        for b in range(40):
            shared = sum(a in items and b in items for items in groups.values())
            if a != b and shared >= 2 and (a + b) % 7:
                scored.append((-shared / (size[a] + size[b] - shared), b, shared))
        want += [(a, rank + 1, b, shared, -s) for rank, (s, b, shared) in enumerate(sorted(scored)[:3])]
    found = top_partners(spark.createDataFrame(rows, "g long, i long"), "g", "i", lambda shared, own, other: shared / (own + other - shared), 3, 2,
                         lambda pairs: pairs.filter((F.col("item") + F.col("other")) % 7 != 0), small, part)
    assert sorted(map(tuple, found.collect())) == want


def library(spark, issues, reservations, users=range(5), books=range(3)):
    made = datetime(2020, 1, 1)
    return (spark.createDataFrame([(i, u, b, d, r, 0, False) for i, (u, b, d, r) in enumerate(issues)], SCHEMAS["issues"]),
            spark.createDataFrame([(i, u, b, at, status) for i, (u, b, at, status) in enumerate(reservations)], SCHEMAS["reservations"]),
            spark.createDataFrame([(u, f"u{u}", "", "member", None, True, True, True, None, made) for u in users], SCHEMAS["users"]),
            spark.createDataFrame([(b, f"b{b}", None, None, None, 1, 0, None, None, None, None, made) for b in books], SCHEMAS["books"]))


def test_a_wait_ends_with_the_members_next_loan(spark):
    day = date(2024, 3, 1)
    later = [day + timedelta(days=n) for n in range(30)]
    issues = [(0, 0, day, later[5]), (1, 0, later[6], later[10]), (2, 0, later[12], later[20]), (9, 1, day, later[2]), (3, 2, day, later[3])]
    reservations = [(2, 0, datetime(2024, 3, 3), " Active"), (1, 0, datetime(2024, 3, 2), "fulfilled"), (3, 0, datetime(2024, 3, 1), "CANCELLED"),
                    (4, 0, datetime(2024, 3, 15), "active"), (8, 1, datetime(2024, 3, 1), "active"), (0, 1, datetime(2024, 3, 2), "active"), (4, 2, datetime(2024, 3, 9), "active")]
    loans, held, users, books = library(spark, issues, reservations)
    told = {r["issue_id"]: r["user_id"] for r in waitlist.waitlist_notices_df(loans, held, users, books).collect()}
    assert told == {0: 1, 1: 2, 2: 4}         # the first in line of loan 3 is unknown, and nobody waited yet at loan 4's return
    first = {r["book_id"]: (r["user_id"], r["waiting"]) for r in lending.next_in_line_df(held, loans, users).collect()}
    assert first == {0: (4, 1), 1: (8, 2), 2: (4, 1)}


def test_one_popular_book_meets_every_reservation(spark):
    draw, day = random.Random(4), date(2024, 1, 1)
    issues = [(draw.randrange(60), 0, d := day + timedelta(days=draw.randrange(90)), d + timedelta(days=draw.randrange(20))) for _ in range(500)]
    reservations = [(draw.randrange(60), 0, datetime(2024, 1, 1) + timedelta(hours=draw.randrange(2200)), draw.choice(("active", "fulfilled"))) for _ in range(400)]
    loans, held, users, books = library(spark, issues, reservations, range(60))
    want = {}
    for i, (_, _, _, back) in enumerate(issues):
        line = []
        for n, (u, _, at, status) in enumerate(reservations):
            ends = min((d for v, _, d, _ in issues if v == u and d >= at.date()), default=date.max if status == "active" else date.min)
            if at.date() <= back <= ends:
                line.append((at, n))
        if line:
            want[i] = min(line)[1]
    assert {r["issue_id"]: r["reservation_id"] for r in waitlist.waitlist_notices_df(loans, held, users, books).collect()} == want


def test_outbox_takes_each_return_once(spark, sf001, tmp_path):
    notices, path = waitlist.waitlist_notices(spark, sf001), str(tmp_path / "outbox")
    early = notices.filter("issue_id % 2 = 0")
    assert waitlist.write_waitlist_outbox(early, path).count() == early.count() > 0
    assert waitlist.write_waitlist_outbox(notices, path).count() == notices.count() - early.count()
    assert waitlist.write_waitlist_outbox(notices, path).count() == 0
    stored = spark.read.parquet(path)
    assert stored.select(notices.columns).exceptAll(notices).isEmpty() and stored.count() == notices.count()


def test_waitlist_admits_each_member_once(spark):
    _, held, _, books = library(spark, [], [(1, 0, datetime(2024, 1, 1), "Cancelled")])
    books = books.withColumn("available_copies", F.when(F.col("book_id") == 1, 1).otherwise(0))
    attempts = [(1, 1, 0), (2, 2, 0), (3, 2, 0), (4, 2, 1), (5, 2, 7)]
    asked = spark.createDataFrame([(a, u, b, datetime(2024, 2, a)) for a, u, b in attempts], "attempt_id long, user_id long, book_id long, requested_at timestamp")
    decisions, stored = lending.join_waitlist_df(books, asked, held)
    assert {r["attempt_id"]: r["reason"] for r in decisions.collect()} == {1: "already_listed", 2: None, 3: "already_listed", 4: "in_stock", 5: "unknown_book"}
    assert sorted((r["reservation_id"], r["user_id"], r["status"]) for r in stored.collect()) == [(0, 1, "Cancelled"), (1, 2, "active")]


def test_returns_tell_the_next_in_line(spark, sf001):
    t = Tables(spark, sf001)
    returned = t.issues.filter("return_date is null").dropDuplicates(["user_id", "book_id"]).select(F.col("issue_id").alias("action_id"), "user_id", "book_id")
    report, notices, _, _ = lending.process_returns_df(t.issues, t.users, t.books, t.reviews, returned, t.reservations)
    first = {r["book_id"]: r["user_id"] for r in lending.next_in_line(spark, sf001).collect()}
    rows = report.collect()
    assert len(rows) == returned.count() and all(r["next_user_id"] == first.get(r["book_id"]) for r in rows)
    assert notices.filter("kind = 'waitlist'").count() == sum(r["next_user_id"] is not None for r in rows) > 0


def test_risk_beats_a_constant_and_knows_no_future(spark, sf01, tmp_path):
    t, path = Tables(spark, sf01), str(tmp_path / "model")
    rows = {r["issue_id"]: r for r in risk.late_return_risk_df(t.issues, t.users, t.books, path).collect()}
    known = [r for r in rows.values() if r["late"] is not None]
    share = sum(r["late"] for r in known) / len(known)
    assert sum((r["risk"] - r["late"]) ** 2 for r in known) < 0.9 * sum((share - r["late"]) ** 2 for r in known)
    # Without anything that happened since the split, the saved model gives its first day's loans the same risk.
    cut = risk.DEFAULT_SPLIT
    past = t.issues.filter(F.col("issue_date") <= F.lit(cut)).withColumn("return_date", F.when(F.col("return_date") < F.lit(cut), F.col("return_date")))
    again = risk.score_late_risk(risk.loan_features(risk.with_due_date(past, t.users), t.books).filter(F.col("issue_date") == F.lit(cut)), path).collect()
    assert again and all(abs(r["risk"] - rows[r["issue_id"]]["risk"]) < 1e-9 for r in again)
