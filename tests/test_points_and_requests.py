"""Levels over time, badge dates, notices and repeated friend requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from lendwise.plans import engagement, social
from lendwise.plans.waitlist import waitlist_notices
from lendwise.sources.tables import SCHEMAS, Tables
from lendwise.streaming import feeds


def test_levels_reached_end_at_the_present_level(spark, sf001):
    notices = feeds.notice_outbox(spark, sf001)
    reached = {r["user_id"]: r["level"] for r in notices.filter("kind = 'level_up'").groupBy("user_id").agg(F.max("ref_id").alias("level")).collect()}
    levels = {r["user_id"]: r["level"] for r in engagement.member_levels(spark, sf001).collect()}
    assert {u: reached.get(u, 1) for u in levels} == levels and max(levels.values()) > 1
    told = {(r["ref_id"], r["user_id"]) for r in notices.filter("kind = 'waitlist'").collect()}
    assert told == {(r["issue_id"], r["user_id"]) for r in waitlist_notices(spark, sf001).collect()} != set()


def test_every_badge_but_socialite_has_its_date(spark, sf001):
    matrix = engagement.badge_matrix(spark, sf001)
    assert matrix.count() == 27 * Tables(spark, sf001).users.count()
    assert matrix.filter("is_unlocked and earned_at is null and badge <> 'Socialite'").isEmpty()
    assert matrix.filter("not is_unlocked and earned_at is not null").isEmpty()
    won = {(r["user_id"], r["rule_type"], r["rule_value"]) for r in matrix.filter("is_unlocked and rule_type <> 'special'").collect()}
    assert won == {(r["user_id"], r["rule_type"], r["rule_value"]) for r in engagement.award_rule_badges(spark, sf001).collect()}
    assert not matrix.filter("badge = 'Library Legend' and is_unlocked").isEmpty()


def test_second_request_of_a_batch_is_pending(spark):
    day = datetime(2024, 1, 1)
    users = spark.createDataFrame([(u, f"u{u}", "", "member", None, True, True, True, None, day) for u in (1, 2, 3)], SCHEMAS["users"])
    stored = spark.createDataFrame([(1, 1, 3, "rejected", day)], SCHEMAS["friend_requests"])
    asked = [(1, 1, "2", 2), (2, 1, "2", 3), (3, 2, "1", 4), (4, 1, "3", 1), (5, 3, "1", 5), (6, 3, "1", 6)]
    attempts = spark.createDataFrame([(a, s, t, datetime(2024, 1, d)) for a, s, t, d in asked], "attempt_id long, sender_id long, target string, attempted_at timestamp")
    found = {r["attempt_id"]: r["decision"] for r in social.screen_friend_requests_df(attempts, stored, users).collect()}
    # Attempt 4 is the stored request itself, which was rejected, so the pair may try once more.
    assert found == {1: "recorded", 2: "already_pending", 3: "already_pending", 4: "recorded", 5: "recorded", 6: "already_pending"}
