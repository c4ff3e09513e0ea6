"""Hand-worked cases on rows built here (names and texts are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from lendwise.plans import catalog, circulation, engagement, maintenance, reports, social
from lendwise.sources.tables import SCHEMAS

UTC = timezone.utc
AS_OF = date(2025, 7, 1)
T0 = datetime(2024, 1, 1, tzinfo=UTC)


def frame(spark, table, rows):
    """Rows as dicts; missing columns are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def user(uid, tier=None, role="member", **kw):
    base = dict(user_id=uid, name=f"U{uid}", email=f"u{uid}@mail.example", role=role, tier=tier,
                is_public=False, allow_requests=True, show_activity=True, created_at=T0)
    base.update(kw)
    return base


def book(bid, category=None, total=3, available=1, **kw):
    base = dict(book_id=bid, title=f"Book {bid}", author="Someone", category=category, total_copies=total,
                available_copies=available)
    base.update(kw)
    return base


def loan(iid, uid, bid, issued, returned=None, fine=0, paid=False):
    return dict(issue_id=iid, user_id=uid, book_id=bid, issue_date=issued, return_date=returned, fine=fine,
                fine_paid=paid)


def test_fines_follow_tier_and_category(spark):
    users = frame(spark, "users", [user(1, "Silver"), user(2, " gold "), user(3, "Platinum"), user(4, None),
                                   user(5, "Silver")])
    books = frame(spark, "books", [book(10, "Science"), book(11, "FICTION"), book(12, "Reference"), book(13, None),
                                   book(14, "Poetry")])
    d = date(2025, 1, 1)
    issues = frame(spark, "issues", [
        loan(1, 1, 10, d, d + timedelta(days=7)), loan(2, 1, 10, d, d + timedelta(days=8)),
        loan(3, 2, 11, d, d + timedelta(days=25)), loan(4, 3, 12, d, d + timedelta(days=31)),
        loan(5, 4, 13, d, d + timedelta(days=10)), loan(6, 5, 14, d, d - timedelta(days=2)),
        loan(7, 99, 999, AS_OF - timedelta(days=9)),
    ])
    fines = {r.issue_id: r.fine for r in circulation.assess_fines_df(issues, users, books, AS_OF).collect()}
    assert fines == {1: 0, 2: 10, 3: 28, 4: 20, 5: 15, 6: 0, 7: 10}


def test_overdue_reminders_and_report(spark):
    users = frame(spark, "users", [user(1)])
    books = frame(spark, "books", [book(10)])
    issues = frame(spark, "issues", [loan(i, 1, 10, AS_OF - timedelta(days=n)) for i, n in
                                     [(1, 7), (2, 8), (3, 14), (4, 15)]])
    rem = {r.issue_id: r.amount_due for r in circulation.overdue_reminders_df(issues, users, books, AS_OF).collect()}
    assert rem == {2: 5, 3: 35, 4: 40}
    report = [r.issue_id for r in circulation.overdue_loans_df(issues, users, books, AS_OF).collect()]
    assert report == [4]


def test_screening_reports_limit_before_stock(spark):
    users = frame(spark, "users", [user(1, "Silver")])
    books = frame(spark, "books", [book(10, available=0), book(11), book(12), book(13)])
    issues = frame(spark, "issues", [loan(i, 1, 10 + i, AS_OF) for i in (1, 2, 3)])
    reqs = spark.createDataFrame([(1, 1, 10, AS_OF, "Pending")], SCHEMAS["book_requests"])
    row = circulation.screen_loans_df(reqs, users, books, issues).collect()[0]
    assert (row.eligible, row.reason) == (False, "limit")


def test_allocation_couples_slots_and_copies(spark):
    # A (user 1) and B (user 2) have one free slot each; X (10) and Y (11) one copy each
    users = frame(spark, "users", [user(1), user(2)])
    books = frame(spark, "books", [book(10, available=1), book(11, available=1), book(90), book(91), book(92),
                                   book(93)])
    issues = frame(spark, "issues", [loan(1, 1, 90, AS_OF), loan(2, 1, 91, AS_OF), loan(3, 2, 92, AS_OF),
                                     loan(4, 2, 93, AS_OF)])
    d = date(2025, 6, 1)
    reqs = spark.createDataFrame([(1, 2, 10, d, "Pending"), (2, 1, 10, d + timedelta(days=1), "pending"),
                                  (3, 1, 11, d + timedelta(days=2), " PENDING ")], SCHEMAS["book_requests"])
    got = {r.request_id: (r.granted, r.reason)
           for r in circulation.allocate_requests_df(reqs, users, books, issues).collect()}
    assert got == {1: (True, None), 2: (False, "unavailable"), 3: (True, None)}


def test_search_pages_and_literal_match(spark):
    rows = [book(i, title=f"Mar tale {i:02d}") for i in range(1, 26)] + [book(50, title="100% Dune"),
                                                                           book(51, title="Élan")]
    books = frame(spark, "books", rows)
    page = catalog.search_catalog_df(books, "mar", page=3, per_page=12).collect()
    assert len(page) == 1 and page[0].total == 25 and page[0].total_pages == 3
    none = catalog.search_catalog_df(books, "zzz").collect()
    assert none == []
    auto = catalog.title_autocomplete_df(books, ["ela", "%", "Du", "x"]).collect()
    found = {(r.keyword, r.book_id) for r in auto}
    assert ("ela", 51) in found and ("%", 50) not in found and ("Du", 50) in found


def test_ratings_round_half_even(spark):
    books = frame(spark, "books", [book(1), book(2)])
    reviews = spark.createDataFrame([(i, 1, i, r, None, T0) for i, r in enumerate([4, 4, 4, 5], 1)],
                                    SCHEMAS["reviews"])
    got = {r.book_id: (r.avg_rating, r.review_count) for r in catalog.book_ratings_df(books, reviews).collect()}
    assert got == {1: (Decimal("4.2"), 4), 2: (Decimal("0.0"), 0)}


def test_equal_titles_stay_apart(spark):
    books = frame(spark, "books", [book(1, title="Same"), book(2, title="Same")])
    issues = frame(spark, "issues", [loan(1, 1, 1, AS_OF), loan(2, 1, 2, AS_OF)])
    assert len(reports.most_issued_books_df(issues, books).collect()) == 2


def test_recent_borrowing_month_end_and_daily_spine(spark):
    issues = frame(spark, "issues", [loan(1, 1, 1, date(2024, 2, 28)), loan(2, 1, 1, date(2024, 2, 29))])
    rows = reports.recent_borrowing_df(issues, date(2024, 8, 31)).collect()
    assert [(r.label, r.loans) for r in rows] == [("Feb 2024", 1)]
    trend = reports.daily_trend_df(frame(spark, "issues", [loan(1, 1, 1, AS_OF - timedelta(days=30))]), AS_OF).collect()
    assert len(trend) == 30 and all(r.loans == 0 for r in trend)


def test_levels_from_xp(spark):
    df = spark.createDataFrame([(x,) for x in [0, 99, 100, 299, 300, 1000, 4500, 19000]], "xp long")
    levels = [r.level for r in df.select(engagement.level_of(F.col("xp")).alias("level")).collect()]
    assert levels == [1, 1, 2, 2, 3, 5, 10, 20]


def test_streak_counts_active_months(spark):
    users = frame(spark, "users", [user(1)])
    issues = frame(spark, "issues", [loan(1, 1, 1, date(2025, 1, 1), date(2025, 1, 5)),
                                     loan(2, 1, 1, date(2025, 3, 1), date(2025, 3, 5))])
    row = engagement.monthly_reading_df(users, issues, 2025).collect()[0]
    assert row.streak == 2 and row.returns_by_month[0] == 1 and row.returns_by_month[2] == 1


def test_member_search_ids(spark):
    users = frame(spark, "users", [user(i) for i in range(1, 20)])
    assert [r.user_id for r in social.search_users_df(users, "#1000000005").collect()] == [5]
    assert social.search_users_df(users, "5").collect() == []
    assert [r.user_id for r in social.search_users_df(users, "12").collect()] == [12]


def _send(eid, ms, channel=5, uid=1, content="hello", **kw):
    base = dict(event_id=eid, ts=T0 + timedelta(milliseconds=ms), received_at=T0 + timedelta(milliseconds=ms),
                kind="send", user_id=uid, channel_id=channel, message_id=None, content=content, is_anon=False,
                attachment=None, reply_to_id=None)
    base.update(kw)
    return base


def test_stock_adjustment(spark):
    books = frame(spark, "books", [book(1, total=5, available=2)])
    changes = spark.createDataFrame([(1, 1, 3), (2, 1, 2), (3, 9, 4)], "change_id long, book_id long, new_total int")
    snap, rejects = maintenance.adjust_stock_df(books, changes.filter("change_id = 1").unionByName(
        changes.filter("change_id = 3")))
    assert snap.collect()[0].available_copies == 0
    assert {r.change_id: r.reason for r in rejects.collect()} == {3: "unknown_book"}
    _, rejects = maintenance.adjust_stock_df(books, changes.filter("change_id = 2"))
    assert [r.reason for r in rejects.collect()] == ["negative"]


def test_reading_order_with_tiny_slices_matches_sql(spark, sf001, odd, monkeypatch):
    from oracle_support import assert_matches_sql
    monkeypatch.setattr(catalog, "ORDER_SLICE", 2)
    monkeypatch.setattr(catalog, "BOOK_SLICE", 3)
    for base in (sf001, odd):
        assert_matches_sql(catalog.reading_order(spark, base), base, catalog.READING_ORDER_SQL)


def test_guild_hierarchy_orders_groups_and_channels_like_a_sort(spark):
    import random
    rng = random.Random(4)
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    # made-up channels for the test: a large guild spanning many position ranges, a small
    # one, uncategorised channels, tied positions and a channel without a guild
    rows = []
    for cid in range(1, 3001):
        guild = 1 if cid % 7 else 2
        category = rng.choice([None, 10, 11, 12, 13]) if guild == 1 else rng.choice([None, 20])
        rows.append((cid, guild, category, f"c{cid}", "text", rng.randint(0, 5000), False, 1, t0))
    rows.append((9999, None, None, "dm", "dm", 0, True, 1, t0))
    got = {r.channel_id: (r.group_rank, r.channel_rank)
           for r in social.guild_hierarchy_df(spark.createDataFrame(rows, SCHEMAS["channels"])).collect()}
    expected = {}
    for guild in (1, 2):
        mine = [r for r in rows if r[1] == guild]
        groups = {}
        for r in mine:
            groups.setdefault(r[2], []).append(r)
        order = sorted(groups, key=lambda c: (c is not None, min(r[5] for r in groups[c]), c if c is not None else -1))
        for g_rank, c in enumerate(order, 1):
            for c_rank, r in enumerate(sorted(groups[c], key=lambda r: (r[5], r[0])), 1):
                expected[r[0]] = (g_rank, c_rank)
    assert got == expected
