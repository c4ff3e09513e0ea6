"""Hand-worked cases of input that jobs must survive and of decisions that depend on order."""

from __future__ import annotations

from datetime import date

import pytest

from lendwise.functions.text import fold
from lendwise.plans import catalog, circulation, imports, lending, maintenance, reports, social


def test_long_quoted_fields_and_huge_counts_are_imported_or_rejected(spark):
    long = "x" * 50_000
    lines = ["Title,Author,Category,Copies", f'"{long}",A,B,1', '"' + '""' * 20_000 + '",A,B,2', "T,A,B,3000000000", "T,A,B,99999999999999999999999"]
    uploads = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    authors = spark.createDataFrame([(1, "A")], "author_id long, name string")
    rows = {r["line_no"]: r for r in imports.import_catalog_df(uploads, authors).collect()}
    assert rows[2]["title"] == long and rows[3]["title"] == '"' * 20_000
    assert [rows[i]["reason"] for i in (4, 5)] == ["bad_copies"] * 2
    assert imports.import_catalog_lenient_df(uploads).count() > 0


def test_search_takes_any_run_of_digits_and_keeps_letters_without_marks(spark):
    users = spark.createDataFrame([(1, "Łódź Ñandú", "member")], "user_id long, name string, role string")
    assert social.search_users_df(users, "9" * 25).count() == 0
    assert users.select(fold("name")).first()[0] == "łodz nandu"


def test_a_keyword_given_twice_lists_a_book_once(spark):
    books = spark.createDataFrame([(1, "Kaleidoscope", "A")], "book_id long, title string, author string")
    assert catalog.title_autocomplete_df(books, ["ka", "ka"]).count() == 1


def test_recent_months_end_with_the_given_date(spark):
    issues = spark.createDataFrame([(i, date(2024, i, 5)) for i in range(1, 13)], "issue_id long, issue_date date")
    months = [r["month_start"].month for r in reports.recent_borrowing_df(issues, date(2024, 6, 30), 2).orderBy("rank").collect()]
    assert months == [5, 6]


def test_a_rejected_change_leaves_the_accepted_one_before_it(spark):
    books = spark.createDataFrame([(1, 4, 1)], "book_id long, total_copies int, available_copies int")
    changes = spark.createDataFrame([(1, 1, 5), (2, 1, 6), (3, 1, 2), (4, 9, 1)], "change_id long, book_id long, new_total int")
    snapshot, rejects = maintenance.adjust_stock_df(books, changes)
    assert tuple(snapshot.first()) == (1, 6, 3)
    assert {r["change_id"]: r["reason"] for r in rejects.collect()} == {1: "superseded", 3: "negative", 4: "unknown_book"}


def test_members_of_equally_named_rooms_stay_apart(spark):
    rooms = spark.createDataFrame([(i, "DM", "private", 1, None) for i in (1, 2)], "room_id long, room_name string, room_type string, created_by long, created_at timestamp")
    members = spark.createDataFrame([(1, 10, "member"), (2, 20, "member")], "room_id long, user_id long, role string")
    messages = spark.createDataFrame([], "room_id long, content string")
    channels = spark.createDataFrame([(5,)], "channel_id long")
    _, participants, _ = maintenance.migrate_rooms_df(rooms, members, messages, channels)
    assert sorted((r["channel_id"], r["user_id"]) for r in participants.collect()) == [(6, 10), (7, 20)]


def test_writers_add_nothing_when_run_again(spark, tmp_path):
    reminders = spark.createDataFrame([(1, 2, "a@b.c", "T", 3, 15)], "issue_id long, user_id long, email string, title string, days_overdue int, amount_due long")
    digest = spark.createDataFrame([(1, "a@b.c")], "user_id long, email string")
    audit = spark.createDataFrame([("users", 1, "bad_email")], "table_name string, row_key long, rule string")
    for name, write, rows in (("r", circulation.write_reminder_outbox, reminders), ("d", reports.write_digest_outbox, digest), ("a", maintenance.write_audit, audit)):
        for _ in range(2):
            write(rows, str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).count() == 1
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "x.parquet").write_text("not a table")
    with pytest.raises(Exception, match=r"(?i)parquet|footer"):
        circulation.write_reminder_outbox(reminders, str(tmp_path / "broken"))
    for n in (1, 2):
        reports.write_small_csv(spark.range(n), str(tmp_path), "report.csv")
    assert (tmp_path / "report.csv").read_text().split() == ["id", "0", "1"]


def test_a_return_awards_reached_badges_not_yet_held(spark, sf001):
    from lendwise.sources.tables import Tables

    t = Tables(spark, sf001)
    loan = t.issues.where("return_date is null").join(t.users, "user_id", "left_semi").join(t.books, "book_id", "left_semi").orderBy("issue_id").first()
    returns = spark.createDataFrame([(1, loan["user_id"], loan["book_id"])], "action_id long, user_id long, book_id long")
    fresh = lending.process_returns_df(t.issues, t.users, t.books, t.reviews, returns, t.reservations)[0].first()["new_badges"]
    held = spark.createDataFrame([(loan["user_id"], *b) for b in fresh], "user_id long, rule_type string, rule_value int")
    assert fresh and not lending.process_returns_df(t.issues, t.users, t.books, t.reviews, returns, t.reservations, held=held)[0].first()["new_badges"]


def test_every_return_closes_its_own_loan_and_stock_never_falls_below_zero(spark):
    from lendwise.sources.tables import SCHEMAS

    day = date(2025, 6, 1)
    issues = spark.createDataFrame([(1, 7, 1, day, None, 0, False), (2, 7, 1, day, None, 0, False)], SCHEMAS["issues"])
    books = spark.createDataFrame([(1, "Fiction", 0), (2, "Fiction", 1)], "book_id long, category string, available_copies int")
    users = spark.createDataFrame([(7, "Gold"), (8, None)], "user_id long, tier string")
    steps = [("issue", 8, 1), ("return", 7, 1), ("issue", 8, 1), ("return", 7, 1), ("return", 7, 1), ("return", 8, 2), ("issue", 8, 2), ("issue", 7, 2)]
    actions = spark.createDataFrame([(i, *s) for i, s in enumerate(steps)], "action_id long, kind string, user_id long, book_id long")
    decisions, loans, stock, _ = lending.apply_circulation_df(issues, books, users, actions)
    found = {r["action_id"]: (r["issue_id"], r["reason"]) for r in decisions.collect()}
    assert found == {0: (None, "no_copies"), 1: (1, None), 2: (3, None), 3: (2, None), 4: (None, "repeated_return"),
                     5: (None, "no_open_loan"), 6: (4, None), 7: (None, "no_copies")}
    assert {r["issue_id"] for r in loans.where("return_date is null").collect()} == {3, 4}
    assert {r["book_id"]: r["available_copies"] for r in stock.collect()} == {1: 1, 2: 0}


def test_members_see_the_channels_of_their_guilds(spark):
    from lendwise.sources.tables import SCHEMAS

    def channel(channel_id, guild_id, private, created_by):
        return (channel_id, guild_id, None, f"c{channel_id}", "text", 0, private, created_by, None)

    channels = spark.createDataFrame([channel(2, 5, False, 1), channel(3, 5, True, 1), channel(4, 5, True, 1), channel(6, 9, False, 3),
                                      channel(7, None, False, 3)], SCHEMAS["channels"])
    parts = spark.createDataFrame([(3, 2, "member"), (3, 2, "member")], SCHEMAS["dm_participants"])
    users = spark.createDataFrame([(i, f"u{i}", "member") for i in (1, 2, 3)], "user_id long, name string, role string")
    rows = social.conversation_directory_df(channels, parts, users).collect()
    assert sorted((r["user_id"] or 0, r["section"], r["channel_id"]) for r in rows) == [
        (0, "public", 7), (1, "group", 2), (1, "group", 3), (1, "group", 4), (2, "group", 2), (2, "group", 3), (3, "group", 6)]
    roster = {(r["channel_id"], r["user_id"]) for r in social.channel_roster_df(channels, parts, users).collect()}
    assert {(2, 1), (2, 2), (3, 2), (6, 3)} == roster
