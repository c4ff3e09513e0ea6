"""Jobs that store results: what lies on disk after a run and after a second one."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from lendwise.plans import reports, retention, usage
from lendwise.sources.snapshots import publish, published
from lendwise.sources.tables import Tables


def test_catalog_is_one_csv_file(spark, sf001, tmp_path):
    books = Tables(spark, sf001).books.withColumn("title", F.when(F.col("book_id") % 7 == 0, F.concat(F.lit('a "b", c\n'), "title")).otherwise(F.col("title")))
    for _ in range(2):
        path = reports.write_catalog_csv(books.repartition(5), str(tmp_path))
    assert [n for n in os.listdir(tmp_path) if not n.startswith(".")] == ["catalog.csv"]
    with open(path, newline="") as file:
        rows = list(csv.reader(file))
    want = [[r["title"], r["author"] or "", r["category"] or "", str(r["total_copies"])] for r in books.collect()]
    assert rows[0] == ["Title", "Author", "Category", "Total Copies"] and sorted(rows[1:]) == sorted(want)


def test_a_version_shows_only_once_committed(spark, tmp_path):
    folder = str(tmp_path / "tables")
    publish({"a": spark.range(3), "b": spark.range(4)}, folder)
    spark.range(9).write.parquet(f"{folder}/versions/unfinished/a.parquet")        # a run that stopped half-way
    assert (published(spark, folder, "a").count(), published(spark, folder, "b").count()) == (3, 4)
    publish({"a": spark.range(5)}, folder)
    assert published(spark, folder, "a").count() == 5


def test_messages_are_in_one_place_after_a_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "messages")
    for _ in range(2):
        counts = retention.archive_messages(spark, sf001, out=out).collect()
        old, new = published(spark, out, "archive"), published(spark, out, "live")
        ids = old.select("message_id").union(new.select("message_id"))
        assert ids.count() == ids.distinct().count() == sum(r["messages"] for r in counts)
        assert old.count() == sum(r["messages"] for r in counts if r["archived"]) > 0
    assert old.filter("sent_at >= '2024-07-01'").isEmpty() and new.filter("sent_at < '2024-07-01'").isEmpty()
    assert {r["month"] for r in old.select("month").distinct().collect()} == {r["month"] for r in counts if r["archived"]}


def test_merging_authors_again_changes_nothing(spark, odd, tmp_path):
    out, t = str(tmp_path / "authors"), Tables(spark, odd)
    first = retention.merge_duplicate_authors(spark, odd, out)
    authors, books = published(spark, out, "authors"), published(spark, out, "books")
    assert first.filter("merged").count() > 0 and authors.count() == first.filter("not merged").count()
    assert books.count() == t.books.count() and published(spark, out, "provider_records").count() == t.provider_records.count()
    again = retention.merge_duplicate_authors_df(authors, books)
    assert again.filter("merged").isEmpty()
    assert again.exceptAll(first.filter("not merged").select(again.columns)).isEmpty()


def test_purged_tables_hold_the_kept_rows(spark, sf001, tmp_path):
    out, t = str(tmp_path / "purged"), Tables(spark, sf001)
    for r in retention.purge_snapshots(spark, sf001, out).collect():
        kept = published(spark, f"{out}/{r['mode']}", r["table_name"])
        source = getattr(t, r["table_name"])
        assert kept.count() == r["kept"] and source.count() == r["kept"] + r["removed"]
        assert kept.columns == source.columns and kept.exceptAll(source).isEmpty()
    nobody = {n: getattr(t, n) for n in retention.PURGES["members"]} | {"users": t.users.filter("role <> 'admin'")}
    assert all(df.count() == nobody[n].count() for n, df in retention.purged("members", nobody).items())


def test_recounted_books_need_no_second_recount(spark, sf001, tmp_path):
    out, tables = str(tmp_path / "books"), Tables(spark, sf001)
    found = {r["book_id"]: r for r in usage.recount_stock(spark, sf001, out).collect()}
    after = {r["book_id"]: r for r in published(spark, out, "books").collect()}
    for before in tables.books.collect():
        right = found[before["book_id"]]["right_copies"] if before["book_id"] in found else before["available_copies"]
        assert after[before["book_id"]].asDict() == before.asDict() | {"available_copies": right}
    assert all(r["overlent"] for r in usage.recount_stock_df(tables.issues, published(spark, out, "books")).collect())
