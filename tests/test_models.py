"""Jobs without a SQL statement of their result, checked against brute-force models:
nearest neighbours, queue allocation, the lenient import and the token bucket."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from lendwise.plans import circulation, imports
from lendwise.sources.tables import SCHEMAS


def brute_knn(ids, vecs, k=3):
    out = {}
    for i, (a, va) in enumerate(zip(ids, vecs)):
        cands = [(float(((np.array(va) - np.array(vb)) ** 2).sum()), b) for b, vb in zip(ids, vecs)
                 if b != a and len(vb) == len(va)]
        out[a] = [b for _, b in sorted(cands)[:k]]
    return out


def sequential_allocation(users, books, loans, requests):
    """The queue processed one request at a time."""
    avail = {b["book_id"]: b["available_copies"] for b in books}
    tiers = {u["user_id"]: u for u in users}
    open_n, pairs = {}, set()
    for lo in loans:
        if lo["return_date"] is None:
            open_n[lo["user_id"]] = open_n.get(lo["user_id"], 0) + 1
            pairs.add((lo["user_id"], lo["book_id"]))
    out = {}
    for r in sorted(requests, key=lambda r: (r["request_date"], r["request_id"])):
        if r["status"].strip().lower() != "pending":
            continue
        u = tiers.get(r["user_id"])
        limit = {"gold": 6, "platinum": 10}.get((u["tier"] or "").strip().lower(), 3) if u else 0
        if u is None:
            out[r["request_id"]] = (False, "unknown_user")
        elif u["role"] == "admin":
            out[r["request_id"]] = (False, "admin")
        elif open_n.get(r["user_id"], 0) >= limit:
            out[r["request_id"]] = (False, "limit")
        elif avail.get(r["book_id"], 0) <= 0:
            out[r["request_id"]] = (False, "unavailable")
        elif (r["user_id"], r["book_id"]) in pairs:
            out[r["request_id"]] = (False, "already_open")
        else:
            out[r["request_id"]] = (True, None)
            open_n[r["user_id"]] = open_n.get(r["user_id"], 0) + 1
            avail[r["book_id"]] -= 1
            pairs.add((r["user_id"], r["book_id"]))
    return out


def test_allocation_matches_sequential_queue_on_random_cases(spark):
    rng = random.Random(11)
    for case in range(4):
        users = [dict(user_id=u, name=f"U{u}", email=f"u{u}@x.example", role="admin" if u == 1 else "member",
                      tier=rng.choice(["Silver", "gold", None, "Platinum "]), is_public=True, allow_requests=True,
                      show_activity=True, bio=None, created_at=None) for u in range(1, 8)]
        books = [dict(book_id=b, title=f"B{b}", total_copies=3, available_copies=rng.randint(0, 3))
                 for b in range(1, 6)]
        loans = [dict(issue_id=i, user_id=rng.randint(1, 8), book_id=rng.randint(1, 6), issue_date=date(2025, 1, 1),
                      return_date=None if rng.random() < 0.6 else date(2025, 2, 1), fine=0, fine_paid=False)
                 for i in range(1, 15)]
        d0 = date(2025, 3, 1)
        requests = [dict(request_id=r, user_id=rng.randint(1, 8), book_id=rng.randint(1, 6),
                         request_date=d0 + timedelta(days=rng.randint(0, 5)),
                         status=rng.choice(["Pending", "pending", "Approved"])) for r in range(1, 40)]

        def df(table, rows):
            return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table].fields) for r in rows],
                                         SCHEMAS[table])
        got = {r.request_id: (r.granted, r.reason) for r in circulation.allocate_requests_df(
            df("book_requests", requests), df("users", users), df("books", books), df("issues", loans)).collect()}
        assert got == sequential_allocation(users, books, loans, requests), case


def lenient_model(lines: pd.DataFrame) -> dict:
    out = {}
    for name, part in lines.drop_duplicates(["file_name", "line_no"]).groupby("file_name"):
        part = part.sort_values("line_no")
        header = next(csv.reader(io.StringIO(part.iloc[0]["line"])))
        for row in part.iloc[1:].itertuples():
            cells = next(csv.reader(io.StringIO(row.line)), [""])
            rec = {h: (cells[i] if i < len(cells) else None) for i, h in reversed(list(enumerate(header)))}

            def get(*names):
                for n in names:
                    v = rec.get(n)
                    if v:
                        return v
                return None
            title, author = get("Title", "title"), get("Author", "author")
            category = get("Category", "category")
            text = get("Total Copies", "copies") or "1"
            if not title or not author:
                status, copies = "skipped", None
            else:
                try:
                    copies, status = int(text), "imported"
                except ValueError:
                    copies, status = None, "error"
            out[(name, row.line_no)] = (status, title, author, category, copies)
    return out


def test_lenient_import_matches_python_csv(spark, sf01):
    got = {(r.file_name, r.line_no): (r.status, r.title, r.author, r.category, r.copies)
           for r in imports.import_catalog_lenient(spark, sf01).collect()}
    lines = pq.read_table(os.path.join(sf01, "catalog_uploads.parquet")).to_pandas()
    assert got == lenient_model(lines)


def reference_bucket(times):
    tokens, last, out = 5, None, []
    for t in times:
        if last is None:
            last = t
        elapsed = t - last
        if elapsed > 0 and elapsed // 400 > 0:
            tokens = min(5, tokens + elapsed // 400)
            last = t
        out.append(tokens >= 1)
        if tokens >= 1:
            tokens -= 1
    return out


def test_friend_request_screening_matches_history_scan(spark, sf01):
    from lendwise.plans import social
    got = {r.attempt_id: r.decision for r in social.screen_friend_requests(spark, sf01).collect()}
    fr = pq.read_table(os.path.join(sf01, "friend_requests.parquet")).to_pandas()
    users = pq.read_table(os.path.join(sf01, "users.parquet")).to_pandas().set_index("user_id")
    lo = fr[["sender_id", "receiver_id"]].min(axis=1)
    hi = fr[["sender_id", "receiver_id"]].max(axis=1)
    expected = {}
    for i, r in enumerate(fr.itertuples()):
        earlier = fr[(lo == lo.iloc[i]) & (hi == hi.iloc[i]) & (fr.created_at < r.created_at)]
        status = earlier.status.str.strip().str.lower()
        if r.receiver_id not in users.index:
            expected[r.id] = "unknown"
        elif not users.loc[r.receiver_id].allow_requests:
            expected[r.id] = "not_accepting"
        elif r.sender_id == r.receiver_id:
            expected[r.id] = "self"
        elif (status == "accepted").any():
            expected[r.id] = "already_friends"
        elif (status == "pending").any():
            expected[r.id] = "already_pending"
        else:
            expected[r.id] = "recorded"
    assert got == expected


def test_csv_files_round_trip(spark, tmp_path):
    from lendwise.plans.imports import import_catalog_lenient_df
    from lendwise.sources.csv_lines import read_csv_lines
    # made-up catalog rows for the test
    rows = [["Title", "Author", "Category", "Total Copies"], ["A, first", "Writer One", "", "2"],
            ["", "Writer Two", "Poetry", "1"], ['Say "hi"', "Writer Three", "Drama", " 7 "]]
    path = tmp_path / "upload.csv"
    with open(path, "w", newline="") as fh:
        csv.writer(fh).writerows(rows)
    lines = read_csv_lines(spark, [str(path)])
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4]
    got = {r.line_no: (r.status, r.title, r.category, r.copies) for r in import_catalog_lenient_df(lines).collect()}
    assert got == {2: ("imported", "A, first", None, 2), 3: ("skipped", None, "Poetry", None),
                   4: ("imported", 'Say "hi"', "Drama", 7)}


def test_csv_lines_numbered_across_file_blocks(spark, tmp_path):
    from lendwise.sources.csv_lines import read_csv_lines
    big = [f"row {i},{'x' * (i % 37)}" for i in range(1, 2001)]
    small = ["header", "", "only line"]
    (tmp_path / "big.csv").write_text("\n".join(big) + "\n")
    (tmp_path / "small.csv").write_text("\n".join(small) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_csv_lines(spark, [str(tmp_path / "big.csv"), str(tmp_path / "small.csv")])
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("big.csv", i): text for i, text in enumerate(big, 1)}
    expected.update({("small.csv", i): text for i, text in enumerate(small, 1)})
    assert got == expected


def test_terms_in_texts_index_equals_broadcast_and_a_scan(spark):
    from lendwise.operators.matching import terms_in_texts
    # made-up texts and terms for the test: accents, an astral character, repeated and
    # overlapping terms, a term longer than any text, an empty term and NULLs
    texts = [(1, "science fiction and more"), (2, "la poésie 🙂 du fantasy"), (3, ""), (4, None),
             (5, "aaaa"), (6, "x"), (7, "fantasyfantasy sci")]
    terms = ["fantasy", "sci", "science fiction", "poésie", "🙂 du", "aa", "x", "", None, "fantasy",
             "a much longer term than any text here", "ion a"]
    t = spark.createDataFrame(texts, "id long, text string")
    w = spark.createDataFrame([(x,) for x in terms], "term string")
    indexed = {(r.id, r.term) for r in terms_in_texts(t, ["id"], "text", w, "term", broadcast_limit=0).collect()}
    broadcast = {(r.id, r.term) for r in terms_in_texts(t, ["id"], "text", w, "term").collect()}
    expected = {(i, x) for i, text in texts if text is not None for x in set(terms) if x is not None and x in text}
    assert indexed == broadcast == expected


def test_terms_in_texts_on_random_strings(spark):
    from lendwise.operators.matching import terms_in_texts
    rng = random.Random(9)
    # made-up strings over a tiny alphabet so that terms occur often and overlap
    texts = [(i, "".join(rng.choice("ab é") for _ in range(rng.randint(0, 30)))) for i in range(60)]
    terms = sorted({"".join(rng.choice("ab é") for _ in range(rng.randint(1, 6))) for _ in range(40)})
    t = spark.createDataFrame(texts, "id long, text string")
    w = spark.createDataFrame([(x,) for x in terms], "term string")
    got = {(r.id, r.term) for r in terms_in_texts(t, ["id"], "text", w, "term", broadcast_limit=0).collect()}
    assert got == {(i, x) for i, text in texts for x in terms if x in text}


def test_rank_within_matches_a_sort_per_key(spark):
    from pyspark.sql import functions as F

    from lendwise.operators.ranking import rank_within
    rng = random.Random(13)
    # made-up rows for the test: one key holding most rows, a NULL key, NULL order values
    rows = []
    for i in range(1500):
        k = 0 if i % 3 else rng.choice([1, 2, 3, None])
        a = None if rng.random() < 0.1 else rng.randint(-40, 120)
        rows.append((i, k, a, rng.randint(0, 9)))
    df = spark.createDataFrame(rows, "id long, k long, a long, v long")

    def expected(keyed, descending):
        out = {}
        groups = {}
        for r in rows:
            groups.setdefault(r[1] if keyed else "all", []).append(r)
        for members in groups.values():
            if descending:
                ordered = sorted(members, key=lambda r: (r[2] is None, -(r[2] or 0), -r[0]))
            else:
                ordered = sorted(members, key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
            total = 0
            for n, r in enumerate(ordered, 1):
                total += r[3]
                out[r[0]] = (n, total)
        return out

    slice_of_a = F.floor(F.col("a") / 10)
    for keyed in (True, False):
        keys = ["k"] if keyed else []
        up = rank_within(df, keys, [F.asc("a"), F.asc("id")], "n", bucket=slice_of_a, running={"s": "v"})
        assert {r.id: (r.n, r.s) for r in up.collect()} == expected(keyed, False)
        down = rank_within(df, keys, [F.desc("a"), F.desc("id")], "n", bucket=slice_of_a, bucket_desc=True,
                           running={"s": "v"})
        assert {r.id: (r.n, r.s) for r in down.collect()} == expected(keyed, True)
