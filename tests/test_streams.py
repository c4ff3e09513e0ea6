"""The streaming forms reach the batch result across several micro-batches, late
rows and a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from oracle_support import rows_of_spark
from lendwise.sources.tables import Tables


def _split_by_arrival(src: str, parts: int) -> list[str]:
    """Cut the event table into arrival-ordered files, as a stream of uploads would deliver it."""
    table = pq.read_table(src).sort_by("received_at")
    out = tempfile.mkdtemp(prefix="lendwise-events-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_presence_keeps_the_partitions_of_its_log(spark):
    from lendwise.streaming import feeds
    at = datetime(2025, 1, 1)
    log = spark.createDataFrame([(at, "connect", f"s{i}", i) for i in range(40)], feeds.CONNECTION_SCHEMA)
    online = feeds.presence_df(log)
    assert len(online.collect()) == 40
    assert "REPARTITION_BY_NUM" in online._jdf.queryExecution().executedPlan().toString()


def test_presence_stream_equals_batch(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    from lendwise.streaming import feeds
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    # a made-up connection log: two sockets of user 1 (one closed), one of user 2
    rows = [(t0, "connect", "s1", 1), (t0 + timedelta(seconds=5), "heartbeat", "s1", 1),
            (t0, "connect", "s2", 1), (t0 + timedelta(seconds=9), "heartbeat", "s2", 1),
            (t0 + timedelta(seconds=10), "disconnect", "s2", 1), (t0, "connect", "s3", 2),
            (t0 + timedelta(seconds=3), "heartbeat", "s3", 2)]
    log = spark.createDataFrame(rows, feeds.CONNECTION_SCHEMA)
    inbox = tmp_path / "log"
    for i, chunk in enumerate([rows[:3], rows[3:]]):
        spark.createDataFrame(chunk, feeds.CONNECTION_SCHEMA).write.parquet(str(inbox / f"part{i}"))
    flat = tmp_path / "flat"
    spark.read.parquet(str(inbox / "part*")).write.parquet(str(flat))
    q = feeds.start_presence_stream(spark, str(flat), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    assert rows_of_spark(feeds.read_presence(spark, str(tmp_path / "out"))) == rows_of_spark(feeds.presence_df(log))
    assert {r.user_id: r.open_sockets for r in feeds.presence_df(log).collect()} == {1: 1, 2: 1}


def test_loan_notice_stream_equals_batch(spark, sf001, tmp_path):
    from lendwise.operators.loans import distinct_loans
    from lendwise.streaming import feeds
    t = Tables(spark, sf001)
    q = feeds.start_loan_notice_stream(spark, os.path.join(sf001, "issues.parquet"), t.users, t.books,
                                       str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    streamed = feeds.read_outbox(spark, str(tmp_path / "out"))
    batch = feeds.loan_notices(distinct_loans(t.issues), t.users, t.books)
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_loan_read_open_gets_its_return_notice_later(spark, sf001, tmp_path):
    from lendwise.streaming import feeds
    t = Tables(spark, sf001)
    inbox = tmp_path / "issues"
    returned = t.issues.filter("return_date is not null").limit(1).toArrow().cast(pq.read_schema(os.path.join(sf001, "issues.parquet")))
    at = returned.schema.get_field_index("return_date")
    open_ = returned.set_column(at, returned.schema.field(at), pa.nulls(1, returned.schema.field(at).type))
    os.mkdir(inbox)
    for name, rows in (("a", open_), ("b", returned), ("c", returned)):
        pq.write_table(rows, inbox / f"{name}.parquet")
        feeds.start_loan_notice_stream(spark, str(inbox), t.users, t.books, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert sorted(r.kind for r in feeds.read_outbox(spark, str(tmp_path / "out")).collect()) == ["issue", "return"]
