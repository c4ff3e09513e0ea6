"""Reply threads deeper and busier than those of the sample tables."""

from __future__ import annotations

from lendwise.plans.threads import reply_threads_df


def test_deep_and_broad_threads(spark):
    rows = [(i, 1, "send", i - 1 if i else None) for i in range(70)]                # each message answers the one before
    rows += [(i, 2, "send", 100) for i in range(100, 140)]                          # all answer the first, which names itself
    rows += [(200, 3, "send", 999), (201, 3, "send", 202), (202, 3, "edit", None), (203, 3, "send", 202), (5, 1, "send", 4)]
    found = reply_threads_df(spark.createDataFrame(rows, "event_id long, channel_id long, kind string, reply_to_id long")).collect()
    want = [(i, 1, 0, i, 69) for i in range(70)] + [(i, 2, 100, int(i > 100), 39) for i in range(100, 140)]
    assert sorted(map(tuple, found)) == want
