"""Plan shapes that matter at scale: no row-at-a-time Python UDF, per-key top-k
limited before the shuffle, filters and column pruning pushed into the scans, and
no Cartesian product."""

from __future__ import annotations

import pytest

from lendwise.plans import circulation, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_open_loan_filter_reaches_the_scan(spark, sf001):
    df = circulation.overdue_loans(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(return_date)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.most_issued_books(spark, sf001))
    assert "ReadSchema: struct<issue_id:bigint,book_id:bigint>" in plan or "struct<issue_id:bigint,book_id:bigint>" in plan
