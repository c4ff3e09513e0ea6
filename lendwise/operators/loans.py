"""Loan-table building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_loans(issues: DataFrame) -> DataFrame:
    """One row per loan.

    The loan table may hold exact repeats of a row; all rows of one ``issue_id``
    are identical, so keeping one per id is enough.  The shuffle is on
    ``issue_id``, which is spread evenly even when members or books are skewed.
    """
    return issues.dropDuplicates(["issue_id"])
