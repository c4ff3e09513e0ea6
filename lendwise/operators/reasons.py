"""Validation as one ordered reason column: the first failed check wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """``checks`` are ``(failed_condition, reason)`` in priority order; NULL when all pass.

    A condition that evaluates to NULL counts as passed.
    """
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))
