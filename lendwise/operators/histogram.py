"""Exact quantiles of whole numbers, from a histogram instead of a sort of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``*keys, value, n, upto, total``: rows of each value, rows up to it and rows of the key."""
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("upto", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(whole))


def at_position(value: str, position: Column) -> Column:
    """Aggregate over :func:`value_counts` rows: the value at a position (from 1) of the sorted rows."""
    return F.min(F.when(F.col("upto") >= position, F.col(value)))


def percentile(value: str, percent: int) -> Column:
    """The smallest value that at least ``percent`` per cent of the rows do not exceed."""
    return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col(value)))


def median(value: str) -> Column:
    """The middle value, or the mean of the middle two."""
    return (at_position(value, F.floor((F.col("total") + 1) / 2)) + at_position(value, F.floor(F.col("total") / 2) + 1)) / 2
