"""Looking events up by day, per key.

Both sides are first reduced to one row per key and day, so a key with very many rows
becomes at most one row for each day of the history, and no row meets another's events.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _looked_up(rows: DataFrame, events: DataFrame, keys: Sequence[str], day: str, values: Mapping[str, Callable[[str], Column]],
               order: Sequence[Column]) -> DataFrame:
    at = [*keys, day]
    daily = events.groupBy(*at).agg(*[how(name).alias(name) for name, how in values.items()]).withColumn("_asked", F.lit(False))
    asked = rows.select(*at).distinct().withColumn("_asked", F.lit(True))
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (daily.unionByName(asked, allowMissingColumns=True)
             .select(*at, "_asked", *[how(name).over(upto).alias(name) for name, how in values.items()])
             .filter("_asked").drop("_asked"))
    return rows.join(found, at, "left")


def least_from(rows: DataFrame, events: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """``rows`` with the least ``value`` of the events of the same keys on or after ``day``, else NULL."""
    return _looked_up(rows, events, keys, day, {value: F.min}, [F.desc(day), F.asc("_asked")])


def totals_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], day: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with the sums of ``values`` over the events of the same keys before ``day``, else NULL."""
    return _looked_up(rows, events, keys, day, dict.fromkeys(values, F.sum), [F.asc(day), F.desc("_asked")])
