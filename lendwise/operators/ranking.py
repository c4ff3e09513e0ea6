"""Ranking operators that stay distributed.

* :func:`top_k_per_key` keeps the first ``k`` rows of every key.  Spark plans it as a
  partial per-key limit before the shuffle, so a hot key ships at most ``k`` rows
  per input partition.
* :func:`top_k` keeps the first ``k`` rows overall (a distributed take-ordered) and
  numbers them.
* :func:`rank_within` numbers *every* row of each key (or of the whole table when no
  key is given) and can carry running sums.  A plain window would send all rows of
  one key to one task; here rows are range-partitioned on (key, order), so a hot
  key is spread over many tasks, each task numbers its slice, and a small table of
  per-slice counts gives the offsets.  The order must be total (end it with a
  unique column) for the numbering to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def top_k_per_key(df: DataFrame, keys: Sequence, order: Sequence, k: int,
                  rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    head = df.orderBy(*_cols(order)).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence, rank_col: str = "rank",
                bucket: Column | None = None, bucket_desc: bool = False,
                bucket_nulls_first: bool | None = None, running: dict[str, str] | None = None) -> DataFrame:
    """Number rows 1..n inside each key by ``order``; optionally add running sums.

    ``bucket`` is a coarse expression that never decreases along ``order`` (never
    increases when ``bucket_desc``; NULL buckets placed as the leading column's NULLs
    are, Spark's default unless ``bucket_nulls_first`` says otherwise), such as the month of a leading date column or
    the first letters of a leading text column.  Rows are numbered inside each
    (key, bucket) slice, and per-slice counts -- a small table -- give each slice
    its offset, so no task has to hold a whole hot key.  Slices are a pure function
    of the data, so a recomputation (for example after a lost executor) yields the
    same numbering.  ``running`` maps output column -> source column to accumulate
    in the same order.  The order must be total.
    """
    running = running or {}
    key_cols = list(keys)
    order_cols = _cols(order)
    if bucket is None:
        w = Window.partitionBy(*_cols(key_cols)).orderBy(*order_cols)
        out = df.withColumn(rank_col, F.row_number().over(w))
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for name, src in running.items():
            out = out.withColumn(name, F.sum(src).over(frame))
        return out
    sliced = df.withColumn("_bucket", bucket)
    slice_keys = [*key_cols, "_bucket"]
    w_local = Window.partitionBy(*_cols(slice_keys)).orderBy(*order_cols)
    local = sliced.withColumn("_lrank", F.row_number().over(w_local))
    frame = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, src in running.items():
        local = local.withColumn(f"_lsum_{name}", F.sum(src).over(frame))
    totals = sliced.groupBy(*slice_keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_tsum_{name}") for name, src in running.items()])
    nulls_first = (not bucket_desc) if bucket_nulls_first is None else bucket_nulls_first
    b = F.col("_bucket")
    if bucket_desc:
        bucket_sort = b.desc_nulls_first() if nulls_first else b.desc_nulls_last()
    else:
        bucket_sort = b.asc_nulls_first() if nulls_first else b.asc_nulls_last()
    w_prev = (Window.partitionBy(*_cols(key_cols)).orderBy(bucket_sort)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in slice_keys],
        F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tsum_{name}").over(w_prev), F.lit(0)).alias(f"_osum_{name}")
          for name in running])
    cond = [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in slice_keys]
    joined = local.join(offsets, cond, "inner")
    result = joined.withColumn(rank_col, (F.col("_off") + F.col("_lrank")).cast("int"))
    for name in running:
        result = result.withColumn(name, F.col(f"_osum_{name}") + F.col(f"_lsum_{name}"))
    helper = ["_bucket", "_lrank", "_off", *[f"_o_{c}" for c in slice_keys],
              *[f"_lsum_{n}" for n in running], *[f"_osum_{n}" for n in running]]
    return result.drop(*helper)


def month_bucket(col: str) -> Column:
    """Slice of a date or timestamp column: its calendar month."""
    return F.trunc(F.col(col), "month")


def prefix_bucket(col: Column, length: int = 2) -> Column:
    """Slice of a text sort key: its first characters (monotone in code-point order)."""
    return F.substring(col, 1, length)
