"""Adjacent-row patterns: ``PATTERN (A B)`` on consecutive rows of a keyed series.

Every pattern here relates a row to its immediate predecessor within a bounded time, so a
``lag`` is enough. To keep a hot key from landing in one task, rows are cut into time
buckets at least as long as the bound; the last row of bucket ``b - 1`` is carried into
bucket ``b`` as its first row, so the lag over (key, bucket) sees the true predecessor
whenever that predecessor can still match. A predecessor two or more buckets back is
more than one bucket length older and can never satisfy the bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_micros, time_bucket


def consecutive_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      cols: Sequence[str], within_seconds: int,
                      bucket_seconds: int | None = None) -> DataFrame:
    """Each row with ``prev``, a struct of ``cols`` of its predecessor in ``order`` per key.

    Rows without a predecessor at most ``within_seconds`` before them (by ``order[0]``) may
    come back with ``prev`` NULL or be left out; callers always filter on the time bound.
    Buckets default to the bound itself, the smallest size that stays exact, so a hot
    key's rows spread over as many (key, bucket) partitions as possible.
    """
    keys, order = list(keys), list(order)
    ts = order[0]
    size = max(bucket_seconds or within_seconds, within_seconds, 1)
    carried = [c for c in dict.fromkeys(order + list(cols)) if c not in keys]
    x = df.withColumn("_bkt", time_bucket(ts, size)).withColumn("_carry", F.lit(False))

    tail = (x.where(F.col("_bkt").isNotNull())
             .groupBy(*keys, "_bkt")
             .agg(F.max(F.struct(*[F.col(c) for c in carried])).alias("_last"))
             .select(*keys, (F.col("_bkt") + 1).alias("_bkt"),
                     *[F.col("_last").getField(c).alias(c) for c in carried])
             .withColumn("_carry", F.lit(True)))
    u = x.unionByName(tail, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_bkt").orderBy(F.col("_carry").desc(), *order)
    prev = F.lag(F.struct(*[F.col(c) for c in cols])).over(w)
    return (u.withColumn("prev", prev)
             .where(~F.col("_carry"))
             .drop("_bkt", "_carry"))


def match_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str], define, within_seconds: int,
                bucket_seconds: int | None = None) -> DataFrame:
    """Rows whose predecessor ``prev`` satisfies ``define(prev, curr)``.

    ``define`` receives the ``prev`` struct column and a function mapping a column name to
    the current row's column. Matches overlap (``AFTER MATCH SKIP TO NEXT ROW``): one row
    can end one match and start the next.
    """
    pairs = consecutive_pairs(df, keys, order, cols, within_seconds, bucket_seconds)
    prev = F.col("prev")
    return pairs.where(prev.isNotNull() & define(prev, F.col))


def _gap_micros(prev: Column, ts: str) -> Column:
    return epoch_micros(F.col(ts)) - epoch_micros(prev.getField(ts))


def changed_within(df: DataFrame, keys, order, col: str, within_seconds: int, cols=()) -> DataFrame:
    """``curr.col <> prev.col`` and ``curr.ts <= prev.ts + within`` (inclusive bound)."""
    ts = order[0]
    need = list(dict.fromkeys([ts, col, *cols]))
    return match_pairs(
        df, keys, order, need,
        lambda p, c: (c(col) != p.getField(col)) & (_gap_micros(p, ts) <= within_seconds * 1_000_000),
        within_seconds)


def rose_within(df: DataFrame, keys, order, col: str, within_seconds: int, cols=()) -> DataFrame:
    """``curr.col > prev.col`` and ``curr.ts < prev.ts + within`` (strict bound)."""
    ts = order[0]
    need = list(dict.fromkeys([ts, col, *cols]))
    return match_pairs(
        df, keys, order, need,
        lambda p, c: (c(col) > p.getField(col)) & (_gap_micros(p, ts) < within_seconds * 1_000_000),
        within_seconds)


def repeated_within(df: DataFrame, keys, order, col: str, within_seconds: int, cols=()) -> DataFrame:
    """``curr.col = prev.col`` and ``curr.ts < prev.ts + within`` (strict bound)."""
    ts = order[0]
    need = list(dict.fromkeys([ts, col, *cols]))
    return match_pairs(
        df, keys, order, need,
        lambda p, c: (c(col) == p.getField(col)) & (_gap_micros(p, ts) < within_seconds * 1_000_000),
        within_seconds)
