"""Running (prefix) aggregates over keyed, time-ordered series.

A plain ``Window.partitionBy(key).orderBy(ts)`` sorts each key's whole history in one
task, so a key holding a third of the rows becomes one giant task. ``prefix_aggregate``
instead cuts each key's series into epoch-aligned time buckets:

1. per-(key, bucket) totals, a map-side-combined aggregation;
2. the running total over earlier buckets, a window over the small bucket table;
3. the running total inside the bucket, a window partitioned by (key, bucket);

and adds 2 and 3. Steps 1-3 only need additive (sum, count) or idempotent (max, min)
aggregates. The join in 2-3 and the window in 3 share the (key, bucket) partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import time_bucket

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def prefix_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     measures: dict[str, tuple[str, Column]], *, frame: str = "rows_before",
                     bucket_seconds: int = 60, bucket: Column | None = None) -> DataFrame:
    """Add running aggregates ``measures`` per key along ``order``.

    ``measures`` maps an output name to ``(kind, expression)`` with kind ``sum``, ``max`` or
    ``min``. ``frame`` is ``rows_before`` (rows strictly before the current one in
    ``order``) or ``range_through`` (all rows whose ``order[0]`` is at most the current
    one's, so peers share a value). ``order[0]`` must be a timestamp, which defines the buckets,
    unless ``bucket`` gives each row's bucket number; it must grow with ``order[0]``.
    Sums over no rows are 0; max/min over no rows are NULL. Small buckets bound the rows
    one window partition sorts; the bucket table has one row per key and bucket.
    """
    keys = list(keys)
    ts = order[0]
    names = list(measures)
    # One struct key: never NULL itself, and struct equality treats NULL fields as equal,
    # so NULL stays a group value while the join and the window hash the same columns and
    # the rows are shuffled once.
    group = ["_gk"] if keys else []
    x = df.withColumn("_bkt", time_bucket(ts, bucket_seconds) if bucket is None else bucket)
    if keys:
        x = x.withColumn("_gk", F.struct(*[F.col(k) for k in keys]))
    for n in names:
        x = x.withColumn(f"_v_{n}", measures[n][1])

    totals = x.groupBy(*group, "_bkt").agg(
        *[_AGG[measures[n][0]](f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *group, "_bkt", *[_AGG[measures[n][0]](f"_t_{n}").over(before).alias(f"_p_{n}") for n in names])
    joined = x.join(prefix, [*group, "_bkt"], "left")

    inner = Window.partitionBy(*group, "_bkt")
    if frame == "rows_before":
        inner = inner.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    elif frame == "range_through":
        inner = inner.orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"unknown frame {frame!r}")

    out = joined
    for n in names:
        kind = measures[n][0]
        within = _AGG[kind](f"_v_{n}").over(inner)
        if kind == "sum":
            val = F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.coalesce(within, F.lit(0))
        elif kind == "max":
            val = F.greatest(F.col(f"_p_{n}"), within)
        else:
            val = F.least(F.col(f"_p_{n}"), within)
        out = out.withColumn(n, val)
    drop = ["_bkt", *group] + [f"_v_{n}" for n in names] + [f"_p_{n}" for n in names]
    return out.drop(*drop)


def following(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str, bucket: Column) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same key, NULL for the last one.

    ``bucket`` must grow with ``order``. Rows are only sorted within their bucket; the next bucket's
    first row comes from a small table with one row per key and bucket.
    """
    x = df.withColumns({"_gk": F.struct(*keys), "_bkt": bucket, "_value": F.struct(value.alias("v"))})
    heads = x.groupBy("_gk", "_bkt").agg(F.min_by("_value", F.struct(*order)).alias("_head"))
    heads = heads.select("_gk", "_bkt", F.lead("_head").over(Window.partitionBy("_gk").orderBy("_bkt")).alias("_next"))
    inner = F.lead("_value").over(Window.partitionBy("_gk", "_bkt").orderBy(*order))
    return x.join(heads, ["_gk", "_bkt"]).select(*df.columns, F.coalesce(inner, F.col("_next"))["v"].alias(name))


def trailing(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             aggs: dict[str, Column], n: int, include_current: bool = True) -> DataFrame:
    """Aggregates over the ``n`` rows before each row (and the row itself if asked).

    A bounded ROWS frame: each task only keeps ``n`` rows of state, but rows of one key
    share a task, so use it on series whose length per key is bounded by time (one row
    per key and window), not on raw events.
    """
    end = 0 if include_current else -1
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-n, end)
    out = df
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(w))
    return out
