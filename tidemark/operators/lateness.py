"""Rows that arrive behind a watermark, judged row by row in log order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_late(rows: DataFrame, event_time: str, position: str, delay_seconds: int = 0,
              since: datetime | None = None, block: int = 1 << 16) -> DataFrame:
    """Add ``late``: whether a row's event time is more than the delay behind the greatest one before it.

    "Before" follows ``position``, a whole number that grows along the log. ``since`` is the
    greatest event time of everything read earlier. A NULL event time is never late and raises
    nothing. Rows are judged in blocks of positions: only one row for each block passes through a
    single task.
    """
    blocks = rows.withColumn("_block", F.floor(F.col(position) / block))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    tops = blocks.groupBy("_block").agg(F.max(event_time).alias("_top")).select("_block", F.max("_top").over(earlier).alias("_earlier"))
    within = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    greatest = F.greatest(F.max(event_time).over(within), F.col("_earlier"), F.lit(since).cast("timestamp"))
    behind = F.col(event_time) < greatest - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return blocks.join(tops, "_block").select(*rows.columns, F.coalesce(behind, F.lit(False)).alias("late"))
