"""Falls followed by recoveries in keyed price series: a pattern with repeated steps that skips past each match.

Where a match ends decides where the next may begin, so a series is a small state machine: after
each trade it is level, falling or rising. Series are cut into slices of time. A slice is walked
once for each state in which it may be entered, next to all others. What each entry leads to is a
few rows, which one pass over a key's slices chains up. So no key's series has to fit into a task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import time_bucket
from tidemark.operators.relational import latest_by
from tidemark.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL, FALLING, RISING = 0, 1, 2
ROWS_PER_SLICE = 200_000
#: A trade inside a task: its id, price and time in microseconds.
TRADE = ["trade_id", "price", "micros"]
POINTS = ["start", "low", "end"]
WALKED = "symbol string, slice long, entry int, state int, start array<long>, low array<long>, end array<long>"


def walk(signs: np.ndarray, state: int) -> tuple[list[tuple[int, int, int]], tuple[int, int, int]]:
    """Dips as positions (start, low, end), and the state after the last trade with its dip's start and low.

    ``signs[i]`` says how the price moves from trade i to the next. -1 stands for a position before the slice.
    """
    dips, start, low = [], -1, -1
    for i in np.flatnonzero(np.append(True, signs[1:] != signs[:-1]))[: len(signs)].tolist():  # where a movement begins
        sign = signs[i]
        if state == RISING and sign <= 0:
            dips.append((start, low, i))
            state = LEVEL
            if sign < 0:  # this trade was the dip's last, so the next one is the first that may start another
                if i + 1 < len(signs) and signs[i + 1] < 0:
                    state, start = FALLING, i + 1
        elif sign < 0 and state == LEVEL:
            state, start = FALLING, i
        elif sign == 0:
            state = LEVEL
        elif sign > 0 and state == FALLING:
            state, low = RISING, i
    return dips, (state, start, low)


def _walk_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """All dips that end in a slice, and its last state, for each state in which it may be entered."""
    rows = rows.sort_values(["micros", "trade_id"])
    signs, trades = np.sign(np.diff(rows["price"].to_numpy(np.int64))), [*rows[TRADE].to_numpy(np.int64).tolist(), None]
    symbol, number, out = rows["symbol"].iloc[0], rows["slice"].iloc[0], []
    for entry in (LEVEL, FALLING, RISING) if rows["carried"].iloc[0] else (LEVEL,):
        dips, (state, start, low) = walk(signs, entry)
        out += [(symbol, number, entry, None, *(trades[i] for i in dip)) for dip in dips]
        out.append((symbol, number, entry, state, trades[start], trades[low], trades[-2]))
    return pd.DataFrame(out, columns=["symbol", "slice", "entry", "state", *POINTS]).astype({"state": "Int32"})


def _chain(slices: pd.DataFrame) -> pd.DataFrame:
    """In which state, start and low each slice of a symbol is entered. A dip still rising at the end gets a row with its end."""
    rows = {(r.slice, r.entry): r for r in slices.itertuples()}
    symbol, state, start, low, end, out = slices["symbol"].iloc[0], LEVEL, None, None, None, []
    for number in sorted(set(slices["slice"])):
        out.append((symbol, number, state, None, start, low, None))
        row = rows[number, state]
        state, end = row.state, row.end
        start, low = start if row.start is None else row.start, low if row.low is None else row.low
    if state == RISING:
        out.append((symbol, None, state, None, start, low, end))
    return pd.DataFrame(out, columns=["symbol", "slice", "entry", "state", *POINTS]).astype({"slice": "Int64", "state": "Int32"})


def slice_length(trades: DataFrame, rows: int = ROWS_PER_SLICE) -> int:
    """Seconds in which the busiest symbol has about ``rows`` trades, if they are spread over the whole time."""
    counts = trades.groupBy("symbol").agg(F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    busiest, seconds = counts.agg(F.max("n"), F.unix_seconds(F.max("last")) - F.unix_seconds(F.min("first")) + 1).first()
    return max(1, seconds * rows // busiest) if busiest else 1


def find_dips(trades: DataFrame, slice_seconds: int | None = None) -> DataFrame:
    """Dips per ``symbol`` of trades with ``trade_id``, ``price`` and ``time``, in order of time, then id.

    A dip is a start, one or more trades each cheaper than the one before, then one or more each
    dearer. The earliest possible start wins, fall and rise are as long as they go, and the next
    dip starts after the last trade of this one. Equal prices end a fall or a rise.

    ``slice_seconds`` only decides how the work is cut; by default it follows from the busiest symbol.
    """
    checkpoint_root(trades.sparkSession)
    slice_seconds = slice_seconds or slice_length(trades)
    rows = trades.select("symbol", "trade_id", "price", F.unix_micros("time").alias("micros"), time_bucket("time", slice_seconds).alias("slice"))
    following = F.lead("slice").over(Window.partitionBy("symbol").orderBy("slice"))
    last = latest_by(rows, ["symbol", "slice"], ["micros", "trade_id"]).withColumn("slice", following).where("slice IS NOT NULL")
    rows = rows.withColumn("carried", F.lit(False)).unionByName(last.withColumn("carried", F.lit(True)))
    walked = rows.groupBy("symbol", "slice").applyInPandas(_walk_slice, WALKED).checkpoint()
    entered = walked.where("state IS NOT NULL").groupBy("symbol").applyInPandas(_chain, WALKED).checkpoint()
    carried = entered.where("slice IS NOT NULL").select("symbol", "slice", "entry", F.col("start").alias("_start"), F.col("low").alias("_low"))
    dips = walked.where("state IS NULL").join(carried, ["symbol", "slice", "entry"])
    dips = dips.select("symbol", F.coalesce("start", "_start").alias("start"), F.coalesce("low", "_low").alias("low"), "end")
    dips = dips.unionByName(entered.where("slice IS NULL").select("symbol", *POINTS))
    return dips.select("symbol", *(column for point in POINTS for column in (
        F.col(point)[0].alias(f"{point}_trade_id"), F.col(point)[1].cast("int").alias(f"{point}_price"), F.timestamp_micros(F.col(point)[2]).alias(f"{point}_time"))))
