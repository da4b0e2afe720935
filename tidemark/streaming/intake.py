"""The first step of every stream whose result must not depend on how its log is cut.

Spark moves a watermark once per micro-batch, so which rows count as late would depend on the
cuts. :func:`start_intake` judges each row against all rows before it in the log, keeps the
timely ones and counts the others. What it knows survives restarts in an audit table, with one
row per micro-batch that holds the totals so far.

Each micro-batch's timely rows are followed by a *clock* row: its ``_clock`` says up to when the
log is complete, its other columns are NULL. Jobs downstream take their watermark from ``_clock``.
It is written after the rows it speaks for, so no job ever drops a timely row, and
:func:`in_order` can hand each key's rows to a rule in the order of their event times.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.lateness import mark_late
from tidemark.streaming.runtime import BATCH_COL, batch_writer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSITION, CLOCK = "_position", "_clock"
AUDIT = f"rows_read bigint, rows_late bigint, greatest timestamp, {BATCH_COL} bigint"
HELD_STATE = "carried string, held binary"


def start_intake(log: DataFrame, out: str, audit: str, checkpoint: str, event_time: str = "event_time",
                 delay_seconds: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Copy the timely rows of ``log``, which has a ``_position`` column, to ``out`` and keep the counts in ``audit``.

    A micro-batch that is repeated after a failure replaces its own rows and totals.
    """
    spark = log.sparkSession

    def accept(batch: DataFrame, number: int) -> None:
        before = audited(spark, audit).where(F.col(BATCH_COL) == number - 1).first() if number else None
        rows = mark_late(batch, event_time, POSITION, delay_seconds, before and before.greatest).persist()
        read, late, greatest = rows.agg(F.count("*"), F.count_if("late"), F.max(event_time)).first()
        if before:
            read, late = read + before.rows_read, late + before.rows_late
            greatest = max((t for t in (greatest, before.greatest) if t), default=None)
        timely = rows.where(~F.col("late")).drop("late")
        batch_writer(out)(timely.withColumn(CLOCK, F.lit(None).cast("timestamp")), number)
        if greatest:
            write_clock(timely, out, greatest - timedelta(seconds=delay_seconds), number)
        batch_writer(audit)(spark.createDataFrame([(read, late, greatest, number)], AUDIT).drop(BATCH_COL), number)
        rows.unpersist()

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(accept)
    return (writer.trigger(**trigger) if trigger else writer).start()


def write_clock(rows: DataFrame, out: str, clock, number: int) -> None:
    """Add the row that closes micro-batch ``number``. ``rows`` only gives the columns."""
    row = rows.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema),
                                            F.lit(clock).alias(CLOCK), F.lit(number).cast("bigint").alias(BATCH_COL))
    row.write.mode("append").partitionBy(BATCH_COL).parquet(out)


def end_intake(spark: SparkSession, out: str, audit: str) -> None:
    """Declare the log complete, so that every row held downstream is released. Call it once the intake has stopped."""
    last = audited(spark, audit).orderBy(F.col(BATCH_COL).desc()).first()
    if last and last.greatest:
        rows = spark.read.parquet(out).drop(CLOCK, BATCH_COL)
        write_clock(rows, out, last.greatest + timedelta(days=1), last[BATCH_COL] + 1)


def audited(spark: SparkSession, audit: str) -> DataFrame:
    """The totals after each micro-batch."""
    return spark.read.schema(AUDIT).parquet(audit)


def late_totals(audits: DataFrame) -> DataFrame:
    """``rows_read`` and ``rows_late`` of the whole log so far, as one row; zeros before the first micro-batch."""
    last = audits.agg(F.max_by(F.struct("rows_read", "rows_late"), BATCH_COL).alias("t"))
    return last.select(*(F.coalesce(f"t.{c}", F.lit(0)).alias(c) for c in ("rows_read", "rows_late")))


def read_accepted(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The accepted log as a stream of whole micro-batches, clock rows included."""
    return spark.readStream.schema(f"{schema}, {POSITION} bigint, {CLOCK} timestamp, {BATCH_COL} bigint").parquet(out).drop(BATCH_COL)


def timely_rows(accepted: DataFrame) -> DataFrame:
    """Only the log's own rows and columns, for jobs that keep their own watermark."""
    return accepted.where(F.col(CLOCK).isNull()).drop(CLOCK, POSITION)


def micros(times: pd.Series) -> pd.Series:
    return pd.to_datetime(times, utc=True).astype("datetime64[us, UTC]").astype("int64")


def pack(rows: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def in_order(rule: Callable, event_time: str, ties: list[str]) -> Callable:
    """A state function that holds each key's rows until the watermark has passed them.

    ``rule(rows, carried)`` gets the released rows, sorted by ``event_time`` and ``ties``, and what
    it carried from earlier ones (None at first), and returns its output and what to carry on, as
    a list. All rows of one instant come together. A row behind the watermark is a copy of one
    that was released before, as is a second row with one position.
    """

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        carried, held = state.get if state.exists else ("null", None)
        rows = [pa.ipc.open_stream(held).read_pandas()] if held else []
        clock = max(0, state.getCurrentWatermarkMs())
        if not state.hasTimedOut:
            fresh = pd.concat(list(batches), ignore_index=True)
            fresh = fresh[fresh[CLOCK].isna() & fresh[event_time].notna()].drop(columns=CLOCK)
            rows.append(fresh[micros(fresh[event_time]) >= clock * 1000])
        rows = pd.concat([r for r in rows if len(r)] or rows[:1], ignore_index=True).drop_duplicates(POSITION)
        at = micros(rows[event_time])
        ready, rest = rows[at < clock * 1000], rows[at >= clock * 1000]
        if len(ready):
            found, carried = rule(ready.sort_values([event_time, *ties], kind="stable", na_position="first").reset_index(drop=True), json.loads(carried))
            carried = json.dumps(carried)
            yield found
        if len(rest) or carried != "null":
            state.update((carried, pack(rest) if len(rest) else None))
        if len(rest):
            state.setTimeoutTimestamp(max(int(at[rest.index].min()) // 1000, clock + 1))

    return fn
