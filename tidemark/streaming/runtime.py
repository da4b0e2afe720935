"""Plumbing shared by the streaming jobs: checkpoint folders, idempotent batch sinks and
the views that read their output back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.relational import latest_by
from tidemark.session import checkpoint_root

BATCH_COL = "_batch"


def checkpoint_for(spark: SparkSession, name: str) -> str:
    """The checkpoint folder of stream ``name`` under the shared folder."""
    return f"{checkpoint_root(spark)}/streams/{name}"


def batch_writer(path: str, partition_extra: Sequence[str] = ()):
    """A ``foreachBatch`` function writing each micro-batch into its own partition.

    A replayed batch (after a failure between write and commit) overwrites its own
    partition only, so the output never holds a batch twice.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(BATCH_COL, *partition_extra).parquet(path))
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row written by :func:`batch_writer` (an append-only log), batch column kept."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COL} bigint")
    return reader.parquet(path)


def read_current(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The keyed table held by an upsert log: each key's row from its latest batch."""
    rows = read_batches(spark, path, schema)
    return latest_by(rows, list(keys), [BATCH_COL]).drop(BATCH_COL)


def rows_dropped_late(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped behind the watermark, over its recent
    progress reports (dicts in older PySpark, progress objects in newer)."""
    total = 0
    for p in query.recentProgress:
        ops = p.get("stateOperators", []) if isinstance(p, dict) else getattr(p, "stateOperators", [])
        for op in ops or []:
            n = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else \
                getattr(op, "numRowsDroppedByWatermark", 0)
            total += int(n or 0)
    return total
