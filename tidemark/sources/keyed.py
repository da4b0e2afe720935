"""Tables with one row per key, kept as Parquet folders that writes update in place of a database.

Rows are dealt into buckets by a hash of their key. A write reads and rewrites only the buckets
that its rows fall into, as new versions numbered by the write, so readers keep seeing the old
version until the new one is there. A write that is repeated after a failure starts from the
versions before it and replaces its own, so it adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import latest_by

BUCKET, VERSION = "_bucket", "_version"


class KeyedTable:
    """A table of one row per ``keys`` under ``path``. ``buckets`` must stay the same for all writes."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets

    def _versions(self, before: int | None = None) -> DataFrame | None:
        """Each bucket's newest version, older than write ``before``; None if nothing was written yet."""
        try:
            rows = self.spark.read.parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if before is not None:
            rows = rows.where(F.col(VERSION) < before)
        return rows.join(rows.groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION)), [BUCKET, VERSION])

    def rows(self) -> DataFrame:
        """The table as it stands. It must have been written to before."""
        found = self._versions()
        if found is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return found.drop(BUCKET, VERSION)

    def write(self, changes: DataFrame, number: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Combine ``changes`` with the rows of their buckets. Later writes have greater numbers.

        ``merge`` gets old and new rows together and returns one row per key. A column ``_new``
        tells new rows (1) from old ones (0).
        """
        changes = changes.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).withColumn("_new", F.lit(1)).persist()
        old = self._versions(number)
        both = changes
        if old is not None:
            touched = old.join(changes.select(BUCKET).distinct(), BUCKET, "left_semi")
            both = changes.unionByName(touched.drop(VERSION).withColumn("_new", F.lit(0)))
        merged = merge(both).drop("_new", BUCKET)
        placed = merged.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).withColumn(VERSION, F.lit(number).cast("bigint"))
        (placed.repartition(F.col(BUCKET)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(VERSION, BUCKET).parquet(self.path))
        changes.unpersist()

    def upsert(self, changes: DataFrame, number: int, order: Sequence[str]) -> None:
        """Keep each key's greatest row by ``order``, so that an older row never replaces a newer one."""
        self.write(changes, number, lambda both: latest_by(both, self.keys, order))
