"""Sinks: document folders, partitioned lake tables, compaction, keyed upserts and JDBC.

All writers are idempotent for a given input: replaying a batch replaces what the same
batch wrote before instead of adding copies. Folders are always given by the caller.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.relational import latest_by


def write_documents(spark: SparkSession, docs: DataFrame, path: str, id_col: str = "_id",
                    export_id: int | None = None) -> DataFrame:
    """Export rows as JSON documents keyed by ``id_col`` and return the store's view.

    Each export appends its documents as one batch (``_export=<id>``, increasing with
    time); the store's view is the newest document per id. Replaying an export therefore
    replaces documents by id instead of adding copies, and nothing is deleted.
    """
    export_id = export_id if export_id is not None else time.time_ns()
    (docs.dropDuplicates([id_col]).withColumn("_export", F.lit(export_id).cast("bigint"))
         .write.mode("append").partitionBy("_export").json(path))
    schema = T.StructType(docs.schema.fields + [T.StructField("_export", T.LongType())])
    stored = spark.read.schema(schema).json(path)
    return latest_by(stored, [id_col], ["_export"]).drop("_export").select(*docs.columns)


def materialize_lake(df: DataFrame, path: str, partition_by: Sequence[str], *,
                     table: str | None = None, mode: str = "overwrite",
                     max_records_per_file: int = 5_000_000) -> None:
    """Write a Parquet lake table partitioned by ``partition_by`` and register it.

    ``overwrite`` uses dynamic partition overwrite, so replaying a batch rewrites only the
    partitions it holds. Rows are not funnelled into one task per partition value (a day
    can be huge); each task writes its own files, capped at ``max_records_per_file``, and
    :func:`compact_table` merges small files later. New columns may be added later.
    """
    spark = df.sparkSession
    (df.write.mode(mode).partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", max_records_per_file).parquet(path))
    if table:
        register_table(spark, table, path, partitioned=bool(partition_by))


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = False) -> None:
    """Expose a folder as a catalog table for ad hoc SQL (re-registering refreshes it).

    Parquet tables merge the schemas of their files, so columns added by later writes show.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = {"mergeSchema": "true"} if fmt == "parquet" else {}
    spark.catalog.createTable(name, path=path, source=fmt, **options)
    if partitioned:
        spark.catalog.recoverPartitions(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """The catalog's description of a registered table (columns, location, properties)."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table from the catalog; the files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def tag_table(spark: SparkSession, name: str, tags: Sequence[str]) -> None:
    """Label a registered table (for example OLTP, OLAP, PII) through a table property."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('tags' = '{','.join(sorted(tags))}')")


def write_append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table folder (``INSERT INTO ... SELECT``)."""
    w = df.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def compact_table(spark: SparkSession, source: str, target: str, partition_by: Sequence[str],
                  target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a partitioned Parquet table into about ``bytes / target`` files per partition.

    The compacted copy is written to ``target``, which must not exist yet, and only then
    read, so readers of ``source`` never see a half-written table; switch readers by
    registering ``target``. File counts per partition come from the partition sizes on
    storage, listed by Spark's file index, not by reading rows on the driver.
    """
    src = spark.read.parquet(source)
    sizes = _partition_bytes(spark, source, partition_by)
    files = {k: max(1, math.ceil(b / target_file_bytes)) for k, b in sizes.items()}
    n = max(files.values()) if files else 1
    # Within a partition, rows are spread over at most `files[k]` files by a bounded salt.
    salt_cap = F.create_map(*[x for k, v in files.items() for x in (F.lit(k), F.lit(v))]) if files else None
    key = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in partition_by])
    cap = F.coalesce(salt_cap[key], F.lit(1)) if salt_cap is not None else F.lit(1)
    salted = src.withColumn("_salt", F.pmod(F.xxhash64(*src.columns), cap))
    (salted.repartition(n * max(1, len(files)), *[F.col(c) for c in partition_by], F.col("_salt"))
           .drop("_salt")
           .write.mode("errorifexists").partitionBy(*partition_by).parquet(target))
    return spark.read.parquet(target)


def _partition_bytes(spark: SparkSession, path: str, partition_by: Sequence[str]) -> dict[str, int]:
    """Bytes per partition folder, from the file listing of the table."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                    .option("pathGlobFilter", "*.parquet").load(path)
                    .select("path", "length"))
    part = F.regexp_extract("path", "/(" + "/".join(f"{c}=[^/]*" for c in partition_by) + ")/[^/]*$", 1)
    rows = listing.groupBy(part.alias("p")).agg(F.sum("length").alias("b")).collect()
    return {r.p: int(r.b) for r in rows}


def upsert(current: DataFrame | None, changes: DataFrame, keys: Sequence[str],
           order: Sequence[str]) -> DataFrame:
    """Last write wins per key: the newest of the current rows and the changes by ``order``."""
    both = changes if current is None else current.unionByName(changes)
    return latest_by(both, keys, [F.col(c) for c in order]).select(*changes.columns)


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: add only rows whose key is not there yet, one for each key."""
    fresh = rows.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


def distribute(df: DataFrame, buckets: int, keys: Sequence[str]) -> DataFrame:
    """``DISTRIBUTED BY HASH(keys) INTO n BUCKETS``: hash-partition rows by key."""
    return df.repartition(buckets, *[F.col(k) for k in keys])


def read_database(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, partitions: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """Snapshot a database table over JDBC, split into ``partitions`` range reads when a
    numeric ``partition_column`` and its bounds are given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def read_dimension(spark: SparkSession, path: str, schema: str, fmt: str = "csv") -> DataFrame:
    """Load reference data from CSV (with a header row) or JSON with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.json(path)


def write_database(df: DataFrame, url: str, table: str, *, mode: str = "append",
                   properties: dict | None = None, batch_size: int = 3000) -> None:
    """Insert rows into a database table over JDBC, creating the table when it is missing.

    Each task writes its own partition in batches of ``batch_size`` rows.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)
