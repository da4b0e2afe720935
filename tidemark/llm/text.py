"""Column expressions and table helpers that the corpus operators share."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII text takes the faster built-in ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def fold(key: Column, folds: int) -> Column:
    """A row's fold from 0 to ``folds`` - 1: the CRC-32 of its key as text. A NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def identity(*columns: Column | str) -> Column:
    """128 bits that stand for a row's values. Rows with equal values share them; that two others do is improbable for any number of rows."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier steps: it does so once the driver has collected the tables that needed them."""
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so no later step repeats its work."""
    checkpoint_root(df.sparkSession)
    free_shuffles(df.sparkSession)
    return df.checkpoint()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table under ``folder``."""
    return read_table(spark, folder, "documents")
