"""Exact deduplication against a minimal perfect hash of known digests.

Known digests are dealt into small buckets. Each bucket gets a minimal perfect hash: a
displacement for each group of a few keys, so that every key has a slot of its own and none is
empty. A slot holds the full digest, the row that stays and the number of rows. A perfect hash
also gives a slot to digests it has never seen, so a lookup counts only if the slot's digest
equals the row's, byte for byte. Rows whose digest is unknown are grouped among themselves.

Texts are equal when they are identical after lower-casing A to Z; a NULL text is empty. Of
equal texts the row with the largest id stays, and of repeated rows with one id only one stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import ascii_lower, cut_lineage, documents

#: Slots are ((a + jump * b) mod PRIME + shift) mod keys, for two numbers a and b from the digest.
PRIME = (1 << 31) - 1
INDEX = "bucket long, jumps array<int>, shifts array<int>, digests array<string>, winners array<struct<id: long, row: long>>, copies array<long>"


def digests(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``id``, ``row`` (unique) and ``digest`` (SHA-256 of the normalised text, in hex)."""
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.sha2(normal, 256).alias("digest"))
    return cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))


def _number(digest, first: int):
    """Seven hex digits of the digest as a number below 2^28."""
    return F.conv(F.substring(digest, first, 7), 16, 10).cast("long")


def _perfect_hash(keys: pd.DataFrame) -> pd.DataFrame:
    """Place one bucket's keys. Large groups go first; a shift always finds room for a single key."""
    n = len(keys)
    a, b, group = (keys[c].to_numpy(np.int64) for c in ("a", "b", "group_hash"))
    groups = -(-n // 4)
    group = group % groups
    jumps, shifts = np.zeros(groups, np.int32), np.zeros(groups, np.int32)
    free, slot = np.ones(n, bool), np.zeros(n, np.int64)
    sizes = np.bincount(group, minlength=groups)
    for g in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]:
        own = np.flatnonzero(group == g)
        for jump in range(1 << 20):
            base = (a[own] + jump * b[own]) % PRIME % n
            if len(np.unique(base)) < len(own):
                continue
            fits = free[(base[:, None] + np.arange(n)) % n].all(axis=0)
            if fits.any():
                jumps[g], shifts[g] = jump, int(fits.argmax())
                slot[own] = (base + shifts[g]) % n
                free[slot[own]] = False
                break
        else:
            raise ValueError("two different digests agree in all the digits that place them")
    order = np.argsort(slot)
    placed = keys.iloc[order]
    return pd.DataFrame({"bucket": [int(keys["bucket"].iloc[0])], "jumps": [jumps], "shifts": [shifts], "digests": [placed["digest"].tolist()],
                         "winners": [placed["winner"].tolist()], "copies": [placed["copies"].tolist()]})


def _place(rows: DataFrame, buckets: int) -> DataFrame:
    """Add the numbers that place a digest."""
    digest = F.col("digest")
    return rows.withColumns({"bucket": _number(digest, 1) * (1 << 28) + _number(digest, 8), "a": _number(digest, 15), "b": _number(digest, 22), "group_hash": _number(digest, 29)}).withColumn("bucket", F.col("bucket") % buckets)


def build_index(history: DataFrame, keys_per_bucket: int = 200) -> tuple[DataFrame, int]:
    """The index over ``history`` (rows of ``digests``) and its number of buckets."""
    distinct = history.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("winner"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct)
    buckets = max(1, distinct.count() // keys_per_bucket)
    return cut_lineage(_place(distinct, buckets).groupBy("bucket").applyInPandas(_perfect_hash, INDEX)), buckets


def look_up(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Add ``winner`` and ``copies`` to each row of ``digests``; both are NULL if the index lacks its digest."""
    found = _place(rows, buckets).join(index, "bucket", "left")
    keys, group = F.size("digests"), (F.col("group_hash") % F.size("jumps")).cast("int")
    base = (F.col("a") + F.get("jumps", group) * F.col("b")) % PRIME % keys
    found = found.withColumn("slot", ((base + F.get("shifts", group)) % keys).cast("int"))
    known = F.get("digests", F.col("slot")) == F.col("digest")
    return found.select(*rows.columns, F.when(known, F.get("winners", F.col("slot"))).alias("winner"), F.when(known, F.get("copies", F.col("slot"))).alias("copies"))


def deduplicate(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Decide for each row of ``digests`` whether it stays: ``id, row, digest, keep_id, group_size, kept``.

    A known digest's row stays only if it is the index's own winner. Rows with unknown digests
    compete among themselves.
    """
    found = look_up(rows, index, buckets)
    unknown = found.where(F.col("winner").isNull()).select(*rows.columns)
    fresh = unknown.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("winner"), F.count("*").alias("copies"))
    decided = found.where(F.col("winner").isNotNull()).unionByName(unknown.join(fresh, "digest"))
    return decided.select("id", "row", "digest", F.col("winner.id").alias("keep_id"), F.col("copies").alias("group_size"), (F.col("winner.row") == F.col("row")).alias("kept"))


def exact_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Decisions for all of ``docs``, looked up in an index of their own digests."""
    rows = digests(docs, text, key)
    return deduplicate(rows, *build_index(rows))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies, columns unchanged. Of repeated rows with one id and text any one stays."""
    rows = digests(docs)
    kept = deduplicate(rows, *build_index(rows)).where("kept").select(F.concat_ws("/", "digest", "id").alias("_place"))
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    placed = docs.withColumn("_place", F.concat_ws("/", digest, F.col("doc_id").cast("long")))
    return placed.join(kept, "_place", "left_semi").dropDuplicates(["_place"]).drop("_place")


def exact_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each exact text stays, for every document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    found = exact_groups(documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: What ``exact_groups_job`` returns, on tables without repeated ids.
EXACT_GROUPS_SQL = f"""
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), '{"ABCDEFGHIJKLMNOPQRSTUVWXYZ"}', '{"abcdefghijklmnopqrstuvwxyz"}')) AS h FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, doc_id = max(doc_id) OVER g AS kept, h AS text_sha256
FROM d WINDOW g AS (PARTITION BY h)
"""
