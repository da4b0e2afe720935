"""Removal of lines that many documents share, with sharded minimal perfect hashes.

Every distinct line gets an entry in an index: a fingerprint and the number of documents that
hold the line. The index is cut into shards by the line's hash. A shard is a minimal perfect hash,
so its two arrays have exactly one slot for each line and hold no keys. Documents probe the
arrays: hashes of their lines go to the shards, and only those of common lines come back.

A line's key is the line without white space at both ends, A to Z lower-cased. All lines of a
common key go, in every document; the others stay as they are. A NULL or empty text is one empty
line. Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import ascii_lower, cut_lineage, documents, identity
from tidemark.llm.tokens import mix

SPACES = " \t\n\v\f\r"
KEYS_PER_SHARD = 100_000
#: Lines that hold more than this share of all documents' distinct lines, so at most that many, are counted without a shard.
FREQUENT = 50_000
SHARD = "shard long, levels array<int>, filled binary, prints binary, counts binary"


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """Each line's 128-bit hash, NULL if its key has fewer than ``min_chars`` code points."""
    keys = F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, identity(key)))


def places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the keys (two 64-bit halves each) fall among ``size`` places of a level."""
    return (mix(a + (b | np.uint64(1)) * np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def perfect_hash(a: np.ndarray, b: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and filled places. A key that shares its place with another moves on to the next, smaller level."""
    left, levels, filled = np.arange(len(a)), [], []
    while len(left):
        levels.append(2 * len(left))
        place = places(a[left], b[left], len(levels), levels[-1])
        filled.append(np.bincount(place, minlength=levels[-1]) == 1)
        left = left[~filled[-1][place]]
    return levels, np.concatenate([*filled, np.zeros(0, bool)])


class Shard:
    """The arrays of one shard, ready to be probed."""

    def __init__(self, levels: list[int], filled: np.ndarray, prints: np.ndarray = None, counts: np.ndarray = None):
        self.levels, self.filled, self.prints, self.counts = levels, filled, prints, counts
        self.slot = np.cumsum(filled) - 1

    @classmethod
    def unpack(cls, levels: list[int], filled: bytes, prints: bytes, counts: bytes) -> Shard:
        bits = np.unpackbits(np.frombuffer(filled, np.uint8), count=sum(levels)).astype(bool)
        prints = np.frombuffer(prints, np.uint32)
        return cls(levels, bits, prints, np.frombuffer(counts, f"u{len(counts) // len(prints)}"))

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Each key's slot. A key that the shard lacks gets any slot or -1."""
        found, left, start = np.full(len(a), -1), np.arange(len(a)), 0
        for level, size in enumerate(self.levels, 1):
            place = start + places(a[left], b[left], level, size)
            hit = self.filled[place]
            found[left[hit]] = self.slot[place[hit]]
            left, start = left[~hit], start + size
        return found

    def count(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many documents hold each key; 0 where the fingerprint isn't the key's."""
        slot = self.slots(a, b)
        return np.where((slot >= 0) & (self.prints[slot] == b.astype(np.uint32)), self.counts[slot], 0).astype(np.int64)


def _build(keys: pd.DataFrame) -> pd.DataFrame:
    """One shard of the index. Counts take as many bytes as the largest needs."""
    a, b, n = keys["a"].to_numpy(np.int64).view(np.uint64), keys["b"].to_numpy(np.int64).view(np.uint64), keys["n"].to_numpy(np.int64)
    levels, filled = perfect_hash(a, b)
    slot = Shard(levels, filled).slots(a, b)
    prints, counts = np.zeros(len(a), np.uint32), np.zeros(len(a), np.min_scalar_type(n.max()))
    prints[slot], counts[slot] = b.astype(np.uint32), n
    return pd.DataFrame({"shard": [int(keys["shard"].iloc[0])], "levels": [levels], "filled": [np.packbits(filled).tobytes()], "prints": [prints.tobytes()], "counts": [counts.tobytes()]})


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by shard, its arrays first, and fill in the count of each line that has none yet."""
    number, shard = None, None
    for batch in batches:
        numbers, counts = batch.column("shard").to_numpy(), batch.column("n").to_numpy(zero_copy_only=False).astype(float)
        a, b = (batch.column(c).fill_null(0).to_numpy().view(np.uint64) for c in ("a", "b"))
        arrays = np.flatnonzero(batch.column("filled").is_valid().to_numpy(zero_copy_only=False))
        for start, stop in zip([0, *arrays], [*arrays, len(numbers)]):
            if start in arrays:
                number, shard = numbers[start], Shard.unpack(*(batch.column(c)[start].as_py() for c in ("levels", "filled", "prints", "counts")))
            own = start + np.flatnonzero(np.isnan(counts[start:stop]) & (numbers[start:stop] == number))
            if len(own):
                counts[own] = shard.count(a[own], b[own])
        line = batch.column("filled").is_null()
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("a"), pa.array(np.nan_to_num(counts).astype(np.int64))], names=["doc", "line", "n"]).filter(line)


def count_lines(docs: DataFrame, text: str = "text", min_chars: int = 1) -> DataFrame:
    """In how many documents each distinct line occurs: its hash ``a, b`` and ``n``."""
    lines = docs.select(F.explode(F.array_distinct(line_hashes(F.col(text), min_chars))).alias("line")).where("line IS NOT NULL")
    return cut_lineage(lines.groupBy("line.a", "line.b").agg(F.count("*").alias("n")))


def build_index(counts: DataFrame, keys_per_shard: int = KEYS_PER_SHARD) -> tuple[DataFrame, int]:
    """The shards over the lines of ``count_lines``, and their number."""
    shards = max(1, counts.count() // keys_per_shard)
    return counts.withColumn("shard", F.pmod("a", F.lit(shards))).groupBy("shard").applyInPandas(_build, SHARD), shards


def common_lines(docs: DataFrame, counts: DataFrame, min_docs: int, text: str = "text", key: str = "doc_id", min_chars: int = 1,
                 keys_per_shard: int = KEYS_PER_SHARD, frequent: int = FREQUENT) -> DataFrame:
    """For each document with lines that ``min_docs`` documents or more hold: ``doc`` (its ``identity``) and ``common``, those lines' hashes.

    A line found in very many documents would send them all to one shard. Such lines are few, so
    their counts are broadcast, and their documents pass through shards dealt at random.
    """
    index, shards = build_index(counts, keys_per_shard)
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = F.broadcast(counts.where(F.col("n") * frequent > total))
    hashes = F.array_distinct(line_hashes(F.col(text), min_chars))
    probes = docs.select(identity(key, text).alias("doc"), F.explode(hashes).alias("line")).where("line IS NOT NULL")
    probes = probes.select("doc", "line.a", "line.b").join(known, ["a", "b"], "left")
    probes = probes.withColumn("shard", F.pmod(F.when(F.col("n").isNull(), F.col("a")).otherwise(F.col("doc.a")), F.lit(shards)))
    rows = index.unionByName(probes, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", F.col("filled").isNull())
    found = rows.mapInArrow(_probe, "doc struct<a: long, b: long>, line long, n long").where(F.col("n") >= min_docs)
    return found.groupBy("doc").agg(F.collect_set("line").alias("common"))


def _without(text: pd.Series, hashes: pd.Series, common: pd.Series) -> pd.DataFrame:
    """Each text without the lines whose hash is common."""
    out = []
    for whole, own, drop in zip(text, hashes, common):
        lines = whole.split("\n")
        drop = frozenset(drop.tolist()) if drop is not None else ()
        kept = [line for line, h in zip(lines, own.tolist()) if h not in drop] if drop else lines
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(out, columns=["n_lines", "n_dropped", "text"])


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text", key: str = "doc_id",
                      keys_per_shard: int = KEYS_PER_SHARD, frequent: int = FREQUENT) -> DataFrame:
    """Every row's ``id``, ``n_lines`` before and ``n_dropped``, and its ``text`` without lines of at least ``min_chars`` characters that ``min_docs`` documents or more hold."""
    common = common_lines(docs, count_lines(docs, text, min_chars), min_docs, text, key, min_chars, keys_per_shard, frequent)
    rows = docs.select(F.col(key).alias("id"), identity(key, text).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("whole")).join(common, "doc", "left")
    hashes = F.transform(line_hashes(F.col("whole"), min_chars), lambda line: F.coalesce(line["a"], F.lit(0)))
    without = F.pandas_udf(_without, "n_lines long, n_dropped long, text string")
    return rows.select("id", without("whole", hashes, "common").alias("kept")).select("id", "kept.*")


def common_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that 10 documents or more hold: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    kept = drop_common_lines(documents(spark, folder))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What ``common_lines_job`` returns, on tables without repeated ids.
COMMON_LINES_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i FROM documents),
k AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
c AS (SELECT key FROM k WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped, sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (WHERE c.key IS NULL), '')) AS kept_sha256
FROM k LEFT JOIN c USING (key) GROUP BY doc_id
"""
