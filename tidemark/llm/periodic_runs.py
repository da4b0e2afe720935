"""Periodic runs of words: passages that repeat themselves three times or more in a row.

A run is a stretch of consecutive words with smallest period q, so that words q apart are
identical. It holds at least 24 words and 3 periods, and no neighbouring word extends it.

Periods are searched by octave, from B to 2B - 1 words. For each octave a text is cut into tiles
that overlap by a few B and are solved independently. Every B-th word of a tile is a boundary. The
Z-function of a boundary, the length over which the words from it on are repeated q words later,
tells for each q of the octave whether the block up to the next boundary recurs. A run is long
enough to hold such a block. At both ends of a chain of blocks the exact length follows from range
hashes. A tile yields fragments of runs: they are shuffled by document and period, and fragments
that touch are stitched. Where several periods give the same stretch, the smallest is the run's.

A NULL or empty text has no runs. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import identity
from tidemark.llm.tokens import Hasher, mix, text_blocks

LEAST, REPEATS = 24, 3
#: The first octave holds the periods 1 to 2 * BLOCK - 1. Any run then covers a whole block and its repeat.
BLOCK = LEAST // REPEATS
TILE = 1 << 17
#: Two primes below 2^31. Their products fit into 64 bits.
PRIMES = ((1 << 31) - 1, (1 << 31) - 19)


class RangeHash:
    """Equality of word ranges through polynomial hashes modulo two primes, with memory in proportion to the words."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(PRIMES, (1_000_003_111, 1_500_450_271)):
            powers = np.ones(1, np.uint64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
            self.powers.append(powers)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(words % np.uint64(prime) * powers[: len(words)] % np.uint64(prime))]))

    def same(self, start: np.ndarray, shift: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``start`` recur ``shift`` words later."""
        equal = np.ones(len(start), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            first, second = ((sums[at + size] - sums[at]) % np.uint64(prime) for at in (start, start + shift))
            equal &= first * powers[shift] % np.uint64(prime) == second
        return equal


def extend(ranges: RangeHash, at: np.ndarray, shift: np.ndarray, limit: np.ndarray, block: int, way: int) -> np.ndarray:
    """How many words next to ``at`` recur ``shift`` words later, at most ``limit`` and 2 * ``block`` - 1. ``way`` is 1 for words from ``at`` on, -1 for those before it."""
    length, step = np.zeros(len(at), np.int64), 1 << (block.bit_length() - 1)
    while step:
        fits = np.flatnonzero(length + step <= limit)
        start = at[fits] + length[fits] if way > 0 else at[fits] - length[fits] - step
        length[fits] += step * ranges.same(start, shift[fits], step)
        step >>= 1
    return length


def solve(words: np.ndarray, names: np.ndarray, ranges: RangeHash, block: int, core: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments of one tile: period q and the range of words that recur q words later.

    ``names[i]`` stands for the ``block`` words from i on; ``core`` bounds the tile's boundaries.
    """
    first, last = core
    found = []
    for shift in ((0, block) if block == BLOCK else (block,)):  # a word at shift + 0 .. block - 1 after its boundary
        boundary = np.arange(first, min(last, len(names)), block)
        stop = min(boundary[-1] + block + shift, len(names)) if len(boundary) else 0
        later = names[first + shift: stop]
        hit = np.flatnonzero(later == np.repeat(names[boundary], block)[: len(later)])
        found.append((first + hit // block * block, hit % block + shift))
    start, shift = (np.concatenate(part) for part in zip(*found))
    start, shift = start[shift > 0], shift[shift > 0]
    order = np.lexsort((start, shift))
    start, shift = start[order], shift[order]
    head = np.append(True, (np.diff(shift) != 0) | (np.diff(start) != block))[: len(start)]
    tail = np.append(head[1:], True)[: len(start)]
    begin, end, shift = start[head], start[tail] + block, shift[head]
    begin = begin - extend(ranges, begin, shift, begin, block, -1)
    end = end + extend(ranges, end, shift, len(words) - end - shift, block, 1)
    whole = end - begin + shift >= np.maximum(LEAST, REPEATS * shift)
    kept = whole | (begin <= first) | (end >= last)
    return shift[kept], begin[kept], end[kept]


def fragments(words: np.ndarray, longest: int, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Fragments of all tiles of all octaves whose periods fit into ``longest`` words."""
    names, block = words, 1
    ranges = None
    while REPEATS * block <= longest:
        if block >= BLOCK:
            for first in range(0, len(words), core := -(-max(tile, 4 * block) // block) * block):
                if ranges is None:
                    ranges = RangeHash(words)
                yield solve(words, names, ranges, block, (first, first + core))
        names = mix(names[: max(0, len(names) - block)] * np.uint64(0x9E3779B97F4A7C15) + mix(names[block:] ^ np.uint64(block)))
        block *= 2


def run_fragments(docs: DataFrame, text: str = "text", key: str = "doc_id", tile: int = TILE) -> DataFrame:
    """Each document's fragments: ``doc`` (its ``identity``), ``period``, and words ``start`` to ``stop`` - 1 that recur a period later."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=False)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words, first = hasher.words(data, offsets)
                sizes = np.diff(first)
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                words = mix(words + mix(owner + np.uint64(1)))  # words of different texts never match
                for period, start, stop in fragments(words, int(sizes.max(initial=0)), tile):
                    at = np.searchsorted(first, start, side="right") - 1
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + at)), pa.array(period), pa.array(start - first[at]), pa.array(stop - first[at])],
                                                     names=["doc", "period", "start", "stop"])

    return docs.select(identity(key, text).alias("doc"), text).mapInArrow(search, "doc struct<a: long, b: long>, period long, start long, stop long")


def stitch(found: DataFrame) -> DataFrame:
    """Join fragments that touch, and keep the runs: one row per document with ``runs``, by start, then period."""
    own = Window.partitionBy("doc", "period").orderBy("start", "stop")
    reach = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("fresh", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    parts = parts.withColumn("part", F.sum("fresh").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy("doc", "period", "part").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    whole = whole.where(F.col("length") >= F.greatest(F.lit(LEAST), REPEATS * F.col("period")))
    smallest = whole.groupBy("doc", "start", "length").agg(F.min("period").alias("period"))
    return smallest.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapsed(text: pd.Series, runs: pd.Series) -> pd.Series:
    """Each text's words joined by one space, without those of a run after its first period."""
    out = []
    for whole, own in zip(text, runs):
        words = (whole or "").encode().split()
        if own is not None:
            change = np.zeros(len(words) + 1, np.int64)
            for run in own:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append(b" ".join(words).decode())
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", tile: int = TILE) -> DataFrame:
    """Every row's ``id``, its ``runs`` (start, period and length in words; NULL if it has none) and its ``text`` with each run cut to its first period."""
    runs = stitch(run_fragments(docs, text, key, tile))
    rows = docs.select(F.col(key).alias("id"), identity(key, text).alias("doc"), F.col(text).alias("whole")).join(runs, "doc", "left")
    return rows.select("id", "runs", F.pandas_udf(_collapsed, "string")("whole", "runs").alias("text"))


def strongest(runs: Column) -> Column:
    """The run with most repeats, compared exactly; of equal ones the first, then the one with the smallest period."""
    def more(left: Column, right: Column) -> Column:
        ahead = left["length"] * right["period"] - right["length"] * left["period"]
        return (F.when(ahead != 0, -F.signum(ahead)).when(left["start"] != right["start"], F.signum(left["start"] - right["start"]))
                .otherwise(F.signum(left["period"] - right["period"])).cast("int"))
    return F.get(F.array_sort(runs, more), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    best = strongest(F.col("runs"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumns({"best": best, "listed": F.coalesce(F.array_join(lines, ""), F.lit(""))})
    return found.select(F.col("id").alias("doc_id"), F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
