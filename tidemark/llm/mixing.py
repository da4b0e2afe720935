"""Mix sources to target weights with a multivariate hypergeometric splitting tree.

Each source is dealt into blocks of about equal size. From its target it gets a quota of block
copies: whole passes over the source, then the first blocks of a random order. A splitting tree
shares the quotas among the output shards: every node draws, without replacement, how many block
copies of each source go to its left half. A shard then takes the next blocks of each source's
order, so shards are disjoint, and its documents are shuffled inside it.

Only the plan is made on the driver. It has one row per block copy, and the block size grows with
the corpus so that there are never more than MAX_BLOCKS blocks besides one for each source.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import cut_lineage, documents

#: Runs of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"
MAX_BLOCKS = 1 << 15
#: A block has at least so many words, and a shard about so many.
BLOCK_WORDS = 50_000
SHARD_WORDS = 20_000_000
PLAN = "source string, block long, full int, rest long, shards array<int>"


def cycled_weights(sources: list[str | None], weights: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources in code point order, NULL last."""
    return dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), cycle(weights)))


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float = 2.0) -> dict[str | None, float]:
    """Split ``total`` by weight. No target is above ``most`` times its source's size; the excess goes to the others by weight."""
    names = list(sizes)
    weight, limit = np.array([float(weights[s]) for s in names]), np.array([most * sizes[s] for s in names])
    full = limit <= 0
    while not full.all():
        rate = (total - limit[full].sum()) / max(weight[~full].sum(), 1e-300)
        over = ~full & (weight * rate > limit)
        if not over.any():
            break
        full |= over
    else:
        rate = 0.0
    return {s: float(limit[i] if full[i] else weight[i] * rate) for i, s in enumerate(names)}


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Share block quotas (one number per source) among shards of equal size; returns shards x sources."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, quotas)]
    while nodes:
        first, count, own = nodes.pop()
        if count == 1:
            out[first] = own
            continue
        half, total = count // 2, int(own.sum())
        left = rng.multivariate_hypergeometric(own, total * half // count, method="marginals")
        nodes += [(first, half, left), (first + half, count - half, own - left)]
    return out


def _block(key: str, seed: int, blocks) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), blocks)


def _fill_rest(rows: pd.DataFrame) -> pd.DataFrame:
    """Pick documents of one source's last block, in random order, each that still fits what is left of the quota."""
    rows = rows.sort_values(["draw", "id"], kind="stable")
    left, taken = int(rows["rest"].iloc[0]), []
    for size in rows["words"]:
        taken.append(size <= left)
        left -= size * taken[-1]
    # One more document is taken if that brings the source nearer to its target.
    rows["taken"] = taken
    others = rows[~rows["taken"]]
    if left > 0 and len(others) and others["words"].min() < 2 * left:
        rows.loc[others["words"].idxmin(), "taken"] = True
    return rows.loc[rows["taken"], ["source", "id"]]


class Mix:
    """The plan of a mix: target words per source, and the shards that each block's copies go to."""

    def __init__(self, docs: DataFrame, weights: Callable[[list], dict] = cycled_weights, share: float = 1.5, key: str = "doc_id", source: str = "source", seed: int = 17):
        self.spark, self.key, self.source, self.seed = docs.sparkSession, key, source, seed
        sizes = cut_lineage(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words")))
        by_source = {r["source"]: int(r["words"]) for r in sizes.groupBy("source").agg(F.sum("words").alias("words")).collect()}
        self.sizes = by_source
        self.targets = share_targets(by_source, weights(list(by_source)), share * sum(by_source.values()))
        block_words = max(BLOCK_WORDS, sum(by_source.values()) / MAX_BLOCKS)
        self.blocks = {s: max(1, round(n / block_words)) for s, n in by_source.items()}
        self.by_source = self._frame([(s, by_source[s], self.targets[s], self.blocks[s]) for s in by_source], "source string, source_size long, target double, blocks long")
        self.sized = self._dealt(sizes, "source", "id")
        self._plan(self.sized.groupBy("source", "block").agg(F.sum("words").alias("words")).toPandas())

    def _frame(self, rows: list, schema: str) -> DataFrame:
        return self.spark.createDataFrame(rows, schema)

    def _dealt(self, docs: DataFrame, source: str, key: str) -> DataFrame:
        """Add each document's block and what is known of its source."""
        known = F.broadcast(self.by_source.withColumnRenamed("source", "_source"))
        return docs.join(known, F.col(source).eqNullSafe(F.col("_source"))).drop("_source").withColumn("block", _block(key, self.seed, F.col("blocks")))

    def _plan(self, blocks: pd.DataFrame) -> None:
        rng = np.random.default_rng(self.seed)
        names = sorted(self.sizes, key=lambda s: (s is None, s or ""))
        blocks["source"] = blocks["source"].where(blocks["source"].notna(), None)
        own = {s: [] for s in names}
        for source, block, words in sorted(zip(blocks["source"], blocks["block"], blocks["words"]), key=lambda r: r[1]):
            own[source].append((int(block), int(words)))
        copies, rests = {}, {}
        for s in names:
            passes, left = divmod(round(self.targets[s]), self.sizes[s]) if self.sizes[s] else (0, 0)
            order = [(b, None) for _ in range(passes) for b in rng.permutation([b for b, _ in own[s]])]
            for i in rng.permutation(len(own[s])):
                if left <= 0:
                    break
                block, words = own[s][i]
                order.append((block, None if words <= left else left))
                left -= words
            copies[s] = order
        quotas = np.array([len(copies[s]) for s in names], np.int64)
        shards = int(min(max(1, quotas.sum()), max(1, sum(self.targets.values()) // SHARD_WORDS)))
        ends = np.cumsum(split_quotas(quotas, shards, rng), axis=0)
        plan: dict = {}
        for i, s in enumerate(names):
            for at, (block, rest) in enumerate(copies[s]):
                row = plan.setdefault((s, int(block)), [0, None, []])
                row[2].append(int(np.searchsorted(ends[:, i], at, side="right")))
                row[0], row[1] = row[0] + (rest is None), rest if rest is not None else row[1]
        # A part of a block always comes last among its copies.
        self.shards, self.plan = shards, self._frame([(s, b, *row) for (s, b), row in plan.items()], PLAN)

    def assign(self, docs: DataFrame, source: str, key: str) -> DataFrame:
        """Add ``shards``: one entry for each time that the mix takes the document."""
        plan = F.broadcast(self.plan.withColumnsRenamed({"source": "_source", "block": "_block"}))
        rest = self.sized.join(plan, self.sized["source"].eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        rest = rest.where("rest IS NOT NULL").groupBy("source", "id", "rest").agg(F.sum("words").alias("words"))
        rest = rest.withColumn("draw", F.xxhash64(F.lit(self.seed + 1), "id"))
        picked = rest.groupBy("source").applyInPandas(_fill_rest, self.sized.select("source", "id").schema).select(F.col("source").alias("_s"), F.col("id").alias("_id"), F.lit(True).alias("_picked"))
        dealt = docs.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
        dealt = dealt.join(picked, F.col(source).eqNullSafe(F.col("_s")) & F.col(key).eqNullSafe(F.col("_id")), "left")
        times = F.coalesce("full", F.lit(0)) + F.coalesce("_picked", F.lit(False)).cast("int")
        return dealt.withColumn("shards", F.coalesce(F.slice("shards", 1, times), F.array().cast("array<int>"))).drop("_source", "_block", "_s", "_id", "_picked", "full", "rest")

    def report(self) -> DataFrame:
        """Words taken from each document, repeats counted: ``doc_id, size, source_size, target, taken, shards``."""
        found = self.assign(self.sized, "source", "id")
        return found.select(F.col("id").alias("doc_id"), F.col("words").alias("size"), "source_size", "target", (F.col("words") * F.size("shards")).alias("taken"), "shards")

    def rows(self, docs: DataFrame) -> DataFrame:
        """The mix itself: ``docs`` as often as they are taken, in random order inside each shard.

        The columns ``copy`` and ``shard`` are added, or replaced if ``docs`` has them.
        """
        packed = docs.select(F.col(self.key).alias("_key"), F.col(self.source).alias("_from"), F.struct(*(c for c in docs.columns if c not in ("copy", "shard"))).alias("_doc"))
        dealt = self.assign(self._dealt(packed, "_from", "_key"), "_from", "_key")
        copies = dealt.select("_key", "_doc", F.posexplode("shards").alias("copy", "shard")).select("_key", "_doc.*", "copy", "shard")
        draw = F.xxhash64(F.lit(self.seed + 2), F.col("_key"), "copy")
        # Besides the shard, a slice of its random order spreads a large shard over several tasks.
        return copies.withColumn("_draw", draw).repartitionByRange("shard", "_draw").sortWithinPartitions("shard", "_draw").drop("_draw", "_key")


def mixed_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by cycled weights, as rows with the columns of ``docs``, ``copy`` and ``shard``."""
    return Mix(docs).rows(docs)


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return Mix(documents(spark, folder)).report()
