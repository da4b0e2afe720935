"""Benchmark decontamination with a distributed positional inverted index of the training tokens.

Test items are cut into windows of WINDOW consecutive words; a shorter item is one window. The
index stores postings (term, document, position) of the training tokens that could lie in a
window: those in an unbroken run, at least as long as a window, of word pairs that test items
also have. Everything else can't match and isn't stored. For each window, the postings of its
rarest term are intersected with those of its second rarest, adjusted by their distance; what is
left is compared word by word.

Test items go to the tasks in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidemark.llm.text import cut_lineage, documents
from tidemark.llm.tokens import NOT_WORD, Hasher, shingles, text_blocks
from tidemark.sources.tables import read_table

WINDOW = 13
#: Bytes of test items that go to the tasks at a time.
BLOCK_BYTES = 32_000_000
RUNS = "n_words long, runs array<struct<size: int, start: int, terms: array<long>>>"


@F.arrow_udf(ArrayType(LongType()))
def term_hashes(column: pa.Array) -> pa.Array:
    """Hashes of a text's words, in order, with A to Z lower-cased."""
    hasher, parts = Hasher(NOT_WORD), []
    for _, data, offsets in text_blocks(column):
        words, first = hasher.words(data, offsets)
        parts.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(words.view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Windows of test items (item_id, terms): ``item_id, size, terms``. Equal windows of an item count once."""
    size_of = F.least(F.size("terms"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("terms") - F.col("size") + 1)
    return items.where(F.size("terms") > 0).withColumn("size", size_of).select("item_id", "size", "terms", F.explode(starts).alias("at")).select("item_id", "size", F.slice("terms", F.col("at"), F.col("size")).alias("terms")).distinct()


class _Runs:
    """Finds runs of words whose neighbouring pairs all occur in test items with windows of one size.

    Each of up to ``slop`` inserted, missing or changed words may break two pairs and cut a word off at an end.
    """

    def __init__(self, items: list[np.ndarray], size: int, slop: int = 0):
        self.size, self.slop, self.by = size, slop, 2 if size > 2 * slop + 1 else 1
        words = np.concatenate(items)
        hashed, _ = shingles(words, np.cumsum([0, *map(len, items)]), self.by)
        self.known = np.unique(hashed)
        self.seen = np.zeros(1 << 22, bool)  # most pairs are ruled out by 22 bits of their hash
        self.seen[hashed >> np.uint64(42)] = True

    def find(self, hashed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 word of each run, for the hashed pairs (or words) of all documents."""
        maybe = np.flatnonzero(self.seen[hashed >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.known, hashed[maybe]), len(self.known) - 1)
        at = maybe[self.known[place] == hashed[maybe]]
        if not len(at):
            return at, at
        doc = np.searchsorted(first, at, side="right")
        cut = np.flatnonzero((np.diff(at) > 2 * self.slop + 1) | (np.diff(doc) != 0)) + 1
        starts, ends = at[np.r_[0, cut]], at[np.r_[cut - 1, len(at) - 1]] + self.by
        long = ends - starts >= self.size - 2 * self.slop
        return starts[long], ends[long]


def index_runs(docs: DataFrame, items: list[tuple[int, np.ndarray]], slop: int = 0) -> DataFrame:
    """For each document of ``docs`` (row, key, text): row, key, its number of words, and the runs of terms to index.

    ``items`` are pairs of a window size and an item's terms. Proximity search needs an index with its ``slop``.
    """
    by_size: dict[int, list[np.ndarray]] = {}
    for size, terms in items:
        by_size.setdefault(size, []).append(terms)
    shared = docs.sparkSession.sparkContext.broadcast(by_size)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, finders = Hasher(NOT_WORD), [_Runs(own, size, slop) for size, own in shared.value.items()]
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                words, first = hasher.words(data, offsets)
                runs: list[list[dict]] = [[] for _ in range(len(first) - 1)]
                for finder in finders:
                    hashed, own = shingles(words, first, finder.by)
                    for start, end in zip(*finder.find(hashed, own)):
                        doc = int(np.searchsorted(own, start, side="right")) - 1
                        begin = max(int(first[doc]), int(first[doc] + start - own[doc]) - 2 * slop)
                        stop = min(int(first[doc + 1]), int(first[doc] + end - own[doc]) + 2 * slop)
                        runs[doc].append({"size": finder.size, "start": begin - int(first[doc]), "terms": words[begin: stop].view(np.int64)})
                ids = [batch.column(i).slice(row, len(runs)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(np.diff(first)), pa.array(runs, kind)], ["row", "key", "n_words", "runs"])

    kind = pa.list_(pa.struct({"size": pa.int32(), "start": pa.int32(), "terms": pa.list_(pa.int64())}))
    return docs.select("row", "key", "text").mapInArrow(find, f"row long, key {docs.schema['key'].dataType.simpleString()}, {RUNS}")


def postings(indexed: DataFrame) -> DataFrame:
    """The inverted index, one row per token: ``size, term, row, position``."""
    runs = indexed.select("row", F.explode("runs").alias("run"))
    return runs.select("row", "run.size", "run.start", F.posexplode("run.terms").alias("at", "term")).select("size", "term", "row", (F.col("start") + F.col("at")).alias("position"))


def rarest_terms(tests: DataFrame, index: DataFrame, slop: int = 0) -> DataFrame:
    """For each window, its two rarest terms and their places: ``rare`` and ``next`` (equal for windows of one word).

    Windows with more than ``slop`` terms that the index lacks can't occur and are left out. With a
    ``slop``, there is a row for each pair of the ``slop`` + 2 rarest terms: two of them are always left.
    """
    found = index.groupBy("size", "term").agg(F.count("*").alias("n"))
    tests = tests.withColumn("window", F.monotonically_increasing_id())
    places = tests.select("*", F.posexplode("terms").alias("place", "term")).join(found, ["size", "term"])
    ranked = places.groupBy("window", "item_id", "size", "terms").agg(F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("ranked"))
    if slop:
        few = F.slice("ranked", 1, slop + 2)
        pairs = ranked.where(F.size("ranked") >= F.greatest(F.col("size") - slop, F.least(F.col("size"), F.lit(2)))).select("*", F.explode(few).alias("rare")).select("*", F.explode(few).alias("next"))
        return pairs.where("rare < next OR size = 1").select("item_id", "size", "terms", "rare", "next")
    return ranked.where(F.size("ranked") == F.col("size")).select("item_id", "size", "terms", F.col("ranked")[0].alias("rare"), F.get("ranked", F.least(F.lit(1), F.col("size") - 1)).alias("next"))


def phrase_matches(indexed: DataFrame, tests: DataFrame) -> DataFrame:
    """Every occurrence of a window in a document: ``row, item_id, start, size``."""
    index = postings(indexed)
    chosen = cut_lineage(rarest_terms(tests, index))
    first = chosen.select("*", F.col("rare.term").alias("term")).join(index, ["size", "term"])
    first = first.select("item_id", "size", "terms", "row", (F.col("position") - F.col("rare.place")).alias("start"), F.col("next.term").alias("term"), (F.col("position") - F.col("rare.place") + F.col("next.place")).alias("position"))
    both = first.join(index, ["size", "term", "row", "position"], "left_semi")
    runs = indexed.select("row", F.explode("runs").alias("run")).select("row", "run.size", F.col("run.start").alias("begin"), F.col("run.terms").alias("words"))
    inside = both.join(runs, ["row", "size"]).where("start >= begin AND start + size <= begin + size(words)")
    return inside.where(F.slice("words", (F.col("start") - F.col("begin") + 1).cast("int"), F.col("size")) == F.col("terms")).select("row", "item_id", "start", "size")


def proximity_matches(indexed: DataFrame, tests: DataFrame, slop: int) -> DataFrame:
    """Documents where two of a window's ``slop`` + 2 rarest terms stand up to ``slop`` words nearer or farther than in the window.

    ``indexed`` must be made with the same ``slop``: ``row, item_id, start, off``.
    """
    index = postings(indexed)
    first = rarest_terms(tests, index, slop).select("*", F.col("rare.term").alias("term")).join(index, ["size", "term"])
    first = first.select("item_id", "size", "row", (F.col("position") - F.col("rare.place")).alias("start"), F.col("next.term").alias("term"), F.col("next.place").alias("place"))
    near = first.join(index, ["size", "term", "row"]).withColumn("off", F.col("position") - F.col("start") - F.col("place"))
    return near.where(F.abs("off") <= slop).select("row", "item_id", "start", "off").distinct()


def covered(spans: Column) -> Column:
    """Number of words inside any of the spans, an array of (start, size)."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))

    def add(state: Column, span: Column) -> Column:
        end = (span["start"] + span["size"]).cast("long")
        return F.struct((state["n"] + F.greatest(F.lit(0).cast("long"), end - F.greatest(state["reach"], span["start"].cast("long")))).alias("n"), F.greatest(state["reach"], end).alias("reach"))

    return F.aggregate(F.sort_array(spans), zero, add)["n"]


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that lie in test items: ``row, <key>, n_words, n_hit, items``.

    A NULL text has no words. Items without an id still count as hits, but aren't listed.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    tests = cut_lineage(items.select(F.col("item_id").cast("string").alias("item_id"), term_hashes(F.coalesce("text", F.lit(""))).alias("terms")).where(F.size("terms") > 0))
    blocks = max(1, -(-8 * (tests.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_bytes))
    if blocks > 1:
        rows = cut_lineage(rows)  # every pass must see the same row numbers
    words, found = None, None
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block)
        local = [(min(len(r[0]), WINDOW), np.array(r[0], np.int64).view(np.uint64)) for r in own.select("terms").distinct().collect()]
        indexed = cut_lineage(index_runs(rows, local))
        matches = phrase_matches(indexed, windows(own))
        words, found = words or indexed.select("row", "key", "n_words"), matches if found is None else found.unionByName(matches)
    hits = found.groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("spans"), F.collect_set("item_id").alias("items"))
    return words.join(hits, "row", "left").select("row", F.col("key").alias(key), "n_words", F.coalesce(covered(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"), F.coalesce(F.sort_array("items"), F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth or more of a document's words lie in test items."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
