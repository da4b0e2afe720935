"""Near-duplicate groups by an exact Jaccard join on word n-grams.

Documents and n-grams form a sparse incidence matrix; the product of the matrix with its
transpose counts the n-grams that two documents share. Only part of it is needed:

* Equal sets are one row.
* The n-grams have one order, the rarest first, by a table of counts of fixed size. Two linked sets
  share at least ``least_shared`` of their first n-grams, if each takes ``missing`` more than that,
  where ``missing`` is how many a linked set may lack. So the columns are cut to these prefixes, and
  a set with fewer prefix n-grams that other sets have drops out.
* What is left is multiplied in blocks of columns. A first pass multiplies every column with one
  row only, its leader, and joins what is linked; copies of one text thus need no product of all
  pairs. Then pairs that are still in different groups are multiplied in full.

Columns held by exactly the same rows are multiplied once and counted as often as they occur.
A pair that shares one of its sets' first columns is made in that column only, not in each of the
hundreds that long texts may share. Other pairs are counted, and dropped if they share less than the
two sizes ask for. So are pairs whose sketches differ in more bits than the n-grams in which two
linked sets may differ. Full sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import cut_lineage, documents
from tidemark.llm.tokens import SPACES, Hasher, mix, shingles, text_blocks

#: Bits of the filters that keep most n-grams and sets without a partner from being sent.
FILTER_BITS = 1 << 24
#: Counters of the table that orders n-grams by frequency, and how many of them are added up at a time.
COUNTERS, COUNTER_BLOCK = 1 << 20, 1 << 12
#: Width of a set's sketch, of its short form, and how many sets are sketched at a time.
SKETCH_BITS, SHORT_BITS, SKETCH_BLOCK = 2048, 512, 1024
#: How many of a set's columns can name the one place where a pair is made.
FIRST_COLUMNS = 32


def missing(size, percent: int):
    """How many of a set's n-grams a set linked with it may lack, at most."""
    return size - (percent * size + 99) // 100


def least_shared(size):
    """How many prefix n-grams two linked sets share at least, for the smaller one's size."""
    return 1 + size // 20


def fewest_shared(size: Column) -> Column:
    """``least_shared`` as a column."""
    return 1 + F.floor(size / 20)


def _sets(column: pa.Array, hasher: Hasher, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, n-grams, offsets) for blocks of texts; the n-grams of each text are sorted and distinct."""
    for row, data, offsets in text_blocks(column):
        hashed, first = shingles(*hasher.words(data, offsets), words)
        hashed = hashed.view(np.int64)
        hashed = hashed[np.lexsort((hashed, _owners(first)))]
        new = np.ones(len(hashed), bool)
        new[1:] = hashed[1:] != hashed[:-1]
        new[first[:-1][np.diff(first) > 0]] = True
        yield row, hashed[new], np.concatenate(([0], np.cumsum(new)))[first]


def _owners(offsets: np.ndarray) -> np.ndarray:
    """The text of each n-gram."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _set_ids(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams.view(np.uint64) + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64)))
    return (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _sketches(grams: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its n-grams falls on each of SKETCH_BITS places."""
    places, packed = (grams.view(np.uint64) >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, [np.zeros(0, np.uint8)]
    for at in range(0, len(offsets) - 1, SKETCH_BLOCK):
        own = offsets[at: at + SKETCH_BLOCK + 1]
        odd = np.bincount(_owners(own) * SKETCH_BITS + places[own[0]: own[-1]], minlength=(len(own) - 1) * SKETCH_BITS) & 1
        packed.append(np.packbits(odd.astype(np.uint8)))
    return pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(packed).view(np.int64)), SKETCH_BITS // 64).cast(pa.list_(pa.int64()))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values))


def gram_counts(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How many documents hold an n-gram, or another one on the same of the COUNTERS places."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = Hasher(SPACES), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, grams, _ in _sets(batch.column(0), hasher, words):
                np.add.at(seen, grams % COUNTERS, 1)
        blocks = seen.reshape(-1, COUNTER_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["block", "counts"])

    kind, out = "block long, counts binary", np.zeros(COUNTERS, np.int64)
    for row in docs.select(F.col(text).alias("text")).mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():
        out[row["block"] * COUNTER_BLOCK: (row["block"] + 1) * COUNTER_BLOCK] = np.frombuffer(row["counts"], np.int64)
    return out


def ngram_prefixes(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """One row per document: ``key, n`` (set size), ``set_id`` (equal for equal sets), ``centre`` and ``prefix``.

    ``centre`` is high for texts that others are copies of, as they have the n-grams that most copies have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, text, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = Hasher(SPACES), shared.value
        for batch in batches:
            for row, grams, offsets in _sets(batch.column(1), hasher, words):
                n, owner, often = np.diff(offsets), _owners(offsets), counts[grams % COUNTERS]
                length = np.minimum(missing(n, percent) + least_shared(n), n)
                first = np.arange(len(grams)) - offsets[:-1][owner] < length[owner]
                centre = np.bincount(owner, often, minlength=len(n)) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(n, pa.int64()), pa.array(_set_ids(grams, offsets)), pa.array(centre, pa.float64()),
                     _lists(grams[np.lexsort((grams, often, owner))][first], length)],
                    ["key", "n", "set_id", "centre", "prefix"])

    kind = f"key {docs.schema[key].dataType.simpleString()}, n long, set_id long, centre double, prefix array<long>"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, kind)


def bit_filter(values: DataFrame) -> np.ndarray:
    """A filter of fixed size that all values of the one column of ``values`` pass, and few others.

    It goes by the upper bits of a value, as the order by frequency favours some of the lower ones.
    """
    value, bits = F.col(values.columns[0]), np.zeros(FILTER_BITS // 64, np.int64)
    place = F.pmod(F.shiftright(value, 32), F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = values.groupBy((place / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits[found["at"]] = found["bits"]
    return bits


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values pass a ``bit_filter``."""
    at = (values >> 32) % FILTER_BITS
    return (bits[at // 64] >> (at % 64)) & 1 == 1


def shared_prefixes(rows: DataFrame) -> DataFrame:
    """``rows`` without most of the prefix n-grams that only one document has."""
    often = rows.select(F.explode("prefix").alias("gram")).groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = rows.sparkSession.sparkContext.broadcast(bit_filter(often.select("gram")))

    @F.arrow_udf("array<long>")
    def keep(prefixes: pa.Array) -> pa.Array:
        grams, sizes = prefixes.flatten().to_numpy(), prefixes.value_lengths().to_numpy()
        found = passes(shared.value, grams)
        return _lists(grams[found], np.bincount(np.repeat(np.arange(len(sizes)), sizes)[found], minlength=len(sizes)))

    return rows.withColumn("prefix", keep("prefix"))


def full_sets(docs: DataFrame, text: str, words: int, wanted: DataFrame) -> DataFrame:
    """``set_id, grams, sketch`` for the wanted sets, one row each. A bit filter leaves out most others early."""
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(wanted.select("set_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = Hasher(SPACES), shared.value
        for batch in batches:
            for _, grams, offsets in _sets(batch.column(0), hasher, words):
                ids = _set_ids(grams, offsets)
                found = passes(bits, ids)
                grams, sizes = grams[found[_owners(offsets)]], np.diff(offsets)[found]
                sketches = _sketches(grams, np.concatenate(([0], np.cumsum(sizes))))
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), _lists(grams, sizes), sketches], ["set_id", "grams", "sketch"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "set_id long, grams array<long>, sketch array<long>").join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("grams").alias("x")), "a").join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``set_id, group`` for all nodes: the smallest id that edges (a, b) lead to. Ids travel along edges and by jumps to the group's own group."""
    edges = cut_lineage(edges.union(edges.select("b", "a")).distinct())
    labels = cut_lineage(nodes.select("set_id", F.col("set_id").alias("group")))
    while True:
        near = edges.join(labels.withColumnRenamed("set_id", "b"), "b").groupBy(F.col("a").alias("set_id")).agg(F.min("group").alias("near"))
        moved = labels.join(near, "set_id", "left").select("set_id", "group", F.least("group", "near").alias("next"))
        jump = moved.select(F.col("set_id").alias("next"), F.col("next").alias("far"))
        after = cut_lineage(moved.join(jump, "next").select("set_id", "group", F.least("next", "far").alias("next")))
        labels = after.select("set_id", F.col("next").alias("group"))
        if after.where("next != group").isEmpty():
            return labels


def size_bound(a: Column, b: Column, percent: int) -> Column:
    """Whether two set sizes allow a link."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def may_differ(a: Column, b: Column, percent: int) -> Column:
    """In how many n-grams two linked sets of these sizes may differ, at most."""
    return a + b - 2 * F.ceil((a + b) * percent / (100 + percent) - 1e-6)


def short_sketch(sketch: str) -> Column:
    """The sketch with SHORT_BITS places that the same n-grams give."""
    size = SHORT_BITS // 64
    return F.array(*[reduce(Column.bitwiseXOR, [F.col(sketch)[j] for j in range(i, SKETCH_BITS // 64, size)]) for i in range(size)])


def sketches_allow(a: str, b: str, bound: Column) -> Column:
    """Whether the sketches ``a`` and ``b`` (with ``short_a`` and ``short_b``) differ in no more than ``bound`` bits: never more than the n-grams in which their sets do."""
    short = sum((F.bit_count(F.col(f"short_{a}")[i].bitwiseXOR(F.col(f"short_{b}")[i])) for i in range(SHORT_BITS // 64)), F.lit(0))
    whole = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return (short <= bound) & (whole <= bound)


def pruned(columns: DataFrame, percent: int) -> DataFrame:
    """Drop the columns (set_id, n, centre, gram) that one set only has, and then sets with too few left to be linked."""
    shared = columns.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1").select("gram")
    columns = columns.join(shared, "gram")
    enough = columns.groupBy("set_id", "n").agg(F.count("*").alias("shared"))
    # A partner may be smaller, but not by more than the similarity allows.
    return columns.join(enough.where(F.col("shared") >= fewest_shared(F.ceil(F.col("n") * percent / 100))).select("set_id"), "set_id", "left_semi")


def first_columns(columns: DataFrame, percent: int) -> DataFrame:
    """``set_id, firsts`` (its first FIRST_COLUMNS columns) for the sets with enough columns (set_id, n, gram, columns) left to be linked."""
    own = columns.groupBy("set_id", "n").agg(F.sum("columns").alias("shared"), F.slice(F.array_sort(F.collect_list("gram")), 1, FIRST_COLUMNS).alias("firsts"))
    return own.where(F.col("shared") >= fewest_shared(F.ceil(F.col("n") * percent / 100))).select("set_id", "firsts")


def meetings(columns: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Where sets a and b of different groups that may be linked meet, from columns (set_id, n, group, gram, columns) and ``set_id, sketch``.

    Sets that share one of their first columns meet in the lowest of these only (``once``), all others in each column that they share.
    """
    own = sketches.select("set_id", "sketch", short_sketch("sketch").alias("short_sketch")).join(first_columns(columns, percent), "set_id")
    left = columns.join(own, "set_id")
    other = left.select("gram", *[F.col(c).alias(name) for c, name in (("set_id", "b"), ("n", "m"), ("group", "other"), ("sketch", "other_sketch"), ("short_sketch", "short_other_sketch"), ("firsts", "other_firsts"))])
    near = size_bound(F.col("n"), F.col("m"), percent) & sketches_allow("sketch", "other_sketch", may_differ(F.col("n"), F.col("m"), percent))
    place = F.array_min(F.array_intersect("firsts", "other_firsts"))
    met = left.withColumnRenamed("set_id", "a").join(other, "gram").where((F.col("a") < F.col("b")) & (F.col("group") != F.col("other")) & near & (F.coalesce(place, "gram") == F.col("gram")))
    return met.select("a", "b", "columns", F.least("n", "m").alias("least"), place.isNotNull().alias("once"))


def group_sets(rows: DataFrame, docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """``set_id, group`` for the sets that may have a partner."""
    able = shared_prefixes(rows.where("n > 0").select("set_id", "n", "centre", "prefix"))
    distinct = cut_lineage(able.where(F.size("prefix") >= fewest_shared(F.ceil(F.col("n") * percent / 100))).dropDuplicates(["set_id"]))
    columns = cut_lineage(pruned(distinct.select("set_id", "n", "centre", F.explode("prefix").alias("gram")), percent))
    wanted = cut_lineage(columns.select("set_id").distinct())
    # Products with one row only: in each column, the most central one.
    leaders = columns.groupBy("gram").agg(F.max_by("set_id", F.struct("centre", "set_id")).alias("a"))
    met = columns.join(leaders, "gram").where("set_id != a").groupBy("a", F.col("set_id").alias("b")).agg(F.count("*").alias("overlap"))
    best = cut_lineage(met.groupBy("b").agg(F.max_by("a", F.struct("overlap", "a")).alias("a")).select("a", "b"))
    sets = cut_lineage(full_sets(docs, text, words, wanted))
    edges = cut_lineage(linked(best, sets, percent))
    # Full products, of columns with rows in several groups, and of pairs in different groups. Columns with the same rows are multiplied once.
    placed = columns.drop("centre").join(components(wanted, edges), "set_id")
    held = [F.bit_xor(F.xxhash64(F.lit(seed), "set_id")).alias(f"held_{seed}") for seed in range(2)]
    mixed = placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"), *held).where("low != high")
    mixed = mixed.groupBy("held_0", "held_1").agg(F.min("gram").alias("gram"), F.count("*").alias("columns")).select("gram", "columns")
    met = meetings(cut_lineage(placed.join(mixed, "gram")), sets, percent)
    overlaps = met.groupBy("a", "b").agg(F.sum("columns").alias("overlap"), F.min("least").alias("least"), F.max("once").alias("once"))
    return components(wanted, edges.union(linked(overlaps.where(F.col("once") | (F.col("overlap") >= fewest_shared(F.col("least")))).select("a", "b"), sets, percent)))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``<key>, n_shingles, component_id`` (smallest key that links lead to, its own included).

    Words are runs of characters other than white space, with A to Z lower-cased. A text with fewer
    than ``words`` words is one n-gram; a NULL or blank text has none and is linked with nothing.
    """
    rows = cut_lineage(ngram_prefixes(docs, key, text, words, percent))
    labels = group_sets(rows, docs, text, words, percent)
    placed = rows.select("key", "n", "set_id").join(labels, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = placed.where("n > 0").groupBy("group").agg(F.min("key").alias("least"))
    return placed.join(smallest, "group", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def near_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles: ``doc_id, n_shingles, component_id``."""
    return near_groups(documents(spark, folder), words=4, percent=85)
