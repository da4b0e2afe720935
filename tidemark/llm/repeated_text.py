"""Remove long byte strings that occur more than once, with a run-length compressed suffix index.

A string of LENGTH bytes is a window. Each window has an anchor: the smallest hash of its GRAM-byte
strings. Equal windows have equal anchors, so only text around anchors that occur more than once
can repeat. Neighbouring windows with their anchor in one place form a stretch; a stretch that occurs twice as a
whole repeats throughout. The other stretches of repeated anchors go, once each, into indexes that
hold all stretches of their anchors.

An index is the Burrows-Wheeler transform of its stretches, of which only the runs matter: the
longest match of a suffix with its neighbour in sorted order is measured at the ends of runs, and
elsewhere it is one byte shorter than that of the suffix one byte before. One pass over the text
thus streams all matching lengths, and those of LENGTH or more are repeats.

Texts are UTF-8 bytes, NULL is empty, and matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import cut_lineage, documents, free_shuffles
from tidemark.llm.tokens import Hasher, text_blocks

LENGTH, GRAM = 200, 32
#: Bits for a position in a block of texts; the longest text has fewer bytes than they can count.
PLACE_BITS = np.uint64(31)
#: Bytes of stretches in an index, about.
INDEX_BYTES = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and content hash of every stretch."""
    n, width = len(data) - LENGTH + 1, LENGTH - GRAM + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    sums = hasher.prefix_sums(data)
    grams = (sums[GRAM:] - sums[:-GRAM]) * hasher.inverse[: len(data) - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # Minimum of each ``width`` neighbours, from running minima of blocks in both directions. The low
    # bits hold the position: equal windows then agree on the place of their anchor, too.
    table = np.full((-(-len(grams) // width) + 1) * width, np.iinfo(np.uint64).max, np.uint64)
    table[: len(grams)] = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    table = table.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    places = np.minimum(behind[:n], ahead[width - 1: width - 1 + n])
    cut = np.ones(n + 1, bool)
    np.not_equal(places[1:], places[:-1], out=cut[1:-1])
    cut[offsets[offsets < n]] = True
    last = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])  # windows from here to the next document would cross into it
    cut[last[last < n]] = True
    bounds = np.flatnonzero(cut)
    starts, counts = bounds[:-1], np.diff(bounds)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + LENGTH <= offsets[doc + 1]
    starts, counts = starts[inside], counts[inside]
    anchors = grams[(places[starts] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)]
    return starts, counts, anchors.view(np.int64), hasher.ranges(sums, starts, starts + counts + LENGTH - 1).view(np.int64)


def text_stretches(docs: DataFrame) -> DataFrame:
    """One row per document of (key, digest, text): key, digest, and its stretches."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("count", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(b"", lower=False)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, counts, anchors, contents = stretches(data, offsets, hasher)
                ends = np.searchsorted(starts, offsets)
                place = starts - np.repeat(offsets[:-1], np.diff(ends))
                own = pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(counts.astype(np.int32)), pa.array(anchors), pa.array(contents)], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), own)], ["digest", "stretches"])

    return docs.select("digest", "text").mapInArrow(run, "digest string, stretches array<struct<start: int, count: int, anchor: long, content: long>>")


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorted suffixes of joined strings; ``ends`` has the end of each byte's own string. Equal suffixes are in text order."""
    n = len(text)
    at = np.arange(n)
    key = np.zeros(n, np.int64)
    for step in range(7):  # 7 bytes of 9 bits each; 0 stands for what is past the end
        own = np.zeros(n, np.int64)
        own[: n - step] = text[step:].astype(np.int64) + 1
        own[at + step >= ends] = 0
        key = key << 9 | own
    order = np.argsort(key, kind="stable")
    slots, keys = np.arange(n), key[order]  # places in the order that are not final, and what they were sorted by
    rank, reach, longest = np.empty(n, np.int64), 7, int((ends - at).max())
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        group = np.cumsum(new) - 1
        rank[order[slots]] = slots[new][group]
        tied = np.bincount(group)[group] > 1
        slots = slots[tied]
        if reach >= longest or not len(slots):
            return order
        left = order[slots]
        near = left + reach
        keys = rank[left] * (n + 1) + np.where(near < ends[left], rank[np.minimum(near, n - 1)] + 1, 0)
        again = np.argsort(keys, kind="stable")
        order[slots], keys = left[again], keys[again]
        reach *= 2


def matching_lengths(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length of the longest match of each suffix with another one."""
    n = len(text)
    order = suffix_order(text, ends)
    first = np.concatenate(([True], ends[1:] != ends[:-1]))
    # The transform: the byte before each suffix. A string's first byte has a letter of its own before it.
    before = np.where(first, 256 + np.arange(n), np.concatenate(([0], text[:-1])))[order]
    best = np.zeros(n, np.int64)
    at = np.arange(n)
    eights = np.ndarray(n, "<u8", np.concatenate((text, np.zeros(7, np.uint8))), strides=1)  # the 8 bytes from each byte on
    for here, near in ((order[1:], order[:-1]), (order[:-1], order[1:])):
        run_end = before[1:] != before[:-1]
        sampled, other = here[run_end], near[run_end]
        same, going = np.zeros(len(sampled), np.int64), np.arange(len(sampled))
        room = np.minimum(ends[sampled] - sampled, ends[other] - other)
        while len(going):
            going = going[same[going] + 8 <= room[going]]
            going = going[eights[sampled[going] + same[going]] == eights[other[going] + same[going]]]
            same[going] += 8
        going = np.arange(len(sampled))
        while len(going):
            going = going[same[going] < room[going]]
            going = going[text[sampled[going] + same[going]] == text[other[going] + same[going]]]
            same[going] += 1
        reach = np.zeros(n, np.int64)
        reach[sampled] = sampled + same
        np.maximum(best, np.maximum.accumulate(reach) - at, out=best)
    return best


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated windows of one index's stretches, as runs (from, to) of window numbers."""
    text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    sizes = rows["bytes"].map(len).to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    hit = np.concatenate(([False], matching_lengths(text, ends) >= LENGTH, [False]))
    edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    # A string ends with LENGTH - 1 bytes that begin no window, so runs never reach the next one.
    owner = np.searchsorted(starts, edges[:, 0], side="right") - 1
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[owner], "content": rows["content"].to_numpy()[owner], "low": (edges[:, 0] - starts[owner]).astype(np.int32), "high": (edges[:, 1] - starts[owner]).astype(np.int32)})


def cut_out(texts: DataFrame) -> DataFrame:
    """Bytes of the wanted stretches of each text (text, wanted): ``anchor, content, bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, contents, cuts = [], [], []
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                data = text.as_py().encode()
                for w in wanted:
                    anchors.append(w["anchor"])
                    contents.append(w["content"])
                    cuts.append(data[w["start"]: w["start"] + w["count"] + LENGTH - 1])
            yield pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(contents, pa.int64()), pa.array(cuts, pa.binary())], ["anchor", "content", "bytes"])

    return texts.select("text", "wanted").mapInArrow(run, "anchor long, content long, bytes binary")


def repeated_anchors(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``row, digest`` of all texts, and ``row, start, count, anchor, content`` of the stretches whose anchor occurs more than once."""
    found = cut_lineage(text_stretches(docs).withColumn("row", F.monotonically_increasing_id()))
    rows = found.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    anchors = rows.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1").select("anchor")
    return cut_lineage(found.select("row", "digest")), cut_lineage(rows.join(anchors, "anchor", "left_semi"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``digest, spans`` for the texts of ``docs`` (digest, text) with repeats: an array of (start, end) bytes."""
    digests, rows = repeated_anchors(docs)
    contents = cut_lineage(rows.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "count")).alias("at")))
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    single = contents.join(kinds, "anchor", "left_semi").select("anchor", "content", "at.*")
    size = single.agg(F.sum(F.col("count") + LENGTH)).first()[0] or 0
    wanted = single.join(digests, "row").groupBy("digest").agg(F.collect_list(F.struct("anchor", "content", "start", "count")).alias("wanted"))
    texts = cut_lineage(cut_out(docs.join(wanted, "digest")).dropDuplicates(["anchor", "content"]))
    indexed = texts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(1 + size // INDEX_BYTES)).alias("index")).applyInPandas(_index, "anchor long, content long, low int, high int")
    whole = contents.where("copies > 1").select("anchor", "content", F.lit(0).alias("low"), F.col("at.count").alias("high"))
    hits = indexed.unionByName(whole).groupBy("anchor", "content").agg(F.collect_list(F.struct("low", "high")).alias("hits"))
    spans = rows.join(hits, ["anchor", "content"]).select("row", "start", F.explode("hits").alias("hit"))
    spans = spans.select("row", F.struct((F.col("start") + F.col("hit.low")).alias("start"), (F.col("start") + F.col("hit.high") + LENGTH - 1).alias("end")).alias("span"))
    # Equal texts have equal spans, so one row of each is enough.
    first = digests.groupBy("digest").agg(F.min("row").alias("row"))
    return cut_lineage(spans.join(first, "row").groupBy("digest").agg(F.collect_set("span").alias("spans")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_bytes, n_removed, n_spans, kept``: the bytes of each text outside repeats, and what was removed."""
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, kept, reach, removed, count = text.encode(), [], 0, 0, 0
                for span in sorted(spans or (), key=lambda s: (s["start"], s["end"])):
                    if span["start"] > reach or not count:
                        kept.append(data[reach: span["start"]])
                        count += 1
                        reach = span["start"]
                    removed += max(0, span["end"] - reach)
                    reach = max(reach, span["end"])
                out.append((len(data), removed, count, b"".join([*kept, data[reach:]])))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([o[i] for o in out], pa.int64()) for i in range(3)), pa.array([o[3] for o in out], pa.binary())], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(texts)
    free_shuffles(docs.sparkSession)
    placed = texts.join(spans, "digest", "left").select("key", "text", "spans")
    return placed.mapInArrow(run, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return remove_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
