"""Temporal, band and co-occurrence joins built from equi-joins, windows and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_micros, time_bucket

#: Slices of the items in a co-occurrence count, at least, so that few items keep many tasks busy too.
LEAST_SLICES = 8


def asof_join(facts: DataFrame, versions: DataFrame, key: str, fact_ts: str, version_ts: str,
              version_seq: str, version_cols: Sequence[str], *, bucket_seconds: int = 3600,
              version_name: str = "version") -> DataFrame:
    """Attach to each fact the newest version of its key with ``version_ts <= fact_ts``.

    Among versions with equal time the greater ``version_seq`` wins. Facts with no such
    version, or a NULL key, are dropped. The version is carried as one struct column
    ``version_name`` (fields ``version_cols``), so a NULL attribute of the newest version
    stays NULL instead of being filled from an older one.

    Plan: time buckets split each key. The version in force when a bucket opens is a
    running max over the small (key, bucket) table; inside a bucket, facts and versions
    are merged by one window over (key, bucket). No key's history sits in one task.
    """
    fields = list(dict.fromkeys([version_ts, version_seq, *version_cols]))
    vstruct = F.struct(*[F.col(c) for c in fields])
    f = facts.where(F.col(key).isNotNull()).withColumn("_bkt", time_bucket(fact_ts, bucket_seconds))
    v = (versions.where(F.col(key).isNotNull() & F.col(version_ts).isNotNull())
                 .select(F.col(key).alias("_key"), vstruct.alias("_ver"),
                         time_bucket(version_ts, bucket_seconds).alias("_bkt")))

    # Version in force at each bucket's start, for every bucket holding facts.
    v_last = v.groupBy("_key", "_bkt").agg(F.max("_ver").alias("_vlast"))
    f_bkts = f.groupBy(F.col(key).alias("_key"), "_bkt").agg(F.lit(True).alias("_has_facts"))
    grid = v_last.join(f_bkts, ["_key", "_bkt"], "full")
    before = Window.partitionBy("_key").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    opening = (grid.withColumn("_open", F.max("_vlast").over(before))
                   .where(F.col("_has_facts"))
                   .select(F.col("_key").alias("_okey"), F.col("_bkt").alias("_obkt"), "_open"))

    # Inside each bucket: merge versions (kind 0) before facts (kind 1) at equal times.
    fx = (f.withColumn("_kind", F.lit(1))
           .withColumn("_ord_ts", F.col(fact_ts))
           .withColumn("_ord_seq", F.lit(None).cast("bigint"))
           .withColumn("_ver", F.lit(None).cast(v.schema["_ver"].dataType)))
    vx = (v.withColumnRenamed("_key", key)
           .withColumn("_kind", F.lit(0))
           .withColumn("_ord_ts", F.col("_ver").getField(version_ts))
           .withColumn("_ord_seq", F.col("_ver").getField(version_seq).cast("bigint")))
    u = fx.unionByName(vx, allowMissingColumns=True)
    w = (Window.partitionBy(key, "_bkt").orderBy("_ord_ts", "_kind", "_ord_seq")
               .rowsBetween(Window.unboundedPreceding, 0))
    merged = (u.withColumn("_inb", F.last("_ver", ignorenulls=True).over(w))
               .where(F.col("_kind") == 1))
    on = (merged[key] == opening["_okey"]) & (merged["_bkt"] == opening["_obkt"])
    out = (merged.join(opening, on, "left")
                 .withColumn(version_name, F.coalesce(F.col("_inb"), F.col("_open")))
                 .where(F.col(version_name).isNotNull()))
    drop = ["_bkt", "_kind", "_ord_ts", "_ord_seq", "_ver", "_inb", "_okey", "_obkt", "_open"]
    return out.drop(*drop)


def band_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              before_seconds: int, after_seconds: int, *, bucket_seconds: int | None = None) -> DataFrame:
    """Pairs with equal non-NULL ``key`` and ``right_ts`` in [left_ts - before, left_ts + after].

    The right side is bucketed by its time; each left row is copied to the few buckets its
    band touches, so the join is an equi-join on (key, bucket) plus a range filter. Every
    pair is produced once because each right row lives in exactly one bucket.
    Column names of the two sides must not collide (rename first).
    """
    size = bucket_seconds or (before_seconds + after_seconds) or 3600
    lo = F.col(left_ts) - F.make_dt_interval(secs=F.lit(before_seconds))
    hi = F.col(left_ts) + F.make_dt_interval(secs=F.lit(after_seconds))
    lx = (left.where(F.col(key).isNotNull())
              .withColumn("_bkt", F.explode(F.sequence(time_bucket(lo, size), time_bucket(hi, size)))))
    rkey = f"_r_{key}"
    rx = (right.where(F.col(key).isNotNull())
               .withColumnRenamed(key, rkey)
               .withColumn("_rbkt", time_bucket(right_ts, size)))
    cond = (lx[key] == rx[rkey]) & (lx["_bkt"] == rx["_rbkt"])
    j = lx.join(rx, cond, "inner")
    rt, lt = epoch_micros(F.col(right_ts)), epoch_micros(F.col(left_ts))
    j = j.where((rt >= lt - before_seconds * 1_000_000) & (rt <= lt + after_seconds * 1_000_000))
    return j.drop("_bkt", "_rbkt", rkey)


def cooccurrence(df: DataFrame, group: str, item: str, out_a: str, out_b: str,
                 count_name: str, *, items_per_slice: int = 2048) -> DataFrame:
    """For every ordered pair of different items, ``sum over groups of n_g(a) * n_g(b)``.

    Rows with a NULL group or item are ignored. Counting per (group, item) first shrinks the
    product from events to distinct members. The items are dealt into slices of about
    ``items_per_slice``, and each counted row is copied to the cells (pairs of slices) of its
    own slice. A pair of items meets in one cell only, so its sum is complete there: the
    shuffle carries counted rows, never pairs, and a cell builds at most the square of a slice.
    The pair output itself grows with the square of distinct members per group.
    """
    known = df.where(F.col(group).isNotNull() & F.col(item).isNotNull())
    slices = LEAST_SLICES + known.agg(F.approx_count_distinct(item)).first()[0] // items_per_slice
    n = known.groupBy(group, item).agg(F.count(F.lit(1)).alias("_n"))
    own, other = F.pmod(F.xxhash64(item), F.lit(slices)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    dealt = (n.select(F.col(group).alias("_g"), F.struct(F.col(item).alias("i"), "_n").alias("_m"), own.alias("_own"), other.alias("_other"))
              .withColumn("_cell", F.struct(F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high")))
              .repartition(slices * (slices + 1) // 2, "_cell"))
    members = dealt.groupBy("_cell", "_g").agg(
        F.collect_list(F.when(F.col("_own") == F.col("_cell.low"), F.col("_m"))).alias("_as"),
        F.collect_list(F.when(F.col("_own") == F.col("_cell.high"), F.col("_m"))).alias("_bs"))
    pairs = (members.select("_cell", "_bs", F.explode("_as").alias("_a")).select("_cell", "_a", F.explode("_bs").alias("_b"))
                    .where((F.col("_cell.low") < F.col("_cell.high")) | (F.col("_a.i") < F.col("_b.i")))
                    .groupBy("_cell", F.col("_a.i").alias("_x"), F.col("_b.i").alias("_y"))
                    .agg(F.sum(F.col("_a._n") * F.col("_b._n")).cast("bigint").alias(count_name)))
    both = F.array(F.struct(F.col("_x").alias(out_a), F.col("_y").alias(out_b)), F.struct(F.col("_y").alias(out_a), F.col("_x").alias(out_b)))
    return pairs.select(F.inline(both), count_name)
