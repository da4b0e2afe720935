"""The bucketed operators equal their plain single-window (or plain-join) forms.

Random rows with one hot key holding a third of them, NULL keys and tied times; tiny
buckets put many rows on bucket edges.
"""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.joins import asof_join, band_join
from tidemark.operators.pairs import consecutive_pairs
from tidemark.operators.running import prefix_aggregate

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _events(spark, n=600, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 0.34 else (None if r < 0.40 else f"k{rng.randint(0, 9)}")
        seconds = rng.randint(0, 4000) // 7 * 7  # coarse steps give tied times
        rows.append((i, key, T0 + timedelta(seconds=seconds), float(rng.randint(-5, 20))))
    return spark.createDataFrame(rows, "id long, k string, ts timestamp, v double")


def _bag(df, cols):
    bag = Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*cols).collect())
    assert bag, "comparison over no rows"
    return bag


@pytest.mark.parametrize("bucket", [5, 60, 3600])
def test_prefix_rows_before_equals_plain_window(spark, bucket):
    df = _events(spark)
    got = prefix_aggregate(df, ["k"], ["ts", "id"], {"n": ("sum", F.lit(1).cast("bigint")),
                                                     "s": ("sum", F.col("v")), "m": ("max", F.col("v"))},
                           frame="rows_before", bucket_seconds=bucket)
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.count(F.lit(1)).over(w), F.lit(0)).alias("n"),
                     F.coalesce(F.sum("v").over(w), F.lit(0.0)).alias("s"), F.max("v").over(w).alias("m"))
    assert _bag(got, ["id", "n", "s", "m"]) == _bag(want, ["id", "n", "s", "m"])


@pytest.mark.parametrize("bucket", [5, 60])
def test_prefix_range_through_equals_plain_window(spark, bucket):
    df = _events(spark, seed=11)
    got = prefix_aggregate(df, ["k"], ["ts"], {"n": ("sum", F.lit(1).cast("bigint"))},
                           frame="range_through", bucket_seconds=bucket)
    w = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("id", F.count(F.lit(1)).over(w).alias("n"))
    assert _bag(got, ["id", "n"]) == _bag(want, ["id", "n"])


@pytest.mark.parametrize("within,bucket", [(30, None), (30, 45), (200, None)])
def test_consecutive_pairs_equal_plain_lag(spark, within, bucket):
    df = _events(spark, seed=3)
    got = consecutive_pairs(df, ["k"], ["ts", "id"], ["ts", "id"], within, bucket)
    gap = F.unix_micros("ts") - F.unix_micros(F.col("prev.ts"))
    got = got.where(F.col("prev").isNotNull() & (gap <= within * 1_000_000)).select("id", F.col("prev.id").alias("p"))
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = df.select("id", "ts", F.lag("id").over(w).alias("p"), F.lag("ts").over(w).alias("pts"))
    want = plain.where(F.col("p").isNotNull() &
                       (F.unix_micros("ts") - F.unix_micros("pts") <= within * 1_000_000)).select("id", "p")
    assert _bag(got, ["id", "p"]) == _bag(want, ["id", "p"])


def _versions(spark, seed=5):
    rng = random.Random(seed)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(0, 5)}", T0 + timedelta(minutes=rng.randint(0, 3000)),
             s, rng.choice(["R1", "R2", None])) for s in range(80)]
    return spark.createDataFrame(rows, "k string, vt timestamp, seq long, region string")


@pytest.mark.parametrize("bucket", [600, 3600, 86400])
def test_asof_equals_plain_join(spark, bucket):
    facts = _events(spark, n=400, seed=9).withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 DAY"))
    facts = facts.union(_events(spark, n=200, seed=10).withColumn("id", F.col("id") + 10_000))
    vers = _versions(spark)
    got = asof_join(facts, vers, "k", "ts", "vt", "seq", ["region"], bucket_seconds=bucket, version_name="v")
    got = got.select("id", F.col("v.seq").alias("seq"), F.col("v.region").alias("region"))
    j = facts.join(vers, (facts.k == vers.k) & (vers.vt <= facts.ts))
    w = Window.partitionBy("id").orderBy(F.col("vt").desc(), F.col("seq").desc())
    want = j.withColumn("r", F.row_number().over(w)).where("r = 1").select("id", "seq", "region")
    assert _bag(got, ["id", "seq", "region"]) == _bag(want, ["id", "seq", "region"])


@pytest.mark.parametrize("bucket", [None, 1800])
def test_band_join_equals_plain_join(spark, bucket):
    facts = _events(spark, n=300, seed=12)
    right = _versions(spark).select("k", (F.col("vt") - F.expr("INTERVAL 1 DAY")).alias("vt"), "seq")
    got = band_join(facts, right, "k", "ts", "vt", 7200, 21600, bucket_seconds=bucket).select("id", "seq")
    cond = (facts.k == right.k) & (right.vt >= facts.ts - F.expr("INTERVAL 2 HOURS")) & \
           (right.vt <= facts.ts + F.expr("INTERVAL 6 HOURS"))
    want = facts.join(right, cond).select("id", "seq")
    assert _bag(got, ["id", "seq"]) == _bag(want, ["id", "seq"])


def _ar1_flags(values, min_training, z):
    """Brute force: refit on every prefix of one series."""
    import numpy as np
    out = []
    for t, y in enumerate(values):
        hist = values[:t]
        if len(hist) < min_training:
            out.append(None)
            continue
        m = float(np.mean(hist))
        sd = float(np.std(hist, ddof=1)) if len(hist) > 1 else float("nan")
        f = m
        if len(hist) >= 2:
            x, yy = np.array(hist[:-1]), np.array(hist[1:])
            den = len(x) * (x * x).sum() - x.sum() ** 2
            if len(x) > 2 and den > 1e-9 * len(x) * (x * x).sum():
                b = (len(x) * (x * yy).sum() - x.sum() * yy.sum()) / den
                a = (yy.sum() - b * x.sum()) / len(x)
                sse = ((yy - a - b * x) ** 2).sum()
                f, sd = a + b * hist[-1], (max(sse, 0.0) / (len(x) - 2)) ** 0.5
        out.append(bool(y < f - z * sd or y > f + z * sd))
    return out


def test_trailing_and_following_rows(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.running import following, trailing
    rows = spark.createDataFrame([(k, i, i * i) for k in ("a", None) for i in range(9)], "k string, i int, v int")
    sums = trailing(rows, ["k"], ["i"], {"s": F.sum("v")}, 2).collect()
    assert all(r.s == sum(j * j for j in range(max(0, r.i - 2), r.i + 1)) for r in sums)
    before = trailing(rows, ["k"], ["i"], {"s": F.sum("v")}, 2, include_current=False).collect()
    assert all(r.s == (sum(j * j for j in range(max(0, r.i - 2), r.i)) if r.i else None) for r in before)
    for size in (1, 4, 100):
        found = following(rows, ["k"], ["i"], F.col("v"), "n", F.floor(F.col("i") / size)).collect()
        assert len(found) == 18 and all(r.n == ((r.i + 1) ** 2 if r.i < 8 else None) for r in found)
