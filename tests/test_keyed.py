"""Keyed tables: newer rows win, repeated and older writes change nothing, only touched buckets are rewritten."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans.payments import keep_latest_leads, lead_table
from tidemark.sources.keyed import KeyedTable
from tidemark.streaming.jobs import add_purchases


def test_upsert(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", ["k"], buckets=4)
    frame = lambda rows: spark.createDataFrame(rows, "k string, at int, v string")
    with pytest.raises(FileNotFoundError):
        table.rows()
    table.upsert(frame([("a", 1, "x"), ("b", 5, "x"), (None, 1, "x"), ("a", 2, "y")]), 0, ["at"])
    table.upsert(frame([("b", 4, "older"), ("c", 1, "x")]), 1, ["at"])
    for _ in range(2):  # the second time, the same write is repeated after a failure
        table.upsert(frame([("a", 3, "z"), (None, 2, "y")]), 2, ["at"])
        assert sorted(map(tuple, table.rows().collect()), key=repr) == sorted([("a", 3, "z"), ("b", 5, "x"), ("c", 1, "x"), (None, 2, "y")], key=repr)
    versions = spark.read.parquet(f"{scratch_dir}/t").groupBy("_bucket").agg(F.count_distinct("_version").alias("n"))
    assert versions.agg(F.min("n")).first()[0] < 3
    table.upsert(frame([]), 3, ["at"])
    assert table.rows().count() == 4


def test_repeated_counts_add_nothing(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", ["user_id"])
    batches = [[(1, "ann", 2), (2, "bo", 0)], [(1, "ann", 1), (3, "cy", 4)], [(1, "Ann", 1)]]
    for number in (0, 1, 1, 2, 2):
        rows = [(k, name, "town", "Other", n) for k, name, n in batches[number]]
        table.write(spark.createDataFrame(rows, "user_id long, username string, location string, gender string, total_purchases long"), number, add_purchases)
    assert sorted((r.user_id, r.username, r.total_purchases) for r in table.rows().collect()) == [(1, "Ann", 4), (2, "bo", 0), (3, "cy", 4)]


def test_older_leads_leave_the_table_unchanged(spark, sf0001, scratch_dir):
    from tidemark.plans.payments import upsell_leads_job
    leads, path = upsell_leads_job(spark, sf0001).persist(), f"{scratch_dir}/leads"
    keep_latest_leads(leads, path)
    first = sorted(map(tuple, lead_table(spark, path).rows().collect()), key=repr)
    keep_latest_leads(leads, path, 1)
    keep_latest_leads(leads.groupBy("account_no").agg(*[F.min_by(c, "window_end").alias(c) for c in leads.columns[1:]]), path, 2)
    assert sorted(map(tuple, lead_table(spark, path).rows().collect()), key=repr) == first and first
