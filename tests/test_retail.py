import pytest
from pyspark.sql import functions as F

from tidemark.operators.joins import cooccurrence
from tidemark.plans import retail as R

from oracle import assert_matches_sql

CASES = [
    ("decoded_interactions", R.decoded_interactions_job, R.DECODED_INTERACTIONS_SQL),
    ("co_purchase_counts", R.co_purchase_counts_job, R.CO_PURCHASE_COUNTS_SQL),
    ("shared_item_pairs", R.shared_item_pairs_job, R.SHARED_ITEM_PAIRS_SQL),
    ("highly_rated_items", R.highly_rated_items_job, R.HIGHLY_RATED_ITEMS_SQL),
    ("repeat_purchases", R.repeat_purchases_job, R.REPEAT_PURCHASES_SQL),
    ("item_ratings", R.item_ratings_job, R.ITEM_RATINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, nonempty=name != "repeat_purchases")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, nonempty=False)


def test_co_purchase_example(spark):
    rows = [("u", "A"), ("u", "A"), ("u", "B"), ("u", None)]
    df = spark.createDataFrame(rows, "user_id string, item_id string").withColumn("action_type", F.lit("purchase"))
    got = sorted(tuple(r) for r in R.co_purchase_counts(df).collect())
    assert got == [("A", "B", 2), ("B", "A", 2)]


def test_split_groups_equal_unsplit(spark):
    rows = [(f"g{g}", f"i{(g * 7 + k) % 40}") for g in range(5) for k in range(30)]
    rows += [("g0", "i1")] * 3
    df = spark.createDataFrame(rows, "g string, i string")
    whole = {tuple(r) for r in cooccurrence(df, "g", "i", "a", "b", "n", items_per_slice=1000).collect()}
    split = {tuple(r) for r in cooccurrence(df, "g", "i", "a", "b", "n", items_per_slice=3).collect()}
    assert whole == split and whole
    assert all((b, a, n) in whole for a, b, n in whole)


def test_pairs_are_summed_where_they_are_built(spark):
    df = spark.createDataFrame([("g", "x"), ("g", "y")], "g string, i string")
    plan = cooccurrence(df, "g", "i", "a", "b", "n")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # counted rows, and their copies for each cell; no pairs


def test_purchase_totals_keep_browsers(spark):
    df = spark.createDataFrame([("1", "view"), ("2", "purchase"), ("2", "purchase")],
                               "user_id string, action_type string")
    got = {r.user_id: r.purchase_count for r in R.user_purchase_totals(df).collect()}
    assert got == {"1": 0, "2": 2}


def test_purchase_totals_use_a_user_directory(spark, sf0001, scratch_dir):
    base = f"{scratch_dir}/tables"
    spark.read.parquet(f"{sf0001}/interaction_docs.parquet").write.parquet(f"{base}/interaction_docs.parquet")
    assert R.user_purchase_totals_job(spark, base).where(F.col("username") != "unknown").count() == 0
    users = R.decoded_interactions_job(spark, sf0001).select("user_id").distinct().withColumn(
        "username", F.concat(F.lit("name-"), "user_id")).withColumn("location", F.lit("Pune")).withColumn(
        "gender", F.lit("F"))  # a made-up user directory for the test
    users.write.parquet(f"{base}/shop_users.parquet")
    got = R.user_purchase_totals_job(spark, base)
    assert got.where(F.col("username") == "unknown").count() == 0
