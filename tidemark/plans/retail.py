"""Retail personalization: clickstream decoding, co-purchase and shared-item pair counts,
purchase totals, highly rated in-stock items, repeat purchases and item rating refresh.

The clickstream arrives as documents captured from a key-value store: a JSON object of
typed attributes (``{"user_id": {"S": "7"}, ...}``), usually wrapped once more as a JSON
string literal. It is parsed once with a declared schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import typed_attribute, unquote_json
from tidemark.operators.governance import mark_orphans, mark_repeated, validate
from tidemark.operators.joins import cooccurrence
from tidemark.operators.relational import tumble, update_from
from tidemark.sources import read_table, table_path

INTERACTION_FIELDS = ["current_page_url", "action_type", "item_id", "user_id", "browser_type",
                      "session_id", "device_type", "referrer_url"]

#: Epoch seconds of the years 1 to 9999; other times are NULL.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)

_S = T.StructType([T.StructField("S", T.StringType())])
DOCUMENT_SCHEMA = T.StructType([T.StructField(f, _S) for f in INTERACTION_FIELDS + ["timestamp"]])


def decoded_interactions(docs: DataFrame) -> DataFrame:
    """Typed interaction rows; an undecodable document still gives a row of NULLs."""
    # A parser stops after the first value. Followed by an object that holds the text's own hash, a document
    # counts only if that object comes right after it.
    text = unquote_json("document")
    seal = F.xxhash64(text).cast("string")
    sealed = T.ArrayType(T.StructType([*DOCUMENT_SCHEMA, T.StructField("_seal", T.StringType())]))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_seal":"'), seal, F.lit('"}]')), sealed)
    parsed = F.when(F.get(listed, F.lit(1))["_seal"] == seal, F.get(listed, F.lit(0)))
    # Parsed inside a generator so filters of later steps are not pushed below the parse
    # and do not repeat it once per referenced attribute.
    d = docs.select(F.inline(F.array(F.struct(parsed.alias("_d")))))
    seconds = F.col("_d.timestamp.S").try_cast("bigint")
    seconds = F.when(seconds.between(*TIMESTAMP_SECONDS), seconds)
    return d.select(*[typed_attribute(F.col("_d"), f).alias(f) for f in INTERACTION_FIELDS],
                    F.timestamp_seconds(seconds).alias("event_time_ltz"))


def _purchases(interactions: DataFrame) -> DataFrame:
    return interactions.where(F.col("action_type") == "purchase")


def co_purchase_counts(interactions: DataFrame) -> DataFrame:
    """Per ordered pair of different items: sum over users of n_u(A) * n_u(B) purchases."""
    return cooccurrence(_purchases(interactions), "user_id", "item_id",
                        "item_id_A", "item_id_B", "co_purchase_count")


def shared_item_pairs(interactions: DataFrame) -> DataFrame:
    """Per ordered pair of different users: interaction pairs on the same item, any action."""
    return cooccurrence(interactions, "item_id", "user_id", "user_A", "user_B", "shared_item_count")


def user_purchase_totals(interactions: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Purchases per user who interacted, with the user's name, location and gender.

    Users who only browsed get 0; users with no interaction are absent. Attributes come
    from the shop's user directory (``user_id, username, location, gender``) when one is
    given; missing attributes read ``'unknown'``.
    """
    per_user = (interactions.where(F.col("user_id").isNotNull())
                            .groupBy("user_id")
                            .agg(F.count_if(F.col("action_type") == "purchase").alias("purchase_count")))
    attrs = ["username", "location", "gender"]
    if users is None:
        j = per_user
        for a in attrs:
            j = j.withColumn(a, F.lit(None).cast("string"))
    else:
        dir_ = users.select(F.col("user_id").cast("string").alias("user_id"), *attrs)
        j = per_user.join(dir_, "user_id", "left")
    return j.select("user_id", *[F.coalesce(F.col(a), F.lit("unknown")).alias(a) for a in attrs],
                    "purchase_count")


def item_recommendations(interactions: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each buyer, the ``k`` in-stock items bought most often together with what they own.

    An item's score is the sum of its co-purchase counts with all owned items, each once; of equal
    scores the smaller id comes first. Nobody is recommended an item they own.
    """
    buys = _purchases(interactions).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    owned = buys.select("user_id", F.col("item_id").cast("string").alias("owned")).distinct()
    stock = items.where(F.col("availability_status") == "in_stock").select("item_id", F.col("item_id").cast("string").alias("partner"))
    counts = co_purchase_counts(interactions).select(F.col("item_id_A").cast("string").alias("owned"), F.col("item_id_B").cast("string").alias("partner"), "co_purchase_count")
    scores = owned.join(counts.join(stock, "partner"), "owned").groupBy("user_id", "item_id", "partner").agg(F.sum("co_purchase_count").cast("bigint").alias("score"))
    fresh = scores.join(owned.withColumnRenamed("owned", "partner"), ["user_id", "partner"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "item_id")
    ranked = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("user_id").cast("string").alias("user_id"), "rank", "item_id", "score")


def shop_validation(users: DataFrame, reviews: DataFrame, items: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Good rows by table name, unchanged, and one quarantine row for each user or review that breaks a constraint."""
    known_users, known_items = users.select("user_id"), items.select("item_id")
    checks = {
        "shop_users": ("user_id", mark_repeated(users, ["username"], "_twice"), [
            ("missing_username", F.col("username").isNull()), ("duplicate_username", F.col("_twice"))]),
        "shop_reviews": ("review_id", mark_orphans(mark_orphans(mark_repeated(reviews, ["user_id", "item_id"], "_twice"), known_users, "_no_user"), known_items, "_no_item"), [
            ("bad_rating", ~F.coalesce(F.col("rating_score").between(1, 5), F.lit(False))), ("duplicate_review", F.col("_twice")),
            ("unknown_user", F.col("_no_user")), ("unknown_item", F.col("_no_item"))]),
    }
    good, bad = {}, []
    for name, (key, marked, rules) in checks.items():
        passed, failed = validate(marked, rules)
        good[name] = passed.drop("_twice", "_no_user", "_no_item")
        bad.append(failed.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_id"), "failed_rules"))
    return good, bad[0].unionByName(bad[1])


def highly_rated_items(reviews: DataFrame, items: DataFrame, min_score: int = 4) -> DataFrame:
    """Reviews scoring at least ``min_score`` of in-stock items with a category."""
    i = items.where((F.col("availability_status") == "in_stock") & F.col("category_id").isNotNull()) \
             .select("item_id", "image_url", "brand_id", "category_id")
    r = reviews.where(F.col("rating_score") >= min_score).select("user_id", "rating_score", "item_id")
    return r.join(i, "item_id").select("user_id", "rating_score", "item_id", "image_url",
                                       "brand_id", "category_id")


def refresh_highly_rated(current: DataFrame, reviews: DataFrame, items: DataFrame,
                         changed_items: DataFrame, min_score: int = 4) -> DataFrame:
    """Keep :func:`highly_rated_items` correct after item or review changes.

    Rows of every changed item (``changed_items`` has ``item_id``) are recomputed from the
    current reviews and items and replace the old ones, so a review whose item left stock
    or whose score dropped disappears. Other rows are kept as they are.
    """
    changed = changed_items.select("item_id").distinct()
    kept = current.join(changed, "item_id", "left_anti")
    fresh = highly_rated_items(reviews.join(changed, "item_id", "left_semi"),
                               items.join(changed, "item_id", "left_semi"), min_score)
    return kept.select(*fresh.columns).unionByName(fresh)


def repeat_purchases(interactions: DataFrame, window: str = "30 minutes", min_count: int = 2) -> DataFrame:
    """Users who bought one item ``min_count`` or more times within one tumbling window."""
    p = _purchases(interactions).where(F.col("event_time_ltz").isNotNull())
    g = tumble(p, "event_time_ltz", window, ["user_id", "item_id"],
               [F.count(F.lit(1)).alias("purchase_count")])
    return g.where(F.col("purchase_count") >= min_count).select(
        "user_id", "item_id", "window_start", "window_end", "purchase_count")


def item_ratings(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every item's average rating (half away from zero, 2 places) and rating count.

    Items without reviews keep their stored values. The mean is taken as an exact decimal
    so the rounding is decided on the true value, not a binary approximation.
    """
    stats = reviews.groupBy("item_id").agg(
        F.round(F.sum("rating_score").cast("decimal(20,6)") / F.count(F.lit(1)), 2)
         .try_cast("decimal(3,2)").alias("average_rating"),
        F.count(F.lit(1)).cast("int").alias("number_of_ratings"))
    updated = update_from(items, stats, ["item_id"], ["average_rating", "number_of_ratings"])
    return updated.select("item_id", "average_rating", "number_of_ratings")


# ---- jobs over a folder of tables ----------------------------------------------------------

def _interactions(spark, base):
    return decoded_interactions(read_table(spark, base, "interaction_docs"))


def decoded_interactions_job(spark: SparkSession, base: str) -> DataFrame:
    return _interactions(spark, base)


def co_purchase_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return co_purchase_counts(_interactions(spark, base))


def shared_item_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return shared_item_pairs(_interactions(spark, base))


def user_purchase_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Purchase totals; user attributes come from ``shop_users`` when the folder holds it."""
    try:
        users = spark.read.parquet(table_path(base, "shop_users"))
    except AnalysisException:
        users = None
    return user_purchase_totals(_interactions(spark, base), users)


def item_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    return item_recommendations(_interactions(spark, base), read_table(spark, base, "shop_items"))


def shop_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """The quarantined users and reviews of the shop."""
    return shop_validation(*(read_table(spark, base, name) for name in ("shop_users", "shop_reviews", "shop_items")))[1]


def highly_rated_items_job(spark: SparkSession, base: str) -> DataFrame:
    return highly_rated_items(read_table(spark, base, "shop_reviews"), read_table(spark, base, "shop_items"))


def repeat_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    return repeat_purchases(_interactions(spark, base))


def item_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return item_ratings(read_table(spark, base, "shop_items"), read_table(spark, base, "shop_reviews"))


# ---- reference SQL (DuckDB) used by the tests -----------------------------------------------

DECODED_INTERACTIONS_SQL = """
WITH d AS (
  SELECT CASE WHEN ltrim(document) LIKE '"%' THEN
              CASE WHEN json_valid(document) THEN json_extract_string(document, '$') END
         ELSE document END AS doc
  FROM interaction_docs
), p AS (
  SELECT CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS j FROM d
)
SELECT json_extract_string(j, '$.current_page_url.S') AS current_page_url,
       json_extract_string(j, '$.action_type.S') AS action_type,
       json_extract_string(j, '$.item_id.S') AS item_id,
       json_extract_string(j, '$.user_id.S') AS user_id,
       json_extract_string(j, '$.browser_type.S') AS browser_type,
       json_extract_string(j, '$.session_id.S') AS session_id,
       json_extract_string(j, '$.device_type.S') AS device_type,
       json_extract_string(j, '$.referrer_url.S') AS referrer_url,
       to_timestamp(TRY_CAST(json_extract_string(j, '$.timestamp.S') AS BIGINT)) AS event_time_ltz
FROM p
"""

CO_PURCHASE_COUNTS_SQL = "WITH i AS (" + DECODED_INTERACTIONS_SQL + """), n AS (
  SELECT user_id, item_id, count(*) AS c FROM i
  WHERE action_type = 'purchase' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT a.item_id AS item_id_A, b.item_id AS item_id_B, CAST(sum(a.c * b.c) AS BIGINT) AS co_purchase_count
FROM n a JOIN n b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL"""

SHARED_ITEM_PAIRS_SQL = "WITH i AS (" + DECODED_INTERACTIONS_SQL + """), n AS (
  SELECT user_id, item_id, count(*) AS c FROM i
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT a.user_id AS user_A, b.user_id AS user_B, CAST(sum(a.c * b.c) AS BIGINT) AS shared_item_count
FROM n a JOIN n b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY ALL"""

HIGHLY_RATED_ITEMS_SQL = """
SELECT r.user_id, r.rating_score, r.item_id, i.image_url, i.brand_id, i.category_id
FROM shop_reviews r JOIN shop_items i ON r.item_id = i.item_id
WHERE r.rating_score >= 4 AND i.availability_status = 'in_stock' AND i.category_id IS NOT NULL
"""

REPEAT_PURCHASES_SQL = "WITH i AS (" + DECODED_INTERACTIONS_SQL + """)
SELECT user_id, item_id,
       to_timestamp(floor(epoch(event_time_ltz) / 1800) * 1800) AS window_start,
       to_timestamp(floor(epoch(event_time_ltz) / 1800) * 1800 + 1800) AS window_end,
       count(*) AS purchase_count
FROM i WHERE action_type = 'purchase' AND event_time_ltz IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

ITEM_RATINGS_SQL = """
WITH s AS (
  SELECT item_id, CAST(round(CAST(sum(rating_score) AS DECIMAL(20,6)) / count(*), 2) AS DECIMAL(3,2)) AS a,
         CAST(count(*) AS INTEGER) AS n
  FROM shop_reviews GROUP BY item_id
)
SELECT i.item_id, CASE WHEN s.item_id IS NOT NULL THEN s.a ELSE i.average_rating END AS average_rating,
       CASE WHEN s.item_id IS NOT NULL THEN s.n ELSE i.number_of_ratings END AS number_of_ratings
FROM shop_items i LEFT JOIN s ON i.item_id = s.item_id
"""

SHOP_VALIDATION_SQL = """
WITH u AS (SELECT 'shop_users' AS table_name, user_id AS row_id, [CASE WHEN username IS NULL THEN 'missing_username' END,
    CASE WHEN username IS NOT NULL AND count(*) OVER (PARTITION BY username) > 1 THEN 'duplicate_username' END] AS f FROM shop_users),
r AS (SELECT 'shop_reviews', review_id, [CASE WHEN coalesce(rating_score NOT BETWEEN 1 AND 5, true) THEN 'bad_rating' END,
    CASE WHEN user_id IS NOT NULL AND item_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id, item_id) > 1 THEN 'duplicate_review' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = v.user_id) THEN 'unknown_user' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM shop_items i WHERE i.item_id = v.item_id) THEN 'unknown_item' END] FROM shop_reviews v),
a AS (SELECT table_name, row_id, list_filter(f, lambda x: x IS NOT NULL) AS failed_rules FROM (SELECT * FROM u UNION ALL SELECT * FROM r))
SELECT * FROM a WHERE len(failed_rules) > 0"""

ITEM_RECOMMENDATIONS_SQL = "WITH c AS (" + CO_PURCHASE_COUNTS_SQL + "), i AS (" + DECODED_INTERACTIONS_SQL + """),
o AS (SELECT DISTINCT user_id::VARCHAR AS user_id, item_id::VARCHAR AS item FROM i WHERE action_type = 'purchase' AND user_id IS NOT NULL AND item_id IS NOT NULL),
s AS (SELECT o.user_id, t.item_id, sum(c.co_purchase_count)::BIGINT AS score
  FROM o JOIN c ON c.item_id_A::VARCHAR = o.item JOIN shop_items t ON t.item_id::VARCHAR = c.item_id_B::VARCHAR AND t.availability_status = 'in_stock'
  WHERE NOT EXISTS (SELECT 1 FROM o p WHERE p.user_id = o.user_id AND p.item = t.item_id::VARCHAR) GROUP BY ALL)
SELECT user_id, (row_number() OVER w)::INT AS rank, item_id, score FROM s WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, item_id) QUALIFY rank <= 10"""
