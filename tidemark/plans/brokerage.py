"""Brokerage: trade quality filter, user enrichment, volume windows, point-in-time user
lookup, two trade patterns, the current user table and the volume document export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import asof_join, band_join
from tidemark.operators.dips import find_dips
from tidemark.operators.pairs import repeated_within, rose_within
from tidemark.operators.relational import latest_by, tumble
from tidemark.operators.running import prefix_aggregate
from tidemark.session import checkpoint_root
from tidemark.sources import read_table
from tidemark.sources.sinks import write_documents

TRADE_ORDER = ["event_time", "trade_id"]


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades with positive quantity and price and side exactly BUY or SELL."""
    ok = (F.col("quantity") > 0) & (F.col("price") > 0) & F.col("side").isin("BUY", "SELL")
    return trades.where(ok)


def enriched_trades(trades: DataFrame, users: DataFrame, before_hours: int = 2,
                    after_hours: int = 6) -> DataFrame:
    """Every trade joined with each user version written from 2 h before to 6 h after it.

    The two bounds are the join state lifetimes of the streaming form (user versions kept
    2 hours, trades 6 hours), expressed on event time.
    """
    v = users.select(F.col("userid"), F.col("event_time").alias("_v_time"),
                     F.col("seq").alias("user_seq"), "registertime", "regionid", "gender")
    t = trades.select("trade_id", "side", "quantity", "symbol", "price", "account", "userid", "event_time")
    j = band_join(t, v, "userid", "event_time", "_v_time", before_hours * 3600, after_hours * 3600)
    return j.select("trade_id", "side", "quantity", "symbol", "price", "account", "userid",
                    "event_time", "user_seq", "registertime", "regionid", "gender")


def broker_volume(valid: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Per user and window: shares traded and the sum of trade prices (not price times quantity)."""
    return tumble(valid, "event_time", window, ["userid"], [
        F.sum("quantity").cast("bigint").alias("total_number_of_shares"),
        F.sum("price").cast("bigint").alias("total_amount_traded")])


def trades_as_of(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Each trade with the user's region and gender in force at the trade's time."""
    j = asof_join(trades, users, "userid", "event_time", "event_time", "seq",
                  ["regionid", "gender"], version_name="_u")
    return j.select("trade_id", "userid", "symbol", "side", "quantity", "price", "event_time",
                    F.col("_u.seq").alias("user_seq"), F.col("_u.regionid").alias("regionid"),
                    F.col("_u.gender").alias("gender"))


def price_rises(trades: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Per symbol, each trade followed by a dearer next trade in under ``within_seconds``."""
    m = rose_within(trades, ["symbol"], TRADE_ORDER, "price", within_seconds,
                    cols=["trade_id", "symbol"])
    return m.select(F.col("prev.trade_id").alias("initial_trade_id"),
                    F.col("prev.symbol").alias("initial_symbol"),
                    F.col("prev.price").alias("initial_price"),
                    F.col("prev.event_time").alias("initial_time"),
                    F.col("trade_id").alias("higher_trade_id"), F.col("symbol").alias("higher_symbol"),
                    F.col("price").alias("higher_price"), F.col("event_time").alias("higher_time"))


def same_side_trades(trades: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Per user, each trade followed by a next trade on the same side in under a minute."""
    m = repeated_within(trades, ["userid"], TRADE_ORDER, "side", within_seconds,
                        cols=["trade_id", "symbol", "quantity"])
    return m.select("userid",
                    F.col("prev.trade_id").alias("trade_id1"), F.col("prev.symbol").alias("symbol1"),
                    F.col("prev.side").alias("side1"), F.col("prev.quantity").alias("qty1"),
                    F.col("prev.event_time").alias("time1"),
                    F.col("trade_id").alias("trade_id2"), F.col("symbol").alias("symbol2"),
                    F.col("side").alias("side2"), F.col("quantity").alias("qty2"),
                    F.col("event_time").alias("time2"))


def price_dips(trades: DataFrame, slice_seconds: int | None = None) -> DataFrame:
    """Per symbol, each fall in price with the recovery after it: its start, lowest and end trade. Dips don't overlap."""
    rows = valid_trades(trades).where(F.col("symbol").isNotNull())
    return find_dips(rows.select("symbol", "trade_id", "price", F.col("event_time").alias("time")), slice_seconds)


def realized_gains(trades: DataFrame) -> DataFrame:
    """Every sale with the shares it takes from the customer's holding, earliest bought first, and what they earned.

    The holding is the running balance of a user's shares of one symbol, lifted by what was sold
    without being held. Sold shares leave in the order in which they were bought, so a sale's
    cost is the price of one range of the bought shares, numbered from the first.
    """
    keys, side = ["userid", "symbol"], F.col("side")
    t = valid_trades(trades).where(F.col("userid").isNotNull() & F.col("symbol").isNotNull())
    quantity, bought = F.col("quantity").cast("bigint"), F.when(side == "BUY", F.col("quantity").cast("bigint")).otherwise(0)
    t = prefix_aggregate(t, keys, TRADE_ORDER, {"balance": ("sum", 2 * bought - quantity), "bought": ("sum", bought), "spent": ("sum", bought * F.col("price"))})
    t = prefix_aggregate(t, keys, TRADE_ORDER, {"short": ("min", F.col("balance") + 2 * bought - quantity)})
    holding = F.col("balance") - F.least(F.coalesce("short", F.lit(0)), F.lit(0))
    t = t.withColumn("matched_quantity", F.when(side == "SELL", F.least(quantity, holding)).otherwise(0))
    t = prefix_aggregate(t, keys, TRADE_ORDER, {"sold": ("sum", F.col("matched_quantity"))})

    lots = t.where(side == "BUY").select(*keys, F.col("bought").alias("share"), F.lit(1).alias("is_lot"), F.struct("bought", "spent", "price").alias("lot"))
    ends = F.array(F.struct(F.col("sold").alias("share"), F.lit(-1).alias("sign")), F.struct((F.col("sold") + F.col("matched_quantity")).alias("share"), F.lit(1).alias("sign")))
    sales = t.where("matched_quantity > 0").select(*keys, "trade_id", F.inline(ends)).withColumn("is_lot", F.lit(0))
    priced = prefix_aggregate(lots.unionByName(sales, allowMissingColumns=True), keys, ["share", "is_lot"], {"last_lot": ("max", F.col("lot"))},
                              bucket=F.floor(F.col("share") / 100_000))
    paid = F.col("last_lot.spent") + (F.col("share") - F.col("last_lot.bought")) * F.col("last_lot.price")
    costs = priced.where("is_lot = 0").groupBy("trade_id").agg(F.sum(F.col("sign") * F.coalesce(paid, F.lit(0))).alias("cost"))
    sold = t.where(side == "SELL").join(costs, "trade_id", "left").withColumns({
        "cost": F.coalesce("cost", F.lit(0)), "proceeds": F.col("matched_quantity") * F.col("price")})
    return sold.select("trade_id", *keys, "event_time", "quantity", "matched_quantity", "cost", "proceeds", (F.col("proceeds") - F.col("cost")).alias("realized_gain"))


def current_trade_users(users: DataFrame) -> DataFrame:
    """The latest version of every user: greatest event time, ties to the greater seq."""
    return latest_by(users, ["userid"], [F.col("event_time"), F.col("seq")]).select(
        "userid", "registertime", "regionid", "gender", "event_time", "seq")


def volume_document_id() -> F.Column:
    """Stable document id of a volume row: a hash of (userid, window start in epoch micros)."""
    return F.sha2(F.to_json(F.struct(F.col("userid").alias("u"),
                                     F.unix_micros("window_start").alias("w"))), 256)


def trade_volume_documents(volume: DataFrame) -> DataFrame:
    """Volume rows as documents carrying a replay-stable ``_id``."""
    return volume.select(volume_document_id().alias("_id"), "window_start", "window_end", "userid",
                         "total_number_of_shares", "total_amount_traded")


# ---- jobs over a folder of tables ----------------------------------------------------------

def valid_trades_job(spark: SparkSession, base: str) -> DataFrame:
    return valid_trades(read_table(spark, base, "trades"))


def enriched_trades_job(spark: SparkSession, base: str) -> DataFrame:
    return enriched_trades(read_table(spark, base, "trades"), read_table(spark, base, "trade_users"))


def broker_volume_job(spark: SparkSession, base: str) -> DataFrame:
    return broker_volume(valid_trades(read_table(spark, base, "trades")))


def trades_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    return trades_as_of(read_table(spark, base, "trades"), read_table(spark, base, "trade_users"))


def price_rises_job(spark: SparkSession, base: str) -> DataFrame:
    return price_rises(read_table(spark, base, "trades"))


def same_side_trades_job(spark: SparkSession, base: str) -> DataFrame:
    return same_side_trades(read_table(spark, base, "trades"))


def price_dips_job(spark: SparkSession, base: str) -> DataFrame:
    return price_dips(read_table(spark, base, "trades"))


def realized_gains_job(spark: SparkSession, base: str) -> DataFrame:
    return realized_gains(read_table(spark, base, "trades"))


def current_trade_users_job(spark: SparkSession, base: str) -> DataFrame:
    return current_trade_users(read_table(spark, base, "trade_users"))


def trade_volume_documents_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Export the volume documents to a JSON document store and read the store back.

    Exporting again into the same ``target`` replaces documents by id, so the store holds
    one document per row; without a target each run gets a new store folder.
    """
    target = target or f"{checkpoint_root(spark)}/stores/trade_volume_documents-{uuid.uuid4().hex[:12]}"
    docs = trade_volume_documents(broker_volume(valid_trades(read_table(spark, base, "trades"))))
    return write_documents(spark, docs, target, "_id")


# ---- reference SQL (DuckDB) used by the tests -----------------------------------------------

VALID_TRADES_SQL = """
SELECT * FROM trades WHERE quantity > 0 AND price > 0 AND side IN ('BUY', 'SELL')
"""

ENRICHED_TRADES_SQL = """
SELECT t.trade_id, t.side, t.quantity, t.symbol, t.price, t.account, t.userid, t.event_time,
       u.seq AS user_seq, u.registertime, u.regionid, u.gender
FROM trades t JOIN trade_users u ON t.userid = u.userid
 AND u.event_time BETWEEN t.event_time - INTERVAL 2 HOUR AND t.event_time + INTERVAL 6 HOUR
"""

BROKER_VOLUME_SQL = """
SELECT to_timestamp(floor(epoch_us(event_time) / 600000000) * 600) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 600000000) * 600 + 600) AS window_end,
       userid, CAST(sum(quantity) AS BIGINT) AS total_number_of_shares,
       CAST(sum(price) AS BIGINT) AS total_amount_traded
FROM trades WHERE quantity > 0 AND price > 0 AND side IN ('BUY', 'SELL')
GROUP BY 1, 2, userid
"""

TRADES_AS_OF_SQL = """
SELECT trade_id, userid, symbol, side, quantity, price, event_time, user_seq, regionid, gender FROM (
  SELECT t.trade_id, t.userid, t.symbol, t.side, t.quantity, t.price, t.event_time,
         u.seq AS user_seq, u.regionid, u.gender,
         row_number() OVER (PARTITION BY t.trade_id ORDER BY u.event_time DESC, u.seq DESC) AS rn
  FROM trades t JOIN trade_users u ON t.userid = u.userid AND u.event_time <= t.event_time
) WHERE rn = 1
"""

PRICE_RISES_SQL = """
WITH o AS (
  SELECT *, lag(trade_id) OVER w AS p_id, lag(symbol) OVER w AS p_symbol,
         lag(price) OVER w AS p_price, lag(event_time) OVER w AS p_time
  FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY event_time, trade_id)
)
SELECT p_id AS initial_trade_id, p_symbol AS initial_symbol, p_price AS initial_price,
       p_time AS initial_time, trade_id AS higher_trade_id, symbol AS higher_symbol,
       price AS higher_price, event_time AS higher_time
FROM o WHERE price > p_price AND event_time < p_time + INTERVAL 30 SECOND
"""

SAME_SIDE_TRADES_SQL = """
WITH o AS (
  SELECT *, lag(trade_id) OVER w AS p_id, lag(symbol) OVER w AS p_symbol, lag(side) OVER w AS p_side,
         lag(quantity) OVER w AS p_qty, lag(event_time) OVER w AS p_time
  FROM trades WINDOW w AS (PARTITION BY userid ORDER BY event_time, trade_id)
)
SELECT userid, p_id AS trade_id1, p_symbol AS symbol1, p_side AS side1, p_qty AS qty1, p_time AS time1,
       trade_id AS trade_id2, symbol AS symbol2, side AS side2, quantity AS qty2, event_time AS time2
FROM o WHERE side = p_side AND event_time < p_time + INTERVAL 1 MINUTE
"""

CURRENT_TRADE_USERS_SQL = """
SELECT userid, registertime, regionid, gender, event_time, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY event_time DESC, seq DESC) AS rn
  FROM trade_users
) WHERE rn = 1
"""

REALIZED_GAINS_SQL = """
WITH t AS (
  SELECT *, CASE side WHEN 'BUY' THEN quantity ELSE -quantity END AS change FROM trades
  WHERE quantity > 0 AND price > 0 AND side IN ('BUY', 'SELL') AND userid IS NOT NULL AND symbol IS NOT NULL
), b AS (SELECT *, sum(change) OVER w AS balance FROM t WINDOW w AS (PARTITION BY userid, symbol ORDER BY event_time, trade_id)
), h AS (SELECT *, balance - least(0, min(balance) OVER w) AS holding FROM b WINDOW w AS (PARTITION BY userid, symbol ORDER BY event_time, trade_id)
), m AS (SELECT *, CASE side WHEN 'SELL' THEN coalesce(lag(holding) OVER w, 0) - holding ELSE 0 END AS matched FROM h
  WINDOW w AS (PARTITION BY userid, symbol ORDER BY event_time, trade_id)
), c AS (SELECT *, sum(matched) OVER w AS sold, sum(CASE side WHEN 'BUY' THEN quantity ELSE 0 END) OVER w AS bought FROM m
  WINDOW w AS (PARTITION BY userid, symbol ORDER BY event_time, trade_id)
), p AS (
  SELECT s.trade_id, sum((least(s.sold, l.bought) - greatest(s.sold - s.matched, l.bought - l.quantity)) * l.price) AS cost
  FROM c s JOIN c l ON l.side = 'BUY' AND s.userid = l.userid AND s.symbol = l.symbol AND l.bought > s.sold - s.matched AND l.bought - l.quantity < s.sold
  WHERE s.side = 'SELL' AND s.matched > 0 GROUP BY s.trade_id)
SELECT c.trade_id, userid, symbol, event_time, quantity, matched::BIGINT AS matched_quantity, coalesce(cost, 0)::BIGINT AS cost,
  (matched * price)::BIGINT AS proceeds, (matched * price - coalesce(cost, 0))::BIGINT AS realized_gain
FROM c LEFT JOIN p USING (trade_id) WHERE side = 'SELL'"""
