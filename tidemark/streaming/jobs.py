"""Structured Streaming forms of the domain jobs.

Each ``start_*`` function takes streaming DataFrames (from :func:`tidemark.sources.logs.read_log`
or a broker source), output folders and a checkpoint folder, starts the query or queries
and returns them. Restarting with the same checkpoint resumes from the last committed
micro-batch. Outputs are either Spark's exactly-once file sink (append-only results) or
the batch-partitioned upsert log of :mod:`tidemark.streaming.runtime` (keyed results).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.series import two_sided_z
from tidemark.plans import brokerage, factory, inventory, payments, profiles, retail, transit
from tidemark.operators.relational import latest_by
from tidemark.sources.cdc import apply_changes, change_key
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.sinks import materialize_lake
from tidemark.streaming import state as S
from tidemark.streaming.intake import CLOCK, HELD_STATE, POSITION, in_order
from tidemark.streaming.runtime import batch_writer


def within(delay: str) -> str:
    """A watermark delay that keeps rows exactly ``delay`` behind: Spark drops rows equal to the watermark."""
    return f"{delay} 1 millisecond"


def _file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append", trigger=None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start(path)


def _batch_sink(df: DataFrame, path: str, checkpoint: str, mode: str, trigger=None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_writer(path))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_account_ledger(payments_stream: DataFrame, out: str, checkpoint: str,
                         delay: str = "0 seconds", trigger=None) -> StreamingQuery:
    """Append each 5-minute ledger window once it closes (watermark on log time)."""
    ledger = payments.account_ledger(payments_stream.withWatermark("event_time", delay))
    return _file_sink(ledger, out, checkpoint, "append", trigger)


def start_fraud_alerts(accepted: DataFrame, history_out: str, latest_out: str, checkpoint: str,
                       trigger=None) -> StreamingQuery:
    """The three fraud rules over an accepted payment log (:func:`tidemark.streaming.intake.read_accepted`).

    Each user's payments reach the rules in event-time order, however the log was cut. Each
    micro-batch appends its alerts to the history log and upserts each user's latest
    alert into the keyed log under ``latest_out`` (read with
    :func:`tidemark.streaming.runtime.read_current` on ``user_id``). Replayed batches
    overwrite their own partitions, so no alert is lost or repeated.
    """
    rows = (accepted.withWatermark(CLOCK, "0 seconds")
            .select("user_id", "transaction_id", F.col("address.country").alias("country"),
                    "device_id", "amount", "event_time", POSITION, CLOCK))
    rule = in_order(S.fraud_rules(two_sided_z(0.95)), "event_time", ["transaction_id", "country", "device_id"])
    alerts = rows.groupBy("user_id").applyInPandasWithState(rule, S.ALERT_SCHEMA, HELD_STATE, "append", "EventTimeTimeout")

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        batch_writer(history_out)(df, batch_id)
        batch_writer(latest_out)(payments.current_alert_by_user(df), batch_id)
        df.unpersist()

    w = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_upsell_leads(ledger_stream: DataFrame, out: str, checkpoint: str, latest_out: str | None = None,
                       trigger=None) -> StreamingQuery:
    """Append the leads of each ledger window; with ``latest_out``, also keep the account-keyed lead table there
    (:func:`tidemark.plans.payments.lead_table`)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        batch_writer(out)(df, batch_id)
        if latest_out:
            payments.keep_latest_leads(df, latest_out, batch_id)
        df.unpersist()

    w = payments.upsell_leads(ledger_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_camera_headcounts(camera_stream: DataFrame, departures_out: str, headcounts_out: str,
                            quarantine_out: str, checkpoint: str, delay: str = "0 seconds",
                            trigger=None) -> list[StreamingQuery]:
    """Unframe and validate the camera log, then append closed departure and headcount windows.

    Headcounts are aggregated straight from coach rows: each 1-minute window lies inside
    one 5-minute window, so the 5-minute sums and distinct trains equal those rolled up
    from departures, and one stateful aggregation per query suffices.
    """
    wm = camera_stream.withWatermark("log_time", delay)
    good, bad = transit.decode_camera_log(wm)
    departures = transit.train_departures(good)
    headcounts = transit.tumble_headcounts(good)
    return [
        _file_sink(bad, quarantine_out, f"{checkpoint}/quarantine", "append", trigger),
        _file_sink(departures, departures_out, f"{checkpoint}/departures", "append", trigger),
        _file_sink(headcounts, headcounts_out, f"{checkpoint}/headcounts", "append", trigger),
    ]


def start_station_surges(accepted: DataFrame, out: str, records_out: str, checkpoint: str,
                         trigger=None) -> StreamingQuery:
    """Score each station series of an accepted headcount log in window order; publish surges as framed records."""
    rule = in_order(S.surge_scoring(two_sided_z(0.90)), "agg_window_end", [])
    scored = accepted.withWatermark(CLOCK, "0 seconds").groupBy(*transit.STATION_KEY).applyInPandasWithState(
        rule, S.SURGE_SCHEMA, HELD_STATE, "append", "EventTimeTimeout")

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        batch_writer(out)(df, batch_id)
        batch_writer(records_out)(transit.surge_log_records(df), batch_id)
        df.unpersist()

    w = scored.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_production_metrics(readings_stream: DataFrame, work_orders: DataFrame, metrics_out: str,
                             history_out: str, checkpoint: str, delay: str = "5 seconds",
                             trigger=None) -> list[StreamingQuery]:
    """Upsert changed metric groups each micro-batch and append counted history rows.

    History rows carry running counts per (work order, line), kept as state; a reading is
    released once the watermark passes its capture time, so readings of one instant share
    their counts as in :func:`tidemark.plans.factory.production_history`.
    """
    wm = readings_stream.withWatermark("event_time", within(delay))
    metrics = factory.production_metrics(wm, work_orders)
    categories = work_orders.select("workorder_id", "product_category")
    history = (wm.join(categories, "workorder_id")
                 .groupBy("workorder_id", "line_number")
                 .applyInPandasWithState(S.history_counts(), S.HISTORY_SCHEMA, S.HISTORY_STATE,
                                         "append", "EventTimeTimeout"))
    return [
        _batch_sink(metrics, metrics_out, f"{checkpoint}/metrics", "update", trigger),
        _file_sink(history, history_out, f"{checkpoint}/history", "append", trigger),
    ]


def start_co_purchase_counts(docs_stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Per-user purchase counts as state; each batch appends the pair-count changes it causes.

    The pair table is the sum of changes per pair (:func:`co_purchase_table`).
    """
    inter = retail.decoded_interactions(docs_stream)
    buys = inter.where((F.col("action_type") == "purchase") & F.col("user_id").isNotNull() &
                       F.col("item_id").isNotNull()).select("user_id", "item_id")
    deltas = buys.groupBy("user_id").applyInPandasWithState(
        S.co_purchase_deltas(), S.PAIR_DELTA_SCHEMA, S.BASKET_STATE, "append", "NoTimeout")
    return _batch_sink(deltas, out, checkpoint, "append", trigger)


def co_purchase_table(deltas: DataFrame) -> DataFrame:
    """Current pair counts from the change log written by :func:`start_co_purchase_counts`."""
    g = deltas.groupBy("item_id_A", "item_id_B").agg(F.sum("delta").cast("bigint").alias("co_purchase_count"))
    return g.where(F.col("co_purchase_count") > 0)


def start_user_purchase_totals(docs_stream: DataFrame, users: DataFrame, out: str, checkpoint: str,
                               trigger=None) -> StreamingQuery:
    """Keep every retail user's purchase total in a table keyed by user (:func:`purchase_totals_table`).

    Each micro-batch is counted by itself; its counts are added to the rows of the users it touches.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        counts = retail.user_purchase_totals(retail.decoded_interactions(df), users)
        changes = counts.select(F.col("user_id").cast("bigint").alias("user_id"), "username", "location", "gender",
                                F.col("purchase_count").alias("total_purchases"))
        purchase_totals_table(df.sparkSession, out).write(changes, batch_id, add_purchases)

    w = docs_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def purchase_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["user_id"])


def add_purchases(both: DataFrame) -> DataFrame:
    """Sum old and new totals per user; name, location and gender come from the newer row."""
    person = F.max_by(F.struct("username", "location", "gender"), "_new").alias("person")
    return both.groupBy("user_id").agg(person, F.sum("total_purchases").alias("total_purchases")).select("user_id", "person.*", "total_purchases")


def start_enriched_trades(trades_stream: DataFrame, users_stream: DataFrame, out: str, checkpoint: str,
                          trigger=None) -> StreamingQuery:
    """Stream-stream join; watermarks on both sides bound the join state by event time.

    A trade waits 6 hours for user versions and a version 2 hours for trades, which is the
    band ``version time in [trade time - 2 h, trade time + 6 h]``.
    """
    t = trades_stream.withWatermark("event_time", within("0 seconds")).select(
        "trade_id", "side", "quantity", "symbol", "price", "account", "userid", "event_time")
    u = users_stream.withWatermark("event_time", within("0 seconds")).select(
        F.col("userid").alias("_uid"), F.col("event_time").alias("_v_time"), F.col("seq").alias("user_seq"),
        "registertime", "regionid", "gender")
    cond = ((t["userid"] == u["_uid"]) &
            (u["_v_time"] >= t["event_time"] - F.expr("INTERVAL 2 HOURS")) &
            (u["_v_time"] <= t["event_time"] + F.expr("INTERVAL 6 HOURS")))
    j = t.join(u, cond, "inner").select("trade_id", "side", "quantity", "symbol", "price", "account", "userid",
                                        "event_time", "user_seq", "registertime", "regionid", "gender")
    return _file_sink(j, out, checkpoint, "append", trigger)


def start_trades_as_of(trades_stream: DataFrame, users_stream: DataFrame, out: str, versions_out: str,
                       checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """Per-user version history as state; trades are released once the watermark passes them.

    Also appends every user version to ``versions_out``; the current user table is
    :func:`tidemark.plans.brokerage.current_trade_users` over it.
    """
    t = trades_stream.select(F.lit("trade").alias("kind"), "userid", "event_time", "trade_id", "symbol",
                             "side", "quantity", "price", F.lit(None).cast("bigint").alias("seq"),
                             F.lit(None).cast("string").alias("regionid"), F.lit(None).cast("string").alias("gender"))
    u = users_stream.select(F.lit("version").alias("kind"), "userid", "event_time",
                            F.lit(None).cast("bigint").alias("trade_id"), F.lit(None).cast("string").alias("symbol"),
                            F.lit(None).cast("string").alias("side"), F.lit(None).cast("int").alias("quantity"),
                            F.lit(None).cast("int").alias("price"), "seq", "regionid", "gender")
    # Each log has its own watermark; a trade waits for the slower one.
    t, u = (side.where(F.col("userid").isNotNull()).withWatermark("event_time", within("0 seconds")) for side in (t, u))
    both = t.unionByName(u)
    matched = both.groupBy("userid").applyInPandasWithState(
        S.asof_lookup(), S.ASOF_SCHEMA, S.ASOF_STATE, "append", "EventTimeTimeout")
    return [
        _file_sink(matched, out, f"{checkpoint}/as_of", "append", trigger),
        _file_sink(users_stream, versions_out, f"{checkpoint}/versions", "append", trigger),
    ]


def start_low_stock_alerts(changes_stream: DataFrame, out: str, lake_out: str, checkpoint: str,
                           buckets: int = 3, trigger=None) -> StreamingQuery:
    """Append one alert per qualifying change; mirror each batch into the lake table."""
    alerts = inventory.low_stock_alerts(changes_stream)

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.repartition(buckets, "product_id").persist()
        batch_writer(out)(df, batch_id)
        materialize_lake(df.withColumn("_batch", F.lit(batch_id).cast("bigint")), lake_out, ["_batch"])
        df.unpersist()

    w = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_trade_volume(valid_stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append closed 10-minute broker volume windows."""
    vol = brokerage.broker_volume(brokerage.valid_trades(valid_stream.withWatermark("event_time", "0 seconds")))
    return _file_sink(vol, out, checkpoint, "append", trigger)


def start_protected_profiles(changes_stream: DataFrame, out: str, dead_out: str, checkpoint: str,
                             key: bytes, trigger=None) -> StreamingQuery:
    """Encrypt the PII-tagged fields of every change as it arrives.

    Good rows and dead letters are two filters over one persisted micro-batch; dead letters
    never carry the sensitive fields.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        good, bad = profiles.protected_profiles(df, key)
        batch_writer(out)(good, batch_id)
        batch_writer(dead_out)(bad, batch_id)
        df.unpersist()

    w = changes_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_current_profiles(changes_stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the winning change per user of every micro-batch, deletes included as markers.

    The current table (:func:`current_profiles_table`) applies those winners in log order,
    so a late, older change can neither override a newer one nor revive a deleted key.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        keyed = df.withColumn("_key", change_key("user_id")).where(F.col("_key").isNotNull())
        winners = latest_by(keyed, ["_key"], profiles.PROFILE_ORDER).drop("_key")
        batch_writer(out)(winners, batch_id)

    w = changes_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def current_profiles_table(winners: DataFrame) -> DataFrame:
    """The current profiles from the winners log of :func:`start_current_profiles`."""
    last = apply_changes(winners.drop("_batch"), "user_id", profiles.PROFILE_ORDER)
    return profiles.current_profiles(last)
