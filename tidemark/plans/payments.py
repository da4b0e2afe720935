"""Payments: account ledger, three fraud rules, the alert stream, upsell leads and revenue.

Each payment moves money from a payer account to a payee account. The ledger books both
legs per 5-minute window; the fraud rules compare each payment with the same user's
previous one (country, device) or with a band forecast from the user's history (amount).
All windows use the log time ``event_time``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import decimal_text, elapsed_whole, utc_date
from tidemark.operators.pairs import consecutive_pairs
from tidemark.operators.relational import classify, double_entry, latest_by, tumble, union_all
from tidemark.operators.series import detect_anomalies
from tidemark.session import checkpoint_root
from tidemark.sources.keyed import KeyedTable
from tidemark.sources import read_table
from tidemark.sources.sinks import compact_table, materialize_lake

# Order of a user's payments; the columns after event_time only break ties.
PAYMENT_ORDER = ["event_time", "transaction_id", "country", "device_id"]

ALERT_COLUMNS = ["user_id", "transaction_id", "alert_type", "reason", "alert_timestamp"]

# Alert types, in the order that breaks ties between alerts of one instant.
ALERT_TYPES = ["IMPOSSIBLE_TRAVEL", "FREQUENT_DEVICE_SWITCH", "AMOUNT_ANOMALY"]

# Upsell rules, first match wins: (lead type, recommended product).
LEAD_PRODUCTS = {
    "HIGH_DEBIT_VOLUME": "Corporate Credit Card / Working Capital Line",
    "HIGH_DEBIT_FREQUENCY": "Automated Debit Accounts / Batch Payables API",
    "HIGH_CREDIT_VOLUME": "High-Yield Investment Product / Managed Portfolio",
    "HIGH_VELOCITY_MERCHANT": "Premium Merchant Services / POS Upgrade",
}

LEDGER_COLUMNS = [
    "account_no", "window_start", "window_end", "total_received_amount_5min",
    "total_debited_amount_5min", "net_amount_change_5min", "total_credit_transactions_5min",
    "total_debit_transactions_5min", "total_combined_transactions_5min",
]


def _flat(payments: DataFrame) -> DataFrame:
    return payments.withColumn("country", F.col("address.country"))


def account_ledger(payments: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per account and window: received, debited, net and leg counts from both legs."""
    legs = double_entry(payments, "payer_account_no", "payee_account_no", "amount", "event_time")
    received = F.coalesce(F.sum("credit"), F.lit(0.0))
    debited = F.coalesce(F.sum("debit"), F.lit(0.0))
    out = tumble(legs, "event_time", window, ["account_no"], [
        received.alias("total_received_amount_5min"),
        debited.alias("total_debited_amount_5min"),
        (received - debited).alias("net_amount_change_5min"),
        F.count_if(F.col("credit") > 0).alias("total_credit_transactions_5min"),
        F.count_if(F.col("debit") > 0).alias("total_debit_transactions_5min"),
        F.count(F.lit(1)).alias("total_combined_transactions_5min"),
    ])
    return out.select(*LEDGER_COLUMNS)


def _payment_pairs(payments: DataFrame, within_seconds: int) -> DataFrame:
    """Each payment with its user's previous payment (``prev``), bucketed at ``within``."""
    return consecutive_pairs(_flat(payments), ["user_id"], PAYMENT_ORDER,
                             ["event_time", "transaction_id", "country", "device_id"], within_seconds)


def _gap_at_most(seconds: int):
    gap = F.unix_micros("event_time") - F.unix_micros(F.col("prev.event_time"))
    return F.col("prev").isNotNull() & (gap <= seconds * 1_000_000)


def _travel_alerts(pairs: DataFrame, within_minutes: int) -> DataFrame:
    hit = pairs.where(_gap_at_most(within_minutes * 60) & (F.col("country") != F.col("prev.country")))
    minutes = elapsed_whole(F.col("prev.event_time"), F.col("event_time"), 60)
    reason = F.concat(F.lit("User traveled from "), F.col("prev.country"), F.lit(" to "),
                      F.col("country"), F.lit(" in "), minutes.cast("string"), F.lit(" minutes."))
    return hit.select("user_id", "transaction_id", F.lit("IMPOSSIBLE_TRAVEL").alias("alert_type"),
                      reason.alias("reason"), F.col("event_time").alias("alert_timestamp"))


def _switch_alerts(pairs: DataFrame, within_seconds: int) -> DataFrame:
    hit = pairs.where(_gap_at_most(within_seconds) & (F.col("device_id") != F.col("prev.device_id")))
    secs = elapsed_whole(F.col("prev.event_time"), F.col("event_time"), 1)
    reason = F.concat(F.lit("Payment initiated from device_id "), F.col("prev.device_id"),
                      F.lit(" and device_id "), F.col("device_id"), F.lit(" in "),
                      secs.cast("string"), F.lit(" seconds interval."))
    return hit.select("user_id", "transaction_id", F.lit("FREQUENT_DEVICE_SWITCH").alias("alert_type"),
                      reason.alias("reason"), F.col("event_time").alias("alert_timestamp"))


def impossible_travel(payments: DataFrame, within_minutes: int = 10) -> DataFrame:
    """A payment from another country than the user's previous one, at most N minutes later."""
    return _travel_alerts(_payment_pairs(payments, within_minutes * 60), within_minutes)


def device_switch(payments: DataFrame, within_seconds: int = 60) -> DataFrame:
    """A payment from another device than the user's previous one, at most N seconds later."""
    return _switch_alerts(_payment_pairs(payments, within_seconds), within_seconds)


def amount_anomaly(payments: DataFrame, min_training: int = 10, confidence: float = 0.95,
                   min_amount: float = 1000.0, model: str = "mean") -> DataFrame:
    """Payments above ``min_amount`` outside the band forecast from the user's earlier payments.

    Every payment trains the model (``"mean"`` or ``"ar1"``); the amount filter applies
    after scoring.
    """
    scored = detect_anomalies(_flat(payments), ["user_id"], PAYMENT_ORDER, "amount",
                              min_training=min_training, confidence=confidence, model=model)
    hits = scored.where(F.col("is_anomaly") & (F.col("amount") > min_amount))
    pct = f"{round(confidence * 100):d}%"
    reason = F.concat(F.lit("Transaction amount of "), decimal_text("amount"),
                      F.lit(f" flagged as an anomaly with {pct} confidence."))
    return hits.select("user_id", "transaction_id", F.lit("AMOUNT_ANOMALY").alias("alert_type"),
                       reason.alias("reason"), F.col("event_time").alias("alert_timestamp"))


def fraud_alerts(payments: DataFrame, travel_minutes: int = 10, switch_seconds: int = 60) -> DataFrame:
    """The alert stream: the three rules' alerts, duplicates kept.

    Both adjacent-payment rules read one pairing of each payment with its predecessor,
    bucketed at the wider bound, so the payments are shuffled once for the pairs.
    """
    pairs = _payment_pairs(payments, max(travel_minutes * 60, switch_seconds))
    return union_all(_travel_alerts(pairs, travel_minutes), _switch_alerts(pairs, switch_seconds),
                     amount_anomaly(payments))


def current_alert_by_user(alerts: DataFrame) -> DataFrame:
    """Each user's latest alert: greatest time, then transaction id, then alert type order."""
    rank = F.array_position(F.array(*[F.lit(t) for t in ALERT_TYPES]), F.col("alert_type"))
    return latest_by(alerts, ["user_id"], [F.col("alert_timestamp"), F.col("transaction_id"), -rank]) \
        .select(*ALERT_COLUMNS)


def upsell_leads(ledger: DataFrame) -> DataFrame:
    """Ledger windows busy enough to become sales leads; other windows are dropped."""
    debited = F.col("total_debited_amount_5min")
    received = F.col("total_received_amount_5min")
    lead = classify([
        (debited >= 5000, "HIGH_DEBIT_VOLUME"),
        (F.col("total_debit_transactions_5min") >= 10, "HIGH_DEBIT_FREQUENCY"),
        (received >= 5000, "HIGH_CREDIT_VOLUME"),
        (F.col("total_combined_transactions_5min") >= 10, "HIGH_VELOCITY_MERCHANT"),
    ])
    product = classify([(F.col("lead_type") == k, v) for k, v in LEAD_PRODUCTS.items()])
    priority = F.when((debited >= 10000) | (received >= 10000), "HIGH").otherwise("MEDIUM")
    metric = F.when(debited >= 5000, debited).otherwise(received).cast("decimal(18,2)")
    return (ledger.withColumn("lead_type", lead)
                  .where(F.col("lead_type").isNotNull())
                  .select("account_no", "window_end", "lead_type",
                          product.alias("recommended_product"), priority.alias("priority"),
                          metric.alias("trigger_metric_value")))


def lead_table(spark: SparkSession, path: str) -> KeyedTable:
    """The sales team's table of each account's latest lead."""
    return KeyedTable(spark, path, ["account_no"])


def keep_latest_leads(leads: DataFrame, path: str, number: int = 0) -> None:
    """Upsert leads into the lead table. An older lead never replaces a newer one."""
    lead_table(leads.sparkSession, path).upsert(leads, number, ["window_end"])


def current_ledger_by_account(ledger: DataFrame) -> DataFrame:
    """The account-keyed view of the ledger: each account's most recent window."""
    return latest_by(ledger, ["account_no"], [F.col("window_start")]).select(*LEDGER_COLUMNS)


def revenue_per_minute(payments: DataFrame) -> DataFrame:
    """Payment volume and count per 1-minute window, no grouping key."""
    return tumble(payments, "event_time", "1 minute", [], [
        F.sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("cnt")])


def ledger_lake_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows as the lake table holds them: the UTC date of the window added."""
    return ledger.withColumn("window_date", utc_date("window_start"))


def ledger_to_lake(ledger: DataFrame, path: str, table: str = "ledger_lake") -> DataFrame:
    """Mirror the ledger into a lake table partitioned by window date and register it.

    Replays rewrite only the dates they hold (dynamic partition overwrite), so the table
    keeps one copy of every row however often the job runs.
    """
    materialize_lake(ledger_lake_rows(ledger), path, ["window_date"], table=table)
    return ledger.sparkSession.table(table)


# ---- jobs over a folder of tables ----------------------------------------------------------

def account_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    return account_ledger(read_table(spark, base, "payments"))


def impossible_travel_job(spark: SparkSession, base: str) -> DataFrame:
    return impossible_travel(read_table(spark, base, "payments"))


def device_switch_job(spark: SparkSession, base: str) -> DataFrame:
    return device_switch(read_table(spark, base, "payments"))


def amount_anomaly_job(spark: SparkSession, base: str) -> DataFrame:
    return amount_anomaly(read_table(spark, base, "payments"))


def fraud_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    return fraud_alerts(read_table(spark, base, "payments"))


def current_alert_by_user_job(spark: SparkSession, base: str) -> DataFrame:
    return current_alert_by_user(fraud_alerts(read_table(spark, base, "payments")))


def upsell_leads_job(spark: SparkSession, base: str) -> DataFrame:
    return upsell_leads(account_ledger(read_table(spark, base, "payments")))


def current_lead_by_account_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write all leads into the account-keyed table (by default a new one under the shared folder) and read it back."""
    target = target or f"{checkpoint_root(spark)}/tables/leads-{uuid.uuid4().hex[:12]}"
    keep_latest_leads(upsell_leads_job(spark, base), target)
    return lead_table(spark, target).rows()


def current_ledger_by_account_job(spark: SparkSession, base: str) -> DataFrame:
    return current_ledger_by_account(account_ledger(read_table(spark, base, "payments")))


def revenue_per_minute_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_per_minute(read_table(spark, base, "payments"))


def ledger_to_lake_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the ledger lake table (by default a new folder under the shared folder) and
    read it back."""
    target = target or f"{checkpoint_root(spark)}/lake/ledger-{uuid.uuid4().hex[:12]}"
    return ledger_to_lake(account_ledger(read_table(spark, base, "payments")), target)


def compact_ledger_lake_job(spark: SparkSession, base: str, target: str | None = None,
                            target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Write the ledger lake table, compact it into a new folder and read the result back."""
    root = target or f"{checkpoint_root(spark)}/lake/compaction-{uuid.uuid4().hex[:12]}"
    source = f"{root}/ledger_small_files"
    rows = ledger_lake_rows(account_ledger(read_table(spark, base, "payments")))
    materialize_lake(rows, source, ["window_date"], max_records_per_file=1000)
    return compact_table(spark, source, f"{root}/ledger_compacted", ["window_date"], target_file_bytes)


# ---- reference SQL (DuckDB) used by the tests -----------------------------------------------

ACCOUNT_LEDGER_SQL = """
WITH legs AS (
  SELECT payee_account_no AS account_no, event_time, amount AS credit, NULL::DOUBLE AS debit FROM payments
  UNION ALL
  SELECT payer_account_no, event_time, NULL::DOUBLE, amount FROM payments
), w AS (
  SELECT *, to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start FROM legs
)
SELECT account_no, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       coalesce(sum(credit), 0) AS total_received_amount_5min,
       coalesce(sum(debit), 0) AS total_debited_amount_5min,
       coalesce(sum(credit), 0) - coalesce(sum(debit), 0) AS net_amount_change_5min,
       count(*) FILTER (WHERE credit > 0) AS total_credit_transactions_5min,
       count(*) FILTER (WHERE debit > 0) AS total_debit_transactions_5min,
       count(*) AS total_combined_transactions_5min
FROM w GROUP BY account_no, window_start
"""

_ORDERED_PAYMENTS_SQL = """
WITH p AS (
  SELECT *, address.country AS country FROM payments
), o AS (
  SELECT *,
    lag(country) OVER w AS prev_country,
    lag(device_id) OVER w AS prev_device,
    lag(event_time) OVER w AS prev_time
  FROM p
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, transaction_id, country, device_id)
)
"""

IMPOSSIBLE_TRAVEL_SQL = _ORDERED_PAYMENTS_SQL + """
SELECT user_id, transaction_id, 'IMPOSSIBLE_TRAVEL' AS alert_type,
  'User traveled from ' || prev_country || ' to ' || country || ' in ' ||
  CAST((epoch_us(event_time) - epoch_us(prev_time)) // 60000000 AS VARCHAR) || ' minutes.' AS reason,
  event_time AS alert_timestamp
FROM o
WHERE country <> prev_country AND epoch_us(event_time) - epoch_us(prev_time) <= 600000000
"""

DEVICE_SWITCH_SQL = _ORDERED_PAYMENTS_SQL + """
SELECT user_id, transaction_id, 'FREQUENT_DEVICE_SWITCH' AS alert_type,
  'Payment initiated from device_id ' || prev_device || ' and device_id ' || device_id || ' in ' ||
  CAST((epoch_us(event_time) - epoch_us(prev_time)) // 1000000 AS VARCHAR) || ' seconds interval.' AS reason,
  event_time AS alert_timestamp
FROM o
WHERE device_id <> prev_device AND epoch_us(event_time) - epoch_us(prev_time) <= 60000000
"""

AMOUNT_ANOMALY_SQL = """
WITH p AS (
  SELECT *, address.country AS country FROM payments
), s AS (
  SELECT *,
    count(amount) OVER w AS n, avg(amount) OVER w AS m, stddev_samp(amount) OVER w AS sd
  FROM p
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, transaction_id, country, device_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, transaction_id, 'AMOUNT_ANOMALY' AS alert_type,
  'Transaction amount of ' || CASE WHEN amount = floor(amount) THEN CAST(CAST(amount AS BIGINT) AS VARCHAR) || '.0'
                                   ELSE CAST(amount AS VARCHAR) END
  || ' flagged as an anomaly with 95% confidence.' AS reason,
  event_time AS alert_timestamp
FROM s
WHERE n >= 10 AND amount > 1000
  AND (amount < m - 1.959964 * sd OR amount > m + 1.959964 * sd)
"""

FRAUD_ALERTS_SQL = (
    "WITH it AS (" + IMPOSSIBLE_TRAVEL_SQL + "), ds AS (" + DEVICE_SWITCH_SQL + "), aa AS ("
    + AMOUNT_ANOMALY_SQL + ") SELECT * FROM it UNION ALL SELECT * FROM ds UNION ALL SELECT * FROM aa"
)

CURRENT_ALERT_BY_USER_SQL = (
    "WITH a AS (" + FRAUD_ALERTS_SQL + """), r AS (
  SELECT DISTINCT *, row_number() OVER (PARTITION BY user_id ORDER BY alert_timestamp DESC, transaction_id DESC,
    CASE alert_type WHEN 'IMPOSSIBLE_TRAVEL' THEN 1 WHEN 'FREQUENT_DEVICE_SWITCH' THEN 2 ELSE 3 END) AS rn
  FROM (SELECT DISTINCT * FROM a)
) SELECT user_id, transaction_id, alert_type, reason, alert_timestamp FROM r WHERE rn = 1""")

UPSELL_LEADS_SQL = "WITH l AS (" + ACCOUNT_LEDGER_SQL + """), c AS (
  SELECT *, CASE
    WHEN total_debited_amount_5min >= 5000 THEN 'HIGH_DEBIT_VOLUME'
    WHEN total_debit_transactions_5min >= 10 THEN 'HIGH_DEBIT_FREQUENCY'
    WHEN total_received_amount_5min >= 5000 THEN 'HIGH_CREDIT_VOLUME'
    WHEN total_combined_transactions_5min >= 10 THEN 'HIGH_VELOCITY_MERCHANT' END AS lead_type
  FROM l
)
SELECT account_no, window_end, lead_type,
  CASE lead_type
    WHEN 'HIGH_DEBIT_VOLUME' THEN 'Corporate Credit Card / Working Capital Line'
    WHEN 'HIGH_DEBIT_FREQUENCY' THEN 'Automated Debit Accounts / Batch Payables API'
    WHEN 'HIGH_CREDIT_VOLUME' THEN 'High-Yield Investment Product / Managed Portfolio'
    ELSE 'Premium Merchant Services / POS Upgrade' END AS recommended_product,
  CASE WHEN total_debited_amount_5min >= 10000 OR total_received_amount_5min >= 10000 THEN 'HIGH' ELSE 'MEDIUM' END AS priority,
  CAST(CASE WHEN total_debited_amount_5min >= 5000 THEN total_debited_amount_5min
            ELSE total_received_amount_5min END AS DECIMAL(18,2)) AS trigger_metric_value
FROM c WHERE lead_type IS NOT NULL"""

CURRENT_LEDGER_BY_ACCOUNT_SQL = "WITH l AS (" + ACCOUNT_LEDGER_SQL + """)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_no ORDER BY window_start DESC) AS rn FROM l
) WHERE rn = 1"""

LEDGER_LAKE_SQL = "SELECT *, CAST(window_start AS DATE) AS window_date FROM (" + ACCOUNT_LEDGER_SQL + ")"

REVENUE_PER_MINUTE_SQL = """
SELECT to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 + 60) AS window_end,
       sum(amount) AS total_revenue, count(*) AS cnt
FROM payments GROUP BY 1, 2
"""

CURRENT_LEAD_BY_ACCOUNT_SQL = ("WITH leads AS (" + UPSELL_LEADS_SQL + """)
SELECT * FROM leads QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY window_end DESC) = 1""")
