from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.plans import payments as P
from tidemark.sources import SCHEMAS

from oracle import assert_matches_sql

CASES = [
    ("account_ledger", P.account_ledger_job, P.ACCOUNT_LEDGER_SQL),
    ("impossible_travel", P.impossible_travel_job, P.IMPOSSIBLE_TRAVEL_SQL),
    ("device_switch", P.device_switch_job, P.DEVICE_SWITCH_SQL),
    ("amount_anomaly", P.amount_anomaly_job, P.AMOUNT_ANOMALY_SQL),
    ("fraud_alerts", P.fraud_alerts_job, P.FRAUD_ALERTS_SQL),
    ("current_alert_by_user", P.current_alert_by_user_job, P.CURRENT_ALERT_BY_USER_SQL),
    ("upsell_leads", P.upsell_leads_job, P.UPSELL_LEADS_SQL),
    ("current_ledger_by_account", P.current_ledger_by_account_job, P.CURRENT_LEDGER_BY_ACCOUNT_SQL),
    ("current_lead_by_account", P.current_lead_by_account_job, P.CURRENT_LEAD_BY_ACCOUNT_SQL),
    ("revenue_per_minute", P.revenue_per_minute_job, P.REVENUE_PER_MINUTE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, nonempty=False)


def _t(h, m, s=0):
    return datetime(2026, 3, 2, h, m, s, tzinfo=timezone.utc)


def _payments(spark, rows):
    """Made-up payments for the test: (id, user, payer, payee, amount, country, device, time)."""
    data = [(tid, user, "name", dev, payer, payee, "cat", "card", amt, "USD", 0,
             ("city", "state", country), ts)
            for tid, user, payer, payee, amt, country, dev, ts in rows]
    return spark.createDataFrame(data, SCHEMAS["payments"])


def test_ledger_legs_and_window_edges(spark):
    df = _payments(spark, [
        ("t1", "u1", "A", "B", 100.0, "US", "d", _t(0, 0)),
        ("t2", "u2", "B", "A", 30.0, "US", "d", _t(0, 4, 59)),
        ("t3", "u1", "A", "B", 5.0, "US", "d", _t(0, 5)),
    ])
    rows = {(r.account_no, r.window_start.minute): r for r in P.account_ledger(df).collect()}
    assert rows[("A", 0)].net_amount_change_5min == -70.0
    assert rows[("B", 0)].net_amount_change_5min == 70.0
    assert rows[("A", 0)].total_combined_transactions_5min == 2
    assert rows[("B", 5)].total_received_amount_5min == 5.0


def test_ledger_nets_sum_to_zero(spark, sf001):
    led = P.account_ledger_job(spark, sf001)
    bad = led.groupBy("window_start").agg(F.sum("net_amount_change_5min").alias("s")) \
             .where(F.abs("s") > 1e-6).count()
    assert bad == 0


def test_impossible_travel_example(spark):
    df = _payments(spark, [
        ("t1", "u", "A", "B", 1.0, "US", "d", _t(0, 0)),
        ("t2", "u", "A", "B", 1.0, "FR", "d", _t(0, 10)),
        ("t3", "u", "A", "B", 1.0, "US", "d", _t(0, 11)),
        ("t4", "u", "A", "B", 1.0, "JP", "d", _t(0, 21, 1)),
    ])
    got = sorted(r.reason for r in P.impossible_travel(df).collect())
    assert got == ["User traveled from FR to US in 1 minutes.",
                   "User traveled from US to FR in 10 minutes."]


def test_impossible_travel_pairs_across_bucket_edge(spark):
    df = _payments(spark, [
        ("t1", "u", "A", "B", 1.0, "US", "d", _t(0, 55)),
        ("t2", "u", "A", "B", 1.0, "FR", "d", _t(1, 4, 59)),
    ])
    got = [r.transaction_id for r in P.impossible_travel(df).collect()]
    assert got == ["t2"]


def test_amount_anomaly_text(spark):
    rows = [(f"t{i:02d}", "u", "A", "B", 10.0 + (i % 2), "US", "d", _t(0, i)) for i in range(12)]
    rows.append(("t99", "u", "A", "B", 2500.5, "US", "d", _t(0, 30)))
    got = [r.reason for r in P.amount_anomaly(_payments(spark, rows)).collect()]
    assert got == ["Transaction amount of 2500.5 flagged as an anomaly with 95% confidence."]


def test_upsell_first_rule_wins(spark):
    ledger = spark.createDataFrame(
        [("A", _t(0, 0), _t(0, 5), 6000.0, 900.0, 5100.0, 1, 10, 11)],
        ", ".join(f"{c} {t}" for c, t in zip(P.LEDGER_COLUMNS, [
            "string", "timestamp", "timestamp", "double", "double", "double", "bigint", "bigint", "bigint"])))
    r = P.upsell_leads(ledger).collect()[0]
    assert (r.lead_type, r.priority, float(r.trigger_metric_value)) == ("HIGH_DEBIT_FREQUENCY", "MEDIUM", 6000.0)


def test_lake_round_trip_and_replay(spark, sf001, scratch_dir):
    import os
    first = P.ledger_to_lake_job(spark, sf001, f"{scratch_dir}/lake")
    assert_matches_sql(first, sf001, P.LEDGER_LAKE_SQL)
    n = first.count()
    again = P.ledger_to_lake_job(spark, sf001, f"{scratch_dir}/lake")
    assert_matches_sql(again, sf001, P.LEDGER_LAKE_SQL)
    assert again.count() == n
    dates = [d for d in os.listdir(f"{scratch_dir}/lake") if d.startswith("window_date=")]
    assert len(dates) > 1


def test_compaction_keeps_rows_and_bounds_files(spark, sf001, scratch_dir):
    import os
    out = P.compact_ledger_lake_job(spark, sf001, scratch_dir, target_file_bytes=64 * 1024)
    assert_matches_sql(out, sf001, P.LEDGER_LAKE_SQL)
    for part in os.listdir(f"{scratch_dir}/ledger_compacted"):
        if not part.startswith("window_date="):
            continue
        src = f"{scratch_dir}/ledger_small_files/{part}"
        size = sum(os.path.getsize(os.path.join(src, f)) for f in os.listdir(src) if f.endswith(".parquet"))
        files = [f for f in os.listdir(f"{scratch_dir}/ledger_compacted/{part}") if f.endswith(".parquet")]
        assert len(files) <= -(-size // (64 * 1024)) + 1


def test_amount_anomaly_ar1_runs_on_tables(spark, sf001):
    from tidemark.sources import read_table
    got = P.amount_anomaly(read_table(spark, sf001, "payments"), model="ar1")
    assert got.columns == P.ALERT_COLUMNS and got.count() >= 0
