from datetime import datetime, timedelta, timezone

import pytest

from tidemark.plans import brokerage as B
from tidemark.sources import SCHEMAS

from oracle import assert_matches_sql

CASES = [
    ("valid_trades", B.valid_trades_job, B.VALID_TRADES_SQL),
    ("enriched_trades", B.enriched_trades_job, B.ENRICHED_TRADES_SQL),
    ("broker_volume", B.broker_volume_job, B.BROKER_VOLUME_SQL),
    ("trades_as_of", B.trades_as_of_job, B.TRADES_AS_OF_SQL),
    ("price_rises", B.price_rises_job, B.PRICE_RISES_SQL),
    ("same_side_trades", B.same_side_trades_job, B.SAME_SIDE_TRADES_SQL),
    ("current_trade_users", B.current_trade_users_job, B.CURRENT_TRADE_USERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, nonempty=False)


T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _trades(spark, rows):
    """Made-up trades for the test: (id, side, price, symbol, user, seconds after T0)."""
    data = [(i, b"k", side, 1, sym, price, "acct", user, T0 + timedelta(seconds=s))
            for i, side, price, sym, user, s in rows]
    return spark.createDataFrame(data, SCHEMAS["trades"])


def test_price_rise_strict_bound(spark):
    t = _trades(spark, [(1, "BUY", 10, "S", "u", 0), (2, "BUY", 11, "S", "u", 29), (3, "BUY", 12, "S", "u", 59)])
    assert [(r.initial_trade_id, r.higher_trade_id) for r in B.price_rises(t).collect()] == [(1, 2)]


def test_as_of_example(spark):
    users = spark.createDataFrame(
        [("u", 0, "R1", "F", T0 + timedelta(seconds=10), 1), ("u", 0, None, "M", T0 + timedelta(seconds=20), 2)],
        SCHEMAS["trade_users"])
    t = _trades(spark, [(1, "BUY", 1, "S", "u", 5), (2, "BUY", 1, "S", "u", 10),
                        (3, "BUY", 1, "S", "u", 19), (4, "BUY", 1, "S", "u", 20)])
    got = sorted((r.trade_id, r.user_seq, r.regionid) for r in B.trades_as_of(t, users).collect())
    assert got == [(2, 1, "R1"), (3, 1, "R1"), (4, 2, None)]


def test_as_of_carries_version_across_days(spark):
    users = spark.createDataFrame([("u", 0, "R1", "F", T0, 1)], SCHEMAS["trade_users"])
    t = _trades(spark, [(1, "BUY", 1, "S", "u", 5 * 86400 + 7)])
    assert [r.user_seq for r in B.trades_as_of(t, users).collect()] == [1]


def test_documents_replay_keeps_one_per_key(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/docs"
    first = B.trade_volume_documents_job(spark, sf0001, target).count()
    again = B.trade_volume_documents_job(spark, sf0001, target)
    assert again.count() == first == again.select("_id").distinct().count()
    assert first == B.broker_volume_job(spark, sf0001).count()
