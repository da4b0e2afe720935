"""Price dips and realized gains against plain loops over each series, with one series holding a third of all trades."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.plans import brokerage as B
from tidemark.sources import SCHEMAS

from oracle import assert_matches_sql

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def trades(spark, rows):
    """Made-up trades: (id, side, quantity, symbol, price, user, seconds)."""
    return spark.createDataFrame([(i, None, side, q, symbol, price, "acc", user, START + timedelta(seconds=s)) for i, side, q, symbol, price, user, s in rows], SCHEMAS["trades"])


def random_trades(n, prices):
    rng = random.Random(7)
    hot = lambda name: f"{name}0" if rng.random() < 0.34 else f"{name}{rng.randrange(1, 5)}"
    rows = [(i, rng.choice(["BUY", "BUY", "SELL", "buy", None]), rng.choice([1, 5, 20, 90, 0]), rng.choice([hot("s"), None]) if i % 9 == 0 else hot("s"),
             rng.choice(prices), hot("u") if i % 13 else None, rng.randrange(n * 3)) for i in range(n)]
    return rows


def valid(rows):
    return [r for r in rows if r[1] in ("BUY", "SELL") and r[2] > 0 and r[4] > 0]


def series(rows, *fields):
    found = {}
    for r in sorted(rows, key=lambda r: (r[6], r[0])):
        if all(r[f] is not None for f in fields):
            found.setdefault(tuple(r[f] for f in fields), []).append(r)
    return found


def dips_by_loop(own):
    found, first = [], 0
    while first < len(own):
        low = first
        while low + 1 < len(own) and own[low + 1][4] < own[low][4]:
            low += 1
        end = low
        while end + 1 < len(own) and own[end + 1][4] > own[end][4]:
            end += 1
        if first < low < end:
            found.append((own[first][0], own[low][0], own[end][0]))
            first = end + 1
        else:
            first += 1
    return found


@pytest.mark.parametrize("slice_seconds", [10, 300, None])
@pytest.mark.parametrize("prices", [(1, 2, 3), tuple(range(1, 40)), (0, 5, 5, 6)])
def test_price_dips(spark, prices, slice_seconds):
    rows = random_trades(900, prices)
    wanted = sorted(d for own in series(valid(rows), 3).values() for d in dips_by_loop(own))
    found = B.price_dips(trades(spark, rows), slice_seconds).collect()
    assert sorted((r.start_trade_id, r.low_trade_id, r.end_trade_id) for r in found) == wanted and len(wanted) > 10
    price = {r[0]: (r[4], START + timedelta(seconds=r[6])) for r in rows}
    assert all((r.low_price, r.low_time.replace(tzinfo=timezone.utc)) == price[r.low_trade_id] for r in found)


def test_dips_dont_overlap(spark):
    run = lambda prices: [(r.start_price, r.low_price, r.end_price) for r in B.price_dips(trades(spark, [(i, "BUY", 1, "s", p, "u", i) for i, p in enumerate(prices)])).collect()]
    assert run([10, 8, 9, 7, 9]) == [(10, 8, 9)]
    assert run([10, 8, 8, 9]) == []
    assert run([]) == []


def test_gains_of_four_trades(spark):
    rows = [(1, "BUY", 10, "s", 5, "u", 1), (2, "BUY", 10, "s", 7, "u", 2), (3, "SELL", 15, "s", 8, "u", 3), (4, "SELL", 9, "s", 6, "u", 4)]
    found = {r.trade_id: (r.matched_quantity, r.cost, r.proceeds, r.realized_gain) for r in B.realized_gains(trades(spark, rows)).collect()}
    assert found == {3: (15, 85, 120, 35), 4: (5, 35, 30, -5)}


def test_realized_gains(spark):
    rows, wanted = random_trades(3000, range(1, 30)), {}
    for own in series(valid(rows), 5, 3).values():
        held = []
        for i, side, quantity, _, price, *_ in own:
            if side == "BUY":
                held.append([quantity, price])
                continue
            left = quantity
            cost = 0
            while left and held:
                taken = min(left, held[0][0])
                cost, left, held[0][0] = cost + taken * held[0][1], left - taken, held[0][0] - taken
                held = held if held[0][0] else held[1:]
            wanted[i] = (quantity - left, cost, (quantity - left) * price - cost)
    found = {r.trade_id: (r.matched_quantity, r.cost, r.realized_gain) for r in B.realized_gains(trades(spark, rows)).collect()}
    assert found == wanted


def test_gains_match_reference_sql(spark, sf001, odd):
    assert_matches_sql(B.realized_gains_job(spark, sf001), sf001, B.REALIZED_GAINS_SQL)
    assert_matches_sql(B.realized_gains_job(spark, odd), odd, B.REALIZED_GAINS_SQL, nonempty=False)
