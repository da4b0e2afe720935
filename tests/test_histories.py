"""Product versions, leg run times, key rules and recommendations: hand-made cases, plain loops and reference SQL."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.plans import retail, transit
from tidemark.sources import read_table


def test_leg_run_times(spark, sf0001):
    events, stops = transit.decoded_camera_events_job(spark, sf0001), read_table(spark, sf0001, "metro_stops")
    left, trains, taken = {tuple(r) for r in events.select("train_id", "metro_line", "direction", "current_station", "next_station", "event_ts").collect()}, {}, {}
    for d in left:
        trains.setdefault(d[0], []).append(d)
    for own in trains.values():
        for _, line, direction, station, following, at in own:
            later = min((e[5] for e in own if e[5] > at), default=None)
            if later and later - at <= timedelta(minutes=20) and any(e[1:4] == (line, direction, following) and e[5] == later for e in own):
                taken.setdefault((line, direction, station, following), []).append((later - at).total_seconds())
    found = transit.leg_run_times(events, stops).collect()
    assert len(found) == transit.route_timetable(stops).count() and sum(r.runs for r in found) > 10
    for r in found:
        runs = taken.get((r.line, r.direction, r.station, r.next_station), [])
        assert r.runs == len(runs)
        assert (r.mean_seconds, r.mean_delay_seconds) == ((None, None) if not runs else (pytest.approx(sum(runs) / len(runs)), pytest.approx(sum(runs) / len(runs) - r.scheduled_seconds)))


def test_every_row_of_a_duplicate_group_fails(spark):
    users = spark.createDataFrame([(1, "ana"), (2, "ana"), (3, "Ana"), (4, None)], "user_id long, username string")
    reviews = spark.createDataFrame([(1, 1, 7, 5), (2, 1, 7, 6), (3, 9, 8, 0), (4, 2, 7, 1)], "review_id long, user_id long, item_id long, rating_score int")
    good, bad = retail.shop_validation(users, reviews, spark.createDataFrame([(7,)], "item_id long"))
    assert {(r.table_name, r.row_id): r.failed_rules for r in bad.collect()} == {
        ("shop_users", 1): ["duplicate_username"], ("shop_users", 2): ["duplicate_username"], ("shop_users", 4): ["missing_username"],
        ("shop_reviews", 1): ["duplicate_review"], ("shop_reviews", 2): ["bad_rating", "duplicate_review"], ("shop_reviews", 3): ["bad_rating", "unknown_user", "unknown_item"]}
    assert [tuple(r) for r in good["shop_reviews"].collect()] == [(4, 2, 7, 1)] and good["shop_users"].columns == users.columns
