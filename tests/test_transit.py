from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tidemark.plans import transit as TR
from tidemark.sources import SCHEMAS, read_table
from tidemark.sources.logs import decode_json_log

from oracle import assert_matches_sql

CASES = [
    ("decoded_camera_events", TR.decoded_camera_events_job, TR.DECODED_CAMERA_EVENTS_SQL),
    ("train_departures", TR.train_departures_job, TR.TRAIN_DEPARTURES_SQL),
    ("station_headcounts", TR.station_headcounts_job, TR.STATION_HEADCOUNTS_SQL),
    ("station_anomalies", TR.station_anomalies_job, TR.STATION_ANOMALIES_SQL),
    ("station_surges", TR.station_surges_job, TR.STATION_SURGES_SQL),
    ("station_dimension", TR.station_dimension_job, TR.STATION_DIMENSION_SQL),
    ("route_timetable", TR.route_timetable_job, TR.ROUTE_TIMETABLE_SQL),
    ("interchange_stations", TR.interchange_stations_job, TR.INTERCHANGE_STATIONS_SQL),
    ("station_outliers", TR.station_outliers_job, TR.STATION_OUTLIERS_SQL),
    ("live_trains", TR.live_trains_job, TR.LIVE_TRAINS_SQL),
    ("segment_loads", TR.segment_loads_job, TR.SEGMENT_LOADS_SQL),
    ("active_surges", TR.active_surges_job, TR.ACTIVE_SURGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, nonempty=name != "station_outliers")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, nonempty=False)


def test_every_log_row_lands_once(spark, odd):
    log = read_table(spark, odd, "camera_log")
    good, bad = TR.decode_camera_log(log)
    ids = good.select("log_offset").union(bad.select("log_offset"))
    assert ids.count() == log.count() == ids.distinct().count() + (log.count() - log.select("log_offset").distinct().count())
    assert bad.where(F.col("reason").isNull()).count() == 0 and bad.count() > 0


def test_interpolation_by_position(spark):
    rows = [("L", i + 1, f"s{i}", float(i), 600, f"s{i}", lat, lat) for i, lat in
            enumerate([None, 0.0, None, None, 9.0, None])]
    df = spark.createDataFrame(rows, SCHEMAS["metro_stops"])
    got = {r.station: r.lat for r in TR.station_dimension(df).collect()}
    assert [got[f"s{i}"] for i in range(6)] == [None, 0.0, 3.0, 6.0, 9.0, None]


def test_segment_times(spark):
    rows = [("L", i + 1, f"s{i}", km, 360, f"s{i}", 1.0, 1.0) for i, km in enumerate([0.0, 1.5, 3.9])]
    df = spark.createDataFrame(rows, SCHEMAS["metro_stops"])
    up = [r.travel_seconds for r in TR.route_timetable(df).where("direction = 'UP'").orderBy("leg_no").collect()]
    assert up == [138, 222]


def test_surge_log_round_trip(spark, sf001):
    s = TR.station_surges_job(spark, sf001)
    recs = TR.surge_log_records(s)
    back = recs.select(F.col("value")).withColumn("k", F.lit(1))
    from tidemark.sources.logs import Field
    fields = [Field("metro_line", "$.metro_line", "string"), Field("direction", "$.direction", "string"),
              Field("current_station", "$.current_station", "string"),
              Field("agg_window_end", "$.agg_window_end", "timestamp"),
              Field("total_headcount", "$.total_headcount", "integer"),
              Field("active_trains", "$.active_trains", "integer"),
              Field("baseline_avg", "$.baseline_avg", "number")]
    good, bad = decode_json_log(back, fields, [])
    assert bad.count() == 0
    left = {tuple(r) for r in s.select(*[f.name for f in fields]).collect()}
    right = {tuple(r) for r in good.collect()}
    assert left == right and left


def test_live_views(spark, sf001):
    events = TR.decoded_camera_events_job(spark, sf001)
    as_of = TR.latest_instant(events)
    stops = read_table(spark, sf001, "metro_stops")
    trains = TR.live_trains(events, stops, as_of)
    assert trains.count() > 0 and trains.select("train_id").distinct().count() == trains.count()
    loads = TR.segment_loads(trains)
    assert loads.agg(F.sum("trains_counted")).first()[0] == trains.count()
    late = as_of + timedelta(minutes=20)
    assert TR.live_trains(events, stops, late).count() >= 1
    assert TR.live_trains(events, stops, late + timedelta(microseconds=1)).count() == 0


def test_advice_one_per_surge(spark, sf001):
    s = TR.station_surges_job(spark, sf001)
    adv = TR.surge_advice(s)
    assert adv.count() == s.count() and adv.where(F.col("advice").isNull()).count() == 0
