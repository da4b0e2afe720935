"""Metro operations: camera log decoding, departures and station headcounts, anomaly and
surge scoring, surge advice from a model, the station and route dimensions, and live
views (trains, segment loads, active surges) as of an instant.

The camera log carries 8 coach messages per departure. Windows use the log time; the
payload's own timestamp (``event_ts``) places trains in the live views. The stop list
(``metro_stops``) is a small fixed table (one row per line and stop), so joins to it
are broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import clean_name, haversine_km, lerp, seconds_between, time_bucket
from tidemark.operators.inference import TEMPLATE_MODEL, Model, predict
from tidemark.operators.relational import latest_by, rollup_windows, sorted_distinct, tumble
from tidemark.operators.running import following
from tidemark.operators.series import detect_anomalies, interpolate_gaps, surges
from tidemark.session import checkpoint_root
from tidemark.sources import read_table
from tidemark.sources.logs import Field, decode_json_log, encode_json_log

CAMERA_FIELDS = [
    Field("event_type", "$.event_type", "string"),
    Field("event_ts", "$.timestamp", "timestamp"),
    Field("metro_line", "$.metadata.metro_line", "string"),
    Field("train_id", "$.metadata.train_id", "string"),
    Field("direction", "$.metadata.direction", "string"),
    Field("coach_number", "$.metadata.coach_number", "string"),
    Field("current_station", "$.location.current_station", "string"),
    Field("next_station", "$.location.next_station", "string"),
    Field("headcount", "$.telemetry.headcount", "integer"),
    Field("doors_locked", "$.telemetry.doors_locked", "boolean"),
    Field("speed_kmh", "$.telemetry.speed_kmh", "number"),
]

STATION_KEY = ["metro_line", "direction", "current_station"]
SURGE_SCHEMA_ID = 100_002
ACTIVE_TRAIN_MINUTES = 20
ACTIVE_SURGE_MINUTES = 6
MIN_SEGMENT_SECONDS = 60


def decode_camera_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)`` coach departure rows from the framed camera log."""
    good, bad = decode_json_log(log, CAMERA_FIELDS, ["log_offset", "log_time"])
    cols = ["log_offset"] + [f.name for f in CAMERA_FIELDS] + ["log_time"]
    return good.select(*cols), bad


def train_departures(events: DataFrame) -> DataFrame:
    """Per 1-minute log-time window and train stop: passengers counted and coaches reporting."""
    keys = ["metro_line", "direction", "train_id", "current_station", "next_station"]
    return tumble(events, "log_time", "1 minute", keys, [
        F.sum("headcount").cast("bigint").alias("train_headcount"),
        F.count(F.lit(1)).alias("coach_count")],
        start="departure_window_start", end="departure_window_end")


def station_headcounts(departures: DataFrame, distinct_trains=None) -> DataFrame:
    """Per 5-minute window, line, direction and station: passengers and distinct trains.

    ``distinct_trains`` overrides the distinct count (streams need ``size(collect_set)``).
    """
    trains = distinct_trains if distinct_trains is not None else F.countDistinct("train_id")
    return rollup_windows(departures, "departure_window_start", "departure_window_end", "5 minutes",
                          STATION_KEY, [F.sum("train_headcount").cast("bigint").alias("total_headcount"),
                                        trains.cast("bigint").alias("active_trains")],
                          start="agg_window_start", end="agg_window_end")


def tumble_headcounts(events: DataFrame) -> DataFrame:
    """Station headcounts straight from coach rows, in one aggregation.

    Every 1-minute window lies inside one 5-minute window, so this equals
    :func:`station_headcounts` over :func:`train_departures`; streams use it because a
    distinct count becomes ``size(collect_set)`` there and one stateful step suffices.
    """
    return tumble(events, "log_time", "5 minutes", STATION_KEY, [
        F.sum("headcount").cast("bigint").alias("total_headcount"),
        F.size(F.collect_set("train_id")).cast("bigint").alias("active_trains")],
        start="agg_window_start", end="agg_window_end")


def station_anomalies(headcounts: DataFrame, min_training: int = 5, confidence: float = 0.90,
                      model: str = "mean") -> DataFrame:
    """Every station window flagged against a band forecast from its own earlier windows
    (``model`` ``"mean"`` or ``"ar1"``, see :func:`tidemark.operators.series.detect_anomalies`)."""
    # One row per station and 5 minutes: at most 288 rows per key and day, so day buckets
    # keep every window partition small and the bucket table short.
    scored = detect_anomalies(headcounts, STATION_KEY, ["agg_window_end"], "total_headcount",
                              min_training=min_training, confidence=confidence, model=model,
                              bucket_seconds=86400)
    return scored.select(*STATION_KEY, "agg_window_end", "total_headcount", "active_trains", "is_anomaly")


def station_surges(anomalies: DataFrame, n: int = 12, ratio: float = 2.0) -> DataFrame:
    """Windows at least ``ratio`` times the mean of the station's previous ``n`` windows."""
    s = surges(anomalies, STATION_KEY, ["agg_window_end"], "total_headcount", n=n, ratio=ratio)
    return s.select(*STATION_KEY, "agg_window_end", "total_headcount", "active_trains", "baseline_avg",
                    F.col("is_anomaly").alias("arima_flagged"))


def surge_prompt() -> F.Column:
    """The advisory prompt for one surge: its line, direction, station and numbers."""
    return F.concat(
        F.lit("You are a metro control-room assistant. Write a short alert (under 60 words) "
              "recommending crowd actions. Facts: "),
        F.lit("Line "), F.col("metro_line"), F.lit(", direction "), F.col("direction"),
        F.lit(", station "), F.col("current_station"), F.lit(": "),
        F.col("total_headcount").cast("string"), F.lit(" passengers departed versus a baseline of "),
        F.format_number(F.col("baseline_avg"), 1), F.lit(", with "), F.col("active_trains").cast("string"),
        F.lit(" trains running."))


def surge_advice(surge_rows: DataFrame, model: Model = TEMPLATE_MODEL) -> DataFrame:
    """One model-written alert per surge; failed calls carry an error instead."""
    prompted = surge_rows.withColumn("prompt", surge_prompt())
    return predict(prompted, model, "prompt", "advice", "error")


def surge_log_records(surge_rows: DataFrame, schema_id: int = SURGE_SCHEMA_ID) -> DataFrame:
    """Surges as keyed, framed JSON records readable by the camera-log decoder's format."""
    return encode_json_log(surge_rows, STATION_KEY, schema_id)


# ---- station and route dimensions ------------------------------------------------------------

def _stops(stops: DataFrame) -> DataFrame:
    # Rows equal in (line, seq) are copies of one stop.
    return stops.dropDuplicates(["line", "seq"])


def station_dimension(stops: DataFrame, overrides: DataFrame | None = None,
                      denylist: DataFrame | None = None) -> DataFrame:
    """Stations with coordinates (gaps filled along each line by position) and their lines.

    A stop between known stops A and B gets A + (B - A) * (s - a) / (b - a); stops before
    a line's first or after its last known stop stay NULL. A station shared by lines
    takes the coordinates of the first line by name that has them. Optional ``overrides``
    (``station, lat, lng``) and ``denylist`` (``station``) correct the listed coordinates
    before gaps are filled: an override beats the denylist, which beats the list.
    """
    s = _stops(stops)
    if overrides is not None or denylist is not None:
        s = _corrected_coordinates(s, overrides, denylist)
    filled = interpolate_gaps(s, ["line"], "seq", ["lat", "lng"]).select("line", "station", "lat", "lng")
    pick = F.min(F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(),
                        F.struct("line", "lat", "lng")))
    g = filled.groupBy("station").agg(pick.alias("_p"), sorted_distinct("line").alias("lines"))
    return g.select("station", F.bround("_p.lat", 6).alias("lat"), F.bround("_p.lng", 6).alias("lng"), "lines")


def _corrected_coordinates(stops: DataFrame, overrides: DataFrame | None, denylist: DataFrame | None) -> DataFrame:
    """Each stop's listed coordinates with overrides applied and denied stations blanked."""
    out = stops
    if overrides is not None:
        o = overrides.select("station", F.col("lat").alias("_olat"), F.col("lng").alias("_olng"))
        out = out.join(o, "station", "left")
    else:
        out = out.withColumn("_olat", F.lit(None).cast("double")).withColumn("_olng", F.lit(None).cast("double"))
    if denylist is not None:
        out = out.join(denylist.select("station", F.lit(True).alias("_denied")).distinct(), "station", "left")
    else:
        out = out.withColumn("_denied", F.lit(None).cast("boolean"))
    has_override = F.col("_olat").isNotNull() & F.col("_olng").isNotNull()
    denied = F.coalesce(F.col("_denied"), F.lit(False))
    for c, o in (("lat", "_olat"), ("lng", "_olng")):
        out = out.withColumn(c, F.when(has_override, F.col(o)).when(denied, F.lit(None)).otherwise(F.col(c)))
    return out.drop("_olat", "_olng", "_denied")


def station_outliers(stops: DataFrame, min_km: float = 3.0, factor: float = 2.5) -> DataFrame:
    """Consecutive stops whose great-circle gap exceeds ``max(min_km, factor * track km)``."""
    dim = station_dimension(stops).select("station", "lat", "lng")
    s = _stops(stops).select("line", "seq", "station", "km").join(dim, "station", "left")
    w = Window.partitionBy("line").orderBy("seq")
    pairs = s.select("line", "seq", "station", "km", "lat", "lng",
                     F.lead("station").over(w).alias("next_station"), F.lead("km").over(w).alias("_km2"),
                     F.lead("lat").over(w).alias("_lat2"), F.lead("lng").over(w).alias("_lng2"))
    pairs = pairs.where(F.col("next_station").isNotNull() & F.col("lat").isNotNull() &
                        F.col("lng").isNotNull() & F.col("_lat2").isNotNull() & F.col("_lng2").isNotNull())
    gap = haversine_km("lat", "lng", "_lat2", "_lng2")
    track = F.col("_km2") - F.col("km")
    out = pairs.select("line", "seq", "station", "next_station", gap.alias("gap_km"), track.alias("track_km"))
    return out.where(F.col("gap_km") > F.greatest(F.lit(min_km), F.lit(factor) * F.col("track_km")))


def route_timetable(stops: DataFrame) -> DataFrame:
    """Legs per line and direction with travel seconds and start offsets.

    Segment time is ``max(60, round_half_even(delta_km / last_km * line_seconds))``. DOWN
    legs run the stops and segment times in reverse.
    """
    s = _stops(stops)
    w = Window.partitionBy("line").orderBy("seq")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seg = s.select("line", "seq", "station", "km", "line_seconds",
                   F.lead("station").over(w).alias("next_station"), F.lead("km").over(w).alias("_km2"),
                   F.last("km").over(whole).alias("_last_km"),
                   F.row_number().over(w).alias("_i"), F.count(F.lit(1)).over(whole).alias("_n"))
    seg = seg.where(F.col("next_station").isNotNull())
    secs = F.bround((F.col("_km2") - F.col("km")) / F.col("_last_km") * F.col("line_seconds"), 0)
    seg = seg.withColumn("travel_seconds", F.greatest(F.lit(MIN_SEGMENT_SECONDS), secs.cast("int")))
    up = seg.select("line", F.lit("UP").alias("direction"), F.col("_i").alias("leg_no"),
                    "station", "next_station", "travel_seconds")
    down = seg.select("line", F.lit("DOWN").alias("direction"), (F.col("_n") - F.col("_i")).alias("leg_no"),
                      F.col("next_station").alias("station"), F.col("station").alias("next_station"),
                      "travel_seconds")
    legs = up.unionByName(down)
    before = Window.partitionBy("line", "direction").orderBy("leg_no").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("travel_seconds").over(before), F.lit(0)).cast("int")
    return legs.select("line", "direction", F.col("leg_no").cast("int"), "station", "next_station",
                       F.col("travel_seconds").cast("int"), offset.alias("start_offset"))


def station_name_check(stops: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Stops whose scraped name, once cleaned and aliased, is not the canonical station name.

    ``aliases`` maps cleaned names to canonical ones (``name, canonical``); it is small and
    fixed, so it is broadcast. Rows are an audit of the scraped list, not errors in the data.
    """
    s = _stops(stops).withColumn("cleaned_name", clean_name("raw_name"))
    if aliases is not None:
        a = aliases.select(F.col("name").alias("cleaned_name"), F.col("canonical").alias("_alias"))
        s = s.join(a, "cleaned_name", "left").withColumn("cleaned_name", F.coalesce("_alias", "cleaned_name"))
    return (s.where(~F.col("cleaned_name").eqNullSafe(F.col("station")))
             .select("line", "seq", "raw_name", "cleaned_name", "station"))


def resolve_coordinates(names: DataFrame, source: DataFrame, overrides: DataFrame | None = None,
                        denylist: DataFrame | None = None) -> DataFrame:
    """Coordinates per station name: an override beats the denylist, which beats the source.

    ``names`` has ``station``; ``source`` and ``overrides`` have ``station, lat, lng``;
    ``denylist`` has ``station`` (source rows known to be wrong). Unresolved names get NULL.
    """
    src = source.select("station", F.col("lat").alias("_src_lat"), F.col("lng").alias("_src_lng"))
    out = names.select("station").join(src, "station", "left")
    if denylist is not None:
        out = out.join(denylist.select("station", F.lit(True).alias("_denied")), "station", "left")
    else:
        out = out.withColumn("_denied", F.lit(None).cast("boolean"))
    if overrides is not None:
        out = out.join(overrides.select("station", F.col("lat").alias("_o_lat"), F.col("lng").alias("_o_lng")),
                       "station", "left")
    else:
        out = out.withColumn("_o_lat", F.lit(None).cast("double")).withColumn("_o_lng", F.lit(None).cast("double"))
    has_override = F.col("_o_lat").isNotNull() & F.col("_o_lng").isNotNull()
    denied = F.coalesce(F.col("_denied"), F.lit(False))
    lat = F.when(has_override, F.col("_o_lat")).when(denied, F.lit(None)).otherwise(F.col("_src_lat"))
    lng = F.when(has_override, F.col("_o_lng")).when(denied, F.lit(None)).otherwise(F.col("_src_lng"))
    return out.select("station", lat.cast("double").alias("lat"), lng.cast("double").alias("lng"))


def locate_on_route(offsets: DataFrame, legs: DataFrame) -> DataFrame:
    """The leg a train is on after running ``offset`` seconds from its route's start.

    ``offsets`` has ``line, direction, offset``; ``legs`` is :func:`route_timetable`'s output.
    The offset wraps around the route's total time; the leg is the one with
    ``start_offset <= offset mod total < start_offset + travel_seconds``.
    """
    totals = legs.groupBy("line", "direction").agg(F.sum("travel_seconds").alias("_total"))
    o = offsets.join(totals, ["line", "direction"]) \
               .withColumn("_pos", F.pmod(F.col("offset"), F.col("_total")))
    j = o.join(legs, ["line", "direction"])
    hit = (F.col("start_offset") <= F.col("_pos")) & (F.col("_pos") < F.col("start_offset") + F.col("travel_seconds"))
    return j.where(hit).select("line", "direction", "offset", "leg_no", "station", "next_station",
                               (F.col("_pos") - F.col("start_offset")).alias("seconds_into_leg"))


def leg_run_times(events: DataFrame, stops: DataFrame, longest_seconds: int = 1200) -> DataFrame:
    """How long trains really took on each leg of the timetable, next to the scheduled seconds.

    A departure is a run if the train's next departure comes from the station it was heading for,
    on the same line and direction, within ``longest_seconds``. Coaches and repeated messages of
    one departure count once.
    """
    place = ["train_id", "metro_line", "direction"]
    left = events.select(*place, "current_station", "next_station", "event_ts").distinct()
    instants = following(left.select("train_id", "event_ts").distinct(), ["train_id"], ["event_ts"], F.col("event_ts"), "next_ts", time_bucket("event_ts", 86_400))
    arrived = left.select(*place, F.col("current_station").alias("next_station"), F.col("event_ts").alias("next_ts")).distinct()
    seconds = (F.unix_micros("next_ts") - F.unix_micros("event_ts")) / 1e6
    runs = left.join(instants, ["train_id", "event_ts"]).withColumn("seconds", seconds).where(F.col("seconds") <= longest_seconds)
    runs = runs.join(arrived, [*place, "next_station", "next_ts"], "left_semi")
    leg = [F.col("metro_line").alias("line"), "direction", F.col("current_station").alias("station"), "next_station"]
    taken = runs.groupBy(*leg).agg(F.count("*").alias("runs"), F.avg("seconds").alias("mean_seconds"))
    legs = route_timetable(stops).withColumnRenamed("travel_seconds", "scheduled_seconds").join(taken, ["line", "direction", "station", "next_station"], "left")
    return legs.select("line", "direction", "leg_no", "station", "next_station", "scheduled_seconds", F.coalesce("runs", F.lit(0)).alias("runs"),
                       "mean_seconds", (F.col("mean_seconds") - F.col("scheduled_seconds")).alias("mean_delay_seconds"))


def interchange_stations(stops: DataFrame) -> DataFrame:
    """Stations served by two or more lines."""
    g = stops.groupBy("station").agg(F.countDistinct("line").alias("line_count"), sorted_distinct("line").alias("lines"))
    return g.where(F.col("line_count") >= 2)


# ---- live views as of an instant -------------------------------------------------------------

def latest_instant(events: DataFrame, col: str = "event_ts") -> datetime | None:
    """The newest value of ``col``: the default instant for the live views (one scalar)."""
    return events.agg(F.max(col)).first()[0]


def live_trains(events: DataFrame, stops: DataFrame, as_of: datetime) -> DataFrame:
    """Each train active at ``as_of``: its latest departure, load and interpolated position."""
    asof = F.lit(as_of).cast("timestamp")
    lo = asof - F.make_dt_interval(mins=F.lit(ACTIVE_TRAIN_MINUTES))
    recent = events.where((F.col("event_ts") <= asof) & (F.col("event_ts") >= lo))
    per_departure = recent.groupBy("train_id", "event_ts").agg(
        F.sum("headcount").cast("bigint").alias("headcount"), F.count(F.lit(1)).alias("coach_count"),
        F.min(F.struct("log_offset", "metro_line", "direction", "current_station", "next_station")).alias("_first"))
    latest = latest_by(per_departure, ["train_id"], ["event_ts"])
    trains = latest.select("train_id", "_first.metro_line", "_first.direction", "_first.current_station",
                           "_first.next_station", "event_ts", "headcount", "coach_count")
    hops = (route_timetable(stops).where(F.col("direction") == "UP").groupBy("line")
            .agg(F.bround(F.avg("travel_seconds"), 0).alias("_hop")))
    dim = station_dimension(stops).select("station", "lat", "lng")
    cur = dim.select(F.col("station").alias("_cs"), F.col("lat").alias("_lat1"), F.col("lng").alias("_lng1"))
    nxt = dim.select(F.col("station").alias("_ns"), F.col("lat").alias("_lat2"), F.col("lng").alias("_lng2"))
    j = (trains.join(hops, trains["metro_line"] == hops["line"], "left")
               .join(cur, F.col("current_station") == F.col("_cs"), "left")
               .join(nxt, F.col("next_station") == F.col("_ns"), "left"))
    frac = F.least(F.lit(1.0), F.greatest(F.lit(0.0), seconds_between("event_ts", asof) / F.col("_hop")))
    return j.select("train_id", "metro_line", "direction", "current_station", "next_station", "event_ts",
                    "headcount", "coach_count", lerp("_lat1", "_lat2", frac).alias("lat"),
                    lerp("_lng1", "_lng2", frac).alias("lng"))


def segment_loads(trains: DataFrame) -> DataFrame:
    """Passengers and trains per directed segment; shared when two or more trains are on it."""
    g = trains.groupBy("metro_line", "direction", "current_station", "next_station").agg(
        F.sum("headcount").cast("bigint").alias("headcount"), F.count(F.lit(1)).alias("trains_counted"))
    return g.withColumn("shared", F.col("trains_counted") >= 2)


def active_surges(surge_rows: DataFrame, stops: DataFrame, as_of: datetime) -> DataFrame:
    """Each station's latest surge within the last six minutes, with coordinates and ratio."""
    asof = F.lit(as_of).cast("timestamp")
    lo = asof - F.make_dt_interval(mins=F.lit(ACTIVE_SURGE_MINUTES))
    recent = surge_rows.where((F.col("agg_window_end") <= asof) & (F.col("agg_window_end") >= lo))
    latest = latest_by(recent, STATION_KEY, ["agg_window_end"])
    dim = (station_dimension(stops).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
                      .select(F.col("station").alias("current_station"), "lat", "lng"))
    ratio = F.when(F.col("baseline_avg") > 0, F.col("total_headcount") / F.col("baseline_avg"))
    return latest.join(dim, "current_station").select(
        *STATION_KEY, "agg_window_end", "total_headcount", "active_trains", "baseline_avg", "lat", "lng",
        ratio.alias("ratio"))


# ---- jobs over a folder of tables ----------------------------------------------------------

def _good_events(spark, base):
    return decode_camera_log(read_table(spark, base, "camera_log"))[0]


def _surges(spark, base):
    dep = train_departures(_good_events(spark, base))
    return station_surges(station_anomalies(station_headcounts(dep)))


def decoded_camera_events_job(spark: SparkSession, base: str) -> DataFrame:
    return _good_events(spark, base)


def camera_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    return decode_camera_log(read_table(spark, base, "camera_log"))[1]


def train_departures_job(spark: SparkSession, base: str) -> DataFrame:
    return train_departures(_good_events(spark, base))


def station_headcounts_job(spark: SparkSession, base: str) -> DataFrame:
    return station_headcounts(train_departures(_good_events(spark, base)))


def station_anomalies_job(spark: SparkSession, base: str) -> DataFrame:
    return station_anomalies(station_headcounts(train_departures(_good_events(spark, base))))


def station_surges_job(spark: SparkSession, base: str) -> DataFrame:
    return _surges(spark, base)


def surge_advice_job(spark: SparkSession, base: str) -> DataFrame:
    return surge_advice(_surges(spark, base))


def surge_log_publish_job(spark: SparkSession, base: str) -> DataFrame:
    return surge_log_records(_surges(spark, base))


def station_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    return station_dimension(read_table(spark, base, "metro_stops"))


def station_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    return station_outliers(read_table(spark, base, "metro_stops"))


def route_timetable_job(spark: SparkSession, base: str) -> DataFrame:
    return route_timetable(read_table(spark, base, "metro_stops"))


def station_name_check_job(spark: SparkSession, base: str) -> DataFrame:
    return station_name_check(read_table(spark, base, "metro_stops"))


def leg_run_times_job(spark: SparkSession, base: str) -> DataFrame:
    return leg_run_times(_good_events(spark, base), read_table(spark, base, "metro_stops"))


def interchange_stations_job(spark: SparkSession, base: str) -> DataFrame:
    return interchange_stations(read_table(spark, base, "metro_stops"))


def live_trains_job(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Live trains as of ``as_of`` (default: the newest departure in the log)."""
    events = _good_events(spark, base)
    as_of = as_of or latest_instant(events)
    return live_trains(events, read_table(spark, base, "metro_stops"), as_of)


def segment_loads_job(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    return segment_loads(live_trains_job(spark, base, as_of))


def active_surges_job(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Active surges as of ``as_of`` (default: when the newest surge window closed).

    Without ``as_of`` the surges are needed twice (for the instant and the answer); they are
    few, so they are checkpointed to the shared folder once instead of recomputed.
    """
    found = _surges(spark, base)
    if as_of is None:
        checkpoint_root(spark)
        found = found.checkpoint()
    as_of = as_of or latest_instant(found, "agg_window_end")
    if as_of is None:
        return active_surges(found, read_table(spark, base, "metro_stops"), datetime(1970, 1, 1))
    return active_surges(found, read_table(spark, base, "metro_stops"), as_of)


# ---- reference SQL (DuckDB) used by the tests -----------------------------------------------

DECODED_CAMERA_EVENTS_SQL = """
WITH f AS (
  SELECT log_offset, log_time,
    CASE WHEN value IS NOT NULL AND octet_length(value) > 5 AND substring(hex(value), 1, 2) = '00'
         THEN TRY(decode(unhex(substring(hex(value), 11)))) END AS txt
  FROM camera_log
), j AS (
  SELECT log_offset, log_time, CASE WHEN json_valid(txt) THEN txt END AS j FROM f
), t AS (
  SELECT *, TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS event_ts FROM j
  WHERE j IS NOT NULL
    AND json_type(j, '$.event_type') = 'VARCHAR' AND json_type(j, '$.timestamp') = 'VARCHAR'
    AND json_type(j, '$.metadata.metro_line') = 'VARCHAR' AND json_type(j, '$.metadata.train_id') = 'VARCHAR'
    AND json_type(j, '$.metadata.direction') = 'VARCHAR' AND json_type(j, '$.metadata.coach_number') = 'VARCHAR'
    AND json_type(j, '$.location.current_station') = 'VARCHAR'
    AND json_type(j, '$.location.next_station') = 'VARCHAR'
    AND json_type(j, '$.telemetry.headcount') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.telemetry.doors_locked') = 'BOOLEAN'
    AND json_type(j, '$.telemetry.speed_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT log_offset, json_extract_string(j, '$.event_type') AS event_type, event_ts,
  json_extract_string(j, '$.metadata.metro_line') AS metro_line,
  json_extract_string(j, '$.metadata.train_id') AS train_id,
  json_extract_string(j, '$.metadata.direction') AS direction,
  json_extract_string(j, '$.metadata.coach_number') AS coach_number,
  json_extract_string(j, '$.location.current_station') AS current_station,
  json_extract_string(j, '$.location.next_station') AS next_station,
  CAST(json_extract(j, '$.telemetry.headcount') AS BIGINT) AS headcount,
  CAST(json_extract(j, '$.telemetry.doors_locked') AS BOOLEAN) AS doors_locked,
  CAST(json_extract(j, '$.telemetry.speed_kmh') AS DOUBLE) AS speed_kmh,
  log_time
FROM t WHERE event_ts IS NOT NULL
"""

TRAIN_DEPARTURES_SQL = "WITH e AS (" + DECODED_CAMERA_EVENTS_SQL + """)
SELECT to_timestamp(floor(epoch_us(log_time) / 60000000) * 60) AS departure_window_start,
       to_timestamp(floor(epoch_us(log_time) / 60000000) * 60 + 60) AS departure_window_end,
       metro_line, direction, train_id, current_station, next_station,
       CAST(sum(headcount) AS BIGINT) AS train_headcount, count(*) AS coach_count
FROM e GROUP BY ALL"""

STATION_HEADCOUNTS_SQL = "WITH d AS (" + TRAIN_DEPARTURES_SQL + """)
SELECT to_timestamp(floor(epoch(departure_window_start) / 300) * 300) AS agg_window_start,
       to_timestamp(floor(epoch(departure_window_start) / 300) * 300 + 300) AS agg_window_end,
       metro_line, direction, current_station,
       CAST(sum(train_headcount) AS BIGINT) AS total_headcount, count(DISTINCT train_id) AS active_trains
FROM d GROUP BY ALL"""

STATION_ANOMALIES_SQL = "WITH h AS (" + STATION_HEADCOUNTS_SQL + """), s AS (
  SELECT *, count(total_headcount) OVER w AS n, avg(total_headcount) OVER w AS m,
         stddev_samp(total_headcount) OVER w AS sd
  FROM h WINDOW w AS (PARTITION BY metro_line, direction, current_station ORDER BY agg_window_end
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT metro_line, direction, current_station, agg_window_end, total_headcount, active_trains,
  CASE WHEN n < 5 THEN NULL
       ELSE total_headcount < m - 1.644854 * coalesce(sd, 0) OR total_headcount > m + 1.644854 * coalesce(sd, 0)
  END AS is_anomaly
FROM s"""

STATION_SURGES_SQL = "WITH a AS (" + STATION_ANOMALIES_SQL + """), b AS (
  SELECT *, avg(total_headcount) OVER (PARTITION BY metro_line, direction, current_station
            ORDER BY agg_window_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS baseline_avg
  FROM a
)
SELECT metro_line, direction, current_station, agg_window_end, total_headcount, active_trains,
       baseline_avg, is_anomaly AS arima_flagged
FROM b WHERE baseline_avg IS NOT NULL AND total_headcount >= 2.0 * baseline_avg"""

_DEDUP_STOPS_SQL = """
  stops AS (SELECT DISTINCT ON (line, seq) * FROM metro_stops ORDER BY line, seq)
"""

STATION_DIMENSION_SQL = "WITH " + _DEDUP_STOPS_SQL + """, k AS (
  SELECT *, lat IS NOT NULL AND lng IS NOT NULL AS known FROM stops
), n AS (
  SELECT *,
    max(CASE WHEN known THEN seq END) OVER (PARTITION BY line ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
    min(CASE WHEN known THEN seq END) OVER (PARTITION BY line ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM k
), f AS (
  SELECT n.line, n.station,
    CASE WHEN n.known THEN n.lat WHEN pa.seq IS NOT NULL AND pb.seq IS NOT NULL
         THEN pa.lat + (pb.lat - pa.lat) * CASE WHEN pb.seq > pa.seq THEN (n.seq - pa.seq) / (pb.seq - pa.seq) ELSE 0 END END AS lat,
    CASE WHEN n.known THEN n.lng WHEN pa.seq IS NOT NULL AND pb.seq IS NOT NULL
         THEN pa.lng + (pb.lng - pa.lng) * CASE WHEN pb.seq > pa.seq THEN (n.seq - pa.seq) / (pb.seq - pa.seq) ELSE 0 END END AS lng
  FROM n LEFT JOIN stops pa ON pa.line = n.line AND pa.seq = n.a
         LEFT JOIN stops pb ON pb.line = n.line AND pb.seq = n.b
), p AS (
  SELECT station, arg_min(lat, line) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS lat,
         arg_min(lng, line) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS lng,
         list_sort(list(DISTINCT line)) AS lines
  FROM f GROUP BY station
)
SELECT station,
  CASE WHEN lat * 1e6 - floor(lat * 1e6) = 0.5 AND floor(lat * 1e6) % 2 = 0 THEN floor(lat * 1e6) / 1e6 ELSE round(lat, 6) END AS lat,
  CASE WHEN lng * 1e6 - floor(lng * 1e6) = 0.5 AND floor(lng * 1e6) % 2 = 0 THEN floor(lng * 1e6) / 1e6 ELSE round(lng, 6) END AS lng,
  lines
FROM p"""

ROUTE_TIMETABLE_SQL = "WITH " + _DEDUP_STOPS_SQL + """, s AS (
  SELECT line, seq, station, km, line_seconds,
    lead(station) OVER w AS next_station, lead(km) OVER w AS km2,
    last(km) OVER (PARTITION BY line ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_km,
    row_number() OVER w AS i, count(*) OVER (PARTITION BY line) AS n
  FROM stops WINDOW w AS (PARTITION BY line ORDER BY seq)
), g AS (
  SELECT *, greatest(60, CAST(round_even((km2 - km) / last_km * line_seconds, 0) AS INTEGER)) AS travel_seconds
  FROM s WHERE next_station IS NOT NULL
), legs AS (
  SELECT line, 'UP' AS direction, CAST(i AS INTEGER) AS leg_no, station, next_station, travel_seconds FROM g
  UNION ALL
  SELECT line, 'DOWN', CAST(n - i AS INTEGER), next_station, station, travel_seconds FROM g
)
SELECT line, direction, leg_no, station, next_station, travel_seconds,
  CAST(coalesce(sum(travel_seconds) OVER (PARTITION BY line, direction ORDER BY leg_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start_offset
FROM legs"""

INTERCHANGE_STATIONS_SQL = """
SELECT station, count(DISTINCT line) AS line_count, list_sort(list(DISTINCT line)) AS lines
FROM metro_stops GROUP BY station HAVING count(DISTINCT line) >= 2
"""

STATION_OUTLIERS_SQL = "WITH d AS (" + STATION_DIMENSION_SQL + "), " + _DEDUP_STOPS_SQL + """, s AS (
  SELECT s.line, s.seq, s.station, s.km, d.lat, d.lng,
    lead(s.station) OVER w AS next_station, lead(s.km) OVER w AS km2,
    lead(d.lat) OVER w AS lat2, lead(d.lng) OVER w AS lng2
  FROM stops s LEFT JOIN d ON s.station = d.station WINDOW w AS (PARTITION BY s.line ORDER BY s.seq)
), g AS (
  SELECT line, seq, station, next_station,
    2 * 6371 * asin(sqrt(pow(sin(radians(lat2 - lat) / 2), 2) +
      cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng) / 2), 2))) AS gap_km,
    km2 - km AS track_km
  FROM s WHERE next_station IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    AND lat2 IS NOT NULL AND lng2 IS NOT NULL
)
SELECT * FROM g WHERE gap_km > greatest(3, 2.5 * track_km)"""

_AS_OF_SQL = "(SELECT max(event_ts) FROM e)"

LIVE_TRAINS_SQL = "WITH e AS (" + DECODED_CAMERA_EVENTS_SQL + "), dim AS (" + STATION_DIMENSION_SQL + \
    "), legs AS (" + ROUTE_TIMETABLE_SQL + """), hop AS (
  SELECT line, round_even(avg(travel_seconds), 0) AS hop FROM legs WHERE direction = 'UP' GROUP BY line
), recent AS (
  SELECT * FROM e WHERE event_ts <= """ + _AS_OF_SQL + """
    AND event_ts >= """ + _AS_OF_SQL + """ - INTERVAL 20 MINUTE
), dep AS (
  SELECT train_id, event_ts, CAST(sum(headcount) AS BIGINT) AS headcount, count(*) AS coach_count,
         arg_min(metro_line, log_offset) AS metro_line, arg_min(direction, log_offset) AS direction,
         arg_min(current_station, log_offset) AS current_station, arg_min(next_station, log_offset) AS next_station
  FROM recent GROUP BY train_id, event_ts
), latest AS (
  SELECT * FROM dep QUALIFY row_number() OVER (PARTITION BY train_id ORDER BY event_ts DESC) = 1
), j AS (
  SELECT l.*, least(1.0, greatest(0.0, (epoch_us(""" + _AS_OF_SQL + """) - epoch_us(l.event_ts)) / 1e6 / h.hop)) AS frac,
         c.lat AS lat1, c.lng AS lng1, n.lat AS lat2, n.lng AS lng2
  FROM latest l LEFT JOIN hop h ON l.metro_line = h.line
  LEFT JOIN dim c ON l.current_station = c.station LEFT JOIN dim n ON l.next_station = n.station
)
SELECT train_id, metro_line, direction, current_station, next_station, event_ts, headcount, coach_count,
       lat1 + (lat2 - lat1) * frac AS lat, lng1 + (lng2 - lng1) * frac AS lng
FROM j"""

SEGMENT_LOADS_SQL = "WITH t AS (" + LIVE_TRAINS_SQL + """)
SELECT metro_line, direction, current_station, next_station, CAST(sum(headcount) AS BIGINT) AS headcount,
       count(*) AS trains_counted, count(*) >= 2 AS shared
FROM t GROUP BY ALL"""

ACTIVE_SURGES_SQL = "WITH s AS (" + STATION_SURGES_SQL + \
    "), dim AS (" + STATION_DIMENSION_SQL + """), recent AS (
  SELECT * FROM s WHERE agg_window_end <= (SELECT max(agg_window_end) FROM s)
    AND agg_window_end >= (SELECT max(agg_window_end) FROM s) - INTERVAL 6 MINUTE
  QUALIFY row_number() OVER (PARTITION BY metro_line, direction, current_station ORDER BY agg_window_end DESC) = 1
)
SELECT r.metro_line, r.direction, r.current_station, r.agg_window_end, r.total_headcount, r.active_trains,
       r.baseline_avg, d.lat, d.lng, CASE WHEN r.baseline_avg > 0 THEN r.total_headcount / r.baseline_avg END AS ratio
FROM recent r JOIN dim d ON r.current_station = d.station WHERE d.lat IS NOT NULL AND d.lng IS NOT NULL"""
