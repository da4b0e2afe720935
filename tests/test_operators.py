from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.functions import clean_name
from tidemark.operators.governance import validate
from tidemark.plans import retail as R
from tidemark.plans import transit as TR
from tidemark.sources import SCHEMAS
from tidemark.sources.sinks import (describe_table, drop_table, insert_missing, read_dimension,
                                    register_table, tag_table, upsert, write_append)


def test_clean_name(spark):
    # Made-up scraped names for the test.
    rows = [("Iloselol [Conn: Amber]",), ("  Ribel   Gate (First Stop) ",), ("Olfazu Conn:Blue",),
            ("Ketpra (last station)",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "n string").select(clean_name("n")).collect()]
    assert got == ["Iloselol", "Ribel Gate", "Olfazu", "Ketpra", None]


def test_station_name_check_with_aliases(spark):
    stops = spark.createDataFrame(
        [("L", 1, "Ribel", 0.0, 60, "Ribel [Conn: M]", 1.0, 1.0),
         ("L", 2, "Olfazu Gate", 1.0, 60, "OLFAZU GATE", 1.0, 1.0),
         ("L", 3, "Ketpra", 2.0, 60, "Ketpra Rd", 1.0, 1.0)], SCHEMAS["metro_stops"])
    aliases = spark.createDataFrame([("Ketpra Rd", "Ketpra")], "name string, canonical string")
    got = [(r.seq, r.cleaned_name) for r in TR.station_name_check(stops, aliases).collect()]
    assert got == [(2, "OLFAZU GATE")]


def test_resolve_override_beats_denylist_beats_source(spark):
    names = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "station string")
    source = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 2.0), ("c", 3.0, 3.0)], "station string, lat double, lng double")
    over = spark.createDataFrame([("b", 9.0, 9.0)], "station string, lat double, lng double")
    deny = spark.createDataFrame([("b",), ("c",)], "station string")
    got = {r.station: r.lat for r in TR.resolve_coordinates(names, source, over, deny).collect()}
    assert got == {"a": 1.0, "b": 9.0, "c": None, "d": None}


def test_locate_on_route_wraps(spark):
    rows = [("L", i + 1, f"s{i}", km, 360, f"s{i}", 1.0, 1.0) for i, km in enumerate([0.0, 1.5, 3.9])]
    legs = TR.route_timetable(spark.createDataFrame(rows, SCHEMAS["metro_stops"]))
    offsets = spark.createDataFrame([("L", "UP", 0), ("L", "UP", 137), ("L", "UP", 138), ("L", "UP", 360 + 140)],
                                    "line string, direction string, offset int")
    got = sorted((r.offset, r.leg_no, r.seconds_into_leg) for r in TR.locate_on_route(offsets, legs).collect())
    assert got == [(0, 1, 0), (137, 1, 137), (138, 2, 0), (500, 2, 2)]


def test_refresh_removes_rows_of_items_that_left_stock(spark):
    t = datetime(2026, 3, 2, tzinfo=timezone.utc)
    items = spark.createDataFrame(
        [(1, "a", "", 3, None, "in_stock", "img1", None, None, 0, 1, None, t, t),
         (2, "b", "", 4, None, "in_stock", "img2", None, None, 0, 1, None, t, t)], SCHEMAS["shop_items"])
    reviews = spark.createDataFrame([(10, 7, 1, 5, "", t), (11, 8, 2, 4, "", t)], SCHEMAS["shop_reviews"])
    current = R.highly_rated_items(reviews, items)
    assert current.count() == 2
    items2 = items.withColumn("availability_status",
                              F.when(F.col("item_id") == 1, "out_of_stock").otherwise(F.col("availability_status")))
    changed = spark.createDataFrame([(1,)], "item_id bigint")
    after = R.refresh_highly_rated(current, reviews, items2, changed)
    assert [r.item_id for r in after.collect()] == [2]
    full = R.highly_rated_items(reviews, items2)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, full.collect()))


def test_validate_lists_rules_in_order(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", 1.0)], "id int, a string, b double")
    good, bad = validate(df, [("missing_a", F.col("a").isNull()), ("missing_b", F.col("b").isNull())])
    assert [r.id for r in good.collect()] == [2]
    assert bad.collect()[0].failed_rules == ["missing_a", "missing_b"]


def test_upsert_and_insert_missing(spark):
    cur = spark.createDataFrame([("k1", 1, "old"), ("k2", 1, "keep")], "k string, v int, s string")
    ch = spark.createDataFrame([("k1", 2, "new"), ("k3", 1, "add"), ("k1", 0, "stale")], "k string, v int, s string")
    got = {r.k: r.s for r in upsert(cur, ch, ["k"], ["v"]).collect()}
    assert got == {"k1": "new", "k2": "keep", "k3": "add"}
    ins = insert_missing(cur, ch, ["k"])
    assert {(r.k, r.s) for r in ins.collect()} == {("k1", "old"), ("k2", "keep"), ("k3", "add")}
    assert insert_missing(ins, ch, ["k"]).count() == ins.count()


def test_table_catalog_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    write_append(df, f"{scratch_dir}/t")
    write_append(df, f"{scratch_dir}/t")
    register_table(spark, "tidemark_test_t", f"{scratch_dir}/t")
    tag_table(spark, "tidemark_test_t", ["OLAP", "PII"])
    assert spark.table("tidemark_test_t").count() == 2
    props = {r[0]: r[1] for r in describe_table(spark, "tidemark_test_t").collect()}
    assert "Location" in props
    drop_table(spark, "tidemark_test_t")
    assert not spark.catalog.tableExists("tidemark_test_t")


def test_read_dimension_csv(spark, scratch_dir):
    path = f"{scratch_dir}/stations.csv"
    with open(path, "w") as f:
        f.write("Station Name,Latitude,Longitude\nRibel,18.5,73.8\nOlfazu,,\n")
    df = read_dimension(spark, path, "`Station Name` string, Latitude double, Longitude double")
    assert [tuple(r) for r in df.collect()] == [("Ribel", 18.5, 73.8), ("Olfazu", None, None)]


def test_lake_rewrite_keeps_other_partitions(spark, scratch_dir):
    from tidemark.sources.sinks import materialize_lake
    path = f"{scratch_dir}/lake"
    first = spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, day string")
    materialize_lake(first, path, ["day"])
    materialize_lake(spark.createDataFrame([(3, "d2")], "v int, day string"), path, ["day"])
    got = sorted((r.v, r.day) for r in spark.read.parquet(path).collect())
    assert got == [(1, "d1"), (3, "d2")]


def test_changed_within_bound_is_inclusive(spark):
    from tidemark.operators.pairs import changed_within
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    from datetime import timedelta
    rows = [("u", t0, "US"), ("u", t0 + timedelta(minutes=10), "FR"), ("u", t0 + timedelta(minutes=20, seconds=1), "JP")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, c string")
    got = [(r.prev.c, r.c) for r in changed_within(df, ["k"], ["ts"], "c", 600).collect()]
    assert got == [("US", "FR")]


def test_lake_table_shows_added_columns(spark, scratch_dir):
    from tidemark.sources.sinks import materialize_lake
    path = f"{scratch_dir}/evolving"
    materialize_lake(spark.createDataFrame([(1, "d1")], "v int, day string"), path, ["day"], table="tidemark_evolving")
    materialize_lake(spark.createDataFrame([(2, "x", "d2")], "v int, note string, day string"), path, ["day"],
                     table="tidemark_evolving")
    t = spark.table("tidemark_evolving")
    assert "note" in t.columns
    assert sorted((r.v, r.note) for r in t.collect()) == [(1, None), (2, "x")]
    spark.sql("DROP TABLE IF EXISTS tidemark_evolving")


def test_predict_reports_failures_per_row(spark):
    from tidemark.operators.inference import Model, predict

    def broken(prompts):
        raise TimeoutError("model host unreachable")  # a made-up failure for the test

    df = spark.createDataFrame([("a",), ("b",)], "prompt string")
    rows = predict(df, Model("broken", broken), "prompt", retries=2, backoff_seconds=0.0).collect()
    assert [r.response for r in rows] == [None, None]
    assert all("model host unreachable" in r.error for r in rows)
    ok = predict(df, Model("upper", lambda ps: [p.upper() for p in ps]), "prompt").collect()
    assert sorted(r.response for r in ok) == ["A", "B"] and all(r.error is None for r in ok)


def test_station_dimension_with_overrides_and_denylist(spark):
    rows = [("L", 1, "a", 0.0, 60, "a", 0.0, 0.0), ("L", 2, "b", 1.0, 60, "b", 5.0, 5.0),
            ("L", 3, "c", 2.0, 60, "c", 99.0, 99.0), ("L", 4, "d", 3.0, 60, "d", 3.0, 3.0)]
    stops = spark.createDataFrame(rows, SCHEMAS["metro_stops"])
    over = spark.createDataFrame([("b", 1.0, 1.0)], "station string, lat double, lng double")
    deny = spark.createDataFrame([("c",)], "station string")
    got = {r.station: r.lat for r in TR.station_dimension(stops, over, deny).collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 2.0, "d": 3.0}
    plain = {r.station: r.lat for r in TR.station_dimension(stops).collect()}
    assert plain == {"a": 0.0, "b": 5.0, "c": 99.0, "d": 3.0}


def test_rollup_keeps_boundary_windows_in_the_earlier_window(spark):
    from datetime import timedelta
    from tidemark.operators.relational import rollup_windows
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(t0 + timedelta(minutes=4), t0 + timedelta(minutes=5), 3), (t0 + timedelta(minutes=5), t0 + timedelta(minutes=6), 4)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp, n int")
    got = sorted((r.window_start.minute, r.total) for r in
                 rollup_windows(df, "s", "e", "5 minutes", [], [F.sum("n").alias("total")]).collect())
    assert got == [(0, 3), (5, 4)]


def test_dashboard_limit_applies_before_facets(spark):
    from tidemark.plans import factory as M
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    from datetime import timedelta
    rows = [(i, "WO", "G", "L1" if i < 3 else "L2", "Assembly", 0.0, 0.0, 0, 0, 1, 100.0 + i, 100.0, None, f"it{i}",
             t0 + timedelta(seconds=i)) for i in range(5)]
    schema = ("event_id long, workorder_id string, product_category string, line_number string, routing_stage string, "
              "yield_percent double, defect_rate double, ok_count long, defect_count long, total_count long, "
              "temperature double, pressure double, defect_reason string, item_id string, event_ts timestamp")
    history = spark.createDataFrame(rows, schema)
    window = M.shopfloor_window(history, n=3, lines=["L1"])
    assert [r.event_id for r in window.collect()] == [2]
    assert M.shopfloor_window(history, n=None, lines=["L1"]).count() == 3


def test_one_bad_prompt_fails_alone(spark):
    from tidemark.operators.inference import Model, predict

    def answer(prompts):
        if "bad" in prompts:
            raise ValueError("refused")
        return ["two\nlines " + "word " * 400 for _ in prompts]

    df = spark.createDataFrame([("a",), ("bad",), ("b",)], "p string").coalesce(1)
    got = {r.p: r for r in predict(df, Model("m", answer), "p", retries=1, backoff_seconds=0).collect()}
    assert got["bad"].error == "ValueError: refused" and got["bad"].response is None
    assert got["a"].error is None and got["a"].response == "two\nlines " + "word " * 400


def test_text_after_a_json_value_is_malformed(spark):
    from tidemark.plans.retail import decoded_interactions
    from tidemark.sources.logs import whole_json
    after = [' xyz', ',{"b":2}', '] xyz', '}] xyz', ', 1] xyz', ']', ',']  # made-up corruption
    df = spark.createDataFrame([('{"a":1}',), (' {"a":1} ',), *(('{"a":1}' + end,) for end in after), ("",)], "t string")
    assert [r[0] for r in df.select(F.to_json(whole_json(F.col("t")))).collect()] == ['{"a":1}'] * 2 + [None] * 8
    docs = spark.createDataFrame([('{"timestamp":{"S":"1700000000000000"}}',), *(('{"user_id":{"S":"7"}}' + end,) for end in after)], "document string")
    assert [(r.user_id, r.event_time_ltz) for r in decoded_interactions(docs).collect()] == [(None, None)] * 8
    assert decoded_interactions(spark.createDataFrame([('{"user_id":{"S":"7"}}',)], "document string")).first().user_id is not None


def test_insert_missing_adds_a_repeated_key_once(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    assert insert_missing(df.limit(0), df, ["k"]).count() == 1


def test_a_dead_model_host_fails_fast(spark):
    import time

    from tidemark.operators.inference import Model, predict

    def dead(prompts):
        raise ConnectionError("refused")  # a made-up failure for the test

    df = spark.range(20_000).select(F.col("id").cast("string").alias("p")).coalesce(1)
    start = time.monotonic()
    assert predict(df, Model("dead", dead), "p", retries=2, backoff_seconds=0.1).where("error = 'ConnectionError: refused'").count() == 20_000
    assert time.monotonic() - start < 30
    short = predict(df.limit(3), Model("short", lambda prompts: ["x"] * (len(prompts) > 1) + [None] * (len(prompts) == 1)), "p", retries=1)
    assert [(r.response, r.error) for r in short.collect()] == [(None, "no answer")] * 3


def test_clean_name_keeps_other_brackets(spark):
    names = ["Sector (21) East", "A [Conn: Blue] B", "C Conn:Red (Last Stop)", "(First Stop)  D [x]"]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(clean_name("n")).collect()
    assert [r[0] for r in found] == ["Sector (21) East", "A B", "C", "D [x]"]
