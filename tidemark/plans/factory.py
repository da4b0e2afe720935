"""Factory: yield metrics per production group, running history per work order and line,
shop-floor dashboard numbers over the newest history rows, a late-reading audit and
sensor-row validation.

Work orders are a small fixed dimension (one row per order), so joins to it are
broadcast; every other table is treated as unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.governance import validate
from tidemark.operators.relational import facet_filter, most_recent, position_in, rates, sorted_distinct
from tidemark.operators.running import prefix_aggregate
from tidemark.sources import read_table

# The plant's routing stages in process order.
ROUTING_ORDER = ["Material Receipt", "Pre-Processing", "Fabrication", "Assembly",
                 "Quality Inspection", "Packing"]

# Plant limits: temperature warning and critical thresholds, pressure operating range.
TEMP_WARNING = 110.0
TEMP_CRITICAL = 125.0
PRESSURE_MIN = 80.0
PRESSURE_MAX = 160.0

GROUP_KEYS = ["workorder_id", "product_category", "line_number", "routing_stage", "batch_number"]

def _categories(work_orders: DataFrame) -> DataFrame:
    return work_orders.select("workorder_id", "product_category")


def production_metrics(readings: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Yield, defect rate, counts and mean readings per work order, category, line, stage, batch."""
    j = readings.join(_categories(work_orders), "workorder_id")
    return j.groupBy(*GROUP_KEYS).agg(
        *rates("is_defective"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("pressure").alias("avg_pressure"),
        F.current_timestamp().alias("last_updated"))


def production_history(readings: DataFrame, work_orders: DataFrame, *,
                       bucket_seconds: int = 60) -> DataFrame:
    """Each reading with running ok/defect/total counts and rates of its work order and line.

    Counts include every reading of the group captured at or before this one (equal
    capture times share values). There are only a few (work order, line) groups, so the
    running counts go through time buckets rather than one window per group.
    """
    flag = F.col("is_defective")
    timed = F.col("event_time").isNotNull()
    # A reading without a capture time is at or before no other reading, itself included:
    # it adds to no running count and its own counts are 0 (rates NULL).
    run = prefix_aggregate(
        readings, ["workorder_id", "line_number"], ["event_time"],
        {"ok_count": ("sum", F.when(timed & (flag == F.lit(False)), 1).otherwise(0).cast("bigint")),
         "defect_count": ("sum", F.when(timed & (flag == F.lit(True)), 1).otherwise(0).cast("bigint")),
         "total_count": ("sum", F.when(timed, 1).otherwise(0).cast("bigint"))},
        frame="range_through", bucket_seconds=bucket_seconds)
    j = run.join(_categories(work_orders), "workorder_id")
    return j.select(
        "event_id", "workorder_id", "product_category", "line_number", "routing_stage",
        F.try_divide(F.col("ok_count").cast("double") * 100.0, F.col("total_count")).alias("yield_percent"),
        F.try_divide(F.col("defect_count").cast("double") * 100.0, F.col("total_count")).alias("defect_rate"),
        "ok_count", "defect_count", "total_count", "temperature", "pressure", "defect_reason",
        "item_id", F.col("event_time").alias("event_ts"))


def shopfloor_window(history: DataFrame, n: int | None = 5000, lines: Sequence[str] | None = None,
                     stages: Sequence[str] | None = None,
                     work_orders: Sequence[str] | None = None) -> DataFrame:
    """The dashboard's rows: the newest ``n`` history rows, then the facet filters."""
    recent = most_recent(history, ["event_ts", "event_id"], n)
    return facet_filter(recent, line_number=lines, routing_stage=stages, workorder_id=work_orders)


def shopfloor_kpis(window: DataFrame) -> DataFrame:
    """Headline numbers over the dashboard rows; no row when there are none."""
    last = F.max_by(F.struct("yield_percent", "defect_rate"), F.struct("event_ts", "event_id"))
    metrics = ["_rows", "current_yield", "current_defect_rate", "total_items", "avg_temperature", "warning_items"]
    main = window.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(last.getField("yield_percent"), F.lit(0.0)).alias("current_yield"),
        F.coalesce(last.getField("defect_rate"), F.lit(0.0)).alias("current_defect_rate"),
        F.countDistinct("item_id").alias("total_items"),
        F.avg("temperature").alias("avg_temperature"),
        F.countDistinct(F.when(F.col("temperature") > TEMP_WARNING, F.col("item_id"))).alias("warning_items"))
    # Critical lines in order of their first appearance: one row per line, then one list.
    firsts = (window.where((F.col("temperature") > TEMP_CRITICAL) & F.col("line_number").isNotNull())
                    .groupBy("line_number").agg(F.min(F.struct("event_ts", "event_id")).alias("_first")))
    listed = firsts.agg(F.array_sort(F.collect_list(F.struct("_first", "line_number"))).alias("_l"))
    # Both sides are single rows; a union and one more aggregate combine them without a join.
    both = main.unionByName(listed, allowMissingColumns=True).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in metrics + ["_l"]])
    names = F.transform(F.col("_l"), lambda s: s.getField("line_number"))
    crit = F.when(F.size(F.coalesce(names, F.array())) > 0, F.array_join(names, ", ")).otherwise(F.lit("None"))
    return both.where(F.col("_rows") > 0).select(
        "current_yield", "current_defect_rate", "total_items", "avg_temperature", "warning_items",
        crit.alias("critical_lines"))


def shopfloor_facets(window: DataFrame) -> DataFrame:
    """The values a user can filter by among the dashboard rows, each sorted."""
    return window.agg(sorted_distinct("line_number").alias("lines"),
                      sorted_distinct("routing_stage").alias("stages"),
                      sorted_distinct("workorder_id").alias("work_orders"))


def line_temperatures(window: DataFrame) -> DataFrame:
    """Mean temperature per line, rounded half-even to 0.1, with a traffic-light status."""
    avg = F.bround(F.avg("temperature"), 1)
    g = window.where(F.col("line_number").isNotNull()).groupBy("line_number").agg(avg.alias("avg_temperature"))
    status = (F.when(F.col("avg_temperature") > TEMP_CRITICAL, "red")
               .when(F.col("avg_temperature") > TEMP_WARNING, "orange").otherwise("green"))
    return g.withColumn("status", status)


def rejections_by_stage(window: DataFrame) -> DataFrame:
    """Distinct rejected items per routing stage, with the stage's place in the routing."""
    rej = window.where(F.col("defect_reason").isNotNull() & F.col("routing_stage").isNotNull())
    g = rej.groupBy("routing_stage").agg(F.countDistinct("item_id").alias("rejected_items"))
    return g.withColumn("stage_order", position_in("routing_stage", ROUTING_ORDER))


def defect_causes(window: DataFrame) -> DataFrame:
    """Distinct items per defect reason and each reason's share of them."""
    g = (window.where(F.col("defect_reason").isNotNull())
               .groupBy("defect_reason").agg(F.countDistinct("item_id").alias("item_count")))
    # One row per reason: the total is a window over a handful of rows.
    total = F.sum("item_count").over(Window.partitionBy())
    return g.withColumn("share", F.try_divide(F.col("item_count").cast("double"), total))


def line_trends(window: DataFrame, min_count: int = 50) -> DataFrame:
    """Per-row yield (only past ``min_count`` readings), temperature and pressure with bands."""
    t, p = F.col("temperature"), F.col("pressure")
    band = (F.when(t.isNull(), F.lit(None)).when(t > TEMP_CRITICAL, "critical")
             .when(t > TEMP_WARNING, "warning").otherwise("normal"))
    return window.select(
        "event_id", "line_number", "event_ts",
        F.when(F.col("total_count") > min_count, F.col("yield_percent")).alias("yield_percent"),
        "temperature", "pressure", band.alias("temperature_band"),
        F.when(p.isNull(), F.lit(None)).otherwise(p.between(PRESSURE_MIN, PRESSURE_MAX)).alias("pressure_in_range"))


def late_sensor_readings(readings: DataFrame, delay_seconds: float = 5.0, *,
                         bucket_seconds: int = 10) -> DataFrame:
    """Readings behind the event-time watermark at their arrival.

    The watermark at a reading is the greatest sensor time among readings that arrived
    strictly before it (arrival order: capture time, then event id) minus ``delay``. The
    running max is global, so it goes through time buckets instead of one unpartitioned
    window; with no key, every reading of an interval shares its bucket, hence the short
    default bucket (the bucket table has one row per 10 seconds of the log).
    """
    run = prefix_aggregate(readings, [], ["event_time", "event_id"],
                           {"_seen": ("max", F.col("sensor_timestamp"))},
                           frame="rows_before", bucket_seconds=bucket_seconds)
    delay_us = int(round(delay_seconds * 1_000_000))
    wm = F.timestamp_micros(F.unix_micros(F.col("_seen")) - F.lit(delay_us))
    late = run.withColumn("watermark", wm).where(F.col("sensor_timestamp") < F.col("watermark"))
    lateness = F.floor((F.unix_micros("watermark") - F.unix_micros("sensor_timestamp")) / 1000).cast("bigint")
    return late.select("event_id", "sensor_timestamp", "event_time", "watermark", lateness.alias("lateness_ms"))


def sensor_rules(work_orders: DataFrame):
    """Validation rules for sensor rows, in reporting order, and the lookup they need."""
    known = work_orders.select(F.col("workorder_id").alias("_wo_known")).distinct()
    rules = [
        ("missing_workorder", F.col("_wo_known").isNull()),
        ("missing_line", F.col("line_number").isNull()),
        ("missing_stage", F.col("routing_stage").isNull()),
        ("missing_is_defective", F.col("is_defective").isNull()),
        ("missing_temperature", F.col("temperature").isNull()),
        ("missing_pressure", F.col("pressure").isNull()),
        ("missing_sensor_timestamp", F.col("sensor_timestamp").isNull()),
    ]
    return known, rules


def sensor_validation(readings: DataFrame, work_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into good rows (unchanged) and quarantined rows with broken rule names."""
    known, rules = sensor_rules(work_orders)
    j = readings.join(known, readings["workorder_id"] == known["_wo_known"], "left")
    good, bad = validate(j, rules, "failed_rules")
    return good.drop("_wo_known"), bad.select("event_id", "failed_rules")


# ---- jobs over a folder of tables ----------------------------------------------------------

def _inputs(spark, base):
    return read_table(spark, base, "sensor_readings"), read_table(spark, base, "work_orders")


def production_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return production_metrics(*_inputs(spark, base))


def production_history_job(spark: SparkSession, base: str) -> DataFrame:
    return production_history(*_inputs(spark, base))


def shopfloor_kpis_job(spark: SparkSession, base: str, n: int | None = 5000) -> DataFrame:
    return shopfloor_kpis(shopfloor_window(production_history(*_inputs(spark, base)), n))


def shopfloor_facets_job(spark: SparkSession, base: str, n: int | None = 5000) -> DataFrame:
    return shopfloor_facets(shopfloor_window(production_history(*_inputs(spark, base)), n))


def line_temperatures_job(spark: SparkSession, base: str, n: int | None = 5000) -> DataFrame:
    return line_temperatures(shopfloor_window(production_history(*_inputs(spark, base)), n))


def rejections_by_stage_job(spark: SparkSession, base: str, n: int | None = 5000) -> DataFrame:
    return rejections_by_stage(shopfloor_window(production_history(*_inputs(spark, base)), n))


def defect_causes_job(spark: SparkSession, base: str, n: int | None = 5000) -> DataFrame:
    return defect_causes(shopfloor_window(production_history(*_inputs(spark, base)), n))


def line_trends_job(spark: SparkSession, base: str, n: int | None = 5000) -> DataFrame:
    return line_trends(shopfloor_window(production_history(*_inputs(spark, base)), n))


def late_sensor_readings_job(spark: SparkSession, base: str) -> DataFrame:
    return late_sensor_readings(read_table(spark, base, "sensor_readings"))


def sensor_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine output of sensor validation."""
    return sensor_validation(*_inputs(spark, base))[1]


# ---- reference SQL (DuckDB) used by the tests -----------------------------------------------

PRODUCTION_METRICS_SQL = """
SELECT s.workorder_id, w.product_category, s.line_number, s.routing_stage, s.batch_number,
  count(*) FILTER (WHERE is_defective = false) * 100.0 / count(*) AS yield_percent,
  count(*) FILTER (WHERE is_defective = true) * 100.0 / count(*) AS defect_rate,
  count(*) FILTER (WHERE is_defective = false) AS ok_count,
  count(*) FILTER (WHERE is_defective = true) AS defect_count,
  count(*) AS total_count, avg(temperature) AS avg_temperature, avg(pressure) AS avg_pressure
FROM sensor_readings s JOIN work_orders w ON s.workorder_id = w.workorder_id
GROUP BY ALL
"""

PRODUCTION_HISTORY_SQL = """
WITH r AS (
  SELECT *,
    CASE WHEN event_time IS NULL THEN 0 ELSE count(*) FILTER (WHERE is_defective = false AND event_time IS NOT NULL) OVER w END AS ok_count,
    CASE WHEN event_time IS NULL THEN 0 ELSE count(*) FILTER (WHERE is_defective = true AND event_time IS NOT NULL) OVER w END AS defect_count,
    CASE WHEN event_time IS NULL THEN 0 ELSE count(*) FILTER (WHERE event_time IS NOT NULL) OVER w END AS total_count
  FROM sensor_readings
  WINDOW w AS (PARTITION BY workorder_id, line_number ORDER BY event_time
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.event_id, r.workorder_id, w.product_category, r.line_number, r.routing_stage,
  CASE WHEN total_count > 0 THEN ok_count * 100.0 / total_count END AS yield_percent,
  CASE WHEN total_count > 0 THEN defect_count * 100.0 / total_count END AS defect_rate,
  ok_count, defect_count, total_count, r.temperature, r.pressure, r.defect_reason, r.item_id,
  r.event_time AS event_ts
FROM r JOIN work_orders w ON r.workorder_id = w.workorder_id
"""

SHOPFLOOR_WINDOW_SQL = (
    "WITH h AS (" + PRODUCTION_HISTORY_SQL + "), win AS (SELECT * FROM h ORDER BY event_ts DESC, "
    "event_id DESC LIMIT 5000)"
)

SHOPFLOOR_KPIS_SQL = SHOPFLOOR_WINDOW_SQL + """
, crit AS (
  SELECT line_number, row_number() OVER (ORDER BY event_ts, event_id) AS pos
  FROM win WHERE temperature > 125 AND line_number IS NOT NULL
), critf AS (SELECT line_number, min(pos) AS p FROM crit GROUP BY line_number)
SELECT coalesce(arg_max(yield_percent, (event_ts, event_id)), 0) AS current_yield,
       coalesce(arg_max(defect_rate, (event_ts, event_id)), 0) AS current_defect_rate,
       count(DISTINCT item_id) AS total_items, avg(temperature) AS avg_temperature,
       count(DISTINCT item_id) FILTER (WHERE temperature > 110) AS warning_items,
       coalesce((SELECT string_agg(line_number, ', ' ORDER BY p) FROM critf), 'None') AS critical_lines
FROM win HAVING count(*) > 0
"""

SHOPFLOOR_FACETS_SQL = SHOPFLOOR_WINDOW_SQL + """
SELECT list_sort(coalesce(list(DISTINCT line_number) FILTER (WHERE line_number IS NOT NULL), [])) AS lines,
       list_sort(coalesce(list(DISTINCT routing_stage) FILTER (WHERE routing_stage IS NOT NULL), [])) AS stages,
       list_sort(coalesce(list(DISTINCT workorder_id) FILTER (WHERE workorder_id IS NOT NULL), [])) AS work_orders
FROM win
"""

LINE_TEMPERATURES_SQL = SHOPFLOOR_WINDOW_SQL + """
, g AS (SELECT line_number, avg(temperature) AS a FROM win WHERE line_number IS NOT NULL GROUP BY line_number)
, r AS (SELECT line_number, CASE WHEN a * 10 - floor(a * 10) = 0.5 AND floor(a * 10) % 2 = 0
                                 THEN floor(a * 10) / 10 ELSE round(a, 1) END AS avg_temperature FROM g)
SELECT line_number, avg_temperature,
       CASE WHEN avg_temperature > 125 THEN 'red' WHEN avg_temperature > 110 THEN 'orange' ELSE 'green' END AS status
FROM r
"""

REJECTIONS_BY_STAGE_SQL = SHOPFLOOR_WINDOW_SQL + """
SELECT routing_stage, count(DISTINCT item_id) AS rejected_items,
  CAST(CASE routing_stage WHEN 'Material Receipt' THEN 1 WHEN 'Pre-Processing' THEN 2
    WHEN 'Fabrication' THEN 3 WHEN 'Assembly' THEN 4 WHEN 'Quality Inspection' THEN 5
    WHEN 'Packing' THEN 6 END AS INTEGER) AS stage_order
FROM win WHERE defect_reason IS NOT NULL AND routing_stage IS NOT NULL GROUP BY routing_stage
"""

DEFECT_CAUSES_SQL = SHOPFLOOR_WINDOW_SQL + """
, g AS (SELECT defect_reason, count(DISTINCT item_id) AS item_count FROM win
        WHERE defect_reason IS NOT NULL GROUP BY defect_reason)
SELECT defect_reason, item_count, item_count / sum(item_count) OVER () AS share FROM g
"""

LINE_TRENDS_SQL = SHOPFLOOR_WINDOW_SQL + """
SELECT event_id, line_number, event_ts,
  CASE WHEN total_count > 50 THEN yield_percent END AS yield_percent, temperature, pressure,
  CASE WHEN temperature IS NULL THEN NULL WHEN temperature > 125 THEN 'critical'
       WHEN temperature > 110 THEN 'warning' ELSE 'normal' END AS temperature_band,
  CASE WHEN pressure IS NULL THEN NULL ELSE pressure BETWEEN 80 AND 160 END AS pressure_in_range
FROM win
"""

LATE_SENSOR_READINGS_SQL = """
WITH r AS (
  SELECT *, max(sensor_timestamp) OVER (ORDER BY event_time NULLS FIRST, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM sensor_readings
)
SELECT event_id, sensor_timestamp, event_time, watermark,
       CAST((epoch_us(watermark) - epoch_us(sensor_timestamp)) // 1000 AS BIGINT) AS lateness_ms
FROM r WHERE sensor_timestamp < watermark
"""

SENSOR_VALIDATION_SQL = """
WITH v AS (
  SELECT s.event_id, list_filter([
    CASE WHEN w.workorder_id IS NULL THEN 'missing_workorder' END,
    CASE WHEN s.line_number IS NULL THEN 'missing_line' END,
    CASE WHEN s.routing_stage IS NULL THEN 'missing_stage' END,
    CASE WHEN s.is_defective IS NULL THEN 'missing_is_defective' END,
    CASE WHEN s.temperature IS NULL THEN 'missing_temperature' END,
    CASE WHEN s.pressure IS NULL THEN 'missing_pressure' END,
    CASE WHEN s.sensor_timestamp IS NULL THEN 'missing_sensor_timestamp' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM sensor_readings s LEFT JOIN (SELECT DISTINCT workorder_id FROM work_orders) w
    ON s.workorder_id = w.workorder_id
)
SELECT * FROM v WHERE len(failed_rules) > 0
"""
