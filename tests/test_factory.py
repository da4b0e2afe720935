from datetime import datetime, timedelta, timezone

import pytest

from tidemark.plans import factory as M
from tidemark.sources import SCHEMAS

from oracle import assert_matches_sql

CASES = [
    ("production_metrics", M.production_metrics_job, M.PRODUCTION_METRICS_SQL),
    ("production_history", M.production_history_job, M.PRODUCTION_HISTORY_SQL),
    ("shopfloor_kpis", M.shopfloor_kpis_job, M.SHOPFLOOR_KPIS_SQL),
    ("shopfloor_facets", M.shopfloor_facets_job, M.SHOPFLOOR_FACETS_SQL),
    ("line_temperatures", M.line_temperatures_job, M.LINE_TEMPERATURES_SQL),
    ("rejections_by_stage", M.rejections_by_stage_job, M.REJECTIONS_BY_STAGE_SQL),
    ("defect_causes", M.defect_causes_job, M.DEFECT_CAUSES_SQL),
    ("line_trends", M.line_trends_job, M.LINE_TRENDS_SQL),
    ("late_sensor_readings", M.late_sensor_readings_job, M.LATE_SENSOR_READINGS_SQL),
    ("sensor_validation", M.sensor_validation_job, M.SENSOR_VALIDATION_SQL),
]


def _drop_clock(df):
    return df.drop("last_updated") if "last_updated" in df.columns else df


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    nonempty = name != "late_sensor_readings"
    assert_matches_sql(_drop_clock(job(spark, sf001)), sf001, sql, nonempty=nonempty)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(_drop_clock(job(spark, odd)), odd, sql, nonempty=False)


T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _readings(spark, rows):
    """Made-up sensor rows for the test: (event_id, defective, seconds after T0)."""
    data = [(i, "WO-1", f"item{i}", "B1", "L1", "Assembly", 80.0, 120.0, d, None, "op",
             T0 + timedelta(seconds=s), T0 + timedelta(seconds=s)) for i, d, s in rows]
    return spark.createDataFrame(data, SCHEMAS["sensor_readings"])


def _orders(spark):
    return spark.createDataFrame([("WO-1", "Gears", "G1", 10, T0, T0)], SCHEMAS["work_orders"])


def test_metrics_null_flag_counts_in_total_only(spark):
    r = _readings(spark, [(1, False, 0), (2, True, 1), (3, None, 2), (4, False, 3)])
    row = M.production_metrics(r, _orders(spark)).collect()[0]
    assert (row.yield_percent, row.defect_rate, row.total_count) == (50.0, 25.0, 4)


def test_history_equal_times_share_counts(spark):
    r = _readings(spark, [(1, False, 7), (2, True, 7)])
    rows = M.production_history(r, _orders(spark)).collect()
    assert {(x.total_count, x.yield_percent) for x in rows} == {(2, 50.0)}


def test_history_running_counts_cross_buckets(spark):
    r = _readings(spark, [(i, i % 2 == 0, i * 1000) for i in range(10)])
    rows = sorted(M.production_history(r, _orders(spark), bucket_seconds=3600).collect(), key=lambda x: x.event_id)
    assert [x.total_count for x in rows] == list(range(1, 11))
    assert rows[-1].defect_count == 5
