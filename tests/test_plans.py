"""Physical plans of every job: no cartesian products, no row-at-a-time Python."""

import pytest

from tidemark import cli

JOBS = sorted(cli.available_jobs().items())
# The model call is the one job that runs Python over Arrow batches by design.
ARROW_PYTHON_ALLOWED = {"surge_advice"}


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, sf0001, name, job):
    df = job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in ARROW_PYTHON_ALLOWED:
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


# Windows without a partition key run in one task. They are allowed only over small,
# already aggregated inputs: one row per defect reason, one row per 10 s of the log.
UNPARTITIONED_WINDOW_ALLOWED = {"defect_causes", "late_sensor_readings"}


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_unpartitioned_window_on_raw_rows(spark, sf0001, name, job):
    plan = job(spark, sf0001)._jdf.queryExecution().sparkPlan()
    single = [n for n in _nodes(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]
    if name not in UNPARTITIONED_WINDOW_ALLOWED:
        assert not single
    else:
        assert single, "the check should see the known single-task window"
