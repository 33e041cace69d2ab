"""Physical plans of the batch jobs: no Python UDFs and no window that gathers all rows in one task."""

from __future__ import annotations

import importlib
import json
import os
import re

import pytest

from deskpulse.operators.dashboards import rows_of_latest_weeks

BATCH_MODULES = ("reporting", "dashboards", "deadlines", "people", "changes", "backlog")
# Jobs whose only unpartitioned window numbers one page of at most ``size`` rows.
BOUNDED_GLOBAL_WINDOW = {"paginate_requests", "ticket_search_page"}


def _jobs():
    out = []
    for module_name in BATCH_MODULES:
        module = importlib.import_module(f"deskpulse.plans.{module_name}")
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                out.append(pytest.param(fn, id=name))
    return out


def _nodes(df):
    """The physical plan's operators (before adaptive re-planning) as JSON objects."""
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def test_unpartitioned_window_is_detected(spark):
    from deskpulse.plans import dashboards
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    windows = [n for n in _nodes(dashboards.paginate_requests(spark, data_dir)) if n["class"].endswith("WindowExec")]
    assert windows and windows[0]["partitionSpec"] == []


@pytest.mark.parametrize("job", _jobs())
def test_batch_plan_shape(spark, job):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    nodes = _nodes(job(spark, data_dir))
    classes = {n["class"].rsplit(".", 1)[-1] for n in nodes}
    assert not classes & {"BatchEvalPythonExec", "ArrowEvalPythonExec", "FlatMapGroupsInPandasExec",
                          "MapInPandasExec"}
    if job.__name__ not in BOUNDED_GLOBAL_WINDOW:
        for n in nodes:
            # Global positions add per-task offsets with a window over one row per task; that
            # window is bounded by the task count, not by the data.
            if n["class"].endswith("WindowExec") and "_pos_count" not in json.dumps(n["windowExpression"]):
                assert n["partitionSpec"], n


@pytest.mark.parametrize("name", ["performance_report", "workload_report"])
def test_reports_of_the_latest_weeks_filter_the_scan(spark, name):
    from deskpulse.plans import dashboards
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = getattr(dashboards, name)
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")  # so that the plan names all filters
    whole, latest = report(spark, data_dir), report(spark, data_dir, weeks=2)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(created_at", latest._jdf.queryExecution().executedPlan().toString())
    expected = rows_of_latest_weeks(whole, 2)
    assert latest.exceptAll(expected).count() == 0 and expected.exceptAll(latest).count() == 0 and latest.count() > 0
