"""The report tables on hand-made tickets that lie on the rules' limits."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import reports
from helpers import departments, policies, tickets, ts, users

FIRST_WEEK, SECOND_WEEK = date(2026, 3, 2), date(2026, 3, 9)


@pytest.fixture()
def march(spark):
    """Resolved on the minute of the deadline, a minute late without a flag, flagged and waiting
    at the end of a week, new at the start of the next, and resolved without a deadline."""
    leave = dict(category="HR_REQUEST", priority="CRITICAL", assigned_to_id="lee", department_id="people")
    laptop = dict(category="IT_SUPPORT", priority="MEDIUM")
    return tickets(
        spark,
        dict(leave, id="on-time", status="RESOLVED", created_at="2026-03-02 08:00", first_response_at="2026-03-02 08:45",
             resolved_at="2026-03-02 14:00", sla_deadline="2026-03-02 14:00"),
        dict(leave, id="late", status="CLOSED", created_at="2026-03-03 10:00", first_response_at="2026-03-03 10:15",
             resolved_at="2026-03-04 12:00", sla_deadline="2026-03-04 11:59", is_sla_breached=None),
        dict(leave, id="waiting", status="ASSIGNED", created_at="2026-03-08 23:59", is_sla_breached=True),
        dict(laptop, id="new", created_at="2026-03-09 00:00"),
        dict(laptop, id="no-deadline", status="RESOLVED", assigned_to_id="kim", department_id="tech",
             created_at="2026-03-09 09:00", resolved_at="2026-03-09 10:30"),
    )


def figures(row, *names):
    return tuple(row[n] for n in names)


def test_sla_metrics(spark, march):
    pols = policies(spark, [("HR_REQUEST", "CRITICAL"), ("IT_SUPPORT", "MEDIUM"), ("FACILITIES", "LOW")])
    names = ("total_tickets", "resolved_tickets", "breached_tickets", "compliance_rate_pct", "avg_resolution_hours", "avg_response_hours")
    rows = {r.category: figures(r, *names) for r in reports.sla_metrics(march, pols, ts("2026-04-01 00:00")).collect()}
    assert rows == {"HR_REQUEST": (3, 2, 1, 50.0, 16.0, 0.5), "IT_SUPPORT": (2, 1, 0, 0.0, 1.5, 0.0), "FACILITIES": (0, 0, 0, 0.0, 0.0, 0.0)}


def test_sla_metrics_need_tickets_and_policies(spark, march):
    pols = policies(spark)
    assert reports.sla_metrics(march.limit(0), pols).count() == 0
    assert reports.sla_metrics(march, pols.limit(0)).count() == 0


def test_daily_volume_has_every_ticket_on_its_day(march):
    found = sorted((r.report_date, r.status, r.ticket_count) for r in reports.daily_volume(march).collect())
    assert found == [(date(2026, 3, 2), "RESOLVED", 1), (date(2026, 3, 3), "CLOSED", 1), (date(2026, 3, 8), "ASSIGNED", 1),
                     (date(2026, 3, 9), "OPEN", 1), (date(2026, 3, 9), "RESOLVED", 1)]


def test_agent_performance(spark, march):
    names = ("agent_name", "week_start", "tickets_assigned", "tickets_resolved", "avg_resolution_hours", "sla_compliance_rate_pct")
    found = reports.agent_performance(march, users(spark, dict(id="lee", name="Lee Park", role="AGENT"))).collect()
    assert {r.agent_id: figures(r, *names) for r in found} == {
        "lee": ("Lee Park", FIRST_WEEK, 3, 2, 16.0, 50.0), "kim": (None, SECOND_WEEK, 1, 1, 1.5, 0.0)}


def test_department_workload(spark, march):
    names = ("department_name", "week_start", "open_tickets", "resolved_tickets", "breached_tickets", "avg_resolution_hours")
    found = reports.department_workload(march, departments(spark, ("people", "HR", "HR_REQUEST"))).collect()
    assert {r.department_id: figures(r, *names) for r in found} == {
        "people": ("HR", FIRST_WEEK, 1, 2, 1, 16.0), "tech": (None, SECOND_WEEK, 0, 1, 0, 1.5)}


def test_request_overview_levels(march):
    names = ("total", "active", "resolved", "avg_resolution_hours", "compliance_rate_pct")
    rows = {(r.level, r.category or r.priority): figures(r, *names) for r in reports.request_overview(march).collect()}
    assert rows["all", None] == (5, 2, 3, 11.17, 33.33)
    assert rows["category", "HR_REQUEST"] == rows["priority", "CRITICAL"] == (3, 1, 2, 16.0, 50.0) and len(rows) == 5
    assert [figures(r, *names) for r in reports.request_overview(march.limit(0)).collect()] == [(0, 0, 0, 0.0, 0.0)]


def test_rounding_is_half_to_even_like_pandas(spark):
    from pyspark.sql import functions as F
    from deskpulse.functions.timecols import round2
    vals = [2.675, 0.125, 0.135, 1.005, 12.5]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double")
           .select(round2(F.col("x"))).collect()]
    import numpy as np
    assert got == [float(np.round(v * 100) / 100) for v in vals]


def test_percentiles_within_rank_error(spark):
    rows = [dict(id=str(i), status="RESOLVED", created_at="2024-01-01 00:00",
                 resolved_at=f"2024-01-{1 + i // 24:02d} {i % 24:02d}:00", updated_at="2024-02-01 00:00")
            for i in range(1, 200)]
    out = reports.resolution_time_percentiles(tickets(spark, *rows)).collect()[0]
    hours = sorted(float(i) for i in range(1, 200))
    n = len(hours)
    for q, got in ((0.5, out.p50_hours), (0.9, out.p90_hours)):
        target = -(-int(q * n * 1000) // 1000)
        rank = hours.index(got) + 1
        assert abs(rank - max(target, 1)) <= -(-n // 100)
    assert out.p50_hours <= out.p90_hours and out.resolved_tickets == n


def test_sums_of_several_reports_come_from_one_pass(march):
    together = reports.ticket_sums(march, *reports.SUM_KEYS)
    assert together._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    for name in reports.SUM_KEYS:
        alone = reports.ticket_sums(march, name)
        found = together.filter(F.col("report") == name).select(alone.columns).collect()
        assert len(found) > 1 and Counter(found) == Counter(alone.collect())
    assert reports.ticket_sums(march.limit(0), *reports.SUM_KEYS).count() == 0
