"""Dashboard figures on small hand-made inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from deskpulse.operators import dashboards, search
from deskpulse.sources.schemas import AGENT_PERFORMANCE, SLA_METRICS
from helpers import tickets, ts, users


def _metrics(spark, rows):
    return spark.createDataFrame(
        [(f"C{i}", "HIGH", total, 0, breached, rate, 0.0, 0.0, ts("2024-01-01 00:00"))
         for i, (total, breached, rate) in enumerate(rows)], SLA_METRICS)


def test_admin_kpis_weighted_compliance(spark):
    reqs = tickets(spark, dict(id="t1", status="IN_PROGRESS", is_sla_breached=True, created_at="2024-01-01 00:00",
                               updated_at="2024-01-01 00:00", sla_deadline="2024-01-01 00:00"))
    row = dashboards.admin_kpis(_metrics(spark, [(64, 9, 80.0), (64, 2, 80.5)]), reqs).collect()[0]
    assert (row.total_tickets, row.total_breached, row.overall_compliance) == (128, 11, 80.3)  # 80.25 is rounded up
    assert row.active_breaches == 1 and row.last_refresh is not None
    empty = dashboards.admin_kpis(_metrics(spark, []), reqs.limit(0)).collect()[0]
    assert (empty.total_tickets, empty.total_breached, empty.overall_compliance, empty.active_breaches) == (0, 0, 0.0, 0)
    assert empty.last_refresh is None


def test_requester_stats_and_recent(spark):
    rows = [dict(id=f"t{i}", requester_id="u1", status=s, created_at=f"2024-01-0{i + 1} 00:00",
                 updated_at="2024-02-01 00:00")
            for i, s in enumerate(["OPEN", "OPEN", "RESOLVED", "CLOSED", "ASSIGNED", "IN_PROGRESS", "OPEN", "bogus"])]
    rows.append(dict(id="tn", requester_id="u1", status="OPEN", created_at=None, updated_at="2024-02-01 00:00"))
    reqs = tickets(spark, *rows)
    people = users(spark, dict(id="u1"), dict(id="u2"))
    stats = {r.user_id: (r.open_requests, r.resolved_requests, r.total_requests)
             for r in search.requester_stats(reqs, people).collect()}
    assert stats == {"u1": (4, 1, 9), "u2": (0, 0, 0)}
    recent = search.recent_requests(reqs).orderBy("position").collect()
    assert [r.id for r in recent] == ["t7", "t6", "t5", "t4", "t3"]
    history = search.recent_requests(reqs, limit=None).orderBy("position").collect()
    assert len(history) == 9 and history[-1].id == "tn"
    board = {r.user_id: r for r in search.requester_dashboard(reqs, people).collect()}
    assert [x.id for x in board["u1"].recent] == ["t7", "t6", "t5", "t4", "t3"] and board["u2"].recent == []


def test_latest_weeks_and_leaderboard(spark):
    perf = spark.createDataFrame([
        ("a1", "Ann", date(2024, 1, 1), 2, 1, 1.0, 50.0, ts("2024-02-01 00:00")),
        ("a1", "Ann", date(2024, 1, 8), 2, 2, 1.0, 100.0, ts("2024-02-01 00:00")),
        ("a2", "Bob", date(2024, 1, 1), 2, 2, 1.0, 100.0, ts("2024-02-01 00:00")),
        ("a3", "Cy", date(2024, 1, 8), 1, 1, 1.0, 100.0, ts("2024-02-01 00:00")),
    ], AGENT_PERFORMANCE)
    latest = {(r.agent_id, r.week_start) for r in dashboards.agent_latest_week(perf).collect()}
    assert latest == {("a1", date(2024, 1, 8)), ("a2", date(2024, 1, 1)), ("a3", date(2024, 1, 8))}
    board = dashboards.agent_leaderboard(perf).orderBy("position").collect()
    assert [(r.agent_id, r.position) for r in board] == [("a1", 1), ("a3", 2)]
    assert dashboards.rows_of_latest_weeks(perf, 2).count() == 4
    trend = dashboards.agent_trend(perf, weeks=1)
    assert trend.count() == 3
    bands = {r.sla_compliance_rate_pct: r.band for r in dashboards.compliance_bands(
        perf.unionByName(perf.limit(1).withColumn("sla_compliance_rate_pct", F.lit(70.0)))
        .unionByName(perf.limit(1).withColumn("sla_compliance_rate_pct", F.lit(69.99)))).collect()}
    assert bands == {50.0: "red", 100.0: "green", 70.0: "amber", 69.99: "red"}


def test_paging_totals(spark):
    reqs = tickets(spark, *[dict(id=f"t{i:02d}", created_at=f"2024-01-{i + 1:02d} 00:00",
                                 updated_at="2024-02-01 00:00") for i in range(23)])
    page = search.paginate_requests(reqs, page=3, size=10).orderBy("position").collect()
    assert [r.position for r in page] == [21, 22, 23]
    assert (page[0].total_items, page[0].total_pages, page[0].has_previous, page[0].has_next) == (23, 3, True, False)
    assert (page[0].first_item, page[0].last_item) == (21, 23)
    assert search.paginate_requests(reqs, page=0, size=-5).count() == 1
    assert search.paginate_requests(reqs, page=9).count() == 0


def test_search_requests_like_semantics(spark):
    reqs = tickets(spark, dict(id="t1", title="VPN 100% down", requester_id="u1", created_at="2024-01-01 00:00",
                               updated_at="2024-01-01 00:00"),
                   dict(id="t2", title="VPN 1000 down", requester_id="u2", created_at="2024-01-01 00:00",
                        updated_at="2024-01-01 00:00", status="ASSIGNED", is_sla_breached=True))
    people = users(spark, dict(id="u1", name="Zoë Ward"), dict(id="u2", name="Al Bo"))

    def ids(**kw):
        return sorted(r.id for r in search.search_requests(reqs, people, **kw).collect())

    assert ids(q="\t100%\n") == ["t1", "t2"]
    assert ids(q="zoë") == ["t1"]
    assert ids(q="v_n") == ["t1", "t2"]
    assert ids(status="bogus") == ["t1", "t2"] and ids(status="ASSIGNED") == ["t2"]
    assert ids(breached=True) == ["t2"]
    found = search.search_users(people, q="AL")
    assert [r.id for r in found.collect()] == ["u2"]
