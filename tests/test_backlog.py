"""Backlog jobs on small made-up tickets at their boundaries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from deskpulse.operators import backlog, search
from helpers import departments, tickets, ts, users


def test_incidents_split_only_beyond_the_gap(spark):
    rows = tickets(
        spark,
        {"id": "a", "title": "VPN  down", "created_at": "2026-06-01 10:00"},
        {"id": "b", "title": " vpn\tDOWN ", "created_at": "2026-06-02 10:00", "requester_id": "u2"},
        {"id": "c", "title": "vpn down", "created_at": "2026-06-03 10:00:01", "status": "CLOSED"},
        {"id": "d", "title": "vpn down", "created_at": None},
        {"id": "e", "title": "vpn döwn", "created_at": "2026-06-01 10:00", "requester_id": None})
    got = {r.first_ticket_id: (r.tickets, r.requesters, r.active_tickets)
           for r in backlog.group_incidents(rows, timedelta(hours=24)).collect()}
    assert got == {"a": (2, 2, 2), "c": (1, 1, 0), "d": (1, 1, 1), "e": (1, 0, 1)}


def test_backlog_counts_quiet_days_and_midnight_deadlines(spark):
    versions = tickets(
        spark,
        {"id": "a", "created_at": "2026-06-01 08:00", "updated_at": "2026-06-01 08:00",
         "sla_deadline": "2026-06-03 00:00"},
        {"id": "a", "created_at": "2026-06-01 08:00", "updated_at": "2026-06-04 00:00", "status": "RESOLVED"},
        {"id": "b", "created_at": "2026-06-05 08:00", "updated_at": "2026-06-05 08:00", "assigned_to_id": "u9"},
        {"id": "b", "created_at": "2026-06-05 08:00", "updated_at": "2026-06-05 09:00", "status": "CLOSED"})
    got = {(r.report_date, r.active_tickets, r.unassigned_tickets, r.overdue_tickets)
           for r in backlog.backlog_history(versions).collect()}
    assert got == {(date(2026, 6, 1), 1, 1, 0), (date(2026, 6, 2), 1, 1, 1), (date(2026, 6, 3), 1, 1, 1)}


def test_backlog_ends_with_the_last_day_of_the_feed(spark):
    versions = tickets(
        spark, {"id": "a", "updated_at": "2026-06-01 08:00", "sla_deadline": "2026-06-10 12:00"}, {"id": "b", "updated_at": "2026-06-03 08:00", "status": "CLOSED"})
    got = {(r.report_date, r.active_tickets, r.overdue_tickets) for r in backlog.backlog_history(versions).collect()}
    assert got == {(date(2026, 6, day), 1, 0) for day in (1, 2, 3)}


def test_stays_end_with_another_status(spark):
    saved = [("OPEN", "08:00"), ("OPEN", "09:00"), ("ASSIGNED", "11:00"), ("OPEN", "12:00"), ("CLOSED", "13:00")]
    versions = tickets(spark, *[{"id": "a", "status": s, "updated_at": f"2026-06-01 {t}"} for s, t in saved])
    got = {r.status: (r.stays, r.avg_hours, r.max_hours) for r in backlog.time_in_status(versions).collect()}
    assert got == {"OPEN": (2, 2.0, 3.0), "ASSIGNED": (1, 1.0, 1.0)}


def test_forecast_compares_with_longer_tickets_only(spark):
    done = [{"id": f"d{h}", "status": "RESOLVED", "created_at": "2026-06-01 00:00",
             "resolved_at": ts("2026-06-01 00:00") + timedelta(hours=h)} for h in (1, 2, 4, 6, 8)]
    active = {"created_at": "2026-06-30 22:00"}  # two hours old
    rows = tickets(spark, *done, {"id": "ahead", "sla_deadline": "2026-07-01 02:00", **active},
                   {"id": "late", "sla_deadline": "2026-07-01 00:00", **active}, {"id": "open", **active},
                   {"id": "other", "priority": "LOW", "sla_deadline": "2026-07-01 02:00", **active})
    got = {r.id: (r.comparable_tickets, r.breach_risk)
           for r in backlog.breach_forecast(rows, ts("2026-07-01 00:00")).collect()}
    assert got == {"ahead": (3, 2 / 3), "late": (3, 1.0), "open": (3, None), "other": (0, None)}


def test_reconciliation_names_columns_and_the_newer_side(spark):
    same = {"id": "same", "updated_at": "2026-06-01 08:00"}
    ours = tickets(spark, same, {"id": "a", "title": "x", "updated_at": "2026-06-01 08:00"}, {"id": "ours"})
    fed = tickets(spark, same, {"id": "a", "title": "X", "updated_at": "2026-06-01 09:00"}, {"id": "fed"})
    got = {tuple(r) for r in backlog.reconcile_snapshot(ours, fed.withColumn("ingested_at", F.col("updated_at"))).collect()}
    assert got == {("a", "title", "changed", "feed"), ("a", "updated_at", "changed", "feed"),
                   ("ours", "id", "missing_in_feed", None), ("fed", "id", "missing_in_snapshot", None)}


def test_search_pages_hold_each_ticket_once(spark, monkeypatch):
    monkeypatch.setattr(search, "TOP_ROWS", 4)  # later pages are numbered in parallel
    rows = tickets(spark, *[{"id": f"t{i}", "title": "Monitor" if i else "Desk", "created_at": f"2026-06-0{i % 3 + 1} 08:00",
                             "department_id": "d"} for i in range(8)])
    people, teams = users(spark, {"id": "u1", "name": "Ada"}), departments(spark, ("d", "IT", None))
    pages = [search.ticket_search_page(rows, people, teams, page, 3, q="monitor").collect() for page in (1, 2, 3, 4)]
    assert [[r.id for r in sorted(p)] for p in pages] == [["t2", "t5", "t1"], ["t4", "t7", "t3"], ["t6"], []]
    assert all((r.requester_name, r.agent_name, r.department_name, r.total_pages) == ("Ada", None, "IT", 3)
               for p in pages for r in p)
    assert [p[0].has_next for p in pages[:3]] == [True, True, False]
