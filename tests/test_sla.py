"""SLA operators on hand-made tickets."""

from __future__ import annotations

from deskpulse.operators import sla
from helpers import policies, tickets, ts

T = dict(category="IT_SUPPORT", priority="HIGH", created_at="2024-03-15 15:30", updated_at="2024-03-15 15:30")


def test_first_response_compliance(spark):
    reqs = tickets(
        spark,
        # Friday 15:30 with 2 response hours: due Monday 08:30
        dict(T, id="a", status="IN_PROGRESS", first_response_at="2024-03-18 08:30"),
        dict(T, id="b", status="IN_PROGRESS", first_response_at="2024-03-18 08:31"),
        dict(T, id="c", status="OPEN"),
    )
    row = sla.first_response_compliance(reqs, policies(spark, response=2, resolution=8)).collect()[0]
    assert (row.tickets, row.responded, row.responded_on_time, row.on_time_pct) == (3, 2, 1, 50.0)
    assert row.avg_business_hours_to_response == 2.0


def test_sla_clock_and_audit(spark):
    reqs = tickets(
        spark,
        dict(T, id="a", status="RESOLVED", first_response_at="2024-03-15 15:45:59", resolved_at="2024-03-15 17:00",
             sla_deadline="2024-03-15 18:00", is_sla_breached=True),
        dict(T, id="b", status="CLOSED", resolved_at="2024-03-16 00:00", sla_deadline="2024-03-15 18:00",
             is_sla_breached=None),
        dict(T, id="c", status="ASSIGNED", sla_deadline="2024-03-15 18:00"),
        dict(T, id="d", status="ASSIGNED"),
    )
    clock = {r.id: r for r in sla.sla_clock(reqs, ts("2024-03-16 00:00")).collect()}
    assert clock["a"].response_hours == 0.25 and clock["a"].resolution_hours == 1.5
    assert clock["c"].is_past_deadline and not clock["d"].is_past_deadline and clock["d"].response_hours is None
    audit = {r.id: r.mismatch for r in sla.breach_flag_audit(reqs, ts("2024-03-16 00:00")).collect()}
    assert audit == {"a": "flagged_on_time", "b": "late_unflagged", "c": "overdue_unflagged"}


def test_sweep_flags_closed_but_not_resolved_and_is_idempotent(spark):
    reqs = tickets(
        spark,
        dict(T, id="closed", status="CLOSED", resolved_at="2024-03-15 16:00", sla_deadline="2024-03-15 17:00"),
        dict(T, id="resolved", status="RESOLVED", resolved_at="2024-03-15 16:00", sla_deadline="2024-03-15 17:00"),
        dict(T, id="odd", status="open", sla_deadline="2024-03-15 17:00"),
        dict(T, id="null-flag", status="OPEN", sla_deadline="2024-03-15 17:00", is_sla_breached=None),
        dict(T, id="future", status="OPEN", sla_deadline="2024-03-20 17:00"),
    )
    as_of = ts("2024-03-16 00:00")
    updated, newly = sla.sweep_breaches(reqs, as_of)
    assert sorted(r.id for r in newly.collect()) == ["closed", "odd"]
    assert sorted(r.id for r in sla.sweep_breaches(reqs, as_of, include_closed=False)[1].collect()) == ["odd"]
    changed = {r.id: (r.is_sla_breached, r.updated_at) for r in updated.collect()}
    assert changed["closed"] == (True, as_of.replace(tzinfo=None))
    assert changed["future"][0] is False and changed["null-flag"][0] is None
    assert sla.sweep_breaches(updated, as_of)[1].count() == 0


def test_attach_policy_picks_earliest_and_rejects_missing(spark):
    pols = policies(spark, [("IT_SUPPORT", "HIGH")], response=2, resolution=8)
    later = spark.createDataFrame([("p-late", "IT_SUPPORT", "HIGH", 9, 99, ts("2024-01-01 00:00"))], pols.schema)
    reqs = tickets(spark, dict(T, id="a"), dict(T, id="b", priority="LOW"))
    got = {r.id: (r.resolution_time_hours, r.reject_reason)
           for r in sla.attach_policy(reqs, pols.unionByName(later)).collect()}
    assert got == {"a": (8, None), "b": (None, "missing_policy")}


def test_deadline_drift(spark):
    reqs = tickets(spark, dict(T, id="a", sla_deadline="2024-03-18 14:00"), dict(T, id="b"))
    got = {r.id: r for r in sla.deadline_drift(reqs, policies(spark, response=2, resolution=8)).collect()}
    assert got["a"].expected_deadline == ts("2024-03-18 14:30").replace(tzinfo=None)
    assert got["a"].drift_minutes == -30 and got["b"].drift_minutes is None


def test_active_backlog_age_buckets(spark):
    as_of = ts("2024-03-22 16:30")  # a Friday at closing time
    reqs = tickets(
        spark,
        dict(T, id="fresh", status="OPEN", created_at="2024-03-22 08:00"),       # 8.5 business hours
        dict(T, id="day", status="ASSIGNED", created_at="2024-03-22 07:30"),     # exactly 9: one day
        dict(T, id="week", status="IN_PROGRESS", created_at="2024-03-15 07:30"),  # 54 hours: six days
        dict(T, id="done", status="RESOLVED", resolved_at="2024-03-16 00:00", created_at="2024-01-01 00:00"),
    )
    got = {(r.age_bucket, r.tickets) for r in sla.active_backlog_age(reqs, as_of).collect()}
    assert got == {("under_1_day", 1), ("1_to_5_days", 1), ("5_to_20_days", 1)}
