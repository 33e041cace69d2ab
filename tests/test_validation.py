"""Validation rules: change one field of a good ticket and check the reason it gets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import validation
from helpers import departments, policies, tickets, ts, users

BASE = dict(id="t1", category="IT_SUPPORT", priority="HIGH", status="OPEN", created_at="2024-01-01 10:00",
            updated_at="2024-01-01 10:15", sla_deadline="2024-01-01 14:00")


def reason_of(spark, **change):
    df = tickets(spark, {**BASE, **change})
    valid, invalid = validation.split_requests(df)
    rows = invalid.collect()
    assert valid.count() + len(rows) == 1
    return rows[0].quarantine_reason if rows else None


# Each case changes one field of a made-up good ticket to a deliberately wrong value.
@pytest.mark.parametrize("change,reason", [
    ({}, None),
    ({"category": "NETWORK"}, "invalid_category"),
    ({"category": "it_support"}, "invalid_category"),
    ({"category": None}, "invalid_category"),
    ({"priority": "URGENT"}, "invalid_priority"),
    ({"status": "open"}, "invalid_status"),
    ({"requester_id": None}, "null_in_required_field"),
    ({"title": None}, None),
    ({"sla_deadline": None}, None),
    ({"status": "RESOLVED", "resolved_at": "2023-12-31 10:00"}, "resolved_at_before_created_at"),
    ({"first_response_at": "2024-01-01 09:00"}, "first_response_at_before_created_at"),
    ({"status": "CLOSED", "resolved_at": "2024-01-01 12:00", "closed_at": "2024-01-01 11:00"},
     "closed_at_before_resolved_at"),
    ({"status": "RESOLVED"}, "resolved_status_missing_resolved_at"),
    ({"resolved_at": "2024-01-01 12:00"}, "open_status_has_resolved_at"),
    # breaks two rules: the first one in rule order wins
    ({"category": "NETWORK", "priority": "P1"}, "invalid_category"),
])
def test_ticket_rules(spark, change, reason):
    assert reason_of(spark, **change) == reason


def test_missing_column_fails_the_data_set(spark):
    raw = tickets(spark, BASE).drop("title")
    with pytest.raises(validation.DataValidationError, match="title"):
        validation.split_requests(raw)
    valid, invalid = validation.split_or_quarantine(tickets(spark, BASE, BASE).drop("title"))
    assert valid.count() == 0
    rows = invalid.collect()
    assert len(rows) == 2 and {r.quarantine_reason for r in rows} == {"dataset_validation_failed"}
    assert all("title" in r.validation_error for r in rows)


def test_text_timestamps_are_read_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.createDataFrame(
            [("t1", "x", "IT_SUPPORT", "HIGH", "OPEN", "u1", "2024-01-01 14:00:00", "2024-01-01T10:00:00Z",
              "not a time", False)],
            "id string, title string, category string, priority string, status string, requester_id string, "
            "sla_deadline string, created_at string, updated_at string, is_sla_breached boolean")
        conformed = validation.conform_requests(raw)
        row = conformed.collect()[0]
        assert row.updated_at is None
        got = conformed.selectExpr("unix_micros(sla_deadline) AS d", "unix_micros(created_at) AS c").collect()[0]
        assert got.d == 1704117600000000 and got.c == 1704103200000000
        assert row.first_response_at is None and row.agent_name is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("change,reason", [
    (dict(priority="Urgent"), "invalid_priority"),
    (dict(response_time_hours=0), "invalid_response_time_hours"),
    (dict(resolution_time_hours=-8), "invalid_resolution_time_hours"),
    (dict(category=None), "invalid_category"),
])
def test_policy_rules(spark, change, reason):
    base = policies(spark).collect()
    extra = {**base[0].asDict(), "id": "p-extra", **change}
    df = spark.createDataFrame(base + [type(base[0])(**extra)], policies(spark).schema)
    valid, invalid = validation.split_policies(df)
    assert valid.count() == 12
    assert [r.quarantine_reason for r in invalid.collect()] == [reason]


def test_missing_policy_pairs(spark):
    pairs = validation.missing_policy_pairs(policies(spark).filter("id <> 'p0'"))
    assert pairs.filter("missing").count() == 1
    assert "IT_SUPPORT/CRITICAL" in validation.missing_pairs_message(pairs)
    assert validation.missing_pairs_message(validation.missing_policy_pairs(policies(spark))) is None


def test_warnings(spark):
    df = tickets(spark, dict(BASE, id="a", status="ASSIGNED"),
                 dict(BASE, id="b", status="RESOLVED", resolved_at="2024-01-01 15:00", is_sla_breached=None,
                      assigned_to_id="x", department_id="d"))
    got = {r.warning: r.ticket_count for r in validation.request_warnings(df).collect()}
    assert got == {"non_open_without_assignee": 1, "non_open_without_department": 1, "resolved_late_unflagged": 1}


def test_times_without_a_zone_are_utc_in_any_session(spark):
    texts = ["2026-07-01", "2026-07-01 00:00:00 UTC", "2026-07-01T00:00", "2026-07-01 02:00:00+02:00", "2026-03-08 02:30:00",
             "soon", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in rows.select(F.unix_seconds(validation.parse_utc_timestamp(F.col("t")))).collect()]
        day = spark.sql("SELECT DATE '2026-07-01' AS d").select(F.unix_seconds(validation._utc_instant(F.col("d")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    july = int(ts("2026-07-01 00:00").timestamp())
    assert got == [july] * 4 + [int(ts("2026-03-08 02:30").timestamp()), None, None] and day == july


def test_text_without_a_whole_date_is_no_time(spark):
    rows = spark.createDataFrame([(t,) for t in ("12:30:00", "T12:30", "2026-07", "2026", "now", "2026-07-01T02:00:00Z")], "t string")
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in rows.select(F.unix_seconds(validation.parse_utc_timestamp(F.col("t")))).collect()]
            assert got == [None] * 5 + [int(ts("2026-07-01 02:00").timestamp())]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_constraint_is_reported_once_for_each_id(spark):
    people = users(spark, dict(id="u1", email="x@example.test"), dict(id="u2", email="x@example.test", department_id="gone"),
                   dict(id="u3", role="R" * 21), dict(id="u3", name=None))
    depts = departments(spark, ("d1", "N" * 101, None), ("d1", None, None))
    common = dict(created_at="2024-01-01 00:00", updated_at="2024-01-01 00:00")
    requests = tickets(
        spark, dict(id="t1", assigned_to_id="u2", department_id="d1", **common), dict(id="t1", title="T" * 256, **common),
        *[dict(id=f"o{k}", requester_id="nobody", **common) for k in range(50)],
        dict(id="t2", requester_id=None, assigned_to_id="nobody", department_id="nowhere", **common),
        dict(id=None, status=None, **common), dict(id=None, **common))
    rules = policies(spark, [("IT_SUPPORT", "LOW"), ("IT_SUPPORT", "LOW"), (None, "LOW"), (None, "LOW")], response=None)
    found = [tuple(r) for r in validation.constraint_violations(requests, people, depts, rules).collect()]
    expected = {
        ("users", "u1", "duplicate_unique", "email"), ("users", "u2", "duplicate_unique", "email"),
        ("users", "u2", "missing_reference", "department_id"), ("users", "u3", "duplicate_key", "id"),
        ("users", "u3", "too_long", "role"), ("users", "u3", "not_null", "name"),
        ("users", "u3", "duplicate_unique", "email"),
        ("departments", "d1", "duplicate_key", "id"), ("departments", "d1", "too_long", "name"), ("departments", "d1", "not_null", "name"),
        ("service_requests", "t1", "duplicate_key", "id"), ("service_requests", "t1", "too_long", "title"),
        ("service_requests", "t2", "not_null", "requester_id"), ("service_requests", "t2", "missing_reference", "assigned_to_id"),
        ("service_requests", "t2", "missing_reference", "department_id"),
        ("service_requests", None, "not_null", "id"), ("service_requests", None, "not_null", "status"),
        *[("service_requests", f"o{k}", "missing_reference", "requester_id") for k in range(50)],
        *[("sla_policies", f"p{k}", "duplicate_unique", "category,priority") for k in (0, 1)],
        *[("sla_policies", f"p{k}", "not_null", "category") for k in (2, 3)],
        *[("sla_policies", f"p{k}", "not_null", "response_time_hours") for k in range(4)],
    }
    assert len(found) == len(set(found)) and set(found) == expected
