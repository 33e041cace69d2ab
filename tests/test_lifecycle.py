"""Bulk ticket changes: workflow steps, deletes, toggles, edits, new forms and role changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.operators import directory, lifecycle
from deskpulse.sources.tables import Tables
from helpers import policies, standard_departments, tickets, ts, users


def _tables(spark, reqs, people=None, depts=None):
    people = people if people is not None else users(
        spark, dict(id="u1"), dict(id="A", role="AGENT", department_name="IT", created_at="2023-01-01 00:00"))
    return Tables(requests=reqs, users=people, departments=depts if depts is not None else standard_departments(spark),
                  policies=policies(spark))


def _commands(spark, *rows):
    return spark.createDataFrame([(seq, ts(at), rid, cmd) for seq, at, rid, cmd in rows],
                                 "seq bigint, at timestamp, request_id string, command string")


def test_four_steps_from_open_close_the_ticket(spark):
    reqs = tickets(spark, dict(id="t1", status="OPEN", department_id="d-it", created_at="2024-01-01 09:00",
                               updated_at="2024-01-01 09:00"))
    cmds = _commands(spark, *[(i, f"2024-01-02 1{i}:00", "t1", "ADVANCE") for i in range(1, 5)],
                     (5, "2024-01-02 16:00", "t1", "ADVANCE"), (6, "2024-01-02 16:00", "zz", "ADVANCE"))
    out, moves, rejected = lifecycle.advance_status(cmds, _tables(spark, reqs))
    t = out.collect()[0]
    assert t.status == "CLOSED" and t.assigned_to_id == "A"
    assert t.first_response_at == ts("2024-01-02 11:00").replace(tzinfo=None)
    assert t.resolved_at == ts("2024-01-02 13:00").replace(tzinfo=None)
    assert t.closed_at == ts("2024-01-02 14:00").replace(tzinfo=None)
    assert [m.status for m in moves.orderBy("seq").collect()] == ["ASSIGNED", "IN_PROGRESS", "RESOLVED", "CLOSED"]
    assert {(r.seq, r.reason) for r in rejected.collect()} == {(5, "invalid_transition"), (6, "not_found")}


def test_step_keeps_existing_first_response_and_rejects_preassigned_open(spark):
    reqs = tickets(
        spark,
        dict(id="t1", status="ASSIGNED", assigned_to_id="A", first_response_at="2024-01-01 10:00",
             created_at="2024-01-01 09:00", updated_at="2024-01-01 10:00"),
        dict(id="t2", status="OPEN", assigned_to_id="A", department_id="d-it", created_at="2024-01-01 09:00",
             updated_at="2024-01-01 09:00"),
        dict(id="t3", status="CLOSED", created_at="2024-01-01 09:00", resolved_at="2024-01-01 10:00",
             closed_at="2024-01-01 11:00", updated_at="2024-01-01 11:00"),
    )
    cmds = _commands(spark, (1, "2024-01-03 10:00", "t1", "ADVANCE"), (2, "2024-01-03 10:00", "t2", "ADVANCE"),
                     (3, "2024-01-03 10:00", "t3", "ADVANCE"))
    out, _, rejected = lifecycle.advance_status(cmds, _tables(spark, reqs))
    t1 = out.filter("id = 't1'").collect()[0]
    assert t1.status == "IN_PROGRESS" and t1.first_response_at == ts("2024-01-01 10:00").replace(tzinfo=None)
    assert {(r.target_id, r.reason) for r in rejected.collect()} == {
        ("t2", "assignment_failed"), ("t3", "invalid_transition")}


def test_deletes(spark):
    reqs = tickets(spark, dict(id="t1", requester_id="u1", assigned_to_id="A", created_at="2024-01-01 00:00",
                               updated_at="2024-01-01 00:00"),
                   dict(id="t2", requester_id="u2", assigned_to_id="A", created_at="2024-01-01 00:00",
                        updated_at="2024-01-01 00:00"))
    people = users(spark, dict(id="u1"), dict(id="u2"), dict(id="A", role="AGENT"))
    tdel = _commands(spark, (1, "2024-01-02 00:00", "t1", "DELETE"), (2, "2024-01-02 00:00", "t1", "DELETE"))
    udel = spark.createDataFrame(
        [(1, ts("2024-01-02 00:00"), "u1", "DELETE", None), (2, ts("2024-01-02 00:00"), "u2", "DELETE", None),
         (3, ts("2024-01-02 00:00"), "A", "DELETE", None), (4, ts("2024-01-02 00:00"), "ghost", "DELETE", None)],
        "seq bigint, at timestamp, user_id string, change string, new_role string")
    tk, us, outcomes = lifecycle.apply_deletes(_tables(spark, reqs, people), tdel, udel)
    got = {(r.kind, r.seq): (r.outcome, r.reason) for r in outcomes.collect()}
    assert got == {("request", 1): ("deleted", None), ("request", 2): ("rejected", "not_found"),
                   ("user", 1): ("deleted", None), ("user", 2): ("rejected", "has_requests"),
                   ("user", 3): ("deleted", None), ("user", 4): ("rejected", "not_found")}
    assert [(r.id, r.assigned_to_id) for r in tk.collect()] == [("t2", None)]
    assert sorted(r.id for r in us.collect()) == ["u2"]


def test_toggles_flip_on_odd_counts(spark):
    people = users(spark, dict(id="u1", is_active=True), dict(id="u2", is_active=False), dict(id="u3"))
    toggles = spark.createDataFrame([("u1",), ("u2",), ("u2",), ("nobody",)], "user_id string")
    got = {r.id: (r.toggles, r.is_active) for r in directory.toggle_users(people, toggles).collect()}
    assert got == {"u1": (1, False), "u2": (2, False), "u3": (0, True)}


def test_patches_last_value_wins_and_bad_edits_are_refused(spark):
    reqs = tickets(spark, dict(id="t1", category="IT_SUPPORT", priority="LOW", department_id="d-it",
                               created_at="2024-03-15 15:30", updated_at="2024-03-15 15:30",
                               sla_deadline="2024-03-20 15:30"))
    patches = spark.createDataFrame(
        [(1, ts("2024-03-16 00:00"), "t1", "  New title ", "HR_REQUEST", None),
         (2, ts("2024-03-16 01:00"), "t1", "   ", None, None),
         (3, ts("2024-03-16 02:00"), "t1", None, "it_support", None),
         (4, ts("2024-03-16 03:00"), "t1", None, None, "HIGH"),
         (5, ts("2024-03-16 04:00"), "nope", None, None, None)],
        "seq bigint, at timestamp, request_id string, title string, category string, priority string")
    for c in ("description", "status", "assigned_to_id", "department_id"):
        patches = patches.withColumn(c, F.lit(None).cast("string"))
    tables = _tables(spark, reqs)
    out, rejected = lifecycle.apply_patches(patches, tables, policies(spark, response=4, resolution=8))
    t = out.collect()[0]
    assert (t.title, t.category, t.priority, t.department_id) == ("New title", "HR_REQUEST", "HIGH", "d-hr")
    # Friday 15:30 plus 8 business hours is Monday 14:30
    assert t.sla_deadline == ts("2024-03-18 14:30").replace(tzinfo=None)
    assert {(r.seq, r.reason) for r in rejected.collect()} == {
        (2, "blank_title"), (3, "invalid_category"), (5, "not_found")}


def test_ingest_creates_routed_assigned_tickets(spark):
    subs = spark.createDataFrame(
        [(1, ts("2024-03-18 08:00"), "  Laptop  ", None, "IT_SUPPORT", "HIGH", "u1", None, None),
         (2, ts("2024-03-18 09:00"), "\t", None, "IT_SUPPORT", "HIGH", "u1", None, None),
         (3, ts("2024-03-18 10:00"), "Chair", None, "FACILITIES", "LOW", "ghost", None, None),
         (4, ts("2024-03-18 11:00"), "Payslip", None, "HR_REQUEST", "LOW", "u1", None, "nope")],
        "seq bigint, at timestamp, title string, description string, category string, priority string, "
        "requester_id string, assigned_to_id string, department_id string")
    reqs = tickets(spark, dict(id="old", created_at="2024-01-01 00:00", updated_at="2024-01-01 00:00"))
    created, rejected = lifecycle.ingest_requests(subs, _tables(spark, reqs), policies(spark, resolution=8))
    rows = created.collect()
    assert len(rows) == 1
    t = rows[0]
    assert (t.title, t.status, t.department_id, t.assigned_to_id) == ("Laptop", "ASSIGNED", "d-it", "A")
    assert t.sla_deadline == ts("2024-03-18 16:00").replace(tzinfo=None)
    assert {(r.seq, r.reason) for r in rejected.collect()} == {
        (2, "blank_title"), (3, "unknown_requester"), (4, "unknown_department")}


def test_role_change_releases_and_reassigns_tickets(spark):
    people = users(spark, dict(id="u1"),
                   dict(id="A", role="AGENT", department_name="IT", created_at="2023-01-01 00:00"),
                   dict(id="B", role="AGENT", department_name="IT", created_at="2023-02-01 00:00"))
    reqs = tickets(spark, dict(id="t1", status="IN_PROGRESS", assigned_to_id="A", department_id="d-it",
                               created_at="2024-01-01 00:00", updated_at="2024-01-01 00:00"),
                   dict(id="t2", status="CLOSED", assigned_to_id="A", department_id="d-it",
                        resolved_at="2024-01-02 00:00", created_at="2024-01-01 00:00", updated_at="2024-01-02 00:00"))
    changes = spark.createDataFrame(
        [(1, ts("2024-02-01 00:00"), "A", "ROLE", "USER"), (2, ts("2024-02-01 00:00"), "u1", "ROLE", "manager")],
        "seq bigint, at timestamp, user_id string, change string, new_role string")
    new_users, out, rejected = lifecycle.apply_role_changes(changes, _tables(spark, reqs, people))
    assert {r.id: r.role for r in new_users.collect()}["A"] == "USER"
    assert {r.id: r.assigned_to_id for r in out.collect()} == {"t1": "B", "t2": "B"}
    assert [(r.seq, r.reason) for r in rejected.collect()] == [(2, "invalid_role")]


def test_losing_the_agent_role_for_a_moment_releases_tickets(spark):
    reqs = tickets(spark, dict(id="t1", status="ASSIGNED", assigned_to_id="A", department_id="d-it"),
                   dict(id="t2", status="ASSIGNED", assigned_to_id="A"))
    people = users(spark, dict(id="A", role="AGENT", department_name="IT"))
    changes = spark.createDataFrame(
        [(1, ts("2024-01-02 10:00"), "A", "ROLE", "USER"), (2, ts("2024-01-02 11:00"), "A", "ROLE", "AGENT")],
        "seq bigint, at timestamp, user_id string, change string, new_role string")
    new_users, out, _ = lifecycle.apply_role_changes(changes, _tables(spark, reqs, people))
    assert [r.role for r in new_users.collect()] == ["AGENT"]
    assert {r.id: r.assigned_to_id for r in out.collect()} == {"t1": "A", "t2": None}


def test_outbox_and_sweep(spark):
    reqs = tickets(spark, dict(id="t1", status="CLOSED", requester_id="u1", assigned_to_id="ghost",
                               sla_deadline="2024-01-01 00:00", resolved_at="2023-12-31 00:00",
                               created_at="2023-12-30 00:00", updated_at="2023-12-31 00:00"),
                   dict(id="t2", status="RESOLVED", sla_deadline="2024-01-01 00:00", resolved_at="2024-01-02 00:00",
                        created_at="2023-12-30 00:00", updated_at="2024-01-02 00:00"),
                   dict(id="t3", status="OPEN", is_sla_breached=None, sla_deadline="2024-01-01 00:00",
                        created_at="2023-12-30 00:00", updated_at="2023-12-30 00:00"))
    people = users(spark, dict(id="u1"))
    rows = lifecycle.notification_outbox(reqs, people, ts("2024-02-01 00:00")).collect()
    assert [(r.request_id, r.recipient_role) for r in rows] == [("t1", "requester")]
    swept = lifecycle.sweep(reqs, ts("2024-02-01 00:00"))
    flags = {r.id: r.is_sla_breached for r in swept.collect()}
    assert flags == {"t1": True, "t2": False, "t3": None}
    again = lifecycle.sweep(swept, ts("2024-02-01 00:00"))
    assert again.exceptAll(swept).count() == 0
