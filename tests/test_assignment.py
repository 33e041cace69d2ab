"""Least-loaded assignment: literal cases and bulk slots against a one-at-a-time loop."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deskpulse.operators import assignment
from helpers import departments, tickets, ts, users


def _agents(spark, specs):
    """specs: (id, department label, created) -> agent users."""
    return users(spark, *[dict(id=i, role="AGENT", department_name=label, created_at=created)
                          for i, label, created in specs])


def _load_tickets(loads: dict[str, int]):
    rows = []
    for agent, n in loads.items():
        for k in range(n):
            rows.append(dict(id=f"load-{agent}-{k}", status="IN_PROGRESS", assigned_to_id=agent,
                             department_id="d-it", created_at="2024-01-01 00:00", updated_at="2024-01-01 00:00"))
    return rows


def test_least_loaded_agent_prefers_lower_load_then_older_agent(spark):
    depts = departments(spark, ("d-it", "IT", "IT_SUPPORT"), ("d-hr", "HR", "HR_REQUEST"))
    people = _agents(spark, [("A", "it", "2024-01-03 00:00"), ("B", "IT", "2024-01-02 00:00"), ("C", "It", "2024-01-01 00:00")])
    for loads, expected in (({"A": 3, "C": 5}, "B"), ({"A": 3, "B": 3, "C": 3}, "C"), ({"A": 1, "B": 1, "C": 6}, "B")):
        reqs = tickets(spark, *_load_tickets(loads))
        got = {r.department_id: r for r in assignment.least_loaded_agent(reqs, people, depts).collect()}
        assert got["d-it"].agent_id == expected
        assert got["d-hr"].agent_id is None and got["d-hr"].active_tickets is None


def test_backlog_takes_slots_in_greedy_order(spark):
    depts = departments(spark, ("d-it", "IT", "IT_SUPPORT"))
    people = _agents(spark, [("A", "IT", "2024-01-01 00:00"), ("B", "IT", "2024-01-02 00:00"), ("C", "IT", "2024-01-03 00:00")])
    backlog = [dict(id=f"n{k}", status="OPEN", department_id="d-it", created_at=f"2024-02-01 0{k}:00",
                    updated_at=f"2024-02-01 0{k}:00") for k in range(6)]
    reqs = tickets(spark, *_load_tickets({"A": 3, "C": 3}), *backlog)
    pending = assignment.pending_backlog(reqs)
    out = assignment.assign_backlog(pending, reqs, people, depts, ts("2024-03-01 00:00")).orderBy("created_at")
    rows = out.collect()
    assert [r.assigned_to_id for r in rows] == ["B", "B", "B", "A", "B", "C"]
    assert all(r.status == "ASSIGNED" and r.first_response_at is not None for r in rows)


def test_no_agent_leaves_ticket_unchanged(spark):
    depts = departments(spark, ("d-it", "IT", "IT_SUPPORT"))
    reqs = tickets(spark, dict(id="x", status="OPEN", department_id="d-it", created_at="2024-01-01 00:00",
                               updated_at="2024-01-01 00:00"))
    row = assignment.assign_backlog(assignment.pending_backlog(reqs), reqs, users(spark, dict(id="u1")), depts
                                    ).collect()[0]
    assert row.assigned_to_id is None and row.status == "OPEN" and row.first_response_at is None


def greedy(loads: dict[str, int], created: dict[str, str], backlog: list[tuple[str, str, bool]]):
    """One ticket at a time: the least-loaded agent (then oldest, then smallest id) takes it."""
    loads = dict(loads)
    out = {}
    for tid, _, active in sorted([b for b in backlog if b[2]], key=lambda b: (b[1], b[0])):
        pick = min(loads, key=lambda a: (loads[a], created[a], a))
        out[tid] = pick
        loads[pick] += 1
    for tid, _, active in backlog:
        if not active:
            out[tid] = min(loads, key=lambda a: (loads[a], created[a], a))
    return out


def test_bulk_assignment_matches_one_at_a_time(spark):
    rng = random.Random(11)
    depts = departments(spark, ("d-it", "IT", "IT_SUPPORT"))
    for trial in range(4):
        n_agents = rng.randint(1, 6)
        agents = [f"a{i}" for i in range(n_agents)]
        created = {a: f"2024-01-{rng.randint(1, 3):02d} 00:00" for a in agents}
        loads = {a: rng.choice([0, 0, 1, 3, 7]) for a in agents}
        backlog = [(f"t{k:03d}", f"2024-02-{rng.randint(1, 9):02d} {rng.randint(0, 23):02d}:00",
                    rng.random() < 0.85) for k in range(rng.randint(1, 40))]
        people = _agents(spark, [(a, "IT", created[a]) for a in agents])
        rows = [dict(id=t, status="IN_PROGRESS" if active else "CLOSED", department_id="d-it", created_at=c,
                     updated_at=c, resolved_at=None if active else c) for t, c, active in backlog]
        reqs = tickets(spark, *_load_tickets(loads), *rows)
        pending = reqs.filter(F.col("id").startswith("t"))
        got = {r.id: r.assigned_to_id for r in
               assignment.assign_backlog(pending, reqs, people, depts).collect()}
        assert got == greedy(loads, created, backlog), trial


def test_route_requests(spark):
    depts = departments(spark, ("d-it", "IT", "IT_SUPPORT"), ("d-sec", "Security", None))
    subs = spark.createDataFrame(
        [(1, "IT_SUPPORT", None), (2, "IT_SUPPORT", "d-sec"), (3, "FACILITIES", None), (4, None, "nope"),
         (5, "it_support", None)],
        "seq bigint, category string, department_id string")
    got = {r.seq: (r.routed_department_id, r.route_reject_reason)
           for r in assignment.route_requests(subs, depts).collect()}
    assert got == {1: ("d-it", None), 2: ("d-sec", None), 3: (None, None), 4: (None, "unknown_department"),
                   5: (None, None)}


def test_workload_balance(spark):
    depts = departments(spark, ("d-it", "IT", "IT_SUPPORT"))
    people = _agents(spark, [("A", "IT", "2024-01-01 00:00"), ("B", "IT", "2024-01-02 00:00"),
                             ("C", "it", "2024-01-03 00:00")])
    reqs = tickets(spark, *_load_tickets({"A": 4, "B": 1}))
    row = assignment.agent_workload_balance(reqs, people, depts).collect()[0]
    assert (row.department_id, row.agents, row.min_active, row.max_active) == ("d-it", 3, 0, 4)
    assert row.mean_active == 1.67 and row.stddev_active == 1.7


def test_one_agent_s_done_tickets_and_repeated_ids(spark):
    """Most tickets are done and go to one agent; copies of a ticket are tickets of their own."""
    depts = departments(spark, ("d-it", "IT", "IT_SUPPORT"))
    people = _agents(spark, [("A", "IT", "2024-01-01 00:00"), ("B", "IT", "2024-01-02 00:00"), ("C", "IT", "2024-01-03 00:00")])
    common = dict(department_id="d-it", created_at="2024-02-01 00:00", updated_at="2024-02-01 00:00")
    done = [dict(id=f"done-{k}", status="CLOSED", resolved_at="2024-02-02 00:00", **common) for k in range(200)]
    copies = [dict(id="same", status="OPEN", **common), dict(id="same", status="OPEN", **common),
              dict(id="same", status="RESOLVED", resolved_at="2024-02-02 00:00", **common)]
    pending = tickets(spark, *done, *copies)
    rows = assignment.assign_backlog(pending, tickets(spark, *_load_tickets({"A": 1})), people, depts).collect()
    assert len(rows) == 203
    assert {r.assigned_to_id for r in rows if r.id != "same"} == {"A"}  # A, B and C hold one each by then
    assert sorted((r.status, r.assigned_to_id) for r in rows if r.id == "same") == [
        ("ASSIGNED", "B"), ("ASSIGNED", "C"), ("RESOLVED", "A")]
