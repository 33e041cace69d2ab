"""Replaying a history of changes: the final tickets and users, and how much each day writes."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq

from deskpulse.plans.replay import replay_history
from deskpulse.sources.schemas import SOURCE_SCHEMAS
from deskpulse.sources.tables import Tables
from helpers import policies, standard_departments, tickets, ts, users


def _changes(spark, name, *rows: dict):
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(ts(r["at"]) if f == "at" else r.get(f) for f in schema.names) for r in rows], schema)


def test_days_write_only_tickets_their_changes_reach_and_count_the_others(spark, tmp_path):
    made = dict(created_at="2026-06-01 09:00", updated_at="2026-06-01 09:00", status="IN_PROGRESS",
                department_id="d-it", category="IT_SUPPORT")
    reqs = tickets(
        spark,
        *[dict(made, id=i, assigned_to_id="A") for i in ("a1", "a2")],
        *[dict(made, id=i, assigned_to_id="B") for i in ("b1", "b2", "b3")],
        dict(made, id="c1", assigned_to_id="C"), dict(made, id="edited"), dict(made, id="asked", requester_id="u2"),
        dict(made, id="due1", sla_deadline="2026-07-01 12:00"), dict(made, id="due2", sla_deadline="2026-07-02 12:00"),
        dict(made, id="due3", sla_deadline="2026-07-09 12:00"),
        *[dict(made, id=f"other{i}", status="CLOSED") for i in range(100)],
    )
    people = users(spark, dict(id="u1"), dict(id="u2"), dict(id="u3"),
                   *[dict(id=i, role="AGENT", department_name="IT") for i in "ABC"])
    final = replay_history(
        Tables(reqs, people, standard_departments(spark), policies(spark)),
        _changes(spark, "submissions", dict(seq=1, at="2026-07-01 10:00", title="No sound", category="IT_SUPPORT",
                                            priority="LOW", requester_id="u1")),
        _changes(spark, "ticket_patches", dict(seq=1, at="2026-07-01 11:00", request_id="edited", title="Jam")),
        _changes(spark, "ticket_commands", dict(seq=1, at="2026-07-03 11:00", request_id="edited", command="ADVANCE")),
        _changes(spark, "user_changes",
                 dict(seq=1, at="2026-07-03 10:00", user_id="A", change="ROLE", new_role="USER"),
                 dict(seq=2, at="2026-07-03 10:00", user_id="u2", change="DELETE"),
                 dict(seq=3, at="2026-07-03 10:00", user_id="u3", change="DELETE"),
                 dict(seq=4, at="2026-07-03 10:00", user_id="u1", change="TOGGLE")),
        str(tmp_path))

    rows = {("new" if r.title == "No sound" else r.id): r for r in final.requests.collect()}
    assert len(rows) == 112 and final.requests.count() == 112
    assert (rows["edited"].title, rows["edited"].status) == ("Jam", "RESOLVED")
    # The new ticket goes to C (one ticket against two and three), then those of A to C and B.
    assert [rows[i].assigned_to_id for i in ("new", "a1", "a2", "b1", "c1")] == ["C", "C", "B", "B", "C"]
    # The first sweep after its deadline flags a ticket; there is none on 2 July.
    assert [(rows[i].is_sla_breached, rows[i].updated_at) for i in ("due1", "due2", "due3")] == [
        (True, ts("2026-07-02 00:00").replace(tzinfo=None)), (True, ts("2026-07-04 00:00").replace(tzinfo=None)),
        (False, ts("2026-06-01 09:00").replace(tzinfo=None))]
    assert {r.id: (r.role, r.is_active) for r in final.users.collect()} == {
        "u1": ("USER", False), "u2": ("USER", True), "A": ("USER", True), "B": ("AGENT", True), "C": ("AGENT", True)}

    steps = [f for f in Path(tmp_path).glob("day=*/step=*/service_requests/*.parquet") if os.path.getsize(f)]
    assert 0 < sum(pq.ParquetFile(f).metadata.num_rows for f in steps) < 20
