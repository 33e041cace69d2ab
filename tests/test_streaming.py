"""Streams over the change feed agree with their batch forms, across batches and restarts."""

from __future__ import annotations

import os
import re
import tempfile
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from deskpulse.plans import refresh, streams
from deskpulse.sources.sinks import current_version, read_report
from deskpulse.sources.tables import Tables, load_tables, read_table
from deskpulse.streaming import alerts, feedlog, status_updates
from deskpulse.streaming import reports as report_stream
from deskpulse.streaming.versions import latest_versions
from helpers import policies, standard_departments, tickets, ts, users


def _split_feed(spark, data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Write the feed as ``parts`` files in arrival order (the copy is made for the test)."""
    feed = read_table(spark, data_dir, "ticket_versions")
    folder = tempfile.mkdtemp(prefix="run-feed-")
    staged = []
    bounds = feed.selectExpr(f"percentile_approx(unix_micros(ingested_at), array({', '.join(str((i + 1) / parts) for i in range(parts - 1))})) AS b").collect()[0].b
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.filter(F.unix_micros("ingested_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.unix_micros("ingested_at") <= edges[i + 1])
        path = os.path.join(folder, "staged", f"part{i:03d}")
        part.coalesce(1).write.parquet(path)
        staged.append(path)
    return folder, staged


def _publish(staged: list[str], feed_dir: str, upto: int) -> None:
    os.makedirs(feed_dir, exist_ok=True)
    for i, path in enumerate(staged[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(feed_dir, f"p{i:03d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


@pytest.fixture(scope="module")
def feed(spark, sf_small):
    folder, staged = _split_feed(spark, sf_small, 4)
    return folder, staged


def test_latest_versions_ignore_arrival_order(spark, sf_small):
    feed = read_table(spark, sf_small, "ticket_versions")
    latest = latest_versions(feed)
    assert latest.count() == feed.select("id").distinct().count()
    shuffled = latest_versions(feed.unionByName(feed).orderBy(F.rand(5)))
    assert shuffled.exceptAll(latest).count() == 0


def _same(a, b):
    return Counter(a.collect()) == Counter(b.select(*a.columns).collect())


def _feed(spark, folder: str, name: str, *versions: dict) -> None:
    """Add a file of made-up versions to the feed folder; the first one arrives at its ``ingested_at``."""
    rows = tickets(spark, *[{"created_at": "2026-06-01 08:00", **{k: x for k, x in v.items() if k != "ingested_at"}}
                            for v in versions])
    arrived = F.lit(ts(versions[0].get("ingested_at", "2026-06-01 12:00")))
    path = os.path.join(tempfile.mkdtemp(prefix="run-part-"), "part")
    rows.withColumn("ingested_at", arrived).coalesce(1).write.parquet(path)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    os.link(os.path.join(path, part), os.path.join(folder, f"{name}.parquet"))


def _take_in(spark, feed_dir: str, folder: str) -> None:
    feedlog.drain(streams.version_stream(spark, feed_dir, max_files=1), folder)


def test_streams_in_parts_match_batch_forms_after_restart(spark, sf_small, feed):
    folder, staged = feed
    feed_dir = os.path.join(folder, "event_feed")
    target = tempfile.mkdtemp(prefix="run-events-")
    users_table = read_table(spark, sf_small, "users")
    as_of = ts("2026-07-01 00:00")
    _publish(staged[::-1], feed_dir, 2)  # the newest parts come first
    _take_in(spark, feed_dir, target)
    _publish(staged[::-1], feed_dir, 4)
    _take_in(spark, feed_dir, target)
    for _ in range(2):  # a second release adds nothing
        alerts.release_alerts(spark, target, as_of)
        status_updates.release_messages(spark, target, users_table)
    versions = read_table(spark, sf_small, "ticket_versions")
    assert _same(spark.read.parquet(os.path.join(target, "alerts")), alerts.breach_alerts(versions, as_of))
    expected = status_updates.with_recipients(status_updates.status_changes(versions), users_table)
    assert _same(spark.read.parquet(os.path.join(target, "outbox")), expected)


def test_alerts_fire_as_time_passes_without_new_versions(spark, tmp_path):
    feed_dir, target = str(tmp_path / "feed"), str(tmp_path / "target")
    _feed(spark, feed_dir, "a",
          {"id": "t1", "updated_at": "2026-06-01 09:00", "sla_deadline": "2026-06-05 09:00"},
          {"id": "t2", "updated_at": "2026-06-01 09:00", "sla_deadline": "2026-06-02 09:00"})
    _take_in(spark, feed_dir, target)

    def alerted(as_of: str) -> list[tuple]:
        alerts.release_alerts(spark, target, ts(as_of))
        return sorted((r.id, r.deadline) for r in spark.read.parquet(os.path.join(target, "alerts"))
                      .select("id", F.date_format("alert_at", "dd HH:mm").alias("deadline")).collect())

    assert alerted("2026-06-02 08:59") == []
    assert alerted("2026-06-02 09:00") == [("t2", "02 09:00")]
    assert alerted("2026-06-10 00:00") == [("t1", "05 09:00"), ("t2", "02 09:00")]


def test_alerts_heed_tied_and_late_versions(spark, tmp_path):
    feed_dir, target = str(tmp_path / "feed"), str(tmp_path / "target")
    due = {"sla_deadline": "2026-06-02 09:00"}
    _feed(spark, feed_dir, "a", {"id": "closed", "status": "CLOSED", "updated_at": "2026-06-04 09:00"})
    _feed(spark, feed_dir, "b", {"id": "tied", "updated_at": "2026-06-01 09:00", **due})
    _feed(spark, feed_dir, "c", {"id": "early", "updated_at": "2026-06-01 09:00", **due,
                                 "ingested_at": "2026-06-01 10:00"})
    _take_in(spark, feed_dir, target)
    alerts.release_alerts(spark, target, ts("2026-07-01 00:00"))
    _feed(spark, feed_dir, "d", {"id": "closed", "updated_at": "2026-06-01 09:00", **due})
    _take_in(spark, feed_dir, target)
    alerts.release_alerts(spark, target, ts("2026-07-01 00:00"))
    got = spark.read.parquet(os.path.join(target, "alerts")).select("id").collect()
    assert sorted(r.id for r in got) == ["closed", "early", "tied"]


def test_a_late_version_leaves_one_message(spark, tmp_path):
    feed_dir, target = str(tmp_path / "feed"), str(tmp_path / "target")
    people = users(spark, {"id": "u1"})
    _feed(spark, feed_dir, "a", {"id": "t", "updated_at": "2026-06-01 09:00"},
          {"id": "t", "status": "ASSIGNED", "updated_at": "2026-06-01 12:00"})
    _take_in(spark, feed_dir, target)
    status_updates.release_messages(spark, target, people, ts("2026-06-01 11:55"))
    _feed(spark, feed_dir, "b", {"id": "t", "status": "ASSIGNED", "updated_at": "2026-06-01 10:00"})
    _take_in(spark, feed_dir, target)
    status_updates.release_messages(spark, target, people, ts("2026-06-01 12:05"))
    got = spark.read.parquet(os.path.join(target, "outbox")).select(F.hour("changed_at"), "previous_status", "status")
    assert [tuple(r) for r in got.collect()] == [(10, "OPEN", "ASSIGNED")]


def test_many_small_batches_leave_few_files_and_quiet_releases_read_none(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feedlog, "FOLD_EVERY", 3)
    folder = str(tmp_path)
    versions = [tickets(spark, {"id": f"t{i}", "updated_at": "2026-06-01 09:00", "sla_deadline": f"2026-06-{10 + i} 09:00"}).withColumn(
        "ingested_at", F.col("updated_at")) for i in range(8)]
    for number, batch in enumerate(versions):
        for _ in range(2):  # each batch fails after its rows are kept, and runs again
            feedlog._keep(batch, number, folder)
    assert sorted(os.listdir(tmp_path / "merged")) == ["2", "5"]
    assert sorted(os.listdir(tmp_path / "arrived")) == ["3", "4", "5", "6", "7"]  # those of the last merge may be needed again
    assert sorted(r.id for r in feedlog.kept_versions(spark, folder).collect()) == [f"t{i}" for i in range(8)]
    alerts.release_alerts(spark, folder, ts("2026-06-12 09:00"))
    reads = []
    found = alerts.breach_alerts
    monkeypatch.setattr(alerts, "breach_alerts", lambda rows, until: reads.append(sorted(r.id for r in rows.collect())) or found(rows, until))
    alerts.release_alerts(spark, folder, ts("2026-06-13 08:59"))
    assert reads == []
    alerts.release_alerts(spark, folder, ts("2026-06-14 09:00"))
    assert reads == [["t3", "t4"]]
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "alerts")).collect()) == [f"t{i}" for i in range(5)]


def test_live_alerts_need_no_arrivals(spark, tmp_path):
    feed_dir, target = str(tmp_path / "feed"), str(tmp_path / "target")
    soon = datetime.now(timezone.utc) + timedelta(seconds=8)
    _feed(spark, feed_dir, "a", {"id": "t", "updated_at": "2026-06-01 09:00", "sla_deadline": soon})
    query = alerts.follow_alerts(streams.version_stream(spark, feed_dir), target, "1 second")
    try:
        for _ in range(60):
            time.sleep(1)
            rows = read_report(spark, os.path.join(target, "alerts"), streams.ALERTS).count()
            if rows:
                break
        assert rows == 1 and datetime.now(timezone.utc) >= soon
    finally:
        query.stop()


def _tables(spark, folder: str) -> dict[str, Counter]:
    schemas = {name: spark.read.parquet(os.path.join(folder, name, "versions", current_version(spark, os.path.join(folder, name)))).schema
               for name in refresh.REPORT_TABLES + refresh.QUARANTINE_TABLES}
    return {name: Counter(read_report(spark, os.path.join(folder, name), schema).collect()) for name, schema in schemas.items()}


def test_reports_follow_repeated_and_late_batches(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(report_stream, "FOLD_EVERY", 2)
    monkeypatch.setattr(report_stream, "BUCKETS", 4)
    feed, dimensions = read_table(spark, sf_small, "ticket_versions"), load_tables(spark, sf_small)
    parts = [feed.filter(F.pmod(F.xxhash64("id", "updated_at"), F.lit(5)) == i) for i in range(5)]
    for number, part in enumerate(parts):
        for _ in range(2):  # each batch fails after its tables are written, and runs again
            report_stream.apply_batch(part, number, dimensions, str(tmp_path / "stream"))
    current = latest_versions(feed).drop("ingested_at")
    refresh.refresh_reports(dimensions.replace(requests=current), str(tmp_path / "batch"), window_days=None)
    assert _tables(spark, str(tmp_path / "stream")) == _tables(spark, str(tmp_path / "batch"))


def test_a_batch_reads_only_the_buckets_of_its_tickets(spark, sf_small, tmp_path):
    store = report_stream.TicketStore(spark, str(tmp_path))
    feed = read_table(spark, sf_small, "ticket_versions").withColumn("known", F.lit(True))
    store.add(feed, 0)
    store.fold(0)
    ticket = feed.select("id").first().id
    newer, replaced = store.add(feed.filter(F.col("id") == ticket).withColumn("updated_at", F.expr("updated_at + INTERVAL 1 YEAR")), 1)
    assert [r.id for r in newer.collect()] == [r.id for r in replaced.collect()] == [ticket]
    bucket = newer.select(F.pmod(F.xxhash64("id"), F.lit(report_stream.BUCKETS))).first()[0]
    plan = store.before(1, [bucket])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = " + str(bucket), plan)


def test_stored_versions_are_looked_up_once_per_batch(spark, tmp_path):
    def versions(*rows: tuple[str, str | None]):
        made = tickets(spark, *[{"id": i, "created_at": "2026-06-01 08:00", "updated_at": at} for i, at in rows])
        return made.withColumns({"ingested_at": F.col("created_at"), "known": F.lit(True)})

    def moves(batch: int, *rows: tuple[str, str | None]) -> list[list[tuple]]:
        found = store.add(versions(*rows), batch)
        store.fold(batch)
        if batch:
            assert all(path.startswith(f"file://{store.staging(batch)}/") for frame in found for path in frame.inputFiles())
        return [sorted((r.id, r.day) for r in frame.select("id", F.dayofmonth("updated_at").alias("day")).collect()) for frame in found]

    store = report_stream.TicketStore(spark, str(tmp_path))
    assert moves(0, ("a", "2026-06-02 08:00"), ("b", "2026-06-05 08:00"), ("c", None)) == [[("a", 2), ("b", 5), ("c", None)], []]
    assert not os.path.exists(store.staging(0))  # new tickets are read where they were stored
    later = ("a", "2026-06-03 08:00"), ("a", "2026-06-03 08:00"), ("b", "2026-06-04 08:00"), ("d", "2026-06-06 08:00")
    assert moves(1, *later) == [[("a", 3), ("d", 6)], [("a", 2)]]


def test_a_report_that_loses_its_last_row_is_empty(spark, tmp_path):
    dimensions = Tables(tickets(spark), users(spark, {"id": "u1"}), standard_departments(spark), policies(spark))
    ticket = {"id": "a", "created_at": "2026-06-01 08:00", "sla_deadline": "2026-06-02 08:00", "assigned_to_id": "u1"}
    first = tickets(spark, {**ticket, "updated_at": "2026-06-01 08:00"})
    second = tickets(spark, {**ticket, "updated_at": "2026-06-01 09:00", "assigned_to_id": None})
    counts = []
    for number, batch in enumerate((first, second)):
        report_stream.apply_batch(batch.withColumn("ingested_at", F.col("updated_at")), number, dimensions, str(tmp_path))
        counts.append({name: sum(rows.values()) for name, rows in _tables(spark, str(tmp_path)).items()})
    assert [c["analytics_agent_performance"] for c in counts] == [1, 0]
    assert [c["analytics_sla_metrics"] for c in counts] == [12, 12] and [c["analytics_daily_volume"] for c in counts] == [1, 1]


def test_report_stream_equals_batch_refresh(spark, sf_small, feed):
    folder, staged = feed
    feed_dir = os.path.join(folder, "report_feed")
    target = tempfile.mkdtemp(prefix="run-reports-")
    def run():
        q = report_stream.start_report_stream(
            streams.version_stream(spark, feed_dir, max_files=1), load_tables(spark, sf_small),
            os.path.join(target, "tables"), os.path.join(target, "cp"))
        q.awaitTermination()

    # a first run over half the feed, then a restart from the checkpoint over the rest
    _publish(staged, feed_dir, 2)
    run()
    _publish(staged, feed_dir, 4)
    run()
    current = latest_versions(read_table(spark, sf_small, "ticket_versions")).drop("ingested_at")
    batch_dir = tempfile.mkdtemp(prefix="run-batch-")
    refresh.refresh_reports(load_tables(spark, sf_small).replace(requests=current), batch_dir, window_days=None)
    assert _tables(spark, os.path.join(target, "tables")) == _tables(spark, batch_dir)
