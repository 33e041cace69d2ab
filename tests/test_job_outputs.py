"""Jobs that must write tables write them, with the promised contents."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deskpulse.plans import changes, deadlines, people, refresh, reporting
from deskpulse.sources.sinks import KEPT_VERSIONS, current_version, publish_table, read_report
from deskpulse.sources.tables import read_table
from helpers import ts


def _dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_validation_writes_both_sides(spark):
    target = tempfile.mkdtemp(prefix="run-val-")
    reasons = reporting.validate_requests(spark, _dir(), target=target)
    valid = spark.read.parquet(os.path.join(target, "valid_requests"))
    invalid = spark.read.parquet(os.path.join(target, "analytics_invalid_requests"))
    assert valid.count() + invalid.count() == read_table(spark, _dir(), "service_requests").count()
    assert invalid.filter(F.col("quarantine_reason").isNull()).count() == 0
    assert reasons.filter(F.col("quarantine_reason").isNull()).count() == valid.count()


def test_sweep_writes_flagged_snapshot_once(spark):
    target = tempfile.mkdtemp(prefix="run-sweep-")
    as_of = ts("2026-07-01 00:00")
    newly = deadlines.sweep_breaches(spark, _dir(), as_of, target=os.path.join(target, "t"))
    ids = {r.id for r in newly.collect()}
    snap = spark.read.parquet(os.path.join(target, "t"))
    flagged = snap.filter(F.col("id").isin(*ids)) if ids else snap.limit(0)
    assert flagged.filter(~F.col("is_sla_breached") | (F.col("updated_at") != F.lit(as_of))).count() == 0
    assert snap.count() == read_table(spark, _dir(), "service_requests").count()


def test_refresh_writes_six_tables_and_reruns_the_same(spark):
    a, b = tempfile.mkdtemp(prefix="run-ra-"), tempfile.mkdtemp(prefix="run-rb-")
    first = refresh.refresh_reports_job(spark, _dir(), window_days=None, target=a)
    second = refresh.refresh_reports_job(spark, _dir(), window_days=None, target=b)
    assert first.exceptAll(second).count() == 0
    counts = {r.table_name: r.row_count for r in first.collect()}
    for name in refresh.REPORT_TABLES:
        x, y = (spark.read.parquet(os.path.join(folder, name, "versions", current_version(spark, os.path.join(folder, name)))) for folder in (a, b))
        assert x.count() == counts[name]
        assert x.exceptAll(y).count() == 0


def test_publish_keeps_old_table_when_new_result_is_empty(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-pub-"), "t")
    schema = spark.range(1).schema
    assert read_report(spark, target, schema).count() == 0
    assert publish_table(spark.range(3), target) == 3
    assert publish_table(spark.range(0), target) == 0
    assert read_report(spark, target, schema).count() == 3
    assert publish_table(spark.range(0), target, skip_empty=False) == 0
    assert read_report(spark, target, schema).count() == 0


def test_readers_see_whole_versions_only(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-pub-"), "t")
    schema = spark.range(1).schema
    publish_table(spark.range(3), target)
    reader = read_report(spark, target, schema)
    # a process that dies while it writes, or before the marker is set, leaves such a folder
    spark.range(9).write.parquet(os.path.join(target, "versions", "000000000002-broken"))
    assert read_report(spark, target, schema).count() == 3
    publish_table(spark.range(5), target)
    assert reader.count() == 3 and read_report(spark, target, schema).count() == 5
    for _ in range(4):
        publish_table(spark.range(6), target)
    assert len(os.listdir(os.path.join(target, "published"))) <= 2 * KEPT_VERSIONS  # local stores add a checksum file to each
    assert read_report(spark, target, schema).count() == 6


def test_toggle_and_delete_jobs_write_tables(spark):
    target = tempfile.mkdtemp(prefix="run-tog-")
    out = people.toggle_users(spark, _dir(), target=os.path.join(target, "users"))
    written = {r.id: r.is_active for r in spark.read.parquet(os.path.join(target, "users")).collect()}
    assert written == {r.id: r.is_active for r in out.collect()}
    folder = tempfile.mkdtemp(prefix="run-del-")
    outcomes = changes.apply_deletes(spark, _dir(), target=folder).collect()
    deleted = {r.target_id for r in outcomes if r.kind == "request" and r.outcome == "deleted"}
    left = {r.id for r in spark.read.parquet(os.path.join(folder, "service_requests")).collect()}
    assert not deleted & left
