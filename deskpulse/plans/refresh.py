"""The scheduled refresh: extract changed tickets, validate, quarantine and publish the reports.

One run reads the changed tickets once (the filter on ``updated_at`` reaches the Parquet scan),
stages the validated extract as files in the run folder, and derives the quarantine table and the
three ticket reports from those files, so the extract and its joins are computed once however
many tables consume it. The daily volume report reads the raw tickets separately, as the
service always has: it counts unvalidated rows by creation time.
"""

from __future__ import annotations

import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_AS_OF, DEFAULT_WINDOW_DAYS
from deskpulse.functions.timecols import ts_lit
from deskpulse.operators import reports, validation
from deskpulse.operators.dashboards import last_refresh as last_refresh_of
from deskpulse.operators.directory import enrich_requests
from deskpulse.session import run_dir
from deskpulse.sources.schemas import REPORT_SCHEMAS
from deskpulse.sources.sinks import publish_table, read_report, remove_own_folder, stage_snapshot
from deskpulse.sources.tables import Tables, absent_columns, load_tables, read_table
from deskpulse.plans.sql_common import AS_OF, FACTS, VALID_POLICIES, VALID_TICKETS, with_ctes

log = logging.getLogger(__name__)

REPORT_TABLES = (
    "analytics_sla_metrics", "analytics_daily_volume", "analytics_agent_performance",
    "analytics_department_workload",
)
QUARANTINE_TABLES = ("analytics_invalid_requests", "analytics_invalid_sla_policies")


def window_start(as_of: datetime, window_days: int | None) -> datetime | None:
    """Start of the trailing refresh window; None means all history."""
    return None if window_days is None else as_of - timedelta(days=window_days)


def extract_requests(tables: Tables, since: datetime | None) -> DataFrame:
    """Tickets changed strictly after ``since`` (all when None) with the three names attached.

    Tickets whose requester is not a known user drop out.
    """
    requests = tables.requests
    if since is not None:
        requests = requests.filter(F.col("updated_at") > ts_lit(since))
    return enrich_requests(requests, tables.users, tables.departments)


def validate_extract(extract: DataFrame) -> tuple[DataFrame | None, str | None]:
    """Annotate the extract with quarantine reasons, or report a data-set failure message."""
    try:
        conformed = validation.conform_requests(extract, keep_extra=True)
    except validation.DataValidationError as exc:
        return None, str(exc)
    return validation.annotate_requests(conformed), None


def validate_policy_table(policies: DataFrame) -> tuple[DataFrame | None, str | None]:
    """Annotate policies with quarantine reasons, or report a data-set failure message.

    The pair check reads at most twelve aggregated rows to the driver.
    """
    try:
        annotated = validation.annotate_policies(policies)
    except validation.DataValidationError as exc:
        return None, str(exc)
    valid = annotated.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    message = validation.missing_pairs_message(validation.missing_policy_pairs(valid))
    if message is not None:
        return None, message
    return annotated, None


def split_policy_table(policies: DataFrame, absent: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined policies; all are quarantined where the table fails as a whole."""
    annotated, error = validate_policy_table(policies.drop(*absent))
    if annotated is not None:
        return validation.split_annotated(annotated)
    return policies.limit(0), validation.quarantine_dataset(policies.drop(*absent), error)[1]


def refresh_reports(tables: Tables, target: str, as_of: datetime = DEFAULT_AS_OF,
                    window_days: int | None = DEFAULT_WINDOW_DAYS,
                    absent: dict[str, list[str]] | None = None) -> dict[str, int]:
    """Run one refresh into ``target`` and return the row count of each table written.

    The six tables are written concurrently; a failure writing a quarantine table is logged and
    the reports are still published. A report whose new result is empty leaves its previous
    table in place; the quarantine tables always hold this run's rejected rows only. ``absent``
    names the columns that the files of ``service_requests`` and ``sla_policies`` lack; where a
    required one is among them, all rows of that table are quarantined. Without the columns that place a ticket in the extract, that
    means all tickets.
    """
    since = window_start(as_of, window_days)
    staging = os.path.join(target, "_staging", uuid.uuid4().hex)

    absent = absent or {}
    no_requests, no_policies = absent.get("service_requests", []), absent.get("sla_policies", [])
    extract = tables.requests if {"requester_id", "updated_at"} & set(no_requests) else extract_requests(tables, since)
    annotated, request_error = validate_extract(extract.drop(*no_requests))
    if annotated is not None:
        annotated = stage_snapshot(annotated, os.path.join(staging, "validated"))
        valid_requests, invalid_requests = validation.split_annotated(annotated)
    else:
        _, invalid_requests = validation.quarantine_dataset(extract.drop(*no_requests), request_error)
        valid_requests = extract.limit(0)

    valid_policies, invalid_policies = split_policy_table(tables.policies, no_policies)
    counts = publish_reports(target, {
        "analytics_sla_metrics": reports.sla_metrics(valid_requests, valid_policies, as_of),
        "analytics_daily_volume": reports.daily_volume(tables.requests, since, as_of),
        "analytics_agent_performance": reports.agent_performance(valid_requests, tables.users, as_of),
        "analytics_department_workload": reports.department_workload(valid_requests, tables.departments, as_of),
        "analytics_invalid_requests": invalid_requests, "analytics_invalid_sla_policies": invalid_policies})
    remove_own_folder(tables.requests.sparkSession, staging)
    return counts


def publish_reports(target: str, frames: dict[str, DataFrame], skip_empty: bool = True) -> dict[str, int]:
    """Publish the six tables below ``target`` and return their row counts.

    With ``skip_empty`` a report without rows leaves its previous table in place; quarantine tables
    are always replaced. A quarantine table that cannot be written is logged and does not stop the
    others. The six are independent Spark jobs; submitting them from threads lets the scheduler
    overlap them instead of running one small job at a time.
    """

    def publish(name: str, frame: DataFrame) -> int:
        if name not in QUARANTINE_TABLES:
            return publish_table(frame, os.path.join(target, name), skip_empty)
        try:
            return publish_table(frame, os.path.join(target, name), skip_empty=False)
        except Exception:
            log.exception("writing %s failed; publishing the reports anyway", name)
            return frame.count()

    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(publish, name, frame) for name, frame in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def refresh_summary(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    order = REPORT_TABLES + QUARANTINE_TABLES
    return spark.createDataFrame([(n, int(counts.get(n, 0))) for n in order], "table_name string, row_count bigint")


# Row counts of the six tables a default refresh (7 days before as_of) writes. A policy table
# missing a valid (category, priority) pair is quarantined whole, and the SLA report is empty.
REFRESH_REPORTS_SQL = with_ctes(f"""
extract AS (
  SELECT r.* FROM service_requests r JOIN users u ON u.id = r.requester_id
  WHERE r.updated_at > {AS_OF} - INTERVAL 7 DAY
)""", VALID_TICKETS.replace("FROM service_requests", "FROM extract"), VALID_POLICIES, FACTS) + f"""
, complete AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT category, priority FROM valid_policies)) = 12 AS ok
)
SELECT 'analytics_sla_metrics' AS table_name,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM valid) AND (SELECT ok FROM complete) THEN 12 ELSE 0 END AS BIGINT)
    AS row_count
UNION ALL SELECT 'analytics_daily_volume', (SELECT count(*) FROM (
  SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE), category, priority, status FROM service_requests
  WHERE created_at >= {AS_OF} - INTERVAL 7 DAY))
UNION ALL SELECT 'analytics_agent_performance',
  (SELECT count(*) FROM (SELECT DISTINCT assigned_to_id, week_start FROM facts WHERE assigned_to_id IS NOT NULL))
UNION ALL SELECT 'analytics_department_workload',
  (SELECT count(*) FROM (SELECT DISTINCT department_id, week_start FROM facts WHERE department_id IS NOT NULL))
UNION ALL SELECT 'analytics_invalid_requests', (SELECT (SELECT count(*) FROM extract) - (SELECT count(*) FROM valid))
UNION ALL SELECT 'analytics_invalid_sla_policies',
  (SELECT CASE WHEN (SELECT ok FROM complete) THEN (SELECT count(*) FROM sla_policies) - (SELECT count(*)
   FROM valid_policies) ELSE (SELECT count(*) FROM sla_policies) END)
"""


def refresh_reports_job(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        window_days: int | None = DEFAULT_WINDOW_DAYS, target: str | None = None) -> DataFrame:
    """Refresh the six tables into ``target`` (by default a new folder under the shared folder)
    and return one row per table with its row count."""
    folder = target or run_dir(spark, "refresh_reports")
    absent = {name: absent_columns(spark, data_dir, name) for name in ("service_requests", "sla_policies")}
    counts = refresh_reports(load_tables(spark, data_dir), folder, as_of, window_days, absent)
    return refresh_summary(spark, counts)


def read_reports(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The four report tables of a refresh folder; missing ones read as empty tables."""
    return [read_report(spark, os.path.join(folder, name), REPORT_SCHEMAS[name]) for name in REPORT_TABLES]


LAST_REFRESH_SQL = f"SELECT {AS_OF} AS last_refresh"


def last_refresh(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 target: str | None = None) -> DataFrame:
    """Refresh over all history, then the latest ``last_updated_at`` across the report tables."""
    folder = target or run_dir(spark, "last_refresh")
    refresh_reports(load_tables(spark, data_dir), folder, as_of, None)
    return last_refresh_of(read_reports(spark, folder))


EXTRACT_REQUESTS_SQL = """
SELECT r.*, u.name AS requester_name, a.name AS agent_name, d.name AS department_name
FROM service_requests r JOIN users u ON u.id = r.requester_id
LEFT JOIN users a ON a.id = r.assigned_to_id LEFT JOIN departments d ON d.id = r.department_id
WHERE r.updated_at > TIMESTAMPTZ '2026-06-24 00:00:00+00'
"""


def extract_requests_job(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         since: datetime | None = None, target: str | None = None) -> DataFrame:
    """Tickets changed in the 7 days before ``as_of`` (or since ``since``), with names attached,
    staged once under ``target`` so several consumers read the same files."""
    start = since if since is not None else window_start(as_of, DEFAULT_WINDOW_DAYS)
    folder = target or run_dir(spark, "extract_requests")
    tables = load_tables(spark, data_dir)
    return stage_snapshot(extract_requests(tables, start), os.path.join(folder, "extract"))


def daily_volume_window(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        window_days: int | None = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """The daily volume report over the refresh window."""
    return reports.daily_volume(read_table(spark, data_dir, "service_requests"),
                                window_start(as_of, window_days), as_of)
