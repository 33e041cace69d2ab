"""Streaming jobs over the ticket change feed, and the batch snapshot rebuild.

Each streaming job reads ``ticket_versions`` as a file stream with the declared schema, runs
until the files present are consumed (``availableNow``), and returns what its sink holds. The
checkpoint and outputs live under ``target`` (by default a new folder under the shared folder);
starting a job again with the same ``target`` resumes from its checkpoint.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_AS_OF
from deskpulse.plans.sql_common import AS_OF, FACTS, VALID_POLICIES, VALID_TICKETS, with_ctes
from deskpulse.session import run_dir
from deskpulse.sources.schemas import SLA_METRICS, TICKET_VERSIONS
from deskpulse.sources.sinks import read_report, write_tickets
from deskpulse.sources.tables import load_tables, read_table, table_path
from deskpulse.streaming import alerts, feedlog, reports, status_updates, trends
from deskpulse.streaming.versions import latest_versions

ALERTS = ("id string, alert_at timestamp, sla_deadline timestamp, status string, requester_id string, "
          "assigned_to_id string")
OUTBOX = ("request_id string, changed_at timestamp, previous_status string, status string, title string, "
          "recipient_id string, recipient_email string")


def stream_source_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{source[:-1]}[{source[-1]}]"
    return source


def version_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(TICKET_VERSIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, source))


LATEST_TICKET_VERSIONS_SQL = """
SELECT id, title, description, category, priority, status, requester_id, assigned_to_id, department_id,
  sla_deadline, first_response_at, resolved_at, closed_at, is_sla_breached, created_at, updated_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM ticket_versions)
WHERE rn = 1
"""


def latest_ticket_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the current snapshot from the change feed and write it as a table."""
    path = os.path.join(target or run_dir(spark, "latest_ticket_versions"), "service_requests")
    write_tickets(latest_versions(read_table(spark, data_dir, "ticket_versions")), path)
    return spark.read.schema(TICKET_VERSIONS).parquet(path)


# The SLA report over the newest version of each ticket whose requester is a user; a policy
# table missing a valid pair fails as a whole, leaving the report empty.
STREAM_REPORTS_SQL = with_ctes(f"""
current AS (
  SELECT v.* FROM ({LATEST_TICKET_VERSIONS_SQL}) v JOIN users u ON u.id = v.requester_id
)""", VALID_TICKETS.replace("FROM service_requests", "FROM current"), VALID_POLICIES, FACTS) + f"""
, grouped AS (
  SELECT category, priority, count(*) AS total, count_if(is_resolved) AS resolved,
    count_if(breached) AS breached, count_if(within_sla) AS within,
    sum(resolution_us) AS res_sum, sum(response_us) AS resp_sum, count(response_us) AS resp_n
  FROM facts GROUP BY category, priority
)
SELECT k.category, k.priority,
  CAST(coalesce(g.total, 0) AS BIGINT) AS total_tickets,
  CAST(coalesce(g.resolved, 0) AS BIGINT) AS resolved_tickets,
  CAST(coalesce(g.breached, 0) AS BIGINT) AS breached_tickets,
  coalesce(round_even((100.0 * g.within / nullif(g.resolved, 0)) * 100, 0) / 100, 0.0) AS compliance_rate_pct,
  coalesce(round_even((g.res_sum / nullif(g.resolved, 0) / 3600e6) * 100, 0) / 100, 0.0) AS avg_resolution_hours,
  coalesce(round_even((g.resp_sum / nullif(g.resp_n, 0) / 3600e6) * 100, 0) / 100, 0.0) AS avg_response_hours,
  {AS_OF} AS last_updated_at
FROM (SELECT DISTINCT category, priority FROM valid_policies) k
LEFT JOIN grouped g USING (category, priority)
WHERE EXISTS (SELECT 1 FROM valid)
  AND (SELECT count(*) FROM (SELECT DISTINCT category, priority FROM valid_policies)) = 12
"""


def stream_reports(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   target: str | None = None) -> DataFrame:
    """Run the report stream over the feed and return the final SLA metrics table."""
    folder = target or run_dir(spark, "stream_reports")
    query = reports.start_report_stream(
        version_stream(spark, table_path(data_dir, "ticket_versions")), load_tables(spark, data_dir),
        os.path.join(folder, "tables"), os.path.join(folder, "checkpoint"), as_of)
    query.awaitTermination()
    return read_report(spark, os.path.join(folder, "tables", "analytics_sla_metrics"), SLA_METRICS)


STREAM_BREACH_ALERTS_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (id, updated_at) * FROM ticket_versions
), n AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_at,
    greatest(updated_at, sla_deadline) AS cand
  FROM v
), q AS (
  SELECT * FROM n
  WHERE sla_deadline IS NOT NULL AND status <> 'RESOLVED' AND is_sla_breached = false
    AND (next_at IS NULL OR cand < next_at) AND cand <= {AS_OF}
)
SELECT id, cand AS alert_at, sla_deadline, status, requester_id, assigned_to_id
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY cand) AS rn FROM q) WHERE rn = 1
"""


def stream_breach_alerts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         target: str | None = None) -> DataFrame:
    """Take in the feed as a stream, then release the alerts due by ``as_of``."""
    folder = target or run_dir(spark, "stream_breach_alerts")
    feedlog.drain(version_stream(spark, table_path(data_dir, "ticket_versions")), folder)
    alerts.release_alerts(spark, folder, as_of)
    return read_report(spark, os.path.join(folder, "alerts"), ALERTS)


STREAM_STATUS_UPDATES_SQL = """
WITH v AS (
  SELECT DISTINCT ON (id, updated_at) * FROM ticket_versions
), c AS (
  SELECT id AS request_id, updated_at AS changed_at,
    lag(status) OVER (PARTITION BY id ORDER BY updated_at) AS previous_status, status, title, requester_id,
    row_number() OVER (PARTITION BY id ORDER BY updated_at) AS rn
  FROM v
)
SELECT c.request_id, c.changed_at, c.previous_status, c.status, c.title, c.requester_id AS recipient_id,
  u.email AS recipient_email
FROM c JOIN users u ON u.id = c.requester_id
WHERE c.rn > 1 AND c.status IS DISTINCT FROM c.previous_status
"""


def stream_status_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Take in the feed as a stream, then append its status changes to an outbox and return it."""
    folder = target or run_dir(spark, "stream_status_updates")
    feedlog.drain(version_stream(spark, table_path(data_dir, "ticket_versions")), folder)
    status_updates.release_messages(spark, folder, read_table(spark, data_dir, "users"))
    return read_report(spark, os.path.join(folder, "outbox"), OUTBOX)


BREACH_TREND_SQL = """
WITH f AS (
  SELECT id, min(updated_at) AS t FROM ticket_versions WHERE is_sla_breached GROUP BY id
), v AS (
  SELECT DISTINCT ON (id, updated_at) id, updated_at, category, priority FROM ticket_versions
)
SELECT CAST(date_trunc('week', CAST(f.t AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start, v.category,
  v.priority, CAST(count(*) AS BIGINT) AS newly_breached
FROM f JOIN v ON v.id = f.id AND v.updated_at = f.t GROUP BY ALL
"""


def breach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of tickets first flagged as breached, from the change feed."""
    return trends.breach_trend(read_table(spark, data_dir, "ticket_versions"))
