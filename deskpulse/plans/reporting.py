"""Report jobs over a data folder: validation, facts and the four report tables.

Each job takes a session and the folder holding the source tables, scans what it needs with the
declared schemas and returns a lazy DataFrame. The ``*_SQL`` constants state, in DuckDB SQL over
views named like the source tables, what the job returns; tests compare the two.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_AS_OF
from deskpulse.operators import facts as facts_ops
from deskpulse.operators import reports, validation
from deskpulse.plans.sql_common import AS_OF, FACTS, VALID_POLICIES, VALID_TICKETS, with_ctes
from deskpulse.session import run_dir
from deskpulse.sources.sinks import stage_snapshot
from deskpulse.sources.tables import load_tables, read_stored, read_table


def valid_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.valid_requests(read_table(spark, data_dir, "service_requests"))


def valid_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.split_policies(read_table(spark, data_dir, "sla_policies"))[0]


SLA_METRICS_SQL = with_ctes(VALID_TICKETS, VALID_POLICIES, FACTS) + f"""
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
"""


def sla_metrics(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """SLA compliance per category and priority over all valid tickets."""
    return reports.sla_metrics(valid_tickets(spark, data_dir), valid_policies(spark, data_dir), as_of)


DAILY_VOLUME_SQL = f"""
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS report_date, category, priority, status,
  CAST(count(*) AS BIGINT) AS ticket_count, {AS_OF} AS last_updated_at
FROM service_requests GROUP BY ALL
"""


def daily_volume(spark: SparkSession, data_dir: str, since: datetime | None = None,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily ticket volume over raw tickets, all history unless ``since`` is given."""
    return reports.daily_volume(read_table(spark, data_dir, "service_requests"), since, as_of)


AGENT_PERFORMANCE_SQL = with_ctes(VALID_TICKETS, FACTS) + f"""
SELECT f.assigned_to_id AS agent_id, u.name AS agent_name, f.week_start,
  CAST(count(*) AS BIGINT) AS tickets_assigned,
  CAST(count_if(is_resolved) AS BIGINT) AS tickets_resolved,
  coalesce(round_even((sum(resolution_us) / nullif(count_if(is_resolved), 0) / 3600e6) * 100, 0) / 100, 0.0)
    AS avg_resolution_hours,
  coalesce(round_even((100.0 * count_if(within_sla) / nullif(count_if(is_resolved), 0)) * 100, 0) / 100, 0.0)
    AS sla_compliance_rate_pct,
  {AS_OF} AS last_updated_at
FROM facts f LEFT JOIN users u ON u.id = f.assigned_to_id
WHERE f.assigned_to_id IS NOT NULL
GROUP BY f.assigned_to_id, u.name, f.week_start
"""


def agent_performance(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weekly performance per assigned agent over all valid tickets."""
    return reports.agent_performance(valid_tickets(spark, data_dir), read_table(spark, data_dir, "users"), as_of)


DEPARTMENT_WORKLOAD_SQL = with_ctes(VALID_TICKETS, FACTS) + f"""
SELECT f.department_id, d.name AS department_name, f.week_start,
  CAST(count_if(is_open) AS BIGINT) AS open_tickets,
  CAST(count_if(is_resolved) AS BIGINT) AS resolved_tickets,
  CAST(count_if(breached) AS BIGINT) AS breached_tickets,
  coalesce(round_even((sum(resolution_us) / nullif(count_if(is_resolved), 0) / 3600e6) * 100, 0) / 100, 0.0)
    AS avg_resolution_hours,
  {AS_OF} AS last_updated_at
FROM facts f LEFT JOIN departments d ON d.id = f.department_id
WHERE f.department_id IS NOT NULL
GROUP BY f.department_id, d.name, f.week_start
"""


def department_workload(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weekly workload per routed department over all valid tickets."""
    return reports.department_workload(
        valid_tickets(spark, data_dir), read_table(spark, data_dir, "departments"), as_of)


TICKET_FACTS_SQL = with_ctes(VALID_TICKETS, FACTS) + """
SELECT id, is_open, is_resolved, within_sla AS resolved_within_sla,
  resolution_us / 3600e6 AS resolution_hours, response_us / 3600e6 AS response_hours,
  week_start, breached AS is_breached
FROM facts
"""


def ticket_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived facts of every valid ticket."""
    return facts_ops.ticket_facts(valid_tickets(spark, data_dir))


REQUEST_OVERVIEW_SQL = with_ctes(VALID_TICKETS, FACTS) + """
SELECT CASE WHEN grouping(category) = 0 THEN 'category'
            WHEN grouping(priority) = 0 THEN 'priority' ELSE 'all' END AS level,
  category, priority,
  CAST(count(*) AS BIGINT) AS total, CAST(count_if(is_open) AS BIGINT) AS active,
  CAST(count_if(is_resolved) AS BIGINT) AS resolved,
  coalesce(round_even((sum(resolution_us) / nullif(count_if(is_resolved), 0) / 3600e6) * 100, 0) / 100, 0.0)
    AS avg_resolution_hours,
  coalesce(round_even((100.0 * count_if(within_sla) / nullif(count_if(is_resolved), 0)) * 100, 0) / 100, 0.0)
    AS compliance_rate_pct
FROM facts GROUP BY GROUPING SETS ((), (category), (priority))
"""


def request_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket overview overall, by category and by priority."""
    return reports.request_overview(valid_tickets(spark, data_dir))


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per category and priority."""
    return reports.resolution_time_percentiles(valid_tickets(spark, data_dir))


VALIDATE_REQUESTS_SQL = """
SELECT id, CASE
  WHEN category IS NULL OR category NOT IN ('IT_SUPPORT', 'FACILITIES', 'HR_REQUEST') THEN 'invalid_category'
  WHEN priority IS NULL OR priority NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW') THEN 'invalid_priority'
  WHEN status IS NULL OR status NOT IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS', 'RESOLVED', 'CLOSED')
    THEN 'invalid_status'
  WHEN id IS NULL OR requester_id IS NULL OR created_at IS NULL OR updated_at IS NULL
    THEN 'null_in_required_field'
  WHEN resolved_at < created_at THEN 'resolved_at_before_created_at'
  WHEN first_response_at < created_at THEN 'first_response_at_before_created_at'
  WHEN closed_at < resolved_at THEN 'closed_at_before_resolved_at'
  WHEN status IN ('RESOLVED', 'CLOSED') AND resolved_at IS NULL THEN 'resolved_status_missing_resolved_at'
  WHEN status = 'OPEN' AND resolved_at IS NOT NULL THEN 'open_status_has_resolved_at'
  END AS quarantine_reason
FROM service_requests
"""


def validate_requests(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split tickets: valid rows go to ``valid_requests`` unchanged, rejected rows with all
    their columns and ``quarantine_reason`` to ``analytics_invalid_requests`` (below ``target``,
    by default a new folder under the shared folder). Returns each ticket's first broken rule."""
    raw = read_stored(spark, data_dir, "service_requests")
    annotated = validation.annotate_requests(validation.conform_requests(raw, keep_extra=True))
    folder = target or run_dir(spark, "validate_requests")
    staged = stage_snapshot(annotated, os.path.join(folder, "_annotated"))
    valid, invalid = validation.split_annotated(staged)
    valid.write.mode("errorifexists").parquet(os.path.join(folder, "valid_requests"))
    invalid.write.mode("errorifexists").parquet(os.path.join(folder, "analytics_invalid_requests"))
    return staged.select("id", "quarantine_reason")


VALIDATE_POLICIES_SQL = """
SELECT id, CASE
  WHEN category IS NULL OR category NOT IN ('IT_SUPPORT', 'FACILITIES', 'HR_REQUEST') THEN 'invalid_category'
  WHEN priority IS NULL OR priority NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW') THEN 'invalid_priority'
  WHEN response_time_hours IS NULL OR response_time_hours <= 0 THEN 'invalid_response_time_hours'
  WHEN resolution_time_hours IS NULL OR resolution_time_hours <= 0 THEN 'invalid_resolution_time_hours'
  END AS quarantine_reason
FROM sla_policies
"""


def validate_policies(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split SLA policies into ``valid_sla_policies`` and ``analytics_invalid_sla_policies``
    (below ``target``) and return each policy's first broken rule."""
    annotated = validation.annotate_policies(read_stored(spark, data_dir, "sla_policies"))
    folder = target or run_dir(spark, "validate_policies")
    valid, invalid = validation.split_annotated(annotated)
    valid.write.mode("errorifexists").parquet(os.path.join(folder, "valid_sla_policies"))
    invalid.write.mode("errorifexists").parquet(os.path.join(folder, "analytics_invalid_sla_policies"))
    return annotated.select("id", "quarantine_reason")


CONFORM_REQUESTS_SQL = """
SELECT id, title, category, priority, status, requester_id, sla_deadline, created_at, updated_at,
  is_sla_breached, first_response_at, resolved_at, closed_at, assigned_to_id, department_id,
  CAST(NULL AS VARCHAR) AS department_name, CAST(NULL AS VARCHAR) AS agent_name
FROM service_requests
"""


def conform_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket table conformed to the declared extract schema."""
    return validation.conform_requests(read_stored(spark, data_dir, "service_requests"))


REQUEST_WARNINGS_SQL = with_ctes(VALID_TICKETS) + """
SELECT * FROM (VALUES
  ('non_open_without_assignee', (SELECT count(*) FROM valid
     WHERE status IN ('ASSIGNED', 'IN_PROGRESS', 'RESOLVED', 'CLOSED') AND assigned_to_id IS NULL)),
  ('non_open_without_department', (SELECT count(*) FROM valid
     WHERE status IN ('ASSIGNED', 'IN_PROGRESS', 'RESOLVED', 'CLOSED') AND department_id IS NULL)),
  ('resolved_late_unflagged', (SELECT count(*) FROM valid
     WHERE resolved_at > sla_deadline AND NOT coalesce(is_sla_breached, false)))
) t(warning, ticket_count)
"""


def request_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of three non-fatal data problems among valid tickets."""
    return validation.request_warnings(valid_tickets(spark, data_dir))


MISSING_POLICY_PAIRS_SQL = with_ctes(VALID_POLICIES) + """
SELECT c.category, p.priority, CAST(count(v.id) AS BIGINT) AS valid_policies, count(v.id) = 0 AS missing
FROM (VALUES ('IT_SUPPORT'), ('FACILITIES'), ('HR_REQUEST')) c(category)
CROSS JOIN (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('LOW')) p(priority)
LEFT JOIN valid_policies v ON v.category = c.category AND v.priority = p.priority
GROUP BY c.category, p.priority
"""


def missing_policy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid policy count of each expected category and priority pair."""
    return validation.missing_policy_pairs(valid_policies(spark, data_dir))



CONSTRAINT_VIOLATIONS_SQL = """
WITH dup AS (
  SELECT 'service_requests' AS t, id FROM service_requests WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'users', id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'departments', id FROM departments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'sla_policies', id FROM sla_policies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
), v AS (
  SELECT t AS table_name, id AS row_id, 'duplicate_key' AS rule, 'id' AS column_name FROM dup
  UNION ALL SELECT 'users', id, 'duplicate_unique', 'email' FROM users
    WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'sla_policies', id, 'duplicate_unique', 'category,priority' FROM sla_policies p
    WHERE (category, priority) IN (SELECT (category, priority) FROM sla_policies
      WHERE category IS NOT NULL AND priority IS NOT NULL GROUP BY category, priority HAVING count(*) > 1)
  UNION ALL SELECT 'service_requests', id, 'missing_reference', 'requester_id' FROM service_requests
    WHERE requester_id IS NOT NULL AND requester_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_requests', id, 'missing_reference', 'assigned_to_id' FROM service_requests
    WHERE assigned_to_id IS NOT NULL AND assigned_to_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_requests', id, 'missing_reference', 'department_id' FROM service_requests
    WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
  UNION ALL SELECT 'users', id, 'missing_reference', 'department_id' FROM users
    WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
  UNION ALL SELECT 'service_requests', id, 'not_null', c FROM (
    SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN title IS NULL THEN 'title' END,
      CASE WHEN category IS NULL THEN 'category' END, CASE WHEN priority IS NULL THEN 'priority' END,
      CASE WHEN status IS NULL THEN 'status' END, CASE WHEN requester_id IS NULL THEN 'requester_id' END,
      CASE WHEN created_at IS NULL THEN 'created_at' END, CASE WHEN updated_at IS NULL THEN 'updated_at' END,
      CASE WHEN is_sla_breached IS NULL THEN 'is_sla_breached' END]) AS c FROM service_requests) WHERE c IS NOT NULL
  UNION ALL SELECT 'users', id, 'not_null', c FROM (
    SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN email IS NULL THEN 'email' END,
      CASE WHEN name IS NULL THEN 'name' END, CASE WHEN role IS NULL THEN 'role' END,
      CASE WHEN is_active IS NULL THEN 'is_active' END, CASE WHEN created_at IS NULL THEN 'created_at' END]) AS c
    FROM users) WHERE c IS NOT NULL
  UNION ALL SELECT 'departments', id, 'not_null', c FROM (
    SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END]) AS c
    FROM departments) WHERE c IS NOT NULL
  UNION ALL SELECT 'sla_policies', id, 'not_null', c FROM (
    SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN category IS NULL THEN 'category' END,
      CASE WHEN priority IS NULL THEN 'priority' END,
      CASE WHEN response_time_hours IS NULL THEN 'response_time_hours' END,
      CASE WHEN resolution_time_hours IS NULL THEN 'resolution_time_hours' END]) AS c FROM sla_policies)
    WHERE c IS NOT NULL
  UNION ALL SELECT 'service_requests', id, 'too_long', c FROM (
    SELECT id, unnest([CASE WHEN length(title) > 255 THEN 'title' END,
      CASE WHEN length(category) > 20 THEN 'category' END, CASE WHEN length(priority) > 10 THEN 'priority' END,
      CASE WHEN length(status) > 15 THEN 'status' END]) AS c FROM service_requests) WHERE c IS NOT NULL
  UNION ALL SELECT 'users', id, 'too_long', c FROM (
    SELECT id, unnest([CASE WHEN length(email) > 255 THEN 'email' END, CASE WHEN length(name) > 255 THEN 'name' END,
      CASE WHEN length(role) > 20 THEN 'role' END]) AS c FROM users) WHERE c IS NOT NULL
  UNION ALL SELECT 'departments', id, 'too_long', 'name' FROM departments WHERE length(name) > 100
)
SELECT DISTINCT * FROM v
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the operational store's declared rules, across the four tables."""
    t = load_tables(spark, data_dir)
    return validation.constraint_violations(t.requests, t.users, t.departments, t.policies)
