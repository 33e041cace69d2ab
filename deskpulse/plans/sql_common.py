"""SQL fragments shared by the result statements of several jobs.

Each job module keeps a SQL statement of what it returns, written for DuckDB over views named
like the source tables; tests run those statements and compare them with the Spark jobs. These
fragments state the validation rules once for all of them.
"""

# Tickets passing every validation rule.
VALID_TICKETS = """
valid AS (
  SELECT * FROM service_requests
  WHERE category IN ('IT_SUPPORT', 'FACILITIES', 'HR_REQUEST')
    AND priority IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
    AND status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS', 'RESOLVED', 'CLOSED')
    AND id IS NOT NULL AND requester_id IS NOT NULL
    AND created_at IS NOT NULL AND updated_at IS NOT NULL
    AND NOT coalesce(resolved_at < created_at, false)
    AND NOT coalesce(first_response_at < created_at, false)
    AND NOT coalesce(closed_at < resolved_at, false)
    AND NOT (status IN ('RESOLVED', 'CLOSED') AND resolved_at IS NULL)
    AND NOT (status = 'OPEN' AND resolved_at IS NOT NULL)
)"""

# SLA policies passing every validation rule.
VALID_POLICIES = """
valid_policies AS (
  SELECT * FROM sla_policies
  WHERE category IN ('IT_SUPPORT', 'FACILITIES', 'HR_REQUEST')
    AND priority IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
    AND response_time_hours > 0 AND resolution_time_hours > 0
)"""

# Valid tickets with the facts every report uses.
FACTS = """
facts AS (
  SELECT *,
    status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS') AS is_open,
    status IN ('RESOLVED', 'CLOSED') AND resolved_at IS NOT NULL AS is_resolved,
    status IN ('RESOLVED', 'CLOSED') AND resolved_at IS NOT NULL
      AND coalesce(resolved_at <= sla_deadline, false) AS within_sla,
    CASE WHEN status IN ('RESOLVED', 'CLOSED') AND resolved_at IS NOT NULL
      THEN epoch_us(resolved_at) - epoch_us(created_at) END AS resolution_us,
    epoch_us(first_response_at) - epoch_us(created_at) AS response_us,
    CAST(date_trunc('week', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
    coalesce(is_sla_breached, false) AS breached
  FROM valid
)"""

AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
