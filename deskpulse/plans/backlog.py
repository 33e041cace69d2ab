"""Jobs on the backlog: its history, waiting times, deadlines in danger, incidents, reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_AS_OF, TICKET_COLUMNS
from deskpulse.operators import backlog
from deskpulse.plans.reporting import valid_tickets
from deskpulse.plans.sql_common import AS_OF, VALID_TICKETS, with_ctes
from deskpulse.sources.tables import read_table

BACKLOG_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (id, updated_at) * FROM ticket_versions
), n AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_at FROM v
), d AS (
  SELECT CAST(unnest(generate_series(CAST(min(updated_at) AS DATE), CAST(max(updated_at) AS DATE), INTERVAL 1 DAY))
    AS DATE) AS report_date FROM v
), e AS (SELECT report_date, CAST(report_date + 1 AS TIMESTAMPTZ) AS midnight FROM d)
SELECT report_date, category, priority, count(*) AS active_tickets,
  count_if(assigned_to_id IS NULL)::BIGINT AS unassigned_tickets,
  count_if(coalesce(sla_deadline <= midnight, false))::BIGINT AS overdue_tickets
FROM e JOIN n ON updated_at < midnight AND (next_at IS NULL OR next_at >= midnight)
WHERE status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS') GROUP BY ALL
"""


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, unassigned and overdue tickets at the end of every day, from the change feed."""
    return backlog.backlog_history(read_table(spark, data_dir, "ticket_versions"))


TIME_IN_STATUS_SQL = """
WITH v AS (SELECT DISTINCT ON (id, updated_at) * FROM ticket_versions
), b AS (
  SELECT *, lag(status) OVER w AS before, row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
), s AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS ended
  FROM b WHERE n = 1 OR status IS DISTINCT FROM before
)
SELECT category, priority, status, count(*) AS stays, avg((epoch_us(ended) - epoch_us(updated_at)) / 3600e6) AS avg_hours,
  max((epoch_us(ended) - epoch_us(updated_at)) / 3600e6) AS max_hours
FROM s WHERE ended IS NOT NULL GROUP BY ALL
"""


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long tickets stay in each status before they move on."""
    return backlog.time_in_status(read_table(spark, data_dir, "ticket_versions"))


RECONCILE_SNAPSHOT_SQL = """
WITH f AS (
  SELECT * FROM ticket_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), j AS (
  SELECT s, f, coalesce(s.id, f.id) AS id FROM service_requests s FULL JOIN f ON s.id = f.id
)
""" + " UNION ALL ".join(
    f"""SELECT id, '{c}' AS column_name, 'changed' AS difference,
  CASE WHEN s.updated_at > f.updated_at THEN 'snapshot' WHEN s.updated_at < f.updated_at THEN 'feed' END AS newer_side
FROM j WHERE s.id IS NOT NULL AND f.id IS NOT NULL AND s.{c} IS DISTINCT FROM f.{c}
""" for c in TICKET_COLUMNS if c != "id") + """
UNION ALL SELECT id, 'id', CASE WHEN f.id IS NULL THEN 'missing_in_feed' ELSE 'missing_in_snapshot' END, NULL
FROM j WHERE s.id IS NULL OR f.id IS NULL
"""


def reconcile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the ticket snapshot and the newest versions in the change feed."""
    return backlog.reconcile_snapshot(
        read_table(spark, data_dir, "service_requests"), read_table(spark, data_dir, "ticket_versions"))


BREACH_FORECAST_SQL = with_ctes(VALID_TICKETS) + f"""
, h AS (
  SELECT category, priority, resolved_at - created_at AS took FROM valid
  WHERE status IN ('RESOLVED', 'CLOSED') AND resolved_at <= {AS_OF}
), c AS (
  SELECT v.id, any_value(v.sla_deadline) AS sla_deadline,
    count_if(epoch_us(v.created_at) + epoch_us(h.took) > epoch_us({AS_OF})) AS comparable,
    count_if(epoch_us(v.created_at) + epoch_us(h.took) > epoch_us(v.sla_deadline)) AS late
  FROM valid v LEFT JOIN h ON h.category = v.category AND h.priority = v.priority
  WHERE v.status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS') AND v.created_at <= {AS_OF} GROUP BY v.id
)
SELECT id, sla_deadline, CAST(comparable AS BIGINT) AS comparable_tickets,
  CASE WHEN sla_deadline <= {AS_OF} THEN 1.0 WHEN sla_deadline IS NOT NULL AND comparable > 0 THEN late / comparable END
    AS breach_risk
FROM c
"""


def breach_forecast(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The risk of each active ticket to miss its deadline."""
    return backlog.breach_forecast(valid_tickets(spark, data_dir), as_of)


GROUP_INCIDENTS_SQL = r"""
WITH t AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')) AS name FROM service_requests
), g AS (
  SELECT *, CASE WHEN created_at - lag(created_at) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begun
  FROM t WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY created_at, id)
), i AS (SELECT *, sum(begun) OVER (PARTITION BY name ORDER BY created_at, id) AS incident FROM g)
SELECT arg_min(id, (created_at, id)) AS first_ticket_id, count(*) AS tickets,
  count(DISTINCT requester_id) AS requesters,
  CAST(count_if(coalesce(status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS'), false)) AS BIGINT) AS active_tickets,
  min(created_at) AS started_at, max(created_at) AS last_at
FROM i GROUP BY name, incident
UNION ALL SELECT id, 1, CAST(requester_id IS NOT NULL AS BIGINT),
  CAST(coalesce(status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS'), false) AS BIGINT), NULL, NULL
FROM t WHERE created_at IS NULL
"""


def group_incidents(spark: SparkSession, data_dir: str, gap_hours: float = 24) -> DataFrame:
    """Tickets that report the same problem in quick succession, one row per incident."""
    return backlog.group_incidents(read_table(spark, data_dir, "service_requests"), timedelta(hours=gap_hours))
