"""Dashboard and list jobs over a data folder.

The weekly reports these read are computed from the tickets at ``as_of`` in the same plan, so a
job always reflects the data it is given; ``*_SQL`` constants state the expected result in DuckDB.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import DEFAULT_AS_OF
from deskpulse.operators import dashboards, reports, search, sla
from deskpulse.plans.reporting import valid_policies, valid_tickets
from deskpulse.plans.sql_common import AS_OF, FACTS, VALID_POLICIES, VALID_TICKETS, with_ctes
from deskpulse.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def performance_report(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       weeks: int | None = None) -> DataFrame:
    """The weekly agent report, of all weeks or the latest ones only."""
    tickets = valid_tickets(spark, data_dir)
    if weeks is not None:
        tickets = reports.tickets_of_latest_weeks(tickets, "assigned_to_id", weeks)
    return reports.agent_performance(tickets, _users(spark, data_dir), as_of)


def workload_report(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    weeks: int | None = None) -> DataFrame:
    """The weekly department report, of all weeks or the latest ones only."""
    tickets = valid_tickets(spark, data_dir)
    if weeks is not None:
        tickets = reports.tickets_of_latest_weeks(tickets, "department_id", weeks)
    return reports.department_workload(tickets, read_table(spark, data_dir, "departments"), as_of)


# The weekly agent performance report, as a DuckDB common table expression named perf.
PERFORMANCE_CTE = f"""
perf AS (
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
)"""

# The weekly department workload report, as a DuckDB common table expression named work.
WORKLOAD_CTE = f"""
work AS (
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
)"""

ACTIVE_BREACH = "coalesce(is_sla_breached, false) AND status IS NOT NULL AND status NOT IN ('RESOLVED', 'CLOSED')"
AT_RISK = (f"is_sla_breached = false AND status IS NOT NULL AND status NOT IN ('RESOLVED', 'CLOSED') "
           f"AND sla_deadline BETWEEN {AS_OF} AND {AS_OF} + INTERVAL 2 HOUR")

ACTIVE_BREACHES_SQL = f"SELECT CAST(count_if({ACTIVE_BREACH}) AS BIGINT) AS active_breaches FROM service_requests"


def active_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of flagged tickets still being worked."""
    return dashboards.active_breaches(_requests(spark, data_dir))


ACTIVE_BREACHES_BY_AGENT_SQL = f"""
SELECT assigned_to_id AS agent_id, CAST(count(*) AS BIGINT) AS active_breaches
FROM service_requests WHERE {ACTIVE_BREACH} AND assigned_to_id IS NOT NULL GROUP BY assigned_to_id
"""


def active_breaches_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, still-worked tickets per assignee."""
    return dashboards.active_breaches_by_agent(_requests(spark, data_dir))


AGENT_LOAD_SQL = """
SELECT u.id AS agent_id, CAST(count(r.id) AS BIGINT) AS active_tickets
FROM users u LEFT JOIN service_requests r
  ON r.assigned_to_id = u.id AND r.status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS')
WHERE u.role = 'AGENT' GROUP BY u.id
"""


def agent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tickets per agent, including agents with none."""
    return dashboards.agent_load(_requests(spark, data_dir), _users(spark, data_dir))


AGENT_LATEST_WEEK_SQL = with_ctes(VALID_TICKETS, FACTS, PERFORMANCE_CTE) + """
SELECT p.* FROM perf p
WHERE p.week_start = (SELECT max(q.week_start) FROM perf q WHERE q.agent_id = p.agent_id)
"""


def agent_latest_week(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each agent's own latest week of the performance report."""
    return dashboards.agent_latest_week(performance_report(spark, data_dir, as_of))


AGENT_TREND_SQL = with_ctes(VALID_TICKETS, FACTS, PERFORMANCE_CTE) + """
, ranked AS (
  SELECT agent_id, week_start, dense_rank() OVER (PARTITION BY agent_id ORDER BY week_start DESC) AS r
  FROM (SELECT DISTINCT agent_id, week_start FROM perf)
)
SELECT p.* FROM perf p JOIN ranked k USING (agent_id, week_start) WHERE k.r <= 4
"""


def agent_trend(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, weeks: int = 4) -> DataFrame:
    """Each agent's last four weeks with report data."""
    return dashboards.agent_trend(performance_report(spark, data_dir, as_of), weeks)


AGENT_LEADERBOARD_SQL = with_ctes(VALID_TICKETS, FACTS, PERFORMANCE_CTE) + """
SELECT agent_id, agent_name, week_start, tickets_assigned, tickets_resolved, avg_resolution_hours,
  sla_compliance_rate_pct,
  CAST(row_number() OVER (ORDER BY sla_compliance_rate_pct DESC, agent_id) AS INTEGER) AS position
FROM perf WHERE week_start = (SELECT max(week_start) FROM perf)
"""


def agent_leaderboard(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest week of the performance report, by compliance."""
    return dashboards.agent_leaderboard(performance_report(spark, data_dir, as_of, 1))


AGENT_HISTORY_SQL = with_ctes(VALID_TICKETS, FACTS, PERFORMANCE_CTE) + """
SELECT * FROM perf
WHERE week_start IN (SELECT DISTINCT week_start FROM perf ORDER BY week_start DESC LIMIT 2)
"""


def agent_history(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, weeks: int = 2) -> DataFrame:
    """Performance rows of the two latest weeks in the report."""
    return performance_report(spark, data_dir, as_of, weeks)


DEPARTMENT_LATEST_WEEK_SQL = with_ctes(VALID_TICKETS, FACTS, WORKLOAD_CTE) + """
SELECT * FROM work WHERE week_start = (SELECT max(week_start) FROM work)
"""


def department_latest_week(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Workload rows of the latest week in the report."""
    return workload_report(spark, data_dir, as_of, 1)


DEPARTMENT_HISTORY_SQL = with_ctes(VALID_TICKETS, FACTS, WORKLOAD_CTE) + """
SELECT * FROM work
WHERE week_start IN (SELECT DISTINCT week_start FROM work ORDER BY week_start DESC LIMIT 2)
"""


def department_history(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       weeks: int = 2) -> DataFrame:
    """Workload rows of the two latest weeks in the report."""
    return workload_report(spark, data_dir, as_of, weeks)


COMPLIANCE_BANDS_SQL = with_ctes(VALID_TICKETS, FACTS, PERFORMANCE_CTE) + """
SELECT agent_id, week_start, sla_compliance_rate_pct,
  CASE WHEN sla_compliance_rate_pct >= 90 THEN 'green' WHEN sla_compliance_rate_pct >= 70 THEN 'amber'
       ELSE 'red' END AS band
FROM perf
"""


def compliance_bands(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Colour band of every weekly agent performance row."""
    return dashboards.compliance_bands(performance_report(spark, data_dir, as_of))


AGENT_SCORECARD_SQL = with_ctes(VALID_TICKETS, FACTS, PERFORMANCE_CTE) + f"""
, latest AS (
  SELECT p.* FROM perf p WHERE p.week_start = (SELECT max(q.week_start) FROM perf q WHERE q.agent_id = p.agent_id)
), live AS (
  SELECT assigned_to_id AS agent_id, count_if({ACTIVE_BREACH}) AS active_breaches,
    count_if(coalesce({AT_RISK}, false)) AS at_risk
  FROM service_requests WHERE assigned_to_id IS NOT NULL GROUP BY assigned_to_id
)
SELECT u.id AS agent_id, l.week_start AS latest_week, l.week_start IS NOT NULL AS has_report_data,
  coalesce(l.tickets_assigned, 0) AS tickets_assigned, coalesce(l.tickets_resolved, 0) AS tickets_resolved,
  coalesce(l.avg_resolution_hours, 0.0) AS avg_resolution_hours,
  coalesce(l.sla_compliance_rate_pct, 0.0) AS sla_compliance_rate_pct,
  CAST(coalesce(v.active_breaches, 0) AS BIGINT) AS active_breaches, CAST(coalesce(v.at_risk, 0) AS BIGINT) AS at_risk
FROM users u LEFT JOIN latest l ON l.agent_id = u.id LEFT JOIN live v ON v.agent_id = u.id
WHERE u.role = 'AGENT'
"""


def agent_scorecard(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-agent dashboard card."""
    return dashboards.agent_scorecard(
        _users(spark, data_dir), performance_report(spark, data_dir, as_of), _requests(spark, data_dir), as_of)


ADMIN_KPIS_SQL = with_ctes(VALID_TICKETS, VALID_POLICIES, FACTS) + f"""
, grouped AS (
  SELECT category, priority, count(*) AS total, count_if(is_resolved) AS resolved,
    count_if(breached) AS breached, count_if(within_sla) AS within
  FROM facts GROUP BY category, priority
), m AS (
  SELECT coalesce(g.total, 0) AS total_tickets, coalesce(g.breached, 0) AS breached_tickets,
    coalesce(round_even((100.0 * g.within / nullif(g.resolved, 0)) * 100, 0) / 100, 0.0) AS rate
  FROM (SELECT DISTINCT category, priority FROM valid_policies) k
  LEFT JOIN grouped g USING (category, priority)
  WHERE EXISTS (SELECT 1 FROM valid)
)
SELECT CAST(coalesce(sum(total_tickets), 0) AS BIGINT) AS total_tickets,
  CAST(coalesce(sum(breached_tickets), 0) AS BIGINT) AS total_breached,
  CASE WHEN coalesce(sum(total_tickets), 0) > 0
    THEN floor(sum(rate * total_tickets) / sum(total_tickets) * 10 + 0.5) / 10 ELSE 0.0 END AS overall_compliance,
  (SELECT CAST(count_if({ACTIVE_BREACH}) AS BIGINT) FROM service_requests) AS active_breaches,
  (SELECT CAST(count_if(coalesce({AT_RISK}, false)) AS BIGINT) FROM service_requests) AS at_risk_count,
  CASE WHEN count(*) > 0 THEN {AS_OF} END AS last_refresh
FROM m
"""


def admin_kpis(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Admin headline figures from the SLA report and the live tickets."""
    metrics = reports.sla_metrics(valid_tickets(spark, data_dir), valid_policies(spark, data_dir), as_of)
    return dashboards.admin_kpis(metrics, _requests(spark, data_dir), as_of)


AGENT_SCHEDULE_SQL = f"""
WITH active AS (
  SELECT * FROM service_requests WHERE status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS')
), c AS (
  SELECT assigned_to_id AS agent_id, count(*) AS active_tickets,
    count_if(sla_deadline >= TIMESTAMPTZ '2026-06-29 00:00:00+00'
             AND sla_deadline < TIMESTAMPTZ '2026-07-06 00:00:00+00') AS due_this_week,
    count_if(sla_deadline < {AS_OF}) AS overdue
  FROM active WHERE assigned_to_id IS NOT NULL GROUP BY assigned_to_id
)
SELECT u.id AS agent_id, CAST(coalesce(active_tickets, 0) AS BIGINT) AS active_tickets,
  CAST(coalesce(due_this_week, 0) AS BIGINT) AS due_this_week, CAST(coalesce(overdue, 0) AS BIGINT) AS overdue,
  CAST(coalesce(active_tickets, 0) - coalesce(overdue, 0) AS BIGINT) AS on_track
FROM users u LEFT JOIN c ON c.agent_id = u.id WHERE u.role = 'AGENT'
"""


def agent_schedule(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per agent: active tickets due this week, overdue and on track."""
    return dashboards.agent_schedule(_requests(spark, data_dir), _users(spark, data_dir), as_of)


AGENT_ROSTER_SQL = with_ctes(VALID_TICKETS, FACTS, PERFORMANCE_CTE) + """
, latest AS (
  SELECT p.* FROM perf p WHERE p.week_start = (SELECT max(q.week_start) FROM perf q WHERE q.agent_id = p.agent_id)
)
SELECT u.id AS agent_id, u.name, u.email, u.is_active,
  (SELECT CAST(count(*) AS BIGINT) FROM service_requests r
    WHERE r.assigned_to_id = u.id AND r.status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS')) AS active_tickets,
  l.sla_compliance_rate_pct AS latest_compliance_pct
FROM users u LEFT JOIN latest l ON l.agent_id = u.id WHERE u.role = 'AGENT'
"""


def agent_roster(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every agent with active ticket count and latest compliance."""
    return dashboards.agent_roster(
        _users(spark, data_dir), _requests(spark, data_dir), performance_report(spark, data_dir, as_of))


AT_RISK_TICKETS_SQL = f"""
SELECT id, sla_deadline, status, assigned_to_id,
  row_number() OVER (ORDER BY sla_deadline, id) AS position
FROM service_requests WHERE {AT_RISK}
"""


def at_risk_tickets(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = 2) -> DataFrame:
    """Unflagged active tickets due within two hours, most urgent first."""
    return search.at_risk_tickets(_requests(spark, data_dir), as_of, hours)


PAST_DEADLINE_SQL = f"""
SELECT id, status, sla_deadline, resolved_at FROM service_requests
WHERE is_sla_breached = false AND sla_deadline <= {AS_OF} AND status IS NOT NULL AND status <> 'RESOLVED'
"""


def past_deadline(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Candidates of the breach sweep."""
    return sla.past_deadline(_requests(spark, data_dir), as_of)


CRITICAL_BACKLOG_SQL = """
SELECT id, title, status, assigned_to_id, created_at,
  row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position
FROM service_requests WHERE priority = 'CRITICAL' AND status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS')
"""


def critical_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active CRITICAL tickets, newest first."""
    return search.critical_backlog(_requests(spark, data_dir))


LATE_RESOLUTIONS_SQL = """
SELECT id, category, priority, sla_deadline, resolved_at, is_sla_breached,
  CAST(floor((epoch_us(resolved_at) - epoch_us(sla_deadline)) / 60e6) AS BIGINT) AS late_minutes
FROM service_requests
WHERE status IN ('RESOLVED', 'CLOSED') AND resolved_at > sla_deadline
"""


def late_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done tickets resolved after their deadline."""
    return sla.late_resolutions(_requests(spark, data_dir))


OPEN_QUEUE_SQL = """
SELECT r.id, r.title, r.priority, r.department_id, r.created_at, u.name AS requester_name,
  row_number() OVER (ORDER BY r.created_at NULLS LAST, r.id) AS position
FROM service_requests r LEFT JOIN users u ON u.id = r.requester_id
WHERE r.status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS') AND r.assigned_to_id IS NULL
"""


def open_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active unassigned tickets, oldest first."""
    return search.open_queue(_requests(spark, data_dir), _users(spark, data_dir))


REQUESTER_STATS_SQL = """
SELECT u.id AS user_id,
  CAST(count_if(r.status = 'OPEN') AS BIGINT) AS open_requests,
  CAST(count_if(r.status = 'RESOLVED') AS BIGINT) AS resolved_requests,
  CAST(count(r.id) AS BIGINT) AS total_requests
FROM users u LEFT JOIN service_requests r ON r.requester_id = u.id GROUP BY u.id
"""


def requester_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: OPEN, RESOLVED and total tickets raised."""
    return search.requester_stats(_requests(spark, data_dir), _users(spark, data_dir))


RECENT_REQUESTS_SQL = """
SELECT * FROM (
  SELECT requester_id, id, title, status, created_at,
    CAST(row_number() OVER (PARTITION BY requester_id ORDER BY created_at DESC NULLS LAST, id) AS INTEGER)
      AS position
  FROM service_requests WHERE requester_id IS NOT NULL
) WHERE position <= 5
"""


def recent_requests(spark: SparkSession, data_dir: str, limit: int | None = 5) -> DataFrame:
    """Each requester's five newest tickets."""
    return search.recent_requests(_requests(spark, data_dir), limit)


def requester_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ticket counts and the five newest tickets."""
    return search.requester_dashboard(_requests(spark, data_dir), _users(spark, data_dir))


PAGINATE_REQUESTS_SQL = """
WITH ordered AS (
  SELECT id, created_at, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position,
    count(*) OVER () AS total_items
  FROM service_requests
)
SELECT id, created_at, position, total_items, CAST(ceil(total_items / 10) AS BIGINT) AS total_pages,
  false AS has_previous, 1 < ceil(total_items / 10) AS has_next, CAST(1 AS BIGINT) AS first_item,
  CAST(least(10, total_items) AS BIGINT) AS last_item
FROM ordered WHERE position <= 10
"""


def paginate_requests(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the ticket list, newest first."""
    return search.paginate_requests(_requests(spark, data_dir), page, size)


SEARCH_REQUESTS_SQL = "SELECT id, title, status, priority, created_at FROM service_requests"


def search_requests(spark: SparkSession, data_dir: str, q: str | None = None, status: str | None = None,
                    priority: str | None = None, requester_id: str | None = None,
                    assigned_to_id: str | None = None, breached: bool = False) -> DataFrame:
    """Admin ticket search; with no filters every ticket."""
    return search.search_requests(_requests(spark, data_dir), _users(spark, data_dir), q, status, priority,
                                  requester_id, assigned_to_id, breached)


TICKET_SEARCH_PAGE_SQL = """
WITH found AS (
  SELECT r.*, u.name AS requester_name, a.name AS agent_name, d.name AS department_name,
    row_number() OVER (ORDER BY r.created_at DESC NULLS LAST, r.id) AS position, count(*) OVER () AS total_items
  FROM service_requests r LEFT JOIN users u ON u.id = r.requester_id LEFT JOIN users a ON a.id = r.assigned_to_id
  LEFT JOIN departments d ON d.id = r.department_id
  WHERE concat_ws(chr(10), r.title, u.name, u.email, a.name) ILIKE '%monitor%'
)
SELECT position, id, title, status, priority, created_at, requester_name, agent_name, department_name, total_items,
  CAST(ceil(total_items / 10) AS BIGINT) AS total_pages, false AS has_previous, total_items > 10 AS has_next
FROM found WHERE position <= 10
"""


def ticket_search_page(spark: SparkSession, data_dir: str, q: str | None = "monitor", page: int = 1, size: int = 10,
                       **filters) -> DataFrame:
    """One page of the admin ticket search, with names and paging totals."""
    return search.ticket_search_page(_requests(spark, data_dir), _users(spark, data_dir),
                                     read_table(spark, data_dir, "departments"), page, size, q=q, **filters)


SEARCH_USERS_SQL = """
SELECT id, name, email, role, created_at, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position
FROM users
"""


def search_users(spark: SparkSession, data_dir: str, q: str | None = None, role: str | None = None) -> DataFrame:
    """Admin user search; with no filters every user, newest first."""
    return search.search_users(_users(spark, data_dir), q, role)


VISIBLE_REQUESTS_SQL = """
SELECT u.id AS user_id, u.role,
  CASE WHEN u.role IN ('ADMIN', 'AGENT') THEN (SELECT count(*) FROM service_requests)
       ELSE (SELECT count(*) FROM service_requests r WHERE r.requester_id = u.id) END AS visible_tickets,
  (SELECT count(*) FROM service_requests r WHERE r.requester_id = u.id) AS own_tickets
FROM users u
"""


def visible_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: visible and own ticket counts."""
    return search.visible_requests(_requests(spark, data_dir), _users(spark, data_dir))
