"""Business-hours and SLA jobs over a data folder: office hours, deadlines, the SLA clock,
flag audits and the breach sweep."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_AS_OF, DEFAULT_CALENDAR, BusinessCalendar
from deskpulse.functions import calendar as cal_fns
from deskpulse.operators import sla
from deskpulse.plans.reporting import valid_policies, valid_tickets
from deskpulse.plans.sql_common import AS_OF, VALID_POLICIES, VALID_TICKETS, with_ctes
from deskpulse.session import run_dir
from deskpulse.sources.sinks import write_tickets
from deskpulse.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


FLAG_WORKING_HOURS_SQL = """
SELECT id, created_at,
  isodow(created_at AT TIME ZONE 'UTC') <= 5
  AND CAST(created_at AT TIME ZONE 'UTC' AS TIME) >= TIME '07:30:00'
  AND CAST(created_at AT TIME ZONE 'UTC' AS TIME) < TIME '16:30:00' AS in_working_hours
FROM service_requests
"""


def flag_working_hours(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Whether each ticket was created inside office hours."""
    return _requests(spark, data_dir).select(
        "id", "created_at", cal_fns.in_working_hours("created_at", cal).alias("in_working_hours"))


NEXT_WORKING_START_SQL = """
WITH t AS (SELECT id, created_at, created_at AT TIME ZONE 'UTC' AS local FROM service_requests)
SELECT id, CASE
  WHEN isodow(local) <= 5 AND CAST(local AS TIME) >= TIME '07:30:00' AND CAST(local AS TIME) < TIME '16:30:00'
    THEN created_at
  WHEN isodow(local) <= 5 AND CAST(local AS TIME) < TIME '07:30:00'
    THEN (CAST(local AS DATE) + INTERVAL 7 HOUR + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC'
  ELSE (CAST(local AS DATE) + INTERVAL (CASE isodow(local) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END) DAY
        + INTERVAL 7 HOUR + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC'
  END AS clock_start
FROM t
"""


def next_working_start(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """When each ticket's SLA clock starts."""
    rows = _requests(spark, data_dir).select("id", "created_at")
    return cal_fns.with_next_working_start(rows, "created_at", "clock_start", cal).select("id", "clock_start")


# A day-by-day statement of business hours: one row per calendar day a ticket spans, the
# overlap of that day's office hours with the ticket's lifetime, floored to minutes.
BUSINESS_HOURS_BETWEEN_SQL = """
WITH t AS (
  SELECT id, created_at AS s, resolved_at AS e FROM service_requests
  WHERE created_at IS NOT NULL AND resolved_at IS NOT NULL
), days AS (
  SELECT id, s, e, unnest(generate_series(CAST(s AT TIME ZONE 'UTC' AS DATE),
                                          CAST(e AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY)) AS d
  FROM t WHERE e > s
), parts AS (
  SELECT id, CASE WHEN isodow(d) <= 5 THEN greatest(0, floor((
      epoch_us(least(e, (CAST(d AS DATE) + INTERVAL 16 HOUR + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC'))
    - epoch_us(greatest(s, (CAST(d AS DATE) + INTERVAL 7 HOUR + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC'))
  ) / 60e6)) ELSE 0 END AS minutes
  FROM days
)
SELECT t.id, CAST(coalesce(floor(sum(p.minutes) / 60), 0) AS BIGINT) AS business_hours
FROM t LEFT JOIN parts p USING (id) GROUP BY t.id
"""


def business_hours_between(spark: SparkSession, data_dir: str,
                           cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Whole business hours from creation to resolution of each resolved ticket."""
    rows = _requests(spark, data_dir).filter(F.col("created_at").isNotNull() & F.col("resolved_at").isNotNull())
    return cal_fns.with_business_hours_between(
        rows.select("id", "created_at", "resolved_at"), "created_at", "resolved_at", "business_hours", cal,
    ).select("id", "business_hours")


ATTACH_POLICY_SQL = with_ctes(VALID_TICKETS, VALID_POLICIES) + """
, pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY category, priority ORDER BY created_at NULLS LAST, id) AS rn
    FROM valid_policies) WHERE rn = 1
)
SELECT v.id, p.response_time_hours, p.resolution_time_hours,
  CASE WHEN p.id IS NULL THEN 'missing_policy' END AS reject_reason
FROM valid v LEFT JOIN pick p ON p.category = v.category AND p.priority = v.priority
"""


def attach_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target hours of each valid ticket's policy, or a rejection."""
    return sla.attach_policy(valid_tickets(spark, data_dir), valid_policies(spark, data_dir)).select(
        "id", "response_time_hours", "resolution_time_hours", "reject_reason")


def _timed(spark: SparkSession, data_dir: str, cal: BusinessCalendar) -> DataFrame:
    return sla.with_deadlines(sla.with_policy(valid_tickets(spark, data_dir), valid_policies(spark, data_dir)), cal)


def add_business_hours(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """First-response due time of each valid ticket, in business hours."""
    return _timed(spark, data_dir, cal).select("id", "response_due_at")


def sla_deadlines(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Business-hours resolution deadline of each valid ticket."""
    return _timed(spark, data_dir, cal).select("id", F.col("expected_deadline").alias("sla_deadline"))


SLA_CLOCK_SQL = with_ctes(VALID_TICKETS) + f"""
SELECT id,
  floor((epoch_us(first_response_at) - epoch_us(created_at)) / 60e6) / 60.0 AS response_hours,
  floor((epoch_us(resolved_at) - epoch_us(created_at)) / 60e6) / 60.0 AS resolution_hours,
  coalesce({AS_OF} > sla_deadline, false) AS is_past_deadline
FROM valid
"""


def sla_clock(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Response and resolution durations of valid tickets, and whether the deadline passed."""
    return sla.sla_clock(valid_tickets(spark, data_dir), as_of)


def business_hours_resolution(spark: SparkSession, data_dir: str,
                              cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Mean business hours to resolve, and the share resolved by the business-hours deadline."""
    return sla.business_hours_resolution(valid_tickets(spark, data_dir), valid_policies(spark, data_dir), cal)


def deadline_drift(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Stored deadline against the policy's business-hours deadline, in minutes."""
    return sla.deadline_drift(valid_tickets(spark, data_dir), valid_policies(spark, data_dir), cal)


BREACH_FLAG_AUDIT_SQL = with_ctes(VALID_TICKETS) + f"""
SELECT * FROM (
  SELECT id, CASE
    WHEN coalesce(is_sla_breached, false) AND resolved_at IS NOT NULL AND sla_deadline IS NOT NULL
         AND resolved_at <= sla_deadline THEN 'flagged_on_time'
    WHEN NOT coalesce(is_sla_breached, false) AND resolved_at > sla_deadline THEN 'late_unflagged'
    WHEN NOT coalesce(is_sla_breached, false) AND status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS')
         AND resolved_at IS NULL AND sla_deadline <= {AS_OF} THEN 'overdue_unflagged'
    END AS mismatch, status, sla_deadline, resolved_at
  FROM valid
) WHERE mismatch IS NOT NULL
"""


def breach_flag_audit(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Valid tickets whose stored breach flag disagrees with their timestamps."""
    return sla.breach_flag_audit(valid_tickets(spark, data_dir), as_of)


SWEEP_BREACHES_SQL = f"""
SELECT id, sla_deadline, status, requester_id, assigned_to_id FROM service_requests
WHERE is_sla_breached = false AND sla_deadline <= {AS_OF} AND status IS NOT NULL AND status <> 'RESOLVED'
"""


def sweep_breaches(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   include_closed: bool = True, target: str | None = None) -> DataFrame:
    """Flag overdue tickets, write the updated snapshot and return the newly flagged ones.

    The snapshot goes to ``target``, by default a new folder under the shared folder.
    """
    updated, newly = sla.sweep_breaches(_requests(spark, data_dir), as_of, include_closed)
    path = target or os.path.join(run_dir(spark, "sweep_breaches"), "service_requests")
    write_tickets(updated, path)
    return newly


def first_response_compliance(spark: SparkSession, data_dir: str,
                              cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """First responses within the policy's response hours, in business hours, per category and priority."""
    return sla.first_response_compliance(valid_tickets(spark, data_dir), valid_policies(spark, data_dir), cal)


# Business hours from creation to the report instant, day by day, then bucketed in working days.
ACTIVE_BACKLOG_AGE_SQL = f"""
WITH t AS (
  SELECT id, department_id, assigned_to_id, created_at AS s, {AS_OF} AS e FROM service_requests
  WHERE status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS') AND created_at IS NOT NULL
), days AS (
  SELECT id, s, e, unnest(generate_series(CAST(s AT TIME ZONE 'UTC' AS DATE),
                                          CAST(e AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY)) AS d
  FROM t WHERE e > s
), parts AS (
  SELECT id, CASE WHEN isodow(d) <= 5 THEN greatest(0, floor((
      epoch_us(least(e, (CAST(d AS DATE) + INTERVAL 16 HOUR + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC'))
    - epoch_us(greatest(s, (CAST(d AS DATE) + INTERVAL 7 HOUR + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC'))
  ) / 60e6)) ELSE 0 END AS minutes
  FROM days
), aged AS (
  SELECT t.id, t.department_id, t.assigned_to_id, coalesce(floor(sum(p.minutes) / 60), 0) AS h
  FROM t LEFT JOIN parts p USING (id) GROUP BY t.id, t.department_id, t.assigned_to_id
)
SELECT department_id, assigned_to_id,
  CASE WHEN h < 9 THEN 'under_1_day' WHEN h < 45 THEN '1_to_5_days' WHEN h < 180 THEN '5_to_20_days'
       ELSE '20_days_or_more' END AS age_bucket,
  CAST(count(*) AS BIGINT) AS tickets
FROM aged GROUP BY ALL
"""


def active_backlog_age(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Active tickets per department, assignee and age in working days at ``as_of``."""
    return sla.active_backlog_age(_requests(spark, data_dir), as_of, cal)
