"""Jobs over users, departments and agent assignment."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_AS_OF
from deskpulse.operators import assignment, directory
from deskpulse.plans.reporting import valid_tickets
from deskpulse.session import run_dir, shared_dir
from deskpulse.sources.sinks import append_conformed, write_tickets
from deskpulse.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


ENRICH_REQUESTS_SQL = """
SELECT r.id, u.name AS requester_name, a.name AS agent_name, d.name AS department_name
FROM service_requests r JOIN users u ON u.id = r.requester_id
LEFT JOIN users a ON a.id = r.assigned_to_id LEFT JOIN departments d ON d.id = r.department_id
"""


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with requester, agent and department names."""
    return directory.enrich_requests(
        _t(spark, data_dir, "service_requests"), _t(spark, data_dir, "users"), _t(spark, data_dir, "departments"),
    ).select("id", "requester_name", "agent_name", "department_name")


ACTIVE_USER_DIRECTORY_SQL = """
SELECT u.id, u.email, u.role, CASE WHEN u.name IS NULL OR u.name = '' THEN u.full_name ELSE u.name END AS display_name,
  d.name AS department_name, d.category
FROM users u LEFT JOIN departments d ON d.id = u.department_id WHERE u.is_active
"""


def active_user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled users with display names and their department."""
    return directory.active_user_directory(_t(spark, data_dir, "users"), _t(spark, data_dir, "departments"))


USER_PROFILES_SQL = r"""
WITH t AS (
  SELECT id, role, regexp_replace(coalesce(name, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS n FROM users
), s AS (
  SELECT id, role, n, instr(n, ' ') AS sp FROM t
), p AS (
  SELECT id, role,
    CASE WHEN sp > 1 THEN substr(n, 1, sp - 1) ELSE n END AS first_name,
    CASE WHEN sp > 1 THEN substr(n, sp + 1) ELSE '' END AS last_name
  FROM s
)
SELECT id, first_name, last_name, coalesce(role, '') AS role_label,
  upper(substr(first_name, 1, 1) || substr(last_name, 1, 1)) AS initials
FROM p
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last names, initials and role label of every user."""
    return directory.user_profiles(_t(spark, data_dir, "users"))


NORMALIZE_USER_DEPARTMENTS_SQL = """
WITH m AS (
  SELECT id AS user_id, department_name,
    CASE upper(department_name) WHEN 'IT' THEN 'IT' WHEN 'HR' THEN 'HR' WHEN 'FACILITIES' THEN 'Facilities' END
      AS normalized_label
  FROM users
)
SELECT m.user_id, m.normalized_label, d.id AS department_id, d.category,
  CASE WHEN m.department_name IS NOT NULL AND m.normalized_label IS NULL THEN 'invalid_department' END
    AS reject_reason
FROM m LEFT JOIN departments d ON lower(d.name) = lower(m.normalized_label)
"""


def normalize_user_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' department labels mapped to the standard departments."""
    return directory.normalize_user_departments(_t(spark, data_dir, "users"), _t(spark, data_dir, "departments"))


LOOKUP_COMMAND_TARGETS_SQL = """
SELECT c.request_id, r.id IS NOT NULL AS found, r.status, r.assigned_to_id, CAST(c.n AS BIGINT) AS commands
FROM (SELECT request_id, count(*) AS n FROM ticket_commands GROUP BY request_id) c
LEFT JOIN service_requests r ON r.id = c.request_id
"""


def lookup_command_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets named by workflow commands, marking ids that match no ticket."""
    commands = _t(spark, data_dir, "ticket_commands")
    counts = commands.groupBy("request_id").agg(F.count(F.lit(1)).alias("commands"))
    found = directory.lookup_by_keys(
        commands, _t(spark, data_dir, "service_requests"), "request_id", "id", ("status", "assigned_to_id"))
    return found.join(counts, "request_id", "inner").select("request_id", "found", "status", "assigned_to_id",
                                                            "commands")


TOGGLE_USERS_SQL = """
SELECT u.id, CAST(coalesce(t.n, 0) AS BIGINT) AS toggles,
  CASE WHEN coalesce(t.n, 0) % 2 = 1 THEN NOT u.is_active ELSE u.is_active END AS is_active
FROM users u LEFT JOIN (SELECT user_id, count(*) AS n FROM user_changes WHERE change = 'TOGGLE' GROUP BY user_id) t
  ON t.user_id = u.id
"""


def toggle_users(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply account toggles, write the updated user table and return each user's outcome."""
    toggles = _t(spark, data_dir, "user_changes").filter(F.col("change") == "TOGGLE")
    updated = directory.toggle_users(_t(spark, data_dir, "users"), toggles)
    path = target or os.path.join(run_dir(spark, "toggle_users"), "users")
    updated.drop("toggles").write.mode("errorifexists").parquet(path)
    return updated.select("id", "toggles", "is_active")


INSERT_MISSING_DEPARTMENTS_SQL = """
SELECT name, category, false AS inserted FROM departments
UNION ALL
SELECT s.name, s.category, true FROM (VALUES ('IT', 'IT_SUPPORT'), ('HR', 'HR_REQUEST'), ('Facilities', 'FACILITIES'))
  s(name, category)
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE lower(d.name) = lower(s.name))
"""


def insert_missing_departments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the three standard departments idempotently into a department table below ``target``
    (a copy of the given one): only absent names are appended. Returns every department of the
    result with whether it was inserted."""
    folder = target or run_dir(spark, "insert_missing_departments")
    table = os.path.join(folder, "departments")
    source = _t(spark, data_dir, "departments")
    source.write.mode("errorifexists").parquet(table)
    current = spark.read.schema(source.schema).parquet(table)
    # Both sides are materialised before the append, so neither sees the appended rows.
    shared_dir(spark)
    existing = current.select("name", "category").checkpoint(eager=True)
    fresh = directory.new_standard_departments(current).checkpoint(eager=True)
    append_conformed(fresh, current, table)
    return existing.withColumn("inserted", F.lit(False)).unionByName(
        fresh.select("name", "category", F.lit(True).alias("inserted")))


ELIGIBLE_AGENTS_SQL = """
SELECT d.id AS department_id, u.id AS agent_id, u.created_at AS agent_created_at
FROM users u JOIN departments d ON lower(u.department_name) = lower(d.name)
WHERE u.role = 'AGENT' AND u.is_active
"""


def eligible_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pool of agents automatic assignment draws from, per department."""
    return assignment.eligible_agents(_t(spark, data_dir, "users"), _t(spark, data_dir, "departments"))


LEAST_LOADED_AGENT_SQL = """
WITH pool AS (
  SELECT d.id AS department_id, u.id AS agent_id, u.created_at,
    (SELECT count(*) FROM service_requests r WHERE r.assigned_to_id = u.id
       AND r.status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS')) AS load
  FROM users u JOIN departments d ON lower(u.department_name) = lower(d.name)
  WHERE u.role = 'AGENT' AND u.is_active
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY load, created_at NULLS LAST, agent_id) AS rn
  FROM pool
)
SELECT d.id AS department_id, r.agent_id, CAST(r.load AS BIGINT) AS active_tickets
FROM departments d LEFT JOIN ranked r ON r.department_id = d.id AND r.rn = 1
"""


def least_loaded_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent automatic assignment would pick next, per department."""
    return assignment.least_loaded_agent(
        _t(spark, data_dir, "service_requests"), _t(spark, data_dir, "users"), _t(spark, data_dir, "departments"))


ROUTE_REQUESTS_SQL = """
SELECT s.seq,
  CASE WHEN s.department_id IS NOT NULL THEN k.id ELSE c.id END AS department_id,
  CASE WHEN s.department_id IS NOT NULL AND k.id IS NULL THEN 'unknown_department' END AS reject_reason
FROM submissions s
LEFT JOIN departments k ON k.id = s.department_id
LEFT JOIN departments c ON c.category = s.category
"""


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department of each submitted form."""
    routed = assignment.route_requests(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "departments"))
    return routed.select("seq", F.col("routed_department_id").alias("department_id"),
                         F.col("route_reject_reason").alias("reject_reason"))


def assign_backlog(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   target: str | None = None) -> DataFrame:
    """Assign the routed, unassigned, active backlog and write the updated ticket snapshot.

    Writes ``assignments`` and ``service_requests`` below ``target`` (by default a new folder
    under the shared folder) and returns one row per pending ticket with its assignment.
    """
    requests = _t(spark, data_dir, "service_requests")
    pending = assignment.pending_backlog(valid_tickets(spark, data_dir))
    assigned = assignment.assign_backlog(
        pending, requests, _t(spark, data_dir, "users"), _t(spark, data_dir, "departments"), as_of)
    folder = target or run_dir(spark, "assign_backlog")
    path = os.path.join(folder, "assignments")
    staged = assigned.select("id", "department_id", "assigned_to_id", "status", "first_response_at", "updated_at")
    staged.write.mode("errorifexists").parquet(path)
    done = spark.read.parquet(path)
    changed = done.select(*[F.col(c).alias(f"_n_{c}") for c in done.columns])
    snapshot = requests.join(changed, F.col("id") == F.col("_n_id"), "left").select(*[
        F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) if c in ("assigned_to_id", "status", "first_response_at",
                                                                  "updated_at")
        else F.col(c) for c in requests.columns])
    write_tickets(snapshot, os.path.join(folder, "service_requests"))
    return done.select("id", "department_id", "assigned_to_id", "status", "first_response_at")


AGENT_WORKLOAD_BALANCE_SQL = """
WITH pool AS (
  SELECT d.id AS department_id, u.id AS agent_id,
    (SELECT count(*) FROM service_requests r WHERE r.assigned_to_id = u.id
       AND r.status IN ('OPEN', 'ASSIGNED', 'IN_PROGRESS')) AS load
  FROM users u JOIN departments d ON lower(u.department_name) = lower(d.name)
  WHERE u.role = 'AGENT' AND u.is_active
)
SELECT department_id, CAST(count(*) AS BIGINT) AS agents, CAST(min(load) AS BIGINT) AS min_active,
  CAST(max(load) AS BIGINT) AS max_active, round(avg(load), 2) AS mean_active,
  round(stddev_pop(load), 2) AS stddev_active
FROM pool GROUP BY department_id
"""


def agent_workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of active-ticket loads across each department's eligible agents."""
    return assignment.agent_workload_balance(
        _t(spark, data_dir, "service_requests"), _t(spark, data_dir, "users"), _t(spark, data_dir, "departments"))
