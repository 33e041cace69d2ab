"""Jobs that apply tables of changes to the ticket snapshot and write the results.

Each job writes its updated tables below ``target`` (by default a new folder under the shared
folder) and returns one outcome row per change, so a caller sees what was applied and why the
rest was refused.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_AS_OF, DEFAULT_CALENDAR, BusinessCalendar
from deskpulse.operators import lifecycle
from deskpulse.operators.validation import split_policies
from deskpulse.plans.sql_common import AS_OF
from deskpulse.session import run_dir
from deskpulse.sources.sinks import write_tickets
from deskpulse.sources.tables import Tables, load_tables, read_table


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = os.path.join(folder, name)
    if name == "service_requests":
        write_tickets(df, path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _outcomes(rejected: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per change: (kind, seq, target_id, outcome, reason)."""
    return (
        accepted.select("kind", "seq", "target_id", F.lit("applied").alias("outcome"),
                        F.lit(None).cast("string").alias("reason"))
        .unionByName(rejected.select("kind", "seq", "target_id", F.lit("rejected").alias("outcome"), "reason"))
    )


def _valid_policies(tables: Tables) -> DataFrame:
    return split_policies(tables.policies)[0]


def ingest_requests(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR,
                    target: str | None = None) -> DataFrame:
    """Create tickets from the submitted forms and append them to the snapshot.

    Returns one row per form: its outcome, the new ticket's id, department, assignee, status and
    deadline (null for rejected forms, which carry a reason).
    """
    tables = load_tables(spark, data_dir)
    created, rejected = lifecycle.ingest_requests(
        read_table(spark, data_dir, "submissions"), tables, _valid_policies(tables), cal)
    folder = target or run_dir(spark, "ingest_requests")
    written = _write(created.withColumn("seq", F.lit(None).cast("long")).drop("seq"), folder, "created")
    tables.requests.unionByName(written).write.mode("errorifexists").parquet(os.path.join(folder, "service_requests"))
    ids = read_table(spark, data_dir, "submissions").select(
        "seq", lifecycle._ticket_id(F.col("seq")).alias("id"))
    accepted = written.join(ids, "id", "inner").select(
        F.lit("submission").alias("kind"), "seq", F.col("seq").cast("string").alias("target_id"),
        "id", "department_id", "assigned_to_id", "status", "sla_deadline")
    refused = rejected.select("kind", "seq", "target_id", "reason")
    return (
        accepted.withColumns({"outcome": F.lit("created"), "reason": F.lit(None).cast("string")})
        .unionByName(refused.withColumn("outcome", F.lit("rejected")), allowMissingColumns=True)
        .select("seq", "outcome", "reason", "id", "department_id", "assigned_to_id", "status", "sla_deadline")
    )


def apply_patches(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR,
                  target: str | None = None) -> DataFrame:
    """Apply ticket edits, write the snapshot and return one outcome row per edit."""
    tables = load_tables(spark, data_dir)
    patches = read_table(spark, data_dir, "ticket_patches")
    requests, rejected = lifecycle.apply_patches(patches, tables, _valid_policies(tables), cal)
    folder = target or run_dir(spark, "apply_patches")
    _write(requests, folder, "service_requests")
    accepted = patches.join(rejected.select("seq"), "seq", "left_anti").select(
        F.lit("patch").alias("kind"), "seq", F.col("request_id").alias("target_id"))
    return _outcomes(rejected, accepted)


def advance_status(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply ADVANCE commands; write the snapshot, the status changes and the requesters' messages;
    and return one row per command: the move it made or why it was refused."""
    tables = load_tables(spark, data_dir)
    commands = read_table(spark, data_dir, "ticket_commands")
    requests, transitions, rejected = lifecycle.advance_status(commands, tables)
    folder = target or run_dir(spark, "advance_status")
    _write(requests, folder, "service_requests")
    moves = _write(transitions, folder, "transitions")
    lifecycle.status_notifications(moves, tables.requests, tables.users).write.mode("append").parquet(
        os.path.join(folder, "outbox"))
    return (
        moves.select(F.lit("command").alias("kind"), "seq", F.col("request_id").alias("target_id"),
                     F.lit("applied").alias("outcome"), F.lit(None).cast("string").alias("reason"),
                     "previous_status", "status", "changed_at")
        .unionByName(rejected.withColumn("outcome", F.lit("rejected")), allowMissingColumns=True)
    )


WORKFLOW_NOTIFICATIONS_SQL = """
WITH pool AS (
  SELECT DISTINCT d.id FROM departments d JOIN users u ON lower(u.department_name) = lower(d.name)
  WHERE u.role = 'AGENT' AND u.is_active
), c AS (
  SELECT c.seq, c.at, r.id, r.title, r.requester_id,
    list_position(['OPEN', 'ASSIGNED', 'IN_PROGRESS', 'RESOLVED', 'CLOSED'], r.status) AS place,
    row_number() OVER (PARTITION BY c.request_id ORDER BY c.seq) AS n,
    r.assigned_to_id IS NULL AND r.department_id IN (SELECT id FROM pool) AS assignable
  FROM ticket_commands c JOIN service_requests r ON r.id = c.request_id WHERE c.command = 'ADVANCE'
)
SELECT c.seq, c.id AS request_id, ['OPEN', 'ASSIGNED', 'IN_PROGRESS', 'RESOLVED', 'CLOSED'][place + n] AS status,
  c.title, c.at AS changed_at, u.id AS recipient_id, u.email AS recipient_email
FROM c JOIN users u ON u.id = c.requester_id WHERE place + n <= 5 AND (place > 1 OR assignable)
"""


def workflow_notifications(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Advance the tickets and return the outbox: a message to the requester for every step made."""
    folder = target or run_dir(spark, "workflow_notifications")
    advance_status(spark, data_dir, folder)
    return spark.read.parquet(os.path.join(folder, "outbox"))


APPLY_DELETES_SQL = """
WITH td AS (
  SELECT c.seq, c.request_id AS target_id,
    c.seq = min(c.seq) OVER (PARTITION BY c.request_id) AS first, r.id IS NOT NULL AS found
  FROM ticket_commands c LEFT JOIN service_requests r ON r.id = c.request_id WHERE c.command = 'DELETE'
), tk AS (
  SELECT 'request' AS kind, seq, target_id, CASE WHEN first AND found THEN NULL ELSE 'not_found' END AS reason FROM td
), remaining AS (
  SELECT * FROM service_requests WHERE id NOT IN (SELECT target_id FROM tk WHERE reason IS NULL)
), ud AS (
  SELECT c.seq, c.user_id AS target_id, c.seq = min(c.seq) OVER (PARTITION BY c.user_id) AS first,
    u.id IS NOT NULL AS found,
    EXISTS (SELECT 1 FROM remaining r WHERE r.requester_id = c.user_id) AS has_requests
  FROM user_changes c LEFT JOIN users u ON u.id = c.user_id WHERE c.change = 'DELETE'
), us AS (
  SELECT 'user' AS kind, seq, target_id,
    CASE WHEN NOT first OR NOT found THEN 'not_found' WHEN has_requests THEN 'has_requests' END AS reason
  FROM ud
)
SELECT kind, seq, target_id, CASE WHEN reason IS NULL THEN 'deleted' ELSE 'rejected' END AS outcome, reason
FROM (SELECT * FROM tk UNION ALL SELECT * FROM us)
"""


def apply_deletes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply ticket and user deletes, write both tables and return each command's outcome."""
    tables = load_tables(spark, data_dir)
    ticket_deletes = read_table(spark, data_dir, "ticket_commands").filter(F.col("command") == "DELETE")
    user_deletes = read_table(spark, data_dir, "user_changes").filter(F.col("change") == "DELETE")
    tickets, users, outcomes = lifecycle.apply_deletes(tables, ticket_deletes, user_deletes)
    folder = target or run_dir(spark, "apply_deletes")
    _write(tickets, folder, "service_requests")
    _write(users, folder, "users")
    return outcomes


def apply_role_changes(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       target: str | None = None) -> DataFrame:
    """Apply role changes, reassign tickets of former agents, write users and tickets, and
    return one outcome row per role change."""
    tables = load_tables(spark, data_dir)
    changes = read_table(spark, data_dir, "user_changes")
    users, tickets, rejected = lifecycle.apply_role_changes(changes, tables, as_of)
    folder = target or run_dir(spark, "apply_role_changes")
    _write(users, folder, "users")
    _write(tickets, folder, "service_requests")
    accepted = changes.filter(F.col("change") == "ROLE").join(rejected.select("seq"), "seq", "left_anti").select(
        F.lit("role").alias("kind"), "seq", F.col("user_id").alias("target_id"))
    return _outcomes(rejected, accepted)


NOTIFICATION_OUTBOX_SQL = f"""
WITH newly AS (
  SELECT * FROM service_requests
  WHERE is_sla_breached = false AND sla_deadline <= {AS_OF} AND status IS NOT NULL AND status <> 'RESOLVED'
), r AS (
  SELECT id AS request_id, 'requester' AS recipient_role, requester_id AS recipient_id, title, status, priority,
    sla_deadline FROM newly
  UNION ALL
  SELECT id, 'assignee', assigned_to_id, title, status, priority, sla_deadline FROM newly
)
SELECT r.request_id, r.recipient_role, r.recipient_id, u.email, r.title, r.status, r.priority, r.sla_deadline
FROM r JOIN users u ON u.id = r.recipient_id
"""


def notification_outbox(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        target: str | None = None) -> DataFrame:
    """Breach messages for the tickets a sweep at ``as_of`` newly flags, appended to an outbox."""
    rows = lifecycle.notification_outbox(
        read_table(spark, data_dir, "service_requests"), read_table(spark, data_dir, "users"), as_of)
    folder = target or run_dir(spark, "notification_outbox")
    rows.write.mode("append").parquet(os.path.join(folder, "outbox"))
    return rows
