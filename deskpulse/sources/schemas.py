"""Declared schemas of the source tables and the report tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, B, I, L, D, DT = (
    T.StringType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.LongType(),
    T.DoubleType(), T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERVICE_REQUESTS = _struct(
    ("id", S), ("title", S), ("description", S), ("category", S), ("priority", S), ("status", S),
    ("requester_id", S), ("assigned_to_id", S), ("department_id", S), ("sla_deadline", TS),
    ("first_response_at", TS), ("resolved_at", TS), ("closed_at", TS), ("is_sla_breached", B),
    ("created_at", TS), ("updated_at", TS),
)

TICKET_VERSIONS = T.StructType(SERVICE_REQUESTS.fields + [T.StructField("ingested_at", TS, True)])

USERS = _struct(
    ("id", S), ("email", S), ("name", S), ("role", S), ("department_id", S),
    ("department_name", S), ("is_active", B), ("provider", S), ("created_at", TS), ("full_name", S),
)

DEPARTMENTS = _struct(("id", S), ("name", S), ("description", S), ("category", S), ("created_at", TS))

SLA_POLICIES = _struct(
    ("id", S), ("category", S), ("priority", S), ("response_time_hours", I),
    ("resolution_time_hours", I), ("created_at", TS),
)

SUBMISSIONS = _struct(
    ("seq", L), ("at", TS), ("title", S), ("description", S), ("category", S), ("priority", S),
    ("requester_id", S), ("assigned_to_id", S), ("department_id", S),
)

TICKET_PATCHES = _struct(
    ("seq", L), ("at", TS), ("request_id", S), ("title", S), ("description", S), ("category", S),
    ("priority", S), ("status", S), ("assigned_to_id", S), ("department_id", S),
)

TICKET_COMMANDS = _struct(("seq", L), ("at", TS), ("request_id", S), ("command", S))

USER_CHANGES = _struct(("seq", L), ("at", TS), ("user_id", S), ("change", S), ("new_role", S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "service_requests": SERVICE_REQUESTS,
    "ticket_versions": TICKET_VERSIONS,
    "users": USERS,
    "departments": DEPARTMENTS,
    "sla_policies": SLA_POLICIES,
    "submissions": SUBMISSIONS,
    "ticket_patches": TICKET_PATCHES,
    "ticket_commands": TICKET_COMMANDS,
    "user_changes": USER_CHANGES,
}

# Columns a user table may lack in older exports.
OPTIONAL_USER_COLUMNS = ("full_name", "department_name", "provider")

SLA_METRICS = _struct(
    ("category", S), ("priority", S), ("total_tickets", L), ("resolved_tickets", L),
    ("breached_tickets", L), ("compliance_rate_pct", D), ("avg_resolution_hours", D),
    ("avg_response_hours", D), ("last_updated_at", TS),
)

DAILY_VOLUME = _struct(
    ("report_date", DT), ("category", S), ("priority", S), ("status", S), ("ticket_count", L),
    ("last_updated_at", TS),
)

AGENT_PERFORMANCE = _struct(
    ("agent_id", S), ("agent_name", S), ("week_start", DT), ("tickets_assigned", L),
    ("tickets_resolved", L), ("avg_resolution_hours", D), ("sla_compliance_rate_pct", D),
    ("last_updated_at", TS),
)

DEPARTMENT_WORKLOAD = _struct(
    ("department_id", S), ("department_name", S), ("week_start", DT), ("open_tickets", L),
    ("resolved_tickets", L), ("breached_tickets", L), ("avg_resolution_hours", D),
    ("last_updated_at", TS),
)

REPORT_SCHEMAS: dict[str, T.StructType] = {
    "analytics_sla_metrics": SLA_METRICS,
    "analytics_daily_volume": DAILY_VOLUME,
    "analytics_agent_performance": AGENT_PERFORMANCE,
    "analytics_department_workload": DEPARTMENT_WORKLOAD,
}
