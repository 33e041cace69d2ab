"""Replaying a mixed history of changes onto the snapshot, one day at a time.

Each kind of change has its own bulk operator, and one operator's result feeds the next, so a
mixed history is applied as successive batches: per UTC day of the change time, new forms are
ingested, then edits, workflow commands, deletes, role changes and toggles are applied, and a
breach sweep closes the day. Loads for automatic assignment are read at the start of each step.

Few tickets change on any day. Tickets that no change of the history reaches are set apart at the
start, and each day starts by setting apart those that its own changes do not reach; both still
count towards loads and as tickets of their requesters. After every step the day's other tickets,
and the users if they changed, are written below the run folder and read back, which cuts the
lineage and keeps plans small, so a lost executor re-reads one step's files instead of
recomputing the history.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_CALENDAR, BusinessCalendar, TICKET_COLUMNS
from deskpulse.functions.timecols import ts_lit, utc_date
from deskpulse.operators import directory, lifecycle
from deskpulse.operators.validation import split_policies
from deskpulse.session import run_dir
from deskpulse.sources.sinks import write_tickets
from deskpulse.sources.tables import Tables, load_tables, read_table


def change_days(*changes: DataFrame) -> list:
    """The distinct UTC days of the change times, in order (one small row per day)."""
    days = None
    for c in changes:
        d = c.select(utc_date("at").alias("day"))
        days = d if days is None else days.unionByName(d)
    return [r["day"] for r in days.distinct().orderBy("day").collect()]


def _persist(tables: Tables, folder: str, tickets: bool = True, users: bool = True) -> Tables:
    """Write the tickets and the users, or one of them, and continue from the written files."""
    spark = tables.requests.sparkSession
    out = tables
    if tickets:
        path = os.path.join(folder, "service_requests")
        requests = tables.requests.select(*TICKET_COLUMNS)
        write_tickets(requests, path)
        out = out.replace(requests=spark.read.schema(requests.schema).parquet(path))
    if users:
        users_path = os.path.join(folder, "users")
        tables.users.write.mode("errorifexists").parquet(users_path)
        out = out.replace(users=spark.read.schema(tables.users.schema).parquet(users_path))
    return out


def _set_apart(requests: DataFrame, patches: DataFrame, commands: DataFrame, user_changes: DataFrame,
               path: str) -> tuple[DataFrame, DataFrame]:
    """Write the tickets once, in two parts: those that the changes can reach, and the others.

    Edits and commands reach the tickets they name; role changes and deletes of users reach the
    tickets assigned to those users. Tickets that get another assignee on the way do so by one of
    these changes, so they are in the first part already.
    """
    requests = requests.select(*TICKET_COLUMNS)
    key = F.coalesce("id", F.lit("")).alias("_key")
    people = user_changes.filter(F.col("change").isin("ROLE", "DELETE")).select(
        F.col("user_id").alias("assigned_to_id"))
    reached = (
        patches.select(F.col("request_id").alias("_key"))
        .unionByName(commands.select(F.col("request_id").alias("_key")))
        .unionByName(requests.join(people, "assigned_to_id", "left_semi").select(key))
        .distinct().withColumn("_hit", F.lit(True))
    )
    marked = requests.select("*", key).join(reached, "_key", "left").select(
        *TICKET_COLUMNS, F.coalesce("_hit", F.lit(False)).alias("reached"))
    marked.write.mode("errorifexists").partitionBy("reached").parquet(path)
    stored = requests.sparkSession.read.schema(marked.schema).parquet(path)
    return stored.filter("reached").drop("reached"), stored.filter("NOT reached").drop("reached")


def replay_history(tables: Tables, submissions: DataFrame, patches: DataFrame, commands: DataFrame,
                   user_changes: DataFrame, folder: str, cal: BusinessCalendar = DEFAULT_CALENDAR) -> Tables:
    """Apply every change, day by day, and return the final tickets and users."""
    policies = split_policies(tables.policies)[0]
    days = change_days(submissions, patches, commands, user_changes)
    if not days:
        return tables
    reached, untouched = _set_apart(tables.requests, patches, commands, user_changes, os.path.join(folder, "start"))
    tables = tables.replace(requests=reached)
    for i, day in enumerate(days):
        day_folder = os.path.join(folder, f"day={i:05d}")
        step = 0

        def on_day(df: DataFrame) -> DataFrame:
            return df.filter(utc_date("at") == F.lit(day))

        def save(t: Tables, tickets: bool = True, users: bool = False) -> Tables:
            nonlocal step
            step += 1
            return _persist(t, os.path.join(day_folder, f"step={step}"), tickets, users)

        # The day's slices of the change tables are small; a step with nothing to apply is skipped.
        forms, edits = on_day(submissions), on_day(patches)
        day_commands, day_user_changes = on_day(commands), on_day(user_changes)
        reached, waiting = _set_apart(tables.requests, edits, day_commands, day_user_changes,
                                      os.path.join(day_folder, "start"))
        tables = tables.replace(requests=reached, aside=untouched.unionByName(waiting))
        if not forms.isEmpty():
            created, _ = lifecycle.ingest_requests(forms, tables, policies, cal)
            tables = save(tables.replace(requests=tables.requests.unionByName(created)))
        if not edits.isEmpty():
            patched, _ = lifecycle.apply_patches(edits, tables, policies, cal)
            tables = save(tables.replace(requests=patched))
        if not day_commands.filter(F.col("command") == "ADVANCE").isEmpty():
            advanced, _, _ = lifecycle.advance_status(day_commands, tables)
            tables = save(tables.replace(requests=advanced))
        deletes = day_commands.filter(F.col("command") == "DELETE")
        user_deletes = day_user_changes.filter(F.col("change") == "DELETE")
        if not (deletes.isEmpty() and user_deletes.isEmpty()):
            tickets, users, _ = lifecycle.apply_deletes(tables, deletes, user_deletes)
            tables = save(tables.replace(requests=tickets, users=users), users=True)
        if not day_user_changes.filter(F.col("change") == "ROLE").isEmpty():
            users, tickets, _ = lifecycle.apply_role_changes(day_user_changes, tables, _end_of(day))
            tables = save(tables.replace(requests=tickets, users=users), users=True)
        toggles = day_user_changes.filter(F.col("change") == "TOGGLE")
        if not toggles.isEmpty():
            toggled = directory.toggle_users(tables.users, toggles).drop("toggles")
            tables = save(tables.replace(users=toggled), tickets=False, users=True)
        tables = tables.replace(requests=lifecycle.sweep(tables.requests.unionByName(waiting), _end_of(day)))
    # Nothing but the sweeps changes the untouched tickets: the first one after its deadline flags a ticket.
    sweeps = F.array(*[ts_lit(_end_of(day)) for day in days])
    first_due = F.array_min(F.filter(sweeps, lambda t: t >= F.col("sla_deadline")))
    return tables.replace(requests=tables.requests.unionByName(lifecycle.sweep(untouched, first_due)), aside=None)


def _end_of(day) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)


def replay_change_history(spark: SparkSession, data_dir: str, cal: BusinessCalendar = DEFAULT_CALENDAR,
                          target: str | None = None) -> DataFrame:
    """Replay submissions, edits, commands and user changes onto the snapshot; write the final
    tickets and users below ``target``/final and return the tickets."""
    folder = target or run_dir(spark, "replay_change_history")
    final = replay_history(
        load_tables(spark, data_dir), read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "ticket_patches"), read_table(spark, data_dir, "ticket_commands"),
        read_table(spark, data_dir, "user_changes"), folder, cal)
    return _persist(final, os.path.join(folder, "final")).requests
