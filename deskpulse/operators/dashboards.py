"""Dashboard queries: breach counts, agent cards and the latest weeks of the weekly reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import ACTIVE_STATUSES, DEFAULT_AS_OF
from deskpulse.functions.timecols import MICROS_PER_DAY, round_half_up, ts_lit, utc_date, monday_of
from deskpulse.operators.ordering import with_positions
from deskpulse.operators.sla import at_risk_filter


def active_breach_filter() -> Column:
    """Flagged tickets still being worked: any status text other than RESOLVED and CLOSED."""
    return (
        F.coalesce(F.col("is_sla_breached"), F.lit(False))
        & F.col("status").isNotNull() & ~F.col("status").isin("RESOLVED", "CLOSED")
    )


def active_breaches(requests: DataFrame) -> DataFrame:
    """One row: the number of flagged tickets still being worked."""
    return requests.agg(F.count_if(active_breach_filter()).alias("active_breaches"))


def active_breaches_by_agent(requests: DataFrame) -> DataFrame:
    """Flagged, still-worked tickets per assignee id (partial counts before the shuffle)."""
    return (
        requests.filter(active_breach_filter() & F.col("assigned_to_id").isNotNull())
        .groupBy(F.col("assigned_to_id").alias("agent_id"))
        .agg(F.count(F.lit(1)).alias("active_breaches"))
    )


def agents(users: DataFrame) -> DataFrame:
    """Users whose role is exactly AGENT, enabled or not."""
    return users.filter(F.col("role") == "AGENT")


def agent_load(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Active tickets per agent in any department; agents without any get 0.

    Tickets are counted per assignee first (a hot assignee is pre-aggregated map-side), then
    the counts are joined to the agents.
    """
    loads = (
        requests.filter(F.col("status").isin(*ACTIVE_STATUSES) & F.col("assigned_to_id").isNotNull())
        .groupBy(F.col("assigned_to_id").alias("agent_id")).agg(F.count(F.lit(1)).alias("active_tickets"))
    )
    return (
        agents(users).select(F.col("id").alias("agent_id"))
        .join(loads, "agent_id", "left")
        .select("agent_id", F.coalesce("active_tickets", F.lit(0)).cast("long").alias("active_tickets"))
    )


def agent_latest_week(performance: DataFrame) -> DataFrame:
    """Each agent's own most recent week of the weekly performance report.

    The per-agent maximum week is a grouped aggregate joined back, not a window, so an agent
    with many weeks is reduced map-side.
    """
    latest = performance.groupBy("agent_id").agg(F.max("week_start").alias("_latest"))
    return (
        performance.join(latest, "agent_id", "inner")
        .filter(F.col("week_start") == F.col("_latest")).drop("_latest")
    )


def agent_trend(performance: DataFrame, weeks: int = 4) -> DataFrame:
    """Each agent's last ``weeks`` distinct weeks with data, rows unchanged.

    Distinct (agent, week) pairs are ranked per agent; a rank filter lets Spark keep only the
    top weeks per agent inside each task before the shuffle.
    """
    recent = (
        performance.select("agent_id", "week_start").distinct()
        .withColumn("_r", F.dense_rank().over(Window.partitionBy("agent_id").orderBy(F.desc("week_start"))))
        .filter(F.col("_r") <= weeks).drop("_r")
    )
    return performance.join(recent, ["agent_id", "week_start"], "left_semi")


def latest_weeks(report: DataFrame, weeks: int) -> DataFrame:
    """The ``weeks`` greatest distinct week_start values of a report (at most ``weeks`` rows)."""
    return report.select("week_start").distinct().orderBy(F.desc("week_start")).limit(weeks)


def rows_of_latest_weeks(report: DataFrame, weeks: int) -> DataFrame:
    """Report rows whose week is among the ``weeks`` latest in the whole report.

    The week list has at most ``weeks`` rows, so it is broadcast.
    """
    return report.join(F.broadcast(latest_weeks(report, weeks)), "week_start", "left_semi").select(*report.columns)


def agent_leaderboard(performance: DataFrame) -> DataFrame:
    """Rows of the latest week, positioned by compliance (highest first), then agent id."""
    week = rows_of_latest_weeks(performance, 1)
    ranked = with_positions(week, [F.desc("sla_compliance_rate_pct"), F.asc("agent_id")])
    return ranked.select(
        "agent_id", "agent_name", "week_start", "tickets_assigned", "tickets_resolved",
        "avg_resolution_hours", "sla_compliance_rate_pct", F.col("position").cast("int"),
    )


def compliance_bands(performance: DataFrame) -> DataFrame:
    """Green at 90% or more, amber at 70% or more, red otherwise."""
    rate = F.col("sla_compliance_rate_pct")
    band = F.when(rate >= 90, "green").when(rate >= 70, "amber").otherwise("red")
    return performance.select("agent_id", "week_start", "sla_compliance_rate_pct", band.alias("band"))


def agent_scorecard(users: DataFrame, performance: DataFrame, requests: DataFrame,
                    as_of: datetime | Column = DEFAULT_AS_OF, hours: int = 2) -> DataFrame:
    """Per agent: latest-week figures or zeros, active breaches and tickets at risk."""
    latest = agent_latest_week(performance).select(
        "agent_id", F.col("week_start").alias("latest_week"), "tickets_assigned", "tickets_resolved",
        "avg_resolution_hours", "sla_compliance_rate_pct",
    )
    per_agent = (
        requests.filter(F.col("assigned_to_id").isNotNull())
        .groupBy(F.col("assigned_to_id").alias("agent_id"))
        .agg(
            F.count_if(active_breach_filter()).alias("active_breaches"),
            F.count_if(F.coalesce(at_risk_filter(as_of, hours), F.lit(False))).alias("at_risk"),
        )
    )
    out = agents(users).select(F.col("id").alias("agent_id")).join(latest, "agent_id", "left").join(
        per_agent, "agent_id", "left")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    return out.select(
        "agent_id", "latest_week",
        F.col("latest_week").isNotNull().alias("has_report_data"),
        F.coalesce("tickets_assigned", zero_l).alias("tickets_assigned"),
        F.coalesce("tickets_resolved", zero_l).alias("tickets_resolved"),
        F.coalesce("avg_resolution_hours", zero_d).alias("avg_resolution_hours"),
        F.coalesce("sla_compliance_rate_pct", zero_d).alias("sla_compliance_rate_pct"),
        F.coalesce("active_breaches", zero_l).alias("active_breaches"),
        F.coalesce("at_risk", zero_l).alias("at_risk"),
    )


def admin_kpis(sla_report: DataFrame, requests: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF,
               hours: int = 2) -> DataFrame:
    """One row of headline figures from the SLA report and the live tickets.

    The report has one row per policy pair and the ticket figures are two global counts, so the
    three one-row aggregates are combined as scalar subqueries.
    """
    report = sla_report.agg(
        F.coalesce(F.sum("total_tickets"), F.lit(0)).cast("long").alias("total_tickets"),
        F.coalesce(F.sum("breached_tickets"), F.lit(0)).cast("long").alias("total_breached"),
        F.sum(F.col("compliance_rate_pct") * F.col("total_tickets")).alias("_weighted"),
        F.count(F.lit(1)).alias("_rows"),
    )
    live = requests.agg(
        F.count_if(active_breach_filter()).alias("active_breaches"),
        F.count_if(F.coalesce(at_risk_filter(as_of, hours), F.lit(False))).alias("at_risk_count"),
    )
    overall = F.when(
        F.col("total_tickets") > 0,
        round_half_up(F.col("_weighted") / F.col("total_tickets"), 1),
    ).otherwise(F.lit(0.0))
    return report.select(
        "total_tickets", "total_breached", overall.alias("overall_compliance"),
        live.select("active_breaches").scalar().alias("active_breaches"),
        live.select("at_risk_count").scalar().alias("at_risk_count"),
        F.when(F.col("_rows") > 0, ts_lit(as_of)).alias("last_refresh"),
    )


def agent_schedule(requests: DataFrame, users: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Per agent: active tickets, those due this week (Monday 00:00 UTC of as_of, 7 days),
    overdue ones and those on track."""
    now = ts_lit(as_of)
    week_start = F.timestamp_micros(F.unix_date(monday_of(utc_date(now))).cast("long") * MICROS_PER_DAY)
    week_end = F.timestamp_micros(F.unix_micros(week_start) + 7 * MICROS_PER_DAY)
    active = requests.filter(F.col("status").isin(*ACTIVE_STATUSES) & F.col("assigned_to_id").isNotNull())
    counts = active.groupBy(F.col("assigned_to_id").alias("agent_id")).agg(
        F.count(F.lit(1)).alias("active_tickets"),
        F.count_if((F.col("sla_deadline") >= week_start) & (F.col("sla_deadline") < week_end)).alias("due_this_week"),
        F.count_if(F.col("sla_deadline") < now).alias("overdue"),
    )
    zero = F.lit(0).cast("long")
    return (
        agents(users).select(F.col("id").alias("agent_id")).join(counts, "agent_id", "left")
        .select(
            "agent_id",
            F.coalesce("active_tickets", zero).alias("active_tickets"),
            F.coalesce("due_this_week", zero).alias("due_this_week"),
            F.coalesce("overdue", zero).alias("overdue"),
            (F.coalesce("active_tickets", zero) - F.coalesce("overdue", zero)).alias("on_track"),
        )
    )


def agent_roster(users: DataFrame, requests: DataFrame, performance: DataFrame) -> DataFrame:
    """Every agent with their active ticket count and latest weekly compliance."""
    loads = agent_load(requests, users)
    latest = agent_latest_week(performance).select(
        "agent_id", F.col("sla_compliance_rate_pct").alias("latest_compliance_pct"))
    return (
        agents(users).select(F.col("id").alias("agent_id"), "name", "email", "is_active")
        .join(loads, "agent_id", "left").join(latest, "agent_id", "left")
        .select("agent_id", "name", "email", "is_active", "active_tickets", "latest_compliance_pct")
    )


def last_refresh(reports: list[DataFrame]) -> DataFrame:
    """The greatest ``last_updated_at`` over the given report tables; null when all are empty."""
    stamps = None
    for report in reports:
        part = report.select("last_updated_at")
        stamps = part if stamps is None else stamps.unionByName(part)
    if stamps is None:
        raise ValueError("last_refresh needs at least one report table")
    return stamps.agg(F.max("last_updated_at").alias("last_refresh"))
