"""The four report tables and the other ticket aggregates.

Each report groups first and joins names afterwards: the grouped result is far smaller than the
tickets, and partial (map-side) aggregation means a hot key, such as one agent holding a third of
all tickets, is reduced inside every map task before anything is shuffled.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_AS_OF
from deskpulse.functions.timecols import mean_hours, pct, round2, ts_lit, utc_date, week_start
from deskpulse.operators.facts import with_ticket_facts


def _outcome_aggs() -> list[Column]:
    """Partial sums from which counts, rates and exact means are derived."""
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_open")).alias("active"),
        F.count_if(F.col("is_resolved")).alias("resolved"),
        F.count_if(F.col("is_breached")).alias("breached"),
        F.count_if(F.col("resolved_within_sla")).alias("within"),
        F.sum("resolution_micros").alias("resolution_sum"),
        F.sum("response_micros").alias("response_sum"),
        F.count("response_micros").alias("responded"),
    ]


def _merge_aggs() -> list[Column]:
    """Re-aggregate partial sums produced by ``_outcome_aggs``."""
    return [F.sum(c).alias(c) for c in (
        "total", "active", "resolved", "breached", "within", "resolution_sum", "response_sum", "responded",
    )]


#: Keys of the three reports over valid tickets.
SUM_KEYS = {"sla": ("category", "priority"), "agent": ("agent_id", "week_start"), "department": ("department_id", "week_start")}


def ticket_sums(valid_requests: DataFrame, *names: str) -> DataFrame:
    """Partial sums of valid tickets per group of a report; tickets without its agent or department drop out.

    Several reports are summed in one pass over the tickets. Column ``report`` then tells whose group
    a row is, and the keys of the other reports are null.
    """
    facts = with_ticket_facts(valid_requests)
    if "agent" in names:
        facts = facts.withColumn("agent_id", F.col("assigned_to_id"))
    owners = {name: SUM_KEYS[name][0] for name in names}  # the key that only this report has
    if len(names) == 1:
        rows = facts if "sla" in names else facts.filter(F.col(*owners.values()).isNotNull())
        return rows.groupBy(*SUM_KEYS[names[0]]).agg(*_outcome_aggs())
    keys = dict.fromkeys(key for name in names for key in SUM_KEYS[name])
    report = F.coalesce(*[F.when(F.grouping(owner) == 0, F.lit(name)) for name, owner in owners.items()])
    sums = facts.groupingSets([SUM_KEYS[name] for name in names], *keys).agg(report.alias("report"), *_outcome_aggs())
    return sums.filter((F.col("report") == "sla") | F.coalesce(*[owner for name, owner in owners.items() if name != "sla"]).isNotNull())


def adjusted_sums(before: DataFrame, added: DataFrame, taken: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sums after some tickets were added to a table and others taken from it.

    All three frames hold sums per ``keys``. Groups that have lost their last ticket vanish.
    """
    names = [c for c in added.columns if c not in keys]
    less = taken.select(*keys, *[(-F.col(c)).alias(c) for c in names])
    return before.unionByName(added).unionByName(less).groupBy(*keys).agg(
        *[F.sum(c).cast(added.schema[c].dataType).alias(c) for c in names]).filter(F.col("total") > 0)


def _counts(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _mean(sum_col: str, n_col: str) -> Column:
    return F.coalesce(round2(mean_hours(F.col(sum_col), F.col(n_col))), F.lit(0.0))


def sla_metrics(valid_requests: DataFrame, valid_policies: DataFrame,
                as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """SLA compliance per (category, priority) of the valid policies.

    Tickets are aggregated by (category, priority) first, which leaves at most twelve rows, and
    only then joined to the distinct policy keys; pairs without tickets get zero counts, and
    tickets of pairs without a policy drop out. No rows when either input is empty.
    """
    return sla_metrics_of(ticket_sums(valid_requests, "sla"), valid_policies, as_of)


def sla_metrics_of(sums: DataFrame, valid_policies: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """The SLA report from sums per (category, priority)."""
    keys = valid_policies.select("category", "priority").distinct()
    joined = keys.join(F.broadcast(sums), ["category", "priority"], "left").filter(sums.exists())
    return joined.select(
        "category", "priority",
        _counts("total").alias("total_tickets"),
        _counts("resolved").alias("resolved_tickets"),
        _counts("breached").alias("breached_tickets"),
        pct(F.col("within"), F.col("resolved")).alias("compliance_rate_pct"),
        _mean("resolution_sum", "resolved").alias("avg_resolution_hours"),
        _mean("response_sum", "responded").alias("avg_response_hours"),
        ts_lit(as_of).alias("last_updated_at"),
    )


def daily_volume(requests: DataFrame, since: datetime | Column | None = None,
                 as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Ticket counts by UTC creation date, category, priority and status, over raw rows.

    Values are grouped exactly as stored; nulls form their own groups. With ``since``, only rows
    created at or after it count (the filter reaches the Parquet scan).
    """
    rows = requests if since is None else requests.filter(F.col("created_at") >= ts_lit(since))
    return daily_volume_of(volume_sums(rows), as_of)


def volume_sums(requests: DataFrame) -> DataFrame:
    return requests.groupBy(utc_date("created_at").alias("report_date"), "category", "priority", "status").agg(
        F.count(F.lit(1)).alias("total"))


def daily_volume_of(sums: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """The volume report from counts per date, category, priority and status."""
    return sums.select("report_date", "category", "priority", "status", F.col("total").alias("ticket_count"), ts_lit(as_of).alias("last_updated_at"))


def agent_performance(valid_requests: DataFrame, users: DataFrame,
                      as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Weekly figures per assigned agent and creation week.

    Grouped by (agent id, week) before the name lookup; user ids are unique, so the name is a
    function of the id and joining after grouping gives the same groups.
    """
    return agent_performance_of(ticket_sums(valid_requests, "agent"), users, as_of)


def agent_performance_of(sums: DataFrame, users: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """The agent report from sums per agent and week."""
    names = users.select(F.col("id").alias("agent_id"), F.col("name").alias("agent_name"))
    return sums.join(names, "agent_id", "left").select(
        "agent_id", "agent_name", "week_start",
        _counts("total").alias("tickets_assigned"),
        _counts("resolved").alias("tickets_resolved"),
        _mean("resolution_sum", "resolved").alias("avg_resolution_hours"),
        pct(F.col("within"), F.col("resolved")).alias("sla_compliance_rate_pct"),
        ts_lit(as_of).alias("last_updated_at"),
    )


def tickets_of_latest_weeks(valid_requests: DataFrame, column: str, weeks: int) -> DataFrame:
    """Tickets of the ``weeks`` latest creation weeks in which any has a ``column`` (an agent or department).

    A first pass over two columns finds the weeks; their start then filters the scan itself, so a
    report of one week does not aggregate years of tickets.
    """
    found = valid_requests.filter(F.col(column).isNotNull()).select(week_start("created_at").alias("week")).distinct()
    latest = [row.week for row in found.orderBy(F.desc("week")).limit(weeks).collect()]
    since = datetime.combine(min(latest, default=date.max), time(), timezone.utc)
    return valid_requests.filter(F.col("created_at") >= ts_lit(since))


def department_workload(valid_requests: DataFrame, departments: DataFrame,
                        as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Weekly active, resolved and flagged counts per routed department and creation week."""
    return department_workload_of(ticket_sums(valid_requests, "department"), departments, as_of)


def department_workload_of(sums: DataFrame, departments: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """The department report from sums per department and week."""
    names = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department_name"))
    return sums.join(names, "department_id", "left").select(
        "department_id", "department_name", "week_start",
        _counts("active").alias("open_tickets"),
        _counts("resolved").alias("resolved_tickets"),
        _counts("breached").alias("breached_tickets"),
        _mean("resolution_sum", "resolved").alias("avg_resolution_hours"),
        ts_lit(as_of).alias("last_updated_at"),
    )


def request_overview(valid_requests: DataFrame) -> DataFrame:
    """Totals overall, per category and per priority.

    Tickets are reduced once to at most twelve (category, priority) rows of exact partial sums;
    the three levels are re-aggregations of that small frame, and Spark reuses its exchange, so
    the tickets are scanned once. The overall row exists even without tickets.
    """
    pre = with_ticket_facts(valid_requests).groupBy("category", "priority").agg(*_outcome_aggs())
    overall = pre.agg(*_merge_aggs()).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("priority"), "*",
    )
    by_category = pre.groupBy("category").agg(*_merge_aggs()).select(
        F.lit("category").alias("level"), "category", F.lit(None).cast("string").alias("priority"),
        *[c for c in overall.columns[3:]],
    )
    by_priority = pre.groupBy("priority").agg(*_merge_aggs()).select(
        F.lit("priority").alias("level"), F.lit(None).cast("string").alias("category"), "priority",
        *[c for c in overall.columns[3:]],
    )
    levels = overall.unionByName(by_category).unionByName(by_priority)
    return levels.select(
        "level", "category", "priority",
        _counts("total").alias("total"),
        _counts("active").alias("active"),
        _counts("resolved").alias("resolved"),
        _mean("resolution_sum", "resolved").alias("avg_resolution_hours"),
        pct(F.col("within"), F.col("resolved")).alias("compliance_rate_pct"),
    )


def resolution_time_percentiles(valid_requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per (category, priority).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built map-side, so a hot
    group never gathers its rows in one task. Its rank error is at most n / accuracy.
    """
    facts = with_ticket_facts(valid_requests).filter(F.col("is_resolved"))
    return facts.groupBy("category", "priority").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.percentile_approx("resolution_hours", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "category", "priority", "resolved_tickets",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
    )
