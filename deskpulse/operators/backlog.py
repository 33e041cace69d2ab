"""Where tickets wait, how the backlog grew, which deadlines are in danger, and repeated reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import ACTIVE_STATUSES, DEFAULT_AS_OF, TICKET_COLUMNS
from deskpulse.functions.timecols import MICROS_PER_HOUR, floor_div, micros_between, ts_lit, utc_date
from deskpulse.operators.ordering import with_positions
from deskpulse.streaming.versions import distinct_versions, latest_versions


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def backlog_history(versions: DataFrame) -> DataFrame:
    """Active, unassigned and overdue tickets at the end of every UTC day of the feed.

    A version holds from the end of its own day to the day before its successor's. Only the first
    day and the day after the last are noted, as plus and minus one, and summed per category and
    priority before days are filled in: a ticket open for years costs no more than one of a day.
    """
    following = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    held = distinct_versions(versions).withColumns({"first": utc_date("updated_at"), "after": utc_date(following)})
    held = held.filter(F.col("status").isin(*ACTIVE_STATUSES)
                       & (F.col("after").isNull() | (F.col("first") < F.col("after"))))
    # A deadline at midnight is overdue at the end of the day before it.
    overdue = F.greatest("first", utc_date(F.col("sla_deadline") - F.expr("INTERVAL 1 MICROSECOND")))
    overdue = F.when(F.col("sla_deadline").isNotNull() & (F.col("after").isNull() | (overdue < F.col("after"))), overdue)
    free = F.col("assigned_to_id").isNull().cast("long")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def change(day: Column, active: Column, unassigned: Column, late: Column) -> Column:
        return F.struct(day.alias("report_date"), active.alias("active"), unassigned.alias("unassigned"),
                        late.alias("overdue"))

    late_end = F.when(overdue.isNotNull(), one).otherwise(zero)
    changes = held.select("category", "priority", F.explode(F.array(
        change(F.col("first"), one, free, zero), change(overdue, zero, zero, one),
        change(F.col("after"), -one, -free, -late_end))).alias("c")).select("category", "priority", "c.*")
    group = ["category", "priority"]
    last_day = utc_date(versions.agg(F.max("updated_at")).scalar())
    # Open tickets fall due after the feed's last day too; those days are not reported.
    changes = changes.filter(F.col("report_date") <= last_day).groupBy(*group, "report_date").agg(
        *[F.sum(c).alias(c) for c in ("active", "unassigned", "overdue")])
    days = changes.groupBy(*group).agg(F.min("report_date").alias("_from")).select(
        *group, F.explode(F.sequence("_from", last_day)).alias("report_date"),
        *[zero.alias(c) for c in ("active", "unassigned", "overdue")])
    so_far = Window.partitionBy(*group).orderBy("report_date").rangeBetween(Window.unboundedPreceding, 0)
    return changes.unionByName(days).groupBy(*group, "report_date").agg(
        *[F.sum(c).alias(c) for c in ("active", "unassigned", "overdue")]
    ).select("report_date", *group, *[F.sum(c).over(so_far).alias(f"{c}_tickets")
                                      for c in ("active", "unassigned", "overdue")]
             ).filter(F.col("active_tickets") > 0)


def time_in_status(versions: DataFrame) -> DataFrame:
    """Ended stays per category, priority and status, with their mean and greatest hours."""
    in_order = Window.partitionBy("id").orderBy("updated_at")
    begins = distinct_versions(versions).withColumns({
        "_before": F.lag("status").over(in_order), "_n": F.row_number().over(in_order),
    }).filter((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("_before")))
    stays = begins.withColumn("_end", F.lead("updated_at").over(in_order)).filter(F.col("_end").isNotNull())
    length = micros_between("updated_at", "_end")
    return stays.groupBy("category", "priority", "status").agg(
        F.count(F.lit(1)).alias("stays"),
        (F.sum(length.cast("decimal(20,0)")).cast("double") / F.count(F.lit(1)) / MICROS_PER_HOUR).alias("avg_hours"),
        (F.max(length) / MICROS_PER_HOUR).alias("max_hours"))


def reconcile_snapshot(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per ticket column in which the snapshot and the newest saved version disagree.

    A ticket that only one side knows gives a single row for its id.
    """
    ours = requests.select("id", F.struct(*TICKET_COLUMNS).alias("s"))
    theirs = latest_versions(versions).select("id", F.struct(*TICKET_COLUMNS).alias("f"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")), F.lit(c)) for c in TICKET_COLUMNS]))
    one_sided = F.when(F.col("f").isNull(), "missing_in_feed").when(F.col("s").isNull(), "missing_in_snapshot")
    saved, fed = F.col("s.updated_at"), F.col("f.updated_at")
    return ours.join(theirs, "id", "full_outer").select(
        "id", F.explode(F.when(one_sided.isNotNull(), F.array(F.lit("id"))).otherwise(differing)).alias("column_name"),
        F.coalesce(one_sided, F.lit("changed")).alias("difference"),
        F.when(saved > fed, "snapshot").when(saved < fed, "feed").alias("newer_side"))


def breach_forecast(valid_requests: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How likely each active ticket misses its deadline, from finished tickets of its kind.

    Of the finished tickets that took longer than this one's age, the share that took longer than
    its deadline allows. Durations and questions are sorted together, so a question's position
    among all rows less that among questions is the number of durations up to it: no ticket is
    paired with the history.
    """
    now, group = ts_lit(as_of), ["category", "priority"]
    done = valid_requests.filter(F.col("status").isin("RESOLVED", "CLOSED") & (F.col("resolved_at") <= now))
    done = done.select(*group, micros_between("created_at", "resolved_at").alias("value"))
    active = valid_requests.filter(F.col("status").isin(*ACTIVE_STATUSES) & (F.col("created_at") <= now))
    asked = active.select(*group, "id", "sla_deadline", F.explode(F.array(
        F.struct(F.lit("age").alias("ask"), micros_between("created_at", now).alias("value")),
        F.struct(F.lit("allowance").alias("ask"), micros_between("created_at", "sla_deadline").alias("value")),
    )).alias("q")).select(*group, "id", "sla_deadline", "q.*")
    order = [F.col("value").asc(), F.col("id").asc_nulls_first(), F.col("ask").asc()]
    among_all = with_positions(asked.unionByName(done, allowMissingColumns=True), order, tuple(group), "among_all")
    among_asked = with_positions(asked.select(*group, "id", "ask", "value"), order, tuple(group), "among_asked")
    counts = among_all.filter(F.col("id").isNotNull()).join(
        among_asked.select("id", "ask", "among_asked"), ["id", "ask"]
    ).withColumn("up_to", F.col("among_all") - F.col("among_asked"))
    totals = done.groupBy(*group).agg(F.count(F.lit(1)).alias("total"))

    def longer(ask: str) -> Column:
        return F.coalesce(F.col("total"), F.lit(0)) - F.max(F.when(F.col("ask") == ask, F.col("up_to")))

    found = counts.join(F.broadcast(totals), group, "left").groupBy("id", "sla_deadline", "total").agg(
        longer("age").alias("comparable_tickets"), longer("allowance").alias("late"))
    risk = F.when(F.col("sla_deadline") <= now, 1.0).when(
        F.col("sla_deadline").isNotNull() & (F.col("comparable_tickets") > 0),
        F.col("late") / F.col("comparable_tickets"))
    return found.select("id", "sla_deadline", "comparable_tickets", risk.alias("breach_risk"))


def group_incidents(requests: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Incidents: tickets of one title, each created at most ``gap`` after the one before it.

    Tickets of one title within the same stretch of ``gap`` always belong together. They are
    summed per stretch and requester first, so an alarm that raises a third of all tickets brings
    only its stretches to the task that looks for gaps. A ticket without a creation time is an
    incident of its own.
    """
    width = max(gap // timedelta(microseconds=1), 1)
    active = F.col("status").isin(*ACTIVE_STATUSES)
    rows = requests.withColumns({
        "title": F.trim(F.regexp_replace(F.lower("title"), r"[ \t\r\n]+", " ")),
        "stretch": floor_div(F.unix_micros("created_at"), width)})
    dated = rows.filter(F.col("created_at").isNotNull()).groupBy("title", "stretch", "requester_id").agg(
        F.min(F.struct("created_at", "id")).alias("first"), F.max("created_at").alias("last"),
        F.count(F.lit(1)).alias("tickets"), _count_if(active).alias("active"))
    in_order = Window.partitionBy("title").orderBy("stretch")
    begun = F.col("from") - F.lag("to").over(in_order) > F.lit(width if gap else 0)
    stretches = dated.groupBy("title", "stretch").agg(
        F.unix_micros(F.min("first.created_at")).alias("from"), F.unix_micros(F.max("last")).alias("to")
    ).withColumn("begun", begun.cast("int")).select(
        "title", "stretch", F.coalesce(F.sum("begun").over(in_order), F.lit(0)).alias("incident"))
    people = dated.join(stretches, ["title", "stretch"]).groupBy("title", "incident", "requester_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("tickets").alias("tickets"),
        F.sum("active").alias("active"))
    incidents = people.groupBy("title", "incident").agg(
        F.min("first").alias("first"), F.sum("tickets").alias("tickets"), F.count("requester_id").alias("requesters"),
        F.sum("active").alias("active_tickets"), F.max("last").alias("last_at"),
    ).select(F.col("first.id").alias("first_ticket_id"), "tickets", "requesters", "active_tickets",
             F.col("first.created_at").alias("started_at"), "last_at")
    undated = rows.filter(F.col("created_at").isNull()).select(
        F.col("id").alias("first_ticket_id"), F.lit(1).cast("long").alias("tickets"),
        F.col("requester_id").isNotNull().cast("long").alias("requesters"),
        F.coalesce(active, F.lit(False)).cast("long").alias("active_tickets"),
        F.col("created_at").alias("started_at"), F.col("created_at").alias("last_at"))
    return incidents.unionByName(undated)
