"""SLA policy lookup, business-hours deadlines, the SLA clock and breach detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import ACTIVE_STATUSES, DEFAULT_AS_OF, DEFAULT_CALENDAR, BusinessCalendar
from deskpulse.functions import calendar as cal_fns
from deskpulse.functions.timecols import pct, round2, ts_lit, whole_minutes_between
from deskpulse.operators.facts import is_resolved


def policy_per_pair(valid_policies: DataFrame) -> DataFrame:
    """One valid policy per (category, priority): the earliest created, then the smallest id.

    Valid policies have a category and priority from fixed domains, so the result has at most
    twelve rows and is safe to broadcast.
    """
    first = Window.partitionBy("category", "priority").orderBy(F.col("created_at").asc_nulls_last(), "id")
    return (
        valid_policies.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1")
        .select("category", "priority", "response_time_hours", "resolution_time_hours")
    )


def attach_policy(valid_requests: DataFrame, valid_policies: DataFrame) -> DataFrame:
    """Add the target hours of the ticket's policy and ``reject_reason`` = missing_policy when none."""
    pairs = policy_per_pair(valid_policies)
    joined = valid_requests.join(F.broadcast(pairs), ["category", "priority"], "left")
    return joined.withColumn(
        "reject_reason",
        F.when(F.col("resolution_time_hours").isNull(), F.lit("missing_policy")),
    )


def with_policy(valid_requests: DataFrame, valid_policies: DataFrame) -> DataFrame:
    """Valid tickets that have a policy, with its target hours."""
    return attach_policy(valid_requests, valid_policies).filter(F.col("reject_reason").isNull())


def with_deadlines(tickets_with_policy: DataFrame, cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add ``response_due_at`` and ``expected_deadline`` in business hours from ``created_at``."""
    due = cal_fns.with_business_hours_added(
        tickets_with_policy, "created_at", "response_time_hours", "response_due_at", cal)
    return cal_fns.with_business_hours_added(due, "created_at", "resolution_time_hours", "expected_deadline", cal)


def sla_clock(valid_requests: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Response and resolution durations in whole minutes / 60, and whether the deadline passed."""
    return valid_requests.select(
        "id",
        (whole_minutes_between("created_at", "first_response_at") / 60.0).alias("response_hours"),
        (whole_minutes_between("created_at", "resolved_at") / 60.0).alias("resolution_hours"),
        F.coalesce(ts_lit(as_of) > F.col("sla_deadline"), F.lit(False)).alias("is_past_deadline"),
    )


def business_hours_resolution(valid_requests: DataFrame, valid_policies: DataFrame,
                              cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per (category, priority): resolved tickets, mean business hours to resolve, and the share
    resolved by the business-hours deadline their policy implies (stored deadlines unused)."""
    resolved = with_policy(valid_requests, valid_policies).filter(is_resolved())
    timed = cal_fns.with_business_hours_added(
        cal_fns.with_business_hours_between(resolved, "created_at", "resolved_at", "_bh", cal),
        "created_at", "resolution_time_hours", "_due", cal)
    grouped = timed.groupBy("category", "priority").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.sum("_bh").alias("_bh_sum"),
        F.count_if(F.col("resolved_at") <= F.col("_due")).alias("_within"),
    )
    return grouped.select(
        "category", "priority", "resolved_tickets",
        round2(F.col("_bh_sum").cast("double") / F.col("resolved_tickets")).alias("avg_business_hours"),
        pct(F.col("_within"), F.col("resolved_tickets")).alias("within_business_deadline_pct"),
    )


def deadline_drift(valid_requests: DataFrame, valid_policies: DataFrame,
                   cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Stored deadline against the business-hours deadline of the ticket's single policy."""
    single = (
        valid_policies.groupBy("category", "priority")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("resolution_time_hours").alias("resolution_time_hours"))
        .filter("_n = 1").drop("_n")
    )
    joined = valid_requests.join(F.broadcast(single), ["category", "priority"], "inner")
    expected = cal_fns.with_business_hours_added(
        joined.select("id", "sla_deadline", "created_at", "resolution_time_hours"),
        "created_at", "resolution_time_hours", "expected_deadline", cal)
    return expected.select(
        "id", F.col("sla_deadline").alias("stored_deadline"), "expected_deadline",
    ).withColumn("drift_minutes", whole_minutes_between("expected_deadline", "stored_deadline"))


def breach_flag_audit(valid_requests: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Valid tickets whose stored breach flag disagrees with their timestamps."""
    flag = F.coalesce(F.col("is_sla_breached"), F.lit(False))
    deadline, resolved = F.col("sla_deadline"), F.col("resolved_at")
    kind = (
        F.when(flag & resolved.isNotNull() & deadline.isNotNull() & (resolved <= deadline), "flagged_on_time")
        .when(~flag & (resolved > deadline), "late_unflagged")
        .when(~flag & F.col("status").isin(*ACTIVE_STATUSES) & resolved.isNull() & (deadline <= ts_lit(as_of)),
              "overdue_unflagged")
    )
    return (
        valid_requests.withColumn("mismatch", kind).filter(F.col("mismatch").isNotNull())
        .select("id", "mismatch", "status", "sla_deadline", "resolved_at")
    )


def breach_candidates(as_of: datetime | Column = DEFAULT_AS_OF, include_closed: bool = True) -> Column:
    """Unflagged (false, not null) tickets past a set deadline whose status is not RESOLVED.

    CLOSED tickets count unless ``include_closed`` is false; other status text counts.
    """
    excluded = ["RESOLVED"] if include_closed else ["RESOLVED", "CLOSED"]
    return (
        (F.col("is_sla_breached") == F.lit(False))
        & F.col("sla_deadline").isNotNull() & (F.col("sla_deadline") <= ts_lit(as_of))
        & F.col("status").isNotNull() & ~F.col("status").isin(*excluded)
    )


def past_deadline(requests: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """The tickets a breach sweep at ``as_of`` would flag."""
    return requests.filter(breach_candidates(as_of)).select("id", "status", "sla_deadline", "resolved_at")


def sweep_breaches(requests: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF,
                   include_closed: bool = True) -> tuple[DataFrame, DataFrame]:
    """Flag every breach candidate; returns (updated snapshot, newly flagged tickets).

    A narrow projection: flagged rows get ``is_sla_breached`` = true and ``updated_at`` = as_of,
    no flag is ever cleared, and a second sweep at the same instant finds nothing.
    """
    hit = breach_candidates(as_of, include_closed)
    marked = requests.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    updated = marked.withColumns({
        "is_sla_breached": F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_sla_breached")),
        "updated_at": F.when(F.col("_hit"), ts_lit(as_of)).otherwise(F.col("updated_at")),
    }).drop("_hit")
    newly = marked.filter("_hit").select("id", "sla_deadline", "status", "requester_id", "assigned_to_id")
    return updated, newly


def at_risk_filter(as_of: datetime | Column = DEFAULT_AS_OF, hours: int = 2) -> Column:
    """Unflagged, still-worked tickets due within [as_of, as_of + hours]."""
    start = ts_lit(as_of)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(int(hours * 3_600_000_000)))
    return (
        (F.col("is_sla_breached") == F.lit(False))
        & F.col("status").isNotNull() & ~F.col("status").isin("RESOLVED", "CLOSED")
        & (F.col("sla_deadline") >= start) & (F.col("sla_deadline") <= end)
    )


def late_resolutions(requests: DataFrame) -> DataFrame:
    """Done tickets resolved strictly after their deadline, with the minutes they were late."""
    late = (
        F.col("status").isin("RESOLVED", "CLOSED") & F.col("resolved_at").isNotNull()
        & F.col("sla_deadline").isNotNull() & (F.col("resolved_at") > F.col("sla_deadline"))
    )
    return requests.filter(late).select(
        "id", "category", "priority", "sla_deadline", "resolved_at", "is_sla_breached",
        whole_minutes_between("sla_deadline", "resolved_at").alias("late_minutes"),
    )


def first_response_compliance(valid_requests: DataFrame, valid_policies: DataFrame,
                              cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per (category, priority): how many tickets got a first response, how many within the
    policy's response hours counted in business hours, and the mean business hours it took."""
    timed = with_policy(valid_requests, valid_policies)
    timed = cal_fns.with_business_hours_added(timed, "created_at", "response_time_hours", "_due", cal)
    answered = F.col("first_response_at").isNotNull()
    timed = cal_fns.with_business_hours_between(
        timed.withColumn("_answered", answered), "created_at", "first_response_at", "_bh", cal)
    grouped = timed.groupBy("category", "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("_answered")).alias("responded"),
        F.count_if(F.col("_answered") & (F.col("first_response_at") <= F.col("_due"))).alias("responded_on_time"),
        F.sum(F.when(F.col("_answered"), F.col("_bh"))).alias("_bh_sum"),
    )
    return grouped.select(
        "category", "priority", "tickets", "responded", "responded_on_time",
        pct(F.col("responded_on_time"), F.col("responded")).alias("on_time_pct"),
        F.coalesce(round2(F.try_divide(F.col("_bh_sum").cast("double"), F.col("responded").cast("double"))),
                   F.lit(0.0)).alias("avg_business_hours_to_response"),
    )


# Age buckets of active tickets in working days of the calendar: (label, upper bound in days).
AGE_BUCKETS = (("under_1_day", 1), ("1_to_5_days", 5), ("5_to_20_days", 20), ("20_days_or_more", None))


def active_backlog_age(requests: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF,
                       cal: BusinessCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Active tickets per department, assignee and age bucket, age being the business hours from
    creation to ``as_of`` counted in working days of the calendar."""
    active = requests.filter(F.col("status").isin(*ACTIVE_STATUSES) & F.col("created_at").isNotNull())
    aged = cal_fns.with_business_hours_between(
        active.select("department_id", "assigned_to_id", "created_at").withColumn("_now", ts_lit(as_of)),
        "created_at", "_now", "_age_hours", cal)
    day_hours = cal.day_minutes / 60.0
    bucket = None
    for label, limit in AGE_BUCKETS:
        if limit is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            cond = F.col("_age_hours") < limit * day_hours
            bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return aged.groupBy("department_id", "assigned_to_id", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("tickets"))
