"""Per-ticket facts every report is built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import ACTIVE_STATUSES, DONE_STATUSES
from deskpulse.functions.timecols import exact_micros, hours_between, week_start


def is_active() -> Column:
    return F.coalesce(F.col("status").isin(*ACTIVE_STATUSES), F.lit(False))


def is_resolved() -> Column:
    return F.coalesce(F.col("status").isin(*DONE_STATUSES) & F.col("resolved_at").isNotNull(), F.lit(False))


def resolved_within_sla() -> Column:
    return is_resolved() & F.coalesce(F.col("resolved_at") <= F.col("sla_deadline"), F.lit(False))


def is_breached() -> Column:
    return F.coalesce(F.col("is_sla_breached"), F.lit(False))


def with_ticket_facts(valid: DataFrame) -> DataFrame:
    """Add the derived facts to valid tickets (a narrow projection, no shuffle).

    is_open: still being worked. is_resolved: done with a resolution time. resolved_within_sla:
    resolved no later than a set deadline. resolution_hours (resolved only) and response_hours
    (whenever answered) are fractional wall-clock hours. week_start: Monday of the UTC creation
    date. is_breached: the stored flag, null read as false. ``resolution_micros`` and
    ``response_micros`` carry the same durations exactly, for order-independent sums.
    """
    resolved = is_resolved()
    return valid.withColumns({
        "is_open": is_active(),
        "is_resolved": resolved,
        "resolved_within_sla": resolved_within_sla(),
        "resolution_hours": F.when(resolved, hours_between("created_at", "resolved_at")),
        "response_hours": hours_between("created_at", "first_response_at"),
        "week_start": week_start("created_at"),
        "is_breached": is_breached(),
        "resolution_micros": F.when(resolved, exact_micros("created_at", "resolved_at")),
        "response_micros": exact_micros("created_at", "first_response_at"),
    })


def ticket_facts(valid: DataFrame) -> DataFrame:
    """The facts of each valid ticket, keyed by id."""
    return with_ticket_facts(valid).select(
        "id", "is_open", "is_resolved", "resolved_within_sla", "resolution_hours",
        "response_hours", "week_start", "is_breached",
    )
