"""Breach alerts from the ticket change feed.

A ticket is alerted the first time the version in force (the one with the greatest
``updated_at`` not after that time) is past its deadline, unflagged and not RESOLVED. Inside
the interval a version is in force, the earliest such time is ``max(updated_at, deadline)``,
so the alert time is a minimum over a ticket's few versions: no clock loop is needed.

The stream keeps the versions it reads and alerts are released for a moment in time, so a deadline
that passes while no version arrives still gives its alert. Each ticket is alerted once.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.config import DEFAULT_AS_OF
from deskpulse.functions.timecols import ts_lit
from deskpulse.streaming import feedlog
from deskpulse.streaming.versions import distinct_versions

ALERT_COLUMNS = ("id", "alert_at", "sla_deadline", "status", "requester_id", "assigned_to_id")


def _alert_candidate() -> Column:
    return F.greatest(F.col("updated_at"), F.col("sla_deadline"))


def breach_alerts(versions: DataFrame, as_of: datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Batch form: one alert per ticket, at the earliest qualifying time not after ``as_of``.

    Versions are numbered per ticket; a ticket has one version per workflow status it reached,
    so each window partition is small whatever the data size.
    """
    v = distinct_versions(versions).withColumn(
        "_next", F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at")))
    cand = _alert_candidate()
    qualifies = (
        F.col("sla_deadline").isNotNull() & F.col("status").isNotNull() & (F.col("status") != "RESOLVED")
        & (F.col("is_sla_breached") == F.lit(False))
        & (F.col("_next").isNull() | (cand < F.col("_next"))) & (cand <= ts_lit(as_of))
    )
    first = F.min(F.struct(cand.alias("alert_at"), "sla_deadline", "status", "requester_id", "assigned_to_id"))
    return (
        v.filter(qualifies).groupBy("id").agg(first.alias("_a"))
        .select("id", *[F.col(f"_a.{c}").alias(c) for c in ALERT_COLUMNS[1:]])
    )


def release_alerts(spark: SparkSession, folder: str, as_of: datetime) -> None:
    """Append to ``folder``/alerts the alerts due by ``as_of`` of tickets not alerted before."""
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    feedlog.release(spark, folder, os.path.join(folder, "alerts"), as_of, "overdue_at", breach_alerts, ["id"])


def follow_alerts(version_stream: DataFrame, folder: str, every: str = "60 seconds") -> StreamingQuery:
    """Keep ``folder``/alerts current: every trigger releases the alerts due by the present time."""
    return feedlog.follow(version_stream, folder,
                          lambda spark: release_alerts(spark, folder, datetime.now(timezone.utc)), every)
