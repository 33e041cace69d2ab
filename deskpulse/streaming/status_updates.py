"""Status-change messages from the ticket change feed.

A status change is a version whose status differs from the ticket's previous version by
``updated_at``. A late version can show that a later one changed nothing, so a running stream holds
each change back for a stated lateness and then writes it once.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions.timecols import ts_lit
from deskpulse.streaming import feedlog
from deskpulse.streaming.versions import distinct_versions

OUTBOX_COLUMNS = ("request_id", "changed_at", "previous_status", "status", "title", "recipient_id",
                  "recipient_email")


def status_changes(versions: DataFrame) -> DataFrame:
    """Batch form: every version whose status differs from the ticket's previous version."""
    v = distinct_versions(versions).withColumn(
        "previous_status", F.lag("status").over(Window.partitionBy("id").orderBy("updated_at")))
    first = F.row_number().over(Window.partitionBy("id").orderBy("updated_at")) == 1
    return v.withColumn("_first", first).filter(
        ~F.col("_first") & ~F.col("status").eqNullSafe(F.col("previous_status"))
    ).select(F.col("id").alias("request_id"), F.col("updated_at").alias("changed_at"), "previous_status",
             "status", "title", "requester_id")


def with_recipients(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the requester's email; changes without a known requester give no row."""
    emails = users.select(F.col("id").alias("recipient_id"), F.col("email").alias("recipient_email"))
    return changes.withColumnRenamed("requester_id", "recipient_id").join(emails, "recipient_id", "inner").select(
        *OUTBOX_COLUMNS)


def release_messages(spark: SparkSession, folder: str, users: DataFrame, until: datetime | None = None) -> None:
    """Append to ``folder``/outbox the messages of changes saved by ``until``, each once.

    Without ``until`` that is the newest version taken in: the feed is known to be complete.
    """
    if until is None:
        newest = feedlog.kept_index(spark, folder).agg(F.max(F.unix_micros("updated_at"))).first()[0]
        if newest is None:
            return
        until = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=newest)

    def messages(versions: DataFrame, moment: datetime) -> DataFrame:
        return with_recipients(status_changes(versions.filter(F.col("updated_at") <= ts_lit(moment))), users)

    feedlog.release(spark, folder, os.path.join(folder, "outbox"), until, "updated_at", messages,
                    ["request_id", "changed_at"])


def follow_messages(version_stream: DataFrame, folder: str, users: DataFrame,
                    lateness: timedelta = timedelta(minutes=10), every: str = "60 seconds") -> StreamingQuery:
    """Keep ``folder``/outbox current; versions may arrive up to ``lateness`` after they are saved."""
    return feedlog.follow(
        version_stream, folder,
        lambda spark: release_messages(spark, folder, users, datetime.now(timezone.utc) - lateness), every)
