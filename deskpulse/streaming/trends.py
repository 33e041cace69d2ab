"""Trends read from the ticket change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timecols import week_start


def breach_trend(versions: DataFrame) -> DataFrame:
    """Tickets first saved with the breach flag set, per week of that save, category and priority.

    The first flagged version of each ticket is a grouped ``min`` (reduced map-side), so the
    counts do not depend on arrival order or on repeated rows.
    """
    first = (
        versions.filter(F.col("is_sla_breached") == F.lit(True))
        .groupBy("id").agg(F.min(F.struct("updated_at", "category", "priority")).alias("_f"))
    )
    return (
        first.groupBy(week_start("_f.updated_at").alias("week_start"), F.col("_f.category").alias("category"),
                      F.col("_f.priority").alias("priority"))
        .agg(F.count(F.lit(1)).alias("newly_breached"))
    )
