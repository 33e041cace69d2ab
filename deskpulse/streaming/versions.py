"""The ticket change feed: rebuilding the current snapshot from saved versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import TICKET_COLUMNS

VERSION_COLUMNS = TICKET_COLUMNS + ("ingested_at",)


def latest_versions(versions: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The newest version (greatest ``updated_at``) of each ticket, whatever the arrival order.

    A grouped ``max`` over a struct led by ``updated_at``: Spark keeps one candidate per ticket
    inside each task before the shuffle, so repeated and late rows cost nothing extra and a
    ticket with many versions is not gathered in one task. Rows equal in (id, updated_at) are
    exact copies, so ties cannot pick different rows. ``more`` names further columns to keep.
    """
    columns = VERSION_COLUMNS + more
    others = [c for c in columns if c not in ("id", "updated_at")]
    newest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in others])).alias("_v")
    return versions.groupBy("id").agg(newest).select(
        "id", *[F.col(f"_v.{c}").alias(c) for c in columns if c != "id"]
    ).select(*columns)


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Each saved version once: exact copies share (id, updated_at) and collapse to one row."""
    return versions.dropDuplicates(["id", "updated_at"])
