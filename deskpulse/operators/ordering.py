"""Positions in a sorted list without gathering the list into one task.

A window ``row_number()`` without ``partitionBy`` moves every row into a single task, and one
partitioned by a hot key (a requester raising a third of all tickets) does the same for that
key. ``with_positions`` instead range-partitions the rows on (group, order) keys, so a hot group
is spread over many tasks, sorts inside each task, and numbers rows from their running id plus
the counts of the same group held by earlier tasks. Only one small row per (task, group) is
aggregated to compute those offsets. The sorted rows are checkpointed once, which also cuts the
lineage before the offsets are joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import shared_dir

_PID, _MID, _COUNT, _FIRST, _OFFSET = "_pos_pid", "_pos_mid", "_pos_count", "_pos_first", "_pos_offset"


def with_positions(df: DataFrame, order: list[Column], group_cols: tuple[str, ...] = (),
                   name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position by ``order`` within each ``group_cols`` group (or globally).

    ``order`` must be a total order within a group (end it with a unique key) for positions to
    be deterministic. Every input row is kept. Without groups the offsets table has one row per
    task, so it is broadcast; with groups it has one row per (task, group) and is joined by key.
    """
    groups = [F.col(g) for g in group_cols]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *groups, *order).sortWithinPartitions(*groups, *order)
    keyed = spread.withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()})
    # Range bounds come from a sample, so two evaluations of ``keyed`` could place rows in
    # different tasks. The offsets and the rows must agree, so ``keyed`` is checkpointed once to
    # the shared checkpoint folder and both sides read the same files.
    shared_dir(spark)
    keyed = keyed.checkpoint(eager=True)
    counts = keyed.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_MID).alias(_FIRST))
    earlier = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    offsets = counts.withColumn(
        _OFFSET,
        F.coalesce(F.sum(_COUNT).over(earlier.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).drop(_COUNT)
    renamed = offsets.select(
        F.col(_PID).alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group_cols], _FIRST, _OFFSET)
    cond = reduce(
        lambda a, b: a & b,
        [F.col(_PID) == F.col("_o_pid")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols],
    )
    side = renamed if group_cols else F.broadcast(renamed)
    joined = keyed.join(side, cond, "inner")
    position = (F.col(_OFFSET) + (F.col(_MID) - F.col(_FIRST)) + 1).cast("long")
    return joined.withColumn(name, position).drop(
        _PID, _MID, _FIRST, _OFFSET, "_o_pid", *[f"_o_{g}" for g in group_cols])
