"""A kept copy of the change feed that is asked what has come due.

Alerts and messages depend on time as well as on new rows, and versions arrive late, out of order
or with equal arrival times. The stream therefore only stores what it reads: each micro-batch goes
to a folder of its own, so a repeated batch replaces its own files and no watermark drops a row.
``release`` then answers for a moment in time, and can run without any new row.

A folder holds the versions in buckets by ticket id, and an index of the moments from which each
version can matter, in order of time. A release finds the tickets that came due in the index and
reads the buckets of those alone; where nothing came due, it reads no version. Every
``FOLD_EVERY`` batches are merged into one folder, so a stream of many small batches leaves few files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions.timecols import ts_lit
from deskpulse.sources.schemas import TICKET_VERSIONS
from deskpulse.sources.sinks import path_exists, publish_table, read_report, remove_own_folder, table_exists

COLUMNS = ("id", "title", "status", "requester_id", "assigned_to_id", "sla_deadline", "is_sla_breached",
           "updated_at", "ingested_at")
BUCKETS, FOLD_EVERY = 16, 60
_BATCH = T.StructField("batch", T.LongType())
LOG = T.StructType([TICKET_VERSIONS[c] for c in COLUMNS] + [_BATCH, T.StructField("bucket", T.IntegerType())])
INDEX = T.StructType([TICKET_VERSIONS["id"], TICKET_VERSIONS["updated_at"], T.StructField("overdue_at", T.TimestampType()), _BATCH])
RELEASES = T.StructType([T.StructField("until", T.TimestampType()), _BATCH])
_own_batches: dict[str, set[int]] = {}


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """Batches whose folder is complete: the index is written last."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return [int(name) for name in names if name.isdigit() and table_exists(spark, os.path.join(folder, name, "index"))]


def _live_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folders that hold every version once, by the newest batch in each."""
    merged, arrived = os.path.join(folder, "merged"), os.path.join(folder, "arrived")
    live = {number: os.path.join(merged, str(number)) for number in _numbers(spark, merged)}
    last = max(live, default=-1)
    return live | {number: os.path.join(arrived, str(number)) for number in _numbers(spark, arrived) if number > last}


def _union(spark: SparkSession, folders: Iterable[str], name: str, schema: T.StructType) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(os.path.join(folder, name)) for folder in folders]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def kept_versions(spark: SparkSession, folder: str) -> DataFrame:
    """All versions taken in so far, with the micro-batch that brought them and their bucket."""
    return _union(spark, _live_folders(spark, folder).values(), "versions", LOG)


def kept_index(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket, saving time and time of being overdue of all versions taken in so far."""
    return _union(spark, _live_folders(spark, folder).values(), "index", INDEX)


def _store(rows: DataFrame, path: str) -> None:
    """Write versions, then their index in order of time."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int"))
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(path, "versions"))
    stored = rows.sparkSession.read.schema(LOG).parquet(os.path.join(path, "versions"))
    overdue = F.when(F.col("sla_deadline").isNotNull(), F.greatest("updated_at", "sla_deadline"))
    stored.select("id", "updated_at", overdue.alias("overdue_at"), "batch").sort("overdue_at").write.mode("overwrite").parquet(
        os.path.join(path, "index"))


def _keep(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Store one micro-batch; the last of ``FOLD_EVERY`` merges them.

    The merged batches' own folders stay until the next merge, as this batch may fail and run again.
    """
    spark, arrived = batch.sparkSession, os.path.join(folder, "arrived")
    _store(batch.filter(F.col("id").isNotNull()).select(*COLUMNS, F.lit(batch_id).cast("long").alias("batch")), os.path.join(arrived, str(batch_id)))
    own = _own_batches.setdefault(folder, set())
    own.add(batch_id)
    if (batch_id + 1) % FOLD_EVERY == 0:
        group = [os.path.join(arrived, str(number)) for number in range(batch_id + 1 - FOLD_EVERY, batch_id + 1)]
        _store(_union(spark, group, "versions", LOG).drop("bucket"), os.path.join(folder, "merged", str(batch_id)))
        for number in [number for number in own if number <= batch_id - FOLD_EVERY]:
            remove_own_folder(spark, os.path.join(arrived, str(number)))
            own.remove(number)


def drain(version_stream: DataFrame, folder: str) -> None:
    """Take in every version present in the feed, resuming where an earlier run stopped."""
    query = (
        version_stream.writeStream.foreachBatch(lambda batch, number: _keep(batch, number, folder))
        .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def follow(version_stream: DataFrame, folder: str, on_tick: Callable[[SparkSession], None],
           every: str = "60 seconds") -> StreamingQuery:
    """Take in versions as they arrive and call ``on_tick`` after every trigger.

    A rate source beats along with the feed, so triggers run while no version arrives.
    """
    spark = version_stream.sparkSession
    beats = spark.readStream.format("rate").load().select(
        *[F.lit(None).cast(TICKET_VERSIONS[c].dataType).alias(c) for c in COLUMNS])

    def on_batch(batch: DataFrame, number: int) -> None:
        _keep(batch, number, folder)
        on_tick(batch.sparkSession)

    return (
        version_stream.select(*COLUMNS).unionByName(beats).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(processingTime=every).start()
    )


def release(spark: SparkSession, folder: str, out: str, until: datetime, due_at: str,
            find: Callable[[DataFrame, datetime], DataFrame], key: list[str]) -> None:
    """Append to ``out`` the rows that ``find`` gives for ``until`` and that are not there yet.

    ``due_at`` names the index column with the moment from which a version can matter. ``find``
    gets the whole histories of the tickets with a new version or one that came due since the last
    release. A release that broke off is completed by the next one: it is noted only after its
    rows are written.
    """
    notes = os.path.join(folder, "releases", os.path.basename(out))
    last = read_report(spark, notes, RELEASES).first()
    live = _live_folders(spark, folder)
    if not live:
        return
    versions = kept_versions(spark, folder)
    if last is not None:
        released = last.until.astimezone(timezone.utc)
        until = max(until, released)
        due = (F.col(due_at) > ts_lit(released)) & (F.col(due_at) <= ts_lit(until))
        stirred = kept_index(spark, folder).filter((F.col("batch") > last.batch) | due).select("id").distinct()
        buckets = [row[0] for row in stirred.select(F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")).distinct().collect()]
        versions = versions.filter(F.col("bucket").isin(buckets)).join(stirred, "id", "left_semi") if buckets else None
    if versions is not None:
        found = find(versions.drop("batch", "bucket"), until)
        if path_exists(spark, out):
            found = found.join(spark.read.schema(found.schema).parquet(out).select(*key), key, "left_anti")
        found = found.persist()
        if not path_exists(spark, out) or not found.isEmpty():
            found.write.mode("append").parquet(out)
        found.unpersist()
    publish_table(spark.createDataFrame([(until, max(live))], RELEASES).coalesce(1), notes)
