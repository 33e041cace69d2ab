"""Keeping the report tables current from the ticket change feed.

A status change moves a ticket between report groups, so a plain streaming ``groupBy`` over the
feed would count it twice. The stream keeps the newest version of every ticket and the partial
sums of every report group. A micro-batch looks up the stored versions of the tickets that it
brings, takes their figures from the sums, adds those of the newer versions and publishes the
reports from the sums: no other ticket is read.

Versions lie in buckets by ticket id. A batch reads only the buckets of its tickets, and writes
out anew the newest versions of one in ``FOLD_EVERY`` of all buckets, so that a bucket never has
more than that many batches of changes to read. Every batch writes to folders of its own and reads
those of earlier batches only, so a batch that fails halfway and runs again writes the same tables.
"""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskpulse.config import DEFAULT_AS_OF, TICKET_COLUMNS
from deskpulse.operators import reports
from deskpulse.plans.refresh import extract_requests, publish_reports, split_policy_table, validate_extract
from deskpulse.sources.schemas import TICKET_VERSIONS
from deskpulse.sources.sinks import path_exists, remove_own_folder, stage_snapshot
from deskpulse.sources.tables import Tables
from deskpulse.streaming.versions import VERSION_COLUMNS, latest_versions

STATE = "_state"

#: Buckets of ticket ids, and batches after which a bucket is written out anew. A stream that was
#: started with other numbers cannot be resumed.
BUCKETS, FOLD_EVERY = 64, 16

#: ``known`` tells whether the requester was a user when the version came, and so was counted.
_KEPT = T.StructType(TICKET_VERSIONS.fields + [T.StructField("known", T.BooleanType())])
_STORED = T.StructType(_KEPT.fields + [
    T.StructField("kind", T.StringType()), T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])


class TicketStore:
    """The newest version of every ticket, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.moved = spark, os.path.join(folder, "versions"), os.path.join(folder, "moved")

    def _path(self, kind: str, batch: int) -> str:
        return os.path.join(self.folder, f"kind={kind}", f"batch={batch}")

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_STORED).option("basePath", self.folder).parquet(*paths)

    def _write(self, versions: DataFrame, kind: str, batch: int) -> DataFrame:
        """One file for each bucket, sorted by id."""
        bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")
        path = self._path(kind, batch)
        versions.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "id").write.mode(
            "overwrite").partitionBy("bucket").parquet(path)
        return self._read([path])

    def before(self, batch: int, buckets: list[int]) -> DataFrame:
        """The newest versions in some buckets as earlier batches left them."""
        recent = range(max(0, batch - FOLD_EVERY), batch)
        if not recent:
            return self.spark.createDataFrame([], _KEPT)
        rows = self._read([self._path(kind, b) for b in recent for kind in ("change", "base")]).filter(F.col("bucket").isin(buckets))
        folded = F.lit(batch - 1) - F.pmod(F.lit(batch - 1) - F.col("bucket"), F.lit(FOLD_EVERY))
        live = F.when(F.col("kind") == "base", F.col("batch") == folded).otherwise(F.col("batch") > folded)
        return latest_versions(rows.filter(live), ("known",))

    def add(self, versions: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
        """Store the versions of a batch; return those that are newer than the stored ones, and those they replace.

        The stored versions are looked up once and both results lie in files below ``staging(batch)``.
        In the first batch every version is new, and is read where it was stored.
        """
        changes = self._write(latest_versions(versions, ("known",)), "change", batch)
        if batch == 0:
            return changes.select(*_KEPT.names), self.before(batch, [])
        buckets = sorted({int(found[1]) for found in re.finditer(r"/bucket=(\d+)/", "\n".join(changes.inputFiles()))})
        ids = changes.select("id", F.col("updated_at").alias("_now"))
        old = stage_snapshot(self.before(batch, buckets).join(ids, "id"), os.path.join(self.staging(batch), "stored"))
        replaced = old.filter(F.col("_now") > F.col("updated_at")).drop("_now")
        newer = changes.join(old.filter(F.col("_now") <= F.col("updated_at")).select("id"), "id", "left_anti").select(*_KEPT.names)
        return stage_snapshot(newer, os.path.join(self.staging(batch), "newer")), replaced

    def staging(self, batch: int) -> str:
        """Folder of what ``add`` found; it can go when the batch is done."""
        return os.path.join(self.moved, str(batch))

    def fold(self, batch: int) -> None:
        """Write out anew the buckets whose turn it is, with the versions that ``add`` stored for this batch."""
        due = [b for b in range(BUCKETS) if b % FOLD_EVERY == batch % FOLD_EVERY]
        changes = self._read([self._path("change", batch)]).filter(F.col("bucket").isin(due))
        self._write(latest_versions(self.before(batch, due).unionByName(changes.select(*_KEPT.names)), ("known",)), "base", batch)


def _valid(versions: DataFrame) -> DataFrame:
    """The counted ones among some versions: a known requester, and no rule broken."""
    annotated, _ = validate_extract(versions.filter("known").select(*TICKET_COLUMNS))
    return annotated.filter(F.col("quarantine_reason").isNull())


def apply_batch(batch: DataFrame, batch_id: int, dimensions: Tables, target: str, as_of=DEFAULT_AS_OF) -> None:
    """Bring the six tables in ``target`` up to date with one micro-batch of versions."""
    spark, folder = batch.sparkSession, os.path.join(target, STATE)
    users = dimensions.users.select(F.col("id").alias("requester_id"), F.lit(True).alias("_user"))
    told = batch.filter(F.col("id").isNotNull()).select(*VERSION_COLUMNS).join(users, "requester_id", "left")
    store = TicketStore(spark, folder)
    newer, replaced = store.add(told.withColumn("known", F.coalesce("_user", F.lit(False))), batch_id)

    def kept(name: str, frame: DataFrame) -> DataFrame:
        return stage_snapshot(frame, os.path.join(folder, name, str(batch_id)))

    def earlier(name: str, like: DataFrame) -> DataFrame:
        path = os.path.join(folder, name, str(batch_id - 1))
        return spark.read.schema(like.schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], like.schema)

    def sum_up(name: str, keys: tuple[str, ...], added: DataFrame, taken: DataFrame) -> DataFrame:
        return kept(name, reports.adjusted_sums(earlier(name, added), added, taken, keys))

    def sum_up_tickets() -> dict[str, DataFrame]:
        """All three reports over valid tickets, from one pass over the tickets."""
        found = []
        for name, rows in (("added", newer), ("taken", replaced)):
            path = os.path.join(store.staging(batch_id), name)
            sums = reports.ticket_sums(_valid(rows), *reports.SUM_KEYS)
            sums.write.mode("overwrite").partitionBy("report").parquet(path)
            found.append(spark.read.schema(sums.schema).parquet(path))
        figures = [c for c in found[0].columns if c != "report" and not any(c in keys for keys in reports.SUM_KEYS.values())]
        return {name: sum_up(name, keys, *[sums.filter(F.col("report") == name).select(*keys, *figures) for sums in found])
                for name, keys in reports.SUM_KEYS.items()}

    def reject() -> DataFrame:
        extract = extract_requests(dimensions.replace(requests=newer.filter("known").select(*TICKET_COLUMNS)), None)
        found = validate_extract(extract)[0].filter(F.col("quarantine_reason").isNotNull())
        others = earlier("rejected", found).join(newer.select("id"), "id", "left_anti")
        return kept("rejected", others.select(found.columns).unionByName(found))

    with ThreadPoolExecutor(max_workers=4) as pool:  # independent jobs over the staged versions
        folded, rejected, tickets = pool.submit(store.fold, batch_id), pool.submit(reject), pool.submit(sum_up_tickets)
        volume = sum_up("volume", ("report_date", "category", "priority", "status"), reports.volume_sums(newer), reports.volume_sums(replaced))
        sums = {**tickets.result(), "volume": volume}
        folded.result()
        rejected = rejected.result()
    valid_policies, invalid_policies = split_policy_table(dimensions.policies)
    publish_reports(target, {
        "analytics_sla_metrics": reports.sla_metrics_of(sums["sla"], valid_policies, as_of),
        "analytics_daily_volume": reports.daily_volume_of(sums["volume"], as_of),
        "analytics_agent_performance": reports.agent_performance_of(sums["agent"], dimensions.users, as_of),
        "analytics_department_workload": reports.department_workload_of(sums["department"], dimensions.departments, as_of),
        "analytics_invalid_requests": rejected, "analytics_invalid_sla_policies": invalid_policies}, skip_empty=False)
    remove_own_folder(spark, store.staging(batch_id))


def start_report_stream(version_stream: DataFrame, dimensions: Tables, target: str, checkpoint: str,
                        as_of=DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the six report and quarantine tables in ``target`` current.

    ``dimensions`` supplies users, departments and policies; its ticket frame is ignored. A ticket
    counts if its requester is a user at the time its newest version arrives. A report that loses
    its last row is published empty.
    """
    writer = version_stream.writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(batch, batch_id, dimensions, target, as_of)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
