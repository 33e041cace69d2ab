"""Writing tables: staging, publishing, appending and reading reports back."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stage_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and read it back for several consumers.

    The written table cuts the lineage: consumers read files from shared storage, so a lost
    executor costs a re-read, not a recomputation of the extract.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been committed at ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))


#: Versions of a table that stay when the process that wrote them publishes newer ones, so that
#: readers can finish.
KEPT_VERSIONS = 3
_own_versions: dict[str, list[str]] = {}


def current_version(spark: SparkSession, target: str) -> str | None:
    """Name of the newest published version of the table at ``target``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(target, "published"))
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return max(names, default=None)


def publish_table(df: DataFrame, target: str, skip_empty: bool = True) -> int:
    """Publish ``df`` as the next version of the table at ``target`` and return its row count.

    The rows are written once, to a folder of their own. An empty marker file then makes that
    folder the current version, so readers, and a process that died halfway, leave the old table
    or the new one, never none or a mixture. With ``skip_empty`` an empty result is not published.
    """
    spark = df.sparkSession
    before = current_version(spark, target)
    version = f"{int(before.split('-')[0]) + 1 if before else 1:012d}-{uuid.uuid4().hex}"
    folder = os.path.join(target, "versions", version)
    df.write.mode("errorifexists").parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder).count()
    if rows == 0 and skip_empty:
        remove_own_folder(spark, folder)
        return 0
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(target, "published", version))
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()
    own = _own_versions.setdefault(target, [])
    own.append(version)
    while len(own) > KEPT_VERSIONS:
        old = own.pop(0)
        for part in ("published", "versions"):
            remove_own_folder(spark, os.path.join(target, part, old))
    return rows


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this process created in the same run (staging output it no longer needs)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def append_conformed(df: DataFrame, target: DataFrame, target_path: str,
                     keep_id: bool = True) -> None:
    """Append rows to a table, keeping only the columns the target has.

    Columns the target lacks are dropped, missing ones are added as typed nulls, and ``id`` is
    dropped unless ``keep_id`` (the target generating its own keys).
    """
    cols = []
    for field in target.schema.fields:
        if field.name == "id" and not keep_id:
            continue
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    df.select(*cols).write.mode("append").parquet(target_path)


def read_report(spark: SparkSession, path: str, schema: T.StructType,
                order_by: tuple[str, ...] = ()) -> DataFrame:
    """Read a published report, or one written plainly; one never written reads as an empty frame."""
    version = current_version(spark, path)
    if version is not None:
        path = os.path.join(path, "versions", version)
    elif not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.orderBy(*order_by) if order_by else df


def write_tickets(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a ticket snapshot sorted by ``updated_at`` inside each file.

    No shuffle: each task sorts its own rows, which makes Parquet row-group statistics on
    ``updated_at`` tight, so an incremental extract (``updated_at > since``) skips most groups.
    """
    df.sortWithinPartitions("updated_at").write.mode(mode).parquet(path)
