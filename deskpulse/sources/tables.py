"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources.schemas import SOURCE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema.

    The schema is given to the reader, so no file footer is sampled for inference, columns the
    files lack come back as nulls, and Catalyst prunes unused columns and pushes filters into
    the Parquet scan.
    """
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def absent_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Declared columns that the files of a table lack, by the footer of one file."""
    stored = spark.read.parquet(table_path(data_dir, name)).columns
    return [c for c in SOURCE_SCHEMAS[name].names if c not in stored]


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, without the columns that the files lack, so that checks can miss them."""
    return read_table(spark, data_dir, name).drop(*absent_columns(spark, data_dir, name))


@dataclass(frozen=True)
class Tables:
    """The four operational tables a snapshot consists of.

    ``aside`` holds tickets kept apart from ``requests`` because no change at hand reaches them.
    They still count towards agents' loads and as tickets of their requesters.
    """

    requests: DataFrame
    users: DataFrame
    departments: DataFrame
    policies: DataFrame
    aside: DataFrame | None = None

    def replace(self, **changes: DataFrame | None) -> "Tables":
        return replace(self, **changes)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazy scans of tickets, users, departments and SLA policies."""
    return Tables(
        requests=read_table(spark, data_dir, "service_requests"),
        users=read_table(spark, data_dir, "users"),
        departments=read_table(spark, data_dir, "departments"),
        policies=read_table(spark, data_dir, "sla_policies"),
    )
