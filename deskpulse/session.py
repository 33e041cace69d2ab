"""Session helpers: where jobs write their staged and published tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach, and jobs stage and
    publish tables below it. Only where it is unset (a local session, as in tests) is a fresh
    local folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="deskpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return os.path.join(shared_dir(spark), "deskpulse", label, uuid.uuid4().hex)
