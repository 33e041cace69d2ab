"""Positions from range partitioning equal a plain row_number, also for a hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.operators.ordering import with_positions


def test_positions_match_row_number(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        group = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"g{rng.randint(0, 50)}")
        rows.append((group, rng.choice([None, rng.randint(0, 100)]), f"id{i:05d}"))
    df = spark.createDataFrame(rows, "g string, v int, id string")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = with_positions(df, order, group_cols=("g",), partitions=7)
    expected = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == df.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    glob = with_positions(df, order, partitions=5)
    ref = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert glob.exceptAll(ref.select(*glob.columns)).count() == 0


def test_positions_of_empty_frame(spark):
    df = spark.createDataFrame([], "g string, id string")
    assert with_positions(df, [F.col("id")]).count() == 0
