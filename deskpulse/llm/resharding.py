"""Move documents between shards so that all are equally large and the fewest bytes travel.

Each of the largest old shards has a new shard as its home; bytes that stay at home cost nothing
and every other byte costs one. A minimum-cost flow from the old sizes to the new capacities
gives the transfers. They are laid end to end over the bytes of each old shard, and a document
follows the transfer that holds its middle. Only shards that give or take rows are written anew.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.session import run_dir

SHARDS, ROW_BYTES = 24, 8
#: Old shards are worked on in blocks of about this size.
BLOCK_BYTES = 32 << 20
_OWN = ("old_shard", "size", "block", "position", "shard", "slot")


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Amounts from each source to each sink at the least total cost; all supply must fit.

    As long as something is left, the cheapest path to free capacity is filled, which may take
    back part of an earlier amount.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, free = list(supply), list(capacity)
    while any(left):
        price = {("from", i): 0 for i, amount in enumerate(left) if amount}
        before: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i, row in enumerate(cost):
                for j, each in enumerate(row):
                    a, b = ("from", i), ("to", j)
                    steps = [(a, b, each)] + [(b, a, -each)] * (flow[i, j] > 0)
                    for start, end, more in steps:
                        if start in price and price[start] + more < price.get(end, float("inf")):
                            price[end], before[end], changed = price[start] + more, start, True
        node = min((("to", j) for j, room in enumerate(free) if room), key=price.__getitem__)
        path, sink = [], node[1]
        while node in before:
            path.append((before[node], node))
            node = before[node]
        amount = min([left[node[1]], free[sink], *(flow[b[1], a[1]] for a, b in path if a[0] == "to")])
        for a, b in path:
            flow[(a[1], b[1]) if a[0] == "from" else (b[1], a[1])] += amount if a[0] == "from" else -amount
        left[node[1]] -= amount
        free[sink] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def transfers(sizes: dict[str, int], shards: int = SHARDS) -> list[tuple[str, int, int, int, bool]]:
    """Split old shards: (old shard, first byte, end byte, new shard, whether files change).

    Old shards beyond the largest ``shards`` have no home, so where they go costs the same; the
    flow treats them as one source.
    """
    total = sum(sizes.values())
    room = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    names = sorted(sizes, key=lambda name: (-sizes[name], name))
    groups = [[name] for name in names[:shards]] + [names[shards:]] * (len(names) > shards)
    supply = [sum(sizes[name] for name in group) for group in groups]
    flow = cheapest_flow(supply, room, [[int(i != j) for j in range(shards)] for i in range(len(groups))])
    found = []
    for i, group in enumerate(groups):
        parts = sorted((j != i, j, amount) for (source, j), amount in flow.items() if source == i)
        for name in group:
            at = 0
            while at < sizes[name]:
                away, j, amount = parts.pop(0)
                taken = min(amount, sizes[name] - at)
                found.append((name, at, at + taken, j, away))
                at += taken
                if amount > taken:
                    parts.insert(0, (away, j, amount - taken))
    gives = {name for name, _, _, _, away in found if away}
    takes = {j for _, _, _, j, away in found if away}
    return [(name, first, end, j, name in gives or j in takes) for name, first, end, j, _ in found]


def reshard(docs: DataFrame, target: str, shards: int = SHARDS) -> DataFrame:
    """Write the documents of changed shards below ``target`` and return all rows with their place.

    ``docs`` has ``doc_id``, ``text`` and ``old_shard``, the name of the shard that a row lies in
    now. A row's ``size`` is the UTF-8 length of its text (null: none) plus 8. The result has the
    columns of ``docs`` except the text, which stays in the files, with ``size``, ``shard`` (from
    0) and ``slot`` (gapless from 0 in a shard); input columns of the latter names are replaced. One short row for each old shard and
    transfer goes through Spark's driver.
    """
    spark = docs.sparkSession
    docs = docs.drop(*_OWN[1:]).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES)
    sizes = {row[0]: row[1] for row in docs.groupBy("old_shard").agg(F.sum("size")).collect()}
    blocks = max(sizes.values(), default=0) // BLOCK_BYTES + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    begins = docs.groupBy("old_shard", "block").agg(F.sum("size").alias("begin"))
    earlier = Window.partitionBy("old_shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = begins.withColumn("begin", F.coalesce(F.sum("begin").over(earlier), F.lit(0)))
    moves = spark.createDataFrame(transfers(sizes, shards), "old_shard string, first long, end long, shard int, changed boolean")
    within = Window.partitionBy("old_shard", "block").orderBy("doc_id")
    placed = docs.withColumns({
        "position": F.row_number().over(within),
        "middle": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2,
    }).join(begins, ["old_shard", "block"]).withColumn("middle", F.floor(F.col("begin") + F.col("middle")))
    placed = placed.join(F.broadcast(moves), "old_shard").where("middle >= first and middle < end").drop("begin", "middle", "first", "end")
    placed.where("changed").drop("changed").write.partitionBy("shard").parquet(target)
    schema = placed.drop("changed").schema
    rows = spark.read.schema(schema).parquet(target).select(schema.names).drop("text")
    if moves.where("not changed").count():
        rows = rows.unionByName(placed.where("not changed").drop("changed", "text"))
    runs = rows.groupBy("shard", "old_shard", "block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    sooner = Window.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "old_shard", "block", (F.coalesce(F.sum("n").over(sooner), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(runs, ["shard", "old_shard", "block"]).withColumn("slot", F.col("position") + F.col("shift")).drop("block", "position", "shift")


def reshard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread the documents table, whose shards are its files, evenly over 24 shards."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.select("*", F.col("_metadata.file_path").alias("old_shard"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    rows = reshard(docs, os.path.join(run_dir(spark, "shards"), "documents"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
