"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees 128 pivots, nearest first, and is posted in
the inverted files of its eight nearest pivots. A query reads the files of its 24 nearest
pivots, ranks what it finds by footrule distance (how far each pivot's place differs between the
two orders), and measures the exact distance of the best third.

Equal vectors are indexed once with their smallest ids, so copies do not crowd a file. Files, and
the queries that read one, are split over tasks above a set size. The share of vectors that a query meets depends on how
well the pivots tell clusters apart; these settings are for data without finer structure, where
neighbours are hardly nearer than the rest of their cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS, POSTED, READ = 128, 8, 24
#: Share of a file whose exact distance is measured, and the least number of vectors.
MEASURED_SHARE, MEASURED_LEAST = 1 / 3, 200
#: About so many vectors of a file, and queries that read it, meet in one task.
FILE_ROWS, QUERY_ROWS = 20_000, 20_000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the table's most frequent length."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as larger
    vectors = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size("embedding") == (usual["length"] if usual else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pivots from nearest to farthest."""
    return np.argsort((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1, kind="stable")


def places(order: np.ndarray) -> np.ndarray:
    """The place of each pivot in an order."""
    found = np.empty(order.shape, np.int16)
    np.put_along_axis(found, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
    return found


def deal(posts: DataFrame, asked: DataFrame, file_rows: int = FILE_ROWS, query_rows: int = QUERY_ROWS) -> tuple[DataFrame, DataFrame]:
    """Number the ``split`` of each file and the ``block`` of its queries, so that every split meets every block once."""
    def parts(rows: DataFrame, most: int) -> Column:
        counts = {row["pivot"]: -(-row["count"] // most) for row in rows.groupBy("pivot").count().collect()}
        known = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]) if counts else F.lit(None).cast("map<int,int>")
        return F.try_element_at(known, F.col("pivot")).cast("long")

    splits, blocks = parts(posts, file_rows), parts(asked, query_rows)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    posts = posts.where(blocks.isNotNull()).withColumn("split", F.pmod(F.xxhash64("embedding"), splits)).withColumn("block", every(blocks))
    asked = asked.where(splits.isNotNull()).withColumn("block", F.pmod(F.xxhash64("query_id", "embedding"), blocks)).withColumn("split", every(splits))
    return posts, asked


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query, as (query_id, rank, vec_id, score).

    Both frames have ``vec_id`` and ``embedding``; a vector is no neighbour of its own id. The
    score is the Euclidean distance in double precision and ties go to the smaller id. Rows without
    an id, or whose vector is null, zero, of another length or not finite, are left out. A vector given
    repeatedly under one id counts once.
    """
    vectors = usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    classes = vectors.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    classes = classes.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    chosen = vectors.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(PIVOTS).collect()
    pivots = np.array([row[0] for row in chosen], float)
    if not len(pivots):
        return vectors.selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score").limit(0)

    def nearest_pivots(count: int):
        def found(column: pa.Array) -> pa.Array:
            order = pivot_order(matrix(column), pivots)[:, :count].astype(np.int32)
            return pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1], order.reshape(-1))
        return F.explode(F.arrow_udf(found, "array<int>")("embedding")).alias("pivot")

    posts = classes.select("ids", "embedding", nearest_pivots(POSTED))
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").distinct().select("query_id", "embedding", nearest_pivots(READ))
    posts, asked = deal(posts, asked)

    def search(file: pa.Table, reads: pa.Table) -> pa.Table:
        found, ids = [], file["ids"].to_pylist()
        if len(file) and len(reads):
            own, wanted = matrix(file["embedding"]), matrix(reads["embedding"])
            own_places, wanted_places = places(pivot_order(own, pivots)), places(pivot_order(wanted, pivots))
            first = np.array([i[0] for i in ids])
            measured = min(len(own), max(MEASURED_LEAST, int(len(own) * MEASURED_SHARE)))
            for query, vector, place in zip(reads["query_id"].to_pylist(), wanted, wanted_places, strict=True):
                footrule = np.abs(own_places - place).sum(axis=1, dtype=np.int32)
                near = np.argpartition(footrule, measured - 1)[:measured]
                distance = np.sqrt(((own[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((first[near], distance))[: k + 1]
                found += [(query, vec, distance[b]) for b in best for vec in ids[near[b]] if vec != query]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    pairs = posts.groupBy("pivot", "split", "block").cogroup(asked.groupBy("pivot", "split", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100, among all vectors."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, usable(vectors).where(F.col("vec_id") % 100 == 0))
