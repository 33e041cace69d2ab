"""From raw documents to packed training sequences, one table after another.

Each stage reads the Parquet table that the stage before it wrote. The first three keep the rows
they accept, with all columns of the documents; the last returns the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import language, packing, quality, simhash
from deskpulse.session import run_dir

#: A language is rejected below this score, where even the likeliest one is hardly a choice.
LEAST_LANGUAGE_SCORE = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality(model, F.col("text")) >= quality.ACCEPTED)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; all with letters if no document names a language to learn from."""
    network = language.learn(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", language.language(network, F.col("text")))
    known = (F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).drop("found")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without an id where none has any."""
    groups = simhash.near_duplicates(docs).where("doc_id <=> component_id")
    chosen = groups.groupBy("root").agg(F.min("doc_id").alias("chosen_id"), F.min("fingerprint").alias("mark")).drop("root")
    marked = docs.withColumn("mark", simhash.simhash(F.col("text")))
    found = marked.join(chosen, (marked["mark"] == chosen["mark"]) & marked["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")
    return found.dropDuplicates(["doc_id", "mark"]).select(docs.columns)  # a row may be given repeatedly


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [("quality", keep_quality), ("language", keep_languages), ("near duplicates", keep_distinct), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; their tables stay in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
