"""Importance resampling of documents towards a target distribution.

Runs of words are hashed into a fixed number of buckets. A bucket's gain is the logarithm of how
much more frequent it is in the target texts than in the corpus; a document's weight is the mean
gain of its runs. Documents are drawn without replacement by adding Gumbel noise, derived from
their id, to the weight and keeping the highest sums, so a run can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.crc import crc32_spans
from deskpulse.llm.textbits import text_blocks, word_spans
from deskpulse.operators.ordering import with_positions
from deskpulse.session import shared_dir

BUCKETS, RUN, LEAST_WORDS, PERCENT, SEED = 10_000, 1, 20, 10, 2024
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAPS = np.isin(_LOWER, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def features(data: np.ndarray, offsets: np.ndarray, longest: int = RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every run of 1 to ``longest`` words, and the words of each row.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A to Z
    count as a to z. The words of a run are joined by one space.
    """
    data = _LOWER[data]
    starts, ends, rows = word_spans(data, offsets, _GAPS)
    words = np.bincount(rows, minlength=len(offsets) - 1)
    if longest > 1 and len(rows):
        sizes = ends - starts + 1
        begins = np.cumsum(sizes) - sizes
        shift = np.repeat(starts - begins, sizes)
        data = np.append(data, 0)[np.arange(sizes.sum()) + shift]
        starts, ends = begins, begins + sizes - 1
        data[ends] = 32
    found, owners = [], []
    for size in range(1, longest + 1):
        at = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else np.zeros(0, int)
        found.append(crc32_spans(data, starts[at], ends[at + size - 1]) % buckets)
        owners.append(rows[at])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), words


def bucket_counts(texts: DataFrame, longest: int = RUN, buckets: int = BUCKETS, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, int]:
    """Features in each bucket over all texts, and the texts of ``least_words`` or more.

    Every task adds up its own texts, so only one small table of each is sent on.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)  # the last one counts texts
        for batch in batches:
            for data, offsets in text_blocks(batch["text"]):
                found, _, words = features(data, offsets, longest, buckets)
                total[:-1] += np.bincount(found, minlength=buckets)
                total[-1] += (words >= least_words).sum()
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], ["bucket", "n"])

    total = np.zeros(buckets + 1, np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total[:-1], int(total[-1])


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of smoothed shares of target and corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(gains: np.ndarray, longest: int, text: Column) -> Column:
    """Struct of ``n_features``, ``n_words`` and ``weight``; all are 0 for a text without words."""

    def weighed(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in text_blocks(texts):
            buckets, rows, words = features(data, offsets, longest, len(gains))
            counts, sums = np.bincount(rows, minlength=len(words)), np.zeros(len(words), np.int64)
            np.add.at(sums, rows, gains[buckets])
            found.append(np.stack([counts, words, sums // np.maximum(counts, 1)]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["n_features", "n_words", "weight"])

    return F.arrow_udf(weighed, "n_features long, n_words long, weight long")(text)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths from the hash of seed and id; a null id counts as empty text."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = RUN, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every document (``doc_id``, ``text``) for the ``text`` of ``target``.

    ``percent`` of the documents with ``least_words`` or more are drawn, by highest score, ties to
    the smaller id; the others have no rank. Null texts have no words, other columns are ignored,
    and of repeated rows each is one document. Two passes read the texts; scores, which are a few
    bytes a document, are then kept in the shared folder and ranked over all tasks.
    """
    shared_dir(docs.sparkSession)
    corpus, long_enough = bucket_counts(docs, longest, buckets, least_words)
    gains = bucket_gains(corpus, bucket_counts(target, longest, buckets, least_words)[0])
    found = docs.select("doc_id", weigh(gains, longest, F.col("text")).alias("found")).select("doc_id", "found.*")
    scored = found.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    able = F.col("n_words") >= least_words
    ranked = with_positions(scored.where(able), [F.desc("score"), F.asc_nulls_last("doc_id")], name="rank")
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= percent * long_enough // 100, F.col("rank")))
    return drawn.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents table towards the benchmark texts."""
    return resample(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
