"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its weight for being good comes from its own features (capitals, odd
symbols, repeated words and the like) and those of the lines before and after; two more weights
tie neighbouring labels together. Forward and backward sums give each line's probability of being
good. Their mean, weighted by line length, is turned into the document's score by a logistic
curve. Only documents are labelled, so lines of bad documents that look good after a first fit
are relabelled before the next one. All training runs in numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.textbits import span_hashes, text_blocks, word_spans

#: Labelled documents to learn from, fits of the field, and steps of each fit.
SAMPLE_DOCS, FITS, STEPS = 4000, 3, 150
ACCEPTED = 0.3
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()?", "!#$%&*+/<=>@[\\]^_`{|}~", "\x00\x01\x02\x03\x04\x05\x06\x07\x08\x0e\x0f\x7f")
_TABLES = [np.isin(np.arange(256), list(kind.encode())) for kind in _KINDS]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, row and length in bytes of every line; an empty text has no lines."""
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    rows, sizes = np.searchsorted(offsets, starts, "right") - 1, ends - starts
    found = []
    for table in _TABLES:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(table[data], out=sums[1:])
        found.append(np.minimum(1, 8 * (sums[ends] - sums[starts]) / sizes))
    begin, end, _ = word_spans(data, offsets)
    line = np.searchsorted(starts, begin, "right") - 1
    words = np.bincount(line, minlength=len(starts))
    marks = span_hashes(data, begin, end)
    again = np.zeros(len(marks))
    again[1:] = (marks[1:] == marks[:-1]) & (line[1:] == line[:-1])
    some = np.maximum(words, 1)
    found += [np.bincount(line, again, len(starts)) / some, np.minimum(2, np.bincount(line, end - begin, len(starts)) / some / 10),
              np.log1p(words) / 5, words < 3]
    own = np.stack([np.ones(len(starts)), *found], axis=1).astype(np.float32) if len(starts) else np.zeros((0, 10), np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = rows[1:] == rows[:-1]
    before[1:][joined], after[:-1][joined] = own[:-1][joined], own[1:][joined]
    return np.concatenate([own, before, after], axis=1), rows, sizes


def chain(odds: np.ndarray, rows: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected count of neighbouring labels.

    ``odds`` are log-odds of a line by itself, ``ties`` the log-weights of (label, next label).
    All documents advance together, one line at a time.
    """
    weights = np.exp(np.stack([-odds / 2, odds / 2], axis=1).clip(-30, 30).astype(float))
    step = np.exp(ties)
    begins = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(begins, append=len(rows))
    begins = begins[np.argsort(-sizes, kind="stable")]
    active = len(sizes) - np.cumsum(np.bincount(sizes)) if len(sizes) else np.zeros(1, int)  # documents with more lines than i
    forward, backward = weights.copy(), np.ones_like(weights)
    for i in range(len(active) - 1):
        at = begins[: active[i]] + i
        if i:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for i in range(len(active) - 3, -1, -1):
        at = begins[: active[i + 1]] + i
        backward[at] = (weights[at + 1] * backward[at + 1]) @ step.T
        backward[at] /= backward[at].sum(axis=1, keepdims=True)
    both = forward * backward
    joined = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = forward[joined, :, None] * step * (weights[joined + 1] * backward[joined + 1])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class QualityModel:
    weights: np.ndarray
    ties: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The length-weighted mean probability of a row's lines; 0 for an empty text."""
        features, rows, sizes = line_features(data, offsets)
        good, _ = chain(features @ self.weights, rows, self.ties)
        return np.bincount(rows, good * sizes, len(offsets) - 1) / np.maximum(np.diff(offsets), 1)


def _climb(weights: list[np.ndarray], slopes, steps: int, rate: float) -> None:
    """Raise an objective in place, each weight by steps of its own size."""
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for weight, slope, mean, square in zip(weights, slopes(), means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)


def train(sample: pd.DataFrame) -> QualityModel | None:
    """Learn from columns ``text`` and ``quality`` (1 good, 0 bad); None without both kinds."""
    if sample["quality"].nunique() < 2:
        return None
    labels = sample["quality"].to_numpy(dtype=int)
    blocks, done = [], 0
    for data, offsets in text_blocks(pa.array(sample["text"], pa.string())):
        features, rows, sizes = line_features(data, offsets)
        blocks.append((features, rows + done, sizes))
        done += len(offsets) - 1
    features, rows, sizes = map(np.concatenate, zip(*blocks, strict=True))
    if not len(rows):
        return None
    model = QualityModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    good = labels[rows].astype(float)
    joined = rows[1:] == rows[:-1]
    for _ in range(FITS):
        label = good.astype(int)
        seen = np.bincount(2 * label[:-1][joined] + label[1:][joined], minlength=4).reshape(2, 2)

        def slopes() -> list[np.ndarray]:
            found, pairs = chain(features @ model.weights, rows, model.ties)
            return [features.T @ (good - found) / len(rows) - 1e-4 * model.weights, (seen - pairs) / len(rows) - 1e-4 * model.ties]

        _climb([model.weights, model.ties], slopes, STEPS, 0.1)
        found, _ = chain(features @ model.weights, rows, model.ties)
        worst = np.full(len(labels), 2.0)
        np.minimum.at(worst, rows, found)
        good = np.where(labels[rows] == 1, 1.0, (found > 0.5) & (found > worst[rows]))
    found, _ = chain(features @ model.weights, rows, model.ties)
    share = np.bincount(rows, found * sizes, len(labels)) / np.maximum(np.bincount(rows, sizes, len(labels)), 1)
    curve = np.array([1.0, 0.0])

    def curve_slopes() -> list[np.ndarray]:
        miss = labels - 1 / (1 + np.exp(-(curve[0] * share + curve[1])))
        return [np.array([miss @ share, miss.sum()]) / len(labels) - 1e-4 * curve]

    _climb([curve], curve_slopes, 2000, 0.05)
    model.slope, model.shift = curve
    return model


def score(model: QualityModel | None, texts: pa.Array) -> pa.Array:
    found = [np.zeros(0)]
    for data, offsets in text_blocks(texts):
        share = model.good_share(data, offsets) if model else (np.diff(offsets) > 0) * 0.5
        found.append(1 / (1 + np.exp(-(model.slope * share + model.shift))) if model else share)
    return pa.array(np.concatenate(found))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Train on at most SAMPLE_DOCS labelled documents, chosen by the hash of their id."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_DOCS)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "quality").toPandas())


def quality(model: QualityModel | None, text: Column) -> Column:
    """Score from 0 to 1; a null text counts as empty.

    An empty text is scored like one without a good line. If there was nothing to learn from,
    all other texts score 0.5.
    """
    return F.arrow_udf(lambda texts: score(model, texts), "double")(text)


def held_out() -> Column:
    """A fifth of all documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, learning from the labels of four fifths of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), quality(model, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
