"""Language identification by a convolutional network over bytes.

Lower-cased UTF-8 text is cut into windows of 256 bytes. Each byte has a small vector; filters of
two, three and four bytes slide over a window, keep their largest response, and a softmax over
these gives the languages' probabilities. A document's probabilities are the mean of its windows,
weighted by their length, so every byte of every text counts. The network is trained in numpy on
a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.textbits import text_blocks

WINDOW, DEPTH, WIDTHS, FILTERS = 256, 8, (2, 3, 4), 16
#: Documents to learn from, and windows taken from each.
SAMPLE_DOCS, SAMPLE_WINDOWS = 4000, 4
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Network:
    """``vectors`` of bytes, ``filters`` by width with their ``bias``, and the ``output`` layer,
    whose last row is its bias."""

    languages: list[str]
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def random(cls, languages: list[str], rng: np.random.Generator) -> Network:
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls(languages, rng.normal(0, 1, (256, DEPTH)).astype(np.float32), [draw(w * DEPTH, FILTERS) for w in WIDTHS],
                   np.zeros(FILTERS * len(WIDTHS), np.float32), draw(FILTERS * len(WIDTHS) + 1, len(languages)))

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.bias, self.output]

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities, pooled responses (with a 1 for the bias) and where each filter peaked."""
        seen = self.vectors[windows].reshape(len(windows), -1)
        pooled, peaks = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            view = np.lib.stride_tricks.sliding_window_view(seen, width * DEPTH, axis=1)[:, ::DEPTH]
            response = (view.reshape(-1, width * DEPTH) @ weights).reshape(len(windows), -1, FILTERS)
            peaks.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
        pooled = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        pooled = np.concatenate([pooled, np.ones((len(windows), 1), np.float32)], axis=1)
        scores = pooled @ self.output
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), pooled, np.concatenate(peaks, axis=1)

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of ``weights``."""
        found, pooled, peaks = self.forward(windows)
        found[np.arange(len(target)), target] -= 1
        found /= len(target)
        back = (found @ self.output[:-1].T) * (pooled[:, :-1] > 0)
        vectors, filters, rows = np.zeros_like(self.vectors), [], np.arange(len(windows))[:, None, None]
        for i, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            letters = windows[rows, peaks[:, own, None] + np.arange(width)]
            seen = self.vectors[letters].reshape(len(windows), FILTERS, -1)
            filters.append(np.einsum("nfk,nf->kf", seen, back[:, own]))
            np.add.at(vectors, letters, (back[:, own, None] * weights.T).reshape(*letters.shape, DEPTH))
        return [vectors, *filters, back.sum(axis=0), pooled.T @ found]


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all rows, zero-filled at the end of a row, with their row and length."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    begin = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    length = np.minimum(offsets[rows + 1] - begin, WINDOW)
    at = begin[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    return np.where(inside, np.append(data, 0)[np.where(inside, at, len(data))], 0), rows, length


def train(sample: pd.DataFrame, epochs: int = 4, batch: int = 128, rate: float = 0.004, seed: int = 7) -> Network | None:
    """Learn from columns ``text`` and ``lang``; None if there is nothing to learn from."""
    languages = sorted(sample["lang"].unique())
    rng = np.random.default_rng(seed)
    found, labels = [], []
    target = sample["lang"].map(languages.index).to_numpy(dtype=int)
    done = 0
    for data, offsets in text_blocks(pa.array(sample["text"].str.lower(), pa.string())):
        windows, rows, _ = windows_of(data, offsets)
        order = rng.permutation(len(windows))
        ranks = pd.Series(rows[order]).groupby(rows[order]).cumcount().to_numpy()
        chosen = order[ranks < SAMPLE_WINDOWS]
        found.append(windows[chosen])
        labels.append(target[done + rows[chosen]])
        done += len(offsets) - 1
    if not found or not sum(map(len, found)):
        return None
    windows, target = np.concatenate(found), np.concatenate(labels)
    network = Network.random(languages, rng)
    means = [np.zeros_like(w) for w in network.weights()]
    squares = [np.zeros_like(w) for w in network.weights()]
    step = 0
    for _ in range(max(epochs, 400 * batch // len(windows))):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            step += 1
            chosen = order[at : at + batch]
            for weight, slope, mean, square in zip(
                    network.weights(), network.gradients(windows[chosen], target[chosen]), means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return network


def has_letter(text: str) -> bool:
    """Whether a text has a letter; digits and other numbers are none."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def identify(network: Network | None, texts: pa.Array) -> pa.Array:
    """Language and probability of each text, a few hundred texts at a time."""
    names, scores = [], []
    for at in range(0, len(texts), 256):
        known = []
        for text in (text or "" for text in texts[at : at + 256].to_pylist()):
            known.append(text.lower() if network and has_letter(text) else "")
        for data, offsets in text_blocks(pa.array(known, pa.string()), 1 << 18):
            windows, rows, length = windows_of(data, offsets)
            total = np.zeros((len(offsets) - 1, len(network.languages) if network else 1))
            for first in range(0, len(windows), 256):
                part = slice(first, first + 256)
                np.add.at(total, rows[part], network.forward(windows[part])[0] * length[part, None])
            total /= np.maximum(np.diff(offsets), 1)[:, None]
            names += [network.languages[i] if size else UNKNOWN for i, size in zip(total.argmax(axis=1), np.diff(offsets), strict=True)]
            scores += total.max(axis=1).clip(0, 1).tolist()
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def learn(labelled: DataFrame) -> Network | None:
    """Train on at most SAMPLE_DOCS documents with ``text`` and ``lang``, chosen by the hash of their id.

    Only ids are sorted; texts are read for the chosen ones alone.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS).distinct()
    return train(rows.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "lang").toPandas())


def language(network: Network | None, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score``.

    A null text, or one without letters, is ``und`` with score 0; so is all text if there was
    nothing to learn from. Equal texts get equal results.
    """
    return F.arrow_udf(lambda texts: identify(network, texts), "lang_pred string, score double")(text)


def held_out() -> Column:
    """A third of all documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the documents with a language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language(learn(docs.where(~held_out())), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
