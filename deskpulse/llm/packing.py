"""Harmonic packing of documents into training sequences of a fixed capacity.

A document is cut into whole sequences, then into pieces of capacity/2, /4, /8 and so on; a tail
shorter than the smallest class joins that class. A sequence of class capacity/k takes exactly k
pieces, so classes fill on their own and each task packs its documents without hearing of the
others: nothing is shuffled. What is left in open sequences when a task ends is put together
largest first, which leaves at most one partly filled sequence for each task and the few tokens
by which tails fall short.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm.tokens import tokenizer

CAPACITY, SMALLEST, END_ID = 1024, 8, 0
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
VOCABULARY = "byte_bpe_50k.json"


def piece_sizes(tokens: int, capacity: int = CAPACITY, smallest: int = SMALLEST) -> Iterator[tuple[int, int]]:
    """Cut a document: yield (class size, length); only a last piece may be shorter than its class."""
    size = capacity
    while tokens:
        if tokens >= size:
            yield size, size
            tokens -= size
        elif size > smallest:
            size //= 2
        else:
            yield size, tokens
            tokens = 0


class Sequences:
    """The open sequences of one task. Pieces are tuples that begin with their length."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.next_id, self.capacity, self.open = first_id, capacity, {}

    def add(self, size: int, piece: tuple) -> Iterator[tuple]:
        """Yield (sequence id, offset, piece) for a sequence that this piece completes."""
        waiting = self.open.setdefault(size, [])
        waiting.append(piece)
        if len(waiting) * size == self.capacity:
            yield from self._close(self.open.pop(size))

    def rest(self) -> Iterator[tuple]:
        """Put what is open together, largest class first."""
        chosen, used = [], 0
        for size in sorted(self.open, reverse=True):
            for piece in self.open[size]:
                if used + size > self.capacity:
                    yield from self._close(chosen)
                    chosen, used = [], 0
                chosen.append(piece)
                used += size
        yield from self._close(chosen)
        self.open = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield self.next_id, offset, piece
            offset += piece[0]
        self.next_id += 1


def pack(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each piece of each document (``doc_id``, ``text``; other columns are ignored).

    ``vocabulary`` is a tokenizer file that every worker can read. A document is its token ids and
    an end id, so null and empty texts are one token long; repeated rows are packed once each.
    ``ids_crc32`` is that of the piece's ids as little-endian 32-bit numbers.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(vocabulary)
        sequences = Sequences(TaskContext.get().partitionId() << 40)
        schema = pa.schema([(field.split()[0], pa.int64()) for field in SCHEMA.split(", ")])

        def batch(placed: list[tuple]) -> pa.RecordBatch:
            rows = [(doc, start, length, crc, total, sequence, offset)
                    for sequence, offset, (length, doc, start, crc, total) in placed]
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [[]] * 7, schema=schema)

        for rows in batches:
            placed = []
            for doc, text in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                ids = memoryview(words.encode(text.as_py() or "") + END_ID.to_bytes(4, "little"))
                total, start = len(ids) // 4, 0
                for size, length in piece_sizes(total):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    placed += sequences.add(size, (length, doc, start, crc, total))
                    start += length
            yield batch(placed)
        yield batch(list(sequences.rest()))

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents table with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
