"""Near-duplicate documents by SimHash and the general pigeonhole principle.

A document's 64-bit fingerprint takes, bit by bit, the majority of its shingles' hashes. To find
all fingerprints that differ in at most three bits, the 64 bits are grouped into four parts, with
correlated bits together. Each part gets a threshold; where the thresholds plus one sum to the
maximum distance plus one, any two near fingerprints are within the threshold in some part. A
dynamic programme allots the thresholds so that the number of comparisons is smallest, estimated
from how often each value of a part occurs. Fingerprints that share a value are compared inside
one task, which reports only enough links to hold each group together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.components import component_roots, stars
from deskpulse.session import shared_dir

BITS, PARTS, SEED = 64, 4, 42
WIDTH = BITS // PARTS
SHINGLE_WORDS, MOST_BITS = 3, 3
#: Groups above this size are divided by further bits before they are compared.
SMALL_GROUP = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Fingerprints as signed 64-bit numbers; 0 for a text without words or null.

    A to Z are lower-cased, words end at ASCII white space, repeated shingles count repeatedly,
    and a text of fewer words is one shingle.
    """
    found = np.zeros(len(texts), np.uint64)
    for row, text in enumerate(texts):
        words = (text.as_py() or "").encode().translate(_LOWER).split()
        if words:
            shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
            hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles])
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
            found[row] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(">u8")[0]
    return pa.array(found.view(np.int64))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    return F.arrow_udf(lambda texts: fingerprints(texts, shingle_words), "long")(text)


def part_values(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The value of each chosen group of bits; ``bits`` has a row of bit numbers for each group."""
    found = np.zeros((len(marks), len(bits)), np.int64)
    for i in range(bits.shape[1]):
        found = found << 1 | (marks.view(np.uint64)[:, None] >> bits[:, i].astype(np.uint64) & np.uint64(1)).astype(np.int64)
    return found


def correlated_parts(together: np.ndarray, total: int) -> np.ndarray:
    """Group bits into parts: each part starts with a free bit and takes those most correlated with it.

    ``together`` counts, for each pair of bits, the fingerprints in which both are set.
    """
    share = together / max(total, 1)
    own = np.diag(share)
    spread = np.sqrt(own * (1 - own)) + 1e-9
    related = np.abs(share - np.outer(own, own)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, parts = list(range(BITS)), []
    while free:
        part = [free.pop(int(np.argmax(related[np.ix_(free, free)].max(axis=1))))]
        while len(part) < WIDTH:
            part.append(free.pop(int(np.argmax(related[np.ix_(free, part)].sum(axis=1)))))
        parts.append(part)
    return np.array(parts)


def flips(threshold: int) -> np.ndarray:
    """All values of a part with at most ``threshold`` bits set."""
    return np.array([sum(1 << b for b in chosen) for size in range(threshold + 1)
                     for chosen in itertools.combinations(range(WIDTH), size)], np.int64)


def thresholds(counts: np.ndarray, most_bits: int = MOST_BITS) -> list[int]:
    """The cheapest allotment; -1 leaves a part out.

    ``counts`` has, for each part, how many fingerprints have each value. The cost of a threshold
    is the number of rows sent out and of pairs compared.
    """
    values = np.arange(1 << WIDTH)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in counts.astype(float):
        costs, pairs, done = {-1: 0.0}, 0.0, 0
        for threshold in range(most_bits + 1):
            masks = flips(threshold)
            pairs += sum(float(own @ own[values ^ mask]) for mask in masks[done:])
            done = len(masks)
            costs[threshold] = own.sum() * done + pairs
        step: dict[int, tuple[float, list[int]]] = {}
        for (used, (cost, chosen)), (threshold, more) in itertools.product(best.items(), costs.items()):
            key = used + threshold + 1
            if key <= most_bits + 1 and cost + more < step.get(key, (np.inf,))[0]:
                step[key] = cost + more, [*chosen, threshold]
        best = step
    return best[most_bits + 1][1]


def links(marks: np.ndarray, groups: np.ndarray, most_bits: int = MOST_BITS, divide: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near fingerprints in the same group: enough links to connect all that are."""
    order = np.argsort(groups, kind="stable")
    marks, groups = marks[order].view(np.uint64), groups[order]  # signed numbers would lose the sign bit
    begins = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    sizes = np.diff(begins, append=len(groups))
    left, right = [], []
    small = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    for step in range(1, SMALL_GROUP):
        small = small[small + step < len(groups)]
        small = small[groups[small] == groups[small + step]]
        if not len(small):
            break
        near = small[np.bitwise_count(marks[small] ^ marks[small + step]) <= most_bits]
        left.append(near)
        right.append(near + step)
    large = np.flatnonzero(np.repeat(sizes > SMALL_GROUP, sizes))
    if divide and len(large):
        # The same principle again: of most_bits + 1 ranges of bits, near fingerprints share one.
        for bits in np.array_split(np.arange(BITS), most_bits + 1):
            value = part_values(marks[large], bits[None])[:, 0]
            _, finer = np.unique(np.stack([groups[large], value]), axis=1, return_inverse=True)
            a, b = links(marks[large], finer.reshape(-1), most_bits, divide=False)
            left.append(large[a])
            right.append(large[b])
    elif len(large):
        for begin, size in zip(begins[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
            free, reached = np.arange(begin, begin + size), []
            while len(free) or reached:
                if not reached:
                    reached, free = [free[0]], free[1:]
                at = reached.pop()
                near = np.bitwise_count(marks[free] ^ marks[at]) <= most_bits
                left.append(np.full(near.sum(), at))
                right.append(free[near])
                reached += free[near].tolist()
                free = free[~near]
    join = lambda x: order[np.concatenate([np.zeros(0, int), *x])]
    return join(left), join(right)


def near_groups(marks: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable over links of at most ``most_bits`` bits.

    ``marks`` has a ``doc_id`` and a ``fingerprint`` (long). Equal fingerprints are compared once.
    A row without an id belongs to its group like any other; ``component_id`` is null where no row
    of the group has an id. ``root``, the group's smallest fingerprint, tells such groups apart.
    """
    shared_dir(marks.sparkSession)
    marks = marks.select("doc_id", "fingerprint").checkpoint()
    classes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()

    def pairs_set(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = part_values(batch["fingerprint"].to_numpy(), np.arange(BITS)[:, None]).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([np.arange(BITS * BITS), total.reshape(-1).astype(np.int64)], names=["pair", "n"])

    only = classes.select("fingerprint")
    together = np.zeros(BITS * BITS)
    for pair, n in only.mapInArrow(pairs_set, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        together[pair] = n
    bits = correlated_parts(together.reshape(BITS, BITS), classes.count())

    def value_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PARTS << WIDTH, np.int64)
        for batch in batches:
            values = part_values(batch["fingerprint"].to_numpy(), bits) + (np.arange(PARTS) << WIDTH)
            total += np.bincount(values.reshape(-1), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([seen, total[seen]], names=["value", "n"])

    counts = np.zeros(PARTS << WIDTH)
    seen = only.mapInArrow(value_counts, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).toPandas()
    counts[seen["value"]] = seen["n"]
    chosen = thresholds(counts.reshape(PARTS, -1), most_bits)

    def probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = part_values(batch["fingerprint"].to_numpy(), bits)
            for part, threshold in enumerate(chosen):
                for mask in flips(threshold):
                    yield pa.record_batch([(values[:, part] ^ mask) + (part << WIDTH), batch["fingerprint"]], names=["value", "fingerprint"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by value; the last value of a batch waits for the next batch."""
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = np.stack([batch[c].to_numpy() for c in ("value", "fingerprint")]) if batch else np.zeros((2, 0), np.int64)
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            ready = held.shape[1] if batch is None else int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            if ready:
                groups, marks = held[:, :ready]
                held = held[:, ready:]
                a, b = links(marks, groups, most_bits)
                node, root = stars(marks[a], marks[b])
                yield pa.record_batch([node, root], names=["node", "root"])

    partitions = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probed = only.mapInArrow(probes, "value long, fingerprint long")
    edges = probed.repartition(partitions, "value").sortWithinPartitions("value").mapInArrow(compared, "node long, root long")
    roots = component_roots(edges)
    named = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id", "root")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and group of every document, by ``doc_id`` and ``text``; other columns are ignored.

    A document alike to no other is a group of its own. Texts without words share fingerprint 0
    and so form one group.
    """
    return near_groups(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), most_bits)


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
