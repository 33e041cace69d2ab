"""Importance resampling and its checksums against zlib and plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from deskpulse.llm import crc, importance


def test_checksums_of_spans_equal_zlib():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 60_000).astype(np.uint8)
    starts = rng.integers(0, len(data), 3000)
    ends = np.minimum(len(data), starts + rng.choice([0, 1, 7, 63, 64, 65, 128, 129, 5000], 3000))
    starts, ends = np.append(starts, 0), np.append(ends, len(data))
    for at_once in (100, 1 << 18):
        found = crc.crc32_spans(data, starts, ends, at_once)
        assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    assert len(crc.crc32_spans(data, starts[:0], ends[:0])) == 0


def drawn(docs, target, longest):
    """Weight, score and rank of each document, one at a time."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    own = {doc: features(text) for doc, text in docs}
    corpus, wanted = Counter(b for found, _ in own.values() for b in found), Counter(b for text in target for b in features(text)[0])
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
    rows = {}
    for doc, (found, words) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    able = sorted((doc for doc in rows if rows[doc][4] >= 20), key=lambda doc: (-rows[doc][2], doc))
    for rank, doc in enumerate(able[: len(able) * 10 // 100], 1):
        rows[doc][3] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_python(spark, longest):
    rng = random.Random(6)
    words = ["Apple", "pear", "Über", "漢字" * 30, "x1", "plum-tree", "\x00", "ß", "dry"]
    docs = [(i, " ".join(rng.choices(words[: rng.randint(1, 9)], k=rng.randint(0, 60)))) for i in range(300)] + [(300, None), (301, "wood " * 20_000)]
    target = ["apple pear", None, "über " * 50]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, rank int")
    found = importance.resample(frame, spark.createDataFrame([(text,) for text in target], "text string"), longest=longest)
    assert {row["doc_id"]: list(row)[1:] for row in found.collect()} == drawn(docs, target, longest)
    assert importance.resample(frame.limit(0), frame).count() == 0
    assert importance.resample(spark.createDataFrame([(None, "a " * 30), (None, "b " * 30)] * 5, "doc_id long, text string"), frame).where("rank = 1").count() == 1
