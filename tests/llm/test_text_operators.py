"""Operators on texts, against plain Python or the library whose results they must equal."""

import os
import random
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from deskpulse.llm import fingerprints, language, licences, packing, quality, simhash, tokens, wordpieces

SCHEMA = "doc_id long, text string, ids string, found string"  # with columns that results are named like
ODD = [None, "", " \n\t ", "word", "Two words", "the same text again " * 9, "the same text again " * 9, "ü漢🤗 \x00 <|endoftext|>  x\n \ny", "long " * 40_000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_wordpieces_equal_the_library(odd, empty):
    path = vocabulary(wordpieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    words = wordpieces.transducer(path)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(" \naabeehiinottt.,!?éü漢🤗07-_=", k=rng.randint(0, 40)))
        ids = np.frombuffer(words.encode(text), "<i4").tolist()
        assert ids == library.encode(text) and words.decode(ids) == library.decode(ids) == text
    rows = {r["doc_id"]: r for r in wordpieces.encode_decode(odd, path).collect()}
    assert all(rows[i]["decoded"] == (text or "") for i, text in enumerate(ODD))
    assert rows[0]["ids"] == [] and wordpieces.encode_decode(empty, path).count() == 0


def test_unigram_path_has_the_least_weight():
    model = wordpieces.sentencepiece_model_pb2.ModelProto()
    model.normalizer_spec.remove_extra_whitespaces = False
    model.trainer_spec.model_type = 1
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), *[(f"<0x{b:02X}>", 0, 6) for b in range(256)],
                               ("▁", -3, 1), ("a", -2, 1), ("b", -2, 1), ("ab", -3, 1), ("▁a", -2.5, 1), ("ba", -1, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    words = wordpieces.Transducer(model)
    assert words.least_path("▁aba") == ["▁a", "ba"] and words.least_path("▁ab") == ["▁a", "b"]


def test_packed_pieces_restore_every_document(odd, empty):
    path = vocabulary(packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(odd, path).collect()
    for doc, text in enumerate(ODD):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for row in sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"]):
            piece = np.array(ids[row["start"] : row["start"] + row["length"]], "<u4").tobytes()
            assert (row["start"], row["doc_tokens"], row["ids_crc32"]) == (at, len(ids), zlib.crc32(piece))
            at += row["length"]
        assert at == len(ids)
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= packing.CAPACITY and packing.pack(empty, path).count() == 0


def test_long_white_space_is_tokenized_like_the_library():
    path = vocabulary(packing.VOCABULARY)
    library, words = Tokenizer.from_file(path), packing.tokenizer(path)
    runs = [white * size for white in (" ", "\t", "\n") for size in (999, 1000, 20_001)] + [" \n" * 3000, "\u3000" * 1500, "\x1c" * 1500]
    for run in runs:
        for text in (run, f"a{run}", f"{run}b", f"a {run}b c{run}!", f"a{run}<|endoftext|>{run}x"):
            assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for white in " \t\n":
        run = white * 2_000_000
        for text in (run, f"a{run}b"):
            assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_text_is_tokenized_in_one_call_like_the_library():
    path = vocabulary(packing.VOCABULARY)
    library, words, rng = Tokenizer.from_file(path), tokens.TokenIds(path), random.Random(4)
    words.model = Mock(wraps=words.model)
    parts = [" ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\xa0", "\u3000", "a", "Word", "é", "漢字", "12", "½", "'s", "'ll", "'", "'re", "!?", "<|endoftext|>", "<|", "😀"]
    # texts made up for the test
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)), " ".join(map(str, range(5000)))]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(words.model.mock_calls) == len(texts)


def test_numbers_are_no_letters():
    assert [language.has_letter(text) for text in ("½", "² Ⅷ 7_", "", "x", "7 漢")] == [False, False, False, True, True]


def test_fingerprints_estimate_common_shingles():
    rng = random.Random(5)
    words = [str(rng.random()) for _ in range(2000)]
    texts = [" ".join(words), " ".join(words[:1000] + words[:0:-1][:1000]), " ".join(words), None, ""]
    marks = fingerprints.minhash(pa.array(texts))
    assert marks[0] == marks[2] and marks[3] == marks[4]
    near = fingerprints.agreement(marks.take([0, 0, 3, 0]), marks.take([1, 2, 4, 3])).to_pylist()
    assert near[0] == pytest.approx(996 / 2996, abs=0.08) and near[1:] == [1, 1, pytest.approx(0, abs=0.04)]  # three standard errors of 512 bins


def test_empty_bins_borrow_from_the_first_filled_one_they_try(monkeypatch):
    rng, size, calls = np.random.default_rng(3), fingerprints.BINS, []
    bins = np.full((6, size), fingerprints._EMPTY)
    for row, filled in enumerate((0, 1, 2, 40, 300, size)):
        bins[row, rng.choice(size, filled, replace=False)] = rng.integers(0, 1 << 55, filled)
    expected = bins.copy()
    for row, own in zip(*np.nonzero(bins == fingerprints._EMPTY), strict=True):
        if row:
            tried = fingerprints.mix(np.uint64(own << 32) + np.arange(1, 10_000, dtype=np.uint64)) % np.uint64(size)
            expected[row, own] = next(value for value in bins[row, tried.astype(int)] if value != fingerprints._EMPTY)
    mix = fingerprints.mix
    monkeypatch.setattr(fingerprints, "mix", lambda x: calls.append(len(x)) or mix(x))
    fingerprints._densify(bins)
    assert (bins == expected).all()
    assert len(calls) < 100  # a row with a single filled bin needs thousands of attempts


def test_simhash_groups_equal_brute_force(spark, odd, empty):
    texts = [t.as_py() for t in pa.array(ODD, pa.string())]
    for text, mark in zip(texts, simhash.fingerprints(pa.array(texts)).to_pylist(), strict=True):
        words = (text or "").lower().encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert mark % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(40)]
    marks = [rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for _ in range(600)] + [centres[0]] * 50
    marks = [m % 2**64 - (m % 2**64 >> 63 << 64) for m in marks]
    root = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if ((marks[i] ^ marks[j]) % 2**64).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = simhash.near_groups(spark.createDataFrame(list(enumerate(marks)), "doc_id long, fingerprint long")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))
    assert simhash.near_duplicates(empty).count() == 0


def test_thresholds_cover_the_distance_and_avoid_crowded_parts():
    even = np.full((4, 1 << 16), 3.0)
    assert simhash.thresholds(even) == [0, 0, 0, 0]
    crowded = even.copy()
    crowded[2] = 0
    crowded[2, 5] = 3.0 * (1 << 16)
    chosen = simhash.thresholds(crowded)
    assert chosen[2] == -1 and sum(t + 1 for t in chosen) == 4


def test_models_separate_held_out_texts(spark, sf_mid, odd, empty):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = language.identify_documents(spark, sf_mid).where("held_out").join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert found > 0.95
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    found = quality.score_documents(spark, sf_mid).where("held_out").join(labels, "doc_id").selectExpr("avg(int(quality = predicted))").first()[0]
    assert found > 0.95
    for network in (None, language.train(docs.limit(50).toPandas())):
        got = odd.select(language.language(network, odd["text"]).alias("x")).select("x.*").collect()
        assert [g["lang_pred"] for g in got[:3]] == ["und"] * 3 and all(0 <= g["score"] <= 1 for g in got)
    assert language.learn(empty.selectExpr("doc_id", "text", "found lang")) is None
    assert odd.select(quality.quality(None, odd["text"]).alias("x")).where("x between 0 and 1").count() == len(ODD)


def test_licence_rules(spark, empty):
    text = ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and so on.\n\n"
            "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n"
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\nAll rights reserved.')
    rows = licences.scan(spark.createDataFrame([(1, text), (2, None), (3, "See you may obtain a copy of the License at x.")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licences"] for r in rows] == [["MIT", "rights-reserved"], [], []]
    assert rows[2]["unmatched"] == ["Apache-copy"] and licences.scan(empty).count() == 0
    assert all(any(cue in phrase for cue in licences.CUES) for _, phrase in licences._phrases())


def test_documents_without_an_id_are_grouped(spark):
    marks = [(None, 0), (7, 1), (None, 0xFF00), (None, 0xFF01), (None, 0xFF << 40), (9, 0xFF << 20)]
    found = simhash.near_groups(spark.createDataFrame(marks, "doc_id long, fingerprint long")).collect()
    assert {r["fingerprint"]: (r["component_id"], r["root"]) for r in found} == {
        0: (7, 0), 1: (7, 0), 0xFF00: (None, 0xFF00), 0xFF01: (None, 0xFF00), 0xFF << 40: (None, 0xFF << 40), 0xFF << 20: (9, 0xFF << 20)}


def test_every_licence_of_a_sentence_is_found(spark):
    cases = {
        "under the Apache License, Version 2.0 or the MIT License": ["Apache-2", "MIT"],
        "MIT License\nBSD-3-Clause\nGPL-3.0\nGPL-2.0-or-later": ["MIT", "BSD-3", "GPL-3", "GPL-2"],
        "subject to the terms of the Mozilla Public License, v. 2.0. If a copy": ["MPL-2"],
        "GNU General Public License v3.0, LGPL-2.1-only": ["GPL-3", "LGPL-2.1"],
        "Text is (CC) BY 4.0": ["CC-BY-4.0"], "CC  BY\t4.0": ["CC-BY-4.0"], "A license. Version 2.0": []}
    rows = licences.scan(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["sentences"] for r in rows] == list(cases.values())
    assert rows[0]["licences"] == ["Apache-2.0", "MIT"] and not any(" " in cue for cue in licences.CUES)
