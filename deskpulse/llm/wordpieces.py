"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

Three transducers are compiled from a model file: the normaliser (a leading space, spaces to the
visible mark), the pieces (each accepts its characters and emits its id) and byte fallback (any
other character emits the ids of its UTF-8 bytes). ``Transducer.encode`` composes them with a
text and takes the path of least total weight, in the tropical semiring.

The weight of a unigram piece is its negated score. A byte-pair model has no such sum; its result
is instead the only path on which no two neighbouring pieces would have merged in another way.
There, forbidden neighbours weigh infinity and everything else nothing.

No piece holds a space mark after another character, so every word is a path of its own; where no
piece goes on after a letter with anything but letters, words also end there. Their ids are kept in a bounded table, as most words of a text have been seen before.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
WORDS_KEPT = 1 << 19
MODEL = "piece_bpe_32k.model"
SCHEMA = "doc_id long, ids array<int>, decoded string"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: The same, also cut after each run of Latin, Greek or Cyrillic letters.
_LETTER = "A-Za-z\u00C0-\u024F\u0370-\u052F"
_SHORT_WORD = re.compile(f"{MARK}*[^{MARK}{_LETTER}]*[{_LETTER}]+|{MARK}*[^{MARK}{_LETTER}]+|{MARK}+")
_LETTER_ENDS = re.compile(f"[{_LETTER}][^{_LETTER}]")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE, _BPE = 1, 2, 3, 6, 2


@functools.cache
def transducer(path: str) -> Transducer:
    """One per Python worker and model file."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return Transducer(model)


class Transducer(dict):
    """Maps a normalised word to its ids as little-endian 32-bit numbers.

    Models with a character map, user-defined pieces or white-space removal are refused, as their
    normaliser is not built here.
    """

    def __init__(self, model: sentencepiece_model_pb2.ModelProto):
        super().__init__()
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models with the identity normaliser are supported")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        kinds = [p.type for p in model.pieces]
        if set(kinds) != {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("only models with byte fallback and without user-defined pieces are supported")
        self.bpe = model.trainer_spec.model_type == _BPE
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces that reach over a space are not supported")
        self.word = _WORD if any(map(_LETTER_ENDS.search, self.ids)) else _SHORT_WORD
        self.weight = {p.piece: -p.score for p in model.pieces if p.type == _NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        # SentencePiece scores a character without a piece ten below the worst piece.
        self.fallback = max(self.weight.values(), default=0) + 10
        self.longest = max(map(len, self.ids), default=1)
        self.reach: dict[str, int] = {}  # length of the longest piece that begins with two characters
        for piece in self.ids:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        self.codes = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.output = [b"" if p.type == _CONTROL else b" \xe2\x81\x87 " if p.type == _UNKNOWN
                       else bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE
                       else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.allowed: dict[tuple[str, str], bool] = {}

    def _history(self, piece: str) -> tuple[list, list] | None:
        """The pieces at the right and at the left end of ``piece`` while it is merged from its
        characters, each with the weight of the merge that ends it; None if merging its
        characters gives something else."""
        if piece not in self.edges:
            parts, right, left = list(piece), [], []
            while len(parts) > 1:
                weight, at = min((self.weight.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if weight == math.inf:
                    break
                if at == len(parts) - 2:
                    right.append((parts[-1], weight))
                if at == 0:
                    left.append((parts[0], weight))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = (piece, math.inf)
            self.edges[piece] = ([*right, whole], [*left, whole]) if len(parts) == 1 else None
        return self.edges[piece]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether byte-pair merging leaves the border between two neighbouring pieces alone.

        A merge over the border happens if it comes before both sides have grown on; of equal
        merges the left one comes first.
        """
        begins = self._history(piece)
        if begins is None:
            return False
        for a, until_a in self._history(before)[0]:
            for b, until_b in begins[1]:
                over = self.weight.get(a + b)
                if over is not None and over < until_a and over <= until_b:
                    return False
        return True

    def only_path(self, word: str) -> list[str]:
        """Pieces of the one path of finite weight through a byte-pair model.

        A beginning of the word has one such path too, so a position that leads nowhere is never
        tried again; longer pieces are tried first.
        """
        weight, allowed, size = self.weight, self.allowed, len(word)
        path, dead, at, end = [""], set(), 0, size
        while at < size:
            before = path[-1]
            end = min(end, at + self.reach.get(word[at : at + 2], 1))
            while end > at:
                piece = word[at:end]
                if (piece in weight or end - at == 1) and end not in dead:
                    pair = before, piece
                    fits = allowed.get(pair)
                    if fits is None:
                        if len(allowed) >= WORDS_KEPT:
                            allowed.clear()
                        fits = allowed[pair] = self.may_follow(before, piece) if before else self._history(piece) is not None
                    if fits:
                        break
                end -= 1
            if end > at:
                path.append(piece)
                at, end = end, size
            else:
                dead.add(at)
                end = at - 1
                at -= len(path.pop())
        return path[1:]

    def least_path(self, word: str) -> list[str]:
        """Pieces on the path of least summed weight through a unigram model."""
        total, last = [0.0] + [math.inf] * len(word), [""] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                weight = self.weight.get(piece, self.fallback if end - start == 1 else math.inf)
                if total[start] + weight < total[end]:
                    total[end], last[end] = total[start] + weight, piece
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def spell(self, character: str) -> bytes:
        """Ids of a character that is no piece: those of its bytes."""
        return b"".join(self.bytes[b].to_bytes(4, "little") for b in character.encode())

    def __missing__(self, word: str) -> bytes:
        """Ids on the path of least weight that accepts the whole word."""
        if len(self) >= WORDS_KEPT:
            self.clear()
        path = self.only_path(word) if self.bpe else self.least_path(word)
        self[word] = found = b"".join([self.codes.get(piece) or self.spell(piece) for piece in path])
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text; an empty one has none."""
        if not text:
            return b""
        marked = self.prefix + text.replace(" ", MARK)
        return b"".join(map(self.__getitem__, self.word.findall(marked)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def encode_decode(docs: DataFrame, model: str) -> DataFrame:
    """The ids of each ``text`` and the text decoded from them, by ``doc_id``.

    ``model`` is a SentencePiece file that every worker can read. Null texts count as empty and
    have no ids; repeated rows give repeated results; other columns are ignored.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = transducer(model)
        for rows in batches:
            found = [np.frombuffer(words.encode(text.as_py() or ""), "<i4") for text in rows["text"]]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.record_batch([rows["doc_id"], ids, pa.array([words.decode(x.tolist()) for x in found], pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encoded, SCHEMA)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode the documents table with the model in the folder that TOKENIZER_DIR names."""
    return encode_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
