"""Byte-level BPE token ids of whole texts.

A text goes through the tokenizer in one call. Keeping a table of words would cost more than it
saves, since texts go on bringing new ones. Very long runs of white space are cut out first, because
the tokenizer's pattern would need a stack as deep as they are long.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken

#: How the vocabulary cuts texts. ``++`` never gives characters back, which finds the same pieces in less time.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A run of a thousand or more characters that Unicode calls white space.
_LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def _byte_of() -> dict[str, int]:
    """The byte that each character of the vocabulary file stands for: printable ones for
    themselves, the others for characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def tokenizer(path: str) -> TokenIds:
    """One per Python worker and vocabulary file."""
    return TokenIds(path)


class TokenIds:
    """Turns texts into ids, as little-endian 32-bit numbers.

    ``path`` is a tokenizers JSON file whose ids follow the order of its merges.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of()
        ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.special = tuple(special)
        self.model = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text.

        A long run is one token sequence, without its last character if a word follows.
        """
        found, at = [], 0
        for run in _LONG_RUN.finditer(text) if len(text) >= 1000 else ():
            end = run.end()
            if end < len(text) and not text.startswith(self.special or "\0", end):
                end -= 1
            found.append(self.model.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            found.append(np.array(self.model._encode_single_piece(text[run.start() : end]), np.uint32))
            at = end
        found.append(self.model.encode_to_numpy(text[at:], allowed_special="all"))
        return b"".join(ids.astype("<u4", copy=False).tobytes() for ids in found)
