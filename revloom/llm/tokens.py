"""Byte-level BPE token ids of whole texts, as little-endian unsigned 32-bit numbers."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import numpy as np
import tiktoken

from revloom.llm.wordforms import text_groups, word_hashes

#: How this vocabulary cuts a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bounds the memory of one worker's word cache; words beyond it are encoded each time they occur.
CACHED_WORDS = 800_000
#: Words that are encoded together; each of them once, however often it occurs.
BATCH_WORDS = 200_000
BLANK = np.arange(256) == ord(" ")
WIDTH = 4


class TextEncoder:
    """Encodes texts with a rank file, remembering the ids of words.

    A space before a visible character always starts a new piece, so a text can be cut there and each
    part encoded alone.  Texts with other uses of the space go through the vocabulary as a whole.
    Strings that look like special tokens are ordinary text, unless they are given as ``special``, with their ids.
    """

    def __init__(self, rank_file: str, special: dict[str, int] | None = None):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._vocabulary = tiktoken.Encoding("byte_bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._words: dict[str, bytes] = {}
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._spaced = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self._special = {text: array("I", [number]).tobytes() for text, number in (special or {}).items()}
        self._marks = re.compile("|".join(map(re.escape, special))) if special else None
        self._loose_space = re.compile(r" (?:\s|$)").search

    def _whole(self, text: str) -> bytes:
        return array("I", self._vocabulary.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if self._marks and (found := self._marks.findall(text)):
            parts = map(self._plain, self._marks.split(text))
            return b"".join(part + self._special.get(mark, b"") for part, mark in zip(parts, [*found, ""], strict=True))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if self._loose_space(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        ids = list(map(self._words.get, rest))
        if None in ids:
            for i, known in enumerate(ids):
                if known is None:
                    ids[i] = self._whole(" " + rest[i])
                    if len(self._words) < CACHED_WORDS:
                        self._words[rest[i]] = ids[i]
        return self._whole(first) + b"".join(ids)

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as ``encode`` gives them."""
        for group in text_groups(texts, BATCH_WORDS):
            alone = [bool(self._loose_space(text) or self._marks and self._marks.search(text)) for text in group]
            cut = [("", "", "") if one else text.partition(" ") for one, text in zip(alone, group, strict=True)]
            ids, ends = self._together([rest for _, _, rest in cut])
            start = 0
            for one, text, (first, _, _), end in zip(alone, group, cut, ends, strict=True):
                yield self.encode(text) if one else self._whole(first) + ids[start:end].tobytes()
                start = end

    def _together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that each follow a space and have single spaces, one after another, and where each text's end."""
        hashes, counts = word_hashes([text.encode() for text in texts], BLANK)
        if not len(hashes):
            return np.zeros(0, dtype="<u4"), counts
        _, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        words = " ".join(filter(None, texts)).split(" ")
        known = np.array(self._vocabulary.encode_ordinary(" " + " ".join([words[i] for i in where])), dtype="<u4")
        # Only a word's first id stands for bytes that begin with a space.
        first = np.flatnonzero(self._spaced[known])
        sizes = np.diff(first, append=len(known))[which]
        ends = np.cumsum(sizes)
        ids = known[np.repeat(first[which] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.cumsum(counts)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for, one after another."""
        return b"".join(map(self._bytes.__getitem__, array("I", ids)))
