"""Hashed features of written words, computed for many words at once and remembered per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np

#: Size of the feature space.
FEATURES = 1 << 18
#: Lengths of character n-grams; those with the mark at an end are the word's affixes.
GRAMS = (1, 2, 3, 4)
MARK = "\x02"
#: Words that one worker remembers before it starts anew.
REMEMBERED = 800_000


def word_features(words: list[str], grams: tuple[int, ...] = GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of (position of a word, number of a feature that it has).

    A word has a feature for itself and one for each of its n-grams, ends marked, in lower case.
    """
    lower = [w.lower().replace(MARK, "") for w in words]
    points = np.frombuffer((MARK + MARK.join(lower) + MARK).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    marks = points == ord(MARK)
    owner, before = np.cumsum(marks) - 1, np.concatenate([[0], np.cumsum(marks)])
    owners = [np.arange(len(words))]
    hashes = [np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) for w in lower), dtype=np.uint32, count=len(words))]
    mixed = np.zeros(len(points), dtype=np.uint32)
    for size in range(1, min(max(grams), len(points)) + 1):
        count = len(points) - size + 1
        mixed = mixed[:count] * np.uint32(2654435761) + points[size - 1 :]
        if size not in grams:
            continue
        valid = ~marks if size == 1 else before[size - 1 : size - 1 + count] == before[1 : 1 + count]
        if size == 2:
            valid &= ~(marks[:count] & marks[1:])
        at = np.flatnonzero(valid)
        owners.append(owner[at])
        hashes.append((mixed[at] ^ (mixed[at] >> np.uint32(15))) * np.uint32(2246822519) + np.uint32(size))
    return np.concatenate(owners), (np.concatenate(hashes) % FEATURES).astype(np.int64)


def summed_features(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Mean over each word's features of their rows in ``weights``."""
    owner, feature = word_features(words)
    counts = np.maximum(np.bincount(owner, minlength=len(words)), 1)
    columns = [np.bincount(owner, weights=weights[feature, i], minlength=len(words)) / counts for i in range(weights.shape[1])]
    return np.stack(columns, axis=1).astype(np.float32)


class WordTable(dict):
    """Maps words to rows of a matrix that ``make`` computes for new words, many at a time."""

    def __init__(self, make: Callable[[list[str]], np.ndarray], remembered: int = REMEMBERED):
        super().__init__()
        self._make, self._most = make, remembered
        self._new: list[str] = []
        self._rows = make([])

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self._new.append(word)
        return at

    def rows_of(self, words: list[str]) -> np.ndarray:
        """The words' rows, one after another."""
        if len(self) > self._most:
            self.clear()
            self._rows = self._make([])
        at = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        if self._new:
            self._rows = np.concatenate([self._rows, self._make(self._new)])
            self._new = []
        return self._rows[at]


def text_groups(texts: Iterable[str | None], words: int) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about so many words at most (six characters count as one); a longer text stands alone."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        length = len(text or "") // 6 + 1
        if group and size + length > words:
            yield group
            group, size = [], 0
        group.append(text)
        size += length
    if group:
        yield group


#: Bytes between words: ASCII white space, and also the separators that ``str.split`` counts.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
SEPARATORS = np.isin(np.arange(256), [32, *range(9, 14), *range(28, 32)])
#: The lowest bytes of a 64-bit number, by their count.
LOWEST = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def word_hashes(texts: list[bytes], spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, text after text, and each text's number of words.

    Words are what ``spaces`` part, the space among them.  Equal words have equal hashes on every machine.
    """
    data = b" ".join([*texts, b" " * 8])
    inside = ~spaces[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0)
    # Eight bytes from any place on, read as one number.
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    total, word, at = (stops - starts).astype(np.uint64), np.arange(len(starts)), starts
    while len(word):
        size = stops[word] - at
        total[word] = scrambled(total[word] * np.uint64(0x9E3779B97F4A7C15) + (eight[at] & LOWEST[np.minimum(size, 8)]))
        longer = size > 8
        word, at = word[longer], at[longer] + 8
    return total, counts


def scrambled(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """An even, one-to-one spread of 64-bit numbers, another one for each seed."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
