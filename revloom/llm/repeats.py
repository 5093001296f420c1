"""Passages of 50 or more words that another document has already, found by recompression.

Recompression shortens texts in rounds.  A round names runs of one symbol and pairs of neighbouring symbols,
and puts the names in their place.  A name is a hash of what it stands for and pairs are chosen by the
symbols' own hashes, so all tasks name alike: equal passages get equal symbols inside, whatever surrounds them.
Each symbol carries the words its making depended on, its reach.

1. Every window of 50 words is represented by one symbol whose reach lies inside the window, so equal windows
   share it.  Symbols that only one text has rule out their windows.
2. Symbols of 100 words or more that an earlier document has too are repeats as a whole.
3. The windows left over, mostly at the edges of repeats, are compared by hashes of all their words.

A repeat needs two independent hashes of its words to agree, the 64-bit name and a 16-bit check sum.  Among the windows of
100 TB of text, names alone would take some 600,000 for others by chance, and both together about ten.

Together the three steps find exactly the windows that start in an earlier document as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.stored import stored, stored_meanwhile
from revloom.llm.wordforms import scrambled, text_groups, word_hashes

WINDOW, LONG = 50, 100
#: Rounds until symbols represent windows, and in all.
WINDOW_ROUNDS, ROUNDS = 7, 40
BATCH_WORDS = 300_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NONE = np.uint64(2**64 - 1)
#: Base of the check sums, and its inverse among 64-bit numbers.
BASE = np.uint64(0xD6E8FEB86659FD93)
UNBASE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


@dataclass
class Symbols:
    """Consecutive symbols of many texts: name, text, first word, end, and the reach's first word and end."""

    name: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def neighbours(self) -> np.ndarray:
        """Whether each symbol and the next one stand in one text."""
        return self.text[:-1] == self.text[1:]

    def joined(self, first: np.ndarray, last: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Symbols:
        return Symbols(name, self.text[first], self.start[first], self.end[last], low, high)


def name_runs(of: Symbols, turn: int) -> Symbols:
    """Replace each run of one symbol by a name for symbol and length.  Where it ends depends on the neighbours."""
    same = of.neighbours() & (of.name[:-1] == of.name[1:])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    last = np.append(first[1:], len(of.name)) - 1
    count = (last - first + 1).astype(np.uint64)
    name = np.where(count > 1, scrambled(of.name[first] + count * FACTOR, turn), of.name[first])
    return of.joined(first, last, name, *_with_neighbours(of, first, last, np.ones(len(first), bool), np.ones(len(first), bool)))


def name_pairs(of: Symbols, turn: int) -> Symbols:
    """Replace pairs of a left and a right symbol by a name; each symbol's hash says which it is in this round."""
    left = (scrambled(of.name, turn) & np.uint64(1)) == 0
    paired = of.neighbours() & left[:-1] & ~left[1:]
    first = np.flatnonzero(~np.concatenate([[False], paired]))
    last = np.append(first[1:], len(of.name)) - 1
    pair = last > first
    name = np.where(pair, scrambled(of.name[first] * FACTOR + of.name[last], turn), of.name[first])
    # A symbol that stays single depends on the neighbour that it might have joined.
    return of.joined(first, last, name, *_with_neighbours(of, first, last, ~pair & ~left[first], ~pair & left[first]))


def _with_neighbours(of: Symbols, first: np.ndarray, last: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reach of joined symbols, with that of the neighbours where asked for.  A text's end is a neighbour beyond any window."""
    linked = np.concatenate([[False], of.neighbours(), [False]])
    low, high = np.minimum(of.low[first], of.low[last]), np.maximum(of.high[first], of.high[last])
    outside = np.where(linked[first], of.low[first - 1], -1)
    low = np.where(before, np.minimum(low, outside), low)
    beyond = np.where(linked[last + 1], of.high[np.minimum(last + 1, len(of.high) - 1)], np.iinfo(np.int64).max)
    return low, np.where(after, np.maximum(high, beyond), high)


def window_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the 50 words from each place on."""
    count = len(words) - WINDOW + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    done = 0
    power, width = words, 1
    # Binary steps: hashes of 1, 2, 4 ... words give those of 50.
    while count > 0 and done < WINDOW:
        if WINDOW & width:
            total = scrambled(total * FACTOR + power[done : done + count], width)
            done += width
        power = scrambled(power[:-width] * FACTOR + power[width:], width) if len(power) > width else power
        width *= 2
    return total


def word_checks(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 16-bit check sum of the words of each range, which depends on nothing else and is not related to the names."""
    powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(words), BASE))])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled(words, 98) * powers[:-1])])
    # Dividing by the power of the first place makes equal words equal wherever they stand.
    back = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(words), UNBASE))])
    return (scrambled((total[ends] - total[starts]) * back[starts], 97) >> np.uint64(48)).astype(np.uint16).view(np.int16)


def smallest_covering(starts: np.ndarray, ends: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """For each place, the smallest value of the ranges (at most 64 long) that cover it; ``NONE`` if none does."""
    levels = [np.full(count, NONE, dtype=np.uint64) for _ in range(7)]
    length = ends - starts
    level = np.frexp(np.maximum(length, 1).astype(float))[1] - 1
    for at in range(7):
        here = (level == at) & (length > 0)
        np.minimum.at(levels[at], starts[here], values[here])
        np.minimum.at(levels[at], ends[here] - (1 << at), values[here])
    for at in range(6, 0, -1):
        half = 1 << at - 1
        np.minimum(levels[at - 1], levels[at], out=levels[at - 1])
        np.minimum(levels[at - 1][half:], levels[at][:-half], out=levels[at - 1][half:])
    return levels[0]


def parse(words: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Recompress texts of ``sizes`` words each, given one after another.

    Returns columns ``text``, ``name``, ``check``, ``whole``, ``start``, ``end``.  Where ``whole`` is false, windows that start in the
    range are represented by the named symbol; where it is true, name and check sum stand for just the words of the range.
    """
    text, places = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(words))
    first_word = np.cumsum(sizes) - sizes
    if len(words) < WINDOW:
        return [places[:0]] * 6
    windows = np.flatnonzero(text[: len(words) - WINDOW + 1] == text[WINDOW - 1 :])
    now = name_runs(Symbols(words, text, places, places + 1, places, places + 1), 0)
    long: list[np.ndarray] = []
    for turn in range(1, ROUNDS + 1):
        now = name_pairs(now, turn)
        if turn == WINDOW_ROUNDS:
            fits = now.high - now.low <= WINDOW
            least = smallest_covering(np.maximum(now.high[fits] - WINDOW, 0), now.low[fits] + 1, scrambled(now.name[fits], 99), len(words))
            symbol = np.where(least[windows] == NONE, window_hashes(words)[windows], least[windows])
        if turn > WINDOW_ROUNDS:
            now = name_runs(now, turn)
        at = np.flatnonzero(now.end - now.start >= LONG)
        long.append(np.stack([now.start[at], now.end[at], now.name[at].view(np.int64)]))
    starts, ends, names = np.concatenate(long, axis=1)
    _, once = np.unique(starts * (len(words) + 1) + ends, return_index=True)
    starts, ends, names = starts[once], ends[once], names[once]
    # Neighbouring windows with one symbol make one range.
    new = np.flatnonzero(np.diff(symbol, prepend=~symbol[:1]).astype(bool) | (np.diff(windows, prepend=-2) != 1) | (np.diff(text[windows], prepend=-1) != 0))
    last = np.append(new[1:], len(windows)) - 1
    owner = np.concatenate([text[windows[new]], text[starts]])
    return [
        owner,
        np.concatenate([symbol[new].view(np.int64), names]),
        np.concatenate([np.zeros(len(new), np.int16), word_checks(words, starts, ends)]),
        np.arange(len(owner)) >= len(new),
        np.concatenate([windows[new], starts]) - first_word[owner],
        np.concatenate([windows[last] + 1, ends]) - first_word[owner],
    ]


def encoded(text: str | None) -> bytes:
    """A text in UTF-8.  Its words are runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass")


def covered(ranges: list[dict] | None, count: int) -> np.ndarray:
    """Which of ``count`` places lie in one of the ranges."""
    if not ranges:
        return np.zeros(count, dtype=bool)
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, [r["start"] for r in ranges], 1)
    np.add.at(change, [r["end"] for r in ranges], -1)
    return np.cumsum(change[:-1]) > 0


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of ``parse`` for rows of key, print and text."""
    for batch in batches:
        done = 0
        for group in text_groups(batch.column(2).to_pylist(), BATCH_WORDS):
            owner, *columns = parse(*word_hashes([encoded(text) for text in group]))
            rows = pa.array(owner + done)
            done += len(group)
            yield pa.record_batch(
                [batch.column(0).take(rows), batch.column(1).take(rows), *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int16(), pa.bool_(), pa.int32(), pa.int32()), strict=True)]],
                names=["key", "print", "name", "check", "whole", "start", "end"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows that start in the ``asked`` ranges and do not lie in one of the ``known`` ones."""
    for batch in batches:
        keys, prints = batch.column(0), batch.column(1)
        for row, (text, asked, known) in enumerate(zip(*(batch.column(i) for i in (2, 3, 4)), strict=True)):
            words, _ = word_hashes([encoded(text.as_py())])
            found = window_hashes(words)
            # A window inside one repeat needs no comparison.  One across two that adjoin can be new here.
            inside = covered([{"start": r["start"], "end": r["end"] - WINDOW + 1} for r in known.as_py()], len(found))
            at = np.flatnonzero(covered(asked.as_py(), len(found)) & ~inside)
            rows = pa.array(np.full(len(at), row))
            yield pa.record_batch(
                [keys.take(rows), prints.take(rows), pa.array(found[at].view(np.int64)), pa.array(word_checks(words, at, at + WINDOW)), pa.array(at, pa.int32())],
                names=["key", "print", "name", "check", "start"],
            )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of words and of removed words, and what is left, with the white space after each word."""
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if not ranges:
                rows.append((len(encoded(text).split()), 0, text or ""))
                continue
            words = SPACED_WORD.findall(text)
            gone = covered(ranges, len(words))
            rows.append((len(words), int(gone.sum()), "".join(compress(words, ~gone))))
        columns = list(zip(*rows, strict=True)) or [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.string())
        yield pa.record_batch([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]], names=["row", "n_words", "n_removed", "kept"])


def _from_earlier(named: DataFrame) -> DataFrame:
    """The rows whose name and check sum a smaller key has too, marked ``repeats``, and the first ones of such names."""
    # Written first: a join of two plain shuffles can split a name that very many texts have.
    shared = stored(named.groupBy("name", "check").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first < last"), "shared_names")
    return named.join(shared.select("name", "check", "first"), ["name", "check"]).withColumn("repeats", F.col("first") < F.col("key"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove each word of a 50-word window that also starts in a document with a smaller ``key``.

    Returns one row per row of ``docs``: a struct ``row`` of ``key`` and the ``keep`` columns, ``n_words``, ``n_removed`` and ``kept``,
    the text without them, otherwise as written.  Windows are judged on the input, so overlapping repeats go as a whole.
    ``key`` is an integer; rows without one count as the last, and rows of one key never repeat each other.
    Null texts have no words.  An empty table gives no rows.
    """
    texts = docs.select(
        F.struct(*[F.col(c) for c in dict.fromkeys((key, *keep))]).alias("row"),
        F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("key"),
        F.xxhash64(text).alias("print"),
        F.col(text).alias("text"),
    )
    place, span = ["key", "print"], F.struct("start", "end")
    named = texts.select(*place, "text").mapInArrow(_symbols, "key long, print long, name long, check short, whole boolean, start int, end int")
    with stored_meanwhile(named, "symbols") as symbols:
        # What a text repeats as a whole, and where else it may hold repeats.
        marked = _from_earlier(symbols).groupBy(*place).agg(
            F.collect_set(F.when(~F.col("whole"), span)).alias("asked"), F.collect_set(F.when(F.col("whole") & F.col("repeats"), span)).alias("known")
        )
        marked = stored(marked, "marked_texts")
    windows = stored(
        texts.select(*place, "text").join(marked, place).select(*place, "text", "asked", "known").mapInArrow(_windows, "key long, print long, name long, check short, start int"),
        "windows",
    )
    single = _from_earlier(windows).filter("repeats").select(*place, F.array(F.struct("start", (F.col("start") + WINDOW).alias("end"))).alias("ranges"))
    ranges = single.unionByName(marked.filter(F.size("known") > 0).select(*place, F.col("known").alias("ranges")))
    ranges = ranges.groupBy(*place).agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    row = texts.schema["row"].dataType.simpleString()
    return texts.join(ranges, place, "left").select("row", "text", "ranges").mapInArrow(_kept, f"row {row}, n_words long, n_removed long, kept string")
