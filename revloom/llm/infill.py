"""Fill-in-middle examples: a text is cut at two places and written with its middle last.

Texts are kept as frames: parts of 64 KB, each compressed by itself, with the numbers of units and characters before it.
So a place that is given in units is found by opening one frame, and a text is written anew, digested or put back in
order frame by frame, without ever being held whole.  Frames are stored once, and can be cut again elsewhere later.

A unit is a run of ASCII letters or any other single code point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.stored import stored

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of text in a frame, at most.
FRAME = 1 << 16
#: Of 100 texts, those that stay as they are, and of the others, those whose suffix comes first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
FRAMES = "array<struct<data: binary, units: long, chars: long>>"


def unit_starts(part: np.ndarray, before: int = 0) -> np.ndarray:
    """Which bytes of UTF-8 text begin a unit, ``before`` being the byte in front of them."""
    letters = ((part | 32) - 97).astype(np.uint8) < 26
    follows = np.concatenate([[before < 128 and chr(before).isalpha()], letters[:-1]])
    return (part & 0xC0 != 0x80) & ~(letters & follows)


def _characters(part: np.ndarray) -> int:
    return int((part & 0xC0 != 0x80).sum())


def framed(text: bytes, size: int = FRAME) -> tuple[list[tuple[bytes, int, int]], int]:
    """Frames of a text, each with the units and characters that begin before it, and the number of units in all."""
    compressor, frames = zstandard.ZstdCompressor(level=1), []
    at = units = chars = 0
    whole = np.frombuffer(text, dtype=np.uint8)
    while at < len(text) or not frames:  # an empty text has one empty frame
        end = min(at + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1  # keeps characters whole
        frames.append((compressor.compress(text[at:end]), units, chars))
        units += int(unit_starts(whole[at:end], text[at - 1] if at else 0).sum())
        chars += _characters(whole[at:end])
        at = end
    return frames, units


@dataclass(frozen=True)
class Place:
    """A cut: a frame, a byte in it, and the characters before it."""

    frame: int
    byte: int
    chars: int


class FramedText:
    """A text in frames, opened one at a time."""

    def __init__(self, frames: list[dict], units: int):
        self._frames, self._units = frames, units
        self._firsts = [f["units"] for f in frames]
        self._open = zstandard.ZstdDecompressor().decompress

    def _data(self, number: int) -> bytes:
        return self._open(self._frames[number]["data"])

    def place(self, unit: int) -> Place:
        """Where the unit of this number begins; the text's end for a number beyond the last."""
        if unit == 0:
            return Place(0, 0, 0)
        if unit >= self._units:
            last = self._data(len(self._frames) - 1)
            return Place(len(self._frames) - 1, len(last), self._frames[-1]["chars"] + _characters(np.frombuffer(last, dtype=np.uint8)))
        number = int(np.searchsorted(self._firsts, unit, side="right")) - 1
        part = np.frombuffer(self._data(number), dtype=np.uint8)
        following = self._firsts[number + 1] if number + 1 < len(self._frames) else self._units
        starts = np.flatnonzero(unit_starts(part))
        # The frame's first byte may go on with a unit of the frame before.
        starts = starts[len(starts) - (following - self._firsts[number]) :]
        at = int(starts[unit - self._firsts[number]])
        return Place(number, at, self._frames[number]["chars"] + _characters(part[:at]))

    def between(self, start: Place, end: Place | None = None) -> Iterator[bytes]:
        """The bytes from one place to another, or to the text's end, frame by frame."""
        for number in range(start.frame, len(self._frames) if end is None else end.frame + 1):
            data = self._data(number)
            last = end.byte if end is not None and number == end.frame else len(data)
            yield data[start.byte if number == start.frame else 0 : last]


def written(text: FramedText, form: str, first: Place, second: Place) -> Iterator[bytes]:
    """The example's bytes in order: ``plain`` text, or its parts with markers, prefix first (``psm``) or suffix first (``spm``)."""
    start = Place(0, 0, 0)
    if form == "plain":
        yield from text.between(start)
        return
    prefix, suffix = (PREFIX, (start, first)), (SUFFIX, (second, None))
    for mark, (begin, end) in [prefix, suffix] if form == "psm" else [suffix, prefix]:
        yield mark
        yield from text.between(begin, end)
    yield MIDDLE
    yield from text.between(first, second)


def restored(example: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The original text's bytes, from an example's bytes and form.  A suffix that comes early waits in compressed frames."""
    if form == "plain":
        yield from example
        return
    marks = [PREFIX, SUFFIX, MIDDLE] if form == "psm" else [SUFFIX, PREFIX, MIDDLE]
    held, now, rest = [], None, b""
    compressor, opened = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor().decompress

    def sorted_out(part: bytes) -> Iterator[bytes]:
        if part and now == SUFFIX:
            held.append(compressor.compress(part))
        elif part:
            yield part

    for part in example:
        rest += part
        while marks and (at := rest.find(marks[0])) >= 0:
            yield from sorted_out(rest[:at])
            now, rest = marks.pop(0), rest[at + 3 :]
        keep = len(rest) - 2 if marks else len(rest)  # a marker may go on in the next part
        if keep > 0:
            yield from sorted_out(rest[:keep])
            rest = rest[keep:]
    yield from sorted_out(rest)
    yield from map(opened, held)


def _sha256(parts: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def choice(key: object, units: int, seed: int = 1) -> tuple[str, int, int]:
    """Form and cuts (in units) of a text, drawn from its key."""
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, other, kind, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    form = "plain" if kind % 100 >= 100 - PLAIN_SHARE else "spm" if order % 100 < SUFFIX_FIRST_SHARE else "psm"
    return form, *sorted((one % (units + 1), other % (units + 1)))


def _by_batch(make: Callable[[dict], tuple], types: dict[str, pa.DataType]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [make(row) for row in batch.to_pylist()]
            kinds = [t or batch.schema.field("key").type for t in types.values()]
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=list(types))

    return run


def framed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store every text as frames: ``key``, ``n`` units, ``marked`` (the text itself holds a marker) and ``frames``."""

    def make(row: dict) -> tuple:
        data = row["text"] or b""
        frames, units = framed(data)
        return row["key"], units, any(m in data for m in (PREFIX, SUFFIX, MIDDLE)), [dict(zip(("data", "units", "chars"), f, strict=True)) for f in frames]

    frame = pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())])
    types = {"key": None, "n": pa.int64(), "marked": pa.bool_(), "frames": pa.list_(frame)}
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return stored(rows.mapInArrow(_by_batch(make, types), f"key {dict(docs.dtypes)[key]}, n long, marked boolean, frames {FRAMES}"), "text_frames")


def infilled(frames: DataFrame, seed: int = 1, with_text: bool = False) -> DataFrame:
    """One example per framed text: ``key``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256``, ``restored_sha256``.

    A text that is empty or holds a marker stays plain, and so do some others; these have no lengths.  Null texts
    count as empty.  Equal keys draw alike, each of repeated rows gives a row, and an empty table gives none.  Examples
    themselves come as column ``output`` with ``with_text``.
    """

    def make(row: dict) -> tuple:
        text = FramedText(row["frames"], row["n"])
        form, one, other = choice(row["key"], row["n"], seed)
        if row["marked"] or not row["n"]:
            form = "plain"
        first, second = (text.place(0 if form == "plain" else unit) for unit in (one, other))
        lengths = (None, None) if form == "plain" else (first.chars, second.chars - first.chars)
        digests = _sha256(written(text, form, first, second)), _sha256(restored(written(text, form, first, second), form))
        output = (b"".join(written(text, form, first, second)).decode(),) if with_text else ()
        return row["key"], row["n"], form, *lengths, *digests, *output

    types = {"key": None, "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output_sha256": pa.string(), "restored_sha256": pa.string()}
    types |= {"output": pa.string()} if with_text else {}
    columns = f"key {dict(frames.dtypes)['key']}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return frames.mapInArrow(_by_batch(make, types), columns + (", output string" if with_text else ""))
