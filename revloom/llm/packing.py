"""Packing of documents into fixed-length token sequences, online and in bounded space.

Each partition keeps a fixed number of open windows.  A document's full windows leave at once; its
rest goes to the open window that it fills best.  If none has room, the fullest one is emitted, first
topped up with the head of the rest unless it is nearly full, and a new window opens.  What stays
open at the end of a partition is merged with the leftovers of its neighbours, so one sequence per
group of partitions is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.tokens import WIDTH, TextEncoder

END_OF_DOCUMENT = (1).to_bytes(WIDTH, "little")
OPEN_WINDOWS = 64
#: A window with this many free places or fewer counts as full.
NEARLY_FULL = 16
#: Partitions whose leftovers one task merges.
MERGED_PARTITIONS = 16
#: Rows that a task holds as texts, ids and pieces at a time.
ROWS_AT_ONCE = 500

PIECE = "key {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass
class Window:
    used: int = 0
    pieces: list[tuple] = field(default_factory=list)


class Packer:
    """Best-fit over a bounded number of open windows of ``capacity`` tokens.

    A piece is ``(key, start, ids, doc_tokens)``.  Finished windows are handed out by the methods as they fill.
    """

    def __init__(self, capacity: int, open_windows: int = OPEN_WINDOWS):
        self.capacity, self.most = capacity, open_windows
        self.open: list[Window] = []

    def _put(self, window: Window, key, start: int, ids: bytes, total: int) -> Window | None:
        window.pieces.append((key, start, ids, total))
        window.used += len(ids) // WIDTH
        return window if window.used == self.capacity else None

    def add(self, key, ids: bytes, total: int, start: int = 0) -> Iterator[Window]:
        full = self.capacity * WIDTH
        while len(ids) >= full:
            yield self._put(Window(), key, start, ids[:full], total)
            start, ids = start + self.capacity, ids[full:]
        while ids:
            need = len(ids) // WIDTH
            fitting = [w for w in self.open if self.capacity - w.used >= need]
            if fitting:
                best = max(fitting, key=lambda w: w.used)
                if self._put(best, key, start, ids, total):
                    self.open.remove(best)
                    yield best
                return
            if len(self.open) < self.most:
                self.open.append(Window())
                continue
            fullest = max(self.open, key=lambda w: w.used)
            self.open.remove(fullest)
            free = self.capacity - fullest.used
            if free > NEARLY_FULL:
                self._put(fullest, key, start, ids[: free * WIDTH], total)
                start, ids = start + free, ids[free * WIDTH :]
            yield fullest


def _batch(windows: list[tuple[int, Window, bool]], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of the pieces of ``(sequence id, window, keep ids)``."""
    columns: list[list] = [[] for _ in schema]
    for sequence, window, keep in windows:
        offset = 0
        for key, start, ids, total in window.pieces:
            length = len(ids) // WIDTH
            row = (key, start, length, zlib.crc32(ids), total, sequence, offset, ids if keep else None)
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            offset += length
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_texts(
    docs: DataFrame, rank_file: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", with_ids: bool = False,
    special: dict[str, int] | None = None,
) -> DataFrame:
    """Pack the tokens of every row of ``docs``, each document ended by id 1, into sequences of ``capacity``.

    Returns one row per piece: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset``, and ``ids`` (null unless ``with_ids``).  Pieces of a sequence follow each other from offset 0.
    Strings of ``special`` become their own ids.  A null or empty text is just its end token.  Repeated rows are packed separately; an empty table gives no rows.
    """
    kind = dict(docs.dtypes)[key]
    out = f"{PIECE.format(key=kind)}, part long, open boolean"

    def arrow(names: list[str], first: pa.DataType) -> pa.Schema:
        types = {"key": first, "ids": pa.binary(), "open": pa.bool_()}
        return pa.schema([(n, types.get(n, pa.int64())) for n in names])

    names = [c.split()[0] for c in out.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, sequence = TextEncoder(rank_file, special), Packer(capacity), 0
        schema = part = None

        def rows(windows: list[Window], is_open: bool) -> pa.RecordBatch:
            nonlocal sequence
            numbered = [((part << 32) + sequence + i, w, is_open or with_ids) for i, w in enumerate(windows)]
            sequence += len(windows)
            found = _batch(numbered, pa.schema(list(schema)[:-2]))
            more = [pa.array([part] * len(found), pa.int64()), pa.array([is_open] * len(found))]
            return pa.record_batch([*found.columns, *more], schema=schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            if schema is None:
                schema, part = arrow(names, batch.column(0).type), batch.column(2)[0].as_py()
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                done: list[Window] = []
                texts = [words or "" for words in some.column(1).to_pylist()]
                for one, ids in zip(some.column(0).to_pylist(), encoder.encode_all(texts), strict=True):
                    done.extend(packer.add(one, ids + END_OF_DOCUMENT, len(ids) // WIDTH + 1))
                yield rows(done, False)
        if schema is not None:
            yield rows(packer.open, True)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: dict[int, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = pa.schema(list(batch.schema)[:-2])
            is_open = batch.column(len(names) - 1)
            closed = batch.filter(pa.compute.invert(is_open))
            yield pa.record_batch(closed.columns[:-2], schema=schema)
            for row in batch.filter(is_open).to_pylist():
                group = row["part"] // MERGED_PARTITIONS
                left.setdefault(group, []).append((row["sequence_id"], row["offset"], row["key"], row["ids"], row["doc_tokens"], row["start"]))
        for pieces in left.values():
            pieces.sort(key=lambda p: p[:2])
            packer, first = Packer(capacity, open_windows=1), pieces[0][0]
            done = [w for _, _, one, ids, total, start in pieces for w in packer.add(one, ids, total, start)]
            yield _batch([(first + i, w, with_ids) for i, w in enumerate([*done, *packer.open])], schema)

    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.spark_partition_id().cast("long").alias("part")).mapInArrow(pack, out)
    # Leftovers of neighbouring partitions meet in one task; finished pieces only pass through, spread over all tasks.
    meeting = F.when(F.col("open"), F.floor(F.col("part") / MERGED_PARTITIONS)).otherwise(-1 - F.pmod(F.hash("key", "start"), F.lit(1 << 20)))
    return packed.repartition(meeting).mapInArrow(merge, PIECE.format(key=kind))
