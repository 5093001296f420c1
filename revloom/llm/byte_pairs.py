"""Byte-pair encoding and decoding of whole texts, with long ones encoded in parallel.

The pattern that parts a text before bytes are merged looks ahead only, so two readings that begin at different places
agree for good once they have a boundary in common.  Some places are a boundary in every reading: after a
visible character before white space, and after a letter before common punctuation.  Long texts are dealt out as chunks
that overlap by such a place.  Each chunk is encoded from the first of them after its start to the first one after its
end, which the next chunk finds too, and the ids are put together in order.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.tokens import WIDTH, TextEncoder

#: Characters of a chunk without its overlap.
CHUNK = 1 << 13
#: The character before a place where all readings have a boundary.
MEETING = re.compile(r"\S(?=\s)|[^\W\d_](?=[,.;:!?()，。、；：！？（）])")
OUT = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def chunks(text: str, size: int = CHUNK) -> Iterator[tuple[str, int, bool]]:
    """Overlapping chunks of a text: characters, where the next chunk begins in them, and whether it is the last.

    An overlap reaches just past its meeting place; where none follows, the chunk takes the rest of the text.
    """
    at = 0
    while True:
        met = MEETING.search(text, at + size) if at + size < len(text) else None
        if met is None:
            yield text[at:], len(text) - at, True
            return
        yield text[at : met.end() + 1], size, False
        at += size


def own_part(chunk: str, begins: int, first: bool, last: bool) -> str:
    """The part of a chunk between its meeting places."""
    start = 0 if first else MEETING.search(chunk).end()
    return chunk[start:] if last else chunk[start : MEETING.search(chunk, begins).end()]


def _row(encoder: TextEncoder, parts: list[bytes]) -> tuple[int, str, str]:
    ids, decoded = hashlib.sha256(), hashlib.sha256()
    for part in parts:
        ids.update(part)
        decoded.update(encoder.decode(part))
    return sum(map(len, parts)) // WIDTH, ids.hexdigest(), decoded.hexdigest()


def _batch(keys: list, rows: list[tuple], ids: list[bytes] | None, kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(OUT)
    arrays = [pa.array(keys, kind), *[pa.array(c, t) for c, t in zip(columns, OUT.types, strict=True)]]
    return pa.record_batch([*arrays, *([] if ids is None else [pa.array(ids, pa.binary())])], names=["key", *OUT.names, *([] if ids is None else ["ids"])])


def encoded_texts(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK, with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again: ``key``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    Digests are of the ids as little-endian unsigned 32-bit numbers and of the decoded bytes; ``with_ids`` adds those
    numbers as ``ids``.  ``rank_file`` must be readable on every executor.  Null texts count as empty, repeated rows each
    give a row, and strings that look like special tokens are text.
    """
    kind = dict(docs.dtypes)[key]
    columns = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids binary" if with_ids else "")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > 2 * chunk

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(rank_file)
        for batch in batches:
            ids = [encoder.encode(t.as_py()) for t in batch.column(1)]
            yield _batch(batch.column(0), [_row(encoder, [x]) for x in ids], ids if with_ids else None, batch.column(0).type)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, one in enumerate(batch.column(1)):
                for number, (part, begins, last) in enumerate(chunks(one.as_py(), chunk)):
                    yield pa.record_batch(
                        [batch.column(0).slice(i, 1), batch.column(2).slice(i, 1), pa.array([number]), pa.array([part]), pa.array([begins]), pa.array([last])],
                        names=["key", "content", "number", "part", "begins", "last"],
                    )

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(rank_file)
        for batch in batches:
            made = [encoder.encode(own_part(r["part"], r["begins"], r["number"] == 0, r["last"])) for r in batch.to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(made, pa.binary())], names=["key", "content", "number", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put chunks together.  Copies of a row have equal chunks, of which one each is used, and as many results."""
        encoder, now, parts, copies, kept = TextEncoder(rank_file), None, [], 0, None

        def result() -> pa.RecordBatch:
            ids = [b"".join(parts)] * copies if with_ids else None
            return _batch([now[0]] * copies, [_row(encoder, parts)] * copies, ids, kept)

        for batch in batches:
            kept = batch.column(0).type
            for one, content, number, ids in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if now != (one, content):
                    if parts:
                        yield result()
                    now, parts, copies = (one, content), [], 0
                copies += number == 0
                if number == len(parts):
                    parts.append(ids)
        if parts:
            yield result()

    short = rows.filter(~is_long).mapInArrow(encode, columns)
    content = f"key {kind}, content string, number long"
    long = (
        rows.filter(is_long)
        .select("key", "text", F.sha2("text", 256).alias("content"))
        .mapInArrow(cut, f"{content}, part string, begins long, last boolean")
        .repartition("key", "content", "number")
        .mapInArrow(encode_parts, f"{content}, ids binary")
        .repartition("key", "content")
        .sortWithinPartitions("key", "content", "number")
        .mapInArrow(join, columns)
    )
    return short.unionByName(long)
