"""Document fingerprints: Merkle trees over paragraphs and sections.

A paragraph (a line of the text) is cut into pieces wherever the characters before a place say so, so
an edit changes only the pieces that it touches.  The hash of a paragraph covers its pieces', that of a
section (a run of paragraphs, whose end again a hash decides) its paragraphs', and the root all
sections'.  Equal roots mean equal texts; where roots differ, walking down the branches that differ
finds the changed places.

A fingerprint is text: the root's hash, then ``/`` before every paragraph and ``.`` between its pieces,
each piece as its 128-bit hash (22 characters) and its length in hex.  All inner nodes follow from that.
"""

from __future__ import annotations

import hashlib
from base64 import urlsafe_b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

#: Average length of a piece in code points, and how many characters decide on a cut.
PIECE, LOOKBACK = 64, 6
#: Characters of a piece's hash.
HASH = 22
#: Average number of paragraphs in a section.
SECTION = 8


def pieces(text: str) -> tuple[list[int], set[int]]:
    """Where pieces end, and which of these ends are line breaks."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(points):
        return [], set()
    mixed = np.zeros(len(points), dtype=np.uint32)
    for back in range(min(LOOKBACK, len(points))):
        mixed[back:] = mixed[back:] * np.uint32(2654435761) + points[: len(points) - back]
    lines = points == 10
    cut = ((mixed ^ (mixed >> np.uint32(15))) % PIECE == 0) | lines
    cut[-1] = True
    return (np.flatnonzero(cut) + 1).tolist(), set((np.flatnonzero(lines) + 1).tolist())


def _leaf(part: str) -> str:
    return urlsafe_b64encode(xxh3_128_digest(part.encode("utf-8", "surrogatepass")))[:HASH].decode()


def _node(children: list[str]) -> str:
    return hashlib.blake2b("".join(children).encode(), digest_size=16).hexdigest()


def _root(paragraphs: list[list[str]]) -> str:
    sections: list[list[str]] = [[]]
    for leaves in paragraphs:
        node = _node(leaves)
        sections[-1].append(node)
        if int(node[:8], 16) % SECTION == 0:
            sections.append([])
    return _node([_node(s) for s in sections if s])


def fingerprint(text: str | None) -> str:
    """The text's Merkle tree as described above; null counts as empty."""
    text = text or ""
    ends, lines = pieces(text)
    paragraphs: list[list[str]] = [[]]
    start = 0
    for end in ends:
        part = text[start:end]
        paragraphs[-1].append(f"{_leaf(part)}{end - start:x}")
        if end in lines:
            paragraphs.append([])
        start = end
    paragraphs = [p for p in paragraphs if p]
    return "/".join([_root(paragraphs), *map(".".join, paragraphs)])


def likeness(one: str, other: str) -> float:
    """Share of the longer text that lies in pieces of both; 1 only for equal roots."""
    if one[:32] == other[:32]:
        return 1.0
    left, right = (_lengths(x) for x in (one, other))
    shared = sum(min(n, right[piece]) for piece, n in left.items() if piece in right)
    return min(shared / max(sum(left.values()), sum(right.values())), 0.999999)


def _lengths(mark: str) -> dict[str, int]:
    found: dict[str, int] = {}
    for piece in mark[33:].replace("/", ".").split(".") if len(mark) > 33 else ():
        found[piece] = found.get(piece, 0) + int(piece[HASH:], 16)
    return found


def changed_spans(old: str, new: str) -> list[tuple[int, int]]:
    """``(start, end)`` of the places in the new text whose paragraph and piece the old one lacks.

    Paragraphs that also stand in the old text are skipped whole; only the others are looked into.
    """
    if old[:32] == new[:32]:
        return []
    known = set(old.split("/")[1:])
    parts = {piece for paragraph in known for piece in paragraph.split(".")}
    spans: list[tuple[int, int]] = []
    at = 0
    for paragraph in new.split("/")[1:]:
        for piece in paragraph.split("."):
            end = at + int(piece[HASH:], 16)
            if paragraph not in known and piece not in parts:
                if spans and spans[-1][1] == at:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((at, end))
            at = end
    return spans


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of another text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Deal documents to blocks of neighbouring keys, largest first, and copy each block's first document to the end of
    the block before it (``last``), so that every document's successor is at hand.  ``blocks`` bounds all that is collected."""
    keys = docs.select(F.col("key").cast("double").alias("key")).na.drop()
    bounds = np.unique(keys.approxQuantile("key", [i / blocks for i in range(1, blocks)], 0.2 / blocks)) if blocks > 1 else np.array([])

    def block(key: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, key.fillna(-np.inf).to_numpy(), side="right"), dtype="int32")

    numbered = docs.withColumn("block", F.pandas_udf(block, "int")(F.col("key").cast("double")))
    around = Window.orderBy("block")
    final = F.max("block").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = numbered.groupBy("block").agg(F.max("key").alias("first"))
    firsts = firsts.select("first", F.coalesce(F.lag("block").over(around), final).alias("before"))

    def place(at: str, last: bool) -> Column:
        return F.struct(F.col(at).alias("block"), F.lit(last).alias("last"))

    places = F.array_compact(F.array(place("block", False), F.when(F.col("before").isNotNull(), place("before", True))))
    return (
        numbered.join(F.broadcast(firsts), F.col("key").eqNullSafe(F.col("first")), "left")
        .withColumn("place", F.explode(places))
        .select("key", "text", "order", "place.*")
    )


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", blocks: int | None = None) -> DataFrame:
    """Fingerprint every document and an edited form, whose second half is the next document's beginning.

    The next document has the next smaller ``key`` (a number; null last), and the first one follows the
    last.  Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and to the next document's (``near_next``).  Null texts count as empty.
    Rows with one key follow each other by their text's hash.  Texts are shuffled once.
    """
    blocks = blocks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("order", F.xxhash64("text"))
    out = f"key {dict(docs.dtypes)[key]}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done: list[list] = [[] for _ in range(7)]
            for one, words, block, last in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                mark = fingerprint(words)
                if held and held[2] == block:
                    new = edited(held[1], words)
                    other = fingerprint(new)
                    sha = hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest()
                    row = (held[0], len(held[1]), sha, held[3], other, likeness(held[3], other), likeness(held[3], mark))
                    for column, value in zip(done, row, strict=True):
                        column.append(value)
                held = None if last else (one, words, block, mark)
            types = [batch.column(0).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = [c.split()[0] for c in out.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(done, types, strict=True)], names=names)

    return (
        _in_blocks(rows, blocks)
        .repartition("block")
        .sortWithinPartitions("block", "last", F.desc_nulls_last("key"), F.desc("order"))
        .select("key", "text", "block", "last")
        .mapInArrow(compare, out)
    )
