"""Exact nearest neighbours by a block matrix join over quantised vectors.

Vectors are scaled to 8-bit integers and dealt to blocks.  Every block of queries meets every block of
candidates once.  The product of two integer blocks estimates all inner products of the tile, each within
a bound that follows from what rounding left over.  Candidates whose upper bound falls below the query's
k-th best lower bound so far cannot be among its neighbours; the few others are recomputed in double precision and
kept in a heap per query.  Heaps of different candidate groups are merged at the end, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one tile on either side.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 1024
#: Each query block searches the candidates in groups of at least so many rows, and in so many groups at most.
GROUP_ROWS, MOST_GROUPS = 4096, 256
LEVELS = 127
BEST = pa.schema([("query_id", pa.int64()), ("best", pa.list_(pa.struct([("less", pa.float64()), ("vec_id", pa.int64())])))])


class Quantised:
    """Vectors as integers times a scale, with the length of each vector and of its rounding error."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        # Scaled by the largest component first, so that no square overflows or vanishes.
        self.scale = np.abs(vectors).max(axis=1) / LEVELS
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.codes * self.scale[:, None]
        self.error = _length(vectors - near)
        self.length, self.near_length = _length(vectors), _length(near)


def _length(rows: np.ndarray) -> np.ndarray:
    most = np.abs(rows).max(axis=1)
    safe = np.where(most > 0, most, 1.0)
    return most * np.sqrt(((rows / safe[:, None]) ** 2).sum(axis=1))


def tile_bounds(queries: Quantised, candidates: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all pairs, and how far each may be off.

    The integer products are summed as 32-bit floats, which is exact below 2**24, so up to 1,040 components at a time.
    """
    exact = 2**24 // LEVELS**2
    product = np.zeros((len(queries.codes), len(candidates.codes)))
    for at in range(0, queries.codes.shape[1], exact):
        part = slice(at, at + exact)
        product += queries.codes[:, part].astype(np.float32) @ candidates.codes[:, part].astype(np.float32).T
    estimate = product * queries.scale[:, None] * candidates.scale
    # |q.c - q'.c'| <= |q - q'| |c| + |q'| |c - c'|, and a little for rounding in doubles.
    off = queries.error[:, None] * candidates.length + queries.near_length[:, None] * candidates.error
    return estimate, off + 1e-12 * queries.length[:, None] * candidates.length


class Heaps:
    """The ``k`` best candidates of each query so far, best first, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: Quantised, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, dtype=np.int64)) for _ in ids]

    def offer(self, ids: np.ndarray, candidates: Quantised) -> None:
        estimate, off = tile_bounds(self.queries, candidates)
        own = self.ids[:, None] == ids
        low = np.where(own, -np.inf, estimate - off)
        floor = np.full(len(self.ids), -np.inf)
        if low.shape[1] > self.k:
            floor = np.partition(low, -self.k, axis=1)[:, -self.k]
        floor = np.maximum(floor, [scores[-1] if len(scores) == self.k else -np.inf for scores, _ in self.best])
        survives = (estimate + off >= floor[:, None]) & ~own
        for row in range(len(self.ids)):
            found = np.flatnonzero(survives[row])
            if len(found):
                exact = (candidates.vectors[found] * self.queries.vectors[row]).sum(axis=1)
                scores = np.concatenate([self.best[row][0], exact])
                names = np.concatenate([self.best[row][1], ids[found]])
                order = np.lexsort((names, -scores))[: self.k]
                self.best[row] = scores[order], names[order]


    def results(self) -> list[dict]:
        return [
            {"query_id": int(one), "best": [{"less": -s, "vec_id": int(i)} for s, i in zip(*best, strict=True)]}
            for one, best in zip(self.ids, self.best, strict=True)
        ]


def _stack(rows: list[tuple[int, list[float]]]) -> tuple[np.ndarray, Quantised]:
    return np.array([one for one, _ in rows], dtype=np.int64), Quantised(np.array([vector for _, vector in rows]))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query row, against all other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without a key.  Vectors should have one length; those of different
    lengths are never compared.  Repeated keys are separate candidates, but never neighbours of their own key.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    rows = rows.withColumn("width", F.size("vector"))
    total, asking = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    groups = min(MOST_GROUPS, total // GROUP_ROWS + 1)
    blocks = asking // QUERY_BLOCK + 1

    def dealt(side: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Rows in one part of their own side, copied to every part of the other, so that each pair of parts meets once."""
        part = F.pmod(F.xxhash64("id", "vector"), F.lit(own_parts)).cast("int")
        return side.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    queries = dealt(rows.filter("asks").withColumn("role", F.lit(0)), "block", blocks, "group", groups)
    candidates = dealt(rows.withColumn("role", F.lit(1)), "group", groups, "block", blocks)
    cells = (
        queries.unionByName(candidates)
        .select("width", "block", "group", "role", "id", "vector")
        .repartition("width", "block", "group")
        .sortWithinPartitions("width", "block", "group", "role")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, heaps, asked, waiting = None, None, [], []

        def offer() -> None:
            nonlocal heaps
            if heaps is None and asked:
                heaps = Heaps(*_stack(asked), k)
            if heaps is not None and waiting:
                heaps.offer(*_stack(waiting))
            waiting.clear()

        def results() -> pa.RecordBatch:
            found = heaps.results() if heaps else []
            return pa.RecordBatch.from_pylist(found, schema=BEST)

        for batch in batches:
            for *place, role, one, vector in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place != cell:
                    offer()
                    yield results()
                    cell, heaps = place, None
                    asked.clear()
                (waiting if role else asked).append((one, vector))
                if len(waiting) == CANDIDATE_BLOCK:
                    offer()
        offer()
        yield results()

    found = F.sort_array(F.flatten(F.collect_list("best")))
    return (
        cells.mapInArrow(search, "query_id long, best array<struct<less: double, vec_id: long>>")
        .groupBy("query_id")
        .agg(F.slice(found, 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "one"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), (F.lit(0.0) - F.col("one.less")).alias("score"))
    )
