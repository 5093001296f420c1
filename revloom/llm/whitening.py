"""Whitening of embeddings by their leading principal components, found with a block Jacobi-Davidson method.

The covariance matrix is never built.  All that the method asks of it are its products with a few vectors, and each such
product is one Spark job over the centred data.  The search space grows by solutions of the projected correction equations,
which a few steps of MINRES give, for all open components in the same passes.  Rayleigh-Ritz in that space
gives the components; those whose residuals are as small as doubles allow are locked, largest first, and left out of the search.

Entries are counted in whole steps of 1/64, so sums over the data are exact, and each distinct vector counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.stored import stored

COMPONENTS = 16
#: Steps per unit, and what is added to every entry's steps.
STEPS, SHIFT = 64, 1_000_000
#: Entries of this size and more count as not finite, since their steps would not fit.
LARGEST = 2.0**40
#: Steps of the inner solver, search directions per component before a restart, and rounds at most.
INNER, DIRECTIONS, ROUNDS = 3, 8, 60
#: Residuals relative to the largest eigenvalue at which a component counts as exact.
EXACT = 2e-15
#: Variances below this share of the largest one count as none.
FLAT = 1e-13
#: Vectors in a stored block.
BLOCK = 4096


@dataclass
class Components:
    """Principal components of ``n`` distinct vectors.

    ``sums`` has the exact sums of the steps per dimension, ``vectors`` a unit vector per column, ``variances`` their
    eigenvalues, falling, and ``trace`` the sum of all eigenvalues.  ``identity_error`` is the largest entry by which the
    covariance of the whitened data differs from the identity.
    """

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


def stepped(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x``, each entry as a whole number, of the rows whose vector is complete and finite."""
    entry = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall("entries", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = vectors.select(F.col(key).alias("key"), entry.alias("entries")).filter(F.col("entries").isNotNull() & (F.size("entries") > 0) & usable)
    return rows.select("key", F.transform("entries", lambda c: (F.floor(c * STEPS) + SHIFT).cast("long")).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """Distinct vectors as blocks of 64-bit numbers, for quick passes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [_matrix(batch.column(0).slice(at, BLOCK), width) - SHIFT for at in range(0, batch.num_rows, BLOCK)]
            yield pa.record_batch([pa.array([x.tobytes() for x in data], pa.binary())], names=["block"])

    return stored(rows.select("x").distinct().mapInArrow(pack, "block binary"), "distinct_vectors")


def _summed(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of an array of numbers, added up in Spark; its size does not depend on the data's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = measure(np.frombuffer(block.as_py(), dtype=np.int64).reshape(-1, width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    found = blocks.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)") if kind == "long" else "part").alias("part"))
    return [r.part for r in sorted(found.collect(), key=lambda r: r.place)]


def centred(x: np.ndarray, middle: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Steps minus their mean: the mean's whole part goes off exactly, before anything is rounded."""
    return (x - middle).astype(np.float64) - rest


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, with the least residuals that ``steps`` products allow."""
    length = np.linalg.norm(right, axis=0)
    basis = [right / np.maximum(length, 1e-300)]
    band = np.zeros((right.shape[1], steps + 1, steps))
    for step in range(steps):
        new = product(basis[-1])
        band[:, step, step] = (basis[-1] * new).sum(axis=0)
        for known in basis:
            new = new - known * (known * new).sum(axis=0)
        size = np.linalg.norm(new, axis=0)
        band[:, step + 1, step] = size
        if step + 1 < steps:
            band[:, step, step + 1] = size
        basis.append(new / np.maximum(size, 1e-300))
    start = np.zeros(steps + 1)
    start[0] = 1
    shares = np.stack([np.linalg.lstsq(matrix, start * size, rcond=None)[0] for matrix, size in zip(band, length, strict=True)], axis=1)
    return sum(direction * share for direction, share in zip(basis, shares))


def _new_directions(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``block`` that ``known`` lacks."""
    for _ in range(2):
        block = block - known @ (known.T @ block)
        length = np.linalg.norm(block, axis=0)
        block = block[:, length > 0] / length[length > 0]
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-8]
    return block


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, count: int = COMPONENTS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of the symmetric matrix that ``product`` multiplies blocks of vectors by."""
    count = min(count, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = _new_directions(np.random.default_rng(seed).normal(size=(width, min(width, count + 4))), locked)
    images = product(space)
    for _ in range(ROUNDS):
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-ritz)
        ritz, turn = ritz[order], turn[:, order]
        wanted = min(count - len(values), len(ritz))
        near, image = space @ turn[:, :wanted], images @ turn[:, :wanted]
        residual = image - near * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        largest = max(abs(values[0]) if len(values) else 0, abs(ritz[0]), 1e-300)
        whole = space.shape[1] + len(values) >= width  # then nothing is left to search
        done = wanted if whole else int(np.argmin(np.append(size <= EXACT * width * largest, False)))
        locked, values = np.hstack([locked, near[:, :done]]), np.append(values, ritz[:done])
        if len(values) >= count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        most = wanted * DIRECTIONS
        keep = turn[:, done:] if space.shape[1] < most else turn[:, done : done + 2 * wanted]
        space, images = space @ keep, images @ keep
        near, residual, shifts = near[:, done:], residual[:, done:], ritz[done:wanted]
        away = np.hstack([locked, near])

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - away @ (away.T @ x)
            x = product(x) - x * shifts
            return x - away @ (away.T @ x)

        block = _new_directions(minres(projected, -residual, INNER), np.hstack([locked, space]))
        if not block.shape[1]:
            block = _new_directions(np.random.default_rng(len(values)).normal(size=(width, 1)), np.hstack([locked, space]))
        space, images = np.hstack([space, block]), np.hstack([images, product(block)])
    raise ArithmeticError(f"only {len(values)} of {count} components were found in {ROUNDS} rounds")


def fit_components(rows: DataFrame, width: int, count: int = COMPONENTS) -> Components:
    """Components of the distinct vectors ``x`` of ``rows``, all of ``width`` entries; there must be one at least."""
    blocks = _blocks(rows, width)
    exact = _summed(blocks, width, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), "long")
    n, sums, squares = int(exact[0]), [int(x) for x in exact[1 : width + 1]], [int(x) for x in exact[width + 1 :]]
    trace = sum(Fraction(square * n - total * total, n * n) for square, total in zip(squares, sums, strict=True))
    middle = np.array([total // n for total in sums])
    rest = np.array([total % n / n for total in sums])

    def product(vectors: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            data = centred(x, middle, rest)
            return data.T @ (data @ vectors)

        return np.array(_summed(blocks, width, measure, "double")).reshape(vectors.shape) / n

    values, vectors = leading_components(product, width, count)
    some = values > max(FLAT * float(values[0]), 0)
    values, vectors = values[some], vectors[:, some]
    error = 0.0
    if len(values):
        white = vectors / np.sqrt(values)
        error = float(np.abs(white.T @ product(white) - np.eye(len(values))).max())
    return Components(n, [total + n * SHIFT for total in sums], vectors, values, float(trace), error)


def whitened(vectors: DataFrame, count: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``deviation`` is the vector's squared distance from the mean, times ``n`` squared, in whole steps.  Vectors that are null
    or empty, or hold null or non-finite entries, are left out, and so are those of another length than most.  Repeated rows each give their rows, though they count once for
    the components.  Components without variance are left out, so a table of equal vectors gives no rows, like an empty one.
    """
    kind = dict(vectors.dtypes)[key]
    columns = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = stepped(vectors, key, vector)
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], columns)
    rows = rows.filter(F.size("x") == usual.width)
    model = fit_components(rows, usual.width, count)
    middle, rest = np.array([total // model.n for total in model.sums]), np.array([total % model.n for total in model.sums])
    white, found = model.vectors / np.sqrt(model.variances), len(model.variances)
    explained = model.variances / model.trace if found else model.variances
    n, error = model.n, model.identity_error

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(middle)) - middle
            # n * x - S, as Python's unbounded integers where 64 bits might not do.
            safe = float(np.abs(x).max(initial=0) + 1) * n < (2**62 / len(middle)) ** 0.5
            away = (x if safe else x.astype(object)) * n - rest
            deviation = (away * away).sum(axis=1)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * found, n)),
                    pa.array(np.repeat(deviation, found), pa.int64()),
                    pa.array((centred(x, 0, rest / n) @ white).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * found, error)),
                ],
                names=[c.split()[0] for c in columns.split(", ")],
            )

    return rows.mapInArrow(project, columns)
