"""Whitening of vectors by spectral divide and conquer.

Entries are rounded to whole steps, so that equal vectors are recognised and sums are exact. Each different vector counts once
for the mean and the covariance, which are added up in parts: a part for each partition, then for groups of parts. Only the
covariance, whose size depends on the vectors' length alone, reaches the driver.

There the polar factor of the covariance, shifted by a number within its spectrum, tells the eigenvalues above from those below:
it is their sign. Half its sum with the identity projects onto the upper invariant subspace. Both subspaces are split again in the
same way until each holds one component. The polar factor comes from dynamically weighted Halley iterations (QDWH), which use QR
factorisations only and converge in a few steps however near the shift is to an eigenvalue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import bound_batches
from wattline.llm.stored import stored

#: Steps in a unit; entries count as at most so many steps from 0.
STEPS, LARGEST = 64, 1 << 30

#: Parts of a sum that one task adds up first.
PARTS = 256

#: Components that are returned, and the share of the variance from which a component is more than rounding.
COMPONENTS, LEAST_SHARE = 16, 1e-13


class Whitening(NamedTuple):
    """What a vector needs to be whitened: vectors fitted on, sums by dimension, components as columns, and their eigenvalues."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix without zero eigenvalues, by QDWH."""
    size = len(matrix)
    x = matrix / max(np.linalg.norm(matrix, 2), np.finfo(float).tiny)
    low = max(np.linalg.svd(x, compute_uv=False)[-1] * 0.9, 1e-16)  # all singular values lie between this and 1
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4) if low < 1 else 0.0
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = (b / c) * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        change, x = np.linalg.norm(new - x), new
        if change < 1e-6:  # the error is cubed by each iteration
            break
    return x


def spectral_division(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale, random = np.linalg.norm(matrix), np.random.default_rng(1)
    done: list[tuple[float, np.ndarray]] = []
    parts = [(matrix, np.eye(len(matrix)))]
    while parts and len(done) < most:  # upper parts come first
        part, basis = parts.pop()
        size = len(part)
        middle = np.trace(part) / size
        # One component, or several with one eigenvalue: any basis will do.
        if size == 1 or np.linalg.norm(part - middle * np.eye(size)) <= 4e-16 * size * scale:
            done += [(part[k, k], basis[:, k]) for k in range(size)]
            continue
        # The mean of the eigenvalues lies strictly between the least and the largest, so both sides hold some.
        upper = (polar_factor(part - middle * np.eye(size)) + np.eye(size)) / 2
        rank = min(max(round(np.trace(upper)), 1), size - 1)
        lead = upper @ random.standard_normal((size, rank))
        for _ in range(2):
            lead = upper @ np.linalg.qr(lead)[0]
        space = np.linalg.qr(lead, mode="complete")[0]
        for side in (space[:, rank:], space[:, :rank]):
            inner = side.T @ part @ side
            parts.append(((inner + inner.T) / 2, basis @ side))
    values = np.array([value for value, _ in done])
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], np.column_stack([vector for _, vector in done])[:, order]


def matrix_of(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Steps from 0 of the entries, one row per vector, and whether the vector is whole; missing entries count as 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().cast(pa.float64())
    entries = np.zeros((len(vectors), size))
    lengths = np.where(np.asarray(vectors.is_valid()), lengths, 0)
    entries[np.arange(size) < lengths[:, None]] = flat.fill_null(np.nan).to_numpy(zero_copy_only=False)
    whole = np.isfinite(entries).all(axis=1) & np.asarray(vectors.is_valid())
    entries[~whole] = 0
    return np.clip(np.floor(entries * STEPS), -LARGEST, LARGEST).astype(np.int64), whole


def added_up(rows: DataFrame, per_partition: Callable[[np.ndarray], np.ndarray], size: int, whole: bool) -> np.ndarray:
    """The sum, over blocks of packed vectors, of a table of numbers with rows of one length."""
    kind, numbers = (pa.int64(), "bigint") if whole else (pa.float64(), "double")

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                block = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(-1, size).astype(np.int64)
                total = per_partition(block) if total is None else total + per_partition(block)
        if total is not None:
            of = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([of] * len(total)), pa.array(range(len(total))), pa.array(list(total), pa.list_(kind))], ["part", "line", "numbers"])

    def add(table: pa.Table) -> pa.Table:
        numbers = np.sum(table["numbers"].to_pylist(), axis=0)
        return pa.table({"part": pa.array([0]), "line": table["line"][:1].combine_chunks(), "numbers": pa.array([numbers], pa.list_(kind))})

    schema = f"part bigint, line bigint, numbers array<{numbers}>"
    parts = rows.mapInArrow(part, schema)
    sums = parts.groupBy("line", F.floor(F.col("part") / PARTS)).applyInArrow(lambda key, table: add(table), schema).groupBy("line").applyInArrow(add, schema)
    return np.array([row.numbers for row in sums.orderBy("line").collect()])


def fit(vectors: DataFrame) -> Whitening | None:
    """Fit on the different vectors of a column `vector`; None if there are none. Vectors that aren't whole are left out."""
    bound_batches(vectors.sparkSession)
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if size is None or size < 1:
        return None

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        steps, whole = matrix_of(column, size)
        return pa.array([row.tobytes() if ok else None for row, ok in zip(steps.astype("<i4"), whole)], pa.binary())

    different = stored(vectors.select(packed("vector").alias("steps")).where("steps is not null").distinct(), "different-vectors")
    count = different.count()
    if not count:
        return None
    sums = added_up(different, lambda block: block.sum(axis=0)[None, :], size, whole=True)[0]
    mean = sums / count

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return centred.T @ centred

    covariance = added_up(different, products, size, whole=False) / count
    covariance = (covariance + covariance.T) / 2
    trace = float(np.trace(covariance))
    values, components = spectral_division(covariance, COMPONENTS)
    kept = np.flatnonzero(values > LEAST_SHARE * trace)
    values, components = values[kept], components[:, kept]
    scaled = components / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0))
    return Whitening(count, sums, components, values, trace, error)


def whitened(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """One row per vector and component: the vector's place along it, in standard deviations, and the share of variance explained.

    vectors: vec_id and vector. `deviation` is the squared distance from the mean, times the square of the number of vectors
    fitted on, as a whole number; null where that is beyond a long. Vectors that are null or hold null, infinite or undefined
    entries have no rows, nor has any vector if all that were fitted on are equal.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)
    count, sums, components, values, trace, error = fitted
    scaled, most = components / np.sqrt(values), len(values)

    def deviations(steps: np.ndarray) -> list[int | None]:
        if float(count) * 2 * LARGEST < 2**62:
            away = steps * count - sums
            if float(np.abs(away).max(initial=0)) ** 2 * len(sums) < 2**62:
                return (away * away).sum(axis=1).tolist()
        exact = [sum((x * count - s) ** 2 for x, s in zip(row, sums.tolist())) for row in steps.tolist()]
        return [one if one < 2**63 else None for one in exact]

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, whole = matrix_of(batch.column("vector"), len(sums))
            steps, ids = steps[whole], batch.column("vec_id").filter(pa.array(whole))
            rows = len(steps)
            each = np.repeat(np.arange(rows), most)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, most + 1, dtype=np.int32), rows)), pa.array(np.full(rows * most, count)),
                pa.array(deviations(steps), pa.int64()).take(pa.array(each)), pa.array(((steps - sums / count) @ scaled).ravel()),
                pa.array(np.tile(values / trace, rows)), pa.array(np.full(rows * most, error)),
            ], [field.split()[0] for field in schema.split(", ")])

    return vectors.select("vec_id", "vector").mapInArrow(turned, schema)
