"""Near-duplicate vectors by tiled comparison in the order of their principal components.

Unit vectors as similar as asked differ little in every direction, so only vectors in the same or neighbouring cells of the
space of the leading components can be linked. Vectors in the order of their cells are cut into blocks of bounded size, and
blocks with neighbouring cells are compared as tiles. Each vector travels once for each block that it meets, so blocks are
large, and a tile is worked off in small squares: the products of the leading components add up first, the norms of the rest bound what is still to come, and a square
stops as soon as no pair can reach the threshold. What is left is decided by the full cosine in double precision. Tiles
return counts and one tie for each vector, not pairs, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.batches import bound_batches
from wattline.llm.components import components
from wattline.llm.stored import stored

#: Cosine from which vectors are linked.
COSINE = 0.95

#: Bytes that the vectors of a block take on average at most in double precision, and vectors along a side of a square.
BLOCK_BYTES, SQUARE = 1 << 22, 1024

#: Blocks that vectors of one length are cut into at least, so that small tables are spread over several tasks too.
LEAST_BLOCKS = 16

#: Leading components that make the cells. Unit vectors have few cells in them: (2 / cell width + 2) ** 3 at most.
CELL_COMPONENTS = 3

#: Components whose products are added up before each look at the bound.
STEPS = (16, 32)

#: Rounding that the width of cells allows for, and that bounds in single precision allow for.
SLACK, BOUND_SLACK = 1e-9, 1e-5


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes as columns, by falling variance over all vectors; shorter ones are filled up with zeros."""
    if vectors.limit(2).count() < 2:
        return np.eye(size)
    filled = F.concat(F.col("vector").cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    model = PCA(k=size, inputCol="filled", outputCol="turned").fit(vectors.select(array_to_vector(filled).alias("filled")))
    return np.linalg.qr(model.pc.toArray())[0]


def units(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of length one in double precision, filled up with zeros."""
    rows = np.zeros((len(vectors), size))
    lengths = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def summands(rows: np.ndarray, axes: np.ndarray, sign: int) -> list[np.ndarray]:
    """For each step, factors whose products with those of the opposite sign raise one bound of the cosine to the next.

    A step adds the products of its components and of the norms of what follows them, and takes back the norms before.
    """
    turned, found, done, before = rows @ axes, [], 0, None
    for step in (step for step in STEPS if step < turned.shape[1]):
        rest = np.linalg.norm(turned[:, step:], axis=1)[:, None]
        columns = [turned[:, done:step], rest] if before is None else [turned[:, done:step], rest, sign * before]
        found.append(np.hstack(columns).astype(np.float32))
        done, before = step, rest
    return found


def linked(left: np.ndarray, right: np.ndarray, steps: Iterable[tuple[np.ndarray, np.ndarray]], cosine: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have at least the given cosine; `steps` holds the summands of both sides."""
    bound = np.zeros((len(left), len(right)), np.float32)
    for a, b in steps:
        bound += a @ b.T
        possible = bound >= cosine - BOUND_SLACK
        count = np.count_nonzero(possible)
        if not count:
            return possible
        if count < 0.02 * possible.size:
            i, j = np.nonzero(possible)
            possible[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= cosine
            return possible
    return left @ right.T >= cosine


def ties(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of both blocks, the smallest id that each reaches within the tile."""
    left, right, most = left.copy(), right.copy(), np.iinfo(np.int64).max
    while True:
        up = np.minimum(left, np.where(links, right, most).min(axis=1, initial=most))
        down = np.minimum(right, np.where(links, up[:, None], most).min(axis=0, initial=most))
        if (up == left).all() and (down == right).all():
            return up, down
        left, right = up, down


def link_counts(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of vectors (vec_id, embedding).

    n_links counts the other vectors linked directly; component_id is the smallest id that is reached by links. Vectors that
    are null, empty, zero, or hold null or non-finite components have no link, nor have vectors of different lengths.
    """
    bound_batches(vectors.sparkSession)
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
    named = vectors.where(sound).select("vec_id", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("same"), F.col("embedding").alias("vector"))
    groups = stored(named.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "copies")
    firsts = named.select("vec_id", "vector").join(groups.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
    size = named.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes, width = principal_axes(named, size), float(np.sqrt(2 * (1 - cosine))) + SLACK
    leading = min(CELL_COMPONENTS, size)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned = np.floor(units(batch.column("vector"), size) @ axes[:, :leading] / width).astype(np.int64)
                cells = pa.FixedSizeListArray.from_arrays(pa.array(turned.ravel()), leading).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cell"])

    kind = dict(named.dtypes)["vector"]
    cells = firsts.select("vec_id", "copies", "vector").mapInArrow(placed, f"vec_id bigint, copies bigint, vector {kind}, cell array<bigint>")
    cells = stored(cells.withColumn("cell", F.concat(F.array(F.size("vector").cast("bigint")), "cell")), "cells")
    # The vectors of a cell take consecutive places, in the order of their hashes; a block is a run of places.
    of_length = Window.partitionBy(F.element_at("cell", 1))
    counts = cells.groupBy("cell").agg(F.count("*").alias("held"))
    counts = counts.withColumn("start", F.sum("held").over(of_length.orderBy("cell")) - F.col("held"))
    most = F.least(F.lit(max(1, BLOCK_BYTES // (8 * size))), F.ceil(F.sum("held").over(of_length) / LEAST_BLOCKS))
    dealt = cells.join(F.broadcast(counts.withColumn("most", most)), "cell")
    place = F.col("start") + F.pmod(F.xxhash64("vec_id"), "held")
    dealt = dealt.withColumn("block", F.array(F.element_at("cell", 1), F.floor(place / F.col("most"))))
    blocks = dealt.groupBy("block").agg(F.collect_list(F.struct("vec_id", "copies", "vector")).alias("rows"), F.collect_set("cell").alias("cells"))
    blocks = stored(blocks, "blocks")
    ids = blocks.select("block", F.explode("cells").alias("cell"))
    steps = F.array(*(F.array(*map(F.lit, (0, *step))).cast("array<bigint>") for step in product((-1, 0, 1), repeat=leading)))
    near = ids.select("block", F.explode(F.transform(steps, lambda step: F.zip_with("cell", step, lambda a, b: a + b))).alias("cell")).distinct()
    pairs = near.join(ids.toDF("other_block", "cell"), "cell").select("block", "other_block").distinct()
    # Of both orders of a pair one is kept, in turns, so that all blocks are the second one about equally often.
    odd = (F.element_at("block", 2) + F.element_at("other_block", 2)) % 2 == 1
    pairs = pairs.where(F.when(odd, F.col("block") > F.col("other_block")).otherwise(F.col("block") <= F.col("other_block")))
    rows = blocks.select("block", "rows")
    tiles = pairs.join(rows, "block").join(rows.toDF("other_block", "other_rows").hint("merge"), "other_block")

    def squares(tile: list[tuple[np.ndarray, ...]], alone: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        (ids, copies, left), (others, other_copies, right) = tile
        steps = list(zip(summands(left, axes, 1), summands(right, axes, -1)))
        for i in range(0, len(ids), SQUARE):
            for j in range(i if alone else 0, len(others), SQUARE):
                a, b = slice(i, i + SQUARE), slice(j, j + SQUARE)
                links = linked(left[a], right[b], ((x[a], y[b]) for x, y in steps), cosine)
                links &= ids[a][:, None] != others[b]
                if links.any():
                    up, down = ties(links, ids[a], others[b])
                    yield ids[a], links @ other_copies[b], up
                    if not alone or i != j:
                        yield others[b], copies[a] @ links, down

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                sides = [batch.column(name)[k].values for name in ("rows", "other_rows")]
                tile = [(side.field("vec_id").to_numpy(), side.field("copies").to_numpy(), units(side.field("vector"), size)) for side in sides]
                for own, found, tied in squares(tile, batch.column("alone")[k].as_py()):
                    full = found > 0
                    yield pa.RecordBatch.from_arrays([pa.array(own[full]), pa.array(found[full]), pa.array(tied[full])], names=["a", "n", "b"])

    found = stored(tiles.selectExpr("block = other_block as alone", "rows", "other_rows").mapInArrow(compared, "a bigint, n bigint, b bigint"), "ties")
    linked_to = found.groupBy("a").agg(F.sum("n").alias("n"))
    summary = groups.join(linked_to, F.col("first") == F.col("a"), "left").join(components(found), F.col("first") == F.col("node"), "left")
    summary = stored(summary.select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "summary")
    known = named.select("vec_id", "same").join(summary, "same").select("vec_id", "n_links", "component_id")
    unsound = vectors.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(unsound).withColumn("kept", F.col("vec_id") == F.col("component_id"))
