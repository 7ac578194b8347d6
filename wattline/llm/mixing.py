"""Mixing sources to target weights by pivotal dependent rounding.

A source's target says how many of its words the mix takes. Each of its documents is wanted equally often, which is a whole number
of copies and a fraction. Fractions are rounded in pairs: words move at random from one document to the other until one of the two
is taken wholly or not at all. Expectations stay as they were, and so does the sum of words, so that the mix comes as near to the
target as the last document allows.

Documents that are large beside their source come first: each is paired with all smaller ones as one pool, since it would hardly
find partners to settle with later. The others are dealt to groups at random, and each group leaves at most one document open.
These are grouped again, until a source has a single one left; it is taken if that is nearer to the target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.batches import bound_batches, bytes_of, text_function
from wattline.llm.stored import stored
from wattline.llm.words import BLANK

#: Weights of the sources in order, the share of all words that the mix has, and how often a document is taken at most.
WEIGHTS, SHARE, COPIES = (5, 2, 1), 1.5, 2

#: Documents in a group on average at most; a document is large if it has more than this part of its source's words.
GROUP, LARGE = 1 << 13, 1 / 1024


def count_words(texts: pa.Array) -> pa.Array:
    """Words between white space of each text."""
    data, offsets = bytes_of(texts)
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    begins = ~BLANK[data]
    begins[1:] &= BLANK[data[:-1]] | edges[1:-1]
    return pa.array(np.diff(np.append(0, np.cumsum(begins))[offsets]))


def numbered(sources: DataFrame) -> DataFrame:
    """The sources with their place in code point order, null last. Places are counted per range, so no task sees all."""
    last, name = F.col("source").isNull(), F.coalesce("source", F.lit(""))
    ranged = stored(sources.repartitionByRange(last, name).withColumn("range", F.spark_partition_id()), "sources")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("range").orderBy(last, name)) - 1
    return ranged.join(starts, "range").withColumn("place", F.col("start") + place).drop("range", "n", "start")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, copies: int = COPIES) -> DataFrame:
    """source, source_size and target of each source; sizes: source and size of each document.

    Sources share a part of all words by weight, but none gets more than `copies` times its words. What is left over is shared
    anew, so all others get their weight times one level, which rises until no further source is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = stored(numbered(sources).withColumns({"weight": weight, "limit": F.col("source_size") * float(copies)}).drop("place"), "source-weights")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, F.lit(False)
    while True:
        open_weight, taken, n = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, F.col("limit"))), F.count_if(full)).first()
        if not open_weight:
            break
        level = (total - (taken or 0.0)) / open_weight
        now = full | (F.col("weight") * level > F.col("limit"))
        if sources.agg(F.count_if(now)).first()[0] == n:
            break
        full = F.col("weight") * level > F.col("limit")
    return sources.select("source", "source_size", F.least(F.col("weight") * level, "limit").alias("target") if level else F.col("limit").alias("target"))


def transfer(a: float, size_a: float, b: float, size_b: float, draw: float) -> tuple[float, float]:
    """Move words between two fractions until one of them is 0 or 1; expectations and the sum of words stay."""
    up, down = min((1 - a) * size_a, b * size_b), min(a * size_a, (1 - b) * size_b)
    if draw * (up + down) < down:
        return (1.0 if up == (1 - a) * size_a else a + up / size_a), (0.0 if up == b * size_b else b - up / size_b)
    return (0.0 if down == a * size_a else a - down / size_a), (1.0 if down == (1 - b) * size_b else b + down / size_b)


def settle(sizes: list[int], fractions: list[float], draws: list[float]) -> tuple[list[float], int | None]:
    """Round the fractions of one group, one after the other; returns them and the place of the one left open, if any."""
    done, left = list(fractions), None
    for k, size in enumerate(sizes):
        if 0 < done[k] < 1:
            if left is None:
                left = k
                continue
            done[left], done[k] = transfer(done[left], sizes[left], done[k], size, draws[k])
            left = next((j for j in (left, k) if 0 < done[j] < 1), None)
    return done, left


def settle_large(sizes: list[int], fraction: float, pool: float, draws: list[float]) -> tuple[list[float], float]:
    """Round the fractions of a source's large documents, the largest first, against all that is smaller as one pool.

    Returns them, and the fraction of the pool. At most one is left open: the one that the pool was too small for.
    """
    done, rest = [fraction] * len(sizes), sum(sizes) + pool
    common = fraction
    for k, size in enumerate(sizes):
        rest -= size
        done[k] = common
        if not 0 < common < 1 or rest <= 0:
            continue
        done[k], common = transfer(common, size, common, rest, draws[k])
    return done, common


def uniform(salt: int) -> Column:
    """A number between 0 and 1 that depends on the document alone."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(salt)), 11) / float(1 << 53)).alias("draw")


def copies_taken(documents: DataFrame) -> DataFrame:
    """doc_id and the copies (0 or 1) taken of each document; documents: doc_id, source, size above 0, source_size, fraction.

    Sources are told apart by `source_id`. The result depends on the documents alone, not on how they are stored.
    """
    large = F.col("size") > F.col("source_size") * LARGE
    ruled = "doc_id bigint, source_id bigint, size bigint, fraction double, pool double"

    def first(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        sizes = rows["size"].to_pylist()
        pool = rows["source_size"][0].as_py() - sum(sizes)
        done, common = settle_large(sizes, rows["fraction"][0].as_py(), pool, rows["draw"].to_pylist())
        return rows.select(["doc_id", "source_id", "size"]).append_column("fraction", pa.array(done)).append_column("pool", pa.array([common] * len(done)))

    # Fewer than 1 / LARGE documents of a source are large.
    settled = stored(documents.where(large).withColumn("draw", uniform(0)).groupBy("source_id").applyInArrow(first, ruled), "large-documents")
    pools = settled.groupBy("source_id").agg(F.first("pool").alias("pool"))
    small = documents.where(~large).join(pools, "source_id", "left").select("doc_id", "source_id", "size", F.coalesce("pool", "fraction").alias("fraction"))
    is_open = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    rows = small.unionByName(settled.select(small.columns).where(is_open))
    taken = settled.where(~is_open).select("doc_id", "fraction")

    def group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        done, left = settle(rows["size"].to_pylist(), rows["fraction"].to_pylist(), rows["draw"].to_pylist())
        if left is not None and rows["groups"][0].as_py() == 1:
            done[left] = float(done[left] >= 0.5)
        return rows.select(["doc_id", "source_id", "size"]).append_column("fraction", pa.array(done))

    step = 0
    while True:
        step += 1
        counts = rows.groupBy("source_id").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        dealt = rows.join(counts, "source_id").withColumn("draw", uniform(step)).withColumn("group", F.pmod(F.xxhash64(F.lit(-step), "doc_id"), "groups"))
        rounded = stored(dealt.groupBy("source_id", "group").applyInArrow(group, "doc_id bigint, source_id bigint, size bigint, fraction double"), "rounded")
        taken = taken.union(rounded.where(~is_open).select("doc_id", "fraction"))
        rows = rounded.where(is_open)
        if rows.isEmpty():
            return taken.select("doc_id", F.col("fraction").cast("int").alias("copies"))


def mix(documents: DataFrame) -> DataFrame:
    """doc_id, size in words, source_size, its source's target, and the words that the mix takes of each document.

    documents: doc_id, text and source. Texts that are null or hold no word have size 0, and nothing of them is taken.
    """
    bound_batches(documents.sparkSession)
    words = text_function(count_words, "bigint")
    sizes = stored(documents.select("doc_id", "source", words("text").alias("size")), "sizes")
    wanted = stored(targets(sizes).withColumn("source_id", F.monotonically_increasing_id()), "targets")
    rows = sizes.join(wanted.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = stored(rows.withColumn("whole", F.floor(times)).withColumn("fraction", times - F.floor(times)), "wanted-copies")
    more = copies_taken(rows.where((F.col("size") > 0) & (F.col("fraction") > 0)))
    return rows.join(more, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.coalesce("copies", F.lit(0)))).alias("taken"))
