"""Near-duplicate texts by improved consistent weighted sampling.

Texts are multisets of shingles of five words, weighted by TF-IDF. Two texts agree in one sample with a probability equal to
their weighted Jaccard similarity; texts that agree in all samples of a band meet in a bucket. Texts that meet are linked if
their exact Jaccard similarity is high enough, with these weights or without, and linked texts form a class. Shingles of a large
group of near copies are frequent for that very reason, so weights differ by a bounded ratio and can't outweigh what is shared.

A link within a class changes nothing, so only texts of different classes have to be compared. Each text is first compared with
the first and the last of its buckets. Buckets that still hold several classes are cut into blocks of bounded size, compared
first within each block, then between all blocks of a bucket that aren't of one class. Blocks return one tie for each text, not
pairs, so that a bucket of any size is neither gathered nor spread out.

Document frequencies come from all texts. They are kept in a table of fixed size by hashed shingle: what shares an entry with
others seems a little more frequent than it is, which matters only for the weight of shingles that are rare anyway.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import bound_batches, bytes_of, slices, text_function
from wattline.llm.components import components
from wattline.llm.near_vectors import ties
from wattline.llm.stored import stored
from wattline.llm.words import FACTOR, mix, word_hashes

#: Words in a shingle, and the Jaccard similarity from which texts are near duplicates.
SHINGLE, SIMILARITY = 5, 0.8

#: How many times the least weight of a shingle the largest is at most.
RATIO = 1.5

#: Two texts of the least similarity meet in a bucket with a probability of 0.99 or more, whatever their weights.
BANDS, ROWS = 12, 4

#: Entries of the table of document frequencies.
ENTRIES = 1 << 18

#: Shingles that are sampled or compared at once.
BLOCK = 1 << 13

#: Texts of a bucket, and their bytes, that are compared as one block on average at most.
BLOCK_TEXTS, BLOCK_BYTES = 256, 1 << 20


def shingles(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The different shingles of each text with their counts; a shorter text with words is one shingle."""
    words, first = word_hashes(*bytes_of(texts))
    found = []
    for k in range(len(texts)):
        own = words[first[k] : first[k + 1]]
        size = min(SHINGLE, len(own))
        codes = np.zeros(len(own) - size + 1 if size else 0, np.uint64)
        for j in range(size):
            codes = codes * np.uint64(FACTOR) + own[j : len(own) - size + 1 + j]
        codes = np.sort(mix(codes))
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
        found.append((codes[starts], np.diff(np.append(starts, len(codes)))))
    return found


def entry(codes: np.ndarray) -> np.ndarray:
    """A shingle's place in the table of document frequencies."""
    return (codes >> np.uint64(46)).astype(np.int64)


def weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by table entry, over all texts; one bounded table comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTRIES, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for codes, _ in shingles(part):
                    np.add.at(counts, entry(codes), 1)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], names=["entry", "texts"])

    table = texts.select("text").mapInArrow(count, "entry bigint, texts bigint").groupBy("entry").agg(F.sum("texts").alias("texts")).toArrow()
    frequency = np.zeros(ENTRIES)
    frequency[table["entry"].to_numpy()] = table["texts"].to_numpy()
    total = max(1, texts.count())
    return np.maximum(np.log1p(total / np.maximum(frequency, 1.0)), np.log1p(total) / RATIO).astype(np.float32)


@lru_cache(maxsize=1)
def gamma_quantiles() -> np.ndarray:
    """The quantiles of the Gamma(2, 1) distribution, for 4096 equal shares."""
    grid = np.linspace(0, 20, 20001)
    return np.interp((np.arange(4096) + 0.5) / 4096, 1 - (1 + grid) * np.exp(-grid), grid).astype(np.float32)


def samples(codes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per row of the bands, by the value that made it the least.

    For each shingle, r and c follow Gamma(2, 1) and beta is uniform, all drawn by its hash. The weight counts only through the
    step t = floor(ln(weight) / r + beta), so a shingle has the same value, ln(c) - r * (t + 1 - beta), for near weights.
    """
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))[:, None]
    least = np.full(BANDS * ROWS, np.inf, np.float32)
    for at in range(0, len(codes), BLOCK):
        drawn = (codes[at : at + BLOCK] ^ seeds) * np.uint64(0xD6E8FEB86659FD93)
        drawn ^= drawn >> np.uint64(32)
        drawn *= np.uint64(FACTOR)
        r = gamma_quantiles()[drawn >> np.uint64(52)]
        beta = ((drawn >> np.uint64(40)).astype(np.uint32) & np.uint32(4095)).astype(np.float32) * np.float32(1 / 4096)
        drawn ^= drawn >> np.uint64(29)
        drawn *= np.uint64(0xD6E8FEB86659FD93)
        # Two exponential draws; halves of a hash keep their precision where they are small, and these win.
        halves = drawn.view(np.uint32).reshape(len(drawn), -1, 2).astype(np.float32) * np.float32(2**-32 * (1 - 2**-20)) + np.float32(1e-12)
        c = -np.log1p(-halves).sum(axis=2)
        step = np.floor(np.log(weight[at : at + BLOCK]) / r + beta)
        np.minimum(least, (np.log(c) - r * (step + 1 - beta)).min(axis=1), out=least)
    return least


def bands(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The buckets of each text, one per band; a text without words has none."""
    rows = []
    for codes, counts in shingles(texts):
        if not len(codes):
            rows.append(np.zeros(0, np.int64))
            continue
        found = samples(codes, counts.astype(np.float32) * table[entry(codes)]).view(np.uint32).astype(np.uint64).reshape(BANDS, ROWS)
        keys = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = mix(keys * np.uint64(FACTOR) + found[:, k])
        rows.append(keys.view(np.int64))
    return pa.array(rows, pa.list_(pa.int64()))


def elements(texts: list[tuple[np.ndarray, np.ndarray]], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, code and weight of all shingles; one that occurs again in its text gets another code each time."""
    codes, counts = (np.concatenate([text[k] for text in texts]) for k in range(2))
    again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner = np.repeat(np.arange(len(texts)), [text[1].sum() for text in texts])
    return owner, np.repeat(codes, counts) + again.astype(np.uint64) * np.uint64(FACTOR), np.repeat(table[entry(codes)], counts)


def similarities(left: list[tuple[np.ndarray, np.ndarray]], right: list[tuple[np.ndarray, np.ndarray]], table: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each text on the left with each on the right: the larger of the weighted and the plain one."""
    sides = [elements(left, table), elements(right, table)]
    total = np.stack([
        np.add.outer(*(np.bincount(owner, values, len(side)) for (owner, _, weight), side in zip(sides, (left, right)) for values in [weight if weighted else None]))
        for weighted in (True, False)
    ])
    codes = np.intersect1d(sides[0][1], sides[1][1])
    shared = np.zeros(total.shape)
    if len(codes):
        places = [np.minimum(np.searchsorted(codes, own), len(codes) - 1) for _, own, _ in sides]
        held = [codes[place] == own for place, (_, own, _) in zip(places, sides)]
        for at in range(0, len(codes), BLOCK):
            width = min(BLOCK, len(codes) - at)
            a, b = (np.zeros((len(side), width), np.float32) for side in (left, right))
            for matrix, place, same, (owner, _, weight) in zip((a, b), places, held, sides):
                now = same & (place >= at) & (place < at + width)
                matrix[owner[now], place[now] - at] = weight[now] if matrix is a else 1
            shared += np.stack([a, a > 0]) @ b.T
    return (shared / np.maximum(total - shared, 1e-12)).max(axis=0)


def block_ties(buckets: DataFrame, found: DataFrame, texts: DataFrame, table: np.ndarray, across: bool) -> DataFrame:
    """Links a, b between classes whose texts meet in a bucket: within blocks only, or across all blocks of each bucket.

    buckets: bucket, doc_id and bytes; found: node and component of the texts that have a link so far.
    """
    known = buckets.join(found, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", "bytes", F.coalesce("component", "doc_id").alias("class"))
    counts = stored(known.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")), "class-counts")
    mixed = counts.groupBy("bucket").agg(F.count("*").alias("classes")).where("classes > 1").select("bucket")
    # A large class gets blocks of its own, which needn't be compared with each other.
    alone = F.when(F.lit(across) & (F.col("n") >= BLOCK_TEXTS), F.col("class"))
    counts = counts.join(mixed, "bucket").withColumn("pile", F.xxhash64("bucket", alone))
    parts = F.ceil(F.greatest(F.sum("n") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).alias("parts")
    piles = counts.select("bucket", "class", "pile").join(counts.groupBy("pile").agg(parts), "pile")
    dealt = known.select("bucket", "doc_id", "class").join(piles, ["bucket", "class"]).withColumn("block", F.xxhash64("pile", F.pmod(F.xxhash64("doc_id"), "parts")))
    dealt = stored(dealt.select("bucket", "doc_id", "class", "block"), "dealt")
    ids = dealt.groupBy("bucket", "block").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    # Which blocks are compared is known before any text is sent.
    if across:
        ids = stored(ids, "block-ids")
        pairs = ids.join(ids.toDF("bucket", "other", "other_least", "other_most"), "bucket").where("block <= other")
        pairs = stored(pairs.where("least(least, other_least) < greatest(most, other_most)").select("bucket", "block", "other"), "block-pairs")
        compared_blocks = pairs.select("bucket", "block").union(pairs.select("bucket", "other")).distinct()
    else:
        compared_blocks = ids.where("least < most").select("bucket", "block")
    needed = stored(dealt.join(compared_blocks, ["bucket", "block"], "left_semi"), "needed")
    sent = texts.join(stored(needed.select("doc_id").distinct(), "needed-ids"), "doc_id", "left_semi")
    blocks = needed.join(sent, "doc_id").groupBy("bucket", "block").agg(F.collect_list(F.struct("class", "text")).alias("rows"))
    if across:
        blocks = stored(blocks, "blocks")
        others = blocks.select("bucket", F.col("block").alias("other"), F.col("rows").alias("other_rows"))
        tiles = pairs.join(blocks, ["bucket", "block"]).join(others, ["bucket", "other"]).select("rows", "other_rows")
    else:
        tiles = blocks.select("rows")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                sides = [column[k].values for column in batch.columns]
                own = [[text for part in slices(side.field("text")) for text in shingles(part)] for side in sides]
                ids = [side.field("class").to_numpy() for side in sides]
                links = similarities(own[0], own[-1], table) >= SIMILARITY
                for side, least in zip(ids, ties(links, ids[0], ids[-1])):
                    tied = least < side
                    yield pa.RecordBatch.from_arrays([pa.array(side[tied]), pa.array(least[tied])], names=["a", "b"])

    return stored(tiles.mapInArrow(compared, "a bigint, b bigint").distinct(), "ties")


def classes(documents: DataFrame) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its class) and kept, for documents with unique doc_id and text.

    Equal texts are always of one class. Texts that are null or have no words are near no other, and kept.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    worded = texts.select("doc_id", F.sha1(F.col("text").cast("binary")).alias("same"))
    copies = stored(worded.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"), "copies")
    members = stored(worded.join(copies, "same").where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "members")
    texts = texts.join(members, F.col("doc_id") == F.col("a"), "left_anti")
    table = weights(texts)
    keys = text_function(lambda part: bands(part, table), "array<bigint>")
    buckets = stored(texts.select("doc_id", F.octet_length("text").cast("bigint").alias("bytes"), F.explode(keys("text")).alias("bucket")), "buckets")
    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.sum("bytes").alias("total")]
    ends = stored(buckets.groupBy("bucket").agg(*ends).where("first < last"), "ends")
    # Most buckets hold one text only, and are read no further.
    buckets = stored(buckets.join(ends, "bucket"), "shared-buckets")
    met = buckets.selectExpr("doc_id as a", "inline(array(struct(first as b), struct(last as b)))")
    pairs = stored(met.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    # Most texts have met no other, and needn't be sent anywhere.
    met_ids = {name: stored(pairs.select(F.col(name).alias("doc_id")).distinct(), f"met-{name}") for name in ("a", "b")}
    side = lambda name: texts.join(met_ids[name], "doc_id", "left_semi").select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(len(batch), bool)
            last, kept = None, None
            for k in range(len(batch)):
                if batch.column("b")[k].as_py() != last:
                    last, kept = batch.column("b")[k].as_py(), shingles(batch.column("text_b").slice(k, 1))
                near[k] = similarities(shingles(batch.column("text_a").slice(k, 1)), kept, table)[0, 0] >= SIMILARITY
            yield batch.select(["a", "b"]).filter(pa.array(near))

    links = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compared, "a bigint, b bigint")
    found = stored(components(links.union(members)), "classes")
    # The first and the last text have met all others of their bucket; within blocks, all texts of a bucket of one block meet.
    for across, unsettled in ((False, F.col("n") > 3), (True, (F.col("n") > BLOCK_TEXTS) | (F.col("total") > BLOCK_BYTES))):
        left = buckets.where(unsettled).select("bucket", "doc_id", "bytes")
        more = block_ties(left, found, texts, table, across)
        if not more.isEmpty():
            found = stored(components(found.toDF("a", "b").union(more)), "classes")
    joined = documents.select("doc_id").join(found, F.col("doc_id") == F.col("node"), "left")
    return joined.select("doc_id", F.coalesce("component", "doc_id").alias("class_id")).withColumn("kept", F.col("doc_id") == F.col("class_id"))
