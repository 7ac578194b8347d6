"""The trie of all conversations' beginnings: which turns are shared by how many conversations, and what sharing them saves.

A conversation is written as the digests of its turns, end to end, so that a node of the trie is a prefix of such a path. Equal
conversations are one path with a count. Paths are dealt to shards that hold a range of their order each. A shard numbers its
turns in that order and inserts its paths into a ternary search tree, the median first, so that the tree is balanced.

Shards are divided by paths that occur in the data, and only prefixes of these dividing paths can lie in several shards. Each
shard returns its part of such a node. All figures of a part are sums, as the dividing paths tell which shard counts a shared
turn as its own, and whether a path goes on in the next shard. So the parts of a node are added up like any other group.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.batches import bound_batches
from wattline.llm.stored import stored

#: Bytes of a turn's digest in a path.
DIGEST = 16

#: Turns that a shard holds on average at most, and paths that are drawn for each dividing one.
SHARD_TURNS, DRAWN = 1 << 17, 8

#: Conversations whose ids are written as one text: those that agree in all but this many low bits of the id.
ID_BITS = 14

PATHS = "path binary, sizes array<int>, convs bigint, least bigint, ends string"
FIGURES = "least bigint, depth bigint, convs bigint, children bigint, leaves bigint, saved bigint, ends string"
NODES = f"{FIGURES}, parent_least bigint, edge binary, parent_edge binary"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turns_in_order(conversations: DataFrame, head: int) -> DataFrame:
    """family, conv_id and the turns in order of each conversation; a family are `head` ids in a row.

    Turns are ordered by number, null first; those of one number by role and the beginning of their text.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("begin"),
                    digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = conversations.select("conv_id", (F.col("conv_id") - F.col("conv_id") % head).alias("family"), turn.alias("turn"))
    # Dealt by family once, for both the group and the window.
    turns = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))
    return rows.repartition("family").groupBy("family", "conv_id").agg(turns.alias("turns"))


def rebuilt(conversations: DataFrame, head: int = 5, most: int = 9) -> DataFrame:
    """conv_id and turns, where a conversation begins with turns of the one that leads its family and goes on with its own.

    The number of turns taken from there, below `most`, follows from a checksum of the id.
    """
    own = turns_in_order(conversations, head)
    lead = F.first(F.when(F.col("conv_id") == F.col("family"), F.slice("turns", 1, most)), ignorenulls=True).over(Window.partitionBy("family"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    rest = F.slice("turns", taken + 1, F.greatest(F.size("turns") - taken, F.lit(0)))
    begin = F.coalesce(F.slice("lead", F.lit(1), taken), F.slice("turns", 1, 0))
    return own.withColumn("lead", lead).select("conv_id", F.concat(begin, rest).alias("turns"))


def paths(conversations: DataFrame) -> DataFrame:
    """Each different sequence of turns with its number of conversations, the smallest id, and the digest of all ids in order.

    Ids are first joined to texts of at most 2 ** ID_BITS ids, so that the copies of one conversation are spread over tasks. The
    digest of all ids can only be computed in their order, by one task, which reads these texts one after the other.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    rows = conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = rows.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        ids.alias("ids"), F.count("*").alias("convs"), F.min("conv_id").alias("least"), F.first("sizes").alias("sizes"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("convs", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])
        last, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state and row["path"] == last:
                    state["ends"].update(b"," + row["ids"].encode())
                    state["convs"] += row["convs"]
                    continue
                if state:
                    done.append(state | {"ends": state["ends"].hexdigest()})
                last = row["path"]
                state = {"path": last, "sizes": row["sizes"], "convs": row["convs"], "least": row["least"], "ends": hashlib.sha256(row["ids"].encode())}
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([state | {"ends": state["ends"].hexdigest()}], schema)

    return parts.repartition("path").sortWithinPartitions("path", "part").mapInArrow(joined, PATHS)


def medians_first(count: int) -> Iterator[int]:
    """The places of a sorted list, each range's median before its halves."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class Tree:
    """A ternary search tree of paths. Entry 0 is the root; an entry's turn has smaller and larger siblings and a first child."""

    def __init__(self) -> None:
        self.code, self.smaller, self.larger, self.child = [-1], [0], [0], [0]
        self.parent, self.size, self.depth = [-1], [0], [0]
        self.convs, self.least, self.ends = [0], [None], [NO_ENDS]

    def step(self, parent: int, code: int, size: int | None) -> int:
        """The child of an entry for a turn; a new one if there is none and `size` is given, else 0."""
        links, at = self.child, parent
        while links[at]:
            at = links[at]
            if self.code[at] == code:
                return at
            links = self.smaller if code < self.code[at] else self.larger
        if size is None:
            return 0
        links[at] = new = len(self.code)
        for column, value in ((self.code, code), (self.smaller, 0), (self.larger, 0), (self.child, 0), (self.parent, parent), (self.size, size),
                              (self.depth, self.depth[parent] + 1), (self.convs, 0), (self.least, None), (self.ends, NO_ENDS)):
            column.append(value)
        return new

    def insert(self, codes: list[int], sizes: list[int], convs: int, least: int, ends: str) -> None:
        at = 0
        self.count(at, convs, least)
        for code, size in zip(codes, sizes):
            at = self.step(at, code, size)
            self.count(at, convs, least)
        self.ends[at] = ends

    def count(self, at: int, convs: int, least: int) -> None:
        self.convs[at] += convs
        self.least[at] = least if self.least[at] is None else min(self.least[at], least)


def shard_nodes(rows: pa.Table, dividing: list[bytes]) -> pa.Table:
    """The nodes of one shard. Those that are a prefix of a dividing path carry it as `edge`, and hold this shard's part only."""
    rows = rows.sort_by("path").to_pydict()
    cut = lambda path: [path[k : k + DIGEST] for k in range(0, len(path), DIGEST)]
    split = [cut(path) for path in rows["path"]]
    numbers = {digest: k for k, digest in enumerate(sorted({digest for path in split for digest in path}))}
    tree = Tree()
    for k in medians_first(len(split)):
        tree.insert([numbers[digest] for digest in split[k]], rows["sizes"][k], rows["convs"][k], rows["least"][k], rows["ends"][k])

    # Entries on the paths that divide this shard from its neighbours; the upper one isn't in this shard itself.
    shard = bisect_right(dividing, rows["path"][0])
    edges, goes_on = {}, set()
    for near, above in ((shard - 1, False), (shard, True)):
        if 0 <= near < len(dividing):
            at, path = 0, cut(dividing[near])
            for depth in range(len(path) + 1):
                edges[at] = dividing[near][: depth * DIGEST]
                if above:
                    goes_on.add(at)
                at = tree.step(at, numbers.get(path[depth], -1), None) if depth < len(path) else 0
                if not at:
                    break

    def owned(at: int) -> bool:
        """A node of several shards belongs to the first that holds a dividing path through it."""
        if at not in edges:
            return True
        first = bisect_left(dividing, edges[at])
        return first == len(dividing) or not dividing[first].startswith(edges[at]) or first + 1 == shard

    count = len(tree.code)
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for at in range(count - 1, -1, -1):  # an entry is always newer than its parent
        own = owned(at)
        saved[at] += (tree.convs[at] - own) * tree.size[at]
        if not tree.child[at] and at not in goes_on:
            leaves[at] = 1
        if at:
            parent = tree.parent[at]
            children[parent] += own
            leaves[parent] += leaves[at]
            saved[parent] += saved[at]
    inner = lambda at: at >= 0 and at not in edges
    return pa.table({
        "least": tree.least, "depth": tree.depth, "convs": tree.convs, "children": children, "leaves": leaves, "saved": saved, "ends": tree.ends,
        "parent_least": pa.array([tree.least[at] if inner(at) else None for at in tree.parent], pa.int64()),
        "edge": pa.array([edges.get(at) for at in range(count)], pa.binary()),
        "parent_edge": pa.array([edges.get(at) for at in tree.parent], pa.binary()),
    })


def nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of conversations (conv_id and turns, an array of digest and size); none if there are none.

    conv_id and parent_conv_id are the smallest members of a node and of its parent, n_convs, n_children and n_leaves count its
    members, its children and the childless nodes below it or itself, and saved_tokens adds up the bytes of the turns below it,
    its own included, for every member but the first. ends_sha256 is the digest of the ids of conversations that end there.
    """
    bound_batches(conversations.sparkSession)
    sequences = stored(paths(conversations), "paths")
    total, turns = sequences.agg(F.count("*"), F.sum(F.size("sizes") + 1)).first()
    dividing = []
    if total and turns > shard_turns:
        drawn = sequences.select("path").sample(min(1.0, DRAWN * turns / shard_turns / total), seed=1)
        # One path for each shard, not counting the first.
        dividing = sorted(bytes(row.path) for row in drawn.collect())[DRAWN // 2 :: DRAWN]

    @F.arrow_udf("int")
    def shard_of(path: pa.Array) -> pa.Array:
        return pa.array([bisect_right(dividing, one) for one in path.to_pylist()], pa.int32())

    dealt = sequences.withColumn("shard", shard_of("path")).groupBy("shard")
    found = stored(dealt.applyInArrow(lambda rows: shard_nodes(rows, dividing), NODES), "nodes")
    parts = found.where("edge is not null").groupBy("edge").agg(
        F.min("least").alias("least"), F.first("depth").alias("depth"), *(F.sum(name).alias(name) for name in ("convs", "children", "leaves", "saved")),
        F.coalesce(F.max(F.when(F.col("ends") != NO_ENDS, F.col("ends"))), F.lit(NO_ENDS)).alias("ends"), F.first("parent_edge").alias("parent_edge"))
    shared = stored(parts, "shared-nodes")
    figures = ["least", "depth", "convs", "children", "leaves", "saved", "ends"]
    every = found.where("edge is null").select(*figures, "parent_least", "parent_edge").unionByName(
        shared.select(*figures, F.lit(None).cast("bigint").alias("parent_least"), "parent_edge"))
    parents = shared.select(F.col("edge").alias("parent_edge"), F.col("least").alias("shared_least"))
    return every.join(parents, "parent_edge", "left").select(
        F.col("least").alias("conv_id"), "depth", F.coalesce("parent_least", "shared_least").alias("parent_conv_id"), F.col("convs").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
