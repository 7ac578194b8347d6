"""Source mixing, the conversation trie and whitening against plain versions; all texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from wattline.llm import mixing, prefix_trie, queries, whitening


def plain_trie(rows):
    """Every node of the rebuilt conversations, from sets of members."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 9
        whole = tuple(own.get(conv - conv % 5, [])[:h] + turns[h:])
        ends[whole].append(conv)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[child] for child in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        found[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * size)
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *found[node], digest(node)) for node, m in members.items())


def talk(seed, conversations):
    """Conversations over few different turns, so that many begin alike, with nulls, repeated turn numbers and one of 300 turns."""
    draw = random.Random(seed)
    texts = ["hi", "hello there", "é😀", "", None, "x" * 500]
    rows = []
    for conv in range(conversations):
        if conv % 11 == 5:
            continue
        for turn in range(draw.choice([1, 2, 3, 6, 12])):
            rows.append((conv, None if draw.random() < 0.03 else turn, draw.choice(["user", "assistant", None]) if turn > 1 else "user", draw.choice(texts[: 2 + turn])))
            if draw.random() < 0.05:
                rows.append(rows[-1])
    return rows + [(conversations + 3, turn, "user", f"turn {turn}") for turn in range(300)]


@pytest.mark.parametrize("shard_turns", [60, 1 << 17])
def test_trie_equals_a_plain_one(spark, shard_turns):
    rows = talk(7, 400)
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    got = prefix_trie.nodes(prefix_trie.rebuilt(conversations), shard_turns)
    want = plain_trie(rows)
    assert sorted(tuple(-1 if v is None else v for v in row) for row in got.collect()) == want


def test_trie_of_no_conversations_is_empty(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string, convs int, path string")
    assert prefix_trie.nodes(prefix_trie.rebuilt(empty)).count() == 0


def test_medians_come_first():
    assert list(prefix_trie.medians_first(7)) == [3, 1, 5, 0, 2, 4, 6]


def vectors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, vector array<float>")


def test_whitening_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    data = (draw.standard_normal((900, 20)) * np.linspace(3, 0.5, 20) @ np.linalg.qr(draw.standard_normal((20, 20)))[0]).astype(np.float32)
    rows = data.tolist() + [data[5].tolist()] * 300 + [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    frame = vectors(spark, rows).repartition(4)
    got = whitening.whitened(frame, whitening.fit(frame)).toPandas().sort_values(["vec_id", "component"])
    steps = np.floor(np.array(rows[:1200], np.float32).astype(float) * 64).astype(int) + 1_000_000
    different = np.unique(steps, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (steps - sums / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert got.vec_id.tolist() == np.repeat(np.arange(1200), 16).tolist() and set(got.n) == {n}
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(1200, 16)), np.abs(want), atol=1e-8)
    assert got.deviation.tolist() == np.repeat(((n * steps - sums) ** 2).sum(axis=1), 16).tolist()
    assert np.allclose(got.explained.to_numpy()[:16], values[::-1][:16] / values.sum()) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 0], [1e8, 1, 1e-4, 0, 0, 0], [1, 1 + 1e-9, 2, 3, 3, 3], [7] * 6])
def test_spectral_division_of_near_and_equal_eigenvalues(values):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = axes * values @ axes.T
    found, components = whitening.spectral_division((matrix + matrix.T) / 2, 6)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values))
    assert np.allclose(components.T @ components, np.eye(6), atol=1e-12) and np.allclose(matrix @ components, components * found, atol=1e-12 * max(values))


@pytest.mark.parametrize("rows", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_whitening_of_nothing_to_tell_apart_has_no_rows(spark, rows):
    frame = vectors(spark, rows)
    assert whitening.whitened(frame, whitening.fit(frame)).count() == 0


def plain_targets(sizes):
    """Share by weight, cut at the limit, and share what is left over again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    left, open_names, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        above = {s for s in open_names if weight[s] * unit > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in above} or {s: weight[s] * unit for s in open_names}
        left -= sum(2 * sizes[s] for s in above)
        open_names = open_names - above if above else set()
    return target


def test_mix_keeps_to_its_targets(spark):
    draw = random.Random(5)
    names = ["a", "b", "é", "😀", "", None, "z1", "z2", "hot"]
    rows = [(k, draw.choice(names) if k % 3 else "hot", " \n".join(["word"] * draw.choice([0, 1, 5, 40, 200, 3000]))) for k in range(3000)]
    rows += [(3000, "a", None), (3001, "b", " x\ty "), (3002, "only blank", " \t "), (3003, "one", "a b c")]
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = {row.doc_id: row for row in mixing.mix(documents.repartition(7)).collect()}
    assert len(got) == len(rows)
    sizes, taken, last = defaultdict(int), defaultdict(int), defaultdict(lambda: 10**9)
    for doc, source, text in rows:
        size = len((text or "").split())
        assert got[doc].size == size and got[doc].taken in (0, size, 2 * size)
        sizes[source] += size
        taken[source] += got[doc].taken
        last[source] = min(last[source], size or 10**9)
    want = plain_targets(sizes)
    for doc, source, _ in rows:
        assert got[doc].source_size == sizes[source] and got[doc].target == pytest.approx(want[source])
    for source, words in sizes.items():
        assert abs(taken[source] - want[source]) <= max(last[source], words / 1024) + 1e-6, source
    again = {row.doc_id: row.taken for row in mixing.mix(documents.repartition(3)).collect()}
    assert again == {doc: row.taken for doc, row in got.items()}


def test_transfers_keep_the_sum_and_settle_one():
    draw = random.Random(2)
    gains = []
    for _ in range(20000):
        a, b = mixing.transfer(0.3, 10, 0.6, 25, draw.random())
        assert a * 10 + b * 25 == pytest.approx(18) and (a in (0.0, 1.0) or b in (0.0, 1.0))
        gains.append(a)
    assert np.mean(gains) == pytest.approx(0.3, abs=0.02)


def test_corpus_tables_with_odd_rows(spark, tables):
    mixed = queries.mixed_sources(spark, tables("odd"))
    assert mixed.count() == spark.read.parquet(f"{tables('odd')}/documents.parquet").count()
    rows = [tuple(r) for r in spark.read.parquet(f"{tables('odd')}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert queries.conversation_prefixes(spark, tables("odd")).count() == len(plain_trie(rows))
    assert queries.whitened_vectors(spark, tables("odd")).select("component").distinct().count() == 16
