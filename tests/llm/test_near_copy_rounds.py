"""A large group of near copies whose members are similar to some of the others only."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from shoresh.llm import ngram_join
from shoresh.llm.ngram_join import similar_groups
from shoresh.llm.shingles import shingle_sets


def test_group_with_few_links_is_found_whole(spark):
    # Made-up texts: copies of one text with 1 to 4 changed words, between unrelated ones.
    draw = random.Random(7)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    texts = []
    for i in range(300):
        words = list(base)
        for at in draw.sample(range(150), draw.randint(1, 4)):
            words[at] = f"x{i}-{at}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{draw.randrange(5000)}" for _ in range(60)) for _ in range(200)]

    hashes, counts = shingle_sets(pa.array(texts))
    sets = np.split(hashes, np.cumsum(counts)[:-1])
    group = np.arange(len(texts))
    for i in range(len(texts)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= 75 * (counts[i] + counts[j] - both) and group[i] != group[j]:
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    assert 1 < len(set(group[:300])) < 100
    found = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group.tolist()))


def test_documents_with_uncommon_shingles_stay_out_of_blocks(spark, monkeypatch):
    # Made-up texts: each shares a passage with the next one, and some are near copies of another.
    draw = random.Random(11)
    parts = [[f"w{draw.randrange(10**6)}" for _ in range(20)] for _ in range(201)]
    texts = [" ".join(a + b) for a, b in zip(parts, parts[1:])]
    texts += [text + " end" for text in texts[:20]]
    counted, search = [], ngram_join.pairs_in_blocks

    def blocks(open_):
        counted.append(open_.count())
        return search(open_)

    monkeypatch.setattr(ngram_join, "pairs_in_blocks", blocks)
    found = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i if i < 200 else i - 200 for i in range(220)}
    assert counted == [0]


def test_pairs_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    draw = random.Random(3)
    nodes = {8 * i + draw.randrange(3): (draw.randint(8, 14), draw.randint(0, 3), draw.randint(0, 2), draw.random() < 0.7, draw.randrange(12))
             for i in range(60)}
    held = {node: set(draw.sample(range(16), 8)) for node in nodes}
    rows = []
    for shingle in range(16):
        main = min(nodes[node][4] for node in nodes if shingle in held[node])
        rows += [(shingle, node, *nodes[node], main) for node in nodes if shingle in held[node]]
    expected = set()
    for a in nodes:
        for b in nodes:
            (n, rest, own, rare, group), (m, behind, alone, all_rare, other) = nodes[a], nodes[b]
            shared, lost, missed = len(held[a] & held[b]), own * all_rare, alone * rare
            if a < b and group != other and shared >= min(2 ** (a & 7), 2 ** (b & 7)) and 175 * (lost + missed) <= 25 * (n + m) and (
                    175 * min(n - lost, m - missed, shared + max(rest, behind)) >= 75 * (n + m)):
                expected.add((a, b))
    open_ = spark.createDataFrame(rows, "shingle long, node long, n long, rest long, own long, all_rare boolean, component long, main long")
    found = [tuple(r) for r in ngram_join.pairs_in_blocks(open_).collect()]
    assert expected and len(found) == len(set(found)) and set(found) == expected


def test_counting_in_a_block_takes_little_memory():
    # Made-up nodes of one large group: all have the same 60 shingles, and each is a component of its own.
    n, shingles = 2000, np.arange(60)
    rows = pd.DataFrame({"node": np.arange(n) * 8, "n": 60, "rest": 0, "own": 0, "all_rare": True, "component": np.arange(n) * 8})
    rows = rows.assign(shingles=[shingles] * n, outside=False)
    rows = pd.concat([rows.assign(looks=False), rows[:100].assign(looks=True)])
    tracemalloc.start()
    try:
        found = ngram_join.count_in_block(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 100 * (n - 1)
    assert peak < 64 << 20
