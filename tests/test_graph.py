"""Traversals checked against plain-Python graph search."""

import os
from collections import defaultdict, deque

import pytest

from shoresh.operators import graph
from shoresh.schemas import LETTERS, ROOTS
from shoresh.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows


def _graph(roots):
    up, down = defaultdict(set), defaultdict(set)
    for r, p in {(r["root"], r["parent"]) for r in roots if r["parent"] is not None and r["root"] is not None}:
        up[r].add(p)
        down[p].add(r)
    return up, down


def expected_depths(roots, letters):
    up, down = _graph(roots)
    letter_set = {l["letter"] for l in letters if l["letter"] is not None}
    best = {}
    for node in {r["root"] for r in roots if r["root"] is not None}:
        seen, queue, found = {node}, deque([(node, 0)]), None
        while queue:
            cur, d = queue.popleft()
            if found is not None and d >= found[0]:
                break
            for p in sorted(up[cur]):
                if p in letter_set:
                    found = (d + 1, p) if found is None or (d + 1, p) < found else found
                if p not in seen:
                    seen.add(p)
                    queue.append((p, d + 1))
        best[node] = found
    return [(n, f[0] if f else None, f[1] if f else None) for n, f in best.items()]


def expected_subtrees(roots, letters):
    up, down = _graph(roots)
    nodes = {}
    for r in roots:
        if r["root"] is not None:
            nodes[r["root"]] = "root"
    for l in letters:
        if l["letter"] is not None:
            nodes[l["letter"]] = "letter"
    out = []
    for node, kind in nodes.items():
        reach, height = set(), 0
        stack = [(node, 0, frozenset([node]))]
        while stack:
            cur, d, path = stack.pop()
            height = max(height, d)
            for c in down[cur]:
                if c not in path:
                    reach.add(c)
                    stack.append((c, d + 1, path | {c}))
        out.append((node, kind, len(down[node]), len(reach - {node}), height))
    return out


def expected_unreachable(roots, letters):
    up, _ = _graph(roots)
    letter_set = {l["letter"] for l in letters if l["letter"] is not None}
    out = []
    for node in {r["root"] for r in roots if r["root"] is not None}:
        seen, stack = {node}, [node]
        while stack:
            cur = stack.pop()
            for p in up[cur]:
                if p not in seen:
                    seen.add(p)
                    stack.append(p)
        if seen & letter_set:
            continue
        ends = sorted(n for n in seen if not up[n] and n not in letter_set)
        out.append((node, "broken" if ends else "cycle", tuple(ends)))
    return out


def _inputs(spark, folder):
    roots = read_table(spark, folder, "roots")
    letters = read_table(spark, folder, "letters")
    return roots, letters, [r.asDict() for r in roots.collect()], [r.asDict() for r in letters.collect()]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_traversals_match_python(spark, data):
    roots, letters, root_rows, letter_rows = _inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], data))
    depth = graph.depths(roots, letters)
    assert_same_rows(spark_rows(depth), expected_depths(root_rows, letter_rows))
    assert_same_rows(spark_rows(graph.subtree_sizes(roots, letters)), expected_subtrees(root_rows, letter_rows))
    assert_same_rows(spark_rows(graph.unreachable(roots, letters, depth)),
                     expected_unreachable(root_rows, letter_rows))


def test_cycles_and_two_parents(spark):
    # Made-up tree: x and y form a cycle under nothing, z hangs under both a letter and x.
    letters = spark.createDataFrame([("א", "g", "n", "m", "r")], LETTERS)
    rows = [("אב", "א", None, None, None, None), ("אבג", "אב", None, None, None, None),
            ("x", "y", None, None, None, None), ("y", "x", None, None, None, None),
            ("z", "x", None, None, None, None), ("z", "אבג", None, None, None, None),
            ("q", "missing", None, None, None, None), ("n", None, None, None, None, None)]
    roots = spark.createDataFrame(rows, ROOTS)
    root_rows = [dict(zip(ROOTS.fieldNames(), r)) for r in rows]
    letter_rows = [{"letter": "א"}]
    assert_same_rows(spark_rows(graph.depths(roots, letters)), expected_depths(root_rows, letter_rows))
    assert_same_rows(spark_rows(graph.subtree_sizes(roots, letters)), expected_subtrees(root_rows, letter_rows))
    got = {r["root"]: (r["reason"], r["dead_ends"]) for r in graph.unreachable(roots, letters).collect()}
    assert got == {"x": ("cycle", []), "y": ("cycle", []), "q": ("broken", ["missing"]), "n": ("broken", ["n"])}


def test_many_routes_and_a_reachable_cycle(spark):
    # Made-up ladder: every rung has two nodes that both parent both nodes of the next
    # rung, so routes double per rung; a cycle hangs off the ladder and is reachable.
    rungs = 12
    rows = [("a0", "א"), ("b0", "א")]
    for i in range(1, rungs):
        for child in (f"a{i}", f"b{i}"):
            rows += [(child, f"a{i - 1}"), (child, f"b{i - 1}")]
    rows += [("x", f"a{rungs - 1}"), ("y", "x"), ("x", "y"), ("z", "y"), ("w", "z"), ("y", "w")]
    letters = spark.createDataFrame([("א", "g", "n", "m", "r")], LETTERS)
    roots = spark.createDataFrame([(r, p, None, None, None, None) for r, p in rows], ROOTS)
    root_rows = [dict(zip(ROOTS.fieldNames(), (r, p, None, None, None, None))) for r, p in rows]
    letter_rows = [{"letter": "א"}]
    paths = graph.simple_paths(roots)
    assert paths.count() <= 4 * len(rows) * (rungs + 6)
    assert_same_rows(spark_rows(graph.subtree_sizes(roots, letters)), expected_subtrees(root_rows, letter_rows))
    assert_same_rows(spark_rows(graph.depths(roots, letters)), expected_depths(root_rows, letter_rows))
