"""Hard negatives against a search of all rows."""

import itertools
from collections import Counter

import numpy as np
import pytest

from shoresh.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, block string, Row int"


def mined(rows: list[tuple], every: int, positives: int = 5, negatives: int = 3) -> Counter:
    out = Counter()
    for anchor in (r for r in rows if r[0] % every == 0):
        scored = sorted((-int(np.dot(anchor[1], r[1])), r[0], r[2]) for r in rows if r is not anchor and len(r[1]) == len(anchor[1]))
        for score, vec_id, _ in [s for s in scored if s[2] == anchor[2]][:positives]:
            near = [s for s in scored if s[2] != anchor[2] and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            out.update((anchor[0], vec_id, rank, other, -score, -found) for rank, (found, other, _) in enumerate(near, 1))
    return out


def results(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 10)) * 60
    vectors = [np.floor(centres[n % 6] + draw.normal(size=10) * 40).tolist() for n in range(600)]
    vectors[100:110] = [vectors[0]] * 10
    return [(n, v, n % 4 if n < 300 else 0) for n, v in enumerate(vectors)] + [(900 + n, [float(n), 2.0], n % 2) for n in range(20)]


def test_equals_search_of_all_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "CHUNK_BLOCKS", 4)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 8)
    repeated = [*rows, rows[0], rows[7]]
    nan, inf = float("nan"), float("inf")
    odd = [(0, None, 1), (10, [], 1), (20, [nan] * 10, 1), (30, [inf] * 10, 1), (40, [None] + [1.0] * 9, 1), (50, [1.0] * 10, None),
           (None, [1.0] * 10, 1)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in repeated + odd], SCHEMA).repartition(5)
    assert results(hard_negatives.mine(frame, every=10)) == mined(repeated, 10)


def test_few_rows(spark, rows):
    frame = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert hard_negatives.mine(frame.limit(0)).count() == 0
    assert hard_negatives.mine(frame.where("vec_id = 0")).count() == 0
    assert results(hard_negatives.mine(frame.where("vec_id < 6"), every=2)) == mined(rows[:6], 2)


def test_only_blocks_within_reach_are_read(rows):
    """Two far groups: bounds keep an anchor's window from the group whose scores lie outside it."""
    import pandas as pd

    near, far = np.full((3, 4), 10.0), np.full((3, 4), -10.0)
    zones = pd.DataFrame({"label": ["a", "a", "b"], "low": [b.min(axis=0).tobytes() for b in (near, far, near)],
                          "high": [b.max(axis=0).tobytes() for b in (near, far, near)]})
    anchor = pd.DataFrame({"label": ["a"], "vector": [np.ones(4).tobytes()], "lowest": [[100.0]], "highest": [[5000.0]]})
    assert hard_negatives.blocks_to_read(anchor, zones, True).tolist() == [[True, False, False]]
    assert hard_negatives.blocks_to_read(anchor, zones, False).tolist() == [[False, False, True]]


def test_curve_visits_every_cell_and_moves_one_step():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    position = hard_negatives.hilbert_positions(cells, 3)
    assert sorted(position) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()
