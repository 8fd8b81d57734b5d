"""Hard negatives against comparing every pair of rows, on vectors made up for the test."""

import math

import numpy as np

from collospark.llm import hard_negatives
from collospark.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, id string, score string"


def by_all_pairs(rows):
    known = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v, *_ in rows
             if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, lab, v in known:
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == lab) for i, other, w in known if i != a)
        for p, i, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, j) for n, j, own in scored if not own and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(a, i, r, j, -p, -n) for r, (n, j) in enumerate(fits, 1)}
    return out


def made_up(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.float32(centres[i % 4] + rng.normal(size=6) * (i % 3))], "x", "y") for i in range(n)]
    rows[7:9] = [(7, 1, rows[5][2], "x", "y"), (8, 1, rows[5][2], "x", "y")]
    return rows + [(n, None, [1.0], "x", "y"), (n + 1, 1, None, "x", "y"), (n + 2, 1, [1.0, None], "x", "y"), (n + 3, 1, [float("nan")], "x", "y"),
                   (n + 4, 1, [float("inf")], "x", "y"), (n + 5, 2, [], "x", "y"), (n + 6, 2, [3.0, 3.0], "x", "y")]


def test_same_as_all_pairs(spark, monkeypatch):
    for name, small in (("BLOCK_ROWS", 8), ("TASK_ROWS", 60), ("ANCHORS_AT_ONCE", 40)):
        monkeypatch.setattr(hard_negatives, name, small)
    rows = made_up(400, 3)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_all_pairs(rows)


def test_nothing_to_mine(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").collect() == []
    assert mine_hard_negatives(spark.createDataFrame(made_up(20, 1)[:1], SCHEMA), "vec_id % 5 = 0").collect() == []
    assert mine_hard_negatives(spark.createDataFrame(made_up(20, 1), SCHEMA), "vec_id > 1000").collect() == []


def test_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = cells[np.argsort(np.array(hilbert_keys(cells, 3), dtype="S2"), kind="stable")]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
