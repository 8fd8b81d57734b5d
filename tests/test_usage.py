"""Significance, decade marks, shifts, misprints and request differences against SQL or brute force."""

import os

import pytest

from collospark.plans import usage
from collospark.plans.corpus import COUNT_PAIRS_SQL, SCORED_PAIRS_SQL
from tests.support import duck_frame


def test_swapping_words_swaps_columns_only(spark):
    rows = [(1990, "red", "fox", 40, 50, 45, 1000), (1990, "the", "fox", 5, 300, 45, 1000), (1990, "all", "one", 9, 9, 9, 9)]
    schema = "decade int, {} string, {} string, c12 bigint, {} bigint, {} bigint, n bigint"
    plain, swapped = (usage.significant_pairs(spark.createDataFrame(rows, schema.format(*names))).collect()
                      for names in (("w1", "w2", "c1", "c2"), ("w2", "w1", "c2", "c1")))
    assert [(r.w1, r.w2, round(r.g2, 9)) for r in plain] == [(r.w2, r.w1, round(r.g2, 9)) for r in swapped] != []


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misprints_by_trying_every_edit(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    counts = {(r.decade, r.w1, r.w2): r.c12 for r in duck_frame(tables, COUNT_PAIRS_SQL).itertuples() if r.c12 > 0}
    words = {w for _, *pair in counts for w in pair if len(w) >= 4 and not any(c.isdecimal() for c in w)}
    letters = {c for w in words for c in w}
    near = {w: [o for o in edits(w, letters) & words if o.lower() != w.lower()] for w in words if len(w) < 60}
    want = {}
    for (decade, w1, w2), c12 in counts.items():
        others = [(w1, o) for o in near.get(w2, ())] + [(o, w2) for o in near.get(w1, ())]
        found = sorted((-counts[(decade, *o)], *o) for o in others if counts.get((decade, *o), 0) >= 10 * c12)
        if found:
            want[(decade, w1, w2)] = (c12, found[0][1], found[0][2], -found[0][0])
    got = {(r.decade, r.w1, r.w2): (r.c12, r.intended_w1, r.intended_w2, r.intended_c12) for r in usage.misprinted_pairs(spark, tables).collect() if max(len(r.w1), len(r.w2)) < 60}
    assert got == want
