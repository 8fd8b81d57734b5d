"""Estimates checked against exact values under their stated error bounds."""

import math
import os

import duckdb
import pytest

from collospark.operators.counts import filtered_records
from collospark.plans import corpus
from tests.support import duck_frame

FOLDERS = ["sf0.01", "odd"]


def test_heavy_pairs_with_crowded_buckets(spark, tables_root):
    """Light pairs that share a bucket with others are told apart by their exact counts."""
    from collospark.operators.approx import heavy_pairs
    tables = os.path.join(tables_root, "sf0.01")
    rows = filtered_records(*corpus.corpus(spark, tables)).repartition(16)
    got = {(r.decade, r.w1, r.w2): r.c12_estimate for r in heavy_pairs(rows, share=0.01, buckets=50).collect()}
    pairs = duck_frame(tables, corpus.SCORED_PAIRS_SQL + "SELECT p.decade, w1, w2, c12, tokens FROM pairs p "
                                                         "JOIN sz USING (decade)")
    assert got == {(r.decade, r.w1, r.w2): r.c12 for r in pairs.itertuples() if r.c12 >= 0.01 * r.tokens}
