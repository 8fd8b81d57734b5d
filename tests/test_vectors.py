"""PPMI matrices and their randomised truncated SVD against numpy on small matrices."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import types as T

from collospark.operators.factorize import ppmi_matrix, truncated_svd, word_vectors
from collospark.plans import vectors
from collospark.plans.corpus import corpus, new_job

PAIRS = T.StructType([T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
                      T.StructField("w2", T.StringType()), T.StructField("c12", T.LongType())])
MATRIX = T.StructType([T.StructField("decade", T.IntegerType()), T.StructField("w1", T.StringType()),
                       T.StructField("w2", T.StringType()), T.StructField("value", T.DoubleType())])


def brute_ppmi(pairs):
    c1, c2, n = defaultdict(int), defaultdict(int), defaultdict(int)
    for d, a, b, c in pairs:
        if c > 0:
            c1[(d, a)] += c
            c2[(d, b)] += c
            n[d] += c
    out = {}
    for d, a, b, c in pairs:
        if c > 0:
            v = math.log(c * n[d] / (c1[(d, a)] * c2[(d, b)]))
            if v > 0:
                out[(d, a, b)] = v
    return out


def test_ppmi_matches_definition(spark):
    pairs = [(1970, "a", "b", 10), (1970, "a", "c", 1), (1970, "d", "b", 2), (1970, "d", "c", 30),
             (1970, "e", "e", 0), (1980, "a", "b", 5), (1980, "x", "y", 5)]
    got = {(r.decade, r.w1, r.w2): r.value for r in ppmi_matrix(spark.createDataFrame(pairs, PAIRS)).collect()}
    want = brute_ppmi(pairs)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def dense(entries, decade):
    rows = sorted({a for d, a, _ in entries if d == decade})
    cols = sorted({b for d, _, b in entries if d == decade})
    m = np.zeros((len(rows), len(cols)))
    for (d, a, b), v in entries.items():
        if d == decade:
            m[rows.index(a), cols.index(b)] = v
    return rows, m


def test_svd_is_exact_on_low_rank_matrices(spark):
    rng = np.random.default_rng(7)
    entries = {}
    # Decade 1970: a 40 x 30 matrix of rank 3; decade 1980: 5 x 4, fewer rows than the sketch width.
    for decade, (r, c, k) in {1970: (40, 30, 3), 1980: (5, 4, 4)}.items():
        m = rng.random((r, k)) @ rng.random((k, c))
        for i in range(r):
            for j in range(c):
                entries[(decade, f"r{i:02d}", f"c{j:02d}")] = float(m[i, j])
    df = spark.createDataFrame([(d, a, b, v) for (d, a, b), v in entries.items()], MATRIX)
    left, singular = truncated_svd(df, rank=4, oversampling=4, power_iterations=1)
    s = {(r.decade, r.component): r.singular_value for r in singular.collect()}
    u = {(r.decade, r.word): np.array(r.u) for r in left.collect()}
    for decade in (1970, 1980):
        rows, m = dense(entries, decade)
        uu, ss, _ = np.linalg.svd(m)
        for i in range(4):
            assert s[(decade, i + 1)] == pytest.approx(ss[i] if i < len(ss) else 0.0, abs=1e-7 * ss[0])
        got_u = np.array([u[(decade, w)] for w in rows])
        keep = ss[:4] > 1e-6 * ss[0]
        # Same left singular subspace: U S U^T agrees whatever the signs.
        want = uu[:, :4][:, keep] @ np.diag(ss[:4][keep]) @ uu[:, :4][:, keep].T
        got = got_u[:, keep] @ np.diag(ss[:4][keep]) @ got_u[:, keep].T
        assert np.abs(got - want).max() < 1e-7 * ss[0]


def test_word_vectors_reproduce_the_rank_k_gram(spark):
    rng = np.random.default_rng(3)
    m = rng.random((12, 2)) @ rng.random((2, 9))
    rows = [(1990, f"r{i:02d}", f"c{j:02d}", float(m[i, j])) for i in range(12) for j in range(9)]
    got = {r.word: np.array(r.vector) for r in word_vectors(spark.createDataFrame(rows, MATRIX), 2).collect()}
    w = np.array([got[f"r{i:02d}"] for i in range(12)])
    uu, ss, _ = np.linalg.svd(m)
    want = uu[:, :2] @ np.diag(ss[:2]) @ uu[:, :2].T
    assert np.abs(w @ w.T - want).max() < 1e-8 * ss[0]


def test_query_covers_every_first_word_with_positive_ppmi(spark, small_tables):
    got = vectors.ppmi_word_vectors(spark, small_tables, dimensions=8)
    pairs = [tuple(r) for r in new_job(spark, "ppmi-check").pairs(*corpus(spark, small_tables)).collect()]
    want = {(d, a) for d, a, _ in brute_ppmi(pairs)}
    rows = got.collect()
    assert {(r.decade, r.word) for r in rows} == want
    assert all(len(r.vector) == 8 and all(math.isfinite(x) for x in r.vector) for r in rows)
