"""Graph outputs against brute-force versions on small graphs."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import types as T

from collospark.operators.graph import connected_components, pagerank
from collospark.plans import graphs
from collospark.plans.corpus import corpus, new_job

EDGES = T.StructType([T.StructField("decade", T.IntegerType()), T.StructField("a", T.StringType()),
                      T.StructField("b", T.StringType())])


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for d, a, b in edges:
        ra, rb = find((d, a)), find((d, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        smallest = min(w for _, w in members)
        for d, w in members:
            out[(d, w)] = (smallest, len(members))
    return out


def test_components_on_chains_and_stars(spark):
    # A long chain, a star, a cycle, a self-pair and a second decade reusing words.
    edges = [(1970, f"w{i:03d}", f"w{i + 1:03d}") for i in range(60)]
    edges += [(1970, "hub", f"s{i}") for i in range(20)] + [(1970, "c", "a"), (1970, "a", "b"), (1970, "b", "c")]
    edges += [(1970, "self", "self"), (1980, "w001", "hub"), (1980, "z", "y")]
    got = {(r.decade, r.vertex): (r.component, r.size)
           for r in connected_components(spark.createDataFrame(edges, EDGES)).collect()}
    assert got == brute_components(edges)


def kept_edges(spark, tables):
    job = new_job(spark, "graph-check")
    return [(r.decade, r.w1, r.w2) for r in job.kept(*corpus(spark, tables)).collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    got = {(r.decade, r.word): (r.component, r.size) for r in graphs.collocation_components(spark, tables).collect()}
    assert got == brute_components(kept_edges(spark, tables))


def brute_pagerank(edges, damping=0.85):
    by_decade = defaultdict(list)
    for d, a, b in edges:
        by_decade[d].append((a, b))
    out = {}
    for d, es in by_decade.items():
        nodes = sorted({x for e in es for x in e})
        idx = {w: i for i, w in enumerate(nodes)}
        n = len(nodes)
        m = np.zeros((n, n))
        outdeg = np.zeros(n)
        for a, b in set(es):
            m[idx[b], idx[a]] += 1
            outdeg[idx[a]] += 1
        r = np.full(n, 1.0 / n)
        for _ in range(2000):
            dangling = r[outdeg == 0].sum()
            nxt = (1 - damping) / n + damping * (m @ np.where(outdeg > 0, r / np.maximum(outdeg, 1), 0)
                                                 + dangling / n)
            if np.abs(nxt - r).max() < 1e-15:
                r = nxt
                break
            r = nxt
        out.update({(d, w): r[idx[w]] for w in nodes})
    return out


def test_pagerank_small_graph(spark):
    edges = [(1970, "a", "b"), (1970, "b", "c"), (1970, "c", "a"), (1970, "a", "d"), (1970, "e", "e"),
             (1980, "x", "y")]
    df = spark.createDataFrame(edges, EDGES).selectExpr("decade", "a as src", "b as dst")
    got = {(r.decade, r.vertex): r.rank for r in pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-10)
    for d in (1970, 1980):
        assert sum(v for (dd, _), v in got.items() if dd == d) == pytest.approx(1.0, abs=1e-9)


def test_word_rank_matches_power_iteration(spark, small_tables):
    got = {(r.decade, r.word): r.rank for r in graphs.word_association_rank(spark, small_tables).collect()}
    want = brute_pagerank(kept_edges(spark, small_tables))
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
