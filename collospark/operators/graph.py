"""Graph algorithms over the collocations of each decade, as iterated DataFrame joins.

Vertices are keyed by (decade, word); decades never share edges, so every
decade's graph is solved at once in the same joins.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. (2014, "Connected Components in MapReduce and Beyond"): each
round hooks vertices onto the smallest vertex of their neighbourhood, the edge
count never grows, and the graph becomes a forest of stars, each centred on the
smallest vertex of its component, in O(log^2 n) rounds whatever the diameter.

PageRank is power iteration with uniform teleport and dangling mass spread
over the decade's vertices. That mass only scales a decade's ranks, so it is
left out until the end, and several steps run as one job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.session import materialize, scratch_path

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-11
PAGERANK_WRITE_EVERY = 10


def _directed(edges: DataFrame, g: str) -> DataFrame:
    """Both directions of every undirected edge (a, b), self-loops left out."""
    forward = edges.select(g, F.col("a").alias("u"), F.col("b").alias("v"))
    backward = edges.select(g, F.col("b").alias("u"), F.col("a").alias("v"))
    return forward.unionByName(backward).where(F.col("u") != F.col("v"))


def _large_star(edges: DataFrame, g: str) -> DataFrame:
    d = _directed(edges, g)
    low = d.groupBy(g, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return d.where(F.col("v") > F.col("u")).join(low, [g, "u"]).select(
        g, F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, g: str) -> DataFrame:
    d = _directed(edges, g).where(F.col("v") < F.col("u"))
    low = d.groupBy(g, "u").agg(F.min("v").alias("m"))
    neighbours = d.join(low, [g, "u"]).where(F.col("v") != F.col("m")).select(
        g, F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(g, F.col("u").alias("a"), F.col("m").alias("b"))
    return neighbours.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame, g: str) -> bool:
    """Every edge joins a leaf (one edge, the larger end) to a centre that is never a leaf."""
    norm = edges.select(g, F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    leaves_twice = norm.groupBy(g, "hi").count().where(F.col("count") > 1).limit(1).count()
    if leaves_twice:
        return False
    centre_is_leaf = norm.select(g, F.col("lo").alias("hi")).join(norm.select(g, "hi"), [g, "hi"], "left_semi")
    return centre_is_leaf.limit(1).count() == 0


def connected_components(edges: DataFrame, group: str = "decade") -> DataFrame:
    """Per group and vertex: ``component``, the smallest vertex of its component, and its ``size``.

    ``edges`` holds (group, a, b) undirected edges; a self-loop (a, a) makes
    ``a`` a vertex of its own.
    """
    spark = edges.sparkSession
    vertices = (edges.select(group, F.col("a").alias("vertex"))
                .unionByName(edges.select(group, F.col("b").alias("vertex"))).distinct())
    work = scratch_path(spark, "components")
    current = materialize(edges.select(group, "a", "b").where(F.col("a") != F.col("b")).distinct(),
                          f"{work}/round-0")
    round_no = 0
    while not _is_star_forest(current, group):
        round_no += 1
        current = materialize(_small_star(_large_star(current, group), group), f"{work}/round-{round_no}")
    leaf_of = current.select(group, F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("centre"))
    labelled = vertices.join(leaf_of, [group, "vertex"], "left").select(
        group, "vertex", F.coalesce("centre", "vertex").alias("component"))
    sizes = labelled.groupBy(group, "component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labelled.join(sizes, [group, "component"]).select(group, "vertex", "component", "size")


def pagerank(edges: DataFrame, group: str = "decade", damping: float = DAMPING,
             tolerance: float = PAGERANK_TOLERANCE,
             write_every: int = PAGERANK_WRITE_EVERY) -> DataFrame:
    """Per group and vertex: the PageRank fixed point of the directed graph ``(group, src, dst)``.

    r(v) = (1 - d)/N + d * (sum over u -> v of r(u)/out(u) + sum over dangling u of r(u)/N),
    so ranks sum to 1 per group. Iterates until no rank moves by more than ``tolerance``.

    The first and the last term are the same for every vertex of a group, so r is a multiple of
    the fixed point of x(v) = 1/N + d * sum over u -> v of x(u)/out(u), and each step needs nothing
    but its neighbours: one join with the routes (every edge, plus a self route per vertex that
    brings 1/N) and one sum per target. Routes are cached as the join needs them, so only
    the sums are shuffled. ``write_every`` steps form one job, whose result is written to the checkpoint
    folder; one row per group then comes back to the driver to tell how far the last step moved.
    """
    spark = edges.sparkSession
    work = scratch_path(spark, "pagerank")
    links = edges.select(group, "src", "dst").distinct()
    vertices = (links.select(group, F.col("src").alias("vertex"))
                .unionByName(links.select(group, F.col("dst").alias("vertex"))).distinct())
    sizes = vertices.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("n"))
    out_degree = links.groupBy(group, "src").agg(F.count(F.lit(1)).alias("out"))
    along = links.join(out_degree, [group, "src"]).select(
        group, F.col("src").alias("vertex"), F.col("dst").alias("target"), (F.lit(damping) / F.col("out")).alias("share"), F.lit(0.0).alias("base"))
    own = vertices.join(sizes, group).select(
        group, "vertex", F.col("vertex").alias("target"), F.lit(0.0).alias("share"), (1.0 / F.col("n")).alias("base"))
    written = materialize(along.unionByName(own), f"{work}/routes")
    state = written.where("base > 0").select(group, "vertex", F.col("base").alias("x"), F.lit(0.0).alias("old"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    routes = written.repartition(partitions, group, "vertex").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps, moved = 0, 1.0
        while moved > tolerance:
            for _ in range(write_every):
                flows = routes.join(state.select(group, "vertex", "x").hint("shuffle_hash"), [group, "vertex"])
                state = flows.groupBy(group, F.col("target").alias("vertex")).agg(
                    F.sum(F.col("x") * F.col("share") + F.col("base")).alias("x"), F.sum(F.when(F.col("base") > 0, F.col("x"))).alias("old"))
            steps += write_every
            state = materialize(state, f"{work}/rank-{steps}")
            step = F.abs(F.col("x") - F.col("old"))
            stats = state.groupBy(group).agg(F.sum("x").alias("total"), F.max("x").alias("most"), F.sum(step).alias("all_moved"), F.max(step).alias("moved")).collect()
            # A rank moves with its own x and with its group's total.
            moved = max(((r["moved"] + r["most"] * r["all_moved"] / r["total"]) / r["total"] for r in stats), default=0.0)
    finally:
        routes.unpersist()
    totals = state.groupBy(group).agg(F.sum("x").alias("total"))
    return state.join(F.broadcast(totals), group).select(group, "vertex", (F.col("x") / F.col("total")).alias("rank"))
