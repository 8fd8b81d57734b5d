"""Graphs of each decade's collocations: word clusters and word centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.graph import connected_components, pagerank
from collospark.plans.corpus import corpus, new_job


def _kept(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    job = new_job(spark, label)
    return job.kept(*corpus(spark, tables_dir)).select("decade", "w1", "w2")


def collocation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and word: the connected cluster of words linked by kept pairs, named by its smallest word."""
    kept = _kept(spark, tables_dir, "components")
    edges = kept.select("decade", F.col("w1").alias("a"), F.col("w2").alias("b"))
    comps = connected_components(edges, "decade")
    return comps.select("decade", F.col("vertex").alias("word"), "component", "size")


def word_association_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and word: its PageRank in the directed graph w1 -> w2 of kept pairs."""
    kept = _kept(spark, tables_dir, "word-rank")
    edges = kept.select("decade", F.col("w1").alias("src"), F.col("w2").alias("dst"))
    return pagerank(edges, "decade").select("decade", F.col("vertex").alias("word"), "rank")
