"""Approximate aggregates: distinct counts, quantiles and heavy pairs with error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its mergeable quantile summaries (``percentile_approx``); both are
partial aggregates, so only small sketches cross the network.

Heavy pairs are found in two passes. The first sums the counts of every decade
in a fixed number of hash buckets; a heavy pair makes its bucket heavy, and a
decade has few heavy buckets. The second sums only the pairs in those, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.operators.joins import join_small

# Relative standard error of the distinct-count sketches: 0.5%, so 2% is four standard errors.
DISTINCT_RSD = 0.005
# Quantile summaries keep the rank error within 1 / accuracy of the row count.
QUANTILE_ACCURACY = 100000
# Hash buckets per decade in the search for heavy pairs.
HEAVY_BUCKETS = 65536


def approx_distinct(*cols) -> Column:
    """An HyperLogLog++ estimate of the number of distinct values (or value tuples)."""
    target = F.struct(*cols) if len(cols) > 1 else F.col(cols[0]) if isinstance(cols[0], str) else cols[0]
    return F.approx_count_distinct(target, DISTINCT_RSD).cast("double")


def approx_quantiles(df: DataFrame, group_cols: list[str], value: str, quantiles: list[float]) -> DataFrame:
    """Per group and quantile q: an estimate whose rank is within (q ± 1/accuracy) of the group's values."""
    qs = [float(q) for q in quantiles]
    est = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return est.select(*group_cols, F.inline(pairs)).select(*group_cols, F.col("q").cast("double"),
                                                            F.col("value").cast("double"))


def heavy_pairs(records: DataFrame, share: float = 0.001, buckets: int = HEAVY_BUCKETS) -> DataFrame:
    """Pairs carrying at least ``share`` of their decade's tokens, with their exact counts.

    ``records`` holds decade, w1, w2 and match_count, which is never negative.
    """
    rows = records.select("decade", "w1", "w2", "match_count", F.pmod(F.xxhash64("w1", "w2"), F.lit(buckets)).alias("bucket"))
    sums = rows.groupBy("decade", "bucket").agg(F.sum("match_count").alias("n"))
    least = F.lit(share) * F.sum("n").over(Window.partitionBy("decade"))
    heavy = sums.withColumn("least", least).where(F.col("n") >= F.col("least")).select("decade", "bucket", "least")
    counts = join_small(rows, heavy, ["decade", "bucket"]).groupBy("decade", "w1", "w2", "least").agg(F.sum("match_count").alias("n"))
    return counts.where(F.col("n") >= F.col("least")).select("decade", "w1", "w2", F.col("n").cast("double").alias("c12_estimate"))
