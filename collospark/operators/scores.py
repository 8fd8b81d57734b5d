"""Association scores: PMI, normalised PMI, decade totals and score checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.expressions import NPMI_UNIT_SCALE, literal_npmi, npmi, npmi_units, pmi

VIOLATION_REASONS = ("zero_count", "zero_marginal", "infinite_npmi")


def with_joint_probability(df: DataFrame) -> DataFrame:
    """p12 = c12 / n. n counts distinct pairs, so p12 can exceed 1."""
    return df.withColumn("p12", F.try_divide(F.col("c12"), F.col("n")))


def with_pmi(df: DataFrame) -> DataFrame:
    """pmi = ln c12 + ln n - ln c1 - ln c2, null unless c12, c1 and c2 are positive."""
    return df.withColumn("pmi", pmi())


def with_npmi(df: DataFrame, literal: bool = False) -> DataFrame:
    """npmi = pmi / -ln(c12 / n), unclamped; null where undefined or c12 = n. ``literal`` keeps the last bits of a sum of logarithms."""
    return df.withColumn("npmi", literal_npmi() if literal else npmi())


def decade_npmi_totals(scores: DataFrame, stabilize: bool = True) -> DataFrame:
    """Per decade: npmi_units, the sum of every non-null score in truncated 1e-5 units, and npmi_total.

    Negative scores count; a decade whose scores are all null totals 0.
    """
    units = (scores.groupBy("decade")
             .agg(F.coalesce(F.sum(npmi_units("npmi", stabilize)), F.lit(0)).cast("bigint").alias("npmi_units")))
    return units.withColumn("npmi_total", F.col("npmi_units") / F.lit(float(NPMI_UNIT_SCALE)))


def score_violations(counted: DataFrame) -> DataFrame:
    """Pairs whose counts leave the score undefined, with the first reason that applies.

    ``counted`` carries decade, w1, w2, c12, c1, c2 and n. Reasons, in order:
    zero_count (c12 = 0), zero_marginal (c12 > 0 and the smaller of c1 and c2 is 0)
    and infinite_npmi (c12 = n while pmi is defined and not 0).
    """
    pmi_value = pmi()
    reason = (F.when(F.col("c12") == 0, F.lit("zero_count"))
              .when((F.col("c12") > 0) & (F.least("c1", "c2") == 0), F.lit("zero_marginal"))
              .when((F.col("c12") == F.col("n")) & pmi_value.isNotNull() & (pmi_value != 0), F.lit("infinite_npmi")))
    return (counted.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("decade", "w1", "w2", "c12", "c1", "c2", "n", "reason"))


def fail_on_violations(counted: DataFrame) -> DataFrame:
    """Pass ``counted`` through, but fail the job on the first pair with an undefined score.

    The assertion sits in a filter, so it runs even when its column is pruned.
    """
    pmi_value = pmi()
    bad = ((F.col("c12") == 0)
           | ((F.col("c12") > 0) & (F.least("c1", "c2") == 0))
           | ((F.col("c12") == F.col("n")) & pmi_value.isNotNull() & (pmi_value != 0)))
    check = F.assert_true(~bad, F.concat(F.lit("undefined score for pair in decade "),
                                          F.col("decade").cast("string")))
    return counted.where(check.isNull())
