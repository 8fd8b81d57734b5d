"""Outputs that read the scored pairs: rankings, decade-to-decade change, summaries.

Each function runs the staged job up to its scores (written once under the
checkpoint folder) and then adds a few DataFrame operations: per-group top-k
cuts that Spark prunes before the shuffle, equi-joins between a decade and the
one before it (the earlier decade is shifted by ten years, so the join key is
the pair itself), and aggregates by decade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.expressions import rank_score
from collospark.operators.counts import filtered_records
from collospark.operators.joins import join_small
from collospark.operators.ranking import top_k_within_groups
from collospark.operators.selection import kept_test
from collospark.plans.corpus import MIN_NPMI, REL_MIN_NPMI, corpus, new_job

TOP_PER_DECADE = 20
PARTNERS_PER_WORD = 3


def flagged_scores(spark: SparkSession, tables_dir: str, label: str, min_npmi=MIN_NPMI,
                   rel_min_npmi=REL_MIN_NPMI) -> tuple[DataFrame, object]:
    """Every scored pair with npmi_total and ``kept``; also returns the job for its other stages."""
    job = new_job(spark, label, min_npmi, rel_min_npmi)
    records, stop = corpus(spark, tables_dir)
    scored = job.scores_with_totals(records, stop)
    return scored.withColumn("kept", kept_test(job.min_npmi, job.rel_min_npmi)), job


def top_collocations_per_decade(spark: SparkSession, tables_dir: str, k: int = TOP_PER_DECADE) -> DataFrame:
    """The ``k`` highest-scoring pairs of each decade, whatever the thresholds."""
    job = new_job(spark, "top")
    scored = job.scores(*corpus(spark, tables_dir)).where(F.col("npmi").isNotNull())
    top = top_k_within_groups(scored, ["decade"], [rank_score().desc(), F.col("w1"), F.col("w2")], k, "rank")
    return top.select("decade", F.col("rank").cast("int"), "w1", "w2", "c12", "npmi")


def strongest_partners_per_word(spark: SparkSession, tables_dir: str, k: int = PARTNERS_PER_WORD) -> DataFrame:
    """For every first word and decade, its ``k`` most strongly associated second words."""
    job = new_job(spark, "partners")
    scored = job.scores(*corpus(spark, tables_dir)).where(F.col("npmi").isNotNull())
    top = top_k_within_groups(scored, ["decade", "w1"], [rank_score().desc(), F.col("w2")], k, "rank")
    return top.select("decade", "w1", F.col("rank").cast("int"), "w2", "c12", "npmi")


def collocation_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair kept in some decade: its count, score and kept flag in each decade it occurs."""
    flagged, _ = flagged_scores(spark, tables_dir, "trajectories")
    ever_kept = flagged.where("kept").select("w1", "w2").distinct()
    return (flagged.join(ever_kept, ["w1", "w2"], "left_semi")
            .select("w1", "w2", "decade", "c12", "npmi", "kept"))


def _decades(job) -> DataFrame:
    return job.decade_sizes().select("decade")


def emerging_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs kept in a decade but not in the decade before (when that decade has pairs)."""
    flagged, job = flagged_scores(spark, tables_dir, "emerging")
    now = flagged.where("kept").select("decade", "w1", "w2", "npmi")
    before = flagged.select((F.col("decade") + 10).alias("decade"), "w1", "w2",
                            F.col("npmi").alias("prev_npmi"), F.col("kept").alias("prev_kept"))
    has_previous = _decades(job).select((F.col("decade") + 10).alias("decade"))
    now = join_small(now, has_previous, "decade", "left_semi")
    joined = now.join(before, ["decade", "w1", "w2"], "left")
    return (joined.where(~F.coalesce(F.col("prev_kept"), F.lit(False)))
            .select("decade", "w1", "w2", "npmi", "prev_npmi"))


def fading_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs kept in the decade before but not in this one (when this decade has pairs)."""
    flagged, job = flagged_scores(spark, tables_dir, "fading")
    before = flagged.where("kept").select((F.col("decade") + 10).alias("decade"), "w1", "w2",
                                          F.col("npmi").alias("prev_npmi"))
    before = join_small(before, _decades(job), "decade", "left_semi")
    now = flagged.select("decade", "w1", "w2", "npmi", "kept")
    joined = before.join(now, ["decade", "w1", "w2"], "left")
    return (joined.where(~F.coalesce(F.col("kept"), F.lit(False)))
            .select("decade", "w1", "w2", "prev_npmi", "npmi"))


def collocation_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair kept somewhere: decades kept, first and last such decade, best score."""
    flagged, _ = flagged_scores(spark, tables_dir, "persistence")
    return flagged.where("kept").groupBy("w1", "w2").agg(
        F.count(F.lit(1)).cast("bigint").alias("decades_kept"), F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"), F.max("npmi").alias("best_npmi"))


def collocation_yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collocation's decade count broken down into its yearly sums."""
    flagged, _ = flagged_scores(spark, tables_dir, "yearly")
    kept = flagged.where("kept").select("decade", "w1", "w2")
    records, stop = corpus(spark, tables_dir)
    yearly = (filtered_records(records, stop).groupBy("decade", "w1", "w2", "year")
              .agg(F.sum("match_count").cast("bigint").alias("match_count")))
    return yearly.join(kept, ["decade", "w1", "w2"], "left_semi").select("decade", "w1", "w2", "year",
                                                                         "match_count")


def collocation_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-word chains a-b-c of kept pairs (a, b) and (b, c) within a decade."""
    flagged, _ = flagged_scores(spark, tables_dir, "chains")
    kept = flagged.where("kept")
    left = kept.select("decade", F.col("w1"), F.col("w2"), F.col("npmi").alias("npmi_12"))
    right = kept.select("decade", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("npmi").alias("npmi_23"))
    return left.join(right, ["decade", "w2"]).select("decade", "w1", "w2", "w3", "npmi_12", "npmi_23")


def collocation_overlap_between_decades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade with a previous decade: collocations now, before, shared and their Jaccard index."""
    flagged, job = flagged_scores(spark, tables_dir, "overlap")
    kept = flagged.where("kept").select("decade", "w1", "w2")
    per_decade = flagged.groupBy("decade").agg(F.sum(F.col("kept").cast("int")).cast("bigint").alias("kept_now"))
    previous = per_decade.select((F.col("decade") + 10).alias("decade"), F.col("kept_now").alias("kept_prev"))
    shared = (kept.join(kept.select((F.col("decade") + 10).alias("decade"), "w1", "w2"), ["decade", "w1", "w2"])
              .groupBy("decade").agg(F.count(F.lit(1)).cast("bigint").alias("shared")))
    both = per_decade.join(previous, "decade").join(shared, "decade", "left")
    both = both.withColumn("shared", F.coalesce("shared", F.lit(0)).cast("bigint"))
    union = F.col("kept_now") + F.col("kept_prev") - F.col("shared")
    return both.select("decade", "kept_now", "kept_prev", "shared",
                       F.when(union != 0, F.col("shared") / union).alias("jaccard"))


def threshold_sweep(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Per decade and threshold t = k/10: how many pairs score at least t."""
    job = new_job(spark, "sweep")
    scored = job.scores(*corpus(spark, tables_dir))
    thresholds = [k / steps for k in range(steps + 1)]
    counts = scored.groupBy("decade").agg(*[
        F.sum(F.when(F.col("npmi") >= t, 1).otherwise(0)).cast("bigint").alias(f"_t{i}")
        for i, t in enumerate(thresholds)])
    pairs = F.array(*[F.struct(F.lit(t).alias("min_npmi"), F.col(f"_t{i}").alias("pairs"))
                      for i, t in enumerate(thresholds)])
    return counts.select("decade", F.inline(pairs))


def npmi_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade, pair counts and tokens in score buckets 0.1 wide (null scores in one bucket)."""
    job = new_job(spark, "histogram")
    scored = job.scores(*corpus(spark, tables_dir))
    bucket = F.floor(F.col("npmi") * 10) / F.lit(10.0)
    return scored.groupBy("decade", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"), F.sum("c12").cast("bigint").alias("tokens"))


def decade_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per decade: pairs, tokens, distinct first and second words, score total and kept counts."""
    flagged, job = flagged_scores(spark, tables_dir, "overview")
    absolute = F.coalesce(F.col("npmi") >= job.min_npmi, F.lit(False))
    kept = F.col("kept")
    summary = flagged.groupBy("decade").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("c12").cast("bigint").alias("tokens"),
        F.count_distinct("w1").cast("bigint").alias("first_words"),
        F.count_distinct("w2").cast("bigint").alias("second_words"),
        F.sum(kept.cast("int")).cast("bigint").alias("kept"),
        F.sum((kept & absolute & ~F.coalesce((F.col("npmi_total") != 0) & (
            F.try_divide(F.col("npmi"), F.col("npmi_total")) >= job.rel_min_npmi), F.lit(False))).cast("int"))
        .cast("bigint").alias("kept_absolute_only"),
        F.sum((kept & ~absolute).cast("int")).cast("bigint").alias("kept_relative_only"))
    totals = job.decade_totals().select("decade", "npmi_units")
    return join_small(summary, totals, "decade").select(
        "decade", "n", "tokens", "first_words", "second_words", "npmi_units", "kept", "kept_absolute_only",
        "kept_relative_only")


# Reference SQL (DuckDB) for the outputs above, on top of the scored-pairs CTEs.

def _with_scores(select: str) -> str:
    from collospark.plans.corpus import SCORED_PAIRS_SQL
    return SCORED_PAIRS_SQL + """,
fl AS (SELECT *, (COALESCE(npmi >= 0.5, false)
                  OR COALESCE(npmi_total <> 0 AND npmi / npmi_total >= 0.2, false)) AS kept FROM st)
""" + select


TOP_COLLOCATIONS_PER_DECADE_SQL = _with_scores("""
SELECT decade, rank, w1, w2, c12, npmi FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS INTEGER) AS rank
  FROM sc WHERE npmi IS NOT NULL) WHERE rank <= 20""")
STRONGEST_PARTNERS_PER_WORD_SQL = _with_scores("""
SELECT decade, w1, rank, w2, c12, npmi FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade, w1 ORDER BY round(npmi, 9) DESC, w2) AS INTEGER) AS rank
  FROM sc WHERE npmi IS NOT NULL) WHERE rank <= 3""")
COLLOCATION_TRAJECTORIES_SQL = _with_scores("""
SELECT w1, w2, decade, c12, npmi, kept FROM fl
WHERE EXISTS (SELECT 1 FROM fl k WHERE k.kept AND k.w1 = fl.w1 AND k.w2 = fl.w2)""")
EMERGING_COLLOCATIONS_SQL = _with_scores("""
SELECT c.decade, c.w1, c.w2, c.npmi, p.npmi AS prev_npmi
FROM fl c LEFT JOIN fl p ON p.decade = c.decade - 10 AND p.w1 = c.w1 AND p.w2 = c.w2
WHERE c.kept AND NOT COALESCE(p.kept, false) AND c.decade - 10 IN (SELECT decade FROM sz)""")
FADING_COLLOCATIONS_SQL = _with_scores("""
SELECT p.decade + 10 AS decade, p.w1, p.w2, p.npmi AS prev_npmi, c.npmi
FROM fl p LEFT JOIN fl c ON c.decade = p.decade + 10 AND c.w1 = p.w1 AND c.w2 = p.w2
WHERE p.kept AND NOT COALESCE(c.kept, false) AND p.decade + 10 IN (SELECT decade FROM sz)""")
COLLOCATION_PERSISTENCE_SQL = _with_scores("""
SELECT w1, w2, COUNT(*) AS decades_kept, MIN(decade) AS first_decade, MAX(decade) AS last_decade,
  MAX(npmi) AS best_npmi
FROM fl WHERE kept GROUP BY w1, w2""")
COLLOCATION_YEARLY_COUNTS_SQL = _with_scores("""
SELECT r.decade, r.w1, r.w2, r.year, SUM(r.match_count) AS match_count
FROM (SELECT CAST(trunc(year / 10) * 10 AS INTEGER) AS decade, w1, w2, year, match_count FROM rec) r
WHERE EXISTS (SELECT 1 FROM fl k WHERE k.kept AND k.decade = r.decade AND k.w1 = r.w1 AND k.w2 = r.w2)
GROUP BY r.decade, r.w1, r.w2, r.year""")
COLLOCATION_CHAINS_SQL = _with_scores("""
SELECT a.decade, a.w1, a.w2, b.w2 AS w3, a.npmi AS npmi_12, b.npmi AS npmi_23
FROM fl a JOIN fl b ON a.decade = b.decade AND a.w2 = b.w1 WHERE a.kept AND b.kept""")
COLLOCATION_OVERLAP_BETWEEN_DECADES_SQL = _with_scores("""
SELECT k.decade, k.kept_now, p.kept_now AS kept_prev, COALESCE(shared, 0) AS shared,
  CASE WHEN k.kept_now + p.kept_now - COALESCE(shared, 0) <> 0
       THEN COALESCE(shared, 0) / (k.kept_now + p.kept_now - COALESCE(shared, 0)) END AS jaccard
FROM (SELECT decade, COUNT(*) FILTER (WHERE kept) AS kept_now FROM fl GROUP BY decade) k
JOIN (SELECT decade, COUNT(*) FILTER (WHERE kept) AS kept_now FROM fl GROUP BY decade) p ON p.decade = k.decade - 10
LEFT JOIN (SELECT a.decade, COUNT(*) AS shared FROM fl a
           JOIN fl b ON b.decade = a.decade - 10 AND a.w1 = b.w1 AND a.w2 = b.w2
           WHERE a.kept AND b.kept GROUP BY a.decade) sh ON sh.decade = k.decade""")
THRESHOLD_SWEEP_SQL = _with_scores("""
SELECT decade, t AS min_npmi, COUNT(*) FILTER (WHERE npmi >= t) AS pairs
FROM sc CROSS JOIN (SELECT CAST(k AS DOUBLE) / 10 AS t FROM range(0, 11) r(k)) GROUP BY decade, t""")
NPMI_HISTOGRAM_SQL = _with_scores("""
SELECT decade, floor(npmi * 10) / 10.0 AS bucket, COUNT(*) AS pairs, SUM(c12) AS tokens
FROM sc GROUP BY decade, floor(npmi * 10) / 10.0""")
DECADE_OVERVIEW_SQL = _with_scores("""
SELECT decade, COUNT(*) AS n, SUM(c12) AS tokens, COUNT(DISTINCT w1) AS first_words,
  COUNT(DISTINCT w2) AS second_words, ANY_VALUE(npmi_units) AS npmi_units, COUNT(*) FILTER (WHERE kept) AS kept,
  COUNT(*) FILTER (WHERE kept AND npmi >= 0.5
                   AND NOT COALESCE(npmi_total <> 0 AND npmi / npmi_total >= 0.2, false)) AS kept_absolute_only,
  COUNT(*) FILTER (WHERE kept AND NOT COALESCE(npmi >= 0.5, false)) AS kept_relative_only
FROM fl GROUP BY decade""")
CASE_VARIANT_PAIRS_SQL = _with_scores("""
SELECT decade, lower(w1) AS w1_lower, lower(w2) AS w2_lower, COUNT(*) AS variants, SUM(c12) AS c12_total
FROM pairs GROUP BY ALL HAVING COUNT(*) >= 2""")
UNICODE_VARIANT_WORDS_SQL = """
WITH words AS (SELECT w1 AS word FROM bigram_counts UNION SELECT w2 FROM bigram_counts),
g AS (SELECT nfc_normalize(word) AS nfc_word, COUNT(*) AS forms FROM words GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT nfc_word, forms,
  (SELECT COUNT(*) FROM bigram_counts b
   WHERE nfc_normalize(b.w1) = g.nfc_word OR nfc_normalize(b.w2) = g.nfc_word) AS row_count
FROM g"""
