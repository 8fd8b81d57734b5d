"""How word pairs and words are used: significance, what marks a decade, shifting company and misprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collospark.operators.counts import decade_pairs, decade_token_totals
from collospark.operators.joins import join_small
from collospark.operators.scores import with_pmi
from collospark.plans.corpus import SCORED_PAIRS_SQL, corpus, new_job
from collospark.session import materialize, scratch_path

#: Log-likelihood ratio beyond which an association is significant (p < 0.001, one degree of freedom).
SIGNIFICANT = 10.83
#: PMI up to this is rounding noise around independence.
LEAST_PMI = 1e-9
#: A pair may be a misprint of one that is this many times as frequent.
MISPRINT_RATIO = 10
MISPRINT_CHARS = 4


def surprise(observed: Column, expected: Column) -> Column:
    """One cell's part of a log-likelihood ratio; 0 where nothing was observed."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def significant_pairs(counted: DataFrame) -> DataFrame:
    """Pairs together more often than chance by the ratio test on their two-by-two table.

    ``counted`` has decade, w1, w2, c12, c1, c2 and n, the decade's tokens. Adds expected
    and g2. Pairs with a negative cell are left out.
    """
    both, first, second, all_ = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))
    cells = [(both, first * second), (first - both, first * (all_ - second)), (second - both, (all_ - first) * second),
             (all_ - first - second + both, (all_ - first) * (all_ - second))]
    sound = counted.where((F.col("c12") > 0) & (F.least(*[o for o, _ in cells]) >= 0))
    g2 = 2 * sum((surprise(observed, product / all_) for observed, product in cells), F.lit(0.0))
    tested = sound.withColumn("expected", first * second / all_).withColumn("g2", g2)
    return tested.where((F.col("c12") > F.col("expected")) & (F.col("g2") >= SIGNIFICANT))


def significant_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decade's pairs that occur together significantly more often than chance; rare pairs have no advantage."""
    counted = new_job(spark, "significant", n_mode="tokens").scores(*corpus(spark, tables_dir))
    return significant_pairs(counted).select("decade", "w1", "w2", "c12", "expected", "g2")


def characteristic_pairs(pairs: DataFrame, decade_tokens: DataFrame) -> DataFrame:
    """Pairs (decade, w1, w2, c12 > 0) used significantly more often in their decade than in all others together.

    ``decade_tokens`` has decade, tokens and all_tokens.
    """
    everywhere = F.sum("c12").over(Window.partitionBy("w1", "w2")).cast("double")
    here = F.col("c12").cast("double")
    tested = join_small(pairs.withColumn("everywhere", everywhere), decade_tokens, "decade")
    tested = tested.withColumn("expected", F.col("everywhere") * F.col("tokens") / F.col("all_tokens"))
    g2 = 2 * (surprise(here, F.col("expected")) + surprise(F.col("everywhere") - here, F.col("everywhere") - F.col("expected")))
    return tested.withColumn("g2", g2).where((here > F.col("expected")) & (F.col("g2") >= SIGNIFICANT))


def characteristic_pairs_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word pairs that mark each decade."""
    pairs = materialize(decade_pairs(*corpus(spark, tables_dir)).where("c12 > 0"), scratch_path(spark, "positive-pairs"))
    tokens = decade_token_totals(pairs).withColumn("all_tokens", F.sum("tokens").over(Window.partitionBy(F.lit(0))))
    return characteristic_pairs(pairs, tokens).select("decade", "w1", "w2", "c12", "expected", "g2")


def usage_shift(associated: DataFrame) -> DataFrame:
    """How much the company of each word changed since the decade before: decade, word, similarity, shared, gained, lost.

    ``associated`` holds decade, w1, w2 and a positive pmi. A word's profile has one entry
    per pair with it, weighted by pmi, so two decades share an entry where they share the
    pair: pairs are matched over time, never words with one another.
    """
    before = Window.partitionBy("w1", "w2").orderBy("decade")
    is_next = F.lag("decade").over(before) == F.col("decade") - 10
    matched = associated.withColumn("pmi_before", F.when(is_next, F.lag("pmi").over(before)))
    entries = matched.select("decade", F.explode(F.array("w1", "w2")).alias("word"), "pmi", "pmi_before")
    profiles = entries.groupBy("decade", "word").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.col("pmi") * F.col("pmi")).alias("norm"), F.count("pmi_before").alias("shared"),
        F.coalesce(F.sum(F.col("pmi") * F.col("pmi_before")), F.lit(0.0)).alias("product"))
    earlier = Window.partitionBy("word").orderBy("decade")
    pairs = profiles.select("*", *[F.lag(c).over(earlier).alias(f"{c}_before") for c in ("decade", "size", "norm")])
    return pairs.where(F.col("decade_before") == F.col("decade") - 10).select(
        "decade", "word", (F.col("product") / F.sqrt(F.col("norm") * F.col("norm_before"))).alias("similarity"), "shared",
        (F.col("size") - F.col("shared")).alias("gained"), (F.col("size_before") - F.col("shared")).alias("lost"))


def word_usage_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word and decade, how similar the company it keeps is to that of the decade before."""
    scored = with_pmi(new_job(spark, "usage-shift").scores(*corpus(spark, tables_dir)))
    return usage_shift(scored.where(F.col("pmi") > LEAST_PMI).select("decade", "w1", "w2", "pmi"))


def one_edit_apart(words: DataFrame) -> DataFrame:
    """Pairs (word, other) of distinct ``word`` values that differ by one letter inserted, deleted or replaced, both ways.

    Such words become equal when each loses at most one letter, so they are joined on
    what is left of them. Short words, words with digits and mere case variants are left out.
    """
    usable = words.where((F.char_length("word") >= MISPRINT_CHARS) & ~F.col("word").rlike("\\p{Nd}"))
    place = F.sequence(F.lit(1), F.char_length("word"))
    shorter = F.transform(place, lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.char_length("word"))))
    left = usable.select("word", F.explode(F.array_distinct(F.concat(F.array("word"), shorter))).alias("rest"))
    met = left.join(left.withColumnRenamed("word", "other"), "rest").where(F.col("word") != F.col("other")).select("word", "other").distinct()
    return met.where((F.levenshtein("word", "other") == 1) & (F.lower("word") != F.lower("other")))


def likely_misprints(pairs: DataFrame, work: str) -> DataFrame:
    """Pairs (decade, w1, w2, c12 > 0) that are one letter from a far commoner pair with the same first or second word."""
    words = pairs.select(F.explode(F.array("w1", "w2")).alias("word")).distinct()
    near = materialize(one_edit_apart(words), f"{work}/near-words")
    common = pairs.select("decade", F.col("w1").alias("intended_w1"), F.col("w2").alias("intended_w2"), F.col("c12").alias("intended_c12"))
    found = [pairs.join(near.withColumnsRenamed({"word": wrong, "other": f"intended_{wrong}"}), wrong).withColumn(f"intended_{right}", F.col(right))
             .join(common, ["decade", "intended_w1", "intended_w2"]).where(F.col("intended_c12") >= MISPRINT_RATIO * F.col("c12"))
             for wrong, right in (("w1", "w2"), ("w2", "w1"))]
    best = F.min(F.struct((-F.col("intended_c12")).alias("c"), "intended_w1", "intended_w2")).alias("best")
    chosen = found[0].unionByName(found[1]).groupBy("decade", "w1", "w2", "c12").agg(best)
    return chosen.select("decade", "w1", "w2", "c12", "best.intended_w1", "best.intended_w2", (-F.col("best.c")).alias("intended_c12"))


def misprinted_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that are probably misreadings of a far commoner pair of their decade."""
    work = scratch_path(spark, "misprints")
    return likely_misprints(materialize(decade_pairs(*corpus(spark, tables_dir)).where("c12 > 0"), f"{work}/pairs"), work)


# Reference SQL (DuckDB) for the outputs above.

SIGNIFICANT_COLLOCATIONS_SQL = SCORED_PAIRS_SQL + """,
o AS (SELECT decade, w1, w2, c12, CAST(c12 AS DOUBLE) AS a, CAST(c1 AS DOUBLE) AS r, CAST(c2 AS DOUBLE) AS c, CAST(tokens AS DOUBLE) AS t
      FROM sc JOIN sz USING (decade)),
g AS (SELECT *, r * c / t AS expected,
        2 * (a * ln(a / (r * c / t)) + CASE WHEN r - a > 0 THEN (r - a) * ln((r - a) / (r * (t - c) / t)) ELSE 0 END
           + CASE WHEN c - a > 0 THEN (c - a) * ln((c - a) / ((t - r) * c / t)) ELSE 0 END
           + CASE WHEN t - r - c + a > 0 THEN (t - r - c + a) * ln((t - r - c + a) / ((t - r) * (t - c) / t)) ELSE 0 END) AS g2
      FROM o WHERE a > 0 AND r >= a AND c >= a AND t - r - c + a >= 0)
SELECT decade, w1, w2, c12, expected, g2 FROM g WHERE a > expected AND g2 >= 10.83"""
CHARACTERISTIC_PAIRS_PER_DECADE_SQL = SCORED_PAIRS_SQL + """,
p AS (SELECT decade, w1, w2, c12, CAST(c12 AS DOUBLE) AS a FROM pairs WHERE c12 > 0),
s AS (SELECT *, SUM(a) OVER (PARTITION BY w1, w2) AS k, SUM(a) OVER (PARTITION BY decade) AS t, SUM(a) OVER () AS u FROM p),
g AS (SELECT *, k * t / u AS expected,
        2 * (a * ln(a / (k * t / u)) + CASE WHEN k > a THEN (k - a) * ln((k - a) / (k - k * t / u)) ELSE 0 END) AS g2 FROM s)
SELECT decade, w1, w2, c12, expected, g2 FROM g WHERE a > expected AND g2 >= 10.83"""
WORD_USAGE_SHIFT_SQL = SCORED_PAIRS_SQL + """,
a AS (SELECT decade, w1, w2, ln((CAST(c12 AS DOUBLE) * n) / (CAST(c1 AS DOUBLE) * c2)) AS pmi FROM sc WHERE c12 > 0 AND c1 > 0 AND c2 > 0),
e AS (SELECT decade, w1 AS word, w2 AS other, 'after' AS side, pmi FROM a WHERE pmi > 1e-9
      UNION ALL SELECT decade, w2, w1, 'before', pmi FROM a WHERE pmi > 1e-9),
size AS (SELECT decade, word, COUNT(*) AS entries, SUM(pmi * pmi) AS norm FROM e GROUP BY ALL),
common AS (SELECT x.decade, x.word, COUNT(*) AS shared, SUM(x.pmi * y.pmi) AS product
         FROM e x JOIN e y ON y.decade = x.decade - 10 AND x.word = y.word AND x.other = y.other AND x.side = y.side GROUP BY ALL)
SELECT n.decade, n.word, COALESCE(product, 0) / sqrt(n.norm * o.norm) AS similarity, COALESCE(shared, 0) AS shared,
  n.entries - COALESCE(shared, 0) AS gained, o.entries - COALESCE(shared, 0) AS lost
FROM size n JOIN size o ON o.decade = n.decade - 10 AND o.word = n.word LEFT JOIN common b ON b.decade = n.decade AND b.word = n.word"""
