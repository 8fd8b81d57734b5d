"""Collocation outputs computed straight from a folder of corpus tables.

Every function here takes a session and the folder holding ``bigram_counts``,
``stop_words`` (and, where named, ``ngram_lines`` or ``run_requests``) as
Parquet, and returns a DataFrame. Stage outputs go to a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators import counts as C
from collospark.operators.scores import score_violations as find_score_violations
from collospark.operators.scores import with_joint_probability, with_pmi
from collospark.operators.selection import (filter_min_npmi, filter_relative_npmi, passes_label,
                                            with_relative_npmi)
from collospark.operators.stopwords import remove_stopword_pairs as drop_stopword_rows
from collospark.operators.stopwords import stop_word_set as lower_stop_words
from collospark.plans.collocation import CollocationJob
from collospark.session import scratch_path
from collospark.sources.tables import read_bigram_counts, read_stop_words

# Thresholds of the standard run.
MIN_NPMI = 0.5
REL_MIN_NPMI = 0.2


def corpus(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed yearly counts (the columns counting needs) and the stop-word list."""
    records = read_bigram_counts(spark, tables_dir, ["w1", "w2", "year", "match_count"])
    return records, read_stop_words(spark, tables_dir)


def new_job(spark: SparkSession, label: str, min_npmi=MIN_NPMI, rel_min_npmi=REL_MIN_NPMI,
            **options) -> CollocationJob:
    """A collocation job with its own fresh stage folder."""
    return CollocationJob(spark, scratch_path(spark, label), min_npmi, rel_min_npmi, **options)


def scored_corpus(spark: SparkSession, tables_dir: str, label: str, **options) -> tuple[CollocationJob, tuple]:
    job = new_job(spark, label, **options)
    inputs = corpus(spark, tables_dir)
    return job, inputs


# Filtering and counting ---------------------------------------------------

def stop_word_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased stop words and the number of list entries behind each."""
    return lower_stop_words(read_stop_words(spark, tables_dir))


def remove_stopword_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows without stop words in either position, all seven columns unchanged."""
    return drop_stopword_rows(read_bigram_counts(spark, tables_dir), read_stop_words(spark, tables_dir))


def count_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and word pair: c12, the sum of the pair's yearly counts."""
    records, stop = corpus(spark, tables_dir)
    return C.decade_pairs(records, stop)


def first_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and first word: c1."""
    records, stop = corpus(spark, tables_dir)
    return C.first_word_counts(C.pair_occurrences(records, stop))


def second_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and second word: c2."""
    records, stop = corpus(spark, tables_dir)
    return C.second_word_counts(C.pair_occurrences(records, stop))


def word_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and word: its counts in first and in second position."""
    records, stop = corpus(spark, tables_dir)
    return C.word_marginals(C.pair_occurrences(records, stop))


def decade_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: n, its number of distinct pairs."""
    records, stop = corpus(spark, tables_dir)
    return C.decade_sizes(C.decade_pairs(records, stop))


def decade_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: the sum of its remaining counts."""
    records, stop = corpus(spark, tables_dir)
    return C.decade_token_totals(C.pair_occurrences(records, stop))


# Scoring --------------------------------------------------------------------

def pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decade pair with its normalised PMI (null where undefined)."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "pair-scores")
    return job.scores(records, stop).select("decade", "w1", "w2", "npmi")


def decade_npmi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: the truncated sum of all its scores, in units of 1e-5 and as a number."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "decade-totals")
    return job.decade_totals(records, stop).select("decade", "npmi_units", "npmi_total")


def score_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose counts make the score undefined, with the reason."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "score-violations")
    return find_score_violations(job.scores(records, stop))


def scored_pairs_detail(spark: SparkSession, tables_dir: str, min_npmi=MIN_NPMI,
                        rel_min_npmi=REL_MIN_NPMI) -> DataFrame:
    """Every pair's counts, size, p12, PMI, NPMI, share of the decade total and passed tests."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "scored-detail", min_npmi=min_npmi,
                                         rel_min_npmi=rel_min_npmi)
    detail = with_relative_npmi(with_pmi(with_joint_probability(job.scores_with_totals(records, stop))))
    return detail.select("decade", "w1", "w2", "c12", "c1", "c2", "n", "p12", "pmi", "npmi", "npmi_total",
                         "rel_npmi", passes_label(job.min_npmi, job.rel_min_npmi).alias("passes"))


def absolute_npmi_pairs(spark: SparkSession, tables_dir: str, min_npmi=MIN_NPMI) -> DataFrame:
    """Pairs whose score is at least ``min_npmi``: the absolute test alone."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "absolute")
    return filter_min_npmi(job.scores(records, stop), min_npmi).select("decade", "w1", "w2", "npmi")


def relative_npmi_pairs(spark: SparkSession, tables_dir: str, rel_min_npmi=REL_MIN_NPMI) -> DataFrame:
    """Pairs holding at least ``rel_min_npmi`` of their decade's score total: the relative test alone."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "relative")
    kept = filter_relative_npmi(job.scores_with_totals(records, stop), rel_min_npmi)
    return kept.select("decade", "w1", "w2", "npmi", "rel_npmi")


# The whole job ----------------------------------------------------------------

def extract_collocations(spark: SparkSession, tables_dir: str, min_npmi=MIN_NPMI, rel_min_npmi=REL_MIN_NPMI,
                         **options) -> DataFrame:
    """Each decade's collocations, ranked: decade, npmi, w1, w2, position."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "collocations", min_npmi=min_npmi,
                                         rel_min_npmi=rel_min_npmi, **options)
    return job.run(records, stop)


def collocations_tokens_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations where a decade's size is its token count (the published NPMI)."""
    return extract_collocations(spark, tables_dir, n_mode="tokens")


def collocations_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations ranked by the decimal text of their score, as a text sort orders them."""
    return extract_collocations(spark, tables_dir, order="text")


def collocations_literal_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations with decade totals truncated literally, without the stabilising rounding."""
    return extract_collocations(spark, tables_dir, stabilize=False)


def build_first_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second stage on its own: every pair with c1; the decade sizes are committed beside it."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "first-counts")
    return job.pairs_with_first_counts(records, stop)


def build_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third stage on its own: every pair's score; decade totals and undefined scores are committed beside it."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "pair-scores-stage")
    job.violations(records, stop)
    return job.scores().select("decade", "w1", "w2", "npmi")


def select_ordered_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourth stage: selection and order over committed scores and totals, with result files."""
    job, (records, stop) = scored_corpus(spark, tables_dir, "select-stage")
    job.run(records, stop, stop_after="scores")
    return job.collocations()


# Reference SQL (DuckDB) for checking the outputs above on small tables --------------
# The views bigram_counts and stop_words hold the input tables.

SCORED_PAIRS_SQL = """
WITH stop AS (SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word IS NOT NULL),
rec AS (
  SELECT w1, w2, year, match_count FROM bigram_counts
  WHERE year IS NOT NULL AND match_count IS NOT NULL
    AND lower(w1) NOT IN (SELECT word FROM stop) AND lower(w2) NOT IN (SELECT word FROM stop)),
pairs AS (
  SELECT CAST(trunc(year / 10) * 10 AS INTEGER) AS decade, w1, w2, CAST(SUM(match_count) AS BIGINT) AS c12
  FROM rec GROUP BY ALL),
m1 AS (SELECT decade, w1, CAST(SUM(c12) AS BIGINT) AS c1 FROM pairs GROUP BY ALL),
m2 AS (SELECT decade, w2, CAST(SUM(c12) AS BIGINT) AS c2 FROM pairs GROUP BY ALL),
sz AS (SELECT decade, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(c12) AS BIGINT) AS tokens FROM pairs GROUP BY decade),
sc AS (
  SELECT p.decade, p.w1, p.w2, p.c12, c1, c2, n,
    CASE WHEN p.c12 > 0 AND c1 > 0 AND c2 > 0 AND p.c12 <> n
         THEN (ln((CAST(p.c12 AS DOUBLE) * n) / (CAST(c1 AS DOUBLE) * c2))) / ln(CAST(n AS DOUBLE) / p.c12) END AS npmi
  FROM pairs p JOIN m1 USING (decade, w1) JOIN m2 USING (decade, w2) JOIN sz USING (decade)),
tot AS (
  SELECT decade, CAST(COALESCE(SUM(CAST(trunc(round(npmi * 100000, 6)) AS BIGINT)), 0) AS BIGINT) AS npmi_units
  FROM sc GROUP BY decade),
st AS (SELECT sc.*, npmi_units, npmi_units / 100000.0 AS npmi_total FROM sc JOIN tot USING (decade)),
kept AS (
  SELECT decade, npmi, w1, w2 FROM st
  WHERE npmi >= 0.5 OR (npmi_total <> 0 AND npmi / npmi_total >= 0.2))
"""

COUNT_PAIRS_SQL = SCORED_PAIRS_SQL + "SELECT decade, w1, w2, c12 FROM pairs"
FIRST_WORD_COUNTS_SQL = SCORED_PAIRS_SQL + "SELECT decade, w1, c1 FROM m1"
SECOND_WORD_COUNTS_SQL = SCORED_PAIRS_SQL + "SELECT decade, w2, c2 FROM m2"
DECADE_SIZES_SQL = SCORED_PAIRS_SQL + "SELECT decade, n FROM sz"
DECADE_TOKEN_TOTALS_SQL = SCORED_PAIRS_SQL + "SELECT decade, tokens FROM sz"
PAIR_SCORES_SQL = SCORED_PAIRS_SQL + "SELECT decade, w1, w2, npmi FROM sc"
DECADE_NPMI_TOTALS_SQL = SCORED_PAIRS_SQL + "SELECT decade, npmi_units, npmi_units / 100000.0 AS npmi_total FROM tot"
EXTRACT_COLLOCATIONS_SQL = SCORED_PAIRS_SQL + """
SELECT decade, npmi, w1, w2,
  CAST(row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS INTEGER) AS position
FROM kept"""
ABSOLUTE_NPMI_PAIRS_SQL = SCORED_PAIRS_SQL + "SELECT decade, w1, w2, npmi FROM sc WHERE npmi >= 0.5"
RELATIVE_NPMI_PAIRS_SQL = SCORED_PAIRS_SQL + """
SELECT decade, w1, w2, npmi, npmi / npmi_total AS rel_npmi FROM st
WHERE npmi IS NOT NULL AND npmi_total <> 0 AND npmi / npmi_total >= 0.2"""
WORD_MARGINALS_SQL = SCORED_PAIRS_SQL + """
SELECT COALESCE(a.decade, b.decade) AS decade, COALESCE(a.w1, b.w2) AS word,
  COALESCE(c1, 0) AS c1, COALESCE(c2, 0) AS c2
FROM m1 a FULL OUTER JOIN m2 b ON a.decade = b.decade AND a.w1 = b.w2"""
SCORE_VIOLATIONS_SQL = SCORED_PAIRS_SQL + """,
v AS (SELECT *, CASE WHEN c12 > 0 AND c1 > 0 AND c2 > 0 THEN ln((CAST(c12 AS DOUBLE) * n) / (CAST(c1 AS DOUBLE) * c2)) END AS pmi FROM sc)
SELECT decade, w1, w2, c12, c1, c2, n,
  CASE WHEN c12 = 0 THEN 'zero_count'
       WHEN c12 > 0 AND least(c1, c2) = 0 THEN 'zero_marginal'
       ELSE 'infinite_npmi' END AS reason
FROM v
WHERE c12 = 0 OR (c12 > 0 AND least(c1, c2) = 0) OR (c12 = n AND pmi IS NOT NULL AND pmi <> 0)"""
SCORED_PAIRS_DETAIL_SQL = SCORED_PAIRS_SQL + """,
d AS (SELECT *, c12 / n AS p12,
        CASE WHEN c12 > 0 AND c1 > 0 AND c2 > 0 THEN ln((CAST(c12 AS DOUBLE) * n) / (CAST(c1 AS DOUBLE) * c2)) END AS pmi,
        CASE WHEN npmi_total <> 0 THEN npmi / npmi_total END AS rel_npmi FROM st)
SELECT decade, w1, w2, c12, c1, c2, n, p12, pmi, npmi, npmi_total, rel_npmi,
  CASE WHEN npmi >= 0.5 AND rel_npmi >= 0.2 THEN 'both' WHEN npmi >= 0.5 THEN 'absolute'
       WHEN rel_npmi >= 0.2 THEN 'relative' ELSE 'neither' END AS passes
FROM d"""
STOP_WORD_SET_SQL = """
SELECT lower(word) AS word, CAST(COUNT(*) AS BIGINT) AS entries FROM stop_words
WHERE word IS NOT NULL GROUP BY lower(word)"""
REMOVE_STOPWORD_PAIRS_SQL = """
WITH stop AS (SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word IS NOT NULL)
SELECT * FROM bigram_counts
WHERE lower(w1) NOT IN (SELECT word FROM stop) AND lower(w2) NOT IN (SELECT word FROM stop)"""
