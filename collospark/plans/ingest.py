"""Outputs over the raw corpus values (``ngram_lines``).

Parsing writes every record once, the typed ones and the rejects together, and
every later step reads that table. ``extract_from_values`` is the whole
collocation job over raw values, from any source; given a run folder it resumes
from the last complete stage.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.selection import validate_thresholds
from collospark.operators.stopwords import mark_stop_rows
from collospark.plans.collocation import CollocationJob
from collospark.plans.corpus import MIN_NPMI, REL_MIN_NPMI
from collospark.plans.stages import StageStore
from collospark.session import scratch_path
from collospark.sources.ngram_text import (accepted_records, classify_records, read_ngram_sequencefile, rejected_records,
                                           split_ngram_values)
from collospark.sources.tables import read_ngram_lines, read_stop_words


class ParsedCorpus:
    """Raw corpus values parsed once into a table under ``work_dir``, committed when complete."""

    def __init__(self, lines: DataFrame, work_dir: str, keep: list[str] | None = None):
        self.lines = lines
        self.keep = keep or []
        self.store = StageStore(lines.sparkSession, work_dir)

    def _records(self) -> DataFrame:
        if not self.store.is_complete("parsed"):
            classified = classify_records(split_ngram_values(self.lines, keep=self.keep))
            # The text of an accepted record is in its columns.
            self.store.write("parsed", classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
        return self.store.read("parsed")

    @property
    def accepted(self) -> DataFrame:
        """Typed records: record_id, line_no, w1, w2, year, match_count, decade."""
        return accepted_records(self._records())

    @property
    def rejected(self) -> DataFrame:
        """The quarantine: record_id, line_no, [keep columns,] line, reason."""
        return rejected_records(self._records(), keep=self.keep)


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """The stop words that Spark ships for ``language``, for runs without a list of their own: word."""
    return spark.createDataFrame([(w,) for w in StopWordsRemover.loadDefaultStopWords(language)], "word string")


def strict_blockers(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Records on which a strict run stops: record_id, line_no, line, reason (bad_year or bad_count).

    Short records are skipped by every run. An unreadable year always stops a strict
    run; an unreadable count does so unless a stop word drops the record before its
    count is read.
    """
    unread = classify_records(split_ngram_values(lines)).where(F.col("reason").isin("bad_year", "bad_count"))
    marked = mark_stop_rows(unread, stop_words)
    return marked.where((F.col("reason") == "bad_year") | ~F.col("is_stop")).select("record_id", "line_no", "line", "reason")


def fail_on_blockers(lines: DataFrame, stop_words: DataFrame) -> None:
    """Raise ValueError naming the first record on which a strict run stops, if there is one."""
    first = strict_blockers(lines, stop_words).agg(F.min(F.struct("record_id", "line_no", "reason", "line")).alias("r")).first()["r"]
    if first is not None:
        raise ValueError(f"record {first['record_id']}, line {first['line_no']}: {first['reason']}: {first['line']!r}")


def extract_from_values(spark: SparkSession, lines: DataFrame, stop_words: DataFrame | None = None, work_dir: str | None = None,
                        min_npmi=MIN_NPMI, rel_min_npmi=REL_MIN_NPMI, on_error: str = "skip", **options) -> DataFrame:
    """The whole job over raw values (record_id, value): parse, filter, count, score, select, rank, write result files.

    ``on_error="skip"`` sets malformed records aside (``ParsedCorpus.rejected`` of
    ``work_dir``/parsed); ``"fail"`` checks all records first and stops before anything is
    written. Thresholds are checked before any work. Without stop words, Spark's English
    ones are used. A run repeated with the same ``work_dir`` resumes after its last
    complete stage. Other options are those of ``CollocationJob``.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    validate_thresholds(min_npmi, rel_min_npmi)
    stop_words = default_stop_words(spark) if stop_words is None else stop_words
    if on_error == "fail":
        fail_on_blockers(lines, stop_words)
    work = work_dir or scratch_path(spark, "from-values")
    job = CollocationJob(spark, f"{work}/run", min_npmi, rel_min_npmi, **options)
    parsed = None if job.store.is_complete("pairs") else ParsedCorpus(lines, f"{work}/parsed").accepted
    return job.run(parsed, stop_words)


def extract_from_sequencefiles(spark: SparkSession, path: str, stop_words: DataFrame | None = None, **options) -> DataFrame:
    """The whole job over a folder of Hadoop SequenceFiles, compressed or not; options as for ``extract_from_values``."""
    return extract_from_values(spark, read_ngram_sequencefile(spark, path), stop_words, **options)


def strict_run_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that would stop a strict run over the raw values; none means that it counts what any run counts."""
    return strict_blockers(read_ngram_lines(spark, tables_dir, ["record_id", "value"]), read_stop_words(spark, tables_dir))


def split_ngram_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty record line of every raw value: record_id, line_no, line."""
    return split_ngram_values(read_ngram_lines(spark, tables_dir, ["record_id", "value"]))


def parse_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records, typed (written once as a table for reuse)."""
    parsed = ParsedCorpus(read_ngram_lines(spark, tables_dir, ["record_id", "value"]),
                          scratch_path(spark, "parsed"))
    return parsed.accepted


def rejected_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records with their reason (written once as the quarantine table)."""
    parsed = ParsedCorpus(read_ngram_lines(spark, tables_dir, ["record_id", "value"]),
                          scratch_path(spark, "parsed"))
    return parsed.rejected


def reject_counts_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: values, record lines, accepted and rejected records by reason."""
    lines = read_ngram_lines(spark, tables_dir, ["record_id", "shard", "value"])
    values = lines.groupBy("shard").agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))
    classified = classify_records(split_ngram_values(lines, keep=["shard"]))

    def n_reason(r):
        return F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).cast("bigint")
    outcomes = classified.groupBy("shard").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("accepted"),
        n_reason("short").alias("short"), n_reason("bad_year").alias("bad_year"),
        n_reason("bad_count").alias("bad_count"))
    joined = values.join(outcomes, "shard", "left")
    return joined.select("shard", "value_count",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("records", "accepted", "short", "bad_year", "bad_count")])


def build_decade_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stage from raw values: parse (rejects set aside), drop stop words, sum per decade pair.

    The stage is written as tab-separated text, as text-reading tools expect it.
    """
    work = scratch_path(spark, "decade-pairs")
    parsed = ParsedCorpus(read_ngram_lines(spark, tables_dir, ["record_id", "value"]), f"{work}/parsed")
    return CollocationJob(spark, f"{work}/run", MIN_NPMI, REL_MIN_NPMI, stage_format="text").pairs(parsed.accepted, read_stop_words(spark, tables_dir))


def extract_collocations_from_lines(spark: SparkSession, tables_dir: str, min_npmi=MIN_NPMI, rel_min_npmi=REL_MIN_NPMI,
                                    work_dir: str | None = None) -> DataFrame:
    """The whole job from the table of raw values."""
    lines = read_ngram_lines(spark, tables_dir, ["record_id", "value"])
    return extract_from_values(spark, lines, read_stop_words(spark, tables_dir), work_dir, min_npmi, rel_min_npmi)


# Reference SQL (DuckDB) for checking the outputs above; the view ngram_lines holds the raw values.

RECORD_LINES_SQL = """
WITH pieces AS (
  SELECT record_id, shard, list_filter(string_split(value, chr(10)), lambda x: x <> '') AS parts FROM ngram_lines),
lines AS (
  SELECT record_id, shard, unnest(parts) AS line, CAST(unnest(range(1, len(parts) + 1)) AS INTEGER) AS line_no
  FROM pieces),
split AS (
  SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM lines),
typed AS (
  SELECT *, string_split(rtrim(f[1], ' '), ' ') AS w,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count
  FROM split),
classified AS (
  SELECT record_id, shard, line_no, line, w[1] AS w1, w[2] AS w2, year, match_count,
    CASE WHEN len(w) < 2 OR len(f) < 2 THEN 'short'
         WHEN year IS NULL THEN 'bad_year'
         WHEN len(f) < 3 THEN 'short'
         WHEN match_count IS NULL THEN 'bad_count' END AS reason
  FROM typed)
"""
SPLIT_NGRAM_VALUES_SQL = RECORD_LINES_SQL + "SELECT record_id, line_no, line FROM lines"
PARSE_NGRAM_RECORDS_SQL = RECORD_LINES_SQL + """
SELECT record_id, line_no, w1, w2, year, match_count, CAST(trunc(year / 10) * 10 AS INTEGER) AS decade
FROM classified WHERE reason IS NULL"""
REJECTED_NGRAM_RECORDS_SQL = RECORD_LINES_SQL + """
SELECT record_id, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""
REJECT_COUNTS_BY_SHARD_SQL = RECORD_LINES_SQL + """,
v AS (SELECT shard, COUNT(*) AS value_count FROM ngram_lines GROUP BY shard),
o AS (SELECT shard, COUNT(*) AS records, COUNT(*) FILTER (WHERE reason IS NULL) AS accepted,
        COUNT(*) FILTER (WHERE reason = 'short') AS short, COUNT(*) FILTER (WHERE reason = 'bad_year') AS bad_year,
        COUNT(*) FILTER (WHERE reason = 'bad_count') AS bad_count FROM classified GROUP BY shard)
SELECT v.shard, value_count, COALESCE(records, 0) AS records, COALESCE(accepted, 0) AS accepted,
  COALESCE(short, 0) AS short, COALESCE(bad_year, 0) AS bad_year, COALESCE(bad_count, 0) AS bad_count
FROM v LEFT JOIN o USING (shard)"""


def lines_as_corpus_sql(final_select: str) -> str:
    """Reference SQL running a corpus query over the accepted records instead of bigram_counts."""
    from collospark.plans.corpus import SCORED_PAIRS_SQL
    accepted = RECORD_LINES_SQL.strip().removeprefix("WITH")
    scored = SCORED_PAIRS_SQL.replace("FROM bigram_counts", "FROM accepted_records").strip().removeprefix("WITH")
    return ("WITH " + accepted + ",\naccepted_records AS (SELECT w1, w2, year, match_count FROM classified "
            "WHERE reason IS NULL),\n" + scored + final_select)


BUILD_DECADE_PAIRS_SQL = lines_as_corpus_sql("SELECT decade, w1, w2, c12 FROM pairs")
EXTRACT_COLLOCATIONS_FROM_LINES_SQL = lines_as_corpus_sql("""
SELECT decade, npmi, w1, w2,
  CAST(row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS INTEGER) AS position
FROM kept""")
STRICT_RUN_BLOCKERS_SQL = RECORD_LINES_SQL + """
SELECT record_id, line_no, line, reason FROM classified
WHERE reason = 'bad_year' OR reason = 'bad_count'
  AND lower(w1) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
  AND lower(w2) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)"""
