"""Typed readers for the corpus tables a collocation job consumes.

Each reader selects only the columns its caller names, so Parquet scans read
just those columns, and filters placed on top reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from collospark.session import table_path

BIGRAM_COUNTS_SCHEMA = T.StructType([
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("match_count", T.LongType()),
    T.StructField("page_count", T.LongType()),
    T.StructField("volume_count", T.LongType()),
    T.StructField("source_file", T.StringType()),
])

NGRAM_LINES_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("category", T.StringType()),
])

RUN_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("min_npmi", T.StringType()),
    T.StructField("rel_min_npmi", T.StringType()),
    T.StructField("output_prefix", T.StringType()),
])

# The typed record every counting step starts from.
RECORD_COLUMNS = ["w1", "w2", "year", "match_count"]


def _read(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_bigram_counts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Yearly bigram counts: w1, w2, year, match_count, page_count, volume_count, source_file."""
    return _read(spark, tables_dir, "bigram_counts", columns)


def read_ngram_lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw corpus values: record_id, shard, arrived_at, value."""
    return _read(spark, tables_dir, "ngram_lines", columns)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list: word, category."""
    return _read(spark, tables_dir, "stop_words", None)


def read_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold arguments as users submitted them."""
    return _read(spark, tables_dir, "run_requests", None)
