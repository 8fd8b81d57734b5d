"""The text operators applied to whole tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm.backoff import score_documents
from collospark.llm.decontaminate import contaminated
from collospark.llm.licenses import scan_licenses
from collospark.llm.near_duplicates import near_duplicate_groups
from collospark.llm.packing import pack_documents
from collospark.llm.quality_rules import judge_quality
from collospark.llm.repeated_spans import remove_repeated_spans
from collospark.llm.sharding import assign_shards
from collospark.llm.toxicity import REJECT_SCORE, ToxicityModel, fit_toxicity, labelled_examples, score_toxicity
from collospark.llm.url_rules import SITE_RULES, judge_urls
from collospark.session import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, balanced by bytes."""
    placed = assign_shards(read(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "n_tokens")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with passages seen elsewhere removed."""
    return remove_repeated_spans(read(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in documents."""
    return scan_licenses(read(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's backoff score under the n-gram counts of the whole corpus."""
    return score_documents(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def held_out(doc_id: Column) -> Column:
    """A third of all ids that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return fit_toxicity(labelled_examples(read(spark, tables_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each part of each document goes in the training sequences."""
    return pack_documents(read(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and verdict by the quality rules."""
    judged = judge_quality(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words")
