"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables); its result is written and read
again before the next stage starts, so a lost executor costs a re-read. All
stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm.decontaminate import drop_contaminated
from collospark.llm.near_duplicates import keep_one_per_group
from collospark.llm.packing import pack_documents
from collospark.llm.queries import read, toxicity_model
from collospark.llm.repeated_spans import remove_repeated_spans
from collospark.llm.toxicity import REJECT_SCORE, score_toxicity
from collospark.session import materialize, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject, all columns as they came, one named ``score`` too."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return score_toxicity(rows, toxicity_model(spark, tables_dir)).where(F.col("score") < REJECT_SCORE).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier place holds; ``n_chars``, if there, follows the text."""
    # The operator's own count must not replace a column of the documents.
    cut = remove_repeated_spans(docs.withColumnRenamed("removed_sentences", "held_removed_sentences"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_sentences") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.drop("removed_sentences").withColumnRenamed("held_removed_sentences", "removed_sentences").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each part of the remaining documents goes in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    work = scratch_path(spark, "pipeline")
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/stage-{number}")
    return docs
