"""Text outputs: stage tables as tab-separated lines, and per-decade result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collospark.operators.counts import decade_pairs
from collospark.plans.corpus import corpus, new_job
from collospark.session import scratch_path
from collospark.sources.stage_files import read_stage_table, write_stage_table


def stage_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade pairs written as headerless tab-separated text and read back with the stage schema."""
    path = scratch_path(spark, "pairs-text")
    write_stage_table(decade_pairs(*corpus(spark, tables_dir)), path, "pairs")
    return read_stage_table(spark, path, "pairs")


def write_collocation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations written one folder per decade in rank order, read back as (decade, line_no, line)."""
    job = new_job(spark, "result-files")
    job.collocations(*corpus(spark, tables_dir), write_files=True)
    return job.collocation_files()
