"""Structured Streaming jobs over raw corpus values as they arrive.

Values may come in any order and in batches of any size, late and re-sent ones
included; nothing is dropped for lateness. Each micro-batch is counted on its own and
stored as what it adds, so a stream needs no state of its own and a replayed batch
replaces itself. Progress is kept under the run folder: a stream restarted with the same
folder goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.plans.corpus import MIN_NPMI, REL_MIN_NPMI
from collospark.plans.upkeep import CollocationUpkeep, PairCountUpkeep
from collospark.session import scratch_path
from collospark.sources.batch_table import BatchTable
from collospark.sources.ngram_text import classify_records, rejected_records, split_ngram_values, value_outcomes
from collospark.sources.tables import NGRAM_LINES_SCHEMA, read_stop_words

#: Bytes of new files in a micro-batch: enough to keep a cluster busy, whatever the number of files.
BATCH_BYTES = 1 << 30
HOURLY = "window_start timestamp, value_count bigint, records bigint, rejected bigint"


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path pattern the file stream source accepts for one table, whether a file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def corpus_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw values as a stream: record_id, shard, arrived_at, value.

    A micro-batch takes ``files_per_batch`` files or, by default, up to ``BATCH_BYTES``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(NGRAM_LINES_SCHEMA).option(*limit).parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def follow(stream: DataFrame, run_folder: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand everything that has arrived since the folder's last run to ``handle(values, batch)``."""
    _run(stream.writeStream.option("checkpointLocation", f"{run_folder}/checkpoint").foreachBatch(handle).trigger(availableNow=True).start())


def quarantine_rejects(stream: DataFrame, run_folder: str) -> DataFrame:
    """Append every malformed record, once, to the table that is returned."""
    keep = ["shard", "arrived_at"]
    rejects = rejected_records(classify_records(split_ngram_values(stream, keep=keep)), keep=keep)
    _run(rejects.writeStream.format("parquet").option("checkpointLocation", f"{run_folder}/checkpoint")
         .option("path", f"{run_folder}/quarantine").outputMode("append").trigger(availableNow=True).start())
    return stream.sparkSession.read.parquet(f"{run_folder}/quarantine")


def stream_reject_quarantine(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Every malformed record of the corpus stream, appended once to a quarantine table."""
    return quarantine_rejects(corpus_stream(spark, table_stream_path(tables_dir, "ngram_lines")), run_folder or scratch_path(spark, "stream-quarantine"))


def stream_decade_pair_counts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Decade pair counts maintained from the corpus stream; rejects go to the folder's quarantine."""
    run_folder = run_folder or scratch_path(spark, "stream-pairs")
    counts = PairCountUpkeep(spark, run_folder, read_stop_words(spark, tables_dir))
    follow(corpus_stream(spark, table_stream_path(tables_dir, "ngram_lines")), run_folder, counts.merge)
    return counts.current()


def stream_ingest_monitor(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Per hour of arrival: values, record lines, accepted and rejected records; late values update their hour."""
    run_folder = run_folder or scratch_path(spark, "stream-monitor")
    hours = BatchTable(spark, f"{run_folder}/hours", HOURLY)

    def count(values: DataFrame, batch: int) -> None:
        hour = F.date_trunc("hour", "arrived_at").alias("window_start")
        hours.write(value_outcomes(values, ["arrived_at"]).groupBy(hour).agg(
            F.count(F.lit(1)).alias("value_count"), F.sum("records").alias("records"), F.sum("rejected").alias("rejected")), batch)

    follow(corpus_stream(spark, table_stream_path(tables_dir, "ngram_lines")), run_folder, count)
    sums = hours.newest("batch").groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("value_count", "records", "rejected")])
    return sums.select("window_start", "value_count", "records", (F.col("records") - F.col("rejected")).alias("accepted"), "rejected")


def stream_collocations(spark: SparkSession, tables_dir: str, run_folder: str | None = None, min_npmi=MIN_NPMI,
                        rel_min_npmi=REL_MIN_NPMI) -> DataFrame:
    """Collocations kept current while the corpus streams in: each batch publishes the decades it touched."""
    run_folder = run_folder or scratch_path(spark, "stream-collocations")
    upkeep = CollocationUpkeep(spark, run_folder, read_stop_words(spark, tables_dir), min_npmi, rel_min_npmi)

    def publish(values: DataFrame, batch: int) -> None:
        upkeep.pairs.merge(values, batch)
        upkeep.refresh(batch)

    follow(corpus_stream(spark, table_stream_path(tables_dir, "ngram_lines")), run_folder, publish)
    return upkeep.current()


# Reference SQL (DuckDB) for the final states above; the streams end where the batch outputs do.

def _lines_sql(select: str) -> str:
    from collospark.plans.ingest import RECORD_LINES_SQL
    return RECORD_LINES_SQL + select


STREAM_REJECT_QUARANTINE_SQL = _lines_sql("""
SELECT c.record_id, c.line_no, c.shard, l.arrived_at, c.line, c.reason
FROM classified c JOIN ngram_lines l USING (record_id) WHERE c.reason IS NOT NULL""")
STREAM_INGEST_MONITOR_SQL = _lines_sql("""
, vals AS (SELECT record_id, date_trunc('hour', arrived_at) AS window_start FROM ngram_lines),
rc AS (SELECT record_id, COUNT(*) AS records, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected
       FROM classified GROUP BY record_id)
SELECT window_start, COUNT(*) AS value_count, COALESCE(SUM(records), 0) AS records,
  COALESCE(SUM(records), 0) - COALESCE(SUM(rejected), 0) AS accepted, COALESCE(SUM(rejected), 0) AS rejected
FROM vals LEFT JOIN rc USING (record_id) GROUP BY window_start""")
