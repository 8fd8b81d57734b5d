"""Keeping pair counts and collocations current as corpus values arrive, are withdrawn, or results are rerun.

``PairCountUpkeep`` stores what each batch of raw values adds to a decade's pair
counts; the counts are the sums over batches. A batch is known by the arrival time of its
last value. A restarted run merges the last known batch again, which replaces it, so
nothing is lost or counted twice wherever the earlier run stopped. Values that were
delivered more than once are withdrawn by one more batch of negative counts.

``CollocationUpkeep`` rescores the decades that a batch touched and replaces their
collocations whole; decades never interact. Batches that have piled up are rescored
together. It can log which pairs entered and left.

Only arrival times and one number per batch pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.joins import join_small
from collospark.operators.selection import validate_thresholds
from collospark.operators.stopwords import remove_stopword_pairs
from collospark.plans.collocation import CollocationJob
from collospark.plans.corpus import MIN_NPMI, REL_MIN_NPMI, corpus, new_job
from collospark.plans.states import PAIR_KEY, collocations_after
from collospark.session import materialize, scratch_path
from collospark.sources.batch_table import BatchTable
from collospark.sources.ngram_text import accepted_records, classify_records, rejected_records, split_ngram_values
from collospark.sources.tables import read_ngram_lines, read_stop_words

PAIR_CHANGES = "decade int, w1 string, w2 string, c12 bigint, records bigint"
COLLOCATIONS = "decade int, npmi double, w1 string, w2 string, position int"
REJECTS = "record_id bigint, line_no int, shard string, arrived_at timestamp, line string, reason string"
CHANGE_LOG = "arrival_date date, decade int, w1 string, w2 string, change string, npmi double"
BATCH_INTERVAL = dt.timedelta(days=1)
#: The batch that holds all withdrawals; arrivals have positive numbers.
WITHDRAWALS = -1
#: Batches whose decades are rescored together.
BATCHES_AT_ONCE = 32


# Standing collocations: each decade's rows are replaced whole -----------------

def collocations_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, COLLOCATIONS)


def replace_decades(table: BatchTable, ranked: DataFrame, decades: DataFrame, batch: int) -> None:
    """Make ``ranked`` the whole content of ``decades``; each gets one row without words, which stands for it when no pair is left."""
    replaced = decades.select("decade").distinct()
    table.write(ranked.select(*table.schema.fieldNames()).unionByName(replaced, allowMissingColumns=True), batch)


def current_collocations(table: BatchTable, before_batch: int | None = None) -> DataFrame:
    """The standing rows, optionally as they were before a batch."""
    rows = table.read() if before_batch is None else table.read().where(F.col("batch") < before_batch)
    return table.newest("decade", rows).where(F.col("w1").isNotNull()).select(*table.schema.fieldNames())


def changed_decades(standing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Decades where the two results differ in any row: a pair added, removed, rescored or moved."""
    count = lambda df, n: df.select("decade", "npmi", "w1", "w2", "position", F.lit(n).alias("side"))
    sides = count(standing, 1).unionByName(count(fresh, -1)).groupBy("decade", "npmi", "w1", "w2", "position").agg(F.sum("side").alias("side"))
    return sides.where("side <> 0").select("decade").distinct()


def publish_collocations(table: BatchTable, fresh: DataFrame) -> bool:
    """Merge ``fresh`` (decade, npmi, w1, w2, position) into ``table``; False when nothing changed."""
    changed = changed_decades(current_collocations(table), fresh).persist()
    try:
        if changed.isEmpty():
            return False
        replace_decades(table, fresh.join(F.broadcast(changed), "decade", "left_semi"), changed, 0)
        return True
    finally:
        changed.unpersist()


def publish_collocations_table(spark: SparkSession, tables_dir: str, table_root: str | None = None, job: CollocationJob | None = None) -> DataFrame:
    """Run the standard collocation job and merge it into the standing table at ``table_root`` (default: a new one).

    A ``job`` that has finished stages is only completed, so a result can be published again, or to another table, without a new run.
    """
    table = collocations_table(spark, table_root or scratch_path(spark, "collocations-table"))
    job = job or new_job(spark, "publish")
    publish_collocations(table, job.collocations(*corpus(spark, tables_dir), write_files=False))
    return current_collocations(table)


# Standing pair counts ----------------------------------------------------------

def arrival_batches(lines: DataFrame, interval: dt.timedelta = BATCH_INTERVAL, after: int | None = None) -> list[tuple[int | None, int]]:
    """Windows (start, end] of ``arrived_at``, in microseconds, covering every value since ``after``, oldest first.

    A batch ends at the last value that really arrived in its interval, not at
    the interval's end, so values that arrive later in it belong to the next run.
    """
    at = F.unix_micros("arrived_at")
    fresh = in_window(lines, after, None).where(F.col("arrived_at").isNotNull())
    width = int(interval.total_seconds() * 1_000_000)
    ends = [r["end"] for r in fresh.groupBy(F.floor(at / width).alias("k")).agg(F.max(at).alias("end")).orderBy("k").collect()]
    return list(zip([after, *ends], ends))


def in_window(lines: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Values that arrived in (start, end] (microseconds); None leaves that side open."""
    if start is not None:
        lines = lines.where(F.col("arrived_at") > F.timestamp_micros(F.lit(start)))
    return lines if end is None else lines.where(F.col("arrived_at") <= F.timestamp_micros(F.lit(end)))


class PairCountUpkeep:
    """Decade pair counts under ``root``, kept as what each batch of raw values added."""

    def __init__(self, spark: SparkSession, root: str, stop_words: DataFrame):
        self.stop_words = stop_words
        self.changes = BatchTable(spark, f"{root}/changes", PAIR_CHANGES)
        self.quarantine = BatchTable(spark, f"{root}/quarantine", REJECTS)
        self.withdrawn = BatchTable(spark, f"{root}/withdrawn", "record_id bigint, stays bigint")
        self.finished = BatchTable(spark, f"{root}/finished", "batches int")

    def known_batches(self) -> list[int]:
        """The arrival batches that have changes, oldest first."""
        return self.changes.arrivals()

    def _counts(self, classified: DataFrame, sign: int = 1, keys: tuple[str, ...] = ()) -> DataFrame:
        kept = remove_stopword_pairs(accepted_records(classified, keep=[*keys]), self.stop_words)
        return kept.groupBy(*keys, *PAIR_KEY).agg((sign * F.sum("match_count")).cast("bigint").alias("c12"), (sign * F.count(F.lit(1))).alias("records"))

    def merge(self, values: DataFrame, batch: int) -> None:
        """Count raw values as ``batch``; its rejected records go to the quarantine. Merging a batch again replaces it."""
        classified = classify_records(split_ngram_values(values, keep=["shard", "arrived_at"])).persist()
        try:
            self.quarantine.write(rejected_records(classified, keep=["shard", "arrived_at"]), batch)
            self.changes.write(self._counts(classified), batch)
        finally:
            classified.unpersist()

    def merge_all(self, lines: DataFrame, interval: dt.timedelta = BATCH_INTERVAL) -> None:
        """Merge every value that arrived since the last finished run, and that run's last batch again.

        All batches are counted in one pass. A run that stopped while it wrote them never counts as finished,
        so the next one merges them all again.
        """
        last, known = max(self.finished.arrivals(), default=None), self.known_batches()
        start = max((b for b in known if last is not None and b < last), default=None)
        ends = {b for b in [*known, last] if b is not None and (start is None or b > start)} | {end for _, end in arrival_batches(lines, interval, last)}
        if not ends:
            return
        values = in_window(lines, start, max(ends)).where(F.col("arrived_at").isNotNull())
        batch = F.array_min(F.filter(F.array(*[F.lit(end).cast("bigint") for end in sorted(ends)]), lambda end: end >= F.unix_micros("arrived_at")))
        keep = ["shard", "arrived_at", "batch"]
        classified = classify_records(split_ngram_values(values.withColumn("batch", batch), keep=keep))
        self.quarantine.write_each(rejected_records(classified, keep=keep))
        self.changes.write_each(self._counts(classified, keys=("batch",)))
        self.finished.write(lines.sparkSession.range(1).select(F.lit(len(ends)).alias("batches")), max(ends))

    def withdraw_copies(self, lines: DataFrame) -> None:
        """Take back all merged values that equal an earlier one exactly; of equal times the smallest record id stays.

        All withdrawals form one batch, so a repeated or resumed call changes nothing.
        """
        known = self.known_batches()
        merged = in_window(lines, None, known[-1]) if known else lines.limit(0)
        repeated = merged.groupBy("value").agg(F.min(F.struct("arrived_at", "record_id")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
        work = scratch_path(lines.sparkSession, "copies")
        kept = materialize(repeated.select("value", F.col("first.record_id").alias("stays")), f"{work}/kept")
        copies = join_small(merged.select("record_id", "value"), kept, "value").where(F.col("record_id") != F.col("stays"))
        copies = materialize(copies, f"{work}/withdrawn")
        self.withdrawn.write(copies, WITHDRAWALS)
        self.changes.write(self._counts(classify_records(split_ngram_values(copies)), -1), WITHDRAWALS)

    def current(self, decades: DataFrame | None = None) -> DataFrame:
        """decade, w1, w2, c12 of every pair with a record left, optionally only of ``decades``."""
        changes = self.changes.newest("batch")
        if decades is not None:
            changes = changes.join(F.broadcast(decades), "decade", "left_semi")
        sums = changes.groupBy(*PAIR_KEY).agg(F.sum("c12").alias("c12"), F.sum("records").alias("records"))
        return sums.where("records > 0").drop("records")

    def touched_decades(self, changes: DataFrame | None = None) -> DataFrame:
        """batch, decade: the decades that each batch changed, by ``changes`` (default: the newest of every batch)."""
        changes = self.changes.newest("batch") if changes is None else changes
        return changes.select("batch", "decade").distinct()

    def rejected(self) -> DataFrame:
        return self.quarantine.newest("batch").drop("batch", "attempt")


def upsert_decade_pair_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                              interval: dt.timedelta = BATCH_INTERVAL) -> DataFrame:
    """Merge every arrival batch of the raw values into the standing pair counts at ``root``; returns the counts."""
    upkeep = PairCountUpkeep(spark, root or scratch_path(spark, "pair-counts"), read_stop_words(spark, tables_dir))
    upkeep.merge_all(read_ngram_lines(spark, tables_dir), interval)
    return upkeep.current()


# Collocations that follow the pair counts ----------------------------------------

class CollocationUpkeep:
    """Collocations under ``root`` that follow its pair counts; ``log_changes`` records what each batch changed."""

    def __init__(self, spark: SparkSession, root: str, stop_words: DataFrame, min_npmi=MIN_NPMI, rel_min_npmi=REL_MIN_NPMI,
                 log_changes: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.thresholds = validate_thresholds(min_npmi, rel_min_npmi)
        self.log_changes = log_changes
        self.pairs = PairCountUpkeep(spark, f"{self.root}/pairs", stop_words)
        self.collocations = collocations_table(spark, f"{self.root}/collocations")
        self.log = BatchTable(spark, f"{self.root}/log", CHANGE_LOG)

    def refresh(self, *batches: int) -> None:
        """Rescore the decades that each of ``batches``, oldest first, touched and replace their collocations.

        Where changes are logged, the log tells what each batch did, and the collocations are replaced once, by the last state.
        """
        newest = self.pairs.changes.newest("batch")
        touched = self.pairs.touched_decades(newest).where(F.col("batch").isin(*batches)).persist()
        try:
            changes = newest.select("batch", *PAIR_KEY, "c12", "records", F.lit(False).alias("was_kept"))
            ranked_after = touched
            if self.log_changes:
                before = current_collocations(self.collocations, batches[0]).select(F.lit(batches[0]).alias("batch"), *PAIR_KEY, F.lit(0).alias("c12"), F.lit(0).alias("records"), F.lit(True).alias("was_kept"))
                changes = changes.unionByName(before)
                ranked_after = touched.select(F.lit(batches[-1]).cast("bigint").alias("batch"), "decade").distinct()
            decades = F.broadcast(touched.select("decade").distinct())
            ranked, moved = collocations_after(changes.join(decades, "decade", "left_semi"), list(batches), ranked_after, *self.thresholds, self.log_changes)
            if moved is not None:
                self.log.write_each(moved.select("batch", F.to_date(F.timestamp_micros("batch")).alias("arrival_date"), *PAIR_KEY,
                                                 F.when(F.col("kept"), "entered").otherwise("left").alias("change"), "npmi"))
            for batch in batches[-1:] if self.log_changes else batches:
                own = F.col("batch") == batch
                replace_decades(self.collocations, ranked.where(own), ranked_after.where(own), batch)
        finally:
            touched.unpersist()

    def unscored_batches(self) -> list[int]:
        """Merged batches whose decades may not all be rescored yet, oldest first: those of the last rescoring and all after it."""
        safe = self.collocations.arrivals()[-2:-1]
        return [batch for batch in self.pairs.known_batches() if [batch] > safe]

    def run(self, lines: DataFrame, interval: dt.timedelta = BATCH_INTERVAL) -> DataFrame:
        """Merge what arrived since the last run and return the collocations."""
        self.pairs.merge_all(lines, interval)
        batches = self.unscored_batches()
        for i in range(0, len(batches), BATCHES_AT_ONCE):
            self.refresh(*batches[i:i + BATCHES_AT_ONCE])
        return self.current()

    def withdraw_copies(self, lines: DataFrame) -> DataFrame:
        """Take back values delivered more than once and return the corrected collocations."""
        self.pairs.withdraw_copies(lines)
        self.refresh(WITHDRAWALS)
        return self.current()

    def changes(self) -> DataFrame:
        """arrival_date, decade, w1, w2, change (entered or left) and npmi of every logged change."""
        return self.log.newest("batch").drop("batch", "attempt")

    def current(self) -> DataFrame:
        return current_collocations(self.collocations)


def incremental_collocations(spark: SparkSession, tables_dir: str, root: str | None = None,
                             interval: dt.timedelta = BATCH_INTERVAL) -> DataFrame:
    """Collocations after merging every arrival batch, each batch rescoring only its decades."""
    upkeep = CollocationUpkeep(spark, root or scratch_path(spark, "incremental"), read_stop_words(spark, tables_dir))
    return upkeep.run(read_ngram_lines(spark, tables_dir), interval)


def daily_collocation_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """For each day (UTC) of arrivals, the pairs that became collocations and those that ceased to be."""
    upkeep = CollocationUpkeep(spark, root or scratch_path(spark, "daily-changes"), read_stop_words(spark, tables_dir), log_changes=True)
    upkeep.run(read_ngram_lines(spark, tables_dir), dt.timedelta(days=1))
    return upkeep.changes()


def withdraw_resent_values(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Collocations of all raw values, corrected by withdrawing those that were delivered more than once."""
    upkeep = CollocationUpkeep(spark, root or scratch_path(spark, "withdrawals"), read_stop_words(spark, tables_dir))
    lines = read_ngram_lines(spark, tables_dir)
    upkeep.run(lines, dt.timedelta(days=3650))
    return upkeep.withdraw_copies(lines)


# Reference SQL (DuckDB). ------------------------------------------------------------

def _without_copies_sql() -> str:
    from collospark.plans.ingest import EXTRACT_COLLOCATIONS_FROM_LINES_SQL
    once = """WITH arrivals AS (SELECT * FROM ngram_lines
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY arrived_at, record_id) = 1),"""
    return once + EXTRACT_COLLOCATIONS_FROM_LINES_SQL.strip().removeprefix("WITH").replace("FROM ngram_lines", "FROM arrivals")


WITHDRAW_RESENT_VALUES_SQL = _without_copies_sql()
