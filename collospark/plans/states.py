"""Collocations as they stood after each of several batches, scored together.

A batch changes few counts but moves every score of its decades, so rescoring them batch
by batch goes through all their pairs each time. Here a pair has one row for each run of
batches over which its own count stays the same; the counts of its words and its scores
after each of those batches travel in arrays, so the joins and sums are done once for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.expressions import NPMI_UNIT_SCALE, npmi, npmi_units
from collospark.operators.joins import join_small
from collospark.operators.selection import kept_test, order_collocations
from collospark.session import materialize, scratch_path

PAIR_KEY = ["decade", "w1", "w2"]


def place_of(batch: Column, batches: list[int]) -> Column:
    """The place in ``batches`` from which a change counts; that of earlier ones is 0, that of later ones past the end."""
    return sum(((batch > b).cast("int") for b in batches if b >= 0), F.lit(0))


def counts_after(changes: DataFrame, batches: list[int]) -> DataFrame:
    """Each pair's count ``c12`` after the batches at places ``start`` to ``until`` - 1, null where it has no record.

    ``changes`` holds what each batch added. Arrivals count up to their batch; a negative
    batch is no arrival and sees all changes. ``c12_before`` is the count before ``start``, null at the first place.
    """
    placed = changes.withColumn("start", place_of(F.col("batch"), batches)).where(F.col("start") < len(batches))
    by_place = Window.partitionBy(*PAIR_KEY).orderBy("start")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Several rows may share the first place only; the last of them has their sums, the others span no batch.
    sums = placed.select(*PAIR_KEY, "start", F.lead("start", 1, len(batches)).over(by_place).alias("until"), F.max("was_kept").over(so_far).alias("was_kept"),
                         *[F.sum(c).over(so_far).alias(f"all_{c}") for c in ("c12", "records")], "c12", "records").where("start < until")
    earlier = (F.col("start") > 0) & (F.col("all_records") > F.col("records"))
    return sums.select(*PAIR_KEY, "start", "until", "was_kept", F.when(F.col("all_records") > 0, F.col("all_c12")).alias("c12"),
                       F.when(earlier, F.col("all_c12") - F.col("c12")).alias("c12_before"))


def totals_after(changes: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    """Per key ``name``, an array of the sum of ``change`` after each batch."""
    sums = changes.groupBy(*keys).agg(*[F.sum(F.when(F.col("start") <= i, F.col("change"))).cast("bigint").alias(f"t{i}") for i in range(size)])
    return sums.select(*keys, F.array(*[F.col(f"t{i}") for i in range(size)]).alias(name))


def scores_after(pairs: DataFrame, size: int, work: str) -> DataFrame:
    """decade, w1, w2, start, until, was_kept and ``npmi``: the scores from the batch before ``start``, if there is one, to the last."""
    grown = pairs.withColumn("change", F.coalesce("c12", F.lit(0)) - F.coalesce("c12_before", F.lit(0)))
    firsts, seconds = (totals_after(grown, ["decade", w], size, c).persist() for w, c in (("w1", "c1"), ("w2", "c2")))
    ends = F.inline(F.array(F.struct("start", F.lit(1).alias("change")), F.struct(F.col("until").alias("start"), F.lit(-1).alias("change"))))
    sizes = totals_after(pairs.where("c12 is not null").select("decade", ends).groupBy("decade", "start").agg(F.sum("change").alias("change")), ["decade"], size, "n").persist()
    try:
        counted = join_small(join_small(pairs, firsts, ["decade", "w1"]), seconds, ["decade", "w2"])
        counted = join_small(counted, sizes, "decade")
        count = F.when(F.col("start") > 0, F.array("c12_before")).otherwise(F.array().cast("array<bigint>"))
        counts = F.concat(count, F.array_repeat("c12", F.col("until") - F.col("start")))
        since = [F.slice(c, F.greatest("start", F.lit(1)), F.size(counts)).alias(c) for c in ("n", "c1", "c2")]
        score = F.transform(F.arrays_zip(counts.alias("c12"), *since), lambda at: npmi(at["c12"], at["n"], at["c1"], at["c2"]))
        return materialize(counted.select(*PAIR_KEY, "start", "until", "was_kept", score.alias("npmi")), f"{work}/scores")
    finally:
        firsts.unpersist()
        seconds.unpersist()
        sizes.unpersist()


def collocations_after(changes: DataFrame, batches: list[int], touched: DataFrame, min_npmi: float, rel_min_npmi: float,
                       log_changes: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """The ranked collocations after each batch in ``touched`` of its decades there, and the pairs that any batch made or unmade one.

    ``changes`` has batch, decade, w1, w2, c12, records and was_kept, true for a pair that was a
    collocation before the first batch; ``touched`` has batch and decade. Both results carry ``batch``;
    the second one, only built with ``log_changes``, has the score after the batch and ``kept``.
    """
    size, work = len(batches), scratch_path(changes.sparkSession, "rescored-decades")
    scores = scores_after(materialize(counts_after(changes, batches), f"{work}/pairs"), size, work)
    place = F.explode(F.sequence("start", F.col("until") - 1)).alias("place")
    at = F.col("place") - F.greatest(F.col("start") - 1, F.lit(0))
    rows = scores.select("*", place).select(*PAIR_KEY, "place", "was_kept", F.get("npmi", at).alias("npmi"), F.when(at > 0, F.get("npmi", at - 1)).alias("npmi_before"))
    units = rows.groupBy("decade", "place").agg(F.coalesce(F.sum(npmi_units("npmi")), F.lit(0)).alias("units"))
    totals = units.select("decade", "place", (F.col("units") / F.lit(float(NPMI_UNIT_SCALE))).alias("npmi_total"))
    totals = materialize(totals.withColumn("total_before", F.lag("npmi_total").over(Window.partitionBy("decade").orderBy("place"))), f"{work}/totals")
    kept = kept_test(min_npmi, rel_min_npmi)
    batch = F.get(F.array(*[F.lit(b).cast("bigint") for b in batches]), F.col("place")).alias("batch")
    judged = join_small(rows, totals, ["decade", "place"])
    wanted = F.broadcast(touched.select("batch", "decade"))
    ranked = order_collocations(judged.where(kept).select(batch, "decade", "npmi", "w1", "w2").join(wanted, ["batch", "decade"], "left_semi"), group_cols=["batch", "decade"])
    if not log_changes:
        return ranked, None
    before = F.when(F.col("place") == 0, F.coalesce("was_kept", F.lit(False))).otherwise(kept_test(min_npmi, rel_min_npmi, "npmi_before", "total_before"))
    return ranked, judged.where(kept != before).select(batch, *PAIR_KEY, "npmi", kept.alias("kept"))
