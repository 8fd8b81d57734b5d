"""Ranking rows within groups without sending a whole group to one task.

A window partitioned by decade would hand an entire decade, possibly most of
the corpus, to a single task. ``number_within_groups`` instead range-sorts the
rows across all tasks, tags each row with its place in its task, and adds the
number of rows of the same group held by earlier tasks. That offset table has
at most one row per (task, group) block.

``top_k_within_groups`` is for a cut at a fixed k: ``row_number() <= k`` lets
Spark keep only the first k rows of every group in each map task before the
shuffle, so each group's final task sees at most k rows per map task.

``number_within_lists`` numbers rows that stand in several lists of their group at once,
and sorts each row only once for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collospark.operators.joins import join_small
from collospark.session import materialize, scratch_path


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                         name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based row number of each row within its group, by ``order_cols``.

    ``order_cols`` must make the order total within a group, so the numbering is
    deterministic. The sorted, tagged rows are written once to the checkpoint
    folder, so both passes over them see the same tags, even after a lost task.
    """
    spark = df.sparkSession
    sorted_rows = df.orderBy(*[F.col(c) for c in group_cols], *order_cols)
    tagged = sorted_rows.withColumn("_row_id", F.monotonically_increasing_id())
    tagged = materialize(tagged, scratch_path(spark, "ranked"))
    tagged = tagged.withColumn("_task", F.shiftright(F.col("_row_id"), 33))
    blocks = (tagged.groupBy(*group_cols, "_task")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")))
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    blocks = blocks.select(*group_cols, "_task", "_before", "_first_id")
    numbered = join_small(tagged, blocks, [*group_cols, "_task"])
    position = (F.col("_before") + F.col("_row_id") - F.col("_first_id") + 1).cast("int")
    return numbered.withColumn(name, position).drop("_row_id", "_task", "_before", "_first_id")


def _places_in_task(group: str, lists: str):
    """Append the task's number and each row's places in its lists, counted within the task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            sizes = batch.column(lists).value_lengths().to_numpy(zero_copy_only=False)
            entries = pd.DataFrame({"group": np.repeat(batch.column(group).to_numpy(zero_copy_only=False), sizes),
                                    "list": batch.column(lists).flatten().to_numpy(zero_copy_only=False)})
            grouped = entries.groupby(["group", "list"], sort=False)
            rows = grouped.size()
            before = np.array([seen[key] for key in rows.index], dtype=np.int64)
            places = before[grouped.ngroup()] + grouped.cumcount().to_numpy() + 1
            seen.update(rows.to_dict())
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield (batch.append_column("_task", pa.array(np.full(len(batch), task, dtype=np.int32)))
                   .append_column("_places", pa.ListArray.from_arrays(pa.array(ends), pa.array(places, pa.int64()))))

    return count


def number_within_lists(df: DataFrame, group: str, lists: str, order_cols: list[Column], name: str = "position") -> DataFrame:
    """Replace the array ``lists`` by structs (list, ``name``): the row's 1-based number in each of its lists within ``group``.

    ``order_cols`` must make the order total within a group. Rows in no list are dropped. The sorted
    rows are written once to the checkpoint folder; ``group`` and the entries of ``lists`` must not be null.
    """
    sorted_rows = df.where(F.size(lists) > 0).orderBy(F.col(group), *order_cols)
    added = [T.StructField("_task", T.IntegerType()), T.StructField("_places", T.ArrayType(T.LongType()))]
    placed = materialize(sorted_rows.mapInArrow(_places_in_task(group, lists), T.StructType([*sorted_rows.schema.fields, *added])),
                         scratch_path(df.sparkSession, "ranked"))
    entries = placed.select(group, "_task", F.explode(F.arrays_zip(F.col(lists).alias("list"), F.col("_places").alias("place"))).alias("e"))
    held = entries.groupBy(group, "e.list", "_task").agg(F.max("e.place").alias("_rows"))
    earlier = Window.partitionBy(group, "list").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    before = held.groupBy(group, "_task").agg(F.map_from_entries(F.collect_list(F.struct("list", "_before"))).alias("_before"))
    before = materialize(before, scratch_path(df.sparkSession, "ranked-before"))
    numbered = F.zip_with(lists, "_places", lambda item, place: F.struct(
        item.alias("list"), (place + F.element_at("_before", item)).cast("int").alias(name)))
    return join_small(placed, before, [group, "_task"]).withColumn(lists, numbered).drop("_task", "_places", "_before")


def top_k_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                        name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group by ``order_cols`` and number them 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
