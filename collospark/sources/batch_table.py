"""Parquet tables that grow by batches of rows, written so that a batch may be repeated.

Each write goes to a folder named for its batch and the time of the attempt, two
columns that come back when the table is read. A batch that was stopped, or that a
stream replays, is simply written again: readers take the newest attempt of each
group of rows that is replaced as a whole. Nothing is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collospark.plans.stages import path_exists


class BatchTable:
    """Rows of ``schema`` under ``root``, with their ``batch`` and ``attempt``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType.fromDDL(schema)

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/batch={batch}/attempt={time.time_ns()}")

    def write_each(self, rows: DataFrame) -> None:
        """Write the rows of many batches, told apart by their ``batch``, in one pass.

        A write that stops half way may leave some batches and not others, whatever their order.
        """
        named = rows.select(*self.schema.fieldNames(), "batch", F.lit(time.time_ns()).alias("attempt"))
        named.write.mode("append").partitionBy("batch", "attempt").parquet(self.root)

    def arrivals(self) -> list[int]:
        """The batches with rows, oldest first, without those of negative numbers."""
        if not path_exists(self.spark, self.root):
            return []
        return [r["batch"] for r in self.read().where("batch >= 0").select("batch").distinct().orderBy("batch").collect()]

    def read(self) -> DataFrame:
        """All rows of all attempts."""
        full = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.LongType())])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.root)

    def newest(self, group: str, rows: DataFrame | None = None) -> DataFrame:
        """Of ``rows`` (default: all) those of the newest attempt that wrote their ``group``, a column of few values such as ``batch``.

        The attempts are looked up at once, so folders that hold only replaced rows are never read for the result.
        """
        rows = self.read() if rows is None else rows
        last = rows.groupBy(group).agg(F.max("attempt").alias("attempt"))
        found = last.collect()
        current = rows.where(F.col("attempt").isin({r["attempt"] for r in found}))
        return current.join(F.broadcast(self.spark.createDataFrame(found, last.schema)), [group, "attempt"], "left_semi")
