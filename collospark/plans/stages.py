"""Committed stage outputs in a run folder, so a stopped run can resume.

Each stage writes into a fresh attempt folder and is committed afterwards by a
small marker naming that attempt. A stage counts as complete only when its
marker exists. An attempt that was stopped half way has no marker: it is never
read, and the stage is written again into a new attempt, so no row of a
partial attempt can reach a later stage or appear twice. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from collospark.sources.stage_files import read_stage_table, write_stage_table

_MARKER_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


class StageStore:
    """Stage outputs of one run, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, str] = {}

    def _marker(self, stage: str) -> str:
        return f"{self.root}/{stage}/_committed"

    def committed(self, stage: str) -> str | None:
        """Path of the committed attempt of ``stage``, or None if the stage is not complete."""
        if stage in self._known:
            return self._known[stage]
        if not path_exists(self.spark, self._marker(stage) + "/_SUCCESS"):
            return None
        rows = self.spark.read.schema(_MARKER_SCHEMA).text(self._marker(stage)).collect()
        names = sorted(r["value"] for r in rows if r["value"])
        if not names:
            return None
        self._known[stage] = f"{self.root}/{stage}/{names[0]}"
        return self._known[stage]

    def is_complete(self, stage: str) -> bool:
        return self.committed(stage) is not None

    def commit(self, stage: str, attempt: str) -> None:
        marker = self.spark.createDataFrame([(attempt,)], _MARKER_SCHEMA).coalesce(1)
        # A marker that an earlier run left half written gains a second line; every line names a whole attempt.
        marker.write.mode("append").text(self._marker(stage))
        self._known[stage] = f"{self.root}/{stage}/{attempt}"

    def write(self, stage: str, df: DataFrame, fmt: str = "parquet", text_stage: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new attempt of ``stage`` and commit it; returns the attempt path."""
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{stage}/{attempt}"
        if fmt == "text":
            write_stage_table(df, path, text_stage or stage)
        else:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        self.commit(stage, attempt)
        return path

    def read(self, stage: str, fmt: str = "parquet", text_stage: str | None = None) -> DataFrame:
        path = self.committed(stage)
        if path is None:
            raise FileNotFoundError(f"stage {stage} has no committed output under {self.root}")
        if fmt == "text":
            return read_stage_table(self.spark, path, text_stage or stage)
        return self.spark.read.parquet(path)
