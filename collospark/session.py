"""Session settings and shared scratch storage for collocation jobs.

Every job in this package is a plain DataFrame plan; the settings below are the
ones that matter for it at scale: adaptive execution (to coalesce small shuffle
partitions, split skewed join partitions and switch joins to broadcast at run
time), a UTC session clock and a reliable checkpoint folder on shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a collocation run relies on; applied by ``build_session`` and
# recommended for ``spark-submit`` on a cluster.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "collospark",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is.
    Only a local session without it (a test on one machine) gets a fresh local
    folder; a cluster without it is refused, as its machines share no local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that driver and executors share")
    local = tempfile.mkdtemp(prefix="collospark-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the checkpoint folder for one job's written tables."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/collospark/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a frame that reads it back.

    This cuts the lineage at a table on shared storage, so a lost executor costs
    a re-read instead of a recomputation from the raw corpus, and it gives the
    planner exact sizes for the steps that follow.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")
