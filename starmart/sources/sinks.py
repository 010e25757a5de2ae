"""Sinks and shared storage locations.

Nothing here uses a machine-local folder: job state goes under the session's
``spark.checkpoint.dir`` (a shared folder on a cluster) or, when that is unset,
under the warehouse directory, which a cluster also keeps on shared storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def state_root(spark: SparkSession) -> str:
    """Shared folder for job state: the checkpoint dir, else ``<warehouse>/_starmart_state``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starmart_state"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the configured dir, else set one under state_root."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = state_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_key(*parts: str) -> str:
    """Short stable name for a job's state, derived from its input locations."""
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def write_parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the Parquet directory at ``path`` with ``df``; return the rows written.

    The count is observed on the write itself, so no second pass runs.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_text_line(spark: SparkSession, text: str, path: str) -> None:
    """Write ``text`` followed by one newline as the only content of a text output."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
