"""Session settings every job relies on, and the shared work folder.

All timestamps in the tables are UTC wall time without a zone, so the session time zone is pinned to UTC before
any epoch value is converted. Adaptive execution stays on so that shuffle partitions are coalesced and skewed join
partitions are split at run time. They are coalesced to small ones: a compressed megabyte takes ten or more once it is
sorted and grouped, and tasks that outgrow their share of memory write all of that to disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
#: Set only where the session has no value of its own.
_DEFAULT_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the jobs depend on and make sure a checkpoint folder exists."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; on a single machine, a private temporary one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="rankstats-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for tables written by one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/rankstats/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so that lost executors cost no recomputation.

    Its files are encoded and compressed, which checkpoints aren't.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
