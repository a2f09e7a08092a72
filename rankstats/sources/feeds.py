"""Readers for the landed feed tables under their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankstats.schemas import FEEDS

#: The most files that a micro-batch takes: one number for all feeds, or one for each by its name.
FilesPerTrigger = int | dict[str, int] | None


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed feed under its fixed schema; column pruning and filters reach the Parquet reader."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}")
    return spark.read.schema(FEEDS[name]).parquet(feed_path(root, name))


def stream_feed(spark: SparkSession, landing: str, name: str, max_files_per_trigger: FilesPerTrigger = None) -> DataFrame:
    """The same feed as a stream of files landing under ``landing/<name>``."""
    reader = spark.readStream.schema(FEEDS[name])
    if isinstance(max_files_per_trigger, dict):
        max_files_per_trigger = max_files_per_trigger.get(name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing.rstrip('/')}/{name}")
