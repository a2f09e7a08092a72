"""Stored tables on Parquet: idempotent appends, partitions and buckets that are replaced alone, versioned tables.

There is no table format with ``MERGE`` here, so the store assumes one writer per table and gets its guarantees from
the commit protocol of Spark's file writer (a failed job leaves no committed files) plus explicit keys:

* ``append_new``  appends only rows whose primary key is not stored yet, so a replayed or retried batch adds nothing;
* ``replace_partitions``  rewrites only the partitions a batch touches (dynamic partition overwrite);
* ``merge``  rewrites only the buckets of players (or other keys) that a batch touches;
* ``materialize``  writes a derived table under a version id and reuses it while the version is unchanged.

Fact tables are partitioned by month or fest, so readers and appends scan only the ones they need. Tables that are read
by key lie in buckets by the key's hash, so one player's rows are found in one bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankstats.functions.time import format_time
from rankstats.schemas import TABLE_KEYS, TABLES

MONTH = "date_format(start_time, 'yyyy-MM')"
DAY = "date_format(start_time, 'yyyy-MM-dd')"
#: Each partitioned table's partition column and its value. Rows with equal keys have equal values. Per-slot derived
#: tables are replaced one day of slots at a time, so a late file rewrites at most twelve slots of them.
PARTITIONING = {
    "league_rankings": ("month", MONTH),
    "x_rankings": ("month", MONTH),
    "splatfest_rankings": ("fest", "concat(region, '-', splatfest_id)"),
    "x_landed_pages": ("board_month", "format_string('%04d-%02d', year, month)"),
    "x_monthly_digests": ("month", MONTH),
    "league_group_rankings": ("day", DAY),
    "league_slot_digests": ("day", DAY),
    "league_month_bests": ("month", MONTH),
    "x_month_bests": ("month", MONTH),
    "x_month_champions": ("month", MONTH),
}
#: Tables in buckets, and the column that deals their rows to these.
BUCKETED = {
    "player_known_names": "player_id",
    "latest_player_names": "player_id",
    "player_rows": "player_id",
    "name_pieces": "piece",
}
BUCKETS = 16


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class TableStore:
    """The tables under a root folder. ``buckets`` is fixed for the life of a store: about one file each."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def read(self, name: str, schema=None) -> DataFrame:
        """The stored rows; a table with no data yet reads as empty under its schema."""
        if name in BUCKETED:
            return self.read_buckets(name, range(self.buckets))
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema or TABLES.get(name)
        current = self._current(name)
        if current is None and (not self.exists(name) or self._half_written(name)):
            if schema is None:
                raise ValueError(f"table {name!r} has no data and no schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        path = current or self.path(name)
        df = reader.option("basePath", path).parquet(path)
        return df.select(*schema.fieldNames()) if schema is not None else df

    # -- partitions ------------------------------------------------------------------------------------------------
    def read_partitions(self, name: str, values: list[str]) -> DataFrame:
        """Rows of some partitions of a table; only those are scanned."""
        column, schema = PARTITIONING[name][0], TABLES[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        # The schema is given, since a table without rows has no files to tell it.
        stored = self.spark.read.schema(f"{schema.toDDL()}, {column} string").parquet(self.path(name))
        return stored.filter(F.col(column).isin(values)).select(*schema.fieldNames())

    def read_month(self, name: str, month) -> DataFrame:
        """Rows of one month from a month-partitioned table."""
        if PARTITIONING.get(name) != ("month", MONTH):
            raise ValueError(f"table {name!r} is not partitioned by month")
        return self.read_partitions(name, [month.strftime("%Y-%m")])

    def partitions_of(self, name: str, rows: DataFrame) -> list[str]:
        """The partitions that some rows belong to."""
        return sorted(r[0] for r in rows.select(F.expr(PARTITIONING[name][1])).distinct().collect() if r[0] is not None)

    def _partitioned(self, name: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
        if name == "rejects":
            return df, ["feed", "epoch"]
        if name not in PARTITIONING:
            return df, []
        column, value = PARTITIONING[name]
        out = df.withColumn(column, F.expr(value))
        # Rows of a partition go to as few files as their size asks for; large partitions are split over several tasks.
        return out.hint("rebalance", column), [column]

    def append_new(self, name: str, batch: DataFrame, key: list[str] | None = None) -> DataFrame:
        """Append the batch rows whose key is new; the batch must already hold one row per key."""
        key = key or TABLE_KEYS[name]
        new = batch.select(*(TABLES[name].fieldNames() if name in TABLES else batch.columns))
        if self.exists(name):
            stored = self.read_partitions(name, self.partitions_of(name, new)) if name in PARTITIONING else self.read(name)
            same = [F.col(f"_stored.{k}").eqNullSafe(F.col(f"_new.{k}")) for k in key]
            new = new.alias("_new").join(stored.select(*key).alias("_stored"), same, "left_anti")
        df, parts = self._partitioned(name, new)
        df.write.mode("append").partitionBy(*parts).parquet(self.path(name))
        return new

    def replace_partitions(self, name: str, df: DataFrame, touched: list[str] = ()) -> None:
        """Overwrite only the partitions present in ``df``, and empty those of ``touched`` that have no rows there."""
        out, parts = self._partitioned(name, df.select(*TABLES[name].fieldNames(), *(["epoch"] if name == "rejects" else [])))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(
            self.path(name)
        )
        gone = sorted(set(touched) - set(self.partitions_of(name, df))) if touched else []
        for value in gone:
            # Dynamic overwrite leaves partitions without new rows alone, so they are written as empty ones.
            empty = self.spark.createDataFrame([], TABLES[name]).coalesce(1)
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{parts[0]}={value}")

    # -- buckets ---------------------------------------------------------------------------------------------------
    def _bucket(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _copies(self, name: str) -> dict[int, str]:
        """The current copy of each bucket that has been written."""
        return {r.bucket: r.copy for r in self.read(f"{name}_copies", "bucket int, copy string").collect()}

    def read_buckets(self, name: str, buckets) -> DataFrame:
        """Rows of some buckets; the files of the others are not opened."""
        copies = self._copies(name)
        paths = [f"{self.path(name)}/bucket={b}/copy={copies[b]}" for b in buckets if b in copies]
        if not paths:
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(*paths).filter(F.col(BUCKETED[name]).isNotNull())

    def read_keys(self, name: str, keys: list[str]) -> DataFrame:
        """Rows of some keys of a table in buckets, from those buckets alone."""
        own = self.spark.createDataFrame([(k,) for k in keys], "key string").select(self._bucket("key")).distinct()
        return self.read_buckets(name, [r[0] for r in own.collect()]).filter(F.col(BUCKETED[name]).isin(keys))

    def buckets_of(self, name: str, rows: DataFrame) -> list[int]:
        """The buckets that some rows belong to."""
        return sorted(r[0] for r in rows.filter(F.col(BUCKETED[name]).isNotNull()).select(self._bucket(BUCKETED[name])).distinct().collect())

    def merge(self, name: str, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], touched: list[int] | None = None) -> list[int]:
        """Replace each touched bucket by ``combine(its stored rows, changes)``; returns the touched buckets.

        By default these are the buckets of the changes' keys. A bucket has two copies that take turns. The new ones
        are written beside the current ones and become current together, when the list of copies is replaced: a run
        that stops before that has changed nothing.
        """
        touched = self.buckets_of(name, changes) if touched is None else touched
        if not touched:
            return []
        copies = self._copies(name)
        spare = {b: "b" if copies.get(b) == "a" else "a" for b in touched}
        merged = combine(self.read_buckets(name, touched), changes).select(*TABLES[name].fieldNames())
        # A bucket without rows gets one without a key, so that its older copy is replaced too.
        own = self.spark.createDataFrame(list(spare.items()), "bucket int, copy string")
        out = own.join(merged.withColumn("bucket", self._bucket(BUCKETED[name])), "bucket", "left")
        # In order of the key, so that a lookup skips most of a bucket's file too.
        out = out.sortWithinPartitions("bucket", "copy", BUCKETED[name])
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "copy").parquet(self.path(name))
        self.overwrite(f"{name}_copies", self.spark.createDataFrame(list((copies | spare).items()), "bucket int, copy string").coalesce(1))
        return touched

    # -- tables replaced as a whole --------------------------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a whole table. Two copies take turns, so the last complete one stays readable until the next is."""
        spare = "b" if (self._current(name) or "").endswith("/copy-a") else "a"
        df.write.mode("overwrite").parquet(f"{self.path(name)}/copy-{spare}")

    def _half_written(self, name: str) -> bool:
        """Whether the first copy of a table was never finished."""
        return _exists(self.spark, f"{self.path(name)}/copy-a")

    def _current(self, name: str) -> str | None:
        """The folder of the newest complete copy of a table that is replaced as a whole."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        done = {}
        for copy in ("a", "b"):
            marker = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/copy-{copy}/_SUCCESS")
            system = marker.getFileSystem(conf)
            if system.exists(marker):
                done[system.getFileStatus(marker).getModificationTime()] = f"{self.path(name)}/copy-{copy}"
        return done[max(done)] if done else None

    # -- versioned derived tables ----------------------------------------------------------------------------------
    def _pointer(self, name: str) -> str:
        return f"{self.path(name)}/_version"

    def current_version(self, name: str) -> str | None:
        if not _exists(self.spark, self._pointer(name)):
            return None
        row = self.spark.read.text(self._pointer(name)).first()
        return row[0] if row else None

    def materialize(self, name: str, df: DataFrame, version: str) -> DataFrame:
        """Persist ``df`` under ``version`` unless that version is already stored; return the stored table."""
        target = f"{self.path(name)}/v={version}"
        if self.current_version(name) != version or not _exists(self.spark, target):
            df.write.mode("overwrite").parquet(target)
            self.spark.createDataFrame([(version,)], "v string").coalesce(1).write.mode("overwrite").text(self._pointer(name))
        return self.spark.read.parquet(target)


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A version id of input files: their names, sizes and modification times, listed and hashed by Spark."""
    present = [p for p in paths if _exists(spark, p)]
    if not present:
        return "absent"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(present)
    hashes = files.agg(F.count("*"), *(F.sum(F.xxhash64("path", "length", "modificationTime", F.lit(i)).cast("decimal(38, 0)")) for i in (0, 1)))
    return hashlib.sha1(repr((present, tuple(hashes.first()))).encode()).hexdigest()[:16]


def export_json(df: DataFrame, path: str, key: str | None = None) -> None:
    """Write results as JSON: timestamps as ``yyyy-MM-dd HH:mm:ss`` text, ratings as numbers.

    With ``key``, the rows become one document keyed by that column (for small indexes such as weapon groupings).
    """
    out = df
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t.startswith("timestamp"):
            out = out.withColumn(f.name, format_time(f.name))
        elif t.startswith("decimal"):
            out = out.withColumn(f.name, F.col(f.name).cast("double"))
    if key is not None:
        rest = [c for c in out.columns if c != key]
        out = out.agg(
            F.map_from_entries(F.collect_list(F.struct(F.col(key).cast("string"), F.struct(*rest)))).alias("doc")
        ).select(F.to_json("doc").alias("value"))
        out.coalesce(1).write.mode("overwrite").text(path)
    else:
        out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
