"""Rebuilding all stored tables from the landed feeds, as after a lost store or a changed rule.

Each rebuild fills a store of its own, a generation. The report written at the end names the generation, and readers
follow the newest complete report: until then, or if the rebuild fails, they keep reading the tables before it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.plans import stored
from rankstats.sources.tables import TableStore

REPORT = "generation string, table_name string, rows bigint, latest timestamp_ntz"
#: Each reported table: its name in the store, and the column that tells how recent it is.
REBUILT = {
    "weapons": ("weapons", None),
    "weapon_names": ("locale_weapons", None),
    "league_schedules": ("league_schedules", "start_time"),
    "fest_schedules": ("splatfest_schedules", "start_time"),
    "league_rankings": ("league_rankings", "start_time"),
    "league_compositions": ("league_group_rankings", "start_time"),
    "missing_slots": ("missing_league_rankings", "start_time"),
    "x_rankings": ("x_rankings", "start_time"),
    "fest_rankings": ("splatfest_rankings", None),
    "known_names": ("player_known_names", "last_used"),
    "latest_names": ("latest_player_names", None),
    "monthly_battles": ("monthly_league_battle_schedules", "start_time"),
}


def current_store(spark: SparkSession, root: str) -> TableStore | None:
    """The tables of the last complete rebuild under ``root``, if there is one."""
    last = TableStore(spark, root).read("rebuilds", _report_schema(spark)).select("generation").first()
    return TableStore(spark, f"{root.rstrip('/')}/{last[0]}") if last else None


def _report_schema(spark: SparkSession):
    return spark.createDataFrame([], REPORT).schema


def full_rebuild_job(spark: SparkSession, feeds: str, root: str) -> DataFrame:
    """Build every table anew from all landed feeds, then switch to them; returns each table's size and latest time."""
    generation = f"generation-{uuid.uuid4().hex[:12]}"
    store = TableStore(spark, f"{root.rstrip('/')}/{generation}")
    for load in (
        stored.catalog_setup,
        stored.schedule_load,
        stored.fest_schedule_load,
        stored.league_board_load,
        stored.missing_slot_marking,
        stored.x_month_load,
        stored.fest_load,
        stored.monthly_battle_registration,
    ):
        load(spark, feeds, store)
    names = stored.locale_completion(spark, feeds, store)

    def described(table: str) -> DataFrame:
        name, time = REBUILT[table]
        rows = names if name == "locale_weapons" else store.read(name)
        latest = F.max(time) if time else F.lit(None)
        return rows.agg(F.count("*").alias("rows"), latest.cast("timestamp_ntz").alias("latest")).select(
            F.lit(generation).alias("generation"), F.lit(table).alias("table_name"), "rows", "latest"
        )

    reports = TableStore(spark, root)
    reports.overwrite("rebuilds", reduce(DataFrame.unionByName, map(described, REBUILT)))
    return reports.read("rebuilds", _report_schema(spark)).drop("generation")
