"""The domain tables of one feed folder, derived lazily from the landed feeds.

Every property is a lazy DataFrame; nothing runs until a report is collected or written. The same property is built
once per ``Warehouse`` object, so a report combining several tables shares their plans (and Spark reuses identical
exchanges within one query).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.time import ntz

from rankstats.operators import loads, names
from rankstats.session import configure
from rankstats.sources.feeds import read_feed


class Warehouse:
    """Domain tables of the feeds under ``root``; with ``as_of``, only files landed by then are seen."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime | None = None):
        self.spark = configure(spark)
        self.root = root
        self.as_of = as_of

    def feed(self, name: str) -> DataFrame:
        df = read_feed(self.spark, self.root, name)
        if self.as_of is not None and "landed_at" in df.columns:
            df = df.filter(F.col("landed_at") <= ntz(self.as_of))
        return df

    # -- loads ---------------------------------------------------------------------------------------------------
    @cached_property
    def game_keys(self) -> DataFrame:
        return self.feed("game_keys")

    @cached_property
    def league_load(self) -> loads.Load:
        return loads.league_board_load(self.feed("league_entries"))

    @cached_property
    def x_load(self) -> loads.Load:
        return loads.x_month_load(self.feed("x_pages"), self.game_keys)

    @cached_property
    def fest_load(self) -> loads.Load:
        return loads.fest_load(self.feed("fest_feed"))

    @cached_property
    def schedule_load(self) -> loads.Load:
        return loads.schedule_load(self.feed("schedule_feed"), self.feed("legacy_schedule_feed"), self.game_keys)

    @cached_property
    def fest_schedule_load(self) -> loads.Load:
        return loads.fest_schedule_load(self.feed("fest_schedule_feed"))

    @cached_property
    def catalog_load(self) -> loads.Load:
        return loads.catalog_setup(self.feed("weapon_catalog"), self.game_keys)

    @cached_property
    def missing_load(self) -> loads.Load:
        return loads.missing_slot_marking(self.feed("fetch_log"))

    # -- tables --------------------------------------------------------------------------------------------------
    @property
    def league(self) -> DataFrame:
        return self.league_load.rows

    @property
    def league_slots(self) -> DataFrame:
        """Loaded league slots (one column, ``start_time``), found without ranking duplicate rows."""
        return self.league_load.loaded_keys.select("start_time")

    @property
    def x(self) -> DataFrame:
        return self.x_load.rows

    @property
    def fest(self) -> DataFrame:
        return self.fest_load.rows

    @property
    def schedules(self) -> DataFrame:
        return self.schedule_load.rows

    @property
    def fest_schedules(self) -> DataFrame:
        return self.fest_schedule_load.rows

    @property
    def weapons(self) -> DataFrame:
        return self.catalog_load.rows

    @property
    def missing_slots(self) -> DataFrame:
        return self.missing_load.rows

    @cached_property
    def known_names(self) -> DataFrame:
        return names.known_name_upsert(None, self.x_load.sightings.unionByName(self.fest_load.sightings))

    @cached_property
    def latest_names(self) -> DataFrame:
        return names.latest_names(self.known_names)
