"""Loads and reports that keep what they make: each runs on a store, writes its tables and returns the stored rows.

Without a store a fresh one is made in the shared checkpoint folder. Appends add new keys only, names are merged and
all other tables are replaced by partition, so running a load again on the same store changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.operators import loads, usage
from rankstats.plans import jobs, reports
from rankstats.plans.warehouse import Warehouse
from rankstats.session import work_dir
from rankstats.sources.tables import TableStore


def _store(spark: SparkSession, store: TableStore | None, purpose: str) -> TableStore:
    return store or TableStore(spark, work_dir(spark, purpose))


def _append(store: TableStore, name: str, load: loads.Load) -> DataFrame:
    """Append a load's new keys and quarantine what it rejects."""
    with load.ranked_once() as ranked:
        jobs.store_load(store, name, ranked)
    return store.read(name)


def league_board_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """League rows, with the compositions of the loaded groups."""
    store, w = _store(spark, store, "league"), Warehouse(spark, root)
    rows = _append(store, "league_rankings", w.league_load)
    store.replace_partitions("league_group_rankings", usage.group_compositions(rows, w.weapons))
    return rows


def x_month_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """X rows of final boards, with the names seen there."""
    return _append(_store(spark, store, "x"), "x_rankings", Warehouse(spark, root).x_load)


def fest_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Fest rows, with the names seen there."""
    return _append(_store(spark, store, "fest"), "splatfest_rankings", Warehouse(spark, root).fest_load)


def schedule_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The rule and stages of every scheduled league slot."""
    return _append(_store(spark, store, "schedules"), "league_schedules", Warehouse(spark, root).schedule_load)


def fest_schedule_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every fest's dates, colours and teams."""
    return _append(_store(spark, store, "fest-schedules"), "splatfest_schedules", Warehouse(spark, root).fest_schedule_load)


def catalog_setup(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The weapon dimension, with the key table of rules, stages, classes, subs and specials."""
    store, w = _store(spark, store, "catalog"), Warehouse(spark, root)
    store.overwrite("game_keys", w.game_keys)
    return _append(store, "weapons", w.catalog_load)


def locale_completion(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Weapon names in every language, completed from the catalogue."""
    store, names = _store(spark, store, "locale"), reports.locale_completion(spark, root)
    store.overwrite("locale_weapons", names)
    return store.read("locale_weapons", names.schema)


def monthly_battle_registration(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Which batches of monthly battles were accepted; their slots are appended to the monthly battle table."""
    return jobs.register_monthly_battles(spark, root, _store(spark, store, "battles"))


def missing_slot_marking(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """League slots whose boards do not exist."""
    return jobs.mark_missing_slots(spark, root, _store(spark, store, "missing"))


def league_backfill_plan(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The league boards still to download."""
    store, plan = _store(spark, store, "league-plan"), reports.league_backfill_plan(spark, root)
    store.overwrite("league_backfill_plan", plan)
    return store.read("league_backfill_plan", plan.schema)


def known_name_upsert(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every name that each player has used."""
    store, w = _store(spark, store, "known-names"), Warehouse(spark, root)
    jobs.refresh_names(store, w.x_load.sightings.unionByName(w.fest_load.sightings))
    return store.read("player_known_names")


def latest_names(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Each player's current name."""
    store = _store(spark, store, "latest-names")
    known_name_upsert(spark, root, store)
    return store.read("latest_player_names")


def group_compositions(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The weapons of every league group."""
    store = _store(spark, store, "compositions")
    store.replace_partitions("league_group_rankings", reports.group_compositions(spark, root))
    return store.read("league_group_rankings")


def league_id_decoding(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Slot and group type of every valid board id; the others go to quarantine."""
    store = _store(spark, store, "league-ids")
    valid, malformed = reports.decoded_league_ids(spark, root)
    store.replace_partitions("rejects", malformed.withColumn("epoch", F.lit(0)))
    return valid


def weapon_groupings(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Inverted weapon indexes, exported as one keyed JSON document."""
    return reports.export_weapon_groupings(spark, root, _store(spark, store, "groupings").path("weapon_groupings_json"))


def x_monthly_digest(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The ten most used weapons of every month and rule."""
    store = _store(spark, store, "x-digest")
    store.replace_partitions("x_monthly_digests", reports.x_monthly_digest(spark, root))
    return store.read("x_monthly_digests")
