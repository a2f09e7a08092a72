"""Entry points: each report takes a Spark session and a folder of landed feeds and returns a lazy DataFrame.

These wire the operators to the domain tables of :class:`rankstats.plans.warehouse.Warehouse`; parameters such as
``as_of`` or a search text have defaults that cover the whole history of the feeds and can be overridden.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.operators import (
    battles,
    coverage,
    digests,
    distributions,
    forecast,
    graph,
    leaderboards,
    loads,
    names,
    records,
    usage,
)
from rankstats.plans.warehouse import Warehouse


def run_time(as_of: dt.datetime | None) -> dt.datetime:
    """The given time, or else the current one in UTC without a zone, like all times in the tables."""
    return as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# -- loads ------------------------------------------------------------------------------------------------------
def league_board_load(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).league


def x_month_load(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).x


def fest_load(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fest


def schedule_load(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).schedules


def legacy_schedule_load(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return loads.legacy_schedule_load(w.feed("legacy_schedule_feed"), w.game_keys).rows


def fest_schedule_load(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fest_schedules


def catalog_setup(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).weapons


def locale_completion(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return loads.locale_completion(w.feed("locale_feed"), w.feed("weapon_catalog"))


def missing_slot_marking(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).missing_slots


def monthly_battle_registration(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    report, _ = battles.monthly_battle_registration(w.feed("battle_requests"), w.schedules)
    return report


# -- names --------------------------------------------------------------------------------------------------------
def known_name_upsert(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).known_names


def latest_names(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).latest_names


def player_known_names_list(spark: SparkSession, root: str) -> DataFrame:
    return names.player_known_names_list(Warehouse(spark, root).known_names)


def player_search(spark: SparkSession, root: str, text: str = names.DEFAULT_SEARCH_TEXT) -> DataFrame:
    w = Warehouse(spark, root)
    return names.player_search(w.known_names, w.x, text)


def player_search_reach(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return names.player_search_reach(w.known_names, w.x, w.latest_names)


def schedule_corrections(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.schedule_corrections(w.schedule_load, w.league_load.loaded_keys)


# -- boards and histories -------------------------------------------------------------------------------------------
def x_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.x_leaderboard(w.x, w.latest_names)


def x_board_movement(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.x_board_movement(w.x, w.latest_names)


def league_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.league_leaderboard(w.league, w.latest_names)


def fest_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.fest_leaderboard(w.fest, w.latest_names)


def player_x_history(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.player_x_history(Warehouse(spark, root).x)


def player_league_history(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.player_league_history(w.league, w.schedules, w.latest_names)


def player_fest_history(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.player_fest_history(w.fest, w.fest_schedules)


def started_fests(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return leaderboards.started_fests(Warehouse(spark, root).fest_schedules, run_time(as_of))


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.player_career_summary(w.x, w.league, w.fest, w.fest_schedules, w.latest_names)


def player_ranking_profiles(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.player_ranking_profiles(w.x, w.league, w.fest, w.schedules, w.fest_schedules, w.latest_names)


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return leaderboards.player_retention(w.x, w.league)


# -- records ------------------------------------------------------------------------------------------------------
def weapon_champions(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return records.weapon_champions(w.x, w.weapons, w.latest_names)


def monthly_weapon_champions(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return records.monthly_weapon_champions(w.x, w.latest_names)


def x_rating_records(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return records.x_rating_records(w.x, w.latest_names)


def league_rating_records(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return records.league_rating_records(w.league, w.schedules, w.latest_names)


def x_weapon_records(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return records.x_weapon_records(w.x, w.weapons, w.latest_names)


def league_weapon_records(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return records.league_weapon_records(w.league, w.schedules, w.weapons, w.latest_names)


DEFAULT_PROBE = [40, 40, 200, 1050]


def league_composition_records(spark: SparkSession, root: str, probe: list[int] = DEFAULT_PROBE) -> DataFrame:
    w = Warehouse(spark, root)
    comps = usage.group_compositions(w.league, w.weapons)
    return records.league_composition_records(comps, w.league, w.schedules, w.latest_names, probe)


def monthly_battle_winners(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    _, registered = battles.monthly_battle_registration(w.feed("battle_requests"), w.schedules)
    return records.monthly_battle_winners(registered, w.league, w.schedules)


def weapon_groupings(spark: SparkSession, root: str) -> DataFrame:
    return records.weapon_groupings(Warehouse(spark, root).weapons)


def weapon_catalog_view(spark: SparkSession, root: str) -> DataFrame:
    return records.weapon_catalog_view(Warehouse(spark, root).weapons)


# -- usage --------------------------------------------------------------------------------------------------------
def _usage(spark: SparkSession, root: str, by: str) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.usage_share(w.x, w.league, w.fest, w.schedules, w.weapons, by)


def weapon_usage_share(spark: SparkSession, root: str) -> DataFrame:
    return _usage(spark, root, "weapons")


def main_usage_share(spark: SparkSession, root: str) -> DataFrame:
    return _usage(spark, root, "mains")


def sub_usage_share(spark: SparkSession, root: str) -> DataFrame:
    return _usage(spark, root, "subs")


def special_usage_share(spark: SparkSession, root: str) -> DataFrame:
    return _usage(spark, root, "specials")


def ranking_slice(
    spark: SparkSession,
    root: str,
    kind: str = "league",
    start: dt.datetime = dt.datetime(2018, 1, 1),
    end: dt.datetime | None = None,
    rule: int = 1,
    region: str | None = None,
    fest_id: int | None = None,
) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.ranking_slice(kind, w.x, w.league, w.fest, w.schedules, start, end, rule, region, fest_id)


def x_usage_trend(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.x_usage_trend(w.x, w.weapons, w.game_keys)


def x_weapon_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.x_weapon_rule_counts(w.x, w.weapons)


def group_compositions(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.group_compositions(w.league, w.weapons)


def composition_usage_trend(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.composition_usage_trend(usage.group_compositions(w.league, w.weapons))


def weapon_pair_synergy(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.weapon_pair_synergy(usage.group_compositions(w.league, w.weapons))


def weapon_meta_shift(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return usage.weapon_meta_shift(w.x, w.league, w.weapons)


# -- distributions ------------------------------------------------------------------------------------------------
def x_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return distributions.x_rating_distribution(Warehouse(spark, root).x)


def league_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return distributions.league_rating_distribution(w.league, w.schedules)


def league_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return distributions.league_rating_trend(w.league, w.schedules)


def stage_rule_ratings(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return distributions.stage_rule_ratings(w.league, w.schedules)


def fest_team_summary(spark: SparkSession, root: str) -> DataFrame:
    return distributions.fest_team_summary(Warehouse(spark, root).fest)


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return distributions.approx_distinct_players(w.x, w.league, w.fest, w.fest_schedules)


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return distributions.approx_rating_quantiles(w.x, w.league, w.schedules)


# -- graph --------------------------------------------------------------------------------------------------------
def teammate_communities(spark: SparkSession, root: str) -> DataFrame:
    return graph.teammate_communities(Warehouse(spark, root).league)


def team_activity(spark: SparkSession, root: str) -> DataFrame:
    return graph.team_activity(Warehouse(spark, root).league)


# -- coverage -----------------------------------------------------------------------------------------------------
def slot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return coverage.slot_gaps(Warehouse(spark, root).league_slots)


def concurrent_fest_counts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.concurrent_fest_counts(w.league_slots, w.fest_schedules)


def league_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.league_backfill_plan(w.league_slots, w.fest_schedules, w.missing_slots)


def x_backfill_plan(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return coverage.x_backfill_plan(Warehouse(spark, root).x, run_time(as_of))


def fest_backfill_plan(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.fest_backfill_plan(w.fest_schedules, w.fest, run_time(as_of))


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.dataset_stats(w.x, w.league, w.fest_schedules)


def load_status(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.load_status(w.x, w.schedules, run_time(as_of))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.feed_quality_report([w.league_load, w.x_load, w.fest_load])


def unmatched_references(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return coverage.unmatched_references(w.x, w.league, w.fest, w.schedules, w.fest_schedules, w.feed("weapon_catalog"), w.game_keys)


def slot_assignment(spark: SparkSession, root: str) -> DataFrame:
    return coverage.slot_assignment(Warehouse(spark, root).feed("fetch_log"))


def _league_ids(w: Warehouse) -> DataFrame:
    return w.feed("fetch_log").select("league_id").unionByName(w.feed("league_entries").select("league_id"))


def decoded_league_ids(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Valid board ids with slot and group type, and the malformed ones as rejects."""
    return coverage.league_id_decoding(_league_ids(Warehouse(spark, root)))


def x_period_assignment(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    instants = w.feed("fetch_log").select(F.col("attempted_at").alias("instant")).unionByName(
        w.feed("x_pages").select(F.col("landed_at").alias("instant"))
    )
    return coverage.x_period_assignment(instants)


def weapon_classification(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    ids = (
        w.feed("weapon_catalog").select(F.col("splatnet").cast("string").alias("weapon_id"))
        .unionByName(w.feed("league_entries").select("weapon_id"))
        .unionByName(w.feed("x_pages").select(F.explode("top_rankings.weapon.id").alias("weapon_id")))
        .unionByName(w.feed("fest_feed").select(F.explode("rankings.alpha.info.weapon.id").alias("weapon_id")))
        .unionByName(w.feed("fest_feed").select(F.explode("rankings.bravo.info.weapon.id").alias("weapon_id")))
    )
    return coverage.weapon_classification(ids.select(F.col("weapon_id").try_cast("int").alias("weapon_id")))


# -- labels and digests ----------------------------------------------------------------------------------------------
def localized_labels(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return digests.localized_labels(w.feed("locale_feed"), w.game_keys, w.feed("weapon_catalog"))


def x_monthly_digest(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    share = usage.usage_share(w.x, w.league, w.fest, w.schedules, w.weapons, "weapons")
    trend = usage.x_usage_trend(w.x, w.weapons, w.game_keys)
    champs = records.monthly_weapon_champions(w.x, w.latest_names)
    return digests.x_monthly_digest(share, trend, champs)


def league_slot_digest(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    board = leaderboards.league_leaderboard(digests.digest_rows(w.league), w.latest_names)
    labels = digests.localized_labels(w.feed("locale_feed"), w.game_keys, w.feed("weapon_catalog"))
    return digests.league_slot_digest(board, digests.schedule_labels(w.schedules, labels, w.game_keys))


# -- forecast -----------------------------------------------------------------------------------------------------
def x_rating_forecast(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return forecast.x_rating_forecast(w.x, w.weapons).predictions


def x_rating_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the forecast per rule, against carrying the last rating forward."""
    w = Warehouse(spark, root)
    acc = forecast.x_rating_forecast(w.x, w.weapons).accuracy_by_rule()
    if acc is None:
        return spark.createDataFrame([], "rule_id smallint, rows bigint, model_rmse double, carry_forward_rmse double")
    return acc


def records_report(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    _, registered = battles.monthly_battle_registration(w.feed("battle_requests"), w.schedules)
    return records.records_report(
        records.x_rating_records(w.x, w.latest_names),
        records.league_rating_records(w.league, w.schedules, w.latest_names),
        records.monthly_battle_winners(registered, w.league, w.schedules),
        records.weapon_champions(w.x, w.weapons, w.latest_names),
    )


def export_weapon_groupings(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the weapon indexes as one JSON document keyed by kind, then by key; returns the indexes written.

    The indexes are bounded by the weapon catalogue, so one document in one file is safe.
    """
    groupings = records.weapon_groupings(Warehouse(spark, root).weapons)
    by_kind = groupings.groupBy("kind").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("key").cast("string"), F.col("weapon_ids")))).alias("index")
    )
    doc = by_kind.agg(F.map_from_entries(F.collect_list(F.struct("kind", "index"))).alias("doc"))
    doc.select(F.to_json("doc").alias("value")).coalesce(1).write.mode("overwrite").text(path)
    return groupings


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    return names.player_profiles(Warehouse(spark, root).known_names)
