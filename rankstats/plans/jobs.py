"""Scheduled jobs: the two-hourly league job, the monthly X job and the daily fest job.

Each job reads only files landed by its run time ``as_of``, writes to a :class:`TableStore` with idempotent appends
and per-slot replacement, and returns what it published. Running a job twice for the same ``as_of`` changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.time import decode_league_id, epoch_to_ntz, ntz
from rankstats.operators import battles, coverage, digests, leaderboards, loads, names, records, usage
from rankstats.plans.warehouse import Warehouse
from rankstats.session import configure
from rankstats.sources.tables import TableStore

SLOT = dt.timedelta(hours=2)
MIN_SCHEDULES_AHEAD = 6


def target_slot(as_of: dt.datetime) -> dt.datetime:
    """The slot that closed most recently: 2 hours before the slot holding ``as_of``."""
    floor = as_of.replace(minute=0, second=0, microsecond=0)
    floor -= dt.timedelta(hours=floor.hour % 2)
    return floor - SLOT


def target_month(as_of: dt.datetime) -> dt.datetime:
    """The first day of the month before ``as_of``'s month."""
    first = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return (first - dt.timedelta(days=1)).replace(day=1)


def refresh_names(store: TableStore, sightings: DataFrame) -> DataFrame:
    """Merge sightings into the known and latest names of the players' buckets; returns the latest names."""
    merge_names(store, names.known_name_upsert(None, sightings).checkpoint())
    return store.read("latest_player_names")


def merge_names(store: TableStore, seen: DataFrame, forget: DataFrame | None = None) -> None:
    """Add names to the stored ones, after dropping all names of the players in ``forget``.

    The latest names follow from the known ones, so they are made anew for every touched bucket. A run that stops in
    between finds the same buckets when it is repeated.
    """
    touched = store.buckets_of("player_known_names", seen if forget is None else seen.select("player_id").unionByName(forget))
    kept = lambda known: known if forget is None else known.join(forget, "player_id", "left_anti")
    store.merge("player_known_names", seen, lambda known, new: names.known_name_upsert(kept(known), new), touched)
    known = store.read_buckets("player_known_names", touched)
    store.merge("latest_player_names", names.latest_names(known), lambda _, latest: latest, touched)


def store_load(store: TableStore, name: str, load: loads.Load, epoch: int | Column = 0) -> None:
    """Store a load's names and rejects, then its new rows.

    Rows come last: a month or fest that has some counts as loaded, so a run that stops before can start again.
    """
    if "_last_used" in load.tagged.columns:
        refresh_names(store, load.sightings)
    store.replace_partitions("rejects", load.rejects.withColumn("epoch", F.lit(epoch)))
    store.append_new(name, load.rows)


def stored_names(store: TableStore) -> DataFrame:
    return store.read("latest_player_names")


def top_up_schedules(store: TableStore, w: Warehouse, as_of: dt.datetime) -> bool:
    """Load schedules when fewer than six slots lie ahead of ``as_of``; returns whether it loaded."""
    ahead = store.read("league_schedules").filter(F.col("start_time") >= ntz(as_of)).limit(MIN_SCHEDULES_AHEAD).count()
    if ahead >= MIN_SCHEDULES_AHEAD:
        return False
    store.append_new("league_schedules", w.schedules)
    return True


def two_hourly_league_job(
    spark: SparkSession, feeds: str, store: TableStore, as_of: dt.datetime, latest: DataFrame | None = None
) -> DataFrame:
    """Load the just-closed slot's boards, store its compositions and publish its top-five digest.

    ``latest`` are the current player names; by default the store's latest names.
    """
    configure(spark)
    slot = target_slot(as_of)
    w = Warehouse(spark, feeds, as_of)
    top_up_schedules(store, w, as_of)
    label = slot.strftime("%y%m%d%H")
    epoch = int(slot.replace(tzinfo=dt.timezone.utc).timestamp())
    entries = w.feed("league_entries").filter(
        F.col("league_id").startswith(label) | (F.col("start_time") == F.lit(epoch))
    )
    rows = loads.league_board_load(entries).rows.filter(F.col("start_time") == ntz(slot))
    store.append_new("league_rankings", rows)
    # Compositions and digests are stored per day of slots; the slot's whole day is rebuilt from stored rows.
    same_day = F.to_date("start_time") == F.lit(slot.date())
    stored = store.read_month("league_rankings", slot).filter(same_day).checkpoint()
    if stored.filter(F.col("start_time") == ntz(slot)).limit(1).count() == 0:
        return spark.createDataFrame([], store.read("league_slot_digests").schema)
    store.replace_partitions("league_group_rankings", usage.group_compositions(stored, w.weapons))
    latest = stored_names(store) if latest is None else latest
    board = leaderboards.league_leaderboard(stored, latest)
    labels = digests.localized_labels(w.feed("locale_feed"), w.game_keys, w.feed("weapon_catalog"))
    sched = store.read("league_schedules").filter(same_day)
    digest = digests.league_slot_digest(board, digests.schedule_labels(sched, labels, w.game_keys)).checkpoint()
    store.replace_partitions("league_slot_digests", digest)
    return store.read("league_slot_digests").filter(F.col("start_time") == ntz(slot))


def monthly_x_job(spark: SparkSession, feeds: str, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Load last month's X boards once they are final, update names and publish the monthly digest."""
    configure(spark)
    month = target_month(as_of)
    w = Warehouse(spark, feeds, as_of)
    status = coverage.load_status(store.read("x_rankings"), store.read("league_schedules"), as_of).first()
    if not status["last_month_loaded"]:
        pages = w.feed("x_pages").filter((F.col("year") == month.year) & (F.col("month") == month.month))
        with loads.x_month_load(pages, w.game_keys).ranked_once() as load:
            store_load(store, "x_rankings", load, month.year * 100 + month.month)
    latest = stored_names(store)
    previous = (month - dt.timedelta(days=1)).replace(day=1)
    x = store.read_month("x_rankings", month).unionByName(store.read_month("x_rankings", previous))
    share = usage.usage_share(x, None, None, None, w.weapons, "weapons")
    trend = usage.x_usage_trend(x, w.weapons, w.game_keys)
    champs = records.monthly_weapon_champions(x.filter(F.col("start_time") == ntz(month)), latest)
    digest = digests.x_monthly_digest(share, trend, champs).filter(F.col("start_time") == ntz(month))
    store.replace_partitions("x_monthly_digests", digest)
    return store.read("x_monthly_digests").filter(F.col("start_time") == ntz(month))


def x_backfill_job(spark: SparkSession, feeds: str, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Load every past X month that the store lacks; returns what became of each such month and rule.

    A board is ``loaded``, ``not_final`` while it is still being published, or else ``absent``. A month counts as
    loaded once it has rows, so names and rejects are stored before them and a stopped run can start again.
    """
    configure(spark)
    w = Warehouse(spark, feeds, as_of)
    planned = coverage.x_backfill_plan(store.read("x_rankings"), as_of).select("start_time").checkpoint()
    months = planned.select(F.year("start_time").alias("year"), F.month("start_time").alias("month"))
    of_page = lambda field: F.get_json_object("detail", f"$.{field}").cast("int")
    with loads.x_month_load(w.feed("x_pages").join(months, ["year", "month"], "left_semi"), w.game_keys).ranked_once() as load:
        boards = load.tagged.groupBy("start_time", "rule_id").agg(
            F.bool_or("_not_final").alias("not_final"), F.count_if(F.col("fate") == "kept").alias("rows")
        ).checkpoint()
        store_load(store, "x_rankings", load, of_page("year") * 100 + of_page("month"))
    rules = F.explode(F.array(*[F.lit(r).cast("smallint") for r in usage.RULE_IDS])).alias("rule_id")
    outcome = F.when(F.col("not_final"), "not_final").when(F.col("rows") > 0, "loaded").otherwise("absent")
    return planned.select("start_time", rules).join(boards, ["start_time", "rule_id"], "left").select(
        "start_time", "rule_id", outcome.alias("outcome"), F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    )


def league_backfill_job(spark: SparkSession, feeds: str, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Load the boards that were missing at ``as_of`` and have landed since; returns what became of each gap.

    A board's outcome is ``fest`` (a global fest replaced it), ``known_missing`` (its slot was already known not to
    exist), ``loaded``, ``not_found`` (its slot turned out not to exist) or ``open``. Gaps are those of the files landed
    by ``as_of``, whatever an earlier run has filled since, so a second run repeats the report and changes nothing.
    """
    configure(spark)
    before, w = Warehouse(spark, feeds, as_of), Warehouse(spark, feeds)
    log, by_then = w.feed("fetch_log"), F.col("attempted_at") <= ntz(as_of)
    missing = lambda attempts, outcome: loads.missing_slot_marking(attempts).rows.select("start_time", F.lit(True).alias(outcome))
    gaps = coverage.league_gap_slots(before.league_slots).checkpoint()
    fests = coverage.fest_overlap(gaps, w.fest_schedules).select("start_time", (F.col("fest_count") == 3).alias("fest"))
    gaps = (
        gaps.join(fests, "start_time", "left")
        .join(missing(log.filter(by_then), "known_missing"), "start_time", "left")
        .join(missing(log.filter(~by_then), "not_found"), "start_time", "left")
        .fillna(False)
        .checkpoint()
    )
    wanted = gaps.filter("NOT fest AND NOT known_missing").select("start_time")
    slot = F.coalesce(epoch_to_ntz("start_time"), decode_league_id("league_id")[0])
    landed = w.feed("league_entries").filter(F.col("landed_at") > ntz(as_of))
    landed = landed.join(wanted.withColumnRenamed("start_time", "_slot"), slot == F.col("_slot"), "left_semi")
    rows = loads.league_board_load(landed).rows.checkpoint()
    store.append_new("league_rankings", rows)
    # Compositions are stored by day, so the whole days of the loaded slots are rebuilt.
    days = rows.select(F.to_date("start_time").alias("_day")).distinct()
    touched = store.read("league_rankings").join(days, F.to_date("start_time") == F.col("_day"), "left_semi")
    store.replace_partitions("league_group_rankings", usage.group_compositions(touched, w.weapons))
    loaded = rows.groupBy("start_time", "group_type").agg(F.count("*").alias("new_rows"))
    outcome = F.lit("open")
    for name, holds in (("not_found", F.col("not_found")), ("loaded", F.col("new_rows") > 0), ("known_missing", F.col("known_missing")), ("fest", F.col("fest"))):
        outcome = F.when(holds, name).otherwise(outcome)
    report = coverage.boards_of(gaps).join(gaps, "start_time").join(loaded, ["start_time", "group_type"], "left").select(
        "start_time", "group_type", "league_id", outcome.alias("outcome"), F.coalesce("new_rows", F.lit(0).cast("bigint")).alias("new_rows")
    ).checkpoint()
    store.append_new("missing_league_rankings", report.filter("outcome = 'not_found'").select("start_time").distinct())
    return report


def daily_fest_job(spark: SparkSession, feeds: str, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Refresh fest schedules, then load rankings of ended fests that have none yet, with their names."""
    configure(spark)
    w = Warehouse(spark, feeds, as_of)
    store.append_new("splatfest_schedules", w.fest_schedules)
    planned = coverage.fest_backfill_plan(
        store.read("splatfest_schedules"), store.read("splatfest_rankings"), as_of
    ).checkpoint()
    feed = w.feed("fest_feed").join(planned, ["region", "splatfest_id"], "left_semi")
    with loads.fest_load(feed).ranked_once() as load:
        store_load(store, "splatfest_rankings", load, int(as_of.strftime("%Y%m%d")))
    return store.read("splatfest_rankings").join(planned, ["region", "splatfest_id"], "left_semi")


def register_monthly_battles(spark: SparkSession, feeds: str, store: TableStore) -> DataFrame:
    """Apply registration batches all-or-nothing and append the accepted slots; returns the per-batch report."""
    configure(spark)
    w = Warehouse(spark, feeds)
    report, registered = battles.monthly_battle_registration(w.feed("battle_requests"), w.schedules)
    report = report.checkpoint()
    store.append_new("monthly_league_battle_schedules", registered.distinct())
    return report


def mark_missing_slots(spark: SparkSession, feeds: str, store: TableStore) -> DataFrame:
    """Append slots whose board download returned not found; quarantine malformed board ids."""
    configure(spark)
    load = Warehouse(spark, feeds).missing_load
    store.append_new("missing_league_rankings", load.rows)
    store.replace_partitions("rejects", load.rejects.withColumn("epoch", F.lit(0)))
    return store.read("missing_league_rankings")


def load_feeds(spark: SparkSession, feeds: str, store: TableStore, as_of: dt.datetime | None = None) -> dict[str, int]:
    """Batch load of every landed feed (by ``as_of`` when given) into the store; safe to run again.

    Rankings, schedules and the weapon dimension are appended for new keys only, group compositions are rebuilt
    for the days that have league rows, rejected rows are quarantined per feed, and known and latest names are
    merged from all sightings. Returns the row count of each table after the load.
    """
    configure(spark)
    w = Warehouse(spark, feeds, as_of)
    store.append_new("weapons", w.weapons)
    store.append_new("league_schedules", w.schedules)
    store.append_new("splatfest_schedules", w.fest_schedules)
    for table, load in (
        ("league_rankings", w.league_load),
        ("x_rankings", w.x_load),
        ("splatfest_rankings", w.fest_load),
        ("missing_league_rankings", w.missing_load),
    ):
        with load.ranked_once() as ranked:
            store_load(store, table, ranked)
    store.replace_partitions("league_group_rankings", usage.group_compositions(store.read("league_rankings"), w.weapons))
    names_ = ("weapons", "league_schedules", "splatfest_schedules", "league_rankings", "x_rankings",
              "splatfest_rankings", "missing_league_rankings", "league_group_rankings", "player_known_names",
              "latest_player_names")
    return {n: store.read(n).count() for n in names_}
