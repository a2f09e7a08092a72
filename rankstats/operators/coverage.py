"""Coverage of the loaded data: slot gaps, fest overlap, backfill plans, freshness and load quality.

The time grids here (2-hour slots, months) are bounded by the calendar, not by the data: a year has 4,380 slots.
Windows without a partition key are used only after reducing the facts to one row per slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.functions.time import (
    LEAGUE_ORIGIN,
    SLOT_SECONDS,
    X_ORIGIN,
    add_hours,
    add_months,
    decode_league_id,
    format_time,
    league_id,
    month_start,
    ntz,
    slot_label,
    slot_start,
    x_period_id,
    x_period_month,
)
from rankstats.functions.weapons import classify_weapon
from rankstats.operators.loads import (
    FEST_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    LEAGUE_ROWS_SQL,
    MISSING_SLOTS_SQL,
    SCHEDULES_SQL,
    WEAPON_CLASS_SQL,
    X_ROWS_SQL,
    Load,
    with_ctes,
)



def _two_hours():
    return F.expr(f"INTERVAL {SLOT_SECONDS // 3600} HOURS")


def _one_month():
    return F.expr("INTERVAL 1 MONTH")


GROUP_TYPES = ("T", "P")


def loaded_slots(league: DataFrame) -> DataFrame:
    return league.select("start_time").distinct()


def slot_gaps(league: DataFrame) -> DataFrame:
    """Consecutive loaded slots more than one slot apart, as (start_time, next_start_time)."""
    w = Window.orderBy("start_time")
    s = loaded_slots(league).withColumn("next_start_time", F.lead("start_time").over(w))
    return s.filter(F.col("next_start_time") > add_hours("start_time", 2)).select("start_time", "next_start_time")


def fest_overlap(slots: DataFrame, fest_schedules: DataFrame) -> DataFrame:
    """Add ``fest_count`` = fest schedule rows with start <= slot <= end, inclusive at both ends.

    Each fest is expanded to the slot starts it covers (a fest spans a few dozen slots), counted per slot and
    equi-joined to the slots, so the interval test needs no nested-loop join.
    """
    first = slot_start("start_time")
    first = F.when(first == F.col("start_time"), first).otherwise(add_hours(first, 2))
    covered = fest_schedules.filter(F.col("end_time") >= F.col("start_time")).select(
        F.explode(
            F.when(first <= F.col("end_time"), F.sequence(first, F.col("end_time"), _two_hours())).otherwise(
                F.array().cast("array<timestamp_ntz>")
            )
        ).alias("start_time")
    )
    counts = covered.groupBy("start_time").agg(F.count("*").alias("fest_count"))
    return slots.select("start_time").distinct().join(counts, "start_time", "left").select(
        "start_time", F.coalesce(F.col("fest_count"), F.lit(0)).cast("bigint").alias("fest_count")
    )


def concurrent_fest_counts(league: DataFrame, fest_schedules: DataFrame) -> DataFrame:
    """Fests running at each slot from the league origin through the last loaded slot, inclusive at both ends."""
    last = league.agg(F.max("start_time").alias("_last"))
    slots = last.filter(F.col("_last") >= ntz(LEAGUE_ORIGIN)).select(
        F.explode(F.sequence(ntz(LEAGUE_ORIGIN), F.col("_last"), _two_hours())).alias("start_time")
    )
    return fest_overlap(slots, fest_schedules)


def _slots_before(start: Column, end: Column) -> Column:
    """Every second hour from the start up to but excluding the end, as rows."""
    every = F.sequence(start, F.greatest(start, end), _two_hours())
    return F.explode(F.filter(every, lambda slot: slot < end))


def league_gap_slots(league: DataFrame) -> DataFrame:
    """Every slot without league rows before the first loaded slot or inside a gap (one column, ``start_time``)."""
    first = league.agg(F.min("start_time").alias("_first"))
    leading = first.filter(F.col("_first") > ntz(LEAGUE_ORIGIN)).select(
        _slots_before(ntz(LEAGUE_ORIGIN), F.col("_first")).alias("start_time")
    )
    inner = slot_gaps(league).select(
        _slots_before(add_hours("start_time", 2), F.col("next_start_time")).alias("start_time")
    )
    return leading.unionByName(inner).distinct()


def boards_of(slots: DataFrame) -> DataFrame:
    """Both boards of every slot: start_time, group_type and league_id."""
    boards = slots.select("start_time", F.explode(F.array(*[F.lit(t) for t in GROUP_TYPES])).alias("group_type"))
    return boards.select("start_time", "group_type", league_id("start_time", "group_type").alias("league_id"))


def league_backfill_plan(league: DataFrame, fest_schedules: DataFrame, missing: DataFrame) -> DataFrame:
    """Board ids still to download: empty slots before the first loaded slot and inside gaps.

    Slots covered by exactly three fests (a global fest) and slots marked missing are excused. Nothing after the
    last loaded slot is planned.
    """
    candidates = league_gap_slots(league)
    excused = fest_overlap(candidates, fest_schedules).filter(F.col("fest_count") == 3).select("start_time")
    plan = candidates.join(excused, "start_time", "left_anti").join(missing.select("start_time"), "start_time", "left_anti")
    return boards_of(plan)


def x_backfill_plan(x: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stored months from the first X period through the month before ``as_of`` with no X row for any rule."""
    spark = x.sparkSession
    last = add_months(month_start(ntz(as_of)), -1)
    months = spark.range(1).select(
        F.explode(
            F.when(last >= ntz(X_ORIGIN), F.sequence(ntz(X_ORIGIN), last, _one_month())).otherwise(
                F.array().cast("array<timestamp_ntz>")
            )
        ).alias("start_time")
    )
    return months.join(x.select("start_time").distinct(), "start_time", "left_anti").select(
        "start_time", x_period_id("start_time").alias("period_id")
    )


def fest_backfill_plan(fest_schedules: DataFrame, fest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Fests that ended before ``as_of`` and have no ranking rows, each (region, fest) once."""
    ended = fest_schedules.filter(F.col("end_time") < ntz(as_of)).select("region", "splatfest_id")
    return ended.join(fest.select("region", "splatfest_id"), ["region", "splatfest_id"], "left_anti").distinct()


def dataset_stats(x: DataFrame, league: DataFrame, fest_schedules: DataFrame) -> DataFrame:
    """X months, exact league rows and fest schedule rows (a global fest counts three times), in one pass."""
    facts = (
        x.select(F.lit("x").alias("kind"), "start_time")
        .unionByName(league.select(F.lit("league").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("start_time")))
        .unionByName(fest_schedules.select(F.lit("fest").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("start_time")))
    )
    return facts.agg(
        F.count_distinct(F.when(F.col("kind") == "x", F.col("start_time"))).alias("x_months"),
        F.count_if(F.col("kind") == "league").alias("league_rows"),
        F.count_if(F.col("kind") == "fest").alias("fest_schedule_rows"),
    )


def load_status(x: DataFrame, schedules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Freshness at ``as_of``: latest X month, whether last month is loaded, schedule slots ahead."""
    last_month = add_months(month_start(ntz(as_of)), -1)
    facts = x.select(F.lit("x").alias("kind"), "start_time").unionByName(
        schedules.select(F.lit("schedule").alias("kind"), "start_time")
    )
    agg = facts.agg(
        F.max(F.when(F.col("kind") == "x", F.col("start_time"))).alias("latest_x_month"),
        F.coalesce(F.max((F.col("kind") == "x") & (F.col("start_time") == last_month)), F.lit(False)).alias(
            "last_month_loaded"
        ),
        F.count_if((F.col("kind") == "schedule") & (F.col("start_time") >= ntz(as_of))).alias("schedules_ahead"),
    )
    return agg.withColumn("needs_schedules", F.col("schedules_ahead") < 6)


def feed_quality_report(loads: list[Load]) -> DataFrame:
    """Rows each load dropped, by feed and reason (flagged, not_final, rejected, duplicate)."""
    parts = [
        l.tagged.filter(F.col("fate") != "kept").groupBy(F.lit(l.feed).alias("feed"), F.col("fate").alias("reason")).agg(
            F.count("*").alias("rows")
        )
        for l in loads
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_references(
    x: DataFrame,
    league: DataFrame,
    fest: DataFrame,
    schedules: DataFrame,
    fest_schedules: DataFrame,
    catalog: DataFrame,
    game_keys: DataFrame,
) -> DataFrame:
    """Schedules, weapons, fests and stages that stored rows point to but that are not there, with the rows affected.

    Such rows silently vanish from histories, records and usage shares. Rankings are counted per slot or fest and
    weapon first, so only these counts are compared with the dimensions.
    """
    weapon_ids = catalog.select(F.col("splatnet").alias("weapon_id"))
    stages = game_keys.filter(F.col("kind") == "stage").select(F.col("id").alias("stage_id"))
    by_slot = league.groupBy("start_time", "weapon_id").agg(F.count("*").alias("n"))
    by_fest = fest.groupBy("region", "splatfest_id", "weapon_id").agg(F.count("*").alias("n"))
    used_stages = schedules.select(F.explode(F.array_distinct("stage_ids")).alias("stage_id"), F.lit(1).alias("n"))
    fest_name = F.concat(F.col("region"), F.lit("/"), F.col("splatfest_id").cast("string"))

    def unmatched(relation: str, counts: DataFrame, known: DataFrame, value: Column) -> DataFrame:
        lost = counts.join(known, known.columns, "left_anti")
        return lost.select(F.lit(relation).alias("relation"), value.alias("value"), "n")

    weapon = F.col("weapon_id").cast("string")
    found = (
        unmatched("league_schedule", by_slot, schedules.select("start_time"), format_time("start_time"))
        .unionByName(unmatched("league_weapon", by_slot, weapon_ids, weapon))
        .unionByName(unmatched("x_weapon", x.groupBy("weapon_id").agg(F.count("*").alias("n")), weapon_ids, weapon))
        .unionByName(unmatched("fest_weapon", by_fest, weapon_ids, weapon))
        .unionByName(unmatched("fest_schedule", by_fest, fest_schedules.select("region", "splatfest_id"), fest_name))
        .unionByName(unmatched("schedule_stage", used_stages, stages, F.col("stage_id").cast("string")))
    )
    return found.filter(F.col("value").isNotNull()).groupBy("relation", "value").agg(F.sum("n").cast("bigint").alias("rows"))


def slot_assignment(fetch_log: DataFrame) -> DataFrame:
    """Each download attempt's 2-hour slot, its label and the label of the previous, completed slot."""
    start = slot_start("attempted_at")
    return fetch_log.select(
        "attempt_id",
        start.alias("slot_start"),
        add_hours(start, 2).alias("slot_end"),
        slot_label(start).alias("slot_label"),
        slot_label(add_hours(start, -2)).alias("previous_label"),
    )


def league_id_decoding(ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid board ids with slot start and group type, and the malformed ids as rejects."""
    start, group_type = decode_league_id("league_id")
    d = ids.select("league_id").distinct().select("league_id", start.alias("start_time"), group_type.alias("group_type"))
    ok = d.filter(F.col("start_time").isNotNull())
    bad = d.filter(F.col("start_time").isNull()).select(
        F.lit("league_id").alias("feed"), F.lit("bad_league_id").alias("reason"),
        F.lit(None).cast("string").alias("source"), F.col("league_id").alias("detail"),
    )
    return ok, bad


def x_period_assignment(instants: DataFrame) -> DataFrame:
    """Stored X month, period end and period id of each distinct instant."""
    d = instants.select("instant").distinct()
    m = x_period_month("instant")
    return d.select("instant", m.alias("month"), add_months(m, 1).alias("period_end"), x_period_id(m).alias("period_id"))


def weapon_classification(ids: DataFrame) -> DataFrame:
    """Class by id range for each distinct integer weapon id."""
    return ids.select(F.col("weapon_id").cast("int").alias("weapon_id")).filter(F.col("weapon_id").isNotNull()).distinct().select(
        "weapon_id", classify_weapon("weapon_id").alias("class")
    )


# Reference SQL (DuckDB) for coverage queries, built on the load CTEs.
SLOT_GAPS_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    """SELECT start_time, next_start_time FROM (
  SELECT start_time, lead(start_time) OVER (ORDER BY start_time) AS next_start_time
  FROM (SELECT DISTINCT start_time FROM league_rows))
WHERE next_start_time > start_time + INTERVAL 2 HOUR""",
)
_SLOT_FESTS_SQL = """
slot_fests AS (
  SELECT s.start_time, count(f.splatfest_id) AS fest_count
  FROM slot_candidates s LEFT JOIN fest_schedules f ON s.start_time BETWEEN f.start_time AND f.end_time
  GROUP BY s.start_time)"""
CONCURRENT_FEST_COUNTS_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    """slot_candidates AS (
  SELECT unnest(generate_series(TIMESTAMP '2018-01-01', (SELECT max(start_time) FROM league_rows), INTERVAL 2 HOUR))
         AS start_time)""",
    _SLOT_FESTS_SQL,
    "SELECT start_time, fest_count FROM slot_fests",
)
LEAGUE_BACKFILL_PLAN_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    MISSING_SLOTS_SQL,
    """loaded AS (SELECT DISTINCT start_time FROM league_rows),
gaps AS (
  SELECT start_time, next_start_time FROM (
    SELECT start_time, lead(start_time) OVER (ORDER BY start_time) AS next_start_time FROM loaded)
  WHERE next_start_time > start_time + INTERVAL 2 HOUR),
slot_candidates AS (
  SELECT DISTINCT start_time FROM (
    SELECT unnest(generate_series(TIMESTAMP '2018-01-01', (SELECT min(start_time) FROM loaded) - INTERVAL 2 HOUR,
                                  INTERVAL 2 HOUR)) AS start_time
    UNION ALL
    SELECT unnest(generate_series(start_time + INTERVAL 2 HOUR, next_start_time - INTERVAL 2 HOUR, INTERVAL 2 HOUR))
    FROM gaps))""",
    _SLOT_FESTS_SQL,
    """SELECT s.start_time, t.group_type, strftime(s.start_time, '%y%m%d%H') || t.group_type AS league_id
FROM slot_fests s CROSS JOIN (VALUES ('T'), ('P')) t(group_type)
WHERE s.fest_count <> 3 AND s.start_time NOT IN (SELECT start_time FROM missing_slots)""",
)
X_BACKFILL_PLAN_SQL = with_ctes(
    X_ROWS_SQL,
    """SELECT m AS start_time,
       CASE WHEN m = TIMESTAMP '2018-05-01' THEN '180401T00_180601T00'
            ELSE strftime(m, '%y%m%dT%H') || '_' || strftime(m + INTERVAL 1 MONTH, '%y%m%dT%H') END AS period_id
FROM (SELECT unnest(generate_series(TIMESTAMP '2018-05-01', date_trunc('month', now() AT TIME ZONE 'UTC') - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m)
WHERE m NOT IN (SELECT start_time FROM x_rows)""",
)
FEST_BACKFILL_PLAN_SQL = with_ctes(
    FEST_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    """SELECT region, splatfest_id FROM fest_schedules WHERE end_time < now() AT TIME ZONE 'UTC'
EXCEPT SELECT region, splatfest_id FROM fest_rows""",
)
DATASET_STATS_SQL = with_ctes(
    X_ROWS_SQL,
    LEAGUE_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    """SELECT (SELECT count(DISTINCT start_time) FROM x_rows) AS x_months, (SELECT count(*) FROM league_rows) AS league_rows,
       (SELECT count(*) FROM fest_schedules) AS fest_schedule_rows""",
)
LOAD_STATUS_SQL = with_ctes(
    X_ROWS_SQL,
    SCHEDULES_SQL,
    """SELECT (SELECT max(start_time) FROM x_rows) AS latest_x_month,
       (SELECT count(*) > 0 FROM x_rows WHERE start_time = date_trunc('month', now() AT TIME ZONE 'UTC') - INTERVAL 1 MONTH) AS last_month_loaded,
       (SELECT count(*) FROM schedules WHERE start_time >= now() AT TIME ZONE 'UTC') AS schedules_ahead,
       (SELECT count(*) < 6 FROM schedules WHERE start_time >= now() AT TIME ZONE 'UTC') AS needs_schedules""",
)
FEED_QUALITY_REPORT_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    X_ROWS_SQL,
    FEST_ROWS_SQL,
    """league_fates AS (
  SELECT CASE WHEN flagged THEN 'flagged'
              WHEN st IS NULL OR wid IS NULL THEN 'rejected'
              WHEN row_number() OVER (PARTITION BY st, tag_id, principal_id, (flagged OR st IS NULL OR wid IS NULL)
                                      ORDER BY landed_at, file_name, wid NULLS LAST, page NULLS LAST,
                                               rank NULLS LAST, rating NULLS LAST, gt NULLS LAST) > 1 THEN 'duplicate'
              ELSE 'kept' END AS reason
  FROM league_valid),
x_unknown AS (
  SELECT 'rejected' AS reason FROM (SELECT unnest(top_rankings) AS e FROM x_paged WHERE rule_id IS NULL)),
x_fates AS (
  SELECT CASE WHEN not_final THEN 'not_final'
              WHEN player_id IS NULL OR weapon_id IS NULL OR rating IS NULL THEN 'rejected'
              WHEN row_number() OVER (PARTITION BY start_time, rule_id, player_id,
                                      (player_id IS NULL OR weapon_id IS NULL OR rating IS NULL OR not_final)
                                      ORDER BY landed_at, file_name, page, pos) > 1 THEN 'duplicate'
              ELSE 'kept' END AS reason
  FROM x_entries
  UNION ALL SELECT reason FROM x_unknown),
fest_fates AS (
  SELECT CASE WHEN cheater THEN 'flagged'
              WHEN player_id IS NULL OR weapon_id IS NULL OR rating IS NULL THEN 'rejected'
              WHEN row_number() OVER (PARTITION BY region, splatfest_id, team_id, player_id,
                                      (cheater OR player_id IS NULL OR weapon_id IS NULL OR rating IS NULL)
                                      ORDER BY landed_at, file_name, pos) > 1 THEN 'duplicate'
              ELSE 'kept' END AS reason
  FROM fest_typed)""",
    """SELECT feed, reason, count(*) AS rows FROM (
  SELECT 'league_entries' AS feed, reason FROM league_fates
  UNION ALL SELECT 'x_pages', reason FROM x_fates
  UNION ALL SELECT 'fest_feed', reason FROM fest_fates)
WHERE reason <> 'kept'
GROUP BY feed, reason""",
)
UNMATCHED_REFERENCES_SQL = with_ctes(
    X_ROWS_SQL,
    LEAGUE_ROWS_SQL,
    FEST_ROWS_SQL,
    SCHEDULES_SQL,
    FEST_SCHEDULES_SQL,
    """used_references AS (
  SELECT 'league_schedule' AS relation, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS value FROM league_rows
  WHERE start_time NOT IN (SELECT start_time FROM schedules)
  UNION ALL SELECT 'league_weapon', CAST(weapon_id AS VARCHAR) FROM league_rows
  WHERE weapon_id NOT IN (SELECT splatnet FROM weapon_catalog WHERE splatnet IS NOT NULL)
  UNION ALL SELECT 'x_weapon', CAST(weapon_id AS VARCHAR) FROM x_rows
  WHERE weapon_id NOT IN (SELECT splatnet FROM weapon_catalog WHERE splatnet IS NOT NULL)
  UNION ALL SELECT 'fest_weapon', CAST(weapon_id AS VARCHAR) FROM fest_rows
  WHERE weapon_id NOT IN (SELECT splatnet FROM weapon_catalog WHERE splatnet IS NOT NULL)
  UNION ALL SELECT 'fest_schedule', region || '/' || splatfest_id FROM fest_rows f
  WHERE NOT EXISTS (SELECT 1 FROM fest_schedules s WHERE s.region = f.region AND s.splatfest_id = f.splatfest_id)
  UNION ALL SELECT 'schedule_stage', CAST(stage_id AS VARCHAR)
  FROM (SELECT unnest(list_distinct(stage_ids)) AS stage_id FROM schedules)
  WHERE stage_id NOT IN (SELECT id FROM game_keys WHERE kind = 'stage' AND id IS NOT NULL))""",
    "SELECT relation, value, count(*) AS rows FROM used_references WHERE value IS NOT NULL GROUP BY relation, value",
)
SLOT_ASSIGNMENT_SQL = """
SELECT attempt_id, slot_start, slot_start + INTERVAL 2 HOUR AS slot_end, strftime(slot_start, '%y%m%d%H') AS slot_label,
       strftime(slot_start - INTERVAL 2 HOUR, '%y%m%d%H') AS previous_label
FROM (SELECT attempt_id, time_bucket(INTERVAL 2 HOUR, attempted_at, TIMESTAMP '2000-01-01') AS slot_start FROM fetch_log)"""
LEAGUE_ID_DECODING_SQL = """
SELECT league_id, try_strptime('20' || substr(league_id, 1, 8), '%Y%m%d%H') AS start_time, substr(league_id, 9, 1) AS group_type
FROM (SELECT league_id FROM fetch_log UNION SELECT league_id FROM league_entries)
WHERE regexp_full_match(league_id, '[0-9]{8}[TP]') AND CAST(substr(league_id, 7, 2) AS INTEGER) % 2 = 0
  AND try_strptime('20' || substr(league_id, 1, 8), '%Y%m%d%H') IS NOT NULL"""
X_PERIOD_ASSIGNMENT_SQL = """
SELECT instant, m AS month, m + INTERVAL 1 MONTH AS period_end,
       CASE WHEN m = TIMESTAMP '2018-05-01' THEN '180401T00_180601T00'
            ELSE strftime(m, '%y%m%dT%H') || '_' || strftime(m + INTERVAL 1 MONTH, '%y%m%dT%H') END AS period_id
FROM (SELECT instant,
             CASE WHEN date_trunc('month', instant) = TIMESTAMP '2018-04-01' THEN TIMESTAMP '2018-05-01'
                  ELSE CAST(date_trunc('month', instant) AS TIMESTAMP) END AS m
      FROM (SELECT attempted_at AS instant FROM fetch_log UNION SELECT landed_at FROM x_pages))"""
WEAPON_CLASSIFICATION_SQL = (
    "SELECT weapon_id, "
    + WEAPON_CLASS_SQL.format(c="weapon_id")
    + """ AS class FROM (
  SELECT DISTINCT TRY_CAST(w AS INTEGER) AS weapon_id FROM (
    SELECT CAST(splatnet AS VARCHAR) AS w FROM weapon_catalog
    UNION ALL SELECT weapon_id FROM league_entries
    UNION ALL SELECT unnest(top_rankings).weapon.id FROM x_pages
    UNION ALL SELECT unnest(rankings.alpha).info.weapon.id FROM fest_feed
    UNION ALL SELECT unnest(rankings.bravo).info.weapon.id FROM fest_feed))
WHERE weapon_id IS NOT NULL"""
)


def schedule_corrections(schedule: Load, league: DataFrame) -> DataFrame:
    """Slots whose latest live announcement differs from the stored schedule, with the league groups that it affects.

    The first announcement of a slot is stored and never changed, so a later correction shows only here.
    """
    announced = schedule.tagged.filter((F.col("_priority") == 1) & (F.col("fate") != "rejected")).groupBy("start_time").agg(
        F.max_by(F.struct("rule_id", "stage_ids"), F.struct("landed_at", "file_name", "_pos")).alias("_latest")
    )
    stages = lambda c: F.sort_array(F.transform(c, lambda s: F.coalesce(s, F.lit(-1).cast("smallint"))))
    same = (F.col("rule_id") == F.col("_latest.rule_id")) & (stages("stage_ids") == stages("_latest.stage_ids"))
    changed = schedule.rows.join(announced, "start_time").filter(~same)
    groups = league.select("start_time", "group_id").distinct().groupBy("start_time").agg(F.count("*").alias("groups"))
    return changed.join(groups, "start_time", "left").select(
        "start_time",
        F.col("rule_id").alias("stored_rule_id"),
        F.col("_latest.rule_id").alias("latest_rule_id"),
        F.col("stage_ids").alias("stored_stage_ids"),
        F.col("_latest.stage_ids").alias("latest_stage_ids"),
        F.coalesce("groups", F.lit(0).cast("bigint")).alias("groups"),
    )


SCHEDULE_CORRECTIONS_SQL = with_ctes(
    SCHEDULES_SQL,
    LEAGUE_ROWS_SQL,
    """latest AS (
  SELECT start_time, id AS rule_id, stage_ids,
         row_number() OVER (PARTITION BY start_time ORDER BY landed_at DESC, file_name DESC, pos DESC) AS rn
  FROM schedule_elements JOIN (SELECT DISTINCT key, id FROM game_keys WHERE kind = 'rule') ON rule_key = key
  WHERE pri = 1 AND start_time IS NOT NULL)""",
    """SELECT s.start_time, s.rule_id AS stored_rule_id, l.rule_id AS latest_rule_id, s.stage_ids AS stored_stage_ids,
       l.stage_ids AS latest_stage_ids,
       (SELECT count(*) FROM (SELECT DISTINCT start_time, group_id FROM league_rows) g WHERE g.start_time = s.start_time) AS groups
FROM schedules s JOIN latest l ON s.start_time = l.start_time AND l.rn = 1
WHERE s.rule_id <> l.rule_id OR list_sort([coalesce(x, -1) for x in s.stage_ids]) <> list_sort([coalesce(x, -1) for x in l.stage_ids])""",
)
