"""Boards and player histories: rankings with current names, group members and schedule context."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.functions.time import add_months, month_start, ntz
from rankstats.operators.loads import (
    FEST_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    LEAGUE_ROWS_SQL,
    NAMES_SQL,
    SCHEDULES_SQL,
    X_ROWS_SQL,
    with_ctes,
)
from rankstats.operators.names import attach_latest_name

MEMBER_FIELDS = ("player_id", "weapon_id", "player_name")


def member_struct() -> Column:
    return F.struct(*[F.col(c) for c in MEMBER_FIELDS])


def group_fields() -> list[Column]:
    """Group-level type, rank and rating, each from the smallest player id whose row carries it, a null id last."""
    def first(c: str) -> Column:
        order = F.struct(F.col("player_id").isNull().alias("nameless"), "player_id")
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    return [first("group_type"), first("rank"), first("rating")]


def with_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with their league groups. Rows of a slot that lack a group id form one group."""
    groups = groups.withColumnsRenamed({"start_time": "_slot", "group_id": "_group"})
    same = (F.col("start_time") == F.col("_slot")) & F.col("group_id").eqNullSafe(F.col("_group"))
    return rows.join(groups, same, how).drop("_slot", "_group")


def group_members(league: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per stored group (slot, group id) with its type, rank, rating and named members.

    Members are sorted by player id, a null one last, then weapon; a group that lost members in the feed keeps only the stored ones.
    Group-level fields are constant in a feed; if two files disagree, the values on the smallest member row win.
    The collected list is bounded by the group size (4), so it never gathers an unbounded group.
    """
    # Whole rows are exchanged, since groups are too small for partial results to be any smaller.
    named = attach_latest_name(league, latest).repartition("start_time", "group_id")
    ordered = F.array_sort(F.collect_list(F.struct(F.col("player_id").isNull().alias("nameless"), member_struct().alias("member"))))
    return named.groupBy("start_time", "group_id").agg(*group_fields(), F.transform(ordered, lambda m: m["member"]).alias("group_members"))


def x_leaderboard(x: DataFrame, latest: DataFrame) -> DataFrame:
    """Every X row with the player's current name (null when none); boards read by rank then player id."""
    return attach_latest_name(x, latest).select(
        "start_time", "rule_id", "player_id", "weapon_id", "rank", "rating", "player_name"
    )


def league_leaderboard(league: DataFrame, latest: DataFrame) -> DataFrame:
    """Every league board as one row per group with named members; boards read by rank then group id."""
    return group_members(league, latest).select(
        "start_time", "group_id", "group_type", "rank", "rating", "group_members"
    )


def fest_leaderboard(fest: DataFrame, latest: DataFrame) -> DataFrame:
    """Both teams of every fest board with current names; the fest row's own player id is kept."""
    return attach_latest_name(fest, latest).select(
        "region", "splatfest_id", "team_id", "player_id", "weapon_id", "rank", "rating", "player_name"
    )


def player_x_history(x: DataFrame) -> DataFrame:
    """Each player's X rows, newest month first, then by rule, with a 1-based position."""
    w = Window.partitionBy("player_id").orderBy(F.col("start_time").desc(), F.col("rule_id").asc())
    return x.select(
        "player_id",
        F.row_number().over(w).alias("position"),
        "start_time",
        "rule_id",
        "weapon_id",
        "rank",
        "rating",
    )


def with_teammates(named: DataFrame) -> DataFrame:
    """Add the other stored members of each row's group to league rows with names; null, never empty, for a lone one."""
    entry = F.struct(F.col("player_id").isNull().alias("nameless"), member_struct().alias("member"))
    rows = named.withColumn("_group_members", F.collect_list(entry).over(Window.partitionBy("start_time", "group_id")))
    others = F.filter(F.array_sort("_group_members"), lambda m: ~m["member"]["player_id"].eqNullSafe(F.col("player_id")))
    mates = F.transform(others, lambda m: m["member"])
    return rows.withColumn("teammates", F.when(F.size(mates) > 0, mates)).drop("_group_members")


def player_league_history(league: DataFrame, schedules: DataFrame, latest: DataFrame) -> DataFrame:
    """Each player's league rows with the slot's rule and stages and the other stored members of the group.

    Names come first, so that one exchange by slot serves both the schedule and the members.
    """
    named = attach_latest_name(league, latest).join(schedules.select("start_time", "rule_id", "stage_ids"), "start_time", "inner")
    return with_teammates(named).select(
        "start_time",
        "group_type",
        "group_id",
        "player_id",
        "weapon_id",
        "rank",
        "rating",
        "rule_id",
        "stage_ids",
        "teammates",
    )


def player_fest_history(fest: DataFrame, fest_schedules: DataFrame) -> DataFrame:
    """Each player's fest rows with the fest's dates, colours and team names; fests without a schedule drop out."""
    return fest.join(F.broadcast(fest_schedules), ["region", "splatfest_id"], "inner").select(
        "region",
        "splatfest_id",
        "team_id",
        "player_id",
        "weapon_id",
        "rank",
        "rating",
        "start_time",
        "end_time",
        "colors",
        "team_names",
    )


def x_board_movement(x: DataFrame, latest: DataFrame) -> DataFrame:
    """Who stayed, came, returned or left on each X board since the same rule's board of the month before.

    One pass over each player's rows in a rule tells where the player stood before and after, so boards aren't joined
    with each other. A board without one in the month before has no rows.
    """
    rows = x.filter(F.col("player_id").isNotNull())
    boards = rows.select("start_time", "rule_id").distinct()
    compared = boards.join(boards.select(add_months("start_time", 1).alias("start_time"), "rule_id"), ["start_time", "rule_id"], "left_semi")
    own = Window.partitionBy("rule_id", "player_id").orderBy("start_time")
    last = F.lag(F.struct("start_time", "rank", "rating")).over(own)
    rows = rows.withColumns({"_last": last, "_next": F.lead("start_time").over(own)})
    stayed = F.col("_last.start_time") == add_months("start_time", -1)
    before = lambda c: F.when(stayed, F.col(f"_last.{c}")).alias(f"previous_{c}")
    status = F.when(stayed, "stayed").when(F.col("_last").isNotNull(), "returned").otherwise("new").alias("status")
    there = rows.select("start_time", "rule_id", "player_id", status, "rank", before("rank"), "rating", before("rating"))
    following = add_months("start_time", 1)
    left = rows.filter(F.col("_next").isNull() | (F.col("_next") != following)).select(
        following.alias("start_time"), "rule_id", "player_id", F.lit("left").alias("status"),
        F.lit(None).cast("int").alias("rank"), F.col("rank").alias("previous_rank"),
        F.lit(None).cast("decimal(5,1)").alias("rating"), F.col("rating").alias("previous_rating"),
    )
    moved = there.unionByName(left).join(compared, ["start_time", "rule_id"], "left_semi")
    return attach_latest_name(moved, latest).select(
        "start_time", "rule_id", "player_id", "player_name", "status", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_diff"), "rating", "previous_rating",
    )


def started_fests(fest_schedules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Fests that started strictly before ``as_of``, running ones included, newest first."""
    return fest_schedules.filter(F.col("start_time") < ntz(as_of)).orderBy(
        F.col("start_time").desc(), F.col("region").asc()
    )


def player_career_summary(
    x: DataFrame, league: DataFrame, fest: DataFrame, fest_schedules: DataFrame, latest: DataFrame
) -> DataFrame:
    """One row per player over all three ranking kinds, in a single aggregation over the union of facts."""
    fest_t = fest.join(F.broadcast(fest_schedules.select("region", "splatfest_id", "start_time")), ["region", "splatfest_id"], "left")
    facts = (
        x.select("player_id", F.lit("x").alias("kind"), "rating", "start_time")
        .unionByName(league.select("player_id", F.lit("league").alias("kind"), "rating", "start_time"))
        .unionByName(fest_t.select("player_id", F.lit("fest").alias("kind"), "rating", "start_time"))
    )
    agg = facts.groupBy("player_id").agg(
        F.count_if(F.col("kind") == "x").alias("x_rows"),
        F.count_if(F.col("kind") == "league").alias("league_rows"),
        F.count_if(F.col("kind") == "fest").alias("fest_rows"),
        F.max(F.when(F.col("kind") == "x", F.col("rating"))).alias("best_x_rating"),
        F.max(F.when(F.col("kind") == "league", F.col("rating"))).alias("best_league_rating"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )
    return attach_latest_name(agg, latest).select(
        "player_id",
        "x_rows",
        "league_rows",
        "fest_rows",
        "best_x_rating",
        "best_league_rating",
        "first_seen",
        "last_seen",
        "player_name",
    )


def player_ranking_profiles(
    x: DataFrame, league: DataFrame, fest: DataFrame, schedules: DataFrame, fest_schedules: DataFrame, latest: DataFrame
) -> DataFrame:
    """Every player's profile page: all X, league and fest rows in one long table, newest first within each section.

    A player can be on at most a few boards per slot, so numbering one player's rows is bounded by the calendar.
    """
    def numbered(section: str, rows: DataFrame, *ties: str | Column) -> DataFrame:
        newest = Window.partitionBy("player_id").orderBy(F.col("start_time").desc(), *ties)
        position = F.row_number().over(newest).cast("bigint")
        return attach_latest_name(rows, latest).withColumns({"section": F.lit(section), "position": position})

    # League rows are numbered before their teammates are added, so that only narrow rows are exchanged by player. Those
    # without a player are teammates too, so they go last.
    scheduled = league.join(schedules.select("start_time", "rule_id", "stage_ids"), "start_time", "inner")
    parts = [
        numbered("x", x.filter(F.col("player_id").isNotNull()), "rule_id"),
        with_teammates(numbered("league", scheduled, "rule_id", F.col("group_id").asc_nulls_last())),
        numbered("fest", player_fest_history(fest, fest_schedules).filter(F.col("player_id").isNotNull()), "region", "splatfest_id", "team_id"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.filter(F.col("player_id").isNotNull()).select(
        "player_id",
        "section",
        "position",
        "player_name",
        "start_time",
        "rule_id",
        "weapon_id",
        "rank",
        "rating",
        "group_type",
        "group_id",
        "stage_ids",
        "teammates",
        "region",
        "splatfest_id",
        "team_id",
    )


def player_retention(x: DataFrame, league: DataFrame) -> DataFrame:
    """How many players of each starting month are on the boards again one, two, ... calendar months later.

    Players are reduced to their set of months before the only large shuffle; all later steps work on months.
    """
    def active(df: DataFrame, kind: str) -> DataFrame:
        months = df.filter(F.col("player_id").isNotNull())
        return months.select(F.lit(kind).alias("kind"), "player_id", month_start("start_time").alias("month"))

    def months_after(later: str, earlier: str) -> Column:
        return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)

    players = active(x, "x").unionByName(active(league, "league")).groupBy("kind", "player_id").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("months")
    )
    returned = (
        players.select("kind", "cohort", F.explode("months").alias("month"))
        .groupBy("kind", "cohort", "month")
        .agg(F.count("*").alias("players"))
        .withColumn("last_month", F.max("month").over(Window.partitionBy("kind")))
    )
    grid = returned.filter(F.col("month") == F.col("cohort")).select(
        "kind",
        "cohort",
        F.explode(F.sequence(F.lit(0), months_after("last_month", "cohort"))).alias("months_later"),
        F.col("players").alias("cohort_players"),
    )
    counts = returned.select("kind", "cohort", months_after("month", "cohort").alias("months_later"), "players")
    filled = grid.join(counts, ["kind", "cohort", "months_later"], "left").fillna(0, ["players"])
    return filled.select(
        "kind",
        "cohort",
        "months_later",
        "cohort_players",
        "players",
        (F.lit(100.0) * F.col("players") / F.col("cohort_players")).alias("share"),
    )


# Reference SQL (DuckDB) for boards and histories, built on the load CTEs.
_NAMED_MEMBERS_SQL = """
named_members AS (
  SELECT l.start_time, l.group_id, l.player_id, l.weapon_id, n.player_name
  FROM league_rows l LEFT JOIN latest_names n USING (player_id)),
board_groups AS (
  SELECT start_time, group_id, first(group_type ORDER BY player_id NULLS LAST) FILTER (WHERE group_type IS NOT NULL) AS group_type,
         first(rank ORDER BY player_id NULLS LAST) FILTER (WHERE rank IS NOT NULL) AS rank,
         first(rating ORDER BY player_id NULLS LAST) FILTER (WHERE rating IS NOT NULL) AS rating,
         list({'player_id': player_id, 'weapon_id': weapon_id, 'player_name': player_name}
              ORDER BY player_id, weapon_id, player_name) AS group_members
  FROM (SELECT l.*, n.player_name FROM league_rows l LEFT JOIN latest_names n USING (player_id))
  GROUP BY start_time, group_id)"""
_MATES_SQL = """mates AS (
  SELECT a.start_time, a.group_id, a.player_id,
         list({'player_id': b.player_id, 'weapon_id': b.weapon_id, 'player_name': b.player_name}
              ORDER BY b.player_id, b.weapon_id) AS teammates
  FROM league_rows a JOIN named_members b
    ON a.start_time = b.start_time AND a.group_id IS NOT DISTINCT FROM b.group_id
    AND a.player_id IS DISTINCT FROM b.player_id
  GROUP BY a.start_time, a.group_id, a.player_id)"""

X_LEADERBOARD_SQL = with_ctes(
    NAMES_SQL,
    "SELECT x.start_time, x.rule_id, x.player_id, x.weapon_id, x.rank, x.rating, n.player_name "
    "FROM x_rows x LEFT JOIN latest_names n USING (player_id)",
)
LEAGUE_LEADERBOARD_SQL = with_ctes(
    NAMES_SQL,
    LEAGUE_ROWS_SQL,
    _NAMED_MEMBERS_SQL,
    "SELECT start_time, group_id, group_type, rank, rating, group_members FROM board_groups",
)
FEST_LEADERBOARD_SQL = with_ctes(
    NAMES_SQL,
    "SELECT f.region, f.splatfest_id, f.team_id, f.player_id, f.weapon_id, f.rank, f.rating, n.player_name "
    "FROM fest_rows f LEFT JOIN latest_names n USING (player_id)",
)
PLAYER_X_HISTORY_SQL = with_ctes(
    X_ROWS_SQL,
    """SELECT player_id,
       CAST(row_number() OVER (PARTITION BY player_id ORDER BY start_time DESC, rule_id) AS INTEGER) AS position,
       start_time, rule_id, weapon_id, rank, rating
FROM x_rows""",
)
PLAYER_LEAGUE_HISTORY_SQL = with_ctes(
    NAMES_SQL,
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    _NAMED_MEMBERS_SQL,
    _MATES_SQL,
    """SELECT l.start_time, l.group_type, l.group_id, l.player_id, l.weapon_id, l.rank, l.rating, s.rule_id, s.stage_ids,
       m.teammates
FROM league_rows l JOIN schedules s USING (start_time)
LEFT JOIN mates m ON m.start_time = l.start_time AND m.group_id IS NOT DISTINCT FROM l.group_id
  AND m.player_id IS NOT DISTINCT FROM l.player_id""",
)
PLAYER_FEST_HISTORY_SQL = with_ctes(
    FEST_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    "SELECT f.region, f.splatfest_id, f.team_id, f.player_id, f.weapon_id, f.rank, f.rating, s.start_time, "
    "s.end_time, s.colors, s.team_names FROM fest_rows f JOIN fest_schedules s USING (region, splatfest_id)",
)
STARTED_FESTS_SQL = with_ctes(
    FEST_SCHEDULES_SQL, "SELECT * FROM fest_schedules WHERE start_time < now() AT TIME ZONE 'UTC'"
)
PLAYER_RANKING_PROFILES_SQL = with_ctes(
    NAMES_SQL,
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    FEST_SCHEDULES_SQL,
    _NAMED_MEMBERS_SQL,
    _MATES_SQL,
    """profile_rows AS (
  SELECT 'x' AS section, player_id, start_time, rule_id, weapon_id, rank, rating, NULL AS group_type, NULL AS group_id,
         NULL AS stage_ids, NULL AS teammates, NULL AS region, NULL AS splatfest_id, NULL AS team_id FROM x_rows
  UNION ALL
  SELECT 'league', l.player_id, l.start_time, s.rule_id, l.weapon_id, l.rank, l.rating, l.group_type, l.group_id,
         s.stage_ids, m.teammates, NULL, NULL, NULL
  FROM league_rows l JOIN schedules s USING (start_time)
  LEFT JOIN mates m ON m.start_time = l.start_time AND m.group_id IS NOT DISTINCT FROM l.group_id
  AND m.player_id IS NOT DISTINCT FROM l.player_id
  UNION ALL
  SELECT 'fest', f.player_id, s.start_time, NULL, f.weapon_id, f.rank, f.rating, NULL, NULL, NULL, NULL, f.region,
         f.splatfest_id, f.team_id
  FROM fest_rows f JOIN fest_schedules s USING (region, splatfest_id))""",
    """SELECT player_id, section,
       row_number() OVER (PARTITION BY player_id, section
                          ORDER BY start_time DESC, rule_id, group_id, region, splatfest_id, team_id) AS position,
       n.player_name, start_time, rule_id, weapon_id, rank, rating, group_type, group_id, stage_ids, teammates, region,
       splatfest_id, team_id
FROM profile_rows LEFT JOIN latest_names n USING (player_id)
WHERE player_id IS NOT NULL""",
)
PLAYER_RETENTION_SQL = with_ctes(
    X_ROWS_SQL,
    LEAGUE_ROWS_SQL,
    """active_months AS (
  SELECT DISTINCT kind, player_id, CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month
  FROM (SELECT 'x' AS kind, player_id, start_time FROM x_rows
        UNION ALL SELECT 'league', player_id, start_time FROM league_rows)
  WHERE player_id IS NOT NULL),
first_months AS (SELECT kind, player_id, min(month) AS cohort FROM active_months GROUP BY kind, player_id),
returned AS (
  SELECT kind, cohort, datediff('month', cohort, month) AS months_later, count(*) AS players
  FROM active_months JOIN first_months USING (kind, player_id) GROUP BY ALL),
last_months AS (SELECT kind, max(month) AS last_month FROM active_months GROUP BY kind),
cohort_grid AS (
  SELECT kind, cohort, count(*) AS cohort_players,
         unnest(range(0, datediff('month', cohort, any_value(last_month)) + 1)) AS months_later
  FROM first_months JOIN last_months USING (kind) GROUP BY kind, cohort)""",
    """SELECT kind, cohort, CAST(months_later AS INTEGER) AS months_later, cohort_players, coalesce(players, 0) AS players,
       100.0::DOUBLE * coalesce(players, 0) / cohort_players AS share
FROM cohort_grid LEFT JOIN returned USING (kind, cohort, months_later)""",
)
PLAYER_CAREER_SUMMARY_SQL = with_ctes(
    NAMES_SQL,
    LEAGUE_ROWS_SQL,
    FEST_SCHEDULES_SQL,
    """facts AS (
  SELECT player_id, 'x' AS kind, rating, start_time FROM x_rows
  UNION ALL SELECT player_id, 'league', rating, start_time FROM league_rows
  UNION ALL SELECT f.player_id, 'fest', f.rating, s.start_time
  FROM fest_rows f LEFT JOIN fest_schedules s USING (region, splatfest_id))""",
    """SELECT player_id, count(*) FILTER (WHERE kind = 'x') AS x_rows, count(*) FILTER (WHERE kind = 'league') AS league_rows,
       count(*) FILTER (WHERE kind = 'fest') AS fest_rows, max(rating) FILTER (WHERE kind = 'x') AS best_x_rating,
       max(rating) FILTER (WHERE kind = 'league') AS best_league_rating, min(start_time) AS first_seen,
       max(start_time) AS last_seen, any_value(n.player_name) AS player_name
FROM facts LEFT JOIN latest_names n USING (player_id)
GROUP BY player_id""",
)

X_BOARD_MOVEMENT_SQL = with_ctes(
    NAMES_SQL,
    """ranked AS (SELECT * FROM x_rows WHERE player_id IS NOT NULL),
boards AS (SELECT DISTINCT start_time, rule_id FROM ranked),
compared AS (
  SELECT b.start_time, b.rule_id, a.start_time AS earlier
  FROM boards b JOIN boards a ON a.rule_id = b.rule_id AND a.start_time + INTERVAL 1 MONTH = b.start_time),
later AS (SELECT c.start_time, r.* EXCLUDE (start_time) FROM compared c JOIN ranked r USING (start_time, rule_id)),
before AS (SELECT c.start_time, r.* EXCLUDE (start_time) FROM compared c JOIN ranked r ON r.start_time = c.earlier AND r.rule_id = c.rule_id)""",
    """SELECT start_time, rule_id, player_id, n.player_name,
       CASE WHEN l.rank IS NULL AND l.weapon_id IS NULL THEN 'left' WHEN b.weapon_id IS NOT NULL THEN 'stayed'
            WHEN EXISTS (SELECT 1 FROM ranked r WHERE r.rule_id = l.rule_id AND r.player_id = l.player_id AND r.start_time < l.start_time)
            THEN 'returned' ELSE 'new' END AS status,
       l.rank, b.rank AS previous_rank, b.rank - l.rank AS rank_diff, l.rating, b.rating AS previous_rating
FROM later l FULL JOIN before b USING (start_time, rule_id, player_id) LEFT JOIN latest_names n USING (player_id)""",
)
