"""Records and champions: best rows per weapon, rule and month, top-k boards, and weapon indexes.

Winners (top 1) are ``min_by`` aggregates over an explicit sort key, which aggregate partially before the shuffle and
so stay cheap even when one weapon holds a large share of all rows. Top-k lists are ``row_number`` windows filtered
to ``<= k``; Spark turns the filter into a group limit that also runs before the shuffle. Names and group members
are attached only after the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.functions.weapons import classify_weapon
from rankstats.operators.distributions import SCHEDULED_GROUPS_SQL, league_groups
from rankstats.operators.leaderboards import group_members, with_group
from rankstats.operators.loads import (
    LEAGUE_ROWS_SQL,
    NAMES_SQL,
    SCHEDULES_SQL,
    WEAPON_CLASS_SQL,
    WEAPONS_SQL,
    with_ctes,
)
from rankstats.operators.names import attach_latest_name
from rankstats.operators.usage import COMPOSITIONS_SQL, FAMILIES_SQL, originals, weapon_families, with_original


def best_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """The first row per key under ``order`` (ascending struct of sort fields), as one aggregate."""
    return df.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in columns]
    )


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows at positions 1..k per partition, with ``position``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)


def weapon_champions(x: DataFrame, weapons: DataFrame, latest: DataFrame) -> DataFrame:
    """Best X row of all time per original weapon family and rule, dropped (not replaced) when nameless."""
    rows = with_original(x, weapons).withColumnRenamed("weapon_id", "used_weapon_id")
    best = best_per_key(
        rows,
        ["original_id", "rule_id"],
        [(-F.col("rating")).alias("r"), F.col("start_time").alias("t"), F.col("player_id").alias("p")],
        ["player_id", "rating", "start_time"],
    )
    return attach_latest_name(best, latest, "inner").select(
        F.col("original_id").alias("weapon_id"), "rule_id", "player_id", "player_name", "rating", "start_time"
    )


def monthly_best_rows(x: DataFrame) -> DataFrame:
    """Best X row per month, rule and raw weapon id, with its board rank."""
    return best_per_key(
        x,
        ["start_time", "rule_id", "weapon_id"],
        [(-F.col("rating")).alias("r"), F.col("player_id").alias("p")],
        ["player_id", "rating", "rank"],
    )


def monthly_weapon_champions(x: DataFrame, latest: DataFrame) -> DataFrame:
    """The named players of the months' best rows; a nameless winner gives no row."""
    return attach_latest_name(monthly_best_rows(x), latest, "inner").select(
        "start_time", "rule_id", "weapon_id", "player_id", "player_name", "rating", "rank"
    )


def _rating_order() -> list[Column]:
    return [F.col("rating").desc(), F.col("start_time").asc(), F.col("player_id").asc()]


def x_rating_records(x: DataFrame, latest: DataFrame, k: int = 30) -> DataFrame:
    """The k highest X rows of all time per rule, with current names (nameless rows kept)."""
    top = top_k(x, ["rule_id"], _rating_order(), k)
    return attach_latest_name(top, latest).select(
        "rule_id", "position", "start_time", "player_id", "weapon_id", "rating", "player_name"
    )


def _group_order() -> list[Column]:
    return [F.col("rating").desc(), F.col("start_time").asc(), F.col("group_id").asc_nulls_last()]


def _with_members(top: DataFrame, league: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach all stored members of the selected groups; members are built only for those groups.

    The groups are a few for each list of records, so they go to the league rows and not the other way round.
    """
    chosen = F.broadcast(top.select("start_time", "group_id").distinct())
    members = group_members(with_group(league, chosen, "left_semi"), latest)
    return with_group(top, members.select("start_time", "group_id", F.col("group_members").alias("members")), "left")


def league_rating_records(league: DataFrame, schedules: DataFrame, latest: DataFrame, k: int = 30) -> DataFrame:
    """The k highest-rated scheduled groups per group type and rule; whole groups are ranked, then members added."""
    top = top_k(league_groups(league, schedules), ["group_type", "rule_id"], _group_order(), k)
    return _with_members(top, league, latest).select(
        "group_type", "rule_id", "position", "start_time", "group_id", "rating", "stage_ids", "members"
    )


def x_weapon_records(x: DataFrame, weapons: DataFrame, latest: DataFrame, per_rule: int = 10, overall: int = 30) -> DataFrame:
    """Per catalogue weapon family: top rows per rule and over all rules (rule 0), named players only.

    Positions are fixed before the inner name join, so nameless rows leave gaps rather than being replaced.
    """
    fam = weapon_families(weapons)
    rows = x.join(F.broadcast(fam), x["weapon_id"] == fam["member_id"], "inner").select(
        fam["weapon_id"].alias("family_id"),
        x["rule_id"].alias("row_rule_id"),
        x["start_time"],
        x["player_id"],
        x["weapon_id"].alias("used_weapon_id"),
        x["rating"],
    )
    by_rule = top_k(rows, ["family_id", "row_rule_id"], _rating_order(), per_rule).withColumn("rule_id", F.col("row_rule_id"))
    # Over all rules one player can tie with itself across rules; the rule breaks that tie.
    all_rules = top_k(rows, ["family_id"], _rating_order() + [F.col("row_rule_id").asc()], overall).withColumn(
        "rule_id", F.lit(0).cast("smallint")
    )
    top = by_rule.unionByName(all_rules)
    return attach_latest_name(top, latest, "inner").select(
        F.col("family_id").alias("weapon_id"),
        "rule_id",
        "position",
        "start_time",
        "row_rule_id",
        "player_id",
        "used_weapon_id",
        "rating",
        "player_name",
    )


def league_weapon_records(league: DataFrame, schedules: DataFrame, weapons: DataFrame, latest: DataFrame, k: int = 10) -> DataFrame:
    """Per catalogue weapon family, group type and rule: top scheduled groups in which any member used the family."""
    fam = weapon_families(weapons).withColumnRenamed("weapon_id", "family_id")
    used = league_groups(league, schedules, F.collect_set("weapon_id").alias("_used"))  # bounded by the group's size
    used = used.withColumn("member_id", F.explode("_used")).drop("_used")
    groups = used.join(F.broadcast(fam), "member_id").dropDuplicates(["family_id", "start_time", "group_id"])
    top = top_k(groups, ["family_id", "group_type", "rule_id"], _group_order(), k)
    return _with_members(top, league, latest).select(
        F.col("family_id").alias("weapon_id"),
        "group_type",
        "rule_id",
        "position",
        "start_time",
        "group_id",
        "rating",
        "stage_ids",
        "members",
    )


def league_composition_records(
    compositions: DataFrame, league: DataFrame, schedules: DataFrame, latest: DataFrame, probe: list[int], k: int = 10
) -> DataFrame:
    """Top scheduled groups per rule whose weapons, raw or with reskins folded, equal the probe as a multiset.

    The probe has 4 ids for teams or 2 for pairs, is sorted as numbers and is not itself folded.
    """
    if len(probe) == 4:
        group_type = "T"
    elif len(probe) == 2:
        group_type = "P"
    else:
        raise ValueError("a composition probe needs 4 (team) or 2 (pair) weapon ids")
    target = F.array(*[F.lit(int(w)).cast("smallint") for w in sorted(int(w) for w in probe)])
    match = compositions.filter(
        (F.col("group_type") == group_type)
        & ((F.col("weapon_ids") == target) | F.coalesce(F.col("normalized_weapon_ids") == target, F.lit(False)))
    ).select("start_time", "group_id", "rating")
    groups = match.join(schedules.select("start_time", "rule_id", "stage_ids"), "start_time", "inner")
    top = top_k(groups, ["rule_id"], _group_order(), k)
    return _with_members(top, league, latest).select(
        "rule_id", "position", "start_time", "group_id", "rating", "stage_ids", "members"
    )


def monthly_battle_winners(registered: DataFrame, league: DataFrame, schedules: DataFrame) -> DataFrame:
    """Rank-one groups of every registered monthly battle slot, distinct by slot, type, rating and rule."""
    firsts = league.filter(F.col("rank") == 1).join(registered.select("start_time").distinct(), "start_time", "left_semi")
    return (
        firsts.join(schedules.select("start_time", "rule_id"), "start_time", "inner")
        .select("start_time", "group_type", "rating", "rule_id")
        .distinct()
    )


def weapon_groupings(weapons: DataFrame) -> DataFrame:
    """Inverted indexes: reskins per original, and original ids per main, sub and special, sorted ascending."""
    orig = originals(weapons)
    reskins = weapons.filter(F.col("reskin_of").isNotNull()).select(
        F.lit("reskins").alias("kind"), F.col("reskin_of").alias("key"), "weapon_id"
    )
    index = F.array(
        F.struct(F.lit("main").alias("kind"), F.col("main_reference").alias("key")),
        F.struct(F.lit("sub").alias("kind"), F.col("sub_weapon_id").alias("key")),
        F.struct(F.lit("special").alias("kind"), F.col("special_weapon_id").alias("key")),
    )
    by_kit = orig.select("weapon_id", F.inline(index))
    return (
        reskins.unionByName(by_kit.select("kind", "key", "weapon_id"))
        .groupBy("kind", F.col("key").cast("smallint").alias("key"))
        .agg(F.array_sort(F.collect_list(F.col("weapon_id").cast("smallint"))).alias("weapon_ids"))
    )


def weapon_catalog_view(weapons: DataFrame) -> DataFrame:
    """Original weapons with whether each shares another weapon's main and its class by id range."""
    return originals(weapons).select(
        "weapon_id",
        (F.col("main_reference") != F.col("weapon_id")).alias("is_variant"),
        classify_weapon(F.col("weapon_id")).alias("class"),
    )


# Reference SQL (DuckDB) for records, built on the load CTEs.
_MEMBERS_SQL = """
member_lists AS (
  SELECT l.start_time, l.group_id,
         list({'player_id': l.player_id, 'weapon_id': l.weapon_id, 'player_name': n.player_name}
              ORDER BY l.player_id, l.weapon_id) AS members
  FROM league_rows l LEFT JOIN latest_names n USING (player_id)
  GROUP BY l.start_time, l.group_id)"""

WEAPON_CHAMPIONS_SQL = with_ctes(
    NAMES_SQL,
    WEAPONS_SQL,
    """best AS (
  SELECT * FROM (
    SELECT x.*, coalesce(w.reskin_of, w.weapon_id) AS oid,
           row_number() OVER (PARTITION BY coalesce(w.reskin_of, w.weapon_id), x.rule_id
                              ORDER BY x.rating DESC, x.start_time, x.player_id) AS rn
    FROM x_rows x JOIN weapons w ON x.weapon_id = w.weapon_id) WHERE rn = 1)""",
    """SELECT CAST(oid AS SMALLINT) AS weapon_id, rule_id, player_id, n.player_name, rating, start_time
FROM best JOIN latest_names n USING (player_id)""",
)
MONTHLY_WEAPON_CHAMPIONS_SQL_CTE = """
monthly_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY start_time, rule_id, weapon_id ORDER BY rating DESC, player_id) AS rn
    FROM x_rows) WHERE rn = 1),
monthly_champions AS (
  SELECT b.start_time, b.rule_id, b.weapon_id, b.player_id, n.player_name, b.rating, b.rank
  FROM monthly_best b JOIN latest_names n USING (player_id))"""
MONTHLY_WEAPON_CHAMPIONS_SQL = with_ctes(NAMES_SQL, MONTHLY_WEAPON_CHAMPIONS_SQL_CTE, "SELECT * FROM monthly_champions")
X_RATING_RECORDS_SQL = with_ctes(
    NAMES_SQL,
    """SELECT rule_id, CAST(position AS INTEGER) AS position, start_time, player_id, weapon_id, rating, n.player_name
FROM (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY rating DESC, start_time, player_id) AS position
      FROM x_rows) r
LEFT JOIN latest_names n USING (player_id)
WHERE position <= 30""",
)
LEAGUE_RATING_RECORDS_SQL = with_ctes(
    NAMES_SQL,
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    SCHEDULED_GROUPS_SQL,
    _MEMBERS_SQL,
    """SELECT g.group_type, g.rule_id, CAST(g.position AS INTEGER) AS position, g.start_time, g.group_id, g.rating,
       g.stage_ids, m.members
FROM (SELECT *, row_number() OVER (PARTITION BY group_type, rule_id ORDER BY rating DESC, start_time, group_id) AS position
      FROM scheduled_groups) g
LEFT JOIN member_lists m ON m.start_time = g.start_time AND m.group_id IS NOT DISTINCT FROM g.group_id
WHERE position <= 30""",
)
X_WEAPON_RECORDS_SQL = with_ctes(
    NAMES_SQL,
    WEAPONS_SQL,
    FAMILIES_SQL,
    """fam_rows AS (
  SELECT f.fid, x.rule_id AS row_rule_id, x.start_time, x.player_id, x.weapon_id AS used_weapon_id, x.rating
  FROM x_rows x JOIN families f ON x.weapon_id = f.mid),
fam_top AS (
  SELECT fid, row_rule_id AS rule_id, row_number() OVER (PARTITION BY fid, row_rule_id
                                                          ORDER BY rating DESC, start_time, player_id) AS position, *
  FROM fam_rows
  QUALIFY position <= 10
  UNION ALL
  SELECT fid, 0 AS rule_id, row_number() OVER (PARTITION BY fid ORDER BY rating DESC, start_time, player_id, row_rule_id)
           AS position, *
  FROM fam_rows
  QUALIFY position <= 30)""",
    """SELECT CAST(t.fid AS SMALLINT) AS weapon_id, CAST(t.rule_id AS SMALLINT) AS rule_id, CAST(t.position AS INTEGER) AS position,
       t.start_time, t.row_rule_id, t.player_id, t.used_weapon_id, t.rating, n.player_name
FROM fam_top t JOIN latest_names n USING (player_id)""",
)
LEAGUE_WEAPON_RECORDS_SQL = with_ctes(
    NAMES_SQL,
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    WEAPONS_SQL,
    FAMILIES_SQL,
    SCHEDULED_GROUPS_SQL,
    _MEMBERS_SQL,
    """fam_groups AS (
  SELECT DISTINCT f.fid, l.start_time, l.group_id FROM league_rows l JOIN families f ON l.weapon_id = f.mid),
fam_ranked AS (
  SELECT f.fid, g.*, row_number() OVER (PARTITION BY f.fid, g.group_type, g.rule_id
                                        ORDER BY g.rating DESC, g.start_time, g.group_id) AS position
  FROM fam_groups f JOIN scheduled_groups g ON f.start_time = g.start_time AND f.group_id IS NOT DISTINCT FROM g.group_id)""",
    """SELECT CAST(r.fid AS SMALLINT) AS weapon_id, r.group_type, r.rule_id, CAST(r.position AS INTEGER) AS position,
       r.start_time, r.group_id, r.rating, r.stage_ids, m.members
FROM fam_ranked r LEFT JOIN member_lists m ON m.start_time = r.start_time AND m.group_id IS NOT DISTINCT FROM r.group_id
WHERE r.position <= 10""",
)
COMPOSITION_PROBE = (40, 40, 200, 1050)
LEAGUE_COMPOSITION_RECORDS_SQL = with_ctes(
    NAMES_SQL,
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    WEAPONS_SQL,
    COMPOSITIONS_SQL,
    _MEMBERS_SQL,
    f"""matching AS (
  SELECT c.start_time, c.group_id, c.rating, s.rule_id, s.stage_ids,
         row_number() OVER (PARTITION BY s.rule_id ORDER BY c.rating DESC, c.start_time, c.group_id) AS position
  FROM compositions c JOIN schedules s USING (start_time)
  WHERE c.group_type = 'T' AND (c.weapon_ids = {list(sorted(COMPOSITION_PROBE))}::SMALLINT[]
                                OR c.normalized_weapon_ids = {list(sorted(COMPOSITION_PROBE))}::SMALLINT[]))""",
    """SELECT rule_id, CAST(position AS INTEGER) AS position, matching.start_time, matching.group_id, rating, stage_ids, m.members
FROM matching LEFT JOIN member_lists m ON m.start_time = matching.start_time AND m.group_id IS NOT DISTINCT FROM matching.group_id
WHERE position <= 10""",
)
WEAPON_GROUPINGS_SQL = with_ctes(
    WEAPONS_SQL,
    """SELECT kind, CAST(key AS SMALLINT) AS key, list(CAST(weapon_id AS SMALLINT) ORDER BY weapon_id) AS weapon_ids
FROM (
  SELECT 'reskins' AS kind, reskin_of AS key, weapon_id FROM weapons WHERE reskin_of IS NOT NULL
  UNION ALL SELECT 'main', main_reference, weapon_id FROM weapons WHERE reskin_of IS NULL
  UNION ALL SELECT 'sub', sub_weapon_id, weapon_id FROM weapons WHERE reskin_of IS NULL
  UNION ALL SELECT 'special', special_weapon_id, weapon_id FROM weapons WHERE reskin_of IS NULL)
GROUP BY kind, key""",
)
WEAPON_CATALOG_VIEW_SQL = with_ctes(
    WEAPONS_SQL,
    "SELECT weapon_id, main_reference <> weapon_id AS is_variant, "
    + WEAPON_CLASS_SQL.format(c="weapon_id")
    + " AS class FROM weapons WHERE reskin_of IS NULL",
)
BATTLE_REGISTRATION_SQL = """
battle_seq AS (
  SELECT batch_id, row_number() OVER (ORDER BY min(requested_at) NULLS LAST, batch_id) AS seq
  FROM battle_requests GROUP BY batch_id),
battle_rows AS (
  SELECT r.batch_id, b.seq, r.start_time,
         (r.start_time IS NULL OR count(*) OVER (PARTITION BY r.batch_id, r.start_time) > 1 OR s.start_time IS NULL) AS static_bad
  FROM battle_requests r JOIN battle_seq b USING (batch_id) LEFT JOIN schedules s USING (start_time)),
battle_info AS (
  SELECT batch_id, seq, bool_or(static_bad) AS bad,
         coalesce(list(DISTINCT start_time) FILTER (WHERE start_time IS NOT NULL), []) AS slots
  FROM battle_rows GROUP BY batch_id, seq),
registry(seq, registered) AS (
  SELECT 0, CAST([] AS TIMESTAMP[])
  UNION ALL
  SELECT b.seq, CASE WHEN NOT b.bad AND NOT list_has_any(r.registered, b.slots)
                     THEN list_concat(r.registered, b.slots) ELSE r.registered END
  FROM registry r JOIN battle_info b ON b.seq = r.seq + 1),
battle_decided AS (
  SELECT b.batch_id, b.seq, NOT b.bad AND NOT list_has_any(r.registered, b.slots) AS accepted, r.registered AS before
  FROM battle_info b JOIN registry r ON r.seq = b.seq - 1)"""
MONTHLY_BATTLE_REGISTRATION_SQL = "WITH RECURSIVE " + with_ctes(
    SCHEDULES_SQL,
    BATTLE_REGISTRATION_SQL,
    """SELECT d.batch_id, d.accepted,
       count(*) FILTER (WHERE br.static_bad OR list_contains(d.before, br.start_time)) AS violations,
       CASE WHEN d.accepted THEN count(DISTINCT br.start_time) ELSE 0 END AS registered
FROM battle_decided d JOIN battle_rows br USING (batch_id)
GROUP BY d.batch_id, d.accepted""",
)[len("WITH "):]
MONTHLY_BATTLE_WINNERS_SQL = "WITH RECURSIVE " + with_ctes(
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    BATTLE_REGISTRATION_SQL,
    """registered_slots AS (
  SELECT DISTINCT br.start_time FROM battle_rows br JOIN battle_decided d USING (batch_id) WHERE d.accepted)""",
    """SELECT DISTINCT l.start_time, l.group_type, l.rating, s.rule_id
FROM league_rows l JOIN registered_slots USING (start_time) JOIN schedules s USING (start_time)
WHERE l.rank = 1""",
)[len("WITH "):]


REPORT_SECTIONS = ("x_rating_records", "league_rating_records", "monthly_battle_winners", "weapon_champions")


def records_report(
    x_records: DataFrame, league_records: DataFrame, winners: DataFrame, champions: DataFrame
) -> DataFrame:
    """The records page as one long table: each section's rows in one shape, tagged with the section name.

    Every section is bounded (30 rows per rule, 30 groups per type and rule, one row per registered battle slot, one
    row per weapon family and rule), so the page can be assembled by a client without a single-row document.
    """
    null = F.lit(None)

    def shaped(df: DataFrame, section: str, cols: dict) -> DataFrame:
        base = {
            "rule_id": null.cast("smallint"),
            "group_type": null.cast("string"),
            "position": null.cast("int"),
            "start_time": null.cast("timestamp_ntz"),
            "player_id": null.cast("string"),
            "group_id": null.cast("string"),
            "weapon_id": null.cast("smallint"),
            "rating": null.cast("decimal(5,1)"),
            "player_name": null.cast("string"),
            "stage_ids": null.cast("array<smallint>"),
            "members": null.cast("array<struct<player_id:string,weapon_id:smallint,player_name:string>>"),
        }
        base.update({k: F.col(v) for k, v in cols.items()})
        return df.select(F.lit(section).alias("section"), *[c.alias(k) for k, c in base.items()])

    same = {c: c for c in ("rule_id", "position", "start_time", "player_id", "weapon_id", "rating", "player_name")}
    parts = [
        shaped(x_records, "x_rating_records", same),
        shaped(
            league_records,
            "league_rating_records",
            {c: c for c in ("group_type", "rule_id", "position", "start_time", "group_id", "rating", "stage_ids", "members")},
        ),
        shaped(winners, "monthly_battle_winners", {c: c for c in ("start_time", "group_type", "rating", "rule_id")}),
        shaped(
            champions,
            "weapon_champions",
            {c: c for c in ("weapon_id", "rule_id", "player_id", "player_name", "rating", "start_time")},
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
