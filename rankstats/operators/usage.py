"""Weapon usage: share and rank per ranking slice, month-over-month trends, family counts and compositions.

The fact tables are first reduced to counts per (slice, weapon) with a map-side partial aggregate; everything after
that works on dimension-sized data, so the per-slice windows never see fact rows. The weapon dimension is a fixed
catalogue and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.functions.time import add_months, month_start, ntz
from rankstats.operators.distributions import exact_mean
from rankstats.operators.leaderboards import group_fields
from rankstats.operators.loads import (
    FEST_ROWS_SQL,
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    WEAPONS_SQL,
    X_ROWS_SQL,
    with_ctes,
)

SLICE_KEYS = ["kind", "start_time", "region", "splatfest_id", "rule_id"]
GROUPINGS = {
    "weapons": "original_id",
    "mains": "main_reference",
    "subs": "sub_weapon_id",
    "specials": "special_weapon_id",
}
RULE_IDS = (1, 2, 3, 4)


def originals(weapons: DataFrame) -> DataFrame:
    """Catalogue entries that are not reskins."""
    return weapons.filter(F.col("reskin_of").isNull())


def with_original(df: DataFrame, weapons: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``original_id`` (a reskin's original, one hop) and the used weapon's main, sub and special."""
    dim = weapons.select(
        F.col("weapon_id").alias("_wid"),
        F.coalesce(F.col("reskin_of"), F.col("weapon_id")).alias("original_id"),
        "main_reference",
        "sub_weapon_id",
        "special_weapon_id",
    )
    return df.join(F.broadcast(dim), df["weapon_id"] == dim["_wid"], how).drop("_wid")


def slice_counts(
    x: DataFrame, league: DataFrame | None = None, fest: DataFrame | None = None, schedules: DataFrame | None = None
) -> DataFrame:
    """Appearances per (slice, weapon used), per rule 1-4 and for all rules (rule 0).

    League rows take their slot's rule; a row without a schedule counts only in rule 0. Fest slices are per region
    and fest with rule 0. A kind passed as ``None`` contributes no slices.
    """
    xs = x.groupBy(month_start("start_time").alias("start_time"), "rule_id", "weapon_id").agg(F.count("*").alias("count"))

    def shaped(df: DataFrame, kind: str) -> DataFrame:
        cols = {
            "kind": F.lit(kind),
            "start_time": F.col("start_time") if "start_time" in df.columns else F.lit(None).cast("timestamp_ntz"),
            "region": F.col("region") if "region" in df.columns else F.lit(None).cast("string"),
            "splatfest_id": F.col("splatfest_id") if "splatfest_id" in df.columns else F.lit(None).cast("int"),
            "rule_id": F.col("rule_id").cast("smallint") if "rule_id" in df.columns else F.lit(0).cast("smallint"),
        }
        return df.select(*[v.alias(k) for k, v in cols.items()], "weapon_id", "count")

    per_rule = shaped(xs, "x")
    if league is not None:
        lg = league.select("start_time", "weapon_id").join(schedules.select("start_time", "rule_id"), "start_time", "left")
        lg = lg.groupBy(month_start("start_time").alias("start_time"), "rule_id", "weapon_id").agg(
            F.count("*").alias("count")
        )
        per_rule = per_rule.unionByName(shaped(lg, "league"))
    all_rules = per_rule.groupBy("kind", "start_time", "region", "splatfest_id", "weapon_id").agg(
        F.sum("count").alias("count")
    ).withColumn("rule_id", F.lit(0).cast("smallint"))
    out = per_rule.filter(F.col("rule_id").isin(*RULE_IDS)).unionByName(all_rules)
    if fest is not None:
        fs = fest.groupBy("region", "splatfest_id", "weapon_id").agg(F.count("*").alias("count"))
        out = out.unionByName(shaped(fs, "fest"))
    return out


def share_and_rank(counts: DataFrame, partition: list[str], value: str = "count") -> DataFrame:
    """``rank`` = 1 + values with a larger count, ``percentage`` = 100 * count / partition total."""
    w_rank = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    w_all = Window.partitionBy(*partition)
    return counts.withColumn("rank", F.rank().over(w_rank).cast("bigint")).withColumn(
        "percentage", F.lit(100.0) * F.col(value) / F.sum(value).over(w_all)
    )


def usage_share(
    x: DataFrame,
    league: DataFrame | None,
    fest: DataFrame | None,
    schedules: DataFrame | None,
    weapons: DataFrame,
    by: str = "weapons",
) -> DataFrame:
    """Usage share per slice for one grouping: original weapons, mains, subs or specials.

    Rows whose weapon is not in the catalogue are left out. ``weapons`` folds reskins into their originals and
    carries the original's sub and special; the other groupings take the value of the weapon used.
    """
    if by not in GROUPINGS:
        raise ValueError(f"unknown grouping {by!r}")
    key = GROUPINGS[by]
    counts = with_original(slice_counts(x, league, fest, schedules), weapons)
    grouped = counts.groupBy(*SLICE_KEYS, F.col(key).cast("smallint").alias("_value")).agg(
        F.sum("count").cast("bigint").alias("count")
    )
    ranked = share_and_rank(grouped, SLICE_KEYS)
    if by == "weapons":
        kit = weapons.select(F.col("weapon_id").alias("_value"), "sub_weapon_id", "special_weapon_id")
        ranked = ranked.join(F.broadcast(kit), "_value", "left")
        return ranked.select(
            *SLICE_KEYS,
            F.col("_value").alias("weapon_id"),
            "sub_weapon_id",
            "special_weapon_id",
            "count",
            "rank",
            "percentage",
        )
    out_col = {"mains": "weapon_id", "subs": "sub_weapon_id", "specials": "special_weapon_id"}[by]
    return ranked.select(*SLICE_KEYS, F.col("_value").alias(out_col), "count", "rank", "percentage")


def ranking_slice(
    kind: str,
    x: DataFrame,
    league: DataFrame,
    fest: DataFrame,
    schedules: DataFrame,
    start=None,
    end=None,
    rule: int = 0,
    region: str | None = None,
    fest_id: int | None = None,
) -> DataFrame:
    """Cut one ranking kind to ``[start, end)`` (or a fest) with an optional rule; output in one common shape.

    Without an end, everything from the start on counts.
    """
    in_range = F.col("start_time") >= ntz(start) if kind != "fest" else None
    if end is not None and kind != "fest":
        in_range &= F.col("start_time") < ntz(end)
    if rule not in (0, 1, 2, 3, 4):
        raise ValueError("rule must be 0-4")
    null = F.lit(None)
    if kind == "x":
        df = x.filter(in_range)
        if rule:
            df = df.filter(F.col("rule_id") == rule)
        return df.select(
            "start_time", "rule_id", null.cast("string").alias("group_type"), null.cast("string").alias("group_id"),
            null.cast("string").alias("region"), null.cast("int").alias("splatfest_id"),
            null.cast("smallint").alias("team_id"), "player_id", "weapon_id", "rank", "rating",
        )
    if kind == "league":
        df = league.filter(in_range)
        if rule:
            sched = schedules.filter(F.col("rule_id") == rule).select("start_time")
            df = df.join(sched, "start_time", "left_semi")
        return df.select(
            "start_time", null.cast("smallint").alias("rule_id"), "group_type", "group_id",
            null.cast("string").alias("region"), null.cast("int").alias("splatfest_id"),
            null.cast("smallint").alias("team_id"), "player_id", "weapon_id", "rank", "rating",
        )
    if kind == "fest":
        df = fest.filter((F.col("region") == region) & (F.col("splatfest_id") == fest_id))
        return df.select(
            null.cast("timestamp_ntz").alias("start_time"), null.cast("smallint").alias("rule_id"),
            null.cast("string").alias("group_type"), null.cast("string").alias("group_id"), "region",
            "splatfest_id", "team_id", "player_id", "weapon_id", "rank", "rating",
        )
    raise ValueError(f"unknown ranking kind {kind!r}")


def _dimension(weapons: DataFrame, game_keys: DataFrame) -> DataFrame:
    """(grouping, value) for the whole dimension of each grouping."""
    orig = originals(weapons)
    return (
        orig.select(F.lit("weapons").alias("grouping"), F.col("weapon_id").alias("weapon_id"))
        .unionByName(orig.select(F.lit("mains").alias("grouping"), F.col("main_reference").alias("weapon_id")).distinct())
        .unionByName(
            game_keys.filter(F.col("kind") == "sub_weapon").select(F.lit("subs").alias("grouping"), F.col("id").alias("weapon_id")).distinct()
        )
        .unionByName(
            game_keys.filter(F.col("kind") == "special_weapon")
            .select(F.lit("specials").alias("grouping"), F.col("id").alias("weapon_id"))
            .distinct()
        )
        .select("grouping", F.col("weapon_id").cast("smallint").alias("weapon_id"))
    )


def x_usage_trend(x: DataFrame, weapons: DataFrame, game_keys: DataFrame) -> DataFrame:
    """Each month with X rows against the calendar month before, per rule (and 0 for all) and grouping.

    The whole dimension is listed with zeros filled in; group values are taken from each row's original weapon.
    """
    per = x.groupBy("start_time", "rule_id", "weapon_id").agg(F.count("*").alias("n"))
    per = per.unionByName(
        per.groupBy("start_time", "weapon_id").agg(F.sum("n").alias("n")).withColumn("rule_id", F.lit(0).cast("smallint"))
    )
    per = with_original(per, weapons).drop("main_reference", "sub_weapon_id", "special_weapon_id")
    kit = originals(weapons).select(F.col("weapon_id").alias("original_id"), "main_reference", "sub_weapon_id", "special_weapon_id")
    per = per.join(F.broadcast(kit), "original_id", "inner")
    values = F.array(
        *[
            F.struct(F.lit(g).alias("grouping"), F.col(c).cast("smallint").alias("value"))
            for g, c in GROUPINGS.items()
        ]
    )
    counts = (
        per.select("start_time", "rule_id", "n", F.inline(values))
        .groupBy("grouping", "start_time", "rule_id", F.col("value").alias("weapon_id"))
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    months = x.select("start_time").distinct()
    rules = F.array(*[F.lit(r).cast("smallint") for r in (0,) + RULE_IDS])
    grid_keys = months.select("start_time", F.explode(rules).alias("rule_id")).select(
        "start_time", "rule_id", F.explode(F.array(*[F.lit(g) for g in GROUPINGS])).alias("grouping")
    )
    grid = grid_keys.join(F.broadcast(_dimension(weapons, game_keys)), "grouping", "inner")
    cur = counts.withColumnRenamed("n", "current_month_count")
    prev = counts.withColumn("start_time", add_months("start_time", 1)).withColumnRenamed("n", "previous_month_count")
    keys = ["grouping", "start_time", "rule_id", "weapon_id"]
    out = (
        grid.join(cur, keys, "left")
        .join(prev, keys, "left")
        .fillna(0, subset=["current_month_count", "previous_month_count"])
    )
    part = ["grouping", "start_time", "rule_id"]
    out = out.withColumn(
        "previous_month_rank",
        F.rank().over(Window.partitionBy(*part).orderBy(F.col("previous_month_count").desc())).cast("bigint"),
    ).withColumn(
        "current_month_rank",
        F.rank().over(Window.partitionBy(*part).orderBy(F.col("current_month_count").desc())).cast("bigint"),
    )
    return out.select(
        "grouping",
        "start_time",
        "rule_id",
        "weapon_id",
        "previous_month_count",
        "current_month_count",
        "previous_month_rank",
        "current_month_rank",
    )


def weapon_families(weapons: DataFrame) -> DataFrame:
    """(weapon_id, member_id): every catalogue weapon is in its own family; an original's family adds its reskins."""
    own = weapons.select("weapon_id", F.col("weapon_id").alias("member_id"))
    reskins = weapons.filter(F.col("reskin_of").isNotNull()).select(
        F.col("reskin_of").alias("weapon_id"), F.col("weapon_id").alias("member_id")
    )
    return own.unionByName(reskins).join(
        F.broadcast(originals(weapons).select(F.col("weapon_id").alias("_o"))),
        F.col("weapon_id") == F.col("_o"),
        "left",
    ).filter(F.col("_o").isNotNull() | (F.col("weapon_id") == F.col("member_id"))).drop("_o")


def x_weapon_rule_counts(x: DataFrame, weapons: DataFrame) -> DataFrame:
    """X appearances of each weapon family per rule and overall (rule 0), zeros filled for every catalogue weapon."""
    per = x.groupBy("weapon_id", "rule_id").agg(F.count("*").alias("n"))
    fam = weapon_families(weapons)
    joined = per.join(F.broadcast(fam), per["weapon_id"] == fam["member_id"], "inner").select(
        fam["weapon_id"].alias("weapon_id"), "rule_id", "n"
    )
    by_rule = joined.groupBy("weapon_id", "rule_id").agg(F.sum("n").alias("n"))
    overall = joined.groupBy("weapon_id").agg(F.sum("n").alias("n")).withColumn("rule_id", F.lit(0).cast("smallint"))
    counts = by_rule.unionByName(overall)
    grid = weapons.select(
        "weapon_id", F.explode(F.array(*[F.lit(r).cast("smallint") for r in (0,) + RULE_IDS])).alias("rule_id")
    )
    return grid.join(counts, ["weapon_id", "rule_id"], "left").select(
        "weapon_id", "rule_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count")
    )


def group_compositions(league: DataFrame, weapons: DataFrame) -> DataFrame:

    """One row per group: members' weapons sorted as numbers, and the same with reskins folded (null if equal)."""
    fold = weapons.select(F.col("weapon_id").alias("_wid"), F.col("reskin_of").alias("_orig"))
    rows = league.join(F.broadcast(fold), league["weapon_id"] == fold["_wid"], "left").withColumn(
        "_norm", F.coalesce(F.col("_orig"), F.col("weapon_id"))
    )
    g = rows.groupBy("start_time", "group_id").agg(
        *group_fields(),
        F.array_sort(F.collect_list("weapon_id")).alias("weapon_ids"),
        F.array_sort(F.collect_list("_norm")).alias("_norm_ids"),
    )
    return g.select(
        "start_time",
        "group_id",
        "group_type",
        "rank",
        "rating",
        "weapon_ids",
        F.when(F.col("_norm_ids") != F.col("weapon_ids"), F.col("_norm_ids")).alias("normalized_weapon_ids"),
    )


def composition_usage_trend(compositions: DataFrame) -> DataFrame:
    """Groups per (month, group type, composition), with share of the month's groups of that type and rank."""
    comp = F.coalesce(F.col("normalized_weapon_ids"), F.col("weapon_ids"))
    counts = compositions.groupBy(
        month_start("start_time").alias("start_time"), "group_type", comp.alias("composition")
    ).agg(F.count("*").alias("groups"))
    ranked = share_and_rank(counts, ["start_time", "group_type"], value="groups")
    return ranked.select(
        "start_time", "group_type", "composition", "groups", F.col("percentage").alias("share"), "rank"
    )


def weapon_pair_synergy(compositions: DataFrame) -> DataFrame:
    """Pairs of different weapons in one group: how often, against what their popularity explains, and how well rated.

    One aggregation counts the pairs, the single weapons (as a pair with itself) and all groups (as a null pair). A
    group has at most four members, so it yields at most eleven rows.
    """
    weapons = F.array_distinct(F.coalesce("normalized_weapon_ids", "weapon_ids"))
    pairs = F.flatten(
        F.transform("_held", lambda a: F.transform(F.filter("_held", lambda b: a <= b), lambda b: F.struct(a.alias("weapon_a"), b.alias("weapon_b"))))
    )
    null = F.lit(None).cast("smallint")
    every = F.array(F.struct(null.alias("weapon_a"), null.alias("weapon_b")))
    counts = (
        compositions.select("group_type", "rating", weapons.alias("_held"))
        .select("group_type", "rating", F.inline(F.concat(pairs, every)))
        .groupBy("group_type", "weapon_a", "weapon_b")
        .agg(F.count("*").alias("groups"), exact_mean("rating").alias("mean_rating"))
    )
    single = counts.filter(F.col("weapon_a") == F.col("weapon_b"))
    first = single.select("group_type", "weapon_a", F.col("groups").alias("_with_a"))
    second = single.select("group_type", "weapon_b", F.col("groups").alias("_with_b"))
    total = counts.filter(F.col("weapon_a").isNull()).select("group_type", F.col("groups").alias("_all"))
    found = counts.filter(F.col("weapon_a") < F.col("weapon_b"))
    found = found.join(first, ["group_type", "weapon_a"]).join(second, ["group_type", "weapon_b"]).join(total, "group_type")
    expected = F.col("_with_a") * F.col("_with_b") / F.col("_all")
    return found.select(
        "group_type", "weapon_a", "weapon_b", "groups", expected.alias("expected"), (F.col("groups") / expected).alias("lift"), "mean_rating"
    )


def weapon_meta_shift(x: DataFrame, league: DataFrame, weapons: DataFrame) -> DataFrame:
    """Monthly share of each original weapon in X and league rows and its change from the previous month.

    Only (month, weapon) pairs used this month or last month are produced, so no month-by-weapon grid is built.
    """
    def monthly(df: DataFrame, kind: str) -> DataFrame:
        n = df.groupBy(month_start("start_time").alias("start_time"), "weapon_id").agg(F.count("*").alias("n"))
        return n.select("start_time", "weapon_id", *(F.when(F.lit(k == kind), F.col("n")).otherwise(0).alias(k) for k in ("x", "league")))

    # Weapons that are not in the catalogue have no original; they only show that their month has rows.
    counts = with_original(monthly(x, "x").unionByName(monthly(league, "league")), weapons, "left")
    counts = counts.groupBy("start_time", "original_id").agg(F.sum("x").alias("x"), F.sum("league").alias("league"))
    month = Window.partitionBy("start_time")

    def share(kind: str) -> Column:
        total = F.sum(F.when(F.col("original_id").isNotNull(), F.col(kind))).over(month)
        return F.when(total > 0, F.lit(100.0) * F.col(kind) / total).otherwise(F.lit(0.0))

    shares = counts.select("start_time", "original_id", "x", "league", share("x").alias("x_share"), share("league").alias("league_share"))
    # Each share counts for its own month and, as the one to compare with, for the next.
    zero = F.lit(0).cast("bigint")
    own = F.struct("start_time", F.lit(True).alias("now"), "x", "league", "x_share", "league_share", F.lit(0.0).alias("x_before"), F.lit(0.0).alias("league_before"))
    later = F.struct(
        add_months("start_time", 1).alias("start_time"), F.lit(False).alias("now"), zero.alias("x"), zero.alias("league"),
        F.lit(0.0).alias("x_share"), F.lit(0.0).alias("league_share"), F.col("x_share").alias("x_before"), F.col("league_share").alias("league_before"),
    )
    both = shares.select("original_id", F.inline(F.array(own, later))).groupBy("start_time", "original_id").agg(
        F.bool_or("now").alias("now"), *(F.sum(c).alias(c) for c in ("x", "league", "x_share", "league_share", "x_before", "league_before"))
    )
    both = both.withColumn("_has_rows", F.bool_or("now").over(month)).filter("_has_rows AND original_id IS NOT NULL")
    return both.select(
        "start_time",
        F.col("original_id").alias("weapon_id"),
        F.col("x").alias("x_count"),
        F.col("league").alias("league_count"),
        "x_share",
        "league_share",
        (F.col("x_share") - F.col("x_before")).alias("x_share_change"),
        (F.col("league_share") - F.col("league_before")).alias("league_share_change"),
    )


# Reference SQL (DuckDB) for usage queries, built on the load CTEs.
_USAGE_FACTS_SQL = """
usage_facts AS (
  SELECT 'x' AS kind, CAST(date_trunc('month', start_time) AS TIMESTAMP) AS start_time, CAST(NULL AS VARCHAR) AS region,
         CAST(NULL AS INTEGER) AS splatfest_id, rule_id, weapon_id FROM x_rows
  UNION ALL SELECT 'x', CAST(date_trunc('month', start_time) AS TIMESTAMP), NULL, NULL, 0, weapon_id FROM x_rows
  UNION ALL SELECT 'league', CAST(date_trunc('month', l.start_time) AS TIMESTAMP), NULL, NULL, s.rule_id, l.weapon_id
  FROM league_rows l JOIN schedules s USING (start_time)
  UNION ALL SELECT 'league', CAST(date_trunc('month', start_time) AS TIMESTAMP), NULL, NULL, 0, weapon_id FROM league_rows
  UNION ALL SELECT 'fest', NULL, region, splatfest_id, 0, weapon_id FROM fest_rows),
usage_weapons AS (
  SELECT f.kind, f.start_time, f.region, f.splatfest_id, CAST(f.rule_id AS SMALLINT) AS rule_id,
         coalesce(w.reskin_of, w.weapon_id) AS original_id, w.main_reference, w.sub_weapon_id, w.special_weapon_id
  FROM usage_facts f JOIN weapons w ON f.weapon_id = w.weapon_id)"""

_USAGE_BASE = [X_ROWS_SQL, FEST_ROWS_SQL, LEAGUE_ROWS_SQL, SCHEDULES_SQL, WEAPONS_SQL, _USAGE_FACTS_SQL]


def _usage_sql(value: str, out: str, kit: bool) -> str:
    ranked = f"""ranked AS (
  SELECT kind, start_time, region, splatfest_id, rule_id, CAST({value} AS SMALLINT) AS value, count(*) AS count
  FROM usage_weapons GROUP BY ALL)"""
    share = """count, rank() OVER (PARTITION BY kind, start_time, region, splatfest_id, rule_id ORDER BY count DESC) AS rank,
       100.0::DOUBLE * count / sum(count) OVER (PARTITION BY kind, start_time, region, splatfest_id, rule_id) AS percentage"""
    if kit:
        body = f"""SELECT kind, start_time, region, splatfest_id, rule_id, value AS {out}, w.sub_weapon_id, w.special_weapon_id,
       {share}
FROM ranked LEFT JOIN weapons w ON w.weapon_id = ranked.value"""
    else:
        body = f"""SELECT kind, start_time, region, splatfest_id, rule_id, value AS {out},
       {share}
FROM ranked"""
    return with_ctes(*_USAGE_BASE, ranked, body)


WEAPON_USAGE_SHARE_SQL = _usage_sql("original_id", "weapon_id", True)
MAIN_USAGE_SHARE_SQL = _usage_sql("main_reference", "weapon_id", False)
SUB_USAGE_SHARE_SQL = _usage_sql("sub_weapon_id", "sub_weapon_id", False)
SPECIAL_USAGE_SHARE_SQL = _usage_sql("special_weapon_id", "special_weapon_id", False)

RANKING_SLICE_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    SCHEDULES_SQL,
    """SELECT l.start_time, CAST(NULL AS SMALLINT) AS rule_id, l.group_type, l.group_id, CAST(NULL AS VARCHAR) AS region,
       CAST(NULL AS INTEGER) AS splatfest_id, CAST(NULL AS SMALLINT) AS team_id, l.player_id, l.weapon_id, l.rank, l.rating
FROM league_rows l JOIN schedules s USING (start_time)
WHERE l.start_time >= TIMESTAMP '2018-01-01' AND s.rule_id = 1""",
)

X_USAGE_TREND_SQL_CTES = """
trend_originals AS (SELECT * FROM weapons WHERE reskin_of IS NULL),
trend_rows AS (
  SELECT x.start_time, x.rule_id, o.weapon_id AS oid, o.main_reference, o.sub_weapon_id, o.special_weapon_id
  FROM x_rows x JOIN weapons w ON x.weapon_id = w.weapon_id
  JOIN trend_originals o ON o.weapon_id = coalesce(w.reskin_of, w.weapon_id)),
trend_all_rules AS (
  SELECT start_time, rule_id, oid, main_reference, sub_weapon_id, special_weapon_id FROM trend_rows
  UNION ALL SELECT start_time, 0, oid, main_reference, sub_weapon_id, special_weapon_id FROM trend_rows),
trend_values AS (
  SELECT 'weapons' AS grouping, start_time, rule_id, oid AS value FROM trend_all_rules
  UNION ALL SELECT 'mains', start_time, rule_id, main_reference FROM trend_all_rules
  UNION ALL SELECT 'subs', start_time, rule_id, sub_weapon_id FROM trend_all_rules
  UNION ALL SELECT 'specials', start_time, rule_id, special_weapon_id FROM trend_all_rules),
trend_counts AS (SELECT grouping, start_time, rule_id, value, count(*) AS n FROM trend_values GROUP BY ALL),
trend_dims AS (
  SELECT 'weapons' AS grouping, weapon_id AS value FROM trend_originals
  UNION SELECT 'mains', main_reference FROM trend_originals
  UNION SELECT 'subs', id FROM game_keys WHERE kind = 'sub_weapon'
  UNION SELECT 'specials', id FROM game_keys WHERE kind = 'special_weapon'),
trend_grid AS (
  SELECT d.grouping, m.start_time, r.rule_id, d.value
  FROM trend_dims d, (SELECT DISTINCT start_time FROM x_rows) m, (VALUES (0), (1), (2), (3), (4)) r(rule_id)),
trend AS (
  SELECT g.grouping, g.start_time, CAST(g.rule_id AS SMALLINT) AS rule_id, CAST(g.value AS SMALLINT) AS weapon_id,
         coalesce(p.n, 0) AS previous_month_count, coalesce(c.n, 0) AS current_month_count
  FROM trend_grid g
  LEFT JOIN trend_counts c ON c.grouping = g.grouping AND c.start_time = g.start_time AND c.rule_id = g.rule_id
    AND c.value = g.value
  LEFT JOIN trend_counts p ON p.grouping = g.grouping AND p.start_time + INTERVAL 1 MONTH = g.start_time
    AND p.rule_id = g.rule_id AND p.value = g.value),
trend_ranked AS (
  SELECT *, rank() OVER (PARTITION BY grouping, start_time, rule_id ORDER BY previous_month_count DESC) AS previous_month_rank,
         rank() OVER (PARTITION BY grouping, start_time, rule_id ORDER BY current_month_count DESC) AS current_month_rank
  FROM trend)"""

X_USAGE_TREND_SQL = with_ctes(
    X_ROWS_SQL,
    WEAPONS_SQL,
    X_USAGE_TREND_SQL_CTES,
    """SELECT grouping, start_time, rule_id, weapon_id, previous_month_count, current_month_count, previous_month_rank,
       current_month_rank FROM trend_ranked""",
)

FAMILIES_SQL = """
families AS (
  SELECT weapon_id AS fid, weapon_id AS mid FROM weapons
  UNION ALL
  SELECT r.reskin_of, r.weapon_id FROM weapons r JOIN weapons o ON o.weapon_id = r.reskin_of AND o.reskin_of IS NULL)"""

X_WEAPON_RULE_COUNTS_SQL = with_ctes(
    X_ROWS_SQL,
    WEAPONS_SQL,
    FAMILIES_SQL,
    """fam_counts AS (
  SELECT f.fid, x.rule_id, count(*) AS n FROM x_rows x JOIN families f ON x.weapon_id = f.mid GROUP BY ALL),
fam_all AS (
  SELECT fid, rule_id, n FROM fam_counts UNION ALL SELECT fid, 0, sum(n) FROM fam_counts GROUP BY fid)""",
    """SELECT w.weapon_id, CAST(r.rule_id AS SMALLINT) AS rule_id, CAST(coalesce(a.n, 0) AS BIGINT) AS count
FROM weapons w CROSS JOIN (VALUES (0), (1), (2), (3), (4)) r(rule_id)
LEFT JOIN fam_all a ON a.fid = w.weapon_id AND a.rule_id = r.rule_id""",
)

COMPOSITIONS_SQL = """
compositions AS (
  SELECT l.start_time, l.group_id, first(l.group_type ORDER BY l.player_id NULLS LAST) FILTER (WHERE l.group_type IS NOT NULL) AS group_type,
         first(l.rank ORDER BY l.player_id NULLS LAST) FILTER (WHERE l.rank IS NOT NULL) AS rank,
         first(l.rating ORDER BY l.player_id NULLS LAST) FILTER (WHERE l.rating IS NOT NULL) AS rating,
         list_sort(list(l.weapon_id)) AS weapon_ids,
         CASE WHEN list_sort(list(coalesce(w.reskin_of, l.weapon_id))) <> list_sort(list(l.weapon_id))
              THEN list_sort(list(coalesce(w.reskin_of, l.weapon_id))) END AS normalized_weapon_ids
  FROM league_rows l LEFT JOIN weapons w ON l.weapon_id = w.weapon_id
  GROUP BY l.start_time, l.group_id)"""

GROUP_COMPOSITIONS_SQL = with_ctes(LEAGUE_ROWS_SQL, WEAPONS_SQL, COMPOSITIONS_SQL, "SELECT * FROM compositions")

COMPOSITION_USAGE_TREND_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    WEAPONS_SQL,
    COMPOSITIONS_SQL,
    """comp_counts AS (
  SELECT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS start_time, group_type,
         coalesce(normalized_weapon_ids, weapon_ids) AS composition, count(*) AS groups
  FROM compositions GROUP BY ALL)""",
    """SELECT start_time, group_type, composition, groups,
       100.0::DOUBLE * groups / sum(groups) OVER (PARTITION BY start_time, group_type) AS share,
       rank() OVER (PARTITION BY start_time, group_type ORDER BY groups DESC) AS rank
FROM comp_counts""",
)

WEAPON_PAIR_SYNERGY_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    WEAPONS_SQL,
    COMPOSITIONS_SQL,
    """group_weapons AS (
  SELECT start_time, group_id, group_type, rating,
         unnest(list_distinct(coalesce(normalized_weapon_ids, weapon_ids))) AS weapon_id
  FROM compositions),
type_totals AS (SELECT group_type, count(*) AS n FROM compositions GROUP BY group_type),
weapon_totals AS (SELECT group_type, weapon_id, count(*) AS n FROM group_weapons GROUP BY group_type, weapon_id),
pair_groups AS (
  SELECT a.group_type, a.weapon_id AS weapon_a, b.weapon_id AS weapon_b, count(*) AS groups,
         CAST(sum(a.rating) AS DOUBLE) / count(a.rating) AS mean_rating
  FROM group_weapons a JOIN group_weapons b
    ON a.start_time = b.start_time AND a.group_id IS NOT DISTINCT FROM b.group_id AND a.weapon_id < b.weapon_id
  GROUP BY ALL)""",
    """SELECT p.group_type, p.weapon_a, p.weapon_b, p.groups, a.n * b.n / t.n AS expected, p.groups / (a.n * b.n / t.n) AS lift,
       p.mean_rating
FROM pair_groups p JOIN type_totals t USING (group_type)
JOIN weapon_totals a ON a.group_type = p.group_type AND a.weapon_id = p.weapon_a
JOIN weapon_totals b ON b.group_type = p.group_type AND b.weapon_id = p.weapon_b""",
)

WEAPON_META_SHIFT_SQL = with_ctes(
    X_ROWS_SQL,
    LEAGUE_ROWS_SQL,
    WEAPONS_SQL,
    """meta_rows AS (
  SELECT CAST(date_trunc('month', f.start_time) AS TIMESTAMP) AS m, coalesce(w.reskin_of, w.weapon_id) AS wid, f.kind
  FROM (SELECT 'x' AS kind, start_time, weapon_id FROM x_rows
        UNION ALL SELECT 'league', start_time, weapon_id FROM league_rows) f
  JOIN weapons w ON f.weapon_id = w.weapon_id),
meta_wide AS (
  SELECT m, wid, count(*) FILTER (WHERE kind = 'x') AS xc, count(*) FILTER (WHERE kind = 'league') AS lc
  FROM meta_rows GROUP BY m, wid),
meta_totals AS (SELECT m, sum(xc) AS xt, sum(lc) AS lt FROM meta_wide GROUP BY m),
meta_shares AS (
  SELECT w.m, w.wid, w.xc, w.lc,
         CASE WHEN t.xt > 0 THEN 100.0::DOUBLE * w.xc / t.xt ELSE 0.0 END AS xs,
         CASE WHEN t.lt > 0 THEN 100.0::DOUBLE * w.lc / t.lt ELSE 0.0 END AS ls
  FROM meta_wide w JOIN meta_totals t USING (m)),
meta_months AS (
  SELECT DISTINCT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS m
  FROM (SELECT start_time FROM x_rows UNION ALL SELECT start_time FROM league_rows)),
meta_keys AS (
  SELECT m, wid FROM meta_shares UNION SELECT m + INTERVAL 1 MONTH, wid FROM meta_shares)""",
    """SELECT k.m AS start_time, CAST(k.wid AS SMALLINT) AS weapon_id, coalesce(c.xc, 0) AS x_count,
       coalesce(c.lc, 0) AS league_count, coalesce(c.xs, 0.0) AS x_share, coalesce(c.ls, 0.0) AS league_share,
       coalesce(c.xs, 0.0) - coalesce(p.xs, 0.0) AS x_share_change, coalesce(c.ls, 0.0) - coalesce(p.ls, 0.0) AS league_share_change
FROM meta_keys k JOIN meta_months USING (m)
LEFT JOIN meta_shares c ON c.m = k.m AND c.wid = k.wid
LEFT JOIN meta_shares p ON p.m + INTERVAL 1 MONTH = k.m AND p.wid = k.wid""",
)
