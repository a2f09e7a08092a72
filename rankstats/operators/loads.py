"""Loads from landed feeds to the ranking, schedule and dimension tables.

Every load tags each input row with its fate instead of silently filtering, so the stored rows, the quarantined
rejects and the drop counts of the quality report all come from one lazy plan:

* ``flagged``   rows of groups or entries the feed marks as cheaters,
* ``not_final`` entries of X boards that are still being paged,
* ``rejected``  rows that cannot be stored (bad weapon, rating, time or key),
* ``duplicate`` rows that lost to an earlier row of the same primary key,
* ``kept``      the stored rows.

"First landed wins" is an explicit ``row_number`` order (arrival, file, position), never ``dropDuplicates``, so a
replay, a retried file or the same files split into other batches give the same table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.functions.keys import encode_keys, key_dim, long_id, short_id
from rankstats.functions.time import add_months, decode_league_id, epoch_to_ntz
from rankstats.functions.weapons import classify_weapon, parse_weapon_id, to_rating

LEAGUE_COLUMNS = ["start_time", "group_type", "group_id", "player_id", "weapon_id", "rank", "rating"]
X_COLUMNS = ["start_time", "rule_id", "player_id", "weapon_id", "rank", "rating"]
FEST_COLUMNS = ["region", "splatfest_id", "team_id", "player_id", "weapon_id", "rank", "rating"]
SCHEDULE_COLUMNS = ["start_time", "rule_id", "stage_ids"]
FEST_SCHEDULE_COLUMNS = ["region", "splatfest_id", "start_time", "end_time", "colors", "team_names"]
NAME_COLUMNS = ["player_id", "player_name", "last_used"]
WEAPON_COLUMNS = [
    "weapon_id",
    "weapon_key",
    "special_weapon_id",
    "sub_weapon_id",
    "main_reference",
    "weapon_class_id",
    "reskin_of",
]


@dataclass
class Load:
    """Result of one load: ``tagged`` holds every input row with ``fate`` and ``reason``.

    Rows that show a player's name also carry it, as ``_name``, with the time of its use, ``_last_used``.
    """

    feed: str
    tagged: DataFrame
    columns: list[str]
    eligible: DataFrame | None = None

    @property
    def loaded_keys(self) -> DataFrame:
        """Rows that compete for a key (not flagged, not rejected), before duplicates are ranked.

        Every key among them keeps exactly one row, so questions about which slots or keys are loaded can be
        answered from here without the ranking shuffle.
        """
        return self.eligible if self.eligible is not None else self.rows

    @property
    def rows(self) -> DataFrame:
        return self.tagged.filter(F.col("fate") == "kept").select(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        return rejects_of(self.tagged, self.feed)

    @property
    def sightings(self) -> DataFrame:
        """Every use of a name, as (player_id, player_name, last_used)."""
        return self.tagged.filter(F.col("_last_used").isNotNull()).select(
            "player_id", F.col("_name").alias("player_name"), F.col("_last_used").alias("last_used")
        )

    @contextmanager
    def ranked_once(self) -> Iterator[Load]:
        """The same load, read and ranked a single time for its rows, rejects and names while the context is open."""
        t = self.tagged
        needed = [c for c in ("_name", "_last_used", "_not_final") if c in t.columns]
        used = (F.col("fate") != "duplicate") & (F.col("fate") != "flagged")
        if "_last_used" in needed:
            used = used | F.col("_last_used").isNotNull()
        slim = t.filter(used).select(*self.columns, "fate", "reason", *needed, *_reject_columns(t)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield replace(self, tagged=slim)
        finally:
            slim.unpersist()


def _reject_columns(tagged: DataFrame) -> list[Column]:
    """Where a rejected row came from and the raw row as JSON."""
    if "_detail" in tagged.columns:
        return [F.col("_source"), F.col("_detail")]
    source = F.col("file_name") if "file_name" in tagged.columns else F.lit(None).cast("string")
    if "_raw" in tagged.columns:
        raw = F.col("_raw")
    else:
        raw = F.struct(*[c for c in tagged.columns if not c.startswith("_") and c not in ("fate", "reason")])
    rejected = F.col("fate") == "rejected"
    return [F.when(rejected, source).alias("_source"), F.when(rejected, F.to_json(raw)).alias("_detail")]


def rejects_of(tagged: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows: the feed, the reason, the source file and the raw row as JSON."""
    return tagged.filter(F.col("fate") == "rejected").select("reason", *_reject_columns(tagged)).select(
        F.lit(feed).alias("feed"), "reason", F.col("_source").alias("source"), F.col("_detail").alias("detail")
    )


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, or null when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _tag(df: DataFrame, flagged: Column, not_final: Column, reason: Column, key: list[str], order: list[Column]) -> DataFrame:
    """Assign fates in report order; only eligible rows compete for a key, the first by ``order`` wins."""
    eligible = (~flagged) & (~not_final) & reason.isNull()
    df = df.withColumn("_eligible", eligible).withColumn("reason", reason)
    # Rows that can't win a key get a partition of their own, so that malformed keys don't meet in one task.
    df = df.withColumn("_alone", F.when(~F.col("_eligible"), F.monotonically_increasing_id()))
    w = Window.partitionBy(*key, "_alone").orderBy(*order)
    df = df.withColumn("_rn", F.row_number().over(w))
    fate = (
        F.when(flagged, "flagged")
        .when(not_final, "not_final")
        .when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("_rn") > 1, "duplicate")
        .otherwise("kept")
    )
    return df.withColumn("fate", fate).drop("_eligible", "_alone", "_rn")


# ---------------------------------------------------------------------------------------------------------------
# League boards
# ---------------------------------------------------------------------------------------------------------------


def league_board_load(entries: DataFrame) -> Load:
    """League member rows from landed board files.

    A group (file, tag) flagged as cheater anywhere is dropped whole; a missing ``cheater`` counts as clean. The slot
    comes from the epoch field or, when it is missing, from the board id; the group type from ``league_type`` or the
    id's last letter. Rows without an integer weapon or a time are quarantined; unknown integer weapon ids are kept, and
    so are rows without a player, group or rating, since the other members of a group may tell what is missing. Per
    (slot, group, player) the first landed row wins: by arrival, file, then smallest weapon.
    """
    id_start, id_type = decode_league_id("league_id")
    number, text = short_id("principal_id")
    df = entries.select(
        "file_name",
        "landed_at",
        F.coalesce("cheater", F.lit(False)).alias("_cheater"),
        F.coalesce(epoch_to_ntz("start_time"), id_start).alias("start_time"),
        F.when(F.col("league_type") == "team", F.lit("T"))
        .when(F.col("league_type") == "pair", F.lit("P"))
        .when(F.col("league_type").isNull(), id_type)
        .alias("group_type"),
        F.col("tag_id").alias("group_id"),
        number.alias("_number"),
        text.alias("_text"),
        parse_weapon_id("weapon_id").alias("weapon_id"),
        F.col("rank"),
        to_rating("point").alias("rating"),
        F.col("page").alias("_page"),
        F.struct(*entries.columns).alias("_raw"),
    )
    reason = _first_reason(
        [
            (F.col("start_time").isNull(), "bad_time"),
            (F.col("weapon_id").isNull(), "bad_weapon"),
        ]
    )
    # Only rejected rows are shown as they landed.
    df = df.withColumn("_raw", F.when(reason.isNotNull(), F.col("_raw")))
    # All rows of a group id go to one task once, without the fields that their columns were made from. Flags, duplicates
    # and whatever is computed per group later are found there, so the rows aren't exchanged again for any of them.
    flagged = F.max("_cheater").over(Window.partitionBy("group_id", "file_name"))
    df = df.repartition("group_id").withColumns({"player_id": long_id("_number", "_text"), "_flagged": flagged})
    df = df.drop("_cheater", "_number", "_text")
    eligible = df.filter((~F.col("_flagged")) & reason.isNull()).select(*LEAGUE_COLUMNS)
    tagged = _tag(
        df,
        flagged=F.col("_flagged"),
        not_final=F.lit(False),
        reason=reason,
        key=["start_time", "group_id", "player_id"],
        order=[
            F.col("landed_at").asc(),
            F.col("file_name").asc(),
            F.col("weapon_id").asc_nulls_last(),
            # Beyond the stated order, ties between differing copies resolve deterministically.
            F.col("_page").asc_nulls_last(),
            F.col("rank").asc_nulls_last(),
            F.col("rating").asc_nulls_last(),
            F.col("group_type").asc_nulls_last(),
        ],
    )
    return Load("league_entries", tagged, LEAGUE_COLUMNS, eligible=eligible)


# ---------------------------------------------------------------------------------------------------------------
# Monthly X boards
# ---------------------------------------------------------------------------------------------------------------


def x_month_load(pages: DataFrame, game_keys: DataFrame) -> Load:
    """X rows and name sightings from landed monthly board pages.

    The stored month is ``year-month-01``; the rule comes from the seeded rule keys and an unknown key rejects the
    page. A (month, rule) board with any page holding exactly one entry is still being published: it yields no rows
    and no names. Per (month, rule, player) the first entry wins by arrival, file, page and position. Every entry of a
    final board with a name is a sighting dated at the first instant of the next month.
    """
    rules = key_dim(game_keys, "rule", key_col="_rule_key", id_col="rule_id")
    p = (
        pages.join(F.broadcast(rules), pages["rule_key"] == rules["_rule_key"], "left")
        .drop("_rule_key")
        .withColumn("_month", F.try_make_timestamp_ntz("year", "month", F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    )
    single = p.filter(F.size("top_rankings") == 1).select("_month", "rule_id").distinct().withColumn("_single", F.lit(True))
    p = p.join(single, ["_month", "rule_id"], "left").withColumn("_not_final", F.coalesce("_single", F.lit(False)))
    e = p.select(
        "file_name",
        "landed_at",
        "year",
        "month",
        "rule_key",
        "page",
        "rule_id",
        "_month",
        "_not_final",
        F.posexplode("top_rankings").alias("_pos", "_e"),
    )
    e = e.select(
        "file_name",
        "landed_at",
        "year",
        "month",
        "rule_key",
        "page",
        "_pos",
        "_not_final",
        F.col("_month").alias("start_time"),
        "rule_id",
        F.col("_e.principal_id").alias("player_id"),
        F.col("_e.name").alias("name"),
        parse_weapon_id(F.col("_e.weapon.id")).alias("weapon_id"),
        F.col("_e.weapon.id").alias("feed_weapon_id"),
        F.col("_e.rank").alias("rank"),
        to_rating(F.col("_e.x_power")).alias("rating"),
        F.col("_e.x_power").alias("x_power"),
    )
    # An unknown rule rejects the whole page; a board cannot be judged final without its rule.
    reason = _first_reason(
        [
            (F.col("rule_id").isNull() | F.col("start_time").isNull(), "unknown_rule"),
            (F.col("player_id").isNull(), "missing_key"),
            (F.col("weapon_id").isNull(), "bad_weapon"),
            (F.col("rating").isNull(), "bad_rating"),
        ]
    )
    not_final = F.col("_not_final") & F.col("rule_id").isNotNull()
    tagged = _tag(
        e,
        flagged=F.lit(False),
        not_final=not_final,
        reason=F.when(~not_final, reason),
        key=["start_time", "rule_id", "player_id"],
        order=[F.col("landed_at").asc(), F.col("file_name").asc(), F.col("page").asc(), F.col("_pos").asc()],
    )
    named = F.col("rule_id").isNotNull() & (~F.col("_not_final")) & F.col("name").isNotNull() & F.col("player_id").isNotNull()
    tagged = tagged.withColumns({"_name": F.col("name"), "_last_used": F.when(named, add_months("start_time", 1))})
    return Load("x_pages", tagged, X_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Fest boards
# ---------------------------------------------------------------------------------------------------------------


def _fest_entries(feed: DataFrame) -> DataFrame:
    def side(team: int, arr: Column) -> Column:
        return F.transform(
            F.coalesce(arr, F.array()),
            lambda x, i: F.struct(F.lit(team).cast("smallint").alias("team_id"), i.alias("pos"), x.alias("e")),
        )

    return feed.select(
        "file_name",
        "landed_at",
        "region",
        "splatfest_id",
        "page",
        F.explode(F.concat(side(0, F.col("rankings.alpha")), side(1, F.col("rankings.bravo")))).alias("_t"),
    ).select(
        "file_name",
        "landed_at",
        "region",
        "splatfest_id",
        "page",
        F.col("_t.team_id").alias("team_id"),
        F.col("_t.pos").alias("_pos"),
        F.col("_t.e.principal_id").alias("player_id"),
        F.col("_t.e.cheater").alias("cheater"),
        F.col("_t.e.info.nickname").alias("nickname"),
        F.col("_t.e.updated_time").alias("updated_time"),
        F.col("_t.e.info.weapon.id").alias("feed_weapon_id"),
        parse_weapon_id(F.col("_t.e.info.weapon.id")).alias("weapon_id"),
        F.col("_t.e.order").alias("rank"),
        F.col("_t.e.score").alias("score"),
        to_rating(F.col("_t.e.score")).alias("rating"),
    )


def fest_load(feed: DataFrame) -> Load:
    """Fest rows and name sightings from landed fest ranking files.

    ``alpha`` is team 0 and ``bravo`` team 1; entries flagged as cheaters are dropped. Per (region, fest, team,
    player) the first entry wins by arrival, file and list position. Every clean entry with a nickname is a sighting
    dated at its ``updated_time``.
    """
    e = _fest_entries(feed)
    reason = _first_reason(
        [
            (F.col("player_id").isNull(), "missing_key"),
            (F.col("weapon_id").isNull(), "bad_weapon"),
            (F.col("rating").isNull(), "bad_rating"),
        ]
    )
    flagged = F.coalesce(F.col("cheater"), F.lit(False))
    tagged = _tag(
        e,
        flagged=flagged,
        not_final=F.lit(False),
        reason=reason,
        key=["region", "splatfest_id", "team_id", "player_id"],
        order=[F.col("landed_at").asc(), F.col("file_name").asc(), F.col("_pos").asc()],
    )
    named = (~flagged) & F.col("nickname").isNotNull() & F.col("player_id").isNotNull()
    tagged = tagged.withColumns({"_name": F.col("nickname"), "_last_used": F.when(named, epoch_to_ntz("updated_time"))})
    return Load("fest_feed", tagged, FEST_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Schedules
# ---------------------------------------------------------------------------------------------------------------


def _stage_id(c: Column) -> Column:
    return parse_weapon_id(c)


def _live_schedule_elements(feed: DataFrame) -> DataFrame:
    return feed.select("file_name", "landed_at", F.posexplode("league").alias("_pos", "_e")).select(
        F.lit(1).alias("_priority"),
        "file_name",
        "landed_at",
        "_pos",
        epoch_to_ntz(F.col("_e.start_time")).alias("start_time"),
        F.col("_e.rule.key").alias("rule_key"),
        F.array(_stage_id(F.col("_e.stage_a.id")), _stage_id(F.col("_e.stage_b.id"))).alias("stage_ids"),
    )


def _legacy_schedule_elements(feed: DataFrame) -> DataFrame:
    return feed.select("file_name", F.posexplode("result").alias("_pos", "_e")).select(
        F.lit(0).alias("_priority"),
        "file_name",
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        "_pos",
        epoch_to_ntz(F.col("_e.start_t")).alias("start_time"),
        F.col("_e.rule_ex.key").alias("rule_key"),
        F.array(
            _stage_id(F.try_element_at(F.col("_e.maps_ex"), F.lit(1)).getField("id")),
            _stage_id(F.try_element_at(F.col("_e.maps_ex"), F.lit(2)).getField("id")),
        ).alias("stage_ids"),
    )


def _schedule_tag(elements: DataFrame, game_keys: DataFrame, feed: str) -> Load:
    e = encode_keys(elements, "rule_key", game_keys, "rule", "rule_id")
    reason = _first_reason(
        [(F.col("start_time").isNull(), "bad_time"), (F.col("rule_id").isNull(), "unknown_rule")]
    )
    tagged = _tag(
        e,
        flagged=F.lit(False),
        not_final=F.lit(False),
        reason=reason,
        key=["start_time"],
        order=[
            F.col("_priority").asc(),
            F.col("landed_at").asc_nulls_first(),
            F.col("file_name").asc(),
            F.col("_pos").asc(),
        ],
    )
    return Load(feed, tagged, SCHEDULE_COLUMNS)


def legacy_schedule_load(legacy: DataFrame, game_keys: DataFrame) -> Load:
    """Schedule rows from the older provider: first two map ids as the stage pair, the smallest file winning."""
    return _schedule_tag(_legacy_schedule_elements(legacy), game_keys, "legacy_schedule_feed")


def schedule_load(live: DataFrame, legacy: DataFrame, game_keys: DataFrame) -> Load:
    """One rule and stage pair per slot; a legacy row wins over live ones, then the earliest landed live file."""
    elements = _legacy_schedule_elements(legacy).unionByName(_live_schedule_elements(live))
    return _schedule_tag(elements, game_keys, "schedule_feed")


def fest_schedule_load(feed: DataFrame) -> Load:
    """One row per region and fest; the earliest landed download wins, so later renames are not applied."""
    f = feed.select("file_name", "landed_at", F.explode("regions").alias("region", "_v")).select(
        "file_name", "landed_at", "region", F.posexplode("_v.festivals").alias("_pos", "_f")
    )
    f = f.select(
        "file_name",
        "landed_at",
        "_pos",
        "region",
        F.col("_f.festival_id").alias("splatfest_id"),
        epoch_to_ntz(F.col("_f.times.start")).alias("start_time"),
        epoch_to_ntz(F.col("_f.times.end")).alias("end_time"),
        F.array(F.col("_f.colors.alpha.css_rgb"), F.col("_f.colors.bravo.css_rgb")).alias("colors"),
        F.array(F.col("_f.names.alpha_short"), F.col("_f.names.bravo_short")).alias("team_names"),
    )
    reason = _first_reason([(F.col("region").isNull() | F.col("splatfest_id").isNull(), "missing_key")])
    tagged = _tag(
        f,
        flagged=F.lit(False),
        not_final=F.lit(False),
        reason=reason,
        key=["region", "splatfest_id"],
        order=[F.col("landed_at").asc(), F.col("file_name").asc(), F.col("_pos").asc()],
    )
    return Load("fest_schedule_feed", tagged, FEST_SCHEDULE_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Weapon catalogue and locales
# ---------------------------------------------------------------------------------------------------------------


def _folded_class(type_key: Column) -> Column:
    """Reel guns are stored as shooters."""
    return F.when(type_key == "reelgun", F.lit("shooter")).otherwise(type_key)


def catalog_preference(catalog: DataFrame) -> list[Column]:
    """Order among catalogue entries sharing one id: the entry whose class agrees with the id range, then key."""
    agrees = classify_weapon(F.col("splatnet")) == _folded_class(F.col("type.key"))
    return [agrees.desc(), F.col("key").asc()]


def catalog_setup(catalog: DataFrame, game_keys: DataFrame) -> Load:
    """The weapon dimension: ids for keys, one-hop main and reskin references resolved within the catalogue.

    The catalogue can list two entries under one id; the entry whose class agrees with the id's range is kept and
    the other is quarantined, so ``weapon_id`` stays a key.
    """
    refs = catalog.select(F.col("key").alias("_ref_key"), F.col("splatnet").alias("_ref_id"))
    main = refs.select(F.col("_ref_key").alias("_main_key"), F.col("_ref_id").alias("main_reference"))
    reskin = refs.select(F.col("_ref_key").alias("_reskin_key"), F.col("_ref_id").alias("reskin_id"))
    c = catalog.withColumn("_class_key", _folded_class(F.col("type.key")))
    c = encode_keys(c, "_class_key", game_keys, "weapon_class", "weapon_class_id")
    c = c.withColumn("_sub_key", F.col("sub.key")).withColumn("_special_key", F.col("special.key"))
    c = encode_keys(c, "_sub_key", game_keys, "sub_weapon", "sub_weapon_id")
    c = encode_keys(c, "_special_key", game_keys, "special_weapon", "special_weapon_id")
    c = c.join(F.broadcast(main), c["main_ref"] == main["_main_key"], "left")
    c = c.join(F.broadcast(reskin), c["reskin_of"] == reskin["_reskin_key"], "left")
    reason = _first_reason(
        [
            (F.col("splatnet").isNull() | F.col("key").isNull(), "missing_key"),
            (F.col("sub_weapon_id").isNull(), "unknown_sub"),
            (F.col("special_weapon_id").isNull(), "unknown_special"),
            (F.col("weapon_class_id").isNull(), "unknown_class"),
            (F.col("main_reference").isNull(), "unknown_main_ref"),
            (F.col("reskin_of").isNotNull() & F.col("reskin_id").isNull(), "unknown_reskin_of"),
        ]
    )
    c = c.withColumn("reason", reason)
    w = Window.partitionBy("splatnet").orderBy(F.col("reason").isNull().desc(), *catalog_preference(catalog))
    c = c.withColumn("_rn", F.row_number().over(w))
    c = c.withColumn(
        "fate",
        F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_rn") > 1, "rejected").otherwise("kept"),
    ).withColumn("reason", F.when((F.col("_rn") > 1) & F.col("reason").isNull(), "duplicate_weapon_id").otherwise(F.col("reason")))
    out = c.select(
        *catalog.columns,
        "fate",
        "reason",
        F.col("splatnet").cast("smallint").alias("weapon_id"),
        F.col("key").alias("weapon_key"),
        "special_weapon_id",
        "sub_weapon_id",
        F.col("main_reference").cast("smallint").alias("main_reference"),
        "weapon_class_id",
        F.col("reskin_id").cast("smallint").alias("reskin_of_id"),
    )
    out = out.drop("reskin_of").withColumnRenamed("reskin_of_id", "reskin_of")
    return Load("weapon_catalog", out, WEAPON_COLUMNS)


# Catalogue locale used to complete each language of the locale feed.
LOCALE_OF_LANG = {"en": "en_US", "ja": "ja_JP"}


def locale_completion(locale_feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weapon names per language: the locale's own names, completed from the catalogue where it has none.

    A name the locale lists always wins; the first entry wins when the locale lists an id twice.
    """
    loc = locale_feed.select("lang", F.posexplode(F.map_entries("weapons")).alias("_pos", "_kv")).select(
        "lang", F.col("_kv.key").alias("weapon_id"), F.col("_kv.value.name").alias("name"), "_pos"
    )
    w = Window.partitionBy("lang", "weapon_id").orderBy("_pos")
    loc = loc.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "lang", "weapon_id", "name", F.lit("locale").alias("source")
    )
    locales = F.array(
        *[F.struct(F.lit(lang).alias("lang"), F.lit(loc).alias("_locale")) for lang, loc in LOCALE_OF_LANG.items()]
    )
    langs = locale_feed.select("lang").distinct()
    fill = catalog.select(
        F.col("splatnet").cast("string").alias("weapon_id"), "name", "key", "type", "splatnet",
        F.inline(locales),
    )
    fill = fill.join(F.broadcast(langs), "lang", "left_semi")
    fill = fill.withColumn("_name", F.col("name")[F.col("_locale")]).filter(F.col("_name").isNotNull())
    fw = Window.partitionBy("lang", "weapon_id").orderBy(*catalog_preference(catalog))
    fill = (
        fill.withColumn("_rn", F.row_number().over(fw))
        .filter("_rn = 1")
        .select("lang", "weapon_id", F.col("_name").alias("name"), F.lit("catalog").alias("source"))
    )
    fill = fill.join(loc.select("lang", "weapon_id"), ["lang", "weapon_id"], "left_anti")
    return loc.unionByName(fill)


# ---------------------------------------------------------------------------------------------------------------
# Fetch log and monthly battles
# ---------------------------------------------------------------------------------------------------------------


def missing_slot_marking(fetch_log: DataFrame) -> Load:
    """Slots whose board download returned 404 at least once; malformed board ids are quarantined."""
    start, _ = decode_league_id("league_id")
    f = fetch_log.filter(F.col("status") == 404).withColumn("start_time", start)
    reason = _first_reason([(F.col("start_time").isNull(), "bad_league_id")])
    tagged = _tag(
        f,
        flagged=F.lit(False),
        not_final=F.lit(False),
        reason=reason,
        key=["start_time"],
        order=[F.col("attempted_at").asc(), F.col("attempt_id").asc()],
    )
    return Load("fetch_log", tagged, ["start_time"])


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the loads, written independently of the DataFrame code above. Each constant is a list
# of common table expressions over the feed tables; query-level reference SQL elsewhere builds on them.
# ---------------------------------------------------------------------------------------------------------------

RULE_KEYS_SQL = """
rule_keys AS (SELECT DISTINCT key, id FROM game_keys WHERE kind = 'rule')"""

LEAGUE_ROWS_SQL = """
league_typed AS (
  SELECT file_name, landed_at, league_id, tag_id, principal_id, rank, page,
    bool_or(coalesce(cheater, false)) OVER (PARTITION BY file_name, tag_id) AS flagged,
    CASE WHEN regexp_full_match(league_id, '[0-9]{8}[TP]') AND CAST(substr(league_id, 7, 2) AS INTEGER) % 2 = 0
         THEN try_strptime('20' || substr(league_id, 1, 8), '%Y%m%d%H') END AS id_start,
    start_time AS epoch, league_type,
    TRY_CAST(weapon_id AS SMALLINT) AS wid,
    TRY_CAST(point AS DECIMAL(5,1)) AS rating
  FROM league_entries),
league_valid AS (
  SELECT *, coalesce(make_timestamp(epoch * 1000000), id_start) AS st,
    CASE WHEN league_type = 'team' THEN 'T' WHEN league_type = 'pair' THEN 'P'
         WHEN league_type IS NULL AND id_start IS NOT NULL THEN substr(league_id, 9, 1) END AS gt
  FROM league_typed),
league_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY st, tag_id, principal_id
                               ORDER BY landed_at, file_name, wid NULLS LAST, page NULLS LAST, rank NULLS LAST,
                                        rating NULLS LAST, gt NULLS LAST) AS rn
  FROM league_valid
  WHERE NOT flagged AND st IS NOT NULL AND wid IS NOT NULL),
league_rows AS (
  SELECT st AS start_time, gt AS group_type, tag_id AS group_id, principal_id AS player_id, wid AS weapon_id,
         rank, rating
  FROM league_ranked WHERE rn = 1)"""

X_ROWS_SQL = RULE_KEYS_SQL + """,
x_paged AS (
  SELECT p.file_name, p.landed_at, p.page, p.top_rankings, r.id AS rule_id,
         make_timestamp(p.year, p.month, 1, 0, 0, 0) AS m
  FROM x_pages p LEFT JOIN rule_keys r ON p.rule_key = r.key),
x_boards AS (
  SELECT m, rule_id, bool_or(coalesce(len(top_rankings) = 1, false)) AS not_final
  FROM x_paged WHERE rule_id IS NOT NULL GROUP BY m, rule_id),
x_unnested AS (
  SELECT p.file_name, p.landed_at, p.page, p.m, p.rule_id, b.not_final,
         unnest(p.top_rankings) AS e, generate_subscripts(p.top_rankings, 1) AS pos
  FROM x_paged p JOIN x_boards b ON p.m = b.m AND p.rule_id = b.rule_id),
x_entries AS (
  SELECT m AS start_time, rule_id, e.principal_id AS player_id, TRY_CAST(e.weapon.id AS SMALLINT) AS weapon_id,
         e.rank AS rank, TRY_CAST(e.x_power AS DECIMAL(5,1)) AS rating, e.name AS name,
         landed_at, file_name, page, pos, not_final
  FROM x_unnested),
x_rows AS (
  SELECT start_time, rule_id, player_id, weapon_id, rank, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY start_time, rule_id, player_id
                                 ORDER BY landed_at, file_name, page, pos) AS rn
    FROM x_entries
    WHERE NOT not_final AND player_id IS NOT NULL AND weapon_id IS NOT NULL AND rating IS NOT NULL)
  WHERE rn = 1),
x_sightings AS (
  SELECT player_id, name AS player_name, start_time + INTERVAL 1 MONTH AS last_used
  FROM x_entries WHERE NOT not_final AND name IS NOT NULL AND player_id IS NOT NULL)"""

FEST_ROWS_SQL = """
fest_entries AS (
  SELECT file_name, landed_at, region, splatfest_id, 0 AS team_id,
         unnest(rankings.alpha) AS e, generate_subscripts(rankings.alpha, 1) AS pos FROM fest_feed
  UNION ALL
  SELECT file_name, landed_at, region, splatfest_id, 1 AS team_id,
         unnest(rankings.bravo) AS e, generate_subscripts(rankings.bravo, 1) AS pos FROM fest_feed),
fest_typed AS (
  SELECT file_name, landed_at, region, splatfest_id, CAST(team_id AS SMALLINT) AS team_id, pos,
         e.principal_id AS player_id, coalesce(e.cheater, false) AS cheater,
         TRY_CAST(e.info.weapon.id AS SMALLINT) AS weapon_id, e."order" AS rank,
         TRY_CAST(e.score AS DECIMAL(5,1)) AS rating, e.info.nickname AS nickname, e.updated_time AS updated_time
  FROM fest_entries),
fest_rows AS (
  SELECT region, splatfest_id, team_id, player_id, weapon_id, rank, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY region, splatfest_id, team_id, player_id
                                 ORDER BY landed_at, file_name, pos) AS rn
    FROM fest_typed
    WHERE NOT cheater AND player_id IS NOT NULL AND weapon_id IS NOT NULL AND rating IS NOT NULL)
  WHERE rn = 1),
fest_sightings AS (
  SELECT player_id, nickname AS player_name, make_timestamp(updated_time * 1000000) AS last_used
  FROM fest_typed
  WHERE NOT cheater AND nickname IS NOT NULL AND player_id IS NOT NULL AND updated_time IS NOT NULL)"""

NAMES_SQL = X_ROWS_SQL + "," + FEST_ROWS_SQL + """,
known_names AS (
  SELECT player_id, player_name, max(last_used) AS last_used
  FROM (SELECT * FROM x_sightings UNION ALL SELECT * FROM fest_sightings)
  GROUP BY player_id, player_name),
latest_names AS (
  SELECT player_id, player_name FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY last_used DESC, player_name) AS rn
    FROM known_names)
  WHERE rn = 1)"""

SCHEDULES_SQL = """
schedule_elements AS (
  SELECT 0 AS pri, file_name, CAST(NULL AS TIMESTAMP) AS landed_at, pos,
         make_timestamp(e.start_t * 1000000) AS start_time, e.rule_ex.key AS rule_key,
         [TRY_CAST(e.maps_ex[1].id AS SMALLINT), TRY_CAST(e.maps_ex[2].id AS SMALLINT)] AS stage_ids
  FROM (SELECT file_name, unnest(result) AS e, generate_subscripts(result, 1) AS pos FROM legacy_schedule_feed)
  UNION ALL
  SELECT 1 AS pri, file_name, landed_at, pos, make_timestamp(e.start_time * 1000000) AS start_time,
         e.rule.key AS rule_key,
         [TRY_CAST(e.stage_a.id AS SMALLINT), TRY_CAST(e.stage_b.id AS SMALLINT)] AS stage_ids
  FROM (SELECT file_name, landed_at, unnest(league) AS e, generate_subscripts(league, 1) AS pos FROM schedule_feed)),
schedules AS (
  SELECT start_time, rule_id, stage_ids FROM (
    SELECT s.start_time, s.stage_ids, r.id AS rule_id,
           row_number() OVER (PARTITION BY s.start_time ORDER BY pri, landed_at NULLS FIRST, file_name, pos) AS rn
    FROM schedule_elements s
    JOIN (SELECT DISTINCT key, id FROM game_keys WHERE kind = 'rule') r ON s.rule_key = r.key
    WHERE s.start_time IS NOT NULL)
  WHERE rn = 1)"""

FEST_SCHEDULES_SQL = """
fest_schedule_elements AS (
  SELECT file_name, landed_at, kv.key AS region,
         unnest(kv.value.festivals) AS f, generate_subscripts(kv.value.festivals, 1) AS pos
  FROM (SELECT file_name, landed_at, unnest(map_entries(regions)) AS kv FROM fest_schedule_feed)),
fest_schedules AS (
  SELECT region, splatfest_id, start_time, end_time, colors, team_names FROM (
    SELECT region, f.festival_id AS splatfest_id,
           make_timestamp(f.times.start * 1000000) AS start_time,
           make_timestamp(f.times."end" * 1000000) AS end_time,
           [f.colors.alpha.css_rgb, f.colors.bravo.css_rgb] AS colors,
           [f.names.alpha_short, f.names.bravo_short] AS team_names,
           row_number() OVER (PARTITION BY region, f.festival_id ORDER BY landed_at, file_name, pos) AS rn
    FROM fest_schedule_elements WHERE region IS NOT NULL AND f.festival_id IS NOT NULL)
  WHERE rn = 1)"""

# Class by id range, as SQL; the same ranges as rankstats.functions.weapons.CLASS_RANGES.
WEAPON_CLASS_SQL = """CASE
    WHEN {c} BETWEEN 200 AND 299 THEN 'blaster' WHEN {c} BETWEEN 1000 AND 1099 THEN 'roller'
    WHEN {c} BETWEEN 1100 AND 1999 THEN 'brush' WHEN {c} BETWEEN 2000 AND 2999 THEN 'charger'
    WHEN {c} BETWEEN 3000 AND 3999 THEN 'slosher' WHEN {c} BETWEEN 4000 AND 4999 THEN 'splatling'
    WHEN {c} BETWEEN 5000 AND 5999 THEN 'maneuver' WHEN {c} BETWEEN 6000 AND 6999 THEN 'brella'
    ELSE 'shooter' END"""

WEAPONS_SQL = """
catalog_resolved AS (
  SELECT c.splatnet, c.key, sub.id AS sub_weapon_id, sp.id AS special_weapon_id, wc.id AS weapon_class_id,
         mr.splatnet AS main_reference, rs.splatnet AS reskin_id, c.reskin_of AS reskin_key,
         CASE WHEN c.type.key = 'reelgun' THEN 'shooter' ELSE c.type.key END AS cls
  FROM weapon_catalog c
  LEFT JOIN (SELECT DISTINCT key, id FROM game_keys WHERE kind = 'sub_weapon') sub ON c.sub.key = sub.key
  LEFT JOIN (SELECT DISTINCT key, id FROM game_keys WHERE kind = 'special_weapon') sp ON c.special.key = sp.key
  LEFT JOIN (SELECT DISTINCT key, id FROM game_keys WHERE kind = 'weapon_class') wc
         ON (CASE WHEN c.type.key = 'reelgun' THEN 'shooter' ELSE c.type.key END) = wc.key
  LEFT JOIN weapon_catalog mr ON c.main_ref = mr.key
  LEFT JOIN weapon_catalog rs ON c.reskin_of = rs.key),
weapons AS (
  SELECT CAST(splatnet AS SMALLINT) AS weapon_id, key AS weapon_key, special_weapon_id, sub_weapon_id,
         CAST(main_reference AS SMALLINT) AS main_reference, weapon_class_id, CAST(reskin_id AS SMALLINT) AS reskin_of
  FROM (
    SELECT *, row_number() OVER (PARTITION BY splatnet
                                 ORDER BY (""" + WEAPON_CLASS_SQL.format(c="splatnet") + """ = cls) DESC, key) AS rn
    FROM catalog_resolved
    WHERE splatnet IS NOT NULL AND key IS NOT NULL AND sub_weapon_id IS NOT NULL AND special_weapon_id IS NOT NULL
      AND weapon_class_id IS NOT NULL AND main_reference IS NOT NULL AND (reskin_key IS NULL OR reskin_id IS NOT NULL))
  WHERE rn = 1)"""

MISSING_SLOTS_SQL = """
missing_slots AS (
  SELECT DISTINCT try_strptime('20' || substr(league_id, 1, 8), '%Y%m%d%H') AS start_time
  FROM fetch_log
  WHERE status = 404 AND regexp_full_match(league_id, '[0-9]{8}[TP]')
    AND CAST(substr(league_id, 7, 2) AS INTEGER) % 2 = 0
    AND try_strptime('20' || substr(league_id, 1, 8), '%Y%m%d%H') IS NOT NULL)"""


def with_ctes(*parts: str) -> str:
    """``WITH`` clause from CTE lists; the final part is the query body."""
    *ctes, body = parts
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n" + body


LEAGUE_BOARD_LOAD_SQL = with_ctes(LEAGUE_ROWS_SQL, "SELECT * FROM league_rows")
X_MONTH_LOAD_SQL = with_ctes(X_ROWS_SQL, "SELECT * FROM x_rows")
FEST_LOAD_SQL = with_ctes(FEST_ROWS_SQL, "SELECT * FROM fest_rows")
SCHEDULE_LOAD_SQL = with_ctes(SCHEDULES_SQL, "SELECT * FROM schedules")
FEST_SCHEDULE_LOAD_SQL = with_ctes(FEST_SCHEDULES_SQL, "SELECT * FROM fest_schedules")
CATALOG_SETUP_SQL = with_ctes(WEAPONS_SQL, "SELECT * FROM weapons")
MISSING_SLOT_MARKING_SQL = with_ctes(MISSING_SLOTS_SQL, "SELECT * FROM missing_slots")
LEGACY_SCHEDULE_LOAD_SQL = """
WITH legacy AS (
  SELECT file_name, pos, make_timestamp(e.start_t * 1000000) AS start_time, e.rule_ex.key AS rule_key,
         [TRY_CAST(e.maps_ex[1].id AS SMALLINT), TRY_CAST(e.maps_ex[2].id AS SMALLINT)] AS stage_ids
  FROM (SELECT file_name, unnest(result) AS e, generate_subscripts(result, 1) AS pos FROM legacy_schedule_feed))
SELECT start_time, rule_id, stage_ids FROM (
  SELECT l.start_time, l.stage_ids, r.id AS rule_id,
         row_number() OVER (PARTITION BY l.start_time ORDER BY file_name, pos) AS rn
  FROM legacy l JOIN (SELECT DISTINCT key, id FROM game_keys WHERE kind = 'rule') r ON l.rule_key = r.key
  WHERE l.start_time IS NOT NULL)
WHERE rn = 1"""
LOCALE_COMPLETION_SQL = """
WITH loc AS (
  SELECT lang, kv.key AS weapon_id, kv.value.name AS name, pos
  FROM (SELECT lang, unnest(map_entries(weapons)) AS kv, generate_subscripts(map_entries(weapons), 1) AS pos
        FROM locale_feed)),
loc_first AS (
  SELECT lang, weapon_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, weapon_id ORDER BY pos) AS rn FROM loc) WHERE rn = 1),
cat AS (
  SELECT l.lang, CAST(c.splatnet AS VARCHAR) AS weapon_id, c.name[CASE l.lang WHEN 'en' THEN 'en_US' WHEN 'ja' THEN 'ja_JP' END] AS name,
         c.key, c.splatnet, CASE WHEN c.type.key = 'reelgun' THEN 'shooter' ELSE c.type.key END AS cls
  FROM weapon_catalog c JOIN (SELECT DISTINCT lang FROM locale_feed WHERE lang IN ('en', 'ja')) l ON true),
cat_first AS (
  SELECT lang, weapon_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, weapon_id
                                 ORDER BY (""" + WEAPON_CLASS_SQL.format(c="splatnet") + """ = cls) DESC, key) AS rn
    FROM cat WHERE name IS NOT NULL)
  WHERE rn = 1)
SELECT lang, weapon_id, name, 'locale' AS source FROM loc_first
UNION ALL
SELECT c.lang, c.weapon_id, c.name, 'catalog' AS source FROM cat_first c
WHERE NOT EXISTS (SELECT 1 FROM loc_first l WHERE l.lang = c.lang AND l.weapon_id = c.weapon_id)"""
