"""Loads from hand-made feed rows. All ids, names and files here are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rankstats.operators import loads, names
from rankstats.schemas import FEEDS

T0 = dt.datetime(2019, 2, 19, 14, 20)
SLOT = dt.datetime(2019, 2, 19, 12)
EPOCH = int(SLOT.replace(tzinfo=dt.timezone.utc).timestamp())


def league_row(**kw):
    row = dict(
        file_name="league/1902/19021912T.p001.json", landed_at=T0, league_id="19021912T", start_time=EPOCH,
        league_type="team", page=1, tag_id="g1", rank=1, point=2700.0, cheater=False, principal_id="p1", weapon_id="40",
    )
    row.update(kw)
    return tuple(row[f] for f in FEEDS["league_entries"].fieldNames())


def league_df(spark, rows):
    return spark.createDataFrame(rows, FEEDS["league_entries"])


def game_keys(spark):
    rows = [("rule", 1, "zone_hold"), ("rule", 2, "beacon_push"), ("rule", 1, "zone_hold"),
            ("stage", 0, "st0"), ("stage", 1, "st1"), ("weapon_class", 0, "shooter"), ("weapon_class", 1, "blaster"),
            ("sub_weapon", 0, "s0"), ("special_weapon", 0, "p0")]
    return spark.createDataFrame(rows, FEEDS["game_keys"])


def test_cheater_group_dropped_whole_and_rank_kept(spark):
    rows = [
        league_row(tag_id="bad", rank=1, principal_id="a", cheater=True),
        league_row(tag_id="bad", rank=1, principal_id="b", cheater=None),
        league_row(tag_id="ok", rank=2, principal_id="c", cheater=None),
    ]
    load = loads.league_board_load(league_df(spark, rows))
    out = load.rows.collect()
    assert [(r.group_id, r.player_id, r.rank) for r in out] == [("ok", "c", 2)]
    fates = {r["fate"] for r in load.tagged.filter(F.col("group_id") == "bad").collect()}
    assert fates == {"flagged"}


def test_first_landed_wins_and_retry_adds_nothing(spark):
    rows = [
        league_row(landed_at=T0 + dt.timedelta(days=3), file_name="f.json.retry", point=2800.0),
        league_row(landed_at=T0, point=2700.0),
        league_row(landed_at=T0, point=2700.0),
    ]
    out = loads.league_board_load(league_df(spark, rows)).rows.collect()
    assert len(out) == 1 and out[0].rating == Decimal("2700.0")


def test_missing_time_and_type_come_from_board_id(spark):
    rows = [league_row(start_time=None, league_type=None, league_id="19021912P")]
    r = loads.league_board_load(league_df(spark, rows)).rows.first()
    assert r.start_time == SLOT and r.group_type == "P"


def test_bad_weapon_goes_to_rejects_unknown_integer_kept(spark):
    rows = [league_row(principal_id="a", weapon_id=None), league_row(principal_id="b", weapon_id="x1"),
            league_row(principal_id="c", weapon_id="9999")]
    load = loads.league_board_load(league_df(spark, rows))
    assert [r.player_id for r in load.rows.collect()] == ["c"]
    rej = load.rejects.collect()
    assert sorted(r.reason for r in rej) == ["bad_weapon", "bad_weapon"]
    assert all(r.feed == "league_entries" and r.source for r in rej)


def x_page(file_name, rule_key, page, entries, year=2019, month=1, landed=T0):
    return (file_name, landed, year, month, rule_key, page, entries)


def x_entry(pid, name, rank, power, weapon="40"):
    return (pid, name, rank, power, (weapon,))


def test_x_board_with_single_entry_page_is_not_final(spark):
    pages = [
        x_page("x/201901/zone/p1", "zone_hold", 1, [x_entry("a", "Ann", 1, 2900.0), x_entry("b", "Bo", 2, 2800.0)]),
        x_page("x/201901/zone/p2", "zone_hold", 2, [x_entry("c", "Cy", 3, 2700.0)]),
        x_page("x/201901/beacon/p1", "beacon_push", 1, [x_entry("a", "Ann", 1, 2950.0), x_entry("d", None, 2, 2600.0)]),
        x_page("x/201901/beacon/p2", "beacon_push", 2, [x_entry("a", "Ann", 1, 2950.0), x_entry("e", "Ed", 3, 2500.0)]),
        x_page("x/201901/bogus/p1", "no_such_rule", 1, [x_entry("f", "Fi", 1, 2500.0)]),
    ]
    load = loads.x_month_load(spark.createDataFrame(pages, FEEDS["x_pages"]), game_keys(spark))
    rows = sorted((r.rule_id, r.player_id, r.rank) for r in load.rows.collect())
    assert rows == [(2, "a", 1), (2, "d", 2), (2, "e", 3)]
    sightings = sorted((r.player_id, r.player_name, r.last_used) for r in load.sightings.collect())
    assert ("a", "Ann", dt.datetime(2019, 2, 1)) in sightings
    assert all(p not in {s[0] for s in sightings} for p in ("b", "c", "f"))
    fates = {r.fate for r in load.tagged.collect()}
    assert {"not_final", "rejected", "duplicate", "kept"} <= fates


def test_fest_teams_and_cheaters(spark):
    def e(pid, cheater, order, score, nick="N", weapon="40"):
        return (pid, cheater, order, score, 1550000000, (nick, (weapon,)))

    feed = [("fest/na/1.p1", T0, "na", 1, 1, ([e("a", None, 1, 2900.0), e("x", True, 2, 2800.0)], [e("b", False, 1, 2700.0)]))]
    load = loads.fest_load(spark.createDataFrame(feed, FEEDS["fest_feed"]))
    assert sorted((r.team_id, r.player_id) for r in load.rows.collect()) == [(0, "a"), (1, "b")]
    assert sorted(r.player_id for r in load.sightings.collect()) == ["a", "b"]


def test_schedules_legacy_wins_and_missing_stage_is_null(spark):
    start = 1555070400
    live = [("s1", T0, [(1, start, start + 7200, ("league", "L"), ("zone_hold", "Z", "Z"), ("18", "a", ""), None)], [], [])]
    legacy = [("legacy/0", [(start, ("beacon_push",), [("13",)])])]
    load = loads.schedule_load(
        spark.createDataFrame(live, FEEDS["schedule_feed"]), spark.createDataFrame(legacy, FEEDS["legacy_schedule_feed"]),
        game_keys(spark),
    )
    r = load.rows.collect()
    assert len(r) == 1 and r[0].rule_id == 2 and list(r[0].stage_ids) == [13, None]
    live_only = loads.schedule_load(
        spark.createDataFrame(live, FEEDS["schedule_feed"]),
        spark.createDataFrame([], FEEDS["legacy_schedule_feed"]), game_keys(spark),
    ).rows.first()
    assert live_only.rule_id == 1 and list(live_only.stage_ids) == [18, None]


def test_known_names_merge_is_order_independent(spark):
    t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)
    late = spark.createDataFrame([("p", "Kai", t2)], "player_id string, player_name string, last_used timestamp_ntz")
    early = spark.createDataFrame([("p", "Kai", t1), ("p", "KAI", t1)], "player_id string, player_name string, last_used timestamp_ntz")
    a = names.known_name_upsert(names.known_name_upsert(None, late), early)
    b = names.known_name_upsert(names.known_name_upsert(None, early), late)
    assert sorted(a.collect()) == sorted(b.collect())
    assert {(r.player_name, r.last_used) for r in a.collect()} == {("Kai", t2), ("KAI", t1)}


def test_latest_name_ties_go_to_smallest(spark):
    t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)
    known = spark.createDataFrame([("p", "b", t2), ("p", "a", t2), ("p", "c", t1)], "player_id string, player_name string, last_used timestamp_ntz")
    assert names.latest_names(known).first().player_name == "a"


def catalog(spark, rows):
    return spark.createDataFrame(rows, FEEDS["weapon_catalog"])


def cat_row(key, splatnet, cls="shooter", main=None, reskin=None, names_=None):
    return (key, splatnet, (cls,), ("s0",), ("p0",), main or key, reskin, names_ or {"en_US": key.upper()})


def test_catalog_resolves_refs_and_keeps_one_entry_per_id(spark):
    rows = [cat_row("w40", 40), cat_row("w45", 45, main="w40", reskin="w40"), cat_row("shot20", 200, cls="shooter"),
            cat_row("blast30", 200, cls="blaster"), cat_row("reel", 10, cls="reelgun"), cat_row("bad", 11, main="nope")]
    load = loads.catalog_setup(catalog(spark, rows), game_keys(spark))
    got = {r.weapon_id: r for r in load.rows.collect()}
    assert got[45].reskin_of == 40 and got[45].main_reference == 40
    assert got[200].weapon_key == "blast30" and got[200].weapon_class_id == 1
    assert got[10].weapon_class_id == 0
    assert 11 not in got
    assert sorted(r.reason for r in load.rejects.collect()) == ["duplicate_weapon_id", "unknown_main_ref"]


def test_locale_completion_prefers_locale_names(spark):
    feed = spark.createDataFrame(
        [("en", {"40": ("Forty",)}, {}, {}), ("ja", {}, {}, {})], FEEDS["locale_feed"]
    )
    cat = catalog(spark, [cat_row("w40", 40, names_={"en_US": "W40", "ja_JP": "ヨン"}), cat_row("w45", 45, names_={"en_US": "W45"})])
    out = sorted(tuple(r) for r in loads.locale_completion(feed, cat).collect())
    assert out == [("en", "40", "Forty", "locale"), ("en", "45", "W45", "catalog"), ("ja", "40", "ヨン", "catalog")]
