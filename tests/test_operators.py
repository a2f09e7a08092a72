"""Operators on small hand-made domain tables (made up for the tests), checked against worked-out answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rankstats.operators import coverage, leaderboards, names, records, usage
from rankstats.schemas import TABLES

M1, M2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)
S = dt.datetime(2019, 2, 19, 12)


def weapons(spark):
    # weapon 45 is a reskin of 40 with the same kit
    rows = [(40, "w40", 1, 2, 40, 0, None), (45, "w45", 1, 2, 40, 0, 40), (200, "w200", 3, 4, 200, 1, None),
            (1000, "w1000", 5, 6, 1000, 3, None)]
    return spark.createDataFrame(rows, TABLES["weapons"])


def game_keys(spark):
    rows = [("sub_weapon", i, f"s{i}") for i in (1, 3, 5)] + [("special_weapon", i, f"p{i}") for i in (2, 4, 6)]
    return spark.createDataFrame(rows, "kind string, id smallint, key string")


def x_rows(spark, rows):
    return spark.createDataFrame(
        [(t, r, p, w, k, Decimal(str(v))) for t, r, p, w, k, v in rows], TABLES["x_rankings"]
    )


def league_rows(spark, rows):
    return spark.createDataFrame(
        [(t, g, gid, p, w, k, Decimal(str(v))) for t, g, gid, p, w, k, v in rows], TABLES["league_rankings"]
    )


def empty(spark, name):
    return spark.createDataFrame([], TABLES[name])


def test_weapon_share_folds_reskins_and_ranks_with_ties(spark):
    x = x_rows(spark, [(M1, 1, f"p{i}", w, i, 2500) for i, w in enumerate([40, 45, 200, 200, 1000])])
    share = usage.usage_share(x, None, None, None, weapons(spark), "weapons")
    got = [(r.weapon_id, r["count"], r["rank"], round(r.percentage, 6))
           for r in share.filter("rule_id = 1").orderBy(F.desc("count"), F.desc("weapon_id")).collect()]
    assert got == [(200, 2, 1, 40.0), (40, 2, 1, 40.0), (1000, 1, 3, 20.0)]
    assert abs(sum(r.percentage for r in share.filter("rule_id = 0").collect()) - 100.0) < 1e-9


def test_usage_trend_fills_zeros(spark):
    x = x_rows(spark, [(M1, 1, "a", 40, 1, 2500), (M1, 1, "b", 45, 2, 2500), (M2, 1, "c", 200, 1, 2500)])
    t = usage.x_usage_trend(x, weapons(spark), game_keys(spark))
    got = {r.weapon_id: (r.previous_month_count, r.current_month_count, r.previous_month_rank, r.current_month_rank)
           for r in t.filter("grouping = 'weapons' AND rule_id = 1 AND start_time = '2019-02-01'").collect()}
    assert got == {200: (0, 1, 2, 1), 40: (2, 0, 1, 2), 1000: (0, 0, 2, 2)}


def test_meta_shift_compares_with_the_month_before(spark):
    m3, m5 = dt.datetime(2019, 3, 1), dt.datetime(2019, 5, 1)
    x = x_rows(spark, [(M1, 1, "a", 40, 1, 2500), (M1, 1, "b", 45, 2, 2500), (M1, 1, "c", 200, 3, 2400), (M1, 1, "d", 200, 4, 2400),
                       (M2, 1, "a", 200, 1, 2500), (m5, 1, "a", 9999, 1, 2500)])
    league = league_rows(spark, [(S, "P", "g", "a", 1000, 1, 2000), (S, "P", "g", "b", 9999, 1, 2000), (m3, "P", "g", "a", 40, 1, 2000)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in usage.weapon_meta_shift(x, league, weapons(spark)).collect()}
    assert got == {
        (M1, 40): (2, 0, 50.0, 0.0, 50.0, 0.0),
        (M1, 200): (2, 0, 50.0, 0.0, 50.0, 0.0),
        (M2, 40): (0, 0, 0.0, 0.0, -50.0, 0.0),
        (M2, 200): (1, 0, 100.0, 0.0, 50.0, 0.0),
        (M2, 1000): (0, 1, 0.0, 100.0, 0.0, 100.0),
        (m3, 200): (0, 0, 0.0, 0.0, -100.0, 0.0),
        (m3, 1000): (0, 0, 0.0, 0.0, 0.0, -100.0),
        (m3, 40): (0, 1, 0.0, 100.0, 0.0, 100.0),
    }


def test_compositions_and_probe_matching(spark):
    league = league_rows(spark, [(S, "P", "g1", "a", 200, 1, 2700), (S, "P", "g1", "b", 45, 1, 2700),
                                 (S, "P", "g2", "c", 200, 2, 2600), (S, "P", "g2", "d", 40, 2, 2600)])
    comps = {r.group_id: (list(r.weapon_ids), r.normalized_weapon_ids) for r in usage.group_compositions(league, weapons(spark)).collect()}
    assert comps["g1"] == ([45, 200], [40, 200]) and comps["g2"] == ([40, 200], None)
    sched = spark.createDataFrame([(S, 1, [1, 2])], TABLES["league_schedules"])
    latest = spark.createDataFrame([], "player_id string, player_name string")
    cdf = usage.group_compositions(league, weapons(spark))
    both = records.league_composition_records(cdf, league, sched, latest, [200, 40])
    only = records.league_composition_records(cdf, league, sched, latest, [45, 200])
    assert sorted(r.group_id for r in both.collect()) == ["g1", "g2"]
    assert [r.group_id for r in only.collect()] == ["g1"]


def test_nameless_champion_is_dropped_not_replaced(spark):
    x = x_rows(spark, [(M1, 1, "nameless", 40, 1, 3000), (M1, 1, "named", 40, 2, 2900)])
    latest = spark.createDataFrame([("named", "Nia")], "player_id string, player_name string")
    assert records.weapon_champions(x, weapons(spark), latest).count() == 0
    x2 = x_rows(spark, [(M1, 1, "named", 45, 2, 2900)])
    r = records.weapon_champions(x2, weapons(spark), latest).first()
    assert (r.weapon_id, r.player_name) == (40, "Nia")


def test_lone_member_has_null_teammates(spark):
    league = league_rows(spark, [(S, "P", "g1", "a", 40, 1, 2700), (S, "P", "g2", "b", 40, 2, 2600),
                                 (S, "P", "g2", "c", 200, 2, 2600)])
    sched = spark.createDataFrame([(S, 1, [1, 2])], TABLES["league_schedules"])
    latest = spark.createDataFrame([("c", "Cy")], "player_id string, player_name string")
    h = {r.player_id: r.teammates for r in leaderboards.player_league_history(league, sched, latest).collect()}
    assert h["a"] is None
    assert [(m.player_id, m.player_name) for m in h["b"]] == [("c", "Cy")]


def test_retention_counts_players_who_leave_and_return(spark):
    m3 = dt.datetime(2019, 3, 1)
    # a plays in January and March, b twice in January, c from February on; March is the last month with rows
    x = x_rows(spark, [(M1, 1, "a", 40, 1, 2500), (m3, 1, "a", 40, 1, 2500), (M1, 1, "b", 40, 2, 2400),
                       (M1, 2, "b", 40, 2, 2400), (M2, 1, "c", 40, 1, 2500), (m3, 1, "c", 40, 2, 2500)])
    got = leaderboards.player_retention(x, empty(spark, "league_rankings")).orderBy("cohort", "months_later").collect()
    assert [tuple(r) for r in got] == [
        ("x", M1, 0, 2, 2, 100.0), ("x", M1, 1, 2, 0, 0.0), ("x", M1, 2, 2, 1, 50.0),
        ("x", M2, 0, 1, 1, 100.0), ("x", M2, 1, 1, 1, 100.0),
    ]


def test_pair_synergy_counts_a_group_once_per_pair(spark):
    # g1 holds weapon 40 twice (once as its reskin 45); g3 has lost a member but counts among all groups
    league = league_rows(spark, [(S, "T", "g1", "a", 40, 1, 2700), (S, "T", "g1", "b", 45, 1, 2700), (S, "T", "g1", "c", 200, 1, 2700),
                                 (S, "T", "g2", "d", 200, 2, 2500), (S, "T", "g2", "e", 40, 2, 2500), (S, "T", "g3", "f", 200, 3, 2400)])
    got = usage.weapon_pair_synergy(usage.group_compositions(league, weapons(spark))).collect()
    assert [tuple(r) for r in got] == [("T", 40, 200, 2, 2.0, 1.0, 2600.0)]


def test_unmatched_references_report_each_lost_value(spark):
    later = S + dt.timedelta(hours=2)
    league = league_rows(spark, [(S, "P", "g1", "a", 40, 1, 2700), (later, "P", "g1", "a", 9999, 1, 2700), (later, "P", "g1", "b", 9999, 1, 2700)])
    sched = spark.createDataFrame([(S, 1, [1, 7, 7, None])], TABLES["league_schedules"])
    fest = spark.createDataFrame([("na", 5, 0, "a", 40, 1, Decimal("2000.0"))], TABLES["splatfest_rankings"])
    catalog = spark.createDataFrame([(40,)], "splatnet int")
    keys = spark.createDataFrame([("stage", 1, "s1")], "kind string, id smallint, key string")
    got = coverage.unmatched_references(empty(spark, "x_rankings"), league, fest, sched, empty(spark, "splatfest_schedules"), catalog, keys)
    assert sorted(map(tuple, got.collect())) == [
        ("fest_schedule", "na/5", 1), ("league_schedule", "2019-02-19 14:00:00", 2), ("league_weapon", "9999", 2), ("schedule_stage", "7", 1),
    ]


def test_profile_lists_all_three_kinds_newest_first(spark):
    x = x_rows(spark, [(M1, 1, "a", 40, 1, 2500), (M2, 1, "a", 40, 3, 2400)])
    league = league_rows(spark, [(S, "P", "g1", "a", 40, 1, 2700), (S, "P", "g1", "b", 200, 1, 2700)])
    sched = spark.createDataFrame([(S, 1, [1, 2])], TABLES["league_schedules"])
    fest = spark.createDataFrame([("na", 5, 0, "a", 40, 1, Decimal("2000.0"))], TABLES["splatfest_rankings"])
    fests = spark.createDataFrame([("na", 5, M1, M2, None, None)], TABLES["splatfest_schedules"])
    latest = spark.createDataFrame([("a", "Ann")], "player_id string, player_name string")
    pages = leaderboards.player_ranking_profiles(x, league, fest, sched, fests, latest).orderBy("player_id", "section", "position").collect()
    assert [(r.player_id, r.section, r.position, r.player_name, r.start_time) for r in pages] == [
        ("a", "fest", 1, "Ann", M1), ("a", "league", 1, "Ann", S), ("a", "x", 1, "Ann", M2), ("a", "x", 2, "Ann", M1), ("b", "league", 1, None, S),
    ]
    assert [m.player_id for m in pages[1].teammates] == ["b"] and pages[2].teammates is None


def test_search_is_literal_and_case_insensitive(spark):
    t = dt.datetime(2019, 1, 1)
    known = spark.createDataFrame([("p1", "A_B", t), ("p2", "axb", t)], "player_id string, player_name string, last_used timestamp_ntz")
    x = x_rows(spark, [(M1, 1, "p1", 40, 1, 2500), (M1, 1, "p2", 40, 2, 2400)])
    assert [r.player_name for r in names.player_search(known, x, "a_b").collect()] == ["A_B"]
    assert names.player_search(known, x, "%").count() == 0


def test_gaps_and_backfill_plan(spark):
    origin = dt.datetime(2018, 1, 1)
    slots = [origin, origin + dt.timedelta(hours=2), origin + dt.timedelta(hours=10)]
    league = league_rows(spark, [(s, "T", "g", "a", 40, 1, 2500) for s in slots])
    gaps = [(r.start_time, r.next_start_time) for r in coverage.slot_gaps(league).collect()]
    assert gaps == [(slots[1], slots[2])]
    fests = spark.createDataFrame(
        [(reg, 1, origin, origin + dt.timedelta(hours=4), None, None) for reg in ("na", "eu", "jp")],
        TABLES["splatfest_schedules"],
    )
    missing = spark.createDataFrame([(origin + dt.timedelta(hours=6),)], TABLES["missing_league_rankings"])
    plan = sorted((r.start_time, r.league_id) for r in coverage.league_backfill_plan(league, fests, missing).collect())
    assert plan == [(origin + dt.timedelta(hours=8), "18010108P"), (origin + dt.timedelta(hours=8), "18010108T")]


def test_x_backfill_plan(spark):
    x = x_rows(spark, [(dt.datetime(2018, 5, 1), 1, "a", 40, 1, 2500), (dt.datetime(2018, 7, 1), 2, "a", 40, 1, 2500)])
    plan = [(r.start_time, r.period_id) for r in coverage.x_backfill_plan(x, dt.datetime(2018, 8, 15)).orderBy("start_time").collect()]
    assert plan == [(dt.datetime(2018, 6, 1), "180601T00_180701T00")]
    assert coverage.x_backfill_plan(x, dt.datetime(2018, 5, 10)).count() == 0


def test_records_report_holds_each_section_unchanged(spark, sf_small):
    from rankstats.plans import reports

    rep = reports.records_report(spark, sf_small)
    cols = {
        "x_rating_records": ["rule_id", "position", "start_time", "player_id", "weapon_id", "rating", "player_name"],
        "weapon_champions": ["weapon_id", "rule_id", "player_id", "player_name", "rating", "start_time"],
        "monthly_battle_winners": ["start_time", "group_type", "rating", "rule_id"],
    }
    for section, cs in cols.items():
        want = sorted(map(tuple, getattr(reports, section)(spark, sf_small).select(*cs).collect()), key=repr)
        got = sorted(map(tuple, rep.filter(F.col("section") == section).select(*cs).collect()), key=repr)
        assert got == want, section
    n = reports.league_rating_records(spark, sf_small).count()
    assert rep.filter("section = 'league_rating_records'").count() == n


def test_weapon_groupings_json_round_trip(spark, sf_small, scratch):
    import glob
    import json

    from rankstats.plans import reports

    rows = reports.export_weapon_groupings(spark, sf_small, f"{scratch}/groupings").collect()
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/groupings/part-*"))
    doc = json.loads(text)
    assert {(r.kind, str(r.key)): list(r.weapon_ids) for r in rows} == {
        (kind, key): ids for kind, index in doc.items() for key, ids in index.items()
    }
