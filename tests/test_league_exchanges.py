"""League rows are many, so each query over them should move them between tasks as rarely as its work allows."""

import re

from rankstats.functions.keys import long_id, short_id
from rankstats.operators import graph
from rankstats.plans import reports
from rankstats.plans.warehouse import Warehouse
from rankstats.session import configure


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df):
    return plan_text(df).count("Exchange hashpartitioning")


def test_flags_duplicates_and_groups_share_one_exchange(spark, sf_small):
    w = Warehouse(spark, sf_small)
    assert exchanges(w.league) == 1
    assert exchanges(w.league.groupBy("start_time", "group_id").count()) == 1


def test_teammates_of_profiles_are_collected_after_the_last_exchange(spark, sf_small):
    text = plan_text(reports.player_ranking_profiles(spark, sf_small).filter("section = 'league'"))
    assert text.index("collect_list") < text.index("Exchange ")


def test_team_profiles_count_distinct_values_where_the_rows_are(spark, sf_small):
    assert exchanges(reports.team_activity(spark, sf_small)) == 1


def test_player_ids_are_exchanged_in_half_their_length(spark, sf_small):
    text = plan_text(Warehouse(spark, sf_small).league)
    assert text.index("unhex(principal_id") > text.index("Exchange ")  # below the exchange, so computed before it


def test_short_ids_give_back_every_id(spark):
    ids = ["1df86bd58782b9b1", "1DF86BD58782B9B1", "abc", "0b", "", "p1", "ü", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    number, text = short_id("id")
    rows = df.select("id", number.alias("number"), text.alias("text")).select("id", long_id("number", "text").alias("again"), "text").collect()
    assert [r.again for r in rows] == ids
    assert rows[0].text is None


def test_chosen_groups_and_schedules_go_to_the_league_rows(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        texts = [plan_text(report(spark, sf_small)) for report in (reports.league_rating_records, reports.league_weapon_records)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for text in texts:
        assert re.search("BroadcastHashJoin.*LeftSemi", text) and not re.search("SortMergeJoin.*LeftSemi", text)
        assert not re.search(r"SortMergeJoin \[start_time#\d+\], \[start_time#\d+\], Inner", text)


def test_communities_read_the_league_rows_once(spark, sf_small):
    assert "principal_id" not in plan_text(graph.teammate_communities(Warehouse(spark, sf_small).league))


def test_partitions_are_small_unless_the_session_says_otherwise(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    try:
        spark.conf.unset(size)
        assert configure(spark).conf.get(size) == "16m"
        spark.conf.set(size, "5m")
        assert configure(spark).conf.get(size) == "5m"
    finally:
        spark.conf.unset(size)
        configure(spark)
