"""Streams against the batch loads, across restarts and replays; scheduled jobs rerun for the same run time."""

import datetime as dt

from pyspark.sql import functions as F

from rankstats.plans import jobs
from rankstats.plans.warehouse import Warehouse
from rankstats.sources.tables import TableStore

from conftest import rows_of


def land(spark, feeds_root, landing, name, parts):
    """Write one feed as ``parts`` files in arrival order; returns the part frames."""
    df = Warehouse(spark, feeds_root).feed(name)
    ranged = df.repartitionByRange(parts, "landed_at", "file_name").withColumn("_p", F.spark_partition_id()).checkpoint()
    for i in range(parts):
        ranged.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def test_daily_fest_job_loads_only_planned_fests(spark, sf_small, scratch):
    as_of = dt.datetime(2019, 6, 1)
    store = TableStore(spark, f"{scratch}/store")
    out = jobs.daily_fest_job(spark, sf_small, store, as_of)
    w = Warehouse(spark, sf_small, as_of)
    planned = {(r.region, r.splatfest_id) for r in w.fest_schedules.filter(F.col("end_time") < F.lit(as_of)).collect()}
    got = {(r.region, r.splatfest_id) for r in out.collect()}
    assert got <= planned
    again = jobs.daily_fest_job(spark, sf_small, store, as_of)
    assert again.count() == 0


def test_batch_load_twice_changes_nothing(spark, sf_small, scratch):
    store = TableStore(spark, f"{scratch}/store")
    first = jobs.load_feeds(spark, sf_small, store)
    snapshot = rows_of(store.read("league_rankings"))
    second = jobs.load_feeds(spark, sf_small, store)
    assert first == second
    assert snapshot == rows_of(store.read("league_rankings"))
    w = Warehouse(spark, sf_small)
    assert rows_of(store.read("x_rankings")) == rows_of(w.x)
    assert rows_of(store.read("latest_player_names")) == rows_of(w.latest_names)
    assert first["league_group_rankings"] == w.league.select("start_time", "group_id").distinct().count()


def test_registration_and_missing_slot_jobs_write_their_tables(spark, sf_small, scratch):
    from rankstats.plans import reports

    store = TableStore(spark, f"{scratch}/store")
    report = jobs.register_monthly_battles(spark, sf_small, store)
    accepted = {r.batch_id: r.registered for r in report.collect() if r.accepted}
    assert store.read("monthly_league_battle_schedules").count() == sum(accepted.values())
    jobs.register_monthly_battles(spark, sf_small, store)
    assert store.read("monthly_league_battle_schedules").count() == sum(accepted.values())
    marks = jobs.mark_missing_slots(spark, sf_small, store)
    assert rows_of(marks) == rows_of(reports.missing_slot_marking(spark, sf_small))


def test_json_export_writes_time_text_and_numbers(spark, scratch):
    import datetime as dt
    import glob
    import json
    from decimal import Decimal

    from rankstats.sources.tables import export_json

    df = spark.createDataFrame(
        [(dt.datetime(2019, 2, 19, 12), Decimal("2700.5"), None)], "start_time timestamp_ntz, rating decimal(5,1), name string"
    )
    export_json(df, f"{scratch}/out")
    rows = [json.loads(line) for p in glob.glob(f"{scratch}/out/part-*") for line in open(p) if line.strip()]
    assert rows == [{"start_time": "2019-02-19 12:00:00", "rating": 2700.5, "name": None}]


def test_stored_facts_are_pruned_by_month(spark, sf_small, scratch):
    import datetime as dt

    store = TableStore(spark, f"{scratch}/store")
    store.append_new("x_rankings", Warehouse(spark, sf_small).x)
    month = dt.datetime(2019, 6, 1)
    df = store.read("x_rankings").filter(F.col("start_time") == F.lit(month).cast("timestamp_ntz"))
    # a month read filters on the partition column as well as the time, so only one partition is listed
    plan = store.read_month("x_rankings", month)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert rows_of(store.read_month("x_rankings", month)) == rows_of(df)
