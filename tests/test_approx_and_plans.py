"""Approximate queries within their stated tolerance, the forecast's held-out accuracy, and plan properties."""

import math

from pyspark.sql import functions as F

from rankstats.operators import forecast
from rankstats.plans import reports
from rankstats.plans.warehouse import Warehouse


def test_distinct_players_within_tolerance(spark, sf_small):
    w = Warehouse(spark, sf_small)
    est = {(r.kind, r.start_time): r.players for r in reports.approx_distinct_players(spark, sf_small).collect()}
    fest_t = w.fest.join(w.fest_schedules.select("region", "splatfest_id", "start_time"), ["region", "splatfest_id"])
    exact = {}
    for kind, df in (("x", w.x), ("league", w.league), ("fest", fest_t)):
        for r in df.groupBy(F.date_trunc("month", "start_time").cast("timestamp_ntz").alias("m")).agg(
            F.countDistinct("player_id").alias("n")
        ).collect():
            exact[(kind, r.m)] = r.n
    assert set(est) == set(exact)
    close = [abs(est[k] - n) <= 0.05 * n if n > 100 else est[k] == n for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)


def test_quantiles_are_present_ratings_near_the_right_rank(spark, sf_small):
    w = Warehouse(spark, sf_small)
    q = reports.approx_rating_quantiles(spark, sf_small).filter("kind = 'x'").collect()
    ratings = {}
    for r in w.x.select(F.date_trunc("month", "start_time").cast("timestamp_ntz").alias("m"), "rule_id", "rating").collect():
        ratings.setdefault((r.m, r.rule_id), []).append(float(r.rating))
    for r in q:
        vals = sorted(ratings[(r.start_time, r.rule_id)])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.rating_50), (0.9, r.rating_90), (0.99, r.rating_99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == float(v)]
            assert ranks, "a quantile must be a rating of the slice"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_forecast_beats_carrying_the_rating_forward(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.01")
    f = forecast.x_rating_forecast(w.x, w.weapons)
    assert f.holdout_rmse is not None and f.holdout_rmse < f.naive_rmse
    latest = w.x.agg(F.max("start_time")).first()[0]
    assert f.predictions.count() == w.x.filter(F.col("start_time") == latest).count()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_dimensions_broadcast(spark, sf_small):
    for fn in (reports.weapon_usage_share, reports.league_leaderboard, reports.x_weapon_records, reports.league_slot_digest):
        text = plan_text(fn(spark, sf_small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    text = plan_text(reports.weapon_usage_share(spark, sf_small))
    assert "BroadcastHashJoin" in text


def test_top_k_limits_before_the_shuffle(spark, sf_small):
    text = plan_text(reports.x_rating_records(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_forecast_accuracy_per_rule(spark, data_dir):
    from rankstats.plans import reports

    rows = reports.x_rating_forecast_accuracy(spark, f"{data_dir}/sf0.01").collect()
    assert {r.rule_id for r in rows} <= {1, 2, 3, 4} and rows
    assert sum(r.rows for r in rows) > 0
    assert sum(r.model_rmse for r in rows) < sum(r.carry_forward_rmse for r in rows)
