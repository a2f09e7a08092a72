"""Scalar column functions: slot labels, board ids, X periods, weapon classes and export text."""

import datetime as dt

from pyspark.sql import functions as F

from rankstats.functions import time as T
from rankstats.functions.weapons import classify_weapon, parse_weapon_id


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_slot_label_at_both_edges(spark):
    df = spark.createDataFrame([(1550577600000,), (1550584799999,), (1550584800000,)], "ms long")
    ts = F.timestamp_millis("ms").cast("timestamp_ntz")
    out = [r[0] for r in df.select(T.slot_label(T.slot_start(ts))).collect()]
    assert out == ["19021912", "19021912", "19021914"]


def test_label_round_trip(spark):
    df = spark.createDataFrame([(1550577600000,)], "ms long")
    ts = F.timestamp_millis("ms").cast("timestamp_ntz")
    start, group_type = T.decode_league_id(F.concat(T.slot_label(T.slot_start(ts)), F.lit("T")))
    r = df.select(start.alias("s"), group_type.alias("g"), ts.alias("t")).first()
    assert r["s"] == r["t"] and r["g"] == "T"


def test_export_time_text(spark):
    assert one(spark, T.format_time(F.timestamp_millis("v").cast("timestamp_ntz")), 1550577600000, "v long") == "2019-02-19 12:00:00"


def test_league_id_decoding_rejects_malformed(spark):
    df = spark.createDataFrame([("19021912T",), ("19023012T",), ("19021912X",), ("19021913P",), ("1902191T",), ("19021912t",)], "id string")
    start, gt = T.decode_league_id("id")
    out = {r["id"]: (r["s"], r["g"]) for r in df.select("id", start.alias("s"), gt.alias("g")).collect()}
    assert out["19021912T"] == (dt.datetime(2019, 2, 19, 12), "T")
    for bad in ("19023012T", "19021912X", "19021913P", "1902191T", "19021912t"):
        assert out[bad] == (None, None)


def test_x_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 4, 15),), (dt.datetime(2018, 5, 15),), (dt.datetime(2019, 1, 15),)], "t timestamp_ntz")
    m = T.x_period_month("t")
    out = [(r[0], r[1]) for r in df.select(m, T.x_period_id(m)).collect()]
    assert out == [
        (dt.datetime(2018, 5, 1), "180401T00_180601T00"),
        (dt.datetime(2018, 5, 1), "180401T00_180601T00"),
        (dt.datetime(2019, 1, 1), "190101T00_190201T00"),
    ]


def test_weapon_classes(spark):
    ids = [-1, 199, 200, 300, 1099, 1100, 6999, 7000]
    df = spark.createDataFrame([(i,) for i in ids], "w int")
    out = [r[0] for r in df.select(classify_weapon("w")).collect()]
    assert out == ["shooter", "shooter", "blaster", "shooter", "roller", "brush", "brella", "shooter"]


def test_weapon_id_parsing(spark):
    df = spark.createDataFrame([("40",), ("9999",), (None,), ("abc",), ("70000",)], "w string")
    assert [r[0] for r in df.select(parse_weapon_id("w")).collect()] == [40, 9999, None, None, None]
