"""Boundary cases of the column functions and small operators, with rows made up
for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roomsense.functions import (
    building_name, co2_band, cyclical_encoding, floor_label, floor_prefix, parse_decimal, season, week_end,
)
from roomsense.operators import cleaning, series
from roomsense.operators.columns import drop_non_model_columns, drop_radio_columns, select_by_type, slice_location
from roomsense.operators.encoding import one_hot
from roomsense.operators.outliers import iqr_filter, zscore_flags
from roomsense.operators.profile import correlation_matrix


def test_building_floor_and_prefix(spark):
    df = spark.createDataFrame([("eu02",), ("lia101",), ("n005",), ("e301",), ("ama12",), ("x",)], "room_number string")
    rows = {r.room_number: r for r in df.select(
        "room_number", building_name("room_number").alias("b"), floor_label("room_number").alias("f"),
        floor_label("room_number", compat=True).alias("fc"), floor_prefix("room_number").alias("p"),
    ).collect()}
    assert [rows[k].b for k in ("eu02", "lia101", "n005", "ama12")] == ["e", "li", "n", "am"]
    assert (rows["e301"].f, rows["eu02"].f, rows["eu02"].fc) == ("Etage 3", "Etage EU", "Etage u")
    assert (rows["eu02"].p, rows["e301"].p, rows["n005"].p) == ("eu", "e3", None)


def test_co2_band_limits(spark):
    df = spark.createDataFrame([(v,) for v in (849.0, 850.0, 1199.0, 1200.0, 1599.0, 1600.0, None)], "CO2 double")
    got = [r[0] for r in df.select(co2_band("CO2")).collect()]
    assert got == ["green", "yellow", "yellow", "red", "red", "red_blinking", None]


def test_parse_decimal(spark):
    vals = [" 4.5 ", "-7,5", "n/a", "12.0dB", "--", "+3", "-2.25", "ERR", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(parse_decimal("s")).collect()] == [4.5, None, None, None, None, 3.0, -2.25, None, None]


def test_season_boundaries(spark):
    ts = [dt.datetime(2024, 6, 20, 0, 0), dt.datetime(2024, 6, 20, 12, 0), dt.datetime(2024, 6, 21, 0, 0),
          dt.datetime(2024, 12, 20, 23, 0), dt.datetime(2024, 3, 20, 23, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = df.select(season("t").alias("s"), season("t", compat=True).alias("c")).collect()
    assert [r.s for r in got] == ["spring", "spring", "summer", "autumn", "winter"]
    assert [r.c for r in got][:3] == ["spring", "winter", "summer"]


def test_week_end_and_cyclical(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59),), (dt.datetime(2024, 1, 8, 0, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(week_end("t")).collect()] == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]
    one = spark.createDataFrame([(dt.datetime(2024, 12, 2, 6, 0),)], "t timestamp_ntz")
    enc = one.select(*[c.alias(n) for n, c in cyclical_encoding("t").items()]).first()
    assert math.isclose(enc.hour_sin, 1.0) and abs(enc.hour_cos) < 1e-12
    assert abs(enc.month_sin) < 1e-12 and math.isclose(enc.month_cos, 1.0)


def _readings(spark, rows):
    # Made-up readings: (room file line seconds CO2 VOC tmp hum BLE)
    t0 = dt.datetime(2024, 1, 8, 9, 0, 0)
    data = [
        (t0 + dt.timedelta(seconds=s), f"s-aq-{room}", room, f, line, float(co2), float(voc), float(tmp), float(hum), float(ble))
        for room, f, line, s, co2, voc, tmp, hum, ble in rows
    ]
    return spark.createDataFrame(
        data,
        "date_time timestamp_ntz, device_id string, room_number string, src_file string, src_line long, "
        "CO2 double, VOC double, tmp double, hum double, BLE double",
    )


def test_dedupe_keeps_earliest_source(spark):
    df = _readings(spark, [("e1", "b", 1, 0, 500, 50, 20, 40, 1), ("e1", "a", 9, 0, 600, 50, 20.1, 40, 1)])
    out = cleaning.dedupe_readings(df).collect()
    assert len(out) == 1 and out[0].src_file == "a"
    assert cleaning.dedupe_readings(cleaning.dedupe_readings(df)).count() == 1


def test_spike_rule(spark):
    rows = [("e1", "a", i, s, co2, 50, 20, 40, 1) for i, (s, co2) in enumerate([(0, 500), (59, 1500), (119, 2500), (120, 3499), (121, 1499)])]
    kept = cleaning.drop_spikes(_readings(spark, rows))
    # +1000 in 59 s dropped; +1000 in 60 s kept; +999 in 1 s kept; a fall kept.
    assert sorted(r.CO2 for r in kept.collect()) == [500, 1499, 2500, 3499]
    chain = [("e2", "a", i, 10 * i, co2, 50, 20, 40, 1) for i, co2 in enumerate([500, 1500, 1600])]
    assert sorted(r.CO2 for r in cleaning.drop_spikes(_readings(spark, chain)).collect()) == [500, 1600]


def test_frozen_rule(spark):
    stuck = [("e1", "a", i, 60 * i, 25000, 450, 21, 40, 0) for i in range(3)]
    assert cleaning.drop_frozen(_readings(spark, stuck)).count() == 1
    high = [("e2", "a", i, 60 * i, 20000, 450, 21, 40, 0) for i in range(3)]
    assert cleaning.drop_frozen(_readings(spark, high)).count() == 3


def test_rolling_mean_and_fill(spark):
    hours = [(dt.datetime(2024, 1, 1, h), v) for h, v in ((0, 15.0), (1, 30.0), (3, 40.0))]
    df = spark.createDataFrame([("r", t, v) for t, v in hours], "room_number string, date_time timestamp_ntz, tmp double")
    got = [r.tmp for r in series.rolling_mean(df, ["tmp"], 2).orderBy("date_time").collect()]
    assert got == [15.0, 22.5, 40.0]
    gaps = spark.createDataFrame(
        [("r", dt.datetime(2024, 1, 1, h), v, v) for h, v in enumerate([None, 1.0, None, 3.0, None])],
        "room_number string, date_time timestamp_ntz, tmp double, tmp_diff double",
    )
    filled = series.fill_gaps(gaps, ["tmp", "tmp_diff"]).orderBy("date_time").collect()
    assert [r.tmp for r in filled] == [1.0, 1.0, 3.0, 3.0, 3.0]
    assert [r.tmp_diff for r in filled] == [0.0, 1.0, 0.0, 3.0, 0.0]


def test_deltas_total_seconds(spark):
    t0 = dt.datetime(2024, 1, 1, 0)
    df = spark.createDataFrame(
        [("r", t0, 20.0), ("r", t0 + dt.timedelta(hours=25), 21.0)], "room_number string, date_time timestamp_ntz, tmp double"
    )
    full = series.hourly_deltas(df).orderBy("date_time").collect()
    compat = series.hourly_deltas(df, compat=True).orderBy("date_time").collect()
    assert [r.time_diff_sec for r in full] == [0, 90000]
    assert [r.time_diff_sec for r in compat] == [0, 3600]
    assert full[1].tmp_diff_per_sec == pytest.approx(1 / 90000)


def test_iqr_and_zscore_examples(spark):
    a = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 7)], "CO2 double")
    b = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 8)], "CO2 double")
    assert iqr_filter(a, "CO2").count() == 5 and iqr_filter(b, "CO2").count() == 4
    z = spark.createDataFrame([("r", 0.0)] * 10 + [("r", 11.0), ("c", 5.0), ("c", 5.0)], "room_number string, tmp double")
    rows = zscore_flags(z, ["tmp"]).collect()
    top = [r for r in rows if r.tmp == 11.0][0]
    assert math.isclose(top.tmp_z, math.sqrt(10)) and top.tmp_flag
    assert all(r.tmp_z is None and not r.tmp_flag for r in rows if r.room_number == "c")


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "a double, b double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "a")] is None and math.isclose(r[("b", "b")], 1.0)


def test_one_hot_and_column_helpers(spark):
    df = spark.createDataFrame([("winter", 1.0), ("spring", 2.0)], "season string, x double")
    cols = one_hot(df, "season").columns
    assert cols == ["season", "x", "season_spring", "season_winter"]
    assert select_by_type(df).columns == ["x"] and select_by_type(df, numeric=False).columns == ["season"]
    assert drop_radio_columns(df).columns == ["season", "x"]
    with pytest.raises(ValueError):
        drop_non_model_columns(df)
    rooms = spark.createDataFrame([("e301",), ("eu02",)], "room_number string")
    assert [r[0] for r in slice_location(rooms, floor="Etage EU").collect()] == ["eu02"]
