"""Laws the jobs promise, checked on the table with nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from roomsense.operators import cleaning
from roomsense.plans import cleaning as C
from roomsense.plans import profile as P
from roomsense.plans import reports as R


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_iqr_filter_and_outliers_partition_non_null_rows(spark, odd):
    kept = P.iqr_filter_job(spark, odd).count()
    out = P.iqr_outliers_job(spark, odd).count()
    total = spark.read.parquet(os.path.join(odd, "air_readings.parquet")).where("CO2 IS NOT NULL").count()
    assert kept + out == total and out > 0


def test_dedupe_is_idempotent(spark, odd):
    once = C.dedupe_readings_job(spark, odd)
    twice = cleaning.dedupe_readings(once).select(*once.columns)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.groupBy("room_number", "date_time").count().where("count > 1").count() == 0


def test_scorecard_counts_never_grow(spark, odd):
    for r in C.room_quality_scorecard_job(spark, odd).collect():
        assert r.raw_rows >= r.complete_rows >= r.deduped_rows >= r.valid_rows >= r.hourly_rows >= 0


def test_room_directory_has_one_default_per_floor(spark, odd):
    d = R.room_directory_job(spark, odd)
    per_floor = d.groupBy("floor").agg(F.count_if("is_default").alias("n")).collect()
    assert per_floor and all(r.n == 1 for r in per_floor)


def test_band_counts_add_up(spark, odd):
    from roomsense.plans import bands

    for r in bands.band_report_job(spark, odd).collect():
        assert r.green + r.yellow + r.red + r.red_blinking == r.n
        assert abs(r.yellow_rate - r.yellow / r.n) < 1e-15
