"""Nightly runs end equal to one run over all files, also after one was stopped."""

import pytest
from pyspark.sql import functions as F

from roomsense.functions.rooms import room_number
from roomsense.operators import cleaning
from roomsense.plans import bands, ingest, nightly
from roomsense.plans.cleaning import CLEAN_COLUMNS, clean_hourly
from roomsense.plans.reports import hourly_overview
from tests.oracle import assert_same_tables


COLUMNS = nightly.TABLES | {"clean": CLEAN_COLUMNS}


@pytest.fixture(scope="module")
def landed(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/landed_files.parquet")


@pytest.fixture(scope="module")
def refreshed(spark, landed, tmp_path_factory):
    """Three nights; the second is stopped after its clean hours are stored, the last repeated."""
    state = str(tmp_path_factory.mktemp("nightly"))
    nights = [landed.where(F.crc32("path") % 3 <= i) for i in range(3)]
    assert nightly.nightly_refresh(spark, nights[0], state) == nights[0].count()

    def stop(*args):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(nightly, "_replace", stop)
        nightly.nightly_refresh(spark, nights[1], state)
    assert nightly.nightly_refresh(spark, nights[2], state) == nights[2].count() - nights[1].count()
    assert nightly.nightly_refresh(spark, nights[2], state) == 0
    return state


@pytest.fixture(scope="module")
def expected(landed):
    """The same tables from one pass over all readings."""
    readings = ingest.ingest(landed)[0].where("device_id is not null").persist()
    valid = cleaning.clean_readings(readings).persist()
    clean = clean_hourly(valid)
    room = room_number("device_id").alias("room_number")
    yield {
        "clean": clean,
        "history": clean.select("room_number", "date_time", "tmp"),
        "overview": hourly_overview(valid),
        "band_report": bands.room_band_report(readings),
        "room_datapoints": readings.groupBy(room).agg(F.count("date_time").alias("datapoints"), F.count("*").alias("rows")),
    }
    readings.unpersist()
    valid.unpersist()


@pytest.mark.parametrize("name", list(COLUMNS))
def test_tables_equal_a_single_run(spark, refreshed, expected, name):
    assert assert_same_tables(nightly.read_table(spark, refreshed, name), expected[name].select(*COLUMNS[name])) > 0


def test_rooms_at_a_glance(spark, refreshed, expected):
    clean = expected["clean"].groupBy("room_number").agg(
        F.count("*").alias("clean_hours"), F.max("date_time").alias("last_hour"), F.max_by("tmp", "date_time").alias("last_tmp")
    )
    rates = expected["band_report"].select("room_number", "yellow_rate", "red_rate", "red_blinking_rate")
    rooms = expected["room_datapoints"].select("room_number", F.col("rows").alias("readings"))
    want = rooms.join(rates, "room_number", "left").join(clean, "room_number", "left").fillna(0, ["clean_hours"])
    assert assert_same_tables(nightly.rooms_at_a_glance(spark, refreshed), want) > 0


def test_unreadable_archives_stay_listed(spark, landed, refreshed):
    found = {r.path for r in nightly.unreadable_archives(spark, refreshed).collect()}
    assert found == {r.archive_path for r in ingest.ingest(landed)[1].collect()}
