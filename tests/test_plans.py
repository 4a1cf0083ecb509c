"""Shape of the physical plans and independence from input partitioning."""

import os

from pyspark.sql import functions as F

from roomsense.operators import cleaning
from roomsense.plans import bands, cleaning as C, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_global_window_or_python(spark, sf_small):
    plan = _plan(C.valid_readings_job(spark, sf_small))
    assert "windowspecdefinition(" in plan
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(room_number" in line, line
    assert "EvalPython" not in plan


def test_cleaning_stores_nothing_and_shuffles_readings_once(spark, sf_small):
    plan = _plan(C.valid_readings_job(spark, sf_small))
    assert "ExistingRDD" not in plan and plan.count("FileScan") == 2
    # The readings, the few columns for the daily summaries, and the summaries by room.
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("REPARTITION_BY_COL") == 2


def test_faults_at_midnight_are_judged_by_the_day_before(spark):
    """Readings made up for the test: each room's first reading of a day depends on the days before."""
    def reading(room, time, co2, voc=5.0, tmp=20.0, ble=1.0):
        return (time, f"x-aq-{room}", tmp, 50.0, co2, voc, 1.0, 1.0, 0.0, ble, -90.0, -90.0, "1.0", "g", 1, 7, 125, 1, "f", 3, time)

    rows = [
        reading("e1", "2024-05-01 23:59:30", 500.0), reading("e1", "2024-05-02 00:00:10", 1600.0),  # a spike
        reading("e1", "2024-05-02 00:00:50", 1700.0),
        reading("e2", "2024-05-01 12:00:00", 21000.0), reading("e2", "2024-05-04 12:00:00", 22000.0),  # frozen over days
        reading("e2", "2024-05-05 12:00:00", 22000.0, voc=6.0),
        reading("e3", "2024-05-01 12:00:00", 21000.0), reading("e3", "2024-05-02 23:59:50", 21000.0, voc=0.0),  # zero: not kept
        reading("e3", "2024-05-03 00:00:20", 21500.0),
        reading("e4", "2024-05-01 23:59:59", 900.0, voc=7.0), reading("e4", "2024-05-02 00:00:01", 21000.0),  # a spike: not shown
        reading("e4", "2024-05-02 00:00:02", 21000.0), reading("e4", "2024-05-02 00:00:03", 21000.0),
    ]
    names = "date_time device_id tmp hum CO2 VOC vis IR WIFI BLE rssi channel_rssi snr gateway channel_index spreading_factor bandwidth f_cnt src_file src_line landed_at"
    raw = spark.createDataFrame(rows, names.split()).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("date_time", "landed_at")})
    kept = {(r.room_number, str(r.date_time)[8:]) for r in cleaning.clean_readings(raw).collect()}
    assert kept == {
        ("e1", "01 23:59:30"), ("e1", "02 00:00:50"), ("e2", "01 12:00:00"), ("e2", "05 12:00:00"), ("e3", "01 12:00:00"),
        ("e4", "01 23:59:59"), ("e4", "02 00:00:02"),
    }


def test_band_report_reads_two_columns_with_pushed_filter(spark, sf_small):
    plan = _plan(bands.band_report_job(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<device_id:string,CO2:double>" in scan
    assert "IsNotNull(CO2)" in scan


def test_preview_is_a_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(reports.preview_readings_job(spark, sf_small))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "air_readings.parquet"))
    shuffled = raw.repartition(13, F.rand(seed=5))
    a = cleaning.clean_readings(raw)
    b = cleaning.clean_readings(shuffled)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_adding_a_room_leaves_other_rooms_alone(spark, sf_tiny):
    raw = spark.read.parquet(os.path.join(sf_tiny, "air_readings.parquet"))
    one = raw.where(F.col("device_id").endswith("e1001"))
    alone = C.clean_hourly(cleaning.clean_readings(one))
    together = C.clean_hourly(cleaning.clean_readings(raw)).where(F.col("room_number") == "e1001")
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.collect()))


def test_results_do_not_depend_on_session_time_zone(spark, sf_tiny):
    jobs = [C.preprocess_readings_job, reports.resample_weekly_job, reports.late_arrival_report_job]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [sorted(map(tuple, job(spark, sf_tiny).collect()), key=str) for job in jobs]
        assert results["UTC"] == results["Europe/Berlin"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
