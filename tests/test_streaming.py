"""Streams over landed files whose rows the tests make up."""

import os

from roomsense.schema import READINGS_SCHEMA
from roomsense.streaming import readings


def _land(spark, folder, name, rows):
    made = spark.createDataFrame(rows, "date_time string, landed_at string, CO2 double, src_line long")
    given = {f.name: made[f.name].cast(f.dataType) for f in READINGS_SCHEMA if f.name in made.columns}
    made = made.selectExpr("*", "'mlr-sensor-e1' as device_id", f"'{name}' as src_file").withColumns(given)
    made.write.mode("append").parquet(os.path.join(folder, name))


def test_a_wrong_clock_loses_no_later_hours(spark, tmp_path):
    landing, out, late, state = (str(tmp_path / n) for n in ("landing", "out", "late", "state"))
    days = {
        "a": [("2024-01-01 10:05:00", "2024-01-01 11:00:00", 500.0, 1), ("2034-01-01 10:00:00", "2024-01-01 11:00:00", 600.0, 2)],
        "b": [("2024-02-01 10:05:00", "2024-02-01 11:00:00", 700.0, 1), ("2024-01-01 10:15:00", "2024-02-01 11:00:00", 1.0, 2)],
        "c": [("2024-01-01 10:25:00", "2024-01-02 11:00:00", 900.0, 1), ("2024-03-01 10:05:00", "2024-03-01 11:00:00", 800.0, 2)],
    }
    for name, rows in days.items():
        _land(spark, landing, name, rows)
        stream = readings.readings_stream(spark, f"{landing}/*")
        for query in readings.start_hourly_room_means(stream, out, late, state):
            query.awaitTermination()
    got = {str(r.date_time): (r.readings, r.mean_co2) for r in readings.read_hourly_room_means(spark, out).collect()}
    assert got == {
        "2024-01-01 10:00:00": (2, 700.0),
        "2024-02-01 10:00:00": (1, 700.0),
        "2024-03-01 10:00:00": (1, 800.0),
        "2034-01-01 10:00:00": (1, 600.0),
    }
    assert spark.read.parquet(late).count() == 1
