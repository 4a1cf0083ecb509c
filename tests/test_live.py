"""Tables kept current as readings land, on readings made up for the tests."""

from pyspark.sql import functions as F

from roomsense.operators import cleaning
from roomsense.plans import live
from roomsense.plans.cleaning import clean_hourly
from roomsense.schema import READINGS_SCHEMA, VALID_COLUMNS
from roomsense.sources import merge
from tests.oracle import assert_same_tables

# Room, time, CO2, VOC, humidity, file: late rows, copies, spikes, a frozen sensor over midnight.
BATCHES = [
    [("e1", "2024-01-01 10:00", 500, 90, 40, "b"), ("e1", "2024-01-02 23:59", 30000, 90, 40, "b"),
     ("e1", "2024-01-03 00:10", 30000, 90, 40, "b"), ("e1", "2024-01-03 00:20", 30000, 90, 40, "b"),
     ("e2", "2024-01-02 10:00", 600, 80, 40, "b"), ("e2", "2024-01-03 09:00", 650, 80, 120, "b")],
    [("e1", "2024-01-03 00:05", 700, 95, 40, "c"), ("e2", "2024-01-03 09:00", 640, 80, 40, "a"),
     ("e2", "2024-01-04 09:00", 640, 0, 40, "c"), ("e3", "2024-01-03 09:00", 800, None, 40, "c")],
    [("e1", "2024-01-02 23:59", 900, 70, 40, "a"), ("e2", "2024-01-01 11:00", 610, 85, 40, "d")],
]


def _readings(spark, rows):
    made = spark.createDataFrame(rows, "room string, time string, CO2 long, VOC long, hum long, src_file string")
    given = {
        "device_id": F.concat(F.lit("mlr-aq-"), "room"), "date_time": F.col("time"), "tmp": F.lit(20),
        "src_line": F.lit(1), "landed_at": F.lit("2024-02-01"), "gateway": F.lit("g"), "CO2": F.col("CO2"),
        "VOC": F.col("VOC"), "hum": F.col("hum"), "src_file": F.col("src_file"),
    }
    return made.select(*[given.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA])


def test_live_tables_equal_a_full_run_after_each_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 2)  # a day is split over several tasks
    paths = [str(tmp_path / name) for name in ("store", "state", "clean")]
    stream = [str(tmp_path / name) for name in ("stream_store", "stream_state")]
    seen = []
    for rows in BATCHES:
        seen += rows
        live.refresh_clean_hourly(spark, *paths, _readings(spark, rows))
        live.refresh_valid_state(spark, *stream, _readings(spark, rows))
        valid = cleaning.clean_readings(_readings(spark, seen))
        assert assert_same_tables(live.read_valid(spark, stream[1]), valid) > 0
        assert assert_same_tables(live.read_clean(spark, paths[2]), clean_hourly(valid)) > 0


def test_a_merge_shuffles_its_rows_once(spark, tmp_path, monkeypatch):
    written = []
    real = merge._write
    monkeypatch.setattr(merge, "_write", lambda rows, *args, **kw: (written.append((rows, kw)), real(rows, *args, **kw)))
    live.refresh_clean_hourly(spark, *[str(tmp_path / n) for n in "abc"], _readings(spark, BATCHES[0]))
    rows, how = written[0]
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert how == {"gathered": True}


def test_the_live_store_keeps_only_the_columns_of_valid_readings(spark, tmp_path):
    store, state = str(tmp_path / "store"), str(tmp_path / "state")
    live.refresh_valid_state(spark, store, state, _readings(spark, BATCHES[0]))
    assert set(merge.read_merged(spark, store).columns) == {*VALID_COLUMNS, "day", "_kept", "_later", "_frozen"}
