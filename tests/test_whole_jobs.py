"""Jobs that write several tables or have no fixed result, checked by what must hold."""

import numpy as np
import pandas as pd
import pytest

from roomsense.operators import outliers
from roomsense.plans import cleaning, dashboard, forest, profile, reports
from roomsense.schema import POOLED_MEASURES
from roomsense.sources.tables import read_readings


@pytest.fixture(scope="module")
def readings(spark, sf_small):
    return read_readings(spark, sf_small).toPandas()


def _rank_is_near(values, q, p):
    low, high = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
    return low < high and low - 0.01 * len(values) - 1 <= p * len(values) <= high + 0.01 * len(values) + 1


def test_sketched_quantiles_have_near_ranks(spark, sf_small, readings):
    rooms = readings.dropna(subset=["CO2"]).assign(room=lambda t: t["device_id"].str.rpartition("-")[2])
    values = {room: np.sort(t["CO2"]) for room, t in rooms.groupby("room")}
    found = {r.room_number: r for r in profile.approx_co2_quantiles_job(spark, sf_small).collect()}
    assert {room: len(v) for room, v in values.items()} == {room: r.n for room, r in found.items() if room is not None}
    for room, v in values.items():
        assert all(_rank_is_near(v, found[room][f"p{p}"], p / 100) for p in (50, 90, 99))


def test_sketched_fences_count_what_lies_outside(spark, sf_small, readings):
    for r in profile.approx_outlier_counts_job(spark, sf_small).collect():
        v = np.sort(readings[r.column].dropna())
        assert _rank_is_near(v, r.q1, 0.25) and _rank_is_near(v, r.q3, 0.75)
        assert (r.lower, r.upper) == (r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1))
        assert r.outliers == ((v < r.lower) | (v > r.upper)).sum()


def test_cleaning_is_compared_by_weekday_hour_day_and_week(spark, sf_small):
    found = forest.compare_cleaning_job(spark, sf_small).toPandas()
    kept = outliers.iqr_chain(cleaning.complete(spark, sf_small)).select("date_time", *POOLED_MEASURES).toPandas()
    want = kept.groupby(kept["date_time"].dt.weekday)[POOLED_MEASURES].mean()
    got = found[(found["method"] == "iqr_chain") & (found["grain"] == "weekday")].set_index("bucket").sort_index()
    assert got[POOLED_MEASURES].to_numpy() == pytest.approx(want.to_numpy(), nan_ok=True)
    assert len(found[found["method"] == "iqr_chain"].query("grain == 'hour'")) == kept["date_time"].dt.floor("h").nunique()
    assert set(found.query("method == 'isolation_forest'")["grain"]) == {"weekday", "hour", "day", "week"}


@pytest.mark.parametrize("job", [forest.preprocess_with_forest_job, forest.archives_to_clean_table_job])
def test_cleaning_with_the_forest_keeps_most_room_hours(spark, sf_small, job):
    found = job(spark, sf_small)
    assert found.columns == cleaning.CLEAN_COLUMNS
    hours = [(r.room_number, r.date_time) for r in found.select("room_number", "date_time").collect()]
    assert len(hours) == len(set(hours)) > 0
    if job is forest.preprocess_with_forest_job:
        before = {(r.room_number, r.date_time) for r in cleaning.preprocess_readings_job(spark, sf_small).select("room_number", "date_time").collect()}
        assert len(before & set(hours)) >= 0.9 * len(before)


def test_dashboard_tables_are_where_the_report_says(spark, sf_small):
    found = {r.table: r for r in dashboard.report_tables_job(spark, sf_small).collect()}
    assert set(found) == {"hourly", "room_counts", "band_report", "history", "predictions"}
    for r in found.values():
        assert spark.read.parquet(r.path).count() == r.rows > 0
    counts = spark.read.parquet(found["room_counts"].path).toPandas()
    pd.testing.assert_frame_equal(
        counts.sort_values("room_number", ignore_index=True),
        reports.room_datapoints_job(spark, sf_small).toPandas().sort_values("room_number", ignore_index=True),
    )
