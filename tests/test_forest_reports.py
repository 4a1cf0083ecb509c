"""Reports before and after forest filtering, against plain filtering of the same scores."""

import pytest
from pyspark.sql import functions as F

from roomsense.operators import outliers
from roomsense.plans import cleaning as C
from roomsense.plans import forest
from roomsense.schema import ZSCORE_MEASURES


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up readings of two rooms; every fifth of room e1 and all of room e2 are outliers."""
    rows = [("e1", i, 20.0 + i % 3, 400.0 + 100 * i, -1.0 if i % 5 == 0 else 1.0) for i in range(20)]
    rows += [("e2", i, 21.0, 500.0, -1.0) for i in range(3)]
    made = spark.createDataFrame(rows, "room_number string, i int, tmp double, CO2 double, anomaly_score double")
    time = F.timestamp_add("MINUTE", F.col("i") * 10, F.lit("2024-05-01 08:00:00").cast("timestamp_ntz"))
    return made.select("*", time.alias("date_time"), *[F.lit(5.0).alias(c) for c in ("hum", "VOC", "vis")])


def test_room_reports_count_kept_rows(scored):
    got = {r.room_number: r for r in forest.rooms_before_and_after(scored).collect()}
    assert (got["e1"].rows, got["e1"].kept_rows, got["e2"].rows, got["e2"].kept_rows) == (20, 16, 3, 0)
    assert got["e2"].kept_anomaly_rate is None and got["e2"].kept_green == 0
    for r in got.values():
        assert r.green + r.yellow + r.red + r.red_blinking == r.rows
        assert r.kept_green + r.kept_yellow + r.kept_red + r.kept_red_blinking == r.kept_rows


def test_series_show_what_filtering_takes(scored):
    got = {(r.room_number, r.date_time.hour): r for r in forest.series_before_and_after(scored).collect()}
    first = got["e1", 8]  # readings 0 to 5, of which 0 and 5 are outliers
    assert (first.readings, first.kept_readings, first.CO2, first.kept_CO2) == (6, 4, 650.0, 650.0)
    assert first.kept_tmp == pytest.approx((21 + 22 + 20 + 21) / 4)
    assert got["e2", 8].kept_readings == 0 and got["e2", 8].kept_tmp is None


def test_agreement_counts_each_test_alone_and_together(spark, data_root):
    readings = C.complete(spark, f"{data_root}/odd")
    got = forest.outlier_agreement(readings).toPandas().set_index("room_number")
    assert got["rows"].sum() == readings.count()
    assert (len(readings.columns), got["iqr_rows"].sum()) == (len(C.COMPLETE_COLUMNS), got["rows"].sum() - outliers.iqr_chain(readings).count())
    flags = outliers.zscore_flags(readings, ZSCORE_MEASURES).where(" or ".join(f"{m}_flag" for m in ZSCORE_MEASURES))
    assert got["z_rows"].to_dict() == {r: 0 for r in got.index} | {r.room_number: r["count"] for r in flags.groupBy("room_number").count().collect()}
    assert abs(got["forest_rows"].sum() / got["rows"].sum() - 0.0075) <= 0.005
    for both in ("z_iqr", "z_forest", "iqr_forest"):
        for one in both.split("_"):
            assert (got[both] <= got[f"{one}_rows"]).all()
        assert (got["all_three"] <= got[both]).all()
