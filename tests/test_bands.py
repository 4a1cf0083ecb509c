import pytest

from roomsense.plans import bands
from tests.oracle import assert_same_rows

CASES = [
    (bands.band_report_job, bands.BAND_REPORT_SQL),
    (bands.floor_band_report_job, bands.FLOOR_BAND_REPORT_SQL),
    (bands.building_band_report_job, bands.BUILDING_BAND_REPORT_SQL),
    (bands.season_band_report_job, bands.SEASON_BAND_REPORT_SQL),
    (bands.daily_band_trend_job, bands.DAILY_BAND_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_band_reports_match_sql(spark, sf_small, job, sql):
    assert assert_same_rows(job(spark, sf_small), sql, sf_small) > 0


def test_band_report_rates_example(spark):
    # 900 / 60 / 30 / 10 readings in the four colours.
    rows = [("s-aq-e101", 500.0)] * 900 + [("s-aq-e101", 900.0)] * 60
    rows += [("s-aq-e101", 1300.0)] * 30 + [("s-aq-e101", 1700.0)] * 10 + [("s-aq-e101", None)]
    df = spark.createDataFrame(rows, "device_id string, CO2 double")
    r = bands.room_band_report(df).first()
    assert (r.green, r.yellow, r.red, r.red_blinking, r.n) == (900, 60, 30, 10, 1000)
    assert (r.yellow_rate, r.red_rate, r.red_blinking_rate) == (0.06, 0.03, 0.01)
