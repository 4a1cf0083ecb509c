import os

import pytest

from roomsense.plans import profile as P
from roomsense.plans import reports as R
from roomsense.plans import rollup as U
from roomsense.plans import weather as W
from tests.oracle import assert_same_rows

CASES = [
    (R.room_datapoints_job, R.ROOM_DATAPOINTS_SQL),
    (R.zscore_flags_job, R.ZSCORE_FLAGS_SQL),
    (R.room_anomaly_report_job, R.ROOM_ANOMALY_REPORT_SQL),
    (R.room_directory_job, R.ROOM_DIRECTORY_SQL),
    (R.preview_readings_job, R.PREVIEW_READINGS_SQL),
    (R.late_arrival_report_job, R.LATE_ARRIVAL_REPORT_SQL),
    (R.gateway_signal_summary_job, R.GATEWAY_SIGNAL_SUMMARY_SQL),
    (R.resample_daily_job, R.RESAMPLE_DAILY_SQL),
    (R.resample_weekly_job, R.RESAMPLE_WEEKLY_SQL),
    (R.resample_dense_job, R.RESAMPLE_DENSE_SQL),
    (R.weekday_profile_job, R.WEEKDAY_PROFILE_SQL),
    (R.hourly_co2_profile_job, R.HOURLY_CO2_PROFILE_SQL),
    (R.hourly_overview_job, R.HOURLY_OVERVIEW_SQL),
    (R.metric_series_job, R.METRIC_SERIES_SQL),
    (R.history_table_job, R.HISTORY_TABLE_SQL),
    (R.co2_episodes_job, R.CO2_EPISODES_SQL),
    (R.room_weekly_report_job, R.ROOM_WEEKLY_REPORT_SQL),
    (R.room_deviation_report_job, R.ROOM_DEVIATION_REPORT_SQL),
    (R.daily_weekly_ranges_job, R.DAILY_WEEKLY_RANGES_SQL),
    (P.describe_numeric_job, P.DESCRIBE_NUMERIC_SQL),
    (P.describe_non_numeric_job, P.DESCRIBE_NON_NUMERIC_SQL),
    (P.null_counts_job, P.NULL_COUNTS_SQL),
    (P.table_profile_job, P.TABLE_PROFILE_SQL),
    (P.correlation_matrix_job, P.CORRELATION_MATRIX_SQL),
    (P.iqr_filter_job, P.IQR_FILTER_SQL),
    (P.iqr_outliers_job, P.IQR_OUTLIERS_SQL),
    (P.iqr_chain_job, P.IQR_CHAIN_SQL),
    (P.iqr_outlier_counts_job, P.IQR_OUTLIER_COUNTS_SQL),
    (W.readings_with_weather_job, W.READINGS_WITH_WEATHER_SQL),
    (U.climate_rollup_job, U.CLIMATE_ROLLUP_SQL),
    (W.weather_window_job, W.WEATHER_WINDOW_SQL),
    (W.weather_gaps_job, W.WEATHER_GAPS_SQL),
    (W.weather_correlation_job, W.WEATHER_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_jobs_match_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-7) > 0
