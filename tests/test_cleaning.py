import os

import pytest

from roomsense.plans import cleaning as C
from tests.oracle import assert_same_rows

CASES = [
    (C.complete_readings_job, C.COMPLETE_READINGS_SQL),
    (C.dedupe_readings_job, C.DEDUPE_READINGS_SQL),
    (C.valid_readings_job, C.VALID_READINGS_SQL),
    (C.reading_fault_flags_job, C.READING_FAULT_FLAGS_SQL),
    (C.hourly_room_means_job, C.HOURLY_ROOM_MEANS_SQL),
    (C.preprocess_readings_job, C.PREPROCESS_READINGS_SQL),
    (C.preprocess_unrolled_job, C.PREPROCESS_UNROLLED_SQL),
    (C.clean_hourly_filled_job, C.CLEAN_HOURLY_FILLED_SQL),
    (C.clean_smoothed_job, C.CLEAN_SMOOTHED_SQL),
    (C.rolling_room_mean_job, C.ROLLING_ROOM_MEAN_SQL),
    (C.dense_room_hourly_job, C.DENSE_ROOM_HOURLY_SQL),
    (C.room_gap_report_job, C.ROOM_GAP_REPORT_SQL),
    (C.room_quality_scorecard_job, C.ROOM_QUALITY_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_jobs_match_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-9) > 0


def test_preprocess_options_agree_with_jobs(spark, sf_tiny):
    raw = spark.read.parquet(os.path.join(sf_tiny, "air_readings.parquet"))
    hourly = C.preprocess(raw)
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, C.preprocess_readings_job(spark, sf_tiny).collect()))
    unrolled = C.preprocess(raw, roll=False)
    assert unrolled.count() == C.preprocess_unrolled_job(spark, sf_tiny).count()
    rolled = C.preprocess(raw, rolling_hours=3)
    assert rolled.count() == hourly.count()
