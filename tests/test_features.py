import os

import pytest

from roomsense.plans import features as FE
from tests.oracle import assert_same_rows

CASES = [
    (FE.build_features_job, FE.BUILD_FEATURES_SQL),
    (FE.build_weather_features_job, FE.BUILD_WEATHER_FEATURES_SQL),
    (FE.sliding_samples_job, FE.SLIDING_SAMPLES_SQL),
    (FE.chronological_split_job, FE.CHRONOLOGICAL_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_jobs_match_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-9) > 0
