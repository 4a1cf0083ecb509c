import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.operators.isolation import Forest, _grow, average_path, isolation_scores
from roomsense.plans import cleaning as C
from roomsense.plans import forest as FO


def test_average_path_values():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    assert abs(average_path(256) - 10.2448) < 1e-3


def test_single_tree_isolates_far_point():
    rng = np.random.RandomState(0)
    x = np.vstack([rng.normal(size=(255, 2)), [[50.0, 50.0]]])
    nodes = _grow(x, np.random.RandomState(1), 8)
    import pandas as pd

    table = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
    table.insert(0, "tree", 0)
    s = Forest(table, 256).score(x)
    assert s[-1] == s.max()


def test_planted_outliers_found_under_any_partitioning(spark):
    rng = np.random.RandomState(3)
    normal = rng.normal(loc=[600, 21, 200, 45, 150], scale=[50, 1, 30, 3, 20], size=(4000, 5))
    planted = np.tile([25000.0, 21.0, 200.0, 45.0, 150.0], (20, 1))
    rows = [(i, *map(float, r)) for i, r in enumerate(np.vstack([normal, planted]))]
    df = spark.createDataFrame(rows, "id long, CO2 double, tmp double, vis double, hum double, VOC double")
    a = isolation_scores(df, 0.01)
    b = isolation_scores(df.repartition(7), 0.01)
    flagged = {r.id for r in a.where("anomaly_score < 0").collect()}
    assert set(range(4000, 4020)) <= flagged
    assert abs(len(flagged) - 40) <= 2
    sa = {r.id: r.anomaly_score for r in a.collect()}
    sb = {r.id: r.anomaly_score for r in b.collect()}
    assert all(abs(sa[k] - sb[k]) < 1e-12 for k in sa)


def test_filter_keeps_share_and_drops_frozen(spark, sf_small):
    n = C.complete(spark, sf_small).count()
    tally = FO.isolation_tally_job(spark, sf_small).first()
    assert tally.outliers + tally.normal == n
    assert abs(tally.outliers / n - 0.075) <= 0.005
    kept = FO.isolation_filter_job(spark, sf_small)
    assert abs(kept.count() / n - 0.925) <= 0.005
    frozen = C.complete(spark, sf_small).where("CO2 >= 20000").count()
    assert kept.where(F.col("CO2") >= 20000).count() <= 0.1 * frozen


def test_cleaning_does_not_score_rows_again(spark, sf_tiny):
    raw = spark.read.parquet(f"{sf_tiny}/air_readings.parquet")
    clean = C.preprocess(raw, forest=True)
    assert "isolation_score" not in clean._jdf.queryExecution().optimizedPlan().toString()
    assert clean.count() == FO.preprocess_with_forest_job(spark, sf_tiny).count() > 0
