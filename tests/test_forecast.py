import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.operators.regression import fit_linear
from roomsense.plans import features as FE
from roomsense.plans import forecast as FC
from roomsense.session import fresh_path
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def trained(spark, sf_small):
    model_dir = fresh_path(spark, "test_models")
    preds = FC.train_forecast_variants(spark, sf_small, model_dir)
    return model_dir, preds


def test_variants_beat_naive_forecast(spark, sf_small, trained):
    _, preds = trained
    naive = FC.naive_forecast_baseline_job(spark, sf_small)
    naive_mae = naive.agg(F.avg("abs_error")).first()[0]
    assert preds.count() == naive.count() > 0
    for v in FC.VARIANTS:
        assert preds.where(F.col(v).isNull()).count() == 0
        mae = preds.agg(F.avg(F.abs(F.col(v) - F.col("actual")))).first()[0]
        assert mae <= 1.05 * naive_mae, (v, mae, naive_mae)


def test_saved_models_reproduce_predictions(spark, sf_small, trained):
    model_dir, preds = trained
    again = FC.score_saved_variants(spark, sf_small, model_dir)
    a = {(r.room_number, r.date_time): r for r in preds.collect()}
    b = {(r.room_number, r.date_time): r for r in again.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for v in FC.VARIANTS:
            assert abs(a[k][v] - b[k][v]) <= 1e-9 * max(1.0, abs(a[k][v]))


def test_loss_report_agrees_with_predictions(spark, sf_small):
    loss = {(r.variant, r.split): r for r in FC.forecast_loss_report_job(spark, sf_small).collect()}
    assert len(loss) == 8
    preds = FC.forecast_variants_job(spark, sf_small)
    for v in FC.VARIANTS:
        mae = preds.agg(F.avg(F.abs(F.col(v) - F.col("actual")))).first()[0]
        assert loss[(v, "test")].rows == preds.count()
        assert abs(loss[(v, "test")].mae - mae) < 1e-9


def test_next_temperature_quality_and_splice(spark, sf_small):
    preds = FC.forecast_next_temperature_job(spark, sf_small)
    feats = FE.chronological_split(FE.build_features_job(spark, sf_small))
    test = feats.where(F.col("split") == "test")
    naive = test.agg(F.avg(F.abs(F.col("tmp") - F.col("tmp_lag_1")))).first()[0]
    mae = preds.agg(F.avg(F.abs(F.col("predicted") - F.col("actual")))).first()[0]
    assert preds.count() == test.count()
    assert mae <= 1.05 * naive
    spliced = FC.splice_forecast_job(spark, sf_small)
    assert spliced.count() == feats.count()
    assert spliced.groupBy("room_number", "date_time").count().where("count > 1").count() == 0


def test_test_labels_do_not_reach_training(spark, sf_small):
    # Changing every held-out temperature must not change the fitted model.
    rows = FC.split_variant_inputs(spark, sf_small)
    train = rows.where(F.col("split") == "train")
    altered = rows.withColumn("tmp", F.when(F.col("split") == "test", F.lit(99.0)).otherwise(F.col("tmp")))
    a = fit_linear(train, "tmp", FC.VARIANTS)
    b = fit_linear(altered.where(F.col("split") == "train"), "tmp", FC.VARIANTS)
    for v in FC.VARIANTS:
        assert a[v].weights == pytest.approx(b[v].weights, rel=1e-6, abs=1e-9)


def test_models_are_least_squares(spark, sf_small):
    rows = FC.split_variant_inputs(spark, sf_small).where("split = 'train'")
    models = fit_linear(rows, "tmp", FC.VARIANTS)
    table = rows.toPandas()
    for name, inputs in FC.VARIANTS.items():
        x = np.column_stack([np.ones(len(table)), table[inputs]])
        best = x @ np.linalg.lstsq(x, table["tmp"], rcond=None)[0]
        found = models[name].intercept + table[inputs].to_numpy() @ [models[name].weights[c] for c in inputs]
        assert np.abs(best - found).max() < 1e-3


def test_regression_without_rows_or_variation(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (3.0, 2.0, 9.0), (None, 2.0, 7.0)], "x double, same double, y double")
    model = fit_linear(rows, "y", {"m": ["x", "same"]})["m"]
    assert model.weights["x"] == pytest.approx(2.0, rel=1e-5) and model.weights["same"] == 0.0
    assert fit_linear(rows.limit(0), "y", {"m": ["x"]})["m"].intercept == 0.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_hours_ahead(spark, data_root, scale):
    clean = FC.preprocess_readings_job(spark, f"{data_root}/{scale}")
    got = FC.forecast_hours_ahead(clean, fresh_path(spark, "test_models")).toPandas()
    rows = FE.chronological_split(clean).select("room_number", "date_time", "tmp", "split").toPandas()
    known = {(r.room_number, r.date_time): r.tmp for r in rows.itertuples()}
    want = {
        (r.room_number, r.date_time, h, r.tmp, known[r.room_number, r.date_time - dt.timedelta(hours=h)])
        for r in rows[rows["split"] == "test"].itertuples()
        for h in FC.HOURS_AHEAD
        if (r.room_number, r.date_time - dt.timedelta(hours=h)) in known
    }
    assert {tuple(r)[:5] for r in got.itertuples(index=False)} == want and len(got) == len(want) > 0
    assert got["predicted"].notna().all()
    if scale == "sf0.01":
        for _, rows in got.groupby("hours_ahead"):
            assert (rows.predicted - rows.actual).abs().mean() < (rows.origin_tmp - rows.actual).abs().mean()


def test_naive_baseline_matches_sql(spark, sf_small):
    assert assert_same_rows(FC.naive_forecast_baseline_job(spark, sf_small), FC.NAIVE_FORECAST_BASELINE_SQL, sf_small) > 0


def test_prediction_views_long_form(spark, sf_small):
    views = FC.prediction_views_job(spark, sf_small)
    counts = {r.series: r["count"] for r in views.groupBy("series").count().collect()}
    assert set(counts) == {"actual", *FC.VARIANTS}
    assert len(set(counts.values())) == 1


def test_next_hour_forecast_beats_the_last_value(spark, sf_small):
    clean = FC.preprocess_readings_job(spark, sf_small)
    feats = FE.build_features(clean)
    got = {r.room_number: r for r in FC.forecast_next_hour(clean, feats).collect()}
    series = {}
    for r in clean.select("room_number", "date_time", "tmp").collect():
        series.setdefault(r.room_number, []).append((r.date_time, r.tmp))
    assert got.keys() == {room for room, rows in series.items() if len(rows) > 1}
    for room, r in got.items():
        time, tmp = max(series[room])
        n = max(len(series[room]) - 2, 0)
        assert (r.date_time, r.last_tmp) == (time + dt.timedelta(hours=1), tmp) and 10 <= r.predicted <= 50
        assert r.test_rows == max(0, n - n * 4 // 5 - 1) and (r.test_mae is None) == (r.test_rows == 0)
    naive = FE.chronological_split(feats).where("split = 'test'").agg(F.sum(F.abs(F.col("tmp") - F.col("tmp_lag_1")))).first()[0]
    assert sum(r.test_mae * r.test_rows for r in got.values() if r.test_rows) <= naive


def test_next_hour_forecast_without_a_history(spark, sf_small):
    clean = FC.preprocess_readings_job(spark, sf_small)
    newest = clean.groupBy("room_number").agg(F.sort_array(F.collect_list("date_time"), asc=False)[1].alias("from"))
    short = clean.join(newest, "room_number").where("date_time >= from").drop("from")  # two rows a room
    rows = FC.forecast_next_hour(short, FE.build_features(short)).collect()
    assert rows and all(r.predicted == r.last_tmp and r.test_rows == 0 and r.test_mae is None for r in rows)


def test_saved_models_score_the_rows_they_were_tested_on(spark, sf_tiny, monkeypatch):
    made = []
    inputs = FC.split_variant_inputs
    monkeypatch.setattr(FC, "split_variant_inputs", lambda *a: made.append(inputs(*a)) or made[-1])
    scored = FC.forecast_from_saved_model_job(spark, sf_tiny)
    assert len(made) == 1  # cleaning and features are computed once
    assert scored.count() == made[0].where("split = 'test'").count() > 0
