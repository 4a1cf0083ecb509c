"""Room temperature forecasts by linear regression.

Every room's series is split in time (first 80 % + 1 rows train, rest test) and
models are fitted over all rooms' training rows.  Four variants differ only in their
inputs: lags and calendar encodings (vanilla), plus the season one-hot columns, plus
outdoor weather, or plus both.  One scan serves all four.  Models are saved under the
shared work folder and can be reloaded to score later batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.rooms import floor_label
from roomsense.functions.timecols import cyclical_encoding, epoch_micros, season
from roomsense.operators.cleaning import MAX_TEMPERATURE, MIN_TEMPERATURE
from roomsense.operators.encoding import one_hot
from roomsense.operators.regression import LinearModel, fit_linear, load_models, save_models
from roomsense.plans.cleaning import preprocess_readings_job
from roomsense.plans.features import (
    BUILD_FEATURES_SQL,
    CYCLICAL,
    SEASON_COLUMNS,
    SEASONS,
    build_features,
    build_features_job,
    chronological_split,
    variant_inputs,
)
from roomsense.session import fresh_path
from roomsense.sources.store import write_table

BASE_FEATURES = ["tmp_lag_1", "tmp_lag_2", *CYCLICAL]
WEATHER_FEATURES = ["out_tmp", "out_hum"]
VARIANTS = {
    "vanilla": BASE_FEATURES,
    "seasons": BASE_FEATURES + SEASON_COLUMNS,
    "weather": BASE_FEATURES + WEATHER_FEATURES,
    "combined": BASE_FEATURES + SEASON_COLUMNS + WEATHER_FEATURES,
}
HOURS_AHEAD = (1, 3, 6, 12, 24)
AHEAD_FEATURES = ["origin_tmp", "day_tmp", "past_tmp", *CYCLICAL, *SEASON_COLUMNS]
PREDICTION_COLUMNS = ["Etage", "room_number", "date_time", "actual", *VARIANTS]


def score(models: dict[str, LinearModel], df: DataFrame) -> DataFrame:
    """Adds one prediction column per model (named after the model)."""
    return df.withColumns({name: model.predicted() for name, model in models.items()})


def split_variant_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant input rows with their chronological split, written once so that
    fitting and scoring read the same rows."""
    return write_table(chronological_split(variant_inputs(spark, data_dir)), "variant_inputs")


def _prediction_rows(scored: DataFrame) -> DataFrame:
    return scored.select(
        floor_label("room_number").alias("Etage"), "room_number", "date_time",
        F.col("tmp").alias("actual"), *VARIANTS,
    )


def train_forecast_variants(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Fits the four variants on the training rows, saves them under
    ``model_dir`` and writes the held-out predictions table."""
    return train_variants(split_variant_inputs(spark, data_dir), model_dir)


def train_variants(rows: DataFrame, model_dir: str) -> DataFrame:
    """Like :func:`train_forecast_variants`, from the rows of :func:`split_variant_inputs`."""
    models = fit_linear(rows.where(F.col("split") == "train"), "tmp", VARIANTS)
    save_models(rows.sparkSession, models, model_dir)
    return write_table(_prediction_rows(score(models, rows.where(F.col("split") == "test"))), "predictions")


def forecast_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_forecast_variants(spark, data_dir, fresh_path(spark, "forecast_models"))


def score_saved_variants(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Loads saved variant models (no refit) and scores the held-out rows."""
    return score_saved(split_variant_inputs(spark, data_dir), model_dir)


def score_saved(rows: DataFrame, model_dir: str) -> DataFrame:
    """Like :func:`score_saved_variants`, from the rows of :func:`split_variant_inputs`."""
    return _prediction_rows(score(load_models(rows.sparkSession, model_dir), rows.where(F.col("split") == "test")))


def forecast_from_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the variants, then scores with the models read back from
    storage, as a later job would.  Both read the same stored input rows."""
    model_dir = fresh_path(spark, "forecast_models")
    rows = split_variant_inputs(spark, data_dir)
    train_variants(rows, model_dir)
    return score_saved(rows, model_dir)


def forecast_loss_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean squared and mean absolute error per variant and split."""
    model_dir = fresh_path(spark, "forecast_models")
    rows = split_variant_inputs(spark, data_dir)
    models = fit_linear(rows.where(F.col("split") == "train"), "tmp", VARIANTS)
    save_models(spark, models, model_dir)
    scored = score(models, rows)
    long = scored.select(
        "split",
        F.col("tmp"),
        F.inline(F.array(*[F.struct(F.lit(v).alias("variant"), F.col(v).alias("predicted")) for v in VARIANTS])),
    )
    err = F.col("predicted") - F.col("tmp")
    return long.groupBy("variant", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")
    )


def naive_forecast_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-last-value forecast on the held-out variant rows."""
    rows = split_variant_inputs(spark, data_dir).where(F.col("split") == "test")
    return rows.select(
        "room_number", "date_time", F.col("tmp").alias("actual"), F.col("tmp_lag_1").alias("predicted"),
        F.abs(F.col("tmp") - F.col("tmp_lag_1")).alias("abs_error"),
    )


def forecast_next_temperature(spark: SparkSession, data_dir: str, model_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fits the base model on each room's early rows of the features table and
    saves it.  Returns (split feature rows, test predictions)."""
    rows = write_table(chronological_split(build_features_job(spark, data_dir)), "split_features")
    models = fit_linear(rows.where(F.col("split") == "train"), "tmp", {"predicted": BASE_FEATURES})
    save_models(spark, models, model_dir)
    test = score(models, rows.where(F.col("split") == "test")).select(
        "room_number", "date_time", F.col("tmp").alias("actual"), "predicted"
    )
    return rows, test


def forecast_next_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, preds = forecast_next_temperature(spark, data_dir, fresh_path(spark, "forecast_models"))
    return preds


def next_hour_inputs(clean: DataFrame) -> DataFrame:
    """One row per room with at least two rows in the clean hourly table: the features of
    the hour after its latest row, all known by then, and that row's ``last_tmp``."""
    hours = Window.partitionBy("room_number").orderBy("date_time")  # at most one row an hour
    latest = F.row_number().over(Window.partitionBy("room_number").orderBy(F.desc("date_time"))) == 1
    rows = clean.select("room_number", "date_time", "tmp", F.lag("tmp").over(hours).alias("tmp_lag_2"), latest.alias("latest"))
    rows = rows.where(F.col("latest") & F.col("tmp_lag_2").isNotNull()).drop("latest")
    rows = rows.withColumns({"date_time": F.timestamp_add("HOUR", F.lit(1), F.col("date_time")), "tmp_lag_1": F.col("tmp")})
    rows = rows.withColumns({"season": season("date_time"), **cyclical_encoding("date_time")}).withColumnRenamed("tmp", "last_tmp")
    return one_hot(rows, "season", SEASONS)


def forecast_next_hour(clean: DataFrame, feats: DataFrame) -> DataFrame:
    """Each room's temperature in the hour after its latest data, ``predicted`` by a model of
    all feature rows, with the error to expect: the mean absolute error on the latest fifth
    of the room's rows of a model that has not seen them.

    Forecasts stay within plausible temperatures.  Without any feature rows the last
    temperature is repeated."""
    rows = write_table(chronological_split(one_hot(feats, "season", SEASONS)), "split_features")
    inputs = next_hour_inputs(clean)
    columns = VARIANTS["seasons"]
    if rows.isEmpty():
        predicted, tested = inputs.withColumn("predicted", F.col("last_tmp")), rows.withColumn("predicted", F.col("tmp"))
    else:
        predicted = score(fit_linear(rows, "tmp", {"predicted": columns}), inputs)
        past = fit_linear(rows.where("split = 'train'"), "tmp", {"predicted": columns})
        tested = score(past, rows.where("split = 'test'"))
    errors = tested.groupBy("room_number").agg(
        F.count("*").alias("test_rows"), F.avg(F.abs(F.col("predicted") - F.col("tmp"))).alias("test_mae")
    )
    plausible = F.greatest(F.lit(MIN_TEMPERATURE), F.least(F.lit(MAX_TEMPERATURE), F.col("predicted")))
    return predicted.join(errors, "room_number", "left").select(
        "room_number", "date_time", "last_tmp", plausible.alias("predicted"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"), "test_mae",
    )


def forecast_next_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to expect in every room in the hour after its latest data."""
    clean = preprocess_readings_job(spark, data_dir)
    return forecast_next_hour(clean, build_features(clean))


def ahead_inputs(clean: DataFrame, hours_ahead: Sequence[int] = HOURS_AHEAD) -> DataFrame:
    """What is known ``hours_ahead`` before each row of the clean hourly table, for every row
    and step whose room has a row at that time, the origin.

    ``origin_tmp`` is the temperature then, ``day_tmp`` its mean over the 24 hours up to the
    origin and ``past_tmp`` over all rows up to it; the calendar is that of the row itself.
    ``split`` is the row's place in its room's series."""
    room = Window.partitionBy("room_number").orderBy("date_time")
    hour = F.floor(epoch_micros("date_time") / 3_600_000_000)
    day = Window.partitionBy("room_number").orderBy(hour).rangeBetween(-23, 0)
    rows = chronological_split(clean.select("room_number", "date_time", "tmp"))
    origins = clean.select(
        "room_number", F.col("date_time").alias("origin"), F.col("tmp").alias("origin_tmp"),
        F.avg("tmp").over(day).alias("day_tmp"), F.avg("tmp").over(room).alias("past_tmp"),
    )
    steps = rows.withColumn("hours_ahead", F.explode(F.array(*map(F.lit, hours_ahead))))
    steps = steps.withColumn("origin", F.timestamp_add("HOUR", -F.col("hours_ahead"), F.col("date_time")))
    known = steps.join(origins, ["room_number", "origin"]).withColumns({"season": season("date_time"), **cyclical_encoding("date_time")})
    return one_hot(known, "season", SEASONS)


def forecast_hours_ahead(clean: DataFrame, model_dir: str, hours_ahead: Sequence[int] = HOURS_AHEAD) -> DataFrame:
    """Held-out forecasts of every room's temperature, each made ``hours_ahead`` in advance by
    a model of its own, which is saved under ``model_dir``.

    A step without training rows repeats the temperature at the origin."""
    rows = write_table(ahead_inputs(clean, hours_ahead), "hours_ahead_inputs", ["hours_ahead"])
    models = {}
    for hours in hours_ahead:
        train = rows.where((F.col("hours_ahead") == hours) & (F.col("split") == "train"))
        models |= fit_linear(train.withColumn("change", F.col("tmp") - F.col("origin_tmp")), "change", {str(hours): AHEAD_FEATURES})
    save_models(clean.sparkSession, models, model_dir)
    change = F.coalesce(*[F.when(F.col("hours_ahead") == int(hours), m.predicted()) for hours, m in models.items()])
    return rows.where("split = 'test'").select(
        "room_number", "date_time", F.col("hours_ahead").cast("int").alias("hours_ahead"),
        F.col("tmp").alias("actual"), "origin_tmp", (F.col("origin_tmp") + change).alias("predicted"),
    )


def forecast_hours_ahead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ahead room temperature can be forecast; writes the predictions table."""
    clean = preprocess_readings_job(spark, data_dir)
    return write_table(forecast_hours_ahead(clean, fresh_path(spark, "forecast_models")), "hours_ahead")


def splice_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: observed temperatures of the training part, then predictions."""
    rows, preds = forecast_next_temperature(spark, data_dir, fresh_path(spark, "forecast_models"))
    observed = rows.where(F.col("split") == "train").select(
        "room_number", "date_time", F.lit("observed").alias("kind"), "tmp"
    )
    predicted = preds.select("room_number", "date_time", F.lit("predicted").alias("kind"), F.col("predicted").alias("tmp"))
    return observed.unionByName(predicted)


def prediction_views(predictions: DataFrame, floor: str, room: str, views=()) -> DataFrame:
    """Long form ``(date_time, series, value)`` of the chosen series of one floor
    and room; no choice (or 'Everything') means all five."""
    series = ["actual", *VARIANTS]
    chosen = [s for s in series if s in views] if views and "Everything" not in views else series
    rows = predictions.where((F.col("Etage") == floor) & (F.col("room_number") == room))
    return rows.select(
        "date_time",
        F.inline(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in chosen])),
    )


def prediction_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views of the room with the most prediction rows (ties to the smallest
    room), on its own floor."""
    preds = forecast_variants_job(spark, data_dir)
    top = preds.groupBy("room_number", "Etage").count().orderBy(F.desc("count"), "room_number").first()
    if top is None:
        return prediction_views(preds, "", "")
    return prediction_views(preds, top["Etage"], top["room_number"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views).

NAIVE_FORECAST_BASELINE_SQL = f"""
WITH f AS ({BUILD_FEATURES_SQL}),
sites AS (SELECT split_part(device_id, '-', -1) AS room_number, min(split_part(device_id, '-', 1)) AS site
          FROM air_readings GROUP BY 1),
o AS (SELECT location, time, avg(out_tmp) AS out_tmp, avg(out_hum) AS out_hum FROM weather_hourly GROUP BY 1, 2),
j AS (SELECT f.* FROM f JOIN sites USING (room_number) JOIN o ON o.location = sites.site AND o.time = f.date_time
      WHERE o.out_tmp IS NOT NULL AND o.out_hum IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY room_number ORDER BY date_time) AS rn,
             count(*) OVER (PARTITION BY room_number) AS n FROM j)
SELECT room_number, date_time, tmp AS actual, tmp_lag_1 AS predicted, abs(tmp - tmp_lag_1) AS abs_error
FROM s WHERE rn > floor(0.8 * n) + 1
"""
