"""Live reports from readings as they land.

Readings arrive as Parquet files in a landing folder, in landing order; each
job reads them with ``readStream`` and keeps its progress and state in a
checkpoint folder, so a stopped job resumes where it left off without counting
a row twice.  Sinks are written with ``foreachBatch`` in a way that is safe to
repeat for the same batch: whole-table overwrite of a small aggregate, keyed
merges, or replacement of the rooms a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.functions.measures import co2_band
from roomsense.functions.rooms import room_number
from roomsense.functions.timecols import hour_start
from roomsense.operators.bands import band_counts
from roomsense.operators.episodes import latest_readings
from roomsense.plans import live
from roomsense.plans.incremental import DAY_COL
from roomsense.schema import READINGS_SCHEMA
from roomsense.sources.merge import bucket_of, merge_upsert, read_merged

# Readings landing later than this after the end of their clock hour are late.
ON_TIME_HOURS = 48
BUCKET_COL = "bucket"


def readings_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Readings from Parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _start(stream: DataFrame, name: str, checkpoint: str, sink, mode: str = "update", available_now: bool = True):
    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_band_counts(stream: DataFrame, out_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running CO2 colour counts and shares per room; each batch overwrites the
    (one row per room) table with the complete current result."""
    counts = (
        stream.where(F.col("CO2").isNotNull())
        .groupBy(room_number("device_id").alias("room_number"))
        .agg(*band_counts())
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        rates = {f"{b}_rate": F.try_divide(F.col(b), F.col("n")) for b in ("yellow", "red", "red_blinking")}
        batch.withColumns(rates).write.mode("overwrite").parquet(out_path)

    return _start(counts, "band_counts", checkpoint, sink, mode="complete", **kw)


def start_room_status(stream: DataFrame, out_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Latest CO2 reading and colour per room: each batch's best row per room is
    merged into the status table; a late row never replaces a newer one."""
    rows = stream.where(F.col("date_time").isNotNull() & F.col("CO2").isNotNull()).select(
        room_number("device_id").alias("room_number"), "date_time", "CO2", "src_file", "src_line"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.withColumn(BUCKET_COL, bucket_of("room_number"))
        order = [F.col("date_time").desc(), F.col("src_file"), F.col("src_line")]
        merge_upsert(spark, out_path, updates, ["room_number"], BUCKET_COL, order)

    return _start(rows, "room_status", checkpoint, sink, mode="append", **kw)


def read_room_status(spark: SparkSession, out_path: str) -> DataFrame:
    return read_merged(spark, out_path).select("room_number", "date_time", "CO2", co2_band("CO2").alias("color"))


def start_hourly_room_means(
    stream: DataFrame, out_path: str, quarantine_path: str, checkpoint_dir: str, **kw
) -> list[StreamingQuery]:
    """Hourly readings, mean CO2 and mean temperature per room from on-time
    readings; late and timeless rows go to a quarantine table.

    A row is late when it lands more than 48 hours after the end of its clock
    hour.  Repeated ``(src_file, src_line)`` count once.  On-time rows are merged into
    a table by day, and the days that a batch touches are averaged anew.  There is no
    watermark: a sensor with a wrong clock, or files read out of order, cannot make the
    rows of others late.  As on-time rows are at most two days old when they land, a
    batch touches few days besides its own.
    """
    hour = hour_start("date_time")
    deadline = F.timestamp_add("HOUR", F.lit(ON_TIME_HOURS + 1), hour)
    tagged = stream.withColumns({"room_number": room_number("device_id"), "_hour": hour, "_deadline": deadline})
    on_time = F.col("date_time").isNotNull() & (F.col("landed_at") <= F.col("_deadline"))

    quarantine = (
        tagged.where(~F.coalesce(on_time, F.lit(False)))
        .drop("_hour", "_deadline")
        .writeStream.queryName("hourly_quarantine")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    quarantine = (quarantine.trigger(availableNow=True) if kw.get("available_now", True) else quarantine).start()

    rows_path = f"{checkpoint_dir}/on_time"
    rows = tagged.where(on_time).select(
        "src_file", "src_line", "room_number", F.col("_hour").alias("date_time"), "CO2", "tmp", F.to_date("_hour").alias(DAY_COL)
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = [row[0] for row in batch.select(DAY_COL).distinct().collect()]
        if not days:
            return
        merge_upsert(spark, rows_path, batch, ["src_file", "src_line"], DAY_COL, [F.col("date_time")])
        means = (
            read_merged(spark, rows_path)
            .where(F.col(DAY_COL).isin(days))
            .groupBy("room_number", "date_time", DAY_COL)
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("CO2").alias("mean_co2"), F.avg("tmp").alias("mean_tmp"))
            .withColumn("_batch", F.lit(batch_id))
        )
        merge_upsert(spark, out_path, means, ["room_number", "date_time"], DAY_COL, [F.col("_batch").desc()])

    agg = _start(rows, "hourly_room_means", f"{checkpoint_dir}/means", sink, mode="append", **kw)
    return [quarantine, agg]


def read_hourly_room_means(spark: SparkSession, out_path: str) -> DataFrame:
    return read_merged(spark, out_path).select("room_number", "date_time", "readings", "mean_co2", "mean_tmp")


def start_co2_episodes(stream: DataFrame, store_path: str, out_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Blinking-red CO2 episodes per room.  Each batch's readings are merged into
    a per-room store and the episodes they can affect are recomputed and replace
    the stored ones, so a late reading that splits or joins episodes revises
    them (see ``roomsense.plans.live``)."""
    rows = stream.where(F.col("date_time").isNotNull() & F.col("CO2").isNotNull()).select(
        room_number("device_id").alias("room_number"), "date_time", "CO2", "src_file", "src_line"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        live.refresh_episodes(batch.sparkSession, store_path, out_path, latest_readings(batch))

    return _start(rows, "co2_episodes", checkpoint, sink, mode="append", **kw)


def read_co2_episodes(spark: SparkSession, out_path: str) -> DataFrame:
    return live.read_episodes(spark, out_path)


def start_valid_readings(stream: DataFrame, store_path: str, state_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Clean readings kept current: each batch is merged into the deduplicated
    store, and the rooms' days that it can change are judged again, so late rows
    and their successors are revised."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        live.refresh_valid_state(batch.sparkSession, store_path, state_path, batch)

    return _start(stream, "valid_readings", checkpoint, sink, mode="append", **kw)


def read_valid_readings(spark: SparkSession, state_path: str) -> DataFrame:
    return live.read_valid(spark, state_path)
