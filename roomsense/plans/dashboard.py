"""The batch job that materialises the dashboard's five tables.

The dashboard only reads precomputed tables: the building-wide hourly overview,
readings per room, the CO2 band report, the hourly temperature history per room
and the forecast predictions.  This job writes all five under the work folder
and returns one row per table with its location and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.plans.bands import room_band_report
from roomsense.plans.cleaning import clean_hourly, deduped
from roomsense.operators.cleaning import valid_readings
from roomsense.plans.forecast import forecast_variants_job
from roomsense.plans.reports import hourly_overview, room_datapoints_job
from roomsense.sources.store import write_table
from roomsense.sources.tables import read_readings


def report_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_rows = write_table(valid_readings(deduped(spark, data_dir)), "valid_readings")
    clean = write_table(clean_hourly(valid_rows), "clean_hourly")
    tables = {
        "hourly": write_table(hourly_overview(valid_rows), "hourly_overview"),
        "room_counts": write_table(room_datapoints_job(spark, data_dir), "room_counts"),
        "band_report": write_table(room_band_report(read_readings(spark, data_dir)), "band_report"),
        "history": write_table(clean.select("room_number", "date_time", "tmp"), "history"),
        "predictions": forecast_variants_job(spark, data_dir),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(df.inputFiles()[0].rsplit("/", 1)[0] if df.inputFiles() else "").alias("path"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
