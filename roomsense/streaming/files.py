"""Ingest of landed files as a stream, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomsense.plans.ingest import ingest
from roomsense.schema import READING_COLUMNS

LANDED_SCHEMA = "path string, landed_at timestamp_ntz, size bigint, content binary"


def landed_files_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed-file records from Parquet files arriving in ``landing_dir``."""
    return spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def start_file_ingest(
    stream: DataFrame, out_path: str, errors_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parses each batch of landed files into readings.  A batch writes its own
    folder (``batch=<id>``), overwritten if the batch is re-run after a restart,
    so every row is stored once; unreadable archives go to ``errors_path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        readings, bad = ingest(batch)
        readings.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{errors_path}/batch={batch_id}")

    writer = stream.writeStream.queryName("file_ingest").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_stream_ingest(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*READING_COLUMNS)
