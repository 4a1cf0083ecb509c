"""Merges and ingest runs that are stopped midway, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from roomsense.plans import incremental
from roomsense.sources import archives, merge


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k long, v long, day date").withColumn("day", F.to_date(F.lit("2024-01-01")) + F.col("k").cast("int") % 3)


def _upsert(spark, path, *rows):
    merge.merge_upsert(spark, path, _rows(spark, *rows), ["k"], "day", [F.col("v")])


def _stored(spark, path):
    return sorted((r.k, r.v) for r in merge.read_merged(spark, path).collect())


def test_a_stopped_merge_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    _upsert(spark, path, (1, 5, None), (2, 5, None), (3, 5, None), (4, 5, None))
    before = _stored(spark, path)
    real = merge._folder

    def stop(spark, folder):
        if "/data/" in folder:  # the new rows are written, but not published
            raise KeyboardInterrupt
        return real(spark, folder)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(merge, "_folder", stop)
        _upsert(spark, path, (1, 1, None), (7, 1, None))
    assert _stored(spark, path) == before == [(1, 5), (2, 5), (3, 5), (4, 5)]
    for _ in range(2):  # repeating a batch is harmless
        _upsert(spark, path, (1, 1, None), (7, 1, None), (2, 9, None))
        assert _stored(spark, path) == [(1, 1), (2, 5), (3, 5), (4, 5), (7, 1)]


def test_replaced_days_can_become_empty(spark, tmp_path):
    path = str(tmp_path / "table")
    table = _rows(spark, (1, 5, None), (2, 5, None), (4, 6, None)).withColumn("t", F.col("day").cast("timestamp_ntz"))
    starts = spark.createDataFrame([(1,), (4,)], "k long").withColumn("_from", F.lit("2024-01-01").cast("timestamp_ntz"))
    merge.replace_from(spark, path, table, starts, "k", "t", "day", "2024-01-01")
    merge.replace_from(spark, path, table.where("false"), starts, "k", "t", "day", "2024-01-01")
    assert _stored(spark, path) == [(2, 5)]


def test_stopped_ingest_runs_leave_nothing(spark, data_root, tmp_path):
    landed = spark.read.parquet(f"{data_root}/sf0.001/landed_files.parquet")
    some, state = landed.where("crc32(path) % 2 = 0"), str(tmp_path)
    assert incremental.ingest_new_files(spark, some, state) == some.count()
    # A run that was stopped while it wrote its list of paths.
    rows = incremental.read_ingested(spark, state)
    rows.write.parquet(f"{state}/readings/stopped")
    landed.select("path", F.lit(None).cast("string").alias("error")).write.parquet(f"{state}/paths/stopped")
    (tmp_path / "paths" / "stopped" / "_SUCCESS").unlink()
    assert incremental.ingest_new_files(spark, landed, state) == landed.count() - some.count()
    assert incremental.ingest_new_files(spark, landed, state) == 0
    whole = str(tmp_path / "whole")
    incremental.ingest_new_files(spark, landed, whole)
    found, expected = (sorted(map(str, incremental.read_ingested(spark, p).collect())) for p in (state, whole))
    assert found == expected and found


def test_an_ingest_run_unpacks_each_archive_once(spark, data_root, tmp_path, monkeypatch):
    landed = spark.read.parquet(f"{data_root}/sf0.001/landed_files.parquet")
    real, seen = archives._unpack, str(tmp_path / "unpacked")

    def unpack(batches):
        for pdf in batches:
            with open(seen, "a") as f:
                f.writelines(f"{path}\n" for path in pdf["path"])
            yield from real([pdf])

    monkeypatch.setattr(archives, "_unpack", unpack)
    incremental.ingest_new_files(spark, landed, str(tmp_path / "state"))
    with open(seen) as f:
        unpacked = sorted(f.read().split("\n")[:-1])
    assert unpacked == sorted(r.path for r in landed.where(archives.is_archive("path")).collect()) != []
