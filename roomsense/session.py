"""Where jobs put the tables they materialise.

Jobs write intermediate and output tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must be
present; a local session without it (tests, a laptop) gets a fresh folder of its
own, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's materialised tables."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="roomsense-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one table of one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
