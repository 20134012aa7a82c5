"""Where jobs keep the tables they write.

Every job that stores a stage writes below the shared folder named by the
session's ``spark.checkpoint.dir``.  A cluster names a shared file system
there, so written stages survive the loss of an executor and cut lineage.
Each call takes a fresh, uniquely named sub-folder, so concurrent runs never
touch each other's files.

Only a single-machine session (``local`` master) with no folder configured
gets a fresh temporary folder of its own; on a cluster an unset folder is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, also made the context's checkpoint folder."""
    sc = spark.sparkContext
    base = _configured(spark)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running jobs that store tables")
        base = tempfile.mkdtemp(prefix="furlong-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/furlong/{name}-{uuid.uuid4().hex[:12]}"
